"""Results do not depend on row order or partitioning, and ordered reports come out in order."""

import duckdb
import pytest
from pyspark.sql import functions as F

from flowlab.plans import mobility, operations, reviews, text
from tests.helpers import duck_rows, norm, spark_rows


def shuffled(df):
    return df.repartition(11).orderBy(F.rand(5))


CASES = [
    ("station_readings", lambda d: mobility.slot_criticality(d)),
    ("reviews", lambda d: text.word_count(d)),
    ("reviews", lambda d: text.bigram_count(d)),
    ("reviews", lambda d: reviews.top_basket_pairs(d)),
    ("reviews", lambda d: reviews.top_co_reviewed_pairs(d)),
    ("reviews", lambda d: reviews.normalized_ratings(d)),
    ("applied_patches", lambda d: operations.heavily_patched_servers(d, min_patches=3)),
]


@pytest.mark.parametrize("table,analytic", CASES)
def test_same_result_after_shuffling(spark, sf001, table, analytic):
    df = spark.read.parquet(f"{sf001}/{table}.parquet")
    assert spark_rows(analytic(df)) == spark_rows(analytic(shuffled(df)))


def ordered_sql(base, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW reviews AS SELECT * FROM '{base}/reviews.parquet'")
    con.execute(f"CREATE VIEW station_readings AS SELECT * FROM '{base}/station_readings.parquet'")
    con.execute(f"CREATE VIEW stations AS SELECT * FROM '{base}/stations.parquet'")
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


@pytest.mark.parametrize("job,sql", [
    (reviews.top_basket_pairs_job, reviews.TOP_BASKET_PAIRS_SQL),
    (reviews.top_co_reviewed_pairs_job, reviews.TOP_CO_REVIEWED_PAIRS_SQL),
    (mobility.critical_slot_report_job, mobility.CRITICAL_SLOT_REPORT_SQL),
], ids=["top_basket_pairs", "top_co_reviewed_pairs", "critical_slot_report"])
def test_ordered_reports_follow_the_sql_order(spark, data_root, job, sql):
    base = data_root + "/sf0.1"
    got = [tuple(norm(x) for x in r) for r in job(spark, base).collect()]
    assert got == ordered_sql(base, sql)


def test_sql_check_is_not_trivial(sf001):
    assert len(duck_rows(sf001, mobility.SLOT_CRITICALITY_SQL)) > 0
