import time

from pyspark.sql import functions as F

from flowlab.operators.aggregates import best_per_group, exceeds_share, rows_at_max, single_value_groups, top_k
from flowlab.operators.sets import difference, union_all
from flowlab.plans.text import word_count
from flowlab.sources.text import read_lines
from tests.conftest import rows


def test_difference_removes_every_copy(spark):
    a = spark.createDataFrame([(1,), (1,), (2,), (2,), (None,)], "x int")
    b = spark.createDataFrame([(2,), (None,)], "x int")
    assert rows(difference(a, b)) == [(1,), (1,)]
    assert rows(union_all(a, b)) == rows(spark.createDataFrame([(1,), (1,), (2,), (2,), (2,), (None,), (None,)], "x int"))


def test_group_helpers(spark):
    df = spark.createDataFrame([("g", 3, "b"), ("g", 3, "a"), ("g", 1, "c"), ("h", 2, "z")], "k string, v int, t string")
    assert rows(best_per_group(df, ["k"], [-F.col("v"), F.col("t")], ["v", "t"])) == [("g", 3, "a"), ("h", 2, "z")]
    assert rows(rows_at_max(df, "v")) == [("g", 3, "a"), ("g", 3, "b")]
    assert rows(single_value_groups(df, "k", "t")) == [("h", "z")]
    assert [tuple(r) for r in top_k(df, 2, [F.asc("v"), F.asc("t")]).collect()] == [("g", 1, "c"), ("h", 2, "z")]


def test_exact_share(spark):
    df = spark.createDataFrame([(9, 10), (10, 10), (3, 10)], "p long, w long")
    got = df.select(exceeds_share(F.col("p"), F.col("w"), 0.9, strict=False).alias("ge"), exceeds_share(F.col("p"), F.col("w"), 0.9).alias("gt"))
    assert [tuple(r) for r in got.collect()] == [(True, False), (True, True), (False, False)]


def test_word_count_over_text_files(spark, tmp_dir):
    with open(tmp_dir + "/a.txt", "w") as fh:
        fh.write("To be or\nnot TO be\n\n")
    assert rows(word_count(read_lines(spark, tmp_dir), "value")) == [("be", 2), ("not", 1), ("or", 1), ("to", 2)]
