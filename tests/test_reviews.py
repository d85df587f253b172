import itertools
import random
from collections import Counter

from flowlab.operators.pairs import pair_counts
from flowlab.plans import reviews as r
from tests.conftest import rows
from tests.helpers import duck_rows, spark_rows

REVIEWS = "user_id string, product_id string, score int"


def test_repeats_multiply_in_baskets_not_in_co_reviews(spark):
    df = spark.createDataFrame([("u", "A", 1), ("u", "A", 1), ("u", "B", 1)], REVIEWS)
    assert rows(r.top_basket_pairs(df)) == [("A", "B", 2)]
    assert r.co_reviewed_pairs(df).count() == 0
    assert rows(r.top_co_reviewed_pairs(df)) == [("A", "B", 1)]


def test_normalized_ratings(spark):
    df = spark.createDataFrame([("u1", "A", 5), ("u1", "B", 3), ("u2", "A", 2), ("u3", "C", None)], REVIEWS)
    assert rows(r.normalized_ratings(df)) == [("A", 0.5), ("B", -1.0)]


def brute_force(baskets):
    total = Counter()
    for items in baskets.values():
        counts = Counter(items)
        for a, b in itertools.combinations(sorted(counts), 2):
            total[(a, b)] += counts[a] * counts[b]
    return total


def test_blocked_pairs_equal_brute_force_with_a_hot_basket(spark):
    rng = random.Random(7)
    baskets = {f"u{i}": [f"p{rng.randrange(40)}" for _ in range(rng.randrange(1, 6))] for i in range(60)}
    baskets["hot"] = [f"p{rng.randrange(300)}" for _ in range(900)]
    data = [(u, p) for u, items in baskets.items() for p in items]
    df = spark.createDataFrame(data, "user_id string, product_id string")
    expected = brute_force(baskets)
    for block in (7, 64, 5000):
        got = r.basket_pair_counts(df).collect() if block == 5000 else pair_counts(
            r.basket_counts(df), "user_id", "product_id", "c", block_size=block
        ).collect()
        assert {(x.a, x.b): x.n for x in got} == dict(expected)


def test_top_basket_order_is_total(spark):
    df = spark.createDataFrame([("u", "A", 1), ("u", "B", 1), ("u", "C", 1), ("v", "A", 1), ("v", "C", 1)], REVIEWS)
    got = [tuple(x) for x in r.top_basket_pairs(df, k=3).collect()]
    assert got == [("A", "C", 2), ("B", "C", 1), ("A", "B", 1)]
    got = [tuple(x) for x in r.top_co_reviewed_pairs(df, k=3).collect()]
    assert got == [("A", "C", 2), ("A", "B", 1), ("B", "C", 1)]


def test_results_do_not_depend_on_partitioning(spark, sf001):
    reviews = spark.read.parquet(sf001 + "/reviews.parquet")
    a = spark_rows(r.co_reviewed_pairs(reviews))
    b = spark_rows(r.co_reviewed_pairs(reviews.repartition(13).orderBy("text")))
    assert a == b


def test_review_jobs_match_sql(spark, sf001):
    for job, sql in [
        (r.top_basket_pairs_job, r.TOP_BASKET_PAIRS_SQL),
        (r.normalized_ratings_job, r.NORMALIZED_RATINGS_SQL),
        (r.co_reviewed_pairs_job, r.CO_REVIEWED_PAIRS_SQL),
        (r.top_co_reviewed_pairs_job, r.TOP_CO_REVIEWED_PAIRS_SQL),
    ]:
        assert spark_rows(job(spark, sf001)) == duck_rows(sf001, sql), job.__name__


def test_pair_lists_are_ordered(spark, sf001):
    ns = [x.n for x in r.co_reviewed_pairs_job(spark, sf001).collect()]
    assert ns == sorted(ns, reverse=True)
    top = [(-x.n, x.a, x.b) for x in r.top_co_reviewed_pairs_job(spark, sf001).collect()]
    assert top == sorted(top)


def test_pruned_top_pairs_equal_unpruned(spark):
    rng = random.Random(11)
    # Skewed made-up baskets: a few popular products, a long tail, one very large basket.
    data = [(f"u{i}", f"p{min(int(rng.paretovariate(1.2)), 400)}") for i in range(300) for _ in range(rng.randrange(1, 7))]
    data += [("hot", f"p{rng.randrange(500)}") for _ in range(600)]
    df = spark.createDataFrame(data, "user_id string, product_id string")
    counts = r.basket_counts(df)
    from pyspark.sql import functions as F

    from flowlab.operators.aggregates import top_k
    from flowlab.operators.pairs import top_pair_counts

    for k in (1, 5, 40, 100000):
        for probe in (1, 3, 50):
            order = [F.desc("n"), F.desc(F.concat_ws(",", "a", "b"))]
            full = top_k(pair_counts(counts, "user_id", "product_id", "c"), k, order)
            pruned = top_pair_counts(counts, "user_id", "product_id", k, order, weight="c", probe_items=probe)
            assert [tuple(x) for x in pruned.collect()] == [tuple(x) for x in full.collect()]
