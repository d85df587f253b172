"""Product reviews: co-occurring products and score normalisation.

reviews: (id, product_id, user_id, profile_name, helpful_num, helpful_den,
score, time, summary, text).  A reviewer's basket is the products of all of
their reviews; product ids are compared exactly and ordered as binary strings.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.operators.aggregates import as_fraction, exceeds_share, top_k
from flowlab.operators.components import connected_components
from flowlab.operators.itemsets import frequent_sets
from flowlab.operators.pairs import pair_counts, top_pair_counts
from flowlab.sources.sinks import deliver, write_lines
from flowlab.sources.tables import read_table


def basket_counts(reviews: DataFrame, user: str = "user_id", item: str = "product_id") -> DataFrame:
    """(user, item, c): how many reviews each user wrote for each product."""
    return reviews.groupBy(user, item).agg(F.count("*").alias("c"))


def basket_pair_counts(baskets: DataFrame, user: str = "user_id", item: str = "product_id") -> DataFrame:
    """(a, b, n) with n = sum over users of c(a) * c(b), for products a < b.

    ``baskets`` holds one row per purchase (or review), repeats included.
    """
    return pair_counts(basket_counts(baskets, user, item), user, item, weight="c")


def top_basket_pairs(baskets: DataFrame, k: int = 100, user: str = "user_id", item: str = "product_id") -> DataFrame:
    """The ``k`` pairs with the highest n; ties broken by the text "a,b" descending.

    Repeat reviews make the weights large (one reviewer may repeat a product
    dozens of times), which makes the pruning bound of ``top_pair_counts``
    loose, so all pairs are counted and each task keeps only its best k.
    """
    pairs = basket_pair_counts(baskets, user, item)
    return top_k(pairs, k, [F.desc("n"), F.desc(F.concat_ws(",", "a", "b"))])


def basket_items(basket_lines: DataFrame) -> DataFrame:
    """Explode parsed basket lines (user_id, items) into one row per purchase."""
    return basket_lines.select("user_id", F.explode("items").alias("product_id"))


def write_basket_pairs(pairs: DataFrame, path: str) -> None:
    """``a,b TAB n`` lines."""
    write_lines(pairs.select(F.concat_ws(",", "a", "b").alias("_ab"), "n"), path, ["_ab", "n"])


def co_reviewers(reviews: DataFrame, min_users: int = 1) -> DataFrame:
    """(a, b, n): distinct users who reviewed both products, for pairs with n >= ``min_users``.

    A product reviewed by fewer than ``min_users`` users cannot be in such a
    pair, so those products are removed before pairing; nothing is lost.
    """
    members = reviews.select("user_id", "product_id").distinct()
    if min_users > 1:
        popular = members.groupBy("product_id").count().filter(F.col("count") >= min_users).select("product_id")
        members = members.join(popular, "product_id", "left_semi")
    pairs = pair_counts(members, "user_id", "product_id")
    return pairs.filter(F.col("n") >= min_users) if min_users > 1 else pairs


def co_reviewed_pairs(reviews: DataFrame, more_than: int = 1) -> DataFrame:
    """Pairs with more than ``more_than`` common reviewers, most shared reviewers first."""
    return co_reviewers(reviews, more_than + 1).orderBy(F.desc("n"))


def top_co_reviewed_pairs(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pairs with the most common reviewers (before any threshold): n desc, then a, b.

    Products reviewed by fewer users than the k-th best pair count are removed before pairing (exactly).
    """
    members = reviews.select("user_id", "product_id").distinct()
    return top_pair_counts(members, "user_id", "product_id", k, [F.desc("n"), F.asc("a"), F.asc("b")])


def product_association_rules(reviews: DataFrame, more_than: int = 1, min_confidence: float = 0.5) -> DataFrame:
    """(a, b, users, confidence, lift): rules that reviewers of product a also reviewed product b.

    ``users`` reviewed both, more than ``more_than`` of them; ``confidence`` is their share of a's
    reviewers, at least ``min_confidence``; ``lift`` compares it with b's share of all reviewers.
    Each pair is counted once and judged in both directions.
    """
    members = reviews.select("user_id", "product_id").distinct()
    sizes = members.groupBy("product_id").agg(F.count("*").alias("_n"))
    everyone = members.agg(F.count_distinct("user_id")).scalar()
    pairs = co_reviewers(reviews, more_than + 1)
    both = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    rules = pairs.select(F.explode(both).alias("_r"), F.col("n").alias("users")).select("_r.a", "_r.b", "users")
    rules = rules.join(sizes.select(F.col("product_id").alias("a"), F.col("_n").alias("_a")), "a")
    rules = rules.filter(exceeds_share(F.col("users"), F.col("_a"), min_confidence, strict=False))
    rules = rules.join(sizes.select(F.col("product_id").alias("b"), F.col("_n").alias("_b")), "b")
    confidence = F.col("users") / F.col("_a")
    return rules.select("a", "b", "users", confidence.alias("confidence"), (confidence / (F.col("_b") / everyone)).alias("lift"))


def frequent_product_sets(reviews: DataFrame, min_share=0.005, more_than: int = 1) -> DataFrame:
    """(products, users): sets of three or more products that the same people reviewed.

    More than ``more_than`` users reviewed all of a set, and at least ``min_share`` of all reviewers.
    """
    members = reviews.select("user_id", "product_id").distinct()
    everyone = members.agg(F.count_distinct("user_id")).first()[0]
    least = max(more_than + 1, math.ceil(as_fraction(min_share) * everyone))
    return frequent_sets(members, "user_id", "product_id", least, smallest=3).toDF("products", "users")


def product_communities(reviews: DataFrame, more_than: int = 1, min_overlap=0.2) -> DataFrame:
    """(product_id, community, products): products that share reviewers, directly or through other products.

    Two products are linked if more than ``more_than`` users reviewed both, and these are at least ``min_overlap`` of
    those who reviewed either.  ``community`` is the smallest product id reached, ``products`` the number of them.
    """
    members = reviews.select("user_id", "product_id").distinct()
    sizes = members.groupBy("product_id").agg(F.count("*").alias("_n"))
    pairs = co_reviewers(reviews, more_than + 1)
    for side in ("a", "b"):
        pairs = pairs.join(sizes.select(F.col("product_id").alias(side), F.col("_n").alias(f"_{side}")), side)
    linked = pairs.filter(exceeds_share(F.col("n"), F.col("_a") + F.col("_b") - F.col("n"), min_overlap, strict=False))
    roots = connected_components(linked.select(F.col("a").alias("u"), F.col("b").alias("v")))
    joined = sizes.join(roots, sizes["product_id"] == roots["node"], "left")
    placed = joined.select("product_id", F.coalesce("root", "product_id").alias("community"))
    return placed.join(placed.groupBy("community").agg(F.count("*").alias("products")), "community").select("product_id", "community", "products")


def write_pairs(pairs: DataFrame, path: str) -> None:
    """``a,b,n`` text lines."""
    write_lines(pairs, path, ["a", "b", "n"], sep=",")


def normalized_ratings(reviews: DataFrame) -> DataFrame:
    """Per product, the mean over its reviews of (score - the reviewer's mean score).

    Reviews are first summed per (user, product); the per-user mean is joined
    back to those sums, so the join carries one row per pair rather than per review.
    """
    scored = reviews.filter(F.col("score").isNotNull())
    per_pair = scored.groupBy("user_id", "product_id").agg(
        F.sum("score").alias("_s"), F.count("*").alias("_c")
    )
    per_user = per_pair.groupBy("user_id").agg((F.sum("_s") / F.sum("_c")).alias("_mean"))
    deviations = per_pair.join(per_user, "user_id").select(
        "product_id", (F.col("_s") - F.col("_c") * F.col("_mean")).alias("_dev"), "_c"
    )
    return deviations.groupBy("product_id").agg((F.sum("_dev") / F.sum("_c")).alias("score"))


def write_normalized_ratings(ratings: DataFrame, path: str) -> None:
    """``product_id TAB score`` lines."""
    write_lines(ratings, path, ["product_id", "score"])


# --- jobs over a data folder -----------------------------------------------------------


def top_basket_pairs_job(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    pairs = top_basket_pairs(read_table(spark, base, "reviews"), k)
    return deliver(pairs, "basket-pairs", write_basket_pairs, [F.desc("n"), F.desc(F.concat_ws(",", "a", "b"))])


def normalized_ratings_job(spark: SparkSession, base: str) -> DataFrame:
    return deliver(normalized_ratings(read_table(spark, base, "reviews")), "ratings", write_normalized_ratings)


def co_reviewed_pairs_job(spark: SparkSession, base: str, more_than: int = 1) -> DataFrame:
    pairs = co_reviewed_pairs(read_table(spark, base, "reviews"), more_than)
    return deliver(pairs, "co-reviewed-pairs", write_pairs, [F.desc("n")])


def top_co_reviewed_pairs_job(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return top_co_reviewed_pairs(read_table(spark, base, "reviews"), k)


def frequent_product_sets_job(spark: SparkSession, base: str, **params) -> DataFrame:
    return frequent_product_sets(read_table(spark, base, "reviews"), **params)


def product_communities_job(spark: SparkSession, base: str, **params) -> DataFrame:
    return product_communities(read_table(spark, base, "reviews"), **params)


def product_association_rules_job(spark: SparkSession, base: str, **params) -> DataFrame:
    return product_association_rules(read_table(spark, base, "reviews"), **params)


# --- SQL statements of the same results (DuckDB dialect), used to check the plans ---------

TOP_BASKET_PAIRS_SQL = """
WITH c AS (SELECT user_id, product_id, count(*) AS c FROM reviews GROUP BY 1, 2)
SELECT x.product_id AS a, y.product_id AS b, CAST(sum(x.c * y.c) AS BIGINT) AS n
FROM c x JOIN c y ON x.user_id = y.user_id AND x.product_id < y.product_id
GROUP BY 1, 2 ORDER BY n DESC, a || ',' || b DESC LIMIT 100
"""

NORMALIZED_RATINGS_SQL = """
WITH r AS (SELECT * FROM reviews WHERE score IS NOT NULL),
u AS (SELECT user_id, avg(score) AS m FROM r GROUP BY user_id)
SELECT r.product_id, avg(r.score - u.m) AS score FROM r JOIN u ON r.user_id = u.user_id GROUP BY r.product_id
"""

CO_REVIEWED_PAIRS_SQL = """
WITH d AS (SELECT DISTINCT user_id, product_id FROM reviews)
SELECT x.product_id AS a, y.product_id AS b, count(*) AS n
FROM d x JOIN d y ON x.user_id = y.user_id AND x.product_id < y.product_id
GROUP BY 1, 2 HAVING count(*) > 1 ORDER BY n DESC
"""

TOP_CO_REVIEWED_PAIRS_SQL = """
WITH d AS (SELECT DISTINCT user_id, product_id FROM reviews)
SELECT x.product_id AS a, y.product_id AS b, count(*) AS n
FROM d x JOIN d y ON x.user_id = y.user_id AND x.product_id < y.product_id
GROUP BY 1, 2 ORDER BY n DESC, a, b LIMIT 10
"""

PRODUCT_ASSOCIATION_RULES_SQL = """
WITH d AS (SELECT DISTINCT user_id, product_id FROM reviews),
s AS (SELECT product_id, count(*) AS n FROM d GROUP BY 1),
e AS (SELECT count(DISTINCT user_id) AS n FROM d),
p AS (SELECT x.product_id AS a, y.product_id AS b, count(*) AS users
      FROM d x JOIN d y ON x.user_id = y.user_id AND x.product_id <> y.product_id GROUP BY 1, 2 HAVING count(*) > 1)
SELECT a, b, users, users / sa.n AS confidence, (users / sa.n) / (sb.n / e.n) AS lift
FROM p JOIN s sa ON sa.product_id = a JOIN s sb ON sb.product_id = b, e WHERE 2 * users >= sa.n
"""

PRODUCT_COMMUNITIES_SQL = """
WITH RECURSIVE m AS (SELECT DISTINCT user_id, product_id FROM reviews),
d AS (SELECT product_id, count(*) AS n FROM m GROUP BY 1),
p AS (SELECT x.product_id AS a, y.product_id AS b, count(*) AS n FROM m x JOIN m y ON x.user_id = y.user_id AND x.product_id <> y.product_id GROUP BY 1, 2),
l AS (SELECT a, b FROM p JOIN d x ON x.product_id = a JOIN d y ON y.product_id = b WHERE p.n > 1 AND 5 * p.n >= x.n + y.n - p.n),
r AS (SELECT product_id, product_id AS reached FROM d UNION SELECT r.product_id, l.b FROM r JOIN l ON r.reached = l.a)
SELECT product_id, min(reached) AS community, count(*) AS products FROM r GROUP BY 1
"""
