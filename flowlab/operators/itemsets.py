"""Sets of items that many groups share, of any size, level by level.

Every part of a frequent set is frequent.  So pairs are counted first, and larger sets are put together only from two
frequent ones that differ in their last item, inside the groups that hold both.  What never reaches the
threshold is never combined any further.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlab.operators.pairs import pair_counts
from flowlab.sources.sinks import store


def frequent_sets(memberships: DataFrame, group: str, item: str, least: int, smallest: int = 2) -> DataFrame:
    """(items, n): every set of ``smallest`` (2 at least) or more items that ``least`` groups or more hold.

    ``memberships`` has one row per group and item; ``items`` are in ascending order.  Each level is stored, so a
    lost executor repeats one level at most.
    """
    members = memberships.select(F.col(group).alias("_g"), F.col(item).alias("_i"))
    often = members.groupBy("_i").count().filter(F.col("count") >= least).select("_i")
    members = store(members.join(often, "_i", "left_semi"), "set-members")
    pairs = pair_counts(members, "_g", "_i").filter(F.col("n") >= least)
    held = pairs.join(members.withColumnRenamed("_i", "a"), "a").join(members.withColumnRenamed("_i", "b"), ["b", "_g"])
    level = store(held.select(F.array("a").alias("ahead"), F.col("b").alias("last"), "_g", "n"), "sets")
    found, size = None, 2
    while not level.isEmpty():
        if size >= smallest:
            sets = level.select(F.array_append("ahead", F.col("last")).alias("items"), "n").distinct()
            found = sets if found is None else found.union(sets)
        more = level.select("ahead", "_g", F.col("last").alias("more"))
        grown = level.drop("n").join(more, ["ahead", "_g"]).filter(F.col("last") < F.col("more"))
        grown = store(grown.select(F.array_append("ahead", F.col("last")).alias("ahead"), F.col("more").alias("last"), "_g"), "grown-sets")
        counts = grown.groupBy("ahead", "last").agg(F.count("*").alias("n")).filter(F.col("n") >= least)
        level, size = store(grown.join(counts, ["ahead", "last"]), "sets"), size + 1
    if found is None:
        return level.select("ahead", "n").withColumnRenamed("ahead", "items")
    return found
