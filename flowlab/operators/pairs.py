"""Co-occurring pairs: unordered pairs of distinct items that share a group.

The pair counts are built with a self equi-join on the group.  A group with
very many items (one reviewer holding a large share of all rows) would put
all of its pairs into one join task, so each group is cut into blocks of at
most ``block_size`` items, and the join key is ``(group, left block, right
block)``.  A row is copied once per block of its group, which spreads the
group's pairs evenly over ``blocks²`` tasks; small groups have one block and
are not copied.  Every pair is produced exactly once (``a < b``), no pair is
dropped, and the counts are summed with partial aggregation.

The blocked membership table feeds both sides of the join, so it is stored
once with a reliable checkpoint (under the cluster's checkpoint folder): the
input is scanned and aggregated once instead of once per join side, and a
lost executor during the pair join recomputes from the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BLOCK_SIZE = 2048


def pair_counts(
    memberships: DataFrame,
    group: str,
    item: str,
    weight: str | None = None,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Sum over groups of ``weight(a) * weight(b)`` for every pair ``a < b``.

    ``memberships`` must hold one row per (group, item); ``weight`` defaults
    to 1, which makes the result the number of groups holding both items.
    Returns ``(a, b, n)``.
    """
    w = F.col(weight) if weight else F.lit(1).cast("long")
    base = memberships.select(F.col(group).alias("_g"), F.col(item).alias("_i"), w.cast("long").alias("_w"))
    sizes = base.groupBy("_g").agg(F.count("*").alias("_m")).filter(F.col("_m") >= 2)
    blocked = base.join(sizes, "_g").select(
        "_g",
        "_i",
        "_w",
        F.ceil(F.col("_m") / F.lit(block_size)).cast("int").alias("_nb"),
    ).withColumn("_blk", F.pmod(F.xxhash64("_i"), F.col("_nb")).cast("int")).checkpoint()
    others = F.explode(F.sequence(F.lit(0), F.col("_nb") - 1))
    left = blocked.select(
        "_g", F.col("_i").alias("a"), F.col("_w").alias("_wa"), F.col("_blk").alias("_s1"), others.alias("_s2")
    )
    right = blocked.select(
        "_g", F.col("_i").alias("b"), F.col("_w").alias("_wb"), others.alias("_s1"), F.col("_blk").alias("_s2")
    )
    pairs = left.join(right, ["_g", "_s1", "_s2"]).filter(F.col("a") < F.col("b"))
    return pairs.groupBy("a", "b").agg(F.sum(F.col("_wa") * F.col("_wb")).alias("n"))


DEFAULT_PROBE_ITEMS = 256


def top_pair_counts(
    memberships: DataFrame,
    group: str,
    item: str,
    k: int,
    order: list,
    weight: str | None = None,
    probe_items: int = DEFAULT_PROBE_ITEMS,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """The first ``k`` rows of ``pair_counts`` in ``order``, without pairing items that cannot get there.

    For a pair, ``n(a, b) = sum over groups of w(a) * w(b) <= deg(a) * peak(b)``,
    where ``deg`` is an item's total weight and ``peak`` its largest weight in
    one group.  A lower bound ``tau`` of the k-th largest n comes from the exact
    pair counts among the ``probe_items`` items of highest ``deg`` (a small
    join).  An item with ``deg(a) * max(peak) < tau`` or ``max(deg) * peak(a) <
    tau`` is in no pair with ``n >= tau``, so it is removed before the full
    pairing.  The result is exact: every pair of the top k, ties included,
    survives the pruning.
    """
    w = F.col(weight) if weight else F.lit(1).cast("long")
    base = memberships.select(F.col(group).alias("_g"), F.col(item).alias("_i"), w.cast("long").alias("_w")).checkpoint()
    stats = base.groupBy("_i").agg(F.sum("_w").alias("_deg"), F.max("_w").alias("_peak"))
    probe = stats.orderBy(F.desc("_deg"), F.asc("_i")).limit(probe_items).select("_i")
    probe_pairs = pair_counts(base.join(probe, "_i", "left_semi"), "_g", "_i", "_w", block_size)
    best = probe_pairs.orderBy(F.desc("n")).limit(k)
    # Three numbers reach the driver: the bound tau and the two maxima.
    tau = best.agg(F.when(F.count("*") >= k, F.min("n")).otherwise(F.lit(0))).first()[0]
    max_deg, max_peak = stats.agg(F.max("_deg"), F.max("_peak")).first()
    if max_deg is None:
        return pair_counts(base, "_g", "_i", "_w", block_size).orderBy(*order).limit(k)
    useful = stats.filter(
        (F.col("_deg") * F.lit(max_peak) >= F.lit(tau)) & (F.col("_peak") * F.lit(max_deg) >= F.lit(tau))
    ).select("_i")
    pairs = pair_counts(base.join(useful, "_i", "left_semi"), "_g", "_i", "_w", block_size)
    return pairs.filter(F.col("n") >= F.lit(tau)).orderBy(*order).limit(k)
