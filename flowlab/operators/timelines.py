"""Running totals over each key's history, also for keys that hold much of the data.

A history is cut into blocks of time.  Blocks are summed up on their own, their totals are added up per key, and
each row combines the total ahead of its block with the rows ahead of it inside.  So a busy server, station or
movie is spread over as many tasks as it has blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running(rows: DataFrame, key: str, at: str, block: Column, value: str, name: str, total: str = "sum", with_own: bool = True) -> DataFrame:
    """Add ``name``: the ``total`` ("sum" or "max") of ``value`` over a key's rows up to this one, in order of ``at``.

    Without ``with_own`` the row itself is left out.  ``rows`` has one row per key and ``at``; ``block`` must not fall
    as ``at`` rises.  A sum over nothing is 0, a maximum null.  Rows without a key or ``at`` are dropped.
    """
    agg = {"sum": F.sum, "max": F.max}[total]
    rows = rows.filter(F.col(key).isNotNull() & F.col(at).isNotNull()).withColumn("_block", block)
    blocks = rows.groupBy(key, "_block").agg(agg(value).alias("_total"))
    earlier = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    ahead = blocks.select(key, "_block", agg("_total").over(earlier).alias("_ahead"))
    inside = Window.partitionBy(key, "_block").orderBy(at).rowsBetween(Window.unboundedPreceding, 0 if with_own else -1)
    own, before = F.col("_own"), F.col("_ahead")
    both = F.greatest(own, before) if total == "max" else F.coalesce(own, F.lit(0)) + F.coalesce(before, F.lit(0))
    joined = rows.withColumn("_own", agg(value).over(inside)).join(ahead, [key, "_block"])
    return joined.withColumn(name, both).drop("_block", "_own", "_ahead")
