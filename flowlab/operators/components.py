"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlab.sources.sinks import store


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (u, v); the root is the component's smallest node.

    Alternates two steps until nothing changes: each node hands its smallest neighbour to its
    larger neighbours, then to its smaller ones.  The number of rounds grows with the logarithm
    of the graph, also for long chains.  Each round is written to the shared folder.
    """
    edges = store(edges.select("u", "v").filter("u <> v").distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = larger.filter("u <> v").distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), "m")
        edges = store(smaller.select("u", F.col("m").alias("v")).filter("u <> v").distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select("v").distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots.select("v", "v"))
