"""Filters that also report what they kept."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from flowlab.operators.aggregates import count_when


def counted_filter(df: DataFrame, predicate: Column, name: str = "filter") -> tuple[DataFrame, Observation]:
    """Filter ``df`` and count kept and dropped rows in the same pass.

    The counts are available from the returned ``Observation`` (keys
    ``selected`` and ``discarded``) once an action on the result has run.
    """
    obs = Observation(name)
    keep = F.coalesce(predicate, F.lit(False))
    observed = df.observe(obs, count_when(keep).alias("selected"), count_when(~keep).alias("discarded"))
    return observed.filter(keep), obs


def filter_counts(df: DataFrame, predicate: Column) -> DataFrame:
    """One row ``(selected, discarded)`` with the numbers of matching and other rows."""
    keep = F.coalesce(predicate, F.lit(False))
    return df.agg(count_when(keep).alias("selected"), count_when(~keep).alias("discarded"))
