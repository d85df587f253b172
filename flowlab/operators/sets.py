"""Bag-semantics set operations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_all(*frames: DataFrame) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def difference(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of ``a`` that occur nowhere in ``b``; other duplicates of ``a`` stay.

    ``[1, 1, 2, 2] - [2]`` is ``[1, 1]`` (unlike ``exceptAll`` or ``subtract``).
    Nulls compare equal to nulls.
    """
    cond = [a[c].eqNullSafe(b[c]) for c in a.columns]
    return a.join(b, on=cond, how="left_anti")
