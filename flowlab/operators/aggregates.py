"""Grouped summaries: conditional counts, exact ratio tests, best rows, top-k, ties.

All of them are ordinary ``groupBy().agg()`` plans, so Spark combines partial
aggregates before the shuffle and a hot key never gathers its raw rows in one task.
"""

from __future__ import annotations

from fractions import Fraction
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_when(predicate: Column) -> Column:
    """Number of rows where ``predicate`` is true (null counts as false)."""
    return F.count_if(F.coalesce(predicate, F.lit(False)))


def as_fraction(value) -> Fraction:
    """Exact rational value of a decimal literal such as 0.9 or "0.8"."""
    return Fraction(str(value))


def exceeds_share(part: Column, whole: Column, share, strict: bool = True) -> Column:
    """``part > share * whole`` (or ``>=``), compared exactly with integer arithmetic."""
    fr = as_fraction(share)
    lhs = part.cast("decimal(38,0)") * F.lit(fr.denominator)
    rhs = whole.cast("decimal(38,0)") * F.lit(fr.numerator)
    return lhs > rhs if strict else lhs >= rhs


def best_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], columns: Sequence[str]) -> DataFrame:
    """One row per group: the row that sorts first by ``order`` (ascending structs).

    Written as ``min(struct(order..., columns...))`` so it is a partial
    aggregate: no window, no sort of a whole group.
    """
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in columns])
    return df.groupBy(*keys).agg(F.min(packed).alias("_best")).select(
        *keys, *[F.col(f"_best.{c}").alias(c) for c in columns]
    )


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows in ``order``: each task keeps its own k, then one merge."""
    return df.orderBy(*order).limit(k)


def rows_at_max(df: DataFrame, column: str) -> DataFrame:
    """Every row whose ``column`` equals the column's maximum (all ties kept)."""
    return df.filter(F.col(column) == df.select(F.max(column)).scalar())


def single_value_groups(df: DataFrame, key: str, value: str) -> DataFrame:
    """Groups whose non-null ``value`` has exactly one distinct value, with that value."""
    return (
        df.groupBy(key)
        .agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
        .filter(F.col("_lo") == F.col("_hi"))
        .select(key, F.col("_lo").alias(value))
    )
