"""Activity per dimension row: facts are aggregated first, then attached to every
dimension row, so rows without facts keep a default instead of disappearing."""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def attach_activity(
    dim: DataFrame, activity: DataFrame, on: str | list[str], defaults: Mapping[str, Column | object]
) -> DataFrame:
    """Left-join pre-aggregated ``activity`` to ``dim`` and fill missing measures."""
    joined = dim.join(activity, on=on, how="left")
    for name, value in defaults.items():
        joined = joined.withColumn(name, F.coalesce(F.col(name), value if isinstance(value, Column) else F.lit(value)))
    return joined
