"""Periods and weekly slots.  Periods are half-open ranges so filters reach the scan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_text(value) -> str:
    if isinstance(value, dt.datetime):
        return value.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(value, dt.date):
        return value.isoformat()
    return str(value)


def bound(df: DataFrame, column: str, value) -> Column:
    """A literal of the column's own type (date, timestamp or timestamp_ntz)."""
    return F.lit(_as_text(value)).cast(df.schema[column].dataType)


def year_start(year: int) -> dt.date:
    return dt.date(year, 1, 1)


def month_start(year: int, month: int) -> dt.date:
    return dt.date(year + (month - 1) // 12, (month - 1) % 12 + 1, 1)


def in_range(df: DataFrame, column: str, start, end) -> Column:
    """``start <= column < end`` with literals of the column's type."""
    c = F.col(column)
    return (c >= bound(df, column, start)) & (c < bound(df, column, end))


def in_years(df: DataFrame, column: str, first: int, last: int | None = None) -> Column:
    """Rows dated in calendar years ``first`` to ``last`` (inclusive)."""
    last = first if last is None else last
    return in_range(df, column, year_start(first), year_start(last + 1))


def in_month(df: DataFrame, column: str, year: int, month: int) -> Column:
    return in_range(df, column, month_start(year, month), month_start(year, month + 1))


def between_days(df: DataFrame, column: str, first, last) -> Column:
    """Rows whose date lies from ``first`` to ``last``, both inclusive."""
    first = dt.date.fromisoformat(str(first))
    last = dt.date.fromisoformat(str(last))
    return in_range(df, column, first, last + dt.timedelta(days=1))


def weekday_name(ts: str | Column) -> Column:
    """English three-letter weekday name: Mon, Tue, Wed, Thu, Fri, Sat or Sun."""
    return F.date_format(F.col(ts) if isinstance(ts, str) else ts, "EEE")
