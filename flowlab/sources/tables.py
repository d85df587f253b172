"""Parquet tables stored as ``<base>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def stream_path(base: str, name: str) -> str:
    """The path of a table for a file stream.

    Streams take folders and patterns; this pattern matches the table alone, be it one file or a
    folder of part files.
    """
    return f"{base.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of a data folder.  Column pruning and filters reach the scan."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")
