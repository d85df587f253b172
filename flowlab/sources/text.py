"""Plain text files as a bag of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of a file, or of all files in a folder, as ``value``."""
    return spark.read.text(path)
