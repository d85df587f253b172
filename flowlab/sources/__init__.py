"""Readers and writers: Parquet tables, text lines, delimited files and their sinks."""

from flowlab.sources.tables import read_table

__all__ = ["read_table"]
