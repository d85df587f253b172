"""Writers: delimited text lines, CSV with a header, typed tables, map files."""

from __future__ import annotations

from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlab.session import new_work_dir


def as_text(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("string")


def delimited_line(columns: Sequence[str | Column], sep: str = "\t") -> Column:
    """One text line per row; a null field becomes an empty field (the field count never changes)."""
    return F.concat_ws(sep, *[F.coalesce(as_text(c), F.lit("")) for c in columns]).alias("value")


def write_lines(
    df: DataFrame, path: str, columns: Sequence[str | Column], sep: str = "\t", mode: str = "error"
) -> None:
    """Write ``col1 SEP col2 ...`` text lines, one per row, into the folder ``path``."""
    df.select(delimited_line(columns, sep)).write.mode(mode).text(path)


def write_csv(df: DataFrame, path: str, mode: str = "error") -> None:
    """CSV with a header row; quotes are doubled, spaces are kept, nulls are empty fields."""
    (
        df.write.mode(mode)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def _xml(c: str) -> Column:
    """A field as XML text; characters that XML doesn't allow are left out, a null is empty."""
    text = F.regexp_replace(F.coalesce(as_text(c), F.lit("")), "[\\x00-\\x08\\x0B\\x0C\\x0E-\\x1F\\uFFFE\\uFFFF]", "")
    for plain, escaped in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ("\n", "&#10;"), ("\r", "&#13;")):
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def write_kml(df: DataFrame, path: str, name: str = "name", order: str = "station") -> None:
    """One KML file in the folder ``path``: a placemark for each row, at its longitude and latitude.

    The other columns go into the placemark's data.  One task writes the file, sorted by
    ``order``; it spills rows that don't fit its memory.
    """
    data = [
        F.concat(F.lit(f'<Data name="{c}"><value>'), _xml(c), F.lit("</value></Data>"))
        for c in df.columns
        if c not in (name, "longitude", "latitude")
    ]
    placemark = F.concat(
        F.lit("<Placemark><name>"), _xml(name), F.lit("</name><ExtendedData>"), *data,
        F.lit("</ExtendedData><Point><coordinates>"), F.concat_ws(",", as_text("longitude"), as_text("latitude")),
        F.lit("</coordinates></Point></Placemark>"),
    )
    begin = '<?xml version="1.0" encoding="UTF-8"?><kml xmlns="http://www.opengis.net/kml/2.2"><Document>'
    lines = df.select(F.lit(1).alias("part"), F.col(order).alias("at"), placemark.alias("line"))
    for part, line in ((0, begin), (2, "</Document></kml>")):
        lines = lines.union(df.sparkSession.range(1).select(F.lit(part), F.lit(None), F.lit(line)))
    # Lines hold no control characters, so with this separator nothing is ever quoted.
    plain = {"sep": "\x01", "quote": "", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    lines.repartition(1).sortWithinPartitions("part", "at").select("line").write.options(**plain, extension="kml").csv(path)


def write_table(df: DataFrame, path: str, mode: str = "error") -> None:
    """A typed Parquet table."""
    df.write.mode(mode).parquet(path)


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the shared folder and continue from the files, so later steps don't recompute it."""
    path = new_work_dir(df.sparkSession, label)
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def deliver(
    result: DataFrame, label: str, write: Callable[[DataFrame, str], None], order: Sequence[str | Column] = ()
) -> DataFrame:
    """Compute ``result`` once, write it out and return its stored rows, sorted by ``order``.

    ``write`` gets the rows and a new folder ``flowlab-<label>-.../out`` below the shared folder.
    """
    spark = result.sparkSession
    work = new_work_dir(spark, label)
    write_table(result, f"{work}/table")
    stored = spark.read.schema(result.schema).parquet(f"{work}/table")
    stored = stored.orderBy(*order) if order else stored
    write(stored, f"{work}/out")
    return stored
