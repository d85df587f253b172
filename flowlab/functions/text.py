"""Tokens, lines, bigrams and hashtags as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of ASCII white space: space, tab, new line, carriage return, form feed, vertical tab.
# A non-breaking space is not white space here.
ASCII_WHITESPACE = "[ \\t\\n\\r\\f\\u000B]+"

# A line break is a new line, optionally preceded by a carriage return.
LINE_BREAK = "\\r?\\n"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tokens(text: str | Column) -> Column:
    """Split on runs of ASCII white space and drop empty tokens; case and punctuation stay."""
    return F.filter(F.split(_col(text), ASCII_WHITESPACE), lambda t: t != "")


def words(text: str | Column) -> Column:
    """Lower-cased tokens (full Unicode lower case); punctuation stays attached."""
    return split_tokens(F.lower(_col(text)))


def lines(text: str | Column) -> Column:
    """The lines of a text."""
    return F.split(_col(text), LINE_BREAK)


def hashtags(text: str | Column) -> Column:
    """Lower-cased tokens that start with '#'.  Trailing punctuation and a bare '#' are kept."""
    return F.transform(
        F.filter(split_tokens(_col(text)), lambda t: t.startswith("#")),
        lambda t: F.lower(t),
    )
