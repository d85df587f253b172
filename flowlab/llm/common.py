"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlab.sources.sinks import store

__all__ = [
    "WORD_BREAK", "ascii_lower", "broadcast_if_small", "byte_slices", "free_names", "let", "split_words", "store", "text_key",
]

# A word is a run of anything but ASCII white space.
WORD_BREAK = "[\\x20\\x09-\\x0D]+"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; other letters keep their case."""
    return F.translate(text, UPPER, LOWER)


def split_words(text: Column, word_break: str = WORD_BREAK) -> Column:
    """The words of a text as an array; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), word_break), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times inside ``body``."""
    return F.transform(F.array(value), body)[0]


def text_key(text: Column) -> Column:
    """A 128-bit key of a text (null counts as empty): equal texts have equal keys."""
    text = F.coalesce(text, F.lit(""))
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))


def byte_slices(text: bytes, size: int = 2 << 20) -> Iterator[bytes]:
    """A text in slices of about ``size`` bytes, cut at spaces, so that the words of a long one don't pile up."""
    start = 0
    while start < len(text):
        end = text.find(b" ", start + size)
        end = len(text) if end < 0 else end
        yield text[start:end]
        start = end


def free_names(df: DataFrame, *names: str) -> list[str]:
    """The names, with underscores appended until no column of ``df`` has them."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        out.append(name)
    return out


def broadcast_if_small(stored: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """Mark a stored table for broadcasting if it has at most ``rows`` short rows; else joins shuffle."""
    return F.broadcast(stored) if stored.count() <= rows else stored
