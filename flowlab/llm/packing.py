"""Packing tokenised documents into fixed-length sequences by minimum bin slack.

A sequence is filled by starting from the longest piece left and searching, with a bitset of
reachable sums, for the fullest combination of the lengths available.  That combination is
then removed, as often as the pieces last.  Pieces of one length are interchangeable, so the
search needs only how many pieces there are of each length: a table of at most ``size``
numbers, however large the corpus.  Spark tokenises the documents, numbers the pieces of each
length and places them by the resulting plan.
"""

from __future__ import annotations

import os
import re
import zlib
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlab.llm.common import store
from flowlab.sources.tables import read_table

REMEMBERED = 700_000  # words whose ids a task keeps at a time
# Python's str.split() takes these for white space; the vocabulary doesn't.
SEPARATORS = re.compile("[\x1c-\x1f]")


# Byte-level vocabularies write each byte as a printable character: itself, or one from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTES_AS_TEXT = {b: b for b in _PRINTABLE} | {
    b: 256 + k for k, b in enumerate(b for b in range(256) if b not in _PRINTABLE)
}


class WordEncoder:
    """Token ids of whole texts, as little-endian 32-bit numbers, word by word.

    For vocabularies that lower-case, drop white space and keep runs of letters apart from other
    characters.  Such a run goes straight to the merge model; everything else, and letters that
    need normalising, takes the whole tokenizer.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        self.known: dict[str, bytes] = {}

    def encode_word(self, word: str) -> bytes:
        ids = self.known.get(word)
        if ids is not None:
            return ids
        stem = word.rstrip(".,")
        if stem != word and stem.isalpha():
            ids = self.encode_word(stem) + self.encode_word(word[len(stem) :])
        elif (lower := word.lower()) != word and word.isalpha() and lower.isalpha() and "\u03a3" not in word and is_normalized("NFC", word):
            ids = self.encode_word(lower)
        elif word == lower and word.isalpha() and is_normalized("NFC", word):
            tokens = self.merge(word.encode().decode("latin-1").translate(BYTES_AS_TEXT))
            ids = np.array([t.id for t in tokens], "<u4").tobytes()
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        if len(word) <= 64:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        text = text or ""
        words = re.split("[ \t\n\r\f\v]+", text) if SEPARATORS.search(text) else text.split()
        known, encode = self.known.get, self.encode_word
        return b"".join([known(w) or encode(w) for w in words])


@lru_cache(maxsize=2)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def pieces(docs: DataFrame, vocabulary: str, size: int, end: int = 0, text: str = "text", keep_ids: bool = True) -> DataFrame:
    """Each document's ids followed by ``end``, cut every ``size`` ids: one row per piece.

    ``task`` and ``nth`` number the pieces of one length: ``nth`` counts from 0 within a task.
    """
    rest = [c for c in docs.columns if c != text]

    def cut(batches):
        encoder, task, seen = _encoder(vocabulary), TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        for batch in batches:
            rows, out = [], []
            for row, t in enumerate(batch[text]):
                ids = encoder.encode(t) + end.to_bytes(4, "little")
                for start in range(0, len(ids), 4 * size):
                    own = ids[start : start + 4 * size]
                    length = len(own) // 4
                    rows.append(row)
                    out.append((start // (4 * size), start // 4, length, zlib.crc32(own), own if keep_ids else None, task, seen[length]))
                    seen[length] += 1
            made = pd.DataFrame(out, columns=["piece", "start", "length", "ids_crc32", "ids", "task", "nth"])
            yield pd.concat([batch[rest].iloc[rows].reset_index(drop=True), made], axis=1)

    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in rest]
    schema = ", ".join([*kinds, "piece int, start long, length long, ids_crc32 long, ids binary, task int, nth long"])
    return docs.mapInPandas(cut, schema)


def fullest(counts: dict[int, int], size: int) -> list[int]:
    """Lengths, longest first, that fill a sequence best; the longest length left is always used."""
    longest = max(counts)
    want = size - longest
    reach, steps = 1, []
    for length in sorted((x for x in counts if x <= want), reverse=True):
        left, times = min(counts[length] - (length == longest), want // length), 1
        while left > 0:
            times = min(times, left)
            steps.append((length, times, reach))
            reach |= (reach << length * times) & ((1 << want + 1) - 1)
            left, times = left - times, 2 * times
        if reach >> want & 1:
            break
    at, chosen = reach.bit_length() - 1, [longest]
    for length, times, before in reversed(steps):
        if not before >> at & 1:
            at -= length * times
            chosen += [length] * times
    return sorted(chosen, reverse=True)


def plan(counts: dict[int, int], size: int) -> pd.DataFrame:
    """Where the pieces of each length go.

    A row covers the pieces of ``length`` numbered from ``first``: ``uses`` of them go to each
    sequence from ``sequence`` on, at the places in ``offsets``.
    """
    left, placed, sequence, rows = dict(counts), dict.fromkeys(counts, 0), 0, []
    while left:
        chosen = fullest(left, size)
        uses: dict[int, list[int]] = {}
        at = 0
        for length in chosen:
            uses.setdefault(length, []).append(at)
            at += length
        times = min(left[length] // len(offsets) for length, offsets in uses.items())
        for length, offsets in uses.items():
            rows.append((length, placed[length], len(offsets), sequence, offsets))
            placed[length] += times * len(offsets)
            left[length] -= times * len(offsets)
            if not left[length]:
                del left[length]
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "uses", "sequence", "offsets"]).sort_values(["length", "first"])


def pack(docs: DataFrame, vocabulary: str, size: int = 2048, end: int = 0, text: str = "text", keep_ids: bool = True) -> DataFrame:
    """Pack all documents into as few sequences of at most ``size`` tokens as the search finds.

    A row for each piece: the columns of ``docs`` but ``text``, then ``piece``, ``start``,
    ``length``, ``ids_crc32``, ``ids`` (little-endian 32-bit numbers), ``sequence_id`` and
    ``offset``.  Pieces fill a sequence from offset 0 without gaps.  Only documents longer than
    ``size`` are cut.  A null or empty text is a single ``end``; an empty table gives no rows.
    The results replace columns of ``docs`` that have their names.
    """
    out = ["piece", "start", "length", "ids_crc32", *(["ids"] if keep_ids else [])]
    rest = [c for c in docs.columns if c != text and c.lower() not in {*out, "sequence_id", "offset"}]
    own = {c: f"own_{i}" for i, c in enumerate(rest)}  # no other column has such a name on the way
    docs = docs.select(docs[text].alias("text"), *[docs[c].alias(name) for c, name in own.items()])
    cut = store(pieces(docs, vocabulary, size, end, "text", keep_ids), "pieces")
    totals = store(cut.groupBy("task", "length").agg(F.count("*").alias("n")), "piece-counts")
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    skipped = totals.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("skipped"))
    counts = dict(totals.groupBy("length").agg(F.sum("n")).collect())  # at most ``size`` rows
    table = docs.sparkSession.sparkContext.broadcast(plan(counts, size))  # a few rows for each length

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        t = table.value
        keys = t["length"].to_numpy() * (1 << 48) + t["first"].to_numpy()
        rows = np.searchsorted(keys, length.to_numpy() * (1 << 48) + number.to_numpy(), side="right") - 1
        since, uses = number.to_numpy() - t["first"].to_numpy()[rows], t["uses"].to_numpy()[rows]
        offsets = t["offsets"].to_numpy()
        return pd.DataFrame(
            {
                "sequence_id": t["sequence"].to_numpy()[rows] + since // uses,
                "offset": [offsets[r][k] for r, k in zip(rows, since % uses)],
            }
        )

    placed = cut.join(skipped, ["task", "length"]).withColumn("at", place("length", F.col("nth") + F.col("skipped")))
    return placed.select(*[F.col(name).alias(c) for c, name in own.items()], *out, "at.sequence_id", "at.offset")


def packed_documents_job(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2,048 tokens."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(read_table(spark, folder, "documents").select("doc_id", "text"), vocabulary, keep_ids=False)
