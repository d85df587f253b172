"""Token counts for a piece vocabulary, without making the tokens.

Byte-pair merging starts from single characters and merges the adjacent pair of the best
rank until none is left.  Each merge removes one symbol, so the count is the number of
first symbols minus the number of merges.
"""

from __future__ import annotations

import heapq
import os
import re
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.sources.tables import read_table

SPACE = "▁"  # stands for a space in piece vocabularies
REMEMBERED = 500_000  # words whose counts a task keeps at a time; forgotten ones are counted again


class PieceCounter:
    """Counts the pieces of texts for one vocabulary file."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.vocabulary = v = SentencePieceProcessor(model_file=path)
        ids = [i for i in range(v.get_piece_size()) if not (v.is_control(i) or v.is_unknown(i) or v.is_byte(i))]
        self.ranks = {v.id_to_piece(i): -v.get_score(i) for i in ids}
        self.by_bytes = any(v.is_byte(i) for i in range(v.get_piece_size()))
        longer = [p for p in self.ranks if len(p) > 1]
        # Words can be counted one by one if no piece goes on into the next word's space, or over a line break.
        apart = not any(re.search(f"[^{SPACE}]{SPACE}|\n", p) for p in longer)
        self.words = re.compile(f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n" if apart else r"(?s).+")
        self.single = {p for p in self.ranks if len(p) == 1}
        self.joined = {p[i : i + 2] for p in longer for i in range(len(p) - 1)}
        self.known: dict[str, int] = {}

    def first_symbols(self, word: str) -> int:
        """Characters; one that the vocabulary lacks stands as its bytes."""
        if not self.by_bytes or self.single.issuperset(word):
            return len(word)
        return sum(1 if c in self.single else len(c.encode("utf-8", "surrogatepass")) for c in word)

    def merges(self, word: str) -> int:
        """How often an adjacent pair merges: the lowest rank first, the leftmost of equal ones."""
        ranks, symbols, end = self.ranks, list(word), len(word)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [(ranks[pair], i, pair) for i in range(end - 1) if (pair := word[i : i + 2]) in ranks]
        heapq.heapify(heap)
        merged = 0
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if not symbols[i] or j >= end or symbols[i] + symbols[j] != pair:
                continue  # one side has merged since
            merged += 1
            symbols[i], symbols[j] = pair, ""
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if (longer := pair + symbols[k]) in ranks:
                    heapq.heappush(heap, (ranks[longer], i, longer))
            if (h := before[i]) >= 0 and (longer := symbols[h] + pair) in ranks:
                heapq.heappush(heap, (ranks[longer], h, longer))
        return merged

    def count_word(self, word: str) -> int:
        n = self.known.get(word)
        if n is None:
            if len(word) > 1 and word[-2:] not in self.joined:  # as in "end.": no piece holds both characters
                n = self.count_word(word[:-1]) + self.first_symbols(word[-1]) if len(word) <= 64 else None
            if n is None:
                n = self.first_symbols(word) - self.merges(word)
            if len(word) <= 64:
                if len(self.known) >= REMEMBERED:
                    self.known.clear()
                self.known[word] = n
        return n

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        known, count = self.known.get, self.count_word
        return sum(known(word) or count(word) for word in self.words.findall(self.vocabulary.normalize(text)))


@lru_cache(maxsize=2)
def _counter(path: str) -> PieceCounter:
    return PieceCounter(path)


def n_tokens(text: Column, vocabulary: str) -> Column:
    """The number of tokens of a text (null or empty: 0) for the vocabulary file at ``vocabulary``.

    The file must lie at that path on every machine.  No begin or end token is counted, and
    strings that look like special tokens are ordinary text.
    """

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counter = _counter(vocabulary)
        return pd.Series([counter.count(t) for t in texts], dtype="int64")

    return count(text)


def token_counts(docs: DataFrame, vocabulary: str, limit: int = 4096, text: str = "text") -> DataFrame:
    """The columns of ``docs`` but ``text``, with ``n_bytes``, ``n_tokens`` and ``over_limit``."""
    rest = [docs[c] for c in docs.columns if c != text and c not in ("n_bytes", "n_tokens", "over_limit")]
    counted = docs.select(*rest, F.octet_length(F.coalesce(docs[text], F.lit(""))).cast("long").alias("n_bytes"), n_tokens(docs[text], vocabulary).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts_job(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token count of every document and whether it exceeds a context of 4,096 tokens."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts(read_table(spark, folder, "documents").select("doc_id", "text"), vocabulary)
