"""Ranked lexical search over all documents, for many queries at once, by bags of words.

Only words of the queries matter for a score, together with the document's length.  Documents with
the same counts of query words and the same length class are therefore one class: their bags are
hashed, compared in full, and scored once.  The members of a class are then listed by their ids.

Queries are taken in blocks of bounded text.  Tasks hold the words of one block; documents stay
distributed, and each task hands on its best classes for each query only.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlab.llm.common import byte_slices, store
from flowlab.sources.tables import read_table

BLOCK = 4 << 20  # bytes of query text that are searched for at a time
CELLS = 1 << 22  # scores that a task holds at a time
NO_ID = (1 << 63) - 1  # rows without an id come last among equals

# Words are runs of ASCII letters, digits and all characters beyond ASCII; A-Z become a-z.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def _bags(docs: DataFrame, words: dict[bytes, int]) -> DataFrame:
    """(id, length, bag) of each document with words; the bag holds pairs of word number and count, by number."""

    def count(batches):
        for batch in batches:
            lengths, bags = [], []
            for text in batch["text"]:
                length, seen = 0, Counter()
                for part in byte_slices((text.as_py() or b"").translate(_PLAIN)):
                    found = part.split()
                    length += len(found)
                    seen.update(map(words.get, found))
                seen.pop(None, None)
                lengths.append(length)
                bags.append(np.array(sorted(seen.items()), "<i4").tobytes())
            columns = [batch["id"], pa.array(lengths, pa.int64()), pa.array(bags, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "length", "bag"])

    return docs.mapInArrow(count, "id long, length long, bag binary").filter("length > 0")


def _pairs(bags: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(bags), "<i4").reshape(-1, 2)


def _documents_with(bags: DataFrame, words: int) -> np.ndarray:
    """How many documents hold each word."""

    def count(batches):
        total = np.zeros(words, np.int64)
        for batch in batches:
            total += np.bincount(_pairs(batch["bag"])[:, 0], minlength=words)
        held = np.flatnonzero(total)
        yield pd.DataFrame({"word": held, "n": total[held]})

    out = np.zeros(words, np.int64)
    for word, n in bags.select("bag").mapInPandas(count, "word int, n long").groupBy("word").agg(F.sum("n")).collect():
        out[word] = n
    return out


class Scorer:
    """Scores of bags for a block of queries, and the best ones seen so far."""

    def __init__(self, queries: list[Counter], weights: np.ndarray, top: int):
        entries = sorted((word, q, n) for q, counts in enumerate(queries) for word, n in counts.items())
        self.word, self.query, self.times = np.array(entries, np.int64).reshape(-1, 3).T
        self.begin = np.searchsorted(self.word, np.arange(len(weights) + 1))
        self.queries, self.weights, self.top = len(queries), weights, top
        self.best = pd.DataFrame({"query": [], "score": [], "first": [], "ids": []}).astype({"query": int, "score": int, "first": int, "ids": object})
        self.least = np.ones(len(queries), np.int64)

    def scores(self, bags: pd.Series, norm: np.ndarray) -> np.ndarray:
        """One row per bag, one column per query."""
        pairs = _pairs(bags).astype(np.int64)
        row, word, tf = np.repeat(np.arange(len(bags)), [len(b) // 8 for b in bags]), pairs[:, 0], pairs[:, 1]
        value = self.weights[word] * (1_000_000_000 * tf // (1000 * tf + 12 * norm[row]))
        often = np.diff(self.begin)[word]  # queries that have the word
        at = np.arange(often.sum()) - np.repeat(np.cumsum(often) - often, often) + np.repeat(self.begin[word], often)
        out = np.zeros(len(bags) * self.queries, np.int64)
        np.add.at(out, np.repeat(row, often) * self.queries + self.query[at], np.repeat(value, often) * self.times[at])
        return out.reshape(-1, self.queries)

    def add(self, classes: pd.DataFrame) -> None:
        step = max(1, CELLS // self.queries)
        for k in range(0, len(classes), step):
            own = classes.iloc[k : k + step]
            scores = self.scores(own["bag"], own["norm"].to_numpy())
            row, query = np.nonzero(scores >= self.least)
            found = pd.DataFrame({"query": query, "score": scores[row, query], "first": own["first"].to_numpy()[row], "ids": own["ids"].to_numpy()[row]})
            every = pd.concat([self.best, found]) if len(self.best) else found
            every = every.sort_values(["query", "score", "first"], ascending=[True, False, True])
            self.best = every[every.groupby("query").cumcount() < self.top]
            last = self.best.groupby("query")["score"].agg(["size", "min"]).query("size == @self.top")["min"]
            self.least[last.index] = last


def _search(docs: DataFrame, block: DataFrame, top: int) -> DataFrame:
    """(number, id, score): at least the ``top`` documents of each query of a block (number, text)."""
    queries = [(number, Counter((text or "").encode().translate(_PLAIN).split())) for number, text in block.collect()]
    words = {w: k for k, w in enumerate(sorted({w for _, counts in queries for w in counts}))}
    if not words:
        return block.selectExpr("number", "0L id", "0L score").limit(0)
    numbers, queries = [n for n, _ in queries], [Counter({words[w]: n for w, n in counts.items()}) for _, counts in queries]

    bags = store(_bags(docs, words), "bags")
    n_docs, n_words = bags.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(1))).first()
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in _documents_with(bags, len(words)).tolist()], np.int64)
    norm = F.expr(f"75 + (25 * cast(length as decimal(19)) * {n_docs}) div {n_words}").cast("long")

    # The hash goes first, so that whole bags are compared only where it is equal.
    kind = ["hash", "norm", "bag"]
    classed = bags.filter(F.length("bag") > 0).select("id", norm.alias("norm"), "bag").withColumn("hash", F.xxhash64("norm", "bag"))
    by_id = F.row_number().over(Window.partitionBy(*kind).orderBy("id"))
    members = classed.withColumn("nth", by_id).filter(F.col("nth") <= top)
    classes = members.groupBy(*kind).agg(F.array_sort(F.collect_list("id")).alias("ids"))  # ``top`` ids at most

    def best(batches):
        scorer = Scorer(queries, weights, top)
        for batch in batches:
            scorer.add(batch)
        found = scorer.best
        yield pd.DataFrame({"number": [numbers[q] for q in found["query"]], "ids": found["ids"], "score": found["score"]})

    found = classes.select("norm", "bag", F.col("ids")[0].alias("first"), "ids").mapInPandas(best, "number long, ids array<long>, score long")
    return found.select("number", F.explode("ids").alias("id"), "score")


def search(
    docs: DataFrame, queries: DataFrame, top: int = 20, doc_id: str = "doc_id", text: str = "text", query_id: str = "item_id", query: str = "text"
) -> DataFrame:
    """The ``top`` documents of each query: its id, ``rank`` from 1, ``doc_id`` and ``score``, which is above 0.

    A query word counts as often as the query has it.  It weighs more the fewer documents hold it, and more
    occurrences in a document add less and less, the slower the longer the document is.  Equal scores
    go by ascending ``doc_id``, a whole number; rows without one come last.  Null texts have no
    words and are never found.  Equal rows of ``queries`` are one query; different texts under one id are ranked apart.
    """
    keyed = docs.select(F.coalesce(docs[doc_id].cast("long"), F.lit(NO_ID)).alias("id"), docs[text].cast("binary").alias("text"))
    asked = queries.select(queries[query_id].alias("item"), queries[query].alias("text")).distinct()
    asked = store(asked.withColumn("number", F.monotonically_increasing_id()), "queries")
    blocks = 1 + (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK
    found = None
    for k in range(blocks):
        own = asked.filter(F.pmod(F.xxhash64("number"), F.lit(blocks)) == k).select("number", "text")
        part = _search(keyed, own, top)
        found = part if found is None else found.union(part)
    order = Window.partitionBy("number").orderBy(F.desc("score"), F.asc("id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.join(asked.select("number", "item"), "number").select(
        F.col("item").alias(query_id), "rank", F.nullif("id", F.lit(NO_ID)).alias("doc_id"), "score"
    )


def benchmark_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """The documents closest to each benchmark item."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
