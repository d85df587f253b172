"""Finding and removing benchmark passages in training text.

A benchmark item is cut into windows of ten consecutive words.  A document needs no look at
all of its own windows: any ten words contain a six-word run that starts at a multiple of
five, so only every fifth position is looked up in the set of the benchmark's six-word runs.
Around each hit, the full windows are verified word by word, each word by its 64-bit hash.
Short items are one window of their own length and are looked up likewise.

The benchmark's runs and windows are broadcast if their counted rows allow it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.llm.common import ascii_lower, broadcast_if_small, free_names, split_words, store, text_key
from flowlab.sources.tables import read_table

# Words are runs of ASCII letters, digits and all characters beyond ASCII.
NOT_WORD = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"


def _words(text: Column) -> Column:
    return split_words(ascii_lower(text), NOT_WORD)


def _hashed_words(text: Column) -> Column:
    return F.transform(_words(text), lambda w: F.xxhash64(w))


def _starts(first: int, count: Column, step: int = 1) -> Column:
    """first, first + step, ... up to ``count``; none if that is less than ``first``."""
    none = F.array().cast("array<int>")
    return F.when(count >= first, F.sequence(F.lit(first), F.greatest(count, F.lit(first)), F.lit(step))).otherwise(none)


def benchmark_windows(benchmark: DataFrame, size: int = 10, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """(length, words, items): each window as word hashes, with the ids of its items as strings."""
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), _hashed_words(F.col(text)).alias("w"))
    items = items.filter(F.size("w") > 0).withColumn("length", F.least(F.size("w"), F.lit(size)))
    cut = F.transform(_starts(1, F.size("w") - F.col("length") + 1), lambda i: F.slice("w", i, F.col("length")))
    windows = items.select("item", "length", F.explode(cut).alias("words"))
    return windows.groupBy("length", "words").agg(F.collect_set("item").alias("items"))


def find_passages(docs: DataFrame, benchmark: DataFrame, size: int = 10, text: str = "text") -> DataFrame:
    """(key, n_hit, items) for each distinct text that holds a benchmark window.

    ``key`` is the text's ``text_key``, ``n_hit`` the number of its words inside windows and
    ``items`` the sorted ids of the items found.
    """
    windows = store(benchmark_windows(benchmark, size), "benchmark-windows")
    hashed = docs.select(text_key(docs[text]).alias("key"), _hashed_words(docs[text]).alias("w"))
    found = []
    for (length,) in windows.select("length").distinct().collect():  # at most ``size`` lengths
        own = windows.filter(F.col("length") == length)
        run = length // 2 + 1
        step = length - run + 1
        runs = own.select(F.explode(F.transform(_starts(1, F.lit(step)), lambda i: F.xxhash64(F.slice("words", i, run)))).alias("run"))
        runs = store(runs.distinct(), "benchmark-runs")
        # Each looked-up run goes with the words that any window around it can have.
        probes = F.transform(
            _starts(1, F.size("w") - run + 1, step),
            lambda i: F.struct(
                F.xxhash64(F.slice("w", i, run)).alias("run"),
                F.greatest(i - (step - 1), F.lit(1)).alias("at"),
                F.slice("w", F.greatest(i - (step - 1), F.lit(1)), F.least(i, F.lit(step)) + (length - 1)).alias("near"),
            ),
        )
        hits = hashed.select("key", F.explode(probes).alias("p")).select("key", "p.*")
        hits = hits.join(broadcast_if_small(runs), "run", "left_semi")
        around = F.transform(
            _starts(1, F.size("near") - (length - 1)),
            lambda i: F.struct((F.col("at") + i - 1).alias("start"), F.slice("near", i, length).alias("words")),
        )
        verified = hits.select("key", F.explode(around).alias("x")).select("key", "x.*")
        verified = verified.join(broadcast_if_small(own), "words")
        found.append(verified.select("key", F.struct("start", (F.col("start") + length).alias("end")).alias("span"), "items"))
    if not found:
        return hashed.select("key", F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items")).limit(0)
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    # Copies of a text have the same key and spans, so they collapse here.
    spans = every.groupBy("key", "span").agg(F.flatten(F.collect_set("items")).alias("items"))
    n_hit = F.aggregate(
        F.array_sort(F.collect_set("span")),
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda a, s: F.struct(
            F.greatest(a["end"], s["end"]).alias("end"),
            (a["n"] + F.greatest(s["end"] - F.greatest(a["end"], s["start"]), F.lit(0))).alias("n"),
        ),
        lambda a: a["n"],
    )
    items = F.array_sort(F.array_distinct(F.flatten(F.collect_set("items"))))
    return spans.groupBy("key").agg(n_hit.alias("n_hit"), items.alias("items"))


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = 10, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How much of each document lies inside benchmark windows.

    One row per document: ``doc_id``, ``n_words``, ``n_hit``, ``items`` (sorted ids) and
    ``contaminated``.  A null or empty text has no words; an item without words matches nothing.
    """
    found = find_passages(docs, benchmark, size, text)
    counted = docs.select(docs[doc_id].alias("doc_id"), text_key(docs[text]).alias("key"), F.size(_words(docs[text])).cast("long").alias("n_words"))
    return counted.join(found, "key", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = 10, text: str = "text") -> DataFrame:
    """The rows of ``docs`` without any benchmark window, unchanged."""
    (key,) = free_names(docs, "key")
    found = store(find_passages(docs, benchmark, size, text).select("key"), "contaminated")
    found = broadcast_if_small(found.withColumnRenamed("key", key))
    return docs.withColumn(key, text_key(docs[text])).join(found, key, "left_anti").select(*docs.columns)


def contamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
