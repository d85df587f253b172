"""Phrases whose words belong together, mined from partitions of the corpus (SON).

Documents are dealt to a fixed number of shards.  A phrase that occurs ``least`` times in all
occurs ``least / SHARDS`` times in one of them, so the phrases that reach this lower bound in
some shard are all that can be frequent.  A phrase's counts from every shard meet in one
partition, where the locally frequent ones are united and counted exactly, without a second
reading of the texts.

Tasks count the phrases of whole chunks of text and hand on one row per phrase, so frequent
phrases cost no more than rare ones.  Longer phrases are counted only where all their parts can
be frequent.  A bitmap of fixed size answers that: what it lets through wrongly is extra work,
never a wrong result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlab.llm.common import byte_slices, store
from flowlab.sources.tables import read_table

SHARDS = 10
CHUNK = 10 << 20  # bytes of text that a task counts at a time
SLOTS = 1 << 26  # bits that tell which phrases can be frequent

# A-Z become a-z.  Punctuation and line breaks end a piece; phrases don't cross them.
BREAK = b"\xff"  # never part of a text in UTF-8
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + 10 * BREAK)


class _Chunk:
    """The texts of one language as word numbers; 0 stands between pieces."""

    def __init__(self):
        self.words, self.ids = {BREAK: 0}, [np.zeros(1, np.int32)]

    def add(self, text: bytes) -> None:
        for part in byte_slices(text.translate(_PLAIN) + BREAK):
            found = part.replace(BREAK, b" \xff ").split()
            for word in set(found).difference(self.words):
                self.words[word] = len(self.words)
            self.ids.append(np.fromiter(map(self.words.__getitem__, found), np.int32, len(found)))

    def phrases(self, sizes: range, possible: Callable) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """(phrases, how often they occur) of each size whose shorter parts are possible."""
        ids, words = np.concatenate(self.ids), pa.array(self.words, pa.binary())
        texts, at = words, ids  # the phrase that starts at each word, as a number; 0 is none
        for size in range(1, sizes.stop):
            if size == 1:
                counts = np.bincount(ids, minlength=len(words))[1:]
            else:
                whole = (at[:-1] > 0) & (at[1:] > 0)
                code = at[:-1][whole].astype(np.int64) * len(words) + ids[size - 1 :][whole]
                codes, number, counts = np.unique(code, return_inverse=True, return_counts=True)
                joined = pc.binary_join_element_wise(texts.take(codes // len(words)), words.take(codes % len(words)), b" ")
                texts, at = pa.concat_arrays([words[:1], joined]), np.zeros(len(whole), np.int32)
                at[whole] = number + 1
                del code, codes, number
            if size in sizes:
                yield texts[1:], counts
            else:
                at = np.where(np.append(False, possible(texts[1:]))[at], at, 0)


def _hashes(lang: str, phrases: pa.Array) -> np.ndarray:
    """Spark's xxhash64(lang, phrase), as slots."""
    seed, digest = xxhash.xxh64_intdigest(lang.encode(), 42), xxhash.xxh64_intdigest
    return np.fromiter((digest(p, seed) for p in phrases.to_pylist()), np.uint64, len(phrases)) % SLOTS


def _bitmap(phrases: DataFrame) -> np.ndarray:
    """Which slots have a phrase; 8 MB, however many phrases there are."""
    slot = F.pmod(F.xxhash64("lang", "phrase"), F.lit(SLOTS)) + 1
    parts = phrases.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)))
    bits = np.zeros((SLOTS // 8 // 4096, 4096), np.uint8)
    for part, own in parts.collect():
        bits[part - 1] = np.frombuffer(own, np.uint8)
    return bits.ravel()


def _count(texts: DataFrame, sizes: range, least: int, known: DataFrame | None = None) -> DataFrame:
    """(lang, phrase, n) of the phrases of these sizes that occur ``least`` times.  An empty phrase has the number of words."""
    bits = None if known is None else _bitmap(known)

    def mine(batches):
        shard, chunks, held = TaskContext.get().partitionId() % SHARDS, {}, 0

        def counted():
            for lang, chunk in chunks.items():

                def possible(phrases):
                    slots = _hashes(lang, phrases)
                    return bits[slots >> 3] >> (slots & 7).astype(np.uint8) & 1 > 0

                for phrases, counts in chunk.phrases(sizes, possible):
                    if 1 in sizes:
                        phrases, counts = pa.concat_arrays([phrases, pa.array([b""])]), np.append(counts, counts.sum())
                    for k in range(0, len(phrases), 1 << 17):
                        own = phrases[k : k + (1 << 17)].cast(pa.string())
                        columns = [pa.repeat(lang, len(own)), own, pa.repeat(pa.scalar(shard, pa.int32()), len(own)), pa.array(counts[k : k + len(own)], pa.int64())]
                        yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "shard", "n"])

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                text = text.as_py()
                chunks.setdefault(lang, _Chunk()).add(text)
                held += len(text)
                if held >= CHUNK:
                    yield from counted()
                    chunks, held = {}, 0
        yield from counted()

    mined = texts.mapInArrow(mine, "lang string, phrase string, shard int, n long").repartition("lang", "phrase")
    local = mined.groupBy("lang", "phrase", "shard").agg(F.sum("n").alias("n"))
    exact = local.groupBy("lang", "phrase").agg(F.sum("n").alias("n"), F.max("n").alias("most"))
    return exact.filter((F.col("most") >= -(-least // SHARDS)) & (F.col("n") >= least)).select("lang", "phrase", "n")


def frequent_phrases(docs: DataFrame, least: int = 30, longest: int = 4, lang: str = "lang", text: str = "text") -> DataFrame:
    """(lang, phrase, size, n): every phrase of 1 to ``longest`` words that occurs ``least`` times or more in its language.

    Overlapping occurrences count.  A-Z are lower-cased; words are separated by spaces and tabs, and
    phrases end at punctuation and line breaks.  Texts without a language are taken as ``und``, null texts as empty.
    The row of size 0 has the number of all words, if that reaches ``least``.
    """
    texts = docs.select(F.coalesce(docs[lang], F.lit("und")).alias("lang"), F.coalesce(docs[text], F.lit("")).cast("binary").alias("text"))
    found = store(_count(texts, range(1, 2), least), "words")
    for sizes in (range(2, 3), range(3, longest + 1)):
        if sizes and longest >= sizes.start:
            found = found.union(store(_count(texts, sizes, least, found), "phrases"))
    size = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    return found.select("lang", "phrase", size.alias("size"), "n")


def _part(first: Column, size: Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, size), " ")


def collocations(
    docs: DataFrame, least: int = 30, longest: int = 4, top: int = 2000, absorbed: int = 80, lang: str = "lang", text: str = "text"
) -> DataFrame:
    """The ``top`` phrases of each language by how seldom their parts occur without each other.

    A phrase of 2 to ``longest`` words that occurs a times is cut where its parts, which occur l and r
    times, give the lowest score 2,000,000 a / (l + r), rounded down; the first such cut counts.
    A phrase is left out if a longer frequent one holds it and occurs at least ``absorbed`` percent as often.
    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score.  See ``frequent_phrases``
    for nulls; an empty table gives no rows.
    """
    counts = frequent_phrases(docs, least, longest, lang, text)
    phrases = counts.filter("size > 1").withColumnRenamed("n", "a")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(F.lit(1), F.col("k")).alias("left"), _part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    for part, n in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(n)), ["lang", part])
    score = F.expr("cast(2000000 * cast(a as decimal(25)) div (l + r) as long)").alias("score")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))

    inner = F.explode(F.sequence(F.lit(2), F.col("size") - 1))
    held = phrases.filter("size > 2").withColumn("width", inner)
    held = held.withColumn("first", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("width") + 1)))
    held = held.select("lang", _part(F.col("first"), F.col("width")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    often = F.col("longer").cast("decimal(25)") * 100 >= F.col("a").cast("decimal(25)") * absorbed
    kept = scored.join(held, ["lang", "phrase"], "left").filter(~F.coalesce(often, F.lit(False)))

    # A language may hold most phrases: the best of each part of it come first.
    order = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).filter(F.col("rank") <= top)
    kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= top)
    words = counts.filter("size = 0").select("lang", "n")
    return kept.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations_job(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of each language in the documents."""
    return collocations(read_table(spark, folder, "documents"))
