"""Scoring texts with a context-tree weighting model of the corpus.

A byte is eight binary decisions.  For each decision and each context of up to ``DEPTH``
preceding bytes, the Krichevsky-Trofimov rule estimates the next bit from its counts in the
training texts.  Weighting mixes the estimates of all depths: a context's own estimate and
the product of its longer contexts' are each believed as far as they explained the training
texts.  The sum of the log probabilities is the code length.

Every context of the training texts counts, however rare it is.  The model is a table: tasks weigh all
contexts that end in the same three bytes, the few shorter ones are weighed after them, and the texts
are joined with the scores of what occurs in them.  Grams travel in slices, as sorted and compressed
arrays: a row for each batch of texts and slice, not one for each gram.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.llm.common import ascii_lower, split_words, store
from flowlab.sources.tables import read_table

DEPTH = 5
TOP = 2  # contexts of at most so many bytes go to every task: 65,793 at most, each with up to 255 beginnings of a byte
SLICE = 1 << 22  # characters of all texts for each slice of grams, so no slice has many more different grams
COMMON = 1e-6  # share of all tokens from which a word's count is sent to every task: at most a million words
CHUNK = 1 << 22  # bytes that are held as numbers at a time
BATCH = 1 << 24  # characters of texts that are looked up together


def grams(text: bytes, depth: int = DEPTH, before: bytes = b"") -> np.ndarray:
    """For each byte of a text, it (lowest 8 bits) and the ``depth`` bytes before it; zeros come first of all."""
    data = np.frombuffer((bytes(depth) + before)[-depth:] + text, np.uint8)
    out = np.zeros(len(text), np.int64)
    for k in range(depth + 1):
        out |= data[depth - k : len(data) - k].astype(np.int64) << 8 * k
    return out


def text_grams(text: str | None, depth: int = DEPTH):
    """The grams of a text, at most CHUNK at a time."""
    data = (text or "").encode("utf-8", "surrogatepass")
    for k in range(0, len(data), CHUNK):
        yield grams(data[k : k + CHUNK], depth, data[max(0, k - depth) : k])


def in_batches(frames):
    """Number the texts of a task by batches of about BATCH characters."""
    first, read = TaskContext.get().partitionId() << 32, 0
    for frame in frames:
        ends = read + np.cumsum([len(t or "") for t in frame["text"]], dtype=np.int64)
        read = int(ends[-1]) if len(ends) else read
        yield frame.assign(batch=first + ends // BATCH)


def turned(found: np.ndarray, depth: int = DEPTH) -> np.ndarray:
    """Grams with the bytes of their contexts in reverse order; turned twice, they are as before.

    Sorted this way, neighbours share the bytes next to the last one, and differ little.
    """
    out = found & 255
    for k in range(1, depth + 1):
        out |= (found >> 8 * k & 255) << 8 * (depth + 1 - k)
    return out


def pack_numbers(values: np.ndarray) -> bytes:
    """An array of numbers, compressed: all their first bytes, then all their second ones, and so on."""
    return zstandard.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), 1)


def unpack_numbers(data: bytes, kind: type = np.int64) -> np.ndarray:
    columns = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(columns.T).view(kind)[:, 0]


def pack_sorted(values: np.ndarray) -> bytes:
    return pack_numbers(np.diff(values, prepend=0))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack_numbers(data))


def add_up(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """One sorted list of different keys with the sums of their counts."""
    keys, back = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(back, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)


def in_slices(found: np.ndarray, n: np.ndarray, slices: int, depth: int = DEPTH) -> pd.DataFrame:
    """(slice, grams, n): grams whose contexts end in the same TOP + 1 bytes lie in the same slice."""
    ending = found >> 8 & (1 << 8 * (TOP + 1)) - 1
    part, near = (ending * 0x9E3779B1 >> 8 & 0xFFFFFFFF) % slices, turned(found, depth)
    order = np.lexsort((near, part))
    part, near, n = part[order], near[order], n[order]
    ends = [*np.flatnonzero(np.diff(part)) + 1, len(part)]
    rows = [(part[i], pack_sorted(near[i:j]), pack_numbers(n[i:j])) for i, j in zip([0, *ends], ends)]
    return pd.DataFrame(rows, columns=["slice", "grams", "n"])


def count_grams(frames, slices: int, depth: int = DEPTH):
    """The different grams of each batch in slices, with their counts in texts that are learned from."""
    for frame in frames:
        for batch, texts in frame.groupby("batch"):
            parts = []
            for held_out, own in texts.groupby("held_out"):
                waiting, held = [], 0
                for found in (g for text in own["text"] for g in text_grams(text, depth)):
                    waiting.append(found)
                    held += len(found)
                    if held >= CHUNK:
                        keys, n = np.unique(np.concatenate(waiting), return_counts=True)
                        parts.append((keys, n * (not held_out)))
                        waiting, held = [], 0
                if held:
                    keys, n = np.unique(np.concatenate(waiting), return_counts=True)
                    parts.append((keys, n * (not held_out)))
            if parts:
                yield in_slices(*add_up(parts), slices, depth).assign(batch=batch)[["batch", "slice", "grams", "n"]]


def merge_slice(frame: pd.DataFrame) -> pd.DataFrame:
    """One row for a slice, from those of all batches."""
    parts, held = [], 0
    for grams_, n in zip(frame["grams"], frame["n"]):
        parts.append((unpack_sorted(grams_), unpack_numbers(n)))
        held += len(parts[-1][0])
        if held >= CHUNK:
            parts, held = [add_up(parts)], 0
    keys, n = add_up(parts)
    return pd.DataFrame({"slice": frame["slice"].iloc[:1], "grams": [pack_sorted(keys)], "n": [pack_numbers(n)]})


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """For x of at least 0.5, by Stirling's series eight steps higher."""
    y = x + 8
    steps = np.ones_like(x)
    for k in range(8):
        steps *= x + k
    return (y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y**3) - np.log(steps)


def _decisions(found: np.ndarray, n: np.ndarray, bit: int):
    """One of the eight decisions, from sorted grams: its contexts with the bits before it, how often it was
    0 and 1 there, and each gram's place among them."""
    keys = found >> (8 - bit)
    new = np.diff(keys, prepend=-1) != 0
    first = np.flatnonzero(new)
    ones = np.add.reduceat(n * (found >> (7 - bit) & 1), first)
    return keys[first], np.add.reduceat(n, first) - ones, ones, np.cumsum(new) - 1


def _weigh(keys, zeros, ones, split, bit: int, depths: range):
    """Weigh contexts against their longer ones, whose log probabilities add up to ``split``.

    Returns (depth, keys, probability of a 1, weight, seen) for each depth, the shortest first, and what
    the contexts one byte shorter need.
    """
    levels = []
    for d in depths:
        evidence = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - math.log(math.pi)
        weighted = evidence if split is None else np.logaddexp(evidence, split) - math.log(2)
        stop = np.ones(len(keys)) if split is None else np.exp(evidence - math.log(2) - weighted)
        levels.append((d, keys, (ones + 0.5) / (zeros + ones + 1.0), stop, zeros + ones > 0))
        if d:
            keys, up = np.unique(keys & ((1 << 8 * (d - 1) + bit) - 1), return_inverse=True)
            zeros, ones, split = (np.bincount(up, x, len(keys)) for x in (zeros, ones, weighted))
    return levels[::-1], (keys, zeros, ones, split)


def _mix(levels, bit: int, above=None):
    """Mix the estimates down to the longest contexts: (keys, mixed, weight left, estimate of the longest seen)."""
    for d, keys, one, stop, seen in levels:
        if above is None:
            mixed, left, own = np.zeros(len(keys)), np.ones(len(keys)), np.full(len(keys), 0.5)
        else:
            up = np.searchsorted(above[0], keys & ((1 << 8 * (d - 1) + bit) - 1))
            mixed, left, own = (x[up] for x in above[1:])
        above = keys, np.where(seen, mixed + left * stop * one, mixed), np.where(seen, left * (1 - stop), left), np.where(seen, one, own)
    return above


def gram_scores(counted: DataFrame, depth: int = DEPTH) -> DataFrame:
    """(slice, grams, scores): log10 probability of each gram's last byte after the others.

    ``counted`` has a row for each slice, as ``in_slices`` makes them, with the counts in the training
    texts; grams to score that don't occur there have 0.  ``depth`` is more than TOP.
    """
    longer = range(depth, TOP, -1)

    def read(frames):
        for frame in frames:
            for part, data, n in zip(frame["slice"], frame["grams"], frame["n"]):
                found = turned(unpack_sorted(data), depth)
                order = np.argsort(found)
                yield part, data, found[order], unpack_numbers(n)[order], order

    def summary(frames):
        for *_, found, n, _ in read(frames):
            for bit in range(8):
                *own, _ = _decisions(found, n, bit)
                _, up = _weigh(*own, None, bit, longer)
                yield pd.DataFrame(dict(zip(("key", "zeros", "ones", "split"), up))).assign(bit=bit)[["bit", "key", "zeros", "ones", "split"]]

    sums = counted.mapInPandas(summary, "bit int, key long, zeros double, ones double, split double").groupBy("bit", "key")
    rows = sums.agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "split")]).toArrow()
    columns = [rows[c].to_numpy() for c in ("bit", "key", "zeros", "ones", "split")]
    order = np.lexsort((columns[1], columns[0]))
    bits, *columns = (c[order] for c in columns)
    top = [_mix(_weigh(*[c[bits == bit] for c in columns], bit, range(TOP, -1, -1))[0], bit) for bit in range(8)]
    shorter = counted.sparkSession.sparkContext.broadcast(top)

    def score(frames):
        for part, data, found, n, order in read(frames):
            total = np.zeros(len(found))
            for bit in range(8):
                *own, at = _decisions(found, n, bit)
                _, mixed, left, last = _mix(_weigh(*own, None, bit, longer)[0], bit, shorter.value[bit])
                chance = np.clip(mixed + left * last, 1e-7, 1 - 1e-7)[at]
                total += np.log10(np.where(found >> (7 - bit) & 1, chance, 1 - chance))
            scores = np.empty(len(found), np.float32)
            scores[order] = total
            yield pd.DataFrame({"slice": [part], "grams": [data], "scores": [pack_numbers(scores)]})

    return counted.mapInPandas(score, "slice long, grams binary, scores binary")


def look_up(found: DataFrame, scored: DataFrame) -> DataFrame:
    """(batch, grams, scores) for the slices of each batch: they follow the scores of their slice in a task."""
    first = scored.select("slice", F.lit(-1).cast("long").alias("batch"), "grams", "scores")
    both = first.union(found.select("slice", "batch", "grams", F.lit(None).cast("binary")))

    def find(frames):
        for frame in frames:
            out = []
            for batch, data, scores in zip(frame["batch"], frame["grams"], frame["scores"]):
                if batch < 0:
                    keys, values = unpack_sorted(data), unpack_numbers(scores, np.float32)
                else:
                    out.append((batch, data, pack_numbers(values[np.searchsorted(keys, unpack_sorted(data))])))
            yield pd.DataFrame(out, columns=["batch", "grams", "scores"])

    ordered = both.repartition("slice").sortWithinPartitions("slice", "batch")
    return ordered.mapInPandas(find, "batch long, grams binary, scores binary")


def sum_scores(waiting: list[tuple[int, np.ndarray]], keys: np.ndarray, values: np.ndarray, rows: int) -> np.ndarray:
    """The sum of the scores of each row's grams, for up to 65,536 pieces of text.

    Sorted grams are found much faster than those in text order, so each is sorted with its piece's number
    in the 16 bits that a gram of DEPTH + 1 bytes leaves free.
    """
    if not waiting:
        return np.zeros(rows)
    both = np.concatenate([g.view(np.uint64) << np.uint64(16) | np.uint64(k) for k, (_, g) in enumerate(waiting)])
    both.sort()
    piece, found = (both & np.uint64(0xFFFF)).astype(np.int64), (both >> np.uint64(16)).view(np.int64)
    return np.bincount(np.array([r for r, _ in waiting])[piece], values[np.searchsorted(keys, found)], rows)


def held_out(doc_id: Column) -> Column:
    """A tenth of the documents, by the checksum of their id, is not learned from; a null id is."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 10 == 0, F.lit(False))


def score_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", depth: int = DEPTH) -> DataFrame:
    """Log10 probability of each text, by the context tree and by word counts alone.

    A row per document: ``doc_id``, ``held_out``, ``n_tokens`` (words and an end), ``n_known`` (those
    seen in training), ``train_tokens``, ``base_score`` (by word counts) and ``score`` (by the tree).  Both learn
    from the documents not held out.  A null or empty text scores 0 and has an end only.

    Counts of common words go to every task; the rarer words of the texts are joined with theirs.
    """
    docs = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"), held_out(docs[doc_id]).alias("held_out"))
    kind, spark = docs.schema["doc_id"].dataType.simpleString(), docs.sparkSession
    docs = store(docs.mapInPandas(in_batches, f"doc_id {kind}, text string, held_out boolean, batch long"), "texts")
    learned = docs.filter(~F.col("held_out"))
    slices = (docs.agg(F.sum(F.length("text"))).first()[0] or 0) // SLICE + 1
    found = docs.select("batch", "held_out", "text").mapInPandas(
        lambda f: count_grams(f, slices, depth), "batch long, slice long, grams binary, n binary"
    )
    found = store(found, "grams")
    merged = found.groupBy("slice").applyInPandas(merge_slice, "slice long, grams binary, n binary")
    looked_up = look_up(found, gram_scores(store(merged, "gram-counts"), depth))

    # The end of a text counts as the empty word.
    words = learned.select(F.explode(F.array_append(split_words(F.col("text")), "")).alias("word"))
    word = F.col("word")  # few words have capitals, and only those need the slow replacement
    words = words.select(F.when(F.lower(word) == word, word).otherwise(ascii_lower(word)).alias("word"))
    counts = store(words.groupBy("word").agg(F.count("*").alias("n")), "word-counts")
    n_words, n_distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    below = n_words + 0.1 * (n_distinct + 1)
    rows = counts.filter(F.col("n") >= COMMON * n_words).toArrow()
    common = {w.encode("utf-8", "surrogatepass"): math.log10((n + 0.1) / below) for w, n in zip(rows["word"].to_pylist(), rows["n"].to_pylist())}
    common_words = spark.sparkContext.broadcast(common)

    def score(batch: pd.DataFrame, scores: pd.DataFrame) -> pd.DataFrame:
        known, digest = common_words.value, xxhash.xxh64_intdigest
        keys = np.concatenate([np.empty(0, np.int64), *[turned(unpack_sorted(g), depth) for g in scores["grams"]]])
        values = np.concatenate([np.empty(0), *[unpack_numbers(x, np.float32) for x in scores["scores"]]])
        order = np.argsort(keys)
        keys, values, out = keys[order], values[order], []
        by_tree, waiting, held = np.zeros(len(batch)), [], 0
        for row, text in enumerate(batch["text"]):
            for found in text_grams(text, depth):
                waiting.append((row, found))
                held += len(found)
                if held >= CHUNK or len(waiting) == 1 << 16:
                    by_tree += sum_scores(waiting, keys, values, len(batch))
                    waiting, held = [], 0
            own = [*(text or "").encode("utf-8", "surrogatepass").lower().split(), b""]
            seen = [known.get(w) for w in own]
            rare = np.array([digest(w, 42) for w, x in zip(own, seen) if x is None], "<u8").view("<i8")
            out.append((len(own), len(own) - len(rare), math.fsum(x for x in seen if x is not None), rare))
        by_tree += sum_scores(waiting, keys, values, len(batch))
        made = pd.DataFrame(out, columns=["n_tokens", "n_common", "common_score", "rare"]).assign(score=by_tree)
        return pd.concat([batch[["doc_id", "held_out"]].reset_index(drop=True), made], axis=1)

    scored = docs.groupBy("batch").cogroup(looked_up.groupBy("batch")).applyInPandas(
        score, f"doc_id {kind}, held_out boolean, n_tokens long, n_common long, common_score double, rare array<long>, score double"
    )
    scored = store(scored.withColumn("row", F.monotonically_increasing_id()), "scores")
    rare = scored.select("row", F.explode("rare").alias("hash")).groupBy("row", "hash").agg(F.count("*").alias("times"))
    seen = counts.filter(F.col("n") < COMMON * n_words).select(F.xxhash64("word").alias("hash"), "n")
    rare = rare.join(seen, "hash", "left").groupBy("row").agg(
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("n_rare"),
        F.sum(F.col("times") * F.log10((F.coalesce("n", F.lit(0)) + 0.1) / F.lit(below))).alias("rare_score"),
    )
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(n_words).cast("long").alias("train_tokens"),
        (F.col("common_score") + F.coalesce("rare_score", F.lit(0.0))).alias("base_score"),
        "score",
    )


def text_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document is to a model of the others."""
    return score_texts(read_table(spark, folder, "documents"))
