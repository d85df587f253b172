"""Removing long passages that repeat anywhere in a corpus, by prefix-free parsing.

A rolling hash puts triggers into the texts: a position is one if its hash is the least of
some run of positions, which depends on the text around it alone.  Triggers cut all texts
into phrases, so equal passages are cut alike.  The suffix that starts at any byte is the
rest of its phrase followed by the parse from the next trigger on; ordering by the first and
then by the second is the order of a suffix array over the corpus.  Only suffixes that agree
in their first ``length`` bytes matter here, so both parts are ranked by their hashes, and
repeated passages are neighbours in that order.

In repetitive text most suffixes are settled a phrase at a time:

* A trigger whose next bytes occur once has no repeated suffix before it.
* A phrase that recurs with all that its suffixes can cover repeats as a whole.
* Only phrases that share a trigger's next bytes and then differ are looked at byte by byte.
  Those with the same next bytes meet in one task and are sorted there; if very many do, as
  around a passage that countless documents quote, Spark groups their suffixes instead.

A line repeated over and over gives thousands of equal phrases in one text, and a common notice
as many in a large corpus.  Joins deal the rows of such a key to several tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.llm.common import broadcast_if_small, store
from flowlab.sources.tables import read_table

GRAM = 16  # bytes that a trigger's hash covers
SORTED = 20_000  # phrases with the same next bytes that one task sorts: some 10 MB of text
CROWD = 5_000  # rows with the same key that one task of a join gets
CHUNK = 1 << 21  # bytes of a text that are held as numbers at a time

BYTE_VALUES = np.random.default_rng(20).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
FACTOR = 0x9E3779B97F4A7C15
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """FACTOR ** i and its inverse modulo 2 ** 64."""
    size = 1 << max(12, (n + 1).bit_length())
    if size not in _powers:
        up = np.full(size, FACTOR, np.uint64)
        down = np.full(size, pow(FACTOR, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        _powers[size] = np.multiply.accumulate(up), np.multiply.accumulate(down)
    return _powers[size]


class Rolling:
    """Hashes of any stretches of a byte string."""

    def __init__(self, data: np.ndarray):
        up, self.down = _power_table(len(data))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.add.accumulate(BYTE_VALUES[data] * up[: len(data)], out=self.sums[1:])

    def of(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        x = (self.sums[end] - self.sums[begin]) * self.down[begin]
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(29))


def _triggers(rolling: Rolling, starts: int, run: int) -> np.ndarray:
    """For each of the first ``starts`` positions, the trigger among the ``run`` positions from it on."""
    at = np.arange(starts + run - 1)
    least = (rolling.of(at, at + GRAM) & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    width = 1
    while width < run:
        step = min(width, run - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def phrases(text: bytes, length: int):
    """For each trigger of a text: (first, last, trigger, next, whole).

    Suffixes from ``first`` to ``last`` lie before the trigger in its phrase; ``next`` hashes the
    bytes after the trigger that all of them cover, ``whole`` all bytes that any of them covers.
    """
    run = length // 2
    for since in range(0, len(text) - length + 1, CHUNK):
        data = np.frombuffer(text[since : since + CHUNK + length - 1], np.uint8)
        starts = len(data) - length + 1
        rolling = Rolling(data)
        trigger = _triggers(rolling, starts, run)
        first = np.concatenate([[0], np.flatnonzero(np.diff(trigger)) + 1])
        last = np.concatenate([first[1:], [starts]]) - 1
        at = trigger[first]
        whole = rolling.of(first, last + length) + ((at - first) << 20 | (last - first)).astype(np.uint64)
        following = rolling.of(at, at + length - run + 1)
        yield first + since, last + since, at + since, following.view(np.int64), whole.view(np.int64)


def _suffixes(found: pd.DataFrame, run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every suffix of the phrases in ``found``: its row, its distance to the trigger and a hash.

    ``around`` holds what the suffixes cover before the trigger and after the next bytes, which
    phrases with equal ``next`` share.
    """
    counts = (found["last"] - found["first"] + 1).to_numpy()
    rows = np.repeat(np.arange(len(found)), counts)
    nth = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    sizes = found["around"].str.len().to_numpy()
    begin = (np.cumsum(sizes) - sizes)[rows] + nth
    rolling = Rolling(np.frombuffer(b"".join(found["around"]), np.uint8))
    before = (found["trigger"] - found["first"]).to_numpy()[rows] - nth
    hashes = rolling.of(begin, begin + run - 1) ^ (before.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
    return rows, before, hashes.view(np.int64)


RUNS = "next long, whole long, begin int, end int"


def _as_runs(found: pd.DataFrame, rows: np.ndarray, before: np.ndarray) -> pd.DataFrame:
    """Repeated suffixes as runs: from ``begin`` to ``end`` bytes ahead of their trigger."""
    new = np.ones(len(rows), bool)
    new[1:] = (np.diff(rows) != 0) | (np.diff(before) != -1)
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(rows))[: len(starts)] - 1
    own = found.iloc[rows[starts]]
    columns = {"next": own["next"].to_numpy(), "whole": own["whole"].to_numpy()}
    return pd.DataFrame({**columns, "begin": before[starts], "end": before[ends]})


def _sort_suffixes(run: int):
    """Sorts the suffixes of phrases with equal ``next``; equal neighbours are repeats."""

    def decide(found: pd.DataFrame) -> pd.DataFrame:
        rows, before, hashes = _suffixes(found, run)
        following = found["next"].to_numpy()[rows]
        order = np.lexsort((hashes, following))
        same = (np.diff(hashes[order]) == 0) & (np.diff(following[order]) == 0)
        repeated = np.zeros(len(rows), bool)
        repeated[order[1:][same]] = repeated[order[:-1][same]] = True
        repeated &= (found["n"] == 1).to_numpy()[rows]  # the others are settled
        return _as_runs(found, rows[repeated], before[repeated])

    def of(batches):
        open_group = None
        for batch in batches:
            if open_group is not None:
                batch = pd.concat([open_group, batch], ignore_index=True)
            if len(batch):
                ends = batch["next"] == batch["next"].iloc[-1]
                open_group = batch[ends]
                if not ends.all():
                    yield decide(batch[~ends])
        if open_group is not None:
            yield decide(open_group)

    return of


def _join_evenly(rows: DataFrame, keys: DataFrame, on: list[str], counts: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``rows`` with ``keys``, dealing the rows of a frequent key to several tasks.

    ``counts`` is a stored table of keys, each once, and ``n``, the number of their rows.
    """
    crowds = counts.filter(F.col("n") > CROWD).select(*on, F.ceil(F.col("n") / CROWD).cast("int").alias("parts"))
    crowds = broadcast_if_small(crowds)
    parts = F.coalesce("parts", F.lit(1))
    dealt = rows.join(crowds, on, "left").withColumn("part", F.pmod(F.xxhash64(*rows.columns), parts).cast("int"))
    copied = keys.join(crowds, on, "left").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
    return dealt.drop("parts").join(copied.drop("parts"), [*on, "part"], how).drop("part")


def _grouped_suffixes(found: DataFrame, run: int) -> DataFrame:
    """The same by a distributed grouping, for phrases whose ``next`` very many share."""

    def spread(batches):
        for batch in batches:
            rows, before, hashes = _suffixes(batch, run)
            own = batch[["next", "whole", "n"]].iloc[rows].reset_index(drop=True)
            yield own.assign(hash=hashes, before=before)

    suffixes = found.mapInPandas(spread, "next long, whole long, n long, hash long, before int")
    kinds = [F.min("whole").alias("a"), F.max("whole").alias("b"), F.max("n").alias("most"), F.count("*").alias("n")]
    repeated = suffixes.groupBy("next", "hash").agg(*kinds).filter("a <> b or most > 1").select("next", "hash", "n")
    repeated = store(repeated, "repeated-suffixes")
    single = _join_evenly(suffixes.filter("n = 1"), repeated.select("next", "hash"), ["next", "hash"], repeated, "left_semi")
    return single.select("next", "whole", F.col("before").alias("begin"), F.col("before").alias("end"))


def repeated_runs(docs: DataFrame, length: int) -> DataFrame:
    """(a, b, runs): for texts with repeats, keyed by their row, where repeated strings start.

    ``docs`` has the columns a, b (the row's key) and data (binary).  A run is (first, last).
    """
    run = length // 2
    numbers = ["a", "b", "first", "last", "trigger", "next", "whole"]

    def parse(batches):
        for batch in batches:
            parts = [
                (np.full(len(p[0]), a), np.full(len(p[0]), b), *p)
                for a, b, data in zip(batch["a"], batch["b"], batch["data"])
                for p in phrases(data, length)
            ]
            if parts:
                yield pd.DataFrame({n: np.concatenate([p[k] for p in parts]) for k, n in enumerate(numbers)})

    parsed = docs.mapInPandas(parse, "a long, b long, first int, last int, trigger int, next long, whole long")
    again = store(parsed.groupBy("next").agg(F.count("*").alias("n")).filter("n > 1"), "recurring")
    parsed = store(_join_evenly(parsed, again.select("next"), ["next"], again, "left_semi"), "phrases")
    place = F.struct("a", "b", "first", "last", "trigger")
    known = store(parsed.groupBy("next", "whole").agg(F.count("*").alias("n"), F.min(place).alias("at")), "dictionary")
    ahead = [(F.col("at.trigger") - F.col(f"at.{end}")).alias(name) for end, name in (("first", "begin"), ("last", "end"))]
    settled = known.filter("n > 1").select("next", "whole", *ahead)

    # Phrases that share their next bytes and then differ, with the bytes around those.
    shared = store(known.groupBy("next").agg(F.count("*").alias("n")).filter("n > 1"), "shared")
    fields = ["next", "whole", "n", "kinds", "first", "last", "trigger"]
    wanted = _join_evenly(known, shared.select("next", F.col("n").alias("kinds")), ["next"], shared)
    wanted = wanted.select("next", "whole", "n", "kinds", "at.*")
    wanted = wanted.groupBy("a", "b").agg(F.collect_list(F.struct(*fields)).alias("phrases"))

    def cut(batches):
        for batch in batches:
            rows = []
            for data, own in zip(batch["data"], batch["phrases"]):
                for p in own:
                    first, last, at = p["first"], p["last"], p["trigger"]
                    around = data[first:at] + data[at + length - run + 1 : last + length]
                    rows.append((*(p[k] for k in fields), around))
            yield pd.DataFrame(rows, columns=[*fields, "around"])

    found = docs.join(wanted, ["a", "b"]).select("data", "phrases").mapInPandas(
        cut, "next long, whole long, n long, kinds long, first int, last int, trigger int, around binary"
    )
    found = store(found.dropDuplicates(["next", "whole"]), "open-phrases")
    few, many = found.filter(F.col("kinds") <= SORTED), found.filter(F.col("kinds") > SORTED)
    few = few.repartition("next").sortWithinPartitions("next").mapInPandas(_sort_suffixes(run), RUNS)
    runs = settled.union(few).union(_grouped_suffixes(many, run))
    begin, end = (F.col("trigger") - F.col("begin")).alias("first"), (F.col("trigger") - F.col("end")).alias("last")
    starts = _join_evenly(parsed.select("a", "b", "trigger", "next", "whole"), runs, ["next", "whole"], known)
    return starts.groupBy("a", "b").agg(F.collect_set(F.struct(begin, end)).alias("runs"))


def remove_repeats(docs: DataFrame, length: int = 400, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every byte that lies in a ``length``-byte string which starts anywhere else too.

    A row per document: ``doc_id``, ``n_bytes``, ``removed`` (spans [begin, end) in bytes, apart
    from each other) and ``kept`` (the other bytes, joined).  Strings lie within one document, may
    overlap, and are judged on the texts as they are; all copies go.  A null text is empty.
    Texts shorter than ``length`` stay whole.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    key = [docs[doc_id], docs[text]]
    keyed = docs.select(
        docs[doc_id].alias("doc_id"),
        F.xxhash64(*key).alias("a"),
        F.xxhash64(F.lit(1), *key).alias("b"),
        F.encode(F.coalesce(docs[text], F.lit("")), "UTF-8").alias("data"),
    )
    runs = repeated_runs(keyed.select("a", "b", "data"), length)

    @F.pandas_udf("removed array<struct<begin: int, end: int>>, kept binary")
    def cut(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        rows = []
        for data, own in zip(texts, runs):
            spans: list[list[int]] = []
            for first, last in sorted((r["first"], r["last"]) for r in (own if own is not None else [])):
                if spans and first <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], last + length)
                else:
                    spans.append([first, last + length])
            edges = [0, *(x for s in spans for x in s), len(data)]
            kept = b"".join(data[i:j] for i, j in zip(edges[::2], edges[1::2]))
            rows.append(([{"begin": b, "end": e} for b, e in spans], kept))
        return pd.DataFrame(rows, columns=["removed", "kept"])

    joined = keyed.join(runs, ["a", "b"], "left")
    n_bytes = F.octet_length("data").cast("long").alias("n_bytes")
    return joined.select("doc_id", n_bytes, cut("data", "runs").alias("cut")).select("doc_id", "n_bytes", "cut.*")


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur more than once.

    In ``text``, U+FFFD stands for characters of which only a part is left.
    """
    found = remove_repeats(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )
