"""Near-duplicate documents by SimHash fingerprints and generalised pigeonhole search.

Fingerprints of 64 bits that differ in few bits belong to near copies.  The bits are cut
into groups, with correlated bits together.  If group i may differ in t(i) bits and the
t(i) add up to the distance minus the number of groups plus one, two close fingerprints
always agree within t(i) bits in some group.  Dynamic programming chooses the t(i), which may be
unequal, for the fewest estimated candidates; -1 leaves a group out.

Candidates are the fingerprints that share a bucket.  They are verified on all 64 bits without being
paired up: two of them are close enough exactly if they meet at a fingerprint half-way between
them.  So the rows grow with the members of a bucket, not with its pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.llm.common import free_names, store
from flowlab.operators.components import connected_components
from flowlab.sources.tables import read_table

BITS = 64


def _fingerprint(text: str | None, shingle: int) -> int:
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    ones = np.zeros(BITS, np.int64)
    for k in range(0, n, 1 << 16):
        part = range(k, min(n, k + (1 << 16)))
        hashes = np.fromiter((digest(join(words[i : i + shingle]), 42) for i in part), "<u8", len(part))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The 64-bit SimHash of a text's word shingles, as a long.

    A-Z are lower-cased; words are runs without ASCII white space.  A bit is set if it is set
    in over half of the shingles' hashes, repeats included.  A text of fewer words is one
    shingle; a null text or one without words has fingerprint 0.
    """

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([_fingerprint(t, shingle) for t in texts], dtype="int64")

    return of(text)


def _signed(bits) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def _flips(bits, most: int) -> list[int]:
    """Masks that flip up to ``most`` of the bits."""
    return [_signed(c) for k in range(most + 1) for c in combinations(bits, k)]


def _bit_counts(prints: DataFrame) -> np.ndarray:
    """How many fingerprints have both bit i and bit j set: 64 x 64, whatever the input."""

    def count(batches):
        total = np.zeros((BITS, BITS))
        for batch in batches:
            x = batch["fp"].to_numpy("<i8").view(np.uint8).reshape(-1, 8)
            x = np.unpackbits(x, axis=1, bitorder="little").astype(np.float32)
            total += x.T @ x
        i, j = np.indices(total.shape)
        yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "n": total.ravel()})

    out = np.zeros((BITS, BITS))
    for i, j, n in prints.select("fp").mapInPandas(count, "i int, j int, n double").groupBy("i", "j").agg(F.sum("n")).collect():
        out[i, j] = n
    return out


def bit_groups(both_set: np.ndarray, n: int, groups: int) -> list[list[int]]:
    """Cut the bits into groups of about equal width, each grown by its most correlated bits."""
    p = np.diag(both_set) / max(n, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    related = np.abs(both_set / max(n, 1) - np.outer(p, p)) / np.outer(spread, spread)
    left, out = list(range(BITS)), []
    for g in range(groups, 0, -1):
        width, group = -(-len(left) // g), [left.pop(0)]
        while len(group) < width:
            group.append(left.pop(int(np.argmax(related[np.ix_(left, group)].sum(axis=1)))))
        out.append(sorted(group))
    return out


def allocate(costs: list[list[float]], total: int) -> list[int]:
    """Thresholds of at least -1 that add up to ``total`` with the least cost; costs[i][t + 1]."""
    best = {0: (0.0, [])}
    for cost in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for s, (c, chosen) in best.items():
            for t, more in enumerate(cost, -1):
                if s + t not in step or c + more < step[s + t][0]:
                    step[s + t] = (c + more, [*chosen, t])
        best = step
    return best[total][1]


def links(prints: DataFrame, max_distance: int = 2, groups: int = 3) -> DataFrame:
    """Edges (u, v) between distinct fingerprints ``fp`` that connect all within ``max_distance`` bits.

    Every edge is a true link or joins fingerprints that a true link joins through others.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("max_distance must be 0 to 3")
    n, both_set = prints.count(), _bit_counts(prints)
    cut = bit_groups(both_set, n, groups)
    exact = prints.select(F.explode(F.array(*[_entry(i, F.col("fp"), g) for i, g in enumerate(cut)])).alias("e"))
    same = exact.groupBy("e").count().groupBy("e.part").agg(F.sum(F.expr("double(count) * (count - 1) / 2")))
    alike = dict(same.collect())  # one row per group of bits
    p = np.diag(both_set) / max(n, 1)
    agree = np.maximum(p**2 + (1 - p) ** 2, 1e-9)
    costs = []
    for i, group in enumerate(cut):
        # Candidates that differ in t bits of a group, from those that agree in all of them; and the probes.
        odds, row = ((1 - agree[group]) / agree[group]).sum(), [0.0]
        for t in range(max_distance + 1):
            row.append((alike.get(i, 0.0) + 1) * (1 + odds) ** t + n * float(len(group)) ** t)
        costs.append(row)
    allowed = allocate(costs, max_distance - groups + 1)

    # Two close fingerprints also agree in one of ``max_distance`` + 1 parts of the other bits.  With that part in
    # the bucket, hardly any share one by chance.
    probes = []
    for i, (g, t) in enumerate(zip(cut, allowed)):
        others = [b for b in range(BITS) if b not in g]
        for j in range(max_distance + 1):
            bits = [*g, *others[j :: max_distance + 1]]
            probes += [_entry(i * (max_distance + 1) + j, F.col("fp").bitwiseXOR(F.lit(flip)), bits) for flip in (_flips(g, t) if t >= 0 else [])]
    members = prints.select("fp", F.explode(F.array(*probes)).alias("e"))
    sizes = members.groupBy("e").count().filter("count > 1")
    shared = members.join(sizes, "e", "left_semi").select("fp").distinct()
    return _meetings(store(shared, "candidates"), max_distance).distinct()


def _entry(part: int, value: Column, group: list[int]) -> Column:
    return F.struct(F.lit(part).alias("part"), value.bitwiseAND(F.lit(_signed(group))).alias("value"))


def _meetings(prints: DataFrame, max_distance: int) -> DataFrame:
    """Edges from each fingerprint to the smallest one that it meets half-way.

    Two fingerprints at an even distance d or less share one that is d / 2 bits from both.  For
    an odd distance one more bit is left open.
    """
    flips = F.array(*[F.lit(x) for x in _flips(range(BITS), max_distance // 2)])
    points = F.transform(flips, lambda x: F.struct(F.lit(-1).alias("open"), F.col("fp").bitwiseXOR(x).alias("at")))
    if max_distance % 2:
        holes = F.array(*[F.struct(F.lit(b).alias("b"), F.lit(~_signed([b])).alias("m")) for b in range(BITS)])
        points = F.flatten(
            F.transform(points, lambda p: F.transform(holes, lambda h: F.struct(h["b"].alias("open"), p["at"].bitwiseAND(h["m"]).alias("at"))))
        )
    met = prints.select("fp", F.explode(points).alias("p"))
    least = met.groupBy("p").agg(F.min("fp").alias("v"), F.count("*").alias("n")).filter("n > 1").select("p", "v")
    return met.join(least, "p").filter("fp <> v").select(F.col("fp").alias("u"), "v")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each document.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits; a
    component's id is the smallest ``doc_id`` reachable over links (null ids are passed over).
    """
    marked = store(docs.select(docs[doc_id].alias("doc_id"), fingerprint(docs[text], shingle).alias("fp")), "prints")
    return _grouped(marked, max_distance, F.min("doc_id")).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("best").alias("component_id")
    )


def _grouped(marked: DataFrame, max_distance: int, best: Column) -> DataFrame:
    """``marked`` with ``best``, an aggregate over all rows of its component."""
    prints = store(marked.groupBy("fp").agg(best.alias("best")), "distinct-prints")
    roots = store(connected_components(links(prints, max_distance)), "roots")
    rooted = prints.join(roots, prints["fp"] == roots["node"], "left").select("fp", "best", F.coalesce("root", "fp").alias("root"))
    bests = rooted.groupBy("root").agg(F.min("best").alias("best"))
    return marked.join(rooted.select("fp", "root").join(bests, "root").drop("root"), "fp")


def keep_one(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """One row of each component, unchanged: that of the smallest ``doc_id``; of equal ones, any single row."""
    fp, row, best = free_names(docs, "fp", "row", "best")
    # The rows are numbered once and written, so a repeated task can't number them anew.
    marked = store(docs.withColumns({fp: fingerprint(docs[text], shingle), row: F.monotonically_increasing_id()}), "marked")
    slim = marked.select(F.col(fp).alias("fp"), F.col(doc_id).alias("id"), F.col(row).alias("row"))
    order = F.struct(F.col("id").isNull().alias("no_id"), "id", "row")
    kept = _grouped(slim, max_distance, F.min(order)).filter("row = best.row").select(F.col("row").alias(best))
    return marked.join(kept, marked[row] == kept[best], "left_semi").select(*docs.columns)


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))
