"""Collocations and lexical search against brute force."""

import collections
import math
import re

import pytest

from flowlab.llm import collocations, lexical_search

from .test_text_operators import BENCHMARK, TEXTS, lower, prose

# Made up for the tests: languages, ties, repeats, nulls and a long text.
SPOKEN = [
    *[(i, t, "en") for i, t in TEXTS], (20, "New York, new york! NEW  YORK\tcity\nnew york city " * 9, "en"), (21, "a b a b a b a b a b " * 7, None),
    (22, "in spite of the rain; in spite of it " * 12, "und"), (23, "ab\x85c\x1cd é\xa0f " * 9, "fr"), (24, "x " * 40, "fr"), (25, prose(5, 9000), "fr"),
]


@pytest.fixture(scope="module")
def spoken(spark):
    rows = [(i, t, lang, 1, "x", 2) for i, t, lang in SPOKEN]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n int, phrase string, id int").repartition(3)


def brute_collocations(rows, least, top):
    counts, totals = collections.Counter(), collections.Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            w = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(w)
            counts.update((lang, " ".join(w[i : i + k])) for k in range(1, 5) for i in range(len(w) - k + 1))
    frequent = {k: a for k, a in counts.items() if a >= least}
    found = collections.defaultdict(list)
    for (lang, phrase), a in frequent.items():
        w = phrase.split(" ")
        if len(w) == 1:
            continue
        holds = lambda other: f" {phrase} " in f" {other} " and other != phrase
        if any(100 * b >= 80 * a for (own, other), b in frequent.items() if own == lang and holds(other)):
            continue
        cuts = [(counts[lang, " ".join(w[:k])], counts[lang, " ".join(w[k:])]) for k in range(1, len(w))]
        score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
        found[lang].append((-score, -a, phrase.encode(), l, r))
    return {(lang, k, p.decode(), -a, l, r, totals[lang], -s) for lang, own in found.items() for k, (s, a, p, l, r) in enumerate(sorted(own)[:top], 1)}


@pytest.mark.parametrize("least, top, chunk", [(8, 50, 10 << 20), (30, 2000, 1000)])
def test_collocations(spoken, monkeypatch, least, top, chunk):
    monkeypatch.setattr(collocations, "CHUNK", chunk)
    found = collocations.collocations(spoken, least, top=top)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert {tuple(r) for r in found.collect()} == brute_collocations(SPOKEN, least, top)


def test_collocations_of_nothing(spoken):
    assert collocations.collocations(spoken.filter("false")).count() == 0
    assert {r["size"] for r in collocations.frequent_phrases(spoken, 8, longest=2).collect()} == {0, 1, 2}


def brute_search(docs, items, top):
    pattern = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    bags = [(i, collections.Counter(re.findall(pattern, lower(t)))) for i, t, _ in docs]
    bags = [(i, b) for i, b in bags if b]
    total, words = len(bags), sum(b.total() for _, b in bags)
    df = collections.Counter(w for _, b in bags for w in b)
    found = collections.Counter()
    for item, text in set(items):
        scored = []
        for i, b in bags:
            m = 100 - 25 + 25 * b.total() * total // words
            terms = re.findall(pattern, lower(text))
            weight = lambda t: math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1)))
            score = sum(weight(t) * (1_000_000_000 * b[t] // (1000 * b[t] + 12 * m)) for t in terms)
            if score > 0:
                scored.append((-score, i is None, i or 0, i))
        found.update((item, k, i, -s) for k, (s, _, _, i) in enumerate(sorted(scored, key=lambda x: x[:3])[:top], 1))
    return found


@pytest.mark.parametrize("top, block, cells", [(20, 4 << 20, 1 << 22), (3, 100, 8)])
def test_search(spark, spoken, monkeypatch, top, block, cells):
    monkeypatch.setattr(lexical_search, "BLOCK", block)
    monkeypatch.setattr(lexical_search, "CELLS", cells)
    items = [*BENCHMARK, (6, "NEW york a a b x"), (7, "city"), (7, "rain_spite"), (None, "one")]
    found = lexical_search.search(spoken, spark.createDataFrame(items, "item_id long, text string"), top)
    assert collections.Counter(tuple(r) for r in found.collect()) == brute_search(SPOKEN, items, top)


def test_search_in_nothing(spark, spoken):
    items = spark.createDataFrame(BENCHMARK, "item_id long, text string")
    assert lexical_search.search(spoken.filter("false"), items).count() == 0
    assert lexical_search.search(spoken, items.filter("false")).count() == 0
