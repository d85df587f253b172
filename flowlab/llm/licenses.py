"""License notices in documents, found by patience alignment.

Words that occur once in both a text region and a license template anchor the alignment.
The longest increasing run of anchors is kept, the gaps between them are aligned the same
way, and the share of template words aligned is the coverage.  The words that tell licenses
apart, their names and versions, must all be aligned.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.sources.tables import read_table

BSD_START = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met"
)
BSD_CLAUSES = (
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution."
)
# Identifiers that a source file may name in one line.
SPDX = (
    "0BSD AGPL-3.0 Apache-2.0 BSD-2-Clause BSD-3-Clause BSL-1.0 CC-BY-4.0 CC-BY-SA-4.0 CC0-1.0 EPL-2.0 GPL-2.0 GPL-3.0 ISC "
    "LGPL-2.1 LGPL-3.0 MIT MIT-0 MPL-2.0 Unlicense Zlib"
).split()
# Public license notices: a license identifier and a text that grants it.  Braces hold the names and
# versions that tell the license from others.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the {Apache} License, Version {2}.0"),
    (
        "Apache-2.0",
        "Licensed under the {Apache} License, Version {2}.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("MIT", "Released under the {MIT} License"),
    ("MIT", "Licensed under the {MIT} License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    ("BSD", BSD_START),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the {Mozilla Public} License, v. {2}.0"),
    ("CC-BY-4.0", "Licensed under {CC BY 4}.0"),
    ("CC-BY-SA-4.0", "Licensed under {CC BY-SA 4}.0"),
    ("CC-BY-NC-4.0", "Licensed under {CC BY-NC 4}.0"),
    ("BSD-2-Clause", "{BSD 2-Clause} License"),
    ("BSD-3-Clause", "{BSD 3-Clause} License"),
    ("BSD-2-Clause", f"{BSD_START}: {BSD_CLAUSES}"),
    (
        "BSD-3-Clause",
        f"{BSD_START}: {BSD_CLAUSES} Neither the name of the copyright holder nor the names of its contributors may be used to "
        "{endorse or promote} products derived from this software without specific prior written permission",
    ),
]
# The GNU licenses differ in name and version only.
for short, name, versions in [("GPL", "General", "2 3"), ("LGPL", "Lesser General", "2.1 3"), ("AGPL", "Affero General", "3")]:
    for version in versions.split():
        full = f"{short}-{version}" if "." in version else f"{short}-{version}.0"
        TEMPLATES += [
            (full, f"This work is licensed under the {{GNU {name} Public}} License, version {{{version}}}"),
            (
                full,
                f"you can redistribute it and/or modify it under the terms of the {{GNU {name} Public}} License as published by "
                f"the Free Software Foundation, either version {{{version}}} of the License",
            ),
        ]
TEMPLATES += [(name, f"SPDX-License-Identifier: {{{name}}}") for name in SPDX]
WORD = re.compile(r"\b[vV](?=\d)|\w+")  # v2 is two words, as in v. 2


def align(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Pairs (i, j), increasing in both, of equal words a[i] == b[j]."""
    matched, gaps = [], [(0, len(a), 0, len(b))]
    while gaps:
        a0, a1, b0, b1 = gaps.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            matched.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            matched.append((a1, b1))
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        at = {a[i]: i for i in range(a0, a1) if in_a[a[i]] == 1}
        anchors = _increasing(sorted((at[b[j]], j) for j in range(b0, b1) if in_b[b[j]] == 1 and b[j] in at))
        if anchors:
            matched += anchors
            ends = [(a0 - 1, b0 - 1), *anchors, (a1, b1)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(ends, ends[1:]) if i + 1 < k and j + 1 < m]
    return sorted(matched)


def _increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs in which the second number increases."""
    tops: list[int] = []
    last: list[int] = []
    before = [-1] * len(pairs)
    for k, (_, j) in enumerate(pairs):
        at = bisect_left(tops, j)
        before[k] = last[at - 1] if at else -1
        tops[at : at + 1], last[at : at + 1] = [j], [k]
    out, k = [], last[-1] if last else -1
    while k >= 0:
        out.append(pairs[k])
        k = before[k]
    return out[::-1]


class LicenseFinder:
    def __init__(self, templates: list[tuple[str, str]], coverage: float):
        self.coverage = coverage
        self.templates = []
        for name, text in templates:
            telling, words = [], []
            for k, part in enumerate(re.split(r"\{(.*?)\}", text)):
                own = WORD.findall(part.lower())
                if k % 2 and own:
                    telling.append(range(len(words), len(words) + len(own)))
                words += own
            self.templates.append((name, words, telling))

    @staticmethod
    def _tells(region: list[str], pairs: list[tuple[int, int]], telling: list[range]) -> bool:
        """Whether each name and version is aligned without a gap, and no other number is the version."""
        at = {j: i for i, j in pairs}
        if not all(j in at and at[j] - at[own[0]] == j - own[0] for own in telling for j in own):
            return False
        aligned = set(at.values())
        between = range(at[telling[0][0]], at[telling[-1][-1]]) if telling else ()
        return not any(region[i].isdigit() and i not in aligned for i in between)

    def find(self, text: str | None) -> list[tuple[str, float, int, int]]:
        """(license, coverage, begin, end) of notices in a whole text, in characters, that don't overlap."""
        text = text or ""
        found, words, spans, places = [], None, [], defaultdict(list)
        present = set(WORD.findall(text.lower()))
        for name, template, telling in self.templates:
            most_missing = int(len(template) * (1 - self.coverage) + 1e-9)
            needed = [k for own in telling for k in own]
            if any(template[k] not in present for k in needed) or sum(w not in present for w in template) > most_missing:
                continue
            if words is None:
                spans = [m.span() for m in WORD.finditer(text)]
                words = [text[i:j].lower() for i, j in spans]
                for i, w in enumerate(words):
                    places[w].append(i)
            # A notice has every telling word, and at least one of any ``most_missing`` + 1 others: take the rarest in this text.
            cues = sorted(needed or range(len(template)), key=lambda k: (len(places[template[k]]), k))[: 1 if needed else most_missing + 1]
            slack = len(template) // 4 + 2
            regions = set()
            for k in cues:
                at = places[template[k]]
                for i, before, after in zip(at, [-1, *at], [*at[1:], len(words)]):
                    begin, end = max(0, i - k - slack), i - k + len(template) + slack
                    regions.add((begin, end))
                    if before >= begin or after < end:
                        # Parts of a repeated notice leave no word that occurs once: also look without them.
                        regions |= {(max(0, i - k), i - k + len(template)), (max(begin, before + 1), min(end, after))}
            for begin, end in sorted(regions):
                region = words[begin:end]
                pairs = align(region, template)
                if len(pairs) >= len(template) - most_missing and self._tells(region, pairs, telling):
                    first, last = spans[begin + pairs[0][0]], spans[begin + pairs[-1][0]]
                    found.append((len(pairs), len(pairs) / len(template), name, first[0], last[1]))
        kept: list[tuple[int, int, str, float]] = []  # by position, so that only neighbours can overlap a notice
        for _, share, name, begin, end in sorted(found, key=lambda f: (-f[1] * f[0], f[4] - f[3], f[3], f[2])):
            at = bisect_left(kept, (begin,))
            if (at == 0 or kept[at - 1][1] <= begin) and (at == len(kept) or end <= kept[at][0]):
                kept.insert(at, (begin, end, name, share))
        return [(name, share, begin, end) for begin, end, name, share in kept]


def license_notices(docs: DataFrame, templates: list[tuple[str, str]] | None = None, coverage: float = 0.8, text: str = "text") -> DataFrame:
    """A row for each license notice in the texts: the other columns of ``docs``, then ``license``,
    ``coverage`` (share of the template's words aligned), and ``begin`` and ``end`` in characters.

    Null and empty texts have no notices.  Of overlapping notices the best aligned one counts.
    """
    finder = LicenseFinder(templates or TEMPLATES, coverage)

    @F.pandas_udf("array<struct<license: string, coverage: double, begin: int, end: int>>")
    def find(texts: pd.Series) -> pd.Series:
        names = ("license", "coverage", "begin", "end")
        return pd.Series([[dict(zip(names, f)) for f in finder.find(t)] for t in texts], dtype=object)

    rest = [c for c in docs.columns if c not in (text, "license", "coverage", "begin", "end")]
    return docs.select(*rest, F.explode(find(docs[text])).alias("found_notice")).select(*rest, "found_notice.*")


def license_notices_job(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in all documents."""
    return license_notices(read_table(spark, folder, "documents").select("doc_id", "text"))
