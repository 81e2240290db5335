"""License scans: patience alignment of texts with known license notices."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from pricewise.llm.textops import add_columns

# Public license notices by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "MIT-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 "associated documentation files, to deal in the Software without restriction",
    "BSD-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                 "provided that the following conditions are met",
}

_GNU = ("it under the terms of the GNU {} License as published by the Free Software Foundation; either version {} of the "
        "License, or (at your option) any later version")
_CREATIVE = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
             "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
             "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}


def known_notices() -> list[tuple[str, str]]:
    """SPDX identifier and text of every known notice: short lines, standard headers and full texts.

    The GNU Affero, Eclipse and Creative Commons Attribution licenses are known by
    their headers and opening words, not by their full texts.
    """
    found = list(NOTICES.items())
    found.append(("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except '
                                "in compliance with the License. You may obtain a copy of the License at"))
    for short, name, versions in (("GPL", "General Public", "1 2 3"), ("LGPL", "Library General Public", "2"),
                                  ("LGPL", "Lesser General Public", "2.1 3"), ("AGPL", "Affero General Public", "3")):
        for version in versions.split():
            spdx = f"{short}-{version if '.' in version else version + '.0'}"
            found += [(spdx, _GNU.format(name, version)),
                      (spdx, _GNU.format(name, version).replace("either version", "version").split(", or")[0]),
                      (spdx, f"This work is licensed under the GNU {name} License, version {version}.")]
    found += [("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
              ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution"),
              ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0 which is available at"),
              ("EPL-1.0", "Eclipse Public License - v 1.0"), ("EPL-2.0", "Eclipse Public License - v 2.0"),
              ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
                          "this work under CC0 1.0"),
              ("CC0-1.0", "Licensed under CC0 1.0.")]
    for short, name in _CREATIVE.items():
        for version, reach in (("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")):
            found += [(f"CC-{short}-{version}", f"Licensed under CC {short} {version}."),
                      (f"CC-{short}-{version}", f"This work is licensed under a Creative Commons {name} {version} {reach} License."),
                      (f"CC-{short}-{version}", f"the terms and conditions of this Creative Commons {name} {version} {reach} Public License")]
    texts = sorted((Path(__file__).parent / "license_texts").glob("*.txt"))
    return list(dict.fromkeys(found + [(path.stem, path.read_text("utf-8")) for path in texts]))


_PLAIN = re.compile(r"\w+")
_WORD = re.compile(r"v?\d+(?:\.\d+)*(?!\w)|non[- ]?commercial|share[- ]?alike|no[- ]?deriv(?:ative)?s|\w+", re.IGNORECASE)
_VERSION = re.compile(r"v?(\d+(?:\.\d+)*?)(?:\.0)*")

# Words that tell one license from another; version numbers do too.
_TELLING = frozenset(
    "apache mit gnu general lesser affero gpl lgpl agpl documentation mozilla mpl eclipse epl artistic boost bsd isc python "
    "creative cc cc0 noncommercial nc sharealike sa noderivatives nd endorse advertising appear included unencumbered "
    "misrepresented".split())
# In longer texts, only the title tells: sections and appendices name other licenses.
_LONG, _TITLE = 400, 8


def _split(text: str) -> tuple[list[str], list[tuple[int, int]], list[bool]]:
    """Words in lower case with versions in one form (``v2.0`` is ``2``), their places, and whether each tells licenses apart."""
    words, spans, telling = [], [], []
    for m in _WORD.finditer(text):
        word = m.group().lower()
        version = _VERSION.fullmatch(word)
        if version:
            before = words[-1] if words else ""
            telling.append("." in word or word[0] == "v" or before in _TELLING or before in ("version", "v", "by"))
            word = version.group(1)
        else:
            if word[:2] in ("no", "sh"):
                word = re.sub("[- ]", "", word).replace("noderivs", "noderivatives")
            telling.append(word in _TELLING)
            if word == "general" and words and words[-1] == "library":
                telling[-2] = True
        words.append(word)
        spans.append(m.span())
    return words, spans, telling


FOUND = ArrayType(StructType([StructField("license", StringType()), StructField("coverage", DoubleType()),
                              StructField("start", IntegerType()), StructField("end", IntegerType())]))


def _increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Longest run of pairs, ordered by the first number, whose second number increases."""
    tails: list[int] = []
    last: list[int] = []
    before: list[int] = []
    for i, (_, b) in enumerate(pairs):
        k = bisect_left(tails, b)
        before.append(last[k - 1] if k else -1)
        tails[k:k + 1], last[k:k + 1] = [b], [i]
    out, i = [], last[-1] if last else -1
    while i >= 0:
        out.append(pairs[i])
        i = before[i]
    return out[::-1]


def patience_align(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Places of matching words of two lists, in order.

    Words that occur once in both lists are anchors; the longest increasing
    subsequence of them is kept, and the gaps between are aligned in the same
    way. Without anchors, equal words at the gap's edges match.
    """
    matched, gaps = [], [(0, len(a), 0, len(b))]
    while gaps:
        a0, a1, b0, b1 = gaps.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            matched.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            matched.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {w: j for j, w in enumerate(b[b0:b1], b0) if in_b[w] == 1}
        anchors = _increasing([(i, place[w]) for i, w in enumerate(a[a0:a1], a0) if in_a[w] == 1 and w in place])
        if anchors:
            matched += anchors
            edges = [(a0 - 1, b0 - 1), *anchors, (a1, b1)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:]) if k > i + 1 and m > j + 1]
    return sorted(matched)


class _Notice:
    def __init__(self, name: str, text: str, least: float):
        self.name = name
        self.words, _, telling = _split(text)
        self.missing = int((1 - least) * len(self.words) + 1e-9)
        self.head = len(self.words) if len(self.words) <= _LONG else _TITLE
        self.telling = {w for w, t in zip(self.words[:self.head], telling) if t}
        self.known = set(self.words)
        common = Counter(self.words)
        self.plain = {w: n for w, n in common.items() if w.isalpha() and w not in ("noncommercial", "sharealike", "noderivatives")}
        self.needed = self.telling & self.plain.keys()
        # Every match has one of the keys: a word it must have, or so many words that enough coverage includes one.
        self.keys, spare = {max(self.needed, key=lambda w: (-common[w], len(w), w))} if self.needed else set(), 0
        if not self.needed:
            for word in sorted(common, key=lambda w: (-len(w), w)):
                if spare <= self.missing:
                    self.keys.add(word)
                    spare += common[word]

    def likely(self, bag: set[str], size: int) -> bool:
        """Whether a text of ``size`` words, all in ``bag``, can have this notice."""
        return (self.needed <= bag and size >= len(self.words) - self.missing
                and sum(n for w, n in self.plain.items() if w not in bag) <= self.missing)

    def find(self, words: list[str], telling: list[bool]) -> list[tuple[int, int, int]]:
        """Matching words, first and last word of each place that matches, left to right."""
        n, found, done = len(self.words), [], 0
        shared = [0, *accumulate(w in self.known for w in words)]
        for i, word in enumerate(words):
            if i < done or word not in self.keys:
                continue
            at = self.words.index(word)
            low, high = max(done, i - at - self.missing - 1), min(len(words), i - at + n + self.missing + 1)
            if shared[high] - shared[low] < n - self.missing:
                continue
            matched = patience_align(words[low:high], self.words)
            if len(matched) >= n - self.missing and self._same(words, telling, low, matched):
                found.append((len(matched), low + matched[0][0], low + matched[-1][0]))
                done = found[-1][2] + 1
        return found

    def _same(self, words: list[str], telling: list[bool], low: int, matched: list[tuple[int, int]]) -> bool:
        """Whether the place has all words that tell this license from others, and none of another license."""
        head = [(a, b) for a, b in matched if b < self.head]
        if not head:
            return not self.telling
        place = range(low + head[0][0], low + head[-1][0] + 1)
        return self.telling <= {self.words[b] for _, b in head} and all(words[i] in self.telling for i in place if telling[i])


def scan_licenses(docs: DataFrame, text: str = "text", notices: dict[str, str] | None = None, least: float = 0.8) -> DataFrame:
    """Add ``licenses``: every notice found in each whole text.

    A notice is found where at least ``least`` of its words align, in order and
    in any case. Words that tell licenses apart, such as names, versions and
    ``NC``, must all be there, and none of another license between them. Each
    notice has its name, the share of its words present, and the characters from
    ``start`` to ``end``. Where two notices overlap, the one with more matching
    words counts. A text that is null, empty or without notices has an empty
    list. Without ``notices``, all of :func:`known_notices` are looked for.
    """
    table = known_notices() if notices is None else list(notices.items())
    shared = docs.sparkSession.sparkContext.broadcast([_Notice(name, body, least) for name, body in table])

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        rows = []
        for value in batch.column(text):
            body = value.as_py() or ""
            plain = _PLAIN.findall(body.lower())
            bag = set(plain)
            likely = [n for n in shared.value if n.likely(bag, len(plain))]
            words, spans, telling = _split(body) if likely else ([], [], [])
            hits = [(same, n.name, same / len(n.words), a, b) for n in likely for same, a, b in n.find(words, telling)]
            kept: list[tuple] = []
            for hit in sorted(hits, key=lambda h: (-h[0], -h[2], h[3])):
                if all(hit[4] < k[3] or hit[3] > k[4] for k in kept):
                    kept.append(hit)
            rows.append([{"license": name, "coverage": share, "start": spans[a][0], "end": spans[b][1]}
                         for _, name, share, a, b in sorted(kept, key=lambda h: h[3])])
        kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int32()), ("end", pa.int32())]))
        return {"licenses": pa.array(rows, kind)}

    return add_columns(docs, compute, [StructField("licenses", FOUND)])
