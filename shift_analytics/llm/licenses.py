"""Licence scan by patience alignment of texts with licence texts and their standard notices.

Runs of three words that a notice has once show where a document may hold it. There,
words that occur once in both are anchors; their longest increasing subsequence is
kept, and the gaps between anchors are aligned the same way. A notice is found where
enough of its words are covered, with few other words between them.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from importlib import resources

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_GNU = "you can redistribute it and/or modify it under the terms of the GNU {} Public License"
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
#: Short notices by licence name. Several may stand for one licence.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    *((f"CC-{short}-4.0", f"Licensed under CC {short} 4.0") for short in _CREATIVE_COMMONS),
    *((f"CC-{short}-4.0", f"Creative Commons {long} 4.0 International") for short, long in _CREATIVE_COMMONS.items()),
    *(
        (f"{name}-{version}", notice)
        for name, kind, versions in (
            ("GPL", "General", ("2.0", "3.0")),
            ("LGPL", "Lesser General", ("2.1", "3.0")),
            ("AGPL", "Affero General", ("3.0",)),
        )
        for version in versions
        for number in [version.removesuffix(".0")]
        for notice in (
            f"licensed under the GNU {kind} Public License, version {number}",
            f"{_GNU.format(kind)} as published by the Free Software Foundation, either version {number} of the License",
            f"{_GNU.format(kind)} as published by the Free Software Foundation, version {number}",
            f"under the terms of the GNU {kind} Public License version {number} as published by the Free Software Foundation",
        )
    ),
)
#: Every notice has one of these.
TRIGGERS = ("license", "permission", "redistribut", "public domain", "creative commons")
LEAST_COVERAGE = 0.85
#: The words that tell a variant from the text it was made from, by that text's name.
VARIANTS = {"GPL-3.0": ("gnu affero general public license version 3", "AGPL-3.0")}

_WORD = re.compile(r"[a-z0-9]+(?:\.[0-9]+)*")
_TRIGGER = re.compile("|".join(t.replace(" ", r"\s+") for t in TRIGGERS))
_SPDX = re.compile(r"spdx-license-identifier:[ \t]*([a-z0-9.+() \t-]+)", re.IGNORECASE)


def longest_increasing(values: list[int]) -> list[int]:
    """Positions of a longest increasing subsequence, by patience sorting."""
    tops: list[int] = []
    piles: list[int] = []
    before: list[int] = []
    for i, value in enumerate(values):
        pile = bisect_left(tops, value)
        before.append(piles[pile - 1] if pile else -1)
        if pile == len(tops):
            tops.append(value)
            piles.append(i)
        else:
            tops[pile], piles[pile] = value, i
    out, at = [], piles[-1] if piles else -1
    while at >= 0:
        out.append(at)
        at = before[at]
    return out[::-1]


def patience_align(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Pairs of positions of equal words, increasing in both."""
    pairs: list[tuple[int, int]] = []
    waiting = [(0, len(a), 0, len(b))]
    while waiting:
        a_low, a_high, b_low, b_high = waiting.pop()
        while a_low < a_high and b_low < b_high and a[a_low] == b[b_low]:
            pairs.append((a_low, b_low))
            a_low, b_low = a_low + 1, b_low + 1
        while a_low < a_high and b_low < b_high and a[a_high - 1] == b[b_high - 1]:
            a_high, b_high = a_high - 1, b_high - 1
            pairs.append((a_high, b_high))
        in_a, in_b = Counter(a[a_low:a_high]), Counter(b[b_low:b_high])
        at = {b[j]: j for j in range(b_low, b_high)}
        anchors = [(i, at[a[i]]) for i in range(a_low, a_high) if in_a[a[i]] == 1 == in_b[a[i]]]
        anchors = [anchors[k] for k in longest_increasing([j for _, j in anchors])]
        if anchors:
            pairs += anchors
            edges = [(a_low - 1, b_low - 1), *anchors, (a_high, b_high)]
            waiting += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:])]
    return sorted(pairs)


def _read_notices() -> list[tuple[str, list[str]]]:
    texts = resources.files("shift_analytics.llm").joinpath("license_texts").iterdir()
    full = sorted((t.name.removesuffix(".txt"), t.read_text("utf-8")) for t in texts if t.name.endswith(".txt"))
    return [(name, _WORD.findall(notice.lower())) for name, notice in (*NOTICES, *full)]


def _index(notices: list[tuple[str, list[str]]]) -> dict[tuple[str, ...], list[tuple[int, int]]]:
    """Notice and position of each run of three words that the notice has once."""
    index: dict[tuple[str, ...], list[tuple[int, int]]] = {}
    for number, (_, words) in enumerate(notices):
        runs = list(zip(words, words[1:], words[2:]))
        times = Counter(runs)
        for at, run in enumerate(runs):
            if times[run] == 1:
                index.setdefault(run, []).append((number, at))
    return index


_NOTICE_WORDS = _read_notices()
_RUNS = _index(_NOTICE_WORDS)


def _places(words: list[str]) -> Iterator[tuple[int, int, int]]:
    """Notices that may stand in ``words``, with the lowest and highest position where they may start."""
    starts: dict[int, list[int]] = {}
    for i, run in enumerate(zip(words, words[1:], words[2:])):
        for number, at in _RUNS.get(run, ()):
            starts.setdefault(number, []).append(i - at)
    for number, found in starts.items():
        size = len(_NOTICE_WORDS[number][1])
        found.sort()
        low = 0
        for i in range(1, len(found) + 1):
            if i == len(found) or found[i] - found[i - 1] > 2 + size // 20:
                if i - low > size // 20:
                    yield number, found[low], found[i - 1]
                low = i


def _densest(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The neighbouring pairs with the most words beyond the unmatched ones between them."""
    best, best_sum, low, total = (0, 0), 0, 0, 0
    for i, (at, _) in enumerate(pairs):
        total -= at - pairs[i - 1][0] - 1 if i else 0
        if total <= 0:
            low, total = i, 0
        total += 1
        if total > best_sum:
            best, best_sum = (low, i + 1), total
    return pairs[best[0] : best[1]]


def _spdx_names(expression: str) -> Iterator[str]:
    """Licences of an SPDX expression, without exceptions and the marks for later versions."""
    words = re.findall(r"[A-Za-z0-9.+-]+", expression)
    for before, word in zip(["", *words], words):
        if word.upper() in ("AND", "OR", "WITH"):
            continue
        if before and before.upper() not in ("AND", "OR", "WITH"):
            return
        if before.upper() != "WITH":
            yield re.sub(r"(-only|-or-later|\+)$", "", word)


def find_licenses(text: str) -> list[dict[str, object]]:
    """Notices in a text: licence, coverage, and start and end in characters; the longest where they overlap.

    Coverage is the share of matched words in the notice's words and the other words between them.
    """
    low = text.lower() if text.isascii() else "".join(c.lower() if c < "\x80" else c for c in text)
    if not _TRIGGER.search(low):
        return []
    found = []
    places = [(m.start(), m.end()) for m in _WORD.finditer(low)]
    words = [low[s:e] for s, e in places]
    for number, lowest, highest in _places(words):
        name, notice = _NOTICE_WORDS[number]
        slack = 2 + len(notice) // 5
        start = max(0, lowest - slack)
        pairs = _densest(patience_align(words[start : highest + len(notice) + slack], notice))
        if not pairs:
            continue
        first, last = start + pairs[0][0], start + pairs[-1][0]
        coverage = len(pairs) / (len(notice) + last + 1 - first - len(pairs))
        # A short notice without its version number is that of another version.
        numbers = {j for j, word in enumerate(notice) if word[0].isdigit()} if len(notice) < 50 else set()
        if coverage >= LEAST_COVERAGE and numbers <= {j for _, j in pairs}:
            mark, variant = VARIANTS.get(name, ("", name))
            if mark and mark in " ".join(words[first : last + 1]):
                name = variant
            found.append((-len(pairs), -coverage, places[first][0], places[last][1], name))
    for line in _SPDX.finditer(text):
        for name in _spdx_names(line[1]):
            at = text.index(name, line.start(1))
            found.append((-1, -1.0, at, at + len(name), name))
    kept: list[dict[str, object]] = []
    for _, coverage, start, end, name in sorted(found):
        if all(end <= k["start"] or k["end"] <= start for k in kept):
            kept.append({"license": name, "coverage": -coverage, "start": start, "end": end})
    return sorted(kept, key=lambda k: k["start"])


_FOUND = pa.list_(
    pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int64()), ("end", pa.int64())])
)


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Per document: ``doc_id`` and ``notices`` (licence, coverage, start and end in characters).

    Null and empty texts have none. Rows map one to one.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_licenses(text or "") for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, _FOUND)], ["doc_id", "notices"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {id_type}, notices array<struct<license: string, coverage: double, start: long, end: long>>"
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document names, with the notices found."""
    found = scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", F.array_join(F.array_distinct("notices.license"), ",").alias("licenses"), "notices")
