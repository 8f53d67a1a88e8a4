"""Collocations against counting every phrase of small made-up texts one by one."""

from __future__ import annotations

import random
import re
from collections import Counter

from shift_analytics.llm.phrases import collocations, compact_paths

SCHEMA = "lang string, text string, phrase string, count long"


def every_phrase(rows, least, percent, top):
    counts, words = Counter(), Counter()
    for lang, text, *_ in rows:
        lang = "und" if lang is None else lang
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text):
            tokens = [t for t in re.split("[ \t]+", piece) if t]
            words[lang] += len(tokens)
            for k in range(1, 5):
                counts.update((lang, tuple(tokens[i : i + k])) for i in range(len(tokens) - k + 1))
    found, held = [], set()
    for (lang, phrase), a in counts.items():
        if len(phrase) > 1 and a >= least:
            parts = [(counts[lang, phrase[:k]], counts[lang, phrase[k:]]) for k in range(1, len(phrase))]
            score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(parts))
            found.append((lang, phrase, a, l, r, score))
            inner = [phrase[i : i + k] for k in range(2, len(phrase)) for i in range(len(phrase) - k + 1)]
            held |= {(lang, part) for part in inner if 100 * a >= percent * counts[lang, part]}
    result = []
    for lang in words:
        kept = [f for f in found if f[0] == lang and f[:2] not in held]
        kept.sort(key=lambda f: (-f[5], -f[2], " ".join(f[1]).encode()))
        result += [(lang, i + 1, " ".join(f[1]), *f[2:5], words[lang], f[5]) for i, f in enumerate(kept[:top])]
    return sorted(result)


def test_equals_counting_every_phrase(spark):
    made = random.Random(5)
    words, gaps = ["a", "B", "cé", "the", "of"], [" ", " ", " ", "  ", "\t", ", ", ". ", "\n"]
    text = lambda: "".join(made.choice(words) + made.choice(gaps) for _ in range(made.randrange(60)))
    rows = [(made.choice(["en", "de", None]), text(), "x", 1) for _ in range(200)]
    rows += [("en", None, "x", 1), ("en", "", None, None), ("de\n", ".,\n \t", "", 0), ("xx", "one two three four five six", "x", 1)] * 5
    rows.append(("long", "run on " * 50_000, "x", 1))
    found = collocations(spark.createDataFrame(rows, SCHEMA), 5, 80, 40).collect()
    assert sorted(tuple(r)[:8] for r in found) == every_phrase(rows, 5, 80, 40)
    assert {r.path for r in found if r.lang == "xx"} == {"one two three four five six"}


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_paths_end_at_branches_and_rings_open_once(spark):
    edges = ["a b c d", "b c d e", "c d e f", "c d e g", "r s t r", "s t r s", "t r s t"]
    found = compact_paths(spark.createDataFrame([("en", e) for e in edges], "lang string, phrase string")).collect()
    assert {r.phrase: r.path for r in found} == {
        "a b c d": "a b c d e", "b c d e": "a b c d e",
        **dict.fromkeys(["r s t r", "s t r s", "t r s t"], "r s t r s t"),
    }
