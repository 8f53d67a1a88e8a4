"""Spelling variants against comparing all words with each other."""

from __future__ import annotations

import random
import re
from collections import Counter

from shift_analytics.llm.spelling import near_words, spelling_variants, word_counts


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variants(counts, times=5):
    near = {w: [v for v in counts if v != w and one_edit(v, w)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: v for w, v in best.items() if counts[v] >= times * counts[w]}
    rows = []
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        rows.append((w, form.get(w), root, n, len(near[w]), counts[form[w]] if w in form else None))
    return sorted(rows)


def made_up_words(made, n):
    words = {"".join(made.choice("aeéñstÀ") for _ in range(made.randrange(6, 9))) for _ in range(n)}
    return {w: made.choice([5, 5, 6, 30, 200, 1001]) for w in words}


def test_equals_comparing_all_words(spark):
    counts = made_up_words(random.Random(3), 900)
    counts |= {"lettersx" * 600: 5, "lettersx" * 600 + "s": 40, "lettersx" * 599 + "lettersy": 7}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert sorted(tuple(r) for r in spelling_variants(words).collect()) == variants(counts)
    # Small blocks: words of one kind are spread over several, and each pair still meets once.
    found = {r.word: r.n_near for r in near_words(words, block_words=40).collect()}
    assert found == {row[0]: row[4] for row in variants(counts) if row[4]}


def test_words_of_texts(spark):
    texts = ["Straßen-Ärzte straßen, STRAßEN", None, "", "a1b letters×letters ÷÷÷÷÷÷", "straßen x" * 3, "word" * 30_000] * 4
    rows = [(text, "w", 1) for text in texts]
    found = word_counts(spark.createDataFrame(rows, "text string, word string, n long")).collect()
    runs = Counter()
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            runs["".join(c.lower() if c.isascii() else c for c in run)] += 1
    assert {r.word: r.n for r in found} == {w: n for w, n in runs.items() if len(w) >= 6 and n >= 5}
    assert any(r.word == "straßen" for r in found)


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []
