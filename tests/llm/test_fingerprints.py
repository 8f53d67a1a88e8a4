"""Fingerprints: features against a plain search, and likeness of texts that share passages."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from shift_analytics.llm import fingerprints as f
from shift_analytics.llm.textbytes import PrefixHashes, chunks


def sentences(made, n):
    return " ".join("".join(made.choice("etaoinshrdlu") for _ in range(made.randrange(2, 9))) for _ in range(n))


def test_entropy_of_every_window():
    data = np.frombuffer((sentences(random.Random(1), 60) + "-" * 40 + "ab" * 20).encode(), np.uint8)
    for at, level in enumerate(f.entropy_levels(data)):
        counts = Counter(data[at : at + f.WINDOW].tolist()).values()
        bits = -sum(c / f.WINDOW * math.log2(c / f.WINDOW) for c in counts)
        assert abs(level - min(f.LEVELS - 1, bits / math.log2(f.WINDOW) * f.LEVELS)) <= 1


def test_features_are_the_rarest_windows():
    made = random.Random(2)
    texts = [sentences(made, n) for n in (0, 1, 5, 8, 9, 10, 11, 40, 200)] + ["=" * 300, "x"]
    ranks = np.array([made.randrange(50) for _ in range(f.LEVELS)])
    for _, _, data, offsets in chunks(pa.array(texts)):
        found, owner = f.features(data, offsets, ranks)
        for i, text in enumerate(texts):
            raw = np.frombuffer(text.encode(), np.uint8)
            if len(raw) < f.SHORT_TEXT:
                size = min(f.SHORT_WINDOW, len(raw))
                at = list(range(len(raw) - size + 1)) if size else []
            else:
                size, keys = f.WINDOW, ranks[f.entropy_levels(raw)]
                wins = Counter(s + int(np.argmin(keys[s : s + f.STRETCH])) for s in range(len(keys) - f.STRETCH + 1))
                at = sorted(a for a, n in wins.items() if n >= f.LEAST_WINS)
            at = np.array(at, np.int64)
            want = list(dict.fromkeys(PrefixHashes(raw).of(at, at + size).tolist())) if len(raw) else []
            assert found[owner == i].tolist() == want


def test_likeness(spark):
    made = random.Random(3)
    base, other = sentences(made, 3000), sentences(made, 3000)
    texts = [base, base, base[: len(base) * 2 // 3] + other[: len(base) // 3], other, "", None, "tiny", "x" * 100_000]
    documents = spark.createDataFrame([(i, t, "n", 1) for i, t in enumerate(texts)], "id int, text string, level string, n int")
    marked = documents.withColumn("mark", f.fingerprint(f.rarity_ranks(documents))("text"))
    pairs = marked.alias("a").join(marked.alias("b"), F.lit(True)).select("a.id", F.col("b.id").alias("to"), f.likeness("a.mark", "b.mark").alias("p"))
    p = {(r.id, r.to): r.p for r in pairs.collect()}
    assert all(p[i, i] == 1 for i in range(len(texts))) and p[0, 1] == 1 and p[4, 5] == 1
    assert 0.55 < p[0, 2] < 0.8 and p[0, 3] < 0.15 and p[0, 4] == p[4, 6] == 0
    assert all(0 <= x <= 1 and abs(x - p[b, a]) < 0.05 for (a, b), x in p.items())


def test_no_documents(spark):
    empty = spark.createDataFrame([], "text string")
    assert set(f.rarity_ranks(empty).tolist()) == {f.LEVELS}
    assert empty.select(f.fingerprint(f.rarity_ranks(empty))("text")).collect() == []


def test_compared_in_one_pass(spark):
    made = random.Random(4)
    rows = [(sentences(made, n), sentences(made, m)) for n, m in ((300, 300), (0, 20), (20, 0), (3, 3))]
    rows += [(a, a[: len(a) // 2]) for a, _ in rows] + [(None, "tiny"), ("tiny", None), (None, None)]
    texts = spark.createDataFrame(rows, "text string, other string")
    ranks = f.rarity_ranks(texts)
    both = texts.select("*", f.compared_fingerprints(ranks)("text", "other", "text").alias("made"))
    # One Python worker for each task, not one for the fingerprints and another for the likeness.
    assert both._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    one = both.select("made", f.fingerprint(ranks)("text").alias("a"), f.fingerprint(ranks)("other").alias("b"))
    for r in one.withColumn("p", f.likeness("a", "b")).collect():
        assert (r.made.fingerprints, r.made.likeness) == ([r.a, r.b, r.a], [r.p, 1.0])
