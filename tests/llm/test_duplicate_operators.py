"""Operators on pairs of rows against brute force on small invented rows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shift_analytics.llm import embedding_duplicates, jaccard_join, line_duplicates, repeated_bytes
from shift_analytics.llm.components import connected_components
from shift_analytics.llm.shingles import shingle_sets

RANDOM = random.Random(7)
VOCABULARY = [f"t{i}" for i in range(3000)]


def reached(ids, links):
    """The smallest id that each id reaches."""
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def sentence(n):
    return [RANDOM.choice(VOCABULARY) for _ in range(n)]


@pytest.fixture(scope="module")
def copied_texts():
    """Unlike texts, near copies at every distance, exact copies, a shared passage, and odd ones."""
    base, passage = sentence(120), " ".join(sentence(60))
    texts = [" ".join(sentence(80)) for _ in range(20)]
    for changes in [0, 0, *range(1, 12), *[2] * 20]:
        copy = list(base)
        for _ in range(changes):
            copy[RANDOM.randrange(len(copy))] = RANDOM.choice(VOCABULARY)
        texts.append(" ".join(copy))
    texts += [f"{' '.join(sentence(40))} {passage} {' '.join(sentence(30))}" for _ in range(15)]
    return [*texts, None, "", "one two", "ONE  two", "one", "é " * 400, "na " * 300, " \n "]


def test_components_of_a_long_path(spark):
    path = list(range(200))
    RANDOM.shuffle(path)
    links = list(zip(path, path[1:])) + [(500, 501), (501, 500), (7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(200), 0), 500: 500, 501: 500}


@pytest.mark.parametrize("choice", ["same", "other"])
def test_near_copies_that_meet_get_one_hub_each(choice):
    n = 3000
    copies = pa.table(
        {
            "point": np.repeat([5, 9], n),
            "set": np.tile(np.arange(n), 2),
            "size": np.full(2 * n, 60),
            "bits": [b"\x0f" * 8 * jaccard_join.BITMAP_WORDS] * (2 * n),
            "label": np.tile(np.arange(n), 2),
        }
    )
    found = pa.Table.from_batches(jaccard_join._candidates(85, choice)(iter(copies.to_batches())))
    assert set(found["set"].to_pylist()) | set(found["hub"].to_pylist()) == set(range(n))
    assert len(found) <= 2 * (n - 1)


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80)])
def test_jaccard_components(documents, copied_texts, words, percent):
    sets = []
    for text in copied_texts:
        tokens = (text or "").lower().split()
        sets.append({tuple(tokens[i : i + words]) for i in range(max(1, len(tokens) - words + 1))} if tokens else set())
    links = [
        (i, j)
        for i, a in enumerate(sets)
        for j, b in enumerate(sets[:i])
        if a and b and 100 * len(a & b) >= percent * len(a | b)
    ]
    want = reached(range(len(sets)), links)
    rows = jaccard_join.near_duplicate_documents(documents(copied_texts), words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), want[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("words", [4, 5])
def test_shingles_of_a_single_short_text(words):
    for n in range(7):
        data = np.frombuffer(" ".join(VOCABULARY[:n]).encode() + b"\n", np.uint8)
        values, edges = shingle_sets(data, np.array([0, len(data)]), words)
        assert edges.tolist() == [0, len(values)] and len(values) == (max(1, n - words + 1) if n else 0)


def test_a_partition_with_one_short_document(documents):
    for n in range(1, 5):
        rows = jaccard_join.near_duplicate_documents(documents([" ".join(VOCABULARY[:n])]).coalesce(1)).collect()
        assert [(r.doc_id, r.n_shingles, r.component_id) for r in rows] == [(0, 1, 0)]


def test_scaled_bitmaps_never_understate_an_overlap():
    numbers = np.random.default_rng(3)
    sides = []
    for sizes in ([0, 1, 40, 500, 500, 3000], [5, 1, 60, 500, 30, 2500]):
        sets = [np.unique(numbers.integers(0, 4000, n)).astype(np.uint64) for n in sizes]
        sides.append((sets, np.cumsum([0, *map(len, sets)])))
    true = [len(np.intersect1d(a, b)) for a, b in zip(sides[0][0], sides[1][0])]
    bitmaps = [jaccard_join.scaled_bitmaps(np.concatenate(sets), edges) for sets, edges in sides]
    most = jaccard_join.possible_overlap(*bitmaps, *(np.diff(edges) for _, edges in sides))
    assert (most >= true).all()
    assert most[3] < 2 * true[3] + 60


@pytest.mark.parametrize("percent", [80, 85])
@pytest.mark.parametrize("often", [0, 30])
def test_similar_sets_meet_and_others_seldom_do(percent, often):
    numbers = np.random.default_rng(5)
    shingles = numbers.integers(1, 2**63, 2000, dtype=np.uint64)
    frequent = np.sort(shingles[:often])
    sets = []
    for n in [1, 2, 3, 5, 8, 13, 20, 40, 90, 200, 400] * 6:
        base = numbers.choice(shingles, n, replace=False)
        sets.append(base)
        for share in (0.02, 0.05, 0.08, 0.1, 0.15):
            kept = base[numbers.random(n) >= share]
            sets.append(np.unique(np.append(kept, numbers.choice(shingles, int(n * share * numbers.random())))))
    sets = [np.sort(s) for s in sets if len(s)]
    edges = np.cumsum([0, *map(len, sets)])
    keys, owners = jaccard_join.meeting_points(np.concatenate(sets), edges, percent, frequent)
    met = [set(keys[owners == i].tolist()) for i in range(len(sets))]
    texts = [set(s.tolist()) for s in sets]
    unlike = meeting = 0
    for i, a in enumerate(texts):
        for j in range(i):
            if 100 * len(a & texts[j]) >= percent * len(a | texts[j]):
                assert met[i] & met[j]
            elif a & texts[j] and i // 6 != j // 6:
                unlike += 1
                meeting += bool(met[i] & met[j])
    assert meeting < unlike / 5


def test_one_document_stays_of_each_group(documents):
    kept = jaccard_join.one_document_per_group(documents(["a b c d e f", "a b c d e f", None, None, "z"])).collect()
    assert sorted(r.doc_id for r in kept) == [0, 2, 3, 4]


def test_lines_without_similar_earlier_line(documents):
    line = sentence(30)
    variants = [" ".join(line), " ".join(line[:27]), " ".join(line[:20]), " ".join(reversed(line)), "a", "a ", "", "b a", "a b"]
    texts = ["\n".join(RANDOM.choices(variants, k=4)) for _ in range(30)] + [None, "", "\n\n"]
    seen, want = [], {}
    for i, text in enumerate(texts):
        kept = []
        for part in (text or "").split("\n"):
            tokens = set(part.split(" ")) - {""}
            if not tokens or not any(100 * len(tokens & s) >= 80 * len(tokens | s) for s in seen):
                kept.append(part)
            seen += [tokens] if tokens else []
        want[i] = None if text is None else "\n".join(kept)
    assert {r.doc_id: r.text for r in line_duplicates.remove_similar_lines(documents(texts)).collect()} == want


@pytest.mark.parametrize("sorted_bytes", [repeated_bytes.SORTED_BYTES, 1000])
def test_repeated_bytes(documents, copied_texts, monkeypatch, sorted_bytes):
    monkeypatch.setattr(repeated_bytes, "SORTED_BYTES", sorted_bytes)
    raws = [(text or "").encode() for text in copied_texts]
    times = Counter(raw[i : i + 200] for raw in raws for i in range(len(raw) - 199))
    for row in repeated_bytes.remove_repeated_bytes(documents(copied_texts)).collect():
        raw = raws[row.doc_id]
        gone = bytearray(len(raw))
        for i in range(len(raw) - 199):
            if times[raw[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        spans = sum(g and not before for g, before in zip(gone, b"\0" + gone))
        assert (bytes(row.kept), row.n_bytes, row.n_removed, row.n_spans) == (kept, len(raw), sum(gone), spans)


def test_windows_of_a_common_name_are_counted_before_they_meet(spark):
    shared = " ".join(sentence(60)).encode()[:200]
    segments = [bytes([65 + i % 26, 65 + i // 26]) + shared + bytes([97 + i % 26]) for i in range(300)]
    rows = [(7, i, bytearray(s)) for i, s in enumerate(segments)]
    found = repeated_bytes.count_windows(spark.createDataFrame(rows, "name long, content long, bytes binary"))
    times = Counter(s[i : i + 200] for s in segments for i in range(len(s) - 199))
    want = {i: [k for k in range(len(s) - 199) if times[s[k : k + 200]] > 1] for i, s in enumerate(segments)}
    assert {r.content: sorted(x.first for x in r.ranges) for r in found.collect()} == want
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan and "MapInArrow" not in plan


def test_embedding_links(spark):
    numbers = np.random.default_rng(3)
    centres = numbers.normal(size=(5, 16))
    vectors = [(centres[i % 5] + numbers.normal(size=16) * 0.12).astype(np.float32).tolist() for i in range(120)]
    vectors += [vectors[0]] * 3 + [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0] * 4]
    labels = [i % 2 for i in range(len(vectors))]
    labels[5] = None
    rows = list(zip(range(len(vectors)), vectors, labels))
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    sound = [i for i, v in enumerate(vectors) if v and labels[i] is not None and v[0] is not None and np.isfinite(v).all() and any(v)]
    cosine = lambda a, b: np.dot(a, b) / (np.linalg.norm(a) * np.linalg.norm(b))
    links = [
        (i, j)
        for i in sound
        for j in sound
        if j < i and labels[i] == labels[j] and len(vectors[i]) == len(vectors[j])
        and cosine(np.float64(vectors[i]), np.float64(vectors[j])) >= 0.98
    ]
    assert 100 < len(links) < 3000
    want, counts = reached(range(len(vectors)), links), Counter(i for link in links for i in link)
    for tile in (2048, 16):
        found = embedding_duplicates.embedding_links(table, tile_vectors=tile).collect()
        assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {
            i: (counts[i], want[i], want[i] == i) for i in range(len(vectors))
        }


def test_empty_tables(spark, documents):
    nothing = documents(["a"]).where("false")
    assert jaccard_join.near_duplicate_documents(nothing).count() == 0
    assert line_duplicates.remove_similar_lines(nothing).count() == 0
    assert repeated_bytes.remove_repeated_bytes(nothing).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert embedding_duplicates.embedding_links(vectors).count() == 0


def test_line_removal_keeps_columns_whose_names_it_uses(spark):
    rows = [(1, "a b c\nd e", "x", 7, 3), (2, "a b c\nnew", "y", 8, 4), (3, "a b c", "z", 9, 5), (4, None, None, None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, gone string, gone_id long, removed_lines long")
    found = line_duplicates.documents_with_new_lines(documents)
    assert found.columns == documents.columns
    assert sorted(tuple(r) for r in found.collect()) == [rows[0], (2, "new", "y", 8, 4), rows[3]]
