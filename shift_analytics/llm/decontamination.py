"""Benchmark decontamination with a generalised suffix automaton.

The automaton of all benchmark items (as word sequences) is streamed over every
training text; after each word it knows the longest suffix read so far that
occurs in some item. Where that length reaches a window, the words of the window
are hit. Texts mostly made of unknown word pairs skip the automaton: only runs of
word pairs that some item has are walked word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shift_analytics.llm.textbytes import LOWER, PrefixHashes, chunks, mix, word_bounds

WINDOW_WORDS = 13
COVERAGE_PARTS = 20
#: Words of benchmark items in one automaton; a larger benchmark is matched in blocks.
BLOCK_WORDS = 500_000

#: Digits, lower-case letters (texts are lower-cased first) and every non-ASCII byte.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[0x30:0x3A] = WORD_BYTES[0x61:0x7B] = WORD_BYTES[0x80:] = True


class SuffixAutomaton:
    """All substrings of the added sequences; each state is a class of substrings."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def add(self, sequence: list[int]) -> None:
        last = 0
        for token in sequence:
            last = self._extend(last, token)

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1

    def _split(self, p: int, token: int) -> int:
        """The state that ``p`` reaches by ``token``, cut so that it ends at ``p``'s length plus one."""
        q = self.next[p][token]
        if self.length[q] == self.length[p] + 1:
            return q
        clone = self._state(self.length[p] + 1, dict(self.next[q]), self.link[q])
        self.link[q] = clone
        while p >= 0 and self.next[p].get(token) == q:
            self.next[p][token] = clone
            p = self.link[p]
        return clone

    def _extend(self, last: int, token: int) -> int:
        if token in self.next[last]:
            return self._split(last, token)
        new, p = self._state(self.length[last] + 1, {}, 0), last
        while p >= 0 and token not in self.next[p]:
            self.next[p][token] = new
            p = self.link[p]
        if p >= 0:
            self.link[new] = self._split(p, token)
        return new

    def walk(self, sequence: list[int]) -> Iterator[tuple[int, int]]:
        """After each token: the state and length of the longest suffix that occurs."""
        state = length = 0
        for token in sequence:
            while state and token not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if token in self.next[state]:
                state = self.next[state][token]
                length += 1
            yield state, length


class ItemMatcher:
    """Finds the windows of benchmark items in word sequences."""

    def __init__(self, items: list[tuple[object, str]], window: int = WINDOW_WORDS):
        words: list[tuple[object, np.ndarray]] = []
        for item_id, text in items:
            column = pa.array([text], pa.string())
            for _, _, data, _ in chunks(column):
                hashes = hash_words(data)[0]
                if len(hashes):
                    words.append((str(item_id), hashes))
        self.automaton = SuffixAutomaton()
        for _, hashes in words:
            self.automaton.add(hashes.tolist())
        self.shortest = min([window, *(len(h) for _, h in words)])
        marks: dict[int, dict[int, set[str]]] = {}
        for item_id, hashes in words:
            width = min(window, len(hashes))
            for state, length in self.automaton.walk(hashes.tolist()):
                if length >= width:
                    while self.automaton.length[self.automaton.link[state]] >= width:
                        state = self.automaton.link[state]
                    marks.setdefault(state, {}).setdefault(width, set()).add(item_id)
        self.marks = marks
        #: For each state, itself or its nearest suffix at which some window ends.
        self.marked = [0] * len(self.automaton.link)
        for state in sorted(range(1, len(self.marked)), key=self.automaton.length.__getitem__):
            self.marked[state] = state if state in marks else self.marked[self.automaton.link[state]]
        known = [h if self.shortest == 1 else pair_hashes(h) for _, h in words]
        self.known = np.unique(np.concatenate(known)) if known else np.zeros(0, np.uint64)

    def runs(self, hashes: np.ndarray) -> Iterator[tuple[int, int]]:
        """Stretches of words that could hold a window: all their neighbouring pairs occur in items."""
        if not len(self.known) or len(hashes) < self.shortest:
            return
        single = self.shortest == 1
        found = is_in(hashes if single else pair_hashes(hashes), self.known)
        edges = np.flatnonzero(np.diff(np.concatenate([[0], found, [0]]).astype(np.int8)))
        for start, end in zip(edges[::2], edges[1::2]):
            end += not single
            if end - start >= self.shortest:
                yield int(start), int(end)

    def match(self, hashes: np.ndarray) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged spans of hit words (end exclusive), and the items with a window there."""
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        for start, end in self.runs(hashes):
            for at, (state, length) in enumerate(self.automaton.walk(hashes[start:end].tolist()), start + 1):
                widest, state = 0, self.marked[state]
                while state:
                    for width, ids in self.marks[state].items():
                        if width <= length:
                            widest = max(widest, width)
                            items |= ids
                    state = self.marked[self.automaton.link[state]]
                if widest:
                    first = at - widest
                    while spans and spans[-1][1] >= first:
                        first = min(first, spans.pop()[0])
                    spans.append((first, at))
        return spans, items


def hash_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of each word of lower-cased bytes."""
    data = LOWER[data]
    starts, ends = word_bounds(data, WORD_BYTES)
    return PrefixHashes(data).of(starts, ends), starts, ends


def pair_hashes(hashes: np.ndarray) -> np.ndarray:
    return mix(hashes[:-1] * np.uint64(3) + hashes[1:])


def is_in(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    at = np.searchsorted(ordered, values)
    at[at == len(ordered)] = 0
    return ordered[at] == values


MATCH = "benchmark_match"
MATCH_TYPE = (
    "struct<n_words: long, n_hit: long, items: array<string>, spans: array<struct<start: long, end: long>>>"
)


def benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """``documents`` with a column ``benchmark_match``: word count, hit words, items and spans.

    ``spans`` are merged byte ranges of the UTF-8 text (end exclusive). Null and
    empty texts have no words; items without words match nothing; repeated items
    all count. Other columns pass through as they are. Rows map one to one unless
    the benchmark exceeds one block, where rows with the same ``doc_id`` are taken
    as one document.
    """
    spark = documents.sparkSession
    documents = documents.drop(MATCH)
    matchers = [
        spark.sparkContext.broadcast(ItemMatcher(items, window)) for items in _blocks(benchmark, block_words)
    ]
    if len(matchers) == 1:
        return _matched(documents, matchers[0])
    parts = reduce(DataFrame.unionByName, [_matched(documents.select("doc_id", "text"), m).drop("text") for m in matchers])
    return _merge_blocks(parts, documents)


def _matched(documents: DataFrame, matcher: Broadcast) -> DataFrame:
    schema = T.StructType([*documents.schema, T.StructField(MATCH, T._parse_datatype_string(MATCH_TYPE))])
    at = documents.columns.index("text")
    return documents.mapInArrow(lambda batches: _match_batches(batches, at, matcher.value), schema)


def _blocks(benchmark: DataFrame, block_words: int) -> Iterator[list[tuple[object, str]]]:
    """The benchmark in blocks of at most ``block_words`` words (one empty block if it has none)."""
    block: list[tuple[object, str]] = []
    size, made = 0, False
    for row in benchmark.select("item_id", "text").where(F.col("text").isNotNull()).toLocalIterator():
        words = row.text.count(" ") + row.text.count("\n") + 1
        if block and size + words > block_words:
            yield block
            block, size, made = [], 0, True
        block.append((row.item_id, row.text))
        size += words
    if block or not made:
        yield block


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_MATCHES = pa.struct(
    [("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("spans", _SPANS)]
)


def _match_batches(batches: Iterator[pa.RecordBatch], at: int, matcher: ItemMatcher) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for lo, hi, data, offsets in chunks(batch.column(at)):
            hashes, starts, ends = hash_words(data)
            bounds = np.searchsorted(starts, offsets)
            for i in range(hi - lo):
                a, b = bounds[i], bounds[i + 1]
                spans, items = matcher.match(hashes[a:b])
                found = [
                    {"start": int(starts[a + s] - offsets[i]), "end": int(ends[a + e - 1] - offsets[i])}
                    for s, e in spans
                ]
                n_hit = sum(e - s for s, e in spans)
                rows.append({"n_words": int(b - a), "n_hit": n_hit, "items": sorted(items), "spans": found})
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(rows, _MATCHES)], [*batch.schema.names, MATCH]
        )


def _merge_blocks(parts: DataFrame, documents: DataFrame) -> DataFrame:
    """One match per document from the matches of each block, hit words counted once."""
    merged = parts.groupBy(F.col("doc_id").alias("_id")).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(f"{MATCH}.items")))).alias("_items"),
        F.array_sort(F.flatten(F.collect_list(f"{MATCH}.spans"))).alias("_spans"),
    )

    @F.pandas_udf(MATCH_TYPE)
    def recount(text: pd.Series, items: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for raw, ids, ranges in zip(text.fillna(""), items, found):
            starts = hash_words(np.frombuffer(raw.encode() + b"\n", np.uint8))[1]
            spans: list[dict[str, int]] = []
            for span in ranges:
                if spans and span["start"] <= spans[-1]["end"]:
                    spans[-1]["end"] = max(spans[-1]["end"], span["end"])
                else:
                    spans.append(dict(span))
            n_hit = sum(int(np.diff(np.searchsorted(starts, [s["start"], s["end"]]))[0]) for s in spans)
            rows.append((len(starts), n_hit, list(ids), spans))
        return pd.DataFrame(rows, columns=["n_words", "n_hit", "items", "spans"])

    joined = documents.join(merged, documents.doc_id.eqNullSafe(merged["_id"]))
    return joined.withColumn(MATCH, recount("text", "_items", "_spans")).select(*documents.columns, MATCH)


def is_contaminated() -> Column:
    """At least one hit word, and hits are at least a twentieth of all words."""
    n_hit = F.col(f"{MATCH}.n_hit")
    return (n_hit > 0) & (n_hit * COVERAGE_PARTS >= F.col(f"{MATCH}.n_words"))


def decontaminate(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop contaminated documents; cut single benchmark passages out of the others.

    A document whose hits exceed the coverage limit goes as a whole. In the rest,
    every hit span (at least one window long) is removed from the text.
    Documents without hits come out as they went in, ``n_chars`` included.
    """
    raw = F.encode("text", "UTF-8")
    # Collects the bytes between the spans; `at` is where the last span ended.
    cut = F.aggregate(
        f"{MATCH}.spans",
        F.struct(F.lit(0).cast("long").alias("at"), F.encode(F.lit(""), "UTF-8").alias("kept")),
        lambda done, span: F.struct(
            span["end"].alias("at"), F.concat(done["kept"], _bytes(raw, done["at"], span["start"])).alias("kept")
        ),
        lambda done: F.decode(F.concat(done["kept"], _bytes(raw, done["at"], F.length(raw))), "UTF-8"),
    )
    found = benchmark_matches(documents, benchmark).where(~is_contaminated())
    hit = F.col(f"{MATCH}.n_hit") > 0
    cleaned = found.withColumn("text", F.when(hit, cut).otherwise(F.col("text")))
    if "n_chars" in documents.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(hit, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return cleaned.select(*documents.columns)


def _bytes(raw: Column, start: Column, end: Column) -> Column:
    return F.substring(raw, (start + 1).cast("int"), (end - start).cast("int"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each training document repeats benchmark items, and which items."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return benchmark_matches(documents, benchmark).select(
        "doc_id",
        f"{MATCH}.n_words",
        f"{MATCH}.n_hit",
        F.size(f"{MATCH}.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(f"{MATCH}.items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
