"""Exact removal of repeated byte strings, by a hash-compared suffix sort.

Every window of 200 bytes is named after the smallest hash of its 64-byte
substrings, so equal windows carry the same name wherever they stand. Neighbouring
windows with one name form a segment. Only segments whose name occurs again can
hold repeated windows: their suffixes are sorted, where prefix hashes and a binary
search find how far two suffixes agree, and equal neighbours are verified byte by
byte. Segments that are equal as a whole are sorted once. Where a name has too many
bytes to sort in one task, its windows are counted by their digests instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shift_analytics.llm.staging import bound_batches, stage
from shift_analytics.llm.textbytes import PrefixHashes, chunks

LENGTH = 200
ANCHOR = 64
#: Bytes of segments sorted at once, unless one name has more.
PORTION_BYTES = 1_000_000
#: The windows of a name with more bytes are counted.
SORTED_BYTES = 4_000_000


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :])


def cut_segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Of each segment: name, content hash, text, start in the text, number of windows, and
    whether the substring that names it occurs more than once in it (so it may repeat itself)."""
    sizes = np.maximum(np.diff(offsets) - LENGTH, 0)
    if not sizes.any():
        return (np.zeros(0, np.int64),) * 5 + (np.zeros(0, bool),)
    hashes = PrefixHashes(data)
    at = np.arange(len(data) - ANCHOR + 1)
    anchors = hashes.of(at, at + ANCHOR)
    # The smallest upper half decides, then the leftmost position, kept in the lower half.
    low = np.uint64(0xFFFFFFFF)
    chosen = sliding_minimum(anchors & ~low | at.astype(np.uint64), LENGTH - ANCHOR + 1) & low
    moves = np.flatnonzero(chosen[1:] != chosen[:-1]) + 1
    renamed = anchors[chosen[moves]] != anchors[chosen[moves - 1]]
    # Text i has windows at offsets[i] .. offsets[i] + sizes[i]; segments start there and where the name changes.
    new = np.zeros(len(data) + 1, bool)
    new[moves[renamed]] = True
    new[offsets[:-1]] = new[offsets[:-1] + sizes] = True
    edges = np.flatnonzero(new)
    text = np.searchsorted(offsets, edges, "right") - 1
    inside = (text < len(sizes)) & (edges < (offsets[:-1] + sizes)[np.minimum(text, len(sizes) - 1)])
    starts, ends, text = edges[inside], edges[1:][inside[:-1]], text[inside]
    again = np.searchsorted(moves, ends) > np.searchsorted(moves, starts, "right")
    content = hashes.of(starts, ends + LENGTH - 1)
    name = anchors[chosen[starts]]
    return name.view(np.int64), content.view(np.int64), text, starts - offsets[text], ends - starts, again


_SEGMENT = "name long, content long, text_key long, start int, windows int, again boolean"


def _segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        for lo, _, data, offsets in chunks(batch.column(1)):
            name, content, text, start, windows, again = cut_segments(data, offsets)
            columns = [name, content, keys[lo + text], start.astype(np.int32), windows.astype(np.int32), again]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in columns], ["name", "content", "text_key", "start", "windows", "again"]
            )


class SuffixSort:
    """Sorts suffixes by their first ``LENGTH`` bytes and finds those that are equal."""

    def __init__(self, data: np.ndarray):
        self.data = np.concatenate([data, np.zeros(8, np.uint8)])
        hashes = PrefixHashes(data)
        self.sums, self.down = hashes.sums, hashes.down
        #: The eight bytes from each position on, as one number.
        self.words = np.ndarray((len(data) + 1,), ">u8", self.data, strides=(1,))

    def agree(self, a: np.ndarray, b: np.ndarray, start: np.ndarray | int, size: int) -> np.ndarray:
        """Whether the hashes of ``size`` bytes from ``start`` on agree."""
        a, b = a + start, b + start
        return (self.sums[a + size] - self.sums[a]) * self.down[a] == (self.sums[b + size] - self.sums[b]) * self.down[b]

    def precedes(self, a: np.ndarray, b: np.ndarray, or_equals: np.ndarray) -> np.ndarray:
        """Whether suffix ``a`` stands before ``b``: a binary search for their common length, then one byte."""
        out = or_equals.copy()
        differ = np.flatnonzero(~self.agree(a, b, 0, LENGTH))
        a, b = a[differ], b[differ]
        common = np.zeros(len(differ), np.int64)
        for size in (128, 64, 32, 16, 8, 4, 2, 1):
            fits = common + size < LENGTH
            common += size * (fits & self.agree(a, b, np.where(fits, common, 0), size))
        out[differ] = self.data[a + common] < self.data[b + common]
        return out

    def sort(self, suffixes: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes in order within their group, and the cluster of each; lone first bytes are left out.

        The first eight bytes make clusters; a mergesort orders each cluster, all of them at once.
        """
        first = self.words[suffixes].astype(np.uint64)
        order = np.lexsort((first, groups))
        suffixes, first, groups = suffixes[order], first[order], groups[order]
        new = np.ones(len(order), bool)
        new[1:] = (first[1:] != first[:-1]) | (groups[1:] != groups[:-1])
        cluster = np.cumsum(new) - 1
        size = np.bincount(cluster)[cluster]
        suffixes, cluster, size = suffixes[size > 1], cluster[size > 1], size[size > 1]
        begin = np.searchsorted(cluster, cluster)
        run = 1
        while len(active := np.flatnonzero(size > run)):
            base, n, own = begin[active], size[active], suffixes[active]
            local = active - base
            other = (local // run) ^ 1
            low = np.minimum(other * run, n)
            high = np.minimum(low + run, n)
            start = low.copy()
            after_equals = local // run % 2 == 1
            while len(open_ := np.flatnonzero(low < high)):
                middle = (low[open_] + high[open_]) // 2
                before = self.precedes(suffixes[base[open_] + middle], own[open_], after_equals[open_])
                low[open_] = np.where(before, middle + 1, low[open_])
                high[open_] = np.where(before, high[open_], middle)
            merged = suffixes.copy()
            merged[base + local // (2 * run) * 2 * run + local % run + low - start] = own
            suffixes, run = merged, 2 * run
        return suffixes, cluster

    def repeated(self, suffixes: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """The suffixes whose first ``LENGTH`` bytes another suffix of their group has too."""
        ordered, cluster = self.sort(suffixes, groups)
        a, b = ordered[:-1], ordered[1:]
        equal = (cluster[1:] == cluster[:-1]) & self.agree(a, b, 0, LENGTH)
        a, b = a[equal], b[equal]
        same = np.ones(len(a), bool)
        for at in range(0, LENGTH, 8):
            same &= self.words[a + at] == self.words[b + at]
        return np.unique(np.concatenate([a[same], b[same]]))


_FOUND = "name long, content long, ranges array<struct<first: int, last: int>>"
_RANGES = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))


def _sort_segments(rows: pa.Table) -> pa.RecordBatch:
    """Ranges of repeated windows of each segment; ``rows`` hold whole groups."""
    raw = rows.column("bytes").combine_chunks().cast(pa.large_binary())
    ends = np.cumsum([0, *(len(b) for b in raw.to_pylist())])
    data = np.frombuffer(b"".join(raw.to_pylist()), np.uint8)
    windows = np.diff(ends) - LENGTH + 1
    suffixes = np.repeat(ends[:-1] - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
    groups = np.unique(rows.column("name").to_numpy(), return_inverse=True)[1]
    found = SuffixSort(data).repeated(suffixes, np.repeat(groups, windows))
    new = np.ones(len(found), bool)
    row = np.searchsorted(ends, found, "right") - 1
    new[1:] = (np.diff(found) > 1) | (np.diff(row) > 0)
    firsts = np.flatnonzero(new)
    lasts = np.append(firsts[1:], len(found)) - 1
    ranges: dict[int, list[dict[str, int]]] = {}
    for r, a, b in zip(row[firsts].tolist(), found[firsts].tolist(), found[lasts[: len(firsts)]].tolist()):
        at = int(ends[r])
        ranges.setdefault(r, []).append({"first": a - at, "last": b - at})
    kept = pa.array(list(ranges), pa.int64())
    return pa.RecordBatch.from_arrays(
        [
            rows.column("name").combine_chunks().take(kept),
            rows.column("content").combine_chunks().take(kept),
            pa.array(list(ranges.values()), _RANGES),
        ],
        ["name", "content", "ranges"],
    )


def _sort_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort segments, which come ordered by name, in portions that hold whole names."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        for lo in range(0, len(batch), 500):
            part = batch.slice(lo, 500)
            name = part.column("name").to_numpy()
            last = int(np.searchsorted(name, name[-1]))
            if last and size > PORTION_BYTES or last and held and size + part.nbytes > 2 * PORTION_BYTES:
                yield _sort_segments(pa.Table.from_batches([*held, part.slice(0, last)]))
                held, size, part = [], 0, part.slice(last)
            held.append(part)
            size += part.nbytes
    if held:
        yield _sort_segments(pa.Table.from_batches(held))


def count_windows(segments: DataFrame) -> DataFrame:
    """Ranges of repeated windows of each segment (``name``, ``content``, ``bytes``), whatever the size of a name.

    Windows are counted before they are shuffled. Those found more than once are joined back to their segments, a join
    that adaptive execution splits where one window is very common.
    """
    windows = segments.select(
        "name", "content", "bytes", F.explode(F.sequence(F.lit(0), F.length("bytes") - LENGTH)).alias("at")
    ).select("name", "content", "at", F.unhex(F.sha2(F.substring("bytes", F.col("at") + 1, F.lit(LENGTH)), 256)).alias("digest"))
    repeated = windows.groupBy("digest").count().where("count > 1").select("digest")
    return (
        windows.join(repeated, "digest")
        .groupBy("name", "content")
        .agg(F.collect_list(F.struct(F.col("at").alias("first"), F.col("at").alias("last"))).alias("ranges"))
    )


def repeated_ranges(keyed: DataFrame) -> DataFrame:
    """Byte ranges of each text (by ``text_key``) that strings occurring elsewhere too cover."""
    bound_batches(keyed.sparkSession)
    segments = keyed.select("text_key", "text").mapInArrow(_segment_batches, _SEGMENT)
    occurs = segments.groupBy("name").agg(F.sum(F.when(F.col("again"), 2).otherwise(1)).alias("times"))
    hits = stage(segments.join(occurs.where("times > 1").select("name"), "name"), "repeated-segments")
    contents = stage(
        hits.groupBy("name", "content").agg(
            F.count(F.lit(1)).alias("copies"),
            F.max("again").alias("again"),
            F.min(F.struct("text_key", "start", "windows")).alias("one"),
        ),
        "segment-contents",
    )
    sizes = contents.groupBy("name").agg(
        (F.count(F.lit(1)) > 1).alias("unlike"), F.max("again").alias("within"), F.sum(F.col("one.windows") + LENGTH).alias("bytes")
    )
    unsettled = (
        contents.join(sizes.where("unlike OR within"), "name")
        .groupBy("one.text_key")
        .agg(F.collect_list(F.struct("name", "content", "one.start", "one.windows", (F.col("bytes") > SORTED_BYTES).alias("hot"))).alias("cut"))
    )
    texts = keyed.select("text_key", F.encode("text", "UTF-8").alias("raw"))
    pieces = texts.join(unsettled, "text_key").select("raw", F.explode("cut").alias("cut")).select(
        "cut.name", "cut.content", "cut.hot", F.expr("substring(raw, cut.start + 1, cut.windows + 199)").alias("bytes")
    )
    found = (
        pieces.where("NOT hot")
        .select("name", "content", "bytes")
        .repartition("name")
        .sortWithinPartitions("name")
        .mapInArrow(_sort_batches, _FOUND)
        .unionByName(count_windows(pieces.where("hot")))
    )
    everything = F.array(F.struct(F.lit(0).alias("first"), (F.col("one.windows") - 1).alias("last")))
    ranges = (
        contents.join(found, ["name", "content"], "left")
        .select("name", "content", F.when(F.col("copies") > 1, everything).otherwise(F.col("ranges")).alias("ranges"))
        .where(F.col("ranges").isNotNull())
    )
    return (
        hits.join(ranges, ["name", "content"])
        .select("text_key", "start", F.explode("ranges").alias("r"))
        .groupBy("text_key")
        .agg(
            F.collect_set(
                F.struct((F.col("start") + F.col("r.first")).alias("start"), (F.col("start") + F.col("r.last") + LENGTH).alias("end"))
            ).alias("covered")
        )
    )


def remove_repeated_bytes(documents: DataFrame) -> DataFrame:
    """``documents`` with ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans``, without ``text``.

    A byte goes when a string of 200 bytes over it also starts anywhere else in
    the table. Null is read as empty; texts under 200 bytes stay whole. Rows that
    repeat are copies of each other, so both lose what they share.
    """
    added = {"kept": T.BinaryType(), "n_bytes": T.LongType(), "n_removed": T.LongType(), "n_spans": T.LongType()}
    documents = documents.drop("text_key", "covered", *added)
    keyed = documents.withColumn("text_key", F.xxhash64("doc_id", "text"))
    joined = keyed.join(repeated_ranges(keyed), "text_key", "left").drop("text_key")
    carried = [c for c in documents.columns if c != "text"]
    schema = T.StructType([*(documents.schema[c] for c in carried), *(T.StructField(k, v) for k, v in added.items())])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, covered in zip(batch.column("text").to_pylist(), batch.column("covered").to_pylist()):
                raw = (text or "").encode()
                kept, at, removed, spans = [], 0, 0, 0
                for start, end in sorted((r["start"], r["end"]) for r in covered or ()):
                    if start > at or not spans:
                        kept.append(raw[at:start])
                        spans += 1
                        at = start
                    if end > at:
                        removed += end - at
                        at = end
                kept.append(raw[at:])
                rows.append((b"".join(kept), len(raw), removed, spans))
            new = [pa.array([r[i] for r in rows], k) for i, k in enumerate((pa.binary(), pa.int64(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in carried), *new], schema.names)

    return joined.select(*carried, "text", "covered").mapInArrow(remove, schema)


def repeated_bytes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of each document repeat elsewhere, and a digest of what remains."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_bytes(documents).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
