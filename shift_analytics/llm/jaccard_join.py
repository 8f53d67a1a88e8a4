"""Near-duplicate documents by an exact Jaccard join of shingle sets over signature trees.

Shingles are dealt into more parts than similar sets can differ in, so such sets agree
in a whole part, where few unlike documents meet. Sets with too many parts that say
little meet at their first few shingles too, frequent ones last: in any fixed order,
similar sets share one of them. The documents that meet form a tree, whose nodes hold
the combined bitmap and the size range of the sets below. Walking pairs of nodes down,
a pair is dropped as soon as its largest possible overlap is too small. What is left is
verified on the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shift_analytics.llm.components import connected_components
from shift_analytics.llm.shingles import shingle_sets
from shift_analytics.llm.staging import bound_batches, stage
from shift_analytics.llm.textbytes import chunks, mix

SHINGLE_WORDS = 5
LEAST_PERCENT = 80
#: Shingles in more than one of so many documents come last in the order of shingles.
FREQUENT_SHARE = 500

BITMAP_WORDS = 8
#: The pairs that the trees let through are looked at again with bitmaps of at least so many bits a shingle.
SHINGLE_BITS = 4
FANOUT = 8
#: Rows of a signature forest, and node pairs looked at together.
FOREST_ROWS = 100_000
NODE_PAIRS = 500_000
#: How often the sets of a group that have no hub yet choose one; those still without are compared in full later.
HUB_CHOICES = 8


def prefix_size(n: np.ndarray, percent: int) -> np.ndarray:
    """How many first shingles of a set of ``n`` any similar set must meet."""
    return n - (n * percent + 99) // 100 + 1


def bitmaps(values: np.ndarray, edges: np.ndarray, words: int) -> pa.Array:
    """One bitmap of so many 64-bit words a set, each shingle setting one bit."""
    marks = np.zeros((len(edges) - 1, 64 * words), np.uint8)
    owner = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    marks[owner, (values & np.uint64(64 * words - 1)).astype(np.int64)] = 1
    return pa.array([row.tobytes() for row in np.packbits(marks, axis=1, bitorder="little")], pa.binary())


def scaled_bitmaps(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """One bitmap a set, of the first power of two of bits (64 or more) that holds ``SHINGLE_BITS`` for each shingle."""
    sizes = np.diff(edges)
    bits = 1 << np.ceil(np.log2(np.maximum(SHINGLE_BITS * sizes, 64))).astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(bits)])
    marks = np.zeros(ends[-1], np.uint8)
    marks[np.repeat(ends[:-1], sizes) + (values & np.repeat(bits - 1, sizes).astype(np.uint64)).astype(np.int64)] = 1
    packed = np.packbits(marks, bitorder="little")
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, pa.py_buffer((ends // 8).astype(np.int32)), pa.py_buffer(packed)]
    )


def _set_sums(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])
    return mix(sums[edges[1:]] - sums[edges[:-1]] + np.diff(edges).astype(np.uint64))


def set_names(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """A hash of each set."""
    return _set_sums(mix(values), edges).view(np.int64)


_PROFILE = "set long, second long, size long, bits binary, wide binary, frequent array<struct<shingle: long, times: long>>"


def _profiles(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per document: its set's name, size and bitmap; on some rows, shingles frequent around it."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("shingle", pa.int64()), ("times", pa.int64())]))
        for batch in batches:
            for lo, hi, data, offsets in chunks(batch.column(1)):
                values, edges = shingle_sets(data, offsets, words)
                ordered = np.sort(values)
                new = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(values) else edges[:0]
                times = np.diff(np.append(new, len(values)))
                often = times > max(1, (hi - lo) / FREQUENT_SHARE)
                frequent = [
                    {"shingle": s, "times": t}
                    for s, t in zip(ordered[new[often]].view(np.int64).tolist(), times[often].tolist())
                ]
                columns = [
                    pa.array(set_names(values, edges)),
                    pa.array(_set_sums(mix(values ^ np.uint64(0x5BD1E995)), edges).view(np.int64)),
                    pa.array(np.diff(edges)),
                    bitmaps(values, edges, BITMAP_WORDS),
                    scaled_bitmaps(values, edges),
                    pa.array([frequent] + [None] * (hi - lo - 1), kind),
                ]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), *columns], ["doc_id", "set", "second", "size", "bits", "wide", "frequent"]
                )

    return profile


def size_limits(most: int, percent: int) -> np.ndarray:
    """Largest size of each size class, up to the one after that of ``most``.

    The larger of two similar sets is in the class of the smaller one or in the next.
    """
    limits = [1]
    while len(limits) < 2 or limits[-2] < most:
        limits.append(max(limits[-1] + 1, (limits[-1] + 1) * 100 // percent))
    return np.array(limits)


def part_numbers(limits: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """For each size class, the number of parts, and how many of them similar sets have in common at least."""
    differing = 2 * limits * (100 - percent) // (100 + percent)
    common = 2 + differing // 12
    return differing + common, common


def meeting_points(
    values: np.ndarray, edges: np.ndarray, percent: int, frequent: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keys of which any two similar sets share one, and the set of each key.

    A key is a part of a set, as dealt for its own size class or the next one. Parts
    without a shingle that isn't frequent don't count. A set with so many of them that
    they may be all it has in common with a similar one has its first shingles as keys too.
    """
    sizes = np.diff(edges)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    late = np.zeros(len(values), bool)
    if len(frequent):
        late = frequent[np.minimum(np.searchsorted(frequent, values), len(frequent) - 1)] == values
    limits = size_limits(int(sizes.max(initial=1)), percent)
    parts, common = part_numbers(limits, percent)
    own_class = np.searchsorted(limits, sizes)
    spread, summed = mix(values ^ np.uint64(0x2545F4914F6CDD1D)), mix(values)
    found, sets = [], []
    vague = np.zeros(len(sizes), bool)
    for step in (0, 1):
        size_class = own_class + step
        number = parts[size_class]
        firsts = np.cumsum(number) - number
        slot = firsts[owner] + (spread % number[owner].astype(np.uint64)).astype(np.int64)
        sums = np.zeros(number.sum(), np.uint64)
        np.add.at(sums, slot, summed)
        telling = np.zeros(len(sums), bool)
        telling[slot[~late]] = True
        of = np.repeat(np.arange(len(sizes)), number)
        place = np.arange(len(sums)) - firsts[of] + (size_class[of] << 40)
        found.append(mix(sums + mix(place.astype(np.uint64)))[telling])
        sets.append(of[telling])
        vague |= number - np.bincount(of[telling], minlength=len(sizes)) >= common[size_class]
    early = np.concatenate([[0], np.cumsum(~late)])
    before = early[:-1] - early[edges[owner]]
    total = (early[edges[1:]] - early[edges[:-1]])[owner]
    rank = np.where(late, total + np.arange(len(values)) - edges[owner] - before, before)
    first = (rank < prefix_size(sizes, percent)[owner]) & vague[owner]
    return np.concatenate([*found, values[first]]), np.concatenate([*sets, owner[first]])


def _meeting_points(words: int, percent: int, frequent: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The keys at which each set meets similar ones."""

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in chunks(batch.column(0)):
                values, edges = shingle_sets(data, offsets, words)
                names = set_names(values, edges)
                first = np.zeros(len(names), bool)
                first[np.unique(names, return_index=True)[1]] = True
                keys, sets = meeting_points(values, edges, percent, frequent)
                kept = first[sets]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[kept].view(np.int64)), pa.array(names[sets[kept]])], ["point", "set"]
                )

    return meet


class SignatureForest:
    """A signature tree over the sets of each group; groups are runs of equal ``group``."""

    def __init__(self, group: np.ndarray, sizes: np.ndarray, bits: np.ndarray, labels: np.ndarray, percent: int):
        self.percent = percent
        excess = sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
        #: Leaves first: combined bits, least and largest size, largest excess, least and largest label.
        self.levels = [(bits, sizes, sizes, excess, labels, labels)]
        self.children: list[np.ndarray] = []
        while True:
            local = np.arange(len(group)) - np.searchsorted(group, group)
            starts = np.flatnonzero(local % FANOUT == 0)
            bits, low, high, excess, first, last = self.levels[-1]
            self.levels.append(
                (
                    np.bitwise_or.reduceat(bits, starts),
                    np.minimum.reduceat(low, starts),
                    np.maximum.reduceat(high, starts),
                    np.maximum.reduceat(excess, starts),
                    np.minimum.reduceat(first, starts),
                    np.maximum.reduceat(last, starts),
                )
            )
            self.children.append(np.append(starts, len(group)))
            group = group[starts]
            if (group[1:] != group[:-1]).all():
                return

    def possible(self, level: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Whether sets below nodes ``i`` and ``j`` could be similar and aren't linked yet."""
        bits, low, high, excess, first, last = self.levels[level]
        sizes = (high[i] * 100 >= low[j] * self.percent) & (high[j] * 100 >= low[i] * self.percent)
        overlap = np.bitwise_count(bits[i] & bits[j]).sum(axis=1, dtype=np.int64) + np.minimum(excess[i], excess[j])
        enough = overlap * (100 + self.percent) >= (low[i] + low[j]) * self.percent
        return sizes & enough & (np.minimum(first[i], first[j]) != np.maximum(last[i], last[j]))

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of leaves that no bound rules out, in portions."""
        top = len(self.levels) - 1
        roots = np.arange(len(self.levels[top][0]))
        waiting = [(top, roots, roots)]
        while waiting:
            level, i, j = waiting.pop()
            if len(i) > NODE_PAIRS // FANOUT**2 and len(i) > 1:
                half = len(i) // 2
                waiting += [(level, i[:half], j[:half]), (level, i[half:], j[half:])]
                continue
            starts = self.children[level - 1]
            wide, high = starts[i + 1] - starts[i], starts[j + 1] - starts[j]
            pair = np.repeat(np.arange(len(i)), wide * high)
            at = np.arange(len(pair)) - np.repeat(np.cumsum(wide * high) - wide * high, wide * high)
            x, y = starts[i][pair] + at // high[pair], starts[j][pair] + at % high[pair]
            kept = (x < y) if level == 1 else (x <= y)
            x, y = x[kept], y[kept]
            kept = self.possible(level - 1, x, y)
            if kept.any():
                if level == 1:
                    yield x[kept], y[kept]
                else:
                    waiting.append((level - 1, x[kept], y[kept]))


def hubs(forest: SignatureForest, group: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sets that could be similar to a hub of their group, and that hub: at most one pair a set.

    The first set of a group by ``order`` is a hub. Of those that can't be similar to it the
    first is the next hub, and so on.
    """
    left = np.lexsort((order, group))
    sets, found = [left[:0]], [left[:0]]
    for _ in range(HUB_CHOICES):
        if not len(left):
            break
        first = np.append(True, group[left[1:]] != group[left[:-1]])
        hub = left[np.flatnonzero(first)[np.cumsum(first) - 1]]
        near = ~first & forest.possible(0, left, hub)
        sets.append(left[near])
        found.append(hub[near])
        left = left[~first & ~near]
    return np.concatenate(sets), np.concatenate(found)


def _candidates(percent: int, choice: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pairs of sets that could be similar and aren't linked yet.

    These are ``every`` pair that the trees let through, or those of each set with a hub:
    the ``same`` one at all points as far as possible, or ``other`` ones at each point.
    """

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_groups(batches, "point", FOREST_ROWS):
            bits = np.frombuffer(b"".join(rows.column("bits").to_pylist()), "<u8").reshape(-1, BITMAP_WORDS)
            names = rows.column("set").to_numpy()
            points = rows.column("point").to_numpy()
            forest = SignatureForest(points, rows.column("size").to_numpy(), bits, rows.column("label").to_numpy(), percent)
            order = names if choice == "same" else mix((names ^ points).view(np.uint64))
            for i, j in forest.pairs() if choice == "every" else [hubs(forest, points, order)]:
                a, b = np.maximum(names[i], names[j]), np.minimum(names[i], names[j])
                order = np.lexsort((b, a))
                a, b = a[order], b[order]
                new = np.ones(len(a), bool)
                new[1:] = (a[1:] != a[:-1]) | ((choice != "same") & (b[1:] != b[:-1]))
                yield pa.RecordBatch.from_arrays([pa.array(a[new]), pa.array(b[new])], ["set", "hub"])

    return walk


def _folded(bitmaps: pa.Array, words: int) -> np.ndarray:
    """Scaled bitmaps of one length as rows of ``words`` words, onto which longer ones are folded."""
    rows = np.frombuffer(b"".join(bitmaps.to_pylist()), "<u8").reshape(len(bitmaps), -1, words)
    return np.bitwise_or.reduce(rows, axis=1)


def possible_overlap(a: pa.Array, b: pa.Array, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """The most shingles that the sets of each pair can share, by their scaled bitmaps.

    Each bit that only one set has stands for a shingle that only it has.
    """
    words = [pc.binary_length(side).to_numpy() // 8 for side in (a, b)]
    overlap = np.zeros(len(a), np.int64)
    for m, n in np.unique(np.stack(words, axis=1), axis=0).tolist():
        at = np.flatnonzero((words[0] == m) & (words[1] == n))
        x, y = (_folded(side.take(pa.array(at)), min(m, n)) for side in (a, b))
        only = [np.bitwise_count(p & ~q).sum(axis=1, dtype=np.int64) for p, q in ((x, y), (y, x))]
        overlap[at] = np.minimum(size_a[at] - only[0], size_b[at] - only[1])
    return overlap


def _still_possible(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Drop pairs whose scaled bitmaps differ in more bits than similar sets differ in shingles."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [batch.column(k).to_numpy() for k in (4, 5)]
            overlap = possible_overlap(batch.column(2), batch.column(3), *sizes)
            kept = pa.array(overlap * (100 + percent) >= (sizes[0] + sizes[1]) * percent)
            yield pa.RecordBatch.from_arrays([batch.column(k).filter(kept) for k in (0, 1)], ["set", "hub"])

    return check


def _whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows that never cut a run of equal keys."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        keys = batch.column(key).to_numpy()
        cut = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if (keys != keys[-1]).any() else 0
        continues = bool(held) and held[-1].column(key)[-1].as_py() == keys[0]
        if held and size >= rows and (cut or not continues):
            cut = cut if continues else 0
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held, size, batch = [], 0, batch.slice(cut)
        held.append(batch)
        size += len(batch)
    if size:
        yield pa.Table.from_batches(held)


def _verify(words: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compare each text with its hub, which comes first among the rows of one hub."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub, hub_set = None, np.zeros(0, np.uint64)
        for batch in batches:
            hubs, sets = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            linked = []
            for lo, hi, data, offsets in chunks(batch.column(2)):
                values, edges = shingle_sets(data, offsets, words)
                for i in range(lo, hi):
                    own = values[edges[i - lo] : edges[i - lo + 1]]
                    if sets[i] == hubs[i]:
                        hub, hub_set = hubs[i], own
                    elif hubs[i] == hub:
                        common = len(np.intersect1d(own, hub_set, assume_unique=True))
                        if 100 * common >= percent * (len(own) + len(hub_set) - common):
                            linked.append((sets[i], hub))
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[k] for x in linked], pa.int64()) for k in (0, 1)], ["a", "b"]
            )

    return verify


def near_duplicate_documents(
    documents: DataFrame, words: int = SHINGLE_WORDS, percent: int = LEAST_PERCENT
) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reached by links.

    Two documents link when the shared part of their shingle sets is at least
    ``percent`` of the union. Texts that are null or have no words link with
    nothing. Rows that repeat get one result each; a null id takes part as a text,
    but never names a component unless no other id is there.
    """
    texts = documents.select("doc_id", "text")
    id_type = texts.schema["doc_id"].dataType.simpleString()
    bound_batches(documents.sparkSession)
    profiles = stage(texts.mapInArrow(_profiles(words), f"doc_id {id_type}, {_PROFILE}"), "shingle-profiles")
    frequent = _frequent_shingles(profiles)
    sets = profiles.where("size > 0").groupBy("set").agg(
        F.min("doc_id").alias("example"), F.first("size").alias("size"), F.first("bits").alias("bits"), F.first("wide").alias("wide")
    )
    entries = texts.select("text").mapInArrow(_meeting_points(words, percent, frequent), "point long, set long")
    at_point = Window.partitionBy("point").orderBy("set")
    neighbours = entries.repartition("point").select(
        "point", "set", F.lag("set").over(at_point).alias("before"), F.lead("set").over(at_point).alias("after")
    )
    # One row for each set at a point where it isn't alone; copies of it follow each other.
    ends = neighbours.where("before IS NULL OR before <> set")
    meetings = stage(ends.where("before IS NOT NULL OR after IS NOT NULL").select("point", "set"), "meetings")

    def links(labels: DataFrame | None, choice: str) -> DataFrame:
        rows = meetings.join(sets.drop("example", "wide"), "set")
        rows = rows.withColumn("label", F.col("set")) if labels is None else (
            rows.join(labels, rows["set"] == labels["node"], "left").withColumn("label", F.coalesce("component", "set"))
        )
        met = (
            rows.select("point", "set", "size", "bits", "label")
            .repartition("point")
            .sortWithinPartitions("point", "size", "set")
            .mapInArrow(_candidates(percent, choice), "set long, hub long")
        )
        met = met.groupBy("set").agg(F.min("hub").alias("hub")) if choice == "same" else met.distinct()
        own = sets.select("set", F.col("wide").alias("wide_a"), F.col("size").alias("size_a"))
        other = sets.select(F.col("set").alias("hub"), F.col("wide").alias("wide_b"), F.col("size").alias("size_b"))
        compared = met.join(own, "set").join(other, "hub").select("set", "hub", "wide_a", "wide_b", "size_a", "size_b")
        pairs = stage(compared.mapInArrow(_still_possible(percent), "set long, hub long"), "similar-candidates")
        members = pairs.unionByName(pairs.select(F.col("hub").alias("set"), "hub").distinct())
        wanted = stage(
            members.join(sets.select("set", "example"), "set")
            .groupBy("example")
            .agg(F.collect_set(F.struct("hub", "set")).alias("at")),
            "texts-to-compare",
        )
        compared = (
            texts.join(wanted, F.col("doc_id") == F.col("example"))
            .select(F.explode("at").alias("at"), "text")
            .select("at.hub", "at.set", "text")
            .repartition("hub")
            .sortWithinPartitions("hub", F.col("set") != F.col("hub"))
        )
        return stage(compared.mapInArrow(_verify(words, percent), "a long, b long"), "similar-sets")

    # Large families of near copies grow together by a few links a set.
    found = links(None, "same")
    found = found.unionByName(links(connected_components(found), "other"))
    # What these links leave apart is compared in full.
    found = found.unionByName(links(connected_components(found), "every"))
    components = connected_components(found)
    grouped = profiles.join(components, profiles["set"] == components["node"], "left").withColumn(
        "group", F.coalesce("component", "set")
    )
    smallest = grouped.where("size > 0").groupBy("group").agg(F.min("doc_id").alias("smallest"))
    return grouped.join(smallest, "group", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.coalesce("smallest", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def _frequent_shingles(profiles: DataFrame) -> np.ndarray:
    """Shingles counted as frequent, ascending.

    A shingle that more than one in ``FREQUENT_SHARE`` documents has is so frequent
    in some stretch of documents too, and only those counts are summed. At most
    four times ``FREQUENT_SHARE`` times the mean set size come to the driver.
    """
    least = profiles.count() / FREQUENT_SHARE / 4
    rows = (
        profiles.select(F.explode("frequent").alias("f"))
        .groupBy("f.shingle")
        .agg(F.sum("f.times").alias("times"))
        .where((F.col("times") >= least) & (F.col("times") > 2))
        .select("shingle")
    )
    return np.sort(np.array([r[0] for r in rows.collect()], np.int64).view(np.uint64))


def one_document_per_group(documents: DataFrame) -> DataFrame:
    """The first document of each near-duplicate group, and every document without words."""
    first = near_duplicate_documents(documents).where("doc_id <=> component_id").select("doc_id").distinct()
    return documents.join(first, documents["doc_id"].eqNullSafe(first["doc_id"]), "left_semi")


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return near_duplicate_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), words=4, percent=85)
