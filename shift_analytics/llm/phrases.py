"""Phrase collocations from a weighted de Bruijn graph of word sequences.

Nodes are runs of up to three words and an edge is four words, joining the run it
begins with to the run it ends with. Only edges are counted in the text; end marks
after each piece make edges of its last words too. All shorter phrases follow from
the graph: a node occurs as often as the edges that leave it, and an edge into an end
mark is the correction for occurrences that no further word follows.

Counted phrases travel in compressed parcels, dealt by a hash of the whole phrase: a
very common word or word pair spreads over all tasks, and a task never holds more than
one parcel bucket of a bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shift_analytics.llm.components import connected_components
from shift_analytics.llm.staging import bound_batches, release_shuffles, stage
from shift_analytics.llm.textbytes import LOWER, chunks, mix, word_bounds

#: Words in the longest phrase, so in an edge of the graph.
LONGEST = 4
LEAST_COUNT = 30
CONTAINED_PERCENT = 80
TOP = 2000
#: Bytes of text whose phrases are counted together in one step of a task.
BUCKET_BYTES = 2_000_000

#: Pieces of text end at these; they, spaces and tabs separate words.
PIECE_ENDS = np.zeros(256, bool)
PIECE_ENDS[list(b".,;:!?\n\x0b\x0c\r")] = True
WORDS = ~PIECE_ENDS
WORDS[[9, 32]] = False
#: Stands after the last word of a piece; no word holds it.
END = 10

_PARCELS = "lang string, bucket int, parcel binary, phrase string, count long"


def _gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The given slices of ``data`` one after another, and their offsets."""
    offsets = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    small = np.int32 if len(data) + offsets[-1] < 2**31 else np.int64
    index = np.repeat((starts - offsets[:-1]).astype(small), lengths)
    index += np.arange(offsets[-1], dtype=small)
    return data[index], offsets


def _strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def _parts(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of an array of strings."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, strings.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def edges(data: np.ndarray) -> pa.Array:
    """For every word of a chunk of texts, it and what follows in its piece: four words or end marks."""
    data = LOWER[data]
    starts, ends = word_bounds(data, WORDS)
    if not len(starts):
        return _strings(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    piece = np.cumsum(PIECE_ENDS[data])[starts]
    piece = np.cumsum(np.append(False, piece[1:] != piece[:-1]))
    # Each word at its place in a sequence that has end marks after every piece.
    place = np.arange(len(starts)) + (LONGEST - 1) * piece
    lengths = np.ones(place[-1] + LONGEST, np.int64)
    lengths[place] = ends - starts
    at = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths + 1, out=at[1:])
    spaced = np.full(at[-1], 32, np.uint8)
    spaced[at[:-1]] = END
    words, offsets = _gather(data, starts, ends - starts)
    spaced[np.arange(len(words)) + np.repeat(at[place] - offsets[:-1], ends - starts)] = words
    return _strings(*_gather(spaced, at[place], at[place + LONGEST] - 1 - at[place]))


def _buckets(data: np.ndarray, offsets: np.ndarray, buckets: int) -> np.ndarray:
    """A bucket for each string, by its length and the eight bytes at its start, middle and end."""
    starts, lengths = offsets[:-1], np.diff(offsets)
    padded = np.append(data, np.zeros(8, np.uint8))
    eight = np.ndarray(len(data) + 1, np.uint64, padded, strides=(1,))
    rest = np.maximum(lengths - 8, 0)
    mask = np.uint64(2**64 - 1) >> (8 * (8 - np.minimum(np.maximum(lengths, 1), 8))).astype(np.uint64)
    value = lengths.astype(np.uint64)
    for at in (starts, starts + rest // 2, starts + rest):
        value = mix(value + (eight[at] & mask))
    return (value % np.uint64(buckets)).astype(np.int64)


def _parcels(lang: str, phrases: pa.Array, counts: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """Counted phrases of one language, packed by bucket."""
    if not len(phrases):
        return
    bucket = _buckets(*_parts(phrases), buckets)
    order = np.argsort(bucket, kind="stable")
    bucket, counts = bucket[order], counts[order]
    data, offsets = _parts(phrases.take(pa.array(order)))
    edges = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1))
    codec = pa.Codec("zstd", 1)
    parcels = []
    for lo, hi in zip(edges[:-1].tolist(), edges[1:].tolist()):
        lengths = np.diff(offsets[lo : hi + 1])
        raw = b"".join((lengths.tobytes(), counts[lo:hi].tobytes(), data[offsets[lo] : offsets[hi]].tobytes()))
        parcels.append(np.array([hi - lo, len(raw)], np.int64).tobytes() + codec.compress(raw, asbytes=True))
    n = len(parcels)
    yield pa.RecordBatch.from_arrays(
        [pa.repeat(lang, n), pa.array(bucket[edges[:-1]], pa.int32()), pa.array(parcels, pa.binary()),
         pa.nulls(n, pa.string()), pa.nulls(n, pa.int64())],
        ["lang", "bucket", "parcel", "phrase", "count"],
    )


def _open(parcel: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lengths, counts and bytes of a parcel's phrases."""
    n, size = np.frombuffer(parcel, np.int64, 2).tolist()
    raw = pa.Codec("zstd").decompress(parcel[16:], size)
    return (np.frombuffer(raw, np.int64, n), np.frombuffer(raw, np.int64, n, 8 * n), np.frombuffer(raw, np.uint8, offset=16 * n))


def _count_edges(buckets: int):
    """Edges of documents' texts, counted for each chunk of text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang")
            for lang in pc.unique(langs):
                for _, _, data, _ in chunks(batch.filter(pc.equal(langs, lang)).column("text")):
                    found = edges(data).value_counts()
                    yield from _parcels(lang.as_py(), found.field(0), found.field(1).to_numpy(), buckets)

    return count


def _sum_phrases(least: int, buckets: int, words: int):
    """Totals of phrases of ``words`` words: the common ones, and the flow into phrases a word shorter."""

    def whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, list]]:
        """Parcels by language, in groups that share no bucket with each other."""
        bucket, opened, size = None, {}, 0
        for batch in batches:
            for lang, b, parcel in zip(*(batch.column(i) for i in range(3))):
                if b.as_py() != bucket and size > BUCKET_BYTES:
                    yield opened
                    opened, size = {}, 0
                bucket = b.as_py()
                found = _open(parcel.as_py())
                opened.setdefault(lang.as_py(), []).append(found)
                size += len(found[2])
        if opened:
            yield opened

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_buckets(batches):
            for lang, opened in group.items():
                lengths, counts, data = (np.concatenate(x) for x in zip(*opened))
                phrase, counts = _summed(_strings(data, np.append(0, np.cumsum(lengths))), counts)
                data, offsets = _parts(phrase)
                ended = np.append(0, np.cumsum(data == END, dtype=np.int32))[offsets]
                common = np.flatnonzero((counts >= least) & (np.diff(ended) == 0))
                yield _counted(lang, phrase.take(pa.array(common)).cast(pa.large_string()), counts[common])
                if words == 1:  # all words of a language, as the count of an empty phrase
                    yield _counted(lang, pa.array([""]), counts.sum(keepdims=True))
                else:
                    spaces = np.flatnonzero(data == 32)
                    last = spaces[np.searchsorted(spaces, offsets[1:]) - 1]
                    yield from _parcels(lang, *_summed(_strings(*_gather(data, offsets[:-1], last - offsets[:-1])), counts), buckets)

    return total


def _counted(lang: str, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    n = len(phrases)
    return pa.RecordBatch.from_arrays(
        [pa.repeat(lang, n), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary()), phrases.cast(pa.string()), pa.array(counts)],
        ["lang", "bucket", "parcel", "phrase", "count"],
    )


def _summed(phrases: pa.Array, counts: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Equal phrases as one, with the sum of their counts (exact below 2**53)."""
    found = phrases.dictionary_encode()
    return found.dictionary, np.bincount(found.indices, counts, len(found.dictionary)).astype(np.int64)


def phrase_counts(documents: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``count`` of all phrases of 1 to 4 words that occur ``least`` times in a language.

    Rows of an empty phrase (0 words) add up to the number of all words of a language.
    Phrases don't cross the ends of pieces, and A-Z are lower-cased. Null texts are
    read as empty, and a null language as ``und``. Repeated rows count each time.
    """
    bound_batches(documents.sparkSession)
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = min(size // BUCKET_BYTES + 1, 2**31 - 1)
    parcels = texts.mapInArrow(_count_edges(buckets), _PARCELS)
    found = None
    for words in range(LONGEST, 0, -1):
        dealt = parcels.select("lang", "bucket", "parcel").repartition("bucket").sortWithinPartitions("bucket")
        table = stage(dealt.mapInArrow(_sum_phrases(least, buckets, words), _PARCELS), "phrases")
        common = table.where("phrase IS NOT NULL").select("lang", "phrase", F.when(F.col("phrase") == "", 0).otherwise(words).alias("words"), "count")
        found = common if found is None else found.unionByName(common)
        parcels = table.where("parcel IS NOT NULL")
        del dealt
        release_shuffles(documents.sparkSession)
    return found


def compact_paths(edges: DataFrame) -> DataFrame:
    """``lang``, ``phrase`` and ``path``: each edge with the words of the unbranched path that it lies on.

    ``edges`` holds ``lang`` and ``phrase`` (four words), no pair twice. A path runs on
    through every node that one edge enters and one edge leaves. A ring without
    branches begins at its first phrase in byte order.
    """
    words = F.split("phrase", " ")
    node = lambda first: F.array_join(F.slice(words, first, LONGEST - 1), " ")
    known = stage(
        edges.select(F.monotonically_increasing_id().alias("id"), "lang", "phrase", node(1).alias("tail"), node(2).alias("head")),
        "edges",
    )
    only = lambda end: known.groupBy("lang", F.col(end).alias("node")).agg(F.count(F.lit(1)).alias("n"), F.min("id").alias(end)).where("n = 1")
    links = only("head").drop("n").join(only("tail").drop("n"), ["lang", "node"]).select("head", "tail").where("head <> tail")
    paths = known.join(connected_components(links), known.id == F.col("node"))

    def walk(edges: pa.Table) -> pa.Table:
        rows = {r["tail"]: r for r in edges.to_pylist()}
        heads = {r["head"] for r in rows.values()}
        at = min(rows.values(), key=lambda r: (r["tail"] in heads, r["phrase"].encode()))
        text, left = [at["tail"]], len(rows)
        while at and left:
            text.append(at["phrase"].rsplit(" ", 1)[1])
            at, left = rows.get(at["head"]), left - 1
        return edges.select(["lang", "phrase"]).append_column("path", pa.array([" ".join(text)] * len(edges), pa.string()))

    return (
        paths.select("lang", "phrase", "tail", "head", "component")
        .groupBy("component")
        .applyInArrow(walk, "lang string, phrase string, path string")
    )


def collocations(
    documents: DataFrame, least: int = LEAST_COUNT, contained_percent: int = CONTAINED_PERCENT, top: int = TOP
) -> DataFrame:
    """The ``top`` phrases of 2 to 4 words of each language whose parts occur mostly together.

    A phrase that occurs ``a`` times is cut where its parts, which occur ``l`` and ``r``
    times, fit together worst; its score there is ``2a / (l + r)`` in millionths. A
    phrase is left out if a longer one holds it in ``contained_percent`` of its
    occurrences. ``n`` counts all words of the language, and ``path`` gives the whole
    passage when a phrase of four words is part of a longer fixed one. Documents
    without text or words add nothing; an empty table gives no rows.
    """
    counts = phrase_counts(documents, least)
    phrases = counts.where("words > 0")
    tokens = F.split("phrase", " ")
    part = lambda start, n: F.array_join(F.slice(tokens, start, n), " ")
    candidates = phrases.where("words > 1")
    part_counts = lambda name, n: phrases.select("lang", F.col("phrase").alias(name), F.col("count").alias(n))
    wide = lambda c: F.col(c).cast("decimal(20,0)")
    cuts = (
        candidates.select("lang", "phrase", "words", F.col("count").alias("a"), F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
        .withColumn("first", part(F.lit(1), F.col("k")))
        .withColumn("rest", part(F.col("k") + 1, F.col("words")))
        .join(part_counts("first", "l"), ["lang", "first"])
        .join(part_counts("rest", "r"), ["lang", "rest"])
        .withColumn("a2", wide("a") * 2_000_000)
        .withColumn("lr", wide("l") + wide("r"))
        .withColumn("score", F.expr("a2 div lr"))
    )
    scored = cuts.groupBy("lang", "phrase", "words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("worst"))
    inner = F.expr("explode(flatten(transform(sequence(2, words - 1), n -> transform(sequence(1, words - n + 1), i -> struct(i, n)))))")
    holders = (
        phrases.where("words > 2")
        .select("lang", "phrase", "count", inner.alias("at"))
        .groupBy("lang", part(F.col("at.i"), F.col("at.n")).alias("phrase"))
        .agg(F.max("count").alias("held"))
    )
    kept = scored.join(holders, ["lang", "phrase"], "left").where(
        F.coalesce(F.col("held") * 100 < F.col("a") * contained_percent, F.lit(True))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("worst.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("words = 0").groupBy("lang").agg(F.sum("count").alias("n"))
    paths = compact_paths(candidates.where(F.col("words") == LONGEST).select("lang", "phrase"))
    return best.join(totals, "lang").join(paths, ["lang", "phrase"], "left").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "worst.l", "worst.r", "n", "worst.score", "path"
    )


def phrase_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language in the documents."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet").select("lang", "text"))
