"""Document fingerprints of improbable features.

Every window of 16 bytes has an entropy, and some entropies are rare in the corpus. In
each stretch of a text the window with the rarest entropy is its feature; windows that
win several overlapping stretches are kept and inserted into Bloom filters, a new one
for every 160 features. Texts that share passages share features, so the filters'
common bits, less those expected by chance, tell how much two texts have in common.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shift_analytics.llm.staging import bound_batches
from shift_analytics.llm.textbytes import PrefixHashes, chunks

WINDOW = 16
#: Overlapping windows that compete with each other, and how many such stretches a feature wins.
STRETCH = 16
LEAST_WINS = 2
#: Texts under so many bytes have shorter windows, and all of them count.
SHORT_TEXT = 48
SHORT_WINDOW = 6
#: Steps in which entropies from 0 to the most possible are told apart.
LEVELS = 1000
FILTER_BITS = 2048
HASHES = 5
FILTER_FEATURES = 160

#: Texts worked on together; the arrays of a step take about a hundred times as much.
CHUNK_BYTES = 500_000

# c * log2(c) for each number of equal bytes in a window, in whole millionths: sums are exact in any order.
_TERMS = np.array([round(c * np.log2(c) * 1e6) if c else 0 for c in range(WINDOW + 1)], np.int64)
_GAINS = np.diff(_TERMS)
_MOST = WINDOW * np.log2(WINDOW) * 1e6


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """The entropy level of the window that begins at each byte but the last ``WINDOW - 1``."""
    if len(data) < WINDOW:
        return np.zeros(0, np.int64)
    later = np.zeros(len(data), np.uint8)  # equal bytes in the rest of the window that begins here
    earlier = np.zeros(len(data), np.uint8)  # and in the one that ends here
    for d in range(1, WINDOW):
        equal = data[:-d] == data[d:]
        later[:-d] += equal
        earlier[d:] += equal
    # The window moves on by a byte: one leaves its equals, another joins its own.
    sums = np.empty(len(data) - WINDOW + 1, np.int64)
    sums[0] = _TERMS[np.bincount(data[:WINDOW])].sum()
    sums[1:] = _GAINS[earlier[WINDOW:]] - _GAINS[later[: -WINDOW]]
    np.cumsum(sums, out=sums)
    return ((_MOST - sums) * (LEVELS / _MOST)).astype(np.int64).clip(0, LEVELS - 1)


def _inside(offsets: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` windows lie within one text (its last byte is the newline after it)."""
    inside = np.zeros(n + 1, np.int8)
    lengths = np.diff(offsets) - 1
    starts, ends = offsets[:-1][lengths >= WINDOW], (offsets[1:] - WINDOW)[lengths >= WINDOW]
    np.add.at(inside, starts, 1)
    np.add.at(inside, ends, -1)
    return np.cumsum(inside[:-1]) > 0


def entropy_counts(documents: DataFrame) -> DataFrame:
    """``level`` and ``n``: how many windows of all texts have each entropy level."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LEVELS, np.int64)
        for batch in batches:
            for _, _, data, offsets in chunks(batch.column(0), CHUNK_BYTES):
                levels = entropy_levels(data)
                total += np.bincount(levels[_inside(offsets, len(levels))], minlength=LEVELS)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["level", "n"])

    bound_batches(documents.sparkSession)
    return documents.select("text").mapInArrow(count, "level long, n long").groupBy("level").agg(F.sum("n").alias("n"))


def rarity_ranks(documents: DataFrame) -> np.ndarray:
    """The rank of each entropy level, the rarest in the documents first; levels that don't occur come last.

    Fingerprints can be compared when they were made with the same ranks.
    """
    ranks = np.full(LEVELS, LEVELS, np.int64)
    found = sorted((r.n, r.level) for r in entropy_counts(documents).collect())  # at most LEVELS rows
    ranks[[level for _, level in found]] = np.arange(len(found))
    return ranks


def _least_in_stretch(keys: np.ndarray) -> np.ndarray:
    """The least of each ``STRETCH`` keys in a row."""
    n = len(keys) - STRETCH + 1
    blocks = np.append(keys, np.full(-len(keys) % STRETCH, keys.max())).reshape(-1, STRETCH)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(ahead[:n], behind[STRETCH - 1 : STRETCH - 1 + n])


def features(data: np.ndarray, offsets: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's features in their order, and the text of each.

    Texts too short for a choice, under ``SHORT_TEXT`` bytes, have all their windows of
    ``SHORT_WINDOW`` bytes as features, or themselves; an empty text has none.
    """
    lengths = np.diff(offsets) - 1
    # Every short window of the short texts.
    short = np.flatnonzero((lengths > 0) & (lengths < SHORT_TEXT))
    windows = np.maximum(1, lengths[short] - SHORT_WINDOW + 1)
    text = np.repeat(short, windows)
    at = offsets[text] + np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
    end = np.minimum(at + SHORT_WINDOW, offsets[text + 1] - 1)
    levels = entropy_levels(data)
    if len(levels) >= STRETCH:
        least = _least_in_stretch(ranks[levels] << 40 | np.arange(len(levels))) & (1 << 40) - 1
        owner = np.searchsorted(offsets, np.arange(len(least)), "right") - 1
        whole = (np.arange(len(least)) + STRETCH - 1 + WINDOW < offsets[owner + 1]) & (lengths[owner] >= SHORT_TEXT)
        # Stretches won by the same window follow each other.
        won = least[whole]
        edges = np.flatnonzero(np.diff(won, prepend=-1, append=-1)) if len(won) else np.zeros(1, np.int64)
        chosen = won[edges[:-1]][np.diff(edges) >= LEAST_WINS]
        at, end = np.append(at, chosen), np.append(end, chosen + WINDOW)
        text = np.append(text, np.searchsorted(offsets, chosen, "right") - 1)
    hashes = PrefixHashes(data)
    found = hashes.of(at, end)
    # Each feature once a text, where it stands first.
    order = np.lexsort((at, found, text))
    new = np.append(True, (np.diff(found[order]) != 0) | (np.diff(text[order]) != 0))[: len(order)]
    kept = order[new]
    kept = kept[np.lexsort((at[kept], text[kept]))]
    return found[kept], text[kept]


def digests(data: np.ndarray, offsets: np.ndarray, ranks: np.ndarray) -> list[str]:
    """The chained filters of each text of a chunk, in base64; an empty text has an empty digest."""
    found, text = features(data, offsets, ranks)
    edges = np.searchsorted(text, np.arange(len(offsets)))
    filters = np.append(0, np.cumsum(-(-np.diff(edges) // FILTER_FEATURES)))
    row = filters[text] + (np.arange(len(text)) - edges[text]) // FILTER_FEATURES
    bits = np.zeros((filters[-1], FILTER_BITS), bool)
    for k in range(HASHES):
        bits[row, (found >> np.uint64(11 * k)).astype(np.int64) % FILTER_BITS] = True
    packed = np.packbits(bits, axis=1)
    return [base64.b64encode(packed[a:b].tobytes()).decode() for a, b in zip(filters[:-1], filters[1:])]


def _digest_column(texts: pa.Array, ranks: np.ndarray) -> list[str]:
    return [d for _, _, data, offsets in chunks(texts, CHUNK_BYTES) for d in digests(data, offsets, ranks)]


def fingerprint(ranks: np.ndarray) -> Callable[[Column | str], Column]:
    """A function that gives a text column's fingerprints with these :func:`rarity_ranks`; null is read as empty."""

    @F.pandas_udf(T.StringType())
    def digest(texts: pd.Series) -> pd.Series:
        found = _digest_column(pa.array(texts, pa.large_string(), from_pandas=True), ranks)
        return pd.Series(found, texts.index, dtype=object)

    return digest


def compared_fingerprints(ranks: np.ndarray) -> Callable[..., Column]:
    """A function of several text columns: their ``fingerprints``, and the ``likeness`` of the first to each other one.

    The same as :func:`fingerprint` and :func:`likeness`, but one Python worker does both for a
    task, and a text that comes again within a batch is read once.
    """

    @F.pandas_udf("fingerprints array<string>, likeness array<double>")
    def compare(*columns: pd.Series) -> pd.DataFrame:
        texts = pa.array(pd.concat(columns), pa.large_string(), from_pandas=True).dictionary_encode("encode")
        found = np.array(_digest_column(texts.dictionary, ranks), object)[texts.indices.to_numpy()]
        rows = found.reshape(len(columns), -1).T.tolist()
        return pd.DataFrame({"fingerprints": rows, "likeness": [[_likeness(row[0], x) for x in row[1:]] for row in rows]})

    return compare


def _likeness(a: str, b: str) -> float:
    if a == b or not a or not b:
        return float(a == b)
    a, b = sorted((np.frombuffer(base64.b64decode(x), np.uint64).reshape(-1, FILTER_BITS // 64) for x in (a, b)), key=len)
    size_b = np.bitwise_count(b).sum(axis=1, dtype=np.int64)
    shared, total = 0.0, 0
    for own in a:
        size = int(np.bitwise_count(own).sum())
        common = np.bitwise_count(own & b).sum(axis=1, dtype=np.int64)
        chance = size * size_b / FILTER_BITS
        most = np.minimum(size, size_b)
        shared += size * float(((common - chance) / (most - chance)).clip(0, 1).max())
        total += size
    return shared / total


@F.pandas_udf(T.DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """How much two fingerprints have in common, from 0 to 1.

    Each filter of the one with fewer filters counts by its best match among the other's,
    so the time grows with the product of their numbers. Equal fingerprints give 1; an
    empty one gives 0 with any other.
    """
    return pd.Series([_likeness(x or "", y or "") for x, y in zip(a, b)], a.index, dtype=float)
