"""Texts of an Arrow batch as one byte array, with prefix polynomial hashes.

The hash of bytes ``s..e`` of a buffer is ``(S[e] - S[s]) * B**-s`` modulo 2**64,
where ``S`` holds running sums of ``code(byte) * B**i``. Equal strings have equal
hashes wherever they stand, and any substring's hash takes constant time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(20_240_229).integers(1, 2**63, 256, dtype=np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _power_table(base: int, name: str, n: int) -> np.ndarray:
    if len(_powers[name]) < n:
        factors = np.full(n, base, np.uint64)
        factors[0] = 1
        _powers[name] = np.cumprod(factors)
    return _powers[name][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (an invertible function)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class PrefixHashes:
    """Constant-time hashes of any substring of ``data``."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_CODES[data] * _power_table(_BASE, "up", n + 1)[:n], out=self.sums[1:])
        self.down = _power_table(pow(_BASE, -1, 2**64), "down", n + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows ``lo..hi`` of a string column as (lo, hi, bytes, offsets).

    Each text is followed by one newline, so no word or match joins two texts;
    text ``i`` of the chunk is ``bytes[offsets[i] : offsets[i + 1] - 1]``. Null is
    read as empty. A chunk has at most ``limit`` bytes unless one text is longer.
    """
    texts = _with_newlines(column)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + limit, "right")) - 1)
        yield lo, hi, data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]
        lo = hi


def _with_newlines(column: pa.Array) -> pa.Array:
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    return pc.binary_join_element_wise(texts, pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string()))


def word_bounds(data: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of bytes for which ``is_word[byte]`` holds."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = is_word[data]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]
