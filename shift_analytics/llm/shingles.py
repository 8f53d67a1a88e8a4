"""Word shingles of texts, as 64-bit hashes."""

from __future__ import annotations

import numpy as np

from shift_analytics.llm.textbytes import LOWER, PrefixHashes, mix, word_bounds

#: Every byte but the space and tab to carriage return.
WORD_BYTES = np.ones(256, bool)
WORD_BYTES[[9, 10, 11, 12, 13, 32]] = False


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text of a chunk, ascending, and where each text's begin and end.

    Letters A-Z are lower-cased. A text of fewer words than a shingle has its whole
    word sequence as its one shingle; a text without words has none.
    """
    data = LOWER[data]
    starts, ends = word_bounds(data, WORD_BYTES)
    hashes = PrefixHashes(data).of(starts, ends)
    bounds = np.searchsorted(starts, offsets)
    counts = np.diff(bounds)
    text = np.repeat(np.arange(len(counts)), counts)
    # A running polynomial over the words, so that every sequence length has hashes of its own.
    rolled = hashes.copy()
    for k in range(1, min(words, len(hashes))):
        rolled[: len(hashes) - k] = mix(rolled[: len(hashes) - k]) * np.uint64(3) + hashes[k:]
    full = bounds[1:][text] - np.arange(len(text)) >= words
    values, owner = mix(rolled[full]), text[full]
    short = np.flatnonzero((counts > 0) & (counts < words))
    if len(short):
        whole = []
        for i in short:
            value = np.uint64(counts[i])
            for word in hashes[bounds[i] : bounds[i + 1]]:
                value = mix(np.array([value]) * np.uint64(3) + word)[0]
            whole.append(value)
        values, owner = np.append(values, np.array(whole, np.uint64)), np.append(owner, short)
        order = np.argsort(owner, kind="stable")
        values, owner = values[order], owner[order]
    edges = np.searchsorted(owner, np.arange(len(counts) + 1))
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        values[a:b].sort()
    first = np.ones(len(values), bool)
    first[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[first], np.searchsorted(owner[first], np.arange(len(counts) + 1))
