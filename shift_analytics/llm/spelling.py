"""Spelling variants of words, found by their letter counts.

An edit of one letter changes few letter counts: the squared distance between the
counts is one for a letter more or less, and two for a replaced letter. Products of
count matrices give these distances for whole blocks of words at once, and only pairs at
such a distance are compared letter by letter. A block holds words of one length and one
number of vowels, so each meets its own and three neighbouring kinds of block only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shift_analytics.llm.staging import stage
from shift_analytics.llm.textbytes import LOWER, chunks

LEAST_LENGTH = 6
LEAST_COUNT = 5
#: A near word is the proper form of a word that occurs so many times less often.
FORM_TIMES = 5
#: Words of a block; two blocks and a part of their product are in memory together.
BLOCK_WORDS = 20_000
_TILE = 2_000_000

#: In UTF-8, the first byte of the letters U+00C0 to U+00FF; the second one is theirs less 0x40.
LATIN_LEAD = 0xC3
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123), LATIN_LEAD]] = True
_VOWELS = "aeiou"
#: A second class of letters, which cuts the compared part of a block.
_CLASS = np.isin(np.arange(256), list(b"nrstlm"))


def letter_runs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of A-Z, a-z and U+00C0 to U+00FF in UTF-8 bytes."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = _LETTERS[data]
    inside[2:-1] |= data[:-1] == LATIN_LEAD
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def word_counts(documents: DataFrame, least_length: int = LEAST_LENGTH, least: int = LEAST_COUNT) -> DataFrame:
    """``word`` and ``n`` of the runs of letters with at least so many letters and occurrences.

    A-Z are lower-cased, other letters stay as they are. Null texts have no words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, _ in chunks(batch.column(0)):
                data = LOWER[data]
                starts, ends = letter_runs(data)
                leads = np.append(0, np.cumsum(data == LATIN_LEAD))
                long = ends - starts - (leads[ends] - leads[starts]) >= least_length
                starts, ends = starts[long], ends[long]
                inside = np.zeros(len(data) + 1, np.int8)
                inside[starts] += 1
                inside[ends] -= 1
                offsets = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
                letters = data[np.cumsum(inside[:-1]) > 0]
                words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(letters))
                found = words.value_counts()
                yield pa.RecordBatch.from_arrays([found.field(0), found.field(1)], ["word", "n"])

    counts = documents.select("text").mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _codes(words: pa.Array, length: int) -> np.ndarray:
    """One row of code points for each word; all have ``length`` letters."""
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(words) + 1, words.offset * 4)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    lead = data == LATIN_LEAD
    return (data + np.append(False, lead[:-1]).astype(np.uint8) * np.uint8(0x40))[~lead].reshape(len(words), length)


def _letter_counts(codes: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """How often each word has each of ``letters``; exact in products too."""
    at = np.searchsorted(letters, codes)
    counts = np.zeros((len(codes), len(letters)), np.float32 if codes.shape[1] < 2000 else np.float64)
    rows = np.arange(len(codes))
    for k in range(codes.shape[1]):
        counts[rows, at[:, k]] += 1
    return counts


def _one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether rows of ``a`` become those of ``b`` by one replaced or, where these are longer, one new letter."""
    n = a.shape[1]
    if b.shape[1] == n:
        return (a != b).sum(axis=1) == 1
    same = np.zeros((len(a), n + 1), bool)
    same[:, :n] = a == b[:, :n]
    before = same.argmin(axis=1)
    same[:, :n] = (a == b[:, 1:])[:, ::-1]
    return before + same.argmin(axis=1) >= n


def near_pairs(a: np.ndarray, b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows ``i`` of ``a`` and ``j`` of ``b`` that are one edit apart; ``b`` has as many letters or one more."""
    letters = np.union1d(a, b)
    left, right = _letter_counts(a, letters), _letter_counts(b, letters)
    ones = lambda x: np.ones((len(x), 1), x.dtype)
    square = lambda x: (x * x).sum(axis=1, keepdims=True)
    # Rows extended so that their product is the squared distance itself.
    left, right = np.hstack((-2 * left, square(left), ones(left))), np.hstack((right, ones(right), square(right)))
    distance = 2 if a.shape[1] == b.shape[1] else 1
    class_a, class_b = _CLASS[a].sum(axis=1), _CLASS[b].sum(axis=1)
    order = np.argsort(class_b, kind="stable")
    right, class_b = right[order], class_b[order]
    for kind in np.unique(class_a):
        rows = np.flatnonzero(class_a == kind)
        lo, hi = np.searchsorted(class_b, [kind - 1, kind + 2])
        if lo == hi:
            continue
        step = max(1, _TILE // int(hi - lo))
        for at in range(0, len(rows), step):
            i, j = np.nonzero(left[rows[at : at + step]] @ right[lo:hi].T == distance)
            i, j = rows[at + i], order[lo + j]
            near = _one_edit(a[i], b[j])
            yield i[near], j[near]


_NEAR = "word string, n_near long, form string, form_n long"


def _near_in_blocks(group: pa.Table) -> pa.Table:
    """For each word of two blocks (or one) with near words there: their number, and the most frequent one."""
    group = group.combine_chunks().sort_by([("n", "descending"), ("word", "ascending")])
    words, second = group["word"].combine_chunks(), group["second"].to_numpy()
    sides = [np.flatnonzero(~second), np.flatnonzero(second)]
    length, longer = group["length"][0].as_py(), group["longer"][0].as_py()
    one = group["one_block"][0].as_py()
    if one:
        sides[1] = sides[0]
    count, best = np.zeros(len(group), np.int64), np.full(len(group), len(group))
    if len(sides[0]) and len(sides[1]):
        a, b = (_codes(words.take(pa.array(side)), n) for side, n in zip(sides, (length, length + longer)))
        for i, j in near_pairs(a, b):
            i, j = sides[0][i], sides[1][j]
            for x, y in [(i, j)] if one else [(i, j), (j, i)]:
                count += np.bincount(x, minlength=len(count))
                np.minimum.at(best, x, y)
    found = np.flatnonzero(count)
    form = pa.array(best[found])
    return pa.table([words.take(pa.array(found)), pa.array(count[found]), words.take(form), group["n"].take(form)], ["word", "n_near", "form", "form_n"])


def near_words(words: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``word``, ``n_near``, ``form`` and ``form_n``: how many words are one edit away, and the most frequent of them.

    ``words`` has distinct, non-null ``word`` of a-z and U+00C0 to U+00FF, and ``n``.
    Equally frequent words are taken in the order of their letters. Words without a
    near word are left out.
    """
    length = F.char_length("word")
    vowels = length - F.char_length(F.translate("word", _VOWELS, ""))
    words = words.select("word", "n", length.alias("length"), vowels.alias("vowels"))
    cells = words.groupBy("length", "vowels").agg(F.ceil(F.count(F.lit(1)) / block_words).cast("int").alias("blocks"))
    cells = stage(cells, "word-blocks")
    dealt = words.join(cells, ["length", "vowels"]).withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))

    # Each block of the first kind against each one of the second: the same, one vowel more, and one letter more.
    steps = F.expr("explode(array(struct(0 longer, 0 more), struct(0 longer, 1 more), struct(1 longer, 0 more), struct(1 longer, 1 more)))")
    first = cells.select("length", "vowels", F.col("blocks").alias("n_first"), steps.alias("step")).select("*", "step.*")
    second = cells.select(F.col("length").alias("length2"), F.col("vowels").alias("vowels2"), F.col("blocks").alias("n_second"))
    products = (
        first.join(second, (F.expr("length + longer") == F.col("length2")) & (F.expr("vowels + more") == F.col("vowels2")))
        .withColumn("block", F.expr("explode(sequence(0, n_first - 1))"))
        .withColumn("block2", F.expr("explode(sequence(0, n_second - 1))"))
        .where("longer + more > 0 OR block <= block2")
        .withColumn("one_block", F.expr("longer + more = 0 AND block = block2"))
    )
    name = ["length", "vowels", "longer", "more", "block", "block2", "one_block"]
    right = products.where("NOT one_block").select(
        "length2", "vowels2", F.col("block2").alias("at"), F.struct(*name).alias("product")
    )
    left = products.select("length", "vowels", F.col("block").alias("at"), F.struct(*name).alias("product"))
    sides = [
        dealt.withColumnRenamed("block", "at").join(left, ["length", "vowels", "at"]).select("product.*", "word", "n", F.lit(False).alias("second")),
        dealt.select("word", "n", F.col("length").alias("length2"), F.col("vowels").alias("vowels2"), F.col("block").alias("at"))
        .join(right, ["length2", "vowels2", "at"])
        .select("product.*", "word", "n", F.lit(True).alias("second")),
    ]
    found = sides[0].unionByName(sides[1]).groupBy(*name).applyInArrow(_near_in_blocks, _NEAR)
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return (
        found.groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), best.alias("best"))
        .select("word", "n_near", "best.form", (-F.col("best.less")).alias("form_n"))
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last of its forms; ``forms`` has ``word`` and ``form``.

    Each step doubles how far the roots look ahead. Forms are ever more frequent, so they never lead back.
    """
    roots = stage(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "word-roots")
    while not roots.where("moved").isEmpty():
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("ahead"))
        roots = stage(
            roots.join(ahead, "root", "left").select(
                "word", F.coalesce("ahead", "root").alias("root"), F.col("ahead").isNotNull().alias("moved")
            ),
            "word-roots",
        )
    return roots.select("word", "root")


def spelling_variants(words: DataFrame, times: int = FORM_TIMES) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of every word of :func:`word_counts`.

    The ``form`` of a word is its most frequent near word, if that occurs at least
    ``times`` (two or more) as often; else it is null. ``root`` follows forms to the last one.
    """
    words = stage(words.select("word", "n"), "word-counts")
    near = words.join(near_words(words), "word", "left")
    proper = F.col("form_n") >= F.col("n") * times
    known = stage(
        near.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(proper, F.col("form")).alias("form"), F.when(proper, F.col("form_n")).alias("form_n"),
        ),
        "near-words",
    )
    return known.join(_roots(known.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def variants_in_documents(documents: DataFrame) -> DataFrame:
    """Spelling variants among all words of 6 letters or more that occur at least 5 times in the texts."""
    return spelling_variants(word_counts(documents))
