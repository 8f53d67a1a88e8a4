"""Quality classifier: a sparse ensemble of rules over text statistics.

Boosted trees are grown on labelled documents; every path from a root is a rule, a
conjunction of thresholds. A logistic regression with a lasso penalty keeps few of
the rules, and these become one Spark column expression over the statistics.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shift_analytics.llm.staging import bound_batches
from shift_analytics.llm.textbytes import PrefixHashes, chunks, mix, word_bounds

#: Labelled documents that the classifier is fitted on, at most; all are scored.
TRAINING_ROWS = 20_000
ACCEPTED_SCORE = 0.3
#: Bytes of texts measured together; the arrays of a step take many times as much.
MEASURED_BYTES = 500_000

STATISTICS = (
    "log_words",
    "mean_word_bytes",
    "letter_share",
    "capital_share",
    "digit_share",
    "sign_share",
    "end_mark_share",
    "distinct_word_share",
    "distinct_pair_share",
    "repeated_next_share",
    "signed_word_share",
    "words_a_line",
)

_WORD = np.ones(256, bool)
_WORD[[9, 10, 11, 12, 13, 32]] = False
_CAPITAL, _DIGIT, _END, _SIGN = (np.zeros(256, np.int64) for _ in range(4))
_CAPITAL[65:91] = 1
_DIGIT[48:58] = 1
_END[[33, 44, 46, 63]] = 1
_SIGN[33:48] = _SIGN[58:65] = _SIGN[91:97] = _SIGN[123:127] = 1
_SIGN[[39, 44, 45, 46]] = 0
_LETTER = np.zeros(256, np.int64)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = 1


def _distinct(texts: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """How many distinct hashes each text has; ``texts`` holds the text of each hash."""
    keys = np.sort(mix(hashes) >> np.uint64(24) | texts.astype(np.uint64) << np.uint64(40))
    first = np.ones(len(keys), bool)
    first[1:] = keys[1:] != keys[:-1]
    return np.bincount((keys[first] >> np.uint64(40)).astype(np.int64), minlength=n)


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``STATISTICS`` for each text of a chunk; all zero for texts without words."""
    n = len(offsets) - 1
    starts, ends = word_bounds(data, _WORD)
    text = np.searchsorted(offsets, starts, "right") - 1
    words = np.bincount(text, minlength=n)
    size = np.maximum(offsets[1:] - offsets[:-1] - 1, 1)
    count = lambda flags: np.add.reduceat(flags[data], offsets[:-1])
    hashes = PrefixHashes(data).of(starts, ends)
    same = text[1:] == text[:-1]
    pairs = (mix(hashes[:-1]) * np.uint64(3) + hashes[1:])[same]
    repeated = np.bincount(text[1:][same & (hashes[1:] == hashes[:-1])], minlength=n)
    signed = np.bincount(text[_SIGN[data[np.maximum(ends, 1) - 1]] > 0], minlength=n)
    a_word = np.maximum(words, 1)
    lines = np.add.reduceat((data == 10).astype(np.int64), offsets[:-1])
    rows = np.stack(
        [
            np.log1p(words),
            np.bincount(text, ends - starts, n) / a_word,
            count(_LETTER) / size,
            count(_CAPITAL) / size,
            count(_DIGIT) / size,
            count(_SIGN) / size,
            count(_END) / size,
            _distinct(text, hashes, n) / a_word,
            _distinct(text[1:][same], pairs, n) / np.maximum(words - 1, 1),
            repeated / a_word,
            signed / a_word,
            words / np.maximum(lines, 1),
        ],
        axis=1,
    )
    return np.where(words[:, None] > 0, rows, 0.0)


STATS = "text_statistics"


def with_statistics(documents: DataFrame) -> DataFrame:
    """``documents`` with a struct column ``text_statistics``; a null text counts as empty."""
    documents = documents.drop(STATS)
    at = documents.columns.index("text")
    kind = T.StructType([T.StructField(name, T.DoubleType()) for name in STATISTICS])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_statistics(data, offsets) for _, _, data, offsets in chunks(batch.column(at), MEASURED_BYTES)]
            table = np.concatenate([np.zeros((0, len(STATISTICS))), *rows])
            stats = pa.StructArray.from_arrays([pa.array(c) for c in table.T], list(STATISTICS))
            yield pa.RecordBatch.from_arrays([*batch.columns, stats], [*batch.schema.names, STATS])

    bound_batches(documents.sparkSession)
    return documents.mapInArrow(measure, T.StructType([*documents.schema, T.StructField(STATS, kind)]))


Condition = tuple[int, bool, float]


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; a rule is a set of (statistic, above?, threshold) that must all hold."""

    intercept: float
    rules: tuple[tuple[tuple[Condition, ...], float], ...]

    def score(self) -> Column:
        """Probability of good quality, from the column ``text_statistics``."""
        terms = [repr(self.intercept)]
        for conditions, weight in self.rules:
            test = " AND ".join(
                f"{STATS}.{STATISTICS[i]} {'>' if above else '<='} {threshold!r}D" for i, above, threshold in conditions
            )
            terms.append(f"CASE WHEN {test} THEN {weight!r}D ELSE 0D END")
        return F.expr(f"1D / (1D + exp(-({' + '.join(terms)})))")


def grow_tree(x: np.ndarray, residual: np.ndarray, cuts: list[np.ndarray], depth: int, least: int) -> list[tuple]:
    """A regression tree by least squares, as (conditions, mean residual, rows) of every node below the root."""
    nodes = []

    def split(rows: np.ndarray, conditions: tuple[Condition, ...]) -> None:
        if len(conditions) == depth or len(rows) < 2 * least:
            return
        best, total, n = (1e-9, None), residual[rows].sum(), len(rows)
        for i, thresholds in enumerate(cuts):
            bins = np.searchsorted(thresholds, x[rows, i])
            below = np.cumsum(np.bincount(bins, minlength=len(thresholds) + 1))[:-1]
            sums = np.cumsum(np.bincount(bins, residual[rows], len(thresholds) + 1))[:-1]
            fits = (below >= least) & (n - below >= least)
            if fits.any():
                b, s = below[fits], sums[fits]
                gains = s**2 / b + (total - s) ** 2 / (n - b) - total**2 / n
                k = int(np.argmax(gains))
                best = max(best, (float(gains[k]), (i, float(thresholds[fits][k]))), key=lambda g: g[0])
        if best[1] is None:
            return
        i, threshold = best[1]
        for above in (False, True):
            side = rows[(x[rows, i] > threshold) == above]
            node = (*conditions, (i, above, threshold))
            nodes.append((node, float(residual[side].mean()), side))
            split(side, node)

    split(np.arange(len(x)), ())
    return nodes


def fit_rules(
    x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 3, penalty: float = 5e-4, steps: int = 400
) -> RuleEnsemble:
    """Boosted trees give the rules; proximal gradient steps give their lasso weights."""
    if not len(y):
        return RuleEnsemble(0.0, ())
    share = float(np.clip(y.mean(), 1e-3, 1 - 1e-3))
    base = float(np.log(share / (1 - share)))
    if y.min() == y.max():
        return RuleEnsemble(base, ())
    cuts = [np.unique(np.quantile(c, np.linspace(0.01, 0.99, 50))) for c in x.T]
    rules: dict[tuple[Condition, ...], np.ndarray] = {}
    logit = np.full(len(y), base)
    for _ in range(trees):
        for conditions, mean, rows in grow_tree(x, y - 1 / (1 + np.exp(-logit)), cuts, depth, max(5, len(y) // 1000)):
            held = np.zeros(len(y))
            held[rows] = 1
            rules[tuple(sorted(conditions))] = held
            logit += mean * held
    names = list(rules)
    if not names:
        return RuleEnsemble(base, ())
    table = np.stack([rules[r] for r in names], axis=1)
    centre = table.mean(axis=0)
    table = table - centre
    step = 4 * len(y) / max(np.linalg.norm(table, 2) ** 2 + len(y), 1)
    weights = ahead = np.zeros(len(names))
    intercept = base
    for k in range(steps):
        error = 1 / (1 + np.exp(-(table @ ahead + intercept))) - y
        new = ahead - step * (table.T @ error) / len(y)
        new = np.sign(new) * np.maximum(np.abs(new) - step * penalty, 0)
        ahead = new + k / (k + 3) * (new - weights)
        weights = new
        intercept -= 2 * float(error.mean())
    kept = [(r, float(w)) for r, w in zip(names, weights) if w]
    return RuleEnsemble(intercept - float(centre @ weights), tuple(kept))


def is_held_out(doc_id: str = "doc_id") -> Column:
    """The fifth of documents whose labels are never learnt from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def train_quality_rules(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> RuleEnsemble:
    """Fit on at most ``training_rows`` labelled documents, picked by a hash of their id."""
    usable = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out())
    picked = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows).select("doc_id", "quality")
    rows = with_statistics(documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("quality", "text"))
    table = np.array(rows.select("quality", f"{STATS}.*").toPandas(), dtype=float).reshape(-1, 1 + len(STATISTICS))
    table = table[np.lexsort(table.T)]
    return fit_rules(table[:, 1:], table[:, 0])


def accepted_documents(documents: DataFrame, rules: RuleEnsemble, least: float = ACCEPTED_SCORE) -> DataFrame:
    """The documents that score at least ``least``, columns as given."""
    return with_statistics(documents).where(rules.score() >= least).select(*documents.columns)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learnt from the labels of the documents not held out."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    rules = train_quality_rules(documents, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return with_statistics(documents).select(
        "doc_id",
        is_held_out().alias("held_out"),
        rules.score().alias("score"),
        F.when(rules.score() >= ACCEPTED_SCORE, 1).otherwise(0).alias("predicted"),
    )
