"""Embedding near-duplicates by int8 tile products with exact error bounds.

Vectors of one label are dealt into tiles, and each pair of tiles is one unit of
work. Normalised vectors are quantised to eight bits; their product and the length
of each vector's rounding error bound the true cosine from above, and only pairs
that could reach the threshold are computed in double precision.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shift_analytics.llm.components import connected_components, local_roots
from shift_analytics.llm.staging import stage

LEAST_COSINE = 0.98
TILE_VECTORS = 2048
#: Candidate pairs computed in double precision at once.
EXACT_PAIRS = 100_000


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Eight-bit values (held as float32, whose products of them are exact), scale, and error length."""
    scale = np.abs(unit).max(axis=1, keepdims=True) / 127
    values = np.rint(unit / scale)
    return values.astype(np.float32), scale[:, 0], np.linalg.norm(unit - values * scale, axis=1)


def linked_pairs(left: np.ndarray, right: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs whose cosine is at least ``least``."""
    norms = [np.linalg.norm(side, axis=1) for side in (left, right)]
    (a, a_scale, a_error), (b, b_scale, b_error) = (
        quantise(side / n[:, None]) for side, n in zip((left, right), norms)
    )
    # x.y = x'.y' + e.y + x'.f for roundings x', y' with errors e, f; |y| = 1 and |x'| <= 1 + |e|.
    most = (a @ b.T).astype(np.float64) * a_scale[:, None] * b_scale
    most += a_error[:, None] + (1 + a_error[:, None]) * b_error
    rows, columns = np.nonzero(most >= least - 1e-9)
    linked = np.zeros(len(rows), bool)
    for at in range(0, len(rows), EXACT_PAIRS):
        i, j = rows[at : at + EXACT_PAIRS], columns[at : at + EXACT_PAIRS]
        cosine = np.einsum("ij,ij->i", left[i], right[j]) / (norms[0][i] * norms[1][j])
        linked[at : at + EXACT_PAIRS] = cosine >= least
    return rows[linked], columns[linked]


_TILE_RESULT = "vec_id long, links long, root long"


def _join_tiles(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """Per vector of two tiles: vectors linked across them, and the smallest one reached there."""
    rows = rows.sort_values("vec_id", ignore_index=True)
    vectors = np.stack(rows["embedding"].to_numpy()).astype(np.float64)
    copies, ids = rows["copies"].to_numpy(), rows["vec_id"].to_numpy()
    first, second = (np.flatnonzero(rows["tile"] == rows[k]) for k in ("tile_a", "tile_b"))
    i, j = linked_pairs(vectors[first], vectors[second], least)
    i, j = first[i], second[j]
    if rows["tile_a"][0] == rows["tile_b"][0]:
        i, j = i[i < j], j[i < j]
    links = np.bincount(i, copies[j], len(rows)) + np.bincount(j, copies[i], len(rows))
    root = ids[local_roots(len(rows), i, j)]
    return pd.DataFrame({"vec_id": ids, "links": links.astype(np.int64), "root": root})[links > 0]


def embedding_links(embeddings: DataFrame, least: float = LEAST_COSINE, tile_vectors: int = TILE_VECTORS) -> DataFrame:
    """Per row: ``vec_id``, ``n_links``, ``component_id`` and ``kept`` (the first of its component).

    Vectors are compared when label and length are equal. Null vectors, zero
    vectors, vectors with null or non-finite parts, and null labels link with
    nothing. Equal vectors are compared once and counted as often as they occur;
    rows that repeat under one ``vec_id`` count as several vectors.
    """
    rows = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").cast("array<double>").alias("embedding")
    )
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    sound = F.col("label").isNotNull() & F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0)
    usable = rows.where(F.coalesce(sound, F.lit(False)) & F.col("vec_id").isNotNull())
    distinct = stage(
        usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")),
        "distinct-vectors",
    )
    group = ["label", "dimensions"]
    sized = distinct.withColumn("dimensions", F.size("embedding"))
    tiles = sized.groupBy(*group).agg(F.ceil(F.count(F.lit(1)) / tile_vectors).cast("int").alias("tiles"))
    dealt = sized.join(tiles, group).withColumn("tile", F.expr("pmod(xxhash64(vec_id), tiles)").cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).select(
        *group, "vec_id", "copies", "embedding", "tile",
        F.least("tile", "other").alias("tile_a"), F.greatest("tile", "other").alias("tile_b"),
    )
    found = stage(
        met.groupBy(*group, "tile_a", "tile_b").applyInPandas(lambda pdf: _join_tiles(pdf, least), _TILE_RESULT),
        "linked-vectors",
    )
    components = connected_components(found.select("vec_id", "root"))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    settled = (
        distinct.join(links, "vec_id", "left")
        .join(components, F.col("vec_id") == F.col("node"), "left")
        .select(
            "label",
            "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        )
    )
    component_id = F.coalesce("component_id", "vec_id")
    return rows.join(settled, ["label", "embedding"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component_id.alias("component_id"),
        (F.col("vec_id") == component_id).alias("kept"),
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of near-equal embeddings with the same label."""
    return embedding_links(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
