"""Connected components of large edge tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shift_analytics.llm.staging import stage


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes ``0..n-1`` and links ``a[i]``-``b[i]``: the smallest node each one reaches."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        while (new != (up := new[new])).any():
            new = up
        if (new == root).all():
            return root
        root = new


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of each batch as one star per component: at most one row a node."""
    for batch in batches:
        nodes, ends = np.unique(np.concatenate([c.to_numpy() for c in batch.columns]), return_inverse=True)
        roots = nodes[local_roots(len(nodes), *np.split(ends, 2))]
        linked = roots != nodes
        yield pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(roots[linked])], ["a", "b"])


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reached) of every node in ``links``.

    ``links`` has two columns of non-null long ids; direction, repeats and links
    of a node to itself don't matter. Alternates two steps until nothing changes:
    each node's larger neighbours, then its smaller ones, are hung on its smallest
    neighbour. Paths shrink by about half each time, and no neighbourhood is ever
    gathered: minima are aggregated and joined back.
    """
    a, b = links.columns
    plain = links.select(F.col(a).cast("long").alias("a"), F.col(b).cast("long").alias("b")).where("a <> b")
    edges = stage(plain.mapInArrow(_contract, "a long, b long").distinct(), "links")
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        seen = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("low"))
        hung = larger.join(smallest, "a")
        edges = stage(
            hung.select("a", F.col("low").alias("b"))
            .unionByName(hung.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b")))
            .distinct(),
            "links",
        )
