"""Worker timelines: active workers, gaps between movements, sequence numbers.

A timeline is all movements of one worker in one batch (a file, a site-day, an
upload, or the whole log), ordered by time. A single busy login can hold a large
share of all rows, so no operator here sorts a whole timeline in one task.
Instead each timeline is cut into time slices (an hour by default): rows are
shuffled and sorted per (batch, worker, slice), and only one summary row per
slice is exchanged to stitch neighbouring slices together. The number of slices
of a worker is bounded by the batch's time range, not by its volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shift_analytics.functions.times import epoch_seconds, seconds_between
from shift_analytics.operators.activities import counted_movements

DEFAULT_SLICE_SECONDS = 3600

_SLICE = "_slice"


def _with_slice(rows: DataFrame, ts: str, slice_seconds: int) -> DataFrame:
    return rows.withColumn(_SLICE, F.floor(epoch_seconds(ts) / slice_seconds))


def active_workers(log: DataFrame, batch_cols: Sequence[str] = ("file_name",)) -> DataFrame:
    """Distinct (batch, username) among counted rows, with their counted row count.

    A null username is a worker of its own here. Aggregated map-side, so a hot
    login costs one partial count per task.
    """
    return (
        counted_movements(log)
        .groupBy(*batch_cols, "username")
        .agg(F.count(F.lit(1)).alias("movements"))
    )


def active_worker_timeline(log: DataFrame, batch_cols: Sequence[str] = ("file_name",)) -> DataFrame:
    """All rows, of any movement type, of workers with a counted row in the batch.

    Rows with a null username are left out. The semi join is a shuffle join on
    (batch, username); adaptive execution splits a skewed login's partition.
    """
    keys = [*batch_cols, "username"]
    active = active_workers(log, batch_cols).where(F.col("username").isNotNull()).select(*keys)
    return log.where(F.col("username").isNotNull()).join(active, keys, "left_semi")


def gaps_until_next(
    rows: DataFrame,
    keys: Sequence[str],
    ts: str = "ts",
    point_aggs: Sequence[Column] = (),
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
) -> DataFrame:
    """One row per distinct (keys, ts) with ``gap_s``, the seconds to the next later ts.

    ``gap_s`` is null at each key's last time. Rows sharing a time collapse into
    one point; ``point_aggs`` are aggregates over the rows of a point (for
    example how many movements it holds). Rows with a null time are ignored.

    Plan: rows are reduced to distinct times in each task before the first
    exchange, so a busy login sends at most one row per second and task. A sorted
    window then finds each point's successor within its slice. A slice's last
    point has no successor there; a per-slice summary row (first and last time,
    and the last point's aggregates) is the only thing exchanged by key, and a
    window over those few rows gives the first time of the next non-empty slice.
    """
    keys = list(keys)
    sliced = _with_slice(rows, ts, slice_seconds)
    aggs = list(point_aggs)
    # Rows without a time form one null point per key (in a null slice). They
    # are dropped only after the windows: a filter on the time placed earlier
    # would be pushed down into the scan, and this branch could then no longer
    # share its scan and shuffle with other branches reading the same rows.
    points = sliced.groupBy(*keys, _SLICE, ts).agg(*(aggs or [F.count(F.lit(1)).alias("_rows")]))
    agg_names = [c for c in points.columns if c not in {*keys, ts, _SLICE}] if aggs else []

    in_slice = Window.partitionBy(*keys, _SLICE).orderBy(ts)
    inner = (
        points.withColumn("_next", F.lead(ts).over(in_slice))
        .where(F.col("_next").isNotNull() & F.col(ts).isNotNull())
        .select(*keys, ts, *agg_names, seconds_between(ts, "_next").alias("gap_s"))
    )
    summary = points.groupBy(*keys, _SLICE).agg(
        F.min(ts).alias("_first"),
        F.max(ts).alias("_last"),
        *[F.max_by(c, ts).alias(c) for c in agg_names],
    )
    next_slice = Window.partitionBy(*keys).orderBy(_SLICE)
    boundary = (
        summary.withColumn("_next_first", F.lead("_first").over(next_slice))
        .where(F.col("_last").isNotNull())
        .select(
            *keys,
            F.col("_last").alias(ts),
            *agg_names,
            seconds_between("_last", "_next_first").alias("gap_s"),
        )
    )
    return inner.unionByName(boundary)


def gaps_since_previous(
    rows: DataFrame,
    keys: Sequence[str],
    ts: str = "ts",
    tiebreak: Sequence[str] = ("line_no",),
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
) -> DataFrame:
    """Every row with a time gets ``prev_gap_s``: seconds since the key's previous row.

    Rows are ordered by time, then by ``tiebreak``; among rows sharing a time
    all but the first get 0. The key's first row gets null.
    """
    keys = list(keys)
    sliced = _with_slice(rows.where(F.col(ts).isNotNull()), ts, slice_seconds).repartition(
        *keys, _SLICE
    )
    in_slice = Window.partitionBy(*keys, _SLICE).orderBy(ts, *tiebreak)
    with_prev = sliced.withColumn("_prev", F.lag(ts).over(in_slice))

    lasts = sliced.groupBy(*keys, _SLICE).agg(F.max(ts).alias("_last"))
    prev_last = lasts.withColumn(
        "_prev_last", F.lag("_last").over(Window.partitionBy(*keys).orderBy(_SLICE))
    ).drop("_last")

    inner = with_prev.where(F.col("_prev").isNotNull()).withColumn(
        "prev_gap_s", seconds_between("_prev", ts)
    )
    first = (
        with_prev.where(F.col("_prev").isNull())
        .join(prev_last, [*keys, _SLICE], "left")
        .withColumn("prev_gap_s", seconds_between("_prev_last", ts))
    )
    out_cols = [c for c in rows.columns] + ["prev_gap_s"]
    return inner.select(*out_cols).unionByName(first.select(*out_cols))


def sequence_numbers(
    rows: DataFrame,
    keys: Sequence[str],
    ts: str = "ts",
    tiebreak: Sequence[str] = ("line_no",),
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
    name: str = "seq",
) -> DataFrame:
    """Number each key's rows 1..n in order of time, then ``tiebreak``.

    Each slice numbers its own rows; the offset of a slice is the row count of
    the key's earlier slices, a running sum over one summary row per slice.
    """
    keys = list(keys)
    sliced = _with_slice(rows.where(F.col(ts).isNotNull()), ts, slice_seconds).repartition(
        *keys, _SLICE
    )
    local = sliced.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*keys, _SLICE).orderBy(ts, *tiebreak))
    )
    offsets = (
        sliced.groupBy(*keys, _SLICE)
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_n").over(
                    Window.partitionBy(*keys)
                    .orderBy(_SLICE)
                    .rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .drop("_n")
    )
    return (
        local.join(offsets, [*keys, _SLICE], "inner")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
        .select(*rows.columns, name)
    )


def running_count_before(
    points: DataFrame,
    keys: Sequence[str],
    flag: Column,
    ts: str = "ts",
    name: str = "before",
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
) -> DataFrame:
    """For rows with distinct (keys, ts): how many earlier rows of the key satisfy ``flag``."""
    keys = list(keys)
    sliced = (
        _with_slice(points, ts, slice_seconds)
        .withColumn("_flag", F.when(flag, 1).otherwise(0))
        .repartition(*keys, _SLICE)
    )
    local = sliced.withColumn(
        "_local",
        F.coalesce(
            F.sum("_flag").over(
                Window.partitionBy(*keys, _SLICE)
                .orderBy(ts)
                .rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    )
    offsets = (
        sliced.groupBy(*keys, _SLICE)
        .agg(F.sum("_flag").alias("_n"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_n").over(
                    Window.partitionBy(*keys)
                    .orderBy(_SLICE)
                    .rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .drop("_n")
    )
    return (
        local.join(offsets, [*keys, _SLICE], "inner")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
        .select(*points.columns, name)
    )


def shift_bounds(rows: DataFrame, keys: Sequence[str], ts: str = "ts") -> DataFrame:
    """Per key with a time: earliest and latest time and the whole seconds between."""
    return (
        rows.where(F.col(ts).isNotNull())
        .groupBy(*keys)
        .agg(F.min(ts).alias("start_ts"), F.max(ts).alias("finish_ts"))
        .withColumn("span_s", seconds_between("start_ts", "finish_ts"))
    )
