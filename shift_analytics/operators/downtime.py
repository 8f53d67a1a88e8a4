"""Downtime: idle gaps longer than a tolerance, their ranks, totals and top list.

A worker's qualifying gaps are disjoint stretches of their timeline each longer
than the tolerance, so their number per worker is bounded by the timeline's
span divided by the tolerance, whatever the row volume. Windows over qualifying
gaps partitioned by worker are therefore safe from skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shift_analytics.functions.text import downtime_label, join_downtime_labels
from shift_analytics.functions.times import (
    DEFAULT_TOLERANCE_SECONDS,
    format_duration,
    format_time_of_day,
    seconds_between,
)

DEFAULT_TOP_K = 3


def _tol(tolerance: int | str | Column) -> Column:
    if isinstance(tolerance, Column):
        return tolerance
    if isinstance(tolerance, str):
        return F.col(tolerance)
    return F.lit(int(tolerance))


def qualifying_gaps(gaps: DataFrame, tolerance: int | str | Column = DEFAULT_TOLERANCE_SECONDS) -> DataFrame:
    """Gaps strictly longer than the tolerance (seconds, or a column holding it)."""
    return gaps.where(F.col("gap_s") > _tol(tolerance))


def with_average_rank(gaps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``avg_rank``: rank by gap length, longest first, ties sharing their mean rank.

    k gaps tied at positions p..p+k-1 all get p + (k-1)/2, so 50, 40, 30, 30
    rank 1, 2, 3.5, 3.5.
    """
    longest_first = Window.partitionBy(*keys).orderBy(F.col("gap_s").desc())
    ties = F.count(F.lit(1)).over(longest_first.rangeBetween(0, 0))
    return gaps.withColumn("avg_rank", F.rank().over(longest_first) + (ties - 1) / 2.0)


def top_gaps(ranked: DataFrame, top_k: int = DEFAULT_TOP_K) -> DataFrame:
    """Keep gaps with average rank at most ``top_k``: whole tie groups stay or go."""
    return ranked.where(F.col("avg_rank") <= top_k)


def with_downtime_label(gaps: DataFrame, name: str = "label") -> DataFrame:
    """Add the printed form ``HH:mm:ss---duration`` of each gap."""
    return gaps.withColumn(name, downtime_label("ts", "gap_s"))


def downtime_summary(
    qualifying: DataFrame,
    keys: Sequence[str],
    top_k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Per key with a qualifying gap: ``dt_count``, ``dt_sum_s`` and ``Top_DTs``.

    ``Top_DTs`` lists the top gaps by average rank in time order, joined by
    three spaces. The aggregate runs on the ranking window's partitioning, so
    it adds no shuffle.
    """
    ranked = with_average_rank(qualifying, keys)
    top_entry = F.when(
        F.col("avg_rank") <= top_k, F.struct(F.col("ts"), downtime_label("ts", "gap_s").alias("label"))
    )
    return (
        ranked.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("dt_count"),
            F.sum("gap_s").alias("dt_sum_s"),
            F.array_sort(F.collect_list(top_entry)).alias("_top"),
        )
        .withColumn("Top_DTs", join_downtime_labels(F.transform("_top", lambda e: e["label"])))
        .drop("_top")
    )


def downtime_columns(
    bounds: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    carried: Sequence[str] = (),
) -> DataFrame:
    """DOWNTIME columns for workers with bounds, attaching their downtime summary.

    ``bounds`` holds ``start_ts`` and ``finish_ts`` per key, and the columns
    ``carried`` over. A worker without
    qualifying gaps keeps null ``DT_Sum`` and ``DT_Count`` and an empty
    ``Top_DTs``.
    """
    # Null-safe equality matches exactly like ``=`` here (bounds have no null
    # keys) but lets no not-null filter be inferred into the summary's input,
    # so both sides can share one scan of the log.
    condition = [bounds[k].eqNullSafe(summary[k]) for k in keys]
    joined = bounds.join(summary, condition, "left")
    return joined.select(
        *[bounds[k] for k in (*keys, *carried)],
        format_time_of_day("start_ts").alias("Start"),
        format_time_of_day("finish_ts").alias("Finish"),
        format_duration(seconds_between("start_ts", "finish_ts")).alias("Time"),
        format_duration("dt_sum_s").alias("DT_Sum"),
        F.col("dt_count").alias("DT_Count"),
        F.coalesce(F.col("Top_DTs"), F.lit("")).alias("Top_DTs"),
    )
