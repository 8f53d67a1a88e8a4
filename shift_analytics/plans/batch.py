"""The two report tables, FIGURES and DOWNTIME, for any batch key.

A batch is the unit one report covers: an export file (``file_name``), a
site-day (``site, work_date``), an uploaded report request (``request_id``) or
the whole log (no batch columns). Input rows carry the batch columns plus
``username``, ``movement_type`` and ``ts`` (a ``timestamp_ntz``, null when the
time could not be read).

Two row populations meet here. Counts use the five counted activities only;
start, finish, span and gaps use every row of an active worker (a worker with at
least one counted row in the batch). FIGURES keeps a null username as a worker
of its own with a null KPI; DOWNTIME leaves it out.

Plan shape: one aggregate over all rows per (batch, worker) gives every count
and the shift bounds (map-side partial aggregation, so a hot login costs one
partial row per task); the gaps come from the sliced timeline operator; the two
meet in one join of per-worker rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shift_analytics.functions.times import (
    DEFAULT_TOLERANCE_SECONDS,
    floor_quarter_hour,
    kpi_per_hour,
    report_label,
    seconds_between,
)
from shift_analytics.operators.activities import (
    ACTIVITY_COLUMNS,
    HOUR_COLUMNS,
    counted_sql,
    figures_aggs_sql,
    is_counted,
)
from shift_analytics.operators.downtime import (
    DEFAULT_TOP_K,
    downtime_columns,
    downtime_summary,
    qualifying_gaps,
)
from shift_analytics.operators.timeline import DEFAULT_SLICE_SECONDS, gaps_until_next

FIGURES_COLUMNS = ("Name", "Figures", "KPI", *[c for c, _ in ACTIVITY_COLUMNS], *HOUR_COLUMNS)
DOWNTIME_COLUMNS = ("Name", "Start", "Finish", "Time", "DT_Sum", "DT_Count", "Top_DTs")


def worker_aggregates(rows: DataFrame, batch_cols: Sequence[str]) -> DataFrame:
    """Per (batch, username) over all rows: FIGURES counts and shift bounds.

    Counts take counted rows only (null times included in ``Figures``); the
    hour columns use the parsed hour; ``start_ts``/``finish_ts`` span every row
    with a time, of any type.
    """
    return rows.groupBy(*batch_cols, "username").agg(
        *figures_aggs_sql(counted_sql(), "hour(ts)"),
        F.expr("min(ts) AS start_ts"),
        F.expr("max(ts) AS finish_ts"),
    )


def span_minutes(start: str = "start_ts", finish: str = "finish_ts") -> Column:
    """The shift span floored to quarter hours, in minutes."""
    return floor_quarter_hour(seconds_between(start, finish))


def figures_from_aggregates(aggregates: DataFrame, batch_cols: Sequence[str]) -> DataFrame:
    """FIGURES rows from :func:`worker_aggregates` output: active workers only."""
    kpi = F.when(F.col("username").isNotNull(), kpi_per_hour("Figures", span_minutes()))
    return aggregates.where(F.col("Figures") > 0).select(
        *batch_cols,
        F.col("username").alias("Name"),
        "Figures",
        kpi.alias("KPI"),
        *[c for c, _ in ACTIVITY_COLUMNS],
        *HOUR_COLUMNS,
    )


def with_report_date(workers: DataFrame, batch_cols: Sequence[str]) -> DataFrame:
    """Add ``report_date``: the day on which the batch's first worker by name starts.

    ``workers`` has one row for each worker, with ``Figures`` or only active workers.
    Workers without a name or a time don't date a report.
    """
    dated = F.col("username").isNotNull() & F.col("start_ts").isNotNull()
    if "Figures" in workers.columns:
        dated &= F.col("Figures") > 0
    first = F.min(F.when(dated, F.struct("username", "start_ts"))).over(Window.partitionBy(*batch_cols))
    return workers.withColumn("report_date", F.to_date(first["start_ts"]))


def productivity_report(rows: DataFrame, batch_cols: Sequence[str] = (), dated: bool = False) -> DataFrame:
    """FIGURES per batch: counts by activity and clock hour, and movements per hour.

    With ``dated``, each row has its batch's ``report_date`` after the batch columns.
    """
    aggregates = worker_aggregates(rows, batch_cols)
    if dated:
        return figures_from_aggregates(with_report_date(aggregates, batch_cols), [*batch_cols, "report_date"])
    return figures_from_aggregates(aggregates, batch_cols)


def active_bounds(rows: DataFrame, batch_cols: Sequence[str]) -> DataFrame:
    """Active, named workers with at least one time: their start and finish."""
    return (
        rows.groupBy(*batch_cols, "username")
        .agg(
            F.count_if(is_counted("movement_type")).alias("_counted"),
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("finish_ts"),
        )
        .where(
            (F.col("_counted") > 0)
            & F.col("username").isNotNull()
            & F.col("start_ts").isNotNull()
        )
        .drop("_counted")
    )


def worker_gaps(
    rows: DataFrame,
    batch_cols: Sequence[str],
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
) -> DataFrame:
    """Every worker's gaps to the next distinct time within the batch."""
    keys = [*batch_cols, "username"]
    # Null names are kept here and dropped by the join to active workers, so
    # this branch reads the log exactly like the aggregate branch and the two
    # share one scan and one de-duplication exchange.
    return gaps_until_next(rows.select(*keys, "ts"), keys, slice_seconds=slice_seconds)


def downtime_report(
    rows: DataFrame,
    batch_cols: Sequence[str] = (),
    tolerance_s: int = DEFAULT_TOLERANCE_SECONDS,
    top_k: int = DEFAULT_TOP_K,
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
    dated: bool = False,
) -> DataFrame:
    """DOWNTIME per batch: start, finish, span and idle gaps longer than the tolerance.

    With ``dated``, each row has its batch's ``report_date`` after the batch columns.
    """
    keys = [*batch_cols, "username"]
    # DOWNTIME has no row for a null name; dropping those rows once, before
    # both branches, keeps the branches' inputs identical (one shared scan).
    named = rows.where(F.col("username").isNotNull())
    summary = downtime_summary(
        qualifying_gaps(worker_gaps(named, batch_cols, slice_seconds), tolerance_s), keys, top_k
    )
    bounds, date = active_bounds(named, batch_cols), ["report_date"] if dated else []
    if dated:
        bounds = with_report_date(bounds, batch_cols)
    out = downtime_columns(bounds, summary, keys, date)
    return out.withColumnRenamed("username", "Name").select(*batch_cols, *date, *DOWNTIME_COLUMNS)


def combined_report(
    rows: DataFrame,
    batch_cols: Sequence[str] = (),
    tolerance_s: int = DEFAULT_TOLERANCE_SECONDS,
    top_k: int = DEFAULT_TOP_K,
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
    dated: bool = False,
) -> DataFrame:
    """FIGURES with the DOWNTIME columns attached: one wide row per worker.

    With ``dated``, each row has its batch's ``report_date`` after the batch columns.

    Workers without a DOWNTIME row (null name, or no readable time) get null
    DOWNTIME columns. Both tables come from one shared aggregate.
    """
    keys = [*batch_cols, "username"]
    aggregates = worker_aggregates(rows, batch_cols)
    date = ["report_date"] if dated else []
    figures = figures_from_aggregates(
        with_report_date(aggregates, batch_cols) if dated else aggregates, [*batch_cols, *date]
    )
    # The name test is phrased through the aggregate's own output so that it
    # stays above the aggregate; the gap branch keeps null names, which the
    # null-safe join never matches. Both branches then read identical rows and
    # share one scan of the log.
    named_active = F.when(F.col("Figures") > 0, F.col("username")).isNotNull()
    bounds = aggregates.where(named_active & F.col("start_ts").isNotNull()).select(
        *keys, "start_ts", "finish_ts"
    )
    summary = downtime_summary(
        qualifying_gaps(worker_gaps(rows, batch_cols, slice_seconds), tolerance_s), keys, top_k
    )
    downtime = downtime_columns(bounds, summary, keys).withColumnRenamed("username", "Name")
    # DOWNTIME has no null names, so null-safe equality matches exactly like
    # ``=`` while inferring no not-null filter into the shared scan.
    join_keys = [*batch_cols, "Name"]
    condition = [figures[k].eqNullSafe(downtime[k]) for k in join_keys]
    joined = figures.join(downtime, condition, "left")
    return joined.select(
        *[figures[k] for k in (*batch_cols, *date)],
        *[figures[c] for c in FIGURES_COLUMNS],
        *[downtime[c] for c in DOWNTIME_COLUMNS[1:]],
    )


def report_dates(bounds: DataFrame, batch_cols: Sequence[str]) -> DataFrame:
    """Per batch: the first worker by name (code-point order) and their start date.

    ``bounds`` holds ``username`` and ``start_ts`` per (batch, worker). The
    report is dated by that worker's start, not by the batch's earliest time.
    """
    first = bounds.groupBy(*batch_cols).agg(
        F.min("username").alias("first_name"),
        F.min_by("start_ts", "username").alias("_start"),
    )
    return first.select(
        *batch_cols,
        "first_name",
        F.to_date("_start").alias("report_date"),
        report_label(F.to_date("_start")).alias("label"),
    )
