"""Reports per landed export file, and the steps they are built from.

Each export file is one report batch, just as each uploaded report file is.
Every job takes a Spark session and the folder holding the tables, and returns
a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shift_analytics.functions.times import as_session_timestamp, floor_quarter_hour, kpi_per_hour
from shift_analytics.operators.activities import (
    REPORT_HOURS,
    activity_count_aggs,
    counted_movements as keep_counted,
    hour_column_name,
    hour_count_aggs,
)
from shift_analytics.functions.text import contains_hour_text
from shift_analytics.operators import timeline
from shift_analytics.operators.downtime import (
    qualifying_gaps as keep_qualifying,
    top_gaps,
    with_average_rank,
    with_downtime_label,
    downtime_summary,
)
from shift_analytics.plans import batch
from shift_analytics.plans.inputs import movement_log, timed_movement_log
from shift_analytics.sources.movement_log import land_movement_log, movement_times, read_landed_log
from shift_analytics.sources.sinks import written
from shift_analytics.sources.tables import read_table, shared_workspace

FILE = ("file_name",)
WORKER = ("file_name", "username")


ROW_COLUMNS = ("username", "movement_type", "movement_date")


def report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report input rows per export file: file_name, username, movement_type, ts."""
    return timed_movement_log(spark, data_dir, ROW_COLUMNS).select(
        "file_name", "username", "movement_type", "ts"
    )


def _timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    log = timed_movement_log(spark, data_dir, ROW_COLUMNS)
    return timeline.active_worker_timeline(log, FILE)


# -- landing and parsing ----------------------------------------------------


def clean_movement_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the log once per (file_name, line_no) and read the landed table back.

    The load is merged into a table in a fresh folder of the session's shared
    checkpoint location (partitioned by received day, merged by line), so a
    rerun or restart of the load adds no line twice.
    """
    table = shared_workspace(spark, "movement_log")
    land_movement_log(spark, read_table(spark, data_dir, "movements"), table)
    return read_landed_log(spark, table)


def parse_movement_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log row, the movement time read from its text (null if unreadable)."""
    times = movement_times(movement_log(spark, data_dir, ("movement_date",)))
    return times.select("file_name", "line_no", as_session_timestamp("ts").alias("ts"))


# -- counted rows and active workers ----------------------------------------


def counted_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows of the five counted activities, matched exactly."""
    return keep_counted(movement_log(spark, data_dir)).select(
        "file_name", "line_no", "username", "movement_type"
    )


def active_workers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file, the workers with a counted row, and how many counted rows they have."""
    return timeline.active_workers(movement_log(spark, data_dir), FILE)


def active_worker_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of any type of workers active in the same file: spans and gaps use these."""
    return _timeline(spark, data_dir).select(
        "file_name", "line_no", "username", "movement_type", as_session_timestamp("ts").alias("ts")
    )


# -- counts --------------------------------------------------------------


def activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file and worker: counted movements in total and per activity."""
    counted = keep_counted(movement_log(spark, data_dir))
    return (
        counted.groupBy("file_name", "username")
        .agg(*activity_count_aggs(F.lit(True)))
        .withColumnRenamed("username", "Name")
    )


def hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file and worker: counted movements in each clock hour 06..22."""
    counted = keep_counted(timed_movement_log(spark, data_dir))
    return (
        counted.groupBy("file_name", "username")
        .agg(*hour_count_aggs(F.lit(True), F.hour("ts")))
        .withColumnRenamed("username", "Name")
    )


def text_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hour test on the raw text: counted rows whose date text holds ' HH:'."""
    counted = keep_counted(movement_log(spark, data_dir))
    aggs = [
        F.count_if(contains_hour_text("movement_date", h)).alias(hour_column_name(h))
        for h in REPORT_HOURS
    ]
    return counted.groupBy("file_name", "username").agg(*aggs).withColumnRenamed("username", "Name")


# -- timeline ---------------------------------------------------------------


def shift_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file and active worker: first and last time and the span between."""
    bounds = timeline.shift_bounds(_timeline(spark, data_dir), WORKER)
    return bounds.select(
        *WORKER,
        as_session_timestamp("start_ts").alias("start_ts"),
        as_session_timestamp("finish_ts").alias("finish_ts"),
        "span_s",
    )


def gaps_since_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per timeline row, seconds since the same worker's previous row in the file."""
    rows = _timeline(spark, data_dir).select("file_name", "line_no", "username", "ts")
    gaps = timeline.gaps_since_previous(rows, WORKER)
    return gaps.select(
        "file_name", "line_no", "username", as_session_timestamp("ts").alias("ts"), "prev_gap_s"
    )


def _gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _timeline(spark, data_dir).select(*WORKER, "ts")
    return timeline.gaps_until_next(rows, WORKER)


def gaps_until_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct worker time in a file, the idle seconds until the next time."""
    return _gaps(spark, data_dir).select(*WORKER, as_session_timestamp("ts").alias("ts"), "gap_s")


def qualifying_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Idle gaps strictly longer than ten minutes."""
    return keep_qualifying(_gaps(spark, data_dir)).select(
        *WORKER, as_session_timestamp("ts").alias("ts"), "gap_s"
    )


def downtime_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file and worker with downtime: number and total seconds of qualifying gaps."""
    return (
        keep_qualifying(_gaps(spark, data_dir))
        .groupBy(*WORKER)
        .agg(F.count(F.lit(1)).alias("dt_count"), F.sum("gap_s").alias("dt_sum_s"))
    )


def _ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_average_rank(keep_qualifying(_gaps(spark, data_dir)), WORKER)


def downtime_gap_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Qualifying gaps ranked longest first, tied gaps sharing their mean rank."""
    return _ranked(spark, data_dir).select(
        *WORKER, as_session_timestamp("ts").alias("ts"), "gap_s", "avg_rank"
    )


def top_downtime_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each worker's top three qualifying gaps by average rank (zero to five gaps)."""
    return top_gaps(_ranked(spark, data_dir)).select(
        *WORKER, as_session_timestamp("ts").alias("ts"), "gap_s", "avg_rank"
    )


def downtime_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each top gap as the report prints it: start time, three dashes, duration."""
    return with_downtime_label(top_gaps(_ranked(spark, data_dir))).select(
        *WORKER, as_session_timestamp("ts").alias("ts"), "label"
    )


def top_downtime_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file and worker with a time, the top gaps in time order as one string."""
    tl = _timeline(spark, data_dir)
    gaps = timeline.gaps_until_next(tl.select(*WORKER, "ts"), WORKER)
    # Each worker's last time has a gap too, a null one; both sides share one scan and its shuffles.
    workers = gaps.select(*WORKER).distinct()
    summary = downtime_summary(keep_qualifying(gaps), WORKER)
    return workers.join(summary, list(WORKER), "left").select(
        *WORKER, F.coalesce(F.col("Top_DTs"), F.lit("")).alias("Top_DTs")
    )


def worker_timeline_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each active worker's rows in a file numbered in time order (ties by line), written in that order."""
    rows = _timeline(spark, data_dir).select(
        "file_name", "line_no", "username", "ts", "movement_type"
    )
    seq = timeline.sequence_numbers(rows, WORKER).select(
        "file_name",
        "line_no",
        "username",
        as_session_timestamp("ts").alias("ts"),
        "movement_type",
        "seq",
    )
    return written(seq, "worker_timelines", [], ["file_name", "username", "seq"])


# -- KPI and report dates --------------------------------------------------


def worker_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file and worker: counted movements per hour of floored shift span."""
    rows = report_rows(spark, data_dir)
    agg = batch.worker_aggregates(rows, FILE).where(F.col("Figures") > 0)
    span = F.when(
        F.col("username").isNotNull(),
        F.timestamp_diff("SECOND", F.col("start_ts"), F.col("finish_ts")),
    )
    minutes = floor_quarter_hour(span)
    return agg.select(
        "file_name",
        F.col("username").alias("Name"),
        "Figures",
        span.alias("span_s"),
        minutes.alias("minutes"),
        kpi_per_hour("Figures", minutes).alias("KPI"),
    )


def report_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: the first worker by name, their start date and the report title."""
    bounds = timeline.shift_bounds(_timeline(spark, data_dir), WORKER)
    return batch.report_dates(bounds, FILE)


def file_report_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date and title of each file's report, from its first DOWNTIME worker by name."""
    bounds = batch.active_bounds(report_rows(spark, data_dir), FILE)
    return batch.report_dates(bounds, FILE).select("file_name", "report_date", "label")


# -- the report tables -----------------------------------------------------


def _written_by_report_date(report: DataFrame, name: str) -> DataFrame:
    """Write a dated per-file report by report date, sorted by worker; the table read back without the date."""
    return written(report, name, ["report_date"], ["file_name", "Name"]).drop("report_date")


def file_productivity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """FIGURES for every landed export file, written by report date and read back."""
    report = batch.productivity_report(report_rows(spark, data_dir), FILE, dated=True)
    return _written_by_report_date(report, "file_figures")


def file_downtime_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """DOWNTIME for every landed export file, tolerance ten minutes, written by report date and read back."""
    report = batch.downtime_report(report_rows(spark, data_dir), FILE, dated=True)
    return _written_by_report_date(report, "file_downtime")


def combined_worker_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """FIGURES with the DOWNTIME columns attached, one wide row per file and worker."""
    return batch.combined_report(report_rows(spark, data_dir), FILE)


def whole_log_productivity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """FIGURES over the whole log as one batch: spans run across days and files."""
    return batch.productivity_report(report_rows(spark, data_dir), ())


def whole_log_downtime_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """DOWNTIME over the whole log as one batch: overnight gaps qualify too."""
    return batch.downtime_report(report_rows(spark, data_dir), ())


# Jobs of this module, each ``fn(spark, data_dir) -> DataFrame``.
JOBS = (
    "clean_movement_log",
    "parse_movement_times",
    "counted_movements",
    "active_workers",
    "active_worker_timeline",
    "activity_counts",
    "hourly_counts",
    "text_hour_counts",
    "shift_bounds",
    "gaps_since_previous",
    "gaps_until_next",
    "qualifying_gaps",
    "downtime_totals",
    "downtime_gap_ranks",
    "top_downtime_gaps",
    "downtime_labels",
    "top_downtime_lists",
    "worker_timeline_sequence",
    "worker_kpi",
    "report_dates",
    "file_report_labels",
    "file_productivity_report",
    "file_downtime_report",
    "combined_worker_report",
    "whole_log_productivity_report",
    "whole_log_downtime_report",
)
