"""Reports for every site and day in one job, and the analyses built on them.

The batch is (site, work_date), work_date being the calendar date of the
movement time; rows whose time cannot be read cannot be dated and are left out.
Night shifts that cross midnight split into two batches here; the shift-day
reports key batches by the time minus six hours instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shift_analytics.functions.times import (
    DEFAULT_TOLERANCE_SECONDS,
    floor_quarter_hour,
    kpi_per_hour,
    seconds_between,
    as_session_timestamp,
    week_start,
)
from shift_analytics.operators.activities import is_counted
from shift_analytics.operators.downtime import qualifying_gaps
from shift_analytics.operators.timeline import gaps_until_next, running_count_before
from shift_analytics.plans import batch
from shift_analytics.plans.inputs import timed_movement_log
from shift_analytics.sources.sinks import written

SITE_DAY = ("site", "work_date")
SHIFT_DAY = ("site", "shift_date")
SWEEP_TOLERANCES = (300, 600, 900, 1800)
SHIFT_DAY_OFFSET_HOURS = 6


def daily_rows(log: DataFrame) -> DataFrame:
    """Dated rows: site, work_date, username, movement_type, ts (null times dropped)."""
    return log.where(F.col("ts").isNotNull()).select(
        "site", F.to_date("ts").alias("work_date"), "username", "movement_type", "ts"
    )


def shift_day_rows(log: DataFrame, offset_hours: int = SHIFT_DAY_OFFSET_HOURS) -> DataFrame:
    """Rows dated by shift day: the date of the time minus ``offset_hours``."""
    shifted = F.col("ts") - F.make_dt_interval(F.lit(0), F.lit(offset_hours))
    return log.where(F.col("ts").isNotNull()).select(
        "site", F.to_date(shifted).alias("shift_date"), "username", "movement_type", "ts"
    )


ROW_COLUMNS = ("site", "username", "movement_type", "movement_date")


def daily_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report input rows per site-day: site, work_date, username, movement_type, ts."""
    return daily_rows(timed_movement_log(spark, data_dir, ROW_COLUMNS))


def worker_day_gaps(rows: DataFrame, batch_cols: Sequence[str] = SITE_DAY) -> DataFrame:
    """Gaps of DOWNTIME workers' timelines (named, active, with a time) per batch."""
    keys = [*batch_cols, "username"]
    active = batch.active_bounds(rows, batch_cols).select(*keys)
    return batch.worker_gaps(rows, batch_cols).join(active, keys, "left_semi")


# -- the two daily report tables -------------------------------------------


def daily_site_productivity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """FIGURES for every site and calendar day, written by day and read back."""
    report = batch.productivity_report(daily_report_rows(spark, data_dir), SITE_DAY)
    return written(report, "daily_figures", ["work_date"], ["site", "Name"])


def daily_site_downtime_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """DOWNTIME for every site and calendar day, tolerance ten minutes, written by day and read back."""
    report = batch.downtime_report(daily_report_rows(spark, data_dir), SITE_DAY)
    return written(report, "daily_downtime", ["work_date"], ["site", "Name"])


def night_shift_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site reports keyed by shift day, so shifts across midnight stay in one report."""
    rows = shift_day_rows(timed_movement_log(spark, data_dir, ROW_COLUMNS))
    combined = batch.combined_report(rows, SHIFT_DAY)
    return combined.where(F.col("Name").isNotNull()).select(
        *SHIFT_DAY, "Name", "Figures", "KPI", "DT_Count", "DT_Sum", "Top_DTs"
    )


# -- downtime analyses -----------------------------------------------------


def tolerance_sweep(spark: SparkSession, data_dir: str, tolerances: Sequence[int] = SWEEP_TOLERANCES) -> DataFrame:
    """Downtime per worker-day under several tolerances, zero where nothing qualifies."""
    rows = daily_report_rows(spark, data_dir)
    keys = [*SITE_DAY, "username"]
    tol = F.explode(F.array(*[F.lit(int(t)).cast("long") for t in sorted(tolerances)]))
    counts = (
        qualifying_gaps(batch.worker_gaps(rows, SITE_DAY), min(tolerances))
        .select(*keys, "gap_s", tol.alias("tolerance_s"))
        .where(F.col("gap_s") > F.col("tolerance_s"))
        .groupBy(*keys, "tolerance_s")
        .agg(F.count(F.lit(1)).alias("dt_count"), F.sum("gap_s").alias("dt_sum_s"))
    )
    workers = batch.active_bounds(rows, SITE_DAY).select(*keys, tol.alias("tolerance_s"))
    return (
        workers.join(counts, [*keys, "tolerance_s"], "left")
        .select(
            *SITE_DAY,
            F.col("username").alias("Name"),
            "tolerance_s",
            F.coalesce("dt_count", F.lit(0)).cast("long").alias("dt_count"),
            F.coalesce("dt_sum_s", F.lit(0)).cast("long").alias("dt_sum_s"),
        )
    )


def worker_day_sessions(spark: SparkSession, data_dir: str, tolerance_s: int = DEFAULT_TOLERANCE_SECONDS) -> DataFrame:
    """Work sessions of each worker-day, split at idle gaps longer than the tolerance."""
    rows = daily_report_rows(spark, data_dir).where(F.col("username").isNotNull())
    keys = [*SITE_DAY, "username"]
    points = gaps_until_next(
        rows.select(*keys, "ts", "movement_type"),
        keys,
        point_aggs=[
            F.count(F.lit(1)).alias("movements"),
            F.count_if(is_counted("movement_type")).alias("counted"),
        ],
    )
    numbered = running_count_before(
        points, keys, F.coalesce(F.col("gap_s") > tolerance_s, F.lit(False)), name="breaks"
    )
    sessions = numbered.groupBy(*keys, (F.col("breaks") + 1).alias("session_no")).agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.sum("movements").alias("movements"),
        F.sum("counted").alias("counted"),
    )
    active = sessions.groupBy(*keys).agg(F.sum("counted").alias("_c")).where(F.col("_c") > 0).drop("_c")
    return sessions.join(active, keys, "left_semi").select(
        *SITE_DAY,
        F.col("username").alias("Name"),
        F.col("session_no").cast("long"),
        as_session_timestamp("start_ts").alias("start_ts"),
        as_session_timestamp("end_ts").alias("end_ts"),
        F.col("movements").cast("long"),
        F.col("counted").cast("long"),
    )


def downtime_by_hour_of_day(spark: SparkSession, data_dir: str, tolerance_s: int = DEFAULT_TOLERANCE_SECONDS) -> DataFrame:
    """Qualifying downtime per site by the clock hour in which each gap starts."""
    gaps = qualifying_gaps(worker_day_gaps(daily_report_rows(spark, data_dir)), tolerance_s)
    return gaps.groupBy("site", F.hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("gaps"),
        F.sum("gap_s").alias("total_s"),
        F.countDistinct("username").alias("workers"),
    )


def _gap_bucket(g: Column) -> Column:
    return (
        F.when(g < 60, "0-59")
        .when(g < 300, "60-299")
        .when(g < 600, "300-599")
        .when(g == 600, "600")
        .when(g < 1800, "601-1799")
        .when(g < 3600, "1800-3599")
        .otherwise("3600+")
    )


def _all_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return worker_day_gaps(daily_report_rows(spark, data_dir)).where(F.col("gap_s").isNotNull())


def idle_gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of all idle gaps per site in fixed length buckets."""
    gaps = _all_day_gaps(spark, data_dir)
    return gaps.groupBy("site", _gap_bucket(F.col("gap_s")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("gaps"), F.sum("gap_s").alias("total_s")
    )


def approx_gap_percentiles_by_site(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile idle gap per site from a mergeable sketch.

    ``percentile_approx`` keeps a bounded summary per partition and merges them,
    returning actual gap values whose rank error is at most 1/accuracy.
    """
    gaps = _all_day_gaps(spark, data_dir)
    pct = F.percentile_approx("gap_s", [0.5, 0.9, 0.99], accuracy)
    return gaps.groupBy("site").agg(F.count(F.lit(1)).alias("gaps"), pct.alias("_p")).select(
        "site",
        "gaps",
        F.col("_p")[0].cast("long").alias("p50_s"),
        F.col("_p")[1].cast("long").alias("p90_s"),
        F.col("_p")[2].cast("long").alias("p99_s"),
    )


def _worker_day_downtime(rows: DataFrame, tolerance_s: int = DEFAULT_TOLERANCE_SECONDS) -> DataFrame:
    keys = [*SITE_DAY, "username"]
    return (
        qualifying_gaps(worker_day_gaps(rows), tolerance_s)
        .groupBy(*keys)
        .agg(F.sum("gap_s").alias("dt_sum_s"), F.count(F.lit(1)).alias("dt_count"))
    )


def top_idle_workers(spark: SparkSession, data_dir: str, top_n: int = 5) -> DataFrame:
    """Per site and day, the workers with the most downtime (ties at the cut kept)."""
    downtime = _worker_day_downtime(daily_report_rows(spark, data_dir))
    place = F.rank().over(Window.partitionBy(*SITE_DAY).orderBy(F.col("dt_sum_s").desc()))
    return (
        downtime.withColumn("place", place)
        .where(F.col("place") <= top_n)
        .select(
            *SITE_DAY,
            F.col("username").alias("Name"),
            "dt_sum_s",
            "dt_count",
            F.col("place").cast("long"),
        )
    )


# -- productivity analyses -------------------------------------------------


def _daily_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch.worker_aggregates(daily_report_rows(spark, data_dir), SITE_DAY).where(F.col("Figures") > 0)


def kpi_league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workers ranked within each site and day by movements per hour."""
    report = batch.figures_from_aggregates(_daily_aggregates(spark, data_dir), SITE_DAY)
    place = F.rank().over(Window.partitionBy(*SITE_DAY).orderBy(F.col("KPI").desc()))
    return (
        report.where(F.col("KPI").isNotNull())
        .select(*SITE_DAY, "Name", "KPI", "Figures", place.cast("long").alias("place"))
    )


def rolling_kpi_7day(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Seven-day rolling movements per hour per worker and site."""
    agg = _daily_aggregates(spark, data_dir).where(F.col("username").isNotNull())
    daily = agg.select(
        "site",
        F.col("username").alias("Name"),
        "work_date",
        "Figures",
        floor_quarter_hour(seconds_between("start_ts", "finish_ts")).alias("minutes"),
        F.unix_date("work_date").alias("_day"),
    )
    trailing = (
        Window.partitionBy("site", "Name").orderBy("_day").rangeBetween(-(days - 1), 0)
    )
    out = daily.select(
        "site",
        "Name",
        "work_date",
        F.sum("Figures").over(trailing).alias("figures_7d"),
        F.sum("minutes").over(trailing).alias("minutes_7d"),
    )
    return out.withColumn("kpi_7d", kpi_per_hour("figures_7d", "minutes_7d"))


def worker_week_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly counted movements, floored shift minutes and movements per hour per worker."""
    agg = _daily_aggregates(spark, data_dir).where(F.col("username").isNotNull())
    minutes = floor_quarter_hour(seconds_between("start_ts", "finish_ts"))
    weekly = agg.groupBy(F.col("username").alias("Name"), week_start("work_date").alias("week_start")).agg(
        F.countDistinct("work_date").alias("days"),
        F.sum("Figures").alias("figures"),
        F.sum(minutes).alias("span_minutes"),
    )
    return weekly.withColumn("kpi", kpi_per_hour("figures", "span_minutes"))


def site_day_summary(spark: SparkSession, data_dir: str, tolerance_s: int = DEFAULT_TOLERANCE_SECONDS) -> DataFrame:
    """One line per site and day: workers, counted movements, hours worked and downtime."""
    rows = daily_report_rows(spark, data_dir)
    agg = batch.worker_aggregates(rows, SITE_DAY).where(F.col("Figures") > 0)
    downtime = _worker_day_downtime(rows, tolerance_s)
    named = F.col("username").isNotNull()
    span = F.when(named, seconds_between("start_ts", "finish_ts"))
    joined = agg.join(downtime, [*SITE_DAY, "username"], "left")
    return joined.groupBy(*SITE_DAY).agg(
        F.count_if(named).alias("workers"),
        F.sum("Figures").alias("figures"),
        F.coalesce(F.sum(span) / 3600.0, F.lit(0.0)).alias("span_hours"),
        F.coalesce(F.sum(F.when(named, F.col("dt_sum_s"))) / 3600.0, F.lit(0.0)).alias("downtime_hours"),
        F.count_if(named & F.col("dt_count").isNotNull()).alias("workers_with_downtime"),
    )


# Jobs of this module, each ``fn(spark, data_dir) -> DataFrame``.
JOBS = (
    "daily_site_productivity_report",
    "daily_site_downtime_report",
    "night_shift_reports",
    "tolerance_sweep",
    "worker_day_sessions",
    "downtime_by_hour_of_day",
    "idle_gap_histogram",
    "approx_gap_percentiles_by_site",
    "top_idle_workers",
    "kpi_league_table",
    "rolling_kpi_7day",
    "worker_week_productivity",
    "site_day_summary",
)
