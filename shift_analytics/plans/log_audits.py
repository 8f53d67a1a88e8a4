"""Audits and rollups over the landed log: data quality, lateness and volume.

These jobs watch the log itself: repeated loads, unreadable times, late
backlog files, double scans, near-miss movement types, shared logins, and
volume by site, hour, week and country.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shift_analytics.functions.times import as_session_timestamp, week_start
from shift_analytics.operators.activities import COUNTED_ACTIVITIES, counted_movements
from shift_analytics.plans.inputs import movement_log, timed_movement_log
from shift_analytics.sources.tables import read_table, shared_workspace

LATE_CUTOFF_HOURS = 36
LATE_FILE_LAG_SECONDS = 86400


def _counted_timed(spark: SparkSession, data_dir: str) -> DataFrame:
    return counted_movements(timed_movement_log(spark, data_dir)).where(F.col("ts").isNotNull())


# -- loading and parsing quality -------------------------------------------


def reload_duplicates_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored file, how many lines a restarted load wrote more than once."""
    raw = read_table(spark, data_dir, "movements")
    per_line = raw.groupBy("file_name", "line_no").agg(F.count(F.lit(1)).alias("copies"))
    return (
        per_line.groupBy("file_name")
        .agg(
            F.sum("copies").alias("rows_stored"),
            F.count(F.lit(1)).alias("distinct_lines"),
            F.count_if(F.col("copies") > 1).alias("repeated_lines"),
        )
        .where(F.col("repeated_lines") > 0)
        .withColumn("extra_rows", F.col("rows_stored") - F.col("distinct_lines"))
    )


def unreadable_time_rows(log: DataFrame) -> DataFrame:
    """Log rows whose movement time cannot be read, for the quarantine table."""
    return log.where(F.col("ts").isNull()).select(
        "file_name", "line_no", "site", "username", "movement_type", "movement_date"
    )


def unparsed_dates_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file with an unreadable time: row counts and the smallest unreadable text.

    The unreadable rows themselves (file_name, line_no and their fields) are
    written to a quarantine table in a fresh folder of the session's shared
    checkpoint location.
    """
    quarantine = unreadable_time_rows(timed_movement_log(spark, data_dir))
    quarantine.write.parquet(shared_workspace(spark, "unreadable_times"))
    log = timed_movement_log(spark, data_dir)
    unreadable = F.col("movement_date").isNotNull() & F.col("ts").isNull()
    return (
        log.groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("movement_date").isNull()).alias("null_date_rows"),
            F.count_if(unreadable).alias("unreadable_rows"),
            F.min(F.when(unreadable, F.col("movement_date"))).alias("sample_text"),
            F.count_if(F.col("ts").isNull()).alias("_null_ts"),
        )
        .where(F.col("_null_ts") > 0)
        .drop("_null_ts")
    )


def near_miss_activity_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movement types that miss a counted activity only by case or surrounding spaces."""
    log = movement_log(spark, data_dir)
    folded = F.lower(F.trim("movement_type"))
    intended = F.lit(None).cast("string")
    for value in reversed(COUNTED_ACTIVITIES):
        intended = F.when(folded == value.lower(), F.lit(value)).otherwise(intended)
    return (
        log.where(~F.col("movement_type").isin(list(COUNTED_ACTIVITIES)))
        .withColumn("intended", intended)
        .where(F.col("intended").isNotNull())
        .groupBy("site", "movement_type", "intended")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def double_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identical scans (worker, activity, location, second) on more than one log line."""
    log = timed_movement_log(spark, data_dir).where(
        F.col("ts").isNotNull() & F.col("username").isNotNull()
    )
    return (
        log.groupBy("site", "username", "movement_type", "location", "ts")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .withColumn("ts", as_session_timestamp("ts"))
    )


# -- lateness --------------------------------------------------------------


def late_rows_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late each file's movements arrived, in whole seconds after the movement."""
    log = timed_movement_log(spark, data_dir).where(F.col("ts").isNotNull())
    lag_us = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("received_at"))
    lag_s = F.floor(lag_us / 1_000_000).cast("long")
    return (
        log.withColumn("_lag", lag_s)
        .groupBy("file_name")
        .agg(
            F.max("received_at").alias("received_at"),
            F.min("_lag").alias("min_lag_s"),
            F.max("_lag").alias("max_lag_s"),
            F.countDistinct(F.to_date("ts")).alias("days_covered"),
            F.count_if(F.col("_lag") > LATE_FILE_LAG_SECONDS).alias("late_rows"),
        )
    )


def late_row_impact(spark: SparkSession, data_dir: str, cutoff_hours: int = LATE_CUTOFF_HOURS) -> DataFrame:
    """Share of each site-day's counted work that arrived after the cutoff."""
    rows = _counted_timed(spark, data_dir).withColumn("work_date", F.to_date("ts"))
    deadline = F.to_timestamp_ntz(F.col("work_date")) + F.make_dt_interval(
        F.lit(0), F.lit(cutoff_hours)
    )
    return (
        rows.groupBy("site", "work_date")
        .agg(
            F.count(F.lit(1)).alias("figures"),
            F.count_if(F.col("received_at") <= deadline).alias("on_time"),
        )
        .withColumn("late_share", 1 - F.col("on_time") / F.col("figures"))
    )


# -- logins ----------------------------------------------------------------


def shared_login_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logins seen at two or more sites on the same day."""
    log = timed_movement_log(spark, data_dir).where(
        F.col("ts").isNotNull() & F.col("username").isNotNull()
    )
    return (
        log.groupBy("username", F.to_date("ts").alias("work_date"))
        .agg(
            F.countDistinct("site").alias("sites"),
            F.count(F.lit(1)).alias("rows"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .where(F.col("sites") >= 2)
        .withColumn("first_ts", as_session_timestamp("first_ts"))
        .withColumn("last_ts", as_session_timestamp("last_ts"))
    )


def approx_distinct_workers_by_site_day(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct active logins per site and day (HyperLogLog++ sketches)."""
    rows = _counted_timed(spark, data_dir).where(F.col("username").isNotNull())
    return rows.groupBy("site", F.to_date("ts").alias("work_date")).agg(
        F.approx_count_distinct("username", rsd).alias("workers_est"),
        F.count(F.lit(1)).alias("rows"),
    )


# -- volume rollups ---------------------------------------------------------


def hour_of_day_profile_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted movements per site and clock hour over the whole period."""
    rows = _counted_timed(spark, data_dir)
    per_hour = rows.groupBy("site", F.hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("figures"), F.countDistinct("username").alias("workers")
    )
    site_total = F.sum("figures").over(Window.partitionBy("site"))
    return per_hour.withColumn("share", F.col("figures") / site_total)


def activity_mix_by_site_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each counted activity per site and ISO week."""
    rows = _counted_timed(spark, data_dir)
    per_type = rows.groupBy(
        "site", week_start(F.to_date("ts")).alias("week_start"), "movement_type"
    ).agg(F.count(F.lit(1)).alias("figures"))
    week_total = F.sum("figures").over(Window.partitionBy("site", "week_start"))
    return per_type.withColumn("share", F.col("figures") / week_total)


def country_week_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted movements by country, site and ISO week, with subtotals and a grand total."""
    sites = read_table(spark, data_dir, "sites").select("site", "country")
    rows = (
        _counted_timed(spark, data_dir)
        .join(sites, "site")
        .withColumn("week_start", week_start(F.to_date("ts")))
    )
    return rows.rollup("country", "site", "week_start").agg(
        F.count(F.lit(1)).alias("figures"), F.countDistinct("username").alias("workers")
    )


# Jobs of this module, each ``fn(spark, data_dir) -> DataFrame``.
JOBS = (
    "reload_duplicates_audit",
    "unparsed_dates_by_file",
    "near_miss_activity_types",
    "double_scans",
    "late_rows_by_file",
    "late_row_impact",
    "shared_login_days",
    "approx_distinct_workers_by_site_day",
    "hour_of_day_profile_by_site",
    "activity_mix_by_site_week",
    "country_week_rollup",
)
