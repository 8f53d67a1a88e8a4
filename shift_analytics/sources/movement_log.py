"""The landed movement log: one row per line of a site's CSV export file.

Loads restarted after a stop write the first lines of a file again, as whole
identical rows with the same ``file_name`` and ``line_no``. Every report reads
the log with those copies undone, once per file line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shift_analytics.functions.times import parse_movement_time

LINE_KEY = ("file_name", "line_no")

MOVEMENT_COLUMNS = (
    "file_name",
    "line_no",
    "site",
    "username",
    "movement_type",
    "movement_date",
    "location",
    "sku",
    "quantity",
    "reference",
    "received_at",
)


# Columns the reports read; the long free-text ``reference`` and the item
# columns are left behind so they are never shuffled.
REPORT_COLUMNS = ("site", "username", "movement_type", "movement_date", "location", "received_at")


def clean_movement_log(movements: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct (file_name, line_no), with ``columns`` (default: all).

    Copies of a line are whole-row equal, so distinct rows over the line key
    plus any other columns are exactly one row per line. A hash aggregate does
    it, partially before its shuffle, so a line copied many times collapses
    inside each task before anything is exchanged.
    """
    keep = [c for c in (columns if columns is not None else MOVEMENT_COLUMNS) if c not in LINE_KEY]
    return movements.select(*LINE_KEY, *keep).distinct()


def with_movement_time(log: DataFrame, ts: str = "ts") -> DataFrame:
    """Add ``ts``: the movement time parsed from ``movement_date`` (null if unreadable)."""
    return log.withColumn(ts, parse_movement_time("movement_date"))


def movement_times(log: DataFrame) -> DataFrame:
    """Per log row: file_name, line_no and the parsed movement time ``ts``."""
    return log.select(*LINE_KEY, parse_movement_time("movement_date").alias("ts"))


def land_movement_log(spark: SparkSession, new_rows: DataFrame, table_path: str) -> DataFrame:
    """Merge a load into the landed log table so that no file line lands twice.

    The table is partitioned by the day the rows were received. Copies of a line
    share ``received_at`` (they are whole-row equal), so checking a load against
    the table only reads the received days the load itself carries. Rerunning
    or restarting a load adds nothing twice. Returns the rows appended.
    """
    batch = clean_movement_log(new_rows).withColumn(
        "received_date", F.to_date("received_at")
    )
    existing = _existing_lines(spark, table_path, batch)
    if existing is not None:
        batch = batch.join(existing, [*LINE_KEY, "received_date"], "left_anti")
    batch.write.mode("append").partitionBy("received_date").parquet(table_path)
    return batch


def _existing_lines(spark: SparkSession, table_path: str, batch: DataFrame) -> DataFrame | None:
    try:
        landed = spark.read.parquet(table_path)
    except Exception as err:  # a first load finds no table yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
    # The received days of one load are few; pruning the table to them is a
    # static partition filter.
    days = [r[0] for r in batch.select("received_date").distinct().collect()]
    return landed.where(F.col("received_date").isin(days)).select(*LINE_KEY, "received_date")


def read_landed_log(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the landed log back with the movement columns in their usual order."""
    return spark.read.parquet(table_path).select(*MOVEMENT_COLUMNS)
