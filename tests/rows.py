"""Helpers that turn small hand-written inputs into the library's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shift_analytics.functions.times import parse_movement_time
from shift_analytics.sources import uploads


def upload_lines(spark: SparkSession, text: str, file_name: str = "uploads/t/report.csv") -> DataFrame:
    """One uploaded CSV file as ``upload_lines`` rows (line numbers from 1)."""
    rows = [(file_name, i + 1, line) for i, line in enumerate(text.strip("\n").split("\n"))]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def report_rows(spark: SparkSession, text: str) -> DataFrame:
    """Report input rows (file_name, username, movement_type, ts) of one CSV file."""
    scanned = uploads.scan_uploads(upload_lines(spark, text), skip_surplus_lines=True)
    return scanned.select(
        "file_name", "username", "movement_type", parse_movement_time("movement_date").alias("ts")
    )


def by_name(df: DataFrame) -> dict:
    """Collected rows keyed by ``Name``."""
    return {r["Name"]: r.asDict() for r in df.collect()}

