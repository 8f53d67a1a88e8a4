"""From a folder of CSV export files to both report tables.

Every file is one report batch. Files whose header lacks a field that the reports need
are rejected with the reason; the others are read once for both tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shift_analytics.functions.times import DEFAULT_TOLERANCE_SECONDS, report_label
from shift_analytics.plans import batch
from shift_analytics.plans.wide_reports import joined_pair, report_pair
from shift_analytics.sources import uploads
from shift_analytics.sources.csv_files import read_upload_lines
from shift_analytics.sources.sinks import stage, write_partitioned
from shift_analytics.sources.tables import shared_workspace

FILE = ("file_name",)


def rejected_files(lines: DataFrame) -> DataFrame:
    """``file_name`` and ``reason`` of each CSV file that no report can be made of."""
    headers = uploads.file_headers(uploads.split_lines(lines.where("line_no = 1")))
    missing = F.array_except(F.lit(list(uploads.REQUIRED_HEADERS)), F.col("header"))
    return headers.where(~F.col("header_ok")).select(
        "file_name", F.concat(F.lit("header lacks "), F.array_join(missing, ", ")).alias("reason")
    )


def write_csv_reports(
    spark: SparkSession, folder: str, out_dir: str, tolerance_s: int = DEFAULT_TOLERANCE_SECONDS
) -> dict[str, DataFrame]:
    """Make FIGURES and DOWNTIME of every CSV file below ``folder`` and write them under ``out_dir``.

    Both tables are partitioned by the date of each file's report and carry its
    ``label``, the report's name; a file's rows are sorted by worker. ``REJECTED`` lists
    the files left out. Returns the stored tables by name.
    """
    lines = read_upload_lines(spark, folder, below=folder)
    rows = uploads.loadable_uploads(lines).select("file_name", "username", "movement_type", "ts")
    report = batch.combined_report(rows, FILE, tolerance_s, dated=True).withColumn("label", report_label("report_date"))
    # One pass over the files feeds both tables.
    report = stage(report, f"{shared_workspace(spark, 'csv_reports')}/combined")
    tables = report_pair(report, ["report_date", "label", "file_name"]) | {"REJECTED": rejected_files(lines)}
    stored = {}
    for name, table in tables.items():
        path, dated = f"{out_dir.rstrip('/')}/{name}", name != "REJECTED"
        write_partitioned(table, path, ["report_date"] if dated else [], sort_cols=["file_name", "Name"] if dated else ["file_name"])
        stored[name] = spark.read.schema(table.schema).parquet(path)
    return stored


def csv_report_rows(stored: dict[str, DataFrame]) -> DataFrame:
    """The stored FIGURES rows with their DOWNTIME columns, null where a worker has none."""
    return joined_pair(stored["FIGURES"], stored["DOWNTIME"], FILE)
