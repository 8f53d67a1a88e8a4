"""Reports on uploaded CSV files, one per report request.

A supervisor uploads a day's movement file and requests a report with a
downtime tolerance. Requests are validated first (file present, header naming
the required fields, tolerance readable); each runnable request is one report
batch over its file's rows from the skip-bad-lines scan, the single scan policy
that feeds both tables.

The FIGURES table and the workers' bounds do not depend on the tolerance, so
they are computed once per uploaded file and then attached to the requests for
that file; only the qualifying gaps are evaluated per request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shift_analytics.functions.text import csv_fields, strip_carriage_return
from shift_analytics.functions.times import parse_movement_time, parse_tolerance as tolerance_seconds, report_label
from shift_analytics.operators.activities import is_counted
from shift_analytics.operators.downtime import downtime_columns, downtime_summary
from shift_analytics.plans import batch
from shift_analytics.plans.inputs import timed_movement_log
from shift_analytics.sources import uploads
from shift_analytics.sources.sinks import read_groups, replace_groups, stage, write_partitioned, written
from shift_analytics.sources.tables import read_table, shared_workspace

FILE = ("file_name",)
REQUEST = ("request_id",)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "upload_lines")


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_requests")


# -- scans -----------------------------------------------------------------


def scan_uploads_all_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded lines as movement rows, all text, keeping lines with surplus fields."""
    return uploads.scan_uploads(_lines(spark, data_dir), skip_surplus_lines=False)


def scan_uploads_skip_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded lines as movement rows, skipping lines with more fields than the header."""
    return uploads.scan_uploads(_lines(spark, data_dir), skip_surplus_lines=True)


def load_upload_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed movement rows of uploads with a valid header, from the table they are loaded into.

    Lines and files that can't be read go to a quarantine table beside it.
    """
    work = shared_workspace(spark, "uploads")
    uploads.write_loaded_uploads(spark, _lines(spark, data_dir), f"{work}/loaded", f"{work}/quarantine")
    return spark.read.parquet(f"{work}/loaded").select(
        *uploads.SCAN_COLUMNS, F.col("ts").cast("timestamp").alias("ts")
    )


def upload_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uploaded file: whether its header is usable and why lines are skipped."""
    return uploads.upload_file_quality(_lines(spark, data_dir))


# -- requests --------------------------------------------------------------


def parse_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's typed tolerance in seconds; ten minutes when not given."""
    return _requests(spark, data_dir).select("request_id", tolerance_seconds("tolerance").alias("tolerance_s"))


def validate_requests(requests: DataFrame, upload_lines: DataFrame) -> DataFrame:
    """Status of each request: missing_file, bad_header, bad_tolerance or ok."""
    headers = upload_lines.where(F.col("line_no") == 1).select(
        "file_name", csv_fields(strip_carriage_return("line")).alias("_header")
    )
    files = upload_lines.groupBy("file_name").agg(F.lit(True).alias("_present"))
    header_ok = F.lit(True)
    for name in uploads.REQUIRED_HEADERS:
        header_ok = header_ok & F.array_contains("_header", name)
    tol = tolerance_seconds("tolerance")
    status = (
        F.when(F.col("_present").isNull(), "missing_file")
        .when(~F.coalesce(header_ok, F.lit(False)), "bad_header")
        .when(tol.isNull(), "bad_tolerance")
        .otherwise("ok")
    )
    return (
        requests.join(files, "file_name", "left")
        .join(headers, "file_name", "left")
        .select("request_id", "file_name", status.alias("status"), tol.alias("tolerance_s"))
    )


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each report request can run, and why not; written by status, so rejected ones stand apart."""
    checked = validate_requests(_requests(spark, data_dir), _lines(spark, data_dir))
    return written(checked.select("request_id", "status", "tolerance_s"), "checked_requests", ["status"], ["request_id"])


def _runnable(spark: SparkSession, data_dir: str) -> DataFrame:
    checked = validate_requests(_requests(spark, data_dir), _lines(spark, data_dir))
    return checked.where(F.col("status") == "ok").select("request_id", "file_name", "tolerance_s")


def _rows(upload_lines: DataFrame) -> DataFrame:
    return uploads.scan_uploads(upload_lines, skip_surplus_lines=True).select(
        "file_name", "username", "movement_type", parse_movement_time("movement_date").alias("ts")
    )


def _upload_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rows(_lines(spark, data_dir))


def figures_for(requests: DataFrame, rows: DataFrame) -> DataFrame:
    """FIGURES of the file each request names, with the report's date and label."""
    figures = batch.productivity_report(rows, FILE, dated=True)
    return (
        requests.select("request_id", "file_name")
        .join(figures, "file_name")
        .select("request_id", "report_date", report_label("report_date").alias("label"), *batch.FIGURES_COLUMNS)
    )


def downtime_for(requests: DataFrame, rows: DataFrame) -> DataFrame:
    """DOWNTIME of each request's file with its own tolerance, with the report's date and label."""
    keys = ["request_id", "username"]
    gaps = (
        batch.worker_gaps(rows, FILE)
        .where(F.col("gap_s") > 0)
        .join(requests, "file_name")
        .where(F.col("gap_s") > F.col("tolerance_s"))
    )
    summary = downtime_summary(gaps.select(*keys, "ts", "gap_s"), keys)
    bounds = (
        batch.with_report_date(batch.active_bounds(rows, FILE), FILE)
        .join(requests, "file_name")
        .select(*keys, "report_date", "start_ts", "finish_ts")
    )
    report = downtime_columns(bounds, summary, keys, ["report_date"]).withColumnRenamed("username", "Name")
    return report.select("request_id", "report_date", report_label("report_date").alias("label"), *batch.DOWNTIME_COLUMNS)


def request_figures_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """FIGURES of each runnable request's uploaded file, written by report date and sorted by request and worker."""
    report = figures_for(_runnable(spark, data_dir), _upload_rows(spark, data_dir))
    stored = written(report, "request_figures", ["report_date"], ["request_id", "Name"])
    return stored.select("request_id", *batch.FIGURES_COLUMNS)


def request_downtime_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """DOWNTIME of each runnable request's file, with its own tolerance; written by report date, sorted by request and worker."""
    report = downtime_for(_runnable(spark, data_dir), _upload_rows(spark, data_dir))
    stored = written(report, "request_downtime", ["report_date"], ["request_id", "Name"])
    return stored.select("request_id", *batch.DOWNTIME_COLUMNS)


def request_report_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report title and workbook name of each runnable request."""
    dates = batch.report_dates(batch.active_bounds(_upload_rows(spark, data_dir), FILE), FILE)
    return (
        _runnable(spark, data_dir)
        .join(dates, "file_name")
        .select(
            "request_id",
            "report_date",
            "label",
            F.concat("label", F.lit(".xlsx")).alias("output_name"),
        )
    )


def write_request_reports(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write each runnable request's FIGURES and DOWNTIME, and the rejected requests.

    Report tables are partitioned by ``output_name`` (the workbook name the
    request's report carries) and ``request_id``; a rerun replaces only the
    requests it writes. Rejected requests go to ``REJECTED`` with their status,
    for the requester.
    """
    names = request_report_labels(spark, data_dir).select("request_id", "output_name")
    tables = {
        "FIGURES": request_figures_report(spark, data_dir),
        "DOWNTIME": request_downtime_report(spark, data_dir),
    }
    paths = {}
    for name, table in tables.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        write_partitioned(table.join(names, "request_id", "left"), path, ["output_name", "request_id"])
        paths[name] = path
    rejected = validate_requests(_requests(spark, data_dir), _lines(spark, data_dir)).where(
        F.col("status") != "ok"
    )
    paths["REJECTED"] = f"{out_dir.rstrip('/')}/REJECTED"
    write_partitioned(rejected, paths["REJECTED"], ["status"])
    return paths


# -- answers ---------------------------------------------------------------


def answer_requests(spark: SparkSession, requests: DataFrame, upload_lines: DataFrame, out_dir: str) -> DataFrame:
    """Make each distinct report once, store it, and say for every request which report answers it.

    Requests for the same file and the same tolerance in seconds share the report of the
    earliest one. FIGURES and DOWNTIME in ``out_dir`` hold its rows under its request id;
    reports that are not among ``requests`` stay as stored. REJECTED holds the requests
    that can't run, with their status.
    """
    times = requests.select("request_id", "requested_at")
    checked = stage(
        validate_requests(requests, upload_lines).join(times, "request_id"), shared_workspace(spark, "checked_requests")
    )
    runs = F.col("status") == "ok"
    made = stage(
        checked.where(runs)
        .groupBy("file_name", "tolerance_s")
        .agg(F.min(F.struct("requested_at", "request_id")).alias("first"))
        .select("file_name", "tolerance_s", F.col("first.request_id").alias("request_id")),
        shared_workspace(spark, "distinct_reports"),
    )
    rows = _rows(upload_lines).join(made.select("file_name").distinct(), "file_name", "left_semi")
    counts = {}
    for name, report in (("FIGURES", figures_for(made, rows)), ("DOWNTIME", downtime_for(made, rows))):
        path = f"{out_dir.rstrip('/')}/{name}"
        replace_groups(spark, report, path, made.select("request_id"), "report_date", sort_cols=["request_id", "Name"])
        counts[name] = (
            read_groups(spark, path, "request_id", report.schema)
            .groupBy(F.col("request_id").alias("report_request_id"))
            .agg(F.count(F.lit(1)).alias(f"{name.lower()}_rows"), F.max("label").alias(f"{name.lower()}_label"))
        )
    write_partitioned(checked.where(~runs).drop("requested_at"), f"{out_dir.rstrip('/')}/REJECTED", ["status"])
    answers = (
        checked.join(made.select("file_name", "tolerance_s", F.col("request_id").alias("report_request_id")), ["file_name", "tolerance_s"], "left")
        .withColumn("report_request_id", F.when(runs, F.col("report_request_id")))
        .join(counts["FIGURES"], "report_request_id", "left")
        .join(counts["DOWNTIME"], "report_request_id", "left")
    )
    count = lambda c: F.when(runs, F.coalesce(c, F.lit(0))).alias(c)
    return answers.select(
        "request_id",
        "status",
        "tolerance_s",
        "report_request_id",
        F.concat("figures_label", F.lit(".xlsx")).alias("output_name"),
        count("figures_rows"),
        count("downtime_rows"),
    )


def answer_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every report request from one store of distinct reports."""
    out_dir = shared_workspace(spark, "answered_requests")
    return answer_requests(spark, _requests(spark, data_dir), _lines(spark, data_dir), out_dir)


def upload_vs_export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted movements in uploaded files against the landed log, per site and day, for the uploads' workers.

    The site of an upload is in its name. Both sides are counted by worker and day first,
    so the comparison joins counts, not movements.
    """
    day = F.to_date("ts").alias("work_date")
    usable = is_counted("movement_type") & F.col("ts").isNotNull() & F.col("username").isNotNull()
    site = F.regexp_extract("file_name", "report_([^_]*)_", 1).alias("site")
    uploaded = (
        uploads.loadable_uploads(_lines(spark, data_dir))
        .where(usable & F.col("file_name").rlike("report_[^_]*_"))
        .groupBy(site, day, "username")
        .agg(F.count(F.lit(1)).alias("uploaded"))
    )
    log = timed_movement_log(spark, data_dir, ("site", "username", "movement_type", "movement_date")).where(usable)
    exported = log.groupBy("site", day, "username").agg(F.count(F.lit(1)).alias("exported"))
    both = uploaded.join(exported, ["site", "work_date", "username"], "left").withColumn(
        "exported", F.coalesce("exported", F.lit(0))
    )
    return both.groupBy("site", "work_date").agg(
        F.count(F.lit(1)).alias("workers"),
        F.sum("uploaded").alias("uploaded"),
        F.sum("exported").alias("exported"),
        F.sum(F.col("uploaded") - F.col("exported")).alias("difference"),
        F.count_if(F.col("uploaded") != F.col("exported")).alias("workers_differing"),
    )


# Jobs of this module, each ``fn(spark, data_dir) -> DataFrame``.
JOBS = (
    "scan_uploads_all_strings",
    "scan_uploads_skip_bad_lines",
    "load_upload_files",
    "upload_file_quality",
    "parse_tolerance",
    "request_validation",
    "request_figures_report",
    "request_downtime_report",
    "request_report_labels",
    "answer_report_requests",
    "upload_vs_export_reconciliation",
)
