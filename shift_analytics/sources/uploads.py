"""Uploaded CSV report files, landed one row per physical text line.

``upload_lines`` holds (file_name, line_no, line). Line 1 of each file is its
header; the header decides which field holds which value, so files with other
column orders, extra columns or CRLF line ends all read the same way. The CSV
work is done by native column expressions on each line, and each data line meets
its file's header in one join on ``file_name``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shift_analytics.functions.text import csv_fields, strip_carriage_return
from shift_analytics.functions.times import parse_movement_time

# Header names of the movement fields a report reads (exact, case-sensitive),
# with the column each one fills.
UPLOAD_FIELDS: tuple[tuple[str, str], ...] = (
    ("username", "Username"),
    ("movement_type", "Movement Type"),
    ("movement_date", "Movement Date"),
    ("location", "Location"),
)
REQUIRED_HEADERS: tuple[str, ...] = ("Username", "Movement Type", "Movement Date")

SCAN_COLUMNS = ("file_name", "line_no", *[c for c, _ in UPLOAD_FIELDS])


def split_lines(upload_lines: DataFrame) -> DataFrame:
    """Add ``text`` (line without a trailing CR), its ``fields`` and ``n_fields``."""
    text = strip_carriage_return("line")
    return (
        upload_lines.withColumn("text", text)
        .withColumn("fields", csv_fields("text"))
        .withColumn("n_fields", F.size("fields"))
    )


def _has_all(header: Column, names: tuple[str, ...]) -> Column:
    ok = F.lit(True)
    for name in names:
        ok = ok & F.array_contains(header, name)
    return F.coalesce(ok, F.lit(False))


def file_headers(split: DataFrame) -> DataFrame:
    """Per file: the header fields, their count and where each movement field sits."""
    headers = split.where(F.col("line_no") == 1).select(
        "file_name", F.col("fields").alias("header"), F.col("n_fields").alias("header_fields")
    )
    positions = [
        F.array_position("header", name).cast("int").alias(f"_pos_{column}")
        for column, name in UPLOAD_FIELDS
    ]
    return headers.select(
        "file_name",
        "header",
        "header_fields",
        _has_all(F.col("header"), ("Username",)).alias("has_username"),
        _has_all(F.col("header"), REQUIRED_HEADERS).alias("header_ok"),
        *positions,
    )


def data_lines(upload_lines: DataFrame) -> DataFrame:
    """Every line after the header, with its fields and its file's header facts.

    ``kind`` classifies a line: ``empty`` (no text), ``surplus`` (more fields
    than the header), ``short`` (fewer) or ``kept`` (equal).
    """
    split = split_lines(upload_lines)
    lines = split.where(F.col("line_no") > 1)
    joined = lines.join(file_headers(split), "file_name", "left")
    kind = (
        F.when(F.col("text") == "", "empty")
        .when(F.col("n_fields") > F.col("header_fields"), "surplus")
        .when(F.col("n_fields") < F.col("header_fields"), "short")
        .otherwise("kept")
    )
    return joined.withColumn("kind", kind)


def _value(column: str) -> Column:
    pos = F.col(f"_pos_{column}")
    value = F.try_element_at(F.col("fields"), F.when(pos > 0, pos))
    return F.nullif(value, F.lit("")).alias(column)


def scan_uploads(upload_lines: DataFrame, skip_surplus_lines: bool) -> DataFrame:
    """Movement rows of uploaded files, every value kept as text.

    Files whose header lacks ``Username`` are left out, as are empty lines. A
    missing or empty field is null. With ``skip_surplus_lines`` a line with more
    fields than its header is dropped; otherwise its surplus fields are ignored.
    """
    lines = data_lines(upload_lines).where(F.col("has_username") & (F.col("kind") != "empty"))
    if skip_surplus_lines:
        lines = lines.where(F.col("kind") != "surplus")
    return lines.select("file_name", "line_no", *[_value(c) for c, _ in UPLOAD_FIELDS])


def loadable_uploads(upload_lines: DataFrame) -> DataFrame:
    """Typed movement rows of uploads whose header names all required fields.

    Rows are those of the skip-bad-lines scan with ``ts`` parsed from the
    movement date; values are not trimmed or re-cased.
    """
    lines = data_lines(upload_lines).where(
        F.col("header_ok") & F.col("kind").isin("short", "kept")
    )
    rows = lines.select("file_name", "line_no", *[_value(c) for c, _ in UPLOAD_FIELDS])
    return rows.withColumn("ts", parse_movement_time("movement_date"))


def quarantined_upload_lines(upload_lines: DataFrame) -> DataFrame:
    """Non-empty data lines a load cannot use, with the reason."""
    lines = data_lines(upload_lines).where(F.col("kind") != "empty")
    reason = (
        F.when(~F.coalesce(F.col("header_ok"), F.lit(False)), F.lit("bad_header"))
        .when(F.col("kind") == "surplus", F.lit("surplus_fields"))
    )
    return lines.select("file_name", "line_no", "line", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def upload_file_quality(upload_lines: DataFrame) -> DataFrame:
    """Per file: header check and how many data lines are empty, surplus, short or kept."""
    split = split_lines(upload_lines)
    headers = file_headers(split).select("file_name", "header_ok", "header_fields")
    files = split.groupBy("file_name").agg(F.count_if(F.col("line_no") > 1).alias("data_lines"))
    lines = data_lines(upload_lines)
    kinds = lines.groupBy("file_name").agg(
        *[F.count_if(F.col("kind") == k).alias(k) for k in ("empty", "surplus", "short", "kept")]
    )
    zero = F.lit(0).cast("long")
    return (
        files.join(headers, "file_name", "left")
        .join(kinds, "file_name", "left")
        .select(
            "file_name",
            F.coalesce("header_ok", F.lit(False)).alias("header_ok"),
            "data_lines",
            *[F.coalesce(k, zero).alias(k) for k in ("empty", "surplus", "short", "kept")],
        )
    )


def write_loaded_uploads(spark: SparkSession, upload_lines: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Append loadable rows and quarantined lines, adding no (file_name, line_no) twice.

    A rerun or restart re-reads the same lines; rows already in either table are
    dropped by an anti join on the key before appending. Returns the rows added.
    """
    rows = loadable_uploads(upload_lines)
    bad = quarantined_upload_lines(upload_lines)
    rows = _only_new(spark, rows, table_path)
    bad = _only_new(spark, bad, quarantine_path)
    rows.write.mode("append").parquet(table_path)
    bad.write.mode("append").parquet(quarantine_path)
    return rows


def _only_new(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    try:
        existing = spark.read.parquet(path).select("file_name", "line_no")
    except Exception as err:  # the first load finds no table yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return rows
        raise
    return rows.join(existing, ["file_name", "line_no"], "left_anti")
