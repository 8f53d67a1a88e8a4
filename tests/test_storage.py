"""Writing tables: reruns and restarts add nothing twice and replace only their part."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from shift_analytics.functions.text import csv_fields
from shift_analytics.sources import csv_files, sinks
from shift_analytics.sources.movement_log import MOVEMENT_COLUMNS, land_movement_log, read_landed_log
from shift_analytics.sources.sinks import replace_group_rows, upsert_partitions
from shift_analytics.sources.tables import read_table
from shift_analytics.sources.uploads import write_loaded_uploads


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="shift-analytics-test-")


def test_landing_merges_by_line(spark, odd_dir):
    raw = read_table(spark, odd_dir, "movements")
    table = os.path.join(fresh_dir(), "log")
    first_half = raw.where(F.col("line_no") % 2 == 0)
    land_movement_log(spark, first_half, table)
    land_movement_log(spark, raw, table)
    land_movement_log(spark, raw, table)
    landed = read_landed_log(spark, table)
    lines = raw.select("file_name", "line_no").distinct().count()
    assert landed.count() == lines
    assert landed.select("file_name", "line_no").distinct().count() == lines
    assert landed.exceptAll(raw.select(*MOVEMENT_COLUMNS).distinct()).count() == 0


def test_upload_load_is_idempotent(spark, odd_dir):
    lines = read_table(spark, odd_dir, "upload_lines")
    out = fresh_dir()
    table, quarantine = os.path.join(out, "rows"), os.path.join(out, "quarantine")
    write_loaded_uploads(spark, lines, table, quarantine)
    once = spark.read.parquet(table).count(), spark.read.parquet(quarantine).count()
    write_loaded_uploads(spark, lines, table, quarantine)
    twice = spark.read.parquet(table).count(), spark.read.parquet(quarantine).count()
    assert once == twice
    empty = lines.where(F.col("line_no") > 1).where(F.regexp_replace("line", "\r$", "") == "").count()
    headers = lines.where(F.col("line_no") == 1).count()
    assert once[0] + once[1] + empty + headers == lines.count()


def test_replace_group_rows_keeps_other_groups(spark):
    path = os.path.join(fresh_dir(), "t")
    first = spark.createDataFrame([("a", 1, "d1"), ("b", 2, "d1"), ("c", 3, "d2")], "g string, v int, p string")
    replace_group_rows(spark, first, path, "g", "p")
    replace_group_rows(spark, spark.createDataFrame([("a", 9, "d1")], "g string, v int, p string"), path, "g", "p")
    got = sorted((r["g"], r["v"], r["p"]) for r in spark.read.parquet(path).collect())
    assert got == [("a", 9, "d1"), ("b", 2, "d1"), ("c", 3, "d2")]


def test_upsert_partitions_replaces_by_key(spark):
    path = os.path.join(fresh_dir(), "t")
    rows = spark.createDataFrame([("k1", 1, "d1"), ("k2", 2, "d1"), ("k3", 3, "d2")], "k string, v int, p string")
    upsert_partitions(spark, rows, path, ["k"], "p")
    change = spark.createDataFrame([("k2", 20, "d1"), ("k4", 4, "d1")], "k string, v int, p string")
    upsert_partitions(spark, change, path, ["k"], "p")
    upsert_partitions(spark, change, path, ["k"], "p")
    got = sorted((r["k"], r["v"], r["p"]) for r in spark.read.parquet(path).collect())
    assert got == [("k1", 1, "d1"), ("k2", 20, "d1"), ("k3", 3, "d2"), ("k4", 4, "d1")]


def test_csv_files_read_like_landed_lines(spark):
    from shift_analytics.sources.csv_files import read_movement_csv, read_upload_lines

    folder = fresh_dir()
    # Made-up upload file for the test, with CRLF line ends and a quoted comma.
    text = (
        "Username,Movement Type,Movement Date,Location\r\n"
        'amy,Receiving,2025-03-03 06:00:00,D1\r\n"lee, jo",Receiving,2025-03-03 06:05:00,D2,extra\r\n'
    )
    with open(os.path.join(folder, "report.csv"), "w", newline="") as handle:
        handle.write(text)
    lines = read_upload_lines(spark, folder).orderBy("line_no").collect()
    assert [(r["line_no"], r["line"]) for r in lines] == [
        (1, "Username,Movement Type,Movement Date,Location\r"),
        (2, "amy,Receiving,2025-03-03 06:00:00,D1\r"),
        (3, '"lee, jo",Receiving,2025-03-03 06:05:00,D2,extra\r'),
    ]
    kept = [r["username"] for r in read_movement_csv(spark, folder).collect()]
    everything = sorted(r["username"] for r in read_movement_csv(spark, folder, False).collect())
    assert kept == ["amy"] and everything == ["amy", "lee, jo"]


def test_request_reports_are_written(spark, odd_dir):
    from shift_analytics.plans import upload_reports

    paths = upload_reports.write_request_reports(spark, odd_dir, fresh_dir())
    figures = spark.read.parquet(paths["FIGURES"])
    assert figures.count() == upload_reports.request_figures_report(spark, odd_dir).count()
    assert figures.where(figures["output_name"].endswith(".xlsx")).count() == figures.count()
    statuses = {r["status"] for r in spark.read.parquet(paths["REJECTED"]).select("status").distinct().collect()}
    assert statuses and "ok" not in statuses


def test_null_keys_and_moved_groups(spark, tmp_path):
    """A null login is upserted once; undated and moved files leave no old rows and take none along."""
    path = str(tmp_path / "by_key")
    schema = "site string, day string, Name string, n int"
    for n in (1, 2):
        changed = spark.createDataFrame([("A", "d1", None, n)], schema)
        sinks.upsert_partitions(spark, changed, path, ("site", "day", "Name"), "day")
    assert [r.n for r in spark.read.parquet(path).collect()] == [2]

    path = str(tmp_path / "by_file")
    write = lambda rows: sinks.replace_group_rows(
        spark, spark.createDataFrame(rows, "file_name string, n int, day string"), path, "file_name", "day"
    )
    write([("a", 1, None), ("b", 1, None), ("c", 1, "d1"), ("d", 1, "d2")])
    write([("a", 2, None), ("c", 2, "d2")])
    stored = sinks.read_groups(spark, path, "file_name").collect()
    assert sorted((r.file_name, r.n, r.day or "") for r in stored) == [("a", 2, ""), ("b", 1, ""), ("c", 2, "d2"), ("d", 1, "d2")]


def test_lines_are_numbered_across_blocks(spark, tmp_path):
    """A file read in many blocks keeps its line numbers, carriage returns and empty lines."""
    lines = ["Username,Movement Type", "", *[f"worker {i},Pick\r" for i in range(3000)]]
    (tmp_path / "big.csv").write_text("\n".join(lines) + "\n", newline="")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        found = csv_files.read_upload_lines(spark, str(tmp_path / "big.csv")).orderBy("line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [(r.line_no, r.line) for r in found] == list(enumerate(lines, 1))


def test_thousands_of_quoted_fields(spark):
    line = ",".join(f'"a,{i}"' for i in range(20_000))
    fields = spark.createDataFrame([(line,)], "line string").select(csv_fields("line").alias("f")).first().f
    assert len(fields) == 20_000 and fields[-1] == "a,19999"
