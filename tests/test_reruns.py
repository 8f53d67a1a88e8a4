"""Stored reports after reruns, late loads and repeated requests equal reports made afresh."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq

from shift_analytics.plans import upload_reports
from shift_analytics.sources.movement_log import clean_movement_log, with_movement_time
from shift_analytics.sources.sinks import read_groups
from shift_analytics.sources.tables import read_table

LOG = "file_name string, line_no long, site string, username string, movement_type string, movement_date string, location string, received_at timestamp_ntz"


def lines(spark, rows):
    """Log lines (file, line, site, login, time) of made-up movements, all Receiving."""
    from datetime import datetime

    made = [(f, n, site, who, "Receiving", when, "D1", datetime(2025, 3, day)) for f, n, site, who, when, day in rows]
    return spark.createDataFrame(made, LOG)


def file_rows(log):
    return with_movement_time(clean_movement_log(log, ("username", "movement_type", "movement_date"))).select(
        "file_name", "username", "movement_type", "ts"
    )


def same(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_equal_tolerances_share_one_report(spark, tmp_path):
    from datetime import datetime

    # Made-up upload and requests.
    text = ["Username,Movement Type,Movement Date", "amy,Receiving,2025-03-03 06:00:00", "amy,Receiving,2025-03-03 06:20:00"]
    upload = spark.createDataFrame([("u.csv", i, t) for i, t in enumerate(text, 1)], "file_name string, line_no long, line string")
    typed = [(1, "u.csv", "00:10:00", 5), (2, "u.csv", "0:10:00", 4), (3, "u.csv", None, 4), (4, "u.csv", "00:30:00", 1), (5, "v.csv", None, 1), (6, "u.csv", "10 min", 1)]
    requests = spark.createDataFrame(
        [(i, f, t, "lee", datetime(2025, 3, d)) for i, f, t, d in typed],
        "request_id long, file_name string, tolerance string, requested_by string, requested_at timestamp_ntz",
    )
    out = str(tmp_path)
    answers = {r.request_id: r for r in upload_reports.answer_requests(spark, requests, upload, out).collect()}
    assert [answers[i].report_request_id for i in range(1, 7)] == [2, 2, 2, 4, None, None]
    assert answers[5].status == "missing_file" and answers[6].figures_rows is None and answers[1].figures_rows == 1
    assert answers[1].output_name.endswith(".xlsx")
    stored = {r.request_id: r.DT_Count for r in read_groups(spark, f"{out}/DOWNTIME", "request_id").collect()}
    assert stored == {2: 1, 4: None}
    # Another run of one request leaves the other report as it is.
    upload_reports.answer_requests(spark, requests.where("request_id = 4"), upload, out).collect()
    assert {r.request_id: r.DT_Count for r in read_groups(spark, f"{out}/DOWNTIME", "request_id").collect()} == stored
    assert spark.read.parquet(f"{out}/REJECTED").count() == 2
