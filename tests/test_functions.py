"""Scalar column functions on small hand-written values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shift_analytics.functions import (
    contains_hour_text,
    downtime_label,
    floor_quarter_hour,
    format_duration,
    format_time_of_day,
    join_downtime_labels,
    kpi_per_hour,
    parse_duration,
    parse_movement_time,
    parse_tolerance,
    report_label,
    week_start,
)
from shift_analytics.functions.text import csv_fields


def values(spark, expr, data, dtype):
    df = spark.createDataFrame([(v,) for v in data], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_movement_time(spark):
    texts = [
        "2022-11-01 06:05", "2022-11-01 6:05:09", "x", None, "2025-02-30 06:00:00",
        "2025-03-12T08:45:33", "2025-03-12 08:45:33.120", "03/04/2025 04:09:40",
        " 2025-03-12 08:45:33", "2025-03-12 24:00:00", "2025-03-12 08:60:00", "#VALUE!", "",
    ]
    by_column = values(spark, parse_movement_time, texts, "string")
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    by_name = [r[0] for r in df.select(parse_movement_time("v")).collect()]
    expected = [dt.datetime(2022, 11, 1, 6, 5), dt.datetime(2022, 11, 1, 6, 5, 9)] + [None] * 11
    assert by_column == expected
    assert by_name == expected


def test_hour_text(spark):
    got = values(spark, lambda c: contains_hour_text(c, 6), ["2022-11-01 06:05:00", "2022-11-01 10:06:00", None], "string")
    assert got == [True, False, False]


def test_time_formats(spark):
    got = values(spark, format_time_of_day, [dt.datetime(2022, 11, 1, 6, 5)], "timestamp_ntz")
    assert got == ["06:05:00"]
    assert values(spark, format_duration, [601, 442800, 94200, None, 0], "bigint") == [
        "00:10:01", "123:00:00", "26:10:00", None, "00:00:00",
    ]


def test_durations_and_tolerances(spark):
    assert values(spark, parse_duration, ["00:10:00", "26:10:00"], "string") == [600, 94200]
    typed = [None, "00:10:00", " 00:10:00", "0:10:00", "01:00:00", "", "00:10", "10 min", "00:61:00"]
    assert values(spark, parse_tolerance, typed, "string") == [600, 600, 600, 600, 3600, None, None, None, None]


def test_quarter_hours_and_kpi(spark):
    assert values(spark, floor_quarter_hour, [899, 900, 7801], "bigint") == [0, 15, 120]
    df = spark.createDataFrame([(1, 480), (3, 480), (1, 0), (5, 120), (1, None)], "f bigint, m bigint")
    assert [r[0] for r in df.select(kpi_per_hour("f", "m")).collect()] == [0.12, 0.38, None, 2.5, None]


def test_labels(spark):
    df = spark.createDataFrame([(dt.datetime(2022, 11, 1, 6, 5), 601)], "ts timestamp_ntz, g bigint")
    assert df.select(downtime_label("ts", "g")).first()[0] == "06:05:00---00:10:01"
    lists = spark.createDataFrame([(["a", "b"],), ([],), (None,)], "v array<string>")
    assert [r[0] for r in lists.select(join_downtime_labels("v")).collect()] == ["a   b", "", ""]
    assert values(spark, report_label, [dt.date(2022, 11, 1)], "date") == ["Tuesday 01-11-2022"]
    assert values(spark, week_start, [dt.date(2025, 3, 9), dt.date(2025, 3, 10)], "date") == [
        dt.date(2025, 3, 3), dt.date(2025, 3, 10),
    ]


def test_csv_fields(spark):
    lines = ['a,b,,c', 'a,b,', '"lee, jo",x', '"a""b",c', ',a', '']
    assert values(spark, csv_fields, lines, "string") == [
        ["a", "b", "", "c"], ["a", "b", ""], ["lee, jo", "x"], ['a"b', "c"], ["", "a"], [""],
    ]
