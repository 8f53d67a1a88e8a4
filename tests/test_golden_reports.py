"""Hand-worked report cases: an ordinary day, tied gaps and edge cases.

The names, times and activities below are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F
from rows import by_name, report_rows, upload_lines

from shift_analytics.operators.downtime import top_gaps, with_average_rank
from shift_analytics.plans import batch
from shift_analytics.sources import uploads

FILE = ("file_name",)

ORDINARY_DAY = """
Username,Movement Type,Movement Date,Location
bob,Receiving,2022-11-01 05:50:00,D1
amy,Move dropoff,2022-11-01 08:10:01,A4
amy,Pick from location,2022-11-01 06:00:00,A1
amy,Pick from location,2022-11-01 06:10:00,A2
amy,Pack complete,2022-11-01 06:20:01,P1
amy,Stock check,2022-11-01 06:50:01,A3
amy,Putaway putdown,2022-11-01 07:10:01,A3
bob,Receiving,2022-11-01 05:58:00,D1
bob,Receiving,2022-11-01 06:06:00,D1
bob,Receiving,2022-11-01 06:06:00,D1
cat,Stock check,2022-11-01 09:00:00,B1
dan,Pack complete,2022-11-01 15:00:00,P2
dan,Stock check,2022-11-01 23:00:00,B2
"""

EDGE_CASES = """
Username,Movement Type,Movement Date
ann,Receiving,2022-11-02 6:00:00
ann,Receiving,2022-11-02 06:30:00
anna,Receiving,2022-11-01 23:30:00
anna,Receiving,2022-11-02 00:30:00
jo lee,Receiving,2022-11-01 06:00:00
jo lee,Receiving,2022-11-02 08:00:00
kit,Receiving,2022-11-01 09:00:00
kit,Receiving,not a date
,Receiving,2022-11-01 10:00:00
"""


def test_ordinary_day_figures(spark):
    figures = by_name(batch.productivity_report(report_rows(spark, ORDINARY_DAY), FILE))
    assert set(figures) == {"amy", "bob", "dan"}
    amy, bob, dan = figures["amy"], figures["bob"], figures["dan"]
    assert (amy["Figures"], amy["KPI"], amy["Picks"], amy["Packs"], amy["Putaway"], amy["Moves"], amy["Rcv"]) == (
        5, 2.5, 2, 1, 1, 1, 0,
    )
    assert (amy["7am"], amy["8am"], amy["9am"]) == (3, 1, 1)
    assert (bob["Figures"], bob["KPI"], bob["Rcv"], bob["7am"]) == (4, 16.0, 4, 2)
    assert (dan["Figures"], dan["KPI"], dan["Packs"], dan["16pm"]) == (1, 0.12, 1, 1)
    for row in figures.values():
        hours = [row[c] for c in batch.FIGURES_COLUMNS[8:]]
        assert sum(hours) <= row["Figures"]
        assert row["Picks"] + row["Packs"] + row["Putaway"] + row["Moves"] + row["Rcv"] == row["Figures"]


def test_ordinary_day_downtime(spark):
    downtime = by_name(batch.downtime_report(report_rows(spark, ORDINARY_DAY), FILE))
    assert set(downtime) == {"amy", "bob", "dan"}
    fields = ("Start", "Finish", "Time", "DT_Sum", "DT_Count", "Top_DTs")
    assert tuple(downtime["amy"][f] for f in fields) == (
        "06:00:00", "08:10:01", "02:10:01", "02:00:01", 4,
        "06:20:01---00:30:00   06:50:01---00:20:00   07:10:01---01:00:00",
    )
    assert tuple(downtime["bob"][f] for f in fields) == ("05:50:00", "06:06:00", "00:16:00", None, None, "")
    assert tuple(downtime["dan"][f] for f in fields) == (
        "15:00:00", "23:00:00", "08:00:00", "08:00:00", 1, "15:00:00---08:00:00",
    )


def test_ordinary_day_report_label(spark):
    rows = report_rows(spark, ORDINARY_DAY)
    label = batch.report_dates(batch.active_bounds(rows, FILE), FILE).collect()
    assert [(r["first_name"], r["label"]) for r in label] == [("amy", "Tuesday 01-11-2022")]


def test_edge_case_figures(spark):
    figures = by_name(batch.productivity_report(report_rows(spark, EDGE_CASES), FILE))
    expected = {
        None: (1, None, 0),
        "ann": (2, 4.0, 2),
        "anna": (2, 2.0, 0),
        "jo lee": (2, 0.08, 1),
        "kit": (2, None, 0),
    }
    assert {k: (v["Figures"], v["KPI"], v["7am"]) for k, v in figures.items()} == expected


def test_edge_case_downtime_and_label(spark):
    rows = report_rows(spark, EDGE_CASES)
    downtime = by_name(batch.downtime_report(rows, FILE))
    fields = ("Start", "Finish", "Time", "DT_Sum", "DT_Count", "Top_DTs")
    assert {k: tuple(v[f] for f in fields) for k, v in downtime.items()} == {
        "ann": ("06:00:00", "06:30:00", "00:30:00", "00:30:00", 1, "06:00:00---00:30:00"),
        "anna": ("23:30:00", "00:30:00", "01:00:00", "01:00:00", 1, "23:30:00---01:00:00"),
        "jo lee": ("06:00:00", "08:00:00", "26:00:00", "26:00:00", 1, "06:00:00---26:00:00"),
        "kit": ("09:00:00", "09:00:00", "00:00:00", None, None, ""),
    }
    label = batch.report_dates(batch.active_bounds(rows, FILE), FILE).first()
    assert label["label"] == "Wednesday 02-11-2022"


def test_combined_report_attaches_downtime(spark):
    combined = by_name(batch.combined_report(report_rows(spark, EDGE_CASES), FILE))
    assert combined[None]["Start"] is None and combined[None]["Top_DTs"] is None
    assert combined["kit"]["Top_DTs"] == "" and combined["kit"]["DT_Count"] is None
    assert combined["ann"]["DT_Sum"] == "00:30:00"


def test_average_rank_ties(spark):
    cases = {
        "w1": ([50, 40, 30, 20], [1, 2, 3, 4], 3),
        "w2": ([50, 40, 30, 30], [1, 2, 3.5, 3.5], 2),
        "w3": ([50, 40, 40, 40], [1, 3, 3, 3], 4),
        "w4": ([20] * 5, [3] * 5, 5),
        "w5": ([20] * 6, [3.5] * 6, 0),
    }
    rows = [
        (name, i, minutes * 60)
        for name, (gaps, _, _) in cases.items()
        for i, minutes in enumerate(gaps)
    ]
    gaps = spark.createDataFrame(rows, "name string, ts int, gap_s bigint")
    ranked = with_average_rank(gaps, ["name"])
    got = {}
    for r in ranked.collect():
        got.setdefault(r["name"], []).append((r["ts"], r["avg_rank"]))
    kept = {r["name"]: r["n"] for r in top_gaps(ranked).groupBy("name").agg(F.count("*").alias("n")).collect()}
    for name, (_, ranks, keep) in cases.items():
        assert [rank for _, rank in sorted(got[name])] == ranks
        assert kept.get(name, 0) == keep


IRREGULAR = """
Username,Movement Type,Movement Date
ok,Receiving,2022-11-01 06:00:00
short,Receiving
long,Receiving,2022-11-01 06:00:00,surplus
trail,Receiving,2022-11-01 06:00:00,
NA,Receiving,2022-11-01 06:00:00
007,Receiving,2022-11-01 06:00:00
"lee, jo",Receiving,2022-11-01 06:00:00
"""


def test_irregular_csv_scans(spark):
    lines = upload_lines(spark, IRREGULAR)
    all_strings = {r["username"]: r for r in uploads.scan_uploads(lines, False).collect()}
    skipped = {r["username"] for r in uploads.scan_uploads(lines, True).collect()}
    assert set(all_strings) == {"ok", "short", "long", "trail", "NA", "007", "lee, jo"}
    assert skipped == {"ok", "short", "NA", "007", "lee, jo"}
    assert all_strings["short"]["movement_date"] is None
    assert all_strings["long"]["movement_date"] == "2022-11-01 06:00:00"


def test_header_without_username_reads_nothing(spark):
    lines = upload_lines(spark, "User,Movement Type,Movement Date\nx,Receiving,2022-11-01 06:00:00\n")
    assert uploads.scan_uploads(lines, False).count() == 0
    quality = uploads.upload_file_quality(lines).first()
    assert (quality["header_ok"], quality["data_lines"], quality["kept"]) == (False, 1, 1)


def test_empty_input_gives_empty_reports_with_full_schema(spark):
    rows = report_rows(spark, "Username,Movement Type,Movement Date\n")
    figures = batch.productivity_report(rows, FILE)
    downtime = batch.downtime_report(rows, FILE)
    assert figures.count() == 0 and downtime.count() == 0
    assert figures.columns == ["file_name", *batch.FIGURES_COLUMNS]
    assert downtime.columns == ["file_name", *batch.DOWNTIME_COLUMNS]
