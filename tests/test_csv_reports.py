"""CSV lines, and both reports made from a folder of CSV files."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from shift_analytics.functions.text import csv_fields
from shift_analytics.plans import csv_reports
from shift_analytics.sources.csv_files import read_upload_lines, write_csv_files

HEADER = "Username,Movement Type,Movement Date,Location"


@pytest.mark.parametrize(
    ("line", "fields"),
    [
        ('amy,Receiving,2025-03-03 06:00:00,5" pipe rack', ["amy", "Receiving", "2025-03-03 06:00:00", '5" pipe rack']),
        ('a 5",b,c 6",d', ['a 5"', "b", 'c 6"', "d"]),
        ("a\x1fb,c", ["a\x1fb", "c"]),
        ('"lee, jo","say ""hi"", now",', ["lee, jo", 'say "hi", now', ""]),
        ('"open,b', ['"open', "b"]),
        ('"a"b,c', ['"a"b', "c"]),
        ('""', [""]),
        ("", [""]),
        (",", ["", ""]),
        ("\n,\\,$1", ["\n", "\\", "$1"]),
    ],
)
def test_fields(spark, line, fields):
    assert spark.createDataFrame([(line,)], "line string").select(csv_fields("line")).first()[0] == fields


def test_long_fields_and_many_quotes(spark):
    lines = ["x" * 2_000_000 + ",b", '"' + '""' * 300_000 + '",b', ",".join(['"a,b"'] * 50_000)]
    sizes = spark.createDataFrame([(x,) for x in lines], "line string").select(F.size(csv_fields("line")))
    assert [r[0] for r in sizes.collect()] == [2, 2, 50_000]


# Made-up exports of two sites for the test.
FILES = {
    "north/day 1+2.csv": [
        HEADER,
        "zoe,Receiving,2025-03-03 08:00:00,D1",
        "amy,Receiving,2025-03-03 06:00:00,D1",
        'amy,Pack complete,2025-03-03 06:30:00,"P1, left"',
        "amy,Receiving,2025-03-03 07:00:00,D1,surplus",
        "",
    ],
    "south.csv": ["Movement Date,Username,Movement Type", "2025-03-04 09:00:00,bo,Pick from location", "pending,,Receiving"],
    "broken.csv": ["User,Movement Type,Movement Date", "bo,Receiving,2025-03-04 09:00:00"],
}


def lines_of(spark, files):
    rows = [(name, i, line) for name, lines in files.items() for i, line in enumerate(lines, 1)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "file_name string, line_no long, line string").repartition(5)


def reports(spark, tmp_path, name, files):
    folder = str(tmp_path / name)
    write_csv_files(lines_of(spark, files), folder)
    stored = csv_reports.write_csv_reports(spark, folder, str(tmp_path / f"{name}-reports"))
    return folder, stored, sorted((tuple(r) for r in csv_reports.csv_report_rows(stored).collect()), key=str)


def test_reports_of_a_folder(spark, tmp_path):
    folder, stored, rows = reports(spark, tmp_path, "exports", FILES)
    for name, lines in FILES.items():  # each file is there as one file, its lines in order
        with open(f"{folder}/{name}", newline="") as file:
            assert file.read() == "".join(line + "\n" for line in lines)
    read = read_upload_lines(spark, folder, below=folder)
    assert read.exceptAll(lines_of(spark, FILES)).isEmpty() and lines_of(spark, FILES).exceptAll(read).isEmpty()

    found = {(r[0], r[1]): r for r in rows}
    assert set(found) == {("north/day 1+2.csv", "amy"), ("north/day 1+2.csv", "zoe"), ("south.csv", "bo"), ("south.csv", None)}
    amy = found["north/day 1+2.csv", "amy"]
    assert amy[2:9] == (2, 4.0, 0, 1, 0, 0, 1) and amy[-6:] == ("06:00:00", "06:30:00", "00:30:00", "00:30:00", 1, "06:00:00---00:30:00")
    assert found["south.csv", None][-6:] == (None,) * 6
    assert [tuple(r) for r in stored["REJECTED"].collect()] == [("broken.csv", "header lacks Username")]
    labels = {r.file_name: (str(r.report_date), r.label) for r in stored["FIGURES"].collect()}
    assert labels["north/day 1+2.csv"][0] == "2025-03-03" and labels["south.csv"][0] == "2025-03-04" and all(v[1] for v in labels.values())


def test_line_order_and_carriage_returns_do_not_matter(spark, tmp_path):
    _, _, rows = reports(spark, tmp_path, "plain", FILES)
    mixed = {name: [line + "\r" for line in [lines[0], *reversed(lines[1:])]] for name, lines in FILES.items()}
    assert reports(spark, tmp_path, "mixed", mixed)[2] == rows
    broken = {"broken.csv": FILES["broken.csv"]}
    assert reports(spark, tmp_path, "broken", broken)[2] == []
    alone = {"south.csv": FILES["south.csv"]}
    assert reports(spark, tmp_path, "alone", alone)[2] == [r for r in rows if r[0] == "south.csv"]
