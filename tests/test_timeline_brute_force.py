"""The sliced timeline operators agree with a plain sort of each whole timeline.

A seeded random log of many small timelines (with repeated times, long idle
stretches that skip whole slices, and single-movement workers) is processed by
the Spark operators with several slice widths and compared with the obvious
computation in Python.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shift_analytics.operators import timeline
from shift_analytics.operators.downtime import downtime_summary, qualifying_gaps

BASE = dt.datetime(2025, 3, 3, 0, 0, 0)


def random_rows(seed: int = 11, workers: int = 60):
    rng = random.Random(seed)
    rows = []
    line = 0
    for w in range(workers):
        t = rng.randrange(0, 86400)
        for _ in range(rng.choice([1, 2, 5, 20, 60])):
            step = rng.choice([0, 0, 30, 59, 60, 600, 601, 900, 3599, 3600, 7200, 20000])
            t += step
            line += 1
            rows.append((f"f{w % 3}", f"w{w}", line, BASE + dt.timedelta(seconds=t)))
    return rows


def expected_gaps(rows):
    times = defaultdict(set)
    for f, w, _, ts in rows:
        times[(f, w)].add(ts)
    out = {}
    for key, ts_set in times.items():
        ordered = sorted(ts_set)
        for a, b in zip(ordered, ordered[1:] + [None]):
            out[(*key, a)] = None if b is None else int((b - a).total_seconds())
    return out


@pytest.fixture(scope="module")
def log(spark):
    rows = random_rows()
    df = spark.createDataFrame(rows, "file_name string, username string, line_no bigint, ts timestamp_ntz")
    return rows, df


@pytest.mark.parametrize("slice_seconds", [60, 3600, 86400 * 30])
def test_gaps_until_next(log, slice_seconds):
    rows, df = log
    got = timeline.gaps_until_next(df, ["file_name", "username"], slice_seconds=slice_seconds)
    got = {(r["file_name"], r["username"], r["ts"]): r["gap_s"] for r in got.collect()}
    assert got == expected_gaps(rows)


def test_gaps_sum_to_span(log):
    rows, df = log
    keys = ["file_name", "username"]
    gaps = timeline.gaps_until_next(df, keys, slice_seconds=600)
    total = gaps.groupBy(*keys).agg(F.coalesce(F.sum("gap_s"), F.lit(0)).alias("g"))
    spans = timeline.shift_bounds(df, keys)
    joined = total.join(spans, keys).where(F.col("g") != F.col("span_s"))
    assert joined.count() == 0


@pytest.mark.parametrize("slice_seconds", [60, 86400])
def test_gaps_since_previous_and_sequence(log, slice_seconds):
    rows, df = log
    keys = ["file_name", "username"]
    ordered = defaultdict(list)
    for f, w, line, ts in rows:
        ordered[(f, w)].append((ts, line))
    want_prev, want_seq = {}, {}
    for items in ordered.values():
        items.sort()
        for i, (ts, line) in enumerate(items):
            want_prev[line] = None if i == 0 else int((ts - items[i - 1][0]).total_seconds())
            want_seq[line] = i + 1
    prev = timeline.gaps_since_previous(df, keys, slice_seconds=slice_seconds)
    seq = timeline.sequence_numbers(df, keys, slice_seconds=slice_seconds)
    assert {r["line_no"]: r["prev_gap_s"] for r in prev.collect()} == want_prev
    assert {r["line_no"]: r["seq"] for r in seq.collect()} == want_seq


def test_running_count_before(log):
    rows, df = log
    keys = ["file_name", "username"]
    points = timeline.gaps_until_next(df, keys, slice_seconds=3600)
    counted = timeline.running_count_before(points, keys, F.coalesce(F.col("gap_s") > 600, F.lit(False)), slice_seconds=60)
    gaps = expected_gaps(rows)
    per_key = defaultdict(list)
    for (f, w, ts), g in gaps.items():
        per_key[(f, w)].append((ts, g))
    want = {}
    for key, items in per_key.items():
        items.sort()
        breaks = 0
        for ts, g in items:
            want[(*key, ts)] = breaks
            breaks += 1 if (g is not None and g > 600) else 0
    assert {(r["file_name"], r["username"], r["ts"]): r["before"] for r in counted.collect()} == want


def test_downtime_summary_against_pandas_ranks(log):
    import pandas as pd

    rows, df = log
    keys = ["file_name", "username"]
    gaps = qualifying_gaps(timeline.gaps_until_next(df, keys), 600)
    got = {(r["file_name"], r["username"]): (r["dt_count"], r["dt_sum_s"], r["Top_DTs"]) for r in downtime_summary(gaps, keys).collect()}
    frame = pd.DataFrame(
        [(f, w, ts, g) for (f, w, ts), g in expected_gaps(rows).items() if g is not None and g > 600],
        columns=["f", "w", "ts", "g"],
    )
    frame["rank"] = frame.groupby(["f", "w"])["g"].rank(method="average", ascending=False)
    want = {}
    for (f, w), grp in frame.groupby(["f", "w"]):
        top = grp[grp["rank"] <= 3].sort_values("ts")
        labels = [
            f"{t:%H:%M:%S}---{g // 3600:02d}:{g % 3600 // 60:02d}:{g % 60:02d}" for t, g in zip(top["ts"], top["g"])
        ]
        want[(f, w)] = (len(grp), int(grp["g"].sum()), "   ".join(labels))
    assert got == want
