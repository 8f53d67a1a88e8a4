"""Approximate and open-ended jobs checked against exact brute-force answers."""

from __future__ import annotations

import math

from compare import duckdb_result

from shift_analytics.plans import daily_reports, log_audits


def test_distinct_worker_estimates_within_bounds(spark, odd_dir):
    got = {(r["site"], r["work_date"]): r for r in log_audits.approx_distinct_workers_by_site_day(spark, odd_dir).collect()}
    exact = duckdb_result(
        """
        WITH ct AS (
            SELECT * FROM read_parquet('{d}/movements.parquet')
            QUALIFY row_number() OVER (PARTITION BY file_name, line_no) = 1
        ), timed AS (
            SELECT site, username, movement_type,
                   CASE WHEN regexp_full_match(movement_date, '\\d{{4}}-\\d{{2}}-\\d{{2}} ([01]?\\d|2[0-3]):[0-5]\\d(:[0-5]\\d)?')
                        THEN try_strptime(movement_date, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) END AS ts
            FROM ct
        )
        SELECT site, ts::DATE AS work_date, count(DISTINCT username) AS workers, count(*) AS rows
        FROM timed
        WHERE ts IS NOT NULL AND username IS NOT NULL
          AND movement_type IN ('Pick from location', 'Pack complete', 'Putaway putdown', 'Move dropoff', 'Receiving')
        GROUP BY ALL
        """.format(d=odd_dir),
        odd_dir,
    )
    assert len(got) == len(exact)
    for rec in exact.itertuples(index=False):
        row = got[(rec.site, rec.work_date)]
        assert row["rows"] == rec.rows
        allowed = 1 if rec.workers < 20 else 0.05 * rec.workers
        assert abs(row["workers_est"] - rec.workers) <= allowed


def test_gap_percentiles_are_actual_gaps_near_the_exact_rank(spark, odd_dir):
    gaps = daily_reports.worker_day_gaps(daily_reports.daily_report_rows(spark, odd_dir))
    values = {}
    for r in gaps.where("gap_s IS NOT NULL").select("site", "gap_s").collect():
        values.setdefault(r["site"], []).append(r["gap_s"])
    got = {r["site"]: r for r in daily_reports.approx_gap_percentiles_by_site(spark, odd_dir).collect()}
    assert set(got) == set(values)
    for site, site_gaps in values.items():
        site_gaps.sort()
        n = len(site_gaps)
        assert got[site]["gaps"] == n
        for pct, name in ((50, "p50_s"), (90, "p90_s"), (99, "p99_s")):
            value = got[site][name]
            target = math.ceil(pct / 100 * n)
            ranks = [i + 1 for i, g in enumerate(site_gaps) if g == value]
            assert ranks, f"{site} {name} is not a gap value"
            assert min(abs(rank - target) for rank in ranks) <= max(1, 0.01 * n)
