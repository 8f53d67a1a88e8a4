"""Physical plans of the report jobs: native operators only, and pruned scans."""

from __future__ import annotations

import pytest

from shift_analytics.plans import daily_reports, file_reports, upload_reports

REPORTS = [
    file_reports.file_productivity_report,
    file_reports.file_downtime_report,
    file_reports.combined_worker_report,
    file_reports.whole_log_downtime_report,
    daily_reports.daily_site_downtime_report,
    daily_reports.worker_day_sessions,
    upload_reports.request_downtime_report,
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas")


@pytest.fixture(autouse=True)
def before_writing(monkeypatch):
    """The plans of what the jobs write, not of reading it back."""
    for module in (file_reports, daily_reports, upload_reports):
        monkeypatch.setattr(module, "written", lambda rows, *_: rows)


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", REPORTS, ids=lambda f: f.__name__)
def test_reports_use_native_operators_only(spark, small_dir, job):
    plan = physical_plan(job(spark, small_dir))
    for name in FORBIDDEN:
        assert name not in plan


@pytest.mark.parametrize(
    "job", [file_reports.file_productivity_report, file_reports.file_downtime_report], ids=lambda f: f.__name__
)
def test_report_scans_read_only_needed_columns(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans
    for scan in scans:
        schema = scan[scan.index("ReadSchema:"):]
        for column in ("reference", "sku", "quantity", "location", "received_at"):
            assert f"{column}:" not in schema
