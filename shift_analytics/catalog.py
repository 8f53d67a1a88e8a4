"""Every runnable job by name: ``name -> fn(spark, data_dir) -> DataFrame``.

Jobs read the Parquet tables in ``data_dir`` (``movements``, ``upload_lines``,
``report_requests``, ``sites``) and return a DataFrame without collecting it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shift_analytics.plans import (
    daily_reports,
    file_reports,
    insights,
    log_audits,
    reruns,
    stored_reports,
    upload_reports,
    wide_reports,
    workforce,
)
from shift_analytics.streaming import live_reports

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    file_reports,
    daily_reports,
    log_audits,
    upload_reports,
    stored_reports,
    reruns,
    workforce,
    wide_reports,
    insights,
    live_reports,
)


def jobs() -> dict[str, Job]:
    """All public jobs of the plan modules, by function name."""
    found: dict[str, Job] = {}
    for module in _MODULES:
        for name in getattr(module, "JOBS", ()):
            found[name] = getattr(module, name)
    return found
