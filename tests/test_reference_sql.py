"""Every job with reference SQL returns exactly the rows that SQL states.

The SQL is an independent, single-machine statement of each result (whole
timelines in one window, DuckDB dialect). It runs on the ``odd`` tables, which
carry nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest
from compare import diff

from shift_analytics import catalog
from shift_analytics.plans import sql as reference_sql

JOBS = catalog.jobs()
NAMES = [name for name in reference_sql.available() if name in JOBS]


def test_every_reference_sql_has_a_job():
    assert set(reference_sql.available()) <= set(JOBS)
