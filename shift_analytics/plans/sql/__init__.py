"""Reference SQL (DuckDB dialect) stating what each job returns.

Each ``<job>.sql`` file is a standalone query over the tables ``movements``,
``upload_lines``, ``report_requests`` and ``sites``. It is written the plain,
single-machine way (whole-timeline windows) and serves as an independent
statement of the result the Spark job must produce. ``{{job}}`` in a file stands for the
reference SQL of that job.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def expand(text: str) -> str:
    """SQL with the reference SQL of other jobs put in where it names them."""
    return re.sub(r"\{\{(\w+)\}\}", lambda job: f"({load(job[1])})", text)


def load(name: str) -> str:
    """The reference SQL of job ``name``."""
    return expand((_HERE / f"{name}.sql").read_text())
