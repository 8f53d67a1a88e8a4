"""Compare a Spark result with a DuckDB result as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb
import pandas as pd

TABLES = ("movements", "resent_movements", "upload_lines", "report_requests", "sites")


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.sql(sql).to_arrow_table().to_pandas(date_as_object=True)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows(frame: pd.DataFrame) -> Counter:
    frame = frame.astype(object).where(frame.notna(), None)
    return Counter(tuple(_norm(v) for v in rec) for rec in frame.itertuples(index=False))


def diff(spark_frame: pd.DataFrame, duck_frame: pd.DataFrame, limit: int = 5) -> str:
    """Empty string when equal; else a short description of the difference."""
    if list(spark_frame.columns) != list(duck_frame.columns):
        return f"columns differ: {list(spark_frame.columns)} vs {list(duck_frame.columns)}"
    a, b = rows(spark_frame), rows(duck_frame)
    if a == b:
        return ""
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return (
        f"{sum(a.values())} vs {sum(b.values())} rows; "
        f"only in Spark: {only_a}; only in DuckDB: {only_b}"
    )
