"""Counted activities and the per-worker count columns of the FIGURES table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The five counted movement types, matched exactly (case and spaces matter),
# each with the FIGURES column that counts it, in report order.
ACTIVITY_COLUMNS: tuple[tuple[str, str], ...] = (
    ("Picks", "Pick from location"),
    ("Packs", "Pack complete"),
    ("Putaway", "Putaway putdown"),
    ("Moves", "Move dropoff"),
    ("Rcv", "Receiving"),
)
COUNTED_ACTIVITIES: tuple[str, ...] = tuple(value for _, value in ACTIVITY_COLUMNS)

# Clock hours with a FIGURES column: 06:xx to 22:xx.
REPORT_HOURS: tuple[int, ...] = tuple(range(6, 23))


def hour_column_name(hour: int) -> str:
    """Hour columns are named for the hour's end: 6 -> 7am, 11 -> 12pm, 22 -> 23pm."""
    end = hour + 1
    return f"{end}am" if end < 12 else f"{end}pm"


HOUR_COLUMNS: tuple[str, ...] = tuple(hour_column_name(h) for h in REPORT_HOURS)


def is_counted(movement_type: Column | str = "movement_type",
               activities: tuple[str, ...] = COUNTED_ACTIVITIES) -> Column:
    """True for the counted activities, false otherwise (null type is false)."""
    c = F.col(movement_type) if isinstance(movement_type, str) else movement_type
    return F.coalesce(c.isin(list(activities)), F.lit(False))


def counted_movements(log: DataFrame, activities: tuple[str, ...] = COUNTED_ACTIVITIES) -> DataFrame:
    """Keep only log rows whose movement type is exactly a counted activity."""
    return log.where(F.col("movement_type").isin(list(activities)))


def counted_sql(movement_type: str = "movement_type") -> str:
    """SQL text of :func:`is_counted` for the column named ``movement_type``."""
    values = ", ".join("'" + v.replace("'", "''") + "'" for v in COUNTED_ACTIVITIES)
    return f"coalesce(`{movement_type}` IN ({values}), false)"


def figures_aggs_sql(counted: str, hour: str, movement_type: str = "movement_type") -> list[Column]:
    """``Figures``, the activity counts and the hour counts as SQL aggregates.

    ``counted`` and ``hour`` are SQL text for the counted-row test and the
    clock hour. Written as expression text, each aggregate is one call to the
    JVM, which keeps building wide reports cheap.
    """
    aggs = [F.expr(f"count_if({counted}) AS Figures")]
    for name, value in ACTIVITY_COLUMNS:
        quoted = "'" + value.replace("'", "''") + "'"
        aggs.append(F.expr(f"count_if({counted} AND `{movement_type}` = {quoted}) AS `{name}`"))
    for h in REPORT_HOURS:
        aggs.append(F.expr(f"count_if({counted} AND {hour} = {h}) AS `{hour_column_name(h)}`"))
    return aggs


def activity_count_aggs(counted: Column) -> list[Column]:
    """``Figures`` and one count per activity, among rows where ``counted`` holds."""
    aggs = [F.count_if(counted).alias("Figures")]
    for name, value in ACTIVITY_COLUMNS:
        aggs.append(F.count_if(counted & (F.col("movement_type") == value)).alias(name))
    return aggs


def hour_count_aggs(counted: Column, hour: Column) -> list[Column]:
    """One count per report hour among counted rows; other hours land nowhere."""
    return [
        F.count_if(counted & (hour == h)).alias(hour_column_name(h)) for h in REPORT_HOURS
    ]
