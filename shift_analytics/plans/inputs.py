"""Loading the landed log the way every report reads it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shift_analytics.sources.movement_log import (
    REPORT_COLUMNS,
    clean_movement_log,
    with_movement_time,
)
from shift_analytics.sources.tables import read_table


def movement_log(
    spark: SparkSession, data_dir: str, columns: Sequence[str] | None = REPORT_COLUMNS
) -> DataFrame:
    """The movement log once per file line (restarted loads undone).

    ``columns`` beyond the line key are kept; ``None`` keeps all of them.
    """
    return clean_movement_log(read_table(spark, data_dir, "movements"), columns)


def timed_movement_log(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = REPORT_COLUMNS
) -> DataFrame:
    """The movement log with ``ts`` parsed from ``movement_date``."""
    return with_movement_time(movement_log(spark, data_dir, columns))
