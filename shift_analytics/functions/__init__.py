"""Column expressions used throughout the library."""

from shift_analytics.functions.text import (
    csv_fields,
    contains_hour_text,
    downtime_label,
    join_downtime_labels,
    strip_carriage_return,
    unquote_csv_field,
)
from shift_analytics.functions.times import (
    DEFAULT_TOLERANCE_SECONDS,
    as_session_timestamp,
    epoch_seconds,
    floor_quarter_hour,
    format_duration,
    format_time_of_day,
    kpi_per_hour,
    parse_duration,
    parse_movement_time,
    parse_tolerance,
    report_label,
    seconds_between,
    week_start,
)

__all__ = [
    "DEFAULT_TOLERANCE_SECONDS",
    "as_session_timestamp",
    "contains_hour_text",
    "csv_fields",
    "downtime_label",
    "epoch_seconds",
    "floor_quarter_hour",
    "format_duration",
    "format_time_of_day",
    "join_downtime_labels",
    "kpi_per_hour",
    "parse_duration",
    "parse_movement_time",
    "parse_tolerance",
    "report_label",
    "seconds_between",
    "strip_carriage_return",
    "unquote_csv_field",
    "week_start",
]
