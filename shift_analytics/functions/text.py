"""String expressions: CSV fields, hour-text matching and downtime labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shift_analytics.functions.times import format_duration, format_time_of_day

# A comma and the field after it: quoted up to the next comma or the end, else without commas.
CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'

DOWNTIME_LABEL_SEPARATOR = "---"
TOP_DOWNTIMES_SEPARATOR = "   "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_carriage_return(line: Column | str) -> Column:
    """Drop one trailing carriage return left by files with CRLF line ends."""
    return F.regexp_replace(_col(line), r"\r\z", "")


def unquote_csv_field(field: Column) -> Column:
    """Remove enclosing double quotes; a doubled quote inside stands for one."""
    quoted = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def csv_fields(line: Column | str) -> Column:
    """Split one CSV line into its unquoted fields (empty fields stay ``''``).

    A field is in quotes only if it begins and ends with one; commas in it don't split.
    Any other quote is an ordinary character, as in ``5" pipe rack``. A trailing comma
    yields one extra empty field.
    """
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), _col(line)), F.lit(CSV_FIELD), F.lit(1)), unquote_csv_field)


def contains_hour_text(text: Column | str, hour: int) -> Column:
    """True when the text holds ``' HH:'`` for the two-digit hour (null text: false)."""
    return F.coalesce(_col(text).contains(f" {hour:02d}:"), F.lit(False))


def downtime_label(ts: Column | str, gap_seconds: Column | str) -> Column:
    """``HH:mm:ss---H..H:MM:SS``: the gap's start time of day and its length."""
    return F.concat(
        format_time_of_day(ts), F.lit(DOWNTIME_LABEL_SEPARATOR), format_duration(gap_seconds)
    )


def join_downtime_labels(labels: Column | str) -> Column:
    """Join labels with three spaces; empty string for an empty or null list."""
    return F.coalesce(F.array_join(_col(labels), TOP_DOWNTIMES_SEPARATOR), F.lit(""))
