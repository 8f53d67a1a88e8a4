"""Time parsing, formatting and arithmetic as native column expressions.

Timestamps inside the library are ``timestamp_ntz``: warehouse clocks carry no
zone, and zone-free values keep hours, dates and differences independent of
the session time zone. Public outputs that promise a ``timestamp`` convert at
the very end with :func:`as_session_timestamp`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted movement time layout: yyyy-MM-dd, one space, H:mm with optional :ss.
# Hour has one or two digits (0-23); minute and second are two digits (00-59).
MOVEMENT_TIME_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2}) ([01]?\d|2[0-3]):([0-5]\d)(?::([0-5]\d))?\z"
)

# Typed tolerance layout: hours (one or more digits), two-digit minutes and seconds.
TOLERANCE_PATTERN = r"^(\d+):([0-5]\d):([0-5]\d)\z"

DEFAULT_TOLERANCE_SECONDS = 600

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def movement_time_sql(text: str) -> str:
    """SQL text of :func:`parse_movement_time` for the column named ``text``."""
    c = f"`{text}`"
    clock = f"split(substring({c}, 12, 8), ':')"
    # Backslashes are escape characters inside SQL string literals.
    pattern = MOVEMENT_TIME_PATTERN.replace("\\", "\\\\")
    return (
        f"CASE WHEN {c} RLIKE '{pattern}' THEN try_make_timestamp_ntz("
        f"CAST(substring({c}, 1, 4) AS INT), CAST(substring({c}, 6, 2) AS INT), "
        f"CAST(substring({c}, 9, 2) AS INT), CAST({clock}[0] AS INT), CAST({clock}[1] AS INT), "
        f"coalesce(CAST(try_element_at({clock}, 3) AS INT), 0)) END"
    )


def parse_movement_time(text: Column | str) -> Column:
    """Parse movement time text into a ``timestamp_ntz`` in whole seconds.

    The whole text must match :data:`MOVEMENT_TIME_PATTERN` and name a real
    calendar time; anything else (other layouts, junk, impossible dates,
    surrounding white space, null) gives null rather than an error. Once the
    pattern holds, the date parts sit at fixed positions and the time splits on
    colons, so one regular-expression test per row is all the matching done.
    """
    if isinstance(text, str):
        return F.expr(movement_time_sql(text))
    t = text
    clock = F.split(F.substring(t, 12, 8), ":")
    seconds = F.coalesce(F.try_element_at(clock, F.lit(3)).cast("int"), F.lit(0))
    parsed = F.try_make_timestamp_ntz(
        F.substring(t, 1, 4).cast("int"),
        F.substring(t, 6, 2).cast("int"),
        F.substring(t, 9, 2).cast("int"),
        clock[0].cast("int"),
        clock[1].cast("int"),
        seconds,
    )
    return F.when(t.rlike(MOVEMENT_TIME_PATTERN), parsed)


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a zone-free timestamp."""
    return F.timestamp_diff("SECOND", F.expr(_EPOCH_NTZ), _col(ts))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` (null if either is null)."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def format_time_of_day(ts: Column | str) -> Column:
    """``HH:mm:ss`` of a timestamp, 24-hour clock."""
    return F.date_format(_col(ts), "HH:mm:ss")


def format_duration(seconds: Column | str) -> Column:
    """Seconds as total hours (at least two digits), minutes and seconds.

    601 is ``00:10:01``, 94200 is ``26:10:00`` and 442800 is ``123:00:00``.
    Null stays null.
    """
    s = _col(seconds).cast("long")
    return F.when(
        s.isNotNull(),
        F.format_string(
            "%02d:%02d:%02d",
            F.floor(s / 3600),
            F.floor((s % 3600) / 60),
            s % 60,
        ),
    )


def parse_duration(text: Column | str) -> Column:
    """``hh:mm:ss`` text (surrounding white space ignored) as seconds, else null."""
    t = F.regexp_replace(_col(text), r"^\s+|\s+$", "")

    def part(i: int) -> Column:
        return F.regexp_extract(t, TOLERANCE_PATTERN, i)

    # Hours may have any number of digits; decimal arithmetic avoids overflow
    # and try_cast turns values beyond a long into null.
    total = (
        part(1).try_cast("decimal(38,0)") * 3600
        + part(2).cast("int") * 60
        + part(3).cast("int")
    )
    return F.when(t.rlike(TOLERANCE_PATTERN), total.try_cast("long"))


def parse_tolerance(text: Column | str, default_seconds: int = DEFAULT_TOLERANCE_SECONDS) -> Column:
    """A typed downtime tolerance in seconds: null input means not given.

    Not given gives ``default_seconds``; text that is not ``h:mm:ss`` gives null.
    """
    t = _col(text)
    return F.when(t.isNull(), F.lit(default_seconds).cast("long")).otherwise(parse_duration(t))


def floor_quarter_hour(span_seconds: Column | str, step_minutes: int = 15) -> Column:
    """Span in minutes floored to a multiple of ``step_minutes`` (899 s -> 0, 900 s -> 15)."""
    step = step_minutes * 60
    return (F.floor(_col(span_seconds) / step) * step_minutes).cast("long")


def kpi_per_hour(figures: Column | str, minutes: Column | str) -> Column:
    """Movements per hour, ``figures * 60 / minutes`` rounded half to even at two decimals.

    Computed in exact decimal arithmetic so that halves are true halves; null when
    minutes is zero or null.
    """
    f = _col(figures).cast("decimal(20,0)")
    m = _col(minutes).cast("decimal(20,0)")
    exact = (f * 60) / m
    return F.when(m > 0, F.bround(exact, 2).cast("double"))


def report_label(d: Column | str) -> Column:
    """Full English weekday, a space, then ``dd-MM-yyyy`` (``Tuesday 01-11-2022``)."""
    return F.date_format(_col(d), "EEEE dd-MM-yyyy")


def week_start(d: Column | str) -> Column:
    """Monday of the ISO week holding date ``d``."""
    day = _col(d)
    return F.date_sub(day, F.weekday(day))


def as_session_timestamp(ts: Column | str) -> Column:
    """Turn a wall-clock ``timestamp_ntz`` into a ``timestamp`` showing the same wall clock."""
    return _col(ts).cast("timestamp")
