"""Event-time column expressions, independent of the session time zone.

Event time is a Spark TIMESTAMP (an instant). Window and lateness arithmetic is done on
integer epoch microseconds, so results do not depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS_US = {
    "microsecond": 1, "us": 1,
    "millisecond": 1_000, "ms": 1_000,
    "second": 1_000_000, "s": 1_000_000, "sec": 1_000_000,
    "minute": 60_000_000, "min": 60_000_000, "m": 60_000_000,
    "hour": 3_600_000_000, "h": 3_600_000_000,
    "day": 86_400_000_000, "d": 86_400_000_000,
}
_DURATION = re.compile(r"^\s*(\d+)\s*([a-z]+?)s?\s*$")


def duration_us(value) -> int:
    """Microseconds in a duration given as ``"5 minutes"``, a timedelta or seconds."""
    if isinstance(value, _dt.timedelta):
        return int(round(value.total_seconds() * 1_000_000))
    if isinstance(value, (int, float)):
        return int(round(value * 1_000_000))
    match = _DURATION.match(str(value).lower())
    if not match:
        raise ValueError(f"not a duration: {value!r}")
    amount, unit = match.groups()
    if unit not in _UNITS_US:
        unit = unit + "s" if unit + "s" in _UNITS_US else unit
    if unit not in _UNITS_US:
        raise ValueError(f"unknown unit in duration {value!r}")
    return int(amount) * _UNITS_US[unit]


def with_event_time(df, col: str = "ts", unit: str = "s", name: str = "event_time"):
    """Project an epoch column in seconds (``unit="s"``) or milliseconds (``"ms"``) to
    an event-time TIMESTAMP column ``name``; the source column is replaced."""
    if unit == "s":
        expr = F.timestamp_seconds(F.col(col))
    elif unit == "ms":
        expr = F.timestamp_millis(F.col(col))
    elif unit == "us":
        expr = F.timestamp_micros(F.col(col))
    else:
        raise ValueError(f"unit must be 's', 'ms' or 'us', not {unit!r}")
    cols = [expr.alias(name) if c == col else F.col(c) for c in df.columns]
    if col not in df.columns:
        raise ValueError(f"no column {col!r}")
    return df.select(*cols)


def epoch_us(col) -> Column:
    """Epoch microseconds of a TIMESTAMP column."""
    return F.unix_micros(F.col(col) if isinstance(col, str) else col)


def from_epoch_us(col) -> Column:
    """TIMESTAMP from epoch microseconds."""
    return F.timestamp_micros(col)


def floor_div(a: Column, b: int) -> Column:
    """Exact integer floor division by a positive constant, right for negative values
    too. Subtracting the remainder first makes the division exact, so no rounding of a
    large dividend can move the result across an integer."""
    if b == 1:
        return a.cast("long")
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("long")


def local_day(ts_col, offset: str | None = "+08:00") -> Column:
    """Calendar date of an instant at a fixed UTC offset such as ``"+08:00"``."""
    if offset is None:
        return F.lit(None).cast("date")
    sign = -1 if offset.strip().startswith("-") else 1
    hours, minutes = offset.strip().lstrip("+-").split(":")
    shift_us = sign * (int(hours) * 3600 + int(minutes) * 60) * 1_000_000
    day_us = 86_400_000_000
    days = floor_div(epoch_us(ts_col) + F.lit(shift_us), day_us).cast("int")
    return F.date_from_unix_date(days)


def format_utc(ts_col, pattern: str = "yyyy-MM-dd HH:mm:ss", offset_us: int = 0) -> Column:
    """Render an instant as wall-clock text in UTC (plus an optional fixed offset)."""
    micros = epoch_us(ts_col) + F.lit(offset_us)
    wall = F.timestamp_add("MICROSECOND", micros, F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))
    return F.date_format(wall, pattern)
