"""Time buckets for trend metrics.

Units follow the dashboard's API: millisecond, second, minute, hour, day,
week, month, quarter and year, with ``hour`` for a null or empty unit.  Weeks
start on Sunday 00:00 UTC.  Spark's ``date_trunc`` starts weeks on Monday, so
a week bucket shifts the time forward a day, truncates, and shifts back.
All buckets are UTC: call :func:`birdlens.session.use_utc` on the session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNITS = ("millisecond", "second", "minute", "hour", "day", "week", "month", "quarter", "year")
DEFAULT_UNIT = "hour"


def resolve_unit(unit: str | None) -> str:
    """The unit a request runs with; raises ValueError for an unknown unit."""
    if unit is None or unit == "":
        return DEFAULT_UNIT
    if unit not in UNITS:
        raise ValueError(f"unknown time unit {unit!r}; expected one of {', '.join(UNITS)}")
    return unit


def _sunday_week(ts: Column) -> Column:
    shifted = ts + F.expr("INTERVAL 1 DAY")
    return F.date_trunc("week", shifted) - F.expr("INTERVAL 1 DAY")


def time_bucket(ts: Column, unit: str | None = None) -> Column:
    """Start of the ``unit`` bucket holding ``ts``."""
    u = resolve_unit(unit)
    if u == "week":
        return _sunday_week(ts)
    return F.date_trunc(u, ts)
