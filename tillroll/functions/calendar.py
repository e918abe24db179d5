"""Calendar helpers: week days counted from Sunday = 0, month and week starts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of_week0(col: Column) -> Column:
    """0 = Sunday .. 6 = Saturday (Spark's ``dayofweek`` counts from 1)."""
    return (F.dayofweek(col) - F.lit(1)).cast("int")


def month_start(col: Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(col), "month")


def week_start(col: Column) -> Column:
    """Monday of the ISO week holding the date."""
    return F.trunc(F.to_date(col), "week")


def date_lit(value: dt.date | str) -> Column:
    """A date literal from a ``date`` or an ISO string."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def hour_start(col: Column) -> Column:
    """The wall-clock time truncated to the hour, whatever the session's time zone."""
    return F.to_date(col).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(col))


def clock_seconds(col: Column) -> Column:
    """Whole seconds that a wall clock counts from 1970 to a timestamp_ntz, with no clock changes."""
    return F.unix_date(F.to_date(col)) * F.lit(86400).cast("long") + F.hour(col) * 3600 + F.minute(col) * 60 + F.second(col)


def from_clock_seconds(col: Column) -> Column:
    """The timestamp_ntz that ``clock_seconds`` maps to this number."""
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=col)
