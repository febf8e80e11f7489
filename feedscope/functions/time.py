"""Calendar expressions in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
SECONDS_PER_HOUR = 3_600


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / SECONDS_PER_DAY).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """Start of the UTC hour holding a timestamp (a tumbling one-hour window)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_seconds(c) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR)


def week_start(day: str | Column) -> Column:
    """The Monday starting the ISO week of a date."""
    d = F.col(day) if isinstance(day, str) else day
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def micros_between(start: str | Column, end: str | Column) -> Column:
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.unix_micros(e) - F.unix_micros(s)
