"""UTC date and timestamp arithmetic, independent of the session time zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
)

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def interval(duration: timedelta) -> str:
    """Format a duration as an interval string for watermarks."""
    return f"{to_micros(duration)} microseconds"


def start_of_day(day: date) -> Column:
    """Return the timestamp of midnight UTC on the given date."""
    return from_micros(to_micros(day - date(1970, 1, 1)))


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    """Shift a timestamp by a fixed duration."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(offset))


def period_no(timestamp: Column | str, period: timedelta) -> Column:
    """Return the number of whole periods between the epoch and a timestamp."""
    return floor(unix_seconds(timestamp) / period.total_seconds())


def period_start(timestamp: Column | str, period: timedelta) -> Column:
    """Round a timestamp down to the start of its epoch-aligned period."""
    return timestamp_micros(period_no(timestamp, period) * to_micros(period))


def ceil_timestamp(timestamp: Column | str, period: timedelta) -> Column:
    """Return the first epoch-aligned period boundary at or after a timestamp."""
    return period_start(
        shift_timestamp(timestamp, period - timedelta(microseconds=1)), period
    )


def from_micros(epoch_micros: int | None) -> Column:
    """Convert epoch microseconds to a timestamp literal, which lets Parquet scans skip files."""
    return timestamp_micros(lit(epoch_micros).cast("bigint"))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_no(timestamp, DAY).cast("int"))


def start_of_week(day: Column | str) -> Column:
    """Truncate a date to the Monday that starts its week."""
    return trunc(day, "week")


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday that starts a timestamp's UTC week."""
    return start_of_week(utc_date(timestamp))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return elapsed microseconds. The result is exact, so it is safe for threshold comparisons."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return elapsed time in fractional seconds."""
    return micros_between(start, end) / 1e6
