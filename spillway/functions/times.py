"""Time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    sequence,
    timestamp_diff,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    when,
)

from spillway.functions.columns import floor_div

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# End of the year 9999 in epoch seconds. Sender timestamps are considered valid from 1970 up to this limit.
_EPOCH_SECONDS_LIMIT = 253_402_300_800


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def interval_micros(interval: str) -> Column:
    """Convert an interval string such as `"2 days"` to microseconds, treating every day as 24 hours."""
    origin = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_diff(
        "MICROSECOND", origin, origin + lit(interval).cast("interval")
    )


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal, treating naive datetimes as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)
    return timestamp_micros(lit(to_micros(aware_dt - _EPOCH)))


def valid_millis(epoch_ms: Column) -> Column:
    """Return `epoch_ms` if it falls within the years 1970 to 9999, otherwise null."""
    return when(epoch_ms.between(0, _EPOCH_SECONDS_LIMIT * 1_000 - 1), epoch_ms)


def valid_micros(epoch_us: Column) -> Column:
    """Return `epoch_us` if it falls within the years 1970 to 9999, otherwise null."""
    return when(epoch_us.between(0, _EPOCH_SECONDS_LIMIT * 1_000_000 - 1), epoch_us)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return unix_micros(end) - unix_micros(start)


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add an exact duration to `timestamp`, unaffected by daylight saving time."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def period_index(timestamp: Column | str, period: timedelta) -> Column:
    """Return the number of whole periods between the epoch and `timestamp`."""
    return floor_div(unix_micros(timestamp), to_micros(period))


def periods_between(
    start: str, end: str, period: timedelta, margin: timedelta = timedelta(0)
) -> Column:
    """Return an array of every `period_index` from `start - margin` to `end + margin`, inclusive."""
    return sequence(
        period_index(add_duration(start, -margin), period),
        period_index(add_duration(end, margin), period),
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate `timestamp` to the start of its UTC hour."""
    return timestamp_seconds(period_index(timestamp, timedelta(hours=1)) * 3600)


def utc_midnight(timestamp: Column | str) -> Column:
    """Truncate `timestamp` to the start of its UTC day."""
    return timestamp_seconds(period_index(timestamp, timedelta(days=1)) * 86_400)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of `timestamp`."""
    return date_from_unix_date(period_index(timestamp, timedelta(days=1)).cast("int"))


def is_on_date(timestamp: Column | str, day: date) -> Column:
    """Return whether `timestamp` falls on the given UTC date."""
    return period_index(timestamp, timedelta(days=1)) == (day - _EPOCH.date()).days
