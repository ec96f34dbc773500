"""Timestamp arithmetic in UTC, independent of the session and system time zones."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    format_string,
    length,
    lit,
    pmod,
    regexp_extract,
    substr,
    timestamp_micros,
    unix_micros,
    when,
)

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# The initial watermark is the Unix epoch, so events at or before it are treated as late. Adding
# this offset moves timestamps from as early as year 0 past the epoch.
WATERMARK_OFFSET = 800_000 * DAY

_TIMEZONE_PATTERN = r"Z|[+-]\d\d(?::?\d\d)?"
_TIME_PATTERN = r"[T ]\d\d(?::\d\d(?::\d\d(?:\.\d+)?)?)?"
_FULL_TIMESTAMP_PATTERN = (
    rf"^\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:{_TIMEZONE_PATTERN})\z"
)
_PARTIAL_TIMESTAMP_PATTERN = rf"^(\d{{4}}(?:-\d\d(?:-\d\d(?:{_TIME_PATTERN})?)?)?)((?<=.{{13}})(?:{_TIMEZONE_PATTERN}))?\z"
_START_OF_YEAR = "0000-01-01T00:00:00"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 string as a timestamp, returning null for malformed input or invalid dates.

    The offset defaults to UTC, and a bare year, month or date resolves to the start of that period.
    A plain cast would use the session time zone and assign the current date to time-only values.
    """
    local_part = regexp_extract(text, _PARTIAL_TIMESTAMP_PATTERN, 1)
    tz_offset = regexp_extract(text, _PARTIAL_TIMESTAMP_PATTERN, 2)
    default_suffix = substr(lit(_START_OF_YEAR), length(local_part) + 1)
    padded = concat(
        local_part, default_suffix, when(tz_offset == "", "Z").otherwise(tz_offset)
    )
    normalized = when(text.rlike(_FULL_TIMESTAMP_PATTERN), text).when(
        local_part != "", padded
    )
    return normalized.try_cast("timestamp")


def period_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Truncate ``timestamp`` to the start of its epoch-aligned period of length ``duration``."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(duration))))


def period_index(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the number of whole periods of ``duration`` between the epoch and ``timestamp``."""
    start_micros = unix_micros(period_start(timestamp, duration))
    return call_function("div", start_micros, lit(to_micros(duration)))


def shift_timestamp(timestamp: Column | str, offset: timedelta | Column) -> Column:
    """Shift ``timestamp`` by a fixed duration or by a column of microseconds."""
    offset_micros = to_micros(offset) if isinstance(offset, timedelta) else offset
    return timestamp_micros(unix_micros(timestamp) + offset_micros)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds from ``start`` to ``end``, with microsecond precision."""
    return (unix_micros(end) - unix_micros(start)) / to_micros(SECOND)


def utc_date(timestamp: Column | str) -> Column:
    """Return the calendar date in UTC."""
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the hour of the day in UTC (0 to 23)."""
    return pmod(period_index(timestamp, HOUR), lit(24)).cast("int")


def format_utc_minute(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm`` in UTC."""
    minute = pmod(period_index(timestamp, MINUTE), lit(60))
    date_str = utc_date(timestamp).cast("string")
    return format_string("%s %02d:%02d", date_str, utc_hour(timestamp), minute)
