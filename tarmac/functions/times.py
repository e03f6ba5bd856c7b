"""Timestamp and UTC date helpers that are independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from tarmac.functions.text import matches_fully

# ISO 8601 timestamp with optional fractional seconds and a required UTC offset.
ZONED_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)"

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_MINUTE = 60_000_000


def utc_now_iso() -> str:
    """Return the current UTC time in ISO 8601 format, e.g. ``2026-03-02T07:05:00.000000+00:00``."""
    return datetime.now(UTC).isoformat(timespec="microseconds")


def parse_zoned_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a UTC offset, returning null for any other input.

    The regex check is required: a plain cast would use the session time zone when the offset is
    missing, and today's date when the date is missing.
    """
    return when(
        matches_fully(text, ZONED_TIMESTAMP_PATTERN), text.try_cast("timestamp_ltz")
    )


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(instant: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return floor(pmod(unix_seconds(instant), lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR)


def utc_minute(instant: Column | str) -> Column:
    """Return the UTC minute of a timestamp, from 0 to 59."""
    return floor(pmod(unix_seconds(instant), lit(SECONDS_PER_HOUR)) / 60)


def utc_hour_start(instant: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    epoch_seconds = unix_seconds(instant)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, lit(SECONDS_PER_HOUR)))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional minutes from ``start`` to ``end``."""
    return micros_between(start, end) / MICROS_PER_MINUTE
