"""UTC date and time helpers that do not depend on the session time zone or the system clock."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    lit,
    pmod,
    unix_micros,
    when,
)

DEFAULT_AS_OF = "2026-01-01T00:00:00Z"
RECENT_DAYS = 30

_MICROS_PER_DAY = 24 * 60 * 60 * 1_000_000
_DATE_PATTERN = r"\A\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"T\d{2}:\d{2}:\d{2}(\.\d+)?"
_TIMEZONE_PATTERN = r"(Z|[+-]\d{2}(:?\d{2})?)"


def parse_time(text: Column) -> Column:
    """Parse an ISO 8601 string, assuming UTC if it has no time zone. Other formats and invalid dates return null."""
    with_timezone = (
        when(text.rlike(rf"{_DATE_PATTERN}{_TIME_PATTERN}{_TIMEZONE_PATTERN}\z"), text)
        .when(text.rlike(rf"{_DATE_PATTERN}{_TIME_PATTERN}\z"), concat(text, lit("Z")))
        .when(text.rlike(rf"{_DATE_PATTERN}\z"), concat(text, lit("T00:00:00Z")))
    )
    return with_timezone.try_cast("timestamp")


def _micros_to_days(micros: Column) -> Column:
    return ((micros - pmod(micros, lit(_MICROS_PER_DAY))) / _MICROS_PER_DAY).cast("int")


def _micros_until(timestamp: Column, as_of: str) -> Column:
    return unix_micros(parse_time(lit(as_of))) - unix_micros(timestamp)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(_micros_to_days(unix_micros(timestamp)))


def age_in_days(timestamp: Column, as_of: str) -> Column:
    """Return the number of 24-hour days from `timestamp` to `as_of`, rounded down."""
    return _micros_to_days(_micros_until(timestamp, as_of))


def within_days(timestamp: Column, as_of: str, days: int) -> Column:
    """Return whether `timestamp` falls in the `days`-day window ending at `as_of`, inclusive of both bounds."""
    return _micros_until(timestamp, as_of).between(0, days * _MICROS_PER_DAY)
