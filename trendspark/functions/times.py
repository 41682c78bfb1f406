"""UTC timestamp arithmetic. All results are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    floor,
    lit,
    rint,
    trim,
    unix_micros,
    when,
)

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(\.\d+)?"
_TIMEZONE_PATTERN = r"(Z|[+-]\d\d:\d\d)"


def parse_instant(text: Column | str) -> Column:
    """Parse an ISO date or timestamp, assuming UTC if it has no offset. Any other input returns null."""
    text = trim(text)
    text_with_zone = (
        when(text.rlike(rf"{_DATE_PATTERN}{_TIME_PATTERN}\z"), concat(text, lit("Z")))
        .when(text.rlike(rf"{_DATE_PATTERN}{_TIME_PATTERN}{_TIMEZONE_PATTERN}\z"), text)
        .when(text.rlike(rf"{_DATE_PATTERN}\z"), concat(text, lit("T00:00:00Z")))
    )
    return text_with_zone.try_cast("timestamp")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return elapsed microseconds as an exact integer, so that sums are independent of row order."""
    return unix_micros(end) - unix_micros(start)


def rounded_hours_between(start: Column | str, end: Column | str) -> Column:
    """Return elapsed hours, rounded half to even to two decimal places."""
    return rint(micros_between(start, end) / (MICROS_PER_HOUR // 100)) / 100


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Count complete 24-hour periods (not calendar days). Return null if ``end`` precedes ``start``."""
    micros = micros_between(start, end)
    return when(micros >= 0, call_function("div", micros, lit(MICROS_PER_DAY))).cast(
        "int"
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(
        floor(unix_micros(timestamp) / MICROS_PER_DAY).cast("int")
    )
