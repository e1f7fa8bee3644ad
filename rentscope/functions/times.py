"""Timestamp and calendar expressions, always in UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    concat,
    date_from_unix_date,
    floor,
    last_day,
    lit,
    month,
    pmod,
    regexp_replace,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
    year,
)

_DATE = r"\d{4}-\d\d-\d\d"
_TIME = r"[T ]\d\d:\d\d"
_SECONDS = r":\d\d(?:\.\d+)?"
_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"

_MICROS_PER_MINUTE = 60_000_000
_MICROS_PER_DAY = 86_400_000_000

# The Unix epoch, 1970-01-01, was a Thursday: three days after a Monday and three before a Sunday.
_EPOCH_WEEK_OFFSET_DAYS = 3


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 string, assuming UTC if it has no offset. Other formats and invalid dates return null.

    The format is validated first because Spark's cast also accepts strings such as ``2024`` or ``12:30``.
    """
    normalised = (
        when(text.rlike(rf"^{_DATE}{_TIME}{_SECONDS}{_ZONE}\z"), text)
        .when(text.rlike(rf"^{_DATE}{_TIME}{_SECONDS}\z"), concat(text, lit("Z")))
        .when(
            text.rlike(rf"^{_DATE}{_TIME}{_ZONE}\z"),
            regexp_replace(text, f"^{_DATE}{_TIME}", "$0:00"),
        )
        .when(text.rlike(rf"^{_DATE}{_TIME}\z"), concat(text, lit(":00Z")))
        .when(text.rlike(rf"^{_DATE}\z"), concat(text, lit("T00:00:00Z")))
    )
    return normalised.try_cast("timestamp")


def timestamp_to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to fractional Unix epoch seconds."""
    return unix_micros(timestamp) / 1e6


def minute_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the minute."""
    return timestamp_micros(_floor_to_micros(timestamp, _MICROS_PER_MINUTE))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(
        (_floor_to_micros(timestamp, _MICROS_PER_DAY) / _MICROS_PER_DAY).cast("int")
    )


def epoch_month(date: Column) -> Column:
    """Return the number of months since January 1970, so that consecutive months have consecutive indices."""
    return (year(date) - 1970) * 12 + month(date) - 1


def month_end(month_index: Column) -> Column:
    """Return the last day of the month with the given ``epoch_month`` index."""
    return last_day(add_months(date_from_unix_date(lit(0)), month_index))


def epoch_week(date: Column) -> Column:
    """Return the index of the date's Monday-to-Sunday week, where week 0 contains 1970-01-01."""
    return floor((unix_date(date) + _EPOCH_WEEK_OFFSET_DAYS) / 7).cast("int")


def week_end(week_index: Column) -> Column:
    """Return the Sunday of the week with the given ``epoch_week`` index."""
    return date_from_unix_date(week_index * 7 + _EPOCH_WEEK_OFFSET_DAYS)


def _floor_to_micros(timestamp: Column, interval_micros: int) -> Column:
    micros = unix_micros(timestamp)
    return micros - pmod(micros, lit(interval_micros))
