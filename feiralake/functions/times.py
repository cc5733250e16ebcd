"""Date and timestamp helpers that are independent of the session and system time zones."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff, lit, substring

_EPOCH = date(1970, 1, 1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime. UTC has no DST, so loads stay in order."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_ntz_literal(value: datetime | date) -> Column:
    """Return a `timestamp_ntz` literal. A date is interpreted as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def day_of(column: str) -> Column:
    return col(column).cast("date")


def month_of(column: str) -> Column:
    """Return the calendar month as 'yyyy-MM'."""
    return day_of(column).cast("string").substr(1, 7)


def month_number(month_col: str) -> Column:
    """Convert a 'yyyy-MM' column to a sequential month index (year * 12 + month)."""
    return substring(month_col, 1, 4).cast("int") * 12 + substring(
        month_col, 6, 2
    ).cast("int")


def days_between(start: str, end: str) -> Column:
    """Return the calendar days from `start` to `end`, ignoring the time of day."""
    return datediff(day_of(end), day_of(start))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact wall-clock seconds from `start` to `end`, including fractional seconds."""
    return (end - start).cast("decimal(18,6)")


def to_microseconds(column: str) -> Column:
    """Convert a `timestamp_ntz` column to epoch microseconds. Inverse of `from_microseconds`."""
    return (
        seconds_between(timestamp_ntz_literal(_EPOCH), col(column)) * 1_000_000
    ).cast("bigint")


def from_microseconds(epoch_micros: Column) -> Column:
    return timestamp_ntz_literal(_EPOCH) + epoch_micros * timedelta(microseconds=1)
