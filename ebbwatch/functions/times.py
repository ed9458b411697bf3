"""Elapsed-time arithmetic on wall-clock timestamps.

A day is exactly 24 hours. Durations use timestamp subtraction, because `datediff` counts date
boundaries and `timestampdiff` is affected by daylight saving in the session's time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, expr, lit

from ebbwatch.functions.numeric import ceil_div, floor_div

EPOCH = datetime(1970, 1, 1)
MICROS_PER_DAY = timedelta(days=1) // timedelta(microseconds=1)

TimestampLike = Column | str | datetime | None


def as_timestamp(value: TimestampLike) -> Column:
    """Return a timestamp column for a column, column name or datetime. None becomes null."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return col(value)
    return lit(value and value.isoformat()).cast("timestamp_ntz")


def parse_iso_datetime(text: str | None) -> datetime | None:
    """Parse an ISO 8601 timestamp as stored in JSON, passing None through."""
    return None if text is None else datetime.fromisoformat(text)


def days(n_days: int) -> Column:
    """Return an interval of `n_days` 24-hour days."""
    return expr(f"INTERVAL {24 * n_days} HOURS")


def date_of(timestamp: TimestampLike) -> Column:
    """Return the calendar date of a timestamp."""
    return as_timestamp(timestamp).cast("date")


def elapsed_micros(start: TimestampLike, end: TimestampLike) -> Column:
    """Return the microseconds from `start` to `end`."""
    return call_function(
        "div", as_timestamp(end) - as_timestamp(start), expr("INTERVAL 1 MICROSECOND")
    )


def elapsed_days(start: TimestampLike, end: TimestampLike) -> Column:
    """Return the fractional days from `start` to `end`."""
    return elapsed_micros(start, end) / MICROS_PER_DAY


def whole_days(start: TimestampLike, end: TimestampLike) -> Column:
    """Return the number of full days from `start` to `end`, e.g. 0 for 23:00 to 01:00."""
    return floor_div(elapsed_micros(start, end), MICROS_PER_DAY)


def in_window(
    timestamp: TimestampLike, start: TimestampLike, end: TimestampLike
) -> Column:
    """Check whether `timestamp` is in (start, end], the convention for all feature and label windows."""
    timestamp = as_timestamp(timestamp)
    return (timestamp > as_timestamp(start)) & (timestamp <= as_timestamp(end))


def period_number(
    timestamp: TimestampLike, origin: datetime, period_days: int
) -> Column:
    """Return the period containing `timestamp`. Period n ends n periods after `origin`, inclusive."""
    return ceil_div(
        elapsed_micros(origin, timestamp), period_days * MICROS_PER_DAY
    ).cast("int")


def period_end(period: Column, origin: datetime, period_days: int) -> Column:
    """Return the inclusive end timestamp of a period numbered by `period_number`."""
    return as_timestamp(origin) + days(period_days) * period
