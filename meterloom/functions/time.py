"""Date and time arithmetic on `timestamp_ntz` columns. All values are interpreted as UTC."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterloom.domain import Period

MINUTE = timedelta(minutes=1)
HALF_HOUR = timedelta(minutes=30)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def timestamp_literal(value: date) -> Column:
    """Convert a date or naive datetime to a `timestamp_ntz` literal.

    Passing it directly to `lit` would interpret it in the system time zone.
    """
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark's `window`."""
    return f"{duration // timedelta(microseconds=1)} microseconds"


def time_bucket(time_column: Column | str, width: timedelta) -> Column:
    """Floor `time_column` to a multiple of `width` since the Unix epoch.

    Uses Spark's tumbling window, which compiles to integer arithmetic. Rows with null timestamps
    are dropped, and only one time window is allowed per `select`.
    """
    return F.window(time_column, format_duration(width)).start


def day_of(time_column: Column | str) -> Column:
    return F.to_date(time_column)


def month_of(time_column: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(day_of(time_column), "month")


def iso_weekday(time_column: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day_of(time_column)) + 1


def hour_of_day_slot(time_column: Column | str) -> Column:
    """Return the hourly slot in a building's usage profile: 0-23 on weekdays, 24-47 on weekends."""
    return F.hour(time_column) + F.when(iso_weekday(time_column) >= 6, 24).otherwise(0)


def interval_seconds(interval: Column) -> Column:
    """Convert a timestamp difference to seconds with microsecond precision."""
    return interval.cast("decimal(18,6)").cast("double")


def in_period(time_column: str, period: Period) -> Column:
    """Check whether `time_column` falls within `period`.

    Spark applies this filter at the scan but does not skip Parquet row groups using `timestamp_ntz`
    statistics. To reduce I/O, use `Release.read_period`, which prunes the store's daily partitions.
    """
    condition = F.lit(True)
    if period.start is not None:
        condition &= F.col(time_column) >= timestamp_literal(period.start)
    if period.end is not None:
        condition &= F.col(time_column) < timestamp_literal(period.end)
    return condition
