"""Helpers for date keys, calendar attributes and ``timestamp_ntz`` values."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_SATURDAY = 6


def to_date_key(date_col: Column | str) -> Column:
    """Convert a date to an integer ``yyyyMMdd`` key. Returns null for null input."""
    return F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def date_from_key(key: Column) -> Column:
    """Parse an eight-digit ``yyyyMMdd`` key into a date, or null if the key is invalid.

    The date is built by adding months and days to year 1, which never raises an error. An invalid
    day rolls over into the next month and is rejected by the round-trip check against the key.
    """
    year = F.floor(key / 10000)
    month = F.floor(key / 100) % 100
    first_of_month = F.add_months(
        day_literal(date.min), ((year - 1) * 12 + month - 1).cast("int")
    )
    parsed_date = F.date_add(first_of_month, (key % 100 - 1).cast("int"))
    return F.when(
        key.between(10000101, 99991231) & (to_date_key(parsed_date) == key), parsed_date
    )


def calendar_columns(date_col: Column) -> dict[str, Column]:
    """Return the date dimension columns, using ISO weekdays and weeks but the calendar year."""
    day_of_week = F.weekday(date_col) + 1
    return {
        "date_key": to_date_key(date_col),
        "full_date": date_col,
        "day_of_week": day_of_week.cast("tinyint"),
        "day_name": F.dayname(date_col),
        "day_of_month": F.dayofmonth(date_col).cast("tinyint"),
        "day_of_year": F.dayofyear(date_col).cast("smallint"),
        "week_of_year": F.weekofyear(date_col).cast("tinyint"),
        "month_number": F.month(date_col).cast("tinyint"),
        "month_name": F.monthname(date_col),
        "quarter": F.quarter(date_col).cast("tinyint"),
        "year": F.year(date_col).cast("smallint"),
        "is_weekend": day_of_week >= _SATURDAY,
        "is_holiday": F.lit(False),
    }


def day_literal(value: date) -> Column:
    """Return a date literal without any time zone conversion."""
    return F.lit(value.isoformat()).cast("date")


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. ``F.lit`` alone would apply the system time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def is_null_or_on_or_after(column: str, cutoff_date: date) -> Column:
    """Check whether a date or timestamp is null (open-ended) or on or after ``cutoff_date``."""
    return F.col(column).isNull() | (F.col(column) >= day_literal(cutoff_date))


def explode_date_range(start_date: date, end_date: date) -> Column:
    """Explode each input row into one row per day from ``start_date`` to ``end_date`` inclusive."""
    return F.explode(F.sequence(day_literal(start_date), day_literal(end_date)))


def month_start(timestamp: Column) -> Column:
    """Truncate a date or ``timestamp_ntz`` to the first day of its month."""
    return F.trunc(timestamp.cast("date"), "month")


def event_time() -> Column:
    """Return a feed row's event time: the source change timestamp, or the load time if null."""
    return F.coalesce("changed_at", "load_dts")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds between two ``timestamp_ntz`` values, as a decimal."""
    return (end - start).cast("decimal(20,6)")
