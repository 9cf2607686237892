"""Calendar labels and time arithmetic that are independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    dayofyear,
    get,
    lit,
    lpad,
    month,
    unix_date,
    weekday,
    year,
)

from cartwheel.functions.ratios import integer_divide
from cartwheel.schema import TIME_TYPE

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
WEEK_KEYS = ("year_number", "week_number")


def day_of(timestamp_col: str = "datetime") -> Column:
    """Cast the named timestamp column to a date."""
    return col(timestamp_col).cast("date")


def epoch_day(timestamp_col: str = "datetime") -> Column:
    """Convert the named timestamp column to days since the Unix epoch."""
    return unix_date(day_of(timestamp_col))


def weekday_name(day: Column) -> Column:
    """Return the full English name of the day of the week."""
    return get(lit(list(WEEKDAYS)), weekday(day))


def year_label(day: Column) -> Column:
    """Format the year as four digits."""
    return _zero_pad(year(day), 4)


def month_label(day: Column) -> Column:
    """Format the month as two digits."""
    return _zero_pad(month(day), 2)


def year_month_label(day: Column) -> Column:
    """Format the year and month as `yyyy-MM`."""
    return concat(year_label(day), lit("-"), month_label(day))


def week_label(day: Column) -> Column:
    """Format the week as two digits. Weeks start on Monday; days before the first Monday are 00.

    Unlike ISO weeks, these weeks never cross a year boundary.
    """
    return _zero_pad(integer_divide(dayofyear(day) + 6 - weekday(day), 7), 2)


def week_columns(day: Column) -> list[Column]:
    """Return the year and week columns for a date, named as in `WEEK_KEYS`."""
    return [year_label(day).alias(WEEK_KEYS[0]), week_label(day).alias(WEEK_KEYS[1])]


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch, treating every day as 24 hours."""
    since_epoch = timestamp - lit("1970-01-01").cast(TIME_TYPE)
    return integer_divide(since_epoch, lit(timedelta(microseconds=1)))


def _zero_pad(number: Column, width: int) -> Column:
    return lpad(number.cast("string"), width, "0")
