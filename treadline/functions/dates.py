"""Date and time expressions whose results don't depend on the session's time zone or locale."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    dayname,
    dayofmonth,
    lit,
    month,
    monthname,
    quarter,
    weekday,
    year,
)

REPORTING_DATE = date(2024, 12, 31)


def to_date(timestamp_column: str) -> Column:
    return col(timestamp_column).cast("date")


def midnight(day: Column | date) -> Column:
    return lit(day).cast("timestamp_ntz")


def seconds_since(timestamp_column: str, origin: date) -> Column:
    """Return the seconds since midnight on ``origin`` as an exact decimal, ignoring daylight saving time."""
    return (col(timestamp_column) - midnight(origin)).cast("decimal(18,6)")


def month_index(day: Column | str) -> Column:
    """Return an index that increases by one each calendar month."""
    return year(day) * 12 + month(day)


def calendar_columns(day: Column) -> list[Column]:
    """Return the date dimension columns for ``day``. Days of the week run from Monday (1) to Sunday (7)."""
    day_of_week = weekday(day) + 1
    return [
        day.alias("date_key"),
        year(day).alias("year"),
        quarter(day).alias("quarter"),
        month(day).alias("month"),
        monthname(day).alias("month_name"),
        dayofmonth(day).alias("day"),
        day_of_week.alias("day_of_week"),
        dayname(day).alias("day_name"),
        (day_of_week >= 6).alias("is_weekend"),
    ]
