"""Aggregates and ratios that return null when undefined, instead of raising an error or returning NaN."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    covar_pop,
    stddev_pop,
    struct,
    try_divide,
    when,
)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is 0."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def sensor_sum(value: Column | str) -> Column:
    """Sum sensor values exactly, using the widest decimal precision that Spark can accumulate in a long."""
    return F.sum(_to_column(value).cast("decimal(8,2)"))


def sensor_mean(value: Column | str) -> Column:
    """Return the unrounded mean of sensor values.

    A single division of integer hundredths ensures equal means give identical doubles regardless of row order.
    """
    return safe_divide(sensor_sum(value) * 100, count(value) * 100)


def share(condition: Column) -> Column:
    """Return the fraction of a group's rows for which ``condition`` is true."""
    return safe_divide(count_if(condition), count("*"))


def correlation(x: Column | str, y: Column | str) -> Column:
    """Return the Pearson correlation over non-null pairs, or null if either column is constant across them."""
    both_not_null = _to_column(x).isNotNull() & _to_column(y).isNotNull()
    x = when(both_not_null, _to_column(x))
    y = when(both_not_null, _to_column(y))
    # Merging partial variances introduces floating-point error, so detect constants by comparing min and max.
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(
        has_variance, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    )


def latest_value(value: Column | str, *order_by: str) -> Column:
    """Return the last non-null value when rows are sorted by ``order_by``."""
    value = _to_column(value)
    return F.max(when(value.isNotNull(), struct(*order_by, value.alias("value"))))[
        "value"
    ]
