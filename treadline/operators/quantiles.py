"""Exact quantiles for low-cardinality values, such as days or sensor readings with two decimal places.

Rows are first aggregated to a count per value. Each group's histogram is bounded by the number of possible values,
regardless of row count, so it can be sorted in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when


def histogram(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Count the ``frequency`` of each non-null value per group."""
    return (
        df.where(col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(count("*").alias("frequency"))
    )


def add_cumulative_counts(
    histogram_df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add each group's cumulative count (``at_or_below``) and total count (``group_rows``) to a histogram."""
    window = Window.partitionBy(*group_cols).orderBy(value_col)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram_df.withColumns(
        {
            "at_or_below": F.sum("frequency").over(window),
            "group_rows": F.sum("frequency").over(unbounded_window),
        }
    )


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate a cumulative histogram to the smallest value with at least ``percent`` % of rows at or below it."""
    return F.min(
        when(col("at_or_below") * 100 >= col("group_rows") * percent, col(value_col))
    )
