"""Building and extending the calendar table."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, explode, lit, sequence

from treadline.functions.dates import calendar_columns
from treadline.operators.keyed import union_all

_BUSINESS_DATE_COLUMNS = {
    "sales_orders": "order_date",
    "warranty_claims": "claim_date",
    "service_events": "service_date",
}


def build_calendar(
    spark: SparkSession, end: date, start: date | None = None
) -> DataFrame:
    """Build one row per day from ``start`` through ``end``. ``start`` defaults to three years before ``end``."""
    start_date = lit(start) if start else add_months(lit(end), -36)
    return _build_calendar_range(spark.range(1), start_date, lit(end))


def build_activity_calendar(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build a calendar covering the date range of all orders, warranty claims and service events."""
    dates = union_all(
        tables[name].select(col(column).alias("day"))
        for name, column in _BUSINESS_DATE_COLUMNS.items()
    )
    date_range = dates.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    return _build_calendar_range(date_range, col("first"), col("last"))


def _build_calendar_range(
    single_row_df: DataFrame, start_date: Column, end_date: Column
) -> DataFrame:
    dates = single_row_df.select(
        explode(sequence(start_date, end_date)).alias("date_key")
    )
    return dates.select(calendar_columns(col("date_key")))
