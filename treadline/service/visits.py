"""Intervals between service visits for tire sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lag

from treadline.functions.stats import safe_divide
from treadline.operators.keyed import filter_not_null
from treadline.operators.quantiles import add_cumulative_counts, histogram, percentile
from treadline.sources.schemas import TIRE_SET_KEY


def days_between_visits(visits: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the mean, median and 90th percentile of days between visits per service type and customer segment.

    Intervals are measured between consecutive dates on which a tire set received the same service.
    """
    group_cols = ["service_type", "segment"]
    visit_dates = filter_not_null(visits, *TIRE_SET_KEY, "service_date").select(
        *TIRE_SET_KEY, "service_type", "service_date"
    )
    # After deduplication, a tire set has one row per service type and date, regardless of its visit count.
    visit_window = Window.partitionBy(*TIRE_SET_KEY, "service_type").orderBy(
        "service_date"
    )
    intervals = (
        visit_dates.distinct()
        .withColumn(
            "days", datediff("service_date", lag("service_date").over(visit_window))
        )
        .join(customers, "customer_id", "left")
    )
    return (
        add_cumulative_counts(
            histogram(intervals, group_cols, "days"), group_cols, "days"
        )
        .groupBy(group_cols)
        .agg(
            F.sum("frequency").alias("intervals"),
            safe_divide(
                F.sum(col("days") * col("frequency")), F.sum("frequency")
            ).alias("avg_days"),
            percentile("days", 50).alias("median_days"),
            percentile("days", 90).alias("p90_days"),
        )
    )
