"""Customer profiling by driving behavior and telemetry volume."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from treadline.functions.stats import safe_divide, sensor_mean, share
from treadline.operators.keyed import filter_not_null
from treadline.operators.kmeans import cluster_rows
from treadline.sources.scratch import materialize


def build_driving_profiles(telemetry: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Compute each customer's mean speed, distance, pressure and off-road share, and assign a k-means ``cluster``."""
    features = {
        "speed_mph": sensor_mean("avg_speed_mph"),
        "miles": safe_divide(F.sum("miles"), count("miles")),
        "pressure_psi": sensor_mean("tire_pressure_psi"),
        "off_road_share": share(col("road_condition") == "Off-road"),
    }
    by_customer = filter_not_null(telemetry, "customer_id").groupBy("customer_id")
    customer_features = filter_not_null(
        by_customer.agg(*[expr.alias(name) for name, expr in features.items()]),
        *features,
    )
    return cluster_rows(materialize(customer_features), list(features), num_clusters)


def find_heavy_hitters(telemetry: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the customers who account for at least ``min_share`` of all readings, with their counts.

    The counts are exact. With map-side partial aggregation, a hot key shuffles only one row per task, and the
    total reuses the same shuffle.
    """
    counts = (
        filter_not_null(telemetry, "customer_id")
        .groupBy("customer_id")
        .agg(count("*").alias("readings_estimate"))
    )
    counts = counts.withColumn(
        "total_readings", counts.agg(F.sum("readings_estimate")).scalar()
    )
    return counts.where(
        col("readings_estimate") >= col("total_readings") * lit(Decimal(str(min_share)))
    )
