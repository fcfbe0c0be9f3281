"""Underinflation episodes, pressure outliers and sensor quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by, struct

from treadline.operators.keyed import filter_not_null
from treadline.operators.ordered import lead, prepare_ordered_rows, running_sum
from treadline.operators.quantiles import add_cumulative_counts, histogram, percentile
from treadline.sources.schemas import READING_ORDER, WHEEL_KEY
from treadline.sources.scratch import materialize
from treadline.telemetry.sensors import DEPTH, LOW_PRESSURE_PSI, PRESSURE


def find_underinflation_episodes(
    telemetry: DataFrame, low_psi: int = LOW_PRESSURE_PSI
) -> DataFrame:
    """Return each wheel's runs of consecutive readings below ``low_psi``, with their recovery timestamps."""
    required_columns = [*WHEEL_KEY, *READING_ORDER, PRESSURE]
    readings = filter_not_null(telemetry, *required_columns).select(required_columns)
    is_low = col(PRESSURE) < low_psi
    sort_key = struct(*READING_ORDER)
    ordered_readings = prepare_ordered_rows(
        readings, WHEEL_KEY, READING_ORDER, distinct=True, sample_from=telemetry
    )
    # Gaps and islands: the running count of non-low readings is constant within an episode, so it serves as its ID.
    with_episode_id = ordered_readings.scan(
        episode=running_sum((~is_low).cast("int")), after=lead(sort_key)
    ).rows
    return (
        with_episode_id.where(is_low)
        .groupBy(*WHEEL_KEY, "episode")
        .agg(
            min_by("telemetry_id", sort_key).alias("first_telemetry_id"),
            F.min("reading_ts").alias("started_ts"),
            F.max("reading_ts").alias("last_low_ts"),
            count("*").alias("readings"),
            F.min(PRESSURE).alias("min_pressure_psi"),
            max_by("after.reading_ts", sort_key).alias("recovered_ts"),
        )
        .drop("episode")
    )


def find_pressure_outliers(telemetry: DataFrame, deviations: int = 5) -> DataFrame:
    """Return readings more than ``deviations`` median absolute deviations (MAD) from their product's median."""
    product_key = ["product_id"]
    readings = filter_not_null(telemetry, "product_id", PRESSURE)
    abs_deviation = F.abs(col(PRESSURE) - col("median_psi"))
    # Both medians come from one histogram, so the readings are shuffled only for deduplication.
    pressure_counts = histogram(
        readings.select("telemetry_id", "product_id", PRESSURE).distinct(),
        product_key,
        PRESSURE,
    )
    deviation_counts = (
        add_cumulative_counts(pressure_counts, product_key, PRESSURE)
        .withColumn(
            "median_psi",
            percentile(PRESSURE, 50).over(Window.partitionBy(*product_key)),
        )
        .withColumn("distance", abs_deviation)
    )
    by_product = add_cumulative_counts(
        deviation_counts, product_key, "distance"
    ).groupBy("product_id", "median_psi")
    # Deduplicate on telemetry_id only. With product_id in the key, Spark could keep each product in a single task.
    return (
        readings.join(
            materialize(by_product.agg(percentile("distance", 50).alias("mad_psi"))),
            "product_id",
        )
        .where(abs_deviation > deviations * col("mad_psi"))
        .select(
            "telemetry_id",
            "customer_id",
            "product_id",
            PRESSURE,
            "median_psi",
            "mad_psi",
        )
        .dropDuplicates(["telemetry_id"])
    )


def compute_sensor_quantiles(
    telemetry: DataFrame,
    products: DataFrame,
    measures: Sequence[str] = (PRESSURE, DEPTH),
    percents: Sequence[int] = (5, 50, 95),
) -> DataFrame:
    """Compute percentiles of each ``measure`` per model, in columns such as ``p05``.

    Sensor values have two decimal places, so their histogram is bounded in size and mergeable like a quantile
    sketch, but exact.
    """
    group_keys = ["model_name", "measure"]
    unpivoted = telemetry.join(products, "product_id").unpivot(
        "model_name", list(measures), "measure", "value"
    )
    cumulative_counts = add_cumulative_counts(
        histogram(unpivoted, group_keys, "value"), group_keys, "value"
    )
    quantiles = [
        percentile("value", percent).alias(f"p{percent:02d}") for percent in percents
    ]
    return cumulative_counts.groupBy(group_keys).agg(
        F.sum("frequency").alias("readings"), *quantiles
    )
