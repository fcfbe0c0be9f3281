"""Tread wear by model, by wheel and by driving conditions. Depths are in 32nds of an inch."""

from __future__ import annotations

from datetime import date
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    datediff,
    greatest,
    least,
    lit,
    map_from_arrays,
    month,
    regr_slope,
    stddev_samp,
    try_divide,
    when,
)

from treadline.functions.dates import to_date, seconds_since
from treadline.functions.stats import latest_value, safe_divide, sensor_sum
from treadline.operators.keyed import filter_not_null
from treadline.operators.ordered import prepare_ordered_rows, lag
from treadline.sources.schemas import (
    READING_ORDER,
    TIRE_SET_KEY,
    WHEEL_KEY,
    WHEEL_LOCATIONS,
)
from treadline.telemetry.sensors import DEPTH, is_plausible_depth

WORN_OUT_32NDS = 2
# A larger change between consecutive readings indicates a tire replacement or a sensor fault, not wear.
MAX_DEPTH_STEP_32NDS = 2

_SECONDS_PER_DAY = 86_400
_MIN_WEAR_PER_DAY = 0.0001
_FLOAT_TOLERANCE = 1e-12


def compute_seasonal_depth(telemetry: DataFrame, products: DataFrame) -> DataFrame:
    """Compare each model's mean depth per month of the year with its overall mean."""
    model_window = Window.partitionBy("model_name")
    return (
        filter_not_null(telemetry, "reading_ts", DEPTH)
        .groupBy("product_id", month("reading_ts").alias("month_of_year"))
        .agg(F.count("*").alias("readings"), sensor_sum(DEPTH).alias("depths"))
        .join(products, "product_id")
        .groupBy("model_name", "month_of_year")
        .agg(F.sum("readings").alias("readings"), F.sum("depths").alias("depths"))
        .withColumn("avg_tread_depth_32nds", safe_divide("depths", "readings"))
        .withColumn(
            "model_avg_32nds",
            safe_divide(
                F.sum("depths").over(model_window), F.sum("readings").over(model_window)
            ),
        )
        .withColumn(
            "difference_32nds", col("avg_tread_depth_32nds") - col("model_avg_32nds")
        )
        .drop("depths")
    )


def compute_model_wear_rates(
    recent_readings: DataFrame, products: DataFrame, as_of: date, z_limit: float = 2.0
) -> DataFrame:
    """Compute each model's ``wear_per_day`` and flag those whose z-score across models exceeds ``z_limit``."""
    observations = (
        filter_not_null(recent_readings, "reading_ts", DEPTH)
        .join(products, "product_id")
        .select(
            "model_name",
            (
                seconds_since("reading_ts", as_of).cast("double") / _SECONDS_PER_DAY
            ).alias("day"),
            DEPTH,
        )
    )
    slope = when(F.min("day") < F.max("day"), regr_slope(DEPTH, "day"))
    model_rates = (
        observations.unionByName(
            products.select("model_name"), allowMissingColumns=True
        )
        .groupBy("model_name")
        .agg(F.count(DEPTH).alias("readings"), (0 - slope).alias("wear_per_day"))
    )
    # The global window holds just one row per model. Rates that differ only by floating-point error count as equal.
    rate = col("wear_per_day")
    global_window = Window.partitionBy()
    mean = avg(rate).over(global_window)
    stddev = stddev_samp(rate).over(global_window)
    z_score = when(
        stddev > _FLOAT_TOLERANCE * (1 + F.abs(mean)), try_divide(rate - mean, stddev)
    )
    scored = model_rates.withColumn("z_score", z_score)
    return scored.withColumn("abnormal", coalesce(col("z_score") > z_limit, lit(False)))


def compute_depth_changes(telemetry: DataFrame, *extra_columns: str) -> DataFrame:
    """Return deduplicated readings with ``extra_columns`` and the depth ``loss`` since the wheel's previous reading.

    Each wheel's first reading is dropped.
    """
    required_columns = [*WHEEL_KEY, *READING_ORDER, DEPTH]
    readings = filter_not_null(telemetry, *required_columns).select(
        *required_columns, *extra_columns
    )
    ordered_readings = prepare_ordered_rows(
        readings, WHEEL_KEY, READING_ORDER, distinct=True, sample_from=telemetry
    )
    changes = filter_not_null(
        ordered_readings.scan(before=lag(col(DEPTH))).rows, "before"
    )
    return changes.withColumn("loss", col("before") - col(DEPTH)).drop("before")


def compute_wear_steps(telemetry: DataFrame, *extra_columns: str) -> DataFrame:
    """Return depth changes with positive mileage, excluding those too large to be wear."""
    changes = compute_depth_changes(telemetry, "miles", *extra_columns)
    return changes.where((col("miles") > 0) & (F.abs("loss") <= MAX_DEPTH_STEP_32NDS))


def compute_wear_by_distance(telemetry: DataFrame, products: DataFrame) -> DataFrame:
    """Compute tread loss per 1,000 miles by model and road condition."""
    return (
        compute_wear_steps(telemetry, "road_condition")
        .join(products, "product_id")
        .groupBy("model_name", "road_condition")
        .agg(
            F.count("*").alias("steps"),
            F.sum("miles").alias("miles"),
            sensor_sum("loss").cast("decimal(22,2)").alias("tread_lost_32nds"),
        )
        .withColumn(
            "wear_per_1000_miles", 1000 * safe_divide("tread_lost_32nds", "miles")
        )
    )


def fit_wear_factors(telemetry: DataFrame) -> DataFrame:
    """Fit least-squares coefficients for each driving condition's effect on wear per 1,000 miles.

    A single aggregation yields the normal equations (twenty sums regardless of data size), which are solved directly.
    The coefficients are null if the system is rank-deficient, for example because features are collinear.
    """
    sensor_columns = {
        "pressure": "tire_pressure_psi",
        "speed": "avg_speed_mph",
        "temperature": "ambient_temp_f",
    }
    features = {
        "base": lit(1),
        **{term: col(column) for term, column in sensor_columns.items()},
        "off_road": col("road_condition").eqNullSafe("Off-road"),
    }
    observations = filter_not_null(
        compute_wear_steps(telemetry, "road_condition", *sensor_columns.values()),
        *sensor_columns.values(),
    ).select(
        col("loss").cast("double"),
        *[
            (col("miles") / 1000 * expr.cast("double")).alias(term)
            for term, expr in features.items()
        ],
    )
    terms = list(features)
    term_pairs = list(combinations_with_replacement([*terms, "loss"], 2))[:-1]
    count, *sums = observations.agg(
        F.count("*"), *[F.sum(col(a) * col(b)) for a, b in term_pairs]
    ).first()
    sums_by_pair = {
        frozenset(pair): total or 0.0 for pair, total in zip(term_pairs, sums)
    }
    normal_equations = np.array(
        [[sums_by_pair[frozenset((a, b))] for b in (*terms, "loss")] for a in terms]
    )
    coefficients = _solve_if_unique(normal_equations[:, :-1], normal_equations[:, -1])
    coefficient_map = map_from_arrays(
        lit(terms), lit(coefficients).cast("array<double>")
    )
    coefficients_df = telemetry.sparkSession.tvf.explode(coefficient_map).toDF(
        "term", "coefficient"
    )
    return coefficients_df.withColumn("readings", lit(count).cast("bigint"))


def _solve_if_unique(gram: np.ndarray, moments: np.ndarray) -> list[float | None]:
    """Solve the normal equations, or return all ``None`` if there is no unique solution.

    Columns are scaled to unit norm first, so that their units don't affect the rank check.
    """
    norms = np.sqrt(np.diag(gram))
    if norms.all():
        scaled_gram = gram / np.outer(norms, norms)
        if np.linalg.eigvalsh(scaled_gram)[0] > _FLOAT_TOLERANCE:
            return (np.linalg.solve(scaled_gram, moments / norms) / norms).tolist()
    return [None] * len(moments)


def forecast_tread_life(recent_readings: DataFrame, as_of: date) -> DataFrame:
    """Fit a linear wear trend and forecast ``days_left`` for each wheel with readings on at least three days."""
    readings = (
        filter_not_null(recent_readings, *WHEEL_KEY, "reading_ts")
        .where(is_plausible_depth())
        .select(
            "telemetry_id",
            *WHEEL_KEY,
            datediff(to_date("reading_ts"), lit(as_of)).alias("day"),
            DEPTH,
        )
        .distinct()
    )
    # Integer days and depths in hundredths keep the sums exact, avoiding catastrophic cancellation in the slope.
    x = col("day").cast("bigint")
    y = (col(DEPTH) * 100).cast("bigint")
    sums = {
        "n": F.count("*"),
        "x": F.sum(x),
        "y": F.sum(y),
        "xx": F.sum(x * x),
        "xy": F.sum(x * y),
    }
    wheel_stats = readings.groupBy(WHEEL_KEY).agg(
        F.min(x).alias("first"),
        F.max(x).alias("last"),
        *[total.cast("decimal(19,0)").alias(name) for name, total in sums.items()],
    )
    # The sum of (day - first) * (last - day) is positive if and only if there are at least three distinct days.
    trends = wheel_stats.where(
        "(first + last) * x - xx - n * first * last > 0"
    ).selectExpr(
        *WHEEL_KEY,
        "bigint(n) AS readings",
        "double(x * y - n * xy) / double(n * xx - x * x) / 100 AS wear_per_day",
        "double(y * xx - x * xy) / double(n * xx - x * x) / 100 AS depth_now_32nds",
    )
    wear_rate = col("wear_per_day")
    days_left = greatest(
        (col("depth_now_32nds") - WORN_OUT_32NDS) / wear_rate, lit(0.0)
    )
    return trends.withColumn(
        "days_left", when(F.round(wear_rate, 6) >= _MIN_WEAR_PER_DAY, days_left)
    )


def get_latest_depth_by_wheel(
    telemetry: DataFrame, service_events: DataFrame
) -> DataFrame:
    """Return each tire set's latest depth per wheel, the spread across all four, and its last rotation date."""
    location = col("location")
    latest_depths = [
        latest_value(when(location == wheel, col(DEPTH)), *READING_ORDER).alias(wheel)
        for wheel in WHEEL_LOCATIONS
    ]
    has_all_wheels = F.expr(
        " AND ".join(f"{wheel} IS NOT NULL" for wheel in WHEEL_LOCATIONS)
    )
    rotations = service_events.where("service_type = 'Rotation'").groupBy(TIRE_SET_KEY)
    return (
        filter_not_null(telemetry, *TIRE_SET_KEY, "reading_ts", DEPTH)
        .where(location.isin(*WHEEL_LOCATIONS))
        .groupBy(TIRE_SET_KEY)
        .agg(*latest_depths)
        .withColumn(
            "spread_32nds",
            when(has_all_wheels, greatest(*WHEEL_LOCATIONS) - least(*WHEEL_LOCATIONS)),
        )
        .join(
            rotations.agg(F.max("service_date").alias("last_rotation_date")),
            TIRE_SET_KEY,
            "left",
        )
    )
