"""Telemetry reporting and modeling jobs over the tables in ``data_dir``."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from treadline.functions.dates import REPORTING_DATE
from treadline.session import job
from treadline.sources.tables import Tables, Warehouse
from treadline.telemetry import pressure, profiles, sensors, snapshots, wear


@job
def seasonal_tread_wear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's mean tread depth by month of the year.

    All years are pooled, and each month is compared with the model's overall mean.
    """
    tables = Tables(spark, data_dir)
    return wear.compute_seasonal_depth(tables["tire_telemetry"], tables["products"])


@job
def abnormal_wear(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    days: int = 90,
    z_limit: float = 2.0,
) -> DataFrame:
    """Flag models with an unusually high recent wear rate.

    A model's rate comes from the regression slope of depth over time. It is ``abnormal`` if it is more than
    ``z_limit`` standard deviations above the mean across models.
    """
    tables = Tables(spark, data_dir)
    recent_readings = tables.on_days(
        "tire_telemetry", as_of - timedelta(days=days - 1), as_of
    )
    return wear.compute_model_wear_rates(
        recent_readings, tables["products"], as_of, z_limit
    )


@job
def wear_per_thousand_miles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tread loss per 1,000 miles by model and road condition.

    Loss is measured between a wheel's consecutive readings. A change of more than 2/32 inch indicates a tire
    replacement or a sensor fault and is excluded.
    """
    tables = Tables(spark, data_dir)
    return wear.compute_wear_by_distance(tables["tire_telemetry"], tables["products"])


@job
def wear_factor_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress tread wear on pressure, speed, temperature and off-road driving.

    Each coefficient is in 32nds of an inch per 1,000 miles, per additional psi, mph or degree, or for driving
    off-road.
    """
    return wear.fit_wear_factors(Tables(spark, data_dir)["tire_telemetry"])


@job
def tread_life_forecast(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Forecast the days until each wheel is worn out from its year-to-date readings.

    Use this to time replacement offers. The forecast is linear and does not account for tire replacements.
    """
    recent_readings = Tables(spark, data_dir).on_days(
        "tire_telemetry", date(as_of.year, 1, 1), as_of
    )
    return wear.forecast_tread_life(recent_readings, as_of)


@job
def wheel_monthly_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store every wheel's tread depth at the start of each month, interpolated between its readings.

    Sensors report in bursts, so a mean over readings is biased toward the wheels that report most. This series weights
    every wheel equally. Implausible depths and dates outside the calendar are excluded.
    """
    tables = Tables(spark, data_dir)
    snapshot_table = Warehouse(spark, output_dir).table(snapshots.MONTHLY_DEPTHS)
    snapshot_table.replace(
        snapshots.interpolate_monthly_depths(
            tables["tire_telemetry"], tables["calendar"]
        )
    )
    return snapshot_table.read()


@job
def wheel_wear_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each tire set's tread depth spread and last rotation date.

    A large spread long after the last rotation suggests the customer is due for service.
    """
    tables = Tables(spark, data_dir)
    return wear.get_latest_depth_by_wheel(
        tables["tire_telemetry"], tables["service_events"]
    )


@job
def low_pressure_episodes(
    spark: SparkSession, data_dir: str, low_psi: int = sensors.LOW_PRESSURE_PSI
) -> DataFrame:
    """Report each wheel's underinflation episodes and their recovery times.

    An episode lasts until the wheel's next reading at or above ``low_psi``, with no timeout. If there is no such
    reading, ``recovered_ts`` is null.
    """
    return pressure.find_underinflation_episodes(
        Tables(spark, data_dir)["tire_telemetry"], low_psi
    )


@job
def pressure_outliers(
    spark: SparkSession, data_dir: str, deviations: int = 5
) -> DataFrame:
    """Find per-product pressure outliers that suggest a leak or a faulty sensor.

    Readings are compared with the product's median in units of median absolute deviation. Both statistics are
    robust to outliers.
    """
    return pressure.find_pressure_outliers(
        Tables(spark, data_dir)["tire_telemetry"], deviations
    )


@job
def faulty_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find wheels whose sensors report implausible values, which distort the wear and pressure reports."""
    return sensors.count_faults(Tables(spark, data_dir)["tire_telemetry"])


@job
def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 5th, 50th and 95th percentiles of each model's pressure and tread depth.

    Unlike means, percentiles are robust to faulty sensors, which makes them suitable for setting alert thresholds.
    """
    tables = Tables(spark, data_dir)
    return pressure.compute_sensor_quantiles(
        tables["tire_telemetry"], tables["products"]
    )


@job
def approx_heavy_customers(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find the customers who account for at least ``min_share`` of all readings.

    These customers carry the most weight in any mean over readings.
    """
    return profiles.find_heavy_hitters(
        Tables(spark, data_dir)["tire_telemetry"], min_share
    )


@job
def driving_profile_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster customers by driving behavior.

    Speed, distance, pressure and off-road share are weighted equally. Cluster labels are arbitrary.
    """
    return profiles.build_driving_profiles(
        Tables(spark, data_dir)["tire_telemetry"], clusters
    )
