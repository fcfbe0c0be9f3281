"""Plausibility checks and fault detection for tire sensor readings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, greatest

from treadline.functions.dates import midnight
from treadline.operators.keyed import filter_not_null
from treadline.sources.schemas import WHEEL_KEY

DEPTH = "tread_depth_32nds"
PRESSURE = "tire_pressure_psi"

LOW_PRESSURE_PSI = 28
PLAUSIBLE_PSI_RANGE = (5, 80)
MAX_TREAD_DEPTH_32NDS = 20
# A sensor's clock resets to the year 2000 after a power loss.
MIN_PLAUSIBLE_DATE = date(2001, 1, 1)


def is_plausible_depth() -> Column:
    """Check that the depth is in range for a tire in use; sensors report faults as out-of-range values."""
    return (col(DEPTH) > 0) & (col(DEPTH) <= MAX_TREAD_DEPTH_32NDS)


def is_plausible_pressure() -> Column:
    """Check that the pressure is in range for a drivable tire."""
    return col(PRESSURE).between(*PLAUSIBLE_PSI_RANGE)


def count_faults(telemetry: DataFrame) -> DataFrame:
    """Count ``readings``, ``faulty`` readings and faults by type for each wheel with a fault, including duplicates."""
    fault_conditions = {
        "reset_clock": col("reading_ts") < midnight(MIN_PLAUSIBLE_DATE),
        "negative_miles": col("miles") < 0,
        "impossible_depth": ~is_plausible_depth(),
        "impossible_pressure": ~is_plausible_pressure(),
    }
    return (
        filter_not_null(telemetry, *WHEEL_KEY)
        .groupBy(WHEEL_KEY)
        .agg(
            count("*").alias("readings"),
            count_if(greatest(*fault_conditions.values())).alias("faulty"),
            *[
                count_if(condition).alias(name)
                for name, condition in fault_conditions.items()
            ],
        )
        .where("faulty > 0")
    )
