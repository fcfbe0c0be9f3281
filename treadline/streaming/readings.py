"""Streaming queries over sensor readings."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, explode, sequence
from pyspark.sql.streaming import StreamingQuery

from treadline.functions.dates import to_date, midnight
from treadline.functions.stats import latest_value
from treadline.operators.keyed import filter_not_null
from treadline.plans.star import Star
from treadline.sources.schemas import (
    READING_ORDER,
    SENSOR_VALUE,
    TIRE_SET_KEY,
    TIRE_TELEMETRY,
    WHEEL_KEY,
    TableSchema,
)
from treadline.sources.stored import ProgressMarker, StoredTable
from treadline.sources.tables import Warehouse
from treadline.streaming.batches import merge_with_stored, start_stream
from treadline.telemetry.sensors import DEPTH, LOW_PRESSURE_PSI, PRESSURE

# Duplicates of a reading share its timestamp, so including it in the key enables partition pruning on lookup.
_READING_DEDUP_KEY = ["telemetry_id", "reading_ts"]


def build_seen_readings_schema(name: str) -> TableSchema:
    """Build the schema for a table of processed reading IDs, which a stream uses for deduplication."""
    types = {column: TIRE_TELEMETRY.types[column] for column in _READING_DEDUP_KEY}
    return replace(
        TIRE_TELEMETRY,
        name=name,
        types=types,
        key_width=2,
        bookkeeping={TIRE_TELEMETRY.day: "date"},
    )


def deduplicate_readings(
    seen_table: StoredTable, batch_df: DataFrame, marker: ProgressMarker
) -> DataFrame:
    """Return the distinct readings not seen in earlier batches, and record their keys in ``seen_table``."""
    new_keys_df = seen_table.insert_missing(
        batch_df.select(_READING_DEDUP_KEY).distinct(), marker
    )
    return batch_df.distinct().join(new_keys_df, "telemetry_id", "left_semi")


TREAD_TREND = TableSchema(
    "tread_wear_trend",
    {
        "model_name": "string",
        "category": "string",
        "month": "timestamp_ntz",
        "readings": "bigint",
        "avg_tread_depth_32nds": "double",
    },
    key_width=3,
)

WHEEL_STATE = TableSchema(
    "wheel_state",
    {
        **dict.fromkeys(WHEEL_KEY, "string"),
        "last_reading_ts": "timestamp_ntz",
        DEPTH: SENSOR_VALUE,
        PRESSURE: SENSOR_VALUE,
    },
    key_width=3,
    partitioned_by="customer_id",
)

LOW_PRESSURE_READINGS = build_seen_readings_schema("low_pressure_readings")
LOW_PRESSURE_WINDOWS = TableSchema(
    "low_pressure_windows",
    {
        "window_start": "timestamp_ntz",
        **dict.fromkeys(TIRE_SET_KEY, "string"),
        "low_readings": "bigint",
        "min_pressure_psi": SENSOR_VALUE,
    },
    key_width=3,
    bookkeeping={"first_day": "date"},
    derived={"first_day": "date(window_start)"},
    day="first_day",
    partitioned_by="window_start",
)
LOW_PRESSURE_ALERTS = replace(LOW_PRESSURE_WINDOWS, name="low_pressure_alerts")


def ingest_readings(
    readings: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    job: str = "ingest_readings",
) -> StreamingQuery:
    """Append each reading to the telemetry table exactly once, even if it is duplicated or arrives late.

    The stream resumes from the checkpoint of the last run with the same ``job`` name.
    """
    telemetry_table = warehouse.table(TIRE_TELEMETRY)

    def write_batch(batch_df: DataFrame, marker: ProgressMarker) -> None:
        telemetry_table.insert_missing(
            batch_df, marker, on=_READING_DEDUP_KEY, fold_copies=True
        )

    return start_stream(readings, warehouse, job, write_batch, every)


def track_tread_trend(
    readings: DataFrame,
    products: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each model's monthly mean tread depth. The state holds one sum per known product and month."""
    trend_table = warehouse.table(TREAD_TREND)
    star = Star(
        {
            "products": products,
            "tire_telemetry": readings.join(products, "product_id", "left_semi"),
        }
    )

    def write_batch(monthly_df: DataFrame, marker: ProgressMarker) -> None:
        trend_table.replace(
            star.over(product_tread_by_month=monthly_df)["model_tread_by_month"], marker
        )

    return start_stream(
        star["product_tread_by_month"],
        warehouse,
        "tread_trend",
        write_batch,
        every,
        "complete",
    )


def track_wheel_state(
    readings: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain each wheel's latest tread depth and pressure, upserting only the wheels present in each batch."""
    by_wheel = filter_not_null(readings, *WHEEL_KEY, "reading_ts").groupBy(WHEEL_KEY)
    latest_values = [
        latest_value(name, *READING_ORDER).alias(name) for name in (DEPTH, PRESSURE)
    ]
    state_df = by_wheel.agg(
        F.max("reading_ts").alias("last_reading_ts"), *latest_values
    )
    return start_stream(
        state_df,
        warehouse,
        "wheel_state",
        warehouse.table(WHEEL_STATE).upsert,
        every,
        "update",
    )


def alert_on_low_pressure(
    readings: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    days: int = 7,
    min_readings: int = 3,
    low_psi: int = LOW_PRESSURE_PSI,
) -> StreamingQuery:
    """Store an alert for each ``days``-day sliding window where a tire set has ``min_readings`` or more low readings."""
    seen_table = warehouse.table(LOW_PRESSURE_READINGS)
    windows_table = warehouse.table(LOW_PRESSURE_WINDOWS)
    alerts_table = warehouse.table(LOW_PRESSURE_ALERTS)

    def write_batch(batch_df: DataFrame, marker: ProgressMarker) -> None:
        # Pre-aggregate by day so that only the daily counts are exploded into the overlapping windows.
        incoming_df = (
            deduplicate_readings(seen_table, batch_df, marker)
            .groupBy(*TIRE_SET_KEY, to_date("reading_ts").alias("day"))
            .agg(
                count("*").alias("low_readings"),
                F.min(PRESSURE).alias("min_pressure_psi"),
            )
            .withColumn(
                "first_day", explode(sequence(date_sub("day", days - 1), "day"))
            )
            .withColumn("window_start", midnight(col("first_day")))
        )
        counts_df = merge_with_stored(
            windows_table,
            incoming_df,
            {"low_readings": F.sum, "min_pressure_psi": F.min},
        )
        alerts_table.upsert(
            windows_table.upsert(counts_df, marker).where(
                col("low_readings") >= min_readings
            ),
            marker,
        )

    low_psi_df = filter_not_null(readings, *TIRE_SET_KEY, "reading_ts").where(
        col(PRESSURE) < low_psi
    )
    return start_stream(
        low_psi_df.select(*_READING_DEDUP_KEY, *TIRE_SET_KEY, PRESSURE),
        warehouse,
        "low_pressure",
        write_batch,
        every,
    )
