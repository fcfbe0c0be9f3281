"""Streaming queries run as scheduled jobs: each processes the new files in ``data_dir`` and returns its table.

A call with the same ``output_dir`` resumes from the previous run's checkpoint. To run a stream continuously, call
the job's underlying function with a trigger interval. A micro-batch reads and rewrites only the affected monthly
partitions, or daily partitions if the tables were created with ``by_day``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from treadline.functions.money import ORDER_AMOUNTS
from treadline.plans.star import Star
from treadline.session import job
from treadline.sources.schemas import SALES_ORDERS, TIRE_SET_KEY, TIRE_TELEMETRY
from treadline.sources.tables import Tables, Warehouse
from treadline.streaming import orders, readings, trips


@job
def stream_telemetry_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    by_day: bool | None = None,
) -> DataFrame:
    """Ingest sensor readings into the telemetry fact table exactly once.

    Sensors resend readings, sometimes much later, so readings are deduplicated by ID. They are written to the
    same table as the full load, so they appear in the warehouse reports.
    """
    source = Tables(spark, data_dir)
    warehouse = Warehouse(spark, output_dir, by_day)
    readings.ingest_readings(
        source.stream("tire_telemetry"), warehouse
    ).awaitTermination()
    return Star({"tire_telemetry": warehouse.table(TIRE_TELEMETRY).read_declared()})[
        "fact_telemetry"
    ]


@job
def stream_tread_wear_trend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each model's monthly mean tread depth, including past months."""
    source = Tables(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    readings.track_tread_trend(
        source.stream("tire_telemetry"), source["products"], warehouse
    ).awaitTermination()
    return warehouse.table(readings.TREAD_TREND).read()


@job
def stream_latest_tire_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of each wheel's latest tread depth and pressure.

    Readings are ordered by event time rather than arrival time. A null value does not overwrite the previous
    value.
    """
    source = Tables(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    readings.track_wheel_state(
        source.stream("tire_telemetry"), warehouse
    ).awaitTermination()
    return warehouse.table(readings.WHEEL_STATE).read()


@job
def stream_low_pressure_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    by_day: bool | None = None,
) -> DataFrame:
    """Store an alert for each seven-day sliding window in which a tire set repeatedly reports low pressure.

    A single low reading may be caused by cold weather, so an alert requires three distinct ones in a window. A new
    window starts every day at midnight.
    """
    source = Tables(spark, data_dir)
    warehouse = Warehouse(spark, output_dir, by_day)
    readings.alert_on_low_pressure(
        source.stream("tire_telemetry"), warehouse
    ).awaitTermination()
    alerts_table = warehouse.table(readings.LOW_PRESSURE_ALERTS)
    return alerts_table.read().select(
        *TIRE_SET_KEY, "window_start", *alerts_table.schema.values
    )


@job
def stream_driving_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    by_day: bool | None = None,
) -> DataFrame:
    """Sessionize each tire set's readings into a table of trips.

    A gap of more than two hours ends a trip. A late-arriving reading can extend a stored trip or merge two trips.
    """
    source = Tables(spark, data_dir)
    warehouse = Warehouse(spark, output_dir, by_day)
    trips.track_trips(source.stream("tire_telemetry"), warehouse).awaitTermination()
    return warehouse.table(trips.TRIPS).read().drop("filed_on")


@job
def stream_daily_store_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    by_day: bool | None = None,
) -> DataFrame:
    """Maintain each store's daily sales metrics as order headers and lines arrive independently.

    An order is counted once, as soon as its header and at least one line have arrived.
    """
    source = Tables(spark, data_dir)
    warehouse = Warehouse(spark, output_dir, by_day)
    headers = source.stream("sales_orders")
    lines = source.stream("sales_order_items")
    orders.track_daily_sales(headers, lines, warehouse).awaitTermination()
    return warehouse.table(orders.DAILY_STORE_SALES).read()


@job
def stream_order_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reprice the stored order headers as their lines arrive, and return those that have lines.

    Amounts are always computed from the sum of all the order's lines, so they match a batch repricing.
    """
    source = Tables(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    headers_table = warehouse.seeded(SALES_ORDERS, source)
    orders.track_order_totals(
        source.stream("sales_order_items"), warehouse
    ).awaitTermination()
    return (
        headers_table.read()
        .where("line_count > 0")
        .select("order_id", "line_count", *ORDER_AMOUNTS)
    )


@job
def stream_claim_rate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the claim rate and reimbursements of each product with claims.

    Only claims are streamed. Orders are counted when the job starts.
    """
    source = Tables(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    orders.track_claim_rates(
        source.stream("warranty_claims"), Star(source), warehouse
    ).awaitTermination()
    return warehouse.table(orders.CLAIM_RATES).read()
