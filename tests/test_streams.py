"""Tests for streaming queries, checking their output across micro-batches."""

from __future__ import annotations

from contextlib import contextmanager
from datetime import date, datetime, timedelta

import pytest

from tests.support import assert_same_rows, append_table_file, records
from treadline.sources.schemas import TIRE_TELEMETRY
from treadline.sources.tables import Tables, Warehouse
from treadline.streaming.orders import DAILY_STORE_SALES, track_daily_sales
from treadline.streaming.readings import (
    LOW_PRESSURE_ALERTS,
    alert_on_low_pressure,
    ingest_readings,
)
from treadline.streaming.trips import TRIPS, track_trips

TRIGGER_INTERVAL = "100 milliseconds"


@pytest.fixture
def source(spark, tmp_path) -> Tables:
    return Tables(spark, str(tmp_path))


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse(spark)


@contextmanager
def running(query):
    try:
        query.processAllAvailable()
        yield query.processAllAvailable
    finally:
        query.stop()


def readings(*timestamps: str) -> list[dict]:
    """Build low-pressure readings for one tire set. A repeated timestamp simulates a duplicate delivery."""
    columns = "telemetry_id customer_id product_id reading_ts tire_pressure_psi"
    return records(columns, *[(ts, "C", "P", ts, 20) for ts in timestamps])


def test_ingest_appends_deduplicated_readings_and_refreshes_view(
    spark, tmp_path, source, warehouse
):
    append_table_file(tmp_path, "tire_telemetry", readings("2024-05-01"))
    warehouse.seeded(TIRE_TELEMETRY, source).publish("all_readings")
    append_table_file(
        tmp_path, "tire_telemetry", readings("2024-05-01", "2024-05-02", "2024-05-02")
    )
    ingest_readings(source.stream("tire_telemetry"), warehouse).awaitTermination()
    assert_same_rows(
        spark.sql("SELECT telemetry_id FROM all_readings"),
        [("2024-05-01",), ("2024-05-02",)],
    )


def test_late_reading_merges_two_trips(tmp_path, source, warehouse):
    def read_trips():
        return (
            warehouse.table(TRIPS)
            .read()
            .selectExpr("hour(started_ts)", "hour(ended_ts)", "readings")
        )

    append_table_file(
        tmp_path,
        "tire_telemetry",
        readings("2024-03-10 00:00", "2024-03-10 04:00", "2024-03-10 06:00:00.000001"),
    )
    with running(
        track_trips(source.stream("tire_telemetry"), warehouse, every=TRIGGER_INTERVAL)
    ) as process_available:
        assert_same_rows(read_trips(), [(0, 0, 1), (4, 4, 1), (6, 6, 1)])
        append_table_file(
            tmp_path, "tire_telemetry", readings("2024-03-10 02:00", "2024-03-10 04:00")
        )
        process_available()
        assert_same_rows(read_trips(), [(0, 4, 3), (6, 6, 1)])


def test_multi_day_trip_is_extended_at_both_ends(tmp_path, source, warehouse):
    timestamps = [
        str(datetime(2024, 3, 30) + timedelta(hours=2 * step)) for step in range(50)
    ]
    for batch_timestamps in (
        timestamps[1:10],
        timestamps[10:48],
        timestamps[48:],
        timestamps[:1],
    ):
        append_table_file(tmp_path, "tire_telemetry", readings(*batch_timestamps))
    track_trips(
        source.stream("tire_telemetry", files_per_batch=1), warehouse
    ).awaitTermination()
    trips_df = (
        warehouse.table(TRIPS)
        .read()
        .selectExpr("string(started_ts)", "string(ended_ts)", "readings")
    )
    assert_same_rows(trips_df, [(timestamps[0], timestamps[-1], 50)])


def test_stream_with_lost_checkpoint_fails_instead_of_skipping_rows(
    tmp_path, source, warehouse, monkeypatch
):
    append_table_file(tmp_path, "tire_telemetry", readings("2024-05-01"))
    ingest_readings(source.stream("tire_telemetry"), warehouse).awaitTermination()
    append_table_file(tmp_path, "tire_telemetry", readings("2024-05-02"))
    monkeypatch.setattr(
        warehouse, "checkpoint_path", lambda job: str(tmp_path / "empty-checkpoint")
    )
    with pytest.raises(Exception, match="checkpoint of ingest_readings was reset"):
        ingest_readings(source.stream("tire_telemetry"), warehouse).awaitTermination()


def test_lines_are_buffered_until_header_arrives_and_order_is_counted_once(
    tmp_path, source, warehouse
):
    def append_order_line(order_item_id: int) -> None:
        line = records(
            "order_item_id order_id quantity line_total", (order_item_id, "O", 1, 10)
        )
        append_table_file(tmp_path, "sales_order_items", line)

    append_table_file(tmp_path, "sales_orders", [])
    append_order_line(1)
    header_stream = source.stream("sales_orders")
    line_stream = source.stream("sales_order_items")
    daily_sales = warehouse.table(DAILY_STORE_SALES)
    with running(
        track_daily_sales(header_stream, line_stream, warehouse, every=TRIGGER_INTERVAL)
    ) as process_available:
        assert daily_sales.read().isEmpty()
        append_table_file(
            tmp_path,
            "sales_orders",
            records("order_id order_date", ("O", "2024-05-01")),
        )
        process_available()
        assert_same_rows(daily_sales.read(), [(date(2024, 5, 1), None, 10, 1, 1, 10.0)])
        append_order_line(2)
        process_available()
        assert_same_rows(daily_sales.read(), [(date(2024, 5, 1), None, 20, 2, 1, 20.0)])


def test_alert_requires_three_distinct_readings_within_one_week(
    tmp_path, source, warehouse
):
    for ts in ("2024-05-07 23:59:59", "2024-05-04", "2024-05-04", "2024-05-01"):
        append_table_file(tmp_path, "tire_telemetry", readings(ts))
    alert_on_low_pressure(
        source.stream("tire_telemetry", files_per_batch=1), warehouse
    ).awaitTermination()
    alerts = warehouse.table(LOW_PRESSURE_ALERTS)
    assert len(alerts.history()) == 4
    assert_same_rows(alerts.read_declared(), [(datetime(2024, 5, 1), "C", "P", 3, 20)])
