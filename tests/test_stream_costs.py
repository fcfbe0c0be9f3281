"""Tests that a micro-batch reads and rewrites only the affected partitions, regardless of history size."""

from __future__ import annotations

import random
from pathlib import Path

import pytest

from tests.support import (
    assert_matches_sql,
    append_table_file,
    physical_plan,
    records,
    running_ahead,
    settings,
)
from treadline.catalog import jobs
from treadline.session import get_shuffle_parallelism
from treadline.sources.schemas import DECLARED_TABLES, SALES_ORDERS
from treadline.sources.tables import Tables, Warehouse
from treadline.streaming.batches import start_stream
from treadline.streaming.orders import track_daily_sales, track_order_totals
from treadline.streaming.readings import alert_on_low_pressure, ingest_readings
from treadline.streaming.trips import track_trips

BATCHES, RESENT = 40, 3

# Job name -> (function that starts the stream, streaming source tables, whether to partition by day).
STREAMS = {
    "stream_telemetry_ingest": (ingest_readings, ["tire_telemetry"], True),
    "stream_low_pressure_windows": (alert_on_low_pressure, ["tire_telemetry"], False),
    "stream_driving_sessions": (track_trips, ["tire_telemetry"], True),
    "stream_daily_store_sales": (
        track_daily_sales,
        ["sales_orders", "sales_order_items"],
        False,
    ),
    "stream_order_totals": (track_order_totals, ["sales_order_items"], False),
}


def batch(number: int) -> dict[str, list[dict]]:
    """Build three low-pressure readings and a single-line order, in a month and ID range unique to the batch."""
    day = f"{2021 + number // 12}-{number % 12 + 1:02d}-15"
    order_id = f"O{number:04d}000001"
    readings = [
        (f"T{number:04d}{hour}", "C", "P", f"{day} 0{hour}:00:00", 20)
        for hour in range(3)
    ]
    return {
        "tire_telemetry": records(
            "telemetry_id customer_id product_id reading_ts tire_pressure_psi",
            *readings,
        ),
        "sales_orders": records("order_id order_date", (order_id, day)),
        "sales_order_items": records(
            "order_item_id order_id line_total", (f"L{number}", order_id, 10)
        ),
    }


def last_batch() -> dict[str, list[dict]]:
    """Build the final batch, adding a duplicate reading, a reading from a reset clock and a late order line."""
    rows = batch(BATCHES - 1)
    earlier_batch = batch(RESENT)
    duplicate = earlier_batch["tire_telemetry"][0]
    rows["tire_telemetry"] += [
        duplicate,
        {**duplicate, "telemetry_id": "T9999", "reading_ts": "2000-01-01 00:00:00"},
    ]
    rows["sales_order_items"] += [
        {**earlier_batch["sales_order_items"][0], "order_item_id": "late"}
    ]
    return rows


def concerns_other_batches(file: Path) -> bool:
    """Return whether a data file holds only months or orders that the final batch does not affect."""
    affected_prefixes = (
        "2021-04-",
        "2024-04-",
        "2000-01-",
        "1999-12-",
        f"O{RESENT:04d}",
        f"O{BATCHES - 1:04d}",
    )
    return not any(
        prefix in file.parent.name or prefix.encode() in file.read_bytes()
        for prefix in affected_prefixes
    )


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    def check_partition_pruning(job_name: str) -> None:
        start_query, source_tables, by_day = STREAMS[job_name]
        data_dir = tmp_path_factory.mktemp(f"{job_name}-data")
        output_dir = tmp_path_factory.mktemp(f"{job_name}-output")
        source = Tables(spark, str(data_dir))
        warehouse = Warehouse(spark, str(output_dir), by_day)
        for table in DECLARED_TABLES.keys() - source_tables:
            append_table_file(
                data_dir,
                table,
                [
                    row
                    for number in range(BATCHES)
                    for row in batch(number).get(table, [])
                ],
            )
        if start_query is track_order_totals:
            warehouse.seeded(SALES_ORDERS, source)

        def run_batches(*batches: dict[str, list[dict]]) -> set[Path]:
            for rows in batches:
                for table in source_tables:
                    append_table_file(data_dir, table, rows[table])
            start_query(
                *[source.stream(table, files_per_batch=1) for table in source_tables],
                warehouse,
            ).awaitTermination()
            return set(output_dir.glob("*/write=*/*/*.parquet"))

        existing_files = run_batches(*map(batch, range(BATCHES - 1)))
        # Corrupt the unaffected files while the final batch runs, so that reading any of them fails.
        unaffected_files = {
            file: file.read_bytes()
            for file in existing_files
            if concerns_other_batches(file)
        }
        for file in unaffected_files:
            file.write_bytes(b"unreadable")
        new_files = run_batches(last_batch()) - existing_files
        for file, content in unaffected_files.items():
            file.write_bytes(content)

        assert (
            len(unaffected_files) >= BATCHES - 2
            and new_files
            and not any(map(concerns_other_batches, new_files))
        )
        assert_matches_sql(
            jobs()[job_name](spark, str(data_dir), str(output_dir)),
            jobs()[job_name],
            str(data_dir),
        )

    with running_ahead(request, check_partition_pruning) as started_checks:
        yield started_checks


def test_large_batch_is_partitioned_by_size_regardless_of_core_count(spark, tmp_path):
    rng, batch_stats = random.Random(0), []
    # Fill the location column with random bytes so that a small number of readings produces a 40 MB file.
    readings = [
        (telemetry_id, rng.randbytes(10_000).hex()) for telemetry_id in range(2000)
    ]
    append_table_file(
        tmp_path, "tire_telemetry", records("telemetry_id location", *readings)
    )

    def record_batch_stats(batch_df, marker) -> None:
        batch_stats.append(
            (
                batch_df.rdd.getNumPartitions(),
                batch_df.count(),
                physical_plan(batch_df.distinct()),
            )
        )

    with settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        stream = Tables(spark, str(tmp_path)).stream("tire_telemetry")
        start_stream(
            stream, Warehouse(spark), "large", record_batch_stats, None
        ).awaitTermination()
    [(partition_count, row_count, plan)] = batch_stats
    assert partition_count >= 3 and row_count == len(readings)
    assert f", {8 * get_shuffle_parallelism(spark)}), ENSURE_REQUIREMENTS" in plan
    assert (
        spark.conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
        )
        is None
    )
