"""Tests that identical rows are deduplicated without an extra shuffle or partition skew."""

from __future__ import annotations

import pytest

from tests.support import (
    PLAIN_SHUFFLE_CONF,
    assert_same_rows,
    append_table_file,
    make_dataframe,
    max_task_share,
    physical_plan,
    plans_of_writes,
    records,
    settings,
    write_tables,
)
from treadline.operators.copies import (
    deduplicate_for_join,
    deduplicate_by_range,
    deduplicate_hot_keys,
)
from treadline.session import get_shuffle_parallelism
from treadline.sources.schemas import CORE_TABLES
from treadline.sources.tables import Tables, Warehouse
from treadline.streaming.batches import start_stream
from treadline.streaming.readings import ingest_readings
from treadline.warehouse.load import conform_core_tables, load_tables
from treadline.warehouse.queries import warehouse_end_to_end

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_PARTITION_CONF = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}


def test_load_deduplicates_partitioned_tables_without_extra_shuffle(spark, small_dir):
    with settings(spark, NO_BROADCAST_CONF), plans_of_writes() as plans:
        warehouse_end_to_end(spark, small_dir, view_prefix="planned_")
    # Orders need one shuffle for each side of the join with order lines, plus one for the write.
    for table, shuffles in {
        "tire_telemetry": 1,
        "sales_order_items": 1,
        "customers": 1,
        "sales_orders": 3,
    }.items():
        [plan] = [plan for path, plan in plans.items() if f"/{table}/" in path]
        assert plan.count("Exchange") == plan.count("Sort [") == shuffles, plan


@pytest.mark.parametrize("by_day", [False, True])
def test_deduplicating_during_or_before_load_writes_same_rows_and_partitions(
    spark, tmp_path, by_day
):
    def make_dated_rows(columns: str) -> list[dict]:
        return records(
            columns,
            *[("", None), ("A", "2024-03-10"), ("a", "2024-03-10")] * 2,
            ("a ", "2024-04-01"),
        )

    lines = [("L1", "A", 10), ("L2", "A", 10), ("L3", None, 5), ("L4", "", None)]
    tables = {
        "customers": [],
        "tire_telemetry": make_dated_rows("telemetry_id reading_ts"),
        "service_events": make_dated_rows("service_id service_date"),
        "sales_orders": make_dated_rows("order_id order_date"),
        "sales_order_items": records("order_item_id order_id line_total", *lines * 3),
    }
    source = Tables(spark, write_tables(tmp_path, **tables))
    warehouse = Warehouse(spark, by_day=by_day)
    reference_warehouse = Warehouse(spark, by_day=by_day)
    load_tables(
        warehouse,
        conform_core_tables(source, tables, keep_copies=True),
        fold_copies=True,
    )
    load_tables(reference_warehouse, conform_core_tables(source, tables))
    for name in tables:
        actual = warehouse.table(CORE_TABLES[name])
        expected = reference_warehouse.table(CORE_TABLES[name])
        assert_same_rows(actual.read(), expected.read())
        assert actual.latest().partitions.keys() == expected.latest().partitions.keys()
        assert len(actual.read().inputFiles()) == len(expected.read().inputFiles())


@pytest.mark.parametrize(
    ("table", "time"),
    [("tire_telemetry", "reading_ts"), ("sales_orders", "order_date")],
)
@pytest.mark.parametrize(
    ("rows", "problem"),
    [
        ([(None, None)], "a row with a null"),
        ([("K", None), ("K", None), ("K", "2024-03-10")], "with the key K"),
    ],
)
def test_deduplicating_during_load_still_rejects_null_and_conflicting_keys(
    spark, tmp_path, table, time, rows, problem
):
    data_dir = write_tables(
        tmp_path, **{table: records(f"{CORE_TABLES[table].key[0]} {time}", *rows)}
    )
    tables = conform_core_tables(
        Tables(spark, data_dir), [table, "sales_order_items"], keep_copies=True
    )
    warehouse = Warehouse(spark)
    with pytest.raises(Exception, match=problem):
        load_tables(warehouse, tables, fold_copies=True)
    assert not any(map(warehouse.holds, tables))


@pytest.mark.parametrize(
    "rows", [[], [(None, None), (None, ""), ("T", None), ("T", "x"), ("T", "X")] * 2]
)
def test_deduplication_is_null_safe_and_keeps_distinct_rows(spark, rows):
    readings_df = make_dataframe(
        spark, "tire_telemetry", records("telemetry_id location", *rows)
    )
    key = ["telemetry_id"]
    assert_same_rows(
        deduplicate_by_range(readings_df, ["reading_ts"], key), readings_df.distinct()
    )
    assert_same_rows(deduplicate_for_join(readings_df, key), readings_df.distinct())


def test_duplicate_rows_and_shared_timestamps_do_not_cause_skew(spark):
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS id", "if(id % 3 = 2, id, 0) AS at"
    )
    deduplicated_df, input_count = deduplicate_hot_keys(df, ["id"])
    assert input_count == 90_000 and deduplicated_df.where("id = 0").count() == 1
    with settings(spark, PLAIN_SHUFFLE_CONF | SMALL_PARTITION_CONF):
        for result in (
            deduplicate_by_range(df, ["at"], ["id"]),
            deduplicate_for_join(df, ["id"]),
        ):
            assert "HashAggregate" in physical_plan(result).rpartition("Exchange")[2]
            assert_same_rows(result, df.distinct())
            assert max_task_share(result) < 0.1


def test_stream_loads_empty_table_with_one_shuffle_and_deduplicates_readings(
    spark, tmp_path
):
    initial_rows = records(
        "telemetry_id reading_ts",
        (None, None),
        ("", None),
        ("T1", "2024-03-10 02:30:00"),
    )
    new_rows = records(
        "telemetry_id reading_ts", ("T2", "2024-03-10 02:30:00"), ("T3", None)
    )
    source = Tables(spark, str(tmp_path))
    warehouse = Warehouse(spark)

    def ingest(rows: list[dict]) -> list[str]:
        append_table_file(tmp_path, "tire_telemetry", rows * 2)
        with plans_of_writes() as plans:
            ingest_readings(
                source.stream("tire_telemetry"), warehouse
            ).awaitTermination()
        assert_same_rows(
            warehouse["tire_telemetry"], make_dataframe(spark, "tire_telemetry", rows)
        )
        return list(plans.values())

    ingest([])
    [plan] = ingest(initial_rows)
    ingest(initial_rows + new_rows)
    assert plan.count("Exchange") == 1, plan


def test_large_micro_batch_is_range_partitioned_with_stream_partition_count(
    spark, tmp_path
):
    append_table_file(
        tmp_path, "tire_telemetry", [{"telemetry_id": number} for number in range(5000)]
    )
    partition_counts = []

    def record_partition_count(batch_df, batch_marker) -> None:
        partition_counts.append(
            deduplicate_by_range(
                batch_df, ["reading_ts"], ["telemetry_id"]
            ).rdd.getNumPartitions()
        )

    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}):
        stream = Tables(spark, str(tmp_path)).stream("tire_telemetry")
        start_stream(
            stream, Warehouse(spark), "large", record_partition_count, None
        ).awaitTermination()
    assert partition_counts[0] >= 8 * get_shuffle_parallelism(spark)
