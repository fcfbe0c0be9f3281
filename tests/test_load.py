"""Tests for validating, loading and reloading the core tables, and for the calendar dimension."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.errors import PySparkException

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_dataframe,
    physical_plan,
    records,
    collect_tuples,
    write_tables,
)
from treadline.sales.queries import category_revenue_for_year
from treadline.sources.schemas import CALENDAR, CORE_TABLES, STORES
from treadline.sources.tables import Tables, Warehouse
from treadline.telemetry.queries import tread_life_forecast
from treadline.warehouse import load
from treadline.warehouse.calendar_days import build_calendar
from treadline.warehouse.load import conform_table, conform_core_tables, load_tables
from treadline.warehouse.queries import (
    calendar_extend,
    warehouse_end_to_end,
    warehouse_full_refresh,
)


def test_conform_table_reorders_casts_and_defaults_only_missing_columns(spark):
    source_df = spark.sql(
        """SELECT '2020-01-02' AS open_date, 7 AS STORE_ID, 'x' AS extra,
                  NULL AS store_name, NULL AS store_type, NULL AS region, NULL AS state, NULL AS country"""
    )
    assert conform_table(source_df, STORES).dtypes == list(STORES.types.items())
    assert collect_tuples(conform_table(source_df, STORES)) == [
        ("7", None, None, None, None, None, date(2020, 1, 2))
    ]
    assert conform_table(source_df.drop("country"), STORES).first().country == "US"
    with pytest.raises(ValueError, match="region"):
        conform_table(source_df.drop("region"), STORES)


def test_conform_table_by_position(spark):
    source_df = spark.sql(
        "VALUES (1, 'Main', 'Dealer', 'West', 'CA', 'US', '2020-01-02')"
    )
    assert conform_table(source_df, STORES, by_position=True).first().region == "West"


@pytest.mark.parametrize(
    ("rows", "problem"),
    [
        ([(None, "x")], "null store_id"),
        ([("S1", "x"), ("S1", "x"), ("S1", None)], "differing rows with the key S1"),
    ],
)
def test_load_reports_null_and_conflicting_keys(spark, rows, problem):
    stores = make_dataframe(spark, "stores", records("store_id region", *rows))
    with pytest.raises((PySparkException, ValueError), match=problem):
        load_tables(
            Warehouse(spark), {"stores": conform_table(stores, STORES).distinct()}
        )


def test_deduplication_uses_single_hash_aggregation(spark, tmp_path):
    rows = records(
        "telemetry_id location",
        *[("", None), ("T1", "front_left")] * 3,
        ("T2", "front_left"),
    )
    deduplicated_df = conform_core_tables(
        Tables(spark, write_tables(tmp_path, tire_telemetry=rows))
    )["tire_telemetry"]
    plan = physical_plan(deduplicated_df)
    assert plan.count("Exchange") == 1 and "Sort" not in plan
    assert_same_rows(
        deduplicated_df, make_dataframe(spark, "tire_telemetry", rows).distinct()
    )


def test_load_commits_no_tables_on_concurrent_write_conflict(
    spark, tmp_path, empty_dir, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    original_check = load.check_unique_keys

    def check_with_concurrent_write(df, schema):
        original_check(df, schema)
        if schema.name == "service_events":
            warehouse.table(schema).insert_missing(
                make_dataframe(spark, schema.name, [{"service_id": "V1"}])
            )

    monkeypatch.setattr(load, "check_unique_keys", check_with_concurrent_write)
    with pytest.raises(RuntimeError, match="another writer"):
        warehouse_full_refresh(spark, empty_dir, warehouse.root)
    assert [name for name in CORE_TABLES if warehouse.holds(name)] == ["service_events"]


def test_load_commits_no_tables_when_one_fails_validation(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        stores=records("store_id region", ("S1", "West"), ("S1", "South")),
    )
    with pytest.raises(Exception, match="differing rows"):
        warehouse_full_refresh(spark, data_dir, str(tmp_path / "output"))
    warehouse = Warehouse(spark, str(tmp_path / "output"))
    assert not any(warehouse.table(schema).exists() for schema in CORE_TABLES.values())


def test_interrupted_load_is_overwritten_by_next_load(
    spark, tmp_path, stops, small_dir, awkward_dir
):
    with stops.at(tmp_path / "sales_orders"):
        warehouse_end_to_end(
            spark, awkward_dir, str(tmp_path), view_prefix="restarted_"
        )
    result = warehouse_end_to_end(
        spark, small_dir, str(tmp_path), view_prefix="restarted_"
    )
    assert_matches_sql(result, warehouse_end_to_end, small_dir)
    view_totals = spark.sql(
        "SELECT year, status, sum(line_total) FROM restarted_sales_model GROUP BY ALL"
    )
    assert_same_rows(view_totals, result.select("year", "status", "sales_revenue"))
    expected_counts = [
        (name, Tables(spark, small_dir)[name].distinct().count())
        for name in CORE_TABLES
    ]
    assert_same_rows(spark.table("restarted_core_row_counts"), expected_counts)


def test_calendar_spans_three_years_and_weeks_start_on_monday(spark):
    days = collect_tuples(build_calendar(spark, date(2024, 12, 31)))
    assert len(days) == 1097
    assert days[:4] == [
        (date(2021, 12, 31), 2021, 4, 12, "Dec", 31, 5, "Fri", False),
        (date(2022, 1, 1), 2022, 1, 1, "Jan", 1, 6, "Sat", True),
        (date(2022, 1, 2), 2022, 1, 1, "Jan", 2, 7, "Sun", True),
        (date(2022, 1, 3), 2022, 1, 1, "Jan", 3, 1, "Mon", False),
    ]


def test_calendar_extend_is_idempotent(spark, tmp_path, small_dir):
    added_count = calendar_extend(spark, small_dir, str(tmp_path)).count()
    assert added_count and calendar_extend(spark, small_dir, str(tmp_path)).isEmpty()
    calendar = Warehouse(spark, str(tmp_path)).table(CALENDAR)
    days = [row[0] for row in collect_tuples(calendar.read())]
    assert len(set(days)) == len(days) == (max(days) - min(days)).days + 1
    assert [commit.kind for commit in calendar.history()] == ["load", "append"]
