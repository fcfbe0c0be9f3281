"""Tests for repricing orders and restating sales when order line changes arrive in multiple batches."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.awkward_tables import calendar
from tests.support import assert_same_rows, append_table_file, physical_plan, records
from treadline.plans.star import Star
from treadline.sales.queries import category_revenue_for_year
from treadline.sources.schemas import SALES_ORDER_ITEMS, SALES_ORDERS
from treadline.sources.tables import Warehouse
from treadline.warehouse.queries import (
    fact_sales_store,
    monthly_sales_incremental,
    order_items_merge,
    order_totals_incremental,
    order_totals_update,
    warehouse_full_refresh,
)

CHANGE_COLUMNS = (
    "change_id changed_ts change_type order_item_id order_id product_id line_total"
)
FIRST_BATCH = records(
    CHANGE_COLUMNS,
    (1, "2024-06-02", "upsert", "moved", "gains", "P1", 30),
    (2, "2024-06-02", "delete", "gone", None, None, None),
    (3, "2024-06-02", "delete", "unknown", None, None, None),
)
SECOND_BATCH = records(
    CHANGE_COLUMNS,
    (4, "2024-06-01", "upsert", "gone", "untouched", "P1", 999),
    (5, "2024-06-01", "upsert", "unknown", "untouched", "P1", 999),
    (6, "2024-06-02", "upsert", "moved", "gains", "P1", 40),
)


@pytest.fixture
def data(tmp_path):
    tables = {
        "calendar": calendar(),
        "products": records("product_id category", ("P1", "Winter")),
        "sales_orders": records(
            "order_id order_date total",
            ("empties", "2024-01-15", 1),
            ("gains", "2024-02-15", 2),
            ("untouched", "2024-03-15", 3),
        ),
        "sales_order_items": records(
            "order_item_id order_id product_id line_total",
            ("moved", "empties", "P1", 20),
            ("gone", "empties", "P1", 5),
            ("stays", "gains", "P1", 50),
            ("other", "untouched", "P1", 70),
        ),
        "order_item_changes": FIRST_BATCH,
        **dict.fromkeys(
            (
                "customers",
                "stores",
                "tire_telemetry",
                "warranty_claims",
                "service_events",
            ),
            (),
        ),
    }
    for name, rows in tables.items():
        append_table_file(tmp_path / "data", name, rows)
    return tmp_path / "data"


def test_only_affected_orders_are_repriced(spark, tmp_path, data, stops):
    output = tmp_path / "output"
    order_totals_incremental(spark, str(data), str(output))
    append_table_file(data, "order_item_changes", SECOND_BATCH)
    with stops.at(output / "sales_orders"):
        order_totals_incremental(spark, str(data), str(output))
    for _ in range(2):
        affected_df = order_totals_incremental(spark, str(data), str(output)).select(
            "order_id", "line_count", "total"
        )
        assert_same_rows(
            affected_df, [("empties", 0, 1), ("gains", 2, Decimal("101.48"))]
        )

    warehouse = Warehouse(spark, str(output))
    assert warehouse["sales_orders"].where("order_id = 'untouched'").first().total == 3
    for schema in (SALES_ORDERS, SALES_ORDER_ITEMS):
        assert [commit.kind for commit in warehouse.table(schema).history()] == [
            "load",
            "upsert",
            "upsert",
        ]

    fully_repriced_df = order_totals_update(spark, str(data), str(output)).where(
        "order_id != 'untouched'"
    )
    assert_same_rows(
        fully_repriced_df.select("order_id", "total"), affected_df.drop("line_count")
    )


def test_monthly_sales_are_rebuilt_after_full_refresh(spark, tmp_path, data):
    output = str(tmp_path / "output")

    def restate_monthly_sales():
        return monthly_sales_incremental(spark, str(data), output).select(
            "month", "revenue_before", "revenue_after"
        )

    assert_same_rows(restate_monthly_sales(), [(1, 25, 0), (2, 50, 80), (3, 70, 70)])
    late_line = records(
        "order_item_id order_id product_id line_total", ("late", "untouched", "P1", 5)
    )
    append_table_file(data, "sales_order_items", late_line)
    warehouse_full_refresh(spark, str(data), output)
    assert_same_rows(restate_monthly_sales(), [(1, 25, 0), (2, 50, 80), (3, 75, 75)])


def test_orphan_line_is_included_after_late_order_header_arrives(spark, tmp_path, data):
    output = str(tmp_path / "output")

    def compute_march_revenue_and_late_total():
        march_df = monthly_sales_incremental(spark, str(data), output).where(
            "month = 3"
        )
        late_order_df = order_totals_incremental(spark, str(data), output).where(
            "order_id = 'late'"
        )
        return march_df.first().revenue_after, [
            row.total for row in late_order_df.collect()
        ]

    append_table_file(
        data,
        "order_item_changes",
        records(CHANGE_COLUMNS, (7, "2024-06-03", "upsert", "new", "late", "P1", 100)),
    )
    assert compute_march_revenue_and_late_total() == (70, [])
    append_table_file(
        data, "sales_orders", records("order_id order_date", ("late", "2024-03-20"))
    )
    assert compute_march_revenue_and_late_total() == (170, [Decimal("111.64")])


def test_updating_previously_excluded_line_does_not_subtract_old_amount(
    spark, tmp_path, data
):
    output = str(tmp_path / "output")
    old_line = records(
        "order_item_id order_id product_id line_total", ("old", "empties", "P1", 20)
    )
    append_table_file(data, "sales_order_items", old_line)
    append_table_file(
        data,
        "order_item_changes",
        records(CHANGE_COLUMNS, (7, "2024-06-03", "upsert", "new", "late", "P1", 100)),
    )
    assert (
        monthly_sales_incremental(spark, str(data), output)
        .where("month = 1")
        .first()
        .revenue_after
        == 20
    )
    append_table_file(
        data, "sales_orders", records("order_id order_date", ("late", "2024-01-20"))
    )
    append_table_file(
        data,
        "order_item_changes",
        records(CHANGE_COLUMNS, (8, "2024-06-04", "upsert", "new", "late", "P1", 10)),
    )
    assert (
        monthly_sales_incremental(spark, str(data), output)
        .where("month = 1")
        .first()
        .revenue_after
        == 30
    )


def test_reports_use_materialized_sales_fact_only_when_up_to_date(
    spark, tmp_path, data
):
    output = str(tmp_path / "output")
    warehouse_full_refresh(spark, str(data), output)
    fact_sales_store(spark, str(data), output, by_day=True)
    report_df = category_revenue_for_year(spark, output).select(
        "month", "sales_revenue"
    )
    assert "order_id" not in physical_plan(report_df)
    assert "PartitionFilters: [isnotnull(order_date" in physical_plan(report_df)
    assert_same_rows(report_df, [(1, 25), (2, 50), (3, 70)])
    star = Star.at(spark, output)
    assert star.over(sales_orders=star["sales_orders"].limit(0))["fact_sales"].isEmpty()

    order_items_merge(spark, str(data), output)
    assert_same_rows(
        category_revenue_for_year(spark, output).select("month", "sales_revenue"),
        [(2, 80), (3, 70)],
    )
