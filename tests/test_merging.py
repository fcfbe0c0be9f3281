"""Tests that merge lookups read only the required target columns. Customer records are synthetic."""

from __future__ import annotations

import json
import re

from tests.support import (
    PLAIN_SHUFFLE_CONF,
    assert_same_rows,
    make_dataframe,
    plans_of_writes,
    records,
    settings,
)
from treadline.sources.schemas import CUSTOMERS, SALES_ORDER_ITEMS
from treadline.sources.tables import Warehouse
from treadline.warehouse.feeds import merge_customer_feed
from treadline.warehouse.line_changes import merge_line_changes

UNTRUNCATED_PLAN_CONF = {
    **PLAIN_SHUFFLE_CONF,
    "spark.sql.maxMetadataStringLength": "2000",
}
NOON = "2024-05-01 12:00:00"


def get_scanned_columns(plans: dict[str, str], table_name: str) -> set[str]:
    """Return the columns read by the first scan of the table in the captured write plans."""
    scan = re.search(
        rf"FileScan parquet \[(.*?)\] .*/{table_name}/write=", "\n".join(plans.values())
    )
    return set(re.findall(r"(\w+)#", scan[1]))


def test_customer_merge_prunes_attribute_columns_and_matches_all_null_rows(spark):
    def make_feed(*changes: tuple):
        rows = [
            (feed_id, NOON, json.dumps({"customer_id": key, "segment": segment}))
            for feed_id, key, segment in changes
        ]
        return make_dataframe(
            spark, "customer_feed", records("feed_id changed_ts payload", *rows * 2)
        )

    warehouse = Warehouse(spark)
    customers = warehouse.table(CUSTOMERS)
    customers.replace(
        make_dataframe(
            spark, "customers", [{"customer_id": "blank"}, {"customer_id": None}]
        )
    )
    with settings(spark, UNTRUNCATED_PLAN_CONF), plans_of_writes() as plans:
        merge_customer_feed(
            warehouse,
            make_feed((2, "blank", "Fleet"), (3, "new", "Fleet"), (4, None, "Fleet")),
        )
    merge_customer_feed(warehouse, make_feed((1, "blank", "Retail"), (5, "new", None)))
    merge_customer_feed(warehouse, make_feed())
    assert_same_rows(
        customers.read().select("customer_id", "segment", "action"),
        [("blank", "Fleet", "updated"), ("new", None, "inserted"), (None, None, None)],
    )
    assert get_scanned_columns(plans, "customers") & set(CUSTOMERS.columns) == {
        "customer_id"
    }


def test_line_merge_prunes_quantity_and_price_and_preserves_original_values(spark):
    def make_changes(*rows: tuple):
        updates = [(NOON, "update", *row) for row in rows * 2]
        columns = "changed_ts change_type change_id order_item_id order_id"
        return make_dataframe(spark, "order_item_changes", records(columns, *updates))

    lines = Warehouse(spark).table(SALES_ORDER_ITEMS)
    initial_rows = records(
        "order_item_id order_id quantity",
        ("blank", None, None),
        (None, "O1", 2),
        ("kept", "O1", 4),
    )
    lines.replace(make_dataframe(spark, "sales_order_items", initial_rows))
    with settings(spark, UNTRUNCATED_PLAN_CONF), plans_of_writes() as plans:
        merge_line_changes(
            lines, make_changes((2, "blank", "O2"), (3, None, "O2"), (4, "new", "O2"))
        )
    merge_line_changes(
        lines, make_changes((1, "blank", "O3"), (5, None, "O3"), (6, "new", "O3"))
    )
    assert_same_rows(
        lines.read().selectExpr(
            "order_item_id",
            "order_id",
            "quantity",
            "original IS NULL",
            "original.order_id",
        ),
        [
            ("blank", "O2", None, False, None),
            # A line with a null ID is overwritten but treated as an insert.
            (None, "O3", None, True, None),
            ("new", "O3", None, True, None),
            ("kept", "O1", 4, True, None),
        ],
    )
    assert get_scanned_columns(plans, "sales_order_items").isdisjoint(
        {"quantity", "unit_price"}
    )
