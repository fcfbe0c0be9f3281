"""Tests for the generated demo tables against hand-calculated values."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from tests.support import assert_same_rows, collect_tuples
from treadline.quality.audits import (
    audit_foreign_keys,
    audit_order_lines,
    audit_order_totals,
)
from treadline.sources.tables import Warehouse
from treadline.warehouse.calendar_days import build_calendar
from treadline.warehouse.demo_data import DemoDataGenerator, Volumes
from treadline.warehouse.load import count_rows, load_tables
from treadline.warehouse.order_lines import build_order_items


@pytest.fixture(scope="module")
def calendar(spark):
    return build_calendar(spark, date(2024, 12, 31))


@pytest.fixture(scope="module")
def demo(spark, calendar) -> Warehouse:
    warehouse = Warehouse(spark)
    load_tables(warehouse, DemoDataGenerator(calendar).tables())
    return warehouse


def test_default_row_counts(demo):
    assert collect_tuples(count_rows(demo)) == [
        ("calendar", 1_097),
        ("customers", 3_000),
        ("products", 40),
        ("sales_order_items", 206_075),
        ("sales_orders", 60_000),
        ("service_events", 20_000),
        ("stores", 120),
        ("tire_telemetry", 200_000),
        ("warranty_claims", 4_000),
    ]


# The contact details are synthetic values from the generator.
FIRST_ROWS = {
    "products": "PRD-0001,SKU-00001,Model 001,Performance,201/36R16,V,141.00,2022-01-02",
    "customers": "CUST-000001,First1,Last1,cust-000001@example.com,555-1001,Bronze,Fleet,10001,TX,US,2024-12-30",
    "stores": "STR-0001,Store 1,Dealer,Midwest,IL,US,2020-01-02",
    "tire_telemetry": (
        "TEL-000000001,CUST-000002,PRD-0002,2021-12-31 01:00:00,11,16.00,-9.00,Wet,11.80,33.30,front_right"
    ),
    "service_events": "SVC-00000001,CUST-000002,PRD-0002,2022-01-01,Balance,STR-0002,None",
    "warranty_claims": "CLM-00000001,CUST-000002,PRD-0002,2022-01-01,Puncture,Denied,51.00",
}


@pytest.mark.parametrize("table", FIRST_ROWS)
def test_first_rows(demo, table):
    [first_row] = collect_tuples(demo[table].orderBy(1).limit(1))
    assert ",".join(map(str, first_row)) == FIRST_ROWS[table]


@pytest.mark.parametrize(
    ("table", "column", "expected"),
    [
        ("customers", "loyalty_tier", {"Gold": 600, "Silver": 800, "Bronze": 1_600}),
        (
            "sales_orders",
            "status",
            {"Completed": 58_261, "Cancelled": 1_121, "Refunded": 618},
        ),
        ("sales_orders", "shipping", {Decimal("9.99"): 58_879, 0: 1_121}),
        (
            "warranty_claims",
            "resolution",
            {"Approved": 1_600, "Denied": 1_600, "Partial credit": 800},
        ),
    ],
)
def test_distributions(demo, table, column, expected):
    assert dict(collect_tuples(demo[table].groupBy(column).count())) == expected


def test_some_claims_have_half_or_zero_reimbursement(demo):
    reimbursements = dict(
        collect_tuples(demo["warranty_claims"].select("claim_id", "reimbursed_amount"))
    )
    assert [reimbursements[f"CLM-{number:08d}"] for number in (7, 11, 77)] == [
        0,
        Decimal("30.50"),
        0,
    ]
    assert list(reimbursements.values()).count(0) == 571


def test_demo_data_passes_quality_audits(demo):
    assert audit_foreign_keys(demo).where("null_rows + orphan_rows > 0").count() == 0
    for audit in (audit_order_lines, audit_order_totals):
        assert audit(demo["sales_orders"], demo["sales_order_items"]).isEmpty()


def test_line_ids_have_no_gaps(demo):
    id_stats_df = demo["sales_order_items"].agg(
        F.max("order_item_id"), count_distinct("order_item_id")
    )
    assert collect_tuples(id_stats_df) == [("ITM-0000206075", 206_075)]


def test_generated_lines_match_lines_built_from_repartitioned_orders(calendar):
    generator = DemoDataGenerator(calendar, Volumes(sales_orders=11_000))
    assert_same_rows(
        generator.build_order_items(),
        build_order_items(generator.build_orders().repartition(13)),
    )


def test_id_width_grows_with_row_count(calendar):
    generator = DemoDataGenerator(calendar, Volumes(stores=12_000, service_events=1))
    assert collect_tuples(
        generator.build_stores().agg(F.min("store_id"), F.max("store_id"))
    ) == [("STR-00001", "STR-12000")]
    assert generator.build_service_events().first().store_id == "STR-00002"


def test_rejects_empty_calendar(calendar):
    with pytest.raises(ValueError, match="calendar"):
        DemoDataGenerator(calendar.limit(0))
