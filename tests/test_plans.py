"""Physical plan checks for behavior at scales too large to test: file scans, shuffle counts and skew handling."""

from __future__ import annotations

import re

import pytest

from tests.support import make_dataframe, physical_plan, records, settings
from treadline.catalog import jobs
from treadline.plans.sales_model import SALES_MODEL
from treadline.plans.star import Star
from treadline.sales import revenue
from treadline.sources.schemas import SALES_ORDER_ITEMS, SALES_ORDERS, TableSchema
from treadline.warranty.evidence import attach_sensor_evidence

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def plan_of(spark, small_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield lambda job_name: physical_plan(jobs()[job_name](spark, small_dir))


def find_table_scan(plan: str, table_name: str) -> str:
    [scan] = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table_name}.parquet" in line
    ]
    return scan


@pytest.mark.parametrize(
    ("job", "table", "columns"),
    [
        (
            "monthly_sales_by_category",
            "sales_order_items",
            "order_id product_id line_total",
        ),
        ("monthly_sales_by_category", "sales_orders", "order_id order_date"),
        ("claim_rate_by_model", "warranty_claims", "product_id"),
        (
            "tread_wear_trend",
            "tire_telemetry",
            "product_id reading_ts tread_depth_32nds",
        ),
        (
            "pressure_claim_correlation",
            "tire_telemetry",
            "customer_id product_id tire_pressure_psi",
        ),
        (
            "service_intervals",
            "service_events",
            "customer_id product_id service_date service_type",
        ),
        ("claim_to_purchase", "sales_order_items", "order_id product_id"),
    ],
)
def test_table_is_scanned_once_with_column_pruning(plan_of, job, table, columns):
    read_schema = find_table_scan(plan_of(job), table).partition("ReadSchema: ")[2]
    assert re.findall(r"(\w+):", read_schema) == columns.split()


@pytest.mark.parametrize(
    ("job", "table", "condition"),
    [
        (
            "category_revenue_for_year",
            "sales_orders",
            "GreaterThanOrEqual(order_date,2024-01-01)",
        ),
        ("filtered_metrics_by_alias", "sales_orders", "EqualTo(status,Completed)"),
        ("wheel_wear_imbalance", "service_events", "EqualTo(service_type,Rotation)"),
    ],
)
def test_filters_are_pushed_down(plan_of, job, table, condition):
    assert condition in find_table_scan(plan_of(job), table)


def test_year_filter_is_pushed_down_before_store_revenue_is_materialized(
    plan_of, monkeypatch
):
    materialized_plans = []
    monkeypatch.setattr(
        revenue,
        "materialize",
        lambda df: materialized_plans.append(physical_plan(df)) or df,
    )
    plan_of("revenue_contribution")
    assert "LessThanOrEqual(order_date,2024-12-31)" in find_table_scan(
        materialized_plans[0], "sales_orders"
    )


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        ("fact_telemetry", 0),
        ("fact_sales", 2),
        ("order_line_audit", 2),
        ("wheel_wear_imbalance", 2),
    ],
)
def test_each_large_input_is_shuffled_at_most_once(spark, plan_of, job, shuffles):
    with settings(spark, NO_BROADCAST_CONF):
        assert plan_of(job).count("Exchange") == shuffles


@pytest.mark.parametrize(
    "job",
    ["sales_star_join", "customer_overview", "product_scorecard", "foreign_key_audit"],
)
def test_joins_respect_auto_broadcast_threshold(spark, plan_of, job):
    with settings(spark, NO_BROADCAST_CONF):
        assert "Broadcast" not in plan_of(job)


@pytest.mark.parametrize(
    "job", ["star_schema_publish", "customer_overview", "order_discount_allocation"]
)
def test_order_lines_and_headers_use_sort_merge_join_even_for_small_files(plan_of, job):
    joins = re.findall(r"(\w+Join)\S* \[order_id#", plan_of(job))
    assert set(joins) == {"SortMergeJoin"}


def test_store_ranking_and_model_pairing_avoid_single_partition(
    spark, sample_dir, plan_of
):
    assert not re.search(
        "Window|SinglePartition|collect_list", plan_of("approx_model_buyer_overlap")
    )
    # Unpartitioned windows only process one summary row per slice of stores, or the few region rows.
    plan = physical_plan(
        jobs()["revenue_contribution"](spark, sample_dir).select("store_rank")
    )
    windows = [line for line in plan.splitlines() if "Window [sum(count" in line]
    assert windows and all("windowspecdefinition(_slice" in line for line in windows)


def test_heavily_duplicated_reading_is_deduplicated_before_shuffle(spark):
    readings = spark.range(30_000, numPartitions=8).selectExpr(
        "string(if(id % 3 = 0, 0, id)) AS telemetry_id",
        "'C' AS customer_id",
        "string(id % 1) AS product_id",
        "TIMESTAMP_NTZ '2024-05-01' AS reading_ts",
        "30.0 AS tire_pressure_psi",
        "8.0 AS tread_depth_32nds",
    )
    claims = records(
        "claim_id customer_id product_id claim_date", (1, "C", 0, "2024-06-01")
    )
    with settings(spark, NO_BROADCAST_CONF):
        evidence = attach_sensor_evidence(
            make_dataframe(spark, "warranty_claims", claims), readings
        )
        first_stage = (
            physical_plan(evidence)
            .partition("Range (0, 30000")[0]
            .rpartition("Exchange")[2]
        )
        assert (
            "HashAggregate" in first_stage
            and "telemetry_id" in first_stage.splitlines()[0]
        )
        assert evidence.first().readings == 20_001


def test_skew_join_splits_large_order_even_when_partitioning_is_reusable(spark):
    def make_table(schema: TableSchema, num_rows: int, **column_exprs: str):
        exprs = [
            f"CAST({column_exprs.get(name, 'NULL')} AS {dtype}) AS {name}"
            for name, dtype in schema.types.items()
        ]
        return spark.range(num_rows, numPartitions=8).selectExpr(*exprs)

    lines = make_table(
        SALES_ORDER_ITEMS,
        40_000,
        order_id="if(id % 10 = 0, id, 0)",
        product_id="id % 997",
        quantity="id",
    )
    star = Star(
        {
            "sales_order_items": lines,
            "sales_orders": make_table(SALES_ORDERS, 40_000, order_id="id"),
        }
    )
    with settings(spark, NO_BROADCAST_CONF | LOW_SKEW_THRESHOLD_CONF):
        result = SALES_MODEL.query(
            star, ["orders_count", "quantity_sold"], by=["product_id"]
        )
        assert sum(row.orders_count for row in result.collect()) == 3_999 + 997
        assert "skew=true" in physical_plan(result)
