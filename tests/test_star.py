"""Tests for the star schema views and the metric model, using datasets small enough to verify by hand."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from tests.awkward_tables import calendar
from tests.support import (
    assert_same_rows,
    append_table_file,
    connect_duckdb,
    physical_plan,
    records,
    make_star,
    collect_tuples,
    write_tables,
)
from treadline.plans.metric_model import MetricRequest
from treadline.plans.queries import (
    metric_model_catalog,
    metric_model_relationships,
    metric_requests_batch,
)
from treadline.plans.sales_model import METRIC_TYPES, SALES_MODEL
from treadline.plans.star import VIEWS, Star, publish_views
from treadline.sources.schemas import CORE_TABLES, SALES_ORDERS
from treadline.sources.tables import Tables, Warehouse
from treadline.streaming.queries import stream_telemetry_ingest
from treadline.warehouse.queries import warehouse_end_to_end, warehouse_full_refresh

TABLES = {
    "calendar": calendar(),
    "products": records(
        "product_id model_name category",
        ("P1", "Frost", "Winter"),
        ("P2", "Trail", "Off-Road"),
    ),
    "stores": records("store_id region", ("S1", "West")),
    "sales_orders": records(
        "order_id store_id order_date status total",
        ("both", "S1", "2024-01-10", "Completed", 160),
        ("refunded", "closed", "2024-01-20", "Refunded", 30),
        ("ancient", "S1", "1999-01-01", "Completed", 10),
        ("no lines", "S1", "2024-01-10", "Completed", 5),
    ),
    "sales_order_items": records(
        "order_item_id order_id product_id quantity line_total",
        ("1", "both", "P1", 1, 100),
        ("2", "both", "P2", 2, 50),
        ("3", "refunded", "P1", 1, 20),
        ("4", "refunded", "retired", 1, 4),
        ("5", "ancient", "P1", 1, 6),
        ("6", "no header", "P1", 1, 1000),
    ),
}


@pytest.fixture(scope="module")
def star(spark) -> Star:
    return make_star(spark, **TABLES)


def test_monthly_sales_include_refunds_and_exclude_unmatched_products_and_dates(star):
    assert_same_rows(
        star["v_monthly_sales_by_category"],
        [(2024, 1, "Off-Road", 50), (2024, 1, "Winter", 120)],
    )


def test_claim_rates_are_sorted_descending_with_nulls_last(spark):
    counts = {
        "third": (3, 1),
        "double": (1, 2),
        "unclaimed": (2, 0),
        "unsold": (0, 1),
        "tie": (32, 1),
    }
    star = make_star(
        spark,
        products=[{"product_id": name, "model_name": name} for name in counts],
        sales_orders=[{"order_id": order_id} for order_id in range(32)],
        sales_order_items=[
            {"order_id": order_id, "product_id": name}
            for name, (order_count, _) in counts.items()
            for order_id in [*range(order_count)] * 2
        ],
        warranty_claims=[
            {"product_id": name}
            for name, (_, claim_count) in counts.items()
            for _ in range(claim_count)
        ],
    )
    assert [
        (row[0], row[-1]) for row in collect_tuples(star["v_claim_rate_by_model"])
    ] == [
        ("double", 200),
        ("third", Decimal("33.33")),
        ("tie", Decimal("3.13")),
        ("unsold", 0),
        ("unclaimed", None),
    ]


def test_tread_wear_trend_splits_months_at_midnight(spark):
    depths = [
        ("2024-01-01", 10),
        ("2024-01-31 23:59:59", 11),
        ("2024-01-05", None),
        ("2024-02-01", 9),
    ]
    readings = records(
        "product_id reading_ts tread_depth_32nds", *[("P1", *depth) for depth in depths]
    )
    trend_df = make_star(spark, products=TABLES["products"], tire_telemetry=readings)[
        "v_tread_wear_trend"
    ]
    assert_same_rows(
        trend_df.drop("model_name", "category"),
        [(datetime(2024, 1, 1), 10.5), (datetime(2024, 2, 1), 9.0)],
    )


def test_order_is_counted_once_per_group_and_once_in_grand_total(star):
    metrics = ["orders_count", "avg_order_value"]
    filters = {"status": "Completed", "order_year": 2024}
    by_category_df = SALES_MODEL.query(star, metrics, ["category"], filters)
    assert_same_rows(by_category_df, [("Off-Road", 1, 50.0), ("Winter", 1, 100.0)])
    assert_same_rows(SALES_MODEL.query(star, metrics, where=filters), [(1, 150.0)])


def test_grouping_by_all_dimensions_and_aliases_preserves_total(star):
    aliases = [
        alias
        for alias, name in SALES_MODEL.aliases.items()
        if name in SALES_MODEL.dimensions
    ]
    rows = SALES_MODEL.query(
        star, ["TOTAL_REVENUE"], [*SALES_MODEL.dimensions, *aliases]
    ).collect()
    assert sum(row.TOTAL_REVENUE for row in rows) == 180
    assert all(
        row[alias] == row[SALES_MODEL.aliases[alias]]
        for row in rows
        for alias in aliases
    )


@pytest.mark.parametrize(
    ("where", "revenue"),
    [
        ({"region": None}, 24),
        ({"category": ["Off-Road", None]}, 54),
        ({"order_date": lambda order_date: order_date < "2024-01-15"}, 156),
        (
            {
                ("region", "category"): lambda region, category: region.isNull()
                | (category == "Off-Road")
            },
            74,
        ),
        ({"year": 1900}, None),
    ],
    ids=["null", "list", "function", "two dimensions", "nothing"],
)
def test_filters(star, where, revenue):
    assert collect_tuples(SALES_MODEL.query(star, ["sales_revenue"], where=where)) == [
        (revenue,)
    ]


def test_billed_total_uses_order_grain_and_rejects_product_dimensions(star):
    assert collect_tuples(SALES_MODEL.query(star, ["billed_total"])) == [(200,)]
    with pytest.raises(ValueError, match="cannot be sliced"):
        SALES_MODEL.query(star, ["billed_total"], ["category"])


@pytest.mark.parametrize(
    ("request_", "problem"),
    [
        (MetricRequest(["profit"]), "unknown metric 'profit'"),
        (MetricRequest(["region"]), "unknown metric 'region'"),
        (MetricRequest(["total_units"], by=["color"]), "unknown dimension 'color'"),
        (
            MetricRequest(["total_units"], where={"color": "red"}),
            "unknown dimension 'color'",
        ),
        (MetricRequest([]), "at least one metric"),
    ],
)
def test_invalid_metric_requests_are_rejected(star, request_, problem):
    with pytest.raises(ValueError, match=problem):
        SALES_MODEL.query_batch(star, [request_])


def test_query_batch_serializes_multiple_dimensions_as_json(star):
    request = MetricRequest(
        ["total_units"], by=["region", "year"], where={"status": "Refunded"}
    )
    assert collect_tuples(SALES_MODEL.query_batch(star, [request])) == [
        (1, '{"region":null,"year":2024}', "total_units", 2.0)
    ]


@pytest.mark.parametrize(
    ("by", "joins"),
    [(["store_id", "product_id"], 1), (["region", "state"], 2), (["size"], 2)],
)
def test_query_joins_only_referenced_dimensions(spark, small_dir, by, joins):
    assert (
        physical_plan(
            SALES_MODEL.query(Star.at(spark, small_dir), ["total_units"], by)
        ).count("Join")
        == joins
    )


def test_published_views_and_metrics_reflect_appended_rows(spark, tmp_path):
    for name in CORE_TABLES:
        append_table_file(tmp_path, name, TABLES.get(name, ()))
    assert publish_views(Tables(spark, str(tmp_path)), "live_") == [
        f"live_{view}" for view in VIEWS
    ]
    SALES_MODEL.publish(spark, "sales", "live_")
    append_table_file(
        tmp_path,
        "sales_orders",
        records("order_id order_date", ("no header", "2024-01-31")),
    )

    assert (
        spark.sql(
            "SELECT sum(sales_revenue) FROM live_v_monthly_sales_by_category"
        ).first()[0]
        == 1170
    )
    formulas = dict(collect_tuples(spark.table("live_sales_metrics")))
    sql_df = spark.sql(
        f"SELECT store_region, {', '.join(map(formulas.get, METRIC_TYPES))} FROM live_sales GROUP BY 1"
    )
    assert_same_rows(
        sql_df,
        SALES_MODEL.query(
            Star.at(spark, str(tmp_path)), list(METRIC_TYPES), ["region"]
        ),
    )


def test_writes_are_visible_to_other_sessions_without_republishing(spark, tmp_path):
    other_session = spark.newSession()

    def query_other_session():
        query = "SELECT sum(line_total), (SELECT count(*) FROM semantics.fact_telemetry) FROM semantics.sales_model"
        return tuple(other_session.sql(query).first())

    warehouse = Warehouse(spark, str(tmp_path / "output"))
    data_dir = write_tables(tmp_path / "data", **TABLES)
    warehouse_end_to_end(
        spark, data_dir, warehouse.root, by_day=True, view_prefix="semantics."
    )
    assert query_other_session() == (180, 0)
    refunded_df = warehouse["sales_orders"].where("status = 'Refunded'")
    warehouse.table(SALES_ORDERS).upsert(
        refunded_df.selectExpr("*", "true AS _deleted")
    )
    assert query_other_session() == (156, 0)
    readings = records("telemetry_id reading_ts", ("T1", "2024-01-05"), ("T2", None))
    append_table_file(tmp_path / "uploads", "tire_telemetry", readings)
    stream_telemetry_ingest(
        spark.newSession(), str(tmp_path / "uploads"), warehouse.root
    )
    assert query_other_session() == (156, 2)

    written_files = set((tmp_path / "output").rglob("*.parquet"))
    publish_views(warehouse, "semantics.")
    assert set((tmp_path / "output").rglob("*.parquet")) == written_files
    warehouse_full_refresh(spark, data_dir, warehouse.root)
    assert query_other_session() == (180, 0)

    # Once the views are republished from other tables, warehouse writes no longer refresh them.
    publish_views(Tables(spark, data_dir), "semantics.")
    warehouse.table(SALES_ORDERS).replace(refunded_df)
    assert query_other_session() == (180, 0)


def test_model_catalog_and_relationships_are_queryable_from_sql(spark, tmp_path):
    data_dir = write_tables(tmp_path, **TABLES)
    entries = metric_model_catalog(spark, data_dir, "about.").collect()
    values = {(row.table_name, row.name): row.value for row in entries}
    assert len(values) == len(entries) == 36 and all(row.description for row in entries)
    metrics = ["total_revenue", "quantity_sold", "distinct_orders", "avg_order_value"]
    assert [values["fact_sales", name] for name in metrics] == [180, 6, 3, 60]
    dimensions = ["product_id", "store_id", "order_date", "customer_id"]
    assert [values["fact_sales", name] for name in dimensions] == [3, 2, 3, 0]
    join_keys = [
        ("dim_product", "product_id"),
        ("dim_store", "store_id"),
        ("dim_date", "date_key"),
    ]
    assert [values[key] for key in join_keys] == [2, 1, 2] and values[
        "dim_date", "order_year"
    ] == 1

    constraints_df = metric_model_relationships(spark, data_dir, "about.")
    foreign_keys_df = constraints_df.where("kind = 'many_to_one'").select(
        "name", "rows", "resolved_rows"
    )
    assert_same_rows(
        foreign_keys_df,
        [("fact_to_date", 5, 4), ("fact_to_product", 5, 4), ("fact_to_store", 5, 3)],
    )
    other_session = spark.newSession()
    assert_same_rows(
        other_session.table("about.sales_model_relationships"),
        constraints_df.drop("rows", "resolved_rows"),
    )
    catalog_df = other_session.table("about.sales_model_catalog")
    assert_same_rows(catalog_df.drop("formula"), [row[:-1] for row in entries])
    alias_row = catalog_df.where("name = 'total_units'").first()
    assert (alias_row.alias_of, alias_row.formula) == ("quantity_sold", "sum(quantity)")


def test_catalog_dimension_cardinalities_match_denormalized_join(spark, awkward_dir):
    join_sql = """(FROM sales_order_items JOIN sales_orders USING (order_id)) AS fact_sales
              LEFT JOIN products AS dim_product ON dim_product.product_id = fact_sales.product_id
              LEFT JOIN stores AS dim_store ON dim_store.store_id = fact_sales.store_id
              LEFT JOIN calendar AS dim_date ON date_key = order_date"""
    entries = (
        metric_model_catalog(spark, awkward_dir, "counted_")
        .where("kind = 'dimension'")
        .collect()
    )
    counts_sql = ", ".join(
        f"count(DISTINCT {entry.table_name}.{entry.alias_of or entry.name})"
        for entry in entries
    )
    with connect_duckdb(awkward_dir) as conn:
        assert conn.sql(f"SELECT {counts_sql} FROM {join_sql}").fetchall() == [
            tuple(entry.value for entry in entries)
        ]


def test_request_batch_scans_each_fact_once_without_materializing(spark, small_dir):
    result_df = metric_requests_batch(spark, small_dir)
    assert all(small_dir in file for file in result_df.inputFiles())
    assert physical_plan(result_df).count("/sales_order_items.parquet") == 2
