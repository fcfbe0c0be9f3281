"""Star schema views and sales metric queries over the tables in ``data_dir``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from treadline.plans.metric_model import MetricRequest
from treadline.plans.model_profile import check_constraints, profile_entries
from treadline.plans.sales_model import (
    METRIC_TYPES,
    SALES_CUBE,
    SALES_MODEL,
    build_sales_cube,
)
from treadline.plans.star import Star, describe_views, publish_views
from treadline.session import job
from treadline.sources.tables import Tables, Warehouse

_METRIC_ALIASES = [
    "total_revenue",
    "total_units",
    "distinct_orders",
    "average_order_value",
]

DASHBOARD_REQUESTS = (
    MetricRequest(_METRIC_ALIASES),
    MetricRequest(["sales_revenue", "orders_count"], by=["product_model"]),
    MetricRequest(["total_units"], by=["store_state"], where={"order_year": 2024}),
    MetricRequest(
        ["avg_order_value"], by=["month_name"], where={"product_category": "Winter"}
    ),
    MetricRequest(list(METRIC_TYPES), where={"order_year": 1900}),
)


@job
def star_schema_publish(
    spark: SparkSession, data_dir: str, view_prefix: str = ""
) -> DataFrame:
    """Publish the eleven star schema views and return their row and column counts.

    The views are the interface for SQL users. They are not materialized, and their underlying tables are named
    ``core_*``. A ``view_prefix`` such as ``semantics.`` creates them in that database, visible to other sessions.
    """
    return describe_views(spark, publish_views(Tables(spark, data_dir), view_prefix))


@job
def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension, with one row per account."""
    return Star.at(spark, data_dir)["dim_customer"]


@job
def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales fact table: order lines inner-joined to their order headers.

    ``order_total`` repeats on each line of an order; sum ``line_total`` instead.
    """
    return Star.at(spark, data_dir)["fact_sales"]


@job
def fact_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the telemetry fact table: every sensor reading with its reading date.

    Readings are raw and include duplicates and invalid values.
    """
    return Star.at(spark, data_dir)["fact_telemetry"]


@job
def fact_warranty_claim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warranty fact table, with one row per claim."""
    return Star.at(spark, data_dir)["fact_warranty_claim"]


@job
def fact_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the service fact table, with one row per service event."""
    return Star.at(spark, data_dir)["fact_service"]


@job
def monthly_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by calendar month and product category, for orders of any status.

    Sales with no matching product or calendar date are excluded.
    """
    return Star.at(spark, data_dir)["v_monthly_sales_by_category"]


@job
def claim_rate_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's warranty claims per 100 orders, in descending order.

    The rate is 0 for a product with no orders, and null for one with orders but no claims. Claims are counted
    regardless of outcome.
    """
    return Star.at(spark, data_dir)["v_claim_rate_by_model"]


@job
def tread_wear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average tread depth by tire model and month.

    This is depth remaining, not depth lost, and it includes invalid readings. For a wear rate, see
    ``wear_per_thousand_miles``.
    """
    return Star.at(spark, data_dir)["v_tread_wear_trend"]


@job
def sales_star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every sale to all product, store and date attributes of the sales model.

    This is a denormalized table for tools that don't support joins. Unmatched join keys produce null attributes, so
    no sales are dropped.
    """
    attributes = [
        name
        for rel in SALES_MODEL.relationships
        for name in rel.dimensions
        if name != rel.key
    ]
    keys = [
        "order_item_id",
        "order_id",
        "customer_id",
        "store_id",
        "product_id",
        "order_date",
    ]
    sales = SALES_MODEL.star_join(Star.at(spark, data_dir), attributes)
    return sales.select(
        *keys, "payment_method", "status", "quantity", "line_total", *attributes
    )


@job
def revenue_by_region_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by store region and calendar quarter.

    Unmatched stores and dates are grouped under null, so the rows sum to total revenue.
    """
    return SALES_MODEL.query(
        Star.at(spark, data_dir), ["sales_revenue"], by=["region", "year", "quarter"]
    )


@job
def units_by_size_and_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold by tire size and speed rating.

    These attributes are used for inventory planning. Returns count as negative units.
    """
    return SALES_MODEL.query(
        Star.at(spark, data_dir), ["quantity_sold"], by=["size", "speed_rating"]
    )


@job
def orders_by_category_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct orders by product category and payment method.

    An order that spans two categories is counted in both.
    """
    return SALES_MODEL.query(
        Star.at(spark, data_dir), ["orders_count"], by=["category", "payment_method"]
    )


@job
def order_value_by_store_type_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average order value by store type and day of the week.

    Order value is the sum of line totals, before discount, tax and shipping.
    """
    dimensions = ["store_type", "day_of_week", "day_name"]
    return SALES_MODEL.query(Star.at(spark, data_dir), ["avg_order_value"], dimensions)


@job
def filtered_metrics_by_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline metrics for completed orders in physical stores, using their business aliases."""
    return SALES_MODEL.query(
        Star.at(spark, data_dir),
        _METRIC_ALIASES,
        by=[
            "product_category",
            "product_model",
            "store_region",
            "store_state",
            "order_year",
            "order_month",
        ],
        where={"status": "Completed", "store_type": ["Company", "Dealer"]},
    )


@job
def metric_requests_batch(
    spark: SparkSession,
    data_dir: str,
    requests: Sequence[MetricRequest] = DASHBOARD_REQUESTS,
) -> DataFrame:
    """Run a batch of metric requests and return the results in one long-format table.

    This lets dashboard tiles share a single join of order lines to headers. Requests are numbered from 1.
    """
    return SALES_MODEL.query_batch(Star.at(spark, data_dir), requests)


@job
def metric_model_catalog(
    spark: SparkSession, data_dir: str, view_prefix: str = ""
) -> DataFrame:
    """List the sales model's metrics, dimensions and aliases, each with a description and its current value.

    A metric's value is computed over all sales; a dimension's value is its distinct count over all sales. The
    catalog, including metric formulas, is also published for SQL users as ``sales_model_catalog``.
    """
    SALES_MODEL.publish_lists(spark, f"{view_prefix}sales_model")
    return profile_entries(SALES_MODEL, Star.at(spark, data_dir))


@job
def metric_model_relationships(
    spark: SparkSession, data_dir: str, view_prefix: str = ""
) -> DataFrame:
    """List the sales model's primary keys and relationships, with the number of rows that satisfy each.

    If ``resolved_rows`` is less than ``rows``, grouping by that dimension produces a null group. The list is also
    published for SQL users as ``sales_model_relationships``.
    """
    SALES_MODEL.publish_lists(spark, f"{view_prefix}sales_model")
    return check_constraints(SALES_MODEL, Star.at(spark, data_dir))


@job
def sales_metrics_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a cube of the headline metrics over category, region and year.

    Distinct order counts are non-additive, so every subtotal is precomputed for dashboards.
    """
    cube_table = Warehouse(spark, output_dir).table(SALES_CUBE)
    cube_table.replace(build_sales_cube(Star.at(spark, data_dir)))
    return cube_table.read()
