"""The sales metric model definition and its metrics cube."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    grouping,
    grouping_id,
    row_number,
    when,
)

from treadline.functions.money import money_sum
from treadline.functions.stats import safe_divide
from treadline.plans.metric_model import Fact, MetricModel, Relationship
from treadline.plans.star import Star
from treadline.sources.schemas import MONEY_TOTAL, TableSchema

# The four headline metrics and their types.
METRIC_TYPES = {
    "sales_revenue": MONEY_TOTAL,
    "quantity_sold": "bigint",
    "orders_count": "bigint",
    "avg_order_value": "double",
}

_ORDER_DIMENSIONS = (
    "order_date",
    "payment_method",
    "status",
    "store_id",
    "customer_id",
)


def _headline_metrics(orders: str) -> dict[str, str]:
    """Return the headline metrics' SQL expressions. Revenue is before order-level discount, tax and shipping."""
    return {
        "sales_revenue": f"CAST(sum(line_total) AS {MONEY_TOTAL})",
        "quantity_sold": "sum(quantity)",
        "orders_count": orders,
        "avg_order_value": f"try_divide(double(sum(line_total)), {orders})",
    }


SALES_MODEL = MetricModel(
    fact=Fact(
        "fact_sales",
        key="order_item_id",
        dimensions=(*_ORDER_DIMENSIONS, "product_id"),
        measures=("order_id", "quantity", "line_total"),
        metrics=_headline_metrics(orders="count(DISTINCT order_id)"),
    ),
    rollups=(
        Fact(
            "order_sales",
            key="order_id",
            dimensions=_ORDER_DIMENSIONS,
            measures=("order_id", "quantity", "line_total", "order_total"),
            # The billed total is at order grain, so it cannot be sliced by product.
            metrics={
                **_headline_metrics(orders="count(order_id)"),
                "billed_total": "sum(order_total)",
            },
        ),
    ),
    relationships=(
        Relationship(
            "fact_to_product",
            "product_id",
            "dim_product",
            "product_id",
            ("model_name", "category", "size", "speed_rating"),
        ),
        Relationship(
            "fact_to_store",
            "store_id",
            "dim_store",
            "store_id",
            ("region", "state", "store_type"),
        ),
        Relationship(
            "fact_to_date",
            "order_date",
            "dim_date",
            "date_key",
            (
                "date_key",
                "year",
                "quarter",
                "month",
                "month_name",
                "day_of_week",
                "day_name",
            ),
        ),
    ),
    descriptions={
        "sales_revenue": "What the order lines add up to, in dollars, before discount, tax and shipping",
        "quantity_sold": "The number of tires sold; returns count as negative",
        "orders_count": "The number of different orders; it does not add up across products",
        "avg_order_value": "Revenue per order, in dollars",
        "order_date": "The day on which the order was placed",
        "payment_method": "How the order was paid",
        "status": "Whether the order was completed, refunded or cancelled",
        "product_id": "The id of a tire model in one size",
        "store_id": "The id of the store that took the order",
        "customer_id": "The id of the account that placed the order",
        "model_name": "The tire model, which comes in several sizes",
        "category": "The use that the tire is made for, such as Winter",
        "size": "Width, profile and rim of the tire, such as 225/50R17",
        "speed_rating": "The letter for the highest speed that the tire is approved for",
        "region": "The sales region of the store",
        "state": "The state in which the store lies",
        "store_type": "Whether the store is the company's own, a dealer or online",
        "date_key": "The order's day, if the calendar has it",
        "year": "The calendar year of the order",
        "quarter": "The quarter of the order, from 1 to 4",
        "month": "The month of the order, from 1 to 12",
        "month_name": "The month of the order as a short name, such as Jan",
        "day_of_week": "The weekday of the order, from Monday 1 to Sunday 7",
        "day_name": "The weekday of the order as a short name, such as Mon",
    },
    # Business names for the metrics and dimensions.
    aliases={
        "total_revenue": "sales_revenue",
        "total_units": "quantity_sold",
        "distinct_orders": "orders_count",
        "average_order_value": "avg_order_value",
        "product_category": "category",
        "product_model": "model_name",
        "store_region": "region",
        "store_state": "state",
        "order_year": "year",
        "order_month": "month",
    },
)

SALES_CUBE = TableSchema(
    "sales_metrics_cube",
    {
        "level": "int",
        "category": "string",
        "region": "string",
        "year": "int",
        **METRIC_TYPES,
    },
    key_width=4,
)


def build_sales_cube(star: Star) -> DataFrame:
    """Compute the headline metrics for every grouping set of category, region and year.

    ``level`` is the grouping ID, a bitmask of rolled-up dimensions: 4 for category, 2 for region and 1 for year.
    An order has one region and one year but may span categories, so each group counts both the orders with lines
    in it and those for which it is the first category. These counts can be summed, so the cube runs on the
    pre-aggregated groups instead of the order lines.
    """
    lines = SALES_MODEL.star_join(star, ["category"], star["sales_order_items"])
    # Pre-aggregate to one row per order and category, regardless of the order's line count.
    order_category_totals = (
        lines.groupBy("order_id", "category")
        .agg(
            F.sum("line_total").alias("line_total"), F.sum("quantity").alias("quantity")
        )
        .withColumn(
            "is_first",
            row_number().over(Window.partitionBy("order_id").orderBy("category")) == 1,
        )
        .join(star["sales_orders"].hint("merge"), "order_id")
    )
    dimensions = ["category", "region", "year"]
    base_aggregates = (
        SALES_MODEL.star_join(star, ["region", "year"], order_category_totals)
        .groupBy(dimensions)
        .agg(
            money_sum("line_total").alias("line_total"),
            F.sum("quantity").alias("quantity"),
            count("*").alias("orders"),
            count_if("is_first").alias("first_orders"),
        )
    )
    order_count = when(grouping("category") == 1, F.sum("first_orders")).otherwise(
        F.sum("orders")
    )
    return (
        base_aggregates.cube(dimensions)
        .agg(
            grouping_id().cast("int").alias("level"),
            money_sum("line_total").alias("sales_revenue"),
            F.sum("quantity").alias("quantity_sold"),
            order_count.alias("orders_count"),
        )
        .withColumn("avg_order_value", safe_divide("sales_revenue", "orders_count"))
        .select(SALES_CUBE.columns)
    )
