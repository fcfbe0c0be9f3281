"""Net revenue per order line, and price realization against list prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

from treadline.functions.money import STANDARD_PRICES, PriceRules, money_sum
from treadline.functions.stats import safe_divide
from treadline.operators.keyed import filter_not_null
from treadline.operators.ordered import prepare_ordered_rows, running_sum
from treadline.plans.sales_model import SALES_MODEL
from treadline.plans.star import Star
from treadline.sources.schemas import MONEY


def allocate_discounts(star: Star, rules: PriceRules = STANDARD_PRICES) -> DataFrame:
    """Allocate each order's discount and tax to its lines.

    Each line gets the incremental discount and tax from adding it to the order's running total, so the
    allocations sum to the order's amounts to the cent, with no rounding remainder to distribute.
    """
    amount = col("amount")
    running_total = col("after")
    lines = filter_not_null(star["sales_order_items"], "order_id").select(
        "order_item_id",
        "order_id",
        "product_id",
        zeroifnull("line_total").alias("amount"),
    )
    cumulative = prepare_ordered_rows(
        lines, key=["order_id"], order=["order_item_id"]
    ).scan(after=running_sum(amount))
    discount = rules.discount(running_total) - rules.discount(running_total - amount)
    return cumulative.rows.join(
        star["sales_orders"].hint("merge"), "order_id", "left_semi"
    ).select(
        "order_item_id",
        "order_id",
        "product_id",
        discount.cast(MONEY).alias("line_discount"),
        (rules.tax(running_total) - rules.tax(running_total - amount))
        .cast(MONEY)
        .alias("line_tax"),
        (amount - discount).cast(MONEY).alias("net_revenue"),
    )


def realized_prices(star: Star) -> DataFrame:
    """Compare the list and charged value of units sold, by model and store type. Returns are excluded."""
    quantity = col("quantity")
    price = col("unit_price")
    list_price = col("msrp")
    return (
        SALES_MODEL.star_join(star, ["store_type"])
        .join(star["products"], "product_id")
        .where((quantity > 0) & price.isNotNull() & (list_price > 0))
        .groupBy("model_name", "store_type")
        .agg(
            F.sum(quantity).alias("units"),
            money_sum(quantity * list_price).alias("list_value"),
            money_sum(quantity * price).alias("charged_value"),
            safe_divide(F.sum(quantity * price), F.sum(quantity * list_price)).alias(
                "realization"
            ),
            F.sum(when(price < list_price, quantity).otherwise(0)).alias(
                "units_below_list"
            ),
        )
    )
