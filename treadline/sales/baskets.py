"""Market basket analysis of products that are ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from treadline.functions.stats import safe_divide
from treadline.operators.cooccurrence import find_frequent_pairs
from treadline.operators.keyed import filter_not_null


def product_affinities(sales: DataFrame) -> DataFrame:
    """Return product pairs that co-occur in at least two orders; a ``lift`` of 1 indicates independence."""
    basket_items = filter_not_null(sales, "product_id").selectExpr(
        "order_id AS basket", "product_id AS item"
    )
    return find_frequent_pairs(basket_items).select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        col("baskets_both").alias("orders_both"),
        col("baskets_a").alias("orders_a"),
        col("baskets_b").alias("orders_b"),
        (
            safe_divide("baskets_both", "baskets_a")
            * safe_divide("baskets", "baskets_b")
        ).alias("lift"),
    )
