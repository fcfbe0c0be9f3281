"""Compute order header totals from order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, zeroifnull

from treadline.functions.money import STANDARD_PRICES, PriceRules


def sum_order_lines(lines: DataFrame) -> DataFrame:
    """Return ``line_count`` and ``line_sum`` for each order. Also supports streaming DataFrames."""
    by_order = lines.where(col("order_id").isNotNull()).groupBy("order_id")
    return by_order.agg(
        count("*").alias("line_count"), F.sum("line_total").alias("line_sum")
    )


def apply_order_totals(
    orders: DataFrame, lines: DataFrame, rules: PriceRules = STANDARD_PRICES
) -> DataFrame:
    """Return the headers with ``line_count`` and recomputed amounts. An order without lines keeps its amounts."""
    has_lines = col("line_count").isNotNull()
    amounts = {
        name: when(has_lines, amount).otherwise(col(name))
        for name, amount in rules.amounts(col("line_sum")).items()
    }
    priced = orders.join(sum_order_lines(lines), "order_id", "left").withColumns(
        amounts
    )
    return priced.select(*orders.columns, zeroifnull("line_count").alias("line_count"))
