"""Gap-free numbering of order lines, and deterministic line generation for orders that have none."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_repeat, col, concat_ws, lit, posexplode, when

from treadline.functions.ids import format_padded_id, stable_hash
from treadline.operators.ordered import prepare_ordered_rows, row_number, running_sum
from treadline.sources.schemas import MONEY

MAX_LINES_PER_ORDER = 6


def number_order_lines(lines: DataFrame) -> DataFrame:
    """Assign a per-order ``line_no`` and a table-wide ``line_serial``. Lines with a null ``order_id`` sort last."""
    line_keys = lines.select(
        "order_item_id", "order_id", col("order_id").isNull().alias("no_order")
    )
    sorted_lines = prepare_ordered_rows(
        line_keys, key=[], order=["no_order", "order_id", "order_item_id"]
    )
    numbered = sorted_lines.scan(
        line_serial=row_number(), line_no=row_number("no_order", "order_id")
    )
    return numbered.rows.select("order_item_id", "order_id", "line_no", "line_serial")


def build_order_items(orders: DataFrame, num_products: int = 40) -> DataFrame:
    """Generate one to six lines for each non-cancelled order, with consecutive ids across the whole table.

    An order's row number, sorted by id, determines its line count, so the same orders always give the same lines.
    """
    line_count = when(col("status") == "Cancelled", 0).otherwise(
        1 + col("place") % MAX_LINES_PER_ORDER
    )
    numbered = (
        prepare_ordered_rows(
            orders.select("order_id", "status"), key=[], order=["order_id"]
        )
        .scan(place=row_number())
        .scan(lines_through=running_sum(line_count))
    )
    return generate_order_lines(
        numbered.rows.withColumn("lines_before", col("lines_through") - line_count),
        num_products,
    )


def generate_order_lines(orders: DataFrame, num_products: int) -> DataFrame:
    """Generate each order's lines, numbered from ``lines_before`` + 1 to ``lines_through``.

    Product, quantity and price are derived from hashes of the order id and the line's position in the order.
    """
    line_count = (col("lines_through") - col("lines_before")).cast("int")
    exploded = orders.select(
        "*", posexplode(array_repeat(lit(0), line_count)).alias("slot", "filler")
    )

    def hash_to_range(separator: str, min_value: int, num_values: int) -> Column:
        return (
            min_value
            + stable_hash(concat_ws(separator, "order_id", col("slot").cast("string")))
            % num_values
        )

    lines = exploded.select(
        format_padded_id("ITM-", col("lines_before") + col("slot") + 1, 10).alias(
            "order_item_id"
        ),
        "order_id",
        format_padded_id(
            "PRD-", hash_to_range("-", 1, num_products), max(4, len(str(num_products)))
        ).alias("product_id"),
        hash_to_range("-q-", 1, 4).cast("int").alias("quantity"),
        hash_to_range("-p-", 80, 180).cast(MONEY).alias("unit_price"),
    )
    return lines.withColumn(
        "line_total", (col("quantity") * col("unit_price")).cast(MONEY)
    )
