"""Streaming queries over order headers, order lines and claims."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when
from pyspark.sql.streaming import StreamingQuery

from treadline.functions.money import STANDARD_PRICES, PriceRules
from treadline.functions.stats import safe_divide
from treadline.operators.keyed import filter_not_null, union_all
from treadline.plans.sales_model import METRIC_TYPES
from treadline.plans.star import Star
from treadline.sources.schemas import MONEY_TOTAL, SALES_ORDERS, TableSchema
from treadline.sources.scratch import materialize
from treadline.sources.stored import ProgressMarker
from treadline.sources.tables import Warehouse
from treadline.streaming.batches import merge_with_stored, start_stream
from treadline.warehouse.pricing import sum_order_lines

DAILY_STORE_SALES = TableSchema(
    "daily_store_sales",
    {"order_date": "date", "store_id": "string", **METRIC_TYPES},
    key_width=2,
    day="order_date",
    partitioned_by="order_date",
)

# Accumulated state per order. The bookkeeping columns hold the deltas that its last write added to the daily sales.
ORDERS_SEEN = TableSchema(
    "orders_seen",
    {
        "order_id": "string",
        "has_header": "boolean",
        "order_date": "date",
        "store_id": "string",
        "has_lines": "boolean",
        "line_total": MONEY_TOTAL,
        "quantity": "bigint",
    },
    bookkeeping={
        "sales_revenue": MONEY_TOTAL,
        "quantity_sold": "bigint",
        "orders_count": "bigint",
    },
    partitioned_by="order_id",
)

CLAIM_RATES = TableSchema(
    "claim_rates",
    {
        "product_id": "string",
        "model_name": "string",
        "claim_count": "bigint",
        "reimbursed": MONEY_TOTAL,
        "orders": "bigint",
        "claim_rate_pct": "decimal(22,2)",
    },
)


def track_daily_sales(
    orders: DataFrame, lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain daily metrics per store from the header and line streams, regardless of arrival order.

    A stream-stream join would have to keep every line in state indefinitely. Instead, one stored row per order
    holds its running totals. An order is included in the daily metrics once it has a header and at least one line.
    """
    order_state = warehouse.table(ORDERS_SEEN)
    daily_sales = warehouse.table(DAILY_STORE_SALES)

    def write_batch(batch_df: DataFrame, marker: ProgressMarker) -> None:
        stored_df = order_state.lookup(batch_df).selectExpr(
            *ORDERS_SEEN.columns, "has_header AND has_lines AS counted"
        )
        is_counted = col("counted").eqNullSafe(True)

        def sum_uncounted(name: str) -> Column:
            return F.sum(when(~is_counted, col(name)))

        merged_df = (
            union_all([batch_df, stored_df])
            .groupBy("order_id")
            .agg(
                *[
                    F.max(name).alias(name)
                    for name in ("has_header", "order_date", "store_id", "has_lines")
                ],
                *[F.sum(name).alias(name) for name in ("line_total", "quantity")],
                sum_uncounted("line_total").alias("sales_revenue"),
                sum_uncounted("quantity").alias("quantity_sold"),
                (1 - count_if(is_counted)).alias("orders_count"),
            )
        )
        deltas_df = order_state.upsert(merged_df, marker).where(
            "has_header AND has_lines"
        )
        totals_df = merge_with_stored(
            daily_sales, deltas_df, dict.fromkeys(ORDERS_SEEN.bookkeeping, F.sum)
        )
        daily_sales.upsert(
            totals_df.withColumn(
                "avg_order_value", safe_divide("sales_revenue", "orders_count")
            ),
            marker,
        )

    input_streams = [
        orders.selectExpr("order_id", "true AS has_header", "order_date", "store_id"),
        filter_not_null(lines, "order_id").selectExpr(
            "order_id", "true AS has_lines", "line_total", "quantity"
        ),
    ]
    return start_stream(
        union_all(input_streams), warehouse, "daily_sales", write_batch, every
    )


def track_order_totals(
    lines: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    rules: PriceRules = STANDARD_PRICES,
) -> StreamingQuery:
    """Reprice a stored order header whenever one of its lines arrives, using the sum of all its lines so far."""
    orders = warehouse.table(SALES_ORDERS)

    def write_batch(line_totals_df: DataFrame, marker: ProgressMarker) -> None:
        affected_orders_df = (
            orders.lookup(line_totals_df)
            .drop("line_count")
            .join(line_totals_df, "order_id")
        )
        orders.upsert(
            affected_orders_df.withColumns(rules.amounts(col("line_sum"))), marker
        )

    return start_stream(
        sum_order_lines(lines), warehouse, "order_totals", write_batch, every, "update"
    )


def track_claim_rates(
    claims: DataFrame, star: Star, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain the claim rate and reimbursements of each product with claims. Orders are counted once, at startup."""
    rates_table = warehouse.table(CLAIM_RATES)
    star = star.over(
        warranty_claims=claims.join(star["products"], "product_id", "left_semi"),
        product_orders=materialize(star["product_orders"]),
    )

    def write_batch(totals_df: DataFrame, marker: ProgressMarker | None = None) -> None:
        rates_table.replace(
            star.over(product_claims=totals_df)["product_claim_rates"].where(
                "claim_count > 0"
            ),
            marker,
        )

    # Orders may have been added since the last run even if there are no new claims.
    if rates_table.exists():
        write_batch(
            rates_table.read().select("product_id", "claim_count", "reimbursed")
        )
    return start_stream(
        star["product_claims"], warehouse, "claim_rates", write_batch, every, "complete"
    )
