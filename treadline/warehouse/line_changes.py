"""Apply late, corrected and deleted order lines, and update the totals that depend on them.

The merge stores each changed line together with its values at the last full load. Repricing and restatement
recompute the effect of all deltas on every run instead of adding to earlier results. This makes them idempotent
across interruptions and reruns, and a line with a late-arriving header is counted as soon as the header arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from treadline.functions.money import STANDARD_PRICES, PriceRules, money_sum_or_zero
from treadline.operators.keyed import filter_not_null, union_all
from treadline.plans.star import Star
from treadline.sources.schemas import MONEY_TOTAL, TableSchema
from treadline.sources.scratch import staged
from treadline.sources.stored import DELETED, ProgressMarker, StoredTable
from treadline.sources.tables import Warehouse
from treadline.warehouse.merging import filter_newer_changes
from treadline.warehouse.pricing import apply_order_totals

# "Before" is as of the last full load of the lines; "after" includes every change since.
MONTHLY_SALES = TableSchema(
    "monthly_sales",
    {
        "year": "int",
        "month": "int",
        "category": "string",
        "revenue_before": MONEY_TOTAL,
        "revenue_after": MONEY_TOTAL,
    },
    key_width=3,
)
# The date each order is counted under, so that a line is always subtracted from the month it was added to.
_ORDER_DAYS = TableSchema(
    "counted_order_days",
    {"order_id": "string", "order_date": "date"},
    partitioned_by="order_id",
)
# Line totals at the last full load, by product and day. Lines with no header yet are grouped by order instead of day.
_LOADED_SALES = TableSchema(
    "loaded_sales",
    {
        "product_id": "string",
        "order_date": "date",
        "order_id": "string",
        "line_total": MONEY_TOTAL,
    },
    key_width=3,
)

_RESTATEMENT_JOB = "restating"
_LINE_AMOUNT_COLUMNS = ["order_id", "product_id", "line_total"]


def merge_line_changes(lines: StoredTable, changes: DataFrame) -> None:
    """Apply inserts, updates and deletes to the stored lines. The latest change wins regardless of arrival order."""
    stored_values = when(
        col("stored").isNotNull(),
        struct(*[f"stored.{name}" for name in _LINE_AMOUNT_COLUMNS]),
    )
    original = when(col("stored.change_id").isNull(), stored_values).otherwise(
        col("stored.original")
    )
    updates = filter_newer_changes(
        lines,
        changes,
        order=["changed_ts", "change_id"],
        keep=[*_LINE_AMOUNT_COLUMNS, "original"],
    )
    lines.upsert(
        updates.withColumns(
            {"original": original, DELETED: col("change_type") == "delete"}
        ).drop("stored")
    )


def reprice_changed_orders(
    orders: StoredTable,
    lines: StoredTable,
    unpriced: DataFrame,
    rules: PriceRules = STANDARD_PRICES,
) -> None:
    """Reprice the original and current orders of changed lines, and flag them as ``touched``.

    ``unpriced`` holds the headers as entered; an order with no remaining lines reverts to these. Only orders that
    differ from their stored version are written.
    """
    flagged_orders = orders.read().where("touched")
    # An order that held a line only temporarily is repriced once more and has its flag cleared.
    candidates = union_all(
        [
            _build_signed_deltas(lines).select("order_id", "sign"),
            flagged_orders.select("order_id"),
        ]
    )
    with staged(
        candidates.groupBy("order_id").agg((count("sign") > 0).alias("touched")),
        orders.spark,
    ) as affected_orders:
        affected_lines = lines.read().join(affected_orders, "order_id", "left_semi")
        repriced = apply_order_totals(
            unpriced.join(affected_orders, "order_id"), affected_lines, rules
        )
        orders.upsert(repriced.subtract(flagged_orders.select(repriced.columns)))


def restate_monthly_sales(warehouse: Warehouse, lines: StoredTable, star: Star) -> None:
    """Update the stored monthly revenue by subtracting the original versions of lines and adding the current ones.

    The full table is aggregated only once per full load. ``star`` supplies orders, products and calendar. New
    orders are included immediately, whereas a date change on an existing order applies from the next full load.
    """
    order_days = warehouse.table(_ORDER_DAYS)
    baseline_table = warehouse.table(_LOADED_SALES)
    headers = star["sales_orders"].select(_ORDER_DAYS.columns)
    load_marker = ProgressMarker(_RESTATEMENT_JOB, lines.latest().loaded)
    deltas = _build_signed_deltas(lines)
    if baseline_table.progress(_RESTATEMENT_JOB) == load_marker.position:
        order_days.insert_missing(headers)
    else:
        order_days.replace(headers)
        original_lines = union_all(
            [lines.read().where("change_id IS NULL"), deltas.where("sign < 0")]
        )
        known_orders = order_days.read().withColumn("is_known", lit(True))
        dated_lines = filter_not_null(original_lines, "order_id").join(
            known_orders, "order_id", "left"
        )
        unmatched_order_id = when(col("is_known").isNull(), col("order_id")).alias(
            "order_id"
        )
        totals = dated_lines.groupBy(
            "product_id", "order_date", unmatched_order_id
        ).agg(F.sum("line_total").alias("line_total"))
        baseline_table.replace(totals, load_marker)

    baseline = baseline_table.read().withColumn("loaded_total", col("line_total"))
    adjustments = deltas.withColumn("line_total", col("sign") * col("line_total"))
    undated_sales = union_all(
        [filter_not_null(baseline, "order_id").drop("order_date"), adjustments]
    )
    sales = union_all(
        [
            baseline.where("order_id IS NULL"),
            undated_sales.join(order_days.read(), "order_id"),
        ]
    )
    by_month = star.over(fact_sales=sales)["categorized_sales"].groupBy(
        MONTHLY_SALES.key
    )
    warehouse.table(MONTHLY_SALES).replace(
        by_month.agg(
            money_sum_or_zero("loaded_total").alias("revenue_before"),
            money_sum_or_zero("line_total").alias("revenue_after"),
        )
    )


def _build_signed_deltas(lines: StoredTable) -> DataFrame:
    """Return the original versions of changed lines with ``sign`` -1, and their current versions with +1."""
    changed = filter_not_null(lines.read(with_deleted=True), "change_id")
    retractions = filter_not_null(changed, "original").select(
        "original.*", lit(-1).alias("sign")
    )
    return retractions.unionByName(
        changed.where(~col(DELETED)).select(*_LINE_AMOUNT_COLUMNS, lit(1).alias("sign"))
    )
