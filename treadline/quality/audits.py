"""Data quality checks over the core tables."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    from_json,
    lit,
    nullifzero,
    when,
    zeroifnull,
)

from treadline.functions.money import STANDARD_PRICES, PriceRules
from treadline.operators.keyed import union_all
from treadline.sources.schemas import CORE_TABLES, FOREIGN_KEYS, ForeignKey
from treadline.warehouse.pricing import sum_order_lines


def audit_foreign_keys(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Count the total, null and orphaned child rows for each foreign key.

    Child rows are counted per key before the join to the parent table, so hot keys don't skew the join.
    """

    def audit_foreign_key(fk: ForeignKey) -> DataFrame:
        key_counts = (
            tables[fk.child]
            .groupBy(col(fk.column).alias("value"))
            .agg(count("*").alias("rows"))
        )
        parent_keys = tables[fk.parent].select(
            col(CORE_TABLES[fk.parent].key[0]).alias("parent")
        )
        is_orphan = col("value").isNotNull() & col("parent").isNull()
        return key_counts.join(
            parent_keys, col("value") == col("parent"), "left"
        ).select(
            lit(fk.child).alias("child_table"),
            lit(fk.column).alias("child_column"),
            _count_rows_where(lit(True)).alias("child_rows"),
            _count_rows_where(col("value").isNull()).alias("null_rows"),
            _count_rows_where(is_orphan).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_keys"),
        )

    return union_all(audit_foreign_key(fk) for fk in foreign_keys)


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's row count, null count and exact distinct count, and whether it is a unique key.

    All columns of the same type are unpivoted and counted in one aggregation. This keeps the grouping key at two
    fields, whereas multiple distinct counts in one aggregation make the key as wide as the table.
    """
    column_names = []
    stacked_by_type = defaultdict(list)
    for table_name, table in tables.items():
        stack_args_by_type = defaultdict(list)
        for column, data_type in table.dtypes:
            stack_args_by_type[data_type].append(f"{len(column_names)}, `{column}`")
            column_names.append([table_name, column])
        for data_type, pairs in stack_args_by_type.items():
            stacked_by_type[data_type].append(
                table.selectExpr(
                    f"stack({len(pairs)}, {', '.join(pairs)}) AS (pos, value)"
                )
            )

    def count_values(stacked_dfs: list[DataFrame]) -> DataFrame:
        value_counts = (
            union_all(stacked_dfs).groupBy("pos", "value").agg(count("*").alias("rows"))
        )
        return value_counts.groupBy("pos").agg(
            F.sum("rows").alias("rows"),
            _count_rows_where(col("value").isNull()).alias("null_rows"),
            count("value").alias("distinct_values"),
        )

    counts = union_all(map(count_values, stacked_by_type.values()))
    columns = counts.sparkSession.tvf.posexplode(
        from_json(lit(json.dumps(column_names)), "array<array<string>>")
    )
    return (
        columns.join(counts, "pos", "left")
        .fillna(0)
        .selectExpr(
            "col[0] AS table_name",
            "col[1] AS column_name",
            "rows",
            "null_rows",
            "distinct_values",
            "distinct_values = rows AS is_unique_key",
        )
    )


def audit_order_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per order and ``issue``, with the affected ``line_count``. Valid orders are omitted."""
    is_total_correct = col("line_total") == col("quantity") * col("unit_price")
    line_stats = lines.groupBy("order_id").agg(
        count("*").alias("lines"),
        count_if(is_total_correct.isNull()).alias("incomplete"),
        count_if(~is_total_correct).alias("miscalculated"),
    )
    headers = orders.select(
        "order_id", col("status").eqNullSafe("Cancelled").alias("cancelled")
    )
    is_cancelled = col("cancelled")
    line_count = col("lines")
    issues = {
        "no_lines": when(~is_cancelled & line_count.isNull(), 0),
        "cancelled_with_lines": when(is_cancelled, line_count),
        "no_header": when(is_cancelled.isNull(), line_count),
        "missing_amount": nullifzero("incomplete"),
        "wrong_line_total": nullifzero("miscalculated"),
    }
    audited_orders = headers.join(line_stats, "order_id", "full").withColumns(issues)
    return audited_orders.unpivot(
        "order_id", list(issues), "issue", "line_count"
    ).where("line_count IS NOT NULL")


def audit_order_totals(
    orders: DataFrame, lines: DataFrame, rules: PriceRules = STANDARD_PRICES
) -> DataFrame:
    """Return orders whose stored amounts don't reconcile with their lines; ``wrong_amounts`` lists the mismatches."""
    expected_amounts = rules.amounts(col("line_sum"))
    mismatches = [
        when(~col(name).eqNullSafe(amount), name)
        for name, amount in expected_amounts.items()
    ]
    audited_orders = orders.join(sum_order_lines(lines), "order_id").select(
        "order_id",
        "line_count",
        col("total").alias("stored_total"),
        expected_amounts["total"].alias("priced_total"),
        concat_ws(", ", *mismatches).alias("wrong_amounts"),
    )
    return audited_orders.where("wrong_amounts != ''")


def _count_rows_where(condition: Column) -> Column:
    return zeroifnull(F.sum(when(condition, col("rows"))))
