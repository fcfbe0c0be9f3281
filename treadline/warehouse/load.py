"""Full load: validate the core tables, price the orders and overwrite the stored tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, lit, raise_error

from treadline.functions.money import STANDARD_PRICES, PriceRules, money_sum
from treadline.operators.copies import deduplicate_for_join
from treadline.operators.keyed import union_all
from treadline.session import run_concurrently
from treadline.sources.schemas import (
    CORE_TABLES,
    SALES_ORDER_ITEMS,
    SALES_ORDERS,
    TableSchema,
)
from treadline.sources.stored import Commit, StoredTable
from treadline.sources.tables import Tables, Warehouse
from treadline.warehouse.pricing import apply_order_totals

# The column summed to reconcile each monetary table with its source.
_CONTROL_TOTAL_COLUMNS = {
    "sales_orders": "total",
    "sales_order_items": "line_total",
    "warranty_claims": "reimbursed_amount",
}


def conform_table(
    rows: DataFrame, schema: TableSchema, by_position: bool = False
) -> DataFrame:
    """Conform ``rows`` to the column names, order and types in ``schema``.

    A missing column takes its default, or raises an error if it has none; existing nulls are preserved. A null
    key raises an error when the result is evaluated.
    """
    if by_position:
        rows = rows.toDF(*schema.columns)
    input_columns = {name.lower() for name in rows.columns}
    missing = [
        name
        for name in schema.columns
        if name not in input_columns and name not in schema.defaults
    ]
    if missing:
        raise ValueError(f"{schema.name} lacks the declared columns {missing}")
    columns = []
    for name, data_type in schema.types.items():
        value = (
            col(name) if name in input_columns else lit(schema.defaults[name])
        ).cast(data_type)
        if name in schema.key:
            value = coalesce(
                value, raise_error(f"{schema.name} has a row with a null {name}")
            )
        columns.append(value.alias(name))
    return rows.select(columns)


def check_unique_keys(rows: DataFrame, schema: TableSchema) -> None:
    """Raise ``ValueError`` on a duplicate key. Only the key columns are read and shuffled."""
    duplicates = rows.groupBy(schema.key).count().where("count > 1")
    key = duplicates.agg(F.min(concat_ws(" ", *schema.key))).first()[0]
    if key is not None:
        raise ValueError(f"{schema.name} has differing rows with the key {key}")


def conform_core_tables(
    source: Tables, names: Iterable[str] = CORE_TABLES, keep_copies: bool = False
) -> dict[str, DataFrame]:
    """Conform the core tables of ``source`` (all nine by default), dropping exact duplicates unless ``keep_copies``."""

    def conform(name: str) -> tuple[str, DataFrame]:
        rows = conform_table(source.as_delivered(name), CORE_TABLES[name])
        return name, rows if keep_copies else rows.distinct()

    return dict(run_concurrently(source.spark, conform, names))


def load_tables(
    warehouse: Warehouse,
    tables: Mapping[str, DataFrame],
    rules: PriceRules = STANDARD_PRICES,
    fold_copies: bool = False,
) -> None:
    """Overwrite stored core tables with ``tables``, pricing the order headers.

    The tables are staged concurrently and their keys validated in the new files before any commit. Invalid input,
    an interruption during staging or a concurrent write to any of them therefore leaves the warehouse unchanged.

    With ``fold_copies``, exact duplicates are dropped in the shuffles that the load already needs. This scans
    ``tables`` more than once, so it is best suited to DataFrames read directly from files.
    """
    targets = {name: warehouse.table(CORE_TABLES[name]) for name in tables}
    lines_name = SALES_ORDER_ITEMS.name
    orders_name = SALES_ORDERS.name
    commits: dict[StoredTable, Commit] = {}

    def stage(name: str, rows: DataFrame) -> DataFrame:
        table = targets[name]
        commits[table] = table.stage(rows, fold_copies and name != orders_name)
        staged_rows = table.rows_of(commits[table])
        check_unique_keys(staged_rows, table.schema)
        return staged_rows

    def load(name: str) -> None:
        rows = tables[name]
        if name == orders_name:
            if fold_copies:
                # Deduplicate the headers in the same shuffle that joins them to their lines.
                rows = deduplicate_for_join(rows, SALES_ORDERS.key)
            # Price the headers from the staged lines, so that the lines are deduplicated only once.
            rows = apply_order_totals(
                rows,
                (
                    stage(lines_name, tables[lines_name])
                    if lines_name in tables
                    else warehouse[lines_name]
                ),
                rules,
            )
        stage(name, rows)

    run_concurrently(
        warehouse.spark,
        load,
        [name for name in tables if name != lines_name or orders_name not in tables],
    )
    for table, commit in commits.items():
        table.check_is_next(commit)
    for table, commit in commits.items():
        table.commit(commit)


def summarize_tables(
    tables: Mapping[str, DataFrame], names: Iterable[str] = CORE_TABLES
) -> DataFrame:
    """Return each core table's row count (``rows``) and control total (``amount``), if any, sorted by table name."""
    summaries = (
        tables[name].select(
            lit(name).alias("table_name"),
            count("*").alias("rows"),
            money_sum(_CONTROL_TOTAL_COLUMNS.get(name, lit(None))).alias("amount"),
        )
        for name in names
    )
    return union_all(summaries).orderBy("table_name")


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each core table's row count (``rows``), sorted by table name."""
    return summarize_tables(tables).drop("amount")
