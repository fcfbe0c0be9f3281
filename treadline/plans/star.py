"""The star schema: four dimensions, four facts and three aggregates over the core tables.

Each relation is a Spark SQL template with placeholders for its inputs. The same template yields a DataFrame through
:class:`Star` and a named view through :func:`publish_views`. Spark resolves a view's SQL on every query,
so a published view always reflects the current data in its tables.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Iterable, Mapping
from string import Formatter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from treadline.operators.keyed import union_all
from treadline.session import run_concurrently
from treadline.sources.sales_fact import read_current_sales_fact
from treadline.sources.schemas import CORE_TABLES
from treadline.sources.tables import Tables, Warehouse
from treadline.sources.views import ensure_view_database, create_view

# Views that expose a core table under its star schema name.
_TABLE_ALIASES = {
    "dim_date": "calendar",
    "dim_product": "products",
    "dim_customer": "customers",
    "dim_store": "stores",
    "fact_warranty_claim": "warranty_claims",
    "fact_service": "service_events",
}

_DIMENSIONS_AND_FACTS = {
    **{view: f"SELECT * FROM {{{table}}}" for view, table in _TABLE_ALIASES.items()},
    "fact_telemetry": """
        SELECT telemetry_id, customer_id, product_id, reading_ts, date(reading_ts) AS reading_date,
               * EXCEPT (telemetry_id, customer_id, product_id, reading_ts)
        FROM {tire_telemetry}
    """,
    # One row per order line. order_total repeats on each line of an order and must not be summed.
    # Spark underestimates the size of the well-compressed, column-pruned headers, and without the hint would collect
    # millions of rows on the driver to broadcast them. A sort-merge join can spill to disk and split partitions.
    "fact_sales": """
        SELECT /*+ MERGE(header) */ order_item_id, order_id, customer_id, store_id, order_date, product_id,
               quantity, unit_price, line_total, total AS order_total, status, payment_method
        FROM {sales_order_items} JOIN {sales_orders} AS header USING (order_id)
    """,
}
_AGGREGATES = {
    "v_monthly_sales_by_category": """
        SELECT year, month, category, sum(line_total) AS sales_revenue FROM {categorized_sales} GROUP BY ALL
    """,
    "v_claim_rate_by_model": """
        SELECT * EXCEPT (product_id, reimbursed) FROM {product_claim_rates}
        ORDER BY claim_rate_pct DESC NULLS LAST, product_id
    """,
    "v_tread_wear_trend": "SELECT * EXCEPT (readings) FROM {model_tread_by_month}",
}
VIEWS = {**_DIMENSIONS_AND_FACTS, **_AGGREGATES}

# Unpublished relations shared by the views, reports and streams.
_INTERMEDIATE_VIEWS = {
    # The sales fact at order grain. Lines are aggregated before the header join, reusing the shuffle that
    # the join needs anyway, so this is cheaper than the line-level fact and handles orders of any size.
    "order_sales": """
        SELECT /*+ MERGE(header) */ order_id, customer_id, store_id, order_date, quantity, line_total,
               total AS order_total, status, payment_method
        FROM (
            SELECT order_id, sum(quantity) AS quantity, sum(line_total) AS line_total
            FROM {sales_order_items} GROUP BY order_id
        ) JOIN {sales_orders} AS header USING (order_id)
    """,
    # Sales with a matching product and calendar date.
    "categorized_sales": """
        SELECT sale.*, year, month, category
        FROM {fact_sales} AS sale
        JOIN {products} AS product ON product.product_id = sale.product_id
        JOIN {calendar} ON date_key = order_date
    """,
    "product_orders": "SELECT product_id, count(DISTINCT order_id) AS orders FROM {fact_sales} GROUP BY ALL",
    "product_claims": """
        SELECT product_id, count(*) AS claim_count, sum(reimbursed_amount) AS reimbursed
        FROM {warranty_claims} GROUP BY ALL
    """,
    # Claims per 100 orders: 0 without orders, null with orders but no claims. The rate is computed in integer
    # hundredths to avoid double rounding.
    "product_claim_rates": """
        SELECT product_id, model_name, category,
               zeroifnull(claim_count) AS claim_count,
               zeroifnull(reimbursed) AS reimbursed,
               zeroifnull(orders) AS orders,
               CAST(nvl2(orders, (20000 * claim_count + orders) DIV (2 * orders), 0) * 0.01 AS decimal(22,2))
                   AS claim_rate_pct
        FROM {products}
        LEFT JOIN {product_orders} USING (product_id)
        LEFT JOIN {product_claims} USING (product_id)
    """,
    "product_tread_by_month": """
        SELECT product_id, trunc(date(reading_ts), 'month') AS first_day, count(*) AS readings,
               count(tread_depth_32nds) AS depths, sum(CAST(tread_depth_32nds AS decimal(8,2))) AS depth_sum
        FROM {tire_telemetry} GROUP BY ALL
    """,
    "model_tread_by_month": """
        SELECT model_name, category, CAST(first_day AS timestamp_ntz) AS month, sum(readings) AS readings,
               try_divide(double(sum(depth_sum)), sum(depths)) AS avg_tread_depth_32nds
        FROM {product_tread_by_month} JOIN {products} USING (product_id) GROUP BY ALL
    """,
}


class Star:
    """Look up star schema relations and their underlying tables by name, as lazy DataFrames.

    ``materialized_sales`` is a precomputed sales fact for these tables. If given, it is read instead of joining them.
    """

    def __init__(
        self,
        tables: Mapping[str, DataFrame],
        materialized_sales: DataFrame | None = None,
    ):
        self._tables = tables
        self._stored_sales = materialized_sales
        self._built: dict[str, DataFrame] = {}

    @classmethod
    def at(cls, spark: SparkSession, data_dir: str) -> Star:
        return cls(
            Tables(spark, data_dir), read_current_sales_fact(Warehouse(spark, data_dir))
        )

    def over(self, **overrides: DataFrame) -> Star:
        """Return a copy with some tables or relations overridden, for example by a stream or by changed rows."""
        can_reuse_sales = overrides.keys().isdisjoint(
            _referenced_relations(VIEWS["fact_sales"])
        )
        return Star(
            ChainMap(overrides, self._tables),
            self._stored_sales if can_reuse_sales else None,
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self._build(name)
        return self._built[name]

    def _build(self, name: str) -> DataFrame:
        if name in self._tables:
            return self._tables[name]
        if name == "fact_sales" and self._stored_sales is not None:
            return self._stored_sales
        if name in _TABLE_ALIASES:
            return self[_TABLE_ALIASES[name]]
        template = VIEWS[name] if name in VIEWS else _INTERMEDIATE_VIEWS[name]
        inputs = {
            input_name: self[input_name]
            for input_name in _referenced_relations(template)
        }
        return next(iter(inputs.values())).sparkSession.sql(template, **inputs)


def publish_views(
    tables: Tables, prefix: str = "", table_prefix: str | None = None
) -> list[str]:
    """Create or replace the eleven views and return their names.

    A view name ``prefix`` lets one session publish several warehouses. If it names a database, such as
    ``semantics.``, the views persist across sessions. The underlying tables are registered under ``table_prefix``
    (by default ``prefix`` followed by ``core_``), along with a ``row_counts`` view of each table's row count.
    """
    table_prefix = f"{prefix}core_" if table_prefix is None else table_prefix
    ensure_view_database(tables.spark, prefix)
    ensure_view_database(tables.spark, table_prefix)

    def resolve(name: str) -> str:
        if name in _INTERMEDIATE_VIEWS:
            return f"({render_sql(_INTERMEDIATE_VIEWS[name])})"
        return (table_prefix if name in CORE_TABLES else prefix) + name

    def render_sql(template: str) -> str:
        return template.format(
            **{name: resolve(name) for name in _referenced_relations(template)}
        )

    def publish_view(view: str) -> None:
        create_view(tables.spark, resolve(view), render_sql(VIEWS[view]))

    run_concurrently(
        tables.spark, lambda table: tables.register(table, resolve(table)), CORE_TABLES
    )
    run_concurrently(tables.spark, publish_view, _DIMENSIONS_AND_FACTS)
    run_concurrently(tables.spark, publish_view, _AGGREGATES)
    count_queries = [
        f"SELECT '{table}' AS table_name, count(*) AS rows FROM {resolve(table)}"
        for table in CORE_TABLES
    ]
    create_view(
        tables.spark, f"{table_prefix}row_counts", " UNION ALL ".join(count_queries)
    )
    return [resolve(view) for view in VIEWS]


def describe_views(spark: SparkSession, view_names: Iterable[str]) -> DataFrame:
    """Query each view and return its ``view_name``, ``rows`` and ``column_count``."""

    def describe_view(name: str) -> DataFrame:
        view = spark.table(name)
        return view.select(
            lit(name).alias("view_name"),
            count("*").alias("rows"),
            lit(len(view.columns)).alias("column_count"),
        )

    return union_all(run_concurrently(spark, describe_view, view_names))


def _referenced_relations(template: str) -> list[str]:
    return [name for _, name, _, _ in Formatter().parse(template) if name]
