"""Materialized sales fact table, which avoids the largest shuffle in the reports.

Order lines have no date, so even a single-month report has to join all of them to their headers. This table stores
the join result and can be partitioned by day. It becomes stale as soon as either source table is written to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from treadline.sources.schemas import FACT_SALES, SALES_ORDER_ITEMS, SALES_ORDERS
from treadline.sources.stored import ProgressMarker
from treadline.sources.tables import Warehouse

_JOIN_JOB = "joining"


def store_sales_fact(warehouse: Warehouse, sales: DataFrame) -> None:
    """Write ``sales``, built from the warehouse's current orders and lines, if the fact table is missing or stale."""
    if read_current_sales_fact(warehouse) is None:
        warehouse.table(FACT_SALES).replace(
            sales, ProgressMarker(_JOIN_JOB, _get_source_version(warehouse))
        )


def read_current_sales_fact(warehouse: Warehouse) -> DataFrame | None:
    """Return the materialized fact table, or ``None`` if it is missing or stale."""
    fact_table = warehouse.table(FACT_SALES)
    is_current = fact_table.exists() and fact_table.progress(
        _JOIN_JOB
    ) == _get_source_version(warehouse)
    return fact_table.read_declared() if is_current else None


def _get_source_version(warehouse: Warehouse) -> int:
    return (
        warehouse.table(SALES_ORDERS).version()
        + warehouse.table(SALES_ORDER_ITEMS).version()
    )
