"""Data quality reports on the tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from treadline.quality import audits
from treadline.session import job
from treadline.sources.schemas import CORE_TABLES
from treadline.sources.tables import Tables


@job
def foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and orphaned foreign keys for each relationship between the core tables.

    Foreign keys are not enforced, so this shows how many rows the reports drop or group under null.
    """
    return audits.audit_foreign_keys(_load_core_tables(spark, data_dir))


@job
def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and distinct values in every column of the core tables.

    Run it after a load to detect empty columns or duplicate keys.
    """
    return audits.profile_columns(_load_core_tables(spark, data_dir))


@job
def order_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with inconsistent headers and lines, or invalid line totals.

    Reports non-cancelled orders without lines, cancelled orders with lines, lines without a header, and line totals
    that are missing or don't equal quantity times unit price.
    """
    tables = Tables(spark, data_dir)
    return audits.audit_order_lines(tables["sales_orders"], tables["sales_order_items"])


@job
def order_total_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose amounts are missing, or stale because their lines changed after pricing.

    The result is empty if the warehouse is up to date.
    """
    tables = Tables(spark, data_dir)
    return audits.audit_order_totals(
        tables["sales_orders"], tables["sales_order_items"]
    )


def _load_core_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    tables = Tables(spark, data_dir)
    return {name: tables[name] for name in CORE_TABLES}
