"""Warehouse jobs. Each reads ``data_dir``, writes stored tables under ``output_dir`` and returns a report.

Without an ``output_dir``, tables are written to a scratch directory that lives as long as the application. With one,
every job is idempotent and can be rerun or restarted after an interruption. Full loads can partition the dated
tables by day (``by_day``); all later writes preserve that layout.
"""

from __future__ import annotations

import logging
from dataclasses import fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from treadline.functions.money import ORDER_AMOUNTS
from treadline.operators.keyed import union_all
from treadline.plans.sales_model import METRIC_TYPES, SALES_MODEL
from treadline.plans.star import Star, publish_views
from treadline.session import run_concurrently, job
from treadline.sources.sales_fact import read_current_sales_fact, store_sales_fact
from treadline.sources.schemas import (
    CALENDAR,
    CORE_TABLES,
    CUSTOMERS,
    MONEY_TOTAL,
    SALES_ORDER_ITEMS,
    SALES_ORDERS,
    TIRE_TELEMETRY,
)
from treadline.sources.stored import StoredTable
from treadline.sources.tables import Tables, Warehouse
from treadline.streaming.readings import ingest_readings
from treadline.warehouse import feeds, line_changes
from treadline.warehouse.calendar_days import build_activity_calendar
from treadline.warehouse.demo_data import DemoDataGenerator, Volumes
from treadline.warehouse.load import (
    conform_core_tables,
    count_rows,
    load_tables,
    summarize_tables,
)
from treadline.warehouse.order_lines import build_order_items, number_order_lines
from treadline.warehouse.pricing import apply_order_totals
from treadline.warehouse.shared_catalog import SharedCatalog

_log = logging.getLogger(__name__)


@job
def warehouse_full_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    by_day: bool | None = None,
) -> DataFrame:
    """Validate and reload the nine core tables with priced orders; return their row counts and control totals.

    Exact duplicates are dropped. A null key, or two different rows with the same key, fails the load before anything
    is overwritten. Use the report to reconcile the load with its source.
    """
    warehouse = Warehouse(spark, output_dir, by_day)
    load_tables(warehouse, conform_core_tables(Tables(spark, data_dir)))
    return summarize_tables(warehouse)


@job
def warehouse_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    by_day: bool | None = None,
    view_prefix: str = "",
) -> DataFrame:
    """Load, price and publish the warehouse, then return its key metrics by year and order status.

    This is the only job needed for a nightly rebuild. It logs the row counts and publishes them as
    ``core_row_counts``, along with the views and ``sales_model``. These are registered in the session, or in a
    database if ``view_prefix`` names one, such as ``semantics.``.
    """
    warehouse = Warehouse(spark, output_dir, by_day)
    load_tables(
        warehouse,
        conform_core_tables(Tables(spark, data_dir), keep_copies=True),
        fold_copies=True,
    )
    _log.info(
        "Rows loaded into %s: %s", warehouse.root, dict(count_rows(warehouse).collect())
    )
    publish_views(warehouse, view_prefix)
    SALES_MODEL.publish(spark, "sales_model", view_prefix)
    return SALES_MODEL.query(
        Star(warehouse), [*METRIC_TYPES, "billed_total"], by=["year", "status"]
    )


@job
def warehouse_daily_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    by_day: bool | None = None,
) -> DataFrame:
    """Apply the customer, order line and sensor feeds to the warehouse, and summarize the four affected tables.

    This is the only job needed between full loads. It first loads any of the four tables that are missing, then
    reprices the orders whose lines have changed and quarantines records that cannot be loaded.
    """
    source = Tables(spark, data_dir)
    warehouse = Warehouse(spark, output_dir, by_day)
    table_names = [
        schema.name
        for schema in (CUSTOMERS, SALES_ORDERS, SALES_ORDER_ITEMS, TIRE_TELEMETRY)
    ]
    missing_tables = [name for name in table_names if not warehouse.holds(name)]
    load_tables(
        warehouse,
        conform_core_tables(source, missing_tables, keep_copies=True),
        fold_copies=True,
    )

    def update_orders() -> None:
        lines = warehouse.table(SALES_ORDER_ITEMS)
        line_changes.merge_line_changes(lines, source["order_item_changes"])
        line_changes.reprice_changed_orders(
            warehouse.table(SALES_ORDERS), lines, unpriced=source["sales_orders"]
        )

    update_customers = partial(
        feeds.merge_customer_feed, warehouse, source.spread("customer_feed")
    )
    update_readings = partial(
        feeds.load_sensor_lines, warehouse, source.spread("telemetry_lines")
    )
    run_concurrently(
        spark,
        lambda update: update(),
        [update_orders, update_customers, update_readings],
    )
    return summarize_tables(warehouse, table_names)


@job
def warehouse_shared_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    by_day: bool | None = None,
    table_database: str = "tire_core",
    view_database: str = "tire_semantics",
) -> DataFrame:
    """Register a warehouse in the catalog and populate it, reporting what another session sees after each stage.

    The tables are created empty and published once. Then they are loaded, the readings are streamed in and the
    line changes are merged. The report confirms that every write is visible to SQL users without republishing.
    """
    source = Tables(spark, data_dir)
    warehouse = Warehouse(spark, output_dir, by_day)
    catalog = SharedCatalog(warehouse, table_database, view_database)
    catalog.declare()
    summaries = [catalog.seen_elsewhere("declared")]
    batch_tables = CORE_TABLES.keys() - {TIRE_TELEMETRY.name}
    load_tables(
        warehouse,
        conform_core_tables(source, batch_tables, keep_copies=True),
        fold_copies=True,
    )
    summaries.append(catalog.seen_elsewhere("loaded"))
    # The table was just truncated, so the stream must not resume from an earlier checkpoint.
    backfill_job = f"refill_readings_{warehouse.table(TIRE_TELEMETRY).version()}"
    ingest_readings(
        source.stream(TIRE_TELEMETRY.name), warehouse, job=backfill_job
    ).awaitTermination()
    summaries.append(catalog.seen_elsewhere("streamed"))
    line_changes.merge_line_changes(
        warehouse.table(SALES_ORDER_ITEMS), source["order_item_changes"]
    )
    return union_all([*summaries, catalog.seen_elsewhere("merged")])


@job
def demo_dataset_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    volumes: Volumes | None = None,
) -> DataFrame:
    """Populate a warehouse with synthetic data over the calendar in ``data_dir``, and return the row counts.

    Without ``volumes``, each table present in ``data_dir`` is generated with the same row count. This gives a
    full-size dataset that contains no real customer data.
    """
    source = Tables(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    if volumes is None:
        table_names = [
            field.name for field in fields(Volumes) if source.holds(field.name)
        ]
        volumes = Volumes(
            **dict(
                run_concurrently(
                    spark, lambda name: (name, source[name].count()), table_names
                )
            )
        )
    load_tables(warehouse, DemoDataGenerator(source["calendar"], volumes).tables())
    return count_rows(warehouse)


@job
def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each core table."""
    return count_rows(Tables(spark, data_dir))


@job
def calendar_extend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extend the stored calendar to cover the date range of the fact tables, and return only the inserted days.

    Monthly reports exclude sales on days missing from the calendar, so run this first.
    """
    source = Tables(spark, data_dir)
    return (
        Warehouse(spark, output_dir)
        .seeded(CALENDAR, source)
        .insert_missing(build_activity_calendar(source))
    )


@job
def order_totals_update(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Price every stored order header from its lines.

    Headers are entered before their lines are known, so their amounts are provisional until this has run. An order
    without lines keeps its existing amounts.
    """
    source = Tables(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    priced = apply_order_totals(
        warehouse.current(SALES_ORDERS, source),
        warehouse.current(SALES_ORDER_ITEMS, source),
    )
    warehouse.table(SALES_ORDERS).replace(priced)
    return warehouse["sales_orders"]


@job
def fact_sales_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    by_day: bool | None = None,
) -> DataFrame:
    """Materialize the join of lines and headers; warehouse reports read it until either table changes."""
    source = Tables(spark, data_dir)
    warehouse = Warehouse(spark, output_dir, by_day)
    _seed_lines_and_orders(warehouse, source)
    store_sales_fact(warehouse, Star(warehouse)["fact_sales"])
    return read_current_sales_fact(warehouse)


@job
def order_lines_expand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the stored order lines with deterministic synthetic lines for the source headers.

    Use this to populate a test system that has only headers. Cancelled orders get no lines.
    """
    lines = Warehouse(spark, output_dir).table(SALES_ORDER_ITEMS)
    lines.replace(build_order_items(Tables(spark, data_dir)["sales_orders"]))
    return lines.read_declared()


@job
def order_lines_renumber(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the order lines without gaps, within each order and across the whole table.

    Invoices and exports need consecutive numbers, which line ids don't provide.
    """
    return number_order_lines(Tables(spark, data_dir)["sales_order_items"])


@job
def order_items_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into the stored order lines, and return each line with its ``change_id``.

    The latest change by event time wins, regardless of arrival order, so a late-arriving correction can't overwrite
    a newer one or restore a deleted line.
    """
    source = Tables(spark, data_dir)
    lines = Warehouse(spark, output_dir).seeded(SALES_ORDER_ITEMS, source)
    line_changes.merge_line_changes(lines, source["order_item_changes"])
    return lines.read().select(*SALES_ORDER_ITEMS.columns, "change_id")


@job
def order_totals_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the line changes, then reprice and return only the affected orders.

    Moving a line between orders affects both. An order with no remaining lines reverts to the amounts it was
    entered with.
    """
    source = Tables(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    lines, orders = _seed_lines_and_orders(warehouse, source)
    line_changes.merge_line_changes(lines, source["order_item_changes"])
    line_changes.reprice_changed_orders(orders, lines, unpriced=source["sales_orders"])
    return (
        orders.read().where("touched").select("order_id", "line_count", *ORDER_AMOUNTS)
    )


@job
def monthly_sales_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the line changes into the stored monthly revenue, and return the revenue before and after.

    This shows finance which reported months were restated. After the first run, only changed lines are aggregated.
    """
    source = Tables(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    lines = warehouse.seeded(SALES_ORDER_ITEMS, source)
    line_changes.merge_line_changes(lines, source["order_item_changes"])
    line_changes.restate_monthly_sales(warehouse, lines, Star(source))
    revenue_change = (col("revenue_after") - col("revenue_before")).cast(MONEY_TOTAL)
    return (
        warehouse.table(line_changes.MONTHLY_SALES)
        .read()
        .withColumn("revenue_change", revenue_change)
    )


@job
def customer_feed_conform(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse and store the raw customer records, quarantine invalid ones, and return each record's outcome.

    A quarantined record keeps its payload, so that it can be fixed and resubmitted.
    """
    warehouse = Warehouse(spark, output_dir)
    feeds.load_customer_records(warehouse, Tables(spark, data_dir)["customer_feed"])
    accepted = warehouse.table(feeds.CUSTOMER_RECORDS).read()
    rejected = warehouse.table(feeds.REJECTED_CUSTOMER_RECORDS).read()
    return feeds.union_record_outcomes(accepted, rejected, "feed_id", CUSTOMERS)


@job
def customers_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the customer feed into the stored customers, and report each as inserted, updated or kept.

    A customer's latest valid record replaces the entire row. Invalid records are quarantined and are not
    applied.
    """
    source = Tables(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    customers = warehouse.seeded(CUSTOMERS, source)
    feeds.merge_customer_feed(warehouse, source.spread("customer_feed"))
    return (
        customers.read().select(*CUSTOMERS.columns, "action").fillna({"action": "kept"})
    )


@job
def telemetry_files_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate and load uploaded sensor lines into the stored readings, and return each line's outcome.

    The first valid line for each reading is kept. Every other line is quarantined with its file name and a
    rejection reason.
    """
    warehouse = Warehouse(spark, output_dir)
    feeds.load_sensor_lines(
        warehouse, Tables(spark, data_dir).spread("telemetry_lines")
    )
    accepted = warehouse.table(TIRE_TELEMETRY).read()
    rejected = warehouse.table(feeds.REJECTED_SENSOR_LINES).read()
    return feeds.union_record_outcomes(accepted, rejected, "line_id", TIRE_TELEMETRY)


def _seed_lines_and_orders(warehouse: Warehouse, source: Tables) -> list[StoredTable]:
    return run_concurrently(
        warehouse.spark,
        partial(warehouse.seeded, source=source),
        [SALES_ORDER_ITEMS, SALES_ORDERS],
    )
