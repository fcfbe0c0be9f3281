"""Raw feed ingestion: valid records go to typed tables, and invalid ones are quarantined with a rejection reason.

Each feed is parsed once into a staging table. Every write skips rows already in its target table, so loads are
idempotent and can be restarted at any point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from treadline.operators.keyed import union_all
from treadline.sources.customer_feed import parse_customer_records
from treadline.sources.schemas import (
    CUSTOMER_FEED,
    CUSTOMERS,
    TELEMETRY_LINES,
    TIRE_TELEMETRY,
    TableSchema,
)
from treadline.sources.scratch import staged
from treadline.sources.sensor_lines import parse_sensor_lines
from treadline.sources.tables import Warehouse
from treadline.warehouse.merging import filter_newer_changes

CUSTOMER_RECORDS = TableSchema(
    "customer_records",
    {"feed_id": "bigint", "changed_ts": "timestamp_ntz", **CUSTOMERS.types},
)
REJECTED_CUSTOMER_RECORDS = TableSchema(
    "rejected_customer_records", {**CUSTOMER_FEED.types, "reason": "string"}
)
REJECTED_SENSOR_LINES = TableSchema(
    "rejected_sensor_lines", {**TELEMETRY_LINES.types, "reason": "string"}
)


def load_customer_records(warehouse: Warehouse, feed: DataFrame) -> None:
    """Deduplicate and parse the feed, inserting new valid records and quarantining invalid ones."""
    with staged(parse_customer_records(feed.distinct()), warehouse.spark) as records:
        warehouse.table(REJECTED_CUSTOMER_RECORDS).insert_missing(
            records.where("reason IS NOT NULL")
        )
        warehouse.table(CUSTOMER_RECORDS).insert_missing(
            records.where("reason IS NULL")
        )


def merge_customer_feed(warehouse: Warehouse, feed: DataFrame) -> None:
    """Upsert the latest valid record for each customer and quarantine invalid records.

    A changed row's ``action`` indicates whether it was ``inserted`` or ``updated`` since the last full load.
    """
    customers_table = warehouse.table(CUSTOMERS)
    with staged(parse_customer_records(feed), warehouse.spark) as records:
        rejected_records = records.where("reason IS NOT NULL").select(
            REJECTED_CUSTOMER_RECORDS.columns
        )
        warehouse.table(REJECTED_CUSTOMER_RECORDS).insert_missing(
            rejected_records.distinct()
        )
        valid_records = records.where("reason IS NULL").select(CUSTOMER_RECORDS.columns)
        action = coalesce(
            when(col("stored").isNull(), "inserted"), "stored.action", lit("updated")
        )
        changes = filter_newer_changes(
            customers_table,
            valid_records,
            order=["changed_ts", "feed_id"],
            keep=["action"],
        )
        customers_table.upsert(changes.withColumn("action", action))


def load_sensor_lines(warehouse: Warehouse, lines: DataFrame) -> None:
    """Insert the first valid line for each new reading, and quarantine invalid and duplicate lines."""
    telemetry_table = warehouse.table(TIRE_TELEMETRY)
    with staged(parse_sensor_lines(lines), warehouse.spark) as parsed:
        first_line = F.min(struct("line_id", *TIRE_TELEMETRY.values)).alias(
            "first_line"
        )
        deduplicated = (
            parsed.where("reason IS NULL").groupBy("telemetry_id").agg(first_line)
        )
        telemetry_table.insert_missing(
            deduplicated.select("telemetry_id", "first_line.*")
        )
        # Line IDs are unique, so this join has no skew no matter how often a reading was resent.
        rejected_lines = telemetry_table.unknown(parsed, on=["line_id"])
        warehouse.table(REJECTED_SENSOR_LINES).insert_missing(
            rejected_lines.fillna({"reason": "duplicate"})
        )


def union_record_outcomes(
    accepted: DataFrame, rejected: DataFrame, id_column: str, schema: TableSchema
) -> DataFrame:
    """Return each record's ``outcome``: ``accepted`` with the ``schema`` columns, or its rejection reason with nulls."""
    return union_all(
        [
            accepted.select(
                id_column, lit("accepted").alias("outcome"), *schema.columns
            ),
            rejected.select(id_column, col("reason").alias("outcome")),
        ]
    ).where(col(id_column).isNotNull())
