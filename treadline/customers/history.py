"""SCD Type 2 history of customer tier, segment and home state, with sales attributed to each version."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from treadline.functions.dates import to_date, midnight
from treadline.functions.money import money_or_zero
from treadline.operators.keyed import latest_per_key, filter_not_null, union_all
from treadline.operators.ordered import lead, prepare_ordered_rows, lag, row_number
from treadline.sources.customer_feed import parse_customer_records
from treadline.sources.schemas import TableSchema
from treadline.sources.scratch import materialize

TRACKED_COLUMNS = ["loyalty_tier", "segment", "home_state"]

CUSTOMER_HISTORY = TableSchema(
    "customer_history",
    {
        "customer_id": "string",
        "version_no": "int",
        **dict.fromkeys(TRACKED_COLUMNS, "string"),
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
    },
    key_width=2,
)


def build_customer_versions(customers_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Build one SCD Type 2 row for each period in which a customer's tracked columns are unchanged.

    The row in ``customers_df`` is the initial version, and each valid feed record takes effect at its ``changed_ts``.
    Timestamp ties are resolved by latest arrival (highest ``feed_id``). An unbounded start or end is null.
    """
    valid_df = (
        parse_customer_records(feed_df)
        .where("reason IS NULL")
        .withColumnRenamed("changed_ts", "valid_from")
    )
    dedup_keys = ["customer_id", "valid_from"]
    deduped_df = latest_per_key(
        valid_df.select(*dedup_keys, "feed_id", *TRACKED_COLUMNS),
        dedup_keys,
        ["feed_id"],
    )
    states_df = materialize(
        union_all([customers_df, deduped_df]).select(
            *dedup_keys, struct(*TRACKED_COLUMNS).alias("state")
        )
    )

    lagged_df = (
        prepare_ordered_rows(states_df, ["customer_id"], ["valid_from"])
        .scan(before=lag(col("state")))
        .rows
    )
    changes_df = lagged_df.where(~col("state").eqNullSafe(col("before")))
    ordered_changes = prepare_ordered_rows(
        changes_df, ["customer_id"], ["valid_from"], sample_from=states_df
    )
    versions_df = ordered_changes.scan(
        version_no=row_number(), successor=lead(struct("valid_from"))
    ).rows
    valid_to = col("successor.valid_from").alias("valid_to")
    return versions_df.select(
        "customer_id", col("version_no").cast("int"), "state.*", "valid_from", valid_to
    )


def attribute_sales_to_versions(
    versions_df: DataFrame, sales_df: DataFrame
) -> DataFrame:
    """Add ``sales_revenue``, attributing each sale to the version effective at the start of its order date.

    Joining on the customer would fan out a fleet customer's orders across all of its versions. Instead, union versions
    and sales, aggregate to one row per customer and day, and forward-fill the effective version.
    """
    start_date = to_date("valid_from")
    effective_date = when(
        col("valid_from") == midnight(start_date), start_date
    ).otherwise(start_date + 1)
    version_starts_df = versions_df.select(
        "customer_id", effective_date.alias("order_date"), "version_no"
    )
    valid_sales_df = filter_not_null(sales_df, "customer_id", "order_date").select(
        "customer_id", "order_date", "line_total"
    )
    revenue_df = (
        union_all([version_starts_df, valid_sales_df])
        .groupBy("customer_id", "order_date")
        .agg(
            F.max("version_no").alias("version_no"),
            F.sum("line_total").alias("line_total"),
        )
        .withColumn(
            "version_no",
            F.max("version_no").over(
                Window.partitionBy("customer_id").orderBy("order_date")
            ),
        )
        .groupBy(CUSTOMER_HISTORY.key)
        .agg(F.sum("line_total").alias("sales_revenue"))
    )
    attributed_df = versions_df.join(revenue_df, CUSTOMER_HISTORY.key, "left")
    return attributed_df.withColumn("sales_revenue", money_or_zero("sales_revenue"))
