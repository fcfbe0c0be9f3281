"""Customer value, cohort retention and revenue concentration metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, trunc

from treadline.functions.dates import month_index
from treadline.functions.money import money_or_zero, money_sum_or_zero
from treadline.functions.stats import safe_divide
from treadline.operators.keyed import filter_not_null
from treadline.operators.ordered import prepare_ordered_rows, row_number, running_sum
from treadline.plans.star import Star
from treadline.sources.schemas import MONEY_TOTAL
from treadline.sources.scratch import materialize


def summarize_customers(star: Star) -> DataFrame:
    """Return one row per account. Each fact table is aggregated by customer first to avoid join fan-out."""
    sales = (
        star["order_sales"]
        .groupBy("customer_id")
        .agg(
            F.sum("line_total").alias("sales_revenue"),
            count("*").alias("orders_count"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    claims = (
        star["warranty_claims"]
        .groupBy("customer_id")
        .agg(
            count("*").alias("claim_count"),
            F.sum("reimbursed_amount").alias("reimbursed"),
        )
    )
    visits = (
        star["service_events"]
        .groupBy("customer_id")
        .agg(
            count_distinct("service_id").alias("visits"),
            F.max("service_date").alias("last_service_date"),
        )
    )
    readings = (
        star["tire_telemetry"]
        .groupBy("customer_id")
        .agg(
            count_distinct("telemetry_id").alias("readings"),
            F.max("reading_ts").alias("last_reading_ts"),
        )
    )
    summary = star["customers"].select("customer_id", "segment", "loyalty_tier")
    for metrics in (sales, claims, visits, readings):
        summary = summary.join(metrics, "customer_id", "left")
    amounts = {name: money_or_zero(name) for name in ("sales_revenue", "reimbursed")}
    return summary.withColumns(amounts).fillna(
        0, ["orders_count", "claim_count", "visits", "readings"]
    )


def cohort_retention(star: Star) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first purchase month."""
    monthly_revenue = (
        filter_not_null(star["order_sales"], "customer_id", "order_date")
        .groupBy("customer_id", trunc("order_date", "month").alias("month"))
        .agg(F.sum("line_total").alias("revenue"))
    )
    # Both windows have at most one row per month in each partition. The whole cohort is active in its first month.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        monthly_revenue.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            (month_index("month") - month_index("cohort_month")).alias("months_since"),
        )
        .agg(
            count("*").alias("active_customers"),
            money_sum_or_zero("revenue").alias("sales_revenue"),
        )
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_customers",
            safe_divide("active_customers", cohort_size).alias("retention"),
            "sales_revenue",
        )
    )


def revenue_concentration(star: Star) -> DataFrame:
    """Rank all buyers by descending revenue, with cumulative revenue and cumulative share."""
    revenue = col("sales_revenue")
    sales_by_customer = filter_not_null(star["order_sales"], "customer_id").groupBy(
        "customer_id"
    )
    revenues = materialize(
        sales_by_customer.agg(money_sum_or_zero("line_total").alias("sales_revenue"))
    )
    ranking = prepare_ordered_rows(
        revenues.withColumn("falling", -revenue),
        key=[],
        order=["falling", "customer_id"],
    )
    return ranking.scan(
        position=row_number(), running_revenue=running_sum(revenue)
    ).rows.select(
        "customer_id",
        revenue,
        "position",
        col("running_revenue").cast(MONEY_TOTAL),
        safe_divide("running_revenue", revenues.agg(F.sum(revenue)).scalar()).alias(
            "running_share"
        ),
    )
