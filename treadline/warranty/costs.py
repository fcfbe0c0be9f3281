"""Claim rates and payouts by product and by reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    row_number,
    when,
    year,
)

from treadline.functions.money import money_or_zero, money_sum_or_zero
from treadline.functions.stats import safe_divide, sensor_mean
from treadline.plans.sales_model import SALES_MODEL
from treadline.plans.star import Star

# Maps each output column to the resolution it counts.
_RESOLUTIONS = {"approved": "Approved", "denied": "Denied", "partial": "Partial credit"}


def get_highest_claim_rates(star: Star, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products with the most claims per order."""
    sort_order = [desc_nulls_last("claim_rate_pct"), "product_id"]
    top_products = (
        star["product_claim_rates"].drop("reimbursed").orderBy(*sort_order).limit(top_n)
    )
    return top_products.select(
        row_number().over(Window.orderBy(*sort_order)).alias("position"), "*"
    )


def summarize_costs_by_reason(star: Star) -> DataFrame:
    """Return claim counts by resolution and total payouts for each year, product category and reason."""
    resolution = col("resolution")
    amount = col("reimbursed_amount")
    return (
        star["warranty_claims"]
        .join(star["products"], "product_id", "left")
        .groupBy(year("claim_date").alias("claim_year"), "category", "claim_reason")
        .agg(
            count("*").alias("claim_count"),
            *[
                count_if(resolution == label).alias(name)
                for name, label in _RESOLUTIONS.items()
            ],
            (count("*") - count_if(resolution.isin(*_RESOLUTIONS.values()))).alias(
                "other"
            ),
            money_sum_or_zero(amount).alias("reimbursed"),
            money_sum_or_zero(when(resolution == "Denied", amount)).alias(
                "reimbursed_when_denied"
            ),
        )
    )


def score_products(star: Star) -> DataFrame:
    """Build a scorecard with one row per product. Each fact table is aggregated first to avoid join fan-out."""
    sales = SALES_MODEL.query(
        star, ["sales_revenue", "quantity_sold", "orders_count"], by=["product_id"]
    )
    visits = (
        star["service_events"]
        .groupBy("product_id")
        .agg(count_distinct("service_id").alias("visits"))
    )
    readings = (
        star["tire_telemetry"]
        .select("telemetry_id", "product_id", "tire_pressure_psi")
        .distinct()
        .groupBy("product_id")
        .agg(
            count("*").alias("readings"),
            sensor_mean("tire_pressure_psi").alias("avg_pressure_psi"),
        )
    )
    scorecard = star["products"].select("product_id", "model_name", "category")
    for metrics in (sales, star["product_claims"], visits, readings):
        scorecard = scorecard.join(metrics, "product_id", "left")
    return (
        scorecard.withColumns(
            {name: money_or_zero(name) for name in ("sales_revenue", "reimbursed")}
        )
        .fillna(
            0, ["quantity_sold", "orders_count", "claim_count", "visits", "readings"]
        )
        .withColumn("warranty_cost_share", safe_divide("reimbursed", "sales_revenue"))
    )
