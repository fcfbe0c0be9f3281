"""Customer reports on the tables in ``data_dir``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from treadline.customers import history, identity, recommendations, value
from treadline.plans.star import Star
from treadline.session import job
from treadline.sources.tables import Tables, Warehouse


@job
def customer_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each account's purchases, claims, service visits and sensor activity.

    Accounts with no activity are included. Duplicate visits and readings are counted once.
    """
    return value.summarize_customers(Star.at(spark, data_dir))


@job
def customer_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of customer tier, segment and state, and attribute sales to each version.

    The customers table holds only current values, so it would attribute last year's sales to this year's tier.
    Each sale is attributed to the version in effect at the start of its order date.
    """
    tables = Tables(spark, data_dir)
    history_table = Warehouse(spark, output_dir).table(history.CUSTOMER_HISTORY)
    history_table.replace(
        history.build_customer_versions(
            tables["customers"], tables.spread("customer_feed")
        )
    )
    return history.attribute_sales_to_versions(
        history_table.read(), Star.at(spark, data_dir)["order_sales"]
    )


@job
def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly retention and revenue for each cohort of first-time buyers.

    Comparing cohorts at the same age shows whether newer customers are more or less loyal.
    """
    return value.cohort_retention(Star.at(spark, data_dir))


@job
def customer_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all buyers by revenue and report their cumulative revenue share.

    This shows how much revenue depends on a few fleet customers.
    """
    return value.revenue_concentration(Star.at(spark, data_dir))


@job
def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that belong to the same buyer, matching on email and phone number.

    Duplicate sign-ups inflate customer counts. Matches are transitive across any number of accounts; blank
    emails and all-zero phone numbers are ignored.
    """
    return identity.resolve_identities(Tables(spark, data_dir).spread("customers"))


@job
def product_recommendations(
    spark: SparkSession, data_dir: str, before: date = date(2024, 7, 1), count: int = 5
) -> DataFrame:
    """Recommend the products each buyer is most likely to want next, excluding past purchases.

    Only orders dated earlier than ``before`` are used, so later orders can serve as a holdout set.
    """
    return recommendations.recommend_products(Star.at(spark, data_dir), before, count)
