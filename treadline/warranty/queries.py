"""Warranty reports and models on the tables in ``data_dir``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from treadline.functions.dates import REPORTING_DATE
from treadline.functions.stats import sensor_mean
from treadline.plans.star import Star
from treadline.session import job
from treadline.sources.schemas import TIRE_SET_KEY
from treadline.warranty import (
    adjusted_rates,
    correlation,
    costs,
    evidence,
    lifetimes,
    risk,
)


@job
def top_claim_rate_models(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the products with the most warranty claims per order.

    Claim and order counts are included because rates from small samples are unreliable.
    """
    return costs.get_highest_claim_rates(Star.at(spark, data_dir), count)


@job
def warranty_cost_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize claim outcomes and costs by year, category and reason.

    Payouts on denied claims are reported separately because they indicate claim processing errors.
    """
    return costs.summarize_costs_by_reason(Star.at(spark, data_dir))


@job
def product_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each product's sales, claims, service visits, readings and warranty cost as a share of revenue.

    Products with no sales are included. Visits and readings are deduplicated.
    """
    return costs.score_products(Star.at(spark, data_dir))


@job
def repeated_claims(
    spark: SparkSession, data_dir: str, within_days: int = 7
) -> DataFrame:
    """Find likely duplicate claims refiled under a new ID.

    These match a claim up to ``within_days`` earlier on customer, product and reason, and may have been paid twice.
    """
    return evidence.find_refiled_claims(
        Star.at(spark, data_dir)["warranty_claims"], within_days
    )


@job
def claim_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each claim to its most likely originating order.

    Claims have no order ID, so this uses the customer's latest order of the product on or before the claim date.
    The match provides the tire's age and the store that sold it.
    """
    star = Star.at(spark, data_dir)
    return evidence.join_latest_purchase(star["warranty_claims"], star["fact_sales"])


@job
def readings_before_claim(
    spark: SparkSession, data_dir: str, days: int = 90
) -> DataFrame:
    """Summarize sensor readings in the lookback window before each claim.

    This helps claim handlers check whether the tires were underinflated or already worn.
    """
    star = Star.at(spark, data_dir)
    return evidence.attach_sensor_evidence(
        star["warranty_claims"], star["tire_telemetry"], days
    )


@job
def pressure_claim_correlation(
    spark: SparkSession, data_dir: str, grain: Sequence[str] = TIRE_SET_KEY
) -> DataFrame:
    """Compute the Pearson correlation between mean tire pressure and claims.

    A negative value means lower pressure is associated with more claims. ``grain`` defaults to the tire set, but
    can also be the customer or the product alone.
    """
    star = Star.at(spark, data_dir)
    factors = {"pressure": sensor_mean("tire_pressure_psi")}
    correlations = correlation.correlate_with_claims(
        star["tire_telemetry"], star["warranty_claims"], factors, grain
    )
    return correlations.drop("factor")


@job
def claim_factor_correlation(
    spark: SparkSession, data_dir: str, grain: Sequence[str] = TIRE_SET_KEY
) -> DataFrame:
    """Rank ten driving factors by the strength of their correlation with claims.

    Each factor is evaluated independently, so correlated factors can confound each other.
    """
    star = Star.at(spark, data_dir)
    factors = correlation.build_driving_factor_aggregates()
    correlations = correlation.correlate_with_claims(
        star["tire_telemetry"], star["warranty_claims"], factors, grain
    )
    return correlation.rank_by_strength(correlations)


@job
def rotation_effect_on_claims(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compare claim rates in months 7-12 for tire sets with and without a rotation in their first six months.

    Owners choose whether to rotate, so differences may reflect selection bias and do not establish causation.
    """
    return lifetimes.compute_rotation_effect(Star.at(spark, data_dir), as_of)


@job
def claim_free_survival(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Estimate each category's Kaplan-Meier curve for the time from purchase to first claim.

    Unlike a raw claim rate, this accounts for right-censoring, so recent purchases do not bias the estimate.
    """
    return lifetimes.fit_kaplan_meier(
        lifetimes.build_life_table(Star.at(spark, data_dir), as_of)
    )


@job
def claim_age_weibull_fit(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Fit a Weibull model of time to first claim per category and estimate the first-year claim probability.

    A ``shape`` above 1 indicates wear-out failures; below 1 indicates early defects.
    """
    return lifetimes.fit_weibull(
        lifetimes.build_life_table(Star.at(spark, data_dir), as_of)
    )


@job
def warranty_reserve(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE, days: int = 365
) -> DataFrame:
    """Estimate each category's warranty reserve over the next ``days`` for tires already sold.

    The estimate covers only first claims and assumes that the warranty has no time limit.
    """
    return lifetimes.expected_claims(Star.at(spark, data_dir), as_of, days)


@job
def adjusted_claim_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's claim rate adjusted for customer mix.

    Products favored by heavy-use fleets have inflated raw rates. A ``product_factor`` above 1 indicates an elevated
    claim rate even after adjustment.
    """
    star = Star.at(spark, data_dir)
    return adjusted_rates.adjust_claim_rates(
        star["fact_sales"], star["warranty_claims"]
    )


@job
def claim_risk_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 1, 1)
) -> DataFrame:
    """Score the claim risk of newer tire sets with a model trained on the sensor history of older ones.

    Tire sets with a high ``risk`` are candidates for inspection. ``claimed`` is included for model evaluation;
    the scored rows' labels are never used in training.
    """
    return risk.score_claim_risk(Star.at(spark, data_dir), cutoff)
