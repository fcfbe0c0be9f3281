"""Survival analysis of tire sets, from first purchase to first warranty claim.

Claims and service events are deduplicated by day before being joined to tire sets, and tire sets are aggregated
by category and age before model fitting. This limits intermediate results to one row per key and day.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    exp,
    expm1,
    lit,
    log,
    log1p,
    product,
    sequence,
    sort_array,
    struct,
    when,
)

from treadline.functions.money import money_sum_or_zero
from treadline.functions.stats import safe_divide, share
from treadline.operators.keyed import filter_not_null
from treadline.plans.star import Star
from treadline.sources.schemas import TIRE_SET_KEY
from treadline.sources.scratch import materialize

# Bisection searches for the log of the Weibull shape within +/- this range, to double precision.
_LOG_SHAPE_RANGE = 32.0
_BISECTION_STEPS = 52


def compute_rotation_effect(
    star: Star, as_of: date, care_days: int = 180, follow_days: int = 365
) -> DataFrame:
    """Compare claim rates per category for tire sets with and without a rotation in their first ``care_days``.

    Only claims after that period count, so early failures are not attributed to a missed rotation.
    Tire sets observed for less than ``follow_days`` are excluded.
    """
    rotations = _select_event_days(
        star["service_events"].where("service_type = 'Rotation'"), "service_date"
    )
    claims = _select_event_days(star["warranty_claims"], "claim_date")
    events = rotations.withColumn("is_claim", lit(False)).union(
        claims.withColumn("is_claim", lit(True))
    )
    age = datediff("day", "start")
    is_claim = col("is_claim")
    return (
        _get_first_purchases(star, as_of - timedelta(days=follow_days))
        .join(events.distinct(), TIRE_SET_KEY, "left")
        .groupBy(*TIRE_SET_KEY)
        .agg(
            (count_if(~is_claim & age.between(0, care_days)) > 0).alias("rotated"),
            (count_if(is_claim & age.between(care_days + 1, follow_days)) > 0).alias(
                "has_claimed"
            ),
        )
        .join(star["products"], "product_id")
        .groupBy("category", "rotated")
        .agg(
            count("*").alias("subjects"),
            count_if("has_claimed").alias("claimed"),
            share(col("has_claimed")).alias("claim_share"),
        )
    )


def build_life_table(star: Star, as_of: date) -> DataFrame:
    """Count tire sets leaving observation (``ended``) and their ``failures`` by category and ``age_days``.

    Observation ends at the first claim on or after the first purchase, or is right-censored at ``as_of``.
    """
    claims = _select_event_days(
        star["warranty_claims"].where(col("claim_date") <= as_of), "claim_date"
    )
    return (
        _get_first_purchases(star, as_of)
        .join(claims.distinct(), TIRE_SET_KEY, "left")
        .groupBy(*TIRE_SET_KEY, "start")
        .agg(F.min(when(col("day") >= col("start"), col("day"))).alias("failed"))
        .join(star["products"], "product_id")
        .groupBy(
            "category",
            datediff(coalesce("failed", lit(as_of)), "start").alias("age_days"),
        )
        .agg(count("*").alias("ended"), count("failed").alias("failures"))
    )


def fit_kaplan_meier(life_table: DataFrame) -> DataFrame:
    """Estimate each category's claim-free survival probability at every failure age in a life table."""
    age_asc_window = Window.partitionBy("category").orderBy("age_days")
    age_desc_window = Window.partitionBy("category").orderBy(desc("age_days"))
    return (
        life_table.select(
            "category",
            "age_days",
            F.sum("ended").over(age_desc_window).alias("at_risk"),
            "failures",
        )
        .where("failures > 0")
        .withColumn(
            "survival",
            product(1 - safe_divide("failures", "at_risk")).over(age_asc_window),
        )
    )


def fit_weibull(life_table: DataFrame) -> DataFrame:
    """Fit a Weibull distribution per category to a right-censored life table by maximum likelihood.

    Time is the age plus one, so that a claim on the day of purchase has a positive time. For a given shape the
    optimal scale has a closed form. The remaining shape equation is monotonic and is solved by bisection.
    """
    log_time = log1p("age_days")
    failures = col("failures")
    category_stats = life_table.groupBy("category").agg(
        F.sum("ended").alias("subjects"),
        F.sum(failures).alias("failures"),
        (count_if(failures > 0) >= 2).alias("can_fit"),
        F.max(log_time).alias("longest"),
        safe_divide(F.sum(failures * log_time), F.sum(failures)).alias("mean_failure"),
        sort_array(collect_list(struct(log_time.alias("log_time"), "ended"))).alias(
            "ages"
        ),
    )

    def power_sum(shape: Column, log_weighted: bool = False) -> Column:
        """Sum time ** shape over all tire sets, normalizing by the maximum time to avoid overflow."""

        def add_term(acc: Column, age_bucket: Column) -> Column:
            term = age_bucket["ended"] * exp(
                shape * (age_bucket["log_time"] - col("longest"))
            )
            return acc + (term * age_bucket["log_time"] if log_weighted else term)

        return aggregate("ages", lit(0.0), add_term)

    def bisect(log_shape: Column, iteration: Column) -> Column:
        shape = exp(log_shape)
        step = _LOG_SHAPE_RANGE * F.pow(0.5, iteration)
        is_above_root = power_sum(shape, log_weighted=True) > (
            col("mean_failure") + 1 / shape
        ) * power_sum(shape)
        return when(is_above_root, log_shape - step).otherwise(log_shape + step)

    fitted_log_shape = aggregate(
        sequence(lit(1), lit(_BISECTION_STEPS)), lit(0.0), bisect
    )
    shape, scale = col("shape"), col("scale_days")
    return (
        category_stats.withColumn("shape", when(col("can_fit"), exp(fitted_log_shape)))
        .withColumn(
            "scale_days",
            exp(col("longest") + log(safe_divide(power_sum(shape), failures)) / shape),
        )
        .withColumn("first_year_share", -expm1(-F.pow(365 / scale, shape)))
        .select(
            "category",
            "subjects",
            "failures",
            "shape",
            "scale_days",
            "first_year_share",
        )
    )


def expected_claims(star: Star, as_of: date, days: int = 365) -> DataFrame:
    """Forecast first claims and their cost per category over the next ``days`` for claim-free tire sets.

    Each tire set's claim probability is derived from its age and its category's Weibull fit, and is null without
    a fit. Cost per claim is the category's historical average payout, including unpaid claims.
    """
    life_table = materialize(build_life_table(star, as_of))
    avg_payouts = (
        star["warranty_claims"]
        .where(col("claim_date") <= as_of)
        .join(star["products"], "product_id")
        .groupBy(col("category").alias("paid_for"))
        .agg(
            safe_divide(money_sum_or_zero("reimbursed_amount"), count("*")).alias(
                "avg_payout"
            )
        )
    )

    def cumulative_hazard(days_ahead: int) -> Column:
        return F.pow((col("age_days") + 1 + days_ahead) / col("scale_days"), "shape")

    category = col("category")
    claim_free = col("ended") - col("failures")
    weibull_params = fit_weibull(life_table).select(
        category.alias("fitted_for"), "shape", "scale_days"
    )
    return (
        life_table.join(weibull_params, category.eqNullSafe(col("fitted_for")))
        .groupBy("category")
        .agg(
            F.sum(claim_free).alias("claim_free"),
            F.sum(
                claim_free * -expm1(cumulative_hazard(0) - cumulative_hazard(days))
            ).alias("expected_claims"),
        )
        .join(avg_payouts, category.eqNullSafe(col("paid_for")), "left")
        .drop("paid_for")
        .withColumn("expected_cost", col("expected_claims") * col("avg_payout"))
    )


def _get_first_purchases(star: Star, end_date: date) -> DataFrame:
    sales = filter_not_null(star["fact_sales"], *TIRE_SET_KEY).where(
        col("order_date") <= end_date
    )
    return sales.groupBy(*TIRE_SET_KEY).agg(F.min("order_date").alias("start"))


def _select_event_days(events: DataFrame, date_col: str) -> DataFrame:
    return events.select(*TIRE_SET_KEY, col(date_col).alias("day"))
