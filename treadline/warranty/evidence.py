"""Link each claim to earlier claims, purchases and sensor readings.

Claims relate to these only by customer, product and time. Joining on customer and product would fan out a
fleet's claims by its purchases or readings. Instead, both sides are unioned into a timeline with one row per tire set
and day, window functions run over the timeline, and each claim is joined to the row for its date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    floor,
    last,
    sequence,
    struct,
    unix_date,
    when,
)

from treadline.functions.dates import to_date
from treadline.functions.stats import latest_value, safe_divide, sensor_sum
from treadline.operators.keyed import filter_not_null, union_all
from treadline.operators.ordered import prepare_ordered_rows, lag
from treadline.sources.schemas import READING_ORDER, TIRE_SET_KEY
from treadline.sources.scratch import materialize
from treadline.telemetry.sensors import DEPTH, LOW_PRESSURE_PSI, PRESSURE

_TIRE_SET_DAY_KEY = [*TIRE_SET_KEY, "day"]


def find_refiled_claims(claims: DataFrame, within_days: int = 7) -> DataFrame:
    """Return claims filed at most ``within_days`` after a previous claim for the same customer, product and reason."""
    dated_claims = filter_not_null(claims, *TIRE_SET_KEY, "claim_date")
    sorted_claims = prepare_ordered_rows(
        dated_claims,
        key=[*TIRE_SET_KEY, "claim_reason"],
        order=["claim_date", "claim_id"],
    )
    with_previous = sorted_claims.scan(
        before=lag(struct("claim_id", "claim_date"))
    ).rows.select(
        "claim_id",
        *TIRE_SET_KEY,
        "reimbursed_amount",
        col("before.claim_id").alias("previous_claim_id"),
        datediff("claim_date", "before.claim_date").alias("days_apart"),
    )
    return with_previous.where(col("days_apart") <= within_days)


def join_latest_purchase(claims: DataFrame, sales: DataFrame) -> DataFrame:
    """As-of join each claim to the customer's latest order of that product on or before the claim date, if any."""
    claim_days = _select_claim_days(claims)
    claim_keys = materialize(
        filter_not_null(claim_days, *_TIRE_SET_DAY_KEY).select(TIRE_SET_KEY).distinct()
    )
    purchases = filter_not_null(sales, "order_date").join(
        claim_keys, TIRE_SET_KEY, "left_semi"
    )
    last_daily_purchase = F.max(
        when(col("order_id").isNotNull(), struct("order_id", "store_id", "order_date"))
    )
    timeline = _build_daily_timeline(
        purchases.withColumn("day", col("order_date")),
        claim_days,
        last_daily_purchase.alias("purchase"),
    )

    latest_purchase = last("purchase", ignorenulls=True).over(
        Window.partitionBy(*TIRE_SET_KEY).orderBy("day")
    )
    joined = claim_days.join(
        timeline.withColumn("bought", latest_purchase).where("has_claim"),
        _TIRE_SET_DAY_KEY,
        "left",
    )
    return joined.select(
        "claim_id",
        "bought.*",
        datediff("day", "bought.order_date").alias("days_since_purchase"),
    )


def attach_sensor_evidence(
    claims: DataFrame,
    telemetry: DataFrame,
    lookback_days: int = 90,
    low_psi: int = LOW_PRESSURE_PSI,
) -> DataFrame:
    """Summarize each claim's tire set readings over the preceding ``lookback_days``, excluding the claim date."""

    def get_time_bucket(offset_days: int) -> Column:
        return floor((unix_date("day") - offset_days) / max(lookback_days // 2, 1))

    # Most readings are not near any claim. Filter them out by time bucket, which also reduces skew from large tire sets.
    claim_days = _select_claim_days(claims)
    buckets = explode(
        sequence(get_time_bucket(lookback_days), get_time_bucket(1))
    ).alias("period")
    claim_buckets = materialize(
        filter_not_null(claim_days, *_TIRE_SET_DAY_KEY)
        .select(*TIRE_SET_KEY, buckets)
        .distinct()
    )
    # Deduplicate map-side before the join, because all duplicates of a reading fall into the same time bucket.
    readings = (
        telemetry.select(*TIRE_SET_KEY, *READING_ORDER, PRESSURE, DEPTH)
        .distinct()
        .withColumn("day", to_date("reading_ts"))
        .withColumn("period", get_time_bucket(0))
        .join(claim_buckets, [*TIRE_SET_KEY, "period"], "left_semi")
    )
    timeline = _build_daily_timeline(
        readings,
        claim_days,
        count("telemetry_id").alias("readings"),
        count_if(col(PRESSURE) < low_psi).alias("lows"),
        count(PRESSURE).alias("pressures"),
        sensor_sum(PRESSURE).alias("pressure_sum"),
        latest_value(DEPTH, *READING_ORDER).alias("depth"),
    )
    window = (
        Window.partitionBy(*TIRE_SET_KEY)
        .orderBy(unix_date("day"))
        .rangeBetween(-lookback_days, -1)
    )
    summaries = timeline.select(
        *_TIRE_SET_DAY_KEY,
        "has_claim",
        F.sum("readings").over(window).alias("readings"),
        F.sum("lows").over(window).alias("low_pressure_readings"),
        safe_divide(
            F.sum("pressure_sum").over(window), F.sum("pressures").over(window)
        ).alias("avg_pressure_psi"),
        last("depth", ignorenulls=True).over(window).alias("last_tread_depth_32nds"),
    )
    evidence = claim_days.join(summaries.where("has_claim"), _TIRE_SET_DAY_KEY, "left")
    return evidence.drop(*_TIRE_SET_DAY_KEY, "has_claim").fillna(
        0, ["readings", "low_pressure_readings"]
    )


def _select_claim_days(claims: DataFrame) -> DataFrame:
    return claims.select("claim_id", *TIRE_SET_KEY, col("claim_date").alias("day"))


def _build_daily_timeline(
    events: DataFrame, claim_days: DataFrame, *aggregates: Column
) -> DataFrame:
    """Union events and claims, and aggregate them to one row per tire set and day."""
    by_day = union_all(
        [events, filter_not_null(claim_days, *_TIRE_SET_DAY_KEY)]
    ).groupBy(_TIRE_SET_DAY_KEY)
    return by_day.agg((count("claim_id") > 0).alias("has_claim"), *aggregates)
