"""Correlation between the driving conditions of tire sets and their claim counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, row_number, struct

from treadline.functions.stats import correlation, safe_divide, sensor_mean, share
from treadline.operators.keyed import filter_not_null
from treadline.sources.schemas import ROAD_CONDITIONS, TIRE_SET_KEY

_SENSOR_COLUMNS = (
    "avg_speed_mph",
    "ambient_temp_f",
    "tread_depth_32nds",
    "tire_pressure_psi",
)


def build_driving_factor_aggregates() -> dict[str, Column]:
    """Return aggregate expressions for the mean of each measurement and the share of each road condition."""
    road_conditions = {
        f"road_{road.lower().replace('-', '_')}": road for road in ROAD_CONDITIONS
    }
    return {
        "miles": safe_divide(F.sum("miles"), count("miles")),
        **{name: sensor_mean(name) for name in _SENSOR_COLUMNS},
        **{
            name: share(col("road_condition") == road)
            for name, road in road_conditions.items()
        },
    }


def correlate_with_claims(
    telemetry: DataFrame,
    claims: DataFrame,
    factors: Mapping[str, Column],
    grain: Sequence[str] = TIRE_SET_KEY,
) -> DataFrame:
    """Return each ``factor``, its ``correlation`` with the claim count, and the number of non-null ``pairs``.

    Both fact tables are aggregated to ``grain`` first, so every group has equal weight regardless of its number of
    readings. All factors are computed in a single pass over the readings.
    """
    grain = list(grain)
    factor_values = (
        filter_not_null(telemetry, *grain)
        .groupBy(grain)
        .agg(*[expr.alias(name) for name, expr in factors.items()])
    )
    claim_counts = claims.groupBy(grain).agg(count("*").alias("claim_count"))
    factor_stats = [
        struct(
            lit(name).alias("factor"),
            count(name).alias("pairs"),
            correlation(name, "claim_count").alias("correlation"),
        )
        for name in factors
    ]
    joined = factor_values.join(claim_counts, grain, "left").fillna({"claim_count": 0})
    return joined.agg(array(*factor_stats).alias("results")).select(inline("results"))


def rank_by_strength(correlations: DataFrame) -> DataFrame:
    """Rank factors by absolute correlation, rounded to six decimals so that floating-point error doesn't break ties."""
    strength = F.round(F.abs("correlation"), 6)
    return correlations.withColumn(
        "position", row_number().over(Window.orderBy(strength.desc(), "factor"))
    )
