"""Approximate distinct counts using compact sketches, which are mergeable unlike exact counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    pmod,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
    xxhash64,
)

from treadline.operators.keyed import filter_not_null
from treadline.plans.sales_model import SALES_MODEL
from treadline.plans.star import Star
from treadline.sources.schemas import TableSchema
from treadline.sources.scratch import materialize

# Sketches with 2**14 buckets have a standard error of about 0.8% at any cardinality.
SKETCH_PRECISION = 14
_MODELS_PER_BLOCK = 8

MONTHLY_SKETCHES = TableSchema(
    "monthly_sketches",
    {
        "category": "string",
        "year": "int",
        "month": "int",
        "orders": "binary",
        "buyers": "binary",
    },
    key_width=3,
)


def build_monthly_sketches(star: Star) -> DataFrame:
    """Build HyperLogLog sketches of ``orders`` and ``buyers`` per category and month, at most 16 KB each."""

    def build_sketch(id_column: str) -> Column:
        return hll_sketch_agg(_hash_ids(id_column), SKETCH_PRECISION)

    grouped_sales = star["categorized_sales"].groupBy(MONTHLY_SKETCHES.key)
    return grouped_sales.agg(
        build_sketch("order_id").alias("orders"),
        build_sketch("customer_id").alias("buyers"),
    )


def estimate_periods(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate orders and buyers per category at month, year and all-time grain."""
    grouping_sets = [["category", "year", "month"], ["category", "year"], ["category"]]
    grain = (
        when(grouping("year") == 1, "all")
        .when(grouping("month") == 1, "year")
        .otherwise("month")
    )
    estimates = sketches.groupingSets(grouping_sets, *MONTHLY_SKETCHES.key).agg(
        grain.alias("grain"),
        hll_sketch_estimate(hll_union_agg("orders")).alias("orders_estimate"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("buyers_estimate"),
    )
    return estimates.select(
        "category", "grain", "year", "month", "orders_estimate", "buyers_estimate"
    )


def estimate_buyer_overlap(star: Star) -> DataFrame:
    """Estimate the size of the buyer union and intersection for each pair of models.

    Buyers are aggregated into one theta sketch per model, and only the sketches are self-joined. Sales are
    therefore scanned once, and a customer who bought every model causes no extra join fan-out.
    """
    sales = filter_not_null(
        SALES_MODEL.star_join(star, ["model_name"]), "model_name", "customer_id"
    )
    buyer_sketch = theta_sketch_agg(_hash_ids("customer_id"), SKETCH_PRECISION)
    sketches = materialize(
        sales.groupBy("model_name").agg(buyer_sketch.alias("buyers"))
    )

    # Hash models into small blocks and give each pair of blocks its own join key.
    num_blocks = sketches.count() // _MODELS_PER_BLOCK + 1
    block_id = pmod(F.hash("model_name"), lit(num_blocks)).alias("own")
    replicated = sketches.select(
        "*", block_id, explode(sequence(lit(0), lit(num_blocks - 1))).alias("other")
    )
    join_sides = [
        replicated.toDF(
            f"model_{side}", f"buyers_{side}", f"block_{side}", f"block_{other_side}"
        ).hint("merge")
        for side, other_side in ("ab", "ba")
    ]
    pairs = (
        join_sides[0]
        .join(join_sides[1], ["block_a", "block_b"])
        .where(col("model_a") < col("model_b"))
    )
    union = theta_sketch_estimate(theta_union("buyers_a", "buyers_b", SKETCH_PRECISION))
    intersection = theta_sketch_estimate(theta_intersection("buyers_a", "buyers_b"))
    estimates = pairs.select(
        "model_a",
        "model_b",
        union.alias("either_estimate"),
        intersection.alias("both_estimate"),
    )
    return estimates.withColumn(
        "both_estimate", least("both_estimate", "either_estimate")
    )


def _hash_ids(id_column: str) -> Column:
    """Hash non-null IDs to integers, because sketches ignore empty strings as well as nulls."""
    return when(col(id_column).isNotNull(), xxhash64(id_column))
