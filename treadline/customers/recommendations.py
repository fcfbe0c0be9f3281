"""Per-customer product recommendations.

A tire has to fit the vehicle, so customers tend to buy only one or two sizes. A product's score is the
customer's weight for its size times the product's share of the buyers of that size. The weight is a time-decayed
count of the products the customer bought in that size, plus a small prior for the size's overall popularity.

No cross join of customers and products is needed. Scores follow popularity rank within each size, and also
across all sizes the customer never bought. The top-k unpurchased products of those rankings are therefore
guaranteed to contain the exact top-k of the catalog.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    datediff,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    size,
    when,
    zeroifnull,
)

from treadline.functions.text import extract_digits
from treadline.operators.keyed import filter_not_null
from treadline.plans.star import Star
from treadline.sources.scratch import materialize

_HALF_LIFE_DAYS = 730
_POPULARITY_WEIGHT = 0.5
_WHOLE_CATALOG = "all"


def recommend_products(star: Star, before: date, count: int = 5) -> DataFrame:
    """Return the top ``count`` unpurchased products per customer, using orders earlier than ``before``."""
    purchases = materialize(
        filter_not_null(star["fact_sales"], "customer_id", "product_id")
        .where(col("order_date") < before)
        .groupBy("customer_id", "product_id")
        .agg(
            F.pow(
                0.5, datediff(lit(before), F.max("order_date")) / _HALF_LIFE_DAYS
            ).alias("weight")
        )
    )
    rankings = materialize(_rank_by_popularity(star["products"], purchases))

    # The collected ranks per customer and ranking are bounded by the catalog size.
    preferences = (
        purchases.join(rankings, "product_id")
        .groupBy("customer_id", "list")
        .agg(
            collect_list("place").alias("taken"),
            F.sum(col("weight").cast("decimal(8,6)")).alias("weight"),
        )
    )
    candidate_ranks = F.slice(
        array_except(sequence(lit(1), size("taken") + count), "taken"), 1, count
    )
    size_weight = when(col("list") != _WHOLE_CATALOG, col("weight")).otherwise(0)
    score = size_weight * col("share_of_size") + _POPULARITY_WEIGHT * col(
        "share_of_all"
    )
    score_window = Window.partitionBy("customer_id").orderBy(
        desc("score"), "product_id"
    )
    return (
        preferences.withColumn("place", explode(candidate_ranks))
        .join(rankings, ["list", "place"])
        .select("customer_id", "product_id", score.alias("score"))
        .repartition("customer_id")
        .groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"))
        .select(
            "customer_id",
            row_number().over(score_window).alias("position"),
            "product_id",
        )
        .where(col("position") <= count)
    )


def _rank_by_popularity(products: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return each product's popularity rank (``place``) within its size and within the whole catalog."""
    buyers = col("buyers")
    # "225/50 R17" and "LT225/50R17" fit the same wheel.
    fitment = coalesce(extract_digits("size"), lit(""))
    return (
        products.join(purchases.groupBy("product_id").count(), "product_id", "left")
        .select(
            "product_id",
            fitment.alias("fitment"),
            (zeroifnull("count") + 1).alias("buyers"),
        )
        .withColumn("share_of_all", buyers / F.sum(buyers).over(Window.partitionBy()))
        .withColumn(
            "share_of_size", buyers / F.sum(buyers).over(Window.partitionBy("fitment"))
        )
        .withColumn("list", explode(array("fitment", lit(_WHOLE_CATALOG))))
        .withColumn(
            "place",
            row_number().over(
                Window.partitionBy("list").orderBy(buyers.desc(), "product_id")
            ),
        )
    )
