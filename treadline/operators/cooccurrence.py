"""Exact co-occurrence counts for item pairs that share at least two baskets, for baskets of any size.

Generating all pairs in a basket is quadratic in the basket size. Three techniques limit the cost:

* Each item is excluded from its largest basket, if that basket is large (prefix filtering; Bayardo, Ma and
  Srikant, WWW 2007). A pair that shares two baskets still co-occurs in the smaller one, and a lookup restores its
  exact count. An oversized basket is the largest for nearly all of its items, so it generates very few pairs.
* The remaining items are split into blocks of bounded size, and the block pairs are distributed across tasks.
* Pairs are aggregated map-side, so only partial counts are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from treadline.sources.scratch import materialize


def find_frequent_pairs(df: DataFrame, block_size: int = 64) -> DataFrame:
    """Return the pairs ``item_a < item_b`` that share at least two baskets, given non-null ``(basket, item)`` rows.

    The result also includes ``baskets_both``, ``baskets_a``, ``baskets_b`` and the total basket count, ``baskets``.
    """
    df = materialize(df.select("basket", "item").distinct())
    # One row per large basket, plus a single row with a null basket that aggregates the rest.
    sizes_df = materialize(
        df.groupBy("basket")
        .agg(count("*").alias("size"))
        .groupBy(when(col("size") > block_size, col("basket")).alias("basket"))
        .agg(F.max("size").alias("size"), count("*").alias("baskets"))
    )
    large_df = df.join(sizes_df, "basket")
    largest_df = large_df.groupBy("item").agg(
        F.max(struct("size", "basket")).alias("largest")
    )
    items_df = materialize(
        df.groupBy("item")
        .agg(count("*").alias("baskets"))
        .join(largest_df, "item", "left")
    )
    filtered_df = df.join(
        items_df.select("largest.basket", "item"), ["basket", "item"], "left_anti"
    )
    pairs_df = _count_pairs_in_blocks(
        filtered_df.join(sizes_df, "basket", "left"), block_size
    )
    for side in "ab":
        pairs_df = pairs_df.join(
            items_df.toDF(*[f"{name}_{side}" for name in items_df.columns]),
            f"item_{side}",
        )

    # Only the smaller of the two items' largest baskets can contain both items, so one lookup is enough.
    a, b = col("largest_a"), col("largest_b")
    probe_df = pairs_df.withColumns(
        {
            "basket": least(a, b)["basket"],
            "item": when(a < b, col("item_b")).when(a >= b, col("item_a")),
        }
    )
    return (
        probe_df.join(
            large_df.select("basket", "item", lit(1).alias("left_out")),
            ["basket", "item"],
            "left",
        )
        .withColumn("baskets_both", col("met") + zeroifnull("left_out"))
        .where("baskets_both >= 2")
        .select("item_a", "item_b", "baskets_both", "baskets_a", "baskets_b")
        .withColumn("baskets", sizes_df.agg(F.sum("baskets")).scalar())
    )


def _count_pairs_in_blocks(df: DataFrame, block_size: int) -> DataFrame:
    """Count each pair's co-occurrences as ``met``. A basket with a null ``size`` is treated as one block.

    Items are self-joined within a tile (one or two blocks of a basket), which limits each join key to about
    ``2 * block_size`` rows.
    """
    num_blocks = coalesce(ceil(col("size") / block_size), lit(1))
    tile_key = ["basket", "low", "high"]
    tiled_df = (
        df.withColumn("block", pmod(xxhash64("item"), num_blocks))
        .withColumn("partner", explode(sequence(lit(0), num_blocks - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .select(*tile_key, "item", "block")
    )
    return (
        tiled_df.toDF(*tile_key, "item_a", "block_a")
        .join(tiled_df.toDF(*tile_key, "item_b", "block_b").hint("merge"), tile_key)
        .where("item_a < item_b AND (low = high OR block_a != block_b)")
        .groupBy("item_a", "item_b")
        .agg(count("*").alias("met"))
    )
