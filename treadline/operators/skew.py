"""Salted joins between an aggregate and its source rows, for skewed join keys.

Adaptive query execution splits skewed joins only above a size threshold in bytes, and not in every plan. An aggregate
usually includes a row count, which identifies exactly which keys are hot and how many salt buckets each one needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    sequence,
    spark_partition_id,
)

from treadline.session import get_shuffle_parallelism

_SHARES_PER_TASK = 4


def hot_key_threshold(summary_df: DataFrame, count_col: str) -> int:
    """Return the row count above which a key is hot. Fewer than four keys per task can exceed it, at any scale."""
    total_rows = summary_df.agg(F.sum(count_col)).first()[0] or 0
    return (
        total_rows
        // (_SHARES_PER_TASK * get_shuffle_parallelism(summary_df.sparkSession))
        + 1
    )


def salted_join(
    df: DataFrame,
    summary_df: DataFrame,
    key: Sequence[str],
    count_col: str,
    how: str = "inner",
) -> DataFrame:
    """Compute ``df.join(summary_df, key, how)``, salting each hot key in proportion to its row count.

    ``summary_df`` must have one row per key. It is read three times and should be materialized. ``count_col`` holds
    each key's row count. It only controls salting, so incorrect or null counts do not change the result.

    The salt comes from the source partition ID, so it distributes even identical rows and is stable across task
    retries. Only the hot keys are broadcast, and :func:`hot_key_threshold` bounds their number.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join would return the summary of a hot key several times"
        )
    num_salts = greatest(
        ceil(col(count_col) / hot_key_threshold(summary_df, count_col)).cast("int"),
        lit(1),
    )
    hot_keys_df = summary_df.where(num_salts > 1).select(
        *key, num_salts.alias("_parts")
    )
    salt = spark_partition_id() % coalesce("_parts", lit(1))
    salted_df = (
        df.join(broadcast(hot_keys_df), list(key), "left")
        .withColumn("_salt", salt)
        .drop("_parts")
    )
    replicated_df = summary_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*key, "_salt"], how).drop("_salt")
