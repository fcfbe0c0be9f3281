"""Remove exact duplicates using the shuffle and sort that a downstream write or join already requires.

``distinct`` partitions by all columns, which no later step can reuse, so every row would be shuffled twice. These
functions scan their input more than once instead, so they work best on data read directly from files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, row_number

from treadline.session import get_advisory_partition_bytes, get_shuffle_parallelism

# Counts per shuffle partition. A full range plus the largest undetected group of duplicates fit in one partition.
_RANGES, _BUCKETS = 2, 4
_HOT_DUPLICATE_THRESHOLD = 10_000
# Fixed width of a field in Spark's row format.
_VALUE_BYTES = 8


def deduplicate_by_range(
    df: DataFrame, order: Sequence[str], key: Sequence[str]
) -> DataFrame:
    """Return distinct rows in balanced range partitions, sorted by ``order`` with ``key`` as the tiebreaker.

    The partition count scales with the input size to avoid writing unnecessary small files.
    """
    spark = df.sparkSession
    columns = list(dict.fromkeys([*order, *key]))
    df, row_count = deduplicate_hot_keys(df, key)
    num_ranges = (
        row_count
        * len(df.columns)
        * _VALUE_BYTES
        // get_advisory_partition_bytes(spark)
        + 1
    )
    return _sort_and_deduplicate(
        df.repartitionByRange(
            min(num_ranges, _RANGES * _get_shuffle_partitions(spark)), *columns
        ),
        columns,
    )


def deduplicate_for_join(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return distinct rows, partitioned and sorted for a sort-merge join on ``key``."""
    df, _ = deduplicate_hot_keys(df, key)
    return _sort_and_deduplicate(df.repartition(*key), key)


def deduplicate_hot_keys(df: DataFrame, key: Sequence[str]) -> tuple[DataFrame, int]:
    """Drop duplicates that would skew a shuffle by ``key``, and return the result with the input row count.

    A single scan counts rows by key hash, using a few buckets per task. Only buckets with more than twice the
    average row count go through ``distinct``, which deduplicates them map-side.
    """
    num_buckets = _BUCKETS * _get_shuffle_partitions(df.sparkSession)
    bucket = pmod(F.hash(*key), lit(num_buckets))
    counts = dict(df.groupBy(bucket).count().collect())
    total = sum(counts.values())
    hot_buckets = [
        i
        for i, count in counts.items()
        if count > max(2 * total / num_buckets, _HOT_DUPLICATE_THRESHOLD)
    ]
    if hot_buckets:
        df = df.where(~bucket.isin(hot_buckets)).unionByName(
            df.where(bucket.isin(hot_buckets)).distinct()
        )
    return df, total


def _get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial shuffle partition count. Streams set it above the session's value to fit a full batch."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(int(initial_partitions or 0), get_shuffle_parallelism(spark))


def _sort_and_deduplicate(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Deduplicate rows already partitioned by ``order``, using a single sort that leads with those columns."""
    window = Window.partitionBy(*dict.fromkeys([*order, *df.columns])).orderBy(order[0])
    return (
        df.withColumn("_copy", row_number().over(window))
        .where("_copy = 1")
        .drop("_copy")
    )
