"""Recommended Spark session configuration and parallelism helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import wraps
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_ROWS_PER_TASK = 500_000

_JOB_DEFAULTS = {
    # Without this, Spark skips skew join optimization whenever a later step reuses the join's partitioning,
    # e.g. when counting distinct orders after joining order lines to their headers.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Listing a few years of monthly partitions on the driver is faster than launching a parallel listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
}

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    **_JOB_DEFAULTS,
    # Recording the Python call site of every expression costs more than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load generates more classes than the default codegen cache holds, so later stages would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Per-wheel or per-order streaming state exceeds the heap, so store it on disk with RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended configuration, extended or overridden by ``settings``."""
    builder = SparkSession.builder.appName("treadline").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def job(function: Callable[..., Result]) -> Callable[..., Result]:
    """Decorate an entry point to apply job defaults to the caller's session, preserving explicit settings."""

    @wraps(function)
    def wrapper(spark: SparkSession, *args, **kwargs) -> Result:
        apply_session_defaults(spark, _JOB_DEFAULTS)
        return function(spark, *args, **kwargs)

    return wrapper


def apply_session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> list[str]:
    """Apply ``defaults`` for config keys that are not already set on the session, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, with a minimum of one per core."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def get_advisory_partition_bytes(spark: SparkSession) -> int:
    """Return the target size in bytes that AQE uses when coalescing or splitting shuffle partitions."""
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes(size)


def estimate_num_partitions(spark: SparkSession, rows: int) -> int:
    """Estimate the partitions needed for a row count: at least one per core, capped at the shuffle parallelism."""
    return min(
        max(rows // _ROWS_PER_TASK, spark.sparkContext.defaultParallelism),
        get_shuffle_parallelism(spark),
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to a few items, one thread each, so that their Spark jobs run concurrently.

    The jobs inherit the caller's job group. If one fails, its exception is raised after all have finished.
    """
    items = list(items)
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
