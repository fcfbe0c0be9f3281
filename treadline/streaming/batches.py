"""Shared helpers for starting streams and merging micro-batches into stored tables exactly once."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from treadline.operators.keyed import union_all
from treadline.session import apply_session_defaults, get_shuffle_parallelism
from treadline.sources.scratch import staged
from treadline.sources.stored import ProgressMarker, StoredTable
from treadline.sources.tables import STREAM_BYTES_PER_PARTITION, Warehouse

# To deduplicate, a task holds all its distinct rows in memory, where they take about 20 times their size on disk.
_FILE_BYTES_PER_TASK = 16 * 1024 * 1024
_stream_start_lock = threading.Lock()


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    job: str,
    write_batch: Callable[[DataFrame, ProgressMarker], object],
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls ``write_batch`` for each micro-batch.

    Without a ``trigger_interval``, the query processes all available input and then stops.

    A batch replayed after a restart gets the same progress marker, so stored tables skip writes they have already
    committed. The marker includes the query ID, so they reject a stream that lost its checkpoint and restarted
    from batch 0.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        marker = ProgressMarker(
            job,
            batch_id,
            warehouse.spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
        )
        if output_mode == "append":
            write_batch(batch_df, marker)
        else:
            # An aggregation commits its state only if the whole batch is computed, which a write may skip.
            # It also runs without adaptive execution, so the write reads the staged batch in the main session.
            with staged(batch_df, warehouse.spark) as staged_df:
                write_batch(staged_df, marker)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    with _task_size_limits(stream_df.sparkSession, has_state=output_mode != "append"):
        return (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", warehouse.checkpoint_path(job))
            .foreachBatch(process_batch)
            .trigger(**trigger)
            .start()
        )


@contextmanager
def _task_size_limits(spark: SparkSession, has_state: bool) -> Iterator[None]:
    """Limit how much of a micro-batch each task processes, without overriding user-defined settings.

    The reading session splits files for every batch, so the split size stays set. Shuffle settings come from the
    session clone that a stream creates at startup. Stateful queries keep their partition count; stateless ones get
    enough shuffle partitions for a full batch, which adaptive execution coalesces for smaller batches.
    """
    apply_session_defaults(
        spark, {"spark.sql.files.maxPartitionBytes": str(_FILE_BYTES_PER_TASK)}
    )
    num_partitions = (
        get_shuffle_parallelism(spark)
        * STREAM_BYTES_PER_PARTITION
        // _FILE_BYTES_PER_TASK
    )
    shuffle_conf = (
        {}
        if has_state
        else {
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
                num_partitions
            )
        }
    )
    with _stream_start_lock:
        applied_keys = apply_session_defaults(spark, shuffle_conf)
        try:
            yield
        finally:
            for key in applied_keys:
                spark.conf.unset(key)


def merge_with_stored(
    table: StoredTable,
    incoming_df: DataFrame,
    aggregations: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Apply ``aggregations`` to the incoming rows and their stored matches, returning one row per incoming key."""
    grouped = union_all([incoming_df, table.lookup(incoming_df)]).groupBy(
        table.schema.key
    )
    return grouped.agg(
        *[aggregate(name).alias(name) for name, aggregate in aggregations.items()]
    )
