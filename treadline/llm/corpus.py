"""Table access and Spark session configuration for corpus jobs."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import crc32

from treadline.session import apply_session_defaults, job
from treadline.sources import files

# Python workers need many times the batch size in memory. This stays set because job results are evaluated lazily.
_SESSION_CONF_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
# Each job step is materialized to shared storage, after which its shuffle files only waste disk space.
_SCOPED_CONF_DEFAULTS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def corpus_job(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to run with session defaults tuned for long texts, without overriding user settings."""

    @wraps(function)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        apply_session_defaults(spark, _SESSION_CONF_DEFAULTS)
        applied_keys = apply_session_defaults(spark, _SCOPED_CONF_DEFAULTS)
        try:
            return function(spark, *args, **kwargs)
        finally:
            for key in applied_keys:
                spark.conf.unset(key)

    return job(wrapper)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a corpus directory: ``documents``, ``labels`` or ``pages``."""
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def spread(docs: DataFrame) -> DataFrame:
    """Rebalance documents before expensive processing if there are fewer input files than cluster cores."""
    has_few_files = (
        len(docs.inputFiles()) < docs.sparkSession.sparkContext.defaultParallelism
    )
    return docs.hint("rebalance") if has_few_files else docs


def is_held_out(doc_id: Column) -> Column:
    """Return whether an id is in the deterministic one-third holdout set reserved for classifier evaluation."""
    return crc32(doc_id.cast("string")) % 3 == 1
