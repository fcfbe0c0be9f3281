"""Materialization of intermediate results on shared storage, so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from treadline.sources import files


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session without that setting falls back to a temporary folder of its machine.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(files.create_temporary_folder(spark, tempfile.gettempdir()))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder under the checkpoint directory that is deleted when the application exits."""
    return files.create_temporary_folder(spark, get_shared_folder(spark))


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so that it is computed only once.

    This truncates the lineage and gives the optimizer accurate size statistics: a join broadcasts the result if it
    is under the session's broadcast threshold, and otherwise shuffles both sides so skewed partitions can be split.
    """
    return _materialize_to_parquet(
        rows, rows.sparkSession, create_scratch_folder(rows.sparkSession)
    )


@contextmanager
def staged(rows: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Materialize ``rows``, yield it as read through ``spark``, and delete the files when the context exits."""
    with files.temporary_folder(spark, get_shared_folder(spark)) as folder:
        yield _materialize_to_parquet(rows, spark, folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the context exits. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _materialize_to_parquet(
    rows: DataFrame, spark: SparkSession, folder: str
) -> DataFrame:
    path = files.join(folder, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
