"""Running this package's NumPy helpers inside Spark tasks, on executors that need not have it installed."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType, StructType

from treadline.sources import files
from treadline.sources.scratch import create_scratch_folder

_ship_lock = threading.Lock()
_shipped_contexts = weakref.WeakSet()


def make_arrow_udf(
    spark: SparkSession, function: Callable[..., pa.Array], returns: DataType | str
) -> Callable[..., Column]:
    """A function of Arrow arrays as a function of columns."""
    _ship_package(spark)

    def apply(*columns: pa.Array) -> pa.Array:
        return function(*columns)

    apply.__name__ = function.__name__
    return arrow_udf(apply, returns)


def map_batches(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Replace each Arrow batch of ``rows`` by the batches that ``function`` makes of it."""
    return map_partitions(
        rows,
        lambda batches: (made for batch in batches for made in function(batch)),
        schema,
    )


def map_partitions(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Stream each partition's Arrow batches through ``function``."""
    _ship_package(rows.sparkSession)
    return rows.mapInArrow(function, schema)


def map_groups(
    rows: DataFrame,
    key: str,
    function: Callable[[pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Replace the rows of each ``key``, which must fit in memory, by the table that ``function`` makes of them."""
    _ship_package(rows.sparkSession)
    return rows.groupBy(key).applyInArrow(function, schema)


def _ship_package(spark: SparkSession) -> None:
    """Once per application, put the library's code on shared storage and on the executors' import path."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        package = Path(__file__).parents[1]
        # If it was imported from an archive, that came through --py-files and the executors have it too.
        if package.is_dir():
            content = io.BytesIO()
            with zipfile.ZipFile(content, "w") as archive:
                for module in package.rglob("*.py"):
                    archive.writestr(
                        module.relative_to(package.parent).as_posix(),
                        module.read_bytes(),
                    )
            path = files.qualify_path(
                spark, files.join(create_scratch_folder(spark), "treadline-code.zip")
            )
            files.write_bytes(spark, path, content.getvalue())
            spark.sparkContext.addPyFile(path)
        _shipped_contexts.add(spark.sparkContext)
