"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

_rename_lock = threading.Lock()


def join(folder: str, *parts: str) -> str:
    """Join path components onto ``folder``, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, so that other applications resolve it to the same location."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names of entries in ``folder`` matching a glob, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, join(folder, pattern))
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or []]


def create_marker(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small marker file, raising ``FileExistsError`` if it already exists."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_bytes(spark, temp_path, text.encode())
    fs, hadoop_path = _resolve(spark, path)
    # HDFS and cloud object stores reject a rename onto an existing file, but the local filesystem does not.
    with _rename_lock:
        if fs.exists(hadoop_path) or not fs.rename(
            _resolve(spark, temp_path)[1], hadoop_path
        ):
            raise FileExistsError(f"{path} was created by another writer")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a small new file, failing if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(content))


def create_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder under ``parent`` that is deleted when the application exits."""
    folder = join(parent, f"treadline-{uuid.uuid4().hex}")
    fs, hadoop_path = _resolve(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a uniquely named folder under ``parent`` and delete it when the context exits."""
    folder = create_temporary_folder(spark, parent)
    fs, hadoop_path = _resolve(spark, folder)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
