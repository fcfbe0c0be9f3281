"""Test helpers for building small tables, injecting write failures and comparing results."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import spark_partition_id

from treadline.catalog import Job, equivalent_sql
from treadline.plans.star import Star
from treadline.sources.schemas import CORE_TABLES, DECLARED_TABLES

Rows = Iterable[Mapping[str, object]]

# Simulate large inputs: shuffle both sides of every join and disable adaptive skew handling.
PLAIN_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_MAX_CONCURRENT_CASES = 6
_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def make_arrow_table(name: str, rows: Rows) -> pa.Table:
    """Build an Arrow table with the declared schema. Omitted columns are null, and any value may be a string."""
    rows, columns = list(rows), {}
    for column, declared_type in DECLARED_TABLES[name].types.items():
        data_type = _ARROW_TYPES.get(declared_type) or pa.decimal128(
            *map(int, re.findall(r"\d+", declared_type))
        )
        string_values = [
            None if row.get(column) is None else str(row[column]) for row in rows
        ]
        columns[column] = pa.array(string_values, pa.string()).cast(data_type)
    return pa.table(columns)


def make_dataframe(spark: SparkSession, name: str, rows: Rows = ()) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(name, rows), DECLARED_TABLES[name].ddl
    )


def make_star(spark: SparkSession, **tables: Rows) -> Star:
    """Build a star schema from the given rows. Omitted tables are empty."""
    return Star(
        {
            name: make_dataframe(spark, name, tables.get(name, ()))
            for name in CORE_TABLES
        }
    )


def records(columns: str, *rows: Sequence[object]) -> list[dict[str, object]]:
    """Convert tuples to dicts keyed by the space-separated names in ``columns``."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def write_tables(data_dir: Path, **tables: Rows) -> str:
    """Write every declared table to ``data_dir`` as Parquet and return its path. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in DECLARED_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def append_table_file(data_dir: Path, name: str, rows: Rows) -> None:
    """Atomically add a part file to a table, so that a running stream never reads an incomplete file."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(name, rows), data_dir / "_incoming")
    (data_dir / "_incoming").rename(
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


class WriteFailureInjector:
    """Injects a failure after a write's data files are complete but before they are committed."""

    def __init__(self, create_marker: Callable[[SparkSession, str, str], None]):
        self._create_marker = create_marker
        self._tables: set[Path] = set()

    def create_marker(self, spark: SparkSession, path: str, text: str) -> None:
        if Path(path).parents[1] in self._tables:
            raise OSError("stopped by the test")
        self._create_marker(spark, path, text)

    @contextmanager
    def at(self, table_dir: Path) -> Iterator[None]:
        """Fail commits to the given table and assert that the block raises the injected error."""
        self._tables.add(table_dir)
        try:
            with pytest.raises(Exception, match="stopped by the test"):
                yield
        finally:
            self._tables.discard(table_dir)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def running_ahead(
    request: pytest.FixtureRequest, case: Callable[..., object]
) -> Iterator[dict[str, Future]]:
    """Submit ``case`` with the parameters of each selected test that uses the fixture; yield futures by test name.

    On small tables a Spark job uses about one core, so running cases concurrently saves most of the run time.
    """
    tests = [
        test
        for test in request.session.items
        if test.module is request.module and request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(_MAX_CONCURRENT_CASES)
    try:
        yield {test.name: pool.submit(case, **test.callspec.params) for test in tests}
    finally:
        pool.shutdown(cancel_futures=True)


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. Once ``df`` has been collected, this is the final adaptive plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def plans_of_writes() -> Iterator[dict[str, str]]:
    """Capture the physical plan of every Parquet write in the block, keyed by path in write order."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str, **options) -> None:
        plans[path] = physical_plan(writer._df)
        original_write(writer, path, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
        yield plans


def max_task_share(df: DataFrame) -> float:
    """Return the largest fraction of rows produced by a single task, as a measure of skew."""
    rows_per_task = Counter(
        df.withColumn("_task", spark_partition_id()).toArrow()["_task"].to_pylist()
    )
    return max(rows_per_task.values()) / rows_per_task.total()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in DECLARED_TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        connection.sql(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def collect_tuples(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows are equal as multisets. Floats are compared with a tolerance, other values exactly."""
    actual, expected = (
        sorted(
            collect_tuples(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, job: Job, data_dir: str) -> None:
    """Assert that the result has the same columns, types and rows as the job's equivalent DuckDB query."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(equivalent_sql(job))
        types = [
            _SPARK_TYPES.get(str(duckdb_type).lower(), str(duckdb_type).lower())
            for duckdb_type in expected.types
        ]
        assert result.dtypes == list(
            zip(expected.columns, types)
        ), f"{result.dtypes} != {expected.columns} {types}"
        assert_same_rows(result, expected.fetchall())


def _sort_key(row: Sequence) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
