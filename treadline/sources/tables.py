"""Batch and streaming readers for the declared tables in a folder, and the warehouse that jobs write to."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from treadline.session import get_shuffle_parallelism
from treadline.sources import files
from treadline.sources.schemas import DECLARED_TABLES, TableSchema
from treadline.sources.scratch import create_scratch_folder
from treadline.sources.stored import StoredTable
from treadline.sources.views import create_view, select_from_files

STREAM_BYTES_PER_PARTITION = 128 * 1024 * 1024


class Tables(Mapping[str, DataFrame]):
    """A mapping of table name to DataFrame, backed by ``<name>.parquet`` files or folders, or by a warehouse.

    Tables are read with their declared schemas, without schema inference.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)

    def __getitem__(self, name: str) -> DataFrame:
        schema = DECLARED_TABLES[name]
        if self._is_plain(name):
            return (
                self.spark.read.schema(schema.ddl)
                .parquet(self._plain_path(name))
                .select(schema.columns)
            )
        return self._stored(name).read_declared()

    def __contains__(self, name: object) -> bool:
        return name in DECLARED_TABLES

    def __iter__(self) -> Iterator[str]:
        return iter(DECLARED_TABLES)

    def __len__(self) -> int:
        return len(DECLARED_TABLES)

    def holds(self, name: str) -> bool:
        """Return whether the declared table exists in the folder. A job requires only the tables it reads."""
        return (
            self._is_plain(name)
            or StoredTable(self.spark, self.root, DECLARED_TABLES[name]).exists()
        )

    def on_days(self, name: str, start_date: date, end_date: date) -> DataFrame:
        """Read the rows in an inclusive date range. For stored tables, data outside the range is pruned."""
        schema = DECLARED_TABLES[name]
        if self._is_plain(name):
            df = self[name].withColumns(
                {column: expr(sql) for column, sql in schema.derived.items()}
            )
        else:
            df = self._stored(name).read()
        return df.where(col(schema.day).between(start_date, end_date)).select(
            schema.columns
        )

    def spread(self, name: str) -> DataFrame:
        """Read a table, rebalancing it if it has fewer files than cores. Use for rows that are expensive to parse."""
        df = self[name]
        has_few_files = (
            len(df.inputFiles()) < self.spark.sparkContext.defaultParallelism
        )
        return df.hint("rebalance") if has_few_files else df

    def as_delivered(self, name: str) -> DataFrame:
        """Read a table with the actual schema of its files, for validation before a load."""
        return (
            self.spark.read.parquet(self._plain_path(name))
            if self._is_plain(name)
            else self[name]
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read ``<name>.parquet`` as a file stream. Micro-batches are sized to the cluster by default."""
        if not self._is_plain(name):
            raise FileNotFoundError(
                f"there is no {self._plain_path(name)} to read as a stream"
            )
        reader = self.spark.readStream.schema(DECLARED_TABLES[name].ddl)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            reader = reader.option(
                "maxBytesPerTrigger",
                STREAM_BYTES_PER_PARTITION * get_shuffle_parallelism(self.spark),
            )
        # By default a file source ignores files that are a week older than the newest one it has seen.
        reader = reader.option("maxFileAge", "36500d")
        # A glob pattern lets the path be either a single file or a folder.
        return reader.parquet(files.join(self.root, f"{{{name}.parquet}}"))

    def register(self, name: str, view_name: str) -> None:
        """Register a table as the view ``view_name``."""
        if self._is_plain(name):
            create_view(
                self.spark,
                view_name,
                select_from_files(
                    self.spark, DECLARED_TABLES[name], self._plain_path(name)
                ),
            )
        else:
            self._stored(name).publish(view_name)

    def _stored(self, name: str) -> StoredTable:
        table = StoredTable(self.spark, self.root, DECLARED_TABLES[name])
        if not table.exists():
            raise FileNotFoundError(f"{self.root} holds no table {name}")
        return table

    def _plain_path(self, name: str) -> str:
        return files.join(self.root, f"{name}.parquet")

    def _is_plain(self, name: str) -> bool:
        return files.exists(self.spark, self._plain_path(name))


class Warehouse(Tables):
    """A folder of stored tables. Without a ``root``, uses a scratch folder that lasts until the application exits.

    With ``by_day``, tables with a date column are partitioned by day when they are created or fully reloaded. This
    is worthwhile once a day's data fills a file.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, by_day: bool | None = None
    ):
        super().__init__(spark, root or create_scratch_folder(spark))
        self._by_day = by_day

    def table(self, schema: TableSchema) -> StoredTable:
        return StoredTable(self.spark, self.root, schema, self._by_day)

    def seeded(
        self, schema: TableSchema, source: Mapping[str, DataFrame]
    ) -> StoredTable:
        """Return the stored table, initializing it from ``source`` if it does not exist yet."""
        table = self.table(schema)
        if not table.exists():
            table.replace(source[schema.name])
        return table

    def current(
        self, schema: TableSchema, source: Mapping[str, DataFrame]
    ) -> DataFrame:
        """Read the stored table, falling back to ``source`` if it does not exist yet."""
        table = self.table(schema)
        return table.read_declared() if table.exists() else source[schema.name]

    def checkpoint_path(self, job: str) -> str:
        """Return a stream's checkpoint location, next to its output tables so that they stay together."""
        return files.join(self.root, "_checkpoints", job)

    def _is_plain(self, name: str) -> bool:
        return False
