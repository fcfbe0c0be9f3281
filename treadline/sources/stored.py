"""Partitioned Parquet tables with atomic overwrites, appends and upserts.

Spark cannot overwrite a folder that it is reading, and an interrupted overwrite loses rows. Each write therefore
puts the affected partitions in a new folder, and becomes visible only once a small versioned commit file maps each
partition to its current folders::

    tire_telemetry/write=00000001.load.3f2a91c0/part=2024-11-01/part-*.parquet
    tire_telemetry/write=00000001.load.3f2a91c0/part=2024-12-01/part-*.parquet
    tire_telemetry/write=00000002.upsert.77b0e1d4/part=2024-12-01/part-*.parquet
    tire_telemetry/_commits/00000002

A read is a plain scan of those folders. Parquet files are never renamed or deleted. Concurrency control is
optimistic: if two writers try to commit the same version, the second fails.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from treadline.operators.keyed import (
    union_all,
    semi_join,
    filter_to_range_of,
    anti_join,
)
from treadline.sources import files, views
from treadline.sources.partitions import PartitionSpec
from treadline.sources.schemas import TableSchema, ddl
from treadline.sources.scratch import staged

DELETED = "_deleted"
_VERSION = "_version"

_LOAD = "load"
_APPEND = "append"
_UPSERT = "upsert"


class ProgressMarker(NamedTuple):
    """A job's position (e.g. a batch ID) in its ``source`` (e.g. a stream) at the time of a write."""

    job: str
    position: int
    source: str | None = None


@dataclass(frozen=True)
class Commit:
    """A snapshot of the table metadata after a write."""

    version: int = 0
    kind: str = _LOAD
    folder: str = ""
    by_day: bool = False
    # The version of the last full load.
    loaded: int = 0
    # Partition value -> folders containing its data.
    partitions: Mapping[str, Sequence[str]] = field(default_factory=dict)
    # Job name -> [position, source, table version] of its latest progress marker since the last full load.
    marks: Mapping[str, Sequence] = field(default_factory=dict)


class StoredTable:
    """A versioned Parquet table defined by ``schema`` and stored at ``<root>/<schema.name>``.

    With ``by_day``, a full load of a table with a date column partitions it by day; by default it keeps the previous
    load's partitioning. An append only adds files to a partition, unless the partition already spans
    ``max_folders`` folders, in which case it is compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: TableSchema,
        by_day: bool | None = None,
        max_folders: int = 16,
    ):
        self.spark = spark
        self.schema = schema
        self.path = files.join(root, schema.name)
        self._by_day = by_day
        self._max_folders = max_folders
        self._latest = Commit()
        self._types = {
            **schema.types,
            **schema.bookkeeping,
            DELETED: "boolean",
            _VERSION: "bigint",
        }

    def latest(self) -> Commit:
        """Return the latest commit, using exponential search because a listing would grow with the history."""
        version, step = self._latest.version, 1
        while step:
            found = files.exists(self.spark, self._commit_path(version + step))
            version, step = (
                (version + step, step * 2) if found else (version, step // 2)
            )
        if version != self._latest.version:
            self._latest = self._commit_at(version)
        return self._latest

    def history(self) -> list[Commit]:
        """Return the commits from the last full load onward, oldest first."""
        latest = self.latest()
        return [
            self._commit_at(version)
            for version in range(max(latest.loaded, 1), latest.version + 1)
        ]

    def exists(self) -> bool:
        return self.version() > 0

    def version(self) -> int:
        """Return the current table version, which is the number of committed writes."""
        return self.latest().version

    def progress(self, job: str) -> int | None:
        """Return the last source position committed by ``job``, or None if it has none since the last full load."""
        return self.latest().marks.get(job, [None])[0]

    def read(self, with_deleted: bool = False) -> DataFrame:
        """Read the current rows, including bookkeeping columns. A new table is empty."""
        latest = self.latest()
        return _filter_visible_rows(self._scan(latest, latest.partitions), with_deleted)

    def read_declared(self) -> DataFrame:
        """Read the current rows with only the declared columns."""
        return self.read().select(self.schema.columns)

    def lookup(
        self, keys_df: DataFrame, on: Sequence[str] = (), with_deleted: bool = False
    ) -> DataFrame:
        """Return the stored rows that match ``keys_df`` on the join keys ``on`` (default: the table key).

        Partitions are pruned if the join keys include the partition source column. A range filter on the first
        join key is also pushed down to the scan.
        """
        on, latest = on or self.schema.key, self.latest()
        spec = PartitionSpec.of(self.schema, latest.by_day)
        can_prune = latest.partitions and spec.source in on
        to_scan = latest.partitions.keys() & (
            spec.partitions_of(keys_df) if can_prune else latest.partitions.keys()
        )
        df = _filter_visible_rows(self._scan(latest, to_scan), with_deleted)
        return (
            semi_join(
                filter_to_range_of(df, keys_df, on[0]),
                keys_df.select(*on).distinct(),
                on,
            )
            if to_scan
            else df
        )

    def unknown(self, df: DataFrame, on: Sequence[str] = ()) -> DataFrame:
        """Return the rows of ``df`` whose ``on`` columns (default: the table key) match no stored row or tombstone.

        Existing keys are looked up first, so a small batch never causes a shuffle of a large table.
        """
        on = on or self.schema.key
        return (
            anti_join(df, self.lookup(df, on, with_deleted=True), on)
            if self.latest().partitions
            else df
        )

    def rows_of(self, commit: Commit) -> DataFrame:
        """Return the rows added or changed by a committed or staged write, including tombstones."""
        written = {
            value: [commit.folder]
            for value, folders in commit.partitions.items()
            if commit.folder in folders
        }
        return (
            self._scan(replace(commit, partitions=written), written)
            .where(col(_VERSION) == commit.version)
            .drop(_VERSION)
        )

    def publish(self, view_name: str) -> None:
        """Register the table as a view that is refreshed on every subsequent write."""
        views.create_tracked_view(self.spark, view_name, self.path, self._select())

    def replace(self, df: DataFrame, marker: ProgressMarker | None = None) -> None:
        """Overwrite the entire table with ``df``."""
        self.commit(self._write(df, _LOAD, marker))

    def stage(self, df: DataFrame, fold_copies: bool = False) -> Commit:
        """Stage a full overwrite that stays invisible until the result is passed to :meth:`commit`.

        With ``fold_copies``, identical rows are deduplicated.
        """
        return self._write(df, _LOAD, None, fold_copies=fold_copies)

    def check_is_next(self, commit: Commit) -> None:
        if commit.version != self.version() + 1:
            raise RuntimeError(f"{self.path} was changed by another writer")

    def commit(self, commit: Commit) -> None:
        self.check_is_next(commit)
        files.create_marker(
            self.spark, self._commit_path(commit.version), json.dumps(asdict(commit))
        )
        views.refresh_tracked_views(self.spark, self.path, self._select)

    def insert_missing(
        self,
        df: DataFrame,
        marker: ProgressMarker | None = None,
        on: Sequence[str] = (),
        fold_copies: bool = False,
    ) -> DataFrame:
        """Append and return the rows of ``df`` whose key, or ``on`` columns, are new (see :meth:`unknown`).

        ``df`` must be unique by key; with ``fold_copies``, identical rows are deduplicated. If ``marker`` matches
        the job's last write, nothing is written and that write's rows are returned.
        """
        if fold_copies and self.latest().partitions:
            # Deduplication must happen before the join with the stored keys, so it cannot be left to the write.
            df, fold_copies = df.distinct(), False
        commit = self._replayed(marker) or self._change(
            self.unknown(df, on), _APPEND, marker, fold_copies
        )
        return self.rows_of(commit).drop(DELETED)

    def upsert(self, df: DataFrame, marker: ProgressMarker | None = None) -> DataFrame:
        """Upsert and return the rows of ``df``, which must be unique by key.

        A row with ``_deleted`` set to true deletes its key. Tombstones are kept so that deletes can take precedence
        over late-arriving changes. If ``marker`` matches the job's last write, nothing is written and that write's
        rows are returned.
        """
        return self.rows_of(self._replayed(marker) or self._change(df, _UPSERT, marker))

    def unused_folders(self) -> list[str]:
        """List the folders of superseded partitions and uncommitted writes, which can be deleted between jobs."""
        latest = self.latest()
        active_paths = set(self._paths(latest, latest.partitions))
        # Retain each job's last write, which an interrupted job rereads on restart.
        retained_folders = {
            self._commit_at(version).folder for *_, version in latest.marks.values()
        }
        active_folders = {
            folder for folders in latest.partitions.values() for folder in folders
        }
        unused = []
        for folder in sorted(
            set(files.list_names(self.spark, self.path, "write=*")) - retained_folders
        ):
            path = files.join(self.path, folder)
            partition_paths = [
                files.join(path, name)
                for name in files.list_names(self.spark, path, "*=*")
            ]
            unused += (
                [p for p in partition_paths if p not in active_paths]
                if folder in active_folders
                else [path]
            )
        return unused

    def _replayed(self, marker: ProgressMarker | None) -> Commit | None:
        if marker is None or marker.job not in self.latest().marks:
            return None
        position, source, version = self._latest.marks[marker.job]
        if source != marker.source or position > marker.position:
            raise RuntimeError(
                f"the checkpoint of {marker.job} was reset or replaced since it wrote to {self.path}"
            )
        if position < marker.position:
            return None
        views.refresh_tracked_views(self.spark, self.path, self._select)
        return self._commit_at(version)

    def _change(
        self,
        df: DataFrame,
        mode: str,
        marker: ProgressMarker | None,
        fold_copies: bool = False,
    ) -> Commit:
        previous = self.latest()
        if previous.partitions:
            with staged(df, self.spark) as changes_df:
                # Skip the commit when a rerun has no changes to write.
                if marker is None and changes_df.isEmpty():
                    views.refresh_tracked_views(self.spark, self.path, self._select)
                    return Commit()
                commit = self._write(changes_df, mode, marker, previous, fold_copies)
        else:
            commit = self._write(df, mode, marker, previous, fold_copies)
        self.commit(commit)
        return commit

    def _write(
        self,
        df: DataFrame,
        mode: str,
        marker: ProgressMarker | None,
        previous: Commit = Commit(),
        fold_copies: bool = False,
    ) -> Commit:
        """Write ``df`` to a new folder, along with the remaining rows of any partitions that must be rewritten."""
        latest = self.latest() if mode == _LOAD else previous
        version = latest.version + 1
        sets_partitioning = self._by_day is not None and not previous.partitions
        by_day = self._by_day if sets_partitioning else latest.by_day
        spec = PartitionSpec.of(self.schema, by_day)
        folder = f"write={version:08d}.{mode}.{uuid.uuid4().hex[:8]}"

        output_df = self._typed(df, version)
        if rewritten := self._to_rewrite(df, mode, previous):
            stored_df = self._scan(previous, rewritten)
            output_df = output_df.unionByName(
                anti_join(stored_df, df, self.schema.key)
                if mode == _UPSERT
                else stored_df
            )
        partitions = {
            value: folders
            for value, folders in previous.partitions.items()
            if value not in rewritten
        }
        for value in spec.write(
            output_df, files.join(self.path, folder), self.schema.key, fold_copies
        ):
            partitions[value] = [*partitions.get(value, []), folder]
        markers = (
            {**previous.marks, marker.job: [marker.position, marker.source, version]}
            if marker
            else previous.marks
        )
        return Commit(
            version,
            mode,
            folder,
            by_day,
            version if mode == _LOAD else previous.loaded,
            partitions,
            markers,
        )

    def _to_rewrite(self, df: DataFrame, mode: str, previous: Commit) -> set[str]:
        spec = PartitionSpec.of(self.schema, previous.by_day)
        min_folders = 1 if mode == _UPSERT else self._max_folders
        candidates = {
            value
            for value, folders in previous.partitions.items()
            if len(folders) >= min_folders
        }
        if (
            candidates
            and mode == _UPSERT
            and spec.source not in (None, *self.schema.key)
        ):
            # The partition source column is not part of the key, so an update may move a row to another partition.
            df = union_all(
                side.select(spec.source)
                for side in (df, self.lookup(df, with_deleted=True))
            )
        return candidates and candidates & spec.partitions_of(df)

    def _typed(self, df: DataFrame, version: int) -> DataFrame:
        missing = [name for name in self.schema.columns if name not in df.columns]
        if missing:
            raise ValueError(f"rows for {self.schema.name} lack the columns {missing}")
        exprs = {name: f"`{name}`" for name in df.columns}
        exprs |= {
            **self.schema.derived,
            DELETED: f"{exprs.get(DELETED, 'false')} <=> true",
            _VERSION: version,
        }
        casts = [
            f"CAST({exprs.get(name, 'NULL')} AS {dtype}) AS `{name}`"
            for name, dtype in self._types.items()
        ]
        return df.selectExpr(*casts)

    def _scan(self, commit: Commit, partitions: Iterable[str]) -> DataFrame:
        paths = self._paths(commit, partitions)
        if not paths:
            return self.spark.sql(views.select_empty(self._types))
        reader = self.spark.read.schema(ddl(self._types)).option("basePath", self.path)
        return reader.parquet(*paths).select(*self._types)

    def _select(self) -> str:
        latest = self.latest()
        folders = [
            path.removeprefix(f"{self.path}/")
            for path in self._paths(latest, latest.partitions)
        ]
        if not folders:
            return views.select_empty(self.schema.types)
        return f"{views.select_from_files(self.spark, self.schema, self.path, folders)} WHERE NOT {DELETED}"

    def _paths(self, commit: Commit, partitions: Iterable[str]) -> list[str]:
        spec = PartitionSpec.of(self.schema, commit.by_day)
        return [
            spec.path(files.join(self.path, folder), value)
            for value in partitions
            for folder in commit.partitions[value]
        ]

    def _commit_at(self, version: int) -> Commit:
        return Commit(
            **json.loads(files.read_text(self.spark, self._commit_path(version)))
        )

    def _commit_path(self, version: int) -> str:
        return files.join(self.path, "_commits", f"{version:08d}")


def _filter_visible_rows(df: DataFrame, with_deleted: bool) -> DataFrame:
    return (
        df.drop(_VERSION)
        if with_deleted
        else df.where(~col(DELETED)).drop(DELETED, _VERSION)
    )
