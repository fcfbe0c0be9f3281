"""Partitioning for stored tables, designed so that each incoming batch touches only a few partitions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from treadline.operators.copies import deduplicate_by_range
from treadline.sources import files
from treadline.sources.schemas import TableSchema

# IDs are assigned sequentially, so those that differ only in their last characters form a block.
# Blocks are hashed into a fixed number of partitions, which also caps the partition count for non-sequential IDs.
_BLOCK_CHARACTERS = 6
_ID_PARTITIONS = 4096
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class PartitionSpec:
    """A partition ``column`` derived from the ``source`` column by ``sql``. If unset, the table is unpartitioned."""

    column: str | None = None
    source: str | None = None
    sql: str | None = None

    @classmethod
    def of(cls, schema: TableSchema, by_day: bool) -> PartitionSpec:
        """Build a spec that partitions by day if requested, otherwise by month (time columns) or ID prefix hash."""
        source, day = schema.partitioned_by, schema.day
        if by_day and day:
            return (
                cls(day, source, schema.derived[day])
                if day in schema.derived
                else cls(day, day, day)
            )
        if source is None:
            return cls()
        if schema.types[source] != "string":
            return cls("part", source, f"trunc(date({source}), 'month')")
        id_prefix = f"left({source}, length({source}) - {_BLOCK_CHARACTERS})"
        return cls("part", source, f"pmod(hash({id_prefix}), {_ID_PARTITIONS})")

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Collect the distinct partition values: at most one per day or ID block, regardless of row count."""
        if self.column is None:
            return {""}
        partition_values = rows.selectExpr(
            f"coalesce(string({self.sql}), '{_NULL_PARTITION}')"
        ).distinct()
        return {value for (value,) in partition_values.collect()}

    def write(
        self,
        rows: DataFrame,
        folder: str,
        key: Sequence[str],
        fold_copies: bool = False,
    ) -> list[str]:
        """Write ``rows`` to a new folder as Parquet and return the partition values written.

        If ``fold_copies`` is set, identical rows are deduplicated in the same shuffle that clusters each partition.
        """
        if self.column is None:
            (rows.distinct() if fold_copies else rows).write.parquet(folder)
            return [""]
        df = (
            rows
            if self.column in rows.columns
            else rows.selectExpr("*", f"{self.sql} AS {self.column}")
        )
        sort_cols = list(dict.fromkeys([self.column, self.source]))
        if fold_copies:
            # Range partitioning also splits large partitions but, unlike rebalancing, keeps duplicates co-located.
            clustered = deduplicate_by_range(df, sort_cols, key)
        else:
            # Rebalancing minimizes the file count per partition while still splitting very large partitions.
            clustered = df.hint("rebalance", self.column)
        clustered.sortWithinPartitions(*sort_cols).write.parquet(
            folder, partitionBy=self.column
        )
        return [
            name.partition("=")[2]
            for name in files.list_names(rows.sparkSession, folder, "*=*")
        ]

    def path(self, folder: str, partition: str) -> str:
        return (
            files.join(folder, f"{self.column}={partition}") if self.column else folder
        )
