"""Filter a change feed to the changes that still need to be applied to a stored table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from treadline.operators.keyed import latest_per_key
from treadline.sources.stored import StoredTable


def filter_newer_changes(
    table: StoredTable,
    changes: DataFrame,
    order: Sequence[str],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the latest change for each key, if it is newer than the stored row according to ``order``.

    The ``stored`` struct holds the row that the change replaces, and is null for a new key. Stored rows and
    tombstones record the change that produced them, so feeds can be merged repeatedly and in any order.

    ``keep`` limits the struct to those columns plus the ones in ``order``. Spark does not prune the struct's
    fields, and shuffles them for every row in the affected partitions.
    """
    key = table.schema.key
    fields = ["*"] if keep is None else [*order, *keep]
    stored = table.lookup(changes, with_deleted=True).select(
        *key, struct(*fields).alias("stored")
    )
    stored_version = struct(*[col("stored")[name].alias(name) for name in order])
    return (
        latest_per_key(changes, key, order)
        .join(stored, key, "left")
        .where(struct(*order) > stored_version)
    )
