"""Helpers for keyed DataFrames. All key comparisons are null-safe."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct


def latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, as sorted by ``order``.

    Unlike a window function, this aggregates map-side, so a hot key shuffles only one row per task.
    """
    value_cols = [name for name in df.columns if name not in key and name not in order]
    latest_df = df.groupBy(*key).agg(
        F.max(struct(*order, *value_cols)).alias("_latest")
    )
    return latest_df.select(*key, "_latest.*").select(df.columns)


def semi_join(df: DataFrame, other_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``other_df``."""
    return _filter_by_keys(df, other_df, key, "left_semi")


def anti_join(df: DataFrame, other_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in ``other_df``."""
    return _filter_by_keys(df, other_df, key, "left_anti")


def filter_to_range_of(df: DataFrame, other_df: DataFrame, column: str) -> DataFrame:
    """Filter ``column`` to its min/max range in ``other_df``, using a predicate that can be pushed down."""
    value = col(column)
    bounds_df = other_df.agg(
        F.min(value).cast("string"),
        F.max(value).cast("string"),
        bool_or(value.isNull()),
    )
    min_value, max_value, has_null = bounds_df.first()
    data_type = df.schema[column].dataType
    in_range = value.between(
        lit(min_value).cast(data_type), lit(max_value).cast(data_type)
    )
    return df.where(in_range | value.isNull() if has_null else in_range)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, this is pushed down to the file scan."""
    return df.where(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def _filter_by_keys(
    df: DataFrame, other_df: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    keys_df = other_df.select([col(name).alias(f"_other_{name}") for name in key])
    return df.join(
        keys_df, [col(name).eqNullSafe(col(f"_other_{name}")) for name in key], how
    )
