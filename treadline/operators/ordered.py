"""Skew-resistant window functions: row numbers, running sums, forward fill, lag and lead.

A standard window sorts each key in a single task, or the whole table if there is no key. This module samples the
data to detect hot keys and splits their rows into slices of consecutive values. The window runs per slice, and one
summary row per slice propagates counts, sums and adjacent values across slice boundaries. With no hot keys, the
plan is a standard window. In both cases the rows are shuffled once.

The boundaries are literals in the query plan, so a row's slice depends only on its values and task retries are
deterministic. The sample affects only load balancing, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    from_json,
    get,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    pmod,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from treadline.session import estimate_num_partitions

MAX_SLICES = 8192
_SLICES_PER_TASK = 16
# A key is considered hot, and is split, once it reaches this fraction of a task's rows.
_LARGE_KEY_SHARE = 0.25
_SAMPLE_PER_SLICE = 24
_SLICE = "_slice"
_FULL_PRECISION = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class ScanStep:
    """A window computation in four phases: evaluate per slice, summarize, carry across slices, and combine.

    It resets for each key and for each value of ``restart_on``, which must be a prefix of the sort columns.
    """

    within_slice: Callable[[WindowSpec], Column]
    summarize_slice: Callable[[Column], Column]
    carry_between_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]
    restart_on: tuple[str, ...] = ()


def row_number(*restart_on: str) -> ScanStep:
    """Compute the one-based row number as a bigint."""
    return replace(running_sum(lit(1)), restart_on=restart_on)


def running_sum(value: Column) -> ScanStep:
    """Sum the non-null values up to and including the current row."""
    return ScanStep(
        lambda window: F.sum(value).over(_cumulative_frame(window)),
        lambda sort_key: F.sum(value),
        lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        lambda local_sum, carry: coalesce(local_sum + carry, local_sum, carry),
    )


def forward_fill(value: Column) -> ScanStep:
    """Get the last non-null value up to and including the current row."""
    return ScanStep(
        lambda window: last(value, ignorenulls=True).over(_cumulative_frame(window)),
        lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        lambda summary, window: last(summary, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        coalesce,
    )


def lag(value: Column) -> ScanStep:
    """Get the previous row's value, or null for the first row. Input values must be non-null."""
    return ScanStep(
        lambda window: F.lag(value).over(window),
        lambda sort_key: max_by(value, sort_key),
        lambda summary, window: F.lag(summary).over(window),
        coalesce,
    )


def lead(value: Column) -> ScanStep:
    """Get the next row's value, or null for the last row. Input values must be non-null."""
    return ScanStep(
        lambda window: F.lead(value).over(window),
        lambda sort_key: min_by(value, sort_key),
        lambda summary, window: F.lead(summary).over(window),
        coalesce,
    )


@dataclass(frozen=True)
class _SliceBoundaries:
    """Sorted (key, order) values at which slices begin."""

    values: Column
    count: int
    # Whether a single row has enough duplicates to be a hot key on its own.
    has_large_copies: bool
    # Maps each prefix length to the hashes of those leading columns at the boundaries.
    hashes: Mapping[int, list[int]]

    def divide(self, prefix_cols: Sequence[str]) -> Column:
        """Return a predicate for rows whose ``prefix_cols`` group may span a slice boundary."""
        return (
            xxhash64(*prefix_cols).isin(self.hashes[len(prefix_cols)])
            if prefix_cols
            else lit(True)
        )

    def with_slice(self, df: DataFrame, sort_key: Column) -> DataFrame:
        """Add the number of boundaries at or before ``sort_key``, using binary search with one projection per step."""
        df = df.withColumn(_SLICE, lit(0))
        for bit in reversed(range(self.count.bit_length())):
            boundary_reached = get(self.values, col(_SLICE) + (2**bit - 1)) <= sort_key
            df = df.withColumn(
                _SLICE, col(_SLICE) + when(boundary_reached, 2**bit).otherwise(0)
            )
        return df


@dataclass(frozen=True)
class OrderedRows:
    """The result of :func:`prepare_ordered_rows`. Each scan can reference columns added by earlier scans."""

    _key: list[str]
    _order: list[str]
    _cuts: _SliceBoundaries | None
    # Both hold the same rows, kept separate so that summaries can skip the shuffle that windows require.
    _for_windows: DataFrame
    _for_summaries: DataFrame

    @property
    def rows(self) -> DataFrame:
        return self._for_windows.drop(_SLICE)

    def scan(self, **steps: ScanStep) -> OrderedRows:
        """Add one column per step."""
        df = self._for_windows.withColumns(
            {
                name: step.within_slice(self._window(step.restart_on))
                for name, step in steps.items()
            }
        )
        if self._cuts:
            for restart_on in dict.fromkeys(step.restart_on for step in steps.values()):
                matching_steps = {
                    name: step
                    for name, step in steps.items()
                    if step.restart_on == restart_on
                }
                df = self._with_carries(df, [*self._key, *restart_on], matching_steps)
        return replace(self, _for_windows=df, _for_summaries=df)

    def _window(self, restart_on: Sequence[str]) -> WindowSpec:
        if list(restart_on) != self._order[: len(restart_on)]:
            raise ValueError(
                f"{list(restart_on)} are not the leading columns of {self._order}"
            )
        partition_cols = [*([_SLICE] if self._cuts else []), *self._key, *restart_on]
        return Window.partitionBy(*partition_cols).orderBy(
            *self._order[len(restart_on) :]
        )

    def _with_carries(
        self, df: DataFrame, group_cols: list[str], steps: Mapping[str, ScanStep]
    ) -> DataFrame:
        summary_df = (
            self._for_summaries.where(self._cuts.divide(group_cols))
            .groupBy(_SLICE, *group_cols)
            .agg(
                *[
                    step.summarize_slice(struct(*self._order)).alias(name)
                    for name, step in steps.items()
                ]
            )
        )
        carry_window = Window.partitionBy(*group_cols).orderBy(_SLICE)
        carry_df = summary_df.withColumns(
            {
                name: step.carry_between_slices(col(name), carry_window)
                for name, step in steps.items()
            }
        ).toDF(*[f"_carry_{name}" for name in summary_df.columns])
        join_condition = [
            col(name).eqNullSafe(col(f"_carry_{name}"))
            for name in (_SLICE, *group_cols)
        ]
        combined_cols = {
            name: step.combine(col(name), col(f"_carry_{name}"))
            for name, step in steps.items()
        }
        # Safe to broadcast at any scale: there are fewer than MAX_SLICES boundaries, each adding at most two rows.
        return (
            df.join(broadcast(carry_df), join_condition, "left")
            .withColumns(combined_cols)
            .drop(*carry_df.columns)
        )


def prepare_ordered_rows(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    *,
    distinct: bool = False,
    sample_from: DataFrame | None = None,
    slices: int | None = None,
) -> OrderedRows:
    """Prepare ``df`` for scans partitioned by ``key`` (may be empty) and sorted by ``order``, ascending, nulls first.

    ``order`` must be unique within a key, except for exact duplicates. Duplicates cannot be split across slices;
    set ``distinct`` to remove them before scanning.

    Counting, sampling and summarizing each take a separate pass. Materialize an expensive input first, or pass
    a cheaper DataFrame with the same hot keys as ``sample_from``.
    """
    key, order = list(key), list(order)
    population_df = df if sample_from is None else sample_from
    row_count = population_df.count()
    num_tasks = estimate_num_partitions(df.sparkSession, row_count)
    slices = min(slices or _SLICES_PER_TASK * num_tasks, MAX_SLICES)
    sample_df = population_df.sample(
        min(1.0, slices * _SAMPLE_PER_SLICE / max(row_count, 1)), seed=0
    )
    bounds = _find_slice_boundaries(
        sample_df,
        key,
        order,
        slices,
        large=max(int(_LARGE_KEY_SHARE * slices / num_tasks), 1),
    )
    if bounds is None:
        df = (df.repartition(*key) if key else df).distinct() if distinct else df
        return OrderedRows(key, order, None, df, df)
    # Offset the slice IDs per key. Consecutive slices are assigned to tasks round-robin.
    offset = pmod(F.hash(*key), lit(2**30)) if key else lit(0)
    sliced_df = bounds.with_slice(df, struct(*key, *order)).withColumn(
        _SLICE, offset + col(_SLICE)
    )
    if not distinct:
        return OrderedRows(
            key, order, bounds, sliced_df.repartitionById(num_tasks, _SLICE), sliced_df
        )
    # Reuse the scan's shuffle to deduplicate. Only deduplicate before it if duplicates would overload a task.
    shuffled_df = (
        sliced_df.distinct() if bounds.has_large_copies else sliced_df
    ).repartitionById(num_tasks, _SLICE)
    return OrderedRows(key, order, bounds, shuffled_df.distinct(), sliced_df.distinct())


def _find_slice_boundaries(
    sample_df: DataFrame, key: list[str], order: list[str], slices: int, large: int
) -> _SliceBoundaries | None:
    """Pick evenly spaced boundaries from the sorted sample, keeping those in keys spanning ``large`` or more slices."""
    columns = [*key, *order]
    sorted_df = sample_df.agg(
        sort_array(collect_list(struct(*columns))).alias("sample")
    )
    array_type = sorted_df.schema["sample"].dataType
    stride = greatest(ceil(size("sample") / slices), lit(_SAMPLE_PER_SLICE)).cast("int")

    def select_boundaries(group_cols: Sequence[str]) -> Column:
        """Select evenly spaced values that match, on ``group_cols``, the value ``large`` slices before or after."""

        def is_boundary(candidate: Column, index: Column) -> Column:
            def is_same_group(other: Column) -> Column:
                return reduce(
                    and_,
                    (candidate[name].eqNullSafe(other[name]) for name in group_cols),
                    other.isNotNull(),
                )

            preceding, following = (
                get("sample", index + direction * large * stride)
                for direction in (-1, 1)
            )
            return (
                (index > 0)
                & (index % stride == 0)
                & (is_same_group(preceding) | is_same_group(following))
            )

        return F.filter("sample", is_boundary)

    def parse_boundaries(json_col: Column) -> Column:
        return sort_array(from_json(json_col, array_type, _FULL_PRECISION))

    def hash_prefixes(length: int) -> Column:
        return array_distinct(
            transform(
                "cuts", lambda bound: xxhash64(*[bound[c] for c in columns[:length]])
            )
        )

    # Embed the boundaries in the plan as a single JSON string, which Spark constant-folds.
    prefix_lengths = range(max(len(key), 1), len(columns))
    bounds_json, count, has_hot_duplicates, *hashes = (
        sorted_df.withColumn("text", to_json(select_boundaries(key), _FULL_PRECISION))
        .withColumn("cuts", parse_boundaries(col("text")))
        .select(
            "text",
            size("cuts"),
            size(select_boundaries(columns)) > 0,
            *map(hash_prefixes, prefix_lengths),
        )
        .first()
    )
    return (
        _SliceBoundaries(
            parse_boundaries(lit(bounds_json)),
            count,
            has_hot_duplicates,
            dict(zip(prefix_lengths, hashes)),
        )
        if count
        else None
    )


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
