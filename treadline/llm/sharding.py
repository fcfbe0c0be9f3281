"""Size-balanced sharding that co-locates similar rows. Each shard is a leaf of a k-d tree over the row metadata.

The tree is built level by level. One aggregation finds each node's widest dimension, and a few more find the weighted
median along it by iterative histogram refinement. Only summary statistics are collected to the driver. The final
tree is embedded in the query plan as a literal, so rows are assigned to shards without a join.
"""

from __future__ import annotations

import json
import math
import sys
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    floor,
    from_json,
    get,
    greatest,
    lit,
    shiftrightunsigned,
    size,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from treadline.llm.documents import wrap_rows, unwrap_rows
from treadline.operators.ordered import prepare_ordered_rows, row_number
from treadline.sources.scratch import staged

# Total histogram buckets per pass, divided among its nodes, and the minimum per node.
_BUCKETS, _MIN_BUCKETS = 8192, 16
# Allowed deviation of a split from the median, as a fraction of a shard: by default, and to keep a group together.
_TOLERANCE, _GROUP_TOLERANCE = 0.001, 0.02
# Hashes are truncated so that a double can represent them exactly.
_HASH_BITS = 52
_MAX_FLOAT = sys.float_info.max


def assign_shards(
    rows: DataFrame,
    dimensions: Sequence[str],
    *,
    target_bytes: int | None = None,
    shards: int | None = None,
    size_column: str = "size",
    id_column: str = "doc_id",
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add or replace the columns ``shard`` and ``slot``, the zero-based row number within the shard, ordered by id.

    Nodes are split until each leaf holds about ``target_bytes``, or ``1 / shards`` of the total size. A dimension's
    range is normalized by its range over all rows. Numeric and temporal values are ordered by value, with null and
    NaN treated as 0; other types are ordered by hash. Ties are broken by ``group_by`` and then by id, so a skewed
    value spans as many shards as it needs. Tied rows in the same group stay together if that moves the split by
    less than 2% of a shard or half the largest row. Identical rows always stay together.

    Null sizes count as 0. Small inputs may leave some shards empty, and empty input produces empty output. The
    input is scanned several times, so it should be cheap to recompute.
    """
    if (
        (target_bytes is None) == (shards is None)
        or (shards or target_bytes or 0) < 1
        or not dimensions
    ):
        raise ValueError(
            "give at least one dimension, and a positive number for either target_bytes or shards"
        )
    coordinates = [
        _to_coordinate(col(name), rows.select(name).schema[0].dataType)
        for name in dimensions
    ]
    points_df = wrap_rows(
        rows,
        at=array(*coordinates),
        tiebreak=array(
            _hash_to_double(*group_by or dimensions),
            _hash_to_double(id_column, *dimensions),
        ),
        weight=greatest(col(size_column).cast("long"), lit(0)),
        id=col(id_column),
    )
    with staged(
        points_df.select("at", "tiebreak", "weight"), rows.sparkSession
    ) as staged_df:
        num_leaves = shards or math.ceil(
            (staged_df.agg(F.sum("weight")).first()[0] or 1) / target_bytes
        )
        levels = _build_kd_tree(staged_df, len(dimensions), num_leaves)
    assigned_df = points_df.withColumns(
        {"shard": _route_to_node(levels), "draw": xxhash64("tiebreak")}
    )
    numbered_df = (
        prepare_ordered_rows(assigned_df, ["shard"], ["id", "draw"])
        .scan(number=row_number())
        .rows
    )
    return unwrap_rows(numbered_df, shard=col("shard"), slot=col("number") - 1)


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write sharded rows to a new ``output_dir``, one Parquet file per ``shard=N`` partition, sorted by slot."""
    sharded_df.repartition("shard").sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(output_dir)


@dataclass
class _MedianSearch:
    """Search state for one node's split point over three-part keys: the coordinate and two tiebreakers."""

    dimension: int
    # Remaining weight to assign to the left child, among the keys that start with the ``fixed`` prefix and
    # whose next part is between ``low`` and ``high``.
    wanted: float
    low: float
    high: float
    tolerance: float
    group_tolerance: float
    fixed: list[float] = field(default_factory=list)
    # Search result: the inclusive upper bound on the left child's keys.
    bound: list[float] | None = None

    def narrow_down(self, buckets: Sequence[tuple[float, float, int]]) -> None:
        """Split between two (min, max, weight) buckets if within tolerance, or narrow the search to one bucket."""
        mins, maxes, weights = zip(*sorted(buckets))
        cumulative_weights = np.cumsum([0, *weights])
        nearest_edge = int(np.abs(cumulative_weights - self.wanted).argmin())
        error = abs(cumulative_weights[nearest_edge] - self.wanted)
        median_bucket = int(np.searchsorted(cumulative_weights[1:-1], self.wanted))
        resolved_parts = len(self.fixed) + (mins[median_bucket] == maxes[median_bucket])
        if (
            error <= self.tolerance
            or resolved_parts == 3
            or (resolved_parts == 2 and error <= self.group_tolerance)
        ):
            self.bound = [
                *self.fixed,
                maxes[nearest_edge - 1] if nearest_edge else -_MAX_FLOAT,
                _MAX_FLOAT,
            ]
            return
        self.wanted -= cumulative_weights[median_bucket]
        if resolved_parts > len(self.fixed):
            self.fixed.append(mins[median_bucket])
            self.low, self.high = 0.0, 2.0**_HASH_BITS
        else:
            self.low, self.high = mins[median_bucket], maxes[median_bucket]


def _build_kd_tree(
    points_df: DataFrame, num_dimensions: int, num_leaves: int
) -> list[list[dict | None]]:
    """Return each level's splits, indexed by node id. A node's id is that of its leftmost leaf."""
    levels = []
    leaf_counts = {0: num_leaves}
    root_extent = None
    while max(leaf_counts.values()) > 1:
        nodes_df = points_df.withColumn("node", _route_to_node(levels))
        searches = {}
        for extent in _collect_extents(nodes_df, num_dimensions):
            root_extent = root_extent or extent
            if (leaf_count := leaf_counts[extent.node]) > 1:
                split_dimension = int(
                    np.argmax(
                        np.subtract(extent.highs, extent.lows) / _spans(root_extent)
                    )
                )
                searches[extent.node] = _MedianSearch(
                    split_dimension,
                    wanted=extent.weight * (leaf_count // 2) / leaf_count,
                    low=extent.lows[split_dimension],
                    high=extent.highs[split_dimension],
                    tolerance=_TOLERANCE * root_extent.weight / num_leaves,
                    group_tolerance=max(
                        _GROUP_TOLERANCE * root_extent.weight / num_leaves,
                        root_extent.heaviest / 2,
                    ),
                )
        while pending := {
            node: search for node, search in searches.items() if search.bound is None
        }:
            for node, buckets in _collect_histograms(nodes_df, pending).items():
                pending[node].narrow_down(buckets)

        splits: list[dict | None] = [None] * num_leaves
        for node, leaf_count in list(leaf_counts.items()):
            leaf_counts[node] = max(leaf_count // 2, 1)
            if search := searches.get(node):
                leaf_counts[node + leaf_count // 2] = leaf_count - leaf_count // 2
                splits[node] = {
                    "dimension": search.dimension,
                    "bound": search.bound,
                    "right": node + leaf_count // 2,
                }
        levels.append(splits)
    return levels


def _collect_extents(nodes_df: DataFrame, num_dimensions: int) -> list[Row]:
    coordinates = [col("at")[dimension] for dimension in range(num_dimensions)]
    lows = array(*map(F.min, coordinates)).alias("lows")
    highs = array(*map(F.max, coordinates)).alias("highs")
    weight_aggs = F.sum("weight").alias("weight"), F.max("weight").alias("heaviest")
    return nodes_df.groupBy("node").agg(lows, highs, *weight_aggs).collect()


def _spans(extent: Row) -> np.ndarray:
    return np.maximum(np.subtract(extent.highs, extent.lows), sys.float_info.min)


def _collect_histograms(
    nodes_df: DataFrame, pending: dict[int, _MedianSearch]
) -> dict[int, list[tuple[float, float, int]]]:
    searches = [
        vars(pending[node]) if node in pending else None
        for node in range(max(pending) + 1)
    ]
    lookup = _json_literal(
        searches,
        "array<struct<dimension:int,low:double,high:double,fixed:array<double>>>",
    )
    keyed_df = nodes_df.withColumn("search", get(lookup, "node")).withColumn(
        "key", _key(col("search.dimension"))
    )
    low, high, fixed = (col(f"search.{name}") for name in ("low", "high", "fixed"))
    key_part = get("key", size(fixed))
    fraction = coalesce(try_divide(key_part - low, high - low), lit(0.0))
    is_in_range = (
        F.slice("key", 1, greatest(size(fixed), lit(0))) == fixed
    ) & key_part.between(low, high)
    bucket = when(
        is_in_range, floor(fraction * max(_BUCKETS // len(pending), _MIN_BUCKETS))
    ).alias("bucket")
    buckets_df = keyed_df.groupBy("node", bucket).agg(
        F.min(key_part), F.max(key_part), F.sum("weight")
    )
    histograms = defaultdict(list)
    for node, bucket_id, *stats in buckets_df.collect():
        if bucket_id is not None:
            histograms[node].append(tuple(stats))
    return histograms


def _route_to_node(levels: list[list[dict | None]]) -> Column:
    """Return the id of the node that a point reaches after traversing the splits in ``levels``."""

    def descend(node: Column, splits: Column) -> Column:
        return when(
            _key(splits[node]["dimension"]) > splits[node]["bound"],
            splits[node]["right"],
        ).otherwise(node)

    tree = _json_literal(
        levels, "array<array<struct<dimension:int,bound:array<double>,right:int>>>"
    )
    return aggregate(tree, lit(0), descend)


def _key(dimension: Column) -> Column:
    return array(col("at")[dimension], col("tiebreak")[0], col("tiebreak")[1])


def _to_coordinate(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
        value = value.cast("timestamp")
    elif not isinstance(data_type, NumericType):
        return _hash_to_double(value)
    return when(
        F.abs(value.cast("double")) < _MAX_FLOAT / 2, value.cast("double")
    ).otherwise(0.0)


def _hash_to_double(*columns: Column | str) -> Column:
    return shiftrightunsigned(xxhash64(*columns), 64 - _HASH_BITS).cast("double")


def _json_literal(value: object, data_type: str) -> Column:
    """Encode a nested value as a single JSON literal, which the optimizer parses only once."""
    return from_json(lit(json.dumps(value)), data_type)
