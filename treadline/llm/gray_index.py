"""Hamming-distance self-join of 64-bit fingerprints using a Gray-order hierarchical index (Tang et al., EDBT 2015).

Neighbors in Gray order share most of their leading bits. Fingerprints are sorted by Gray rank and grouped into a
tree, where each node stores a *mask* of the bits its descendants share and a *pattern* with their values. A mismatch
with the pattern applies to every descendant, so a search prunes the subtree once it exceeds the maximum distance.

The upper levels are DataFrames, traversed with joins to find candidate pairs of *blocks*. Blocks have a fixed size
regardless of skew, and the levels within a block are searched by a single task with NumPy. If two fingerprints
differ in ``d`` bits, one of their halves differs in at most ``d // 2``. The index is therefore built twice, once
with each half leading, and allows only that many mismatches in the leading half, which prunes near the root.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    col,
    collect_list,
    lit,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
)

from treadline.llm.workers import map_batches
from treadline.operators.ordered import prepare_ordered_rows, row_number
from treadline.sources.scratch import materialize

_HALF_BITS = 32
_UPPER_FANOUT, _LOWER_FANOUT = 16, 4
_PROBE_BATCH_SIZE = 512


def gray_rank(bits: Column) -> Column:
    """Return the rank of a bit string in Gray-code order, computed as a prefix XOR from the most significant bit."""
    shifts = lit([1, 2, 4, 8, 16, 32])
    return aggregate(
        shifts,
        bits,
        lambda acc, n: acc.bitwiseXOR(call_function("shiftrightunsigned", acc, n)),
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, block_size: int = 4096
) -> DataFrame:
    """Return edges ``(a, b)`` spanning the connected components of the distinct values in ``fingerprint``.

    Values match within ``max_distance`` bits. Each task reduces its matches to one edge per fingerprint, so a dense
    cluster never emits all its pairs.
    """
    bits = col("fingerprint")
    swapped = shiftleft(bits, _HALF_BITS).bitwiseOR(
        shiftrightunsigned(bits, _HALF_BITS)
    )
    entries = fingerprints.select(
        posexplode(array(bits, swapped)).alias("turn", "bits")
    )
    ranked = prepare_ordered_rows(
        entries.withColumn("rank", gray_rank(col("bits"))), ["turn"], ["rank"]
    ).scan(place=row_number())
    members = sort_array(collect_list(struct("rank", "bits")))["bits"].alias("members")
    blocks = materialize(
        ranked.rows.groupBy(
            "turn", _int_divide(col("place") - 1, block_size).alias("node")
        ).agg(
            bit_and("bits").alias("all_set"), bit_or("bits").alias("any_set"), members
        )
    )

    def is_candidate(probe: Column) -> Column:
        return _is_within_distance(
            probe.bitwiseXOR(col("left_pattern")).bitwiseAND(col("left_mask")),
            max_distance,
        )

    block_members = blocks.select("turn", "node", "members")
    candidates = (
        _find_candidate_block_pairs(blocks, max_distance)
        .join(block_members.toDF("turn", "right", "members"), ["turn", "right"])
        .select("turn", "left", F.filter("members", is_candidate).alias("probes"))
        .join(block_members.toDF("turn", "left", "members"), ["turn", "left"])
    )

    def search_blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        edge_arrays = []
        for is_swapped, *sides in zip(
            batch["turn"].to_pylist(), batch["members"], batch["probes"]
        ):
            edges = _spanning_edges(
                *(side.values.to_numpy().view(np.uint64) for side in sides),
                max_distance,
            )
            edge_arrays.append(
                edges << _HALF_BITS | edges >> _HALF_BITS if is_swapped else edges
            )
        yield pa.record_batch(
            list(np.concatenate(edge_arrays, axis=1).view(np.int64)), ["a", "b"]
        )

    return map_batches(candidates, search_blocks, "a long, b long")


def _find_candidate_block_pairs(blocks: DataFrame, max_distance: int) -> DataFrame:
    """Traverse both indexes top-down to find block pairs ``left <= right`` whose patterns do not rule out a match."""
    last_block = blocks.agg(F.max("node")).first()[0] or 0
    spans = [1]
    while spans[0] * _UPPER_FANOUT <= last_block:
        spans.insert(0, spans[0] * _UPPER_FANOUT)

    root = lit(0).cast("long")
    pairs = blocks.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("int"), root, root
    )
    pairs = pairs.toDF("turn", "left", "right")
    for span in spans:
        level = blocks.groupBy(
            "turn", _int_divide(col("node"), span).alias("node")
        ).agg(
            bitwise_not(bit_and("all_set").bitwiseXOR(bit_or("any_set"))),
            bit_and("all_set"),
        )
        level = level.withColumn("parent", _int_divide(col("node"), _UPPER_FANOUT))
        pairs = pairs.select(
            "turn", col("left").alias("left_parent"), col("right").alias("right_parent")
        )
        for side in ("left", "right"):
            children = level.toDF(
                "turn", side, f"{side}_mask", f"{side}_pattern", f"{side}_parent"
            )
            pairs = pairs.join(children, ["turn", f"{side}_parent"])
        shared_mask = col("left_mask").bitwiseAND(col("right_mask"))
        diff_bits = (
            col("left_pattern").bitwiseXOR(col("right_pattern")).bitwiseAND(shared_mask)
        )
        pairs = pairs.where(
            (col("left") <= col("right")) & _is_within_distance(diff_bits, max_distance)
        )
    return pairs


def _spanning_edges(
    members: np.ndarray, probes: np.ndarray, max_distance: int
) -> np.ndarray:
    """Run union-find on probe-member matches and return 2 x N edges from fingerprints to their component's minimum."""
    nodes, node_ids = np.unique(np.concatenate([members, probes]), return_inverse=True)
    root = np.arange(len(nodes))
    levels = _build_index_levels(members)
    for start in range(0, len(probes), _PROBE_BATCH_SIZE):
        probe_idx, member_idx = _search(
            levels, probes[start : start + _PROBE_BATCH_SIZE], max_distance
        )
        a = node_ids[len(members) + start + probe_idx]
        b = node_ids[np.minimum(member_idx, len(members) - 1)]
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
    return np.stack([nodes, nodes[root]])[:, nodes != nodes[root]]


def _build_index_levels(members: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Build the child masks and patterns for each level, top-down. Masks exclude bits covered by an ancestor."""
    num_leaves = _LOWER_FANOUT
    while num_leaves < len(members):
        num_leaves *= _LOWER_FANOUT
    padded = np.pad(members, (0, num_leaves - len(members)), mode="edge")
    levels, parent_masks = [], np.zeros(1, np.uint64)
    while len(parent_masks) < num_leaves:
        subtrees = padded.reshape(len(parent_masks), _LOWER_FANOUT, -1)
        patterns = np.bitwise_and.reduce(subtrees, axis=2)
        shared_masks = ~(patterns ^ np.bitwise_or.reduce(subtrees, axis=2))
        levels.append((shared_masks & ~parent_masks[:, None], patterns))
        parent_masks = shared_masks.ravel()
    return levels


def _search(
    levels: list[tuple[np.ndarray, np.ndarray]], probes: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matching probe-leaf pairs, vectorized over all probes."""
    probe = np.arange(len(probes))
    node = np.zeros(len(probes), np.int64)
    diff_bits = np.zeros_like(probes)
    for masks, patterns in levels:
        child_diffs = (
            diff_bits[:, None] | (probes[probe, None] ^ patterns[node]) & masks[node]
        )
        in_range = np.bitwise_count(child_diffs) <= max_distance
        parent, child = np.nonzero(
            in_range
            & (np.bitwise_count(child_diffs >> _HALF_BITS) <= max_distance // 2)
        )
        probe = probe[parent]
        node = node[parent] * _LOWER_FANOUT + child
        diff_bits = child_diffs[parent, child]
    return probe, node


def _is_within_distance(diff_bits: Column, max_distance: int) -> Column:
    leading_half = shiftrightunsigned(diff_bits, _HALF_BITS)
    return (bit_count(diff_bits) <= max_distance) & (
        bit_count(leading_half) <= max_distance // 2
    )


def _int_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
