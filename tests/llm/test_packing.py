"""Test packing plans against best-fit decreasing and known optima, and verify that packed documents round-trip."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.support import (
    collect,
    documents,
    load_reference_tokenizer,
    edge_case_documents,
)
from tests.support import assert_same_rows, physical_plan, collect_tuples
from treadline.llm.linear_grouping import plan_packing, round_up_in_groups
from treadline.llm.packing import assemble_sequences, split_into_pieces, pack_pieces


def count_sequences(placements, capacity: int) -> int:
    """Count the sequences in (sequence_id, offset, length) placements.

    Assert that sequence IDs are contiguous from 0 and that no sequence has gaps, overlaps or exceeds ``capacity``.
    """
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def count_planned_sequences(histogram, capacity: int, groups: int, small: int) -> int:
    placements = []
    ranks_by_length = defaultdict(list)
    for (
        length,
        first_rank,
        num_pieces,
        first_sequence,
        per_sequence,
        offset,
    ) in plan_packing(histogram, capacity, groups, small):
        placements += [
            (
                first_sequence + i // per_sequence,
                offset + i % per_sequence * length,
                length,
            )
            for i in range(num_pieces)
        ]
        ranks_by_length[length] += range(first_rank, first_rank + num_pieces)
    assert ranks_by_length == {
        length: list(range(count)) for length, count in histogram.items()
    }
    return count_sequences(placements, capacity)


def best_fit_decreasing(lengths, capacity: int) -> int:
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=capacity,
        )
        if best_fit < capacity:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append(best_fit - length)
    return len(remaining_capacities)


def test_linear_grouping_rounds_up_lengths_in_equal_sized_groups():
    sizes, demand = round_up_in_groups(np.arange(11, 23), np.full(12, 5), groups=3)
    assert (sizes.tolist(), demand.tolist()) == ([14, 18, 22], [20, 20, 20])


def test_plan_is_optimal_where_best_fit_is_suboptimal():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert best_fit_decreasing(Counter(histogram).elements(), 100) == 1100
    assert count_planned_sequences(histogram, 100, groups=20, small=10) == 900


@pytest.mark.parametrize("seed", range(30))
def test_random_plans_are_valid_and_within_one_group_of_best_fit(seed):
    rng = random.Random(seed)
    min_length = rng.randint(1, 90)
    lengths = [
        rng.randint(min_length, rng.randint(min_length, 200))
        for _ in range(rng.choice([1, 20, 600]))
    ]
    groups = rng.choice([4, 30, 200])
    best_fit_count = best_fit_decreasing(lengths, 200)
    assert (
        count_planned_sequences(Counter(lengths), 200, groups, small=200)
        == best_fit_count
    )
    assert (
        count_planned_sequences(Counter(lengths), 200, groups, small=20)
        <= best_fit_count + math.ceil(len(lengths) / groups) + 1
    )


def test_plan_size_is_bounded_for_large_piece_counts():
    histogram = {length: 10**12 // (length + 300) for length in range(1, 2049)}
    plan = plan_packing(histogram, 2048, groups=512, small=512)
    num_sequences = max(
        placement.first_sequence + placement.pieces // placement.per_sequence
        for placement in plan
    )
    assert len(plan) < 8 * 2048
    assert (
        num_sequences
        < 1.002 * sum(length * count for length, count in histogram.items()) / 2048
    )


def test_splits_only_oversized_documents_with_remainder_first(spark):
    docs = documents(
        spark,
        [(num_tokens, " a" * (num_tokens - 1)) for num_tokens in (1, 4, 5, 8, 10)],
    )
    assert_same_rows(
        split_into_pieces(docs, capacity=4).drop("ids"),
        [
            (1, 0, 0, 1),
            (4, 0, 0, 4),
            (5, 0, 0, 1),
            (5, 1, 1, 4),
            (8, 0, 0, 4),
            (8, 1, 4, 4),
        ]
        + [(10, 0, 0, 2), (10, 1, 2, 4), (10, 2, 6, 4)],
    )


def test_edge_case_documents_round_trip_through_packing(spark):
    rows = edge_case_documents()
    tokenizer = load_reference_tokenizer()
    packed_df = pack_pieces(
        split_into_pieces(documents(spark, rows), capacity=512), capacity=512
    )
    sequences = dict(collect_tuples(assemble_sequences(packed_df).drop("offsets")))
    assert count_sequences(
        collect_tuples(packed_df.select("sequence_id", "offset", "length")), 512
    ) == len(sequences)
    actual = Counter()
    for doc_id, _, start, length, sequence_id, offset in collect_tuples(
        packed_df.drop("ids")
    ):
        ids = np.frombuffer(sequences[sequence_id], "<u4")[
            offset : offset + length
        ].tolist()
        actual.update((doc_id, *token) for token in enumerate(ids, start))
    encoded = [
        (doc_id, [*tokenizer.encode(text or "").ids, 0]) for doc_id, text in rows
    ]
    assert actual == Counter(
        (doc_id, *token) for doc_id, ids in encoded for token in enumerate(ids)
    )


def test_identical_pieces_are_ranked_across_tasks_and_null_or_zero_lengths_are_unassigned(
    spark,
):
    lengths = [3] * 3000 + [7] * 3000 + [None, 0]
    packed_df = pack_pieces(
        documents(spark, [(length, "") for length in lengths]),
        10,
        "doc_id",
        order_by=["text"],
    )
    assert "shufflepartitionid" in physical_plan(packed_df).lower()
    placements = collect(packed_df, "sequence_id", "offset", "doc_id")
    assert (
        count_sequences([placement for placement in placements if placement[2]], 10)
        == 3000
    )
    assert_same_rows(
        [placement for placement in placements if not placement[2]],
        [(None, None, None), (None, None, 0)],
    )


def test_rejects_pieces_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="2 pieces are longer"):
        pack_pieces(spark.range(13), 10, "id", order_by=["id"])


def test_empty_input(spark):
    assert pack_pieces(split_into_pieces(documents(spark))).collect() == []
