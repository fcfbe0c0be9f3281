"""Plan bin packing from a length histogram using linear grouping (Fernandez de la Vega and Lueker, 1981).

1. Sort large pieces into equal-frequency groups and round each length up to its group's maximum.
2. Solve a linear program over these few sizes for how often to use each *configuration*, a way to fill one sequence.
3. Assign the actual pieces to the slots of their rounded size.
4. Place small pieces, and the few large ones left over after rounding down the solution, by best-fit decreasing.

Sequences with identical layouts are handled as one range, so the running time and plan size depend on the
capacity rather than the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# The LP solver stops within this relative gap of its lower bound, or returns its best solution at the iteration limit.
_TOLERANCE = 1e-4
_MAX_SEARCHES = 500
_EPSILON = 1e-7


class Placement(NamedTuple):
    """Assignment of equal-length ``pieces``, starting at ``first_rank``, to a sequence range, ``per_sequence`` each."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _SequenceRange(NamedTuple):
    """A range of consecutive sequences, each with ``free`` tokens of remaining capacity."""

    free: int
    first: int
    count: int

    def split(self, count: int) -> tuple[_SequenceRange, _SequenceRange]:
        return self._replace(count=count), _SequenceRange(
            self.free, self.first + count, self.count - count
        )


def plan_packing(
    histogram: Mapping[int, int], capacity: int, groups: int, small: int
) -> list[Placement]:
    """Return placements for all pieces in the length ``histogram``. Pieces longer than ``small`` count as large."""
    plan = _PackingPlan(histogram, capacity)
    large = np.array(
        sorted(length for length in histogram if small < length < capacity), np.int64
    )
    if len(large):
        sizes, demand = round_up_in_groups(
            large, np.array([histogram[length] for length in large]), groups
        )
        group_lengths = [
            lengths.tolist()
            for lengths in np.split(large, np.searchsorted(large, sizes[:-1]) + 1)
        ]
        small_tokens = sum(
            length * count for length, count in histogram.items() if length <= small
        )
        for configuration, usage in optimal_configurations(
            sizes, demand, capacity, small_tokens
        ):
            plan.substitute(
                [
                    group_lengths[group]
                    for group in np.repeat(np.arange(len(sizes)), configuration)
                ],
                usage,
            )
    for length in sorted(histogram, reverse=True):
        plan.best_fit(length)
    return plan.placements


def round_up_in_groups(
    lengths: np.ndarray, counts: np.ndarray, groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split ascending ``lengths`` into equal-frequency groups and return each group's maximum and piece count."""
    cum_counts = np.cumsum(counts)
    group_ends = np.unique(
        np.searchsorted(
            cum_counts, -(-cum_counts[-1] * np.arange(1, groups + 1) // groups)
        )
    )
    return lengths[group_ends], np.diff(cum_counts[group_ends], prepend=0)


def optimal_configurations(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, small_tokens: int = 0
) -> list[tuple[np.ndarray, int]]:
    """Minimize the sequences needed to meet the demand. Return (slots per size, rounded-down usage count) pairs.

    Uses the simplex method with column generation (Gilmore and Gomory, 1961). A configuration enters the basis if
    the dual prices of its slots sum to more than 1. The search stops once the sequence count is within tolerance
    of the lower bound, which also accounts for the ``small_tokens`` to be packed later.
    """
    basis, inverse = _greedy_basis(sizes, demand, capacity)
    usage, prices = np.maximum(inverse @ demand, 0), inverse.sum(axis=0)
    lower_bound = (sizes @ demand + small_tokens) / capacity
    for _ in range(_MAX_SEARCHES):
        candidates = sorted(
            _solve_knapsack_per_size(sizes, prices, capacity),
            key=lambda slots: -prices[slots].sum(),
        )
        lower_bound = max(lower_bound, usage.sum() / prices[candidates[0]].sum())
        if usage.sum() <= (1 + _TOLERANCE) * lower_bound:
            break
        for slots in candidates:
            if (gain := prices[slots].sum() - 1) > _EPSILON:
                direction = inverse[:, slots].sum(axis=1)
                eligible_rows = np.flatnonzero(direction > _EPSILON)
                leaving = eligible_rows[
                    np.argmin(usage[eligible_rows] / direction[eligible_rows])
                ]
                pivot = inverse[leaving] / direction[leaving]
                step = usage[leaving] / direction[leaving]
                inverse -= np.outer(direction, pivot)
                usage, prices = (
                    np.maximum(usage - step * direction, 0),
                    prices - gain * pivot,
                )
                inverse[leaving], usage[leaving], basis[leaving] = (
                    pivot,
                    step,
                    np.bincount(slots, minlength=len(sizes)),
                )
    return [
        (configuration, int(count))
        for configuration, count in zip(basis, usage + _EPSILON)
        if count >= 1
    ]


def _greedy_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return an initial basis with one configuration per size, and the inverse that maps demand to usage counts.

    Each configuration greedily takes the largest remaining sizes and exhausts one of them, so the inverse is built
    incrementally by elimination.
    """
    basis = np.zeros((len(sizes), len(sizes)), np.int64)
    inverse = np.zeros((len(sizes), len(sizes)))
    residual = np.eye(len(sizes))
    available = list(range(len(sizes)))
    for configuration, inverse_row in zip(basis, inverse):
        free = capacity
        while num_fitting := bisect_right(available, free, key=sizes.item):
            configuration[available[num_fitting - 1]], free = divmod(
                free, sizes[available[num_fitting - 1]]
            )
        selected = np.flatnonzero(configuration)
        exhausted = selected[
            np.argmin(residual[selected] @ demand / configuration[selected])
        ]
        inverse_row += residual[exhausted] / configuration[exhausted]
        residual[selected] -= np.outer(configuration[selected], inverse_row)
        available.remove(exhausted)
    return basis, inverse


def _solve_knapsack_per_size(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> Iterator[list[int]]:
    """For each size, yield the slots of the highest-value configuration containing it (unbounded knapsack)."""
    best_value = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    # Capacities that differ by less than the smallest size are independent, so they can be computed together.
    for start in range(sizes[0], capacity + 1, sizes[0]):
        capacities = np.arange(start, min(start + sizes[0], capacity + 1))
        remaining = capacities[:, None] - sizes[sizes <= capacities[-1]]
        values = np.where(
            remaining >= 0, best_value[remaining] + prices[: remaining.shape[1]], 0
        )
        best_value[capacities] = values.max(axis=1, initial=0)
        choice[capacities] = np.where(
            best_value[capacities] > 0, values.argmax(axis=1), -1
        )
    for slot, size in enumerate(sizes):
        slots, free = [slot], capacity - size
        while choice[free] >= 0:
            slots.append(choice[free])
            free -= sizes[choice[free]]
        yield slots


class _PackingPlan:
    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.placements: list[Placement] = []
        self._histogram = histogram
        self._unplaced = dict(histogram)
        self._capacity = capacity
        self._by_free_space: list[_SequenceRange] = []
        self._opened = 0

    def substitute(self, slots: list[list[int]], num_sequences: int) -> None:
        """Open ``num_sequences`` sequences and fill each slot with the longest unplaced pieces among its lengths."""
        ranges = [self._open(num_sequences)]
        for lengths in slots:
            next_ranges = []
            for pending in ranges:
                for length in reversed(lengths):
                    if pending.count and self._unplaced[length]:
                        assigned, pending = pending.split(
                            min(pending.count, self._unplaced[length])
                        )
                        next_ranges.append(self._put(assigned, length, 1))
                if pending.count:
                    next_ranges.append(pending)
            ranges = next_ranges
        self._keep_open(*ranges)

    def best_fit(self, length: int) -> None:
        """Place each remaining piece of this length in the fullest sequence that fits it, opening one if needed."""
        while remaining := self._unplaced[length]:
            index = bisect_left(self._by_free_space, (length,))
            best_range = (
                self._by_free_space.pop(index)
                if index < len(self._by_free_space)
                else None
            )
            # The best-fit sequence remains the best fit until it has no room for another piece of this length.
            per_sequence = min(
                (best_range.free if best_range else self._capacity) // length, remaining
            )
            best_range = best_range or self._open(remaining // per_sequence)
            assigned, unassigned = best_range.split(
                min(best_range.count, remaining // per_sequence)
            )
            self._keep_open(self._put(assigned, length, per_sequence), unassigned)

    def _open(self, count: int) -> _SequenceRange:
        self._opened += count
        return _SequenceRange(self._capacity, self._opened - count, count)

    def _put(
        self, target: _SequenceRange, length: int, per_sequence: int
    ) -> _SequenceRange:
        rank = self._histogram[length] - self._unplaced[length]
        count = target.count * per_sequence
        self.placements.append(
            Placement(
                length,
                rank,
                count,
                target.first,
                per_sequence,
                self._capacity - target.free,
            )
        )
        self._unplaced[length] -= count
        return target._replace(free=target.free - length * per_sequence)

    def _keep_open(self, *ranges: _SequenceRange) -> None:
        for sequences in ranges:
            if sequences.count and sequences.free:
                insort(self._by_free_space, sequences)
