"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981), on a histogram of chunk lengths.

Lengths are integers no greater than the capacity, so the size of the histogram and of the plan depends
only on the capacity, not on the number of chunks.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_PIVOTS_PER_SIZE = 10
_EPSILON = 1e-9

# Unassigned chunks as (length, count) pairs, in descending order of length.
LengthCountQueue = deque[tuple[int, int]]


@dataclass(frozen=True)
class GroupingConfig:
    """Parameters for linear grouping.

    Chunks longer than ``small_share`` of the capacity count as large and are split into ``groups`` groups.
    Rounding their lengths up adds at most as many sequences as there are chunks in one group. The configuration
    search stops once it is within ``tolerance`` of the optimal fractional solution.
    """

    groups: int = 400
    small_share: float = 1 / 4
    tolerance: float = 0.001


class Layout(NamedTuple):
    """A pattern of ordered (length, copies) pairs shared by ``count`` sequences, each with ``room`` tokens free."""

    room: int
    count: int
    contents: tuple[tuple[int, int], ...] = ()

    def extended(self, count: int, length: int, copies: int = 1) -> "Layout":
        """Return a layout for ``count`` of these sequences, each with ``copies`` more chunks of ``length``."""
        return Layout(
            self.room - length * copies, count, (*self.contents, (length, copies))
        )


def plan_layouts(
    histogram: Mapping[int, int],
    capacity: int,
    grouping: GroupingConfig = GroupingConfig(),
) -> list[Layout]:
    """Return layouts with exactly one slot for each chunk in ``histogram``, a mapping from length to count."""
    max_small_length = grouping.small_share * capacity
    large_counts = {
        length: count
        for length, count in histogram.items()
        if max_small_length < length < capacity
    }
    queues = build_linear_groups(large_counts, grouping.groups)
    sizes = np.array(sorted(queues), np.int64)
    demand = np.array(
        [sum(count for _, count in queues[size]) for size in sizes], np.int64
    )

    layouts = []
    for copies, usage in zip(
        *optimise_configurations(sizes, demand, capacity, grouping.tolerance)
    ):
        count = min(
            int(usage + _EPSILON), int((demand[copies > 0] // copies[copies > 0]).min())
        )
        if count > 0:
            demand -= count * copies
            layouts += _assign_actual_lengths(
                Layout(capacity, count),
                [queues[size] for size in np.repeat(sizes, copies)],
            )

    remaining_counts = Counter(
        {
            length: count
            for length, count in histogram.items()
            if length not in large_counts
        }
    )
    for queue in queues.values():
        for length, count in queue:
            remaining_counts[length] += count
    return pack_best_fit_decreasing(layouts, remaining_counts, capacity)


def build_linear_groups(
    histogram: Mapping[int, int], num_groups: int
) -> dict[int, LengthCountQueue]:
    """Split the sorted chunks into groups of equal cardinality, keyed by each group's maximum length."""
    pending = deque(sorted(histogram.items(), reverse=True))
    cardinality = -(-sum(histogram.values()) // num_groups)
    queues = defaultdict(deque)
    while pending:
        queues[pending[0][0]].extend(_dequeue_lengths(pending, cardinality))
    return queues


def optimise_configurations(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return configurations (rows of copies per size) and their usage, approximately minimising the sequence count.

    Solves the Gilmore-Gomory linear program by column generation. Starting from a greedy basis, each simplex
    pivot adds the configuration with the highest value at the current dual prices. ``sizes`` must be ascending.
    """
    basis, usage = _build_greedy_basis(sizes, demand, capacity)
    lower_bound = sizes @ demand / capacity
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = basis.inverse.sum(axis=0)
        entering = _solve_unbounded_knapsack(sizes, dual_prices, capacity)
        lower_bound = max(lower_bound, usage.sum() / (dual_prices @ entering))
        if usage.sum() <= lower_bound * (1 + tolerance + _EPSILON):
            break
        direction = basis.express(entering)
        candidates = np.flatnonzero(direction > 1e-6)
        leaving = candidates[np.argmin(usage[candidates] / direction[candidates])]
        step = usage[leaving] / direction[leaving]
        usage = np.maximum(usage - step * direction, 0)
        usage[leaving] = step
        basis.replace(leaving, entering)
    return basis.configurations, usage


def pack_best_fit_decreasing(
    layouts: list[Layout], histogram: Mapping[int, int], capacity: int
) -> list[Layout]:
    """Assign each chunk, longest first, to the fullest sequence it fits in, opening a new sequence if needed."""
    layouts = sorted(layouts)
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            index = bisect_left(layouts, length, key=lambda layout: layout.room)
            best_fit = (
                layouts.pop(index)
                if index < len(layouts)
                else Layout(capacity, remaining)
            )
            copies = min(best_fit.room // length, remaining)
            num_filled = min(best_fit.count, remaining // copies)
            insort(layouts, best_fit.extended(num_filled, length, copies))
            if best_fit.contents and num_filled < best_fit.count:
                insort(layouts, best_fit._replace(count=best_fit.count - num_filled))
            remaining -= num_filled * copies
    return layouts


def _dequeue_lengths(
    queue: LengthCountQueue, num_chunks: int
) -> Iterator[tuple[int, int]]:
    while num_chunks and queue:
        length, count = queue.popleft()
        if count > num_chunks:
            queue.appendleft((length, count - num_chunks))
        yield length, min(count, num_chunks)
        num_chunks -= min(count, num_chunks)


def _assign_actual_lengths(
    empty_layout: Layout, queues: list[LengthCountQueue]
) -> list[Layout]:
    """Fill each slot of a configuration with unrounded chunk lengths from the corresponding group."""
    layouts = [empty_layout]
    for queue in queues:
        layouts = [
            layout.extended(count, length)
            for layout in layouts
            for length, count in _dequeue_lengths(queue, layout.count)
        ]
    return layouts


class _SimplexBasis:
    """A simplex basis: one configuration per size, and the inverse of the matrix that has them as columns."""

    def __init__(self, num_sizes: int):
        self.configurations = np.eye(num_sizes, dtype=np.int64)
        self.inverse = np.eye(num_sizes)

    def express(self, copies: np.ndarray) -> np.ndarray:
        return (self.inverse[:, copies > 0] * copies[copies > 0]).sum(axis=1)

    def replace(self, leaving: int, copies: np.ndarray) -> None:
        direction = self.express(copies)
        pivot_row = self.inverse[leaving] / direction[leaving]
        affected_rows = np.flatnonzero(direction)
        self.inverse[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
        self.configurations[leaving], self.inverse[leaving] = copies, pivot_row


def _build_greedy_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[_SimplexBasis, np.ndarray]:
    """Build a feasible triangular basis by repeatedly packing the largest sizes until one is exhausted."""
    basis = _SimplexBasis(len(sizes))
    usage = np.zeros(len(sizes))
    remaining_demand = demand.astype(float)
    is_available = np.ones(len(sizes), bool)
    while is_available.any():
        copies = np.zeros(len(sizes), np.int64)
        remaining_capacity = capacity
        while len(
            candidates := np.flatnonzero(is_available & (sizes <= remaining_capacity))
        ):
            copies[candidates[-1]], remaining_capacity = divmod(
                remaining_capacity, sizes[candidates[-1]]
            )
        used_indices = np.flatnonzero(copies)
        limiting_index = used_indices[
            np.argmin(remaining_demand[used_indices] / copies[used_indices])
        ]
        usage[limiting_index] = (
            remaining_demand[limiting_index] / copies[limiting_index]
        )
        remaining_demand = np.maximum(
            remaining_demand - usage[limiting_index] * copies, 0
        )
        is_available[limiting_index] = False
        basis.replace(limiting_index, copies)
    return basis, usage


def _solve_unbounded_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve the unbounded knapsack problem by dynamic programming, and return the copies per size.

    Capacities that differ by less than the minimum size are independent, so they are computed in one batch.
    """
    undominated = np.flatnonzero(
        prices > np.maximum.accumulate(np.concatenate([[0], prices[:-1]]))
    )
    min_size = sizes[undominated[0]]
    # A chunk that does not fit gives a negative index, which wraps around to the -inf padding.
    best_value = np.concatenate([np.zeros(capacity + 1), np.full(capacity, -np.inf)])
    best_item = np.zeros(capacity + 1, np.int64)
    for start in range(min_size, capacity + 1, min_size):
        capacities = np.arange(start, min(start + min_size, capacity + 1))
        values = (
            best_value[capacities[:, None] - sizes[undominated]] + prices[undominated]
        )
        best_value[capacities], best_item[capacities] = (
            values.max(axis=1),
            undominated[values.argmax(axis=1)],
        )
    copies = np.zeros(len(sizes), np.int64)
    remaining_capacity = capacity
    while remaining_capacity >= min_size:
        copies[best_item[remaining_capacity]] += 1
        remaining_capacity -= sizes[best_item[remaining_capacity]]
    return copies
