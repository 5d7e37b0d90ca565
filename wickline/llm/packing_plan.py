"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981), on a histogram of lengths.

Sequences that hold the same chunk lengths are run-length encoded, so the running time depends on the capacity and
not on the number of chunks.
"""

import math
from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

# Chunks up to this fraction of a sequence count as small: they are not rounded and are placed by best fit.
SMALL_CHUNK_FRACTION = 1 / 4

# Column generation stops once the solution is provably within this relative gap of the optimum.
OPTIMALITY_GAP = 1e-4
MAX_PRICING_ITERATIONS = 2_000
TOLERANCE = 1e-9

# (length, chunk count) pairs, longest first.
ChunkQueue = deque[tuple[int, int]]


class Placement(NamedTuple):
    """`per_sequence` chunks of one length, starting at `offset`, in each of a run of consecutive sequences."""

    length: int
    first_sequence: int
    sequences: int
    per_sequence: int
    offset: int


def plan_packing(
    counts: Mapping[int, int], capacity: int, groups: int
) -> list[Placement]:
    """Return placements for `counts[length]` chunks of each length, ordered by length.

    Large chunks are split into `groups` groups of equal cardinality, and rounded up to the longest in their group.
    The configuration LP is solved for those few sizes, and its solution is filled with the actual lengths. Small
    chunks, and large ones left over after rounding the solution down, are then placed by best-fit decreasing.
    """
    large_counts = {
        length: count
        for length, count in counts.items()
        if capacity * SMALL_CHUNK_FRACTION < length < capacity
    }
    queues_by_size = _linear_groups(large_counts, groups)
    queues = list(queues_by_size.values())
    layout = _PackingLayout(capacity)
    if queues_by_size:
        demands = np.array([_count_chunks(queue) for queue in queues], float)
        for configuration, multiplicity in zip(
            *_solve_configuration_lp(np.array(list(queues_by_size)), demands, capacity)
        ):
            queue_counts = [
                (queues[size_idx], int(configuration[size_idx]))
                for size_idx in np.flatnonzero(configuration)
            ]
            _place_configuration(layout, queue_counts, math.floor(multiplicity + 1e-6))
    remaining = Counter(
        {
            length: count
            for length, count in counts.items()
            if length not in large_counts
        }
    )
    for queue in queues:
        for length, count in queue:
            remaining[length] += count
    for length, count in sorted(remaining.items(), reverse=True):
        layout.best_fit(length, count)
    return sorted(layout.placements)


class _PackingLayout:
    """Tracks placements, and runs of sequences as sorted (free space, first sequence, sequence count) tuples."""

    def __init__(self, capacity: int):
        self.placements: list[Placement] = []
        self._capacity = capacity
        self._runs: list[tuple[int, int, int]] = []
        self._opened = 0

    def open(self, lengths: list[int], num_sequences: int) -> None:
        """Open `num_sequences` new sequences, each holding one chunk per entry in `lengths`."""
        offset = 0
        for length in lengths:
            self.placements.append(
                Placement(length, self._opened, num_sequences, 1, offset)
            )
            offset += length
        insort(self._runs, (self._capacity - offset, self._opened, num_sequences))
        self._opened += num_sequences

    def best_fit(self, length: int, count: int) -> None:
        """Place equal-length chunks in bulk. The best-fit sequence stays the best fit while another chunk fits in it."""
        while count:
            best_idx = bisect_left(self._runs, (length,))
            if best_idx == len(self._runs):
                self.open([], -(-count // (self._capacity // length)))
            free_space, first_sequence, num_sequences = self._runs.pop(best_idx)
            per_sequence = min(free_space // length, count)
            num_filled = min(num_sequences, count // per_sequence)
            self.placements.append(
                Placement(
                    length,
                    first_sequence,
                    num_filled,
                    per_sequence,
                    self._capacity - free_space,
                )
            )
            insort(
                self._runs,
                (free_space - per_sequence * length, first_sequence, num_filled),
            )
            if num_filled < num_sequences:
                insort(
                    self._runs,
                    (
                        free_space,
                        first_sequence + num_filled,
                        num_sequences - num_filled,
                    ),
                )
            count -= num_filled * per_sequence


def _count_chunks(queue: ChunkQueue) -> int:
    return sum(count for _, count in queue)


def _take_chunks(queue: ChunkQueue, num_chunks: int) -> ChunkQueue:
    taken = deque()
    while num_chunks and queue:
        length, count = queue.popleft()
        if count > num_chunks:
            queue.appendleft((length, count - num_chunks))
        taken.append((length, min(count, num_chunks)))
        num_chunks -= taken[-1][1]
    return taken


def _linear_groups(counts: Mapping[int, int], groups: int) -> dict[int, ChunkQueue]:
    """Apply linear grouping and return the chunks keyed by their rounded-up size."""
    queue = deque(sorted(counts.items(), reverse=True))
    queues_by_size = {}
    cardinality = -(-_count_chunks(queue) // groups)
    while queue:
        queues_by_size.setdefault(queue[0][0], deque()).extend(
            _take_chunks(queue, cardinality)
        )
    return queues_by_size


def _place_configuration(
    layout: _PackingLayout,
    configuration: list[tuple[ChunkQueue, int]],
    num_sequences: int,
) -> None:
    """Open up to `num_sequences` sequences, each holding the configured number of chunks from each queue."""
    num_sequences = min(
        num_sequences,
        *(
            _count_chunks(queue) // per_sequence
            for queue, per_sequence in configuration
        ),
    )
    slots = [
        _take_chunks(queue, num_sequences)
        for queue, per_sequence in configuration
        for _ in range(per_sequence)
    ]
    while slots[0]:
        run_length = min(slot[0][1] for slot in slots)
        layout.open(
            [_take_chunks(slot, run_length)[0][0] for slot in slots], run_length
        )


def _solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the configurations and fractional multiplicities that meet the demands with the fewest sequences.

    Uses the revised simplex method with column generation (Gilmore and Gomory, 1961).
    """
    basis = np.diag(capacity // sizes).astype(float)
    basis_inv = np.diag(1 / basis.diagonal())
    solution = basis_inv @ demands
    lower_bound = sizes @ demands / capacity
    for _ in range(MAX_PRICING_ITERATIONS):
        duals = basis_inv.sum(axis=0)
        candidates = _solve_pricing_knapsack(sizes, duals, capacity)
        lower_bound = max(lower_bound, solution.sum() / (candidates @ duals).max())
        if solution.sum() <= lower_bound * (1 + OPTIMALITY_GAP):
            break
        for _ in sizes:
            gains = candidates @ duals - 1
            if gains.max() <= TOLERANCE:
                break
            entering = candidates[gains.argmax()]
            direction = basis_inv[:, entering > 0] @ entering[entering > 0]
            ratios = np.divide(
                solution,
                direction,
                out=np.full(len(solution), np.inf),
                where=direction > 1e-7,
            )
            leaving = ratios.argmin()
            pivot_row = basis_inv[leaving] / direction[leaving]
            is_nonzero = np.abs(direction) > TOLERANCE
            basis_inv[is_nonzero] -= np.outer(direction[is_nonzero], pivot_row)
            solution = np.maximum(solution - ratios[leaving] * direction, 0)
            basis_inv[leaving], solution[leaving], basis[leaving] = (
                pivot_row,
                ratios[leaving],
                entering,
            )
            duals -= gains.max() * pivot_row
    return basis, solution


def _solve_pricing_knapsack(
    sizes: np.ndarray, duals: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value configuration containing each size, via an unbounded knapsack over all capacities."""
    best_value = np.append(np.zeros(capacity + 1), np.full(capacity, -np.inf))
    best_item = np.zeros(capacity + 1, int)
    min_size = sizes.min()
    for start in range(min_size, capacity + 1, min_size):
        free_space = np.arange(start, min(start + min_size, capacity + 1))
        # A size that does not fit gives a negative index, which wraps around to the -inf padding of `best_value`.
        values = best_value[free_space[:, None] - sizes] + duals
        best_item[free_space], best_value[free_space] = values.argmax(
            axis=1
        ), values.max(axis=1, initial=0)
    configurations = np.eye(len(sizes))
    free_space = capacity - sizes
    while len(unfinished := np.flatnonzero(best_value[free_space] > 0)):
        next_items = best_item[free_space[unfinished]]
        configurations[unfinished, next_items] += 1
        free_space[unfinished] -= sizes[next_items]
    return configurations
