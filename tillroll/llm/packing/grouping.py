"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981).

The plan is built from a histogram of piece lengths, and sequences with the same layout are
stored as one run. Plan size and planning cost thus depend on the capacity, not the corpus size.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-7
# Every simplex iteration yields a feasible packing, so this limit only guards against cycling.
_STEPS_PER_SIZE = 100


class Placement(NamedTuple):
    """Placement of the pieces of one length with ranks ``first`` to ``first + count - 1``.

    They fill consecutive sequences starting at ``sequence``, with ``per_sequence`` pieces in each,
    beginning at ``offset``.
    """

    length: int
    first: int
    count: int
    sequence: int
    per_sequence: int
    offset: int


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    count: int


def plan_packing(
    counts: Mapping[int, int], capacity: int, groups: int, small_fraction: float
) -> list[Placement]:
    """Plan how to pack ``counts[length]`` pieces of each length into sequences of ``capacity``.

    Pieces longer than ``small_fraction`` of the capacity are rounded up to at most ``groups``
    sizes. The sequence count is minimized for those sizes, and the slots are filled with actual
    pieces. Small pieces, and any left over from rounding the solution down, are placed by best fit.
    """
    small_threshold = int(capacity * small_fraction)
    large_counts = {
        length: count
        for length, count in counts.items()
        if small_threshold < length < capacity
    }
    plan = _PackingPlan(counts, capacity)
    for slots, copies in optimal_configurations(
        round_up_lengths(large_counts, groups), capacity
    ):
        plan.substitute(slots, copies, small_threshold)
    plan.best_fit_rest()
    return plan.placements


def round_up_lengths(counts: Mapping[int, int], groups: int) -> dict[int, int]:
    """Split the sorted pieces into equal-sized groups and round lengths up to the group maximum."""
    lengths = sorted(counts)
    cumulative_counts = np.cumsum([counts[length] for length in lengths])
    total = sum(counts.values())
    rounded: dict[int, int] = {}
    for group in range(groups):
        start = total * group // groups
        end = total * (group + 1) // groups
        if end > start:
            max_length = lengths[np.searchsorted(cumulative_counts, end)]
            rounded[max_length] = rounded.get(max_length, 0) + end - start
    return rounded


def optimal_configurations(
    demand: Mapping[int, int], capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Yield each configuration's slot sizes, longest first, and its usage count, rounded down.

    Solves the Gilmore-Gomory linear programme by column generation: the most valuable configuration
    at the current dual prices enters the basis until none is worth more than one sequence.
    """
    sizes = np.array(sorted(demand, reverse=True), np.int64)
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / (capacity // sizes))
    copies = np.array([demand[size] for size in sizes]) / (capacity // sizes)
    for _ in range(_STEPS_PER_SIZE * len(sizes)):
        prices = inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, prices, capacity)
        if (prices * entering).sum() <= 1 + _TOLERANCE:
            break
        direction = (inverse * entering).sum(axis=1)
        candidates = np.flatnonzero(direction > _TOLERANCE)
        leaving = candidates[np.argmin(copies[candidates] / direction[candidates])]
        step = copies[leaving] / direction[leaving]
        pivot_row = inverse[leaving] / direction[leaving]
        copies = np.maximum(copies - step * direction, 0)
        inverse -= np.outer(direction, pivot_row)
        basis[leaving], copies[leaving], inverse[leaving] = entering, step, pivot_row
    for configuration, count in zip(basis, np.floor(copies + _TOLERANCE)):
        if count:
            yield np.repeat(sizes, configuration).tolist(), int(count)


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Return the count of each size that maximizes the total price (unbounded knapsack)."""
    values = np.zeros(capacity + 1)
    last_added = np.full(capacity + 1, -1)
    for index in np.flatnonzero(prices > 0):
        size = sizes[index]
        for _ in range(capacity // size):
            candidates = values[:-size] + prices[index]
            improved = np.flatnonzero(candidates > values[size:])
            values[improved + size], last_added[improved + size] = (
                candidates[improved],
                index,
            )
    configuration = np.zeros(len(sizes), np.int64)
    remaining = capacity
    while (index := last_added[remaining]) >= 0:
        configuration[index] += 1
        remaining -= sizes[index]
    return configuration


class _PackingPlan:
    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.placements: list[Placement] = []
        self._capacity = capacity
        self._left = dict(counts)
        self._lengths = sorted(counts)
        self._open: list[_SequenceRun] = []
        self._sequences = 0

    def substitute(self, slots: list[int], copies: int, small_threshold: int) -> None:
        """Fill new sequences from a configuration, giving each slot the longest piece that fits.

        A slot may use capacity that rounding left unused in earlier slots. If it takes another
        slot's piece as a result, the shorter piece it skips still fits that slot.
        """
        runs = [self._new_run(copies)]
        for slot_index in range(len(slots)):
            reserved = sum(slots[slot_index + 1 :])
            pending = runs
            runs = []
            for run in pending:
                while (
                    run.count
                    and (length := self._longest(run.room - reserved)) > small_threshold
                ):
                    filled, run = self._place(run, length, 1)
                    runs.append(filled)
                runs += [run] if run.count else []
        self._open = sorted(self._open + runs)

    def best_fit_rest(self) -> None:
        """Place the remaining pieces using best-fit decreasing."""
        while self._lengths:
            length = self._lengths[-1]
            best_index = bisect_left(self._open, (length,))
            if best_index < len(self._open):
                run = self._open.pop(best_index)
            else:
                run = self._new_run(
                    -(-self._left[length] // (self._capacity // length))
                )
            for subrun in self._place(
                run, length, min(run.room // length, self._left[length])
            ):
                if subrun.count:
                    insort(self._open, subrun)

    def _new_run(self, count: int) -> _SequenceRun:
        self._sequences += count
        return _SequenceRun(self._capacity, self._sequences - count, count)

    def _longest(self, max_length: int) -> int:
        index = bisect_right(self._lengths, max_length)
        return self._lengths[index - 1] if index else 0

    def _place(
        self, run: _SequenceRun, length: int, per_sequence: int
    ) -> tuple[_SequenceRun, _SequenceRun]:
        """Add pieces to as many sequences as possible; return the updated and unchanged subruns."""
        num_sequences = min(run.count, self._left[length] // per_sequence)
        count = num_sequences * per_sequence
        offset = self._capacity - run.room
        self._left[length] -= count
        self.placements.append(
            Placement(
                length, self._left[length], count, run.first, per_sequence, offset
            )
        )
        if not self._left[length]:
            del self._lengths[bisect_left(self._lengths, length)]
        return (
            _SequenceRun(run.room - length * per_sequence, run.first, num_sequences),
            _SequenceRun(
                run.room, run.first + num_sequences, run.count - num_sequences
            ),
        )
