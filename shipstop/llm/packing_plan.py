"""Build a sequence packing plan from a histogram of piece lengths.

Each step consumes all or nearly all pieces of some length, regardless of their count. Planning
time and plan size therefore depend on the sequence capacity rather than the corpus size.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

# Start a sequence with as many seed pieces as fit, then try up to three fewer to leave more space.
_MAX_OPENING_ATTEMPTS = 4


class PackingPattern(NamedTuple):
    """A combination of piece ``lengths`` and the number of ``sequences`` that use it."""

    lengths: tuple[int, ...]
    sequences: int


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that use every piece in ``histogram`` (length to count) exactly once.

    Each sequence is seeded with pieces of one length, and up to three more pieces fill the
    remaining space exactly. Pieces with no exact fit are packed afterwards by best-fit decreasing.

    Exact fits can consume short pieces that are needed later, and no seed order is best for every
    corpus. This tries longest-first, shortest-first and most-frequent-first order, each with single
    and multiple seed pieces, and returns the plan with the fewest sequences.
    """
    if not all(1 <= length <= capacity for length in histogram):
        raise ValueError(f"the length of a piece must be from 1 to {capacity}")
    longest_first = sorted(histogram, reverse=True)
    most_frequent_first = sorted(longest_first, key=histogram.get, reverse=True)
    plans = (
        _build_plan(histogram, capacity, seed_lengths, max_seed_pieces)
        for seed_lengths in (longest_first, longest_first[::-1], most_frequent_first)
        for max_seed_pieces in (1, capacity)
    )
    return min(plans, key=lambda plan: sum(pattern.sequences for pattern in plan))


def _build_plan(
    histogram: Mapping[int, int],
    capacity: int,
    seed_lengths: list[int],
    max_seed_pieces: int,
) -> list[PackingPattern]:
    inventory = _PieceInventory(histogram, capacity)
    exact_patterns = []
    for seed_length in seed_lengths:
        while lengths := inventory.exact_fill(seed_length, max_seed_pieces):
            exact_patterns.append(inventory.take(lengths))
    return exact_patterns + _best_fit_decreasing(
        {length: int(inventory.counts[length]) for length in seed_lengths}, capacity
    )


class _PieceInventory:
    """Counts of unassigned pieces, with an index of the sums their lengths can form.

    ``_ways[k][total]`` counts the ordered k-tuples of available lengths that sum to ``total``.
    The arrays are indexed directly by sum, so an unreachable total is rejected in one lookup.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self._capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(histogram)] = list(histogram.values())
        singles = (self.counts > 0).astype(np.int64)
        pairs = np.convolve(singles, singles)[: capacity + 1]
        self._ways = {
            1: singles,
            2: pairs,
            3: np.convolve(pairs, singles)[: capacity + 1],
        }

    def exact_fill(
        self, seed_length: int, max_seed_pieces: int
    ) -> tuple[int, ...] | None:
        """Find an exact fit with as many ``seed_length`` pieces as possible, or return None."""
        max_count = min(
            max_seed_pieces,
            self._capacity // seed_length,
            int(self.counts[seed_length]),
        )
        for count in range(max_count, 0, -1)[:_MAX_OPENING_ATTEMPTS]:
            reserved = (seed_length,) * count
            if (
                complement := self._complement(
                    reserved, self._capacity - seed_length * count
                )
            ) is not None:
                return reserved + complement
        return None

    def _complement(
        self, reserved: tuple[int, ...], free_space: int
    ) -> tuple[int, ...] | None:
        """Find the fewest available pieces, excluding ``reserved``, that sum to ``free_space``."""
        if not free_space:
            return ()
        candidates = (
            self._choose(num_pieces, free_space, reserved) for num_pieces in self._ways
        )
        return next(filter(None, candidates), None)

    def _choose(
        self, num_pieces: int, total: int, reserved: tuple[int, ...]
    ) -> tuple[int, ...] | None:
        """Pick pieces that sum to ``total``, preferring similar lengths to conserve short ones."""
        if not self._ways[num_pieces][total]:
            return None
        if num_pieces == 1:
            return (total,) if self.counts[total] > reserved.count(total) else None
        candidates = np.arange(-(-total // num_pieces), total)
        for length in candidates[
            self._ways[1][candidates] * self._ways[num_pieces - 1][total - candidates]
            > 0
        ]:
            if self.counts[length] > reserved.count(length):
                if rest := self._choose(
                    num_pieces - 1, total - int(length), (*reserved, length)
                ):
                    return (int(length), *rest)
        return None

    def take(self, lengths: tuple[int, ...]) -> PackingPattern:
        """Consume this combination as many times as possible and return the resulting pattern."""
        required = Counter(lengths)
        num_sequences = int(
            min(self.counts[length] // count for length, count in required.items())
        )
        for length, count in required.items():
            self.counts[length] -= num_sequences * count
            if not self.counts[length]:
                self._unindex(length)
        return PackingPattern(lengths, num_sequences)

    def _unindex(self, length: int) -> None:
        """Remove tuples that contain ``length`` one, two or three times from the index."""
        singles, pairs, triples = self._ways.values()
        singles[length] = 0
        pairs[length:] -= 2 * singles[:-length]
        pairs[2 * length : 2 * length + 1] -= 1
        triples[length:] -= 3 * pairs[:-length]
        triples[2 * length :] -= 3 * singles[: -2 * length]
        triples[3 * length : 3 * length + 1] -= 1


def _best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Run best-fit decreasing, processing all sequences that share a pattern as one batch."""
    bins = [(capacity, PackingPattern((), sum(histogram.values())))]
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            free_space, best_fit = bins.pop(bisect_left(bins, (length,)))
            per_sequence = min(free_space // length, remaining)
            num_sequences = min(best_fit.sequences, remaining // per_sequence)
            remaining -= num_sequences * per_sequence
            extended = PackingPattern(
                best_fit.lengths + (length,) * per_sequence, num_sequences
            )
            insort(bins, (free_space - per_sequence * length, extended))
            if num_sequences < best_fit.sequences:
                insort(
                    bins,
                    (
                        free_space,
                        best_fit._replace(sequences=best_fit.sequences - num_sequences),
                    ),
                )
    return [pattern for _, pattern in bins if pattern.lengths]
