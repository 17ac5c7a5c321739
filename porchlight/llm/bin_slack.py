"""Minimum bin slack packing: fill each window as close to capacity as possible from a histogram of piece lengths.

Each window starts with the longest remaining piece. A bitset subset-sum over the remaining lengths then finds the
best fill for the space left, and backtracking recovers the count of each length. The resulting pattern is
repeated until too few pieces remain for it. See Gupta and Ho, "A New Heuristic Algorithm for the
One-Dimensional Bin-Packing Problem" (1999), and Fleszar and Hindi (2002).

Running time and plan size depend on the capacity, not on the number of pieces.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

from porchlight.llm import arrays


def solve_subset_sum(histogram: Mapping[int, int], capacity: int) -> Counter[int]:
    """Return the counts per length that give the largest sum within `capacity`, preferring lengths listed first."""
    capacity_mask = (2 << capacity) - 1
    reachable = 1
    steps = []
    for length, count in histogram.items():
        if reachable >> capacity:
            break
        # Binary splitting: groups of 1, 2, 4, ... pieces plus a remainder can form any count up to the limit.
        remaining = min(count, capacity // length)
        max_group_size = 1
        while remaining:
            group_size = min(max_group_size, remaining)
            steps.append((length, group_size, reachable))
            reachable |= reachable << group_size * length & capacity_mask
            remaining = remaining - group_size
            max_group_size = 2 * max_group_size
    total = reachable.bit_length() - 1
    selected = Counter()
    for length, group_size, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += group_size
            total -= group_size * length
    return selected


@dataclass(frozen=True)
class PackingPlan:
    """Piece positions in the concatenated windows, stored as arrays with one entry per *run*, sorted by length.

    A run consists of `pieces` pieces of the same `length`, placed in consecutive windows starting at `position`.
    `abreast` is the number of those pieces per window.
    """

    capacity: int
    length: np.ndarray
    position: np.ndarray
    pieces: np.ndarray
    abreast: np.ndarray

    @classmethod
    def of(
        cls, histogram: Mapping[int, int], capacity: int, max_slack: int
    ) -> PackingPlan:
        """Build a plan. Pieces whose minimum slack exceeds `max_slack` are concatenated across the last windows."""
        remaining = {
            length: count
            for length, count in sorted(histogram.items(), reverse=True)
            if count
        }
        runs, unpacked, position = [], {}, 0
        while remaining:
            longest = next(iter(remaining))
            pattern = Counter([longest]) + solve_subset_sum(
                remaining | {longest: remaining[longest] - 1}, capacity - longest
            )
            if capacity - sum(pattern.elements()) > max_slack:
                unpacked[longest] = remaining.pop(longest)
                continue
            repeats = min(
                remaining[length] // count for length, count in pattern.items()
            )
            offset = 0
            for length, count in sorted(pattern.items(), reverse=True):
                runs.append((length, position + offset, repeats * count, count))
                offset += length * count
                remaining[length] -= repeats * count
                if not remaining[length]:
                    del remaining[length]
            position += repeats * capacity
        for length, count in unpacked.items():
            runs.append((length, position, count, count))
            position += length * count
        return cls(capacity, *np.array(sorted(runs), np.int64).reshape(-1, 4).T)

    def positions(self, lengths: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Return each piece's offset in the concatenated windows, given its rank among pieces of the same length."""
        run_offsets = arrays.lengths_to_offsets(self.pieces)
        piece_idx = run_offsets[np.searchsorted(self.length, lengths)] + ranks
        run_idx = np.searchsorted(run_offsets, piece_idx, "right") - 1
        window_idx, slot = np.divmod(
            piece_idx - run_offsets[run_idx], self.abreast[run_idx]
        )
        return self.position[run_idx] + window_idx * self.capacity + slot * lengths
