"""Intersect two ascending arrays of token end offsets using a galloping search along diagonals.

While two tokenizations match token for token, `a[i]` equals `b[i + shift]`, which is one diagonal of the
matrix of index pairs. The search probes ahead with a doubling stride and skips everything that matches. The
first mismatch marks a group of tokens that do not align one to one. There the search advances whichever side
is behind until the end offsets match again, which puts it on a new diagonal.

Each probe compares its entire stride, because tokens may differ between two positions whose offsets match.
Many segments (*lanes*) are scanned in lockstep, so that every step is a single vectorized operation.
"""

from __future__ import annotations

import numpy as np


def find_common_boundaries(
    a_ends: np.ndarray, b_ends: np.ndarray, a_lanes: np.ndarray, b_lanes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the shared token ends in each array. Lane offsets must follow shared ends."""
    a_is_common = np.ones(len(a_ends), bool)
    b_is_common = np.ones(len(b_ends), bool)
    pos = a_lanes[:-1]
    shift = (b_lanes - a_lanes)[:-1]
    stop = a_lanes[1:]
    while len(pos):
        pos = _find_first_mismatch(a_ends, b_ends, pos, shift, stop)
        unfinished = pos < stop
        a_pos = pos[unfinished]
        b_pos = (pos + shift)[unfinished]
        stop = stop[unfinished]
        misaligned = np.arange(len(a_pos))
        while len(misaligned):
            delta = a_ends[a_pos[misaligned]] - b_ends[b_pos[misaligned]]
            for cursor, is_common, lagging in (
                (a_pos, a_is_common, misaligned[delta < 0]),
                (b_pos, b_is_common, misaligned[delta > 0]),
            ):
                is_common[cursor[lagging]] = False
                cursor[lagging] += 1
            misaligned = misaligned[delta != 0]
        pos, shift = a_pos + 1, b_pos - a_pos
    return np.flatnonzero(a_is_common), np.flatnonzero(b_is_common)


def _find_first_mismatch(
    a_ends: np.ndarray,
    b_ends: np.ndarray,
    pos: np.ndarray,
    shift: np.ndarray,
    stop: np.ndarray,
) -> np.ndarray:
    """Return each lane's first mismatch at or after `pos`, or an index >= `stop` if it has none."""
    pos, active, stride = pos.copy(), np.flatnonzero(pos < stop), 2
    while len(active):
        probe = pos[active, None] + np.arange(stride)
        is_mismatch = a_ends.take(probe, mode="clip") != b_ends.take(
            probe + shift[active, None], mode="clip"
        )
        first_mismatch = is_mismatch.argmax(axis=1)
        all_match = (first_mismatch == 0) & ~is_mismatch[:, 0]
        pos[active] += np.where(all_match, stride, first_mismatch)
        active = active[all_match & (pos[active] < stop[active])]
        stride = 2 * stride
    return pos
