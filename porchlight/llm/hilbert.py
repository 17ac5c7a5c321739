"""Compute Hilbert curve indices in any number of dimensions.

See Skilling, "Programming the Hilbert Curve" (2004). Consecutive cells on the curve are adjacent, so a
contiguous index range has a small bounding box.
"""

from __future__ import annotations

import numpy as np


def curve_positions(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return each row's Hilbert index as sortable bytes. Coordinates must be less than `2 ** bits`."""
    axes = np.array(coordinates.T, np.uint32, order="C")
    # Undo each subcube's reflections and axis swaps, from the coarsest level down.
    for level in range(bits - 1, 0, -1):
        low_bits_mask = np.uint32((1 << level) - 1)
        for axis in axes:
            reflect_mask = (axis >> level & 1) * low_bits_mask
            swap_mask = (axes[0] ^ axis) & (low_bits_mask ^ reflect_mask)
            axes[0] ^= reflect_mask | swap_mask
            axis ^= swap_mask
    gray_code = np.concatenate(
        [(axes >> level & 1).astype(np.uint8) for level in reversed(range(bits))]
    )
    return np.packbits(np.bitwise_xor.accumulate(gray_code).T, axis=1)
