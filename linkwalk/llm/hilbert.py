"""Hilbert curve sort keys for any number of dimensions (Skilling, 2004)."""

from __future__ import annotations

import numpy as np


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Encode each row of grid coordinates below ``2 ** bits`` as bytes that sort in Hilbert order.

    Consecutive cells on the curve are adjacent, so a contiguous key range has a small bounding box.
    """
    axes = coordinates.T.astype(np.uint32, order="C")
    # From the highest bit down, invert or swap each cell's lower bits to match its orthant's orientation.
    for level in range(bits - 1, 0, -1):
        low_mask = np.uint32((1 << level) - 1)
        for axis in axes:
            invert_mask = (axis >> level & 1) * low_mask
            swap_mask = (axes[0] ^ axis) & (low_mask ^ invert_mask)
            axis ^= swap_mask
            axes[0] ^= swap_mask ^ invert_mask
    gray_code = np.concatenate(
        [(axes >> level & 1).astype(np.uint8) for level in reversed(range(bits))]
    )
    return np.packbits(
        np.ascontiguousarray(np.bitwise_xor.accumulate(gray_code).T), axis=1
    )
