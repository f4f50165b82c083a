"""Vectorised Hilbert curve indexing of grid cells."""

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``cells``, using ``bits`` bits per coordinate.

    Cells with consecutive keys are adjacent. Uses Skilling's method (2004): undo the rotations and
    reflections at each level, interleave the axes, and decode the result as a Gray code.
    """
    if cells.shape[1] * bits > 63:
        raise ValueError("A key holds at most 63 bits")
    axes = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level & 1) == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask

    keys = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | ((keys ^ axis >> level) & 1)
    return keys
