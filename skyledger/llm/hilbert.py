"""Hilbert curve indices for a grid with any number of dimensions (Skilling 2004)."""

import numpy as np


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row as a sortable byte key. Each coordinate has ``bits`` bits, at most 8.

    Consecutive cells on the curve are adjacent in the grid, so a contiguous key range has a small bounding box.
    """
    axes = np.array(coordinates.T, np.uint8, order="C")
    # From coarse to fine, rotate and reflect each sub-cube so that its curve starts where the previous one ended.
    for level in range(bits - 1, 0, -1):
        low_bits_mask = np.uint8(2**level - 1)
        for axis in axes:
            invert_mask = (axis >> level & 1) * low_bits_mask
            swap_mask = (axes[0] ^ axis) & (low_bits_mask - invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    gray_code = np.concatenate([axes >> level & 1 for level in reversed(range(bits))])
    return np.ascontiguousarray(
        np.packbits(np.bitwise_xor.accumulate(gray_code), axis=0).T
    )
