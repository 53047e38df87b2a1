"""Fixed-depth binary trees, stored as arrays for vectorized traversal."""

from typing import NamedTuple

import numpy as np

# Rows times trees per block, chosen so that a block's arrays fit in the CPU cache.
_BLOCK_CELLS = 2**15


class Trees(NamedTuple):
    """An ensemble with one row per tree. Node i has children 2i+1 and 2i+2; values above its threshold go right.

    A node that doesn't split has an infinite threshold, so every path reaches the last level, stored in ``leaf``.
    """

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray


def init_trees(n_trees: int, depth: int) -> Trees:
    """Create unfitted trees with no splits and all leaf values set to 0."""
    split_shape = (n_trees, 2**depth - 1)
    return Trees(
        np.zeros(split_shape, np.intp),
        np.full(split_shape, np.inf),
        np.zeros((n_trees, 2**depth)),
    )


def leaf_sums(trees: Trees, points: np.ndarray) -> np.ndarray:
    """Return the sum of each point's leaf values across all trees."""
    n_trees, n_splits = trees.feature.shape
    # With nodes numbered per level across all trees, the children of node i are simply 2i and 2i+1.
    spans = [
        slice(2**level - 1, 2 ** (level + 1) - 1)
        for level in range(n_splits.bit_length())
    ]
    levels = [
        (
            trees.feature[:, span].astype(np.intp).ravel(),
            trees.threshold[:, span].ravel(),
        )
        for span in spans
    ]
    sums = np.empty(len(points))
    block_rows = max(1, _BLOCK_CELLS // n_trees)
    for start in range(0, len(points), block_rows):
        block = np.ascontiguousarray(points[start : start + block_rows])
        row_offsets = np.arange(len(block))[:, None] * block.shape[1]
        node = np.arange(n_trees)
        for feature, threshold in levels:
            values = block.take(row_offsets + feature.take(node))
            node = node + node + (values > threshold.take(node))
        sums[start : start + block_rows] = trees.leaf.take(node).sum(axis=1)
    return sums
