"""Individual conditional expectation (ICE) curves: a tree ensemble's output as one feature of a point varies.

Each curve is a step function of the feature value. A leaf contributes only if the point satisfies all its other slots,
and adds its value over the varied slot's range. One pass over the leaves therefore gives the curves of all features.
"""

from typing import NamedTuple

import numpy as np

from skyledger.kernels.tree_shapley import Boxes, slot_bits

# Leaf groups times points per block, chosen so that a block's arrays fit in the CPU cache.
_BLOCK_CELLS = 2**16
# Maps each byte value to the subset of eight leaves that it encodes.
_SUBSET_MASKS = (np.arange(256) >> np.arange(8)[:, None] & 1).astype(float)


class Steps(NamedTuple):
    """The intervals ``(low, high]`` between a model's split thresholds, sorted by feature and then by value."""

    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, boxes: Boxes, n_features: int) -> "Steps":
        """Build the steps from leaf boxes. A feature that no tree splits on has a single step."""
        masks = (boxes.feature == feature for feature in range(n_features))
        edges = [
            np.unique(
                np.concatenate([[-np.inf, np.inf], boxes.low[mask], boxes.high[mask]])
            )
            for mask in masks
        ]
        lows = [bounds[:-1] for bounds in edges]
        highs = [bounds[1:] for bounds in edges]
        return cls(
            np.arange(n_features).repeat(list(map(len, lows))),
            np.concatenate(lows),
            np.concatenate(highs),
        )

    def holding(
        self, features: np.ndarray, values: np.ndarray, side: str = "left"
    ) -> np.ndarray:
        """Return the step index of each feature value. With side 'right', a threshold maps to the step above it."""
        features = np.broadcast_to(features, values.shape)
        indices = np.zeros(values.shape, np.intp)
        for feature in range(self.feature[-1] + 1):
            mask, (start, end) = features == feature, self.feature.searchsorted(
                [feature, feature + 1]
            )
            indices[mask] = start + self.high[start : end - 1].searchsorted(
                values[mask], side
            )
        return indices


class TreeResponses(NamedTuple):
    """Per-point results: the model output, each feature's current step, and the change in output at every step."""

    outputs: np.ndarray
    own_steps: np.ndarray
    changes: np.ndarray


def compute_responses(
    boxes: Boxes, values: np.ndarray, steps: Steps, points: np.ndarray
) -> TreeResponses:
    """Compute response curves from the leaf ``values``. Missing features are treated as above all thresholds."""
    bits, ranges = slot_bits(boxes, points)
    leaf, slot = np.nonzero(boxes.feature >= 0)
    other_ranges = np.where(
        np.arange(ranges.shape[1]) == slot[:, None], -1, ranges[leaf]
    )
    # A leaf's value is added at the step above its slot's lower bound and subtracted at the step above its upper bound.
    bounds = np.array([boxes.low[leaf, slot], boxes.high[leaf, slot]])
    side, pair = np.nonzero(np.isfinite(bounds))
    step = steps.holding(boxes.feature[leaf, slot][pair], bounds[side, pair], "right")
    signed_values = (1 - 2 * side) * values[leaf[pair]]
    deltas = np.zeros((len(steps.feature), len(points)))
    for i, indices in enumerate(
        np.split(step.argsort(kind="stable"), np.bincount(step).cumsum()[:-1])
    ):
        deltas[i] = _sum_matching_leaves(
            bits, other_ranges[pair[indices]], signed_values[indices], len(points)
        )
    levels = deltas.cumsum(axis=0).T
    current_steps = steps.holding(np.arange(points.shape[1]), points)
    changes = (
        levels - np.take_along_axis(levels, current_steps, axis=1)[:, steps.feature]
    )
    return TreeResponses(
        _sum_matching_leaves(bits, ranges, values, len(points)), current_steps, changes
    )


def _sum_matching_leaves(
    bits: np.ndarray, ranges: np.ndarray, values: np.ndarray, n_points: int
) -> np.ndarray:
    """For each point, sum the ``values`` of the leaves whose ``ranges`` all contain it.

    The match flags of eight leaves are packed into one byte, which indexes a lookup table of subset sums.
    """
    total = np.zeros(n_points)
    block_size = max(1, _BLOCK_CELLS // max(n_points, 1))
    groups = np.arange(len(values) + -len(values) % 8).reshape(-1, 8)
    subset_sums = (
        values.take(groups, mode="clip") * (groups < len(values))
    ) @ _SUBSET_MASKS
    for block in (
        slice(start, start + block_size) for start in range(0, len(groups), block_size)
    ):
        matches = np.bitwise_and.reduce(
            bits[ranges.take(groups[block], axis=0, mode="clip").T]
        )
        flags = np.unpackbits(matches.view(np.uint8), axis=2).view(np.uint64)
        codes = flags[0]
        for bit in range(1, 8):
            codes |= flags[bit] << np.uint64(bit)
        indices = (
            codes.view(np.uint8)[:, :n_points] + 256 * np.arange(len(codes))[:, None]
        )
        total += subset_sums[block].take(indices).sum(axis=0)
    return total


def min_max_changes(
    changes: np.ndarray, firsts: np.ndarray, lasts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's minimum and maximum change between its first and last step, inclusive."""
    step_indices = np.arange(changes.shape[1])
    in_range = (firsts[:, None] <= step_indices) & (step_indices <= lasts[:, None])
    return changes.min(axis=1, where=in_range, initial=np.inf), changes.max(
        axis=1, where=in_range, initial=-np.inf
    )
