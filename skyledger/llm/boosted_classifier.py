"""Gradient-boosted trees with logistic loss and monotone increasing constraints, fitted on a bounded sample."""

from typing import NamedTuple

import numpy as np

from skyledger.kernels.trees import Trees, leaf_sums, init_trees
from skyledger.llm.calibration import sigmoid

_BINS, _RIDGE, _FEATURE_SHARE = 32, 1.0, 0.4


class BoostedClassifier(NamedTuple):
    """A fitted binary classifier: prior log odds plus an additive tree ensemble."""

    prior: float
    trees: Trees

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds of each row."""
        return self.prior + leaf_sums(self.trees, features)


def fit_classifier(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int,
    depth: int,
    learning_rate: float,
    seed: int,
    weights: np.ndarray | float = 1.0,
) -> BoostedClassifier:
    """Fit a classifier by Newton boosting, using a random subset of features for each tree."""
    rng, (n_rows, n_cols) = np.random.default_rng(seed), features.shape
    edges = np.array([_bin_edges(column) for column in features.T])
    bins = np.column_stack(
        [
            bounds.searchsorted(column)
            for bounds, column in zip(edges, features.T, strict=True)
        ]
    )
    prior = float(
        np.log((np.sum(weights * labels) + 1) / (np.sum(weights * (1 - labels)) + 1))
    )
    trees = init_trees(n_trees, depth)
    log_odds = np.full(n_rows, prior)

    for feature, threshold, leaf in zip(*trees, strict=True):
        probs = sigmoid(log_odds)
        residuals = weights * (labels - probs)
        hessians = weights * probs * (1 - probs)
        columns = rng.permutation(n_cols)[: max(1, round(_FEATURE_SHARE * n_cols))]
        node = np.zeros(n_rows, np.intp)
        for n_nodes in 2 ** np.arange(depth):
            column, last_bin, gain = _find_best_splits(
                bins[:, columns], node, n_nodes, residuals, hessians
            )
            level = slice(n_nodes - 1, 2 * n_nodes - 1)
            feature[level] = columns[column]
            threshold[level] = np.where(
                gain > 1e-9, edges[columns[column], last_bin], np.inf
            )
            node = 2 * node + (
                features[np.arange(n_rows), feature[level][node]]
                > threshold[level][node]
            )
        newton_steps = np.bincount(node, residuals, len(leaf)) / (
            np.bincount(node, hessians, len(leaf)) + _RIDGE
        )
        leaf[:] = learning_rate * newton_steps
        log_odds += leaf[node]
    return BoostedClassifier(prior, trees)


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Choose bin edges from midpoints between distinct values, since quantiles of a sparse feature are mostly 0."""
    distinct = np.unique(values)
    midpoints = np.append((distinct[1:] + distinct[:-1]) / 2, np.inf)
    return midpoints[
        np.round(np.linspace(0, 1, _BINS) ** 2 * (len(midpoints) - 1)).astype(int)
    ]


def _find_best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
):
    """Return the column, last left bin and gain of each node's best split whose right child scores higher."""
    shape = (n_nodes, bins.shape[1], _BINS)
    histogram_indices = (
        (node[:, None] * shape[1] + np.arange(shape[1])) * _BINS + bins
    ).ravel()
    left_resid, left_hess = (
        np.bincount(histogram_indices, weights.repeat(shape[1]), np.prod(shape))
        .reshape(shape)
        .cumsum(axis=2)
        for weights in (residuals, hessians)
    )
    total_resid = left_resid[..., -1:]
    total_hess = left_hess[..., -1:]
    left = left_resid / (left_hess + _RIDGE)
    right = (total_resid - left_resid) / (total_hess - left_hess + _RIDGE)
    gains = (
        left * left_resid
        + right * (total_resid - left_resid)
        - total_resid**2 / (total_hess + _RIDGE)
    )
    gains = np.where(right > left, gains, 0).reshape(n_nodes, -1)
    return *np.divmod(gains.argmax(axis=1), _BINS), gains.max(axis=1)
