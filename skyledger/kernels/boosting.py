"""Gradient-boosted regression trees (Friedman 2002) for a single series of a few thousand rows.

Spark ML trains the global model shared by all stations (see ``operators.boosted``), but it can't fit a separate model
per series or fold.
"""

from dataclasses import dataclass

import numpy as np

from skyledger.columns import EPSILON, SEED
from skyledger.kernels.trees import Trees, leaf_sums, init_trees


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for gradient boosting with squared error loss, used for both Spark ML and this module."""

    trees: int = 300
    depth: int = 6
    learning_rate: float = 0.05
    row_share: float = 0.8
    feature_share: float = 0.8
    min_leaf_rows: int = 3
    bins: int = 32
    seed: int = SEED


def _find_best_splits(
    bins: np.ndarray,
    residuals: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    settings: BoostingSettings,
):
    """Return each node's best split: the column, the left child's last bin and the reduction in squared error."""
    shape = (n_nodes, bins.shape[1], settings.bins)
    hist_indices = (
        (node[:, None] * shape[1] + np.arange(shape[1])) * shape[2] + bins
    ).ravel()
    n_left = (
        np.bincount(hist_indices, minlength=np.prod(shape))
        .reshape(shape)
        .cumsum(axis=2)
    )
    left_sum = (
        np.bincount(hist_indices, residuals.repeat(shape[1]), np.prod(shape))
        .reshape(shape)
        .cumsum(axis=2)
    )
    n_rows = n_left[..., -1:]
    total_sum = left_sum[..., -1:]
    n_right = n_rows - n_left
    gains = np.square(left_sum * n_rows - total_sum * n_left) / np.maximum(
        n_rows * n_left * n_right, 1
    )
    gains = np.where(
        np.minimum(n_left, n_right) >= settings.min_leaf_rows, gains, 0
    ).reshape(n_nodes, -1)
    # Correlated features often give the same split. Take the first tied split so rounding error can't decide.
    best_split = (gains >= gains.max(axis=1, keepdims=True) * (1 - EPSILON)).argmax(
        axis=1
    )
    return *np.divmod(best_split, settings.bins), gains.max(axis=1)


def fit(
    features: np.ndarray, values: np.ndarray, settings: BoostingSettings
) -> tuple[dict, np.ndarray]:
    """Fit the model and return its parameters (including total split ``gain`` per feature) and fitted values."""
    n_rows, n_features = features.shape
    if n_rows == 0:
        raise ValueError("a boosted model needs training rows")
    rng = np.random.default_rng(settings.seed)
    bin_edges = (
        np.quantile(features, np.arange(1, settings.bins + 1) / settings.bins, axis=0).T
        + EPSILON
    )
    bins = np.column_stack(
        [
            bin_edges[column].searchsorted(features[:, column])
            for column in range(n_features)
        ]
    )
    trees = init_trees(settings.trees, settings.depth)
    fitted = np.full(n_rows, values.mean())
    total_gain = np.zeros(n_features)

    for feature, threshold, leaf in zip(*trees, strict=True):
        rows = rng.permutation(n_rows)[: max(1, round(settings.row_share * n_rows))]
        columns = rng.permutation(n_features)[
            : max(1, round(settings.feature_share * n_features))
        ]
        sampled_bins = bins[rows][:, columns]
        residuals = (values - fitted)[rows]
        node = np.zeros(n_rows, np.intp)
        for n_nodes in 2 ** np.arange(settings.depth):
            column, split_bin, split_gain = _find_best_splits(
                sampled_bins, residuals, node[rows], n_nodes, settings
            )
            level = slice(n_nodes - 1, 2 * n_nodes - 1)
            should_split = split_gain > EPSILON
            feature[level] = columns[column]
            threshold[level] = np.where(
                should_split, bin_edges[columns[column], split_bin], np.inf
            )
            total_gain += np.bincount(
                columns[column], split_gain * should_split, n_features
            )
            node = 2 * node + (
                features[np.arange(n_rows), feature[level][node]]
                > threshold[level][node]
            )
        leaf_sizes = np.maximum(np.bincount(node[rows], minlength=len(leaf)), 1)
        leaf[:] = (
            settings.learning_rate
            * np.bincount(node[rows], residuals, len(leaf))
            / leaf_sizes
        )
        fitted += leaf[node]

    flat_trees = {name: array.ravel() for name, array in trees._asdict().items()}
    return {"base": np.array([values.mean()]), "gain": total_gain, **flat_trees}, fitted


def trees_from_parameters(parameters: dict[str, np.ndarray]) -> Trees:
    """Rebuild the trees from flattened parameters. The model predicts the sum of their outputs plus ``base``."""
    n_trees = len(parameters["leaf"]) - len(parameters["feature"])
    return Trees(
        *(np.reshape(parameters[name], (n_trees, -1)) for name in Trees._fields)
    )


def predict(
    parameters: dict[str, np.ndarray], features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return predictions and NaN half-widths, since the model has no prediction interval of its own."""
    return parameters["base"] + leaf_sums(
        trees_from_parameters(parameters), features
    ), np.full(len(features), np.nan)
