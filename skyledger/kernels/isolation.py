"""Isolation forest (Liu, Ting and Zhou 2008): anomalies take fewer random splits to isolate."""

from functools import lru_cache

import numpy as np

from skyledger.kernels.trees import Trees, leaf_sums

N_TREES = 200
SAMPLE_SIZE = 256


def expected_path_length(size: np.ndarray | int) -> np.ndarray:
    """Return the average number of splits needed to isolate one of ``size`` points."""
    n_others = np.maximum(size - 1, 1)
    return np.where(
        size > 2,
        2 * (np.log(n_others) + np.euler_gamma) - 2 * n_others / (n_others + 1),
        size == 2,
    )


def build_forest(samples: np.ndarray, rng: np.random.Generator) -> Trees:
    """Build one tree per sample from an array of shape (trees, points, features). Leaves store path lengths."""
    n_trees, size, n_features = samples.shape
    return _build_trees(
        samples.reshape(-1, n_features),
        np.arange(n_trees * size).reshape(n_trees, size),
        rng,
    )[0]


def _build_trees(
    points: np.ndarray, sample_indices: np.ndarray, rng: np.random.Generator
) -> tuple[Trees, np.ndarray]:
    """Build one tree per row of ``sample_indices``. Return the forest and the path length of each sampled point."""
    (n_trees, size), points = sample_indices.shape, np.ascontiguousarray(points)
    row_offsets = sample_indices.ravel() * points.shape[1]
    node = np.repeat(np.arange(n_trees), size)
    depths = np.zeros(n_trees)
    features, thresholds = [], []
    for _ in range(max(1, (size - 1).bit_length())):
        feature, threshold, values = _draw_random_splits(
            points, row_offsets, node, len(depths), rng
        )
        features.append(feature.reshape(n_trees, -1))
        thresholds.append(threshold.reshape(n_trees, -1))
        depths = np.repeat(depths + np.isfinite(threshold), 2)
        is_above = values > threshold.take(node)
        node += node
        node += is_above
    path_lengths = depths + expected_path_length(np.arange(size + 1)).take(
        np.bincount(node, minlength=len(depths))
    )
    forest = Trees(
        np.hstack(features), np.hstack(thresholds), path_lengths.reshape(n_trees, -1)
    )
    return forest, path_lengths.take(node).reshape(sample_indices.shape)


def _draw_random_splits(
    points: np.ndarray,
    row_offsets: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    rng: np.random.Generator,
):
    """Choose a random non-constant feature for each node and a uniform threshold within its range in that node.

    Also return each point's value for its node's split feature.
    """
    feature = np.zeros(n_nodes, np.intp)
    threshold = np.full(n_nodes, np.inf)
    pending = np.flatnonzero(np.bincount(node, minlength=n_nodes) > 1)
    # Try features in random priority order. The first is almost never constant, so a full sort is unnecessary.
    priorities = rng.random((len(pending), points.shape[1]))
    values = np.empty(len(node))
    rows = slice(None)
    low, high = np.zeros((2, n_nodes))
    for attempt in range(points.shape[1]):
        feature[pending], low[pending], high[pending] = (
            priorities.argmin(axis=1),
            np.inf,
            -np.inf,
        )
        row_nodes = node[rows]
        values[rows] = candidate_values = points.take(
            row_offsets[rows] + feature.take(row_nodes)
        )
        np.minimum.at(low, row_nodes, candidate_values)
        np.maximum.at(high, row_nodes, candidate_values)
        can_split = low.take(pending) < high.take(pending)
        split_nodes = pending[can_split]
        pending = pending[~can_split]
        priorities = priorities[~can_split]
        threshold[split_nodes] = rng.uniform(
            low.take(split_nodes), high.take(split_nodes)
        )
        if not len(pending):
            break
        priorities[np.arange(len(pending)), feature[pending]], is_pending = (
            np.inf,
            np.zeros(n_nodes, bool),
        )
        is_pending[pending] = True
        remaining_rows = np.flatnonzero(is_pending.take(row_nodes))
        rows = rows[remaining_rows] if attempt else remaining_rows
    return feature, threshold, values


def scores(forest: Trees, points: np.ndarray, sample_size: int) -> np.ndarray:
    """Return anomaly scores between 0 and 1, where higher is more anomalous."""
    return _path_lengths_to_scores(
        leaf_sums(forest, points) / len(forest.leaf), sample_size
    )


def _path_lengths_to_scores(
    mean_path_lengths: np.ndarray, sample_size: int
) -> np.ndarray:
    if sample_size < 2:
        return np.full(len(mean_path_lengths), 0.5)
    return 2 ** (-mean_path_lengths / expected_path_length(sample_size))


def _draw(n_points: int, rng: np.random.Generator) -> np.ndarray:
    return np.stack(
        [
            rng.choice(n_points, min(SAMPLE_SIZE, n_points), replace=False)
            for _ in range(N_TREES)
        ]
    )


@lru_cache(SAMPLE_SIZE)
def _rng_state_after_sampling(n_points: int, seed: int) -> dict:
    _draw(n_points, rng := np.random.default_rng(seed))
    return rng.bit_generator.state


def fit_and_score(points: np.ndarray, seed: int) -> np.ndarray:
    """Fit an isolation forest on subsamples of ``points`` and return an anomaly score for every point."""
    rng = np.random.default_rng(seed)
    n_points = len(points)
    if n_points > SAMPLE_SIZE:
        return scores(
            _build_trees(points, _draw(n_points, rng), rng)[0], points, SAMPLE_SIZE
        )
    # Every sample contains all points and order is irrelevant, so building the trees already yields all path lengths.
    rng.bit_generator.state = _rng_state_after_sampling(n_points, seed)
    path_lengths = _build_trees(
        points, np.tile(np.arange(n_points), (N_TREES, 1)), rng
    )[1]
    return _path_lengths_to_scores(
        path_lengths.T.copy().sum(axis=1) / N_TREES, n_points
    )
