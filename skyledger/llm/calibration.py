"""Probability calibration and threshold selection from a classifier's raw scores on held-out examples."""

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)


def fit_isotonic(
    scores: np.ndarray, labels: np.ndarray, weights: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Fit an isotonic regression by pooling adjacent violators (PAVA) and return its knots for ``numpy.interp``."""
    unique_scores, index = np.unique(scores, return_inverse=True)
    totals = np.bincount(index, labels if weights is None else labels * weights)
    counts = np.bincount(index, weights)
    pools: list[tuple] = []
    for score, total, count in zip(unique_scores, totals, counts, strict=True):
        min_score = score
        while pools and pools[-1][2] * count >= total * pools[-1][3]:
            min_score, _, prev_total, prev_count = pools.pop()
            total = total + prev_total
            count = count + prev_count
        pools.append((min_score, score, total, count))
    table = np.array(pools)
    return table[:, :2].ravel(), (table[:, 2] / table[:, 3]).repeat(2)


def fit_platt(
    scores: np.ndarray, labels: np.ndarray, counts: np.ndarray | None = None
) -> tuple[float, float]:
    """Fit the slope and intercept that map scores to log odds. Label smoothing keeps both finite (Platt 1999).

    ``counts`` optionally gives the number of examples that each score represents.
    """
    counts = np.ones(len(scores)) if counts is None else counts
    n_positive = counts @ labels
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (counts.sum() - n_positive + 2)
    )
    design = np.column_stack([scores, np.ones(len(scores))])
    coefficients = np.zeros(2)
    for _ in range(30):
        probs = sigmoid(design @ coefficients)
        hessian = design.T * (counts * probs * (1 - probs)) @ design + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(
            hessian, design.T @ (counts * (targets - probs))
        )
    return float(coefficients[0]), float(coefficients[1])


def threshold_for_recall(
    positive_scores: np.ndarray, recall: float, counts: np.ndarray | None = None
) -> float:
    """Return the highest threshold that achieves the target ``recall``, or 1 if there are no positive scores.

    ``counts`` optionally gives the number of examples that each score represents.
    """
    counts = np.ones(len(positive_scores)) if counts is None else counts
    n_required = np.ceil(recall * counts.sum())
    order = np.argsort(positive_scores)[::-1]
    return (
        float(positive_scores[order[counts[order].cumsum().searchsorted(n_required)]])
        if n_required
        else 1.0
    )


def threshold_for_precision(
    scores: np.ndarray, is_correct: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold that achieves the target ``precision``, or 1 if none does."""
    negated_scores, index, counts = np.unique(
        -scores, return_inverse=True, return_counts=True
    )
    meets_precision = (
        np.bincount(index, is_correct).cumsum() >= precision * counts.cumsum()
    )
    return float(-negated_scores[meets_precision].max(initial=-1.0))
