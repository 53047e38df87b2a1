"""A small character-level CNN over a candidate and its surrounding context (Kim 2014)."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from skyledger.llm.calibration import sigmoid

BEFORE, VALUE, AFTER = 24, 40, 8

Weights = dict[str, np.ndarray]

_WIDTH, _SYMBOLS = BEFORE + VALUE + AFTER, 128
_EMBEDDING = 10
_KERNEL = 5
_FILTERS = 32
_HIDDEN = 32
# Max-pooling regions: left context, boundary, candidate and right context. The candidate is also mean-pooled.
_ZONES = (
    slice(0, BEFORE - 3),
    slice(BEFORE - 3, BEFORE + 2),
    slice(BEFORE + 2, -AFTER),
    slice(-AFTER, None),
)
_VALUE_ZONE = slice(BEFORE, -AFTER)
_TRAINING_BATCH, _SCORING_BATCH = 64, 256
_NEW_IN_BATCH = 16


class LabelledExamples(NamedTuple):
    """Labelled candidates: their concatenated windows, plus the window count and label of each candidate."""

    symbols: np.ndarray
    n_windows: np.ndarray
    labels: np.ndarray


def windows(before: str, value: str, after: str) -> list[bytes]:
    """Build one input window per 40 characters of a candidate, with the last window aligned to its end."""
    starts = [*range(0, len(value) - VALUE, VALUE), max(len(value) - VALUE, 0)]
    left = before[-BEFORE:].rjust(BEFORE, "\0")
    right = after[:AFTER].ljust(AFTER, "\0")
    return [
        (left + value[i : i + VALUE].ljust(VALUE, "\0") + right).encode(
            "ascii", "replace"
        )
        for i in starts
    ]


def encode_windows(inputs: list[bytes]) -> np.ndarray:
    """Convert windows to a matrix of ASCII codes, one row per window."""
    return np.frombuffer(b"".join(inputs), np.uint8).reshape(-1, _WIDTH)


def compute_logits(weights: Weights, symbols: np.ndarray) -> np.ndarray:
    """Return the logit of each window."""
    starts = range(0, len(symbols), _SCORING_BATCH)
    return np.concatenate(
        [[], *(_forward(weights, symbols[i : i + _SCORING_BATCH])[0] for i in starts)]
    )


def init_weights(rng: np.random.Generator) -> Weights:
    """Initialize random weights, with embeddings clustered by character class (digit, uppercase, lowercase, other)."""

    def sample_normal(rows: int, columns: int, std: float) -> np.ndarray:
        return rng.normal(0, std, (rows, columns)).astype(np.float32)

    char_classes = [
        chr(code).isdigit() + 2 * chr(code).isupper() + 3 * chr(code).islower()
        for code in range(_SYMBOLS)
    ]
    n_inputs = _KERNEL * _EMBEDDING
    n_pooled = (len(_ZONES) + 1) * _FILTERS
    return {
        "embedding": sample_normal(4, _EMBEDDING, 0.7)[char_classes]
        + sample_normal(_SYMBOLS, _EMBEDDING, 0.5),
        "filters": sample_normal(n_inputs, _FILTERS, n_inputs**-0.5),
        "filter_bias": np.zeros(_FILTERS, np.float32),
        "hidden": sample_normal(n_pooled, _HIDDEN, n_pooled**-0.5),
        "hidden_bias": np.zeros(_HIDDEN, np.float32),
        "output": sample_normal(1, _HIDDEN, _HIDDEN**-0.5)[0],
        "output_bias": np.zeros(1, np.float32),
    }


def train(
    examples: LabelledExamples, steps: int, learning_rate: float, seed: int
) -> Weights:
    """Train with Adam on random mini-batches, using cross-entropy loss and linear learning rate decay."""
    rng = np.random.default_rng(seed)
    adam = _Adam(init_weights(rng))
    for step, rows in enumerate(
        rng.integers(len(examples.labels), size=(steps, _TRAINING_BATCH))
    ):
        adam.step(
            compute_gradients(
                adam.weights, *_sample_one_window_per_candidate(examples, rows, rng)
            ),
            learning_rate * (1 - step / steps),
        )
    return adam.weights


def fine_tune(
    weights: Weights,
    new: Iterable[LabelledExamples],
    replay: LabelledExamples,
    learning_rate: float,
    rng: np.random.Generator,
) -> Weights:
    """Fine-tune for one epoch on the ``new`` candidates, splitting each one's sample weight evenly across its windows.

    Each batch is filled with ``replay`` candidates to prevent catastrophic forgetting.
    """
    adam = _Adam(weights)
    for symbols, n_windows, labels in new:
        batch_bounds = n_windows.cumsum()[_NEW_IN_BATCH - 1 : -1 : _NEW_IN_BATCH]
        window_arrays = (
            symbols,
            labels.repeat(n_windows),
            1 / (_TRAINING_BATCH * n_windows.repeat(n_windows)),
        )
        for batch in zip(
            *(np.split(array, batch_bounds) for array in window_arrays), strict=True
        ):
            rows = rng.integers(
                len(replay.labels), size=_TRAINING_BATCH - _NEW_IN_BATCH
            )
            grads = compute_gradients(
                adam.weights,
                *_sample_one_window_per_candidate(replay, rows, rng),
                1 / _TRAINING_BATCH
            )
            for i in range(0, len(batch[0]), _SCORING_BATCH):
                chunk_grads = compute_gradients(
                    adam.weights, *(array[i : i + _SCORING_BATCH] for array in batch)
                )
                grads = {name: grads[name] + chunk_grads[name] for name in grads}
            adam.step(grads, learning_rate)
    return adam.weights


class _Adam:
    """Adam optimizer (Kingma and Ba 2015). Holds a copy of the weights and their gradient moment estimates."""

    def __init__(self, weights: Weights):
        self.weights = {name: value.copy() for name, value in weights.items()}
        self.n_steps = 0
        self.means, self.squares = (
            {name: np.zeros_like(value) for name, value in weights.items()}
            for _ in range(2)
        )

    def step(self, grads: Weights, learning_rate: float) -> None:
        self.n_steps += 1
        step_size = (
            learning_rate * (1 - 0.99**self.n_steps) ** 0.5 / (1 - 0.9**self.n_steps)
        )
        for name, gradient in grads.items():
            self.means[name] += 0.1 * (gradient - self.means[name])
            self.squares[name] += 0.01 * (gradient**2 - self.squares[name])
            self.weights[name] -= (
                step_size * self.means[name] / (np.sqrt(self.squares[name]) + 1e-8)
            )


def _sample_one_window_per_candidate(
    examples: LabelledExamples, rows: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return a random window and the label of each selected candidate, so long candidates aren't overweighted."""
    symbols, n_windows, labels = examples
    return (
        symbols[n_windows.cumsum()[rows] - 1 - rng.integers(n_windows[rows])],
        labels[rows],
    )


def compute_gradients(
    weights: Weights,
    symbols: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray | float | None = None,
) -> Weights:
    """Backpropagate the windows' mean cross-entropy loss, or its weighted sum if ``sample_weights`` is given."""
    logits, (patches, conv_out, pool_weights, pooled, hidden) = _forward(
        weights, symbols
    )
    d_logits = sigmoid(logits) - labels.astype(logits.dtype)
    d_logits *= 1 / len(labels) if sample_weights is None else sample_weights
    d_hidden = np.outer(d_logits, weights["output"]) * (hidden > 0)
    *d_maxima, d_mean = np.split(
        d_hidden @ weights["hidden"].T, len(_ZONES) + 1, axis=1
    )

    d_conv = np.zeros_like(conv_out)
    for zone, d_max in zip(_ZONES, d_maxima, strict=True):
        np.put_along_axis(
            d_conv[:, zone],
            conv_out[:, zone].argmax(axis=1, keepdims=True),
            d_max[:, None],
            axis=1,
        )
    d_conv[:, _VALUE_ZONE] += pool_weights[:, :, None] * d_mean[:, None]
    d_conv = (d_conv * (conv_out > 0)).reshape(-1, _FILTERS)

    d_patches = (d_conv @ weights["filters"].T).reshape(-1, _EMBEDDING)
    patch_symbols = _extract_patches(symbols).ravel()
    return {
        "embedding": np.column_stack(
            [np.bincount(patch_symbols, column, _SYMBOLS) for column in d_patches.T]
        ),
        "filters": patches.T @ d_conv,
        "filter_bias": d_conv.sum(axis=0),
        "hidden": pooled.T @ d_hidden,
        "hidden_bias": d_hidden.sum(axis=0),
        "output": d_logits @ hidden,
        "output_bias": d_logits.sum(keepdims=True),
    }


def _extract_patches(symbols: np.ndarray) -> np.ndarray:
    padded = np.pad(symbols, [(0, 0), (_KERNEL // 2, _KERNEL // 2)]).astype(np.intp)
    return np.lib.stride_tricks.sliding_window_view(padded, _KERNEL, axis=1)


def _forward(weights: Weights, symbols: np.ndarray) -> tuple[np.ndarray, tuple]:
    patches = (
        weights["embedding"]
        .take(_extract_patches(symbols), axis=0)
        .reshape(-1, _KERNEL * _EMBEDDING)
    )
    conv_out = np.maximum(
        patches @ weights["filters"] + weights["filter_bias"], 0
    ).reshape(len(symbols), _WIDTH, _FILTERS)
    mask = symbols[:, _VALUE_ZONE] > 0
    pool_weights = (mask / np.maximum(mask.sum(axis=1, keepdims=True), 1)).astype(
        conv_out.dtype
    )
    mean = (pool_weights[:, None] @ conv_out[:, _VALUE_ZONE])[:, 0]
    pooled = np.hstack([*(conv_out[:, zone].max(axis=1) for zone in _ZONES), mean])
    hidden = np.maximum(pooled @ weights["hidden"] + weights["hidden_bias"], 0)
    return hidden @ weights["output"] + weights["output_bias"], (
        patches,
        conv_out,
        pool_weights,
        pooled,
        hidden,
    )
