"""Robust seasonal-trend decomposition using LOESS (STL; Cleveland et al. 1990)."""

import math

import numpy as np

SEASONAL_WINDOW = 7
INNER_PASSES, ROBUSTNESS_PASSES = 2, 15


class _Loess:
    """Local linear regression on a series of length ``size``, evaluated at ``positions``.

    With a ``stride``, each position uses only values a multiple of ``stride`` away, so all seasonal subseries (such as
    weekdays) are smoothed in a single pass. Arrays have one column per position.
    """

    def __init__(self, size: int, window: int, positions: np.ndarray, stride: int = 1):
        step, phase = np.divmod(positions, stride)
        subseries_size = -((phase - size) // stride)
        width = np.minimum(window, subseries_size)
        window_index = np.arange(window)[:, None]
        window_steps = np.clip(
            step - window // 2, 0, subseries_size - width
        ) + np.minimum(window_index, width - 1)
        self.sources = window_steps * stride + phase
        self.offsets = (window_steps - step).astype(float)
        bandwidth = np.abs(self.offsets).max(axis=0) + (window - width) // 2
        self.closeness = (1 - (np.abs(self.offsets) / bandwidth) ** 3) ** 3 * (
            window_index < width
        )
        self.least_variance = (1e-3 * (subseries_size - 1)) ** 2
        self.nearest = np.clip(step, 0, subseries_size - 1) * stride + phase
        self.reweigh(np.ones(size))

    def reweigh(self, robustness_weights: np.ndarray) -> None:
        weights = self.closeness * robustness_weights[self.sources]
        total_weight = weights.sum(axis=0)
        self.has_fit = total_weight > 0
        weights /= np.where(self.has_fit, total_weight, 1)
        centre = (weights * self.offsets).sum(axis=0)
        centred = self.offsets - centre
        variance = (weights * centred * centred).sum(axis=0)
        self.weights = weights * (
            1
            - centred
            * (centre / np.where(variance > self.least_variance, variance, np.inf))
        )

    def smooth(self, values: np.ndarray) -> np.ndarray:
        return np.where(
            self.has_fit,
            np.einsum("ij,ij->j", self.weights, values[self.sources]),
            values[self.nearest],
        )


def _bisquare_weights(residuals: np.ndarray) -> np.ndarray:
    cutoff = 6 * np.median(np.abs(residuals))
    return (
        np.square(1 - np.minimum(np.abs(residuals) / cutoff, 1) ** 2)
        if cutoff > 0
        else np.ones(len(residuals))
    )


def decompose(values: np.ndarray, period: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the trend and seasonal components of a series. The series must have no gaps."""
    size = len(values)
    cycle_loess = _Loess(
        size, SEASONAL_WINDOW, np.arange(-period, size + period), stride=period
    )
    low_pass_loess = _Loess(size, (period + 1) | 1, np.arange(size))
    trend_loess = _Loess(
        size, math.ceil(1.5 * period / (1 - 1.5 / SEASONAL_WINDOW)) | 1, np.arange(size)
    )
    low_pass_kernel = np.convolve(
        np.convolve(np.ones(period), np.ones(period)), np.ones(3)
    ) / (3 * period**2)

    trend = seasonal = np.zeros(size)
    for outer_pass in range(1 + ROBUSTNESS_PASSES):
        if outer_pass:
            robustness_weights = _bisquare_weights(values - trend - seasonal)
            cycle_loess.reweigh(robustness_weights)
            trend_loess.reweigh(robustness_weights)
        for _ in range(INNER_PASSES):
            cycle = cycle_loess.smooth(values - trend)
            cycle = np.where(
                cycle_loess.has_fit, cycle, cycle[period + cycle_loess.nearest]
            )
            seasonal = cycle[period:-period] - low_pass_loess.smooth(
                np.convolve(cycle, low_pass_kernel, "valid")
            )
            trend = trend_loess.smooth(values - seasonal)
    return trend, seasonal
