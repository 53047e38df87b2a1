"""Seasonal ARIMA models of arbitrary order, fitted by conditional least squares.

Each of the four polynomials is parameterized by its partial autocorrelations (Monahan 1984). Bounding these to (-1, 1)
keeps the model stationary and invertible, and appending a zero gives an equivalent model of higher order.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

import numpy as np

from skyledger.kernels.arima import divide, multiply

# AR, MA, seasonal AR and seasonal MA orders: (p, q, P, Q).
ArmaOrder = tuple[int, int, int, int]
# The partial autocorrelations (PACF) of the four polynomials, and the mean squared error.
FitResult = tuple[list[np.ndarray], float]

_MAX_ABS_PACF = 0.999
_MAX_STEPS, _TOLERANCE = 60, 2e-5
# The sum of squares has a local minimum on each side of ar = -ma, where the terms cancel, so start from both sides.
_START_PARAMS = ((0.6, 0.9, 0.0, 0.9), (-0.3, -0.1, 0.0, 0.9))


def difference(values: np.ndarray, lags: Sequence[int]) -> np.ndarray:
    """Difference the series once at each lag and drop the first ``sum(lags)`` values."""
    return multiply(values, [(lag, -1.0) for lag in lags])[sum(lags) :]


def coefficients(pacfs: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Convert the four PACF arrays to coefficients, using the sign convention 1 - ar B and 1 + ma B."""
    return [
        0.0 + sign * _pacf_to_coefficients(pacf)[0]
        for sign, pacf in zip((1, -1, 1, -1), pacfs, strict=True)
    ]


def fit_order(
    differenced: np.ndarray,
    order: ArmaOrder,
    period: int,
    fits: Mapping[ArmaOrder, FitResult],
) -> FitResult:
    """Fit a model of the given order, warm-starting from the best nested model in ``fits`` so it never fits worse."""
    nested_fits = [
        fit
        for other, fit in fits.items()
        if all(a <= b for a, b in zip(other, order, strict=True))
    ]
    pacfs, sigma2 = min(
        [([np.zeros(0)] * 4, np.square(differenced).mean()), *nested_fits],
        key=lambda fit: fit[1],
    )

    def pad_to_order(start: Sequence) -> list[np.ndarray]:
        return [
            np.append(pacf, np.zeros(degree))[:degree]
            for pacf, degree in zip(start, order, strict=True)
        ]

    candidates = [(pad_to_order(pacfs), sigma2)]
    if sigma2 > 0 and any(order):
        starts = [pacfs, *(_START_PARAMS if order[0] and order[1] else [])]
        candidates += [
            _fit_levenberg_marquardt(differenced, pad_to_order(start), period)
            for start in starts
        ]
    return min(candidates, key=lambda fit: fit[1])


def _pacf_to_coefficients(pacf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights w of 1 - w1 B - w2 B^2 - ... and their Jacobian, with one row per partial autocorrelation."""
    weights, jacobian = pacf.copy(), np.eye(len(pacf))
    for order in range(1, len(pacf)):
        jacobian[:, :order] -= pacf[order] * jacobian[:, order - 1 :: -1]
        jacobian[order, :order] -= weights[order - 1 :: -1]
        weights[:order] -= pacf[order] * weights[order - 1 :: -1]
    return weights, jacobian


def _factor_polynomial(weights: np.ndarray, lag: int) -> list[tuple[int, complex]]:
    roots = weights if len(weights) < 2 else np.roots([1, *-weights])
    return [(lag, -root) for root in roots.tolist()]


def _apply_factors(
    operation, series: np.ndarray, factors: list[tuple[int, complex]]
) -> np.ndarray:
    is_complex = any(isinstance(weight, complex) for _, weight in factors)
    return operation(series.astype(complex) if is_complex else series, factors).real


def _fit_levenberg_marquardt(
    differenced: np.ndarray, initial_pacfs: list[np.ndarray], period: int
) -> FitResult:
    """Optimize the partial autocorrelations with Levenberg-Marquardt."""
    lags = (1, 1, period, period)
    split_indices = list(accumulate(map(len, initial_pacfs)))[:-1]

    def evaluate(params: np.ndarray) -> tuple[np.ndarray, list, list]:
        polynomials = [
            _pacf_to_coefficients(pacf) for pacf in np.split(params, split_indices)
        ]
        factors = [
            _factor_polynomial(weights, lag)
            for (weights, _), lag in zip(polynomials, lags, strict=True)
        ]
        errors = _apply_factors(
            divide,
            _apply_factors(multiply, differenced, factors[0] + factors[2]),
            factors[3],
        )
        return (
            _apply_factors(divide, errors, factors[1]),
            factors,
            [weight_jac for _, weight_jac in polynomials],
        )

    def compute_jacobian(
        errors: np.ndarray, factor_lists: list, weight_jacs: list
    ) -> np.ndarray:
        """Return the negated Jacobian of the errors, with one row per partial autocorrelation."""
        rows = []
        for sign, lag, factors, weight_jac in zip(
            (1, -1, 1, -1), lags, factor_lists, weight_jacs, strict=True
        ):
            filtered = _apply_factors(divide, errors, factors)
            error_jac = np.zeros((len(weight_jac), len(errors)))
            for power, row in enumerate(error_jac, start=1):
                row[power * lag :] = filtered[: -power * lag]
            rows.append(sign * weight_jac @ error_jac)
        return np.vstack(rows)

    params, damping = np.concatenate(initial_pacfs), 1e-3
    state = evaluate(params)
    for _ in range(_MAX_STEPS):
        errors, jacobian = state[0], compute_jacobian(*state)
        jacobian[(abs(params) >= _MAX_ABS_PACF) & (jacobian @ errors * params > 0)] = 0
        sse = errors @ errors
        step = np.linalg.solve(
            jacobian @ jacobian.T + damping * sse * np.eye(len(jacobian)),
            jacobian @ errors,
        )
        candidate = np.clip(params + step, -_MAX_ABS_PACF, _MAX_ABS_PACF)
        candidate_state = evaluate(candidate)
        improvement = 1 - candidate_state[0] @ candidate_state[0] / sse
        if improvement > 0:
            params, state = candidate, candidate_state
        if abs(improvement) < _TOLERANCE:
            break
        damping = max(damping / 3, 1e-6) if improvement > 0 else damping * 10
    return np.split(params, split_indices), np.square(state[0]).mean()
