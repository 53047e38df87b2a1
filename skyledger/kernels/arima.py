"""Seasonal ARIMA (1,1,1)(1,1,1) with a weekly period and no constant, fitted by least squares.

The AR and MA polynomials are products of factors (1 + c B^lag), where B is the backshift operator. Factors are
represented as (lag, c) pairs.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from skyledger.kernels.bands import z_critical_value

COEFFICIENTS = ("ar", "ma", "seasonal_ar", "seasonal_ma")
SEASONAL_PERIOD = 7
COVERAGE = 0.95

_DIFFERENCING_FACTORS = ((1, -1.0), (SEASONAL_PERIOD, -1.0))
# Number of observations lost to differencing; also the maximum lag of the AR and MA polynomials.
_ORDER = SEASONAL_PERIOD + 1
_MAX_ABS_COEFFICIENT = 0.99
# The sum of squares has a local minimum on each side of ar = -ma, where the terms cancel, so start from both sides.
_START_PARAMS = ((0.6, -0.9, 0.0, -0.95), (-0.3, 0.1, 0.0, -0.95))
_MAX_STEPS, _TOLERANCE = 60, 1e-5


def multiply(series: np.ndarray, factors) -> np.ndarray:
    """Apply lag polynomial factors to a series, treating presample values as zero."""
    series = series.copy()
    for lag, weight in factors:
        series[lag:] += weight * series[:-lag]
    return series


def divide(series: np.ndarray, factors) -> np.ndarray:
    """Invert ``multiply`` in a few vectorized steps, using 1 / (1 - x) = (1 + x)(1 + x^2)(1 + x^4)..."""
    series = series.copy()
    for lag, weight in factors:
        weight = -weight
        while lag < len(series) and abs(weight) > 1e-17:
            series[lag:] += weight * series[:-lag]
            lag, weight = 2 * lag, weight * weight
    return series


def _arma_factors(coefficients: np.ndarray):
    ar, ma, seasonal_ar, seasonal_ma = coefficients.tolist()
    return ((1, -ar), (SEASONAL_PERIOD, -seasonal_ar)), (
        (1, ma),
        (SEASONAL_PERIOD, seasonal_ma),
    )


def _innovations(
    differenced: np.ndarray, coefficients: np.ndarray, backcast: bool
) -> np.ndarray:
    """Compute one-step-ahead errors. With ``backcast``, prepend the most likely presample errors."""
    ar_factors, ma_factors = _arma_factors(coefficients)
    errors = divide(multiply(differenced, ar_factors), ma_factors)
    if not backcast:
        return errors
    # Presample errors propagate linearly to all later errors, so a small ridge regression can estimate them.
    carryover = multiply(np.eye(2 * _ORDER, _ORDER), ma_factors)[_ORDER:]
    impulse_response = divide(
        1.0 * (np.arange(1 - _ORDER, len(errors)) == 0), ma_factors
    )
    design_matrix = sliding_window_view(impulse_response, _ORDER)[:, ::-1] @ carryover
    presample_errors = np.linalg.solve(
        design_matrix.T @ design_matrix + np.eye(_ORDER), design_matrix.T @ errors
    )
    return np.append(presample_errors, errors - design_matrix @ presample_errors)


def _fit_levenberg_marquardt(
    differenced: np.ndarray, coefficients: np.ndarray, backcast: bool
) -> np.ndarray:
    """Optimize the coefficients with Levenberg-Marquardt, bounded to keep the model stationary and invertible."""
    errors = _innovations(differenced, coefficients, backcast)
    damping = 1e-3
    for _ in range(_MAX_STEPS):
        (ar, seasonal_ar), (ma, seasonal_ma) = _arma_factors(coefficients)
        jacobian = np.zeros((len(coefficients), len(errors)))
        for row, (lag, weight) in zip(
            jacobian, (ar, ma, seasonal_ar, seasonal_ma), strict=True
        ):
            row[lag:] = divide(errors[:-lag], [(lag, weight)])
        jacobian[
            (abs(coefficients) >= _MAX_ABS_COEFFICIENT)
            & (jacobian @ errors * coefficients > 0)
        ] = 0
        sse = errors @ errors
        step = np.linalg.solve(
            jacobian @ jacobian.T + damping * sse * np.eye(len(jacobian)),
            jacobian @ errors,
        )
        candidate = np.clip(
            coefficients + step, -_MAX_ABS_COEFFICIENT, _MAX_ABS_COEFFICIENT
        )
        candidate_errors = _innovations(differenced, candidate, backcast)
        improvement = 1 - candidate_errors @ candidate_errors / sse
        if improvement > 0:
            coefficients, errors = candidate, candidate_errors
        if abs(improvement) < _TOLERANCE:
            break
        damping = max(damping / 3, 1e-6) if improvement > 0 else damping * 10
    return coefficients


def fit(
    days: np.ndarray, values: np.ndarray, backcast: bool = True
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Fit the model and return its parameters and in-sample one-step-ahead predictions.

    ``days`` is ignored: values are treated as consecutive.

    Without ``backcast``, presample errors are set to zero (conditional least squares). This prevents the seasonal MA
    coefficient from approaching -1, so long-horizon forecasts diverge by extrapolating the most recent drift.
    """
    if len(values) < 2 * _ORDER:
        raise ValueError(
            f"a seasonal ARIMA needs {2 * _ORDER} values, not {len(values)}"
        )
    differenced = multiply(values, _DIFFERENCING_FACTORS)[_ORDER:]
    candidates = [np.zeros(len(COEFFICIENTS))]
    if differenced.any():
        candidates += [
            _fit_levenberg_marquardt(differenced, np.array(start), backcast)
            for start in _START_PARAMS
        ]
    results = [
        (candidate, _innovations(differenced, candidate, backcast))
        for candidate in candidates
    ]
    coefficients, errors = min(results, key=lambda result: result[1] @ result[1])
    parameters = {
        "coefficients": coefficients,
        "sigma2": np.array([errors @ errors / len(differenced)]),
        "last_values": values[-2 * _ORDER :],
        "last_errors": errors[-_ORDER:],
    }
    return parameters, values - np.concatenate(
        [np.full(_ORDER, np.nan), errors[-len(differenced) :]]
    )


def predict(
    parameters: dict, days: np.ndarray, coverage: float = COVERAGE
) -> tuple[np.ndarray, np.ndarray]:
    """Return forecasts and prediction interval half-widths for the next ``len(days)`` steps."""
    ar_factors, ma_factors = _arma_factors(parameters["coefficients"])
    integrated_ar_factors = (*ar_factors, *_DIFFERENCING_FACTORS)
    steps = np.arange(len(days))
    filtered_history = multiply(parameters["last_values"], integrated_ar_factors)
    ma_terms = multiply(
        np.append(parameters["last_errors"], np.zeros(len(steps))), ma_factors
    )[_ORDER:]
    forecasts = divide(np.append(filtered_history, ma_terms), integrated_ar_factors)[
        len(filtered_history) :
    ]
    impulse_response = divide(
        multiply(1.0 * (steps == 0), ma_factors), integrated_ar_factors
    )
    return forecasts, z_critical_value(coverage) * np.sqrt(
        parameters["sigma2"] * np.square(impulse_response).cumsum()
    )
