"""The augmented Dickey-Fuller test with a constant."""

import math
from statistics import NormalDist

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# MacKinnon (1994) polynomial coefficients (constant term first) that map the test statistic to a z-score, followed by
# the lower bound, the crossover between the two polynomials, and the upper bound.
_SMALL_P_COEFFS = (2.1659, 1.4412, 0.038269)
_LARGE_P_COEFFS = (1.7339, 0.93202, -0.12745, -0.010368)
_LOWEST, _SWITCH, _HIGHEST = -18.83, -1.61, 2.74


def _build_regression_matrix(values: np.ndarray, lags: int) -> np.ndarray:
    """Stack the constant, lagged level, lagged differences and target difference as columns, in that order."""
    diffs = sliding_window_view(np.diff(values), lags + 1)[:, ::-1]
    return np.column_stack(
        [np.ones(len(diffs)), values[lags:-1], diffs[:, 1:], diffs[:, 0]]
    )


def dickey_fuller(values: np.ndarray) -> tuple[float, int]:
    """Return the t-statistic of the lagged level (NaN if undefined) and the lag order selected by AIC."""
    max_lags = min(math.ceil(12 * (len(values) / 100) ** 0.25), len(values) // 2 - 2)
    full_matrix = _build_regression_matrix(values, max_lags)
    with np.errstate(divide="ignore", invalid="ignore"):
        # The candidate models are nested, so one QR decomposition gives the residual sum of squares of each.
        rss = np.square(np.linalg.qr(full_matrix, mode="r")[::-1, -1]).cumsum()[::-1][
            2:
        ]
        lags = int(np.argmin(len(full_matrix) * np.log(rss) + 2 * np.arange(len(rss))))
        # With the level as the last regressor, its t-statistic follows from the last column of R.
        best_matrix = _build_regression_matrix(values, lags)[
            :, [0, *range(2, lags + 2), 1, -1]
        ]
        (level, explained), (_, residual) = np.linalg.qr(best_matrix, mode="r")[
            -2:, -2:
        ]
        statistic = (
            np.sign(level)
            * explained
            / abs(residual)
            * math.sqrt(len(best_matrix) - lags - 2)
        )
    return (float(statistic) if np.isfinite(statistic) else math.nan), lags


def p_value(statistic: float) -> float:
    """Return the left-tailed p-value under the null hypothesis of a unit root."""
    if statistic < _LOWEST or statistic > _HIGHEST:
        return float(statistic > _HIGHEST)
    coefficients = _SMALL_P_COEFFS if statistic <= _SWITCH else _LARGE_P_COEFFS
    return NormalDist().cdf(np.polynomial.polynomial.polyval(statistic, coefficients))
