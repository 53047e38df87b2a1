"""Brute-force reference implementations of the library's algorithms, written from their definitions."""

import math

import numpy as np
import pandas as pd


def standardize(measures: pd.DataFrame) -> np.ndarray:
    imputed = (
        measures.astype(float)
        .fillna(measures.astype(float).dropna(axis=1, how="all").median())
        .fillna(0.0)
    )
    std = imputed.std(ddof=0)
    return ((imputed - imputed.mean()) / std.where(std >= 1e-9)).fillna(0.0).to_numpy()


def local_outlier_factors(points: np.ndarray, k: int = 20) -> np.ndarray:
    k = min(k, len(points) - 1)
    neighbours = np.empty((len(points), k), int)
    distances = np.empty((len(points), k))
    for index, point in enumerate(points):
        all_distances = np.sqrt(((points - point) ** 2).sum(axis=1))
        all_distances[index] = np.inf
        neighbours[index] = np.argsort(all_distances, kind="stable")[:k]
        distances[index] = all_distances[neighbours[index]]
    density = 1 / (
        1e-10 + np.maximum(distances.max(axis=1)[neighbours], distances).mean(axis=1)
    )
    return density[neighbours].mean(axis=1) / density


def autocorrelations(values: np.ndarray, max_lag: int) -> np.ndarray:
    centred = values - values.mean()
    return np.array(
        [centred[lag:] @ centred[: len(values) - lag] for lag in range(max_lag + 1)]
    ) / (centred @ centred)


def partial_autocorrelations(values: np.ndarray, max_lag: int) -> list[float]:
    acf = autocorrelations(values, max_lag)
    toeplitz = acf[np.abs(np.subtract.outer(np.arange(max_lag), np.arange(max_lag)))]
    return [1.0] + [
        np.linalg.solve(toeplitz[:k, :k], acf[1 : k + 1])[-1]
        for k in range(1, max_lag + 1)
    ]


def chi_square_tail(x: float, dof: int) -> float:
    if dof <= 2:
        return math.exp(-x / 2) if dof == 2 else math.erfc(math.sqrt(x / 2))
    return chi_square_tail(x, dof - 2) + (x / 2) ** (dof / 2 - 1) * math.exp(
        -x / 2
    ) / math.gamma(dof / 2)


def dickey_fuller(values: np.ndarray) -> tuple[float, int]:
    diffs = np.diff(values)

    def fit_ols(n_lags: int, start: int):
        design = np.array(
            [
                [1, values[t], *diffs[t - n_lags : t][::-1]]
                for t in range(start, len(diffs))
            ]
        )
        coefficients = np.linalg.lstsq(design, diffs[start:])[0]
        return (
            design,
            coefficients,
            ((diffs[start:] - design @ coefficients) ** 2).sum(),
        )

    max_lag = min(math.ceil(12 * (len(values) / 100) ** 0.25), len(values) // 2 - 2)
    best_lag = min(
        range(max_lag + 1),
        key=lambda p: (len(diffs) - max_lag) * math.log(fit_ols(p, max_lag)[2]) + 2 * p,
    )
    design, coefficients, rss = fit_ols(best_lag, best_lag)
    variance = (
        rss / (len(design) - design.shape[1]) * np.linalg.inv(design.T @ design)[1, 1]
    )
    return coefficients[1] / math.sqrt(variance), best_lag


def arima_errors(values: np.ndarray, ar, ma, seasonal_ar, seasonal_ma) -> np.ndarray:
    """Compute seasonal ARIMA innovations by direct recursion. Pass coefficient arrays to evaluate many at once."""
    diffs = np.diff(values)
    w = np.concatenate([np.zeros(8), diffs[7:] - diffs[:-7]])
    e = np.zeros((len(w), *np.shape(ar)))
    for t in range(8, len(w)):
        e[t] = (
            w[t] - ar * w[t - 1] - seasonal_ar * w[t - 7] + ar * seasonal_ar * w[t - 8]
        )
        e[t] -= ma * e[t - 1] + seasonal_ma * e[t - 7] + ma * seasonal_ma * e[t - 8]
    return e[8:]


def _loess(
    values: np.ndarray, window: int, robust_weights: np.ndarray, positions: range
) -> np.ndarray:
    time, fitted = np.arange(len(values)), []
    for position in positions:
        distance = np.abs(time - position)
        bandwidth = np.sort(distance)[:window][-1] + max(window - len(values), 0) // 2
        weights = np.clip(1 - (distance / bandwidth) ** 3, 0, 1) ** 3 * robust_weights
        if weights.sum() == 0:
            fitted.append(values[np.argmin(distance)])
            continue
        time_mean = np.average(time, weights=weights)
        value_mean = np.average(values, weights=weights)
        time_variance = np.average((time - time_mean) ** 2, weights=weights)
        slope = (
            np.average((time - time_mean) * values, weights=weights) / time_variance
            if time_variance > 1e-6
            else 0
        )
        fitted.append(value_mean + slope * (position - time_mean))
    return np.array(fitted)


def robust_stl(values: np.ndarray, period: int) -> tuple[np.ndarray, np.ndarray]:
    n = len(values)
    trend_window = next(size for size in range(1, 99, 2) if size >= 21 * period / 11)
    low_pass_window = next(size for size in range(1, 99, 2) if size > period)
    trend, robust_weights = np.zeros(n), np.ones(n)
    for _ in range(16):
        for _ in range(2):
            cycle = np.empty(n + 2 * period)
            for phase in range(period):
                subseries = (values - trend)[phase::period]
                cycle[phase::period] = _loess(
                    subseries,
                    7,
                    robust_weights[phase::period],
                    range(-1, len(subseries) + 1),
                )
            smoothed = (
                pd.Series(cycle)
                .rolling(period)
                .mean()
                .rolling(period)
                .mean()
                .rolling(3)
                .mean()
                .dropna()
            )
            seasonal = cycle[period:-period] - _loess(
                smoothed.to_numpy(), low_pass_window, np.ones(n), range(n)
            )
            trend = _loess(values - seasonal, trend_window, robust_weights, range(n))
        abs_residuals = np.abs(values - trend - seasonal)
        robust_weights = (
            np.clip(
                1
                - (abs_residuals / (6 * np.median(abs_residuals) + 1e-300)).clip(0, 1)
                ** 2,
                0,
                1,
            )
            ** 2
        )
    return trend, seasonal


def ridge_blend(predictions: np.ndarray, actual: np.ndarray) -> np.ndarray:
    """Fit a ridge stacking model on the first half of the rows and return predictions for all rows."""
    n_train = max(1, len(actual) // 2)
    n_models = predictions.shape[1]
    design = np.column_stack([np.ones(len(actual)), predictions])
    augmented_design = np.vstack([design[:n_train], np.eye(n_models + 1)[1:]])
    return (
        design
        @ np.linalg.lstsq(
            augmented_design, np.append(actual[:n_train], np.zeros(n_models))
        )[0]
    )


def error_metrics(actual, predicted) -> list[float]:
    """Return MAE, RMSE and MAPE."""
    actual, errors = np.asarray(actual, float), np.asarray(actual, float) - np.asarray(
        predicted, float
    )
    rel_errors = np.abs(errors[actual != 0] / actual[actual != 0])
    return [
        np.abs(errors).mean(),
        math.sqrt((errors**2).mean()),
        100 * rel_errors.mean() if len(rel_errors) else math.nan,
    ]


def rmse(actual, predicted) -> float:
    return error_metrics(actual, predicted)[1]


def non_null_series(station_days: pd.DataFrame) -> dict[int, pd.Series]:
    """Return each station's non-null temperatures as a date-indexed series."""
    non_null_df = station_days.dropna(subset="temperature_celsius").sort_values(
        "obs_date"
    )
    return {
        station_id: pd.Series(
            station_df.temperature_celsius.to_numpy(),
            pd.to_datetime(station_df.obs_date),
        )
        for station_id, station_df in non_null_df.groupby("station_id")
    }


def gap_filled_series(
    station_days: pd.DataFrame, min_days: int
) -> dict[int, pd.Series]:
    interpolated = {
        key: series.asfreq("D").interpolate()
        for key, series in non_null_series(station_days).items()
    }
    return {
        key: series for key, series in interpolated.items() if len(series) >= min_days
    }
