from statistics import NormalDist

import numpy as np
import pytest

from skyledger.kernels.unit_root import p_value
from skyledger.plans import diagnostics
from skyledger.plans.cleaning_sql import DAILY_GLOBAL_MEANS
from tests import brute_force
from tests.support import (
    read_input,
    read_report,
    run_sql,
    make_station_rows,
    to_pandas,
    write_tables,
)

MODEL_KEY_COLUMNS = ["series_id", "model_name"]


def load_station_series(data_dir: str) -> dict[int, np.ndarray]:
    series_by_station = brute_force.non_null_series(
        read_input(data_dir, "station_days")
    )
    return {key: series.to_numpy() for key, series in series_by_station.items()}


def load_training_residuals(data_dir: str) -> dict[tuple, np.ndarray]:
    log = read_input(data_dir, "forecast_log").sort_values("target_date")
    training = log.query("phase == 'train'").dropna(subset=["actual", "predicted"])
    return {
        key: (rows.actual - rows.predicted).to_numpy()
        for key, rows in training.groupby(MODEL_KEY_COLUMNS)
    }


def test_adf_matches_reference(spark, any_dir):
    result = to_pandas(diagnostics.adf_stationarity(spark, any_dir)).set_index(
        "station_id"
    )
    testable = {
        key: values
        for key, values in load_station_series(any_dir).items()
        if len(values) >= 30 and np.ptp(values)
    }
    assert set(result.index) == set(testable)
    for station_id, values in testable.items():
        statistic, lags = brute_force.dickey_fuller(values)
        expected = [
            statistic,
            round(p_value(statistic), 6),
            lags,
            len(values) - 1 - lags,
            p_value(statistic) < 0.05,
        ]
        assert list(result.loc[station_id].astype(float)) == pytest.approx(
            list(map(float, expected))
        )


def test_adf_reports_random_walk_as_nonstationary_and_handles_linear_series(
    spark, tmp_path
):
    steps = np.random.default_rng(4).normal(size=500)
    rows = (
        make_station_rows(1, steps.cumsum())
        + make_station_rows(2, steps)
        + make_station_rows(3, np.arange(50.0))
    )
    result = to_pandas(
        diagnostics.adf_stationarity(spark, write_tables(tmp_path, station_days=rows)),
        "station_id",
    )
    assert list(result.station_id) == [1, 2, 3]
    assert list(result.is_stationary[:2]) == [False, True]


def test_partial_autocorrelations_match_reference(spark, any_dir):
    result = diagnostics.partial_autocorrelation(spark, any_dir)
    grouped = to_pandas(result, "lag_no").groupby(["station_id", "series_kind"])
    expected = {
        (station_id, kind): values
        for station_id, levels in load_station_series(any_dir).items()
        for kind, values in {"level": levels, "difference": np.diff(levels)}.items()
        if len(values) and np.ptp(values) >= 1e-9
    }
    assert set(grouped.groups) == set(expected)
    for key, rows in grouped:
        lags = min(40, len(expected[key]) // 2 - 1)
        assert list(rows.lag_no) == list(range(lags + 1))
        assert list(rows.pacf) == pytest.approx(
            brute_force.partial_autocorrelations(expected[key], lags), abs=1e-9
        )
        assert list(rows.band) == pytest.approx(
            [0] + [1.959964 / np.sqrt(len(expected[key]))] * lags
        )


def test_ljung_box_matches_reference(spark, any_dir):
    grouped = to_pandas(
        diagnostics.ljung_box_residuals(spark, any_dir), "lag_no"
    ).groupby(MODEL_KEY_COLUMNS)
    expected = {
        key: values
        for key, values in load_training_residuals(any_dir).items()
        if len(values) > 10
    }
    assert set(grouped.groups) == set(expected)
    for key, rows in grouped:
        for prefix, flag_column, power in [
            ("", "autocorrelated", 1),
            ("squared_", "heteroskedastic", 2),
        ]:
            values = expected[key] ** power
            n, lags = len(values), np.arange(1, 11)
            acf = (
                brute_force.autocorrelations(values, 10)[1:]
                if np.ptp(values) >= 1e-9
                else np.full(10, np.nan)
            )
            statistics = n * (n + 2) * np.cumsum(acf**2 / (n - lags))
            p_values = np.round(
                [
                    brute_force.chi_square_tail(*args)
                    for args in zip(statistics, lags, strict=True)
                ],
                4,
            )
            assert list(rows[f"{prefix}lb_stat"]) == pytest.approx(
                statistics, nan_ok=True
            )
            assert list(rows[f"{prefix}lb_pvalue"]) == pytest.approx(
                p_values, nan_ok=True
            )
            assert set(rows[flag_column]) == {(p_values < 0.05).any()}
            assert prefix or list(rows.residual_acf) == pytest.approx(acf, nan_ok=True)


def test_residual_qq_points_match_reference(spark, any_dir):
    grouped = to_pandas(
        diagnostics.residual_qq_points(spark, any_dir), "order_no"
    ).groupby(MODEL_KEY_COLUMNS)
    expected = {
        key: values
        for key, values in load_training_residuals(any_dir).items()
        if len(values) > 1
    }
    assert set(grouped.groups) == set(expected)
    for key, rows in grouped:
        n = len(expected[key])
        probabilities = [
            1 - 0.5 ** (1 / n),
            *((np.arange(2, n) - 0.3175) / (n + 0.365)),
            0.5 ** (1 / n),
        ]
        assert list(rows.residual) == sorted(expected[key])
        assert list(rows.normal_quantile) == pytest.approx(
            [NormalDist().inv_cdf(p) for p in probabilities], abs=1e-10
        )


def test_global_series_diagnostics(spark, data_dir, tmp_path):
    (result,) = diagnostics.series_diagnostics(spark, data_dir, tmp_path).collect()
    values = (
        run_sql(DAILY_GLOBAL_MEANS, data_dir)
        .sort_by("obs_date")["temperature_celsius"]
        .to_numpy()
    )
    statistic, lags = brute_force.dickey_fuller(values)
    n = len(values) - 1 - lags
    assert (result.series_name, result.n_lags_used, result.n_observations) == (
        "temperature_celsius",
        lags,
        n,
    )
    assert result.adf_statistic == pytest.approx(statistic)
    assert result.critical_value_5pct == round(
        -2.86154 - 2.8903 / n - 4.234 / n**2 - 40.040 / n**3, 4
    )
    assert (
        result.conclusion.startswith("Stationary")
        == result.is_stationary
        == (result.p_value < 0.05)
    )
    expected_row_counts = {
        "stationarity": 1,
        "autocorrelation": 82,
        "partial_autocorrelation": 82,
        "residual_histogram": 40,
        "residual_autocorrelation": 31,
        "residual_ljung_box": 10,
    }
    assert {
        name: len(read_report(tmp_path, name)) for name in expected_row_counts
    } == expected_row_counts
