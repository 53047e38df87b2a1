"""Tests for the date coverage and out-of-sample accuracy of per-station models."""

import itertools

import numpy as np
import pandas as pd
import pytest

from skyledger.operators import forecasting
from skyledger.operators.forecasting import ADDITIVE, ARIMA
from skyledger.operators.series import split_train_test
from skyledger.panel import STATIONS
from skyledger.plans import station_forecasts
from skyledger.plans.features_sql import BACKTEST_FOLDS
from tests import brute_force
from tests.support import (
    read_input,
    run_sql,
    make_seasonal_temperatures,
    make_station_rows,
    table,
    to_pandas,
)

KEY_COLUMNS = ["station_id", "obs_date"]


def load_forecastable_series(data_dir: str) -> dict[int, pd.Series]:
    return brute_force.gap_filled_series(
        read_input(data_dir, "station_days"), min_days=60
    )


def with_baselines(forecasts: pd.DataFrame, data_dir: str) -> pd.DataFrame:
    """Assert that the forecasts cover exactly the holdout dates, then join naive baseline predictions."""
    expected = []
    for series in load_forecastable_series(data_dir).values():
        train = series.iloc[: -(len(series) // 5)]
        test = series.iloc[-(len(series) // 5) :]
        normals = (
            train.groupby(train.index.month).mean().reindex(test.index.month).to_numpy()
        )
        baselines = {
            "last_value": train.iloc[-1],
            "monthly_normal": normals,
            "n_train": len(train),
        }
        expected.append(
            pd.DataFrame({"truth": test, "step": range(len(test)), **baselines})
        )
    expected = pd.concat(expected)
    assert list(forecasts.obs_date) == list(expected.index.date)
    assert forecasts.actual.to_numpy() == pytest.approx(expected.truth.to_numpy())
    assert np.isfinite(forecasts[["predicted", "band_low", "band_high"]]).all().all()
    assert forecasts.predicted.between(forecasts.band_low, forecasts.band_high).all()
    return forecasts.join(expected.reset_index(drop=True))


def compute_interval_coverage(rows: pd.DataFrame) -> float:
    return rows.actual.between(rows.band_low, rows.band_high).mean()


def test_arima_fits_are_as_good_as_a_grid_search(spark, any_dir):
    fits = to_pandas(station_forecasts.seasonal_arima_fit(spark, any_dir)).set_index(
        "station_id"
    )
    series = load_forecastable_series(any_dir)
    assert fits.n_days.to_dict() == {key: len(values) for key, values in series.items()}
    fine_grid = np.linspace(-0.99, 0.99, 19)
    seasonal_grids = [-0.2, -0.1, 0, 0.1], [-0.99, -0.95, -0.9, -0.8, -0.6]
    grid = np.array(
        [(0, 0, 0, 0), *itertools.product(fine_grid, fine_grid, *seasonal_grids)]
    )
    for station_id, fit in fits.iterrows():
        values, coefficients = (
            series[station_id].to_numpy(),
            fit[["ar", "ma", "seasonal_ar", "seasonal_ma"]],
        )
        assert coefficients.abs().max() <= 0.99
        assert fit.sigma2 == pytest.approx(
            np.square(brute_force.arima_errors(values, *coefficients)).mean()
        )
        assert (
            fit.sigma2
            <= 1.02
            * np.square(brute_force.arima_errors(values, *grid.T)).mean(axis=0).min()
        )


def test_arima_forecasts(spark, data_dir):
    rows = with_baselines(
        to_pandas(
            station_forecasts.seasonal_arima_forecast(spark, data_dir), *KEY_COLUMNS
        ),
        data_dir,
    )
    assert rows.predicted.to_numpy() == pytest.approx(
        (rows.band_low + rows.band_high) / 2
    )
    assert (rows.band_high - rows.band_low).groupby(rows.station_id).diff().min() >= 0
    week = rows[rows.step < 7]
    assert brute_force.rmse(week.actual, week.predicted) <= 1.3 * brute_force.rmse(
        week.actual, week.last_value
    )
    assert compute_interval_coverage(week) >= 0.85


def test_additive_forecasts(spark, data_dir):
    rows = with_baselines(
        to_pandas(
            station_forecasts.additive_seasonal_forecast(spark, data_dir), *KEY_COLUMNS
        ),
        data_dir,
    )
    long_series = rows[rows.n_train >= 730]
    assert brute_force.rmse(
        long_series.actual, long_series.predicted
    ) <= 1.25 * brute_force.rmse(long_series.actual, long_series.monthly_normal)
    assert 0.6 <= compute_interval_coverage(long_series) <= 0.95


def test_outlook_starts_after_last_observation_per_station(spark, data_dir):
    outlook = to_pandas(
        station_forecasts.thirty_day_outlook(spark, data_dir), "days_ahead"
    ).groupby("station_id")
    series = load_forecastable_series(data_dir)
    deviations = []
    assert set(outlook.groups) == set(series)
    for station_id, rows in outlook:
        history = series[station_id]
        horizon = pd.date_range(history.index[-1], periods=31)[1:]
        assert list(rows.days_ahead) == list(range(1, 31)) and list(
            rows.target_date
        ) == list(horizon.date)
        assert rows.predicted.between(rows.band_low, rows.band_high).all()
        if len(history) >= 730:
            deviations += list(
                rows.predicted
                - history.groupby(history.index.month).mean()[horizon.month].to_numpy()
            )
    assert np.abs(deviations).mean() <= 2.5


@pytest.mark.parametrize("model", [ARIMA, ADDITIVE], ids=lambda model: model.name)
def test_no_leakage_from_holdout_or_other_stations(spark, model):
    values = make_seasonal_temperatures(100, seed=1)
    days = table(
        spark,
        "station_days",
        make_station_rows(1, values)
        + make_station_rows(2, [*values[:80], *[99.0] * 20]),
    )
    rows = to_pandas(forecasting.forecast_holdout(days, STATIONS, model), *KEY_COLUMNS)
    assert len(rows) == 40 and list(rows.predicted[:20]) == list(rows.predicted[20:])


def test_fit_failure_is_logged_and_does_not_affect_other_stations(spark, caplog):
    too_short = make_station_rows(1, [1.0] * 10)
    long_enough = make_station_rows(2, make_seasonal_temperatures(50, seed=2))
    days = table(spark, "station_days", too_short + long_enough)
    fits = forecasting.fit_and_forecast(
        split_train_test(days, STATIONS), STATIONS, ARIMA
    )
    rows = to_pandas(
        forecasting.explode_forecasts(fits, STATIONS, "failure"), *KEY_COLUMNS
    )
    assert (
        list(rows.predicted.isna())
        == list(rows.failure.notna())
        == [True] * 2 + [False] * 10
    )
    forecasting.log_fit_failures(fits)
    assert "1 fits of model arima failed" in caplog.text


def test_unexpected_fit_exception_is_recorded_as_failure(spark):
    broken = forecasting.Forecaster("broken", lambda days, values: [][0], ARIMA.predict)
    days = split_train_test(
        table(spark, "station_days", make_station_rows(1, [1.0] * 10)), STATIONS
    )
    assert (
        forecasting.fit_and_forecast(days, STATIONS, broken).first().failure
        == "IndexError: list index out of range"
    )


def test_backtest_refits_on_each_fold(spark, awkward_dir):
    results = to_pandas(
        station_forecasts.station_backtest(spark, awkward_dir), "station_id", "fold"
    )
    folds = (
        run_sql(BACKTEST_FOLDS, awkward_dir)
        .to_pandas()
        .sort_values(["station_id", "fold"])
    )
    series = brute_force.non_null_series(read_input(awkward_dir, "station_days"))
    fold_columns = ["station_id", "fold", "train_end_date", "n_train", "n_test"]
    for model in (ARIMA, ADDITIVE):
        model_results = results[results.model_name == model.name]
        assert (
            model_results[fold_columns].to_numpy().tolist()
            == folds[fold_columns].to_numpy().tolist()
        )
        for fold in model_results.itertuples():
            values = series[fold.station_id].iloc[: fold.n_train + fold.n_test]
            days = values.index.to_numpy("datetime64[D]").astype(float)
            parameters, _ = model.fit(
                days[: fold.n_train], values.to_numpy()[: fold.n_train]
            )
            predicted, _ = model.predict(parameters, days[fold.n_train :])
            expected = brute_force.error_metrics(values.iloc[fold.n_train :], predicted)
            assert [fold.mae, fold.rmse, fold.mape] == pytest.approx(
                expected, rel=1e-6, abs=1e-4
            )
