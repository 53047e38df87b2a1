"""Tests for saved per-station models, forecast verification and ARIMA order search."""

import itertools

import numpy as np
import pandas as pd
import pytest

from skyledger.kernels import arima_forms
from skyledger.operators.order_search import ORDERS, OrderGrid
from skyledger.plans import saved_forecasts, station_forecasts
from skyledger.sources.outputs import OutputFolder
from tests import brute_force
from tests.support import (
    read_input,
    read_report,
    read_output_table,
    make_station_rows,
    to_pandas,
    write_tables,
)

KEY_COLUMNS = ["station_id", "model_name", "band_percent", "days_ahead"]


def test_loaded_models_reproduce_fitted_model_forecasts(spark, awkward_dir, tmp_path):
    rows = to_pandas(
        saved_forecasts.saved_series_forecasts(spark, awkward_dir, tmp_path),
        *KEY_COLUMNS,
    )
    assert len(rows) == 2 * 2 * 2 * 30 and rows.predicted.equals(
        rows.predicted_before_saving
    )

    outlook = to_pandas(
        station_forecasts.thirty_day_outlook(spark, awkward_dir),
        "station_id",
        "days_ahead",
    )
    additive = rows.query("model_name == 'additive' and band_percent == 80")[
        outlook.columns
    ]
    pd.testing.assert_frame_equal(additive.reset_index(drop=True), outlook)
    width_80, width_95 = (
        rows.query(f"band_percent == {n}").eval("band_high - band_low").to_numpy()
        for n in (80, 95)
    )
    assert width_95 == pytest.approx(width_80 * 1.959964 / 1.281552)

    fit = (
        station_forecasts.seasonal_arima_fit(spark, awkward_dir)
        .where("station_id = 8")
        .first()
    )
    history = brute_force.gap_filled_series(
        read_input(awkward_dir, "station_days"), 60
    )[8]
    forecast = rows.query(
        "station_id == 8 and model_name == 'arima' and band_percent == 80"
    ).predicted
    errors = brute_force.arima_errors(
        np.append(history, forecast), fit.ar, fit.ma, fit.seasonal_ar, fit.seasonal_ma
    )
    assert errors[-30:] == pytest.approx(0, abs=1e-9)

    assert (
        saved_forecasts.forecast_from_saved_models(
            spark, tmp_path, 3, [50, 60, 99]
        ).count()
        == 2 * 2 * 3 * 3
    )
    assert saved_forecasts.saved_series_forecasts(
        spark, write_tables(tmp_path / "empty"), tmp_path
    ).isEmpty()
    assert saved_forecasts.forecast_from_saved_models(spark, tmp_path).isEmpty()


def test_additive_forecast_is_linear_without_seasonality(spark, awkward_dir):
    forecasts = saved_forecasts.saved_series_forecasts(
        spark, awkward_dir, yearly=False, weekly=False
    )
    rows = to_pandas(forecasts, *KEY_COLUMNS).query(
        "station_id == 8 and model_name == 'additive' and band_percent == 80"
    )
    assert np.diff(rows.predicted, 2) == pytest.approx(np.zeros(28), abs=1e-9)


def test_verification_scores_forecasts_against_latest_updates(
    spark, data_dir, tmp_path
):
    metrics = to_pandas(
        saved_forecasts.outlook_verification(spark, data_dir, tmp_path),
        "model_name",
        "days_ahead",
    )
    messages = read_input(data_dir, "station_updates").sort_values(
        ["received_at", "update_id"]
    )
    actuals = messages.drop_duplicates(["station_id", "obs_date"], keep="last").dropna(
        subset="temperature_celsius"
    )
    forecasts = to_pandas(saved_forecasts.forecast_from_saved_models(spark, tmp_path))
    forecasts = forecasts[
        (forecasts.model_name == "arima") == (forecasts.band_percent == 95)
    ]
    scored = forecasts.merge(
        actuals.rename(
            columns={"obs_date": "target_date", "temperature_celsius": "actual"}
        )
    )
    series = brute_force.non_null_series(read_input(data_dir, "station_days"))

    groups = scored.groupby(["model_name", "days_ahead"])
    for row, (key, group) in zip(metrics.itertuples(index=False), groups, strict=True):
        coverage = group.actual.between(group.band_low, group.band_high).mean()
        naive_rmse = brute_force.rmse(
            group.actual, [series[station].iloc[-1] for station in group.station_id]
        )
        assert row[:3] == (*key, len(group))
        assert row[3:] == pytest.approx(
            [
                *brute_force.error_metrics(group.actual, group.predicted),
                coverage,
                naive_rmse,
            ]
        )
    assert len(read_output_table(tmp_path, "verified_outlooks")) == len(scored) > 0
    assert len(read_report(tmp_path, "outlook_verification")) == len(metrics)


def compute_reference_sigma2(
    differenced: np.ndarray, ar, ma, seasonal_ar, seasonal_ma
) -> float:
    def build_lag_polynomial(sign: int, weights, seasonal_weights) -> np.ndarray:
        return np.convolve(
            [1, *(sign * np.array(weights))],
            [1, *np.kron(seasonal_weights, [0] * 6 + [sign])],
        )

    ar_filtered = np.convolve(differenced, build_lag_polynomial(-1, ar, seasonal_ar))
    ma_weights = build_lag_polynomial(1, ma, seasonal_ma)[1:]
    errors = []
    for value in ar_filtered[: len(differenced)]:
        errors.append(
            value
            - sum(weight * error for weight, error in zip(ma_weights, reversed(errors)))
        )
    return np.square(errors).mean()


def test_order_search_fits_all_orders_and_saves_lowest_aic(
    spark, awkward_dir, tmp_path
):
    fits = to_pandas(
        saved_forecasts.arima_order_search(spark, awkward_dir, tmp_path),
        "station_id",
        *ORDERS,
    )
    for station_id, series in brute_force.gap_filled_series(
        read_input(awkward_dir, "station_days"), 60
    ).items():
        station_fits, differenced = (
            fits[fits.station_id == station_id],
            series.diff().diff(7).dropna().to_numpy(),
        )
        for row in station_fits.itertuples(index=False):
            assert [len(coefficients) for coefficients in row[5:9]] == list(row[1:5])
            assert row.sigma2 == pytest.approx(
                compute_reference_sigma2(differenced, *row[5:9]), rel=1e-9, abs=1e-12
            )
            deviance = len(differenced) * (
                np.log(2 * np.pi * max(row.sigma2, 1e-12)) + 1
            )
            assert row.aic == pytest.approx(deviance + 2 * (sum(row[1:5]) + 1))
        assert all(
            np.diff(station_fits.sigma2.to_numpy().reshape(3, 3, 2, 2), axis=axis).max()
            <= 0
            for axis in range(4)
        )
        assert list(station_fits.index[station_fits.is_best]) == [
            station_fits.aic.idxmin()
        ]
    assert (
        OutputFolder(spark, tmp_path).load_parameters("station_arima_forms").count()
        == 2
    )


def test_fit_order_recovers_simulated_arma_parameters():
    shocks = np.random.default_rng(0).normal(size=3002)
    values = [0.0, 0.0]
    for previous_shock, shock in itertools.pairwise(shocks):
        values.append(
            1.0 * values[-1] - 0.6 * values[-2] + shock + 0.4 * previous_shock
        )
    partials, sigma2 = arima_forms.fit_order(np.array(values), (2, 1, 0, 0), 7, {})
    assert [
        *np.concatenate(arima_forms.coefficients(partials)),
        sigma2,
    ] == pytest.approx([1, -0.6, 0.4, 1], abs=0.06)


def test_series_too_short_for_differencing_logs_fit_failures(spark, tmp_path, caplog):
    days = make_station_rows(1, np.sin(np.arange(60))) + make_station_rows(
        2, np.sin(np.arange(200))
    )
    grid = OrderGrid(p=[1], q=[0], seasonal_p=[0], seasonal_q=[0, 1], period=90)
    fits = saved_forecasts.arima_order_search(
        spark, write_tables(tmp_path, station_days=days), grid=grid
    )
    assert [row.station_id for row in fits.where("is_best").collect()] == [2]
    assert "2 fits of model arima failed" in caplog.text
