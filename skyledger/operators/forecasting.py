"""Forecasters that fit one model per series, and their walk-forward backtests."""

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.sql import aggregate, array, string, with_columns
from skyledger.functions.stats import error_metrics
from skyledger.kernels import additive, arima, boosting
from skyledger.kernels.boosting import BoostingSettings
from skyledger.operators.features import FORECAST_FEATURES
from skyledger.operators.grouped import (
    Columns,
    as_matrix,
    describe_failure,
    apply_per_series,
)
from skyledger.operators.series import (
    FOLDS,
    filter_by_min_length,
    expanding_folds,
    split_train_test,
    regularize,
    append_future_rows,
)
from skyledger.panel import Panel
from skyledger.runtime import repartition_for_compute

log = logging.getLogger(__name__)

# Minimum number of days a series must span to be forecast.
MIN_DAYS = 60
HORIZON = 30
BAND_PERCENTS = (80, 95)
# The only columns, apart from the series keys, needed to forecast from a saved model.
SAVED_COLUMNS = ("model_name", "train_end_date", "failure", "parameters")

_PREDICTION_COLUMNS = ("predicted", "band_low", "band_high")
_FIT_SCHEMA = (
    "n_train bigint, train_end_date date, failure string, parameters map<string, array<double>>, day array<int>, "
    "phase array<string>, actual array<double>, predicted array<double>, half_width array<double>"
)


@dataclass(frozen=True)
class Forecaster:
    """A forecasting model defined by two NumPy functions.

    ``fit(inputs, values)`` returns named parameter arrays and the fitted values. ``predict(parameters, inputs)``
    returns forecasts and their prediction interval half-widths. Inputs are epoch days or a matrix of ``features``.
    """

    name: str
    fit: Callable
    predict: Callable
    features: tuple[str, ...] = ()


ARIMA = Forecaster("arima", arima.fit, arima.predict)
# Uses conditional least squares, so a zero-initialized recursion reproduces this model's residuals.
CONDITIONAL_ARIMA = replace(ARIMA, fit=partial(arima.fit, backcast=False))
ADDITIVE = Forecaster("additive", additive.fit, additive.predict)


def make_additive_forecaster(yearly: bool = True, weekly: bool = True) -> Forecaster:
    """Create an additive forecaster with only the selected seasonalities."""
    return replace(
        ADDITIVE,
        fit=partial(
            additive.fit, cycles=[additive.YEARLY] * yearly + [additive.WEEKLY] * weekly
        ),
    )


def make_boosted_forecaster(
    name: str = "boosted", settings: BoostingSettings = BoostingSettings()
) -> Forecaster:
    """Create a boosted-tree forecaster that predicts one day ahead from ``FORECAST_FEATURES``."""
    return Forecaster(
        name,
        partial(boosting.fit, settings=settings),
        boosting.predict,
        FORECAST_FEATURES,
    )


def fit_and_forecast(
    series_df: DataFrame, panel: Panel, model: Forecaster, keep_fit: bool = False
) -> DataFrame:
    """Fit a model on each series' 'train' ``phase`` and forecast the remaining rows, returning one row per series.

    Use ``explode_forecasts`` to get one row per day. With ``keep_fit``, the output also includes the model's
    ``parameters`` and fitted training values. A failed fit records its error in ``failure`` and has null forecasts;
    other series are unaffected.
    """
    date_col, value_col = panel.date, panel.value

    def forecast_series(series: Columns) -> dict[str, list]:
        epoch_days = series[date_col].astype(np.int32)
        values = series[value_col].astype(float)
        is_train = series["phase"] == "train"
        inputs = (
            np.column_stack([series[name] for name in model.features])
            if model.features
            else epoch_days
        ).astype(float)
        predicted, half_width = np.full((2, len(epoch_days)), np.nan)
        saved_parameters = failure = None
        try:
            with np.errstate(over="raise", invalid="raise", divide="raise"):
                parameters, fitted_values = model.fit(
                    inputs[is_train], values[is_train]
                )
                predicted[~is_train], half_width[~is_train] = model.predict(
                    parameters, inputs[~is_train]
                )
            predicted[is_train] = fitted_values
            saved_parameters = (
                [
                    (name, param_values.astype(float))
                    for name, param_values in parameters.items()
                ]
                if keep_fit
                else None
            )
        except Exception as error:
            predicted[:], half_width[:], failure = (
                np.nan,
                np.nan,
                describe_failure(error),
            )
        daily_arrays = dict(
            day=epoch_days,
            phase=series["phase"],
            actual=values,
            predicted=predicted,
            half_width=half_width,
        )
        return {
            "n_train": [is_train.sum()],
            "train_end_date": series[date_col][is_train][-1:].tolist() or [None],
            "failure": [failure],
            "parameters": [saved_parameters],
            **{
                name: [column[~is_train | keep_fit]]
                for name, column in daily_arrays.items()
            },
        }

    fits_df = apply_per_series(
        series_df,
        panel,
        [value_col, "phase", *model.features],
        forecast_series,
        _FIT_SCHEMA,
    )
    return with_columns(fits_df, {"model_name": string(model.name)})


def explode_forecasts(fits_df: DataFrame, panel: Panel, *extra_cols: str) -> DataFrame:
    """Explode ``fit_and_forecast`` output to one row per day, with prediction intervals and any ``extra_cols``."""
    passthrough_cols = [*panel.keys, "model_name", *extra_cols]
    daily_df = fits_df.selectExpr(
        *passthrough_cols,
        "inline(arrays_zip(day, phase, actual, predicted, half_width))",
    )
    return daily_df.selectExpr(
        *passthrough_cols,
        f"date_from_unix_date(day) AS {panel.date}",
        "phase",
        "actual",
        "predicted",
        "predicted - half_width AS band_low",
        "predicted + half_width AS band_high",
    )


def score_rows(
    model: Forecaster, parameters: dict[str, Sequence[float]], rows: DataFrame
) -> DataFrame:
    """Add ``predicted`` by applying one series' fitted model to ``rows``, which must contain the model's features."""
    param_arrays = {
        name: np.asarray(param_values) for name, param_values in parameters.items()
    }

    @F.arrow_udf("double")
    def predict_udf(features: pa.Array) -> pa.Array:
        return pa.array(model.predict(param_arrays, as_matrix(features))[0])

    return rows.withColumn(
        "predicted",
        predict_udf(F.expr(array(f"double({name})" for name in model.features))),
    )


def log_fit_failures(fits_df: DataFrame) -> None:
    """Log one warning for each model name that has failed fits."""
    failed_df = fits_df.filter("failure IS NOT NULL")
    for name, count, example in aggregate(
        failed_df, ["model_name"], {"n": "count(*)", "e": "min(failure)"}
    ).collect():
        log.warning(
            "%d fits of model %s failed, for example because %s", count, name, example
        )


def prepare_forecast_series(
    daily_df: DataFrame, panel: Panel, min_days: int = MIN_DAYS
) -> DataFrame:
    """Repartition by series for fitting, fill date gaps and drop series shorter than ``min_days``."""
    return filter_by_min_length(
        regularize(repartition_for_compute(panel.known(daily_df), *panel.keys), panel),
        panel,
        min_days,
    )


def forecast_holdout(daily_df: DataFrame, panel: Panel, model: Forecaster) -> DataFrame:
    """Fit on the first 80% of each gap-filled series and forecast the last 20%, with prediction intervals."""
    series_df = split_train_test(prepare_forecast_series(daily_df, panel), panel)
    return explode_forecasts(fit_and_forecast(series_df, panel, model), panel).drop(
        "phase"
    )


def fit_whole_series(
    daily_df: DataFrame,
    panel: Panel,
    model: Forecaster,
    horizon: int = HORIZON,
    keep_fit: bool = False,
) -> DataFrame:
    """Run ``fit_and_forecast`` on each full gap-filled series, forecasting ``horizon`` days past its last date."""
    return fit_and_forecast(
        append_future_rows(prepare_forecast_series(daily_df, panel), panel, horizon),
        panel,
        model,
        keep_fit,
    )


def forecast_future(
    daily_df: DataFrame, panel: Panel, model: Forecaster, horizon: int = HORIZON
) -> DataFrame:
    """Fit on each full series and forecast ``horizon`` days past its last date, with prediction intervals."""
    return explode_future_forecasts(
        fit_whole_series(daily_df, panel, model, horizon), panel
    ).drop("model_name")


def explode_future_forecasts(fits_df: DataFrame, panel: Panel) -> DataFrame:
    """Explode ``fit_whole_series`` output to one row per future day."""
    return (
        explode_forecasts(fits_df, panel, "train_end_date")
        .filter("phase = 'future'")
        .selectExpr(
            *panel.keys,
            "model_name",
            f"datediff({panel.date}, train_end_date) AS days_ahead",
            f"{panel.date} AS target_date",
            "predicted",
            "band_low",
            "band_high",
        )
    )


def forecast_saved(
    models_df: DataFrame,
    panel: Panel,
    horizon: int = HORIZON,
    band_percents: Sequence[int] = BAND_PERCENTS,
) -> DataFrame:
    """Forecast past the training period from saved ARIMA and additive models, at each prediction interval level.

    Needs only the series keys and ``SAVED_COLUMNS``, and does not shuffle. Other models and failed fits are skipped.
    """
    predictors = {model.name: model.predict for model in (ARIMA, ADDITIVE)}
    days_ahead = np.arange(1, horizon + 1)

    def generate_forecast_rows(
        model_name: str, parameters: list[tuple], train_end_day: int
    ) -> Iterator[tuple]:
        param_arrays = {key: np.array(param_values) for key, param_values in parameters}
        for percent in band_percents:
            predicted, half_width = predictors[model_name](
                param_arrays, 1.0 * (train_end_day + days_ahead), percent / 100
            )
            bounds = predicted - half_width, predicted + half_width
            yield from zip(
                [percent] * horizon, days_ahead, predicted, *bounds, strict=True
            )

    @F.arrow_udf(
        "array<struct<band_percent int, days_ahead int, predicted double, band_low double, band_high double>>"
    )
    def forecast_udf(
        model_names: pa.Array, parameters: pa.Array, train_end_days: pa.Array
    ) -> pa.Array:
        rows = zip(model_names, parameters, train_end_days, strict=True)
        field_types = {
            "band_percent": pa.int32(),
            "days_ahead": pa.int32(),
            **dict.fromkeys(_PREDICTION_COLUMNS, pa.float64()),
        }
        return pa.array(
            [
                list(generate_forecast_rows(*(scalar.as_py() for scalar in row)))
                for row in rows
            ],
            pa.list_(pa.struct(field_types)),
        )

    valid_models_df = models_df.filter(
        F.col("model_name").isin(*predictors) & F.col("failure").isNull()
    )
    forecasts_expr = forecast_udf(
        "model_name", "parameters", F.unix_date("train_end_date")
    )
    daily_df = valid_models_df.select(
        *panel.keys, *SAVED_COLUMNS, F.inline(forecasts_expr)
    )
    target_date_expr = "date_add(train_end_date, days_ahead) AS target_date"
    return daily_df.selectExpr(
        *panel.keys,
        "model_name",
        "band_percent",
        "days_ahead",
        target_date_expr,
        *_PREDICTION_COLUMNS,
    )


def arima_coefficients(daily_df: DataFrame, panel: Panel) -> DataFrame:
    """Fit a seasonal ARIMA to each full gap-filled series and return its four coefficients and error variance.

    These are conditional least-squares estimates, so a zero-initialized recursion reproduces ``sigma2``.
    """
    train_df = with_columns(
        prepare_forecast_series(daily_df, panel), {"phase": "'train'"}
    )
    coefficient_exprs = [
        f"parameters.coefficients[{index}] AS {name}"
        for index, name in enumerate(arima.COEFFICIENTS)
    ]
    return fit_and_forecast(
        train_df, panel, CONDITIONAL_ARIMA, keep_fit=True
    ).selectExpr(
        *panel.keys,
        "n_train AS n_days",
        *coefficient_exprs,
        "parameters.sigma2[0] AS sigma2",
    )


def backtest(
    series_df: DataFrame, panel: Panel, model: Forecaster, n_folds: int = FOLDS
) -> DataFrame:
    """Refit the model on each of the ``expanding_folds`` and return its error metrics, which are null on ``failure``."""
    fold_panel = panel.split_by("fold")
    folds_df = expanding_folds(series_df, panel, n_folds)
    if model.features:
        # Tree models are slow enough to fit that it is worth a shuffle to spread each series' folds across tasks.
        folds_df = repartition_for_compute(folds_df, *fold_panel.keys)
    metadata_cols = ["train_end_date", "n_train", "failure"]
    forecasts_df = explode_forecasts(
        fit_and_forecast(folds_df, fold_panel, model), fold_panel, *metadata_cols
    )
    return aggregate(
        forecasts_df,
        [*panel.keys, "model_name", "fold", *metadata_cols],
        {"n_test": "count(*)", **error_metrics()},
    )
