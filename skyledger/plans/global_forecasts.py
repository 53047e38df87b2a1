"""Global daily temperature forecasting: a five-model suite, backtesting and prediction intervals."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.columns import CORE_MEASURES, DATE_COL, TEMPERATURE_COL
from skyledger.functions.sql import aggregate
from skyledger.functions.stats import error_metrics
from skyledger.kernels import additive, arima
from skyledger.kernels.boosting import BoostingSettings
from skyledger.operators import forecasting, intervals, sequences
from skyledger.operators.evaluation import ERROR_DECIMALS
from skyledger.operators.features import build_supervised_dataset
from skyledger.operators.forecasting import (
    ADDITIVE,
    ARIMA,
    Forecaster,
    fit_and_forecast,
    explode_forecasts,
)
from skyledger.operators.frames import union_all
from skyledger.operators.series import split_train_test, regularize
from skyledger.panel import WORLD
from skyledger.plans.cleaning import load_world_series
from skyledger.runtime import checkpoint, run_in_parallel
from skyledger.sources.literals import create_local_dataframe
from skyledger.sources.outputs import OutputFolder

log = logging.getLogger(__name__)

BOOSTED = forecasting.make_boosted_forecaster()
BOOSTED_LARGE_LEAF = forecasting.make_boosted_forecaster(
    "boosted_large_leaf", BoostingSettings(min_leaf_rows=20)
)
_SERIES_MODELS = (ARIMA, ADDITIVE, BOOSTED, BOOSTED_LARGE_LEAF)
_SEQUENCE_MODEL_NAME = "sequence"
_NOMINAL_COVERAGE = (
    (ARIMA.name, arima.COVERAGE),
    (ADDITIVE.name, additive.COVERAGE),
    (BOOSTED.name, intervals.BAND_COVERAGE),
)


class ModelSuiteResult(NamedTuple):
    """Model suite outputs for downstream jobs: error metrics per model, test forecasts and per-series fits."""

    metrics: DataFrame
    forecasts: DataFrame
    fits: DataFrame


def fit_on_training_split(world_df: DataFrame, model: Forecaster) -> DataFrame:
    """Fit a model on the first 80% of the series, the same training split the model suite uses."""
    series = (
        build_supervised_dataset(world_df, WORLD)
        if model.features
        else split_train_test(regularize(world_df, WORLD), WORLD)
    )
    return fit_and_forecast(series, WORLD, model, keep_fit=True)


def _fit_series_models(world_df: DataFrame, output: OutputFolder) -> DataFrame:
    fits = output.save_parameters(
        "global_forecasters",
        union_all(fit_on_training_split(world_df, model) for model in _SERIES_MODELS),
    )
    forecasting.log_fit_failures(fits)
    return fits


def _forecast_sequences(world_df: DataFrame, output: OutputFolder) -> DataFrame:
    """Fit and save the sequence model and return its test forecasts. Predictions are null if fitting fails."""
    windows = checkpoint(sequences.scaled_windows(world_df, WORLD))
    model = None
    try:
        model = sequences.fit_sequence_model(windows)
    except Exception:
        log.exception("Fitting the sequence model failed")
    output.save_model("global_sequence", model)
    if not model:
        log.warning("There is no sequence model")
    forecasts = sequences.forecast_from_windows(model, windows, WORLD)
    test_df = (
        build_supervised_dataset(world_df, WORLD)
        .filter("phase = 'test'")
        .join(forecasts, list(WORLD.row_key), "left")
    )
    return test_df.selectExpr(
        *WORLD.row_key,
        f"'{_SEQUENCE_MODEL_NAME}' AS model_name",
        f"{TEMPERATURE_COL} AS actual",
        "predicted",
    )


def run_model_suite(world_df: DataFrame, output: OutputFolder) -> ModelSuiteResult:
    """Fit and save the five models, and write their test forecasts and error metrics."""
    fits, sequence_forecasts = run_in_parallel(
        output.spark,
        lambda: _fit_series_models(world_df, output),
        lambda: _forecast_sequences(world_df, output),
    )
    series_forecasts = (
        explode_forecasts(fits, WORLD)
        .filter("phase = 'test'")
        .select(*sequence_forecasts.columns)
    )
    forecasts = output.write_report(
        "test_forecasts",
        series_forecasts.union(sequence_forecasts),
        ["model_name", DATE_COL],
    )

    metric_exprs = {
        "n_test": "count(*)",
        "first_test_date": f"min({DATE_COL})",
        **error_metrics(),
    }
    model_names = [*(model.name for model in _SERIES_MODELS), _SEQUENCE_MODEL_NAME]
    models_df = create_local_dataframe(
        output.spark, [(name,) for name in model_names], "model_name string"
    )
    metrics = models_df.join(
        aggregate(forecasts, ["model_name"], metric_exprs), "model_name", "left"
    ).fillna({"n_test": 0})
    order_by = [F.asc_nulls_last("rmse"), "model_name"]
    return ModelSuiteResult(
        output.write_report("model_metrics", metrics, order_by, ERROR_DECIMALS),
        forecasts,
        fits,
    )


def run_backtest(world_df: DataFrame, output: OutputFolder) -> DataFrame:
    """Write and return the error metrics of three models on five expanding-window folds."""
    series = WORLD.known(world_df)
    inputs_by_model = {
        ARIMA: series,
        ADDITIVE: series,
        BOOSTED: build_supervised_dataset(world_df, WORLD).drop("phase"),
    }
    fold_metrics = union_all(
        forecasting.backtest(df, WORLD, model) for model, df in inputs_by_model.items()
    )
    saved_df = output.write_report(
        "backtest_folds",
        fold_metrics.drop(*WORLD.keys),
        ["model_name", "fold"],
        ERROR_DECIMALS,
    )
    forecasting.log_fit_failures(saved_df)
    return saved_df.drop("failure")


def _forecast_with_intervals(world_df: DataFrame) -> DataFrame:
    """Return test forecasts with prediction intervals: native for ARIMA and additive, conformal for boosted."""
    series = split_train_test(WORLD.known(world_df), WORLD)
    calibration_split_df = intervals.with_calibration(
        build_supervised_dataset(world_df, WORLD), WORLD
    )
    inputs_by_model = {ARIMA: series, ADDITIVE: series, BOOSTED: calibration_split_df}
    fits = checkpoint(
        union_all(
            fit_and_forecast(df, WORLD, model, keep_fit=True)
            for model, df in inputs_by_model.items()
        )
    )
    forecasting.log_fit_failures(fits)

    needs_conformal = f"model_name = '{BOOSTED.name}' AND failure IS NULL"
    native_intervals = explode_forecasts(
        fits.filter(f"NOT ({needs_conformal})"), WORLD
    ).filter("phase = 'test'")
    conformal_intervals = intervals.conformal_band(
        explode_forecasts(fits.filter(needs_conformal), WORLD), WORLD
    )
    return native_intervals.unionByName(conformal_intervals).drop(*WORLD.keys, "phase")


def run_intervals(world_df: DataFrame, output: OutputFolder) -> DataFrame:
    """Write three models' test forecasts with prediction intervals, then write and return the mean interval widths."""
    intervals_df = output.write_report(
        "prediction_bands", _forecast_with_intervals(world_df), ["model_name", DATE_COL]
    )
    summary_exprs = {
        "n_test_points": "count(*)",
        "mean_interval_width": "avg(band_high - band_low)",
    }
    models_df = create_local_dataframe(
        output.spark, _NOMINAL_COVERAGE, "model_name string, nominal_coverage double"
    )
    summary = models_df.join(
        aggregate(intervals_df, ["model_name"], summary_exprs), "model_name", "left"
    ).fillna({"n_test_points": 0})
    return output.write_report(
        "prediction_band_summary", summary, ["model_name"], {"mean_interval_width": 4}
    )


def forecast_model_suite(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return holdout metrics for five global daily temperature models. A failed model has a row with null metrics."""
    return run_model_suite(
        load_world_series(spark, data_dir, *CORE_MEASURES),
        OutputFolder(spark, output_dir),
    ).metrics


def walk_forward_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refit three models on five expanding windows of the global series, scoring each fit on the following period."""
    return run_backtest(
        load_world_series(spark, data_dir, TEMPERATURE_COL),
        OutputFolder(spark, output_dir),
    )


def prediction_interval_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the mean prediction interval width of three global forecasting models."""
    return run_intervals(
        load_world_series(spark, data_dir, TEMPERATURE_COL),
        OutputFolder(spark, output_dir),
    )
