"""Diagnostics for input time series and model residuals."""

import logging

from pyspark.sql import DataFrame, SparkSession

from skyledger.columns import TEMPERATURE_COL
from skyledger.operators import diagnostics
from skyledger.operators.evaluation import training_residuals
from skyledger.operators.forecasting import ARIMA, explode_forecasts
from skyledger.panel import FORECASTS, STATIONS, WORLD, Panel
from skyledger.plans.cleaning import load_world_series
from skyledger.plans.global_forecasts import fit_on_training_split
from skyledger.runtime import checkpoint, run_in_parallel, repartition_for_compute
from skyledger.sources.outputs import OutputFolder
from skyledger.sources.tables import read_table

log = logging.getLogger(__name__)

RESIDUAL_LAGS = 30


def _write_world_reports(
    output: OutputFolder, reports: dict[str, tuple[DataFrame, list[str]]]
) -> list[DataFrame]:
    return output.write_reports(
        {
            name: (df.drop(*WORLD.keys), sort_columns)
            for name, (df, sort_columns) in reports.items()
        }
    )


def run_series_checks(world_df: DataFrame, output: OutputFolder) -> DataFrame:
    """Write the unit-root test and correlograms for the global temperature, and return the test result."""
    stationarity_df = diagnostics.explain_unit_root_tests(
        diagnostics.run_unit_root_tests(world_df, WORLD)
    )
    series_df, panel = diagnostics.stack_levels_and_differences(world_df, WORLD)
    reports = {
        "stationarity": (
            stationarity_df.selectExpr(f"'{TEMPERATURE_COL}' AS series_name", "*"),
            ["series_name"],
        ),
        "autocorrelation": (
            diagnostics.autocorrelations(series_df, panel),
            ["series_kind", "lag_no"],
        ),
        "partial_autocorrelation": (
            diagnostics.partial_autocorrelations(series_df, panel),
            ["series_kind", "lag_no"],
        ),
    }
    return _write_world_reports(output, reports)[0]


def run_residual_checks(fits_df: DataFrame, output: OutputFolder) -> None:
    """Write diagnostics for the global ARIMA model's training residuals. The reports are empty if the fit failed."""
    residuals_df, panel = training_residuals(
        explode_forecasts(fits_df.filter(f"model_name = '{ARIMA.name}'"), WORLD), WORLD
    )
    residuals_df = checkpoint(residuals_df)
    if residuals_df.isEmpty():
        log.warning("There is no ARIMA model, so its residual checks are empty")
    reports = {
        "residual_histogram": (
            diagnostics.compute_residual_histograms(residuals_df, panel),
            ["bin_no"],
        ),
        "residual_quantiles": (
            diagnostics.compute_qq_points(residuals_df, panel),
            ["order_no"],
        ),
        "residual_autocorrelation": (
            diagnostics.autocorrelations(residuals_df, panel, RESIDUAL_LAGS),
            ["lag_no"],
        ),
        "residual_ljung_box": (diagnostics.ljung_box(residuals_df, panel), ["lag_no"]),
    }
    _write_world_reports(output, reports)


def series_diagnostics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test the global temperature for stationarity, and write its correlograms and ARIMA residual diagnostics."""
    world_df = load_world_series(spark, data_dir, TEMPERATURE_COL)
    output = OutputFolder(spark, output_dir)
    stationarity_df, _ = run_in_parallel(
        spark,
        lambda: run_series_checks(world_df, output),
        lambda: run_residual_checks(fit_on_training_split(world_df, ARIMA), output),
    )
    return stationarity_df


def _load_station_series(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Panel]:
    return diagnostics.stack_levels_and_differences(
        read_table(spark, data_dir, "station_days"), STATIONS
    )


def _load_training_residuals(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Panel]:
    return training_residuals(
        repartition_for_compute(
            read_table(spark, data_dir, "forecast_log"), "series_id", "model_name"
        ),
        FORECASTS,
    )


def adf_stationarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the augmented Dickey-Fuller test on each station's temperature series."""
    return diagnostics.run_unit_root_tests(
        read_table(spark, data_dir, "station_days"), STATIONS
    )


def autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ACF up to lag 40 for each station's temperature and its first differences."""
    return diagnostics.autocorrelations(*_load_station_series(spark, data_dir))


def partial_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PACF up to lag 40 for each station's temperature and its differences, for model order selection."""
    return diagnostics.partial_autocorrelations(*_load_station_series(spark, data_dir))


def ljung_box_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each logged model's training residuals for autocorrelation and heteroskedasticity."""
    return diagnostics.ljung_box(*_load_training_residuals(spark, data_dir))


def residual_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ACF up to lag 30 for each logged model's training residuals, to find lags it fails to capture."""
    return diagnostics.autocorrelations(
        *_load_training_residuals(spark, data_dir), RESIDUAL_LAGS
    )


def residual_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 40-bin histogram and fitted normal density for each logged model's training residuals."""
    return diagnostics.compute_residual_histograms(
        *_load_training_residuals(spark, data_dir)
    )


def residual_qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normal Q-Q plot points for each logged model's training residuals."""
    return diagnostics.compute_qq_points(*_load_training_residuals(spark, data_dir))
