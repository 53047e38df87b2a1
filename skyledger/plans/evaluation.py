"""Error metrics, ensembles and prediction intervals for forecasts logged by deployed models."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.sql import with_columns
from skyledger.operators import band_calibration, ensembles, evaluation, intervals
from skyledger.panel import FORECASTS, Panel
from skyledger.sources.outputs import OutputFolder
from skyledger.sources.tables import read_table

_MODEL_PANEL = FORECASTS.split_by("model_name")


def _load_test_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.filter_scorable(read_table(spark, data_dir, "forecast_log"))


def run_ensembles(
    forecasts_df: DataFrame, panel: Panel, output: OutputFolder
) -> DataFrame:
    """Write and return the comparison of models and ensembles, sorted by RMSE within each series."""
    comparison_df = ensembles.compare_ensembles(forecasts_df, panel)
    sort_columns = [*panel.keys, "rmse", "model_name"]
    return output.write_report(
        "ensemble_comparison", comparison_df, sort_columns, evaluation.ERROR_DECIMALS
    )


def ensemble_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare error metrics for each series' models and their three ensembles, and flag the best."""
    return run_ensembles(
        _load_test_forecasts(spark, data_dir),
        FORECASTS,
        OutputFolder(spark, output_dir),
    )


def ensemble_averages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute simple and inverse-RMSE weighted forecast averages per series and day, and save the weights."""
    forecasts_df = _load_test_forecasts(spark, data_dir)
    OutputFolder(spark, output_dir).save_parameters(
        "ensemble_weights", ensembles.compute_model_weights(forecasts_df, FORECASTS)
    )
    return ensembles.align_forecasts(forecasts_df, FORECASTS).drop("members", "in_fit")


def ensemble_stacking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stack each series' models with a ridge regression fitted on the first half of its days, and save the fit."""
    aligned_df = ensembles.align_forecasts(
        _load_test_forecasts(spark, data_dir), FORECASTS
    )
    parameters_df = OutputFolder(spark, output_dir).save_parameters(
        "stacking", ensembles.fit_stacking(aligned_df, FORECASTS)
    )
    return ensembles.add_stacked_prediction(
        aligned_df, parameters_df, FORECASTS
    ).select(*FORECASTS.row_key, "in_fit", "actual", "stacked")


def forecast_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE and MAPE per series and model, ranked by RMSE within each series."""
    return evaluation.rank_by_rmse(
        evaluation.compute_model_errors(
            _load_test_forecasts(spark, data_dir), FORECASTS
        ),
        FORECASTS,
    )


def best_model_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each series' best model significantly outperforms each of the others."""
    return evaluation.compare_with_best(
        _load_test_forecasts(spark, data_dir), FORECASTS
    )


def recent_forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's latest 90 held-out forecasts with the actual values."""
    return evaluation.get_latest_forecasts(
        _load_test_forecasts(spark, data_dir), FORECASTS
    )


def residual_sigma_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecast's prediction interval from the standard deviation of its model's training residuals."""
    bands_df = intervals.sigma_band(
        read_table(spark, data_dir, "forecast_log"), FORECASTS
    )
    return bands_df.select(
        "series_id",
        "model_name",
        "target_date",
        "predicted",
        "sigma",
        "band_low",
        "band_high",
    )


def interval_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean width and empirical coverage of each model's logged prediction intervals."""
    return intervals.band_quality(
        read_table(spark, data_dir, "forecast_log"),
        FORECASTS,
        "lower_bound",
        "upper_bound",
    )


def _recalibrate_forecast_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalibrate prediction intervals, treating point-only forecasts as zero-width and swapping inverted bounds."""
    bound_exprs = {
        "band_low": "IF(has_band, least(lower_bound, upper_bound), predicted)",
        "band_high": "IF(has_band, greatest(lower_bound, upper_bound), predicted)",
    }
    test_df = read_table(spark, data_dir, "forecast_log").filter("phase = 'test'")
    bands_df = with_columns(
        test_df,
        {"has_band": "lower_bound IS NOT NULL AND upper_bound IS NOT NULL"},
        bound_exprs,
    )
    # Point and interval errors aren't comparable, so calibrate them separately when a model logs both.
    partitioned_df = bands_df.filter("band_low IS NOT NULL").repartition(
        *_MODEL_PANEL.keys
    )
    return band_calibration.recalibrate(
        partitioned_df, _MODEL_PANEL.split_by("has_band")
    )


def recalibrated_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate an 80% interval for each logged point or interval forecast using its model's previous 60 forecasts."""
    calibration_columns = [
        "has_band",
        "n_earlier",
        "margin",
        "calibrated_low",
        "calibrated_high",
    ]
    return _recalibrate_forecast_bands(spark, data_dir).select(
        *_MODEL_PANEL.row_key, "actual", *calibration_columns
    )


def band_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each model's 'logged' and 'recalibrated' ``band`` for 80% coverage and independence of violations.

    Both are evaluated from the first date with a recalibrated interval. Models that log no intervals have only a
    'recalibrated' result.
    """
    unpivot_expr = """stack(2, 'logged', IF(has_band, band_low, NULL), band_high,
        'recalibrated', calibrated_low, calibrated_high) AS (band, band_low, band_high)"""
    bands_df = (
        _recalibrate_forecast_bands(spark, data_dir)
        .filter("margin IS NOT NULL")
        .selectExpr(*_MODEL_PANEL.row_key, "actual", unpivot_expr)
    )
    return band_calibration.judge_coverage(bands_df, _MODEL_PANEL.split_by("band"))
