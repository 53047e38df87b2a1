"""Station forecasting jobs, using either per-station models or a single network-wide model."""

from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from skyledger.columns import DATE_COL, STATION_COL, TEMPERATURE_COL
from skyledger.functions.sql import with_columns
from skyledger.kernels.boosting import BoostingSettings
from skyledger.operators import ensembles, forecasting, sequences
from skyledger.operators.boosted import fit_boosted, next_day_rows, predict
from skyledger.operators.features import build_supervised_dataset
from skyledger.operators.forecasting import ADDITIVE, ARIMA
from skyledger.operators.frames import union_all
from skyledger.operators.intervals import (
    BAND_COVERAGE,
    pooled_conformal_band,
    with_calibration,
)
from skyledger.panel import STATIONS
from skyledger.runtime import checkpoint, stage
from skyledger.sources.outputs import OutputFolder
from skyledger.sources.tables import read_station_series, read_table

BOOSTED_MODEL = "network_boosted"
# Forecast errors scale with a station's recent variability. The offset keeps the scale nonzero for a stuck sensor.
_VOLATILITY = "1 + rolling_std_30"


class NetworkModel(NamedTuple):
    """The network-wide boosted model (None if there are no training rows) and its train/test split."""

    model: PipelineModel | None
    training: DataFrame
    tests: DataFrame

    def predict(self, rows: DataFrame) -> DataFrame:
        return predict(self.model, rows)

    def test_forecasts(self) -> DataFrame:
        return self.predict(self.tests).selectExpr(
            *STATIONS.row_key, f"{TEMPERATURE_COL} AS actual", "predicted"
        )


def train_or_load_network_model(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings,
    model_dir: str | None = None,
) -> NetworkModel:
    """Train the network-wide boosted model, or load it from ``model_dir`` if given."""
    dataset = stage(
        build_supervised_dataset(read_station_series(spark, data_dir), STATIONS)
    )
    train_df = dataset.filter("phase = 'train'")
    test_df = dataset.filter("phase = 'test'")
    if model_dir:
        return NetworkModel(
            OutputFolder(spark, model_dir).load_model(BOOSTED_MODEL), train_df, test_df
        )
    return NetworkModel(fit_boosted(train_df, STATIONS, settings), train_df, test_df)


def seasonal_arima_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a weekly seasonal ARIMA to each station's full temperature series, and save the coefficients."""
    coefficients = forecasting.arima_coefficients(
        read_table(spark, data_dir, "station_days"), STATIONS
    )
    return OutputFolder(spark, output_dir).save_parameters(
        "station_arima", coefficients
    )


def seasonal_arima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each station's holdout period using a weekly seasonal ARIMA, with a 95% prediction interval."""
    daily_df = read_table(spark, data_dir, "station_days")
    return forecasting.forecast_holdout(daily_df, STATIONS, ARIMA).drop("model_name")


def additive_seasonal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each station's holdout period using the additive model, with an 80% prediction interval.

    The model combines a trend with yearly and weekly seasonality.
    """
    daily_df = read_table(spark, data_dir, "station_days")
    return forecasting.forecast_holdout(daily_df, STATIONS, ADDITIVE).drop("model_name")


def thirty_day_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the 30 days after each station's last observation using an additive model fitted on its full history."""
    return forecasting.forecast_future(
        read_table(spark, data_dir, "station_days"), STATIONS, ADDITIVE
    )


def station_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest the ARIMA and additive models per station on five expanding-window folds, and return the errors."""
    series = STATIONS.known(read_station_series(spark, data_dir))
    fold_metrics = union_all(
        forecasting.backtest(series, STATIONS, model) for model in (ARIMA, ADDITIVE)
    )
    saved_metrics = OutputFolder(spark, output_dir).write_table(
        "station_backtest", fold_metrics
    )
    forecasting.log_fit_failures(saved_metrics)
    return saved_metrics.drop("failure")


def station_boosted_forecast(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Forecast next-day temperatures over the holdout period with a separate boosted tree model per station.

    Covers the same dates as ``boosted_tree_forecast``, so the per-station and network-wide models can be compared.
    """
    series = STATIONS.known(read_station_series(spark, data_dir))
    model = forecasting.make_boosted_forecaster(settings=settings)
    fits = forecasting.fit_and_forecast(
        build_supervised_dataset(series, STATIONS), STATIONS, model
    )
    return forecasting.explode_forecasts(fits, STATIONS).select(
        *STATIONS.row_key, "actual", "predicted"
    )


def boosted_tree_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Train and save the network-wide boosted model, and return its next-day forecasts for the holdout period."""
    network_model = train_or_load_network_model(spark, data_dir, settings)
    OutputFolder(spark, output_dir).save_model(BOOSTED_MODEL, network_model.model)
    return network_model.test_forecasts()


def boosted_quantile_band(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings = BoostingSettings(),
    coverage: float = BAND_COVERAGE,
) -> DataFrame:
    """Return boosted next-day forecasts with conformal prediction intervals at the given ``coverage``.

    The intervals are calibrated on rows held out from the training set.
    """
    dataset = stage(
        with_calibration(
            build_supervised_dataset(read_station_series(spark, data_dir), STATIONS),
            STATIONS,
        )
    )
    model = fit_boosted(dataset.filter("phase = 'train'"), STATIONS, settings)
    forecasts = predict(model, dataset).selectExpr(
        *STATIONS.row_key,
        "phase",
        f"{TEMPERATURE_COL} AS actual",
        "predicted",
        f"{_VOLATILITY} AS volatility",
    )
    # Training rows are needed only if the calibration set is empty, so skip the checkpoint and score them lazily.
    forecasts = checkpoint(forecasts.filter("phase != 'train'")).union(
        forecasts.filter("phase = 'train'")
    )
    return pooled_conformal_band(forecasts, "volatility", coverage).drop(
        "phase", "volatility"
    )


def predict_tomorrow(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """Predict each station's next-day temperature using the boosted model saved under ``model_dir``."""
    next_day_features = next_day_rows(
        read_table(spark, data_dir, "station_days"), STATIONS
    )
    predictions = predict(
        OutputFolder(spark, model_dir).load_model(BOOSTED_MODEL), next_day_features
    )
    return predictions.selectExpr(
        STATION_COL, f"{DATE_COL} AS target_date", "predicted"
    )


def saved_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Return each station's next-day prediction from the boosted model before and after a save/load round trip."""
    output = OutputFolder(spark, output_dir)
    network_model = train_or_load_network_model(spark, data_dir, settings)
    output.save_model(BOOSTED_MODEL, network_model.model)
    reloaded_model = output.load_model(BOOSTED_MODEL)
    predictions = network_model.predict(
        next_day_rows(read_table(spark, data_dir, "station_days"), STATIONS)
    )
    return predict(
        reloaded_model,
        predictions.withColumnRenamed("predicted", "predicted_before_saving"),
    ).selectExpr(
        STATION_COL,
        f"{DATE_COL} AS target_date",
        "predicted",
        "predicted_before_saving",
    )


def sequence_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a network-wide sequence model on 30-day windows, and return its next-day holdout forecasts."""
    windows = sequences.scaled_windows(
        read_table(spark, data_dir, "station_days"), STATIONS
    )
    model = sequences.fit_sequence_model(windows)
    OutputFolder(spark, output_dir).save_model("network_sequence", model)
    return sequences.forecast_from_windows(model, windows, STATIONS)


def station_model_selection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = BoostingSettings(),
    model_dir: str | None = None,
) -> DataFrame:
    """Evaluate three models and three ensembles of them per station, and flag the best of the six."""
    output = OutputFolder(spark, output_dir)
    daily_df = read_table(spark, data_dir, "station_days")
    per_station_forecasts = [
        forecasting.forecast_holdout(daily_df, STATIONS, model)
        for model in (ARIMA, ADDITIVE)
    ]
    network_model = train_or_load_network_model(spark, data_dir, settings, model_dir)
    network_forecasts = with_columns(
        network_model.test_forecasts(), {"model_name": "'boosted'"}
    )
    forecasts = output.write_table(
        "station_forecasts", union_all([*per_station_forecasts, network_forecasts])
    )
    comparison = ensembles.compare_ensembles(
        forecasts.filter("predicted IS NOT NULL"), STATIONS
    )
    return output.write_table("station_model_comparison", comparison)
