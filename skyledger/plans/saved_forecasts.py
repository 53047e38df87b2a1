"""Jobs that fit and save per-station models for later inference and evaluation without the training data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skyledger.columns import DATE_COL, STATION_COL, TEMPERATURE_COL
from skyledger.functions.sql import aggregate
from skyledger.functions.stats import error_metrics
from skyledger.operators import forecasting, updates
from skyledger.operators.forecasting import (
    BAND_PERCENTS,
    CONDITIONAL_ARIMA,
    HORIZON,
    SAVED_COLUMNS,
)
from skyledger.operators.frames import union_all
from skyledger.operators.order_search import OrderGrid, search_orders
from skyledger.panel import STATIONS, WORLD
from skyledger.runtime import stage
from skyledger.sources.outputs import OutputFolder
from skyledger.sources.tables import read_table

STATION_MODELS = "station_forecasters"
GLOBAL_MODELS = "global_forecasters"

_PANELS_BY_MODEL_SET = {STATION_MODELS: STATIONS, GLOBAL_MODELS: WORLD}
_NATIVE_BAND_FILTER = "band_percent = IF(model_name = 'arima', 95, 80)"


def save_station_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    yearly: bool = True,
    weekly: bool = True,
) -> DataFrame:
    """Fit an ARIMA and an additive model with the chosen seasonalities per station, and overwrite the saved models.

    Returns the 30-day forecasts produced by the models before serialization.
    """
    daily_df = read_table(spark, data_dir, "station_days")
    models = [CONDITIONAL_ARIMA]
    models.append(forecasting.make_additive_forecaster(yearly, weekly))
    fits = stage(
        union_all(
            forecasting.fit_whole_series(daily_df, STATIONS, model, keep_fit=True)
            for model in models
        )
    )
    saved_models = OutputFolder(spark, output_dir).save_parameters(
        STATION_MODELS, fits.select(STATION_COL, *SAVED_COLUMNS)
    )
    forecasting.log_fit_failures(saved_models)
    return forecasting.explode_future_forecasts(fits, STATIONS)


def forecast_from_saved_models(
    spark: SparkSession,
    model_dir: str,
    horizon: int = HORIZON,
    band_percents: Sequence[int] = BAND_PERCENTS,
    models: str = STATION_MODELS,
) -> DataFrame:
    """Return forecasts with prediction intervals from the models saved under ``model_dir``.

    Uses the per-station models by default. Pass ``models=GLOBAL_MODELS`` to use the suite's global models.
    """
    saved_models = OutputFolder(spark, model_dir).load_parameters(models)
    return forecasting.forecast_saved(
        saved_models, _PANELS_BY_MODEL_SET[models], horizon, band_percents
    )


def saved_series_forecasts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    yearly: bool = True,
    weekly: bool = True,
) -> DataFrame:
    """Fit, save and reload both models per station, then forecast 30 days with 80% and 95% prediction intervals.

    The predictions made before saving are included for comparison.
    """
    model_dir = OutputFolder(spark, output_dir).path
    join_keys = [STATION_COL, "model_name", "days_ahead"]
    original_forecasts = save_station_models(spark, data_dir, model_dir, yearly, weekly)
    reloaded_forecasts = forecast_from_saved_models(spark, model_dir)
    comparison = reloaded_forecasts.join(
        original_forecasts.selectExpr(
            *join_keys, "predicted AS predicted_before_saving"
        ),
        join_keys,
    )
    return comparison.select(*reloaded_forecasts.columns, "predicted_before_saving")


def outlook_verification(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the saved models against later station updates by lead time, alongside a persistence baseline."""
    output = OutputFolder(spark, output_dir)
    save_station_models(spark, data_dir, output.path)
    messages = read_table(spark, data_dir, "station_updates").select(
        *STATIONS.row_key, TEMPERATURE_COL, *updates.VERSION_FIELDS
    )
    actuals = STATIONS.known(updates.get_latest_records(messages, STATIONS)).toDF(
        STATION_COL, "target_date", "actual"
    )
    history = STATIONS.known(read_table(spark, data_dir, "station_days"))
    last_values = aggregate(
        history, [STATION_COL], {"last_value": f"max_by({TEMPERATURE_COL}, {DATE_COL})"}
    )
    forecasts = forecast_from_saved_models(spark, output.path).filter(
        _NATIVE_BAND_FILTER
    )
    evaluation_df = forecasts.join(actuals, [STATION_COL, "target_date"]).join(
        last_values, STATION_COL
    )

    metric_exprs = {
        **error_metrics(),
        "coverage": "avg(int(actual >= band_low AND actual <= band_high))",
        "persistence_rmse": error_metrics(predicted="last_value")["rmse"],
    }
    group_keys = ["model_name", "days_ahead"]
    metrics = aggregate(
        output.write_table("verified_outlooks", evaluation_df),
        group_keys,
        {"n_forecasts": "count(*)", **metric_exprs},
    )
    return output.write_report(
        "outlook_verification", metrics, group_keys, dict.fromkeys(metric_exprs, 4)
    )


def arima_order_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: OrderGrid = OrderGrid(),
) -> DataFrame:
    """Grid-search seasonal ARIMA orders per station and return all fits. The lowest-AIC fit is flagged and saved."""
    output = OutputFolder(spark, output_dir)
    fits = output.write_table(
        "arima_forms",
        search_orders(read_table(spark, data_dir, "station_days"), STATIONS, grid),
    )
    forecasting.log_fit_failures(fits.selectExpr("'arima' AS model_name", "failure"))
    output.save_parameters(
        "station_arima_forms", fits.filter("is_best").drop("failure", "is_best")
    )
    return fits.drop("failure")
