"""Pipeline that builds daily series, features, anomalies and forecasts for each place from raw observations.

Places are keyed by ``location_name``. Observations are aggregated to daily means before grouping by place to avoid data
skew: even a city with a third of all observations has at most one row per day.
"""

from pyspark.sql import DataFrame, SparkSession

from skyledger.columns import DATE_COL, EPSILON, LOCATION_COL, MEASURES, TEMPERATURE_COL
from skyledger.functions.sql import aggregate
from skyledger.operators import anomalies, forecasting
from skyledger.operators.features import build_feature_table
from skyledger.operators.frames import union_all
from skyledger.panel import PLACES
from skyledger.plans.cleaning import load_clean_columns
from skyledger.runtime import (
    run_in_parallel,
    releasing_stages,
    repartition_for_compute,
    stage,
)
from skyledger.sources.outputs import OutputFolder


def _write_anomaly_flags(daily_df: DataFrame, output: OutputFolder) -> DataFrame:
    anomaly_flags = output.write_table(
        "place_anomaly_verdicts", anomalies.vote(daily_df, PLACES, name_failures=True)
    )
    forecasting.log_fit_failures(
        anomaly_flags.selectExpr(
            LOCATION_COL, "'anomaly vote' AS model_name", "failure"
        ).distinct()
    )
    output.write_table(
        "place_anomaly_events", anomaly_flags.filter("anomaly").drop("failure")
    )
    return anomaly_flags


def _write_outlooks(daily_df: DataFrame, output: OutputFolder) -> DataFrame:
    fits = stage(forecasting.fit_whole_series(daily_df, PLACES, forecasting.ADDITIVE))
    forecasting.log_fit_failures(fits)
    return output.write_table(
        "place_outlooks", forecasting.explode_future_forecasts(fits, PLACES)
    )


def place_weather_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each place's daily series with anomaly flags, plus a 30-day forecast if it spans at least 60 days."""
    output = OutputFolder(spark, output_dir)
    mean_exprs = {name: f"avg({name})" for name in MEASURES}
    with releasing_stages(spark):
        clean_df = load_clean_columns(spark, data_dir, *PLACES.row_key, *MEASURES)
        daily_df = aggregate(
            clean_df, PLACES.row_key, {"n_reports": "count(*)", **mean_exprs}
        )
        daily_df = output.write_table("place_daily_means", daily_df)
        features = build_feature_table(
            repartition_for_compute(daily_df.drop("n_reports"), LOCATION_COL),
            PLACES,
            rain_margin=EPSILON,
        )
        anomaly_flags, forecasts, _ = run_in_parallel(
            spark,
            lambda: _write_anomaly_flags(daily_df, output),
            lambda: _write_outlooks(daily_df, output),
            lambda: output.write_table("place_features", features),
        )
    flag_columns = [*anomalies.DETECTORS, "anomaly", "anomaly_type"]
    observed = anomaly_flags.join(
        daily_df.select(*PLACES.row_key, "n_reports"), list(PLACES.row_key)
    )
    observed = observed.selectExpr(
        *PLACES.row_key,
        "'observed' AS row_kind",
        "n_reports",
        TEMPERATURE_COL,
        *flag_columns,
    )
    forecast_exprs = [
        LOCATION_COL,
        f"target_date AS {DATE_COL}",
        "'outlook' AS row_kind",
        "predicted",
        "band_low",
        "band_high",
    ]
    return union_all([observed, forecasts.selectExpr(*forecast_exprs)])
