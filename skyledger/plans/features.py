"""Feature tables and model inputs, for every station and for the global series."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.columns import (
    EPSILON,
    MEASURES,
    STATION_COL,
    TEMPERATURE_COL,
    WEATHER_MEASURES,
)
from skyledger.operators import features
from skyledger.operators.scaling import fit_scaler, scaler_table, standardize
from skyledger.operators.sequences import scaled_windows, scaling_ranges
from skyledger.operators.series import describe_folds
from skyledger.panel import STATIONS, WORLD
from skyledger.plans.cleaning import load_world_series
from skyledger.runtime import run_in_parallel
from skyledger.sources.literals import create_local_dataframe
from skyledger.sources.outputs import OutputFolder
from skyledger.sources.tables import read_station_series, read_table

_READINGS = (*MEASURES, "wind_degree")
_NON_TEMPERATURE_READINGS = tuple(name for name in _READINGS if name != TEMPERATURE_COL)


def build_global_features(world_df: DataFrame) -> DataFrame:
    """Build the feature table for the global daily series."""
    return features.build_feature_table(world_df, WORLD, rain_margin=EPSILON).drop(
        *WORLD.keys
    )


def global_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw observations to global daily means and add all features, excluding the warm-up period."""
    return build_global_features(load_world_series(spark, data_dir, *MEASURES))


def station_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the station feature table, excluding the warm-up period, and the list of its numeric feature columns."""
    output = OutputFolder(spark, output_dir)
    features_df = features.build_feature_table(
        read_station_series(spark, data_dir), STATIONS
    ).drop(*_NON_TEMPERATURE_READINGS)
    feature_name_rows = [
        (name,)
        for name in features.get_feature_columns(
            features_df, exclude=(STATION_COL, "year")
        )
    ]
    saved_df, _ = run_in_parallel(
        spark,
        lambda: output.write_table("station_features", features_df),
        lambda: output.write_report(
            "feature_columns",
            create_local_dataframe(spark, feature_name_rows, "name string"),
            order_by=["name"],
        ),
    )
    return saved_df


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute date parts, season and cyclical encodings for every station day."""
    return features.add_calendar_features(
        read_table(spark, data_dir, "station_days"), STATIONS
    ).drop(*_READINGS)


def lag_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station day's temperature with lags and rolling statistics over the preceding days."""
    return features.add_lag_and_rolling_features(
        read_station_series(spark, data_dir), STATIONS
    ).drop(*_NON_TEMPERATURE_READINGS)


def rolling_means_many_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing means of all weather measures over 7, 14 and 30 rows for every station day."""
    station_days = read_station_series(spark, data_dir)
    return features.add_trailing_means(station_days, STATIONS, WEATHER_MEASURES).drop(
        *_READINGS
    )


def derived_weather_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deltas, dew point, heat index, wind components and a rain flag for every station day."""
    return features.add_physical_features(
        read_station_series(spark, data_dir), STATIONS
    ).drop(*_READINGS)


def monthly_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily temperature anomalies relative to each station's calendar-month mean and overall mean."""
    return features.add_climatology(
        read_station_series(spark, data_dir), STATIONS
    ).drop(*_READINGS)


def standard_scaling(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize the weather measures across all stations and save the scaler for use on new data."""
    station_days = read_table(spark, data_dir, "station_days").select(
        *STATIONS.row_key, *WEATHER_MEASURES
    )
    scaler = fit_scaler(station_days, WEATHER_MEASURES)
    OutputFolder(spark, output_dir).save_parameters(
        "station_scaler", scaler_table(spark, scaler)
    )
    return standardize(station_days, scaler)


def sequence_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build scaled 30-day input windows with next-day targets, saving each station's ranges for inverse scaling."""
    station_days = read_table(spark, data_dir, "station_days")
    OutputFolder(spark, output_dir).save_parameters(
        "sequence_ranges", scaling_ranges(station_days, STATIONS)
    )
    return scaled_windows(station_days, STATIONS).select(
        *STATIONS.row_key, "phase", "inputs", "target"
    )


def backtest_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train and test boundaries of five expanding-window folds per station."""
    return describe_folds(
        STATIONS.known(read_station_series(spark, data_dir)), STATIONS
    )
