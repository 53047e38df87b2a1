"""Exploratory analysis jobs that produce chart data: distributions, correlations, trends and decompositions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyledger.columns import (
    AIR_MEASURES,
    COUNTRY_COL,
    DATE_COL,
    MEASURES,
    POSITION_COLUMNS,
    TEMPERATURE_COL,
    TIME_COL,
    WEATHER_MEASURES,
)
from skyledger.operators import correlation, decomposition, profiles, trends
from skyledger.operators.features import add_rolling_band
from skyledger.operators.regional import country_temperatures, rank_warmest_countries
from skyledger.operators.sampling import deterministic_sample
from skyledger.operators.series import group_means
from skyledger.panel import STATIONS, WORLD
from skyledger.plans.cleaning import (
    to_world_series,
    load_clean_columns,
    load_world_series,
)
from skyledger.runtime import checkpoint, run_in_parallel
from skyledger.sources.outputs import OutputFolder
from skyledger.sources.tables import read_station_series, read_table

SCATTER_POINTS = 2000
# Weather and pollutant columns used in the air quality correlations.
ENVIRONMENT_MEASURES = (
    TEMPERATURE_COL,
    "humidity",
    "wind_kph",
    "pressure_mb",
    *AIR_MEASURES,
)
_SCATTER_COLUMNS = (*POSITION_COLUMNS, TIME_COL, TEMPERATURE_COL, *AIR_MEASURES)


def run_air_quality_sample(clean_df: DataFrame, output: OutputFolder) -> DataFrame:
    """Write a deterministic sample of cleaned observations and return its pollutant-temperature correlations."""
    eligible_df = clean_df.select(*_SCATTER_COLUMNS).dropna(
        subset=[TEMPERATURE_COL, *AIR_MEASURES]
    )
    sample_df = output.write_report(
        "air_quality_sample",
        deterministic_sample(eligible_df, SCATTER_POINTS, _SCATTER_COLUMNS),
    )
    correlations = correlation.correlate_pairs(
        sample_df, [(name, TEMPERATURE_COL) for name in AIR_MEASURES]
    )
    return correlations.selectExpr(
        "measure_a AS measure_name", "n_pairs AS n_sampled", "r"
    )


def run_exploration(
    clean_df: DataFrame, world_df: DataFrame, output: OutputFolder
) -> DataFrame:
    """Write the overview reports and return the global temperature series with its rolling statistics and trend."""
    reports = {
        "daily_histograms": (
            lambda: profiles.histograms(world_df, WEATHER_MEASURES),
            ["measure_name", "bin_no"],
        ),
        "daily_densities": (
            lambda: profiles.density_curves(world_df, WEATHER_MEASURES),
            ["measure_name", "point_no"],
        ),
        "daily_correlations": (
            lambda: correlation.pairwise_correlations(world_df, WEATHER_MEASURES),
            ["measure_a", "measure_b"],
        ),
        "weekly_decomposition": (
            lambda: decomposition.decompose_robust_stl(world_df, WORLD),
            [DATE_COL],
        ),
        "long_term_trend": (lambda: trends.long_term_trends(world_df, WORLD), []),
        "monthly_boxes": (
            lambda: profiles.monthly_boxplot_stats(world_df, WORLD),
            ["month"],
        ),
        "air_quality_sample_correlation": (
            lambda: run_air_quality_sample(clean_df, output),
            ["measure_name"],
        ),
        "warmest_countries": (
            lambda: rank_warmest_countries(country_temperatures(clean_df)),
            ["warmth_rank"],
        ),
    }

    def write_report(name: str) -> None:
        build_report, order_by = reports[name]
        output.write_report(name, build_report().drop(*WORLD.keys), order_by)

    run_in_parallel(output.spark, *(partial(write_report, name) for name in reports))
    rolling_df = add_rolling_band(WORLD.known(world_df), WORLD).drop(
        "band_low", "band_high"
    )
    return trends.add_trend_line(rolling_df, WORLD).drop(*WORLD.keys)


def run_yearly_trend(world_df: DataFrame, output: OutputFolder) -> DataFrame:
    """Write and return the mean of each year's global daily temperatures."""
    yearly_means = trends.annual_means(
        world_df, [], DATE_COL, TEMPERATURE_COL
    ).selectExpr("year", f"annual_mean AS mean_{TEMPERATURE_COL}")
    return output.write_report(
        "yearly_temperature_trend", yearly_means, order_by=["year"]
    )


def run_environment(world_df: DataFrame, output: OutputFolder) -> DataFrame:
    """Write the square correlation matrix of global daily air quality and weather, and return it in long format."""
    matrix = checkpoint(
        correlation.complete_case_matrix(world_df, ENVIRONMENT_MEASURES)
    )
    output.write_report(
        "air_quality_weather_correlation",
        correlation.pivot_to_square(matrix, ENVIRONMENT_MEASURES),
    )
    return matrix


def global_exploration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the overview reports from raw data and return global temperatures with rolling statistics and trend."""
    clean_df = load_clean_columns(
        spark, data_dir, COUNTRY_COL, *POSITION_COLUMNS, TIME_COL, DATE_COL, *MEASURES
    )
    world_df = to_world_series(group_means(clean_df, [DATE_COL], WEATHER_MEASURES))
    return run_exploration(clean_df, world_df, OutputFolder(spark, output_dir))


def yearly_temperature_trend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the global mean temperature per year, weighting each day equally."""
    return run_yearly_trend(
        load_world_series(spark, data_dir, TEMPERATURE_COL),
        OutputFolder(spark, output_dir),
    )


def air_quality_weather_correlation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the correlation matrix of global daily air quality and weather measures."""
    return run_environment(
        load_world_series(spark, data_dir, *ENVIRONMENT_MEASURES),
        OutputFolder(spark, output_dir),
    )


def air_quality_sample_correlation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Correlate each pollutant with temperature in the sample of cleaned observations used for scatter plots."""
    return run_air_quality_sample(
        load_clean_columns(spark, data_dir, *_SCATTER_COLUMNS),
        OutputFolder(spark, output_dir),
    )


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each raw weather measure."""
    return profiles.describe(
        read_table(spark, data_dir, "observations"), WEATHER_MEASURES
    )


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and outlier fences of all raw measures in as few passes as the error tolerance allows."""
    return profiles.estimate_fences(
        read_table(spark, data_dir, "observations"), MEASURES
    )


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 50-bin density histograms of the raw weather measures."""
    return profiles.histograms(
        read_table(spark, data_dir, "observations"), WEATHER_MEASURES
    )


def measure_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate smooth density curves of the daily weather measures across all stations."""
    return profiles.density_curves(
        read_table(spark, data_dir, "station_days"), WEATHER_MEASURES
    )


def measure_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the raw weather measures."""
    return correlation.pairwise_correlations(
        read_table(spark, data_dir, "observations"), WEATHER_MEASURES
    )


def rolling_temperature_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's 30-day rolling mean temperature with a band of one standard deviation."""
    station_days = read_station_series(spark, data_dir).select(
        *STATIONS.row_key, TEMPERATURE_COL
    )
    return add_rolling_band(station_days, STATIONS).drop(TEMPERATURE_COL)


def monthly_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of each station's temperatures by calendar month."""
    return profiles.monthly_boxplot_stats(
        read_table(spark, data_dir, "station_days"), STATIONS
    )


def classical_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each station's temperature into a moving-average trend, fixed weekly seasonality and a remainder."""
    return decomposition.decompose_classical(
        read_station_series(spark, data_dir), STATIONS
    )


def robust_stl_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each station's temperature into trend, time-varying weekly seasonality and remainder with robust STL."""
    return decomposition.decompose_robust_stl(
        read_table(spark, data_dir, "station_days"), STATIONS
    )


def station_temperature_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's long-term temperature trend in degrees per year, with its R squared and p-value."""
    return trends.long_term_trends(
        read_table(spark, data_dir, "station_days"), STATIONS
    )


def air_quality_temperature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each station's pollutants by correlation with temperature, from most negative to most positive."""
    complete_cases = read_table(spark, data_dir, "station_days").dropna(
        subset=list(ENVIRONMENT_MEASURES)
    )
    return correlation.rank_by_correlation(complete_cases, STATIONS, AIR_MEASURES)
