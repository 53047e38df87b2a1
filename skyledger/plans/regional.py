"""Jobs that compute climate statistics and warming trends by location and by country."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.columns import (
    AUXILIARY_READINGS,
    COUNTRY_COL,
    DATE_COL,
    MEASURES,
    POSITION_COLUMNS,
    TEMPERATURE_COL,
)
from skyledger.operators import regional
from skyledger.operators.cleaning import clip_to_bounds, collect_bounds
from skyledger.operators.frames import replace_nan_with_null
from skyledger.operators.series import group_means
from skyledger.plans.cleaning import load_clean_columns
from skyledger.runtime import checkpoint
from skyledger.sources.outputs import OutputFolder
from skyledger.sources.tables import read_table

log = logging.getLogger(__name__)

_READINGS = (*MEASURES, *AUXILIARY_READINGS)


def compute_location_means(clean_df: DataFrame) -> DataFrame:
    """Compute the mean of each reading per location."""
    return group_means(clean_df, POSITION_COLUMNS, _READINGS)


def run_regional_stats(clean_df: DataFrame, output: OutputFolder) -> DataFrame:
    """Write and return per-country temperature statistics. The report is sorted by descending mean."""
    country_stats = regional.with_marker_size(
        checkpoint(regional.country_temperatures(clean_df))
    )
    return output.write_report(
        "regional_temperature_stats", country_stats, [F.desc("mean_temp"), COUNTRY_COL]
    )


def run_warming_rates(clean_df: DataFrame, output: OutputFolder) -> DataFrame:
    """Write and return per-country warming rates. The report is sorted by descending rate."""
    rates = output.write_report(
        "country_warming_rates",
        regional.warming_rates(regional.country_annual_means(clean_df)),
        order_by=[F.desc("slope_c_per_year"), COUNTRY_COL],
        decimals={"slope_c_per_year": 5, "r_squared": 4, "mean_temp_c": 2},
    )
    log.info(
        "%d countries have a significant temperature trend",
        rates.filter("statistically_significant").count(),
    )
    return rates


def run_regional_charts(
    clean_df: DataFrame,
    location_means: DataFrame,
    rates: DataFrame,
    output: OutputFolder,
) -> None:
    """Write the map and warming chart reports from the ``compute_location_means`` output and the warming rates."""
    annual_means = checkpoint(regional.country_annual_means(clean_df))
    output.write_reports(
        {
            "temperature_map": (
                regional.temperature_points(location_means),
                POSITION_COLUMNS,
            ),
            "precipitation_map": (
                regional.precipitation_points(location_means),
                POSITION_COLUMNS,
            ),
            "fastest_warming_countries": (
                regional.rank_fastest_warming(rates),
                ["warming_rank"],
            ),
            "warming_against_mean": (
                regional.warming_scatter_points(rates),
                [COUNTRY_COL],
            ),
            "warming_trend_lines": (
                regional.warming_lines(annual_means),
                [COUNTRY_COL, "year"],
            ),
        }
    )


def _load_country_annual_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint(
        regional.country_annual_means(
            load_clean_columns(spark, data_dir, COUNTRY_COL, DATE_COL, TEMPERATURE_COL)
        )
    )


def location_climate_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean weather and air quality per location from the cleaned observations, for use in maps."""
    return compute_location_means(
        load_clean_columns(spark, data_dir, *POSITION_COLUMNS, *_READINGS)
    )


def regional_temperature_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the mean and standard deviation of temperature per country."""
    return run_regional_stats(
        load_clean_columns(spark, data_dir, COUNTRY_COL, TEMPERATURE_COL),
        OutputFolder(spark, output_dir),
    )


def warmest_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 countries with the highest mean temperature."""
    return regional.rank_warmest_countries(
        regional.country_temperatures(
            load_clean_columns(spark, data_dir, COUNTRY_COL, TEMPERATURE_COL)
        )
    )


def country_warming_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each country's warming rate in degrees per year and its statistical significance."""
    clean_df = load_clean_columns(
        spark, data_dir, COUNTRY_COL, DATE_COL, TEMPERATURE_COL
    )
    return run_warming_rates(clean_df, OutputFolder(spark, output_dir))


def fastest_warming_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 fastest-warming countries with significance, mean temperature and markers scaled by sample size."""
    return regional.rank_fastest_warming(
        regional.warming_rates(_load_country_annual_means(spark, data_dir))
    )


def significant_warming_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the countries with a statistically significant temperature trend.

    At least three years are required, because a line always fits two points perfectly.
    """
    rates = regional.warming_rates(_load_country_annual_means(spark, data_dir))
    return rates.filter("statistically_significant AND n_years > 2").drop(
        "statistically_significant"
    )


def warming_trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual mean temperatures and fitted trend lines for the 12 fastest-warming countries."""
    return regional.warming_lines(_load_country_annual_means(spark, data_dir))


def location_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a labelled map point for each location in the raw observations, coloured by temperature quartile."""
    return regional.temperature_points(read_table(spark, data_dir, "observations"))


def precipitation_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a map point for each location, sized by mean precipitation.

    Uses raw observations clipped to their physical bounds. Most observations have no precipitation, so full cleaning
    would treat heavy rain as an outlier.
    """
    raw_df = replace_nan_with_null(read_table(spark, data_dir, "observations"))
    bounds = collect_bounds(
        read_table(spark, data_dir, "measure_bounds"), ["precip_mm"]
    )
    return regional.precipitation_points(clip_to_bounds(raw_df, bounds))
