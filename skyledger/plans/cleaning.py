"""Jobs that clean raw reports and aggregate them into daily series."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.columns import (
    CATEGORICAL_COLUMNS,
    DATE_COL,
    LOCATION_COL,
    MEASURES,
    WEATHER_MEASURES,
)
from skyledger.operators import cleaning
from skyledger.operators.audit import summarize, with_obs_date
from skyledger.operators.categories import build_codebook
from skyledger.operators.cleaning import CleaningResult
from skyledger.operators.ledger import cleaning_ledger
from skyledger.operators.profiles import describe
from skyledger.operators.scaling import fit_scaler, scaler_table
from skyledger.operators.series import group_means, regularize
from skyledger.panel import STATIONS, WORLD
from skyledger.runtime import checkpoint, run_in_parallel, releasing_stages, stage
from skyledger.sources.outputs import OutputFolder
from skyledger.sources.tables import read_table

log = logging.getLogger(__name__)


def clean_with_rules(
    raw_df: DataFrame, data_dir: str, columns: Sequence[str] | None = None
) -> CleaningResult:
    """Clean reports using the country aliases and physical bounds in ``data_dir``."""
    aliases_df, bounds_df = (
        read_table(raw_df.sparkSession, data_dir, name)
        for name in ("country_aliases", "measure_bounds")
    )
    return cleaning.clean(
        raw_df,
        aliases_df,
        cleaning.collect_bounds(bounds_df, columns or raw_df.columns),
        columns,
    )


def load_clean_columns(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load and clean the given report columns for a standalone job."""
    return clean_with_rules(
        read_table(spark, data_dir, "observations"), data_dir, columns
    ).reports


def to_world_series(daily_df: DataFrame) -> DataFrame:
    """Convert the global daily means to the single series of the ``WORLD`` panel."""
    return stage(daily_df.withColumn(*WORLD.keys, F.lit("world")))


def load_world_series(spark: SparkSession, data_dir: str, *measures: str) -> DataFrame:
    """Build the global daily series of the given measures for a standalone job."""
    with releasing_stages(spark):
        daily_df = checkpoint(
            group_means(
                load_clean_columns(spark, data_dir, DATE_COL, *measures),
                [DATE_COL],
                measures,
            )
        )
    return to_world_series(daily_df)


def publish_clean(result: CleaningResult, output: OutputFolder) -> DataFrame:
    """Write the clean table and a report of what was dropped or corrected, and return the table."""
    clean_df, counts = run_in_parallel(
        output.spark,
        lambda: output.write_table(
            "clean_observations", result.reports, by_year_of=DATE_COL
        ),
        lambda: output.write_report("cleaning_tally", result.tally).first(),
    )
    log.info("Cleaning: %s", counts.asDict())
    return clean_df


def publish_with_ledger(
    raw_df: DataFrame, data_dir: str, output: OutputFolder
) -> tuple[DataFrame, DataFrame]:
    """Write a profile and summary of the raw data, and write and return the clean table and cleaning ledger."""

    def write_profile() -> None:
        profile_df = describe(raw_df, WEATHER_MEASURES)
        decimals = {name: 3 for name, dtype in profile_df.dtypes if dtype == "double"}
        output.write_report(
            "numeric_profile", profile_df.coalesce(1), ["measure_name"], decimals
        )

    def write_table_and_ledger() -> list[DataFrame]:
        result = clean_with_rules(raw_df, data_dir)
        return run_in_parallel(
            output.spark,
            lambda: publish_clean(result, output),
            lambda: output.write_report(
                "cleaning_ledger",
                cleaning_ledger(raw_df, result).coalesce(1),
                ["stage_no"],
            ),
        )

    with releasing_stages(output.spark):
        (clean_df, ledger_df), *_ = run_in_parallel(
            output.spark,
            write_table_and_ledger,
            write_profile,
            lambda: output.write_report("dataset_summary", summarize(raw_df)),
        )
    return clean_df, ledger_df


def publish_daily(clean_df: DataFrame, output: OutputFolder) -> DataFrame:
    """Write and return the global daily means, and save a scaler fitted on their weather measures."""
    daily_df = output.write_table(
        "daily_global_means", group_means(clean_df, [DATE_COL], MEASURES)
    )
    output.save_parameters(
        "daily_scaler",
        scaler_table(output.spark, fit_scaler(daily_df, WEATHER_MEASURES)),
    )
    return daily_df


def clean_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate timestamps, normalize countries, deduplicate, impute nulls, replace outliers and encode categories."""
    with releasing_stages(spark):
        result = clean_with_rules(read_table(spark, data_dir, "observations"), data_dir)
        return publish_clean(result, OutputFolder(spark, output_dir))


def run_cleaning_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report what each cleaning stage dropped or changed, with the resulting row, null and country counts."""
    raw_df = read_table(spark, data_dir, "observations")
    return publish_with_ledger(raw_df, data_dir, OutputFolder(spark, output_dir))[1]


def daily_global_means(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each measure's daily mean from the clean reports, as input to the global analyses and forecasts."""
    output = OutputFolder(spark, output_dir)
    return publish_daily(clean_observations(spark, data_dir, output.path), output)


def cleaning_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the imputed, clipped and replaced values per measure, and report the medians and IQR fences used."""
    raw_df = read_table(spark, data_dir, "observations")
    aliases_df = read_table(spark, data_dir, "country_aliases")
    bounds = cleaning.collect_bounds(
        read_table(spark, data_dir, "measure_bounds"), MEASURES
    )
    deduplicated_df = cleaning.deduplicate_reports(raw_df, aliases_df, MEASURES).reports
    return cleaning.count_changes(
        deduplicated_df, cleaning.fit_numeric_rules(deduplicated_df, bounds)
    )


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the codebook for the raw categorical columns, including value counts."""
    return build_codebook(
        read_table(spark, data_dir, "observations"), CATEGORICAL_COLUMNS
    )


def daily_location_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the raw reports into daily means, with one row per location name and date."""
    return group_means(
        with_obs_date(read_table(spark, data_dir, "observations")),
        [LOCATION_COL, DATE_COL],
        MEASURES,
    )


def regularize_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's temperature for every day in its date range, linearly interpolating gaps."""
    return regularize(read_table(spark, data_dir, "station_days"), STATIONS)
