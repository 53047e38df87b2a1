"""Jobs that ingest CSV exports into a typed observations table and infer their schema."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.columns import DATE_COL
from skyledger.operators.cleaning import collect_bounds
from skyledger.operators.extra_columns import (
    clean_with_extras,
    resolve_extra_types,
    extras_as_arrays,
)
from skyledger.runtime import run_in_parallel, releasing_stages
from skyledger.sources.column_types import infer_types, profile_columns
from skyledger.sources.csv_exports import (
    check_headers,
    parse_lines,
    split_file_table,
    split_multiline_files,
)
from skyledger.sources.csv_records import BLOCK_BYTES
from skyledger.sources.outputs import OutputFolder
from skyledger.sources.tables import SCHEMAS, read_table

_COLUMN_TYPES_REPORT = "export_column_types"


def load_exports(
    headers: DataFrame, lines: DataFrame, output: OutputFolder
) -> DataFrame:
    """Write the ``raw_observations`` and ``rejected_lines`` tables, and return ``raw_observations``."""
    check_headers(headers)
    observations, rejected = parse_lines(lines)
    raw_observations, _ = run_in_parallel(
        output.spark,
        lambda: output.write_table("raw_observations", observations),
        lambda: output.write_table("rejected_lines", rejected),
    )
    return raw_observations


def ingest_observation_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the exported files, mapping columns by each file's header. Lines with too many fields are rejected."""
    headers, lines = split_file_table(read_table(spark, data_dir, "observation_files"))
    return load_exports(headers, lines, OutputFolder(spark, output_dir))


def load_multiline_exports(
    spark: SparkSession,
    path: str,
    output_dir: str | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Load a CSV file or directory in parallel blocks, allowing line breaks inside quoted fields."""
    with releasing_stages(spark):
        return load_exports(
            *split_multiline_files(spark, path, block_bytes),
            OutputFolder(spark, output_dir)
        )


def validate_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the required columns missing from each file, so that senders can be notified before ingestion."""
    headers, _ = split_file_table(read_table(spark, data_dir, "observation_files"))
    return headers.select("file_id", "n_columns", "is_valid", "missing_columns")


def export_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each exported column, declared or not, and count the values that conflict."""
    return infer_types(
        profile_columns(
            *split_file_table(read_table(spark, data_dir, "observation_files"))
        )
    )


def clean_all_columns(
    headers: DataFrame, lines: DataFrame, data_dir: str, output: OutputFolder
) -> DataFrame:
    """Write the ``export_column_types`` report and the ``clean_exports`` and ``rejected_lines`` tables.

    ``clean_exports`` stores each undeclared column as a typed column. The returned DataFrame packs those columns into
    three arrays.
    """
    aliases, bounds = (
        read_table(output.spark, data_dir, name)
        for name in ("country_aliases", "measure_bounds")
    )
    column_types, bounds, *_ = run_in_parallel(
        output.spark,
        lambda: output.write_report(
            _COLUMN_TYPES_REPORT,
            infer_types(profile_columns(headers, lines)),
            ["column_name"],
        ),
        lambda: collect_bounds(bounds, list(SCHEMAS["observations"])),
        lambda: output.write_table("rejected_lines", parse_lines(lines)[1]),
        lambda: headers.isEmpty() or check_headers(headers),
    )
    with releasing_stages(output.spark):
        clean_df, extra_columns = clean_with_extras(
            lines, resolve_extra_types(column_types), aliases, bounds
        )
        return extras_as_arrays(
            output.write_table("clean_exports", clean_df, by_year_of=DATE_COL),
            extra_columns,
        )


def clean_all_export_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the exported observations. Undeclared columns are retained, cast and imputed."""
    headers, lines = split_file_table(read_table(spark, data_dir, "observation_files"))
    return clean_all_columns(headers, lines, data_dir, OutputFolder(spark, output_dir))
