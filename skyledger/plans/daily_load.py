"""Incremental daily load of CSV exports into the clean table, and compaction of that table.

The first run in an output folder cleans the historical data and saves the fitted cleaning model. Every run then cleans
the new reports with that model, appends them as one atomic *load*, and merges any unprocessed loads into the daily
aggregates. Runs are therefore idempotent and can be interrupted and restarted at any point. Compaction preserves each
row's load ID and fingerprint, so it is safe between any two runs.
"""

import logging
from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyledger.columns import CATEGORICAL_COLUMNS, DATE_COL, MEASURES, TIME_COL
from skyledger.functions.sql import aggregate, with_columns
from skyledger.operators import cleaning
from skyledger.operators.cleaning import CleaningModel
from skyledger.operators.frames import fingerprint_exprs
from skyledger.runtime import run_in_parallel, releasing_stages, stage
from skyledger.sources.clustered import TARGET_FILE_BYTES, ClusteredTable
from skyledger.sources.csv_exports import check_headers, parse_lines, split_file_table
from skyledger.sources.literals import create_local_dataframe
from skyledger.sources.outputs import OutputFolder
from skyledger.sources.tables import SCHEMAS, read_table
from skyledger.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

CLEAN_TABLE = "clean_loads"

_HISTORY_LOAD_ID = 0
_FINGERPRINT_COLUMNS = ["fingerprint_1", "fingerprint_2"]
_CLEAN_COLUMNS = {
    **SCHEMAS["observations"],
    TIME_COL: "timestamp_ntz",
    DATE_COL: "date",
    **{f"{name}_encoded": "int" for name in CATEGORICAL_COLUMNS},
}
_PARTIAL_AGGREGATES = {
    f"{agg_func}_{name}": f"{agg_func}({name})"
    for name in MEASURES
    for agg_func in ("sum", "count")
}
_ADDITIVE_COLUMNS = ["n_reports", "n_new_reports", *_PARTIAL_AGGREGATES]


def get_clean_table(
    output: OutputFolder, target_bytes: int = TARGET_FILE_BYTES
) -> ClusteredTable:
    """Return the table of clean historical and incremental reports, with fingerprints for deduplication."""
    schema = ", ".join(
        map(
            " ".join,
            (_CLEAN_COLUMNS | dict.fromkeys(_FINGERPRINT_COLUMNS, "bigint")).items(),
        )
    )
    return ClusteredTable(
        output.spark, output.table_path(CLEAN_TABLE), schema, target_bytes
    )


def append_new_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Append new reports to the clean table without refitting the cleaning model, and return the global daily means."""
    exports_df = read_table(spark, data_dir, "observation_files")
    return append_exports(
        exports_df, data_dir, OutputFolder(spark, output_dir), target_bytes
    )


def append_exports(
    exports: DataFrame,
    data_dir: str,
    output: OutputFolder,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Load the given exports as in ``append_new_exports``, reading history, aliases and bounds from ``data_dir``."""
    aliases_df = read_table(output.spark, data_dir, "country_aliases")
    table = get_clean_table(output, target_bytes)
    headers_df, lines_df = split_file_table(exports)
    if not headers_df.isEmpty():
        check_headers(headers_df)
    reports_df, rejected_df = parse_lines(lines_df)
    with releasing_stages(output.spark):
        incoming_df, *_ = run_in_parallel(
            output.spark,
            lambda: _add_fingerprint(
                cleaning.deduplicate_reports(
                    reports_df.drop("file_id"), aliases_df
                ).reports
            ),
            partial(_store_history, data_dir, output, table),
            partial(_store_rejected, rejected_df, output),
        )
        model = CleaningModel.from_tables(
            *map(output.load_parameters, CleaningModel.TABLES)
        )
        table.append(stage(model.apply(_filter_new_reports(incoming_df, table))))
        daily_df = _refresh_days(table, output)
    return daily_df.select(DATE_COL, "n_reports", "n_new_reports", *MEASURES)


def compact_clean_table(
    spark: SparkSession, output_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact small incremental files with the historical files for the same dates, and return ``read_clean_table``.

    After compaction, each date is stored in a single file unless its data alone exceeds ``target_bytes``. Files that
    need no compaction are not read, and other tables are unaffected.
    """
    merged_files, written_files = get_clean_table(
        OutputFolder(spark, output_dir), target_bytes
    ).compact()
    log.info(
        "Merged %d files of %d bytes into %d",
        len(merged_files),
        sum(file.n_bytes for file in merged_files),
        len(written_files),
    )
    return read_clean_table(spark, output_dir)


def read_clean_table(
    spark: SparkSession, output_dir: str, days: Collection[date] | None = None
) -> DataFrame:
    """Read the clean reports, optionally filtered to ``days``. ``file_no`` is the 1-based file index in date order."""
    table = get_clean_table(OutputFolder(spark, output_dir))
    reports_df = table.read(days)
    file_numbers = [
        (file.file_name, file_no) for file_no, file in enumerate(table.files(), start=1)
    ]
    numbered_df = reports_df.join(
        create_local_dataframe(spark, file_numbers, "file_name string, file_no int"),
        "file_name",
        "left",
    )
    return numbered_df.select(*_CLEAN_COLUMNS, "file_no")


def _add_fingerprint(deduplicated_df: DataFrame) -> DataFrame:
    """Add a fingerprint of each report's values before imputation, used to detect duplicates in later loads."""
    return with_columns(
        deduplicated_df, fingerprint_exprs(deduplicated_df, SCHEMAS["observations"])
    )


def _store_history(data_dir: str, output: OutputFolder, table: ClusteredTable) -> None:
    if table.listing.exists():
        return
    table_names = ("observations", "country_aliases", "measure_bounds")
    raw_df, aliases_df, bounds_df = (
        read_table(output.spark, data_dir, name) for name in table_names
    )
    deduplicated_df = cleaning.deduplicate_reports(raw_df, aliases_df).reports
    model = cleaning.fit_cleaning(
        deduplicated_df, cleaning.collect_bounds(bounds_df, raw_df.columns)
    )
    for name, parameters_df in zip(
        CleaningModel.TABLES, model.as_tables(), strict=True
    ):
        output.save_parameters(name, parameters_df)
    table.append(model.apply(_add_fingerprint(deduplicated_df)))


def _store_rejected(rejected_df: DataFrame, output: OutputFolder) -> None:
    table = VersionedTable(
        output.spark, output.table_path("rejected_export_lines"), rejected_df.schema
    )
    table.merge(
        stage(rejected_df),
        lambda existing_df, new_df: existing_df.exceptAll(new_df).unionByName(new_df),
    )


def _filter_new_reports(incoming_df: DataFrame, table: ClusteredTable) -> DataFrame:
    """Return the reports not already in the table, reading stored fingerprints only for the incoming dates."""
    days = [row[0] for row in incoming_df.select(DATE_COL).distinct().collect()]
    return incoming_df.join(table.read(days), _FINGERPRINT_COLUMNS, "left_anti")


def _aggregate_daily_totals(rows: DataFrame) -> DataFrame:
    agg_exprs = {
        "n_reports": "count(*)",
        "n_new_reports": f"count_if(load > {_HISTORY_LOAD_ID})",
        "last_load": "max(load)",
    }
    return aggregate(rows, [DATE_COL], agg_exprs | _PARTIAL_AGGREGATES)


def _with_means(totals_df: DataFrame) -> DataFrame:
    summed_df = aggregate(
        totals_df,
        [DATE_COL],
        {
            "last_load": "max(last_load)",
            **{name: f"sum({name})" for name in _ADDITIVE_COLUMNS},
        },
    )
    return with_columns(
        summed_df, {name: f"try_divide(sum_{name}, count_{name})" for name in MEASURES}
    )


def _refresh_days(clean_table: ClusteredTable, output: OutputFolder) -> DataFrame:
    """Merge unprocessed loads into the daily aggregates for the affected dates, and return the updated table."""
    schema = _with_means(
        _aggregate_daily_totals(
            create_local_dataframe(output.spark, [], clean_table.schema)
        )
    ).schema
    daily_table = VersionedTable(
        output.spark, output.table_path("loaded_daily_means"), schema
    )
    next_load_id = (
        daily_table.read()
        .selectExpr(f"coalesce(max(last_load) + 1, {_HISTORY_LOAD_ID})")
        .first()[0]
    )
    new_totals_df = stage(
        _aggregate_daily_totals(clean_table.read(first_load=next_load_id))
    )
    daily_table.merge(
        new_totals_df,
        lambda existing_df, new_df: _with_means(
            existing_df.select(new_df.columns).unionByName(new_df)
        ),
    )
    return daily_table.read()
