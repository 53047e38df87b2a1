"""Audit, clean, analyse and forecast weather reports, from raw input to a folder of tables, reports and models."""

import argparse
import logging
from collections.abc import Sequence

from skyledger.plans.ingest import (
    ingest_observation_files,
    load_exports,
    load_multiline_exports,
)
from skyledger.plans.weather_run import (
    SkipOptions,
    loaded_observations,
    run_weather_jobs,
)
from skyledger.runtime import build_session
from skyledger.sources.csv_exports import split_files
from skyledger.sources.outputs import OutputFolder


def _parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="skyledger", description=__doc__)
    parser.add_argument("--data-dir", required=True, help="folder of the input tables")
    parser.add_argument(
        "--output-dir", required=True, help="folder for tables, reports and models"
    )
    source_group = parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--csv",
        metavar="PATH",
        help="load the reports from this CSV file or folder of CSV files",
    )
    source_group.add_argument(
        "--multiline-csv",
        metavar="PATH",
        help="as --csv, where quoted fields may hold line breaks",
    )
    source_group.add_argument(
        "--exports",
        action="store_true",
        help="load the reports from the table observation_files",
    )
    parser.add_argument(
        "--skip-models", action="store_true", help="audit, clean and analyse only"
    )
    parser.add_argument(
        "--skip-importance", action="store_true", help="don't explain the boosted model"
    )
    parser.add_argument(
        "--skip-backtest",
        action="store_true",
        help="don't refit the models on expanding folds",
    )
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    args = _parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    spark = build_session()
    output = OutputFolder(spark, args.output_dir)
    if args.csv:
        raw_df = load_exports(*split_files(spark, args.csv), output)
    elif args.multiline_csv:
        raw_df = load_multiline_exports(spark, args.multiline_csv, output.path)
    elif args.exports:
        raw_df = ingest_observation_files(spark, args.data_dir, output.path)
    else:
        raw_df = loaded_observations(spark, args.data_dir)
    skip_options = SkipOptions(
        args.skip_models, args.skip_importance, args.skip_backtest
    )
    run_weather_jobs(raw_df.drop("file_id"), args.data_dir, output, skip_options)[
        "run_summary"
    ].show(truncate=False)
