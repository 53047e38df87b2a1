"""Audit metrics for the data dropped or changed by each cleaning stage."""

from pyspark.sql import DataFrame

from skyledger.columns import COUNTRY_COL, DATE_COL, TIME_COL
from skyledger.functions.calendar import parse_report_time
from skyledger.functions.sql import aggregate, quote
from skyledger.operators.cleaning import CleaningResult, count_changes
from skyledger.runtime import run_in_parallel
from skyledger.sources.literals import create_local_dataframe

_LEDGER_SCHEMA = "stage_no int, stage_name string, n_rows bigint, n_changed bigint, n_missing bigint, n_countries bigint"


def cleaning_ledger(raw_df: DataFrame, result: CleaningResult) -> DataFrame:
    """Count the changes and the remaining rows, missing values and countries for each of the seven cleaning stages.

    No stage is recomputed. Metrics are derived from the deduplicated reports and their duplicate counts, except for
    those on the original countries and timestamps, which require reading two raw columns.
    """
    has_valid_time = f"{DATE_COL} IS NOT NULL"
    null_count_expr = " + ".join(
        f"int({quote(name)} IS NULL)" for name in raw_df.columns if name != TIME_COL
    )
    by_country_df = aggregate(
        result.copies.selectExpr(
            COUNTRY_COL, DATE_COL, "n_copies", f"{null_count_expr} AS n_gaps"
        ),
        [COUNTRY_COL],
        {
            "raw_gaps": "sum(n_gaps * n_copies)",
            "timed_gaps": f"sum(IF({has_valid_time}, n_gaps * n_copies, 0))",
            "distinct_gaps": f"sum(IF({has_valid_time}, n_gaps, 0))",
            "countries": f"max(int({has_valid_time} AND {COUNTRY_COL} IS NOT NULL))",
        },
    )
    by_raw_country_df = aggregate(
        raw_df,
        [COUNTRY_COL],
        {
            "missing_times": f"count_if({TIME_COL} IS NULL)",
            "countries": f"max(int({COUNTRY_COL} IS NOT NULL))",
            "timed_countries": f"max(int({parse_report_time(TIME_COL)} IS NOT NULL AND {COUNTRY_COL} IS NOT NULL))",
        },
    )
    changes_df = count_changes(
        result.copies.filter(has_valid_time), result.model.rules
    ).select("n_clipped", "n_replaced")

    def make_totals_action(counts_df: DataFrame):
        return aggregate(
            counts_df,
            [],
            {
                c: f"coalesce(sum({c}), 0)"
                for c in counts_df.columns
                if c != COUNTRY_COL
            },
        ).first

    row_counts, normalized_totals, raw_totals, change_totals = run_in_parallel(
        raw_df.sparkSession,
        result.tally.first,
        make_totals_action(by_country_df),
        make_totals_action(by_raw_country_df),
        make_totals_action(changes_df),
    )
    n_parsed = row_counts.n_raw_rows - row_counts.n_dropped_times
    n_clean = row_counts.n_clean_rows
    # Only all-null numeric columns still have nulls after imputation; the country is always filled in.
    n_remaining_nulls = n_clean * sum(
        rule.fill is None for rule in result.model.rules.values()
    )
    n_countries = max(normalized_totals.countries, min(n_clean, 1))
    stages = [
        (
            "load",
            row_counts.n_raw_rows,
            0,
            normalized_totals.raw_gaps + raw_totals.missing_times,
            raw_totals.countries,
        ),
        (
            "parse_times",
            n_parsed,
            row_counts.n_dropped_times,
            normalized_totals.timed_gaps,
            raw_totals.timed_countries,
        ),
        (
            "fix_countries",
            n_parsed,
            row_counts.n_corrected_names,
            normalized_totals.timed_gaps,
            normalized_totals.countries,
        ),
        (
            "drop_repeats",
            n_clean,
            row_counts.n_removed_repeats,
            normalized_totals.distinct_gaps,
            normalized_totals.countries,
        ),
        (
            "fill_missing",
            n_clean,
            normalized_totals.distinct_gaps - n_remaining_nulls,
            n_remaining_nulls,
            n_countries,
        ),
        (
            "clip_bounds",
            n_clean,
            change_totals.n_clipped,
            n_remaining_nulls,
            n_countries,
        ),
        (
            "replace_outliers",
            n_clean,
            change_totals.n_replaced,
            n_remaining_nulls,
            n_countries,
        ),
    ]
    return create_local_dataframe(
        raw_df.sparkSession,
        [(stage_no, *stage) for stage_no, stage in enumerate(stages)],
        _LEDGER_SCHEMA,
    )
