"""Daily time series operators: aggregation, gap detection, interpolation and chronological splits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skyledger.functions.sql import aggregate, quote, with_columns
from skyledger.functions.stats import nan_to_null
from skyledger.operators.frames import existing_columns
from skyledger.panel import Panel

TEST_FRACTION = 0.2
# Number of leading rows in a series without enough history for the longest lag or rolling window.
WARM_UP_ROWS = 30

FOLDS = 5
# Training size of the first fold: fraction of the series, and minimum row count.
FIRST_FOLD_SHARE, FIRST_FOLD_ROWS = 0.55, 30


def group_means(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute the mean of each measure per group, ignoring null and NaN. Rows with a null key are dropped."""
    mean_exprs = {
        name: f"avg({nan_to_null(quote(name))})"
        for name in existing_columns(df, measures)
    }
    return aggregate(
        df.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys)), keys, mean_exprs
    )


def find_coverage_gaps(daily_df: DataFrame, panel: Panel) -> DataFrame:
    """Return one row per maximal run of missing dates within each series."""
    lagged_df = daily_df.selectExpr(
        *panel.row_key, f"lag({panel.date}) {panel.in_order} AS previous"
    )
    return lagged_df.filter(f"datediff({panel.date}, previous) > 1").selectExpr(
        *panel.keys,
        "date_add(previous, 1) AS gap_start",
        f"date_sub({panel.date}, 1) AS gap_end",
        f"datediff({panel.date}, previous) - 1 AS n_missing_days",
    )


def regularize(daily_df: DataFrame, panel: Panel) -> DataFrame:
    """Return a row per day from each series' first to last non-null value, linearly interpolating missing days.

    Each observation is exploded into the days up to the next one, which avoids joining a calendar table.
    """
    date_col, value_col = panel.date, panel.value
    exploded_df = with_columns(
        panel.known(daily_df),
        {
            "rise": f"lead({value_col}) {panel.in_order} - {value_col}",
            "run": f"coalesce(datediff(lead({date_col}) {panel.in_order}, {date_col}), 1)",
        },
        {"step": "explode(sequence(0, run - 1))"},
    )
    return exploded_df.selectExpr(
        *panel.keys,
        f"date_add({date_col}, step) AS {date_col}",
        f"IF(step = 0, {value_col}, {value_col} + rise * step / run) AS {value_col}",
        "step > 0 AS is_interpolated",
    )


def with_positions(series_df: DataFrame, panel: Panel) -> DataFrame:
    """Add each row's one-based ``position`` in its series and the series' ``length``."""
    return with_columns(
        series_df,
        {
            "position": f"row_number() {panel.in_order}",
            "length": f"count(*) {panel.whole}",
        },
    )


def filter_by_min_length(series_df: DataFrame, panel: Panel, rows: int) -> DataFrame:
    """Keep only series with at least ``rows`` rows."""
    return (
        with_columns(series_df, {"length": f"count(*) {panel.whole}"})
        .filter(f"length >= {rows}")
        .drop("length")
    )


def drop_warm_up(
    series_df: DataFrame, panel: Panel, rows: int = WARM_UP_ROWS
) -> DataFrame:
    """Drop the first ``rows`` rows of each series."""
    return (
        with_positions(series_df, panel)
        .filter(f"position > {rows}")
        .drop("position", "length")
    )


def split_train_test(
    series_df: DataFrame, panel: Panel, test_fraction: float = TEST_FRACTION
) -> DataFrame:
    """Add ``phase``: 'test' for the last ``floor(test_fraction * n)`` rows of each series, otherwise 'train'."""
    phase_expr = (
        f"IF(position > length - floor({test_fraction} * length), 'test', 'train')"
    )
    return with_columns(with_positions(series_df, panel), {"phase": phase_expr}).drop(
        "position", "length"
    )


def split_after_warm_up(
    series_df: DataFrame,
    panel: Panel,
    warm_up_rows: int = WARM_UP_ROWS,
    test_fraction: float = TEST_FRACTION,
) -> DataFrame:
    """Add ``phase``, splitting each series chronologically into 'warm_up', 'train' and 'test'.

    Of the m rows after the warm-up, the first ``floor((1 - test_fraction) * m)`` are 'train'.
    """
    last_training_row = (
        f"{warm_up_rows} + floor((1 - {test_fraction}) * (length - {warm_up_rows}))"
    )
    phase_cases = f"CASE WHEN position <= {warm_up_rows} THEN 'warm_up' WHEN position <= {last_training_row} THEN 'train'"
    return with_columns(
        with_positions(series_df, panel), {"phase": f"{phase_cases} ELSE 'test' END"}
    ).drop("position", "length")


def append_future_rows(
    series_df: DataFrame, panel: Panel, horizon_days: int
) -> DataFrame:
    """Label existing rows 'train' and append ``horizon_days`` 'future' rows with null values to each series."""
    exploded_df = with_columns(
        series_df,
        {"is_last": f"lead({panel.date}) {panel.in_order} IS NULL"},
        {"step": f"explode(sequence(0, IF(is_last, {horizon_days}, 0)))"},
    )
    return exploded_df.selectExpr(
        *panel.keys,
        f"date_add({panel.date}, step) AS {panel.date}",
        f"IF(step = 0, {panel.value}, NULL) AS {panel.value}",
        "IF(step = 0, 'train', 'future') AS phase",
    )


def expanding_folds(
    series_df: DataFrame, panel: Panel, n_folds: int = FOLDS
) -> DataFrame:
    """Build expanding-window folds, emitting each row with its ``phase`` once per ``fold`` that uses it.

    Every fold has an equally long test window and trains on all preceding rows. Leftover rows at the end of a series
    are never tested, and a series no longer than the first training window has no folds.
    """
    exploded_df = with_columns(
        with_positions(series_df, panel),
        {"start": f"greatest({FIRST_FOLD_ROWS}, bigint({FIRST_FOLD_SHARE} * length))"},
        {"step": f"greatest(1, (length - start) DIV {n_folds})"},
        {"fold": f"explode(sequence(1, {n_folds}))"},
        {"n_train": "start + (fold - 1) * step"},
    )
    folds_df = exploded_df.filter("n_train < length AND position <= n_train + step")
    return folds_df.selectExpr(
        *map(quote, series_df.columns),
        "fold",
        "IF(position <= n_train, 'train', 'test') AS phase",
    )


def describe_folds(
    series_df: DataFrame, panel: Panel, n_folds: int = FOLDS
) -> DataFrame:
    """Return the row counts and boundary dates of each series' ``expanding_folds``."""
    train_date, test_date = (
        f"IF(phase = '{phase}', {panel.date}, NULL)" for phase in ("train", "test")
    )
    agg_exprs = {
        "n_train": f"count({train_date})",
        "n_test": f"count({test_date})",
        "train_end_date": f"max({train_date})",
        "test_start_date": f"min({test_date})",
        "test_end_date": f"max({test_date})",
    }
    return aggregate(
        expanding_folds(series_df, panel, n_folds), [*panel.keys, "fold"], agg_exprs
    )
