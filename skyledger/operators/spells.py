"""Detection of heat waves, stuck sensors and level shifts. Each detector needs one shuffle on the series key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skyledger.columns import EPSILON
from skyledger.functions.sql import aggregate, array, double, string, with_columns
from skyledger.operators.anomalies import add_zscores
from skyledger.operators.series import with_positions
from skyledger.panel import Panel

HOT_SHARE, HEAT_WAVE_DAYS = 0.9, 3
MIN_STUCK_READINGS = 7
# Minimum number of observations required on each side of a level shift.
SHIFT_MARGIN_ROWS = 60


def detect_heat_waves(
    daily_df: DataFrame,
    panel: Panel,
    share: float = HOT_SHARE,
    min_days: int = HEAT_WAVE_DAYS,
) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive days above the series' ``share`` quantile for the calendar month.

    A missing value ends a run. ``degree_days`` is the sum of the run's daily excess over the quantile.
    """
    date_col, value_col = panel.date, panel.value
    excess_df = with_columns(
        panel.known(daily_df),
        {"month": f"month({date_col})"},
        {
            "excess": f"{value_col} - percentile({value_col}, {double(share)}) {panel.split_by('month').whole}"
        },
    )
    # Gaps and islands: date minus row number is constant within a run of consecutive days.
    runs_df = with_columns(
        excess_df.filter(f"excess > {EPSILON}"),
        {"run": f"{date_col} - row_number() {panel.in_order}"},
    )
    agg_exprs = {
        "first_date": f"min({date_col})",
        "last_date": f"max({date_col})",
        "n_days": "count(*)",
        "peak_value": f"max({value_col})",
        "degree_days": "sum(excess)",
    }
    return (
        aggregate(runs_df, [*panel.keys, "run"], agg_exprs)
        .filter(f"n_days >= {min_days}")
        .drop("run")
    )


def detect_stuck_readings(
    daily_df: DataFrame,
    panel: Panel,
    measures: Sequence[str],
    min_readings: int = MIN_STUCK_READINGS,
) -> DataFrame:
    """Find runs of at least ``min_readings`` identical readings of a measure. Missing readings don't end a run."""
    measure_panel = panel.split_by("measure_name")
    date_col = panel.date
    measure_structs = array(
        f"struct({string(name)} AS measure_name, {name} AS stuck_value)"
        for name in measures
    )
    runs_df = with_columns(
        daily_df.selectExpr(*panel.row_key, f"inline({measure_structs})").filter(
            "stuck_value IS NOT NULL"
        ),
        {"has_moved": f"stuck_value != lag(stuck_value) {measure_panel.in_order}"},
        {"run": f"count_if(has_moved) {measure_panel.in_order}"},
    )
    agg_exprs = {
        "first_date": f"min({date_col})",
        "last_date": f"max({date_col})",
        "n_readings": "count(*)",
    }
    run_stats_df = aggregate(
        runs_df, [*measure_panel.keys, "stuck_value", "run"], agg_exprs
    )
    return run_stats_df.filter(f"n_readings >= {min_readings}").drop("run")


def detect_level_shifts(
    daily_df: DataFrame, panel: Panel, margin_rows: int = SHIFT_MARGIN_ROWS
) -> DataFrame:
    """Find each series' most likely change point using the standard normal homogeneity test (Alexandersson 1986).

    Values are converted to deviations from their calendar month's mean. ``shift`` is the mean deviation after
    ``last_date_before`` minus the mean up to that date. Weather is autocorrelated, so use ``statistic`` to rank series,
    not as a significance test. Series that are constant or shorter than ``2 * margin_rows`` are omitted.
    """
    observed_df = with_columns(panel.known(daily_df), {"month": f"month({panel.date})"})
    splits_df = with_columns(
        with_positions(add_zscores(observed_df, panel.split_by("month")), panel),
        {
            "so_far": f"sum(deviation) {panel.in_order}",
            "variance": f"avg(deviation * deviation) {panel.whole}",
        },
    ).filter(
        f"position BETWEEN {margin_rows} AND length - {margin_rows} AND variance > {EPSILON}"
    )
    scored_df = with_columns(
        splits_df,
        {"shift": "-so_far * length / position / (length - position)"},
        {"statistic": "-so_far * shift / variance"},
        {
            "rank": f"row_number() {panel.ordered_by(f'round(statistic, 6) DESC, {panel.date}')}"
        },
    )
    return scored_df.filter("rank = 1").selectExpr(
        *panel.keys, f"{panel.date} AS last_date_before", "shift", "statistic"
    )
