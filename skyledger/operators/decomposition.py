"""Decomposition of daily series into trend, weekly seasonality and remainder. Gaps are interpolated first."""

from pyspark.sql import DataFrame

from skyledger.functions.sql import with_columns
from skyledger.kernels.stl import decompose
from skyledger.operators.grouped import Columns, apply_per_series
from skyledger.operators.series import filter_by_min_length, regularize
from skyledger.panel import Panel
from skyledger.runtime import repartition_for_compute

DAYS_PER_WEEK = 7
MIN_DAYS = 2 * DAYS_PER_WEEK


def _prepare_observed_series(daily_df: DataFrame, panel: Panel) -> DataFrame:
    return filter_by_min_length(
        regularize(daily_df, panel), panel, MIN_DAYS
    ).selectExpr(*panel.row_key, f"{panel.value} AS observed")


def decompose_classical(daily_df: DataFrame, panel: Panel) -> DataFrame:
    """Decompose each series using a centred seven-day moving average and fixed weekday effects that sum to zero."""
    trend_window = panel.ordered_by(
        f"{panel.date} ROWS BETWEEN {DAYS_PER_WEEK // 2} PRECEDING AND {DAYS_PER_WEEK // 2} FOLLOWING"
    )
    weekday_window = panel.split_by("day_of_week").whole
    components_df = with_columns(
        _prepare_observed_series(daily_df, panel),
        {
            "trend": f"IF(count(*) {trend_window} = {DAYS_PER_WEEK}, avg(observed) {trend_window}, NULL)",
            "day_of_week": f"weekday({panel.date})",
        },
        {
            "effect": f"avg(observed - trend) {weekday_window}",
            "n_weeks": f"count(*) {weekday_window}",
        },
        # Divide by each weekday's row count so that its effect contributes to the sum only once.
        {"seasonal": f"effect - sum(effect / n_weeks) {panel.whole} / {DAYS_PER_WEEK}"},
    )
    return components_df.selectExpr(
        *panel.row_key,
        "observed",
        "trend",
        "seasonal",
        "observed - trend - seasonal AS remainder",
    )


def decompose_robust_stl(daily_df: DataFrame, panel: Panel) -> DataFrame:
    """Fit a LOESS trend and time-varying weekly seasonality with robust STL, leaving outliers in the remainder."""
    date_col = panel.date

    def decompose_series(series: Columns) -> Columns:
        trend, seasonal = decompose(
            series["observed"], period=min(DAYS_PER_WEEK, len(series[date_col]) // 3)
        )
        return {**series, "trend": trend, "seasonal": seasonal}

    observed_df = _prepare_observed_series(
        repartition_for_compute(panel.known(daily_df), *panel.keys), panel
    )
    output_schema = f"{date_col} date, observed double, trend double, seasonal double"
    components_df = apply_per_series(
        observed_df, panel, ["observed"], decompose_series, output_schema
    )
    return with_columns(components_df, {"remainder": "observed - trend - seasonal"})
