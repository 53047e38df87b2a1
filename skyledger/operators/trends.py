"""Per-group least-squares trends, computed with partial aggregation before the shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from skyledger.functions.distributions import slope_p_value
from skyledger.functions.sql import aggregate, with_columns
from skyledger.panel import Panel

DAYS_PER_YEAR = 365


def fit_linear_trends(
    df: DataFrame,
    keys: Sequence[str],
    x: str,
    y: str,
    flat_tolerance: float = 0.0,
    others: Mapping[str, str] | None = None,
) -> DataFrame:
    """Fit a line per group and return ``slope``, ``r_squared``, ``p_value`` and any extra aggregates in ``others``.

    If the range of ``y`` is at most ``flat_tolerance``, there is no trend: slope and r_squared are 0 and p_value is 1.
    Otherwise two points fit perfectly and get p_value 0. Groups with only one distinct ``x`` are omitted.
    """
    moment_exprs = {
        "n_points": "count(*)",
        "x_first": f"min({x})",
        "x_last": f"max({x})",
        "x_mean": f"avg({x})",
        "y_mean": f"avg({y})",
        "x_variance": f"var_pop({x})",
        "y_variance": f"var_pop({y})",
        "covariance": f"covar_pop({x}, {y})",
        "is_flat": f"max({y}) - min({y}) <= {flat_tolerance}",
    }
    fit_exprs = {
        "slope": "IF(is_flat, 0D, covariance / x_variance)",
        "r_squared": "IF(is_flat, 0D, least(1D, covariance * covariance / (x_variance * y_variance)))",
    }
    p_value_expr = slope_p_value("r_squared", "n_points - 2")
    significance_exprs = {
        "p_value": f"CASE WHEN is_flat THEN 1D WHEN n_points = 2 THEN 0D ELSE {p_value_expr} END"
    }
    moments_df = aggregate(df, keys, {**moment_exprs, **(others or {})}).filter(
        "x_first < x_last"
    )
    return with_columns(moments_df, fit_exprs, significance_exprs).drop(
        "x_variance", "y_variance", "covariance", "is_flat"
    )


def trend_value_sql(x: str) -> str:
    """Return a SQL expression that evaluates a line from ``fit_linear_trends`` at ``x``."""
    return f"y_mean + slope * ({x} - x_mean)"


def _fit_daily_trends(daily_df: DataFrame, panel: Panel) -> DataFrame:
    return fit_linear_trends(
        panel.known(daily_df), panel.keys, f"unix_date({panel.date})", panel.value
    )


def long_term_trends(daily_df: DataFrame, panel: Panel) -> DataFrame:
    """Compute the change per year for each series with at least three values.

    Gaps count as elapsed time, and seasonality is not removed.
    """
    return (
        _fit_daily_trends(daily_df, panel)
        .filter("n_points >= 3")
        .selectExpr(
            *panel.keys,
            "n_points AS n_days",
            f"slope * {DAYS_PER_YEAR} AS slope_per_year",
            f"{trend_value_sql('x_first')} AS trend_first",
            f"{trend_value_sql('x_last')} AS trend_last",
            "r_squared",
            "round(p_value, 4) AS p_value",
        )
    )


def add_trend_line(daily_df: DataFrame, panel: Panel) -> DataFrame:
    """Add the calendar-year mean and the series' long-term trend value, slope and R-squared to each row."""
    yearly_panel = panel.split_by(f"year({panel.date})")
    return daily_df.join(
        _fit_daily_trends(daily_df, panel), list(panel.keys), "left"
    ).selectExpr(
        *daily_df.columns,
        f"avg({panel.value}) {yearly_panel.whole} AS yearly_mean",
        f"{trend_value_sql(f'unix_date({panel.date})')} AS trend_value",
        f"slope * {DAYS_PER_YEAR} AS slope_per_year",
        "r_squared",
    )


def annual_means(
    df: DataFrame, keys: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Compute ``annual_mean`` and the non-null observation count per group and calendar ``year``."""
    agg_exprs = {"annual_mean": f"avg({value_col})", "n_obs": f"count({value_col})"}
    return aggregate(df, [*keys, f"year({date_col}) AS year"], agg_exprs)
