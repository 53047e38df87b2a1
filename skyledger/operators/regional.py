"""Temperature and precipitation comparisons by country and geographic position.

Raw reports are only aggregated here, never windowed or joined, so a country that holds a third of the rows does
not cause skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.columns import (
    COUNTRY_COL,
    DATE_COL,
    EPSILON,
    LOCATION_COL,
    POSITION_COLUMNS,
    TEMPERATURE_COL,
)
from skyledger.functions.sql import aggregate, double, with_columns
from skyledger.operators.frames import replace_nan_with_null
from skyledger.operators.quantiles import exact_quantiles
from skyledger.operators.series import group_means
from skyledger.operators.trends import annual_means, fit_linear_trends, trend_value_sql
from skyledger.runtime import checkpoint

SIGNIFICANCE = 0.05
# Minimum number of temperature observations required to compute a country's warming rate.
MIN_OBSERVATIONS = 30
# Maximum amount added to a chart marker's base size when scaling by value.
_MARKER_RANGE = 200


def _select_top_countries(
    df: DataFrame, score_expr: str, top_n: int, rank_col: str
) -> DataFrame:
    """Rank the ``top_n`` countries by score, breaking ties by name. The window runs only on the limited rows."""
    sort_order = [F.expr(score_expr).desc(), F.col(COUNTRY_COL)]
    return (
        df.orderBy(*sort_order)
        .limit(top_n)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*sort_order)))
    )


def _marker_size(df: DataFrame, value_col: str, smallest: int) -> Column:
    return (
        F.try_divide(
            F.col(value_col) * _MARKER_RANGE, df.select(F.max(value_col)).scalar()
        )
        + smallest
    )


def country_temperatures(clean_df: DataFrame) -> DataFrame:
    """Compute the mean, sample standard deviation and count of temperatures per country."""
    agg_exprs = {
        "mean_temp": f"avg({TEMPERATURE_COL})",
        "std_temp": f"stddev({TEMPERATURE_COL})",
        "n_obs": f"count({TEMPERATURE_COL})",
    }
    return aggregate(clean_df, [COUNTRY_COL], agg_exprs)


def with_marker_size(countries_df: DataFrame, smallest: int = 10) -> DataFrame:
    """Add a scatter plot ``marker_size`` that scales with each country's ``n_obs``."""
    return countries_df.withColumn(
        "marker_size", _marker_size(countries_df, "n_obs", smallest)
    )


def rank_warmest_countries(countries_df: DataFrame, top_n: int = 20) -> DataFrame:
    """Rank the warmest countries from ``country_temperatures`` and min-max scale their means within the top N."""
    top_df = _select_top_countries(
        countries_df.filter("n_obs > 0"), "round(mean_temp, 9)", top_n, "warmth_rank"
    )
    min_temp = "min(mean_temp) OVER ()"
    max_temp = "max(mean_temp) OVER ()"
    scaled_expr = f"(mean_temp - {min_temp}) / ({max_temp} - {min_temp} + {EPSILON}) AS relative_warmth"
    return top_df.selectExpr("warmth_rank", COUNTRY_COL, "mean_temp", scaled_expr)


def country_annual_means(clean_df: DataFrame) -> DataFrame:
    """Compute the mean temperature per country and year."""
    return annual_means(
        clean_df.filter(f"{TEMPERATURE_COL} IS NOT NULL"),
        [COUNTRY_COL],
        DATE_COL,
        TEMPERATURE_COL,
    )


def _fit_warming_trends(annual_df: DataFrame, min_observations: int) -> DataFrame:
    trends_df = fit_linear_trends(
        annual_df,
        [COUNTRY_COL],
        "year",
        "annual_mean",
        EPSILON,
        others={"n_obs": "sum(n_obs)"},
    )
    return trends_df.filter(f"n_obs >= {min_observations}")


def warming_rates(
    annual_df: DataFrame, min_observations: int = MIN_OBSERVATIONS
) -> DataFrame:
    """Compute each country's trend slope and significance from ``country_annual_means``, weighting years equally."""
    return _fit_warming_trends(annual_df, min_observations).selectExpr(
        COUNTRY_COL,
        "slope AS slope_c_per_year",
        "r_squared",
        "round(p_value, 4) AS p_value",
        "int(n_points) AS n_years",
        "n_obs",
        "y_mean AS mean_temp_c",
        f"p_value < {SIGNIFICANCE} AS statistically_significant",
    )


def warming_scatter_points(rates_df: DataFrame) -> DataFrame:
    """Convert ``warming_rates`` to scatter plot points of warming rate against mean temperature."""
    output_cols = (
        COUNTRY_COL,
        "slope_c_per_year",
        "mean_temp_c",
        "statistically_significant",
        "marker_size",
    )
    return with_marker_size(rates_df, smallest=20).select(*output_cols)


def rank_fastest_warming(rates_df: DataFrame, top_n: int = 20) -> DataFrame:
    """Rank the highest ``warming_rates``. Markers are scaled by the maximum ``n_obs`` across all countries."""
    points_df = warming_scatter_points(rates_df)
    return _select_top_countries(
        points_df, "round(slope_c_per_year, 5)", top_n, "warming_rank"
    ).select("warming_rank", *points_df.columns)


def warming_lines(
    annual_df: DataFrame, top_n: int = 12, min_observations: int = MIN_OBSERVATIONS
) -> DataFrame:
    """Return the ``country_annual_means`` of the fastest-warming countries with their fitted trend values."""
    top_df = _select_top_countries(
        _fit_warming_trends(annual_df, min_observations),
        "round(slope, 5)",
        top_n,
        "warming_rank",
    )
    return annual_df.join(F.broadcast(top_df), COUNTRY_COL).selectExpr(
        COUNTRY_COL,
        "year",
        "annual_mean",
        f"{trend_value_sql('year')} AS trend_value",
        "slope AS slope_c_per_year",
    )


def _position_means(reports_df: DataFrame) -> DataFrame:
    means_df = group_means(
        replace_nan_with_null(reports_df),
        POSITION_COLUMNS,
        [TEMPERATURE_COL, "precip_mm"],
    )
    return means_df.withColumnsRenamed(
        {TEMPERATURE_COL: "mean_temp", "precip_mm": "mean_precip"}
    )


def temperature_points(reports_df: DataFrame) -> DataFrame:
    """Build a labelled map point per position with temperature data. The bottom quartile is blue and the top red."""
    points_df = checkpoint(_position_means(reports_df).filter("mean_temp IS NOT NULL"))
    q1, q3 = (
        f"{double(q)} - {EPSILON}"
        for q in exact_quantiles(points_df, "mean_temp", [0.25, 0.75])
    )
    style_exprs = {
        "colour": f"CASE WHEN mean_temp < {q1} THEN 'blue' WHEN mean_temp < {q3} THEN 'orange' ELSE 'red' END",
        "label": f"format_string('%s<br>Avg Temp: %.1f°C', {LOCATION_COL}, mean_temp)",
    }
    return with_columns(points_df, style_exprs)


def precipitation_points(reports_df: DataFrame) -> DataFrame:
    """Build a map point per position with precipitation data, sized relative to the wettest position."""
    points_df = checkpoint(
        _position_means(reports_df).filter("mean_precip IS NOT NULL").drop("mean_temp")
    )
    return points_df.withColumn(
        "marker_size",
        F.coalesce(_marker_size(points_df, "mean_precip", smallest=0), F.lit(0.0)),
    )
