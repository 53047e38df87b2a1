"""Feature engineering for daily series. All windows partition by series, so chaining them needs only one shuffle.

Lags and windows are measured in rows, not calendar days, and rows with null values still count.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from skyledger.columns import DATE_COL, TEMPERATURE_COL
from skyledger.functions import weather
from skyledger.functions.calendar import calendar_features
from skyledger.functions.sql import with_columns
from skyledger.operators.frames import numeric_columns, existing_columns
from skyledger.operators.series import drop_warm_up, split_after_warm_up
from skyledger.panel import Panel

LAGS = (1, 7, 14, 30)
WINDOWS = (7, 14, 30)

# Next-day models use only past values and calendar features. Same-day measurements are excluded to avoid leakage.
FORECAST_FEATURES = (
    *(f"lag_{lag}" for lag in LAGS),
    *(
        f"rolling_{statistic}_{size}"
        for statistic in ("mean", "std")
        for size in WINDOWS
    ),
    *(name for name in calendar_features(DATE_COL) if name not in ("year", "season")),
)


def add_calendar_features(daily_df: DataFrame, panel: Panel) -> DataFrame:
    """Add date parts, the season and cyclical encodings of the date."""
    return with_columns(daily_df, calendar_features(panel.date))


def add_lag_and_rolling_features(
    daily_df: DataFrame,
    panel: Panel,
    lags: Sequence[int] = LAGS,
    window_sizes: Sequence[int] = WINDOWS,
) -> DataFrame:
    """Add lags and the rolling mean and sample standard deviation (0 for fewer than two values) of preceding rows."""
    value_col = panel.value
    feature_exprs = {
        **{f"lag_{lag}": f"lag({value_col}, {lag}) {panel.in_order}" for lag in lags},
        **{
            f"rolling_mean_{size}": f"avg({value_col}) {panel.previous(size)}"
            for size in window_sizes
        },
        **{
            f"rolling_std_{size}": f"coalesce(stddev({value_col}) {panel.previous(size)}, 0D)"
            for size in window_sizes
        },
    }
    return with_columns(daily_df, feature_exprs)


def add_trailing_means(
    daily_df: DataFrame,
    panel: Panel,
    measures: Sequence[str],
    window_sizes: Sequence[int] = WINDOWS,
) -> DataFrame:
    """Add ``<measure>_roll<size>``, the mean of the preceding rows, for each measure and window size."""
    measure_cols = existing_columns(daily_df, measures)
    return with_columns(
        daily_df,
        {
            f"{name}_roll{size}": f"avg({name}) {panel.previous(size)}"
            for name in measure_cols
            for size in window_sizes
        },
    )


def add_rolling_band(daily_df: DataFrame, panel: Panel, rows: int = 30) -> DataFrame:
    """Add a rolling mean that includes the current row, and a band of one standard deviation on either side."""
    rolling_exprs = {
        "rolling_mean": f"avg({panel.value}) {panel.latest(rows)}",
        "rolling_std": f"coalesce(stddev({panel.value}) {panel.latest(rows)}, 0D)",
    }
    band_exprs = {
        "band_low": "rolling_mean - rolling_std",
        "band_high": "rolling_mean + rolling_std",
    }
    return with_columns(daily_df, rolling_exprs, band_exprs)


def add_physical_features(
    daily_df: DataFrame, panel: Panel, rain_margin: float = 0.0
) -> DataFrame:
    """Add day-to-day changes, dew point, heat index, wind components and a rain flag, where their inputs exist.

    A computed mean often equals the rain threshold. ``rain_margin`` adds a tolerance so that the flag does not depend
    on floating-point summation order.
    """

    def build_diff_expr(measure: str) -> str:
        return f"coalesce({measure} - lag({measure}) {panel.in_order}, 0D)"

    feature_specs = {
        "temp_change_rate": (build_diff_expr, [TEMPERATURE_COL]),
        "temp_change_rate_abs": (
            lambda measure: f"abs({build_diff_expr(measure)})",
            [TEMPERATURE_COL],
        ),
        "pressure_tendency": (build_diff_expr, ["pressure_mb"]),
        "dew_point": (weather.dew_point, [TEMPERATURE_COL, "humidity"]),
        "heat_index": (weather.heat_index, [TEMPERATURE_COL, "humidity"]),
        "wind_u": (weather.eastward_wind, ["wind_kph", "wind_degree"]),
        "wind_v": (weather.northward_wind, ["wind_kph", "wind_degree"]),
        "is_rainy": (
            lambda measure: weather.is_rainy(measure, rain_margin),
            ["precip_mm"],
        ),
    }
    return with_columns(
        daily_df,
        {
            name: build_expr(*input_cols)
            for name, (build_expr, input_cols) in feature_specs.items()
            if existing_columns(daily_df, input_cols) == input_cols
        },
    )


def add_climatology(daily_df: DataFrame, panel: Panel) -> DataFrame:
    """Add each series' monthly climate normals and each value's anomaly from the monthly and overall means."""
    value_col = panel.value
    month_panel = panel.split_by("normal_month")
    # Apply the series-level window first so that the monthly window reuses its shuffle.
    normals_df = with_columns(
        daily_df,
        {
            "overall_mean": f"avg({value_col}) {panel.whole}",
            "normal_month": f"month({panel.date})",
        },
        {
            "monthly_mean": f"avg({value_col}) {month_panel.whole}",
            "monthly_std": f"stddev({value_col}) {month_panel.whole}",
        },
        {
            "temp_deviation_from_monthly": f"{value_col} - monthly_mean",
            "climate_anomaly": f"{value_col} - overall_mean",
        },
    )
    return normals_df.drop("overall_mean", "normal_month")


def build_feature_table(
    daily_df: DataFrame,
    panel: Panel,
    trailing_measures: Sequence[str] = (),
    rain_margin: float = 0.0,
) -> DataFrame:
    """Compute all features on the full series, with trailing means of ``trailing_measures``, then drop warm-up rows."""
    windowed_df = add_trailing_means(
        add_physical_features(
            add_lag_and_rolling_features(daily_df, panel), panel, rain_margin
        ),
        panel,
        trailing_measures,
    )
    trimmed_df = drop_warm_up(add_climatology(windowed_df, panel), panel)
    # Calendar columns depend on the date alone; computing them last keeps them out of the shuffle and the sorts.
    leading_cols = [*daily_df.columns, *calendar_features(panel.date)]
    return add_calendar_features(trimmed_df, panel).selectExpr(
        *leading_cols, f"* EXCEPT ({', '.join(leading_cols)})"
    )


def get_feature_columns(features_df: DataFrame, exclude: Collection[str]) -> list[str]:
    """Return the numeric columns of a feature table, except those in ``exclude`` (such as identifiers)."""
    return [name for name in numeric_columns(features_df) if name not in exclude]


def add_forecast_features(series_df: DataFrame, panel: Panel) -> DataFrame:
    """Add only the ``FORECAST_FEATURES`` columns."""
    return add_calendar_features(
        add_lag_and_rolling_features(series_df, panel), panel
    ).select(*series_df.columns, *FORECAST_FEATURES)


def build_supervised_dataset(daily_df: DataFrame, panel: Panel) -> DataFrame:
    """Return the rows with a non-null target after the warm-up period, with ``FORECAST_FEATURES`` and ``phase``."""
    return add_forecast_features(
        split_after_warm_up(panel.known(daily_df), panel), panel
    ).filter("phase != 'warm_up'")
