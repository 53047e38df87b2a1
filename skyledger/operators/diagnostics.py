"""Stationarity, autocorrelation and residual diagnostics. Values are treated as consecutive; date gaps are ignored."""

from dataclasses import replace

from pyspark.sql import DataFrame

from skyledger.columns import EPSILON
from skyledger.functions.correlograms import (
    bartlett_error,
    durbin_levinson,
    lagged_products,
    ljung_box_statistic,
)
from skyledger.functions.distributions import (
    chi_square_tail,
    normal_density,
    normal_quantile,
)
from skyledger.functions.sql import aggregate, double, polynomial, with_columns
from skyledger.functions.stats import bin_index
from skyledger.kernels.unit_root import dickey_fuller, p_value
from skyledger.operators.grouped import Columns, apply_per_series
from skyledger.operators.profiles import count_bins
from skyledger.panel import Panel
from skyledger.runtime import repartition_for_compute

SIGNIFICANCE = 0.05
BAND_Z = 1.959964
MIN_UNIT_ROOT_VALUES = 30

# MacKinnon's (2010) critical values of the Dickey-Fuller statistic, as polynomials in 1/n, constant term first.
_CRITICAL_VALUES = {
    "critical_value_1pct": (-3.43035, -6.5393, -16.786, -79.433),
    "critical_value_5pct": (-2.86154, -2.8903, -4.234, -40.040),
    "critical_value_10pct": (-2.56677, -1.5384, -2.809),
}


def run_unit_root_tests(daily_df: DataFrame, panel: Panel) -> DataFrame:
    """Run the augmented Dickey-Fuller test on each series, skipping those that are too short or constant."""
    value_col = panel.value

    def run_adf_test(series: Columns) -> dict[str, list]:
        values = series[value_col]
        is_testable = (
            len(values) >= MIN_UNIT_ROOT_VALUES and values.min() < values.max()
        )
        results = [dickey_fuller(values)] if is_testable else []
        return {
            "adf_statistic": [statistic for statistic, _ in results],
            "p_value": [p_value(statistic) for statistic, _ in results],
            "n_lags_used": [n_lags for _, n_lags in results],
            "n_observations": [len(values) - 1 - n_lags for _, n_lags in results],
        }

    output_schema = (
        "adf_statistic double, p_value double, n_lags_used int, n_observations bigint"
    )
    results_df = apply_per_series(
        repartition_for_compute(panel.known(daily_df), *panel.keys),
        panel,
        [value_col],
        run_adf_test,
        output_schema,
    )
    result_exprs = {
        "is_stationary": f"coalesce(p_value < {SIGNIFICANCE}, false)",
        "p_value": "round(p_value, 6)",
    }
    return with_columns(results_df, result_exprs)


def explain_unit_root_tests(results_df: DataFrame) -> DataFrame:
    """Add the critical values for each test's sample size and a human-readable conclusion."""
    critical_value_exprs = [
        f"round({polynomial('1 / n_observations', coefficients)}, 4) AS {name}"
        for name, coefficients in _CRITICAL_VALUES.items()
    ]
    conclusion_expr = "IF(is_stationary, 'Stationary (reject H0)', 'Non-stationary (fail to reject H0)') AS conclusion"
    return results_df.selectExpr(
        "* EXCEPT (is_stationary)",
        *critical_value_exprs,
        "is_stationary",
        conclusion_expr,
    )


def stack_levels_and_differences(
    daily_df: DataFrame, panel: Panel
) -> tuple[DataFrame, Panel]:
    """Return each series' levels and first differences in long format, and a panel also keyed by ``series_kind``."""
    value_col = panel.value
    series_df = repartition_for_compute(panel.known(daily_df), *panel.keys)
    differenced_df = with_columns(
        series_df, {"change": f"{value_col} - lag({value_col}) {panel.in_order}"}
    )
    stack_expr = f"stack(2, 'level', {value_col}, 'difference', change) AS (series_kind, {value_col})"
    return differenced_df.selectExpr(*panel.row_key, stack_expr).filter(
        f"{value_col} IS NOT NULL"
    ), panel.split_by("series_kind")


def _compute_correlograms(
    series_df: DataFrame, panel: Panel, max_lag: int
) -> DataFrame:
    """Return one row per series with its length ``n`` and its ``correlogram`` (null for a constant series)."""
    value_col = panel.value
    agg_exprs = {
        "n": "count(*)",
        "is_flat": f"max({value_col}) - min({value_col}) < {EPSILON}",
        "mean": f"avg({value_col})",
        "days": f"sort_array(collect_list(({panel.date}, {value_col})))",
    }
    # A series is bounded by its date range, so it fits in one array. This generates far less code than a window per lag.
    return with_columns(
        aggregate(series_df, panel.keys, agg_exprs),
        {"deviations": f"transform(days, day -> day.{value_col} - mean)"},
        {"products": f"IF(is_flat, NULL, {lagged_products('deviations', max_lag)})"},
    ).selectExpr(
        *panel.keys,
        "n",
        "transform(products, product -> product / products[0]) AS correlogram",
    )


def autocorrelations(
    series_df: DataFrame, panel: Panel, max_lag: int = 40
) -> DataFrame:
    """Compute ``acf`` and its 95% confidence half-width at each ``lag_no`` of each non-constant series."""
    acf_df = _compute_correlograms(series_df, panel, max_lag).selectExpr(
        "*", "posexplode(slice(correlogram, 1, n)) AS (lag_no, acf)"
    )
    band_expr = f"IF(lag_no = 0, 0D, {double(BAND_Z)} * {bartlett_error('correlogram', 'n', 'lag_no')}) AS band"
    return acf_df.selectExpr(*panel.keys, "lag_no", "acf", band_expr)


def partial_autocorrelations(
    series_df: DataFrame, panel: Panel, max_lag: int = 40
) -> DataFrame:
    """Compute ``pacf`` and its 95% confidence half-width for each non-constant series, at lags below half its length."""
    pacf_expr = durbin_levinson("correlogram", f"least({max_lag}, n DIV 2 - 1)")
    pacf_df = _compute_correlograms(series_df, panel, max_lag).selectExpr(
        "*", f"posexplode({pacf_expr}) AS (lag_no, pacf)"
    )
    return pacf_df.selectExpr(
        *panel.keys,
        "lag_no",
        "pacf",
        f"IF(lag_no = 0, 0D, {double(BAND_Z)} / sqrt(n)) AS band",
    )


def ljung_box(residuals_df: DataFrame, panel: Panel, max_lag: int = 10) -> DataFrame:
    """Run Ljung-Box tests on the residuals (for autocorrelation) and squared residuals (for heteroskedasticity)."""
    value_col = panel.value
    stacked_df = residuals_df.selectExpr(
        *panel.row_key,
        f"stack(2, false, {value_col}, true, {value_col} * {value_col}) AS (is_squared, tested)",
    )
    correlograms_df = aggregate(
        _compute_correlograms(
            stacked_df, replace(panel.split_by("is_squared"), value="tested"), max_lag
        ).filter(f"n > {max_lag}"),
        [*panel.keys, "n"],
        {
            "plain": "min_by(correlogram, is_squared)",
            "squared": "max_by(correlogram, is_squared)",
        },
    )
    results_df = with_columns(
        correlograms_df,
        {"lag_no": f"explode(sequence(1, {max_lag}))"},
        {
            "lb_stat": ljung_box_statistic("plain", "n", "lag_no"),
            "squared_lb_stat": ljung_box_statistic("squared", "n", "lag_no"),
        },
        {
            "lb_pvalue": f"round({chi_square_tail('lb_stat', 'lag_no')}, 4)",
            "squared_lb_pvalue": f"round({chi_square_tail('squared_lb_stat', 'lag_no')}, 4)",
        },
    )
    return results_df.selectExpr(
        *panel.keys,
        "lag_no",
        "plain[lag_no] AS residual_acf",
        "lb_stat",
        "lb_pvalue",
        "squared_lb_stat",
        "squared_lb_pvalue",
        f"coalesce(min(lb_pvalue) {panel.whole} < {SIGNIFICANCE}, false) AS autocorrelated",
        f"coalesce(min(squared_lb_pvalue) {panel.whole} < {SIGNIFICANCE}, false) AS heteroskedastic",
    )


def compute_residual_histograms(
    residuals_df: DataFrame, panel: Panel, n_bins: int = 40
) -> DataFrame:
    """Compute a density histogram and the fitted normal density for each non-constant series."""
    value_col = panel.value
    stats_exprs = {
        "low": f"min({value_col}) {panel.whole}",
        "high": f"max({value_col}) {panel.whole}",
        "mean": f"avg({value_col}) {panel.whole}",
        "deviation": f"stddev({value_col}) {panel.whole}",
    }
    bin_width = f"((high - low) / {n_bins})"
    non_constant_df = with_columns(residuals_df, stats_exprs).filter(
        f"high - low >= {EPSILON}"
    )
    counts_df = count_bins(
        non_constant_df,
        [*panel.keys, *stats_exprs],
        bin_index(value_col, "low", bin_width, n_bins),
        n_bins,
    )
    return with_columns(
        counts_df, {"bin_centre": f"low + (bin_no + 0.5D) * {bin_width}"}
    ).selectExpr(
        *panel.keys,
        "bin_no",
        "bin_centre",
        "n_values",
        f"n_values / (n_total * {bin_width}) AS density",
        f"{normal_density('bin_centre', 'mean', 'deviation')} AS normal_density",
    )


def compute_qq_points(residuals_df: DataFrame, panel: Panel) -> DataFrame:
    """Compute normal Q-Q points at Filliben's plotting positions for each series with at least two values."""
    ranked_df = with_columns(
        residuals_df,
        {
            "order_no": f"bigint(row_number() {panel.ordered_by(panel.value)})",
            "n": f"count(*) {panel.whole}",
        },
    )
    # Plotting positions are symmetric. Computing them from the nearer tail keeps the quantiles symmetric too.
    positions_df = with_columns(
        ranked_df.filter("n >= 2"),
        {"from_end": "least(order_no, n + 1 - order_no)"},
        {
            "p": "IF(from_end = 1, -expm1(ln(0.5D) / n), (from_end - 0.3175D) / (n + 0.365D))"
        },
    )
    quantile_expr = (
        f"sign(n + 1 - 2 * order_no) * {normal_quantile('p')} AS normal_quantile"
    )
    return positions_df.selectExpr(*panel.keys, "order_no", panel.value, quantile_expr)
