"""Distribution profiling: summary statistics, histograms, density curves and box plot statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skyledger.functions.distributions import normal_density
from skyledger.functions.sql import (
    aggregate,
    array,
    double,
    quote,
    string,
    with_columns,
)
from skyledger.functions.stats import (
    bin_index,
    nan_to_null,
    is_out_of_bounds,
    sorted_quantile,
)
from skyledger.operators.cleaning import FENCE_FACTOR, fences
from skyledger.operators.frames import summarize_columns
from skyledger.operators.quantiles import QUARTILES, column_quantiles
from skyledger.panel import Panel
from skyledger.runtime import run_in_parallel
from skyledger.sources.literals import create_local_dataframe

WHISKER_FACTOR = 1.5
_QUARTILE_NAMES = ("q1", "median_value", "q3")
# Maximum relative rank error of approximate quantiles.
RANK_TOLERANCE = 0.0005
# Binning at this resolution keeps a density curve within 0.5% of the exact one.
_BINS_PER_BANDWIDTH = 32


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each column."""
    moments, order_stats = run_in_parallel(
        df.sparkSession,
        lambda: _collect_moments(df, columns),
        lambda: column_quantiles(df, columns, QUARTILES),
    )
    rows = [
        (
            *leading_fields,
            *map(order_stats[leading_fields[0]].quantile, QUARTILES),
            high,
        )
        for *leading_fields, high in moments
    ]
    return create_local_dataframe(
        df.sparkSession,
        rows,
        "measure_name string, n_values bigint, mean_value double, std_value double, "
        "min_value double, q1 double, median_value double, q3 double, max_value double",
    )


def estimate_fences(
    df: DataFrame, columns: Sequence[str], factor: float = FENCE_FACTOR
) -> DataFrame:
    """Estimate each column's quartiles within ``RANK_TOLERANCE`` and derive its IQR outlier fences."""
    rows = []
    for name, stats in column_quantiles(df, columns, QUARTILES, RANK_TOLERANCE).items():
        q1, median, q3 = map(stats.quantile, QUARTILES)
        rows.append(
            (
                name,
                stats.n_values,
                q1,
                median,
                q3,
                *(fences(q1, q3, factor) if stats.n_values else [None] * 2),
            )
        )
    return create_local_dataframe(
        df.sparkSession,
        rows,
        "measure_name string, n_values bigint, q1 double, median_value double, q3 double, "
        "lower_fence double, upper_fence double",
    )


def count_bins(
    df: DataFrame, keys: Sequence[str], bin_expr: str, n_bins: int
) -> DataFrame:
    """Return ``n_values`` per group and bin, including empty bins, along with each group's ``n_total``."""
    counts_df = aggregate(df, [*keys, f"{bin_expr} AS bin_no"], {"n": "count(*)"})
    groups_df = aggregate(
        counts_df,
        keys,
        {"n_total": "sum(n)", "filled": "map_from_entries(collect_list((bin_no, n)))"},
    )
    return with_columns(
        groups_df,
        {"bin_no": f"explode(sequence(0, {n_bins - 1}))"},
        {"n_values": "coalesce(filled[bin_no], 0)"},
    ).drop("filled")


def histograms(df: DataFrame, columns: Sequence[str], n_bins: int = 50) -> DataFrame:
    """Compute equal-width density histograms from each column's min to max. Constant columns use a range of width 1."""
    lower_bounds, bin_widths = [], []
    for _, low, high in summarize_columns(
        df, columns, {"low": "min({0})", "high": "max({0})"}
    ).collect():
        if low == high:
            low = (low or 0.0) - 0.5
            high = (high or 0.0) + 0.5
        lower_bounds.append(low)
        bin_widths.append((high - low) / n_bins)
    low = _slot_lookup_sql(lower_bounds)
    width = _slot_lookup_sql(bin_widths)
    counts_df = count_bins(
        _unpivot_values(df, columns),
        ["slot"],
        bin_index("value", low, width, n_bins),
        n_bins,
    )
    return counts_df.selectExpr(
        f"{array(map(string, columns))}[slot] AS measure_name",
        "bin_no",
        f"{low} + bin_no * {width} AS bin_left",
        f"{low} + (bin_no + 1) * {width} AS bin_right",
        "n_values",
        f"n_values / (n_total * {width}) AS density",
    )


def density_curves(
    df: DataFrame, columns: Sequence[str], n_points: int = 200
) -> DataFrame:
    """Compute Gaussian kernel density estimates with Scott's bandwidth on a uniform grid over each column's range.

    Values are first averaged into bins much narrower than the bandwidth, so the kernel is evaluated per bin
    rather than per row. Columns with fewer than two distinct values are skipped.
    """
    non_constant_stats = [
        stats for stats in _collect_moments(df, columns) if stats.low != stats.high
    ]
    if not non_constant_stats:
        return create_local_dataframe(
            df.sparkSession,
            [],
            "measure_name string, point_no int, x double, density double",
        )
    names = [stats.measure_name for stats in non_constant_stats]
    low = _slot_lookup_sql([stats.low for stats in non_constant_stats])
    span = _slot_lookup_sql([stats.high - stats.low for stats in non_constant_stats])
    bandwidth = _slot_lookup_sql(
        [stats.deviation * stats.n**-0.2 for stats in non_constant_stats]
    )

    bin_expr = f"floor((value - {low}) / {bandwidth} * {_BINS_PER_BANDWIDTH}) AS pool"
    bins_df = aggregate(
        _unpivot_values(df, names),
        ["slot", bin_expr],
        {"n": "count(*)", "centre": "avg(value)"},
    )
    grid_df = with_columns(
        bins_df,
        {"point_no": f"explode(sequence(0, {n_points - 1}))"},
        {"x": f"{low} + point_no * {span} / {n_points - 1}"},
    )
    density_expr = f"sum(n * {normal_density('x', 'centre', bandwidth)}) / sum(n)"
    curves_df = aggregate(grid_df, ["slot", "point_no", "x"], {"density": density_expr})
    return curves_df.selectExpr(
        f"{array(map(string, names))}[slot] AS measure_name", "point_no", "x", "density"
    )


def monthly_boxplot_stats(daily_df: DataFrame, panel: Panel) -> DataFrame:
    """Compute quartiles, whiskers and outliers per series and calendar month. Groups hold at most 31 values per year."""
    monthly_df = aggregate(
        panel.known(daily_df),
        [*panel.keys, f"month({panel.date}) AS month"],
        {"n_days": "count(*)", "ordered": f"sort_array(collect_list({panel.value}))"},
    )
    max_whisker_length = f"{double(WHISKER_FACTOR)} * (q3 - q1)"
    is_outlier = is_out_of_bounds(
        "v", f"q1 - {max_whisker_length}", f"q3 + {max_whisker_length}"
    )
    return with_columns(
        monthly_df,
        {
            name: sorted_quantile("ordered", probability)
            for name, probability in zip(_QUARTILE_NAMES, QUARTILES, strict=True)
        },
        {"ordinary": f"filter(ordered, v -> NOT {is_outlier})"},
        {
            "whisker_low": "least(q1, array_min(ordinary))",
            "whisker_high": "greatest(q3, array_max(ordinary))",
            "outliers": f"filter(ordered, v -> {is_outlier})",
        },
    ).drop("ordered", "ordinary")


def _collect_moments(df: DataFrame, columns: Sequence[str]) -> list:
    moments = {
        "n": "count({0})",
        "mean": "avg({0})",
        "deviation": "stddev({0})",
        "low": "min({0})",
        "high": "max({0})",
    }
    return summarize_columns(df, columns, moments).collect()


def _unpivot_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot the columns into ``value``, dropping null and NaN. ``slot`` is the index of the source column."""
    values = array(nan_to_null(f"double({quote(name)})") for name in columns)
    return df.selectExpr(f"posexplode({values}) AS (slot, value)").filter(
        "value IS NOT NULL"
    )


def _slot_lookup_sql(constants: Sequence[float]) -> str:
    return f"{array(map(double, constants))}[slot]"
