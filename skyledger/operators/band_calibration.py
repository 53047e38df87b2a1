"""Rolling recalibration and coverage backtests for prediction intervals (bands).

Input rows have ``actual``, ``band_low`` and ``band_high``, and the panel has one series per model's interval. Every
operation is a window or aggregate within a series, so recalibration and backtesting share a single shuffle.
"""

from itertools import product

from pyspark.sql import DataFrame

from skyledger.columns import EPSILON
from skyledger.functions.sql import aggregate, double, with_columns
from skyledger.panel import Panel

COVERED_PERCENT, CALIBRATION_ROWS = 80, 60

# The 95th percentile of the chi-square distribution with one degree of freedom.
_CRITICAL_VALUE = 3.841458820694124
# Nonconformity score: how far the actual lies outside its interval, negative when inside.
_BAND_EXCESS_SQL = "greatest(band_low - actual, actual - band_high)"


def recalibrate(
    bands: DataFrame,
    panel: Panel,
    percent: int = COVERED_PERCENT,
    rows: int = CALIBRATION_ROWS,
) -> DataFrame:
    """Add ``calibrated_low`` and ``calibrated_high``, the bounds adjusted by ``margin`` to target ``percent`` coverage.

    The margin is a quantile of the ``n_earlier`` non-null nonconformity scores in the preceding ``rows`` rows (Romano
    et al. 2019). This preserves the interval's shape and adapts to drift without leaking the current day's actual.
    Overly wide intervals get a negative margin, but never shrink past their midpoint. The margin and both calibrated
    bounds are null until there is enough history to compute the quantile.
    """
    _validate_percent(percent)
    midpoint = "(band_low + band_high) / 2"
    return with_columns(
        bands,
        {
            "_earlier": f"sort_array(collect_list({_BAND_EXCESS_SQL}) {panel.previous(rows)})"
        },
        {"n_earlier": "size(_earlier)"},
        {"margin": f"get(_earlier, int(((n_earlier + 1) * {percent} - 1) DIV 100))"},
        {
            "calibrated_low": f"IF(band_low - margin > {midpoint}, {midpoint}, band_low - margin)",
            "calibrated_high": f"IF(band_high + margin < {midpoint}, {midpoint}, band_high + margin)",
        },
    ).drop("_earlier")


def judge_coverage(
    bands: DataFrame, panel: Panel, percent: int = COVERED_PERCENT
) -> DataFrame:
    """Test whether each series' intervals achieve the nominal ``percent`` coverage.

    ``is_miscalibrated`` flags ``coverage`` over ``n_days`` that differs significantly from nominal (Kupiec 1995), and
    ``misses_in_spells`` flags misses that cluster on consecutive calendar days (Christoffersen 1998). Both likelihood
    ratio tests use the 5% level. ``interval_score`` is ``mean_width`` plus a penalty for misses, and is minimized by
    the true quantiles (Gneiting and Raftery 2007). Days with a missing actual or bound are excluded.
    """
    _validate_percent(percent)
    miss_rate = double((100 - percent) / 100)
    is_consecutive = f"datediff({panel.date}, lag({panel.date}) {panel.in_order}) = 1"
    daily_df = with_columns(
        bands.dropna(subset=["actual", "band_low", "band_high"]),
        {"_missed": f"int({_BAND_EXCESS_SQL} > {double(EPSILON)})"},
        {"_before": f"IF({is_consecutive}, lag(_missed) {panel.in_order}, NULL)"},
    )
    transitions = list(product("01", repeat=2))
    agg_exprs = {
        "n_days": "count(*)",
        "n_missed": "sum(_missed)",
        "mean_width": "avg(band_high - band_low)",
        "interval_score": f"avg(band_high - band_low + 2 / {miss_rate} * greatest({_BAND_EXCESS_SQL}, 0))",
        **{
            f"n{prev}{curr}": f"count_if(_before = {prev} AND _missed = {curr})"
            for prev, curr in transitions
        },
    }
    expected_coverage = {
        "n_missed": f"n_days * {miss_rate}",
        "(n_days - n_missed)": f"n_days * (1 - {miss_rate})",
    }
    expected_transitions = {
        f"n{a}{b}": f"(n{a}0 + n{a}1) * (n0{b} + n1{b}) / (n00 + n01 + n10 + n11)"
        for a, b in transitions
    }
    return aggregate(daily_df, panel.keys, agg_exprs).selectExpr(
        *panel.keys,
        "n_days",
        "1 - n_missed / n_days AS coverage",
        "mean_width",
        "interval_score",
        f"{_likelihood_ratio_sql(expected_coverage)} AS coverage_statistic",
        f"{_likelihood_ratio_sql(expected_transitions)} AS spell_statistic",
        f"coverage_statistic > {double(_CRITICAL_VALUE)} AS is_miscalibrated",
        f"spell_statistic > {double(_CRITICAL_VALUE)} AND n11 * n00 > n10 * n01 AS misses_in_spells",
    )


def _likelihood_ratio_sql(expected_counts: dict[str, str]) -> str:
    """Build SQL for the likelihood ratio statistic (G-test) from a mapping of observed to expected counts."""
    return " + ".join(
        f"IF({count} = 0, 0D, 2 * {count} * ln({count} / ({expected})))"
        for count, expected in expected_counts.items()
    )


def _validate_percent(percent: int) -> None:
    if not 0 < percent < 100:
        raise ValueError("A band must hold more than 0 and less than 100 percent.")
