"""Pearson correlations between columns."""

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import DataFrame

from skyledger.columns import EPSILON
from skyledger.functions.sql import (
    aggregate,
    array,
    double,
    quote,
    string,
    with_columns,
)
from skyledger.operators.frames import replace_nan_with_null
from skyledger.panel import Panel
from skyledger.sources.literals import create_local_dataframe

Pairs = Sequence[tuple[str, str]]

_CENTRING_SAMPLE_ROWS = 1000


def _correlate(
    df: DataFrame, keys: Sequence[str], pairs: Pairs, flat_range: float = 0.0
) -> DataFrame:
    """Compute ``n_pairs`` and ``r`` per group and pair index, using rows where both values are present.

    ``r`` is null if either column's range is at most ``flat_range``. Spark's ``corr`` raises on constant columns.
    """
    pair_structs = array(
        f"struct({pair_idx} AS slot, double({quote(a)}) AS a, double({quote(b)}) AS b)"
        for pair_idx, (a, b) in enumerate(pairs)
    )
    values_df = (
        replace_nan_with_null(df)
        .selectExpr(*keys, f"inline({pair_structs})")
        .filter("a IS NOT NULL AND b IS NOT NULL")
    )
    has_variance = f"least(max(a) - min(a), max(b) - min(b)) > {flat_range}"
    r = "greatest(-1D, least(1D, covar_pop(a, b) / sqrt(covar_pop(a, a) * covar_pop(b, b))))"
    return aggregate(
        values_df,
        [*keys, "slot"],
        {"n_pairs": "count(*)", "r": f"IF({has_variance}, {r}, NULL)"},
    )


def _add_pair_names(corr_df: DataFrame, pairs: Pairs) -> DataFrame:
    rows = [(pair_idx, *pair) for pair_idx, pair in enumerate(pairs)]
    names_df = create_local_dataframe(
        corr_df.sparkSession, rows, "slot int, measure_a string, measure_b string"
    )
    return (
        names_df.join(corr_df, "slot", "left")
        .select("measure_a", "measure_b", "n_pairs", "r")
        .fillna({"n_pairs": 0})
    )


def correlate_pairs(df: DataFrame, pairs: Pairs, flat_range: float = 0.0) -> DataFrame:
    """Correlate column pairs in a single pass. Returns one row per pair, even if it has no complete observations."""
    return _add_pair_names(_correlate(df, [], pairs, flat_range), pairs)


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Correlate every unordered pair of up to 63 columns using pairwise-complete observations.

    To avoid exploding rows per pair, sums and cross products are aggregated by null bitmask, and each pair combines the
    groups in which both its columns are present. Values are first centred on the median of the first rows, which leaves
    the correlations unchanged but keeps the sums of squares numerically stable.
    """
    columns = sorted(columns)
    indices = range(len(columns))
    values_df = replace_nan_with_null(df).selectExpr(
        *(f"double({quote(name)}) AS x{i}" for i, name in enumerate(columns))
    )
    medians = (
        values_df.limit(_CENTRING_SAMPLE_ROWS)
        .selectExpr(*(f"coalesce(median(x{i}), 0D)" for i in indices))
        .first()
    )
    centred_df = with_columns(
        values_df,
        {f"d{i}": f"coalesce(x{i} - {double(medians[i])}, 0D)" for i in indices},
    )
    moments = {
        "n": "count(*)",
        **{
            f"{agg_fn}{i}": f"{agg_fn}(x{i})"
            for i in indices
            for agg_fn in ("min", "max")
        },
        **{f"sum{i}": f"sum(d{i})" for i in indices},
        **{
            f"sum{i}_{j}": f"sum(d{i} * d{j})"
            for i, j in combinations_with_replacement(indices, 2)
        },
    }
    null_bitmask = " | ".join(f"IF(x{i} IS NULL, {2**i}L, 0L)" for i in indices)
    pair_structs = array(
        f"struct({pair_idx} AS slot, n, min{a} AS min_a, max{a} AS max_a, min{b} AS min_b, max{b} AS max_b, "
        f"sum{a} AS a, sum{b} AS b, sum{a}_{a} AS aa, sum{a}_{b} AS ab, sum{b}_{b} AS bb)"
        for pair_idx, (a, b) in enumerate(combinations(indices, 2))
    )
    partials_df = (
        aggregate(centred_df, [f"{null_bitmask} AS pattern"], moments)
        .selectExpr(f"inline({pair_structs})")
        .dropna()
    )
    aa, ab, bb = (
        f"(sum({x}{y}) - sum({x}) * sum({y}) / sum(n))" for x, y in ("aa", "ab", "bb")
    )
    has_variance = (
        f"min(min_a) < max(max_a) AND min(min_b) < max(max_b) AND {aa} * {bb} > 0"
    )
    r = f"IF({has_variance}, greatest(-1D, least(1D, {ab} / sqrt({aa} * {bb}))), NULL)"
    return _add_pair_names(
        aggregate(partials_df, ["slot"], {"n_pairs": "sum(n)", "r": r}),
        list(combinations(columns, 2)),
    )


def complete_case_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the full symmetric correlation matrix in long format, using rows with all ``columns`` present."""
    pairs = list(combinations_with_replacement(columns, 2))
    upper_triangle = correlate_pairs(
        df.dropna(subset=list(columns)), pairs, flat_range=EPSILON
    )
    symmetric_pairs = "array(struct(measure_a, measure_b), struct(measure_b AS measure_a, measure_a AS measure_b))"
    return upper_triangle.selectExpr(f"inline(array_distinct({symmetric_pairs}))", "r")


def pivot_to_square(long_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pivot a long-format matrix to one row and one column per measure, both in the order of ``columns``."""
    pivot_exprs = {
        name: f"max(IF(measure_b = {string(name)}, r, NULL))" for name in columns
    }
    wide_df = aggregate(long_df, ["measure_a AS measure_name"], pivot_exprs)
    sort_key = f"array_position({array(map(string, columns))}, measure_name)"
    return with_columns(wide_df, {"place": sort_key}).orderBy("place").drop("place")


def rank_by_correlation(
    daily_df: DataFrame, panel: Panel, measures: Sequence[str]
) -> DataFrame:
    """Rank measures per series by ascending correlation with its value, omitting those with under two paired days."""
    corr_df = _correlate(
        daily_df, panel.keys, [(name, panel.value) for name in measures]
    ).filter("n_pairs >= 2")
    named_df = corr_df.selectExpr(
        *panel.keys,
        f"{array(map(string, measures))}[slot] AS measure_name",
        "n_pairs AS n_days",
        "r",
    )
    return with_columns(
        named_df,
        {
            "r_rank": f"row_number() {panel.ordered_by('round(r, 9) NULLS LAST, measure_name')}"
        },
    )
