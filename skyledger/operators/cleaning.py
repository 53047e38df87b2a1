"""Deduplication, imputation, outlier handling and encoding for raw reports.

Reports are shuffled once, for deduplication. One pass over the numeric columns and one over the string columns then
fit all fill values, outlier fences and category codes, which are applied as a projection.
"""

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import ClassVar, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.columns import (
    CATEGORICAL_COLUMNS,
    COUNTRY_COL,
    DATE_COL,
    EPSILON,
    MEASURES,
    TIME_COL,
)
from skyledger.functions.calendar import parse_report_time
from skyledger.functions.sql import (
    aggregate,
    array,
    double,
    quote,
    string,
    with_columns,
)
from skyledger.functions.stats import clip
from skyledger.functions.text import strip_whitespace
from skyledger.operators.categories import (
    SMALL_CODEBOOK_BYTES,
    encode,
    assign_category_codes,
    value_counts,
    summarize_categories,
)
from skyledger.operators.frames import (
    fingerprint_exprs,
    numeric_columns,
    existing_columns,
    text_columns,
    replace_nan_with_null,
)
from skyledger.operators.quantiles import (
    QUARTILES,
    OrderStatistics,
    interpolate,
    order_statistics,
)
from skyledger.runtime import checkpoint, run_in_parallel, stage
from skyledger.sources.literals import create_local_dataframe

# Values more than this many interquartile ranges beyond the quartiles are outliers.
FENCE_FACTOR = 3.0
UNKNOWN = "Unknown"

Bounds = Mapping[str, tuple[float, float]]
_UNBOUNDED = (-math.inf, math.inf)


@dataclass(frozen=True)
class NumericRule:
    """Cleaning steps for one numeric column, in order: fill nulls, clip to bounds, replace outliers beyond the fences."""

    fill: float | None = None
    bounds: tuple[float, float] = _UNBOUNDED
    fences: tuple[float, float] | None = None
    replacement: float | None = None

    def clipped(self, value: float) -> float:
        return min(max(value, self.bounds[0]), self.bounds[1])

    def cleaned(self, value: float) -> float:
        low, high = self.ordinary_range
        return self.clipped(value) if low <= value <= high else self.replacement

    @property
    def ordinary_range(self) -> tuple[float, float]:
        """The range of non-outlier raw values. Clipping runs first, so a fence outside the bounds has no effect."""
        low, high = self.fences or _UNBOUNDED
        low, high = low - EPSILON, high + EPSILON
        return (low if low > self.bounds[0] else -math.inf), (
            high if high < self.bounds[1] else math.inf
        )

    def expression(self, value: str) -> str:
        """Compile the rule to a single SQL ``CASE`` that returns the original value or one of three constants."""
        if self.fill is None:
            return clip(value, *self.bounds)
        low, high = map(self.clipped, self.ordinary_range)
        return (
            f"CASE WHEN {value} IS NULL THEN {double(self.cleaned(self.fill))}"
            f" WHEN {value} < {double(low)} THEN {double(self.cleaned(-math.inf))}"
            f" WHEN {value} > {double(high)} THEN {double(self.cleaned(math.inf))} ELSE {value} END"
        )


@dataclass(frozen=True)
class CleaningModel:
    """Cleaning parameters fitted on deduplicated reports, reusable to clean new reports consistently.

    ``book`` is the codebook mapping each ``column_name`` and ``category`` to a ``code``. ``is_small`` indicates
    whether each encoded column's entries are small enough to broadcast.
    """

    TABLES: ClassVar = (
        "cleaning_number_rules",
        "cleaning_text_fills",
        "cleaning_code_book",
    )

    rules: Mapping[str, NumericRule]
    text_fills: Mapping[str, str]
    is_small: Mapping[str, bool]
    book: DataFrame

    def apply(self, deduped_df: DataFrame) -> DataFrame:
        """Fill nulls, clip, replace outliers and encode categories. Unseen categories get a null code."""
        df = deduped_df.withColumns(
            {
                n: F.coalesce(quote(n), F.lit(fill))
                for n, fill in self.text_fills.items()
            }
        )
        for name, is_small in self.is_small.items():
            df = encode(df, name, self.book, is_small)
        return apply_numeric_rules(df, self.rules)

    def as_tables(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Serialize the model to three DataFrames, in the order of ``TABLES``."""
        rule_rows = [
            (name, rule.fill, rule.bounds, rule.fences, rule.replacement)
            for name, rule in self.rules.items()
        ]
        rule_schema = "name string, fill double, bounds array<double>, fences array<double>, replacement double"
        text_rows = [
            (name, fill, self.is_small.get(name))
            for name, fill in self.text_fills.items()
        ]
        spark = self.book.sparkSession
        text_schema = "name string, fill string, has_small_book boolean"
        return (
            create_local_dataframe(spark, rule_rows, rule_schema),
            create_local_dataframe(spark, text_rows, text_schema),
            self.book,
        )

    @classmethod
    def from_tables(
        cls, rules_df: DataFrame, text_fills_df: DataFrame, codebook: DataFrame
    ) -> "CleaningModel":
        """Load a model from the output of ``as_tables``. Collects one row per column to the driver."""
        rules = {
            name: NumericRule(
                fill, tuple(bounds), fences and tuple(fences), replacement
            )
            for name, fill, bounds, fences, replacement in rules_df.collect()
        }
        text_rows = {row.name: row for row in text_fills_df.collect()}
        is_small = {
            name: text_rows[name].has_small_book
            for name in CATEGORICAL_COLUMNS
            if name in text_rows
        }
        return cls(
            rules,
            {name: row.fill for name, row in text_rows.items()},
            is_small,
            codebook,
        )


class CleaningResult(NamedTuple):
    """The cleaned reports and a single-row summary of dropped and corrected record counts.

    ``copies`` holds every distinct report before imputation with its ``n_copies``, including invalid timestamps.
    """

    reports: DataFrame
    tally: DataFrame
    copies: DataFrame
    model: CleaningModel | None = None


def collect_bounds(bounds_df: DataFrame, columns: Sequence[str]) -> Bounds:
    """Collect physical bounds for the ``columns`` listed in the bounds table, which has at most one row per column."""
    rows = bounds_df.filter(F.col("measure_name").isin(*columns)).collect()
    return {row.measure_name: (row.lower_bound, row.upper_bound) for row in rows}


def parse_times(reports: DataFrame) -> DataFrame:
    """Parse the report timestamp and add a date column. Both are null if the timestamp is invalid."""
    return with_columns(
        reports,
        {TIME_COL: parse_report_time(TIME_COL)},
        {DATE_COL: f"CAST({TIME_COL} AS DATE)"},
    )


def normalize_countries(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Trim country names and correct known misspellings, flagging corrected rows with ``name_corrected``.

    No broadcast hint is used: Spark automatically broadcasts the alias table if it is small enough.
    """
    corrections = aliases.selectExpr("spelling", f"{COUNTRY_COL} AS correction")
    trimmed_df = with_columns(df, {COUNTRY_COL: strip_whitespace(COUNTRY_COL)})
    joined_df = trimmed_df.join(
        corrections, F.expr(f"{COUNTRY_COL} = spelling"), "left"
    )
    correction_exprs = {
        COUNTRY_COL: f"coalesce(correction, {COUNTRY_COL})",
        "name_corrected": "correction IS NOT NULL",
    }
    return with_columns(joined_df, correction_exprs).drop("spelling", "correction")


def clip_to_bounds(df: DataFrame, bounds: Bounds) -> DataFrame:
    """Clip physically impossible values to the nearest bound, preserving nulls."""
    return with_columns(
        df,
        {
            name: clip(quote(name), *bounds[name])
            for name in existing_columns(df, bounds)
        },
    )


def deduplicate_reports(
    raw_df: DataFrame, aliases: DataFrame, columns: Sequence[str] | None = None
) -> CleaningResult:
    """Normalize countries, deduplicate on all columns and drop reports with invalid timestamps.

    Duplicates are partially aggregated before the shuffle, so a heavily duplicated report does not cause skew. If
    ``columns`` is given, the remaining columns are shuffled as a 16-byte fingerprint.
    """
    reports = normalize_countries(parse_times(replace_nan_with_null(raw_df)), aliases)
    output_cols = list(columns or [*raw_df.columns, DATE_COL])
    excluded_cols = [name for name in raw_df.columns if name not in output_cols]
    hash_exprs = fingerprint_exprs(reports, excluded_cols) if excluded_cols else {}
    group_keys = [quote(name) for name in dict.fromkeys([*output_cols, DATE_COL])]
    count_exprs = {"n_copies": "count(*)", "n_corrected": "count_if(name_corrected)"}
    deduped_df = stage(
        aggregate(
            with_columns(reports, hash_exprs), [*group_keys, *hash_exprs], count_exprs
        ).drop(*hash_exprs)
    )

    has_valid_time = f"{DATE_COL} IS NOT NULL"
    metric_exprs = {
        "n_raw_rows": "sum(n_copies)",
        "n_dropped_times": f"sum(n_copies) FILTER (WHERE NOT {has_valid_time})",
        "n_corrected_names": f"sum(n_corrected) FILTER (WHERE {has_valid_time})",
        "n_removed_repeats": f"sum(n_copies - 1) FILTER (WHERE {has_valid_time})",
        "n_clean_rows": f"count_if({has_valid_time})",
    }
    valid_df = deduped_df.filter(has_valid_time).selectExpr(*map(quote, output_cols))
    return CleaningResult(
        valid_df, aggregate(deduped_df, [], metric_exprs).fillna(0), deduped_df
    )


def fences(q1: float, q3: float, factor: float = FENCE_FACTOR) -> tuple[float, float]:
    """Return the lower and upper Tukey fences for outlier detection."""
    return q1 - factor * (q3 - q1), q3 + factor * (q3 - q1)


def fit_numeric_rules(
    df: DataFrame,
    bounds: Bounds,
    outlier_cols: Collection[str] = MEASURES,
    factor: float = FENCE_FACTOR,
) -> dict[str, NumericRule]:
    """Fit a rule per numeric column with median imputation, bounds and, for ``outlier_cols``, outlier fences.

    Fences are defined on the imputed and clipped column but need no second pass. Imputation inserts a run of equal
    values at the middle of the sorted column and clipping preserves order, so the raw order statistics suffice.
    """
    imputed_positions = [f"{double(q)} * (n_values + n_missing - 1)" for q in QUARTILES]
    positions = [
        "0.5D * (n_values - 1)",
        *imputed_positions,
        *[f"{pos} - n_missing" for pos in imputed_positions],
    ]
    return {
        name: _build_numeric_rule(
            stats,
            bounds.get(name, _UNBOUNDED),
            factor if name in outlier_cols else None,
        )
        for name, stats in order_statistics(df, numeric_columns(df), positions).items()
    }


def _build_numeric_rule(
    stats: OrderStatistics, bounds: tuple[float, float], factor: float | None
) -> NumericRule:
    rule = NumericRule(stats.quantile(0.5), bounds)
    if rule.fill is None or factor is None:
        return rule
    imputed_ranks = range(stats.n_values // 2, stats.n_values // 2 + stats.n_missing)

    def get_clipped_value(rank: int) -> float:
        raw_rank = rank if rank < imputed_ranks.start else rank - len(imputed_ranks)
        return rule.clipped(
            rule.fill if rank in imputed_ranks else stats.at_rank[raw_rank]
        )

    q1, median, q3 = (
        interpolate(get_clipped_value, stats.n_values + stats.n_missing, q)
        for q in QUARTILES
    )
    return replace(rule, fences=fences(q1, q3, factor), replacement=median)


def apply_numeric_rules(df: DataFrame, rules: Mapping[str, NumericRule]) -> DataFrame:
    """Fill nulls, clip and replace outliers according to each column's rule."""
    return with_columns(
        df, {name: rule.expression(quote(name)) for name, rule in rules.items()}
    )


def count_changes(df: DataFrame, rules: Mapping[str, NumericRule]) -> DataFrame:
    """Return each rule's parameters and the number of values it fills, clips and replaces in ``df``."""
    struct_exprs = []
    for name, rule in rules.items():
        imputed_sql = f"coalesce({quote(name)}, {double(rule.fill)})"
        n_clipped, n_replaced = (
            f"count_if({imputed_sql} < {double(low)} OR {imputed_sql} > {double(high)})"
            for low, high in (rule.bounds, rule.ordinary_range)
        )
        lower_fence, upper_fence = rule.fences or (None, None)
        struct_exprs.append(f"""struct(
                {string(name)} AS measure_name,
                {double(rule.fill)} AS fill_value,
                count({imputed_sql}) - count({quote(name)}) AS n_filled,
                {n_clipped} AS n_clipped,
                {double(lower_fence)} AS lower_fence,
                {double(upper_fence)} AS upper_fence,
                {double(rule.replacement)} AS replacement_value,
                {n_replaced} AS n_replaced)""")
    return df.selectExpr(f"{array(struct_exprs)} AS changes").selectExpr(
        "inline(changes)"
    )


def _fit_text(
    df: DataFrame, categorical_cols: Sequence[str], threshold_bytes: int
) -> tuple[dict, dict, DataFrame]:
    """Return each string column's mode, plus the broadcast flags and codebook for ``categorical_cols``."""
    columns, categorical_cols = text_columns(df), existing_columns(df, categorical_cols)
    counts_schema = "column_name string, category string, n_rows bigint"
    counts = (
        checkpoint(value_counts(df, columns))
        if columns
        else create_local_dataframe(df.sparkSession, [], counts_schema)
    )
    summaries = summarize_categories(counts) if columns else {}
    is_small = {
        name: name not in summaries or summaries[name].n_bytes <= threshold_bytes
        for name in categorical_cols
    }
    fallback_df = create_local_dataframe(
        df.sparkSession,
        [(name, UNKNOWN, 0) for name in categorical_cols if name not in summaries],
        counts_schema,
    )
    codebook = assign_category_codes(
        counts.filter(F.col("column_name").isin(categorical_cols)).union(fallback_df),
        all(is_small.values()),
    )
    return (
        {
            name: summaries[name].commonest if name in summaries else UNKNOWN
            for name in columns
        },
        is_small,
        codebook,
    )


def fit_cleaning(
    deduped_df: DataFrame,
    bounds: Bounds,
    categorical_cols: Sequence[str] = CATEGORICAL_COLUMNS,
    threshold_bytes: int = SMALL_CODEBOOK_BYTES,
) -> CleaningModel:
    """Fit fill values, outlier fences and category codes, running the numeric and string passes concurrently."""
    rules, text_params = run_in_parallel(
        deduped_df.sparkSession,
        lambda: fit_numeric_rules(deduped_df, bounds),
        lambda: _fit_text(deduped_df, categorical_cols, threshold_bytes),
    )
    return CleaningModel(rules, *text_params)


def clean(
    raw_df: DataFrame,
    aliases: DataFrame,
    bounds: Bounds,
    columns: Sequence[str] | None = None,
) -> CleaningResult:
    """Parse timestamps, normalize countries, deduplicate, fill nulls, clip, replace outliers and encode categories.

    If ``columns`` is given, only those are cleaned and returned, with the same values, and encoding is skipped.
    """
    dedup_result = deduplicate_reports(raw_df, aliases, columns)
    model = fit_cleaning(
        dedup_result.reports, bounds, () if columns else CATEGORICAL_COLUMNS
    )
    return dedup_result._replace(reports=model.apply(dedup_result.reports), model=model)
