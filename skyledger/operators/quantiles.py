"""Exact column quantiles without a global sort or collecting the values.

Spark's ``percentile`` merges every distinct value of a column in one task. Here each pass counts values in a fixed
number of buckets, with map-side aggregation, and keeps the few buckets that contain a target rank. A bucket with one
distinct value resolves its ranks; any other is subdivided in the next pass. Instrument readings need one pass and
continuous scores two or three. Skew is harmless, because a very frequent value reduces to a single count.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row

from skyledger.functions.sql import aggregate, array, double, quote, with_columns
from skyledger.functions.stats import nan_to_null

QUARTILES = (0.25, 0.5, 0.75)

# The first pass resolves readings with two decimal places in this range. Values outside it fall into the end buckets.
_NUM_BUCKETS = 2**20
_INITIAL_RANGE = (-4096.0, 4096.0)


@dataclass
class OrderStatistics:
    """A column's non-missing and missing counts, and its values at the requested zero-based ranks."""

    n_values: int = 0
    n_missing: int = 0
    at_rank: dict[int, float] = field(default_factory=dict)

    def quantile(self, probability: float) -> float | None:
        return (
            interpolate(self.at_rank.get, self.n_values, probability)
            if self.n_values
            else None
        )


@dataclass(frozen=True)
class _RankSearch:
    """Target ranks among one column's ``values``. ``skipped`` counts the smaller values excluded from the search."""

    column: str
    values: str
    ranks: Sequence[str]
    low: float
    high: float
    skipped: int = 0


def interpolate(
    value_at: Callable[[int], float], n_values: int, probability: float
) -> float:
    """Return the linearly interpolated quantile of ``n_values`` sorted values."""
    position = probability * (n_values - 1)
    lower = value_at(math.floor(position))
    upper = value_at(math.ceil(position))
    return lower + (upper - lower) * (position % 1)


def column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    tolerance: float = 0.0,
) -> dict[str, OrderStatistics]:
    """Compute each column's order statistics for the quantiles at ``probabilities``, exactly or within ``tolerance``."""
    return order_statistics(
        df,
        columns,
        [f"{double(probability)} * (n_values - 1)" for probability in probabilities],
        tolerance,
    )


def exact_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float]
) -> list[float | None]:
    """Return a column's linearly interpolated quantiles, ignoring null and NaN. Each is None if there are no values."""
    stats = column_quantiles(df, [column], probabilities)[column]
    return [stats.quantile(probability) for probability in probabilities]


def order_statistics(
    df: DataFrame,
    columns: Sequence[str],
    positions: Sequence[str],
    tolerance: float = 0.0,
) -> dict[str, OrderStatistics]:
    """Find each column's finite values at the floor and ceiling of the given positions in sorted order.

    Positions are SQL expressions that may reference the column's ``n_values`` and ``n_missing``. ``tolerance`` is the
    allowed relative rank error, which can avoid later passes. The DataFrame may be scanned more than
    once, so it should be materialized or checkpointed.
    """
    stats_by_column = {column: OrderStatistics() for column in columns}
    ranks = [
        f"{round_func}({position})"
        for position in positions
        for round_func in ("floor", "ceil")
    ]
    searches = [
        _RankSearch(
            column, nan_to_null(f"double({quote(column)})"), ranks, *_INITIAL_RANGE
        )
        for column in columns
    ]
    is_first_pass = True
    while searches:
        next_searches = []
        for bucket in _collect_rank_buckets(df, searches):
            search = searches[bucket.slot]
            stats = stats_by_column[search.column]
            if is_first_pass:
                stats.n_values, stats.n_missing = bucket.n_values, bucket.n_missing
            next_searches += _resolve_ranks(
                search, bucket, stats.at_rank, tolerance * stats.n_values
            )
        searches, is_first_pass = next_searches, False
    return stats_by_column


def _resolve_ranks(
    search: _RankSearch,
    bucket: Row,
    values_by_rank: dict[int, float],
    max_rank_error: float,
) -> list[_RankSearch]:
    """Record the ranks resolved by the bucket's min or max, and return a narrower search for any remaining ranks."""
    rank_offset = search.skipped + bucket.below
    unresolved_ranks = []
    for rank in {rank - bucket.below for rank in bucket.ranks}:
        if rank <= max_rank_error or bucket.low == bucket.high:
            values_by_rank[rank_offset + rank] = bucket.low
        elif rank >= bucket.size - 1 - max_rank_error:
            values_by_rank[rank_offset + rank] = bucket.high
        else:
            unresolved_ranks.append(f"{rank}L")
    if not unresolved_ranks:
        return []
    value = f"double({quote(search.column)})"
    bucket_values_expr = f"IF({value} >= {double(bucket.low)} AND {value} <= {double(bucket.high)}, {value}, NULL)"
    return [
        _RankSearch(
            search.column,
            bucket_values_expr,
            unresolved_ranks,
            bucket.low,
            bucket.high,
            rank_offset,
        )
    ]


def _collect_rank_buckets(df: DataFrame, searches: Sequence[_RankSearch]) -> list[Row]:
    """Run all searches in one pass, collecting at most one row per target rank and one for each search's nulls."""

    def select_by_slot(exprs: list[str]) -> str:
        return exprs[0] if len(set(exprs)) == 1 else f"{array(exprs)}[slot]"

    low = select_by_slot([double(search.low) for search in searches])
    high = select_by_slot([double(search.high) for search in searches])
    ranks = select_by_slot([array(search.ranks) for search in searches])
    bucket_expr = f"floor((least(greatest(value, {low}), {high}) - {low}) / ({high} - {low}) * {_NUM_BUCKETS})"

    values_df = df.selectExpr(
        f"posexplode({array(search.values for search in searches)}) AS (slot, value)"
    )
    buckets_df = aggregate(
        values_df,
        ["slot", f"IF(value IS NULL, -1, {bucket_expr}) AS bucket"],
        {"n_rows": "count(*)", "low": "min(value)", "high": "max(value)"},
    )
    ranked_buckets_df = with_columns(
        buckets_df,
        {"size": "IF(bucket < 0, 0, n_rows)"},
        {
            "below": "sum(size) OVER (PARTITION BY slot ORDER BY bucket) - size",
            "n_values": "sum(size) OVER (PARTITION BY slot)",
            "n_missing": "sum(n_rows - size) OVER (PARTITION BY slot)",
        },
        {"ranks": f"filter({ranks}, r -> r >= below AND r < below + size)"},
    )
    return ranked_buckets_df.filter("bucket < 0 OR cardinality(ranks) > 0").collect()
