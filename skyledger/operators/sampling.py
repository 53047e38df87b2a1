"""Deterministic sampling and random ordering, independent of row order and partitioning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skyledger.columns import SEED
from skyledger.functions.sql import aggregate, with_columns
from skyledger.functions.stats import ticket
from skyledger.runtime import checkpoint

_OVERSAMPLING_FACTOR = 4
_ROWS_PER_RANGE = 20_000


def deterministic_sample(
    df: DataFrame, sample_size: int, id_cols: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Sample uniformly by taking the ``sample_size`` rows with the lowest hash of ``id_cols``, or all rows if fewer.

    A plain top-k would send ``sample_size`` rows from every partition to one task. A hash threshold first filters the
    table to a small multiple of ``sample_size``, and is raised in the rare case that too few rows pass.
    """
    hashed_df = with_columns(df, {"ticket": ticket(id_cols, seed)})
    threshold = _OVERSAMPLING_FACTOR * sample_size / max(df.count(), 1)
    while True:
        sample_df = checkpoint(
            hashed_df.filter(hashed_df.ticket < threshold)
            .orderBy("ticket")
            .limit(sample_size)
            .drop("ticket")
        )
        if threshold >= 1 or sample_df.count() == sample_size:
            return sample_df
        threshold *= _OVERSAMPLING_FACTOR


def add_random_row_number(
    df: DataFrame,
    id_cols: Sequence[str],
    approx_group_size: int,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``place``, a zero-based row number in uniformly random order for each group of the ``within`` columns.

    Rows are ordered by a hash of the unique key ``id_cols``. They are numbered within hash-range buckets, then offset
    by the sizes of the preceding buckets. ``approx_group_size`` sets the bucket count but doesn't affect the result.
    """
    n_buckets = 1 + approx_group_size // _ROWS_PER_RANGE
    bucket_keys = [*within, "part"]
    bucketed_df = with_columns(
        df,
        {"ticket": ticket([*within, *id_cols])},
        {"part": f"floor(ticket * {n_buckets})"},
    )
    partition_clause = f"PARTITION BY {', '.join(within)}" if within else ""
    sizes_df = aggregate(bucketed_df, bucket_keys, {"size": "count(*)"})
    offsets_df = sizes_df.selectExpr(
        *bucket_keys,
        f"sum(size) OVER ({partition_clause} ORDER BY part) - size AS before",
    )
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(bucket_keys)} ORDER BY ticket, {', '.join(id_cols)})"
    return with_columns(
        bucketed_df.join(offsets_df, bucket_keys),
        {"place": f"before + {rank_expr} - 1"},
    ).drop("ticket", "part", "before")
