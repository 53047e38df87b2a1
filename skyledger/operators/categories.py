"""Value counts, modes and label encoding for string columns."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.sql import aggregate, quote, string, with_columns
from skyledger.runtime import checkpoint

# A column's codebook is indexed in a single task and broadcast if it does not exceed this size.
SMALL_CODEBOOK_BYTES = 16 * 2**20
_BYTES_PER_ENTRY = 48


class CategorySummary(NamedTuple):
    """A column's mode (the smallest value in case of ties) and estimated codebook size."""

    commonest: str
    n_bytes: int


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n_rows`` for each ``column_name`` and non-null ``category`` in a single pass."""
    long_df = df.unpivot(
        [], [quote(column) for column in columns], "column_name", "category"
    )
    return aggregate(
        long_df.filter("category IS NOT NULL"),
        ["column_name", "category"],
        {"n_rows": "count(*)"},
    )


def summarize_categories(counts: DataFrame) -> dict[str, CategorySummary]:
    """Summarize each column in the output of ``value_counts``. Columns without values are omitted."""
    agg_exprs = {
        "commonest": "min_by(category, struct(-n_rows, category))",
        "n_bytes": f"sum(octet_length(category) + {_BYTES_PER_ENTRY})",
    }
    return {
        name: CategorySummary(*stats)
        for name, *stats in aggregate(counts, ["column_name"], agg_exprs).collect()
    }


def assign_category_codes(counts: DataFrame, is_small: bool) -> DataFrame:
    """Add ``code``, the zero-based rank of each category within its column in code point order.

    Large codebooks are range-partitioned: each partition's row numbers are offset by the sizes of earlier partitions.
    """
    if is_small:
        return with_columns(
            counts,
            {
                "code": "row_number() OVER (PARTITION BY column_name ORDER BY category) - 1"
            },
        )
    partitioned_df = checkpoint(
        counts.repartitionByRange("column_name", "category").withColumn(
            "part", F.spark_partition_id()
        )
    )
    offsets = with_columns(
        aggregate(partitioned_df, ["column_name", "part"], {"size": "count(*)"}),
        {"before": "sum(size) OVER (PARTITION BY column_name ORDER BY part) - size"},
    )
    code_sql = "int(before + row_number() OVER (PARTITION BY column_name, part ORDER BY category) - 1) AS code"
    return partitioned_df.join(offsets, ["column_name", "part"]).selectExpr(
        *counts.columns, code_sql
    )


def build_codebook(
    df: DataFrame, columns: Sequence[str], threshold_bytes: int = SMALL_CODEBOOK_BYTES
) -> DataFrame:
    """Return each column's distinct values with their count, code and an ``is_mode`` flag."""
    counts = checkpoint(value_counts(df, columns))
    summaries = summarize_categories(counts)
    is_mode = F.lit(False)
    for name, summary in summaries.items():
        is_mode |= (F.col("column_name") == name) & (
            F.col("category") == summary.commonest
        )
    is_small = all(summary.n_bytes <= threshold_bytes for summary in summaries.values())
    return assign_category_codes(counts, is_small).withColumn("is_mode", is_mode)


def encode(
    df: DataFrame, column: str, codebook: DataFrame, is_small: bool
) -> DataFrame:
    """Add ``<column>_encoded`` using a codebook from ``assign_category_codes``. Unseen values are encoded as null.

    Large codebooks use a shuffle join, relying on adaptive query execution to split skewed partitions.
    """
    lookup_df = codebook.filter(f"column_name = {string(column)}")
    lookup_df = lookup_df.selectExpr(
        "category AS coded_value", f"code AS {quote(column + '_encoded')}"
    )
    join_condition = F.expr(f"{quote(column)} = coded_value")
    return df.join(
        F.broadcast(lookup_df) if is_small else lookup_df, join_condition, "left"
    ).drop("coded_value")
