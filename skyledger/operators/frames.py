"""Schema-agnostic helpers for reshaping DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType, StructType

from skyledger.functions.sql import aggregate, array, quote, string
from skyledger.functions.stats import nan_to_null


def existing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the ``columns`` that exist in ``df``, so operators can skip missing measures instead of failing."""
    available_cols = set(df.columns)
    return [name for name in columns if name in available_cols]


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def text_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all float and double columns."""
    columns = (
        (quote(field.name), isinstance(field.dataType, DoubleType | FloatType))
        for field in df.schema
    )
    return df.selectExpr(
        *[
            f"{nan_to_null(name)} AS {name}" if is_float else name
            for name, is_float in columns
        ]
    )


def fingerprint_exprs(df: DataFrame, columns: Iterable[str]) -> dict[str, str]:
    """Return two expressions that together form a 128-bit hash of ``columns``, for use in row comparisons.

    The collision probability across a trillion distinct rows is about 1e-15. Spark's hash skips nulls, which would
    make (null, 5) collide with (5, null), so nulls are encoded explicitly. NaN is treated as null.
    """
    double_cols = {name for name, dtype in df.dtypes if dtype == "double"}
    hash_args = ", ".join(
        (
            "coalesce({0}, double('nan'))"
            if name in double_cols
            else "{0}, isnull({0})"
        ).format(quote(name))
        for name in columns
    )
    return {f"fingerprint_{salt}": f"xxhash64({salt}, {hash_args})" for salt in (1, 2)}


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def combine_summaries(*summary_dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row, so that their scans run concurrently."""
    union_df = union_all(summary_dfs)
    return aggregate(
        union_df, [], {name: f"max({quote(name)})" for name in union_df.columns}
    )


def summarize_columns(
    df: DataFrame,
    columns: Sequence[str],
    stat_templates: Mapping[str, str],
    label_col: str = "measure_name",
) -> DataFrame:
    """Compute one row of statistics per column in a single pass. ``{0}`` is the column placeholder in each template."""
    struct_exprs = []
    for column in columns:
        field_exprs = [
            f"{template.format(quote(column))} AS {name}"
            for name, template in stat_templates.items()
        ]
        struct_exprs.append(
            f"struct({string(column)} AS {label_col}, {', '.join(field_exprs)})"
        )
    return (
        replace_nan_with_null(df)
        .selectExpr(f"{array(struct_exprs)} AS summary")
        .selectExpr("inline(summary)")
    )


def create_empty_frame(df: DataFrame, extra_schema: str) -> DataFrame:
    """Return an empty DataFrame with the columns of ``df`` followed by those in the DDL string ``extra_schema``."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in StructType.fromDDL(extra_schema)
    )
    return df.limit(0).selectExpr("*", *null_exprs)
