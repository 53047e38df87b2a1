"""Export cleaning that preserves extra columns not declared in the schema."""

from collections.abc import Mapping
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.sql import array, quote, with_columns
from skyledger.functions.text import cast_field
from skyledger.operators import cleaning
from skyledger.sources.csv_exports import parse_lines
from skyledger.sources.outputs import YEAR
from skyledger.sources.tables import SCHEMAS

# The first row of a headerless file is read as column names. Without a limit, many such files would produce a table
# too wide to read.
MAX_EXTRA_COLUMNS = 1000


class WideReports(NamedTuple):
    """Cleaned reports and a mapping from each extra header name to its output column name."""

    reports: DataFrame
    columns: Mapping[str, str]


def resolve_extra_types(
    types_df: DataFrame, max_columns: int = MAX_EXTRA_COLUMNS
) -> dict[str, str]:
    """Map each undeclared column in the output of ``column_types.infer_types`` to 'bigint', 'double' or 'string'."""
    extra_types_df = types_df.filter(
        ~F.col("column_name").isin(*SCHEMAS["observations"])
    ).select("column_name", "inferred_type")
    if (n_columns := extra_types_df.count()) > max_columns:
        raise ValueError(
            f"The exports have {n_columns} undeclared columns, but at most {max_columns} are allowed."
        )
    return {
        name: "string" if dtype == "boolean" else dtype
        for name, dtype in sorted(extra_types_df.collect())
    }


def clean_with_extras(
    lines_df: DataFrame,
    extra_types: Mapping[str, str],
    aliases_df: DataFrame,
    bounds: cleaning.Bounds,
) -> WideReports:
    """Parse export lines and clean them like ``cleaning.clean``, adding a typed column per entry in ``extra_types``.

    Reports that differ in an extra column are not duplicates. Nulls in extra columns are imputed with the median
    (numeric) or mode (string), and other values are left unchanged. Integer columns keep their type if the median is
    an integer. Names that collide with the cleaned table's columns are suffixed with underscores.
    """
    # Headers can contain arbitrary names, so use positional placeholder names until the final select.
    placeholder_types = {
        f"extra_{index}": dtype for index, dtype in enumerate(extra_types.values())
    }
    raw_df, _ = parse_lines(lines_df, list(extra_types))
    cast_exprs = {
        name: cast_field(f"extra_fields[{index}]", dtype)
        for index, (name, dtype) in enumerate(placeholder_types.items())
    }
    deduplicated_df = cleaning.deduplicate_reports(
        with_columns(raw_df, cast_exprs).drop("file_id", "extra_fields"), aliases_df
    ).reports
    model = cleaning.fit_cleaning(deduplicated_df, bounds)

    integer_cols = {
        name
        for name, dtype in placeholder_types.items()
        if dtype == "bigint" and (model.rules[name].fill or 0.0).is_integer()
    }
    fill_exprs = {
        name: F.coalesce(name, F.lit(model.rules[name].fill).try_cast("bigint"))
        for name in integer_cols
    }
    model = replace(
        model,
        rules={
            name: rule for name, rule in model.rules.items() if name not in integer_cols
        },
    )
    clean_df = model.apply(deduplicated_df.withColumns(fill_exprs))

    declared_cols = [name for name in clean_df.columns if name not in placeholder_types]
    column_mapping = {}
    reserved_names = {*declared_cols, YEAR}
    for name in extra_types:
        output_name = name
        while output_name in reserved_names or (
            output_name != name and output_name in extra_types
        ):
            output_name += "_"
        column_mapping[name] = output_name
    return WideReports(
        clean_df.select(*declared_cols, *placeholder_types).toDF(
            *declared_cols, *column_mapping.values()
        ),
        column_mapping,
    )


def extras_as_arrays(
    reports_df: DataFrame, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Pack extra columns into ``extra_names``, ``extra_numbers`` and ``extra_texts`` so all exports share one schema.

    The arrays are parallel: each value has the same index as its name, and the other value array is null there.
    """
    dtypes = dict(reports_df.dtypes)
    extra_cols = list(column_mapping.values())
    numbers_expr = array(
        "NULL" if dtypes[column] == "string" else f"double({quote(column)})"
        for column in extra_cols
    )
    texts_expr = array(
        quote(column) if dtypes[column] == "string" else "NULL" for column in extra_cols
    )
    return reports_df.select(
        *(name for name in reports_df.columns if name not in extra_cols),
        F.lit(list(column_mapping)).cast("array<string>").alias("extra_names"),
        F.expr(numbers_expr).cast("array<double>").alias("extra_numbers"),
        F.expr(texts_expr).cast("array<string>").alias("extra_texts"),
    )
