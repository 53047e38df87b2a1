"""Infer CSV column types from all values, across exports whose headers may differ.

A *profile* counts each column's values by type. Profiles of separate batches can be merged, so types can be updated
incrementally without rereading old files, and the result doesn't depend on the order of files or lines.
"""

from pyspark.sql import DataFrame

from skyledger.functions.sql import aggregate, with_columns
from skyledger.functions.text import VALUE_TYPES, split_csv_line, infer_value_type
from skyledger.operators.frames import union_all

_COUNT_COLUMNS = ["n_files", *(f"n_{value_type}" for value_type in VALUE_TYPES)]


def profile_columns(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute ``n_files``, ``n_<type>`` for each value type, and ``least_text`` for every ``column_name`` in any header.

    Lines with more fields than their header are skipped, and fields absent from a short line count as missing. If a
    header has duplicate column names, only the first occurrence is used.
    """
    split_lines = lines.selectExpr(
        "names", f"explode(array({split_csv_line('line')})) AS fields"
    )
    cells = split_lines.filter("size(fields) <= size(names)").selectExpr(
        "inline(arrays_zip(names, fields))"
    )
    cells = cells.toDF("column_name", "field").filter("column_name != ''")
    typed_cells = with_columns(cells, {"kind": infer_value_type("field")})
    count_exprs = {
        f"n_{value_type}": f"count_if(kind = '{value_type}')"
        for value_type in VALUE_TYPES
    }
    # collect_set makes Spark use hash-based aggregation. On its own, min over strings would sort all cells.
    min_text_expr = {
        "least_text": "IF(array_contains(collect_set(kind), 'texts'), min(IF(kind = 'texts', field, NULL)), NULL)"
    }
    header_columns = headers.selectExpr(
        "explode(names) AS column_name", "1L AS n_files"
    ).filter("column_name != ''")
    file_counts = aggregate(
        header_columns, ["column_name"], {"n_files": "sum(n_files)"}
    )
    return merge_profiles(
        file_counts,
        aggregate(typed_cells, ["column_name"], count_exprs | min_text_expr),
    )


def merge_profiles(*profiles: DataFrame) -> DataFrame:
    """Merge the profiles of disjoint sets of files into one profile."""
    sum_exprs = {name: f"coalesce(sum({name}), 0)" for name in _COUNT_COLUMNS}
    return aggregate(
        union_all(profiles),
        ["column_name"],
        sum_exprs | {"least_text": "min(least_text)"},
    )


def infer_types(profile: DataFrame) -> DataFrame:
    """Add ``n_conflicts`` and the narrowest ``inferred_type`` that fits all values ('double' for an empty column).

    Conflicts are the values outside the largest of three type groups: numeric, boolean and text.
    """
    inferred_type_expr = """CASE
        WHEN n_booleans + n_texts = 0 THEN IF(n_integers > 0 AND n_decimals = 0, 'bigint', 'double')
        WHEN n_integers + n_decimals + n_texts = 0 THEN 'boolean'
        ELSE 'string' END AS inferred_type"""
    group_counts = ["n_integers + n_decimals", "n_booleans", "n_texts"]
    n_conflicts_expr = f"{' + '.join(group_counts)} - greatest({', '.join(group_counts)}) AS n_conflicts"
    return profile.selectExpr(
        "column_name",
        inferred_type_expr,
        *_COUNT_COLUMNS,
        n_conflicts_expr,
        "least_text",
    )
