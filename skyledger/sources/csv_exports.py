"""Read CSV exports whose headers differ from file to file.

Spark's CSV reader maps fields to a declared schema by position, which would silently misalign the columns of such
files. This module maps fields by name using each file's own header. The input is either a table of file contents or
files on storage; both are split into a DataFrame of lines, which ``parse_lines`` converts to typed columns. Only
``split_multiline_files`` supports multiline records.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.columns import REQUIRED_COLUMNS
from skyledger.functions.sql import aggregate, array, string, with_columns
from skyledger.functions.text import (
    normalize_column_name,
    split_csv_line,
    parse_finite_numbers,
)
from skyledger.runtime import broadcast_if_small, checkpoint
from skyledger.sources.csv_records import BLOCK_BYTES, read_records
from skyledger.sources.files import matching_paths
from skyledger.sources.tables import SCHEMAS

log = logging.getLogger(__name__)

_SCHEMA = SCHEMAS["observations"]
_NUMERIC_COLUMNS = [
    name for name, data_type in _SCHEMA.items() if data_type == "double"
]
# The order of the schema columns in each header's ``positions`` array.
_COLUMNS_NUMERIC_FIRST = [
    *_NUMERIC_COLUMNS,
    *(name for name in _SCHEMA if name not in _NUMERIC_COLUMNS),
]
_HEADER_LINE_EXPR = (
    r"regexp_replace(substring_index(coalesce(csv_text, ''), '\n', 1), r'\r\z', '')"
)
_LAYOUT_COLUMNS = ("file_id", "file_name", "n_columns", "names", "positions")
_CSV_GLOB = "*.[cC][sS][vV]{,.gz,.bz2}"
# Each header takes about 2 KB.
_MAX_BROADCAST_HEADERS = 50_000


def _parse_headers(files: DataFrame) -> DataFrame:
    """Parse each file's ``header`` into column names, missing required columns, and schema column positions.

    Duplicate names are replaced with an empty string so that only the first occurrence is used.
    """
    return with_columns(
        files,
        {
            "names": f"IF(header = '', array(), {split_csv_line(normalize_column_name('header'))})"
        },
        {
            "names": "transform(names, (name, at) -> IF(array_position(names, name) = at + 1, name, ''))",
            "n_columns": "size(names)",
            "missing_columns": f"array_except({array(map(string, REQUIRED_COLUMNS))}, names)",
            "positions": f"transform({array(map(string, _COLUMNS_NUMERIC_FIRST))}, c -> int(array_position(names, c)) - 1)",
        },
        {"is_valid": "size(missing_columns) = 0"},
    )


def split_file_table(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a table of ``file_id``, ``file_name`` and ``csv_text`` (the file contents) into headers and data lines."""
    headers = _parse_headers(with_columns(files, {"header": _HEADER_LINE_EXPR}))
    lines = headers.selectExpr(
        *_LAYOUT_COLUMNS, r"posexplode(split(csv_text, r'\r?\n')) AS (line_no, line)"
    )
    return headers.drop("csv_text"), lines.filter("line_no > 0 AND line != ''").drop(
        "line_no"
    )


def _check_path(spark: SparkSession, path: str) -> None:
    if not matching_paths(spark, path):
        raise FileNotFoundError(
            f"There is no CSV export to load: {path} does not exist."
        )
    all_files, csv_files = (
        spark.read.text(path, pathGlobFilter=pattern).inputFiles()
        for pattern in ("*", _CSV_GLOB)
    )
    if skipped := set(all_files) - set(csv_files):
        log.warning(
            "%d files are skipped because they aren't named as CSV, for example %s",
            len(skipped),
            min(skipped),
        )


def split_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read the headers and data lines of one CSV file, or of all ``*.csv`` files (case-insensitive) in a directory.

    Other files are skipped with a warning. Large files are read in parallel blocks and produce the same lines as
    ``split_file_table``.
    """
    _check_path(spark, path)
    raw_lines = spark.read.text(path, lineSep="\n", pathGlobFilter=_CSV_GLOB)
    line_expr = (
        r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line"
    )
    raw_lines = raw_lines.selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS start",
        line_expr,
    )
    first_blocks = raw_lines.filter("start = 0").withColumn(
        "line_no", F.monotonically_increasing_id()
    )
    files = aggregate(first_blocks, ["file_name"], {"header": "min_by(line, line_no)"})
    headers = checkpoint(
        _parse_headers(files.withColumn("file_id", F.xxhash64("file_name")))
    )
    layouts = broadcast_if_small(
        headers.select(*_LAYOUT_COLUMNS, "header"), _MAX_BROADCAST_HEADERS
    )
    lines = raw_lines.join(layouts, "file_name").filter("line != ''")
    # Blocks have no file-level line numbers, so drop one line matching the header and keep any repeats as data.
    header_counts = checkpoint(
        aggregate(
            lines.filter("line = header"),
            [*_LAYOUT_COLUMNS, "line"],
            {"n_lines": "int(count(*))"},
        )
    )
    repeated_headers = header_counts.selectExpr(
        *_LAYOUT_COLUMNS, "explode(array_repeat(line, n_lines - 1)) AS line"
    )
    return headers, lines.filter("line != header").select(
        *_LAYOUT_COLUMNS, "line"
    ).unionByName(repeated_headers)


def split_multiline_files(
    spark: SparkSession, path: str, block_bytes: int = BLOCK_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Like ``split_files``, but allow line breaks in quoted fields, so each ``line`` is a complete record.

    Requires balanced quotes and one extra pass over the files.
    """
    _check_path(spark, path)
    records = read_records(spark, path, _CSV_GLOB, block_bytes)
    files = records.filter("is_first").selectExpr(
        "xxhash64(file_name) AS file_id", "file_name", "line AS header"
    )
    headers = checkpoint(_parse_headers(files))
    layouts = broadcast_if_small(
        headers.select(*_LAYOUT_COLUMNS), _MAX_BROADCAST_HEADERS
    )
    return headers, records.filter("NOT is_first AND line != ''").join(
        layouts, "file_name"
    ).select(*_LAYOUT_COLUMNS, "line")


def check_headers(headers: DataFrame) -> None:
    """Raise if there are no files, and log a warning for each required column missing from any file."""
    missing_count_exprs = {
        name: f"count_if(array_contains(missing_columns, {string(name)}))"
        for name in REQUIRED_COLUMNS
    }
    counts = aggregate(
        headers, [], {"n_files": "count(*)", **missing_count_exprs}
    ).first()
    if counts.n_files == 0:
        raise FileNotFoundError("There is no CSV export to load.")
    for name in REQUIRED_COLUMNS:
        if counts[name]:
            log.warning(
                "%d of %d files lack the required column %s",
                counts[name],
                counts.n_files,
                name,
            )


def parse_lines(
    lines: DataFrame, extra_columns: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return the typed observations and the lines rejected for having more fields than their header.

    If ``extra_columns`` is given, the observations include the raw values of those columns in ``extra_fields``.
    """
    # Count commas first: most lines have too few to exceed the header's field count, so the check can skip the split.
    n_commas = "octet_length(line) - octet_length(replace(line, ','))"
    has_too_many_fields = (
        f"({n_commas} >= n_columns AND size({split_csv_line('line')}) > n_columns)"
    )
    # Parsing the numeric fields as one array keeps the generated code small enough for the JVM to compile.
    parsed_lines = with_columns(
        lines.filter(f"NOT {has_too_many_fields}"),
        {"fields": split_csv_line("line")},
        {
            "numbers": parse_finite_numbers(
                f"transform(slice(positions, 1, {len(_NUMERIC_COLUMNS)}), at -> get(fields, at))"
            )
        },
    )
    column_exprs = {
        name: (
            f"numbers[{index}]"
            if name in _NUMERIC_COLUMNS
            else f"nullif(get(fields, positions[{index}]), '')"
        )
        for index, name in enumerate(_COLUMNS_NUMERIC_FIRST)
    }
    extra_fields = F.transform(F.lit(list(extra_columns)), _get_field_by_name)
    extra_exprs = [extra_fields.alias("extra_fields")] if extra_columns else []
    observations = parsed_lines.select(
        "file_id",
        *(F.expr(column_exprs[name]).alias(name) for name in _SCHEMA),
        *extra_exprs,
    )
    return observations, lines.filter(has_too_many_fields).select(
        "file_id", "file_name", "line"
    )


def _get_field_by_name(name: Column) -> Column:
    return F.get("fields", (F.array_position("names", name) - 1).cast("int"))
