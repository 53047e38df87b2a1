"""Expressions for normalizing names and parsing CSV fields."""

from skyledger.functions.sql import string

# The code points with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Strings that represent missing values in CSV exports.
NULL_MARKERS = ("", "NaN", "nan", "NA", "N/A", "n/a", "NULL", "null", "None")
VALUE_TYPES = ("missing", "integers", "decimals", "booleans", "texts")

# Possessive quantifiers keep the regex engine from recursing on fields that are thousands of characters long.
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
_DECIMAL_PATTERN = r"\A[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\z"


def strip_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace from ``text``."""
    return f"btrim({text}, '{WHITESPACE}')"


def has_non_ascii(text: str) -> str:
    """Check whether ``text`` contains a non-ASCII character."""
    return f"(octet_length({text}) > char_length({text}))"


def normalize_column_name(header_field: str) -> str:
    """Convert a header field to a lowercase column name, replacing colons and dots with underscores."""
    return f"translate(lower({header_field}), ':.', '__')"


def split_csv_line(line: str) -> str:
    """Split a CSV line into unquoted fields. Unlike ``from_csv``, this doesn't need the field count up front."""
    unquoted = (
        """IF(f LIKE '"%"', replace(substring(f, 2, length(f) - 2), '""', '"'), f)"""
    )
    parsed_fields = f"transform(regexp_extract_all(concat({line}, ','), r'{_CSV_FIELD_PATTERN}', 1), f -> {unquoted})"
    return f"""IF(contains({line}, '"'), {parsed_fields}, split({line}, ',', -1))"""


def parse_finite_numbers(fields: str) -> str:
    """Parse an array of strings as doubles. Non-numeric text, values with units, NaN and overflows become null."""
    numbers = f"transform({fields}, text -> IF(text RLIKE r'{_DECIMAL_PATTERN}', double(text), NULL))"
    return (
        f"transform({numbers}, number -> IF(abs(number) < double('inf'), number, NULL))"
    )


def _is_missing(field: str) -> str:
    return f"coalesce({field}, '') IN ({', '.join(map(string, NULL_MARKERS))})"


def infer_value_type(field: str) -> str:
    """Classify a field as one of ``VALUE_TYPES``. Numbers may be space-padded, and integers must fit in a bigint."""
    return rf"""CASE
        WHEN {_is_missing(field)} THEN 'missing'
        WHEN trim({field}) RLIKE r'\A[+-]?+\d++\z' AND try_cast({field} AS bigint) IS NOT NULL THEN 'integers'
        WHEN IF(trim({field}) RLIKE r'{_DECIMAL_PATTERN}', abs(double({field})) < double('inf'), false) THEN 'decimals'
        WHEN lower({field}) IN ('true', 'false') THEN 'booleans'
        ELSE 'texts' END"""


def cast_field(field: str, data_type: str) -> str:
    """Cast a field to its inferred ``data_type``, converting null markers to null."""
    return f"try_cast(IF({_is_missing(field)}, NULL, {field}) AS {data_type})"
