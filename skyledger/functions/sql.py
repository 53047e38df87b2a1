"""Helpers for building Spark SQL expression strings."""

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float | None) -> str:
    """Format ``value`` as a SQL double literal without losing precision."""
    if value is None:
        return "double(NULL)"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def string(value: str) -> str:
    """Format a name or label defined in code as a SQL string literal. Use ``lit`` for values from the data."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def array(exprs: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(exprs)})"


def polynomial(x: str, coefficients: Sequence[float]) -> str:
    """Build a polynomial in ``x`` using Horner's method. Coefficients are ordered constant term first."""
    first, *rest = coefficients
    return (
        f"({double(first)} + ({x}) * {polynomial(x, rest)})" if rest else double(first)
    )


def with_columns(df: DataFrame, *steps: Mapping[str, str]) -> DataFrame:
    """Add or replace columns. Each step maps names to expressions and may reference columns from earlier steps."""
    for step in steps:
        df = df.withColumns({name: F.expr(expr) for name, expr in step.items()})
    return df


def aggregate(
    df: DataFrame, keys: Sequence[str], agg_exprs: Mapping[str, str]
) -> DataFrame:
    """Group by ``keys`` (names or aliased expressions) and compute the named aggregate expressions."""
    grouped = df.groupBy(*[F.expr(key) for key in keys])
    return grouped.agg(
        *[F.expr(f"{expr} AS {quote(name)}") for name, expr in agg_exprs.items()]
    )
