"""Helpers for building small inputs and comparing results."""

import csv
import datetime as dt
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from skyledger.runtime import get_shared_dir
from skyledger.sources.files import matching_paths
from skyledger.sources.tables import SCHEMAS, get_schema_ddl

FIRST_DAY = dt.date(2021, 1, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(offset: int) -> dt.date:
    return FIRST_DAY + dt.timedelta(days=int(offset))


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input table's schema, filling omitted columns with nulls."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in SCHEMAS[name].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), get_schema_ddl(name))


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_station_rows(
    station_id: int, temperatures: Iterable, **measures: Iterable
) -> list[dict]:
    """Build rows for one station on consecutive days, starting at ``FIRST_DAY``."""
    columns = {"temperature_celsius": temperatures, **measures}
    return [
        {
            "station_id": station_id,
            "obs_date": day(offset),
            **dict(zip(columns, values, strict=True)),
        }
        for offset, values in enumerate(zip(*columns.values(), strict=True))
    ]


def make_seasonal_temperatures(n_days: int, seed: int) -> np.ndarray:
    """Generate daily temperatures with yearly and weekly seasonality plus AR(1) noise."""
    noise = np.random.default_rng(seed).normal(0, 1.2, n_days)
    for offset in range(1, n_days):
        noise[offset] += 0.7 * noise[offset - 1]
    time = np.arange(n_days)
    return (
        12
        + 9 * np.sin(2 * np.pi * time / 365.25 + seed)
        + 0.5 * np.sin(2 * np.pi * time / 7)
        + noise
    )


def to_pandas(df: DataFrame, *order_by: str) -> pd.DataFrame:
    result = df.toArrow().to_pandas()
    return result.sort_values(list(order_by), ignore_index=True) if order_by else result


def read_input(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def read_output_table(output_dir: Path | str, name: str) -> pa.Table:
    """Read an output table directly with PyArrow, without partition discovery."""
    return pq.read_table(Path(output_dir) / "tables" / name, partitioning=None)


def read_report(output_dir: Path | str, name: str) -> list[dict[str, str]]:
    """Read a CSV report's rows in file order, using the standard library reader."""
    folder = Path(output_dir) / "reports" / name
    assert (folder / "_SUCCESS").exists(), f"report {name} was not written"
    rows = []
    for part_path in sorted(folder.glob("*.csv")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def list_staged_tables(spark: SparkSession) -> list[str]:
    return matching_paths(spark, f"{get_shared_dir(spark)}/skyledger/stage-*")


def run_sql(
    statement: str, data_dir: str, tables: Iterable[str] = tuple(SCHEMAS)
) -> pa.Table:
    """Run a SQL statement in an in-process DuckDB with the input tables registered as views."""
    with duckdb.connect() as connection:
        for name in tables:
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return pa.table(connection.sql(statement))


def _sort_canonically(rows: pa.Table) -> pa.Table:
    """Sort by the non-float scalar columns, then by the float columns rounded to suppress floating-point noise."""
    exact = [
        column
        for column in rows.columns
        if not pa.types.is_floating(column.type) and not column.type.num_fields
    ]
    doubles = [
        column.to_numpy().round(6)
        for column in rows.columns
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pd.DataFrame(
        dict(enumerate([column.to_pandas() for column in exact] + doubles))
    )
    return rows.take(sort_keys.sort_values(list(sort_keys.columns)).index.to_numpy())


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats with a tolerance."""
    actual, expected = (
        rows.toArrow() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    actual, expected = _sort_canonically(actual), _sort_canonically(expected)
    for name in actual.column_names:
        actual_col = actual[name].combine_chunks()
        expected_col = expected[name].combine_chunks()
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"nulls of {name} differ"
        if pa.types.is_list(actual_col.type):
            assert actual_col.value_lengths().equals(
                expected_col.value_lengths()
            ), f"lengths of {name} differ"
            actual_col = actual_col.flatten()
            expected_col = expected_col.flatten()
        assert (
            actual_col.type == expected_col.type
        ), f"{name} is {actual_col.type} instead of {expected_col.type}"
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col.drop_null(),
                expected_col.drop_null(),
                1e-9,
                1e-9,
                equal_nan=False,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), f"values of {name} differ"
