"""Helpers for applying a NumPy function to each series of a panel or each partition of a DataFrame."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.panel import Panel

Columns = Mapping[str, np.ndarray]


def apply_per_series(
    df: DataFrame,
    panel: Panel,
    input_cols: Sequence[str],
    func: Callable[[Columns], Mapping[str, Sequence]],
    output_schema: str,
) -> DataFrame:
    """Apply ``func`` to each series and return its output rows with the series keys.

    ``func`` receives the date and ``input_cols`` as arrays sorted by date, and returns equal-length columns matching
    the DDL ``output_schema``. Numeric nulls become NaN on input, and NaN becomes null on output. Each group is one
    series, so its size is bounded by the date range. Call ``runtime.repartition_for_compute`` first if ``func`` is slow.
    """
    schema = StructType(
        [*(df.schema[key] for key in panel.keys), *StructType.fromDDL(output_schema)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)
    output_fields = list(arrow_schema)[len(panel.keys) :]
    keys = panel.keys
    date_col = panel.date
    columns = [panel.date, *input_cols]

    def apply_to_group(group: pa.Table) -> pa.Table:
        sorted_group = group.sort_by(date_col)
        result = func({name: sorted_group[name].to_numpy() for name in columns})
        value_arrays = [
            pa.array(result[field.name], field.type, from_pandas=True)
            for field in output_fields
        ]
        key_arrays = [pa.repeat(group[key][0], len(value_arrays[0])) for key in keys]
        return pa.Table.from_arrays([*key_arrays, *value_arrays], schema=arrow_schema)

    return (
        df.select(*keys, *columns).groupBy(*keys).applyInArrow(apply_to_group, schema)
    )


def sum_over_partitions(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], np.ndarray]
) -> np.ndarray:
    """Apply ``func`` to each partition's batches and sum the flattened results; it may return 0 for an empty partition.

    Tree aggregation means that only a few arrays reach the driver, even with many partitions.
    """

    def apply_to_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            [[np.asarray(func(batches), np.float64).tobytes()]], ["addend"]
        )

    partial_sums = df.mapInArrow(apply_to_partition, "addend binary").rdd.map(
        lambda row: np.frombuffer(row.addend)
    )
    return partial_sums.treeAggregate(np.zeros(1), np.add, np.add, depth=3)


def describe_failure(error: Exception) -> str:
    """Format the type and message of an exception raised while processing a series."""
    return f"{type(error).__name__}: {error}"


def as_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix with one row per list."""
    list_array = (
        list_array.combine_chunks()
        if isinstance(list_array, pa.ChunkedArray)
        else list_array
    )
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * np.int32(matrix.shape[1])
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
