from itertools import groupby

import pytest

from skyledger.llm import byte_ranges
from skyledger.llm.byte_ranges import ROW_OVERHEAD_BYTES, range_partition_by_bytes
from skyledger.runtime import session_settings


@pytest.mark.parametrize("sizes_per_task", [10_000, 700])
def test_splits_adjacent_long_texts_and_many_empty_texts_across_partitions(
    spark, monkeypatch, sizes_per_task
):
    monkeypatch.setattr(byte_ranges, "_SIZES_PER_TASK", sizes_per_task)
    length_expr = (
        "CASE WHEN id = 0 THEN 50000 WHEN id BETWEEN 500 AND 519 THEN 3000 ELSE 0 END"
    )
    df = spark.range(-1000, 1000, numPartitions=2).selectExpr(
        "id", f"repeat('a', {length_expr}) AS text"
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "90"}
    ):
        partitioned_df = range_partition_by_bytes(
            df.repartition(3), "id", max_bytes=10_000
        )
        rows = partitioned_df.selectExpr(
            "id", "length(text) AS length", "spark_partition_id() AS run"
        ).collect()
    sizes_by_partition = [
        [row.length + ROW_OVERHEAD_BYTES for row in partition]
        for _, partition in groupby(rows, lambda row: row.run)
    ]
    assert [row.id for row in rows] == list(range(-1000, 1000))
    assert (
        max(sum(row_sizes[:-1]) for row_sizes in sizes_by_partition) <= 10_000
        and len(sizes_by_partition) <= 15
    )
