"""Range partitioning of texts with a bounded number of bytes per partition.

Spark's range partitioner balances row counts. This causes data skew when long documents have adjacent ids, as those
from one source do: a single partition gets most of the text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.blocks import BLOCK_SIZE, lengths_to_offsets
from skyledger.runtime import releasing_stages, stage

# Added to each row's text size, so that large numbers of empty texts are also split across partitions.
ROW_OVERHEAD_BYTES = 16

_SIZES_PER_TASK = 2**20


def range_partition_by_bytes(df: DataFrame, key: str, max_bytes: int) -> DataFrame:
    """Range-partition and sort rows by a unique bigint ``key``, sizing partitions by their bytes of ``text``.

    A partition holds at most ``max_bytes`` plus one row, or less if that improves parallelism. Boundaries are computed
    from text lengths alone, so the texts are shuffled once. Only one key per partition is collected and broadcast.
    """
    lower_bounds = _compute_partition_bounds(df, key, max_bytes)
    broadcast_bounds = df.sparkSession.sparkContext.broadcast(lower_bounds[1:])

    @F.arrow_udf("int")
    def get_partition_id(keys: pa.Array) -> pa.Array:
        return pa.array(
            broadcast_bounds.value.searchsorted(keys.to_numpy(), "right"), pa.int32()
        )

    return df.repartitionById(
        max(1, len(lower_bounds)), get_partition_id(key)
    ).sortWithinPartitions(key)


def _compute_partition_bounds(df: DataFrame, key: str, max_bytes: int) -> np.ndarray:
    """Return each partition's first key in ascending order. Each task splits its own key range by cumulative size."""
    spark = df.sparkSession
    with releasing_stages(spark):
        sizes = stage(
            df.select(
                key, F.octet_length("text").cast("bigint") + ROW_OVERHEAD_BYTES
            ).toDF("key", "n_bytes")
        )
        n_rows, n_bytes = sizes.selectExpr(
            "count(*)", "coalesce(sum(n_bytes), 0)"
        ).first()
        parallelism = min(
            spark.sparkContext.defaultParallelism, 1 + n_bytes // BLOCK_SIZE
        )
        target_bytes = 1 + n_bytes // (
            parallelism * (1 + n_bytes // (parallelism * max_bytes))
        )

        def find_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            bytes_seen, last_partition_id = 0, -1
            for batch in filter(len, batches):
                offsets = bytes_seen + lengths_to_offsets(batch["n_bytes"].to_numpy())
                partition_ids = offsets[:-1] // target_bytes
                yield batch.select(["key"]).filter(
                    np.diff(partition_ids, prepend=last_partition_id) > 0
                )
                bytes_seen = offsets[-1]
                last_partition_id = partition_ids[-1]

        sorted_sizes = sizes.repartitionByRange(
            1 + n_rows // _SIZES_PER_TASK, "key"
        ).sortWithinPartitions("key")
        return np.sort(
            sorted_sizes.mapInArrow(find_bounds, "key bigint")
            .toArrow()["key"]
            .to_numpy()
        )
