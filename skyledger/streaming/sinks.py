"""Streaming sinks that write all available data to an output table and then stop."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.listener import StreamingQueryProgress

from skyledger.runtime import session_settings
from skyledger.sources.outputs import OutputFolder
from skyledger.sources.versioned import VersionedTable

# Append streams deduplicate without a watermark. Their state is unbounded, so store it on disk instead of the heap.
_APPEND_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.numRecentProgressUpdates": str(2**31 - 1),
}


class AppendResult(NamedTuple):
    """The output table of an append stream and the progress of each micro-batch in this run."""

    table: DataFrame
    batches: list[StreamingQueryProgress]


def _run_available_now(
    writer: DataStreamWriter, output: OutputFolder, name: str
) -> list[StreamingQueryProgress]:
    query = (
        writer.option("checkpointLocation", output.progress_path(name))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query.recentProgress


def append_rows(stream_df: DataFrame, output: OutputFolder, name: str) -> AppendResult:
    """Append a stream to a Parquet table. The file sink's metadata log prevents duplicates when a batch is replayed."""
    path = output.table_path(name)
    with session_settings(output.spark, _APPEND_SETTINGS):
        batch_progress = _run_available_now(
            stream_df.writeStream.format("parquet").option("path", path), output, name
        )
    return AppendResult(
        output.spark.read.schema(stream_df.schema).parquet(path), batch_progress
    )


def overwrite_aggregates(
    agg_df: DataFrame, output: OutputFolder, name: str
) -> DataFrame:
    """Overwrite a table on each micro-batch with a low-cardinality streaming aggregate, such as one row per day."""
    table = VersionedTable(output.spark, output.table_path(name), agg_df.schema)
    _run_available_now(
        agg_df.writeStream.outputMode("complete").foreachBatch(
            lambda batch_df, _: table.replace(batch_df)
        ),
        output,
        name,
    )
    return table.read()


def merge_batches(
    stream_df: DataFrame,
    output: OutputFolder,
    name: str,
    table: VersionedTable,
    merge_fn: Callable[..., DataFrame],
) -> DataFrame:
    """Merge each micro-batch into a table. Batches can be replayed on restart, so ``merge_fn`` must be idempotent."""
    _run_available_now(
        stream_df.writeStream.foreachBatch(
            lambda batch_df, _: table.merge(batch_df, merge_fn)
        ),
        output,
        name,
    )
    return table.read()
