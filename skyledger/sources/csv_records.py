"""Split CSV files with line breaks in quoted fields into records, reading each file's blocks in parallel.

Spark's multiline reader uses one task per file, because a block alone doesn't show whether it starts inside quotes.
Quotes inside a field come in pairs, so only an *odd-quote line*, one with an odd number of quotes, starts or ends a
multiline record. A first pass counts these lines per block. Their prefix sum determines whether a block starts
mid-record, and in which record (Ge et al. 2019). Only the few records spanning block or batch boundaries are shuffled.
"""

from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.sql import aggregate, with_columns
from skyledger.runtime import create_child_session, stage

BLOCK_BYTES = 128 * 2**20
MAX_RECORD_BYTES = 64 * 2**20

_BLOCK_KEY = ["file_name", "start"]
_HAS_ODD_QUOTE_COUNT = (
    """(octet_length(value) - octet_length(replace(value, '"'))) % 2 = 1"""
)
# A fragment is a complete record if ``record`` is null; otherwise it is part of the record with that ID.
_FRAGMENT_SCHEMA = (
    "file_name string, start bigint, line_no bigint, record bigint, text string"
)


def read_records(
    spark: SparkSession,
    path: str,
    glob_filter: str = "*",
    block_bytes: int = BLOCK_BYTES,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read the files at ``path`` as ``file_name``, ``is_first`` and ``line`` (a full record without its terminator).

    Blocks are at most ``block_bytes``, and their boundaries don't affect the result. A stray quote would merge
    records, so this raises if a file ends inside quotes or a record's fragments exceed ``max_record_bytes``.
    """
    settings = {
        "maxPartitionBytes": block_bytes,
        "minPartitionNum": spark.sparkContext.defaultParallelism,
    }
    # Both passes must use the same block boundaries, even if the executor count changes between them.
    reader = create_child_session(
        spark,
        {f"spark.sql.files.{name}": str(value) for name, value in settings.items()},
    ).read
    lines = reader.text(path, lineSep="\n", pathGlobFilter=glob_filter).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS start",
        f"{_HAS_ODD_QUOTE_COUNT} AS is_odd",
        "value",
    )
    preceding_counts = spark.sparkContext.broadcast(
        _count_preceding_odd_quote_lines(lines)
    )
    fragments = stage(
        lines.mapInArrow(
            lambda batches: _join_lines(batches, preceding_counts.value),
            _FRAGMENT_SCHEMA,
        ),
        spark,
    )

    partial_records = fragments.filter("record IS NOT NULL")
    record_sizes = aggregate(
        partial_records, ["file_name", "record"], {"n_bytes": "sum(octet_length(text))"}
    )
    if oversized := record_sizes.filter(f"n_bytes > {max_record_bytes}").first():
        raise ValueError(
            f"{oversized.file_name} has a record of {oversized.n_bytes} bytes; is a quote out of place?"
        )
    reassembly_exprs = {
        "is_first": "bool_or(start = 0 AND line_no = 0)",
        "text": r"array_join(sort_array(collect_list((start, line_no, text))).text, '\n')",
    }
    complete_records = fragments.filter("record IS NULL").selectExpr(
        "file_name", "start = 0 AND line_no = 0 AS is_first", "text"
    )
    records = complete_records.unionByName(
        aggregate(partial_records, ["file_name", "record"], reassembly_exprs).drop(
            "record"
        )
    )
    line_expr = r"IF(endswith(text, '\r'), left(text, length(text) - 1), text) AS line"
    return records.selectExpr("file_name", "is_first", line_expr)


def _count_preceding_odd_quote_lines(lines: DataFrame) -> dict[tuple[str, int], int]:
    """Count the odd-quote lines before each block in its file. Zeros are omitted, leaving fewer entries than tasks."""
    blocks = with_columns(
        aggregate(lines, _BLOCK_KEY, {"n_odd": "count_if(is_odd)"}),
        {
            "before": "sum(n_odd) OVER (PARTITION BY file_name ORDER BY start) - n_odd",
            "is_broken": "sum(n_odd) OVER (PARTITION BY file_name) % 2 = 1",
        },
    )
    block_counts = blocks.filter("before > 0 OR is_broken").collect()
    if malformed_files := {
        block.file_name for block in block_counts if block.is_broken
    }:
        raise ValueError(
            f"{len(malformed_files)} files end inside quotes, for example {min(malformed_files)}."
        )
    return {(block.file_name, block.start): block.before for block in block_counts}


def _join_lines(
    batches: Iterator[pa.RecordBatch], preceding_counts: Mapping[tuple, int]
) -> Iterator[pa.RecordBatch]:
    """Concatenate each batch's lines into fragments. Only the block key and two counters carry over between batches."""
    block_key, n_odd_lines, n_lines = None, 0, 0
    for batch in batches:
        block_ends = np.union1d(
            *(pc.run_end_encode(batch[name]).run_ends for name in _BLOCK_KEY)
        )
        for lines in (
            batch.slice(start, end - start) for start, end in pairwise([0, *block_ends])
        ):
            if block_key != (
                block_key := tuple(lines[name][0].as_py() for name in _BLOCK_KEY)
            ):
                n_odd_lines = preceding_counts.get(block_key, 0)
                n_lines = 0
            odd_line_counts = np.cumsum([n_odd_lines, *lines["is_odd"].to_numpy(False)])
            offsets = np.union1d(
                [0, len(lines)], np.flatnonzero(odd_line_counts % 2 == 0)
            )
            fragment_starts, in_quotes = offsets[:-1], odd_line_counts[offsets] % 2 == 1
            record_ids = pa.array(
                odd_line_counts[fragment_starts] // 2,
                mask=~(in_quotes[:-1] | in_quotes[1:]),
            )
            text = pc.binary_join(
                pa.ListArray.from_arrays(offsets, lines["value"]),
                pa.scalar("\n", lines["value"].type),
            )
            columns = [
                *(lines[name].take(fragment_starts) for name in _BLOCK_KEY),
                n_lines + fragment_starts,
                record_ids,
                text,
            ]
            yield pa.record_batch(columns, [*_BLOCK_KEY, "line_no", "record", "text"])
            n_odd_lines = odd_line_counts[-1]
            n_lines = n_lines + len(lines)
