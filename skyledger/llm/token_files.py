"""Store a tokenized corpus as seekable Zstandard files (see ``seekable_zstd``) with random access to documents.

A folder contains ``part-*.zst`` files in document order and a Parquet table, ``manifest``, with one row per file. The
manifest is written last, and readers use it to locate the files. Tasks access the files through Arrow's file systems,
so the folder can be on HDFS, S3, GCS, Azure or a mount shared by all executors.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from pathlib import Path
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from skyledger.llm.blocks import BLOCK_SIZE, blocks, lengths_to_offsets
from skyledger.llm.bpe import vocabulary_path
from skyledger.llm.byte_ranges import range_partition_by_bytes
from skyledger.llm.cached_tokenizer import CachedTokenizer
from skyledger.llm.corpus import select_id_and_text, with_row_keys
from skyledger.llm.packing import TOKENIZER_FILE
from skyledger.llm.seekable_zstd import CorruptTokenFileError, TokenReader, TokenWriter
from skyledger.sources.files import matching_paths, qualify_path

_MANIFEST_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        **dict.fromkeys(["first_id", "last_id", "n_documents", "n_tokens"], pa.int64()),
    }
)


@dataclass(frozen=True)
class TokenFileSettings:
    """Write settings. A task gets at most ``task_text_bytes`` plus one text, and rolls files at ``file_tokens``."""

    end_id: int = 2
    level: int = 3
    task_text_bytes: int = 64 * 2**20
    file_tokens: int = 2**26


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | None = None,
    settings: TokenFileSettings = TokenFileSettings(),
) -> DataFrame:
    """Write each row's token ids, followed by ``end_id``, to ``path`` in ``doc_id`` order and return the manifest.

    The manifest lists each ``file_name`` with ``first_id``, ``last_id``, ``n_documents``, ``n_tokens`` and ``start``.
    A null or empty text produces one token, and a very long text is still a single frame. Rows with duplicate ids are
    all written, and null ids sort last. Other columns are ignored, and empty input gives an empty manifest. ``path``
    must not exist, so use a new path after an interrupted run.

    Texts are shuffled once, and token ids are streamed from the tokenizer to the file. A file is moved to its final
    name only when complete, and retries are idempotent: a retried task writes the same bytes under the same name.
    """
    spark = docs.sparkSession
    folder = qualify_path(docs.sparkSession, path)
    if matching_paths(spark, folder):
        raise FileExistsError(folder)
    tokenizer_path = Path(tokenizer_file or vocabulary_path(TOKENIZER_FILE))
    tokenizer_broadcast = spark.sparkContext.broadcast(
        tokenizer_path.read_text(encoding="utf-8")
    )

    ordered = range_partition_by_bytes(
        *with_row_keys(select_id_and_text(docs)), settings.task_text_bytes
    ).select("doc_id", "text")
    manifest = ordered.mapInArrow(
        partial(_write, folder, tokenizer_broadcast, settings),
        from_arrow_schema(_MANIFEST_SCHEMA),
    )
    start_expr = "sum(n_tokens) OVER (ORDER BY file_name) - n_tokens AS start"
    manifest.selectExpr("*", start_expr).write.parquet(f"{folder}/manifest")
    return _read_manifest(spark, folder)


def read_token_files(
    spark: SparkSession,
    path: str,
    requested_docs: DataFrame | None = None,
    as_bytes: bool = False,
) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for each ``doc_id`` in ``requested_docs`` (default: all).

    ``start`` is the document's token offset in the corpus. Only the files and frames of requested documents are read,
    and a frame checksum mismatch raises an error. Null and unknown ids match nothing. With ``as_bytes``, ``ids`` holds
    packed little-endian unsigned 32-bit integers instead of an array.
    """
    folder = qualify_path(spark, path)
    manifest = _read_manifest(spark, folder)
    files = manifest.select("file_name", "start", "n_tokens")
    files = (
        files
        if requested_docs is None
        else files.join(_group_ids_by_file(requested_docs, manifest), "file_name")
    )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch.to_pylist()):
            yield from _read(folder, as_bytes, **file)

    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if as_bytes else 'array<int>'}"
    return files.repartitionByRange(max(1, manifest.count()), "file_name").mapInArrow(
        read_files, schema
    )


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(
        from_arrow_schema(_MANIFEST_SCHEMA).add("start", "long")
    ).parquet(f"{folder}/manifest")


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", folder), safe=":/@"))


def _write(
    folder: str,
    tokenizer_broadcast: Broadcast,
    settings: TokenFileSettings,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    tokenizer, (file_system, root) = CachedTokenizer(
        tokenizer_broadcast.value
    ), _resolve_filesystem(folder)
    id_bytes = 2 if max(len(tokenizer.token_bytes) - 1, settings.end_id) < 2**16 else 4

    def encode_blocks() -> Iterator[tuple]:
        file_idx = n_tokens = 0
        for block in blocks(batches):
            token_ids, offsets = tokenizer.encode(block["text"])
            yield file_idx, block["doc_id"], np.insert(
                token_ids, offsets[1:], settings.end_id
            ), offsets + np.arange(len(offsets))
            n_tokens += len(token_ids) + len(block)
            if n_tokens >= settings.file_tokens:
                file_idx, n_tokens = file_idx + 1, 0

    file_system.create_dir(root)
    for file_idx, encoded_blocks in groupby(
        encode_blocks(), key=lambda block: block[0]
    ):
        file_name = f"part-{TaskContext.get().partitionId():08d}-{file_idx:06d}.zst"
        temp_path = f"{root}/.draft-{uuid4().hex}"
        doc_id_chunks, n_tokens = [], 0
        with file_system.open_output_stream(temp_path) as stream:
            writer = TokenWriter(stream, id_bytes, settings.level)
            for _, doc_ids, token_ids, offsets in encoded_blocks:
                writer.add(doc_ids, token_ids, offsets)
                # Copy the ids: a slice would keep its whole batch of texts in memory.
                doc_id_chunks.append(pa.concat_arrays([doc_ids]))
                n_tokens += len(token_ids)
            writer.finish()
        file_system.move(temp_path, f"{root}/{file_name}")
        doc_ids = pa.chunked_array(doc_id_chunks)
        yield pa.record_batch(
            [
                [file_name],
                [pc.min(doc_ids)],
                [pc.max(doc_ids)],
                [len(doc_ids)],
                [n_tokens],
            ],
            _MANIFEST_SCHEMA,
        )


def _group_ids_by_file(requested_docs: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return each ``file_name`` with the requested ids in its range. Broadcasts the ranges, two numbers per file."""
    ranges = (
        manifest.dropna()
        .select("file_name", "first_id", "last_id")
        .toArrow()
        .sort_by("file_name")
    )
    ranges_broadcast = requested_docs.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in ranges.columns]
    )

    @F.arrow_udf("array<string>")
    def find_files(doc_ids: pa.Array) -> pa.Array:
        file_names, first_ids, last_ids = ranges_broadcast.value
        spans = zip(
            last_ids.searchsorted(doc_ids),
            first_ids.searchsorted(doc_ids, "right"),
            strict=True,
        )
        return pa.array(
            [file_names[start:end] for start, end in spans], pa.list_(pa.string())
        )

    requested_ids = (
        requested_docs.select(F.col("doc_id").cast("bigint")).dropna().distinct()
    )
    id_file_pairs = requested_ids.select(
        "doc_id", F.explode(find_files("doc_id")).alias("file_name")
    )
    return id_file_pairs.groupBy("file_name").agg(
        F.collect_list("doc_id").alias("wanted")
    )


def _read(
    folder: str,
    as_bytes: bool,
    file_name: str,
    start: int,
    n_tokens: int,
    wanted: list[int] | None = None,
) -> Iterator[pa.RecordBatch]:
    file_system, root = _resolve_filesystem(folder)
    with file_system.open_input_file(f"{root}/{file_name}") as file:
        reader = TokenReader(file)
        starts = start + lengths_to_offsets(reader.n_tokens)
        if starts[-1] != start + n_tokens:
            raise CorruptTokenFileError(
                f"{file_name} doesn't hold the {n_tokens} tokens that the manifest lists."
            )
        is_requested = (
            reader.n_tokens > 0
            if wanted is None
            else pc.is_in(reader.doc_ids, pa.array(wanted, pa.int64()))
        )
        frames = np.flatnonzero(is_requested)
        block_idx = lengths_to_offsets(reader.n_tokens[frames])[:-1] // BLOCK_SIZE
        for block_frames in np.split(frames, np.flatnonzero(np.diff(block_idx)) + 1):
            token_ids, offsets = reader.read(block_frames).astype(
                "<i4"
            ), lengths_to_offsets(reader.n_tokens[block_frames])
            packed = pa.Array.from_buffers(
                pa.large_binary(),
                len(block_frames),
                [None, *map(pa.py_buffer, (4 * offsets, token_ids))],
            )
            ids_column = (
                packed.cast("binary")
                if as_bytes
                else pa.ListArray.from_arrays(offsets, token_ids)
            )
            columns = [
                reader.doc_ids.take(block_frames),
                starts[block_frames],
                np.diff(offsets),
                ids_column,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
