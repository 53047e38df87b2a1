"""Texts inside a task: blocks of bounded size, and their words as arrays."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK_SIZE = 2**20


def blocks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """The rows in slices of at most ``BLOCK_SIZE`` bytes or list elements in ``column``, plus one row.

    Texts are never cut, so a task's memory follows its longest text and not its partition.
    """
    for batch in batches:
        measure = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        block = (
            np.cumsum(measure(batch[column]).fill_null(0).to_numpy(), dtype=np.int64)
            // BLOCK_SIZE
        )
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(block, prepend=-1)), len(batch)]
        ):
            yield batch.slice(start, end - start)
    # Workers are reused, and would otherwise carry this task's peak into all later ones.
    pa.default_memory_pool().release_unused()


def map_blocks(
    frame: DataFrame,
    make_routine: Callable[[], Callable[[pa.Array], Sequence]],
    returns: str,
    column: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """The columns in ``keep``, and those that a routine computes for each block of ``column``, as DDL ``returns``.

    ``make_routine`` is called once in each task, so the routine may hold a tokenizer or a cache.
    """
    schema = StructType(
        [*(frame.schema[name] for name in keep), *StructType.fromDDL(returns)]
    )
    arrow_schema = to_arrow_schema(schema)
    kinds = arrow_schema.types[len(keep) :]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        routine = None
        for block in blocks(batches, column):
            routine = routine or make_routine()
            results = [
                pa.array(values, kind)
                for values, kind in zip(routine(block[column]), kinds, strict=True)
            ]
            yield pa.record_batch(
                [*(block[name] for name in keep), *results], names=arrow_schema.names
            )

    return frame.mapInArrow(run, schema)


def transform_blocks(
    docs: DataFrame, edit: Callable[[pa.RecordBatch], pa.RecordBatch]
) -> DataFrame:
    """The documents with all their columns, after ``edit`` has dropped or changed rows of each block."""
    # PySpark can't pass columns with dots or backticks in their names to Python.
    plain = docs.toDF(
        *(
            name if name.isidentifier() else f"column {place}"
            for place, name in enumerate(docs.columns)
        )
    )
    return plain.mapInArrow(
        lambda batches: map(edit, blocks(batches)), plain.schema
    ).toDF(*docs.columns)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Texts in UTF-8, with null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Where items of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def spans_to_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All indices of each span in turn."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def reduce_segments(
    values: np.ndarray, bounds: np.ndarray, combine: np.ufunc = np.add
) -> np.ndarray:
    """The values between consecutive bounds, combined; 0 where there are none. The bounds run from 0 to the end."""
    filled = np.diff(bounds) > 0
    totals = np.zeros(len(filled))
    totals[filled] = combine.reduceat(values, bounds[:-1][filled], dtype=np.float64)
    return totals


class WordBuffer:
    """The words of some texts, split at ASCII white space and laid end to end, each with one space after it.

    Word ``i`` starts at byte ``starts[i]`` of ``data``. Text ``t`` has the words from ``bounds[t]`` to before
    ``bounds[t + 1]``.
    """

    def __init__(self, texts: pa.Array):
        joined = [b" ".join([*text.split(), b""]) for text in as_bytes(texts)]
        self.data = b"".join(joined)
        self.starts = np.concatenate(
            [[0], np.flatnonzero(np.frombuffer(self.data, np.uint8) == ord(" ")) + 1]
        )
        self.bounds = self.starts.searchsorted(
            lengths_to_offsets([len(text) for text in joined])
        )
        self.counts = np.diff(self.bounds)

    def phrases(self, first: np.ndarray, n_words: np.ndarray | int) -> Iterator[bytes]:
        """For each of these word numbers, the ``n_words`` words from it on, joined by one space."""
        data = self.data
        starts = self.starts[first]
        ends = self.starts[first + n_words] - 1
        return (
            data[start:end] for start, end in zip(starts.data, ends.data, strict=True)
        )

    def windows(self, n_words: int) -> tuple[np.ndarray, np.ndarray]:
        """The text and the first word of every run of ``n_words`` consecutive words within a text."""
        n_windows = np.maximum(self.counts - n_words + 1, 0)
        return np.repeat(np.arange(len(n_windows)), n_windows), spans_to_indices(
            self.bounds[:-1], n_windows
        )

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """The distinct words, each with its space, and every word's place among them."""
        buffers = pa.py_buffer(self.starts), pa.py_buffer(self.data)
        encoded = pa.LargeStringArray.from_buffers(
            len(self.starts) - 1, *buffers
        ).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()
