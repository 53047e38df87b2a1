"""A count-min sketch (Cormode and Muthukrishnan 2005), built per partition and merged per shard.

To be useful as a filter, the sketch must grow with its input, so no task holds all of it. Each partition stores only
its nonzero counters. The task that merges a shard (a range of counters) returns to each partition the totals for the
counters it sent. The keys themselves are never shuffled.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

MAX_COUNT = 255
DEPTH = 2

SKETCH_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "shard": pa.int32(),
        "gaps": pa.binary(),
        "counters": pa.binary(),
    }
)
TOTALS_SCHEMA = pa.schema(
    {"part": pa.int32(), "shard": pa.int32(), "counters": pa.binary()}
)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class SketchShape(NamedTuple):
    """Sketch dimensions: each shard has ``DEPTH`` rows of ``width`` one-byte counters that saturate at ``MAX_COUNT``."""

    n_shards: int
    width: int

    def cells(self, keys: np.ndarray) -> np.ndarray:
        """Return the global (cross-shard) counter index of each unsigned 64-bit key in each sketch row."""
        rows = np.arange(DEPTH, dtype=np.uint64)[:, None]
        columns = splitmix64(keys ^ splitmix64(rows)) % np.uint64(
            self.n_shards * self.width
        )
        return (columns * DEPTH + rows).astype(np.int64)


class PartitionSketch:
    """A sparse sketch of one partition's keys, independent of their order."""

    def __init__(self, keys: np.ndarray, shape: SketchShape):
        cells, inverse, counts = np.unique(
            shape.cells(keys).ravel(), return_inverse=True, return_counts=True
        )
        self.shard, self.cell = np.divmod(cells, DEPTH * shape.width)
        self.places = inverse.reshape(DEPTH, -1)
        self.counters = np.minimum(counts, MAX_COUNT).astype(np.uint8)

    def by_shard(self, partition_id: int) -> pa.Table:
        """Serialize the sketch as one ``SKETCH_SCHEMA`` row per non-empty shard."""
        shards, starts = np.unique(self.shard, return_index=True)
        deltas = [_delta_encode(cells) for cells in np.split(self.cell, starts)[1:]]
        counters = [
            counters.tobytes() for counters in np.split(self.counters, starts)[1:]
        ]
        return pa.table(
            [np.full(len(shards), partition_id), shards, deltas, counters],
            schema=SKETCH_SCHEMA,
        )

    def estimates(self, totals: pa.Table) -> np.ndarray:
        """Estimate each key's global count from this partition's ``TOTALS_SCHEMA`` rows.

        Counts are never underestimated unless the counters are saturated.
        """
        merged = np.frombuffer(
            b"".join(totals.sort_by("shard")["counters"].to_pylist()), np.uint8
        )
        return merged[self.places].min(axis=0)


def merge_shard(sketches: pa.Table, shape: SketchShape) -> pa.Table:
    """Sum one shard's ``SKETCH_SCHEMA`` rows and return a ``TOTALS_SCHEMA`` row for each contributing partition."""
    cells = [_delta_decode(deltas) for deltas in sketches["gaps"].to_pylist()]
    merged = np.zeros(DEPTH * shape.width, np.uint8)
    for indices, counters in zip(cells, sketches["counters"].to_pylist(), strict=True):
        merged[indices] += np.minimum(
            np.frombuffer(counters, np.uint8), MAX_COUNT - merged[indices]
        )
    return pa.table(
        [
            sketches["part"],
            sketches["shard"],
            [merged[indices].tobytes() for indices in cells],
        ],
        schema=TOTALS_SCHEMA,
    )


def _delta_encode(cells: np.ndarray) -> bytes:
    """Delta-encode sorted cell indices, all low bytes first, so the zero high bytes compress well in a shuffle."""
    return (
        np.diff(cells, prepend=0)
        .astype("<u4")
        .view(np.uint8)
        .reshape(-1, 4)
        .T.tobytes()
    )


def _delta_decode(deltas: bytes) -> np.ndarray:
    return (
        np.frombuffer(deltas, np.uint8)
        .reshape(4, -1)
        .T.copy()
        .view("<u4")
        .cumsum(dtype=np.uint32)
    )
