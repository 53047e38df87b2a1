"""Exact inner-product search over labelled integer vectors, stored as Parquet blocks with zone maps.

Vectors are sorted along a Hilbert curve and split into blocks, each storing the min and max of every dimension and of
the label. Interval arithmetic on these zone maps bounds a query's scores within a block. Queries are grouped into
batches and blocks into single-file shards. The first pass reads only zone maps to prune blocks for each batch; the
second scans the remaining blocks. Each group (tile) is one batch and one shard, so its size is bounded for any data.

In high dimensions, bounding boxes are wide and score bounds prune little. Each frequent label is therefore sorted along
the curve separately: its blocks contain no other label, so a search within another label skips them for any vectors.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from skyledger.llm.blocks import spans_to_indices
from skyledger.llm.hilbert import hilbert_keys
from skyledger.runtime import stage

_ZONE_MAP_FIELDS = {
    "min_label": pa.int64(),
    "max_label": pa.int64(),
    **dict.fromkeys(["lows", "highs"], pa.list_(pa.int32())),
}
_DATA_FIELDS = {
    "ids": pa.list_(pa.int64()),
    "labels": pa.list_(pa.int64()),
    "vectors": pa.binary(),
}
_BLOCK_SCHEMA = pa.schema({"block": pa.int32(), **_ZONE_MAP_FIELDS, **_DATA_FIELDS})
_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "window": pa.int32(),
        "id": pa.int64(),
        "score": pa.int64(),
    }
)
_NO_LIMIT = np.iinfo(np.int64)
_ID_AND_LABEL_BYTES = 16
_SORT_COLUMNS = ("common_label", "place")
_TILE, _TILES_PER_TASK = ("batch", "shard"), 8
# Sized so that one chunk's scores against a block fit in the CPU cache.
_QUERY_CHUNK_SIZE = 128
# Up to this fraction of candidate scores, filtering by index is faster than using a dense mask.
_SPARSE_SHARE = 1 / 32
# A label is common if it fills a block and covers at least 1/N of the rows, so at most N labels qualify.
_MAX_COMMON_LABELS = 1000


@dataclass(frozen=True)
class BlockLayout:
    """Size settings that control per-task memory and pruning granularity. They do not affect results."""

    block_rows: int = 1024
    shard_rows: int = 32_768
    batch_queries: int = 2048
    curve_bits: int = 4
    grown_shard_bytes: int = 2**26

    def grown_for(
        self, extent: "Extent", n_queries: int, n_cores: int
    ) -> "BlockLayout":
        """Scale shard and batch sizes by up to 8x, provided every core still gets a task of several tiles.

        Shards are replicated to each batch that needs them and vice versa, so doubling both halves the shuffle size.
        """
        row_bytes = (
            extent.width * _get_storage_dtype(extent).itemsize + _ID_AND_LABEL_BYTES
        )
        for factor in (8, 4, 2):
            scaled = replace(
                self,
                shard_rows=factor * self.shard_rows,
                batch_queries=factor * self.batch_queries,
            )
            n_tiles = (extent.n_rows // scaled.shard_rows) * (
                n_queries // scaled.batch_queries
            )
            if (
                n_tiles >= n_cores * _TILES_PER_TASK
                and scaled.shard_rows * row_bytes <= self.grown_shard_bytes
            ):
                return scaled
        return self


class Extent(NamedTuple):
    """The vector count, maximum number of dimensions, and component value range (extended to include zero)."""

    n_rows: int
    width: int
    low: int
    high: int

    @property
    def largest_score(self) -> int:
        return self.width * max(-self.low, self.high) ** 2


def to_padded_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int, padding: int = 0
) -> np.ndarray:
    """Convert integer lists to a matrix, right-padding each row to ``width``."""
    lengths = pc.list_value_length(lists).to_numpy()
    matrix = np.full((len(lists), width), padding, np.int64)
    matrix.flat[spans_to_indices(np.arange(len(lists)) * width, lengths)] = (
        pc.list_flatten(lists).to_numpy()
    )
    return matrix


class _QueryBatch:
    """A task-local query batch. ``floors`` and ``ceilings`` have one column per window, padded with empty ranges."""

    def __init__(self, queries: pa.Table, extent: Extent, same_label: bool):
        self.ids = queries["id"].to_numpy()
        self.labels = queries["label"].to_numpy()
        self.same_label = same_label
        # Float multiplication is much faster, and is exact as long as every sum fits in the mantissa.
        dtype = (
            np.float32
            if extent.largest_score < 2**24
            else np.float64 if extent.largest_score < 2**53 else np.int64
        )
        self.vectors = to_padded_matrix(queries["vector"], extent.width).astype(dtype)
        self.beyond = min(extent.largest_score + 1, _NO_LIMIT.max)
        self.rising, self.falling = np.maximum(self.vectors, 0), np.minimum(
            self.vectors, 0
        )
        n_windows = pc.max(pc.list_value_length(queries["floors"])).as_py()
        self.floors = to_padded_matrix(queries["floors"], n_windows, _NO_LIMIT.max)
        self.ceilings = to_padded_matrix(queries["ceilings"], n_windows, _NO_LIMIT.min)

    def open_windows(self, blocks: pa.Table, block_idx: int) -> np.ndarray:
        """Return a (query, window) mask of the windows that may match this block according to its zone map."""
        lows, highs = (
            blocks[name][block_idx].values.to_numpy().astype(self.vectors.dtype)
            for name in ("lows", "highs")
        )
        min_scores = (self.rising @ lows + self.falling @ highs).astype(np.int64)[
            :, None
        ]
        max_scores = (self.rising @ highs + self.falling @ lows).astype(np.int64)[
            :, None
        ]
        min_label = blocks["min_label"][block_idx].as_py()
        max_label = blocks["max_label"][block_idx].as_py()
        may_match = (min_label <= self.labels) & (self.labels <= max_label)
        may_differ = (min_label < max_label) | (self.labels != min_label)
        overlaps = np.maximum(min_scores, self.floors) <= np.minimum(
            max_scores, self.ceilings
        )
        return overlaps & (may_match if self.same_label else may_differ)[:, None]

    def search(self, blocks: pa.Table, k: int, storage_dtype: np.dtype) -> pa.Table:
        """Return the top ``k`` rows per window. A full window's lower bound is raised to prune later blocks."""
        matches = [np.empty((3, 0), np.int64)]
        for block_idx in range(len(blocks)):
            active_queries = np.flatnonzero(
                self.open_windows(blocks, block_idx).any(axis=1)
            )
            ids, labels = (
                blocks[name][block_idx].values.to_numpy() for name in ("ids", "labels")
            )
            vectors = np.frombuffer(
                blocks["vectors"][block_idx].as_buffer(), storage_dtype
            ).reshape(len(ids), -1)
            columns = vectors.T.astype(self.vectors.dtype)
            for start in range(0, len(active_queries), _QUERY_CHUNK_SIZE):
                matches += self._matches(
                    active_queries[start : start + _QUERY_CHUNK_SIZE],
                    ids,
                    labels,
                    columns,
                    k,
                )
            # Defer sorting until new matches number half the retained ones, which amortizes it over many blocks.
            if 2 * sum(chunk.shape[1] for chunk in matches[1:]) >= matches[0].shape[1]:
                matches = [self._keep_best(matches, k)]
        flat_windows, scores, ids = self._keep_best(matches, k)
        query, window = np.divmod(flat_windows, self.floors.shape[1])
        return pa.table([self.ids[query], window, ids, scores], schema=_RESULT_SCHEMA)

    def _matches(
        self,
        active_queries: np.ndarray,
        ids: np.ndarray,
        labels: np.ndarray,
        columns: np.ndarray,
        k: int,
    ) -> Iterator[np.ndarray]:
        """Yield the flat window index, score and id of a block's top-k candidates for the given queries."""
        scores = self.vectors[active_queries] @ columns
        n_windows = self.floors.shape[1]
        floors, ceilings = (
            bounds[active_queries].clip(-self.beyond, self.beyond).astype(scores.dtype)
            for bounds in (self.floors, self.ceilings)
        )
        # Once the lower bounds tighten, few scores pass this prefilter, and only those need per-window checks.
        candidates = np.flatnonzero(
            (scores >= floors.min(axis=1)[:, None])
            & (scores <= ceilings.max(axis=1)[:, None])
        )
        if len(candidates) <= _SPARSE_SHARE * scores.size:
            (query, row), score = np.divmod(candidates, len(ids)), scores.take(
                candidates
            )
            in_window = (floors[query] <= score[:, None]) & (
                score[:, None] <= ceilings[query]
            )
            hit, window = np.nonzero(
                in_window
                & self._is_eligible(active_queries[query], ids[row], labels[row])[
                    :, None
                ]
            )
            yield np.array(
                [
                    active_queries[query[hit]] * n_windows + window,
                    score[hit].astype(np.int64),
                    ids[row[hit]],
                ]
            )
            return
        eligible = self._is_eligible(active_queries[:, None], ids, labels)
        for window in range(n_windows):
            in_window = (
                eligible
                & (scores >= floors[:, [window]])
                & (scores <= ceilings[:, [window]])
            )
            query, row = np.divmod(
                _select_top_k_candidates(scores, in_window, k, -self.beyond), len(ids)
            )
            yield np.array(
                [
                    active_queries[query] * n_windows + window,
                    scores[query, row].astype(np.int64),
                    ids[row],
                ]
            )

    def _is_eligible(
        self, query_indices: np.ndarray, ids: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        return ((self.labels[query_indices] == labels) == self.same_label) & (
            self.ids[query_indices] != ids
        )

    def _keep_best(self, matches: list[np.ndarray], k: int) -> np.ndarray:
        """Return the top ``k`` matches per window and raise each full window's lower bound to its k-th score."""
        merged = np.hstack(matches)
        merged = merged[:, np.lexsort([merged[2], -merged[1], merged[0]])]
        rank = np.arange(merged.shape[1]) - merged[0].searchsorted(merged[0])
        self.floors.flat[merged[0, rank == k - 1]] = merged[1, rank == k - 1]
        return merged[:, rank < k]


def _select_top_k_candidates(
    scores: np.ndarray, mask: np.ndarray, k: int, min_sentinel: int
) -> np.ndarray:
    """Return flat indices into ``mask`` that include each row's top ``k`` scores, averaging at most ``2 * k`` per row.

    Ties are broken by lowest index.
    """
    limit = 2 * k * len(scores)
    if np.count_nonzero(mask) > limit:
        threshold = np.partition(np.where(mask, scores, min_sentinel), -k)[:, [-k]]
        mask = mask & (scores >= threshold)
        if np.count_nonzero(mask) > limit:
            tied = mask & (scores == threshold)
            mask &= ~tied | (tied.cumsum(axis=1) <= k)
    return np.flatnonzero(mask)


class VectorBlocks:
    """A search index over rows with a unique ``id``, a ``label`` and a ``vector``, all within ``extent``.

    The driver holds only one number per shard file, as it does for any scan.
    """

    def __init__(
        self, points: DataFrame, extent: Extent, layout: BlockLayout = BlockLayout()
    ):
        self.extent = extent
        self.layout = layout
        self.n_shards = 1 + extent.n_rows // layout.shard_rows
        is_common = F.col("count") >= max(
            layout.block_rows, extent.n_rows / _MAX_COMMON_LABELS
        )
        self.common_labels = [
            row.label
            for row in points.groupBy("label").count().where(is_common).collect()
        ]
        sorted_df = (
            self._along_curve(points, self.n_shards)
            .sortWithinPartitions(*_SORT_COLUMNS, "id")
            .drop(*_SORT_COLUMNS)
        )
        blocks = sorted_df.mapInArrow(
            partial(_split_into_blocks, extent, layout.block_rows),
            from_arrow_schema(_BLOCK_SCHEMA),
        )
        self.blocks = stage(
            blocks.withColumn("shard", F.spark_partition_id()), by=["shard"]
        )

    def in_batches(self, queries: DataFrame) -> DataFrame:
        """Add ``batch`` to queries shaped like the indexed rows. Batches are Hilbert ranges that read similar blocks."""
        partitioned_df = self._along_curve(
            queries, 1 + queries.count() // self.layout.batch_queries
        )
        return stage(
            partitioned_df.drop(*_SORT_COLUMNS).withColumn(
                "batch", F.spark_partition_id()
            )
        )

    def needed_blocks(self, queries: DataFrame, same_label: bool) -> DataFrame:
        """Return each ``batch``, ``shard`` and ``block`` combination that remains after zone map pruning."""
        extent = self.extent
        last_batch = queries.agg(F.max("batch")).first()[0] or 0

        def prune_blocks(tile_queries: pa.Table, zone_maps: pa.Table) -> pa.Table:
            if not len(tile_queries):
                return zone_maps.select([*_TILE, "block"]).slice(0, 0)
            batch = _QueryBatch(tile_queries, extent, same_label)
            is_needed = [
                batch.open_windows(zone_maps, block_idx).any()
                for block_idx in range(len(zone_maps))
            ]
            return zone_maps.select([*_TILE, "block"]).filter(
                pa.array(is_needed, pa.bool_())
            )

        replicated_queries = queries.selectExpr(
            "*", f"explode(sequence(0, {self.n_shards - 1})) AS shard"
        )
        zone_maps = self.blocks.drop(*_DATA_FIELDS).selectExpr(
            "*", f"explode(sequence(0, {last_batch})) AS batch"
        )
        tiles = _cogroup_tiles(
            replicated_queries, zone_maps, (last_batch + 1) * self.n_shards
        )
        return tiles.applyInArrow(prune_blocks, "batch int, shard int, block int")

    def search(self, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return ``query_id``, ``window``, ``id``, ``score`` and ``rank`` for the top ``k`` matches per window.

        Queries must come from ``in_batches`` and have equal-length ``floors`` and ``ceilings`` arrays with each window's
        inclusive score bounds. Matches must have the query's label if ``same_label`` is set, and a different label
        otherwise. Self-matches are excluded. Results are ranked by descending score, then ascending id.
        """
        extent = self.extent
        required_blocks = stage(self.needed_blocks(queries, same_label))
        tiles = required_blocks.select(*_TILE).distinct()
        batches_per_shard = dict(tiles.groupBy("shard").count().collect())
        blocks = self.blocks.where(
            f"shard IN ({', '.join(map(str, [-1, *batches_per_shard]))})"
        )

        def search_tile(tile_queries: pa.Table, tile_blocks: pa.Table) -> pa.Table:
            return _QueryBatch(tile_queries, extent, same_label).search(
                tile_blocks, k, _get_storage_dtype(extent)
            )

        cogrouped = _cogroup_tiles(
            queries.join(tiles, "batch"),
            blocks.join(required_blocks, ["shard", "block"]),
            sum(batches_per_shard.values()),
        )
        rank_sql = "row_number() OVER (PARTITION BY query_id, window ORDER BY score DESC, id) AS rank"
        return (
            cogrouped.applyInArrow(search_tile, from_arrow_schema(_RESULT_SCHEMA))
            .selectExpr("*", rank_sql)
            .where(f"rank <= {k}")
        )

    def _along_curve(self, points: DataFrame, n_partitions: int) -> DataFrame:
        """Range-partition by common label and Hilbert key. Ids break ties so that duplicate vectors cause no skew."""
        (_, width, low, high), bits = self.extent, self.layout.curve_bits

        @F.arrow_udf("binary")
        def compute_hilbert_key(vectors: pa.Array) -> pa.Array:
            cells = (to_padded_matrix(vectors, width) - low << bits) // (high - low + 1)
            return pa.array(map(bytes, hilbert_keys(cells, bits)), pa.binary())

        common_label = F.when(
            F.col("label").isin(self.common_labels), F.col("label")
        ).alias("common_label")
        keyed_df = points.select(
            "id",
            "label",
            "vector",
            common_label,
            compute_hilbert_key("vector").alias("place"),
        )
        return keyed_df.repartitionByRange(n_partitions, *_SORT_COLUMNS, "id")


def _cogroup_tiles(
    queries: DataFrame, blocks: DataFrame, n_tiles: int
) -> PandasCogroupedOps:
    """Cogroup by batch and shard. Tiles are compute-heavy for their size, so the tile count sets the parallelism."""
    n_tasks = max(
        1,
        min(n_tiles, queries.sparkSession.sparkContext.defaultParallelism),
        n_tiles // _TILES_PER_TASK,
    )
    # Re-alias the columns to avoid ambiguous references when both sides derive from the same table.
    left, right = (
        df.toDF(*df.columns).repartition(n_tasks, *_TILE).groupBy(*_TILE)
        for df in (queries, blocks)
    )
    return left.cogroup(right)


def _get_storage_dtype(extent: Extent) -> np.dtype:
    return np.min_scalar_type(min(extent.low, -extent.high - 1)).newbyteorder("<")


def _split_into_blocks(
    extent: Extent, block_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch.slice(offset, block_rows)
        for batch in batches
        for offset in range(0, len(batch), block_rows)
    )
    for block_id, rows in enumerate(chunk.sort_by("id") for chunk in chunks):
        vectors = to_padded_matrix(rows["vector"], extent.width)
        labels = rows["label"].to_numpy()
        zone_map = [
            labels.min(),
            labels.max(),
            vectors.min(axis=0).tolist(),
            vectors.max(axis=0).tolist(),
        ]
        payload = [
            rows["id"].to_numpy(),
            labels,
            vectors.astype(_get_storage_dtype(extent)).tobytes(),
        ]
        yield pa.record_batch(
            [[value] for value in (block_id, *zone_map, *payload)], _BLOCK_SCHEMA
        )
