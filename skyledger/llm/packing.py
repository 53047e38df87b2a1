"""Packing of tokenized documents into training sequences without unnecessary splits (Ding et al. 2024).

Pieces are hash-partitioned into pools of bounded size. Each pool is packed by an island-model genetic algorithm:
islands run as separate groups, and their best packings migrate along a ring topology between epochs.
"""

import zlib
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.columns import SEED
from skyledger.llm.blocks import map_blocks, lengths_to_offsets
from skyledger.llm.bpe import vocabulary_path
from skyledger.llm.cached_tokenizer import CachedTokenizer
from skyledger.llm.corpus import select_id_and_text, with_row_keys
from skyledger.llm.genetic_packing import Island
from skyledger.runtime import stage

TOKENIZER_FILE = "byte_bpe_50k.json"

_ISLANDS_PER_TASK = 8
_SEQUENCES_PER_POOL = 2**24
_PACKINGS_SCHEMA = "pool bigint, island int, lengths array<int>, bins array<int>"


@dataclass(frozen=True)
class PackingSettings:
    """Sequence format and genetic algorithm settings. A pool holds about ``pool_size`` pieces."""

    capacity: int = 1024
    end_id: int = 2
    pool_size: int = 2**14
    islands: int = 4
    population: int = 5
    epochs: int = 3
    children_per_epoch: int = 80
    seed: int = SEED


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    settings: PackingSettings = PackingSettings(),
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per piece.

    The columns are ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset`` and ``ids``.

    Each document is encoded as its token ids followed by ``end_id``, so a null or empty text is one token. Only
    documents longer than ``capacity`` are split: the first piece holds the remainder and the rest are full. ``start``
    is the piece's token offset in its document, and ``offset`` is its offset in its sequence, which has no gaps. The
    checksum covers the ids as little-endian 32-bit integers. Every row is packed regardless of its id, including
    duplicates. Empty input gives an empty result. The result doesn't depend on partitioning.

    Packing uses only lengths. If ``with_ids`` is false, token ids are omitted and are never stored or shuffled.
    """
    pieces_df = stage(_tokenize_and_split(docs, tokenizer_file, settings, with_ids))
    packed_df = assign_pieces_to_sequences(
        pieces_df.drop("ids"), ["row_key", "piece"], settings
    )
    if with_ids:
        packed_df = packed_df.join(
            pieces_df.select("row_key", "piece", "ids"), ["row_key", "piece"]
        )
    columns = [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    return packed_df.select(*columns, *["ids"] * with_ids)


def assemble_sequences(pieces_df: DataFrame) -> DataFrame:
    """Aggregate ``pack_documents`` output into one row per ``sequence_id``, with its ``ids`` and piece ``offsets``."""
    parts_df = pieces_df.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    )
    return parts_df.select(
        "sequence_id",
        F.flatten("parts.ids").alias("ids"),
        F.col("parts.offset").alias("offsets"),
    )


def assign_pieces_to_sequences(
    pieces_df: DataFrame,
    key_cols: list[str],
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Add ``sequence_id`` and ``offset``. Rows must be unique on ``key_cols``, with ``length`` from 1 to capacity."""
    n_pools = 1 + pieces_df.count() // settings.pool_size
    n_tasks = 1 + n_pools * settings.islands // _ISLANDS_PER_TASK
    pooled_df = pieces_df.withColumn(
        "pool", F.pmod(F.xxhash64(*key_cols), F.lit(n_pools))
    )

    lengths = F.sort_array(
        F.collect_list(F.col("length").cast("int")), asc=False
    ).alias("lengths")
    pool_lengths_df = (
        pooled_df.filter(F.col("length") < settings.capacity)
        .groupBy("pool")
        .agg(lengths)
    )
    packings_df = pool_lengths_df.withColumn(
        "island", F.explode(F.sequence(F.lit(0), F.lit(settings.islands - 1)))
    )
    for epoch in range(settings.epochs):
        # Islands are small but compute-heavy, so base the partition count on their number rather than on data size.
        islands = packings_df.repartition(n_tasks, "pool", "island").groupBy(
            "pool", "island"
        )
        packings_df = islands.applyInArrow(
            _make_epoch_fn(epoch, settings), _PACKINGS_SCHEMA
        )

    def apply_best_packing(pool: pa.Table, candidates: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [("length", "descending"), *((name, "ascending") for name in key_cols)]
        )
        lengths = pool["length"].to_numpy()
        n_full = np.count_nonzero(lengths == settings.capacity)
        selector = Island(lengths[n_full:], settings.capacity, 1, [settings.seed])
        selector.admit(candidates["bins"].to_numpy())
        bins = np.concatenate(
            [np.arange(n_full), *(n_full + best for best in selector.population)]
        )

        order = bins.argsort(kind="stable")
        bins = bins[order]
        pool_offsets = lengths_to_offsets(lengths[order])[:-1]
        sequence_ids = pool["pool"].to_numpy() * _SEQUENCES_PER_POOL + bins
        packed = (
            pool.drop_columns("pool")
            .take(order)
            .append_column("sequence_id", [sequence_ids])
        )
        return packed.append_column(
            "offset", [pool_offsets - pool_offsets[bins.searchsorted(bins)]]
        )

    schema = pieces_df.withColumns(
        dict.fromkeys(["sequence_id", "offset"], F.lit(None).cast("bigint"))
    ).schema
    candidates = packings_df.select("pool", "bins").groupBy("pool")
    return (
        pooled_df.groupBy("pool")
        .cogroup(candidates)
        .applyInArrow(apply_best_packing, schema)
    )


def _make_epoch_fn(
    epoch: int, settings: PackingSettings
) -> Callable[[pa.Table], pa.Table]:
    """Build the function for one island epoch. Seeding by pool, island and epoch makes task retries deterministic."""

    def run_epoch(packings: pa.Table) -> pa.Table:
        pool_id = packings["pool"][0].as_py()
        island_id = packings["island"][0].as_py()
        lengths = packings["lengths"][0].values.to_numpy()
        island = Island(
            lengths,
            settings.capacity,
            settings.population,
            [settings.seed, pool_id, island_id, epoch],
        )
        if epoch == 0:
            island.settle()
        else:
            island.admit(sorted(packings["bins"].to_numpy(), key=np.ndarray.tobytes))
        island.evolve(settings.children_per_epoch)

        survivors = island.population if epoch < settings.epochs - 1 else []
        target_islands = [island_id] * len(survivors) + [
            (island_id + 1) % settings.islands
        ]
        bins = [
            packing.astype(np.int32) for packing in [*survivors, island.population[0]]
        ]
        columns = [
            [pool_id] * len(bins),
            np.array(target_islands, np.int32),
            [lengths] * len(bins),
            bins,
        ]
        return pa.table(columns, ["pool", "island", "lengths", "bins"])

    return run_epoch


def _tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str | None,
    settings: PackingSettings,
    with_ids: bool,
) -> DataFrame:
    path = Path(tokenizer_file or vocabulary_path(TOKENIZER_FILE))
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )
    capacity = settings.capacity

    def split_ids(ids: np.ndarray) -> list[tuple]:
        spans = pairwise(
            [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
        )
        return [
            (a, b - a, zlib.crc32(ids[a:b]), ids[a:b].view("<i4") if with_ids else None)
            for a, b in spans
        ]

    def make_batch_fn() -> Callable:
        tokenizer = CachedTokenizer(tokenizer_broadcast.value)

        def split_texts(texts: pa.Array) -> list[list]:
            ids, bounds = tokenizer.encode(texts)
            ids = np.insert(ids.astype("<u4"), bounds[1:], settings.end_id)
            return [
                [
                    split_ids(ids[start:end])
                    for start, end in pairwise(
                        (bounds + np.arange(len(bounds))).tolist()
                    )
                ]
            ]

        return split_texts

    keyed_df, key_col = with_row_keys(docs)
    output_schema = "pieces array<struct<start: bigint, length: bigint, ids_crc32: bigint, ids: array<int>>>"
    texts_df = select_id_and_text(keyed_df, F.col(key_col).alias("row_key"))
    split_df = map_blocks(
        texts_df, make_batch_fn, output_schema, keep=["doc_id", "row_key"]
    )
    exploded_df = split_df.select(
        "doc_id", "row_key", F.posexplode("pieces").alias("piece", "fields")
    )
    return exploded_df.select("doc_id", "row_key", "piece", "fields.*")
