"""Near-duplicate removal using SimHash fingerprints (Charikar 2002) indexed in sharded BK-trees."""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from skyledger.llm import bk_tree
from skyledger.llm.blocks import WordBuffer, map_blocks, spans_to_indices
from skyledger.llm.components import connected_components, build_star_edges
from skyledger.llm.corpus import select_id_and_text, filter_kept_rows, with_row_keys
from skyledger.runtime import MAX_BROADCAST_ROWS, broadcast_if_small, stage
from skyledger.sources.literals import create_local_dataframe

SHINGLE_WORDS, MAX_DISTANCE, HASH_SEED = 3, 2, 42
SHARD_SIZE = 256

_SHARD_KEYS = ["mask", "shared_bits"]
_TREE_BATCH_SIZE = 128


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a signed bigint), ``component_id`` and ``kept`` for every row.

    Rows are linked if their fingerprints are within Hamming distance ``max_distance``. ``component_id`` is the smallest
    id in the connected component (nulls last), and exactly one row with that id is kept, even with duplicate rows.
    Null and blank texts have fingerprint 0 and are linked like any other. Long texts are not truncated. Empty input
    produces empty output.
    """
    return _assign_components(*with_row_keys(docs), shingle_words, max_distance).drop(
        "row_key"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, with all their columns."""
    keyed_docs, key_col = with_row_keys(docs)
    return filter_kept_rows(
        keyed_docs,
        key_col,
        _assign_components(keyed_docs, key_col, shingle_words, max_distance),
    )


def fingerprint_texts(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Compute each text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Shingles are ASCII-lowercased word n-grams, including duplicates. A text with fewer than ``shingle_words`` words
    forms a single shingle.
    """
    words = WordBuffer(texts)
    words.data = words.data.lower()
    width = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(width > 0, words.counts - width + 1, 0)
    shingles = words.phrases(
        spans_to_indices(words.bounds[:-1], n_shingles), width.repeat(n_shingles)
    )
    hashes = np.fromiter(
        (xxh64_intdigest(shingle, HASH_SEED) for shingle in shingles), "<u8"
    )

    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    )
    offsets = np.repeat(np.arange(len(texts)) * 256, n_shingles)
    byte_counts = (
        np.bincount(offsets + byte, minlength=256 * len(texts))
        for byte in hashes.view("u1").reshape(-1, 8).T
    )
    bit_counts = np.hstack(
        [counts.reshape(-1, 256) @ byte_to_bits for counts in byte_counts]
    )
    return [
        np.packbits(2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    ]


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
    max_broadcast_nodes: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return edges with the same connected components as all ``fingerprint`` pairs within ``max_distance`` bits.

    One BK-tree is built per shard. The trees are broadcast if they have at most ``max_broadcast_nodes`` nodes in total,
    and shuffle-joined otherwise. Each tree is sent once and probed with all fingerprints in its shard. The matches
    from each batch of probes are reduced to a spanning forest within the task.
    """
    members = _assign_shards(
        stage(fingerprints.select("fingerprint").distinct()), max_distance, shard_size
    )
    shards = stage(
        members.groupBy(*_SHARD_KEYS).agg(F.collect_set("fingerprint").alias("members"))
    )

    def build_trees(shard_members: pa.Array) -> list[list]:
        return [[bk_tree.build_bk_tree(shard.as_py()) for shard in shard_members]]

    def probe_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _TREE_BATCH_SIZE):
                trees, probes = batch.slice(start, _TREE_BATCH_SIZE).columns
                n_probes = probes.value_lengths().to_numpy()
                yield build_star_edges(
                    *bk_tree.search(
                        trees, probes.flatten().to_numpy(), max_distance, n_probes
                    )
                )

    trees = stage(
        map_blocks(
            shards,
            lambda: build_trees,
            f"tree {bk_tree.TREE_SCHEMA}",
            "members",
            _SHARD_KEYS,
        )
    )
    if members.count() <= max_broadcast_nodes:
        trees = F.broadcast(trees)
    probes = shards.join(trees, _SHARD_KEYS).select("tree", "members")
    # A task's spanning forest depends on its row order. Stage the output so a retry can't mix two different forests.
    return stage(probes.mapInArrow(probe_trees, "node bigint, root bigint"))


def _refine_mask(mask: int, max_distance: int) -> list[int]:
    """Return finer masks such that near-duplicate fingerprints matching under ``mask`` match under at least one.

    The remaining bits are split round-robin into ``max_distance`` + 2 groups, so by the pigeonhole principle at least
    two groups contain no differing bits (Manku et al. 2007).
    """
    free_bits = [
        -(2**63) if bit == 63 else 2**bit for bit in range(64) if not mask >> bit & 1
    ]
    groups = [
        sum(free_bits[start :: max_distance + 2]) for start in range(max_distance + 2)
    ]
    return sorted(
        {mask | group_a | group_b for group_a, group_b in combinations(groups, 2)}
    )


def _assign_shards(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Assign distinct fingerprints to overlapping shards of 2 to ``shard_size``, co-locating every near-duplicate pair.

    A shard holds the fingerprints that match under a mask. Oversized shards are split with finer masks until few
    bits remain free, so a dense cluster increases the number of shards but never their maximum size.
    """
    shard_size = max(shard_size, 2**max_distance)
    levels = []
    entries = fingerprints.withColumn(
        "mask", F.explode(F.lit(_refine_mask(0, max_distance)).cast("array<long>"))
    )
    while True:
        entries = entries.selectExpr(
            "fingerprint", "mask", "fingerprint & mask AS shared_bits"
        )
        sizes = stage(
            entries.groupBy(*_SHARD_KEYS)
            .agg(F.count("*").alias("size"))
            .filter("size > 1")
        )
        level = stage(entries.join(broadcast_if_small(sizes), _SHARD_KEYS))
        levels.append(level.filter(F.col("size") <= shard_size))
        oversized = level.filter(F.col("size") > shard_size)
        masks = oversized.agg(F.collect_set("mask")).first()[0]
        if not masks:
            return reduce(DataFrame.unionByName, levels).drop("size")
        mask_pairs = [
            (mask, finer_mask)
            for mask in masks
            for finer_mask in _refine_mask(mask, max_distance)
        ]
        entries = oversized.join(
            create_local_dataframe(
                fingerprints.sparkSession, mask_pairs, "mask long, finer long"
            ),
            "mask",
        )
        # Deduplicate, since a fingerprint can get the same refined mask from several parent masks.
        entries = entries.selectExpr("fingerprint", "finer AS mask").distinct()


def _assign_components(
    keyed_docs: DataFrame, key_col: str, shingle_words: int, max_distance: int
) -> DataFrame:
    texts = select_id_and_text(keyed_docs, F.col(key_col).alias("row_key"))
    fingerprint_fn = partial(fingerprint_texts, shingle_words=shingle_words)
    hashed_docs = stage(
        map_blocks(
            texts,
            lambda: fingerprint_fn,
            "fingerprint bigint",
            keep=["doc_id", "row_key"],
        )
    )

    roots = connected_components(link_fingerprints(hashed_docs, max_distance)).toDF(
        "fingerprint", "root"
    )
    hashed_docs = hashed_docs.join(broadcast_if_small(roots), "fingerprint", "left")
    hashed_docs = hashed_docs.withColumn("root", F.coalesce("root", "fingerprint"))
    representatives = hashed_docs.groupBy("root").agg(
        F.min("doc_id"), F.min("row_key"), F.count("*")
    )
    representatives = stage(
        representatives.toDF("root", "first_id", "first_key", "size").filter("size > 1")
    )
    return hashed_docs.join(
        broadcast_if_small(representatives), "root", "left"
    ).selectExpr(
        "doc_id",
        "fingerprint",
        "coalesce(first_id, doc_id) AS component_id",
        "row_key = coalesce(first_key, row_key) AS kept",
        "row_key",
    )
