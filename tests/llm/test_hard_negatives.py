import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm import vector_blocks
from skyledger.llm.corpus import read_embeddings
from skyledger.llm.hard_negatives import MiningSettings, mine_hard_negatives
from skyledger.llm.hilbert import hilbert_keys
from skyledger.llm.vector_blocks import BlockLayout, Extent, VectorBlocks
from skyledger.sources.literals import create_local_dataframe
from tests.llm import brute_force

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"
SMALL_BLOCKS = BlockLayout(block_rows=16, shard_rows=150, batch_queries=20)


def collect_hard_negatives(
    embeddings_df, anchor_stride: int, settings: MiningSettings = MiningSettings()
) -> list:
    return sorted(
        mine_hard_negatives(
            embeddings_df, F.col("vec_id") % anchor_stride == 0, settings, SMALL_BLOCKS
        ).collect()
    )


def expected_hard_negatives(rows, anchor_stride: int, **limits) -> list:
    points = {
        vec_id: (label, [math.floor(256 * x) for x in vector])
        for vec_id, vector, label in rows
    }
    return brute_force.hard_negatives(
        points, [vec_id for vec_id in points if vec_id % anchor_stride == 0], **limits
    )


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 5), (3, 3), (6, 2), (11, 1)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(np.ndindex(*[2**bits] * dimensions)))
    keys = list(map(bytes, hilbert_keys(cells, bits)))
    ordered_cells = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert len(set(keys)) == len(cells) and set(
        abs(np.diff(ordered_cells, axis=0)).sum(axis=1)
    ) == {1}


def test_mining_matches_brute_force_on_generated_embeddings(spark, data_dir):
    embeddings_df = read_embeddings(spark, data_dir)
    assert (
        collect_hard_negatives(embeddings_df, 10)
        == expected_hard_negatives(embeddings_df.collect(), 10)
        != []
    )


@pytest.mark.parametrize(
    "size",
    [1 / 256, 1001.3, 700_000.7],
    ids=["tiny", "beyond floats", "beyond doubles"],
)
def test_mining_is_exact_with_ties_duplicate_vectors_and_large_scores(spark, size):
    rng = np.random.default_rng(2)
    vectors = size * rng.integers(-4, 5, (400, 3))
    labels = rng.choice(4, 400, p=[0.7, 0.2, 0.09, 0.01])
    vectors[::3] = vectors[1]
    rows = list(
        zip(
            (rng.permutation(400) - 50).tolist(),
            vectors.tolist(),
            labels.tolist(),
            strict=True,
        )
    )
    actual = collect_hard_negatives(
        create_local_dataframe(spark, rows, EMBEDDINGS_SCHEMA),
        9,
        MiningSettings(positives=3, negatives=4),
    )
    assert actual == expected_hard_negatives(rows, 9, positives=3, negatives=4) != []


def test_handles_invalid_rows_duplicate_ids_and_conflicting_columns(spark):
    valid_rows = [
        (0, [1.0, 1.0], 0),
        (1, [2.0], 0),
        (3, [0.5, 0.5, 9.0], 1),
        (4, [], 0),
        (5, [-1.0], 0),
        (6, [0.6], 2),
    ]
    invalid_vectors = [None, [None, 1.0], [math.nan], [1.0, math.inf], [1.0, 0.0, 1e30]]
    invalid_rows = [
        (None, [1.0], 1),
        (8, [1.0], None),
        *((10 + i, vector, 1) for i, vector in enumerate(invalid_vectors)),
    ]
    embeddings_df = create_local_dataframe(
        spark,
        [*valid_rows, *invalid_rows, valid_rows[0], (3, [1.5], 5)],
        EMBEDDINGS_SCHEMA,
    )
    conflicting_df = embeddings_df.withColumns(
        dict.fromkeys(["id", "vector", "is_anchor", "score", "rank", "a.b"], F.lit("x"))
    )
    assert (
        collect_hard_negatives(conflicting_df, 2)
        == expected_hard_negatives(valid_rows, 2)
        != []
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, [1.0], 0), (3, [1.0], 1)], [(0, [], 0)]],
    ids=["none", "no anchor", "alone"],
)
def test_returns_no_rows_without_anchors_or_candidates(spark, rows):
    assert (
        collect_hard_negatives(
            create_local_dataframe(spark, rows, EMBEDDINGS_SCHEMA), 2
        )
        == []
    )


def test_narrow_score_range_prunes_blocks_using_only_zone_maps(spark, capsys):
    grid_df = spark.range(4096).selectExpr(
        "id", "id % 2 AS label", "array(int(id % 64), int(id DIV 64)) AS vector"
    )
    index = VectorBlocks(
        grid_df, Extent(4096, 2, 0, 63), BlockLayout(block_rows=32, shard_rows=512)
    )
    score_bounds = "array(400L) AS floors", "array(410L) AS ceilings"
    query_df = index.in_batches(grid_df.filter("id = 64 * 3 + 4")).selectExpr(
        "*", *score_bounds
    )
    candidate_blocks_df = index.needed_blocks(query_df, same_label=False)
    assert (
        candidate_blocks_df.count() < index.blocks.count() / 15
        and candidate_blocks_df.select("shard").distinct().count() <= 2
    )
    candidate_blocks_df.explain("formatted")
    assert "vectors" not in capsys.readouterr().out
    candidates = [
        (-(score := 4 * (n % 64) + 3 * (n // 64)), n, score) for n in range(1, 4096, 2)
    ]
    expected = [
        (n, score) for _, n, score in sorted(candidates) if 400 <= score <= 410
    ][:7]
    assert (
        index.search(query_df, 7, same_label=False)
        .orderBy("rank")
        .select("id", "score")
        .collect()
        == expected
    )


def test_search_within_common_label_prunes_blocks_in_high_dimensions(spark):
    vector_expr = (
        "transform(sequence(1, 32), at -> pmod(hash(id, at), 201) - 100) AS vector"
    )
    points_df = spark.range(3000).selectExpr(
        "id", "IF(id % 11 = 10, id, id % 11) AS label", vector_expr
    )
    index = VectorBlocks(
        points_df,
        Extent(3000, 32, -100, 100),
        BlockLayout(block_rows=32, shard_rows=1000),
    )
    assert sorted(index.common_labels) == list(range(10))
    wide_score_bounds = "array(-1000000L) AS floors", "array(1000000L) AS ceilings"
    queries_df = index.in_batches(points_df.filter("id IN (3, 14)")).selectExpr(
        "*", *wide_score_bounds
    )
    assert (
        index.needed_blocks(queries_df, same_label=True).count()
        < index.blocks.count() / 8
    )


def test_layout_growth_is_bounded_by_parallelism_and_shard_size():
    layout = BlockLayout()
    large_extent = Extent(10**9, 64, -200, 200)
    assert layout.grown_for(large_extent, 10**7, n_cores=4000) == BlockLayout(
        shard_rows=262_144, batch_queries=16_384
    )
    assert (
        layout.grown_for(
            large_extent._replace(width=384), 10**7, n_cores=4000
        ).shard_rows
        == 65_536
    )
    assert (
        layout.grown_for(large_extent._replace(n_rows=10**7), 10**5, n_cores=4000)
        == layout
    )


@pytest.mark.parametrize("sparse_share", [0, 1], ids=["by masks", "by lists"])
def test_mining_is_exact_for_large_blocks_with_ties_and_rare_labels(
    spark, monkeypatch, sparse_share
):
    monkeypatch.setattr(vector_blocks, "_SPARSE_SHARE", sparse_share)
    rng = np.random.default_rng(4)
    vectors = rng.integers(-3, 4, (1200, 4)) / 256
    labels = np.where(
        rng.random(1200) < 0.8, rng.integers(0, 2, 1200), rng.integers(2, 60, 1200)
    )
    vectors[::3] = vectors[1]
    rows = list(
        zip(
            rng.permutation(1200).tolist(),
            vectors.tolist(),
            labels.tolist(),
            strict=True,
        )
    )
    settings = MiningSettings(positives=2, negatives=3)
    layout = BlockLayout(block_rows=128, shard_rows=700)
    actual_df = mine_hard_negatives(
        create_local_dataframe(spark, rows, EMBEDDINGS_SCHEMA),
        F.col("vec_id") % 8 == 0,
        settings,
        layout,
    )
    assert (
        sorted(actual_df.collect())
        == expected_hard_negatives(rows, 8, positives=2, negatives=3)
        != []
    )
