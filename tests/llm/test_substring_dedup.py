import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from skyledger.llm import queries, queries_sql
from skyledger.llm.count_min import MAX_COUNT, PartitionSketch, SketchShape, merge_shard
from skyledger.llm.substring_dedup import (
    MAX_PART_BYTES,
    Layout,
    find_shard_duplicates,
    partition_texts,
    extract_partition_candidates,
    remove_duplicate_substrings,
    sketch_partition,
)
from skyledger.runtime import session_settings
from tests.llm import brute_force
from tests.llm.corpora import (
    PASSAGE,
    collect_sorted_by_id,
    documents,
    generate_prose,
    run_sql,
)
from tests.support import assert_same_rows


def merge_sketches_by_partition(
    sketches: list[PartitionSketch], shape: SketchShape
) -> list[pa.Table]:
    partials = pa.concat_tables(
        sketch.by_shard(part) for part, sketch in enumerate(sketches)
    )
    shards = (
        partials.filter(pc.field("shard") == shard)
        for shard in reversed(range(shape.n_shards))
    )
    totals = pa.concat_tables(merge_shard(shard, shape) for shard in shards)
    return [totals.filter(pc.field("part") == part) for part in range(len(sketches))]


def build_partition_excerpts(texts: list[str], n_parts: int) -> list[pa.Table]:
    layout = Layout.of(sum(map(len, texts)), part_bytes=4000)
    rows = pa.table({"row_key": range(len(texts)), "text": texts})
    parts = [
        rows.take(np.arange(part, len(texts), n_parts)[::-1]) for part in range(n_parts)
    ]
    totals = merge_sketches_by_partition(
        [sketch_partition(part_rows, 20, layout) for part_rows in parts], layout.sketch
    )
    return [
        extract_partition_candidates(part_rows, merged, 20, layout)
        for part_rows, merged in zip(parts, totals, strict=True)
    ]


def test_removals_match_sql_reference(spark, any_corpus):
    assert_same_rows(
        queries.substring_dedup(spark, any_corpus),
        run_sql(queries_sql.SUBSTRING_DEDUP, any_corpus),
    )


@pytest.mark.parametrize(
    ("window", "batch_rows"), [(1, "10000"), (7, "5"), (20, "100")]
)
def test_matches_brute_force_with_many_shards_and_hot_passages(
    spark, window, batch_rows
):
    rng = random.Random(window)

    def make_text(seed: int) -> str:
        repetitive_suffix = " ".join(
            rng.choices(
                ["alike_at_first_1", "alike_at_first_2", "c"], k=rng.randrange(40)
            )
        )
        return f"{generate_prose(rng.randrange(30), seed)} {PASSAGE[: rng.randrange(120, 300)]} {repetitive_suffix}"

    texts = [make_text(seed) for seed in range(300)]
    docs = documents(spark, texts[::-1], ids=range(300)[::-1])
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        rows = collect_sorted_by_id(
            remove_duplicate_substrings(docs, window, part_bytes=4000)
        )
    for row, original, expected in zip(
        rows, texts, brute_force.remove_duplicate_spans(texts, window), strict=True
    ):
        remaining = [
            word
            for i, word in enumerate(original.split())
            if not any(a <= i < b for a, b in row.removed)
        ]
        assert (
            row.text.split() == expected == remaining
            and row.n_words - row.n_removed == len(expected)
        )


def test_sketch_filters_out_nearly_all_unique_windows():
    excerpts = pa.concat_tables(
        build_partition_excerpts(
            [generate_prose(500, seed) for seed in range(40)]
            + [generate_prose(500, 0)],
            n_parts=3,
        )
    )
    n_candidates = excerpts.to_pandas().groupby("row_key")["length"].sum().to_dict()
    assert (
        n_candidates.pop(0) == n_candidates.pop(40) == 481
        and sum(n_candidates.values()) < 0.02 * 39 * 481
    )


def test_partition_emits_each_counter_once_regardless_of_duplicate_count():
    layout = Layout.of(10**6)
    single, repeated = (
        sketch_partition(
            pa.table({"row_key": range(n), "text": [PASSAGE] * n}), 20, layout
        )
        for n in (1, 300)
    )
    assert single.by_shard(0)["gaps"] == repeated.by_shard(0)["gaps"]
    assert set(single.counters) == {1} and set(repeated.counters) == {MAX_COUNT}


def test_partition_emits_only_first_occurrence_of_hot_window():
    for part, excerpts in enumerate(
        build_partition_excerpts([PASSAGE] * 300, n_parts=3)
    ):
        assert Counter(excerpts.drop_null()["row_key"].to_pylist()) == {part: 41}
        assert (
            len(excerpts) == 41 + 99 and sum(excerpts["length"].to_pylist()) == 100 * 41
        )


def test_hot_passage_in_varying_contexts_does_not_skew_shards():
    texts = [
        f"{generate_prose(20, 2 * i + 1)} {PASSAGE} {generate_prose(20, 2 * i + 2)}"
        for i in range(3000)
    ]
    shard_sizes = Counter(
        pa.concat_tables(build_partition_excerpts(texts, n_parts=3))[
            "shard"
        ].to_pylist()
    )
    assert max(shard_sizes.values()) < 0.1 * len(texts)


def test_all_passes_reuse_one_text_shuffle(spark, small_dir):
    deduped_df = queries.substring_dedup(spark, small_dir)
    deduped_df.collect()
    plan = (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert [
        plan.count(node)
        for node in ("FileScan parquet [doc_id", "ReusedExchange", "- Exchange")
    ] == [1, 2, 5]


def test_near_duplicates_in_same_partition_are_resolved_locally():
    texts = [
        generate_prose(500, 0),
        " ".join(
            generate_prose(500, 0).split()[:300]
            + ["changed"]
            + generate_prose(500, 0).split()[301:]
        ),
    ]
    (excerpts,) = build_partition_excerpts(texts, n_parts=1)
    resolved = excerpts.filter(excerpts["words"].is_null())
    assert (
        set(resolved["row_key"].to_pylist()) == {1}
        and sum(resolved["length"].to_pylist()) > 0.95 * 461
    )
    assert sum(excerpts.drop_null()["length"].to_pylist()) < 0.05 * 2 * 481


@pytest.mark.parametrize("max_crowds", [2, 1])
def test_duplicates_are_colocated_unless_they_would_cause_skew(spark, max_crowds):
    pairs = [generate_prose(60, 1 + i // 2) for i in range(400)]
    df = documents(spark, [*pairs, *[PASSAGE, ""] * 400]).toDF("row_key", "text")
    partitioned_df, layout = partition_texts(
        df, part_bytes=50_000, max_crowds=max_crowds
    )
    n_parts = partitioned_df.toPandas().groupby("text")["part"].nunique()
    assert n_parts[PASSAGE] == n_parts[""] == layout.n_parts and (
        n_parts[pairs] == 1
    ).all() == (max_crowds == 2)


@pytest.mark.parametrize("n_bytes", [0, 10**6, 10**10, 10**14])
def test_partition_and_shard_sizes_are_bounded(n_bytes):
    layout = Layout.of(n_bytes, n_cores=8)
    assert (
        n_bytes / layout.n_parts <= MAX_PART_BYTES
        and layout.sketch.width <= 2 * MAX_PART_BYTES
    )


@pytest.mark.parametrize("held_bytes", [0, 2000, 10**6])
def test_shard_reports_each_duplicate_window_once_regardless_of_buffer_size(held_bytes):
    rng = random.Random(0)
    excerpts = []
    positions_by_window = {}
    for i in rng.sample(range(200), 200):
        row_key = i // 4
        start = i % 4 * 10
        words = rng.choices(["a", "b", "ab", "é"], k=rng.randint(3, 8))
        excerpts.append(
            dict(
                row_key=row_key,
                start=start,
                length=len(words) - 2,
                words=" ".join(words).encode(),
            )
        )
        for offset in range(len(words) - 2):
            positions_by_window.setdefault(
                tuple(words[offset : offset + 3]), []
            ).append((row_key, start + offset))
    runs = pa.Table.from_batches(
        find_shard_duplicates(
            pa.Table.from_pylist(excerpts).to_batches(7), 3, held_bytes
        )
    )
    actual = [
        (run["row_key"], run["start"] + offset)
        for run in runs.to_pylist()
        for offset in range(run["length"])
    ]
    assert sorted(actual) == sorted(
        pos
        for positions in positions_by_window.values()
        for pos in sorted(positions)[1:]
    )


def test_passage_frequent_in_one_batch_is_deduplicated_across_batches(spark):
    passage_mask = [40 <= i < 60 or i % 17 == 3 for i in range(100)]
    texts = [
        f"{generate_prose(25, i + 1)} {PASSAGE if has_passage else ''}"
        for i, has_passage in enumerate(passage_mask)
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    ):
        rows = collect_sorted_by_id(
            remove_duplicate_substrings(
                documents(spark, texts).coalesce(1), part_bytes=4000
            )
        )
    assert [row.text.split() for row in rows] == list(
        brute_force.remove_duplicate_spans(texts, 20)
    )


def test_merged_sketches_never_underestimate_and_match_single_sketch():
    keys = np.random.default_rng(0).zipf(1.5, 5000).astype(np.uint64)
    shape = SketchShape(n_shards=4, width=64)

    def estimate(n_parts: int) -> np.ndarray:
        sketches = [
            PartitionSketch(part, shape)
            for part in [keys[:0], *np.split(keys, n_parts)]
        ]
        return np.concatenate(
            [
                *map(
                    PartitionSketch.estimates,
                    sketches,
                    merge_sketches_by_partition(sketches, shape),
                )
            ]
        )

    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    assert (estimate(5) >= np.minimum(counts[inverse], MAX_COUNT)).all() and (
        estimate(5) == estimate(1)
    ).all()


def test_repeated_rows_and_null_ids_count_as_later_occurrences(spark):
    df = remove_duplicate_substrings(
        documents(spark, [PASSAGE] * 3, ids=[None, 5, 5])
    ).select("doc_id", "n_removed")
    assert Counter(df.collect()) == Counter([(5, 0), (5, 60), (None, 60)])
