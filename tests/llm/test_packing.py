import zlib
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skyledger.llm import queries
from skyledger.llm.bpe import vocabulary_path
from skyledger.llm.cached_tokenizer import CachedTokenizer
from skyledger.llm.genetic_packing import UNPLACED, Island
from skyledger.llm.packing import (
    TOKENIZER_FILE,
    PackingSettings,
    assemble_sequences,
    pack_documents,
    assign_pieces_to_sequences,
)
from tests.llm.brute_force import best_fit_decreasing
from tests.llm.corpora import TRICKY_TEXTS, documents, generate_prose, read_texts
from tests.support import assert_same_rows, to_pandas


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(vocabulary_path(TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def cached() -> CachedTokenizer:
    return CachedTokenizer(
        Path(vocabulary_path(TOKENIZER_FILE)).read_text(encoding="utf-8"),
        cached_chunks=300,
    )


def assert_gapless(pieces_pdf: pd.DataFrame, capacity: int) -> None:
    pieces_pdf = pieces_pdf.sort_values(["sequence_id", "offset"])
    end_offsets = pieces_pdf.groupby("sequence_id").length.cumsum()
    assert (
        pieces_pdf.offset + pieces_pdf.length == end_offsets
    ).all() and end_offsets.max() <= capacity


def test_pieces_cover_every_document_and_pack_as_well_as_best_fit(
    spark, any_corpus, plain_ids
):
    pieces_pdf = to_pandas(
        queries.sequence_packing(spark, any_corpus), "doc_id", "piece"
    )
    expected = []
    for doc_id, text in enumerate(read_texts(any_corpus)):
        ids = np.array([*plain_ids(text), 2], "<u4")
        for piece_index, end in enumerate(range(len(ids), 0, -1024)[::-1]):
            start = max(end - 1024, 0)
            expected.append(
                [
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    zlib.crc32(ids[start:end].tobytes()),
                ]
            )
    assert pieces_pdf.iloc[:, :5].to_numpy().tolist() == expected
    assert_gapless(pieces_pdf, 1024)
    assert pieces_pdf.sequence_id.nunique() <= best_fit_decreasing(
        pieces_pdf.length, 1024
    )


@settings(max_examples=1000, deadline=None, database=None)
@given(texts=st.lists(TRICKY_TEXTS, min_size=1, max_size=4))
@example(texts=["\n\n", "1"])
def test_cached_tokenizer_matches_uncached_token_ids(cached, plain_ids, texts):
    ids, offsets = cached.encode(pa.array(texts))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        plain_ids(text) for text in texts
    ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = vocabulary_path("word_bpe_49k.json")
    text = "It's  A.B, c"
    ids, _ = CachedTokenizer(Path(path).read_text(encoding="utf-8")).encode(
        pa.array([text])
    )
    assert (
        ids.tolist()
        == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    )


def test_sequences_contain_tokens_of_all_rows_including_duplicates(spark, plain_ids):
    texts = [generate_prose(9, 1), generate_prose(9, 1), None, generate_prose(40, 2)]
    doc_ids = [1, 1, None, 1]
    pieces_df = pack_documents(
        documents(spark, texts, doc_ids),
        settings=PackingSettings(capacity=32, pool_size=3, epochs=2),
    )
    sequences = assemble_sequences(pieces_df).collect()
    assert sorted(i for row in sequences for i in row.ids) == sorted(
        i for t in texts for i in [*plain_ids(t), 2]
    )
    assert all(len(row.ids) <= 32 and row.offsets[0] == 0 for row in sequences)


def test_multi_pool_packing_is_efficient_and_independent_of_partitioning(spark):
    pieces_df = spark.range(3000).selectExpr(
        "id", "IF(id % 3 = 0, 40, 1 + pmod(hash(id), 60)) AS length"
    )
    small_pool_settings = PackingSettings(
        capacity=100, pool_size=500, children_per_epoch=10
    )
    packed_table = assign_pieces_to_sequences(
        pieces_df, ["id"], small_pool_settings
    ).toArrow()
    assert_same_rows(
        assign_pieces_to_sequences(
            pieces_df.repartition(3), ["id"], small_pool_settings
        ),
        packed_table,
    )
    packed_pdf = packed_table.to_pandas()
    assert_gapless(packed_pdf, 100)
    assert packed_pdf.id.nunique() == len(packed_pdf) == 3000
    # Each of the seven pools may leave its last sequence nearly empty.
    assert packed_pdf.sequence_id.nunique() <= 1.01 * packed_pdf.length.sum() / 100 + 7
    assert packed_pdf.sequence_id.nunique() < best_fit_decreasing(
        packed_pdf.length, 100
    )


def make_triplet_lengths(seed: int) -> np.ndarray:
    """Generate lengths that exactly fill 60 bins of size 1,000, three per bin: a hard case for best-fit decreasing."""
    rng = np.random.default_rng(seed)
    first = rng.integers(380, 490, 60)
    second = rng.integers(250, (1000 - first) // 2)
    return -np.sort(-np.concatenate([first, second, 1000 - first - second]))


def test_evolution_improves_on_initial_population_and_best_fit():
    island = Island(make_triplet_lengths(0), 1000, size=5, seed=[0])
    island.settle()
    initial_cost = min(island.ranked)
    island.evolve(500)
    bin_loads = island.fills(island.population[0])
    assert min(island.ranked) < initial_cost and len(bin_loads) < best_fit_decreasing(
        make_triplet_lengths(0), 1000
    )
    assert bin_loads.sum() == 60_000 and 0 < bin_loads.min() and bin_loads.max() <= 1000


def test_crossover_inherits_only_intact_bins_from_both_parents():
    island = Island(make_triplet_lengths(1), 1000, size=5, seed=[1])
    island.settle()
    parent = island.population[-1]
    donor = island.population[0]

    def get_bins(packing: np.ndarray) -> set[tuple]:
        return {
            tuple(np.flatnonzero(packing == bin_id))
            for bin_id in set(packing) - {UNPLACED}
        }

    child_bins = get_bins(island.crossover(parent, donor))
    assert (
        child_bins <= get_bins(parent) | get_bins(donor)
        and child_bins - get_bins(parent)
        and child_bins - get_bins(donor)
    )
