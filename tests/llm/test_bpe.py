import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import bpe, queries
from skyledger.sources.literals import create_local_dataframe
from tests.llm.brute_force import sha256
from tests.llm.corpora import TRICKY_TEXTS, collect_sorted_by_id, documents, read_texts


@pytest.fixture(scope="module")
def encoding() -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "plain",
        pat_str=bpe.SPLIT_PATTERN,
        mergeable_ranks=bpe.read_ranks(),
        special_tokens={},
    )


def test_token_ids_match_unsegmented_encoding_and_round_trip(
    spark, any_corpus, encoding
):
    for row, text in zip(
        collect_sorted_by_id(queries.bpe_round_trip(spark, any_corpus)),
        read_texts(any_corpus),
        strict=True,
    ):
        ids = encoding.encode_ordinary(text or "")
        assert row[1:] == (
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(text or ""),
        )


@settings(max_examples=1000, deadline=None, database=None)
@given(text=TRICKY_TEXTS, segment_chars=st.integers(1, 6))
def test_splitting_at_safe_boundaries_preserves_token_ids(
    encoding, text, segment_chars
):
    ids = [
        token
        for segment in bpe.split_segments(text, segment_chars)
        for token in encoding.encode_ordinary(segment)
    ]
    assert ids == encoding.encode_ordinary(text)


def test_encodes_whitespace_run_exceeding_regex_engine_limit(spark):
    text = "a" + " " * 1_100_000 + "b"
    row = (
        bpe.decode(bpe.encode(documents(spark, [text])))
        .selectExpr("size(ids)", "sha2(decoded, 256)")
        .first()
    )
    assert tuple(row) == (1_100_001, sha256(text))


def test_decode_returns_raw_bytes_for_partial_utf8_character(spark, encoding):
    first_id = encoding.encode_ordinary("\U0001f30d")[:1]
    encoded_df = create_local_dataframe(
        spark, [(0, first_id), (1, []), (2, None)], "doc_id bigint, ids array<int>"
    )
    partial, empty, missing = (
        row.decoded for row in collect_sorted_by_id(bpe.decode(encoded_df))
    )
    assert (
        0 < len(partial) < 4
        and "\U0001f30d".encode().startswith(partial)
        and (empty, missing) == (b"", None)
    )


def test_unset_tokenizer_dir_raises_clear_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(RuntimeError, match="TOKENIZER_DIR"):
        bpe.read_ranks()
