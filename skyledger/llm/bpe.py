"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

import base64
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from skyledger.llm.blocks import map_blocks
from skyledger.llm.corpus import select_id_and_text

RANK_FILE = "byte_bpe_50k.tiktoken"
# The split pattern that the rank files were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SEGMENT_CHARS = 2**15

# The split pattern has no lookbehind. No match crosses into a whitespace run, or into the last character of a run that
# is followed by more text, so splitting a text at either position leaves all matches unchanged.
_SAFE_BOUNDARY = regex.compile(
    r"(?<=\P{White_Space})\p{White_Space}|\p{White_Space}(?=\P{White_Space})"
)
_TRAILING_WHITESPACE = regex.compile(r"\p{White_Space}*+", regex.REVERSE)


def vocabulary_path(file_name: str) -> str:
    """Resolve ``file_name`` against the directory in the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"Pass the path of {file_name}, or set TOKENIZER_DIR to its folder."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


def encode(
    docs: DataFrame, rank_file: str | None = None, segment_chars: int = SEGMENT_CHARS
) -> DataFrame:
    """Tokenize each document, returning ``doc_id`` and its token ``ids`` without special tokens.

    Long texts are encoded in segments of about ``segment_chars``, which doesn't affect the result. Null and empty texts
    have no tokens. There is no shuffle: null and duplicate doc ids pass through, and empty input gives empty output.
    """
    make_encoding = _broadcast_encoding_factory(docs.sparkSession, rank_file)

    def make_mapper() -> Callable:
        encoding = make_encoding(SPLIT_PATTERN)

        def encode_segment(segment: str) -> np.ndarray:
            # Whitespace-only text is a single match, but a very long one overflows the regex stack in the lookahead.
            is_long_blank = len(
                segment
            ) > 8 * SEGMENT_CHARS and _TRAILING_WHITESPACE.fullmatch(segment)
            return np.array(
                (make_encoding(r"\s+") if is_long_blank else encoding).encode_ordinary(
                    segment
                ),
                np.int32,
            )

        def encode_text(text: str) -> np.ndarray:
            return np.concatenate(
                [
                    encode_segment(segment)
                    for segment in split_segments(text, segment_chars)
                ]
            )

        return lambda texts: [[encode_text(text) for text in texts.to_pylist()]]

    return map_blocks(select_id_and_text(docs), make_mapper, "ids array<int>")


def decode(encoded_df: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Decode each row's token ids, returning ``doc_id``, ``ids`` and the ``decoded`` bytes (null if ``ids`` is null).

    The output is raw bytes, since a truncated id list may end mid-character. Out-of-vocabulary ids raise an error.
    """
    make_encoding = _broadcast_encoding_factory(encoded_df.sparkSession, rank_file)

    def make_mapper() -> Callable:
        encoding = make_encoding(SPLIT_PATTERN)

        def decode_ids(ids: pa.ListScalar) -> bytes | None:
            return (
                encoding.decode_bytes(ids.values.to_numpy().tolist())
                if ids.is_valid
                else None
            )

        return lambda id_lists: [[decode_ids(ids) for ids in id_lists]]

    return map_blocks(
        encoded_df.select("doc_id", "ids"),
        make_mapper,
        "decoded binary",
        "ids",
        ["doc_id", "ids"],
    )


def split_segments(text: str, segment_chars: int) -> Iterator[str]:
    """Split the text at the first safe boundary after every ``segment_chars`` characters.

    A segment's trailing whitespace is yielded separately, which isolates very long whitespace runs.
    """
    start = 0
    while len(text) - start > segment_chars:
        boundary = _SAFE_BOUNDARY.search(text, start + segment_chars)
        end = boundary.start() if boundary else len(text)
        whitespace_start = _TRAILING_WHITESPACE.match(text, start, end).start()
        yield from (text[start:whitespace_start], text[whitespace_start:end])
        start = end
    yield text[start:]


def read_ranks(rank_file: str | None = None) -> dict[bytes, int]:
    """Load the token-to-rank mapping from a file with one base64-encoded token and its id per line."""
    with open(rank_file or vocabulary_path(RANK_FILE), "rb") as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in filter(None, map(bytes.split, lines))
        }


def _broadcast_encoding_factory(
    spark: SparkSession, rank_file: str | None
) -> Callable[[str], tiktoken.Encoding]:
    """Return an encoding factory for tasks. The fixed-size ranks are broadcast, so executors don't need the file."""
    ranks = spark.sparkContext.broadcast(read_ranks(rank_file))
    return lambda pattern: tiktoken.Encoding(
        "local", pat_str=pattern, mergeable_ranks=ranks.value, special_tokens={}
    )
