"""A ``tokenizers`` wrapper that caches the token ids of previously encoded words."""

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from skyledger.llm.blocks import as_bytes, lengths_to_offsets, spans_to_indices

MAX_CACHED_CHUNKS = 2**20

_CHUNKS_PER_STRING = 64
# Chunks shorter than _KEY_BYTES use their bytes as the cache key, hashed eight at a time with these odd multipliers.
_KEY_BYTES = 24
_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def _build_boundary_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables of the UTF-8 byte pairs with a guaranteed pre-token boundary between them and before them."""
    byte = np.arange(256)
    space = (byte == 0x20) | ((byte >= 0x09) & (byte <= 0x0D))
    visible = (byte > 0x20) & (byte < 0x7F)
    alphanumeric = np.array([bytes([code]).isalnum() for code in range(256)])
    # All non-ASCII whitespace starts with one of these four lead bytes.
    starts_non_space = visible | (
        (byte > 0xC0) & ~np.isin(byte, [0xC2, 0xE1, 0xE2, 0xE3])
    )
    split_between = np.outer(visible, space) | np.outer(
        alphanumeric, visible & ~alphanumeric
    )
    return split_between.ravel(), np.outer(space, starts_non_space).ravel()


class CachedTokenizer:
    """A caching tokenizer that adds no special tokens and treats special-token strings as ordinary text.

    A byte-level tokenizer never merges across pre-token boundaries, so texts can be split into word-sized chunks at
    guaranteed boundaries, and most chunks are cache hits. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str, cached_chunks: int = MAX_CACHED_CHUNKS):
        # Spark gives a task one core, so the library mustn't start a thread for every core of the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.cached_chunks = cached_chunks
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab()
        pre_tokenizer = {"use_regex": True} | (config["pre_tokenizer"] or {})
        byte_level = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        self.can_cut = (
            byte_level.items() <= pre_tokenizer.items()
            and config["model"]["type"] == "BPE"
            and vocabulary.keys() >= set(ByteLevel.alphabet())
            and not config["normalizer"]
            and all(token["special"] for token in config["added_tokens"])
        )
        # A byte-level token string has one character per byte.
        self.token_bytes = np.bincount(
            list(vocabulary.values()), [len(token) for token in vocabulary]
        ).astype(int)
        self.cut_between, self.cut_before = _build_boundary_tables()
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's start offset plus the final end offset."""
        if not self.can_cut:
            seqs = [
                self.tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            return np.array(
                [i for ids in seqs for i in ids], np.uint32
            ), lengths_to_offsets([len(ids) for ids in seqs])
        chunks, bounds = self._cut(as_bytes(texts))
        slots = self._slots(chunks.dictionary)[chunks.indices.to_numpy()]
        starts = self.starts[slots]
        lengths = self.starts[slots + 1] - starts
        return (
            self.ids[spans_to_indices(starts, lengths)],
            lengths_to_offsets(lengths)[bounds],
        )

    def _cut(self, texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_starts = lengths_to_offsets([len(text) for text in texts])
        pairs = data[:-1].astype(np.intp) << 8 | data[1:]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = self.cut_before[pairs]
        # A byte pair that spans two texts must not create a boundary inside the first one.
        is_boundary[text_starts - 1] = False
        is_boundary[1:-1] |= self.cut_between[pairs]
        is_boundary[text_starts] = True
        starts = np.flatnonzero(is_boundary)
        chunks = pa.LargeStringArray.from_buffers(
            len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
        )
        return chunks.dictionary_encode(), starts.searchsorted(text_starts)

    def _forget(self) -> None:
        self.keys = np.zeros((self.cached_chunks, len(_MULTIPLIERS)), np.uint64)
        self.slot_at = np.zeros(self.cached_chunks, np.int32)
        self.ids, self.starts = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _slots(self, chunks: pa.Array) -> np.ndarray:
        """Return the slot holding the token ids of each of these distinct chunks, encoding any cache misses.

        The cache is direct-mapped: each chunk hashes to one bucket, and a collision evicts the existing entry.
        """
        if len(self.starts) > 2 * self.cached_chunks:
            self._forget()
        lengths = pc.binary_length(chunks).to_numpy()
        data = chunks.buffers()[2].to_pybytes()
        byte_windows = np.ndarray(
            len(data), f"V{_KEY_BYTES}", data + bytes(_KEY_BYTES), strides=1
        )
        # Byte 255 never occurs in UTF-8, so keys padded with it are equal only for equal chunks.
        padding = np.triu(np.full((_KEY_BYTES + 1, _KEY_BYTES), 255, np.uint8)).view(
            np.uint64
        )
        keys = padding.take(lengths, axis=0, mode="clip")
        keys |= (
            byte_windows[lengths_to_offsets(lengths)[:-1]]
            .view(np.uint64)
            .reshape(keys.shape)
        )
        buckets = ((keys @ _MULTIPLIERS >> 32) * self.cached_chunks >> 32).astype(
            np.intp
        )

        misses = np.flatnonzero(
            (self.keys.take(buckets, axis=0) != keys).any(axis=1)
            | (lengths >= _KEY_BYTES)
        )
        slots = self.slot_at[buckets]
        slots[misses] = len(self.starts) - 1 + np.arange(len(misses))
        to_cache = misses[np.unique(buckets[misses], return_index=True)[1]]
        self.keys[buckets[to_cache]], self.slot_at[buckets[to_cache]] = (
            keys[to_cache],
            slots[to_cache],
        )
        ids, ends = self._encode_chunks(
            chunks.take(misses), lengths_to_offsets(lengths[misses])
        )
        self.ids, self.starts = np.append(self.ids, ids), np.append(
            self.starts, len(self.ids) + ends
        )
        return slots

    def _encode_chunks(
        self, chunks: pa.Array, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the chunks and each chunk's end offset.

        The tokenizer is faster on longer strings, so a chunk starting with a space and a letter joins the previous one.
        """
        can_merge = pc.and_(
            pc.starts_with(chunks, " "),
            pc.utf8_is_alpha(pc.utf8_slice_codeunits(chunks, 1, 2)),
        )
        is_split = np.append(~can_merge.to_numpy(False), True)
        is_split[::_CHUNKS_PER_STRING] = True
        strings = pa.LargeStringArray.from_buffers(
            is_split.sum() - 1, pa.py_buffer(offsets[is_split]), chunks.buffers()[2]
        )
        encodings = self.tokenizer.encode_batch_fast(
            strings.to_pylist(), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        return ids, lengths_to_offsets(self.token_bytes[ids]).searchsorted(offsets[1:])
