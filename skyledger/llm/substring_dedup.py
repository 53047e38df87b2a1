"""Exact substring deduplication with a count-min sketch prefilter, keeping the first occurrence in the corpus.

A single shuffle, reused by all passes, distributes the texts into partitions of bounded size. In the first pass, each
partition counts its word windows in a local sketch, and the sketches are merged by addition. In the second, only the
windows estimated to repeat are grouped and compared exactly; they are shuffled only if another partition may also
contain them. The sketch never underestimates, so no duplicate is missed, and hash collisions never cause a removal.

A window's sketch key is its *anchor*: the minimum hash of its n-grams of half the window size (winnowing, Schleimer et
al. 2003). Equal windows have equal anchors. Adjacent windows usually share the same anchor occurrence, and are counted
and shuffled together as one *run*, which makes the sketch and the second pass about six times smaller.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from skyledger.llm.blocks import (
    BLOCK_SIZE,
    WordBuffer,
    as_bytes,
    blocks,
    lengths_to_offsets,
    spans_to_indices,
)
from skyledger.llm.corpus import select_id_and_text, with_row_keys
from skyledger.llm.count_min import (
    MAX_COUNT,
    SKETCH_SCHEMA,
    TOTALS_SCHEMA,
    PartitionSketch,
    SketchShape,
    merge_shard,
    splitmix64,
)
from skyledger.runtime import MAX_BROADCAST_ROWS, stage

WINDOW_WORDS = 20
MIN_PART_BYTES, MAX_PART_BYTES = 2**23, 2**26

# A run is ``length`` consecutive windows starting at word ``start`` of the document ``row_key``.
_RUN_SCHEMA = pa.schema(dict.fromkeys(["row_key", "start", "length"], pa.int64()))
_CANDIDATES_SCHEMA = pa.schema(
    [*_RUN_SCHEMA, ("shard", pa.int64()), ("words", pa.binary())]
)
_PARTITION_FIELD = pa.field("part", pa.int32())
_RESULT_SCHEMA = "doc_id bigint, n_words bigint, n_removed bigint, text string, removed array<struct<start: int, end: int>>"
_TEXT_BYTES_PER_COUNTER = 4
_PARTS_PER_SKETCH_SHARD = 8
_SHARDS_PER_PART, _HELD_BYTES = 8, 2**23
_OPENING_CHARACTERS = 48
_BYTES_PER_ROW = 64
_GROUPS_PER_PART = 8
_MAX_TASKS = 2**18


class Layout(NamedTuple):
    """The number of text partitions and the shape of their sketches. The layout does not affect results."""

    n_parts: int
    sketch: SketchShape

    @classmethod
    def of(
        cls, n_bytes: int, part_bytes: int | None = None, n_cores: int = 1
    ) -> "Layout":
        """Choose a layout for ``n_bytes`` of text.

        Every partition writes to every sketch shard. To avoid tiny shuffle rows, ``part_bytes`` defaults to a size that
        grows with the square root of the corpus size, from 8 MB (for corpora up to half a terabyte) to at most 64 MB.
        """
        part_bytes = part_bytes or min(
            max(12 * math.isqrt(n_bytes), MIN_PART_BYTES), MAX_PART_BYTES
        )
        # Use at least two partitions: Spark would reshuffle a single partition before each cogroup.
        n_parts = max(2, 1 + n_bytes // part_bytes, min(n_cores, n_bytes // BLOCK_SIZE))
        n_shards = math.ceil(n_parts / _PARTS_PER_SKETCH_SHARD)
        return cls(
            n_parts,
            SketchShape(n_shards, 1 + n_bytes // (n_shards * _TEXT_BYTES_PER_COUNTER)),
        )


def remove_duplicate_substrings(
    docs: DataFrame, window_words: int = WINDOW_WORDS, part_bytes: int | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``n_removed``, deduplicated ``text`` and ``removed`` word ranges.

    Texts are split on ASCII whitespace, and the remaining words are joined by single spaces. A word is removed if it
    lies in a window of ``window_words`` words that also occurs earlier: in a document with a smaller id, or earlier in
    the same one. Windows are matched against the original input. Null texts have no words, and texts shorter than a
    window keep all their words. Rows with the same id are ordered by text hash, a duplicate row counts as a later copy,
    and null ids sort last. A very long text is processed in full by one task. Other columns are ignored, and empty
    input gives empty output.

    Each task holds one partition of about ``part_bytes`` of text in memory at a time.
    """
    keyed, key = with_row_keys(docs)
    texts, layout = partition_texts(
        select_id_and_text(keyed, F.col(key).alias("row_key")), part_bytes
    )
    result_schema = to_arrow_schema(StructType.fromDDL(_RESULT_SCHEMA))

    def build_sketch(partition: pa.Table) -> pa.Table:
        return sketch_partition(partition, window_words, layout).by_shard(
            partition["part"][0].as_py()
        )

    def merge_sketches(shard_sketches: pa.Table) -> pa.Table:
        return merge_shard(shard_sketches, layout.sketch)

    def extract_candidates(partition: pa.Table, totals: pa.Table) -> pa.Table:
        table = extract_partition_candidates(partition, totals, window_words, layout)
        return table.append_column(
            _PARTITION_FIELD, pa.repeat(partition["part"][0], len(table))
        )

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return find_shard_duplicates(batches, window_words)

    def remove_duplicates(partition: pa.Table, duplicates: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _remove_duplicate_spans(partition, duplicates, window_words, result_schema),
            result_schema,
        )

    def group_by_partition(rows: DataFrame) -> GroupedData:
        return _group_round_robin(rows, "part", layout.n_parts)

    partitions = group_by_partition(texts)
    sketches = partitions.applyInArrow(build_sketch, from_arrow_schema(SKETCH_SCHEMA))
    totals = _group_round_robin(sketches, "shard", layout.sketch.n_shards).applyInArrow(
        merge_sketches, from_arrow_schema(TOTALS_SCHEMA)
    )
    candidates = partitions.cogroup(group_by_partition(totals)).applyInArrow(
        extract_candidates,
        from_arrow_schema(_CANDIDATES_SCHEMA.append(_PARTITION_FIELD)),
    )
    shards = candidates.repartition(min(layout.n_parts, _MAX_TASKS), "shard").groupBy(
        "shard"
    )
    duplicates = shards.applyInArrow(
        find_duplicates, from_arrow_schema(_RUN_SCHEMA.append(_PARTITION_FIELD))
    )
    return partitions.cogroup(group_by_partition(duplicates)).applyInArrow(
        remove_duplicates, _RESULT_SCHEMA
    )


def partition_texts(
    texts: DataFrame, part_bytes: int | None, max_crowds: int = MAX_BROADCAST_ROWS
) -> tuple[DataFrame, Layout]:
    """Return the texts with a ``part`` column, and the layout. The assignment is deterministic across task retries.

    Texts with the same prefix are co-located, so most duplicates are compared without a shuffle. Texts with a skewed
    prefix (over an eighth of a partition) are distributed by row key instead. If more than ``max_crowds`` prefixes are
    skewed, too many to broadcast, all texts are distributed by row key. The prefix only affects partitioning.
    """
    prefixed = texts.withColumn(
        "opening", F.xxhash64(F.left("text", F.lit(_OPENING_CHARACTERS)))
    )
    prefix_sizes = stage(
        prefixed.groupBy("opening").agg(
            F.sum(F.octet_length("text") + _BYTES_PER_ROW).alias("n_bytes")
        )
    )
    n_bytes = prefix_sizes.agg(F.sum("n_bytes")).first()[0] or 0
    layout = Layout.of(
        n_bytes, part_bytes, texts.sparkSession.sparkContext.defaultParallelism
    )

    def to_partition_id(hash_col: Column) -> Column:
        return F.pmod(hash_col, F.lit(layout.n_parts)).cast("int").alias("part")

    skewed_prefixes = prefix_sizes.where(
        F.col("n_bytes") > n_bytes // (_GROUPS_PER_PART * layout.n_parts)
    )
    row_key_hash = F.xxhash64("row_key")
    if skewed_prefixes.count() > max_crowds:
        return texts.select("*", to_partition_id(row_key_hash)), layout
    joined = prefixed.join(F.broadcast(skewed_prefixes), "opening", "left")
    return (
        joined.select(
            *texts.columns, to_partition_id(F.nvl2("n_bytes", row_key_hash, "opening"))
        ),
        layout,
    )


def sketch_partition(
    texts: pa.Table, window_words: int, layout: Layout
) -> PartitionSketch:
    """Build the sketch of a partition's windows. Windows within a run are distinct, so each run is counted once."""
    anchors = [
        _Runs(block, window_words).anchor for block in blocks(texts.to_batches())
    ]
    return PartitionSketch(np.concatenate(anchors), layout.sketch)


def extract_partition_candidates(
    texts: pa.Table, totals: pa.Table, window_words: int, layout: Layout
) -> pa.Table:
    """Return a partition's local duplicates and the candidate runs that need a cross-partition comparison.

    Candidates carry their ``words`` and ``shard``. Local duplicates have null ``words`` and an arbitrary ``shard``.
    """
    candidates = list(_find_candidate_runs(texts, totals, window_words, layout))
    local_duplicates = find_shard_duplicates(
        (batch.filter(batch["shard"].is_null()) for batch in candidates), window_words
    )
    merged_runs = _merge_runs(pa.Table.from_batches(local_duplicates))
    shard_ids = splitmix64(merged_runs[0].view(np.uint64)) % (
        _SHARDS_PER_PART * layout.n_parts
    )
    confirmed = pa.record_batch(
        [*merged_runs, shard_ids, pa.nulls(len(shard_ids), pa.binary())],
        _CANDIDATES_SCHEMA,
    )
    return pa.Table.from_batches(
        [confirmed, *(batch.filter(batch["shard"].is_valid()) for batch in candidates)]
    )


def _find_candidate_runs(
    texts: pa.Table, totals: pa.Table, window_words: int, layout: Layout
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of a partition whose estimated count in the merged ``totals`` is at least two.

    A run's ``shard`` is derived from its anchor, or is null if this partition accounts for the whole estimate. A run
    with saturated counters is *hot*: it is split into single windows, each sharded by its own words, so a passage found
    in most documents doesn't skew one task. Among runs with equal ``words``, only the first keeps its words and shard.
    """
    all_runs = [
        _Runs(block, window_words)
        for block in blocks(texts.sort_by("row_key").to_batches())
    ]
    anchors = np.concatenate([runs.anchor for runs in all_runs])
    _, inverse, anchor_counts = np.unique(
        anchors, return_inverse=True, return_counts=True
    )
    counts = np.stack(
        [
            PartitionSketch(anchors, layout.sketch).estimates(totals),
            anchor_counts[inverse],
        ]
    )
    counts_by_block = np.hsplit(
        counts, lengths_to_offsets([len(runs.anchor) for runs in all_runs])[1:-1]
    )

    first_seen, next_id = {}, 0
    for runs, (estimate, local_count) in zip(all_runs, counts_by_block, strict=True):
        n_candidates = np.select(
            [estimate == MAX_COUNT, estimate > 1], [runs.length, 1], 0
        )
        run_idx = np.arange(len(estimate)).repeat(n_candidates)
        first_word = spans_to_indices(runs.first, n_candidates)
        is_hot = estimate[run_idx] == MAX_COUNT
        text_idx = runs.text[run_idx]
        hashes = runs.anchor[run_idx]
        length = np.where(is_hot, 1, runs.length[run_idx])

        phrases = np.fromiter(
            runs.words.phrases(first_word, length + window_words - 1), object
        )
        candidate_ids = next_id + np.arange(len(run_idx))
        next_id = next_id + len(run_idx)
        is_new = (
            np.fromiter(
                map(first_seen.setdefault, phrases, candidate_ids.tolist()), np.int64
            )
            == candidate_ids
        )
        hashes[is_new & is_hot] = np.fromiter(
            map(xxh64_intdigest, phrases[is_new & is_hot]), np.uint64
        )
        needs_shuffle = is_new & (is_hot | (estimate > local_count)[run_idx])
        shard = pa.array(
            hashes % (_SHARDS_PER_PART * layout.n_parts),
            pa.int64(),
            mask=~needs_shuffle,
        )
        run_columns = (
            runs.row_keys[text_idx],
            first_word - runs.words.bounds[text_idx],
            length,
        )
        yield pa.record_batch(
            [*run_columns, shard, pa.array(phrases, pa.binary(), mask=~is_new)],
            _CANDIDATES_SCHEMA,
        )


def find_shard_duplicates(
    batches: Iterator[pa.RecordBatch],
    window_words: int,
    max_buffer_bytes: int = _HELD_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's duplicate runs: those already confirmed, and those whose windows also occur earlier.

    Whenever the buffer exceeds ``max_buffer_bytes``, candidates whose windows are all duplicates are flushed, so memory
    scales with the shard's distinct windows rather than the number of copies. Runs keep their source ``part``.
    """

    def select_run_columns(candidates: pa.RecordBatch) -> pa.RecordBatch:
        return candidates.select(
            [
                name
                for name in (*_RUN_SCHEMA.names, _PARTITION_FIELD.name)
                if name in candidates.schema.names
            ]
        )

    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        yield select_run_columns(batch).filter(batch["words"].is_null())
        buffer.append(batch.filter(batch["words"].is_valid()))
        if sum(buffered.nbytes for buffered in buffer) > max_buffer_bytes:
            runs = pa.concat_batches(buffer)
            run_idx, _ = _find_duplicate_windows(runs, window_words)
            is_full_duplicate = (
                np.bincount(run_idx, minlength=len(runs)) == runs["length"].to_numpy()
            )
            yield select_run_columns(runs).filter(is_full_duplicate)
            buffer = [runs.filter(~is_full_duplicate)]
            max_buffer_bytes = max(max_buffer_bytes, 2 * buffer[0].nbytes)
    runs = pa.concat_batches(buffer)
    run_idx, start = _find_duplicate_windows(runs, window_words)
    run_offsets = np.flatnonzero(
        (np.diff(run_idx, prepend=-1) != 0) | (np.diff(start, prepend=-1) != 1)
    )
    duplicates = (
        select_run_columns(runs)
        .take(run_idx[run_offsets])
        .set_column(1, "start", pa.array(start[run_offsets]))
    )
    yield duplicates.set_column(
        2, "length", pa.array(np.diff(run_offsets, append=len(run_idx)))
    )


def _find_duplicate_windows(
    runs: pa.RecordBatch, window_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the run index and start position of each window that duplicates an earlier one."""
    words = WordBuffer(runs["words"])
    run_idx, first_word = words.windows(window_words)
    if not len(run_idx):
        return run_idx, first_word
    # Each distinct word has a unique id, so comparing windows by their word ids is exact.
    word_ids = sliding_window_view(words.vocabulary()[1], window_words)[first_word]
    windows = pa.Array.from_buffers(
        pa.binary(word_ids[0].nbytes),
        len(run_idx),
        [None, pa.py_buffer(word_ids.ravel())],
    )
    phrase_ids = windows.dictionary_encode().indices.to_numpy()

    start = runs["start"].to_numpy()[run_idx] + first_word - words.bounds[run_idx]
    is_duplicate = np.zeros(len(run_idx), bool)
    for sort_key in (runs["row_key"].to_numpy()[run_idx], start):
        min_key = np.full(len(run_idx), np.iinfo(np.int64).max)
        np.minimum.at(min_key, phrase_ids[~is_duplicate], sort_key[~is_duplicate])
        is_duplicate |= sort_key > min_key[phrase_ids]
    return run_idx[is_duplicate], start[is_duplicate]


def _compute_anchors(
    words: WordBuffer, window_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 48-bit anchor and its word position for the window starting at each word of a block.

    A word is hashed by its length and first eight bytes. Collisions can only increase an estimate.
    """
    n_words = len(words.starts) - 1
    ngram_size = (window_words + 1) // 2
    n_ngrams = max(n_words - ngram_size + 1, 0)
    n_windows = max(n_words - window_words + 1, 0)
    lengths = np.diff(words.starts).astype(np.uint64)
    uint64_view = np.ndarray(len(words.data), "<u8", words.data + bytes(8), strides=1)
    word_hashes = splitmix64(
        (uint64_view[words.starts[:-1]] << (64 - 8 * np.minimum(lengths, 8))) + lengths
    )

    ngram_hashes = np.zeros(n_ngrams, np.uint64)
    for shift in range(ngram_size):
        ngram_hashes *= np.uint64(0x9E3779B97F4A7C15)
        ngram_hashes += word_hashes[shift : shift + n_ngrams]
    # Pack the position into the low 32 bits so that ties resolve to the leftmost n-gram.
    packed = (ngram_hashes >> 32 << 32) | np.arange(n_ngrams, dtype=np.uint64)
    window_min = packed[:n_windows].copy()
    for shift in range(1, window_words - ngram_size + 1):
        np.minimum(window_min, packed[shift : shift + n_windows], out=window_min)
    anchor_pos = window_min.astype(np.uint32).astype(np.intp)
    return (splitmix64(ngram_hashes) >> 16)[anchor_pos], anchor_pos


class _Runs:
    """The runs in a block of texts, as parallel arrays of ``text`` index, ``first`` word, ``length`` and ``anchor``."""

    def __init__(self, block: pa.RecordBatch, window_words: int):
        self.words = WordBuffer(block["text"])
        self.row_keys = block["row_key"].to_numpy()
        text_idx, first_word = self.words.windows(window_words)
        anchor, anchor_pos = (
            values[first_word] for values in _compute_anchors(self.words, window_words)
        )
        run_offsets = np.flatnonzero(np.diff(anchor_pos, prepend=-1))
        self.text = text_idx[run_offsets]
        self.first = first_word[run_offsets]
        self.anchor = anchor[run_offsets]
        self.length = np.diff(run_offsets, append=len(first_word))


def _group_round_robin(rows: DataFrame, id_col: str, n_groups: int) -> GroupedData:
    """Group rows by a zero-based id, assigning groups to tasks round-robin. Hash partitioning would be uneven."""
    return rows.repartitionById(min(n_groups, _MAX_TASKS), id_col).groupBy(id_col)


def _merge_runs(
    runs: pa.Table, padding: int = 0
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort the runs, extend each by ``padding``, and merge those that are then adjacent or overlapping."""
    ordered = runs.sort_by([("row_key", "ascending"), ("start", "ascending")])
    row_key, start, length = (ordered[name].to_numpy() for name in _RUN_SCHEMA.names)
    end = start + length + padding
    is_first = np.ones(len(start), bool)
    is_first[1:] = (row_key[1:] != row_key[:-1]) | (start[1:] > end[:-1])
    return (
        row_key[is_first],
        start[is_first],
        end[np.roll(is_first, -1)] - start[is_first],
    )


def _remove_duplicate_spans(
    texts: pa.Table, duplicates: pa.Table, window_words: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    row_key, start, n_words = _merge_runs(duplicates, window_words - 1)
    spans = list(zip(start.tolist(), (start + n_words).tolist(), strict=True))

    def remove_spans(text: bytes, lo: int, hi: int) -> tuple:
        words, removed = text.split(), spans[lo:hi]
        for start, end in removed:
            words[start:end] = [b""] * (end - start)
        return (
            len(words),
            sum(end - start for start, end in removed),
            b" ".join(filter(None, words)),
            removed,
        )

    for block in blocks(texts.to_batches()):
        bounds = (
            row_key.searchsorted(block["row_key"].to_numpy(), side).tolist()
            for side in ("left", "right")
        )
        rows = map(remove_spans, as_bytes(block["text"]), *bounds)
        yield pa.record_batch(
            [block["doc_id"], *zip(*rows, strict=True)], schema=schema
        )
