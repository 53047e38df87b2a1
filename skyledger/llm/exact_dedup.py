"""Exact deduplication that handles the most frequent texts (heavy hitters) without shuffling them."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.corpus import (
    filter_kept_rows,
    unique_column_name,
    sanitized_text,
    with_row_keys,
)
from skyledger.runtime import MAX_BROADCAST_ROWS, stage

HEAVY_HITTER_COUNTERS = 2**14

# Matches any run of ASCII whitespace other than a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def find_exact_duplicates(
    docs: DataFrame, n_counters: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the text's SHA-256 ``digest`` for every row.

    Texts are compared after collapsing each run of ASCII whitespace to one space; null is treated as empty. Exactly
    one row per group is kept, even if rows are identical: the one with the smallest id (nulls last). Long texts are
    hashed in full. Empty input produces empty output.

    Digests that make up more than 1 / (``n_counters`` + 1) of the rows are looked up in a broadcast table of at most
    ``n_counters`` rows. Only the remaining digests are shuffled, so no shuffled group exceeds that fraction.
    """
    digests = _stage_digests(*with_row_keys(docs))
    heavy_hitters = F.broadcast(find_heavy_hitters(digests, n_counters))
    annotated = digests.join(heavy_hitters, "digest").unionByName(
        _group_infrequent_digests(digests, heavy_hitters)
    )
    return annotated.select("doc_id", "keep_id", "group_size", _is_kept(), "digest")


def drop_exact_duplicates(
    docs: DataFrame, n_counters: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all their columns.

    Duplicates of a frequent text are identified by digest and dropped map-side, so neither their texts nor their ids
    are shuffled or broadcast, however many there are. A cheap hash assigns texts to a fixed number of buckets, and only
    texts that share a bucket with a heavy hitter are normalized and hashed with SHA-256 a second time.
    """
    keyed_docs, key_column = with_row_keys(docs)
    bucket = F.pmod(F.xxhash64("text"), MAX_BROADCAST_ROWS)
    hot_bucket_column = unique_column_name(keyed_docs, "hot_slot")
    digests = _stage_digests(keyed_docs, key_column, slot=bucket)
    heavy_hitters = F.broadcast(find_heavy_hitters(digests, n_counters))
    hot_buckets = stage(
        digests.join(heavy_hitters, "digest", "left_semi")
        .select("slot")
        .distinct()
        .toDF(hot_bucket_column)
    )
    flagged_docs = keyed_docs.join(
        F.broadcast(hot_buckets), bucket == F.col(hot_bucket_column), "left"
    )
    digest = F.when(F.col(hot_bucket_column).isNotNull(), _text_digest())
    is_hot_duplicate = (digest == heavy_hitters["digest"]) & (
        keyed_docs[key_column] != heavy_hitters["keep_key"]
    )
    keep_flags = _group_infrequent_digests(digests, heavy_hitters).select(
        "row_key", _is_kept()
    )
    return filter_kept_rows(
        flagged_docs.join(heavy_hitters, is_hot_duplicate, "left_anti").drop(
            hot_bucket_column
        ),
        key_column,
        keep_flags,
    )


def find_heavy_hitter_candidates(digests: DataFrame, n_counters: int) -> DataFrame:
    """Return at most ``n_counters`` digests, including all that exceed 1 / (``n_counters`` + 1) of the rows.

    Each partition builds a Misra-Gries summary, which undercounts a digest by at most that fraction of the difference
    between the row count and the sum of its counters (Agarwal et al. 2012). A frequent digest therefore also exceeds
    that fraction of the summed counters. Filtering on this threshold bounds the result size without ranking all
    summaries in a single task.
    """

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary: list[pa.RecordBatch] = []
        for batch in batches:
            unit_counts = pa.record_batch(
                {"digest": batch["digest"], "n": np.ones(len(batch), np.int64)}
            )
            merged = (
                pa.Table.from_batches([*summary, unit_counts])
                .group_by("digest")
                .aggregate([("n", "sum")])
            )
            counts = merged["n_sum"].to_numpy()
            if len(counts) > n_counters:
                counts = counts - np.partition(counts, -n_counters - 1)[-n_counters - 1]
            summary = (
                pa.table({"digest": merged["digest"], "n": counts})
                .filter(counts > 0)
                .to_batches()
            )
        yield from summary

    # Summaries depend on row order. Stage them so that the total and the filter see the same data.
    summaries = stage(
        digests.select("digest").mapInArrow(summarize, "digest binary, n bigint")
    )
    total = summaries.agg(F.sum("n")).scalar()
    merged = summaries.groupBy("digest").agg(F.sum("n").alias("n"))
    return merged.filter(F.col("n") * (n_counters + 1) > total).select("digest")


def find_heavy_hitters(digests: DataFrame, n_counters: int) -> DataFrame:
    """Return the candidates confirmed as frequent by an exact count, each with its ``group_size`` and row to keep."""
    candidate_rows = digests.join(
        F.broadcast(find_heavy_hitter_candidates(digests, n_counters)),
        "digest",
        "left_semi",
    )
    group_stats = candidate_rows.groupBy("digest").agg(
        *(agg_expr.alias(name) for name, agg_expr in _group_aggregates().items())
    )
    return stage(
        group_stats.filter(
            F.col("group_size") > max(1, digests.count() // (n_counters + 1))
        )
    )


def _text_digest() -> Column:
    return F.unhex(
        F.sha2(
            F.regexp_replace(sanitized_text(), _IRREGULAR_WHITESPACE_PATTERN, " "), 256
        )
    )


def _stage_digests(
    keyed_docs: DataFrame, key_column: str, **extra_columns: Column
) -> DataFrame:
    columns = {
        "doc_id": F.col("doc_id").cast("bigint"),
        "row_key": F.col(key_column),
        "digest": _text_digest(),
        **extra_columns,
    }
    return stage(keyed_docs.select(*columns.values()).toDF(*columns))


def _group_aggregates() -> dict[str, Column]:
    return {
        "keep_id": F.min("doc_id"),
        "keep_key": F.min("row_key"),
        "group_size": F.count("*"),
    }


def _group_infrequent_digests(
    digests: DataFrame, heavy_hitters: DataFrame
) -> DataFrame:
    digest_window = Window.partitionBy("digest")
    infrequent = digests.join(heavy_hitters, "digest", "left_anti")
    return infrequent.withColumns(
        {
            name: agg_expr.over(digest_window)
            for name, agg_expr in _group_aggregates().items()
        }
    )


def _is_kept() -> Column:
    return (F.col("row_key") == F.col("keep_key")).alias("kept")
