"""Readers for the corpus tables and helpers for assigning unique row keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.bloom import bloom_might_contain
from skyledger.runtime import MAX_BROADCAST_ROWS, stage

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from ``data_dir``, with all columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality and toxicity labels, which cover a subset of the documents."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled embeddings: ``vec_id``, ``embedding`` and ``label``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversation turns: ``conv_id``, ``turn``, ``role`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/conversations.parquet")


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def select_id_and_text(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select only ``doc_id``, the full ``text`` and ``extra_columns`` to avoid collisions with internal column names."""
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        sanitized_text().alias("text"),
        *extra_columns,
    )


def unique_column_name(docs: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it differs from every existing column name."""
    existing_names = {column.lower() for column in docs.columns}
    while name in existing_names:
        name += "_"
    return name


def with_row_keys(docs: DataFrame) -> tuple[DataFrame, str]:
    """Add a unique bigint key that increases with ``doc_id``, and return the DataFrame and the key column's name.

    The key equals ``doc_id`` if a scan finds that column unique and non-null. Otherwise the rows are sorted by id
    (nulls last) and text hash, given a surrogate key and staged, so that keys are stable across task retries.
    """
    key_column = unique_column_name(docs, "row_key")
    if docs.agg(F.count("*") == F.count_distinct("doc_id")).first()[0]:
        return docs.withColumn(key_column, F.col("doc_id").cast("bigint")), key_column
    # The first generated id is only a tiebreaker that lets the sort split identical rows across partitions.
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text"), key_column]
    sorted_docs = docs.withColumn(key_column, F.monotonically_increasing_id()).orderBy(
        sort_keys
    )
    return (
        stage(sorted_docs.withColumn(key_column, F.monotonically_increasing_id())),
        key_column,
    )


def filter_kept_rows(
    keyed_docs: DataFrame,
    key_column: str,
    keep_flags: DataFrame,
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Drop the key column and the rows rejected by ``keep_flags`` (``row_key``, ``kept``) from ``with_row_keys`` output.

    If at most ``broadcast_rows`` rows are dropped, a broadcast anti join avoids shuffling any text. Otherwise only
    the rows that match a Bloom filter of the dropped keys are shuffled.
    """
    dropped_keys = stage(
        keep_flags.filter(~F.col("kept")).select(F.col("row_key").alias(key_column))
    )
    if dropped_keys.count() <= broadcast_rows:
        return keyed_docs.join(F.broadcast(dropped_keys), key_column, "left_anti").drop(
            key_column
        )
    maybe_dropped = bloom_might_contain(dropped_keys, key_column)
    non_candidates = keyed_docs.filter(~maybe_dropped)
    false_positives = keyed_docs.filter(maybe_dropped).join(
        dropped_keys, key_column, "left_anti"
    )
    return non_candidates.drop(key_column).union(false_positives.drop(key_column))
