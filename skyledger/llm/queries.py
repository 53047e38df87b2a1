"""Queries that run each corpus operator on all documents in a data directory, reducing large outputs to digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import bpe
from skyledger.llm.corpus import read_documents, read_labels
from skyledger.llm.exact_dedup import find_exact_duplicates
from skyledger.llm.language_id import identify_languages, train_language_model
from skyledger.llm.license_templates import BASE_TEMPLATES
from skyledger.llm.licenses import scan_licenses
from skyledger.llm.packing import pack_documents
from skyledger.llm.quality import evaluate_quality
from skyledger.llm.secret_rules import BASE_RULES
from skyledger.llm.secret_scan import find_secrets, label_by_rules, train_secret_model
from skyledger.llm.simhash import find_near_duplicates
from skyledger.llm.substring_dedup import remove_duplicate_substrings
from skyledger.llm.token_files import read_token_files, write_token_files
from skyledger.llm.toxicity import score_toxicity, train_toxicity_model
from skyledger.runtime import new_scratch_path


def _is_held_out(folds: int, fold: int) -> Column:
    """Flag rows in the held-out fold, assigning folds by the CRC-32 of ``doc_id``."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels and best score, with the count and positions of base template matches."""

    def format_labels(matches_col: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(f"{matches_col}.label")), ",")

    base_matches = F.filter(
        "matches", lambda match: match.template < len(BASE_TEMPLATES)
    )
    scanned_df = scan_licenses(read_documents(spark, data_dir)).withColumn(
        "base", base_matches
    )
    return scanned_df.select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("matches").alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a quarter of the documents out of training to measure accuracy."""
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(folds=4, fold=2)
    model = train_language_model(docs.filter(~held_out))
    return identify_languages(docs, model).select(
        "doc_id", held_out, "lang_pred", "score", "accepted"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate group after whitespace normalization, and the document kept from that group."""
    duplicates_df = find_exact_duplicates(read_documents(spark, data_dir))
    return duplicates_df.withColumn("text_sha256", F.lower(F.hex("digest"))).drop(
        "digest"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    return bpe.decode(
        bpe.encode(read_documents(spark, data_dir), rank_file), rank_file
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the base rule matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    docs = read_documents(spark, data_dir)
    return find_secrets(docs, train_secret_model(label_by_rules(docs))).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_RULES
        ),
        F.sha2(format_spans(filter_spans(*BASE_RULES)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents into sequences of at most 1,024 tokens and return the position of each piece."""
    return pack_documents(
        read_documents(spark, data_dir), tokenizer_file, with_ids=False
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its connected component of near-duplicates."""
    duplicates_df = find_near_duplicates(read_documents(spark, data_dir))
    return duplicates_df.withColumn(
        "fingerprint", F.format_string("%016x", "fingerprint")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, whether it is too short or repetitive, and whether it passes all rules."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    quality_df = evaluate_quality(read_documents(spark, data_dir), report=metric_cols)
    base_failed = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed"
    return quality_df.selectExpr("doc_id", *metric_cols, base_failed, "kept")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, holding out a third of the labels to measure accuracy."""
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(folds=3, fold=1)
    model = train_toxicity_model(docs, read_labels(spark, data_dir).filter(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out, "score", "predicted")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of earlier 20-word spans; return each document's removed word count and remaining text digest."""
    deduplicated_df = remove_duplicate_substrings(read_documents(spark, data_dir))
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write all documents to token files, read them back, and return each document's offset, length and checksum."""
    output_dir = output_dir or new_scratch_path(spark, "tokens")
    write_token_files(read_documents(spark, data_dir), output_dir, tokenizer_file)
    tokens_df = read_token_files(spark, output_dir, as_bytes=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
