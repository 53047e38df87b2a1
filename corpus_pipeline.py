"""Corpus pipeline that filters, deduplicates, redacts and packs raw documents into training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. See each stage's operator for how
it handles null, empty and very long texts, null and duplicate ids, empty tables and extra columns.
"""

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm.corpus import read_documents
from skyledger.llm.exact_dedup import drop_exact_duplicates
from skyledger.llm.packing import pack_documents
from skyledger.llm.quality import drop_low_quality
from skyledger.llm.secret_scan import label_by_rules, redact_secrets, train_secret_model
from skyledger.llm.simhash import drop_near_duplicates
from skyledger.runtime import new_scratch_path, releasing_stages


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are identical apart from whitespace, keeping the row with the smallest id."""
    return drop_exact_duplicates(docs)


def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates (SimHash Hamming distance <= 2) and keep the row with the smallest id per cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret in the text with a placeholder. No documents are dropped."""
    return redact_secrets(docs, train_secret_model(label_by_rules(docs)))


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a sequence of at most 1,024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("simhash_dedup", simhash_dedup),
    ("secret_scan", secret_scan),
    ("sequence_packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each output is written to ``<output_dir>/<stage>.parquet``, which must not exist, and read back for the next stage.
    ``output_dir`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for stage_name, apply_stage in STAGES:
        with releasing_stages(spark):
            apply_stage(spark, docs, sf_dir).write.parquet(
                f"{output_dir}/{stage_name}.parquet"
            )
        docs = spark.read.parquet(f"{output_dir}/{stage_name}.parquet")
    return docs
