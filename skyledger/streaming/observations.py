"""Streaming jobs that clean and aggregate raw weather reports."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.columns import DATE_COL, MEASURES, TIME_COL
from skyledger.functions.sql import aggregate, with_columns
from skyledger.operators.cleaning import (
    clip_to_bounds,
    collect_bounds,
    normalize_countries,
    parse_times,
)
from skyledger.operators.frames import fingerprint_exprs, replace_nan_with_null
from skyledger.sources.outputs import OutputFolder
from skyledger.sources.tables import read_table, stream_table
from skyledger.streaming.sinks import append_rows, overwrite_aggregates
from skyledger.streaming.skew import deduplicate_stream

log = logging.getLogger(__name__)


def _read_observation_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_times(
        replace_nan_with_null(stream_table(spark, data_dir, "observations"))
    )


def stream_clean_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append reports after dropping invalid timestamps, normalizing countries, deduplicating and clipping to bounds.

    Imputation and outlier fences need the full table, so they are left to the batch job. Duplicates are detected no
    matter how late they arrive, so the RocksDB state store holds a 16-byte fingerprint of every distinct report. Each
    micro-batch publishes its count of invalid timestamps in the observed metric ``times``, and the run logs the total.
    """
    output = OutputFolder(spark, output_dir)
    reports_df = _read_observation_stream(spark, data_dir)
    bounds = collect_bounds(
        read_table(spark, data_dir, "measure_bounds"), reports_df.columns
    )
    observed_df = reports_df.observe(
        "times", F.expr(f"count_if({TIME_COL} IS NULL) AS n_dropped")
    )
    normalized_df = normalize_countries(
        observed_df.filter(f"{TIME_COL} IS NOT NULL"),
        read_table(spark, data_dir, "country_aliases"),
    )
    key_exprs = fingerprint_exprs(normalized_df, reports_df.columns)
    deduped_df = deduplicate_stream(
        with_columns(normalized_df, key_exprs), list(key_exprs)
    ).select(*reports_df.columns)
    clean_df, batch_progress = append_rows(
        clip_to_bounds(deduped_df, bounds), output, "streamed_observations"
    )
    n_dropped = sum(
        metrics.n_dropped
        for progress in batch_progress
        for metrics in progress.observedMetrics.values()
    )
    log.info("%d reports have been dropped for their time", n_dropped)
    return clean_df


def stream_daily_global_means(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily global means of the clipped measures. The state store holds one row per day."""
    bounds = collect_bounds(read_table(spark, data_dir, "measure_bounds"), MEASURES)
    reports_df = clip_to_bounds(
        _read_observation_stream(spark, data_dir).filter(f"{DATE_COL} IS NOT NULL"),
        bounds,
    )
    means_df = aggregate(
        reports_df,
        [DATE_COL],
        {"n_reports": "count(*)", **{name: f"avg({name})" for name in MEASURES}},
    )
    return overwrite_aggregates(
        means_df, OutputFolder(spark, output_dir), "streamed_daily_means"
    )
