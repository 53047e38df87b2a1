"""Streaming error metrics for monitoring deployed forecast models."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.sql import aggregate
from skyledger.functions.stats import error_metrics
from skyledger.operators.evaluation import filter_scorable
from skyledger.sources.outputs import OutputFolder
from skyledger.sources.tables import stream_table
from skyledger.streaming.sinks import overwrite_aggregates


def stream_forecast_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain forecast error metrics per model and month, aggregated across all series."""
    metrics_df = aggregate(
        filter_scorable(stream_table(spark, data_dir, "forecast_log")),
        ["model_name", "trunc(target_date, 'month') AS month_start"],
        {"n_forecasts": "count(*)", **error_metrics()},
    )
    return overwrite_aggregates(
        metrics_df, OutputFolder(spark, output_dir), "monthly_forecast_errors"
    )
