"""Streaming jobs over the station update feed of new and corrected daily records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyledger.columns import DATE_COL, STATION_COL, TEMPERATURE_COL
from skyledger.functions.sql import with_columns
from skyledger.operators import updates
from skyledger.operators.anomalies import Z_THRESHOLD, anomaly_type, monthly_normals
from skyledger.panel import STATIONS
from skyledger.sources.outputs import OutputFolder
from skyledger.sources.tables import read_table, stream_table
from skyledger.sources.versioned import VersionedTable
from skyledger.streaming.sinks import append_rows, merge_batches
from skyledger.streaming.skew import deduplicate_stream, join_lookup

WINDOW_DAYS = 30
STATION_BUCKETS = 16


def _read_temperature_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    updates_df = stream_table(spark, data_dir, "station_updates").filter(
        updates.has_row_key_sql(STATIONS)
    )
    return STATIONS.known(updates_df, *updates.VERSION_FIELDS)


def stream_temperature_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert on each update whose temperature is over three standard deviations from its station's monthly normal.

    Normals are materialized once to avoid recomputing them for every micro-batch. Deduplication runs after the
    threshold filter, so the state store holds only the IDs of updates that raised an alert.
    """
    output = OutputFolder(spark, output_dir)
    history_df = read_table(spark, data_dir, "station_days")
    normals_df = output.write_table(
        "monthly_normals", monthly_normals(history_df, STATIONS)
    )
    updates_df = with_columns(
        _read_temperature_stream(spark, data_dir), {"month": f"month({DATE_COL})"}
    )
    scored_df = join_lookup(updates_df, normals_df, [STATION_COL, "month"]).selectExpr(
        "update_id",
        *STATIONS.row_key,
        TEMPERATURE_COL,
        f"({TEMPERATURE_COL} - normal_mean) / normal_std AS zscore",
    )
    alerts_df = deduplicate_stream(
        scored_df.filter(f"abs(zscore) > {Z_THRESHOLD}"), ["update_id"]
    )
    labelled_df = with_columns(alerts_df, {"anomaly_type": anomaly_type("zscore")})
    return append_rows(labelled_df, output, "temperature_alerts").table


def stream_rolling_temperature(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int = STATION_BUCKETS,
) -> DataFrame:
    """Maintain each station's latest temperature and the mean and standard deviation of its last 30 reported days.

    State lives in the output table, where each row stores its 30-day window. Unlike a per-station stateful function,
    the merge pre-aggregates updates before the shuffle, so a hot station doesn't stall a micro-batch. Each batch
    rewrites only the affected buckets; set ``buckets`` to one per 100,000 stations when creating the table.
    """
    output = OutputFolder(spark, output_dir)
    table_name = "rolling_temperatures"
    updates_df = _read_temperature_stream(spark, data_dir)
    schema = updates.summarize_latest_windows(updates_df, STATIONS, WINDOW_DAYS).schema
    table = VersionedTable(
        spark,
        output.table_path(table_name),
        schema,
        keys=STATIONS.keys,
        buckets=buckets,
    )
    merge_fn = partial(updates.advance_windows, panel=STATIONS, rows=WINDOW_DAYS)
    windows_df = merge_batches(updates_df, output, table_name, table, merge_fn)
    return windows_df.drop("window_days").withColumnRenamed(
        "last_value", "last_temperature"
    )
