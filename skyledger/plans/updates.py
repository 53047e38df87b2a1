"""Jobs that incrementally upsert new and corrected daily records into the stored station tables.

Both tables are partitioned by month and by station hash bucket, and a merge rewrites only the affected partitions.
Rerun a job with the same ``output_dir`` to apply further update messages to the existing table.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyledger.columns import CORE_MEASURES, DATE_COL, STATION_COL, TEMPERATURE_COL
from skyledger.functions.sql import aggregate
from skyledger.operators import updates
from skyledger.operators.features import add_lag_and_rolling_features
from skyledger.panel import STATIONS
from skyledger.runtime import checkpoint, run_in_parallel, releasing_stages, stage
from skyledger.sources.outputs import OutputFolder
from skyledger.sources.tables import read_station_series, read_table
from skyledger.sources.versioned import VersionedTable

# Gives about one million rows per partition (one month of one bucket).
STATIONS_PER_BUCKET = 30_000

_MONTH_INDEX_TEMPLATE = "(12 * year({0}) + month({0}))"
_NEARBY_MONTHS = 2


def _open_table(
    output: OutputFolder, name: str, initial_rows: DataFrame, stations_per_bucket: int
) -> VersionedTable:
    table_args = (
        output.spark,
        output.table_path(name),
        initial_rows.schema,
        _MONTH_INDEX_TEMPLATE.format(DATE_COL),
        STATIONS.keys,
    )
    table = VersionedTable(*table_args)
    if not table.exists():
        n_stations = initial_rows.selectExpr(
            f"approx_count_distinct({STATION_COL})"
        ).first()[0]
        table = VersionedTable(
            *table_args, buckets=1 + n_stations // stations_per_bucket
        )
        table.replace(initial_rows)
    return table


def stored_days(
    days: DataFrame, output: OutputFolder, bucket_size: int = STATIONS_PER_BUCKET
) -> VersionedTable:
    """Open the table of daily core measures per station.

    If it does not exist, create it from ``days`` with about ``bucket_size`` stations per bucket.
    """
    measures = days.select(*STATIONS.row_key, *CORE_MEASURES)
    return _open_table(
        output, "station_days", updates.with_null_version(measures), bucket_size
    )


def stored_features(
    days: DataFrame, output: OutputFolder, bucket_size: int = STATIONS_PER_BUCKET
) -> VersionedTable:
    """Open the table of lag and rolling features, building it from ``days`` if it does not exist."""
    features = add_lag_and_rolling_features(
        days.select(*STATIONS.row_key, TEMPERATURE_COL), STATIONS
    )
    return _open_table(
        output,
        "station_history_features",
        updates.with_null_version(features),
        bucket_size,
    )


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Return the latest message for each station and date.

    The result is staged so that Spark knows its size and can broadcast it when it is small.
    """
    return stage(
        updates.get_latest_records(
            messages.filter(updates.has_row_key_sql(STATIONS)), STATIONS
        )
    )


def upsert_station_days(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert station messages into the daily table and return it. Messages with no station or date are quarantined."""
    output = OutputFolder(spark, output_dir)
    messages = read_table(spark, data_dir, "station_updates")
    with releasing_stages(spark):
        table, latest_messages, _ = run_in_parallel(
            spark,
            lambda: stored_days(read_table(spark, data_dir, "station_days"), output),
            lambda: get_latest_messages(messages),
            lambda: output.write_table(
                "unaddressed_updates",
                messages.filter(f"NOT {updates.has_row_key_sql(STATIONS)}"),
            ),
        )
        table.merge(latest_messages, partial(updates.upsert, panel=STATIONS))
    return table.read().drop("received_at")


def read_context_rows(table: VersionedTable, latest_messages: DataFrame) -> DataFrame:
    """Read the stored rows whose features the messages affect, plus the lookback rows needed to recompute them.

    Partitions are pruned to the months around each station's messages. If those months contain too few rows for a
    station, its entire bucket is scanned instead.
    """
    bound_exprs = {"first_day": f"min({DATE_COL})", "last_day": f"max({DATE_COL})"}
    date_ranges = aggregate(latest_messages, [STATION_COL], bound_exprs).selectExpr(
        "*",
        f"add_months(trunc(first_day, 'month'), -{_NEARBY_MONTHS}) AS since",
        f"last_day(add_months(last_day, {_NEARBY_MONTHS})) AS until",
    )
    partitions = list(table.current_folders())
    first_month, last_month = (
        agg_fn(partitions, default=0) // table.buckets for agg_fn in (min, max)
    )
    months = date_ranges.selectExpr(
        STATION_COL, f"explode(sequence(since, until, INTERVAL 1 MONTH)) AS {DATE_COL}"
    )
    pruned_df = (
        table.read(table.partitions_of(months))
        .join(date_ranges, STATION_COL)
        .filter(f"{DATE_COL} BETWEEN since AND until")
    )
    context_checks = {
        "has_past": f"count_if({DATE_COL} < first_day) >= {updates.LOOKBACK_ROWS} OR min{_MONTH_INDEX_TEMPLATE.format('since')} <= {first_month}",
        "has_future": f"count_if({DATE_COL} > last_day) >= {updates.LOOKBACK_ROWS} OR max{_MONTH_INDEX_TEMPLATE.format('until')} >= {last_month}",
    }
    dense_stations = aggregate(pruned_df, [STATION_COL], context_checks).filter(
        "has_past AND has_future"
    )
    sparse_stations = stage(
        date_ranges.join(dense_stations, STATION_COL, "left_anti").selectExpr(
            STATION_COL, f"first_day AS {DATE_COL}"
        )
    )
    buckets = {
        partition % table.buckets for partition in table.partitions_of(sparse_stations)
    }
    full_history = table.read(
        {partition for partition in partitions if partition % table.buckets in buckets}
    ).join(sparse_stations, STATION_COL, "left_semi")
    return full_history.unionByName(
        pruned_df.join(sparse_stations, STATION_COL, "left_anti").select(
            full_history.columns
        )
    )


def incremental_feature_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute and upsert the lag and rolling features affected by station messages, and return the refreshed rows."""
    with releasing_stages(spark):
        table, latest_messages = run_in_parallel(
            spark,
            lambda: stored_features(
                read_station_series(spark, data_dir), OutputFolder(spark, output_dir)
            ),
            lambda: get_latest_messages(read_table(spark, data_dir, "station_updates")),
        )
        refreshed = checkpoint(
            updates.recompute_affected_features(
                read_context_rows(table, latest_messages), latest_messages, STATIONS
            )
        )
    table.merge(
        refreshed,
        lambda target, source: target.join(
            source, list(STATIONS.row_key), "left_anti"
        ).unionByName(source),
    )
    return refreshed.drop(*updates.VERSION_FIELDS)
