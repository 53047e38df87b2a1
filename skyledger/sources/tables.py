"""Input table schemas and readers. Each table is a ``<name>.parquet`` file or directory in the data directory."""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from skyledger.columns import AUXILIARY_READINGS, CORE_MEASURES, MEASURES, STATION_COL
from skyledger.runtime import repartition_for_compute


def _double_columns(names: Iterable[str]) -> dict[str, str]:
    return dict.fromkeys(names, "double")


SCHEMAS = {
    "observations": {
        "country": "string",
        "location_name": "string",
        **_double_columns(["latitude", "longitude"]),
        "last_updated": "string",
        **_double_columns([*MEASURES, *AUXILIARY_READINGS]),
        "wind_dir": "string",
        "moon_phase": "string",
        "condition_text": "string",
    },
    "observation_files": {
        "file_id": "bigint",
        "file_name": "string",
        "csv_text": "string",
    },
    "country_aliases": {"spelling": "string", "country": "string"},
    "measure_bounds": {
        "measure_name": "string",
        **_double_columns(["lower_bound", "upper_bound"]),
    },
    "stations": {
        "station_id": "bigint",
        "location_name": "string",
        "country": "string",
        **_double_columns(["latitude", "longitude"]),
    },
    "station_days": {
        "station_id": "bigint",
        "obs_date": "date",
        **_double_columns([*MEASURES, "wind_degree"]),
    },
    "station_updates": {
        "update_id": "bigint",
        "station_id": "bigint",
        "obs_date": "date",
        "received_at": "timestamp_ntz",
        **_double_columns(CORE_MEASURES),
    },
    "forecast_log": {
        "series_id": "bigint",
        "model_name": "string",
        "target_date": "date",
        "phase": "string",
        **_double_columns(["actual", "predicted", "lower_bound", "upper_bound"]),
    },
}

# Approximate micro-batch size when processing a backlog. Limits how much is reprocessed after a restart.
MICRO_BATCH_BYTES = 64 * 2**30


def get_schema_ddl(table_name: str) -> str:
    """Return an input table's schema as a DDL string."""
    return ", ".join(
        f"{column} {dtype}" for column, dtype in SCHEMAS[table_name].items()
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema. Columns missing from the files are null."""
    return spark.read.schema(get_schema_ddl(table_name)).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_station_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``station_days``, repartitioned by station. Predicate pushdown and column pruning still apply."""
    return repartition_for_compute(
        read_table(spark, data_dir, "station_days"), STATION_COL
    )


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Lowercase column names and replace colons and dots with underscores, matching CSV header normalization."""
    return df.toDF(*(re.sub("[:.]", "_", name.lower()) for name in df.columns))


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Cast a DataFrame to an input table's schema. Missing columns and values that fail to cast become null."""
    input_columns = set(df.columns)
    source_exprs = {
        column: column if column in input_columns else "NULL"
        for column in SCHEMAS[table_name]
    }
    return df.selectExpr(
        *(
            f"try_cast({source_exprs[c]} AS {dtype}) AS {c}"
            for c, dtype in SCHEMAS[table_name].items()
        )
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table as a streaming file source."""
    reader = spark.readStream.schema(get_schema_ddl(table_name)).option(
        "maxBytesPerTrigger", MICRO_BATCH_BYTES
    )
    # By default Spark skips new files whose modification time is over a week older than that of the newest file.
    reader = reader.option("maxFileAge", "36500d")
    # The file source rejects a literal path to a single file, but accepts a glob that matches a file or directory.
    return reader.parquet(f"{data_dir}/{{{table_name}.parquet}}")
