"""Output directory for a job's tables, reports and models."""

import logging
import uuid
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.runtime import checkpoint, run_in_parallel, new_scratch_path
from skyledger.sources.files import matching_paths

log = logging.getLogger(__name__)

# Partition column for output tables.
YEAR = "obs_year"

# RFC 4180 quoting, preserving leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class OutputFolder:
    """Stores Parquet tables under ``tables/``, CSV reports under ``reports/`` and fitted models under ``models/``.

    Writes overwrite any output with the same name, so reruns and restarts are idempotent. If no path is given, a new
    directory is created under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path or new_scratch_path(spark, "output"))
        log.info("Writing outputs to %s", self.path)

    def table_path(self, name: str) -> str:
        return f"{self.path}/tables/{name}"

    def report_path(self, name: str) -> str:
        return f"{self.path}/reports/{name}"

    def model_path(self, name: str) -> str:
        return f"{self.path}/models/{name}"

    def progress_path(self, name: str) -> str:
        """Return the checkpoint location for a streaming query's offsets and state."""
        return f"{self.path}/progress/{name}"

    def write_table(
        self, name: str, df: DataFrame, by_year_of: str | None = None
    ) -> DataFrame:
        """Write a table, optionally partitioned by the year of the ``by_year_of`` date column, and read it back."""
        return self._write_parquet(self.table_path(name), df, by_year_of)

    def write_report(
        self,
        name: str,
        df: DataFrame,
        order_by: Sequence[str | Column] = (),
        decimals: Mapping[str, int] | None = None,
    ) -> DataFrame:
        """Write a CSV report and return the unrounded DataFrame, checkpointed to avoid recomputation.

        Small reports produce a single file. Large reports span several files, ordered by file name.
        """
        df = checkpoint(df)
        # A single-partition report can skip the sampling and shuffle of a global sort.
        sort = df.sortWithinPartitions if df.rdd.getNumPartitions() == 1 else df.orderBy
        sorted_df = sort(*order_by) if order_by else df
        json_cols = {
            column: F.to_json(column)
            for column, dtype in df.dtypes
            if dtype.startswith("array")
        }
        rounded_cols = {
            column: F.round(column, scale) for column, scale in (decimals or {}).items()
        }
        sorted_df.withColumns(json_cols | rounded_cols).write.mode("overwrite").options(
            **_CSV_OPTIONS
        ).csv(self.report_path(name))
        return df

    def write_reports(
        self, reports: Mapping[str, tuple[DataFrame, Sequence[str | Column]]]
    ) -> list[DataFrame]:
        """Write reports in parallel, given a mapping of report name to ``(df, order_by)``."""
        return run_in_parallel(
            self.spark,
            *(
                partial(self.write_report, name, *report)
                for name, report in reports.items()
            ),
        )

    def read_report(self, name: str, schema: StructType | str) -> DataFrame | None:
        """Read a CSV report, or return None if it does not exist."""
        path = self.report_path(name)
        if not matching_paths(self.spark, path):
            log.warning("Report %s is not available", name)
            return None
        # By default Spark reads quoted empty strings as null. A nullValue that never occurs preserves them.
        reader = self.spark.read.schema(schema).options(
            **_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
        )
        return reader.csv(path)

    def save_model(self, name: str, model: PipelineModel | None) -> None:
        """Save a Spark ML model. None is saved as an empty pipeline so that a rerun never leaves a stale model."""
        (model or PipelineModel([])).write().overwrite().save(self.model_path(name))

    def load_model(self, name: str) -> PipelineModel | None:
        """Load a model saved by ``save_model``, returning None for an empty pipeline."""
        model = PipelineModel.load(self.model_path(name))
        return model if model.stages else None

    def save_parameters(self, name: str, parameters_df: DataFrame) -> DataFrame:
        """Save a table of model parameters, such as per-series coefficients or scaler statistics, and read it back."""
        return self._write_parquet(self.model_path(name), parameters_df)

    def load_parameters(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.model_path(name))

    def _write_parquet(
        self, path: str, df: DataFrame, by_year_of: str | None = None
    ) -> DataFrame:
        writer = df.write
        if by_year_of:
            writer = df.withColumn(YEAR, F.year(by_year_of)).write.partitionBy(YEAR)
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            path
        )
        return self.spark.read.schema(df.schema).parquet(path).drop(YEAR)
