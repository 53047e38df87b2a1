"""A versioned Parquet table whose partitions can be safely overwritten during concurrent reads."""

import json
from collections.abc import Callable, Collection, Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.sources import files
from skyledger.sources.literals import create_local_dataframe

_COMMITTED, _LATEST = "_COMMITTED", "_LATEST"


class VersionedTable:
    """A table where each write creates a ``v<number>`` directory that becomes visible once its commit marker exists.

    A version contains only the changed partitions, and its marker lists the current directory of every partition.
    An in-place overwrite would lose a partition if the job failed between deleting and moving files; here a failed
    write only leaves an orphaned directory. Concurrent writers are not supported.

    A pointer file records the latest version, so read and write costs don't grow with the table's history. It is
    updated just before the marker is written, so it is never stale. Versions are listed only as a fallback, when the
    pointer does not reference a committed version.

    Rows are partitioned by the integer expression ``period`` and by hashing ``keys`` into ``buckets`` buckets. The
    bucket count is fixed at table creation. A writer deletes only partitions that it both wrote and superseded, and
    does so one commit later so that in-flight reads can finish.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        period: str = "0",
        keys: Sequence[str] = (),
        buckets: int = 1,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.period = period
        self.keys = keys
        self.buckets = self._marker().get("buckets", buckets)
        self._written: set[str] = set()

    @property
    def partition(self) -> str:
        """SQL expression for a row's partition ID: ``period * buckets + bucket``."""
        return f"bigint({self.period}) * {self.buckets} + pmod(xxhash64({', '.join(self.keys) or 0}), {self.buckets})"

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._marker())

    def current_folders(self) -> dict[int, str]:
        """Map each partition ID to its current directory, relative to the table path."""
        return {
            int(folder.rpartition("=")[2]): folder
            for folder in self._marker().get("folders", [])
        }

    def superseded_folders(self) -> list[str]:
        """List superseded or uncommitted partition directories. They can be deleted once no reader or writer uses them."""
        active_folders = set(self.current_folders().values())
        partition_paths = files.matching_paths(self.spark, f"{self.path}/v*/part=*")
        return [
            path
            for path in partition_paths
            if "/".join(path.split("/")[-2:]) not in active_folders
        ]

    def partitions_of(self, rows: DataFrame) -> set[int]:
        """Return the distinct partition IDs of ``rows``."""
        return {row[0] for row in rows.selectExpr(self.partition).distinct().collect()}

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions."""
        folders = [
            path
            for part, path in self.current_folders().items()
            if partitions is None or part in partitions
        ]
        if not folders:
            return create_local_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        )

    def replace(
        self, rows: DataFrame, partitions_to_clear: Collection[int] = ()
    ) -> None:
        """Overwrite every partition present in ``rows`` and empty any others in ``partitions_to_clear``.

        Rows are rebalanced by partition, producing one file each unless adaptive query execution splits a large one.
        """
        version = self._next_version()
        output_df = rows.select(*self.schema.names).withColumn(
            "part", F.expr(self.partition)
        )
        output_df.hint("rebalance", "part").write.partitionBy("part").parquet(
            f"{self.path}/{version}"
        )

        new_paths = files.matching_paths(self.spark, f"{self.path}/{version}/part=*")
        new_folders = {
            int(part): f"{version}/part={part}"
            for _, _, part in (path.rpartition("=") for path in new_paths)
        }
        previous_folders = self.current_folders()
        retained_folders = {
            part: folder
            for part, folder in previous_folders.items()
            if part not in partitions_to_clear
        }
        marker = {
            "buckets": self.buckets,
            "folders": sorted((retained_folders | new_folders).values()),
        }
        files.write_text(self.spark, f"{self.path}/{_LATEST}", version)
        files.publish_text(
            self.spark, f"{self.path}/{version}/{_COMMITTED}", json.dumps(marker)
        )
        self._expire(self._written - set(previous_folders.values()))
        self._written |= set(new_folders.values())

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the partitions affected by ``changes_df`` with ``merge_fn(existing_df, changes_df)``."""
        if affected_partitions := self.partitions_of(changes_df):
            self.replace(
                merge_fn(self.read(affected_partitions), changes_df),
                affected_partitions,
            )

    def _latest_version(self) -> str | None:
        pointer_version = files.try_read_text(self.spark, f"{self.path}/{_LATEST}")
        if pointer_version and files.exists(
            self.spark, f"{self.path}/{pointer_version}/{_COMMITTED}"
        ):
            return pointer_version
        marker_paths = files.matching_paths(self.spark, f"{self.path}/v*/{_COMMITTED}")
        return marker_paths[-1].split("/")[-2] if marker_paths else None

    def _next_version(self) -> str:
        """Return the next version name, skipping directories left by failed writes."""
        latest = self._latest_version()
        candidates = (
            f"v{number:010d}" for number in count(int(latest[1:]) + 1 if latest else 0)
        )
        return next(
            version
            for version in candidates
            if not files.exists(self.spark, f"{self.path}/{version}")
        )

    def _marker(self) -> dict:
        latest = self._latest_version()
        return (
            json.loads(
                files.read_text(self.spark, f"{self.path}/{latest}/{_COMMITTED}")
            )
            if latest
            else {}
        )

    def _expire(self, folders: set[str]) -> None:
        self._written -= folders
        retained_versions = {folder.partition("/")[0] for folder in self._written}
        for folder in folders:
            version = folder.partition("/")[0]
            files.delete(
                self.spark,
                f"{self.path}/{folder if version in retained_versions else version}",
            )
