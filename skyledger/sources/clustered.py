"""Date-clustered Parquet tables. Files have a target size and each covers a short date range, for data skipping."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from datetime import date
from functools import partial
from itertools import chain, groupby
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.columns import DATE_COL
from skyledger.functions.sql import aggregate, quote
from skyledger.runtime import run_in_parallel, releasing_stages, stage
from skyledger.sources.files import matching_paths
from skyledger.sources.literals import create_local_dataframe
from skyledger.sources.versioned import VersionedTable

TARGET_FILE_BYTES = 128 * 2**20

_MANIFEST_SCHEMA = "file_name string, folder string, n_bytes bigint, last_load int, rows_by_day map<date, bigint>"
# Use a default row size until a file has enough rows for its footer overhead to be negligible.
_GUESSED_ROW_BYTES, _TELLING_ROWS = 64, 1000
# An input file that feeds more output files than this is repartitioned first instead of being reread for each one.
_MAX_READS = 3

# Consecutive days and the number of output files planned for them.
DayRangeSplit = tuple[list[date], int]


class DataFile(NamedTuple):
    """The manifest entry for one data file."""

    file_name: str
    folder: str
    n_bytes: int
    last_load: int
    rows_by_day: Mapping[date, int]


def plan_compaction(
    files: Sequence[DataFile], target_bytes: int
) -> tuple[list[DataFile], list[Counter]]:
    """Return the files to rewrite and their daily row counts per segment (a date range between retained files).

    A file of at least half the target size is retained if no other file has a day in its range, or if it is one of
    several files for an oversized day. A smaller file is retained if it has no neighbor to merge with.
    """
    file_days = sorted(day for file in files for day in file.rows_by_day)
    bytes_by_day = Counter()
    for file in files:
        bytes_by_day[min(file.rows_by_day)] += file.n_bytes * (
            len(file.rows_by_day) == 1
        )

    def is_compacted(file: DataFile) -> bool:
        min_day = min(file.rows_by_day)
        max_day = max(file.rows_by_day)
        has_no_overlap = bisect_right(file_days, max_day) - bisect_left(
            file_days, min_day
        ) == len(file.rows_by_day)
        return 2 * file.n_bytes >= target_bytes and (
            has_no_overlap
            or min_day == max_day
            and bytes_by_day[min_day] > target_bytes
        )

    boundaries = sorted({min(file.rows_by_day) for file in files if is_compacted(file)})
    candidates = [file for file in files if not is_compacted(file)]
    segment_by_day = {
        day: bisect_left(boundaries, day) + bisect_right(boundaries, day)
        for day in file_days
    }
    segments = defaultdict(Counter)
    for file in candidates:
        for day, n_rows in file.rows_by_day.items():
            segments[segment_by_day[day]][day] += n_rows
    files_to_rewrite = [
        file
        for file in candidates
        if segments[segment_by_day[min(file.rows_by_day)]] != file.rows_by_day
    ]
    return files_to_rewrite, [
        segments[i]
        for i in sorted(
            {
                segment_by_day[day]
                for file in files_to_rewrite
                for day in file.rows_by_day
            }
        )
    ]


def split_into_files(
    bytes_by_day: Mapping[date, float], target_bytes: int
) -> Iterator[DayRangeSplit]:
    """Group consecutive days into similarly sized splits with file counts. Only one-day splits can span files."""
    total_bytes = sum(bytes_by_day.values())
    split_bytes = total_bytes / max(1, round(total_bytes / target_bytes))
    cumulative_bytes = 0.0
    assignments = {}
    for day, n_bytes in sorted(bytes_by_day.items()):
        n_files = max(1, round(n_bytes / target_bytes))
        assignments[day] = (
            day if n_files > 1 else (cumulative_bytes + n_bytes / 2) // split_bytes
        ), n_files
        cumulative_bytes += n_bytes
    return (
        (list(days), n_files)
        for (_, n_files), days in groupby(assignments, assignments.get)
    )


class ClusteredTable:
    """A date-clustered table appended to in numbered loads. A manifest tracks the active files and the days in each.

    Appends and compactions write new files and then replace the manifest, so readers always see each row exactly once
    and a failed writer leaves only orphan files. Concurrent writers are not supported. The driver holds one entry
    per file and day, comparable to its overhead for any scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        target_bytes: int = TARGET_FILE_BYTES,
    ):
        self.spark = spark
        self.path = path
        self.target_bytes = target_bytes
        self.schema = StructType.fromDDL(f"{schema}, load int")
        self.listing = VersionedTable(
            spark, f"{path}/listing", StructType.fromDDL(_MANIFEST_SCHEMA)
        )

    def files(self, condition: str = "true") -> list[DataFile]:
        """Return the active files whose manifest entries match ``condition``, sorted by their earliest day."""
        entries = [
            DataFile(*row) for row in self.listing.read().filter(condition).collect()
        ]
        return sorted(entries, key=lambda file: (min(file.rows_by_day), file.file_name))

    def unused_files(self) -> list[str]:
        """List orphan files from compactions or failed writes. They can be deleted once no reader or writer uses them."""
        active_names = {file.file_name for file in self.files()}
        all_paths = matching_paths(self.spark, f"{self.path}/rows-*/part-*")
        return [
            path for path in all_paths if path.rpartition("/")[2] not in active_names
        ]

    def read(
        self, days: Collection[date] | None = None, first_load: int = 0
    ) -> DataFrame:
        """Read the rows for ``days`` (default: all) from ``first_load`` onward, with their ``load`` and ``file_name``.

        Files with no matching days or loads are skipped.
        """
        date_literals = ", ".join(["NULL", *(f"DATE '{day}'" for day in days or ())])
        date_filter = "true" if days is None else f"{DATE_COL} IN ({date_literals})"
        files = self.files(
            f"last_load >= {first_load} AND exists(map_keys(rows_by_day), {DATE_COL} -> {date_filter})"
        )
        return self._scan(files).filter(f"load >= {first_load} AND {date_filter}")

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` as the next load, numbered from 0. The input is read twice, so materialize it first."""
        files = self.files()
        rows_by_day = dict(rows.groupBy(DATE_COL).count().collect())
        if None in rows_by_day:
            raise ValueError(f"{rows_by_day[None]} rows have no {DATE_COL}.")
        load_id = (
            max((file.last_load for file in files), default=0) + self.listing.exists()
        )
        if rows_by_day or load_id == 0:
            self._commit(
                files
                + self._write(
                    rows.withColumn("load", F.lit(load_id)),
                    self._plan([rows_by_day], files),
                )
            )

    def compact(self) -> tuple[list[DataFile], list[DataFile]]:
        """Merge small files and files with overlapping days, leaving rows unchanged. Return the old and new files."""
        files = self.files()
        old_files, segments = plan_compaction(files, self.target_bytes)
        new_files = self._merge(old_files, self._plan(segments, files))
        old_names = {file.file_name for file in old_files}
        if _count_rows(new_files) != _count_rows(old_files):
            raise RuntimeError(
                f"Files of {self.path} don't hold the rows that are listed; nothing was changed."
            )
        if old_files:
            self._commit(
                [file for file in files if file.file_name not in old_names] + new_files
            )
        return old_files, new_files

    def _scan(self, files: Sequence[DataFile]) -> DataFrame:
        if not files:
            return create_local_dataframe(self.spark, [], self.schema).selectExpr(
                "*", "string(NULL) AS file_name"
            )
        paths = (f"{self.path}/{file.folder}/{file.file_name}" for file in files)
        return (
            self.spark.read.schema(self.schema)
            .parquet(*paths)
            .select("*", "_metadata.file_name")
        )

    def _plan(
        self, segments: Sequence[Mapping[date, int]], existing_files: Sequence[DataFile]
    ) -> list[DayRangeSplit]:
        """Plan splits that produce files of the target size without crossing segment boundaries."""
        sample_files = [
            file for file in existing_files if _count_rows([file]) >= _TELLING_ROWS
        ]
        row_bytes = (
            sum(file.n_bytes for file in sample_files) / _count_rows(sample_files)
            if sample_files
            else _GUESSED_ROW_BYTES
        )
        segment_sizes = (
            {day: n_rows * row_bytes for day, n_rows in segment.items()}
            for segment in segments
        )
        return [
            split
            for bytes_by_day in segment_sizes
            for split in split_into_files(bytes_by_day, self.target_bytes)
        ]

    def _deal(self, rows: DataFrame, splits: Sequence[DayRangeSplit]) -> DataFrame:
        """Repartition the rows in ``splits`` into one partition per output file, adding the split ID as ``_run``."""
        assignments, n_partitions = [], 0
        for split_id, (days, n_files) in enumerate(splits):
            assignments += [(day, split_id, n_partitions, n_files) for day in days]
            n_partitions += n_files
        columns = [quote(name) for name in self.schema.names]
        assignment_schema = f"{DATE_COL} date, _run int, _first int, _count int"
        assigned = rows.join(
            F.broadcast(
                create_local_dataframe(self.spark, assignments, assignment_schema)
            ),
            DATE_COL,
        )
        repartitioned = assigned.repartitionById(
            n_partitions, F.col("_first") + F.pmod(F.hash(*columns), "_count")
        )
        return repartitioned.select(*columns, "_run")

    def _write(
        self, rows: DataFrame, splits: Sequence[DayRangeSplit]
    ) -> list[DataFile]:
        return (
            self._store(
                self._deal(rows, splits).drop("_run").sortWithinPartitions(DATE_COL)
            )
            if splits
            else []
        )

    def _merge(
        self, files: Sequence[DataFile], splits: Sequence[DayRangeSplit]
    ) -> list[DataFile]:
        """Rewrite ``files`` according to ``splits``, coalescing each output file from its sources without a shuffle.

        Only rows from files that span many splits, or from days too large for one file, are shuffled.
        """
        single_file_splits = [split for split in splits if split[1] == 1]
        multi_file_splits = [split for split in splits if split[1] > 1]
        split_by_day = {
            day: split_id
            for split_id, (days, _) in enumerate(single_file_splits)
            for day in days
        }
        files_by_split = defaultdict(list)
        files_to_shuffle = []
        for file in files:
            target_ids = {
                split_by_day[day] for day in file.rows_by_day if day in split_by_day
            }
            for file_group in (
                [files_to_shuffle]
                if len(target_ids) > _MAX_READS
                else (files_by_split[split_id] for split_id in target_ids)
            ):
                file_group.append(file)

        def write_splits(staged: DataFrame | None, split_ids: range) -> list[DataFile]:
            new_files = []
            for split_id in split_ids:
                days = single_file_splits[split_id][0]
                rows = self._scan(files_by_split[split_id]).drop("file_name")
                rows = rows.filter(F.col(DATE_COL).between(days[0], days[-1]))
                if staged is not None:
                    rows = rows.unionByName(
                        staged.filter(f"_run = {split_id}").drop("_run")
                    )
                new_files += self._store(rows.coalesce(1))
            return new_files

        with releasing_stages(self.spark):
            staged = None
            if files_to_shuffle:
                staged = stage(
                    self._deal(
                        self._scan(files_to_shuffle), single_file_splits
                    ).sortWithinPartitions("_run", DATE_COL),
                    by=["_run"],
                )
            n_threads = min(
                len(single_file_splits), self.spark.sparkContext.defaultParallelism
            )
            actions = (
                partial(
                    write_splits, staged, range(i, len(single_file_splits), n_threads)
                )
                for i in range(n_threads)
            )
            files_per_thread = run_in_parallel(self.spark, *actions)
        oversized_day_files = [
            file for file in files if not file.rows_by_day.keys() <= split_by_day.keys()
        ]
        return [
            *chain(*files_per_thread),
            *self._write(self._scan(oversized_day_files), multi_file_splits),
        ]

    def _store(self, rows: DataFrame) -> list[DataFile]:
        """Write one file per partition to a new folder and return their manifest entries."""
        folder = f"rows-{uuid4().hex}"
        rows.write.parquet(f"{self.path}/{folder}")
        written_rows = self.spark.read.schema(self.schema).parquet(
            f"{self.path}/{folder}"
        )
        metadata_exprs = [
            "_metadata.file_name AS file_name",
            "_metadata.file_size AS n_bytes",
        ]
        daily_stats = aggregate(
            written_rows,
            [*metadata_exprs, DATE_COL],
            {"n_rows": "count(*)", "load": "max(load)"},
        )
        file_stats_exprs = {
            "last_load": "max(load)",
            "rows_by_day": f"map_from_entries(collect_list(({DATE_COL}, n_rows)))",
        }
        file_stats = aggregate(
            daily_stats, ["file_name", "n_bytes"], file_stats_exprs
        ).collect()
        return [DataFile(folder=folder, **row.asDict()) for row in file_stats]

    def _commit(self, files: Sequence[DataFile]) -> None:
        self.listing.replace(
            create_local_dataframe(self.spark, files, _MANIFEST_SCHEMA)
        )


def _count_rows(files: Sequence[DataFile]) -> int:
    return sum(sum(file.rows_by_day.values()) for file in files)
