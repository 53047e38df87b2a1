"""Session setup, fault-tolerant lineage truncation, and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from skyledger.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Row limit for broadcasting a table with a few numeric columns, about 50 MB.
MAX_BROADCAST_ROWS = 1_000_000
_MIN_TASKS, _BYTES_PER_TASK = 8, 2**19
_PARTITION_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)
_staged_in_scope: ContextVar[list[str]] = ContextVar("staged_in_scope")

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A full run compiles far more classes than the default cache size of 100, most of them repeatedly.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column operation triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Cluster sizing is left to ``spark-submit``."""
    builder = SparkSession.builder.appName("skyledger").config(
        map=SESSION_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def create_child_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a session with the config of ``spark`` plus overrides that don't affect concurrent jobs."""
    child = spark.newSession()
    inherited_settings = child.conf.getAll
    for name, value in spark.conf.getAll.items() - inherited_settings.items():
        # A session attached to a running application may list static configs, which can't be set after startup.
        with suppress(AnalysisException):
            child.conf.set(name, value)
    for name, value in settings.items():
        child.conf.set(name, value)
    return child


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may go without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="skyledger-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/skyledger/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow or small DataFrame to the shared directory, preserving its partitioning."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def stage(
    df: DataFrame, session: SparkSession | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Materialize a wide DataFrame as Parquet so that later reads benefit from column pruning.

    The table is deleted when the enclosing ``releasing_stages`` block exits or, without one, when the application ends.
    It is read back in ``session`` if given. The partition columns ``by`` come last and allow partition pruning.
    """
    spark = session or df.sparkSession
    path = new_scratch_path(spark, "stage")
    df.write.parquet(path, partitionBy=list(by) or None)
    files.delete_on_exit(spark, path)
    _staged_in_scope.get([]).append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def releasing_stages(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that ``stage`` created in the block. Write or collect results before exiting."""
    staged_paths: list[str] = []
    token = _staged_in_scope.set(staged_paths)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for path in staged_paths:
            files.delete(spark, path)


def estimate_task_count(df: DataFrame) -> int:
    """Estimate how many small tasks to split ``df`` into from its plan statistics, capped at the session's limit."""
    spark = df.sparkSession
    partition_counts = (
        int(spark.conf.get(setting) or 1) for setting in _PARTITION_SETTINGS
    )
    max_tasks = max(spark.sparkContext.defaultParallelism, *partition_counts)
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return min(max_tasks, max(_MIN_TASKS, estimated_bytes // _BYTES_PER_TASK))


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` before work that is compute-heavy relative to its input size.

    An explicit partition count stops adaptive query execution (AQE) from coalescing the partitions into a few
    long-running tasks. Windows and aggregations on the same keys, or a superset of them, reuse this shuffle.
    """
    return df.repartition(estimate_task_count(df), *keys)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if a checkpointed DataFrame has at most ``max_rows`` rows.

    Rows are counted because Spark only estimates its size. Larger inputs use a shuffle join, where AQE handles skew.
    """
    return df.hint("broadcast") if df.count() <= max_rows else df


def run_in_parallel(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
