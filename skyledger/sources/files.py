"""Hadoop FileSystem helpers for operations that DataFrame readers and writers don't provide."""

from collections.abc import Sequence
from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark's readers and writers resolve it."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the existing paths that match a glob pattern, in sorted order."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at this exact path, without a directory listing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file. The write is not atomic, so readers may see partial content."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
    (fs, hadoop_path), (_, temp_path) = _get_filesystem_and_path(
        spark, path
    ), _get_filesystem_and_path(spark, f"{path}.draft")
    write_text(spark, f"{path}.draft", text)
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def try_read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, or return an empty string if it is missing or unreadable (e.g. during a write)."""
    try:
        return read_text(spark, path) if exists(spark, path) else ""
    except Py4JJavaError:
        return ""


def can_concatenate(spark: SparkSession, path: str) -> bool:
    """Return whether the file system at ``path`` can concatenate files natively, as HDFS does without moving blocks."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.hasPathCapability(hadoop_path, "fs.capability.paths.concat")


def concatenate(spark: SparkSession, path: str, parts: Sequence[str]) -> None:
    """Concatenate ``parts``, created by this run in the same directory, into a new file. This may delete the parts."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    non_empty_parts = [
        part
        for _, part in (_get_filesystem_and_path(spark, part) for part in parts)
        if fs.getFileStatus(part).getLen()
    ]
    source_paths = spark.sparkContext._gateway.new_array(
        spark._jvm.org.apache.hadoop.fs.Path, len(non_empty_parts)
    )
    for i, part in enumerate(non_empty_parts):
        source_paths[i] = part
    fs.create(hadoop_path, False).close()
    fs.concat(hadoop_path, source_paths)


def delete(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory created by this run."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)


def delete_on_exit(spark: SparkSession, path: str) -> None:
    """Mark a scratch directory created by this run for deletion when the application exits."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)
