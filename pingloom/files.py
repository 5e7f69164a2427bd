"""Path and file utilities for any file system that Spark can read."""

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Spark's file committer writes this marker last, after every task has finished.
SUCCESS_MARKER = "_SUCCESS"


def join(base_path: str, *parts: str) -> str:
    """Append path segments to a path or URI."""
    return "/".join([str(base_path).rstrip("/"), *parts])


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted full paths that match a glob pattern."""
    file_system, path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def exists(spark: SparkSession, pattern: str) -> bool:
    """Check whether a path exists or a glob pattern has any matches."""
    file_system, path = resolve_hadoop_path(spark, pattern)
    return bool(file_system.globStatus(path))


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path or pattern, using Spark's default file system if none is specified."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def is_write_complete(spark: SparkSession, directory: str) -> bool:
    """Check whether the directory contains the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, join(directory, SUCCESS_MARKER))


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Move a file or directory within the same file system."""
    file_system, source_path = resolve_hadoop_path(spark, source)
    _, destination_path = resolve_hadoop_path(spark, destination)
    file_system.mkdirs(destination_path.getParent())
    if file_system.exists(destination_path) or not file_system.rename(
        source_path, destination_path
    ):
        raise OSError(f"Cannot move {source} to {destination}")


def write_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file."""
    file_system, path = resolve_hadoop_path(spark, location)
    with closing(file_system.create(path)) as stream:
        stream.write(text.encode())


def read_text_file(spark: SparkSession, location: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    file_system, path = resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        return None
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
