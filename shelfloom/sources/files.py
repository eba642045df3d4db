"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _matches(spark: SparkSession, pattern: str) -> Sequence[JavaObject]:
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return file_system.globStatus(hadoop_path) or ()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the existing paths that match a path or glob pattern."""
    return [status.getPath().toString() for status in _matches(spark, pattern)]


def require_inputs(spark: SparkSession, *patterns: str) -> None:
    """Raise ``FileNotFoundError`` listing every path or pattern that has no matches."""
    missing = [pattern for pattern in patterns if not _matches(spark, pattern)]
    if missing:
        raise FileNotFoundError(f"input not found: {', '.join(missing)}")


def contains_only_matching_entries(
    spark: SparkSession, path: str, pattern: str
) -> bool:
    """Return whether ``path`` is missing or is a directory whose entries all match ``pattern``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return True
    return len(file_system.listStatus(hadoop_path)) == len(
        _matches(spark, f"{path}/{pattern}")
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory in bytes."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
