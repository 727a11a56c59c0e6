"""Hadoop FileSystem helpers for small files such as markers and run records."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, with its scheme, so all nodes resolve it identically."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString().rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def sizes(spark: SparkSession, path: str) -> Iterator[int]:
    """Yield the size in bytes of each file at or below ``path``. Files are listed lazily."""
    file_system, hadoop_path = _locate(spark, path)
    listing = file_system.listFiles(hadoop_path, True)
    while listing.hasNext():
        yield listing.next().getLen()


def glob_paths(
    spark: SparkSession, pattern: str, descending: bool = False
) -> Iterator[str]:
    """Return the sorted paths matching a glob pattern, fetching each lazily from the JVM."""
    file_system, hadoop_path = _locate(spark, pattern)
    statuses = file_system.globStatus(hadoop_path) or ()
    return (
        item.getPath().toString()
        for item in (reversed(statuses) if descending else statuses)
    )


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file by writing a temporary file and renaming it."""
    file_system, target_path = _locate(spark, path)
    temp_path = target_path.suffix(".draft")
    stream = file_system.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not file_system.rename(temp_path, target_path):
        raise OSError(f"could not create {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file as a string."""
    file_system, hadoop_path = _locate(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
