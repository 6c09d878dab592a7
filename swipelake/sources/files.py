"""Lightweight metadata operations on any file system that Spark can read.

This module never reads or writes table data. It only deletes temporary folders that it has named
and created itself.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession


def new_run_id() -> str:
    """Generate a unique, time-sortable run ID for use as a folder name."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def full_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, with the scheme and host that Spark resolves."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly under ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file. Raise if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def publish_text(spark: SparkSession, folder: str, name: str, text: str) -> bool:
    """Atomically create ``folder`` with one text file. Return False if another writer won the race.

    On HDFS and POSIX file systems, a rename never overwrites a non-empty folder, so exactly one
    of several concurrent writers reads back its own text.
    """
    temp_folder = f"{folder.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    write_text(spark, f"{temp_folder}/{name}", text)
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        fs.rename(_hadoop_path(spark, temp_folder), hadoop_path)
    return read_text(spark, f"{folder}/{name}") == text


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Move a file or folder. Raise if the destination already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, destination)
    fs.mkdirs(hadoop_path.getParent())
    if fs.exists(hadoop_path) or not fs.rename(
        _hadoop_path(spark, source), hadoop_path
    ):
        raise OSError(f"Could not move {source} to {destination}.")


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new temporary folder under ``parent`` and delete it on exit."""
    folder = _create_folder(spark, parent)
    try:
        yield folder
    finally:
        fs, hadoop_path = _get_filesystem_and_path(spark, folder)
        fs.delete(hadoop_path, True)


def check_writable(spark: SparkSession, folder: str) -> None:
    """Raise if ``folder`` is not writable."""
    with temporary_folder(spark, folder):
        pass


def create_app_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a folder under ``parent`` that is deleted at application shutdown."""
    folder = _create_folder(spark, parent)
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.deleteOnExit(hadoop_path)
    return folder


def _create_folder(spark: SparkSession, parent: str) -> str:
    folder = f"{parent}/{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"Could not make a folder in {parent}.")
    return folder


def _hadoop_path(spark: SparkSession, path: str):
    # Looking up the fully qualified class name takes one JVM call instead of one per package.
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _hadoop_path(spark, path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
