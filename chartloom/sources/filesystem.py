"""File operations that Spark's readers and writers do not provide.

They use Hadoop's ``FileSystem`` API, so they work on any storage system the cluster can read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme, as it appears in file listings."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the entries directly under ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file, such as a manifest or model weights, into memory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file atomically. Raise ``FileExistsError`` rather than overwrite an existing file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not publish {path}")


def make_session_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder under ``parent`` that is deleted when the application exits."""
    path = f"{parent}/scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def passing_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named temporary folder under ``parent`` that is deleted when the context exits."""
    path = f"{parent}/passing-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)
