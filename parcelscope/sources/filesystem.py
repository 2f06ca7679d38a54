"""Helpers for any Hadoop-compatible file system available to Spark. None of them delete files."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, location: str) -> bool:
    """Check whether a file or folder exists at `location`."""
    filesystem, path = _resolve(spark, location)
    return filesystem.exists(path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, or an empty list if it does not exist."""
    filesystem, path = _resolve(spark, folder)
    if not filesystem.exists(path):
        return []
    return sorted(entry.getPath().getName() for entry in filesystem.listStatus(path))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, path = _resolve(spark, folder)
    filesystem.mkdirs(path)


def write_new_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    filesystem, path = _resolve(spark, location)
    stream = filesystem.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_file(spark: SparkSession, location: str) -> bytes:
    """Read a small file into memory."""
    filesystem, path = _resolve(spark, location)
    stream = filesystem.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of `location`, so it resolves the same way on every node."""
    filesystem, path = _resolve(spark, location)
    return filesystem.makeQualified(path).toString()


def default_work_folder(spark: SparkSession) -> str:
    """Return the Hadoop temp directory on the session's default file system."""
    return qualify_path(spark, spark._jsc.hadoopConfiguration().get("hadoop.tmp.dir"))


def _resolve(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
