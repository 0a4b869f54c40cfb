"""File system helpers built on the Hadoop FileSystem API, so any location Spark can read works."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def join_path(folder: str, *names: str) -> str:
    """Join the components of a local path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def qualify_path(spark: SparkSession, location: str) -> str:
    """Resolve a location against the default file system to an absolute, unencoded URI."""
    filesystem, path = hadoop_path(spark, location)
    return filesystem.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    filesystem, path = hadoop_path(spark, location)
    return filesystem.exists(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    filesystem, path = hadoop_path(spark, folder)
    if not filesystem.exists(path):
        return []
    return [status.getPath().getName() for status in filesystem.listStatus(path)]


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or the total size of all files under a folder."""
    filesystem, path = hadoop_path(spark, location)
    return filesystem.getContentSummary(path).getLength()


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder under `parent` that is deleted when the application exits."""
    folder = join_path(parent, f"{prefix}-{uuid.uuid4().hex}")
    filesystem, path = hadoop_path(spark, folder)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    return folder


def hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
