"""Path utilities built on the Hadoop FileSystem API, for any file system Spark can read."""

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths in ``folder`` that match a glob pattern. A missing folder has no matches."""
    escaped_folder = re.sub(r"([\\*?\[\]{}])", r"\\\1", folder)
    fs, path = _resolve_hadoop_path(spark, f"{escaped_folder}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(path) or ()]


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether a path exists and is not a directory."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.isFile(path)


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the total size in bytes of all files under an existing path."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.getContentSummary(path).getLength()


def count_files(spark: SparkSession, folder: str) -> int:
    """Count the files under an existing directory, excluding its ``_SUCCESS`` marker."""
    fs, path = _resolve_hadoop_path(spark, folder)
    num_markers = len(glob_paths(spark, folder, "_SUCCESS"))
    return fs.getContentSummary(path).getFileCount() - num_markers


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file within one file system. The target must not already exist."""
    (fs, source_path), (_, target_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot rename {source} to {target}")


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
