"""Filesystem access for paths of any scheme (local, HDFS, object stores)."""

from __future__ import annotations

from pyarrow import fs as pafs
from pyspark.sql import SparkSession

# Hadoop connector schemes and the pyarrow scheme that reaches the same store.
SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}


def filesystem(path: str):
    """The ``pyarrow`` filesystem for ``path`` and the path within it (no trailing slash)."""
    if "://" in path:
        scheme, rest = path.split("://", 1)
        uri = f"{SCHEME_ALIASES.get(scheme, scheme)}://{rest}"
    elif path.startswith("file:"):
        uri = path
    else:
        uri = f"file://{path}"
    found, root = pafs.FileSystem.from_uri(uri)
    return found, root.rstrip("/")


def _spark_files(spark: SparkSession, path: str):
    """The file system that Spark reads ``path`` with, and the path for it."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, by the file system that Spark reads it with.

    A missing path or a store that cannot be reached raises the store's error.
    """
    files, hadoop = _spark_files(spark, path)
    return files.getFileStatus(hadoop).isDirectory()


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in the store that Spark reads it from."""
    files, hadoop = _spark_files(spark, path)
    return files.exists(hadoop)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder. Only for folders that the caller wrote itself in this run."""
    files, hadoop = _spark_files(spark, path)
    files.delete(hadoop, True)
