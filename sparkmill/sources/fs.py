"""Metadata-only file system helpers (Hadoop FileSystem API through the session).

They list and remove folders; file contents are always read and written by Spark.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders and files in ``path``, without hidden ones, in order."""
    p, fs = _fs(spark, path)
    return sorted(n for n in (s.getPath().getName() for s in fs.listStatus(p)) if n[0] not in "._")


def delete_tree(spark: SparkSession, path: str) -> None:
    p, fs = _fs(spark, path)
    fs.delete(p, True)


def is_dir(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """(folder to watch, file-name filter) for a streamed table.

    A dataset folder is watched as it is; a single file is watched through its
    parent folder with a filter on its name, as file streams watch folders.
    """
    if is_dir(spark, path):
        return path, None
    parent, _, name = path.rstrip("/").rpartition("/")
    return parent, name
