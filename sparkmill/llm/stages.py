"""Storing intermediate tables where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sparkmill.session import scratch_path
from sparkmill.sources import fs

# With this setting Spark removes a query's shuffle files when the query ends, not at some later garbage collection.
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Folders written here and not yet discarded.
_written: set[str] = set()


def materialize(df: DataFrame, purpose: str, options: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and return a reader of the copy.

    The stored table cuts the lineage: losing an executor later costs a read of
    some files, not a second run of the steps that made them. So the shuffle
    files of those steps go at once, and those of many steps never lie side by side.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    usual = spark.conf.get(CLEAN_SHUFFLES, "false")
    spark.conf.set(CLEAN_SHUFFLES, "true")
    try:
        df.write.options(**(options or {})).parquet(path)
    finally:
        spark.conf.set(CLEAN_SHUFFLES, usual)
    _written.add(path)
    return spark.read.schema(df.schema).parquet(path)


def discard(*tables: DataFrame) -> None:
    """Remove tables that ``materialize`` stored, once all that was made from them is stored too."""
    for table in tables:
        files = table.inputFiles()
        folder = next((path for path in _written if files and path.removeprefix("file:").lstrip("/") in files[0]), None)
        if folder:
            fs.delete_tree(table.sparkSession, folder)
            _written.remove(folder)
