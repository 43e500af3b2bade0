"""Parquet tables that are updated bucket by bucket, so that a small change rewrites little.

A row's bucket follows from its own columns. A batch reads the buckets that its
changes fall in and writes their new content under ``v=<batch>/bucket=<b>``; all
other buckets stay where earlier batches wrote them. The newest complete version
of each bucket counts. Everything a batch writes follows from versions of
earlier batches and from the batch itself, so a batch that is run again after a
failure writes the same rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmill.sources import fs


def _listed(spark: SparkSession, path: str) -> dict[int, list[int]]:
    """The complete versions of each bucket, oldest first."""
    found: dict[int, list[int]] = {}
    for name in fs.child_dirs(spark, path):
        if name.startswith("v=") and fs.exists(spark, f"{path}/{name}/_SUCCESS"):
            for part in fs.child_dirs(spark, f"{path}/{name}"):
                found.setdefault(int(part.removeprefix("bucket=")), []).append(int(name[2:]))
    return {bucket: sorted(versions) for bucket, versions in found.items()}


def _read(spark: SparkSession, path: str, schema: str, versions: dict[int, int]) -> DataFrame:
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path}/v={v}/bucket={b}" for b, v in sorted(versions.items())])


def read_bucket_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All current rows of the table under ``path``."""
    return _read(spark, path, schema, {bucket: versions[-1] for bucket, versions in _listed(spark, path).items()})


class BucketTable:
    """The writing side of one table; one stream writes it at a time."""

    def __init__(self, path: str, schema: str, bucket: Column):
        self.path, self.schema, self.bucket = path, schema, bucket.cast("long")
        self._versions: dict[int, list[int]] | None = None
        self._mine: dict[int, set[int]] = {}  # what this object wrote: buckets still in use by version
        self._superseded: list[tuple[int, int, int]] = []  # (by which batch, version, bucket)

    def update(self, changes: DataFrame, batch: int, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
        """Replace the buckets that ``changes`` fall in by ``merge(their rows, changes)`` and return the new rows.

        ``changes`` is read twice. Only the numbers of its buckets come to the driver.
        """
        spark = changes.sparkSession
        if self._versions is None:
            self._versions = _listed(spark, self.path)
        self._remove_superseded(spark, batch)
        touched = [row[0] for row in changes.select(self.bucket.alias("b")).distinct().collect()]
        earlier = {b: [v for v in self._versions.get(b, []) if v < batch] for b in touched}
        current = _read(spark, self.path, self.schema, {b: v[-1] for b, v in earlier.items() if v})
        (merge(current, changes).withColumn("bucket", self.bucket).write.mode("overwrite").partitionBy("bucket")
         .parquet(f"{self.path}/v={batch}"))
        written = {int(name.removeprefix("bucket=")) for name in fs.child_dirs(spark, f"{self.path}/v={batch}")}
        self._mine[batch] = set(written)
        for bucket in written:
            self._superseded += [(batch, v, bucket) for v in earlier.get(bucket, []) if bucket in self._mine.get(v, ())]
            self._versions[bucket] = [*earlier.get(bucket, []), batch]
        return _read(spark, self.path, self.schema, dict.fromkeys(written, batch))

    def _remove_superseded(self, spark: SparkSession, batch: int) -> None:
        """Remove the bucket versions written here that an earlier batch replaced.

        A batch starts only after the one before it was committed, so no batch
        that could run again needs them.
        """
        for by, version, bucket in [s for s in self._superseded if s[0] < batch]:
            left = self._mine[version]
            left.discard(bucket)
            self._versions[bucket].remove(version)
            fs.delete_tree(spark, f"{self.path}/v={version}/bucket={bucket}" if left else f"{self.path}/v={version}")
        self._superseded = [s for s in self._superseded if s[0] >= batch]
