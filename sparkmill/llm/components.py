"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmill.llm.stages import materialize


def _toward_smallest(links: DataFrame, include_smaller: bool) -> DataFrame:
    """Re-hang neighbours of each node on the smallest node of its neighbourhood.

    With ``include_smaller`` false, larger neighbours move (over both directions
    of every link); with it true, the node and its smaller neighbours move.
    """
    if include_smaller:
        around = links
    else:
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = around.groupBy("a").agg(F.min("b").alias("low"))
    moved = around.join(lowest, "a")
    if include_smaller:
        pairs = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            lowest.select("a", F.col("low").alias("b")))
    else:
        pairs = moved.where(F.col("b") > F.col("a")).select(
            F.col("b").alias("a"), F.least("low", "a").alias("b"))
    return pairs.where(F.col("a") > F.col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """One row ``(node, component)`` per node of ``links``; component is its smallest node.

    ``links`` has two long columns ``a`` and ``b``. Rows with a null end or with
    ``a = b`` are ignored; repeated and reversed links count once. No link gives
    an empty result. Every round halves the distance to the smallest node at
    least, stores its links in the shared checkpoint folder, and never gathers
    a component in one task.
    """
    current = materialize(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "components")
    fingerprint = None
    while True:
        current = materialize(_toward_smallest(_toward_smallest(current, False), True), "components")
        seen = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(seen) == fingerprint:
            break
        fingerprint = tuple(seen)
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
