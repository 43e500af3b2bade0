"""Window operators: latest version per key, first N per group, exact ranks in
very large groups, and a running balance with a floor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, version: str, count_as: str | None = None) -> DataFrame:
    """The row with the largest ``version`` per ``key``, with the number of distinct versions.

    One shuffle on ``key``; exact copies of a row collapse to one.
    """
    ordered = Window.partitionBy(key).orderBy(F.col(version).desc())
    out = df.withColumn("__rn", F.row_number().over(ordered))
    if count_as:
        whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        out = out.withColumn(count_as, F.size(F.collect_set(version).over(whole)).cast("int"))
    return out.where(F.col("__rn") == 1).drop("__rn")


def first_n_per_group(df: DataFrame, keys: list[str], order: list[Column], n: int,
                      rank_as: str | None = None) -> DataFrame:
    """The first ``n`` rows of each group in ``order``.

    Filtering directly on ``row_number`` lets Spark insert a partial
    ``WindowGroupLimit`` before the shuffle, so each task sends at most ``n``
    rows per group even when one group holds a large share of the data.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= n)
    if rank_as:
        return ranked.withColumnRenamed("__rn", rank_as)
    return ranked.drop("__rn")


def capped_selection(df: DataFrame, keys: list[str], order: list[Column], passes: Column,
                     scan: int, keep: int, rank_as: str | None = None) -> DataFrame:
    """Per group, look only at the first ``scan`` rows in ``order`` and keep the first ``keep`` that pass.

    A row beyond the first ``scan`` never qualifies, even if it passes and
    fewer than ``keep`` rows were kept. Both caps are partial top-N filters.
    """
    seen = first_n_per_group(df, keys, order, scan, rank_as="__scan_rank").where(passes)
    kept = first_n_per_group(seen, keys, [F.col("__scan_rank").asc()], keep)
    if rank_as:
        return kept.withColumnRenamed("__scan_rank", rank_as)
    return kept.drop("__scan_rank")


def rank_in_large_groups(df: DataFrame, group: str, coarse: Column, coarse_desc: bool,
                         fine: list[Column], rank_as: str) -> DataFrame:
    """Exact 1-based row numbers within ``group`` ordered by ``coarse`` then ``fine``.

    A plain ``row_number`` over ``group`` sorts a whole group in one task. Here the
    rows are first counted per (group, coarse value) - a small, pre-aggregated
    table - whose running sums give each coarse value's offset; rows are then
    numbered only within their (group, coarse value). ``coarse`` should have a
    bounded number of distinct values per group (such as a filtered star count).
    """
    keyed = df.withColumn("__coarse", coarse)
    counts = keyed.groupBy(group, "__coarse").agg(F.count(F.lit(1)).alias("__n"))
    order = F.col("__coarse").desc() if coarse_desc else F.col("__coarse").asc()
    before = (Window.partitionBy(group).orderBy(order)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(group, "__coarse",
                            F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    inner = Window.partitionBy(group, "__coarse").orderBy(*fine)
    ranked = (keyed.join(offsets, [group, "__coarse"])
              .withColumn(rank_as, (F.col("__offset") + F.row_number().over(inner)).cast("int")))
    return ranked.select(*df.columns, rank_as)


def floored_running_sum(df: DataFrame, keys: list[str], order: str, delta: str,
                        out: str = "balance", chunk: int = 1 << 16,
                        distinct_on_order: bool = False) -> DataFrame:
    """Running balance per key that starts at 0 and never drops below 0.

    With S the running sum of deltas, the floored balance equals
    ``S - min(0, min over the prefix of S)``: every time the plain sum would go
    negative the floor absorbs the shortfall, which is exactly the prefix
    minimum. Sums and minima compose, so the scan runs in two levels and no
    key has to fit in one task:

    * rows are cut into chunks of ``chunk`` consecutive ``order`` values; within
      a (key, chunk) the local running sum and its running minimum are windows;
    * a per-chunk table (one row per chunk) gives each chunk its offset (the
      sum of earlier chunks) and the smallest prefix sum reached before it;
    * a row's S is offset + local sum, and its prefix minimum is the smaller of
      the earlier chunks' minimum and offset + local running minimum.

    ``order`` must be an integral column; a key holding many rows spans many
    chunks, which spread across tasks. Chunks are ranges of ``order`` values,
    so ``chunk`` should cover many rows: the default suits positions that
    advance by small steps; pass a wider chunk for sparse positions. Rows with
    a NULL key or ``order`` are left out. With ``distinct_on_order``, rows
    repeating a (key, order) pair count once; the de-duplication reuses the
    chunk partitioning, so the rows are shuffled a single time.
    """
    part = keys + ["__chunk"]
    present = F.col(order).isNotNull()
    for k in keys:
        present = present & F.col(k).isNotNull()
    # Rows without a key or position belong to no sequence; filtering them here
    # also keeps both uses of the chunked rows identical, so Spark shuffles them once.
    # Integral division, and a non-nullable expression so no NULL check is inferred.
    chunk_of = F.coalesce(F.expr(f"`{order}` div {int(chunk)}"), F.lit(0).cast("long"))
    rows = df.where(present).withColumn("__chunk", chunk_of)
    if distinct_on_order:
        rows = rows.repartition(*part).dropDuplicates(part + [order])
    local = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding,
                                                                 Window.currentRow)
    rows = rows.withColumn("__s", F.sum(F.col(delta).cast("long")).over(local))
    rows = rows.withColumn("__m", F.min("__s").over(local))
    chunks = rows.groupBy(*part).agg(F.sum(F.col(delta).cast("long")).alias("__t"),
                                     F.min("__s").alias("__cm"))
    before = Window.partitionBy(*keys).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = (chunks.withColumn("__off", F.coalesce(F.sum("__t").over(before), F.lit(0).cast("long")))
              .withColumn("__prev", F.min(F.col("__off") + F.col("__cm")).over(before))
              .select(*part, "__off", "__prev"))
    joined = rows.join(chunks, part)
    total = F.col("__off") + F.col("__s")
    low = F.least(F.coalesce(F.col("__prev"), F.lit(0).cast("long")), F.col("__off") + F.col("__m"),
                  F.lit(0).cast("long"))
    return joined.select(*df.columns, (total - low).cast("long").alias(out))


def ordered_concat(df: DataFrame, keys: list[str], value: Column, order: list[Column], sep: str,
                   limit: int | None = None, out: str = "joined") -> DataFrame:
    """Per group, ``value`` texts in ``order`` joined with ``sep`` (only the first ``limit``).

    With a limit, rows beyond it are dropped by a partial top-N before they are
    collected, so a group's list never grows past ``limit`` items.
    """
    ranked = df.withColumn("__v", value).withColumn(
        "__pos", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    if limit is not None:
        ranked = ranked.where(F.col("__pos") <= limit)
    return (ranked.groupBy(*keys)
            .agg(F.sort_array(F.collect_list(F.struct("__pos", "__v"))).alias("__items"))
            .select(*keys, F.array_join(F.col("__items.__v"), sep).alias(out)))
