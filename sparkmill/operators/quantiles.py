"""Exact and approximate order statistics that scale past one task's memory.

Spark's exact ``percentile``/``percentile_disc`` aggregates keep a map of every
distinct value of a group in one buffer. That is fine for small integer domains
(scores, whole-second durations) but not for a continuous column of billions of
rows. :func:`order_statistic` finds an exact rank in three small passes instead:

1. a quantile sketch (``percentile_approx``) brackets the target rank with a
   value band that holds about ``8 / accuracy`` of the rows;
2. rows below the band are counted, rows inside it are grouped by value, and a
   running count over the few distinct band values picks the exact one.

Only the band (a bounded, tiny share of the data) meets in one task, and only
one-row results come back to the driver. Returning the value as a literal
keeps later plans (imputation, filters) simple projections.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 100_000
# Largest band of rows that may meet in the single task that picks the exact value.
MAX_BAND_ROWS = 2_000_000


def lower_rank(p: float) -> Callable[[int], int]:
    """1-based rank ceil(p * n), at least 1: the lower quantile (lower median for p = 0.5)."""
    return lambda n: max(1, math.ceil(p * n))


def upper_median_rank(n: int) -> int:
    """1-based rank floor(n / 2) + 1: the upper median (``sorted[n // 2]``)."""
    return n // 2 + 1


def order_statistics(df: DataFrame, cols: list[str], p: float,
                     rank: Callable[[int], int] | None = None,
                     accuracy: int = DEFAULT_ACCURACY) -> dict:
    """Exact values at a rank near ``p * n`` of the non-NULL values of each column.

    ``rank`` maps a column's non-NULL count ``n`` to the wanted 1-based rank; it
    must lie within ``n / accuracy`` of ``p * n`` (true for the lower and upper
    median). A column without values maps to None. One query finds every
    column's sketch bracket and number of distinct values. Columns with few of
    them are settled by one count per value. For the others, one query counts
    the values below the brackets, and a small one per column picks the exact
    value inside its band. Only one-row results reach the driver.
    """
    rank = rank or lower_rank(p)
    margin = 4.0 / accuracy
    bounds = [max(0.0, p - margin), min(1.0, p + margin)]
    head = df.agg(*[F.count(F.col(c)).alias(f"n{i}") for i, c in enumerate(cols)],
                  *[F.percentile_approx(F.col(c), bounds, accuracy).alias(f"b{i}")
                    for i, c in enumerate(cols)],
                  *[F.approx_count_distinct(F.col(c)).alias(f"d{i}") for i, c in enumerate(cols)]).first()
    filled = [i for i in range(len(cols)) if head[f"n{i}"]]
    few = {cols[i]: rank(head[f"n{i}"]) for i in filled if head[f"d{i}"] <= MAX_BAND_ROWS}
    out = {c: None for c in cols} | _from_value_counts(df, few)
    live = [i for i in filled if cols[i] not in few]
    if not live:
        return out
    below = df.agg(*[F.count_if(F.col(cols[i]) < F.lit(head[f"b{i}"][0])).alias(f"c{i}")
                     for i in live]).first()
    running = Window.orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for i in live:
        lo, hi = head[f"b{i}"]
        k = rank(head[f"n{i}"])
        values = df.select(F.col(cols[i]).alias("v"))
        lo, hi, before = _narrow(values, lo, hi, below[f"c{i}"], k, accuracy)
        band = (values.where(F.col("v").between(F.lit(lo), F.lit(hi)))
                .groupBy("v").agg(F.count(F.lit(1)).alias("c"))
                .withColumn("cum", F.sum("c").over(running)))
        pick = band.where(F.lit(before) + F.col("cum") >= F.lit(k)).agg(F.min("v").alias("v")).first()
        if pick is None or pick["v"] is None:
            raise RuntimeError(f"rank {k} of {cols[i]} fell outside its sketch bracket [{lo}, {hi}]")
        out[cols[i]] = pick["v"]
    return out


def _from_value_counts(df: DataFrame, ranks: dict[str, int]) -> dict:
    """The value at each column's 1-based rank, from the number of rows per distinct value."""
    types, out = dict(df.dtypes), {}
    running = Window.partitionBy("col").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for kind in dict.fromkeys(types[c] for c in ranks):
        cols = [c for c in ranks if types[c] == kind]
        pairs = F.array(*[F.struct(F.lit(c).alias("col"), F.lit(ranks[c]).cast("long").alias("k"), F.col(c).alias("v"))
                          for c in cols])
        counts = (df.select(F.inline(pairs)).where(F.col("v").isNotNull())
                  .groupBy("col", "k", "v").agg(F.count(F.lit(1)).alias("c")))
        picks = (counts.withColumn("cum", F.sum("c").over(running)).where(F.col("cum") >= F.col("k"))
                 .groupBy("col").agg(F.min("v").alias("v")))
        out |= {r["col"]: r["v"] for r in picks.collect()}
    return out


def _narrow(values: DataFrame, lo, hi, below: int, k: int, accuracy: int, rounds: int = 3):
    """Shrink the bracket [lo, hi] around rank k until at most MAX_BAND_ROWS rows remain in it.

    Each round sketches only the band's rows, so the band shrinks by about
    ``accuracy / 8`` per round; a band of one repeated value cannot shrink and
    needs no more, as it groups into a single row.
    """
    for _ in range(rounds):
        in_band = values.where(F.col("v").between(F.lit(lo), F.lit(hi)))
        n_band = in_band.count()
        if n_band <= MAX_BAND_ROWS:
            break
        local = (k - below) / n_band
        margin = 4.0 / accuracy
        br = in_band.agg(F.percentile_approx(
            "v", [max(0.0, local - margin), min(1.0, local + margin)], accuracy).alias("b")).first()["b"]
        if (br[0], br[1]) == (lo, hi):
            break
        below += in_band.where(F.col("v") < F.lit(br[0])).count()
        lo, hi = br[0], br[1]
    return lo, hi, below


def order_statistic(df: DataFrame, col: str, p: float,
                    rank: Callable[[int], int] | None = None,
                    accuracy: int = DEFAULT_ACCURACY):
    """The exact value at a rank near ``p * n`` of one column (see :func:`order_statistics`)."""
    return order_statistics(df, [col], p, rank, accuracy)[col]


def approx_quantiles(df: DataFrame, col: str, probs: list[float], accuracy: int,
                     aliases: list[str]) -> DataFrame:
    """One row with the sketch quantiles of ``col`` (rank error at most n / accuracy)."""
    arr = F.percentile_approx(F.col(col), probs, accuracy)
    row = df.where(F.col(col).isNotNull()).agg(arr.alias("q"), F.count(F.lit(1)).alias("n"))
    return row.select("n", *[F.col("q")[i].alias(a) for i, a in enumerate(aliases)])
