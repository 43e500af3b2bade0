"""Running totals over groups too large for one task, and what follows from them:
how many intervals overlap, and where a sequence is cut best."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(df: DataFrame, keys: list[str], piece: str, order: list[str],
                   totals: dict[str, Column]) -> DataFrame:
    """Add running sums per key, up to and including each row, in the order of ``piece`` then ``order``.

    A key's rows are summed in pieces, such as the days of a history, and each
    piece starts from the sum of those before it. Only a piece has to fit in one
    task, and one row per piece is all that meets per key. The order of rows equal
    in ``order`` is open, so within a piece they should not occur or be alike.
    """
    part = [*keys, piece]
    local = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = df.select("*", *[F.sum(c).over(local).alias(name) for name, c in totals.items()],
                     F.lead(F.lit(True)).over(Window.partitionBy(*part).orderBy(*order)).alias("__more"))
    # The last row of a piece holds the piece's sums. Both uses of the rows share one shuffle.
    before = Window.partitionBy(*keys).orderBy(piece).rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.where(F.col("__more").isNull()).select(
        *part, *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"__{name}") for name in totals])
    return rows.join(starts, part).select(
        *df.columns, *[(F.col(name) + F.col(f"__{name}")).alias(name) for name in totals])


def overlaps(intervals: DataFrame, key: str, start: str, end: str, slice_by: str = "hour") -> DataFrame:
    """Per ``key``, how many intervals overlap at most and for how long there is any.

    An interval runs from ``start`` up to, but not including, ``end`` and must
    not be empty. Every interval is a step up at its start and a step down at
    its end; the running sum of the steps is the number of open intervals. The
    sum runs in time slices (``slice_by``, a unit of ``date_trunc``) that take
    over the intervals still open. Only intervals are shuffled, once for each
    slice they start or end in, and become steps where their slice is summed.
    Returns ``intervals``, ``peak``, ``peak_at`` (the earliest moment with that
    many), ``busy_seconds`` and ``total_seconds`` (of all intervals).
    """
    slices = F.array_distinct(F.array(F.date_trunc(slice_by, start), F.date_trunc(slice_by, end)))
    sliced = intervals.select(key, start, end, F.explode(slices).alias("slice")).repartition(key, "slice")
    step = F.explode(F.array(F.struct(F.col(start).alias("at"), F.lit(1).alias("change")),
                             F.struct(F.col(end).alias("at"), F.lit(-1).alias("change"))))
    micros = F.unix_micros(end) - F.unix_micros(start)
    steps = (sliced.select(key, "slice", micros.alias("micros"), step.alias("s"))
             .where(F.date_trunc(slice_by, "s.at") == F.col("slice")).select(key, "slice", "micros", "s.*"))
    # At one moment steps down come first, so the sum never exceeds what is open before or after that moment.
    open_at = running_totals(steps, [key], "slice", ["at", "change"], {"open": F.col("change")})
    # Busy time is what lies between each first opening and the next moment with none left.
    was_open, is_open, starts = F.col("open") - F.col("change") > 0, F.col("open") > 0, F.col("change") > 0
    moment = F.unix_micros("at").cast("decimal(20,0)")
    edge = F.when(was_open & ~is_open, moment).when(~was_open & is_open, -moment)
    return open_at.groupBy(key).agg(
        F.count_if(starts).alias("intervals"),
        F.max(F.struct("open", (-F.unix_micros("at")).alias("earliest"))).alias("top"),
        (F.coalesce(F.sum(edge), F.lit(0)).cast("double") / 1e6).alias("busy_seconds"),
        (F.sum(F.when(starts, F.col("micros"))) / 1e6).alias("total_seconds")).select(
        key, "intervals", F.col("top.open").alias("peak"), F.timestamp_micros(-F.col("top.earliest")).alias("peak_at"),
        "busy_seconds", "total_seconds")


def best_cut(df: DataFrame, key: str, at: str, tie: str, value: str, least: int = 10, slice_by: str = "day") -> DataFrame:
    """Cut each key's sequence once so that both parts deviate least from their own means.

    The sequence is ordered by ``at``, then ``tie``. Both parts hold ``least``
    rows or more. With all values taken from their overall mean, a cut explains
    the share ``sum_before**2 * n / (n_before * n_after)`` of the squared
    deviations, so running sums of rows and values are all that is needed. Cuts
    equal to nine decimals tie and the earliest wins. Keys with fewer than twice
    ``least`` rows, or whose values are all equal, have no row. Returns ``n``,
    ``n_before``, ``changed_at`` (``at`` of the later part's first row),
    ``mean_before``, ``mean_after`` and ``explained`` (0 to 1).
    """
    rows = df.select(key, at, tie, value).where(F.col(value).isNotNull() & F.col(at).isNotNull())
    whole = (rows.groupBy(key).agg(
        F.count("*").alias("n"), F.avg(value).alias("mean"), F.var_pop(value).alias("variance"),
        F.min(value).alias("low"), F.max(value).alias("high"))
        .where((F.col("n") >= 2 * least) & (F.col("low") < F.col("high"))).drop("low", "high"))
    centred = rows.join(whole, key).withColumn("off", F.col(value) - F.col("mean")).withColumn(
        "slice", F.date_trunc(slice_by, at))
    summed = running_totals(centred, [key], "slice", [at, tie], {"place": F.lit(1), "sum": F.col("off")})
    n, before, lead = F.col("n"), F.col("place") - 1, F.col("sum") - F.col("off")
    cuts = (summed.where((before >= least) & (n - before >= least))
            .select(key, "n", "mean", at, before.alias("n_before"), lead.alias("lead"),
                    (lead * lead / (before * (n - before)) / F.col("variance")).alias("explained")))
    best = F.max(F.struct(F.round("explained", 9).alias("rounded"), (-F.col("n_before")).alias("earliest"),
                          "n", "n_before", F.col(at).alias("changed_at"), "mean", "lead", "explained"))
    return cuts.groupBy(key).agg(best.alias("c")).select(
        key, "c.n", "c.n_before", "c.changed_at",
        (F.col("c.mean") + F.col("c.lead") / F.col("c.n_before")).alias("mean_before"),
        (F.col("c.mean") - F.col("c.lead") / (F.col("c.n") - F.col("c.n_before"))).alias("mean_after"), "c.explained")
