"""Profiling: shape, per-column description, summary statistics, histograms,
box-plot figures and correlation. Each is one or two aggregation passes with
map-side partial aggregation; nothing input-sized reaches the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmill.operators.quantiles import lower_rank, order_statistic

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
           T.DecimalType)


def table_overview(df: DataFrame) -> DataFrame:
    """One row per column: position, name, SQL type, nullability, row and column counts."""
    spark = df.sparkSession
    fields = [(i + 1, f.name, f.dataType.simpleString(), f.nullable)
              for i, f in enumerate(df.schema.fields)]
    cols = spark.createDataFrame(
        fields, "column_pos int, column_name string, data_type string, nullable boolean")
    counts = df.agg(F.count(F.lit(1)).alias("row_count"))
    return (cols.crossJoin(F.broadcast(counts))
            .withColumn("column_count", F.lit(len(fields)).cast("int"))
            .select("column_pos", "column_name", "data_type", "nullable", "row_count",
                    "column_count"))


def describe_columns(df: DataFrame) -> DataFrame:
    """Non-null count, mean, sample stddev, min and max of every column, in one pass.

    Numeric columns fill the numeric fields; string columns fill ``min_text`` and
    ``max_text`` (code-point order). Other types get counts only.
    """
    null_d = F.lit(None).cast("double")
    null_s = F.lit(None).cast("string")
    items = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, NUMERIC):
            items.append(F.struct(F.lit(f.name).alias("column_name"),
                                  F.count(c).alias("non_null"),
                                  F.avg(c).cast("double").alias("mean"),
                                  F.stddev_samp(c).cast("double").alias("stddev"),
                                  F.min(c).cast("double").alias("min_num"),
                                  F.max(c).cast("double").alias("max_num"),
                                  null_s.alias("min_text"), null_s.alias("max_text")))
        elif isinstance(f.dataType, T.StringType):
            items.append(F.struct(F.lit(f.name).alias("column_name"),
                                  F.count(c).alias("non_null"),
                                  null_d.alias("mean"), null_d.alias("stddev"),
                                  null_d.alias("min_num"), null_d.alias("max_num"),
                                  F.min(c).alias("min_text"), F.max(c).alias("max_text")))
        else:
            items.append(F.struct(F.lit(f.name).alias("column_name"),
                                  F.count(c).alias("non_null"),
                                  null_d.alias("mean"), null_d.alias("stddev"),
                                  null_d.alias("min_num"), null_d.alias("max_num"),
                                  null_s.alias("min_text"), null_s.alias("max_text")))
    return df.agg(F.array(*items).alias("d")).select(F.inline("d"))


def summary_stats(df: DataFrame, col: str) -> DataFrame:
    """Min, Max, Mean, exact lower Median, sample Variance and StdDev of ``col``."""
    median = order_statistic(df, col, 0.5, lower_rank(0.5))
    moments = df.agg(F.min(col).cast("double").alias("Min"),
                     F.max(col).cast("double").alias("Max"),
                     F.avg(col).cast("double").alias("Mean"),
                     F.var_samp(col).cast("double").alias("Variance"),
                     F.stddev_samp(col).cast("double").alias("StdDev"))
    return moments.select("Min", "Max", "Mean", F.lit(median).cast("double").alias("Median"),
                          "Variance", "StdDev")


def _edge(i, lo, hi, w, last):
    return F.when(i == F.lit(last), hi).otherwise(lo + (i + F.lit(1)).cast("double") * w)


def histogram_upper_edges(df: DataFrame, col: str, bins: int = 30,
                          label: str | None = None) -> DataFrame:
    """Equal-width, right-closed histogram keyed by each bin's upper edge.

    Edges are ``lo + (i + 1) * w`` in double arithmetic and the last edge is the
    maximum itself. A value falls in the first bin whose edge is >= it, decided
    against the edges as computed (so rounding never moves a value). Empty bins
    are omitted; there are no rows unless max > min. The edge label is the edge
    truncated toward zero.
    """
    label = label or f"{col}_Bin_Upper"
    values = df.select(F.col(col).cast("double").alias("x")).where(F.col("x").isNotNull())
    stats = values.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    stats = stats.withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    last = bins - 1
    lo, hi, w = F.col("lo"), F.col("hi"), F.col("w")
    guess = F.least(F.lit(last), F.greatest(F.lit(0), (F.ceil((F.col("x") - lo) / w) - 1).cast("int")))
    binned = (values.crossJoin(F.broadcast(stats.where(F.col("hi") > F.col("lo"))))
              .withColumn("g", guess))
    up = F.when((F.col("g") < last) & (_edge(F.col("g"), lo, hi, w, last) < F.col("x")),
                F.col("g") + 1).otherwise(F.col("g"))
    binned = binned.withColumn("g", up)
    down = F.when((F.col("g") > 0) & (_edge(F.col("g") - 1, lo, hi, w, last) >= F.col("x")),
                  F.col("g") - 1).otherwise(F.col("g"))
    binned = binned.withColumn("bin", down)
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("Count"),
                                       F.first("lo").alias("lo"), F.first("hi").alias("hi"),
                                       F.first("w").alias("w"))
    return (counts
            .select(F.col("bin"),
                    _edge(F.col("bin"), lo, hi, w, last).cast("long").alias(label),
                    F.col("Count"))
            .orderBy("bin")
            .select(label, "Count"))


def histogram_dense(df: DataFrame, col: str, bins: int = 20, count_name: str = "count") -> DataFrame:
    """Equal-width histogram with left-closed bins (the last also closed), empty bins kept.

    A constant column spans value - 0.5 to value + 0.5. Integral columns are
    binned with integer arithmetic, so bin membership is exact.
    """
    dtype = dict(df.dtypes)[col]
    integral = dtype in ("tinyint", "smallint", "int", "bigint")
    values = df.select(F.col(col).alias("x")).where(F.col("x").isNotNull())
    stats = values.agg(F.min("x").alias("mn"), F.max("x").alias("mx"))
    stats = stats.select(
        "mn", "mx",
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn").cast("double")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx").cast("double")).alias("hi"))
    if integral:
        exact = F.expr(f"CAST(({bins} * (x - mn)) div (mx - mn) AS INT)")
    else:
        exact = F.floor(F.lit(bins) * (F.col("x") - F.col("lo")) / (F.col("hi") - F.col("lo"))).cast("int")
    binned = values.crossJoin(F.broadcast(stats)).select(
        F.when(F.col("mn") == F.col("mx"), F.lit(bins // 2))
        .when(F.col("x") == F.col("mx"), F.lit(bins - 1))
        .otherwise(exact).alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias(count_name))
    span = F.col("hi") - F.col("lo")
    frame = (stats.where(F.col("mn").isNotNull())
             .select("lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
             .select(F.col("bin").cast("int").alias("bin"),
                     (F.col("lo") + F.col("bin") * span / F.lit(float(bins))).alias("lower"),
                     (F.col("lo") + (F.col("bin") + 1) * span / F.lit(float(bins))).alias("upper")))
    return (frame.join(F.broadcast(counts), "bin", "left")
            .select("bin", "lower", "upper",
                    F.coalesce(F.col(count_name), F.lit(0).cast("long")).alias(count_name))
            .orderBy("bin"))


def box_stats(df: DataFrame, col: str, whis: float = 1.5) -> DataFrame:
    """Interpolated quartiles, 1.5-IQR whiskers and the outlier count of ``col``.

    Quartiles use linear interpolation between order statistics (h = p (n - 1)).
    Spark's exact ``percentile`` keeps one counter per distinct value, which
    suits bounded domains such as counts and scores.
    """
    values = df.select(F.col(col).alias("x")).where(F.col("x").isNotNull())
    q = values.agg(F.count(F.lit(1)).alias("n"),
                   F.percentile(F.col("x"), [0.25, 0.5, 0.75]).alias("q"))
    q = q.select("n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                 F.col("q")[2].alias("q3"))
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    q = (q.withColumn("lo_fence", F.col("q1") - F.lit(whis) * F.col("iqr"))
         .withColumn("hi_fence", F.col("q3") + F.lit(whis) * F.col("iqr")))
    dtype = dict(df.dtypes)[col]
    tails = (values.crossJoin(F.broadcast(q))
             .agg(F.min(F.when(F.col("x") >= F.col("lo_fence"), F.col("x"))).alias("whisker_low"),
                  F.max(F.when(F.col("x") <= F.col("hi_fence"), F.col("x"))).alias("whisker_high"),
                  F.count_if((F.col("x") < F.col("lo_fence")) | (F.col("x") > F.col("hi_fence")))
                  .alias("outliers")))
    return (q.crossJoin(tails)
            .select("n", "q1", "median", "q3", "iqr",
                    F.col("whisker_low").cast(dtype).alias("whisker_low"),
                    F.col("whisker_high").cast(dtype).alias("whisker_high"),
                    F.coalesce(F.col("outliers"), F.lit(0).cast("long")).alias("outliers")))


def pearson_corr(df: DataFrame, x: str, y: str, nulls: str = "zero") -> DataFrame:
    """Pearson r of two columns, one row with ``n`` and ``correlation``.

    ``nulls='zero'`` counts a NULL as 0 (keeps the row); ``'skip'`` drops the pair.
    The result is NULL for fewer than two rows or a constant column.
    """
    if nulls == "zero":
        pairs = df.select(F.coalesce(F.col(x).cast("double"), F.lit(0.0)).alias("x"),
                          F.coalesce(F.col(y).cast("double"), F.lit(0.0)).alias("y"))
    elif nulls == "skip":
        pairs = (df.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
                 .where(F.col("x").isNotNull() & F.col("y").isNotNull()))
    else:
        raise ValueError("nulls must be 'zero' or 'skip'")
    agg = pairs.agg(F.count(F.lit(1)).alias("n"), F.covar_samp("x", "y").alias("c"),
                    F.var_samp("x").alias("vx"), F.var_samp("y").alias("vy"))
    r = F.col("c") / F.sqrt(F.col("vx") * F.col("vy"))
    r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))
    ok = (F.col("n") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0)
    return agg.select("n", F.when(ok, r).alias("correlation"))


def head_rows(df: DataFrame, n: int, order: list, number_as: str = "row_no") -> DataFrame:
    """The first ``n`` rows in ``order``, numbered from 1 (a global top-k)."""
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias(number_as), *df.columns)


def group_counts(df: DataFrame, keys: list[str], expected: DataFrame, count_as: str = "count",
                 total_label: str = "ALL") -> DataFrame:
    """Rows per group for every expected key (0 when none), then one total row.

    ``expected`` lists the groups to report, so groups without rows still
    appear; rows of ``df`` outside them are not counted. The total row carries
    ``total_label`` in every key column.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_as))
    per = (expected.select(*keys).join(counts, keys, "left")
           .select(*keys, F.coalesce(F.col(count_as), F.lit(0).cast("long")).alias(count_as)))
    # Every group counts once for itself and once for the total, in one pass over the input.
    total = F.struct(F.lit(True).alias("__total"), *[F.lit(total_label).alias(k) for k in keys])
    rows = per.select(F.explode(F.array(F.struct(F.lit(False).alias("__total"), *keys), total)).alias("g"), count_as)
    none = df.sparkSession.range(1).select(total.alias("g"), F.lit(0).cast("long").alias(count_as))
    return (rows.unionByName(none).groupBy("g").agg(F.sum(count_as).alias(count_as))
            .select(*[F.col(f"g.{k}").alias(k) for k in keys], count_as))
