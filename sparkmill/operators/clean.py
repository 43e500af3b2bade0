"""Cleaning: placeholder imputation and row filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmill.operators.quantiles import lower_rank, order_statistics


def column_lower_medians(df: DataFrame, cols: list[str]) -> dict:
    """Exact lower median of each column, over all non-NULL values (placeholders included)."""
    return order_statistics(df, cols, 0.5, lower_rank(0.5))


def impute_sentinel_median(df: DataFrame, cols: list[str], sentinel=0,
                           medians: dict | None = None) -> DataFrame:
    """Replace ``sentinel`` in ``cols`` with each column's lower median.

    Medians come from the whole input (sentinels included) unless given. They
    enter the plan as literals, so the result is a plain projection that
    Catalyst can push filters through. NULL stays NULL.
    """
    medians = medians if medians is not None else column_lower_medians(df, cols)
    types = dict(df.dtypes)
    exprs = []
    for name in df.columns:
        if name in cols:
            exprs.append(F.when(F.col(name) == F.lit(sentinel),
                                F.lit(medians[name]).cast(types[name]))
                         .otherwise(F.col(name)).alias(name))
        else:
            exprs.append(F.col(name))
    return df.select(*exprs)


def drop_sentinel_rows(df: DataFrame, cols: list[str], sentinel=0) -> DataFrame:
    """Keep rows whose ``cols`` are all non-NULL and different from ``sentinel``."""
    return df.where(keep_condition(cols, sentinel))


def keep_condition(cols: list[str], sentinel=0):
    """The row filter of :func:`drop_sentinel_rows` as a Column."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & (F.col(c) != F.lit(sentinel))
    return cond


def rows_removed(df: DataFrame, keep) -> DataFrame:
    """One row: rows before a filter, rows it keeps and the difference, in one pass."""
    return (df.agg(F.count(F.lit(1)).alias("rows_before"),
                   F.count_if(keep).alias("rows_after"))
            .select("rows_before", "rows_after",
                    (F.col("rows_before") - F.col("rows_after")).alias("rows_removed")))
