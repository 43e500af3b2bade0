"""Scalar Column expressions shared by the CI jobs. All are native Spark
expressions, so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def listing_order() -> list[Column]:
    """Order of runs as the hosting service lists them: newest first, then higher id."""
    return [F.col("created_at").desc(), F.col("run_id").desc()]


def duration_seconds(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in seconds with fractions; negative when end precedes start."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return (F.unix_micros(end) - F.unix_micros(start)).cast("double") / F.lit(1_000_000.0)


def round1(c: Column) -> Column:
    """Round half to even to one decimal."""
    return F.bround(c, 1)


def one_decimal_text(c: Column) -> Column:
    """A value rounded half to even to one decimal, written with one decimal digit."""
    return F.format_string("%.1f", F.bround(c, 1))


def datetime_text(c: str | Column) -> Column:
    return F.date_format(F.col(c) if isinstance(c, str) else c, "yyyy-MM-dd HH:mm:ss")


def date_text(c: str | Column) -> Column:
    return F.date_format(F.col(c) if isinstance(c, str) else c, "yyyy-MM-dd")


def truncate_text(c: str | Column, n: int) -> Column:
    """First ``n`` characters; NULL becomes the empty string."""
    c = F.col(c) if isinstance(c, str) else c
    return F.substring(F.coalesce(c, F.lit("")), 1, n)


def yes_no(c: Column, yes: str = "Yes", no: str = "No") -> Column:
    return F.when(c, F.lit(yes)).otherwise(F.lit(no))


def is_yaml_name(c: str | Column) -> Column:
    """File names ending in '.yml' or '.yaml' (case-sensitive)."""
    c = F.col(c) if isinstance(c, str) else c
    return c.endswith(".yml") | c.endswith(".yaml")


def successful(status: str = "status", conclusion: str = "conclusion") -> Column:
    return (F.col(status) == "completed") & (F.col(conclusion) == "success")


def text_flags(content: str | Column) -> list[Column]:
    """Quick flags on raw workflow text, lower-cased, comments included."""
    c = F.lower(F.col(content) if isinstance(content, str) else content)
    return [
        (c.contains("actions/cache") | c.contains("cache:")).alias("uses_caching"),
        c.contains("matrix").alias("has_matrix"),
        c.contains("jobs:").alias("has_jobs"),
    ]
