"""Small literal tables, such as watch-lists typed in by an analyst."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def inline_table(spark: SparkSession, columns: dict[str, list], schema: str | None = None) -> DataFrame:
    """A DataFrame from a dict of equally long column lists, columns in dict order."""
    names = list(columns)
    lengths = {len(v) for v in columns.values()}
    if len(lengths) > 1:
        raise ValueError("all columns must have the same length")
    rows = list(zip(*[columns[n] for n in names]))
    return spark.createDataFrame(rows, schema or names)
