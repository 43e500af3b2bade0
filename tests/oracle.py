"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["purchases", "repos", "workflows", "runs", "run_jobs", "workflow_files", "watchlist",
          "moves"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "is_integer") and not isinstance(v, int):
        return _norm(float(v), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(records, digits: int = 9):
    return Counter(tuple(_norm(v, digits) for v in r) for r in records)


def assert_same(spark_df, con, sql: str, digits: int = 9):
    got_cols = spark_df.columns
    got = rows_of([tuple(r) for r in spark_df.collect()], digits)
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    want = rows_of(res.fetchall(), digits)
    assert got_cols == want_cols, (got_cols, want_cols)
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(f"rows differ: {sum(got.values())} vs {sum(want.values())}; "
                             f"missing {missing}; extra {extra}")
