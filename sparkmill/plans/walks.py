"""Walk balances: a per-walk running balance that starts at 0 and is floored at 0
(stock that cannot go negative, credit that cannot be overdrawn), and the
distribution of the walks' final balances.

A move's delta comes from a die: faces 1-2 take one away, faces 3-5 add one,
and a 6 adds the value of a second throw (``bonus``). Moves are ordered by
``seq`` whatever their arrival order; repeated (walk_id, seq) rows count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmill.operators.profile import histogram_dense
from sparkmill.operators.windows import floored_running_sum
from sparkmill.sources.tables import read_table


def move_delta(face: str = "face", bonus: str = "bonus"):
    return (F.when(F.col(face).isin(1, 2), F.lit(-1))
            .when(F.col(face).isin(3, 4, 5), F.lit(1))
            .when(F.col(face) == 6, F.coalesce(F.col(bonus), F.lit(0)))
            .otherwise(F.lit(0)).cast("int"))


def walk_balances_frame(moves: DataFrame) -> DataFrame:
    """One row per distinct (walk_id, seq) with its delta and the floored balance after it.

    Repeated (walk_id, seq) rows count once. The balance is a two-level scan
    over seq chunks (see ``floored_running_sum``), so even a very long walk
    spreads over tasks, and the moves are shuffled once.
    """
    deltas = moves.select("walk_id", "seq", move_delta().alias("delta"))
    return floored_running_sum(deltas, ["walk_id"], "seq", "delta", "balance", distinct_on_order=True)


def walk_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return walk_balances_frame(read_table(spark, tables_dir, "moves"))


def final_balances(balances: DataFrame) -> DataFrame:
    return balances.groupBy("walk_id").agg(F.max_by("balance", "seq").alias("balance"))


def walk_final_histogram(spark: SparkSession, tables_dir: str, bins: int = 20) -> DataFrame:
    finals = final_balances(walk_balances(spark, tables_dir))
    return histogram_dense(finals, "balance", bins, count_name="walks")


# --- reference SQL (DuckDB): a sequential fold, step by step ----------------

WALK_BALANCES_SQL = """
WITH RECURSIVE m AS (SELECT DISTINCT walk_id, seq, face, bonus FROM moves),
d AS (SELECT walk_id, seq,
             CAST(CASE WHEN face IN (1, 2) THEN -1 WHEN face IN (3, 4, 5) THEN 1
                       WHEN face = 6 THEN coalesce(bonus, 0) ELSE 0 END AS INTEGER) AS delta,
             row_number() OVER (PARTITION BY walk_id ORDER BY seq) AS k
      FROM m),
r AS (SELECT walk_id, seq, delta, k, CAST(greatest(0, delta) AS BIGINT) AS balance FROM d WHERE k = 1
      UNION ALL
      SELECT d.walk_id, d.seq, d.delta, d.k, CAST(greatest(0, r.balance + d.delta) AS BIGINT)
      FROM r JOIN d ON d.walk_id = r.walk_id AND d.k = r.k + 1)
SELECT walk_id, seq, delta, balance FROM r
"""

WALK_FINAL_HISTOGRAM_SQL = f"""
WITH b AS ({WALK_BALANCES_SQL}),
f AS (SELECT walk_id, arg_max(balance, seq) AS x FROM b GROUP BY walk_id),
s AS (SELECT min(x) AS mn, max(x) AS mx FROM f),
s2 AS (SELECT mn, mx,
              CASE WHEN mn = mx THEN CAST(mn AS DOUBLE) - 0.5 ELSE CAST(mn AS DOUBLE) END AS lo,
              CASE WHEN mn = mx THEN CAST(mx AS DOUBLE) + 0.5 ELSE CAST(mx AS DOUBLE) END AS hi
       FROM s WHERE mn IS NOT NULL),
binned AS (SELECT CASE WHEN s2.mn = s2.mx THEN 10 WHEN x = s2.mx THEN 19
                       ELSE CAST((20 * (x - s2.mn)) // (s2.mx - s2.mn) AS INTEGER) END AS bin
           FROM f, s2)
SELECT CAST(i AS INTEGER) AS bin, lo + i * (hi - lo) / 20 AS lower, lo + (i + 1) * (hi - lo) / 20 AS upper,
       (SELECT count(*) FROM binned WHERE binned.bin = i) AS walks
FROM s2, range(20) r(i)
"""
