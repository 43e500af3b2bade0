"""How busy the machines are that run the CI jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmill.operators.running import overlaps
from sparkmill.sources.tables import read_table


def attempt_jobs(runs: DataFrame, jobs: DataFrame, *columns: str) -> DataFrame:
    """Jobs that took time, of every attempt, with ``columns`` of the run attempt they belong to.

    Export pages repeat runs, so each (run_id, run_attempt) counts once.
    """
    attempts = runs.groupBy("run_id", "run_attempt").agg(*[F.first(c).alias(c) for c in columns])
    ran = jobs.where(F.col("completed_at") > F.col("started_at"))
    return ran.join(attempts, ["run_id", "run_attempt"])


def runner_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per repository: how many jobs ran at once at the busiest moment, and how long any ran."""
    jobs = attempt_jobs(read_table(spark, tables_dir, "runs"), read_table(spark, tables_dir, "run_jobs")
                        .select("run_id", "run_attempt", "started_at", "completed_at"), "repository")
    return overlaps(jobs, "repository", "started_at", "completed_at").select(
        "repository", F.col("intervals").alias("jobs"), F.col("peak").alias("peak_runners"), "peak_at", "busy_seconds",
        F.col("total_seconds").alias("runner_seconds"))


# --- reference SQL (DuckDB) -------------------------------------------------

RUNNER_DEMAND_SQL = """
WITH j AS (SELECT repository, started_at AS a, completed_at AS b
           FROM run_jobs JOIN (SELECT DISTINCT run_id, run_attempt, repository FROM runs) r USING (run_id, run_attempt)
           WHERE completed_at > started_at),
s AS (SELECT repository, t, sum(d) AS d
      FROM (SELECT repository, a AS t, 1 AS d FROM j UNION ALL SELECT repository, b, -1 FROM j) x GROUP BY ALL),
o AS (SELECT repository, t, sum(d) OVER w AS n, lead(t) OVER w AS until
      FROM s WINDOW w AS (PARTITION BY repository ORDER BY t)),
p AS (SELECT repository, CAST(max(n) AS BIGINT) AS peak, arg_max(t, (n, -epoch_us(t))) AS peak_at,
             sum(epoch_us(until) - epoch_us(t)) FILTER (WHERE n > 0) / 1e6 AS busy FROM o GROUP BY repository)
SELECT repository, (SELECT count(*) FROM j WHERE j.repository = p.repository) AS jobs, peak AS peak_runners, peak_at,
       busy AS busy_seconds,
       (SELECT sum(epoch_us(b) - epoch_us(a)) FROM j WHERE j.repository = p.repository) / 1e6 AS runner_seconds
FROM p
"""
