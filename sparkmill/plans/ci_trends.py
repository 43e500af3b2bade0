"""Build-time trends and the strength of a change between two run samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmill.operators.running import best_cut
from sparkmill.plans.ci_runs import HOUR, RUNS_CURRENT_STATE_SQL, runs_current_state, successful_runs
from sparkmill.sources.tables import read_table

# The date that parts runs before a change from those after it, unless the caller names one.
CHANGED_ON = "2024-04-01"


def weekly_build_time_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per repository and UTC week (starting Monday): successful runs, mean and upper median duration."""
    ok = successful_runs(runs_current_state(spark, tables_dir))
    return (ok.groupBy("repository", F.to_date(F.date_trunc("week", "created_at")).alias("week_start"))
            .agg(F.count(F.lit(1)).alias("runs"), F.avg("duration_seconds").alias("mean_seconds"),
                 F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY duration_seconds DESC)")
                 .alias("median_seconds")))


def rank_sum_test(samples: DataFrame, key: str, group: str, value: str, first: str, second: str) -> DataFrame:
    """Mann-Whitney comparison of two samples per ``key``.

    ``u_statistic`` counts pairs where the ``second`` sample's value is larger
    than the ``first`` one's, ties counting one half; ``effect`` is U over the
    number of pairs; ``z`` uses the normal approximation with the tie
    correction. Rows are counted per (key, value), so a key's distinct values
    meet in one window, never its raw rows.
    """
    per_value = samples.groupBy(key, value).agg(
        F.count_if(F.col(group) == first).alias("a"), F.count_if(F.col(group) == second).alias("b"))
    before = Window.partitionBy(key).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    t = (F.col("a") + F.col("b")).cast("double")
    ranked = per_value.withColumn("below", F.coalesce(F.sum(t).over(before), F.lit(0)))
    avg_rank = F.col("below") + (t + 1) / 2.0
    sums = ranked.groupBy(key).agg(
        F.sum("a").alias("n1"), F.sum("b").alias("n2"),
        F.sum(F.col("b") * avg_rank).alias("r2"),
        F.sum(t * t * t - t).alias("ties"))
    n = F.col("n1") + F.col("n2")
    u = F.col("r2") - F.col("n2") * (F.col("n2") + 1) / 2.0
    var = (F.col("n1") * F.col("n2") / 12.0) * ((n + 1) - F.col("ties") / (n * (n - 1)))
    return (sums.where((F.col("n1") > 0) & (F.col("n2") > 0))
            .select(key, F.col("n1").cast("long").alias(f"{first}_runs"),
                    F.col("n2").cast("long").alias(f"{second}_runs"), u.alias("u_statistic"),
                    (u / (F.col("n1") * F.col("n2"))).alias("effect"),
                    F.when(var > 0, (u - F.col("n1") * F.col("n2") / 2.0) / F.sqrt(var)).alias("z")))


def duration_change_significance(spark: SparkSession, tables_dir: str, changed_on: str = CHANGED_ON) -> DataFrame:
    """Per repository with runs on both sides of a date: how strongly build durations changed.

    Every successful run of at most an hour counts once: as baseline if it was
    created before ``changed_on`` (UTC), else as post-change.
    """
    runs = successful_runs(runs_current_state(spark, tables_dir)).where(
        F.col("created_at").isNotNull() & (F.col("duration_seconds") <= HOUR))
    before = F.col("created_at") < F.lit(changed_on).cast("timestamp")
    samples = runs.select("repository", F.when(before, "baseline").otherwise("post").alias("sample"),
                          F.col("duration_seconds").alias("seconds"))
    return rank_sum_test(samples, "repository", "sample", "seconds", "baseline", "post")


def flaky_workflow_reruns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per workflow: runs, runs re-run at least once, and runs whose last attempt
    ended differently from the first (a run that passes only on re-run flips).
    An attempt still in progress has not ended, so it flips nothing.

    Attempts are first gathered per run id (spread evenly), then counted per
    workflow with partial aggregation, so a busy workflow is no single task.
    """
    runs = read_table(spark, tables_dir, "runs").select("run_id", "workflow_id", "run_attempt", "conclusion")
    per_run = runs.groupBy("run_id").agg(
        F.max("workflow_id").alias("workflow_id"),
        F.min_by("conclusion", "run_attempt").alias("first_conclusion"),
        F.max_by("conclusion", "run_attempt").alias("last_conclusion"),
        F.size(F.collect_set("run_attempt")).alias("attempts"))
    flipped = F.col("first_conclusion") != F.col("last_conclusion")
    return (per_run.groupBy("workflow_id")
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.count_if(F.col("attempts") > 1).alias("rerun_runs"),
                 F.count_if(flipped).alias("flipped_runs"))
            .withColumn("flip_share", F.col("flipped_runs") / F.col("runs")))


def build_time_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per workflow with 20 successful runs or more: where its build time shifted most, and by how much."""
    ok = successful_runs(runs_current_state(spark, tables_dir))
    return best_cut(ok, "workflow_id", "created_at", "run_id", "duration_seconds").select(
        "workflow_id", F.col("n").alias("runs"), F.col("n_before").cast("long").alias("runs_before"), "changed_at",
        "mean_before", "mean_after", "explained")


# --- reference SQL (DuckDB) -------------------------------------------------

BUILD_TIME_CHANGE_POINTS_SQL = f"""
WITH s AS (SELECT workflow_id, created_at, run_id, duration_seconds AS v FROM ({RUNS_CURRENT_STATE_SQL}) c
           WHERE status = 'completed' AND conclusion = 'success'),
p AS (SELECT *, count(*) OVER before AS n1, sum(v) OVER before AS s1, sum(v * v) OVER before AS q1,
             count(*) OVER whole AS n, sum(v) OVER whole AS s, sum(v * v) OVER whole AS q
      FROM s WINDOW whole AS (PARTITION BY workflow_id),
                    before AS (PARTITION BY workflow_id ORDER BY created_at, run_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
e AS (SELECT *, 1 - ((q1 - s1 * s1 / n1) + (q - q1 - (s - s1) * (s - s1) / (n - n1))) / (q - s * s / n) AS explained
      FROM p WHERE n1 >= 10 AND n - n1 >= 10 AND q * n > s * s)
SELECT workflow_id, n AS runs, n1 AS runs_before, created_at AS changed_at, s1 / n1 AS mean_before,
       (s - s1) / (n - n1) AS mean_after, explained
FROM e QUALIFY row_number() OVER (PARTITION BY workflow_id ORDER BY round(explained, 9) DESC, n1) = 1
"""

WEEKLY_BUILD_TIME_TREND_SQL = f"""
SELECT repository, CAST(date_trunc('week', created_at) AS DATE) AS week_start, count(*) AS runs,
       avg(duration_seconds) AS mean_seconds, -quantile_disc(-duration_seconds, 0.5) AS median_seconds
FROM ({RUNS_CURRENT_STATE_SQL}) c WHERE status = 'completed' AND conclusion = 'success'
GROUP BY ALL
"""

DURATION_CHANGE_SIGNIFICANCE_SQL = f"""
WITH s AS (SELECT repository, CASE WHEN created_at < '{CHANGED_ON}' THEN 'baseline' ELSE 'post' END AS sample,
                  duration_seconds AS v
           FROM ({RUNS_CURRENT_STATE_SQL}) c
           WHERE status = 'completed' AND conclusion = 'success' AND duration_seconds <= 3600
             AND created_at IS NOT NULL),
r AS (SELECT repository, sample, v, rank() OVER (PARTITION BY repository ORDER BY v) AS lo,
             count(*) OVER (PARTITION BY repository, v) AS t FROM s),
a AS (SELECT repository,
             count(*) FILTER (WHERE sample = 'baseline') AS n1, count(*) FILTER (WHERE sample = 'post') AS n2,
             sum(CASE WHEN sample = 'post' THEN lo + (t - 1) / 2.0 ELSE 0 END) AS r2
      FROM r GROUP BY repository),
tie AS (SELECT repository, sum(t * t * t - t) AS ties
        FROM (SELECT repository, v, count(*) AS t FROM s GROUP BY ALL) x GROUP BY repository),
u AS (SELECT a.*, tie.ties, r2 - n2 * (n2 + 1) / 2.0 AS u FROM a JOIN tie USING (repository)
      WHERE n1 > 0 AND n2 > 0)
SELECT repository, n1 AS baseline_runs, n2 AS post_runs, u AS u_statistic, u / (n1 * n2) AS effect,
       CASE WHEN (n1 * n2 / 12.0) * ((n1 + n2 + 1) - ties / ((n1 + n2) * (n1 + n2 - 1))) > 0
            THEN (u - n1 * n2 / 2.0) / sqrt((n1 * n2 / 12.0) * ((n1 + n2 + 1) - ties / ((n1 + n2) * (n1 + n2 - 1))))
       END AS z
FROM u
"""

FLAKY_WORKFLOW_RERUNS_SQL = """
WITH d AS (SELECT DISTINCT run_id, workflow_id, run_attempt, conclusion FROM runs),
o AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY run_attempt) AS first_rank,
             row_number() OVER (PARTITION BY run_id ORDER BY run_attempt DESC) AS last_rank,
             count(*) OVER (PARTITION BY run_id) AS attempts FROM d),
r AS (SELECT run_id, max(workflow_id) AS workflow_id, max(attempts) AS attempts,
             max(CASE WHEN first_rank = 1 THEN conclusion END) AS first_conclusion,
             max(CASE WHEN last_rank = 1 THEN conclusion END) AS last_conclusion
      FROM o GROUP BY run_id)
SELECT workflow_id, count(*) AS runs, count(*) FILTER (WHERE attempts > 1) AS rerun_runs,
       count(*) FILTER (WHERE first_conclusion <> last_conclusion) AS flipped_runs,
       count(*) FILTER (WHERE first_conclusion <> last_conclusion) / count(*) AS flip_share
FROM r GROUP BY workflow_id
"""
