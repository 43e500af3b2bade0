"""CI run analytics: the current state of each run, build-time statistics,
baseline samples of watched workflows and post-change samples.

Every job reads runs through :func:`current_runs`: a re-run repeats a run's id
with a higher attempt number, and export pages overlap, so counting raw rows
would count runs twice. "Listing order" is newest first: created_at
descending, then run_id descending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmill.functions.columns import (datetime_text, duration_seconds,
                                         listing_order, one_decimal_text, round1, successful, truncate_text)
from sparkmill.operators.profile import group_counts
from sparkmill.operators.windows import first_n_per_group, latest_per_key
from sparkmill.session import scratch_path, stored
from sparkmill.sources.csv import read_written_csv, write_csv
from sparkmill.sources.tables import RUN_COLUMNS, read_table

HOUR = 3600


def current_runs(runs: DataFrame) -> DataFrame:
    """One row per run_id: its latest attempt, the attempt count and its duration."""
    latest = latest_per_key(runs.select(*RUN_COLUMNS), "run_id", "run_attempt", count_as="attempts")
    return latest.select(*RUN_COLUMNS, "attempts",
                         duration_seconds("created_at", "updated_at").alias("duration_seconds"))


def runs_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_runs(read_table(spark, tables_dir, "runs"))


def successful_runs(current: DataFrame) -> DataFrame:
    return current.where(successful())


def repo_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per repository over all successful runs: count, mean, upper median, population stddev, range.

    The exact upper median keeps one counter per distinct duration of a group;
    durations are whole seconds, so that map stays small however many runs a
    repository has.
    """
    ok = successful_runs(runs_current_state(spark, tables_dir))
    return (ok.groupBy("repository")
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.avg("duration_seconds").alias("mean_seconds"),
                 F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY duration_seconds DESC)")
                 .alias("median_seconds"),
                 F.stddev_pop("duration_seconds").alias("stddev_seconds"),
                 F.min("duration_seconds").alias("min_seconds"),
                 F.max("duration_seconds").alias("max_seconds")))


def run_duration_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 1000) -> DataFrame:
    """Per workflow: exact run count and sketch p50, p90 and p99 of successful durations."""
    ok = successful_runs(runs_current_state(spark, tables_dir))
    q = F.percentile_approx("duration_seconds", [0.5, 0.9, 0.99], accuracy)
    return (ok.groupBy("workflow_id").agg(F.count(F.lit(1)).alias("runs"), q.alias("q"))
            .select("workflow_id", "runs", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def timed_jobs(jobs: DataFrame) -> DataFrame:
    """Jobs with both a start and a finish time, with their duration in seconds."""
    return (jobs.where(F.col("started_at").isNotNull() & F.col("completed_at").isNotNull())
            .withColumn("duration_seconds", duration_seconds("started_at", "completed_at")))


def current_attempt_jobs(current: DataFrame, jobs: DataFrame, how: str = "inner") -> DataFrame:
    """Pair each current run with the jobs of any of its attempts, joined on run_id only.

    ``current`` comes out of its latest-attempt window hash-partitioned by
    run_id, so joining on run_id alone shuffles only the jobs; callers keep the
    jobs whose ``job_attempt`` equals the run's ``run_attempt``.
    """
    return current.join(jobs.withColumnRenamed("run_attempt", "job_attempt")
                        .withColumnRenamed("name", "job_name"), "run_id", how)


def job_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = runs_current_state(spark, tables_dir).select("run_id", "run_attempt", "workflow_id")
    jobs = timed_jobs(read_table(spark, tables_dir, "run_jobs")).drop("status", "conclusion")
    # Written as a difference so the planner keeps run_id as the only join key
    # and reuses the current-state partitioning instead of re-shuffling both sides.
    same_attempt = (F.col("job_attempt") - F.col("run_attempt")) == 0
    return (current_attempt_jobs(current, jobs).where(same_attempt)
            .groupBy("workflow_id", "job_name")
            .agg(F.count(F.lit(1)).alias("jobs"), F.avg("duration_seconds").alias("mean_seconds"),
                 F.max("duration_seconds").alias("max_seconds")))


def workflow_conclusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = runs_current_state(spark, tables_dir)
    return (current.groupBy("workflow_id", F.coalesce("conclusion", "status").alias("outcome"))
            .agg(F.count(F.lit(1)).alias("runs")))


def job_timings(current: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per run: the count of timed jobs of its current attempt and their durations as text.

    ``job_durations`` joins '<name>=<seconds>s' in job order with '; '. Runs
    without such jobs keep a row with 0 and ''.
    """
    keys = current.select("run_id", "run_attempt")
    timed = timed_jobs(jobs).select("run_id", "run_attempt", "job_pos", "job_id", "name", "duration_seconds")
    paired = current_attempt_jobs(keys, timed, "left")
    mine = F.col("job_attempt") == F.col("run_attempt")
    item = F.struct("job_pos", "job_id",
                    F.concat(F.col("job_name"), F.lit("="), one_decimal_text(F.col("duration_seconds")),
                             F.lit("s")).alias("text"))
    return (paired.groupBy("run_id")
            .agg(F.count_if(mine).cast("int").alias("job_count"),
                 F.sort_array(F.collect_list(F.when(mine, item))).alias("items"))
            .select("run_id", "job_count", F.array_join(F.col("items.text"), "; ").alias("job_durations")))


def run_job_timings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return job_timings(runs_current_state(spark, tables_dir), read_table(spark, tables_dir, "run_jobs"))


def resolve_workflows_frame(watchlist: DataFrame, workflows: DataFrame) -> DataFrame:
    """Each distinct watched (repository, file name) to its first workflow whose path ends with it.

    An equi-join on repository with a suffix test; ties go to the smallest
    listing position, then id. Unmatched entries drop out.
    """
    watched = watchlist.select("repository", "filename").distinct()
    cand = (watched.join(workflows.select("repository", "workflow_id", "workflow_pos", "path"),
                         "repository")
            .where(F.col("path").endswith(F.col("filename"))))
    best = F.min(F.struct("workflow_pos", "workflow_id", "path"))
    return (cand.groupBy("repository", "filename").agg(best.alias("b"))
            .select("repository", "filename", F.col("b.workflow_id").alias("workflow_id"),
                    F.col("b.path").alias("path")))


def resolve_workflows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resolve_workflows_frame(read_table(spark, tables_dir, "watchlist"),
                                   read_table(spark, tables_dir, "workflows"))


def baseline_frame(spark: SparkSession, tables_dir: str, n: int = 30,
                   current: DataFrame | None = None) -> DataFrame:
    """Up to ``n`` most recently listed successful runs per watched workflow, with job timings.

    The picked runs (a bounded sample) meet the jobs once, on run_id, and are
    aggregated per picked row, so the run state is computed a single time. The
    resolved watch-list is stored first: Spark then knows how small it is and
    sends it to the runs, instead of shuffling all runs by workflow.
    """
    resolved = stored(resolve_workflows(spark, tables_dir), "resolved_workflows")
    current = current if current is not None else runs_current_state(spark, tables_dir)
    ok = successful_runs(current).drop("repository")
    picked = first_n_per_group(ok.join(resolved.select("repository", "filename", "workflow_id"),
                                       "workflow_id"),
                               ["repository", "filename"], listing_order(), n)
    jobs = timed_jobs(read_table(spark, tables_dir, "run_jobs")).select(
        "run_id", "run_attempt", "job_pos", "job_id", "name", "duration_seconds")
    paired = current_attempt_jobs(
        picked.select("repository", "filename", "run_id", "run_attempt", "run_number",
                      F.col("duration_seconds").alias("run_seconds"), "head_branch", "event",
                      "created_at", "conclusion"), jobs, "left")
    mine = F.col("job_attempt") == F.col("run_attempt")
    item = F.struct("job_pos", "job_id",
                    F.concat(F.col("job_name"), F.lit("="), one_decimal_text(F.col("duration_seconds")),
                             F.lit("s")).alias("text"))
    keep = ["run_number", "run_seconds", "head_branch", "event", "created_at", "conclusion"]
    per_run = paired.groupBy("repository", "filename", "run_id").agg(
        *[F.first(c).alias(c) for c in keep],
        F.count_if(mine).cast("int").alias("job_count"),
        F.sort_array(F.collect_list(F.when(mine, item))).alias("items"))
    return per_run.select(
        "repository", F.col("filename").alias("workflow"), "run_number", "run_id",
        round1(F.col("run_seconds")).alias("total_duration_seconds"), "job_count",
        F.array_join(F.col("items.text"), "; ").alias("job_durations"),
        F.col("head_branch").alias("branch"), "event", datetime_text("created_at").alias("created_at"),
        "conclusion")


def baseline_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baseline_frame(spark, tables_dir, 30)


def duration_summary(df: DataFrame, key: str, value: str) -> DataFrame:
    """Count, mean, upper median and population stddev of ``value`` per ``key``."""
    return (df.groupBy(key)
            .agg(F.count(F.lit(1)).alias("runs"), F.avg(value).alias("mean_seconds"),
                 F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {value} DESC)")
                 .alias("median_seconds"),
                 F.stddev_pop(value).alias("stddev_seconds")))


def baseline_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duration_summary(baseline_runs(spark, tables_dir), "repository", "total_duration_seconds")


def baseline_run_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    resolved = resolve_workflows(spark, tables_dir).select("repository", F.col("filename").alias("workflow"))
    return group_counts(baseline_runs(spark, tables_dir), ["repository", "workflow"], resolved, "runs")


def post_change_frame(current: DataFrame, n: int, name_contains: str | None = None,
                      success_only: bool = True, max_seconds: float = HOUR,
                      with_workflow: bool = False, with_conclusion: bool = False) -> DataFrame:
    """Per repository, the first ``n`` listed runs that pass, renumbered oldest first.

    Runs must be completed (and successful unless ``success_only`` is False),
    optionally have a name containing ``name_contains`` (case-insensitive), and
    last at most ``max_seconds``.
    """
    cond = F.col("status") == "completed"
    if success_only:
        cond = cond & (F.col("conclusion") == "success")
    if name_contains:
        cond = cond & F.lower(F.col("name")).contains(name_contains.lower())
    cond = cond & (F.col("duration_seconds") <= F.lit(float(max_seconds)))
    kept = first_n_per_group(current.where(cond), ["repository"], listing_order(), n)
    oldest_first = Window.partitionBy("repository").orderBy(F.col("created_at").asc(),
                                                            F.col("run_id").desc())
    kept = kept.withColumn("seq", F.row_number().over(oldest_first).cast("int"))
    cols = ["repository", "seq", "run_id", "run_number"]
    if with_workflow:
        cols.append(F.col("name").alias("workflow"))
    cols.append(round1(F.col("duration_seconds")).alias("total_duration_seconds"))
    if with_conclusion:
        cols.append("conclusion")
    cols += [datetime_text("created_at").alias("created_at"),
             truncate_text("commit_message", 100).alias("commit_message"), "event",
             F.col("head_branch").alias("branch")]
    return kept.select(*cols)


def post_change_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return post_change_frame(runs_current_state(spark, tables_dir), 30)


def post_change_runs_conclusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return post_change_frame(runs_current_state(spark, tables_dir), 30, with_conclusion=True)


def post_change_runs_50(spark: SparkSession, tables_dir: str) -> DataFrame:
    return post_change_frame(runs_current_state(spark, tables_dir), 50)


def post_change_cart_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return post_change_frame(runs_current_state(spark, tables_dir), 50, name_contains="cart",
                             success_only=False, with_workflow=True, with_conclusion=True)


def baseline_post_change_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = runs_current_state(spark, tables_dir)
    base = duration_summary(baseline_frame(spark, tables_dir, 30, current), "repository",
                            "total_duration_seconds").select(
        "repository", F.col("runs").alias("baseline_runs"), F.col("mean_seconds").alias("baseline_mean"),
        F.col("median_seconds").alias("baseline_median"))
    post = duration_summary(post_change_frame(current, 30), "repository",
                            "total_duration_seconds").select(
        "repository", F.col("runs").alias("post_runs"), F.col("mean_seconds").alias("post_mean"),
        F.col("median_seconds").alias("post_median"))
    change = F.col("post_mean") - F.col("baseline_mean")
    return (base.join(post, "repository")
            .select("repository", "baseline_runs", "baseline_mean", "baseline_median", "post_runs",
                    "post_mean", "post_median", change.alias("mean_change"),
                    F.when(F.col("baseline_mean") != 0, F.lit(100.0) * change / F.col("baseline_mean"))
                    .alias("mean_change_pct")))


RUN_REPORT_SCHEMA = "run_id bigint, repository string, name string, head_branch string, commit_message string"


def run_report_csv_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the run report as plain CSV and return it as read back from the files.

    The report (run id, repository, name, branch, commit message per current
    run) is written under ``out_dir`` - by default a new folder below the
    session's checkpoint directory. Text survives the round trip exactly,
    except that NULL reads back as ''. No file is written for an empty report.
    """
    path = out_dir or scratch_path(spark, "run_report")
    report = runs_current_state(spark, tables_dir).select(
        "run_id", "repository", "name", "head_branch", "commit_message")
    if not write_csv(report, path):
        return spark.createDataFrame([], RUN_REPORT_SCHEMA)
    return read_written_csv(spark, path, RUN_REPORT_SCHEMA)


# --- reference SQL (DuckDB, tables registered as views) ---------------------

RUNS_CURRENT_STATE_SQL = """
WITH d AS (SELECT DISTINCT * FROM runs),
a AS (SELECT run_id, count(DISTINCT run_attempt) AS attempts, max(run_attempt) AS top FROM d GROUP BY run_id)
SELECT d.run_id, repository, workflow_id, name, run_number, run_attempt, status, conclusion, created_at,
       updated_at, head_branch, event, commit_message, CAST(a.attempts AS INTEGER) AS attempts,
       (epoch_us(updated_at) - epoch_us(created_at)) / 1000000.0 AS duration_seconds
FROM d JOIN a ON d.run_id = a.run_id AND d.run_attempt = a.top
"""

_OK = f"(SELECT * FROM ({RUNS_CURRENT_STATE_SQL}) c WHERE status = 'completed' AND conclusion = 'success')"

REPO_DURATION_STATS_SQL = f"""
SELECT repository, count(*) AS runs, avg(duration_seconds) AS mean_seconds,
       -quantile_disc(-duration_seconds, 0.5) AS median_seconds, stddev_pop(duration_seconds) AS stddev_seconds,
       min(duration_seconds) AS min_seconds, max(duration_seconds) AS max_seconds
FROM {_OK} ok GROUP BY repository
"""

JOB_DURATION_STATS_SQL = f"""
SELECT c.workflow_id, j.name AS job_name, count(*) AS jobs,
       avg((epoch_us(completed_at) - epoch_us(started_at)) / 1000000.0) AS mean_seconds,
       max((epoch_us(completed_at) - epoch_us(started_at)) / 1000000.0) AS max_seconds
FROM run_jobs j JOIN ({RUNS_CURRENT_STATE_SQL}) c ON j.run_id = c.run_id AND j.run_attempt = c.run_attempt
WHERE started_at IS NOT NULL AND completed_at IS NOT NULL
GROUP BY ALL
"""

WORKFLOW_CONCLUSION_COUNTS_SQL = f"""
SELECT workflow_id, coalesce(conclusion, status) AS outcome, count(*) AS runs
FROM ({RUNS_CURRENT_STATE_SQL}) c GROUP BY ALL
"""


def _timings_sql(current: str) -> str:
    return f"""
SELECT c.run_id, CAST(coalesce(a.job_count, 0) AS INTEGER) AS job_count, coalesce(a.job_durations, '') AS job_durations
FROM ({current}) c LEFT JOIN (
  SELECT j.run_id, count(*) AS job_count,
         string_agg(j.name || '=' || printf('%.1f', round_even((epoch_us(completed_at) - epoch_us(started_at)) / 1000000.0, 1)) || 's',
                    '; ' ORDER BY job_pos, job_id) AS job_durations
  FROM run_jobs j JOIN ({current}) c2 ON j.run_id = c2.run_id AND j.run_attempt = c2.run_attempt
  WHERE started_at IS NOT NULL AND completed_at IS NOT NULL GROUP BY j.run_id) a ON a.run_id = c.run_id
"""


RUN_JOB_TIMINGS_SQL = _timings_sql(RUNS_CURRENT_STATE_SQL)

RESOLVE_WORKFLOWS_SQL = """
WITH w AS (SELECT DISTINCT repository, filename FROM watchlist),
c AS (SELECT w.repository, w.filename, f.workflow_id, f.path,
             row_number() OVER (PARTITION BY w.repository, w.filename ORDER BY f.workflow_pos, f.workflow_id) AS rn
      FROM w JOIN workflows f ON f.repository = w.repository AND ends_with(f.path, w.filename))
SELECT repository, filename, workflow_id, path FROM c WHERE rn = 1
"""

BASELINE_RUNS_SQL = f"""
WITH k AS (
  SELECT r.repository, r.filename, c.run_id, c.run_number, c.duration_seconds, c.head_branch, c.event,
         c.created_at, c.conclusion,
         row_number() OVER (PARTITION BY r.repository, r.filename ORDER BY c.created_at DESC, c.run_id DESC) AS rn
  FROM ({RESOLVE_WORKFLOWS_SQL}) r JOIN {_OK} c ON c.workflow_id = r.workflow_id),
t AS ({RUN_JOB_TIMINGS_SQL})
SELECT k.repository, k.filename AS workflow, k.run_number, k.run_id,
       round_even(k.duration_seconds, 1) AS total_duration_seconds, t.job_count, t.job_durations,
       k.head_branch AS branch, k.event, strftime(k.created_at, '%Y-%m-%d %H:%M:%S') AS created_at, k.conclusion
FROM k JOIN t ON t.run_id = k.run_id WHERE rn <= 30
"""

BASELINE_DURATION_STATS_SQL = f"""
SELECT repository, count(*) AS runs, avg(total_duration_seconds) AS mean_seconds,
       -quantile_disc(-total_duration_seconds, 0.5) AS median_seconds,
       stddev_pop(total_duration_seconds) AS stddev_seconds
FROM ({BASELINE_RUNS_SQL}) b GROUP BY repository
"""

BASELINE_RUN_COUNTS_SQL = f"""
WITH r AS ({RESOLVE_WORKFLOWS_SQL}),
b AS (SELECT repository, workflow, count(*) AS n FROM ({BASELINE_RUNS_SQL}) x GROUP BY ALL),
p AS (SELECT r.repository, r.filename AS workflow, coalesce(b.n, 0) AS runs
      FROM r LEFT JOIN b ON b.repository = r.repository AND b.workflow = r.filename)
SELECT repository, workflow, CAST(runs AS BIGINT) AS runs FROM p
UNION ALL SELECT 'ALL', 'ALL', CAST(coalesce(sum(runs), 0) AS BIGINT) FROM p
"""


def _post_change_sql(n: int, cond: str, workflow: bool, conclusion: bool) -> str:
    cols = "repository, CAST(seq AS INTEGER) AS seq, run_id, run_number, "
    if workflow:
        cols += "name AS workflow, "
    cols += "round_even(duration_seconds, 1) AS total_duration_seconds, "
    if conclusion:
        cols += "conclusion, "
    cols += ("strftime(created_at, '%Y-%m-%d %H:%M:%S') AS created_at, "
             "substr(coalesce(commit_message, ''), 1, 100) AS commit_message, event, head_branch AS branch")
    return f"""
WITH f AS (SELECT * FROM ({RUNS_CURRENT_STATE_SQL}) c WHERE status = 'completed' AND {cond} AND duration_seconds <= 3600),
k AS (SELECT *, row_number() OVER (PARTITION BY repository ORDER BY created_at DESC, run_id DESC) AS rn FROM f),
s AS (SELECT *, row_number() OVER (PARTITION BY repository ORDER BY created_at ASC, run_id DESC) AS seq FROM k WHERE rn <= {n})
SELECT {cols} FROM s
"""


POST_CHANGE_RUNS_SQL = _post_change_sql(30, "conclusion = 'success'", False, False)
POST_CHANGE_RUNS_CONCLUSION_SQL = _post_change_sql(30, "conclusion = 'success'", False, True)
POST_CHANGE_RUNS_50_SQL = _post_change_sql(50, "conclusion = 'success'", False, False)
POST_CHANGE_CART_RUNS_SQL = _post_change_sql(50, "contains(lower(name), 'cart')", True, True)

BASELINE_POST_CHANGE_COMPARISON_SQL = f"""
WITH b AS ({BASELINE_DURATION_STATS_SQL}),
p AS (SELECT repository, count(*) AS post_runs, avg(total_duration_seconds) AS post_mean,
             -quantile_disc(-total_duration_seconds, 0.5) AS post_median
      FROM ({POST_CHANGE_RUNS_SQL}) x GROUP BY repository)
SELECT b.repository, b.runs AS baseline_runs, b.mean_seconds AS baseline_mean, b.median_seconds AS baseline_median,
       p.post_runs, p.post_mean, p.post_median, p.post_mean - b.mean_seconds AS mean_change,
       CASE WHEN b.mean_seconds <> 0 THEN 100.0 * (p.post_mean - b.mean_seconds) / b.mean_seconds END AS mean_change_pct
FROM b JOIN p ON p.repository = b.repository
"""

RUN_REPORT_CSV_EXPORT_SQL = f"""
SELECT run_id, repository, coalesce(name, '') AS name, coalesce(head_branch, '') AS head_branch,
       coalesce(commit_message, '') AS commit_message
FROM ({RUNS_CURRENT_STATE_SQL}) c
"""
