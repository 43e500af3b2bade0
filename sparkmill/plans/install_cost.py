"""What dependency installs without a cache cost in runner time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmill.operators.running import running_totals
from sparkmill.plans.critical_path import with_labels
from sparkmill.plans.workflow_audit import caching_findings, mapping_jobs, parsed_workflows
from sparkmill.session import stored
from sparkmill.sources.tables import read_table


def runner_time(runs: DataFrame, jobs: DataFrame) -> DataFrame:
    """Timed jobs and their microseconds per workflow and job name, over all attempts of all runs.

    Attempts that a later one replaced took runner time too, so they count.
    """
    attempts = runs.select("run_id", "run_attempt", "workflow_id").dropDuplicates(["run_id", "run_attempt"])
    micros = F.unix_micros("completed_at") - F.unix_micros("started_at")
    return (jobs.where("completed_at > started_at")
            .select("run_id", "run_attempt", F.col("name").alias("job_name"), micros.alias("micros"))
            .join(attempts, ["run_id", "run_attempt"]).groupBy("workflow_id", "job_name")
            .agg(F.count("*").alias("timed"), F.sum("micros").alias("micros")))


def install_cost_frame(parsed: DataFrame, times: DataFrame, workflows: DataFrame) -> DataFrame:
    """Jobs that install dependencies without a cache, ranked by the runner time they take.

    Jobs without timings count as 0 seconds. Equal times share a rank, and the
    next rank leaves as many places free.
    """
    job = F.explode(mapping_jobs(F.col("jobs")))
    uncached = (parsed.where("status = 'ok'").select("repository", "filename", job.alias("j"))
                .select("repository", "filename", F.col("j.name").alias("job"), F.col("j.label").alias("label"),
                        F.size(caching_findings(F.col("j"))).cast("long").alias("findings")).where("findings > 0"))
    by_label = with_labels(times, workflows).groupBy("repository", "filename", "label").agg(
        F.sum("timed").alias("timed"), F.sum("micros").alias("micros"))
    costs = (uncached.join(by_label, ["repository", "filename", "label"], "left")
             .fillna(0, ["timed", "micros"]).withColumn("order", -F.col("micros")))
    # The ranks and the result both read the costs, which are few beside the files and runs they come from.
    costs = stored(costs, "install_costs")
    # Ranks come from counts per distinct time, summed in pieces of an hour, never from one sort of all jobs.
    counts = costs.groupBy("order").agg(F.count("*").alias("equal")).withColumn(
        "hour", F.floor(F.col("order") / 3_600_000_000))
    ranks = running_totals(counts, [], "hour", ["order"], {"reached": F.col("equal")}).select(
        "order", (F.col("reached") - F.col("equal") + 1).alias("cost_rank"))
    return costs.join(ranks, "order").select(
        "repository", "filename", "job", "findings", F.col("timed").alias("timed_jobs"),
        (F.col("micros") / 1e6).alias("runner_seconds"), "cost_rank")


def uncached_install_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    times = runner_time(read_table(spark, tables_dir, "runs"), read_table(spark, tables_dir, "run_jobs"))
    return install_cost_frame(parsed_workflows(spark, tables_dir), times, read_table(spark, tables_dir, "workflows"))
