"""The least time a workflow needs when all its jobs run as early as they can."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmill.plans.ci_runs import job_duration_stats
from sparkmill.plans.workflow_audit import dependency_levels, mapping_jobs, parsed_workflows
from sparkmill.sources.tables import read_table

CHAIN = "array<struct<job:string, finish:double, path:array<string>>>"


def with_labels(stats: DataFrame, workflows: DataFrame) -> DataFrame:
    """Figures per workflow and ``job_name``, once for each workflow file and job label they may belong to.

    A matrix job runs under its label followed by its values in brackets, as in
    ``test (3.12, linux)``; it counts for every label its name may come from.
    """
    parts = F.split("job_name", r" \(")
    shorter = F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda n: F.array_join(F.slice(parts, 1, n), " ("))
    labels = F.when(F.col("job_name").endswith(")") & (F.size(parts) > 1),
                    F.array_append(shorter, F.col("job_name"))).otherwise(F.array("job_name"))
    files = workflows.select("workflow_id", "repository", F.substring_index("path", "/", -1).alias("filename")).distinct()
    return stats.join(files, "workflow_id").withColumn("label", F.explode(labels))


def seconds_by_label(stats: DataFrame, workflows: DataFrame) -> DataFrame:
    """Mean job seconds per workflow file and job label."""
    return (with_labels(stats, workflows)
            .groupBy("repository", "filename", "label")
            .agg((F.sum(F.col("mean_seconds") * F.col("jobs")) / F.sum("jobs")).alias("seconds")))


def critical_path_frame(parsed: DataFrame, timings: DataFrame) -> DataFrame:
    """The longest chain of jobs by summed mean seconds along ``needs``, per file with jobs.

    A job without timings counts as 0 seconds and is counted in
    ``untimed_jobs``. A file with a cycle or a missing job cannot run, so its
    path and seconds are NULL.
    """
    jobs = (parsed.where(F.col("status") == "ok")
            .select("repository", "filename", F.explode(F.arrays_zip(
                mapping_jobs(F.col("jobs")).alias("job"), dependency_levels(F.col("jobs")).alias("level"))).alias("z"))
            .select("repository", "filename", "z.level", F.col("z.job.pos").alias("pos"),
                    F.col("z.job.name").alias("job"), F.col("z.job.label").alias("label"),
                    F.col("z.job.needs").alias("needs")))
    per_file = (jobs.join(timings, ["repository", "filename", "label"], "left")
                .groupBy("repository", "filename")
                .agg(F.sort_array(F.collect_list(F.struct("level", "pos", "job", "needs", "seconds"))).alias("jobs"),
                     F.count_if(F.col("seconds").isNull()).cast("int").alias("untimed_jobs"),
                     F.bool_and(F.col("level").isNotNull()).alias("runs")))

    def latest(chains):
        return F.reduce(chains, F.lit(None).cast(CHAIN[6:-1]),
                        lambda best, c: F.when(best.isNull() | (c["finish"] > best["finish"]), c).otherwise(best))

    # Levels ascend, so the jobs that one needs have their chains before it.
    def extend(chains, j):
        before = latest(F.filter(chains, lambda c: F.array_contains(j["needs"], c["job"])))
        return F.array_append(chains, F.struct(
            j["job"].alias("job"),
            (F.coalesce(j["seconds"], F.lit(0.0)) + F.coalesce(before["finish"], F.lit(0.0))).alias("finish"),
            F.array_append(F.coalesce(before["path"], F.array().cast("array<string>")), j["job"]).alias("path")))

    longest = latest(F.reduce("jobs", F.array().cast(CHAIN), extend))
    return (per_file.withColumn("longest", F.when(F.col("runs"), longest))
            .select("repository", "filename", F.col("longest.finish").alias("critical_seconds"),
                    F.col("longest.path").alias("critical_path"), "untimed_jobs"))


def job_critical_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    timings = seconds_by_label(job_duration_stats(spark, tables_dir), read_table(spark, tables_dir, "workflows"))
    return critical_path_frame(parsed_workflows(spark, tables_dir), timings)
