"""What differs between watched workflow files and their tuned copies, and which actions workflows use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmill.plans.workflow_audit import (dependency_levels, job_rows, job_uses_cache, mapping_jobs, parse_files,
                                            parsed_workflows)
from sparkmill.sources.tables import read_table

# The account whose forks hold the tuned workflow files.
TUNED_OWNER = "ci-tuning-lab"


def compared_jobs(files: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compare the workflow files of each pair of repositories job by job.

    ``pairs`` has ``repository`` and ``fork``. Only file names that both have as
    usable workflows take part. Two jobs are the same if they hold the same
    data, whatever the order of their keys. Only the files of these repositories
    are parsed.
    """
    named = pairs.select("repository", F.explode(F.array(F.col("repository"), F.col("fork"))).alias("holder"))
    holders = named.select(F.col("holder").alias("repository")).distinct()
    parsed = (parse_files(files.join(holders, "repository", "left_semi")).where(F.col("status") == "ok")
              .withColumnRenamed("repository", "holder"))
    jm = mapping_jobs(F.col("jobs"))
    jobs = F.arrays_zip(jm.alias("job"), dependency_levels(F.col("jobs")).alias("level"))
    jobs = parsed.select("holder", "filename", F.transform(jobs, lambda z: F.struct(
        z["job"]["name"].alias("name"), z["job"]["fingerprint"].alias("fingerprint"),
        job_uses_cache(z["job"]).alias("cached"), z["level"].cast("int").alias("level"))).alias("jobs"))

    def side(column: str, name: str) -> DataFrame:
        of = pairs.select("repository", F.col(column).alias("holder")).distinct()
        return jobs.join(of, "holder").select("repository", "filename", F.col("jobs").alias(name))

    both = side("repository", "before").join(side("fork", "after"), ["repository", "filename"])

    def found(name: str):
        return F.get(F.filter(name, lambda j: j["name"] == F.col("job")), F.lit(0))

    rows = (both.select("*", F.explode(F.array_union("before.name", "after.name")).alias("job"))
            .select("repository", "filename", "job", found("before").alias("b"), found("after").alias("a")))
    change = (F.when(F.col("b").isNull(), "added").when(F.col("a").isNull(), "removed")
              .when(F.col("b.fingerprint") == F.col("a.fingerprint"), "same").otherwise("changed"))
    return rows.select("repository", "filename", "job", change.alias("change"), F.col("b.cached").alias("cached_before"),
                       F.col("a.cached").alias("cached_after"), F.col("b.level").alias("level_before"),
                       F.col("a.level").alias("level_after"))


def tuned_workflow_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each watched repository's workflow jobs beside those of its tuned fork."""
    name = F.expr("substring(repository, instr(repository, '/') + 1)")
    pairs = read_table(spark, tables_dir, "watchlist").select("repository").distinct().withColumn(
        "fork", F.concat(F.lit(f"{TUNED_OWNER}/"), name))
    return compared_jobs(read_table(spark, tables_dir, "workflow_files"), pairs)


def action_versions(parsed: DataFrame) -> DataFrame:
    """How widely each action and version is used by workflow steps, and how far the version lags behind.

    Action names are lower-cased; without ``@``, as for local actions, the whole
    text is the action and there is no version. ``majors_behind`` counts from
    the newest major version of the action in use; versions that name none, as
    branches and commit ids do, have NULL.
    """
    steps = (job_rows(parsed).select("repository", "filename", F.explode("j.steps").alias("s"))
             .where(F.col("s.uses").isNotNull()).select("repository", "filename", F.col("s.uses").alias("uses")))
    versioned = F.col("uses").contains("@")
    version = F.when(versioned, F.substring_index("uses", "@", -1))
    action = F.when(versioned, F.lower(F.expr("left(uses, length(uses) - length(version) - 1)"))).otherwise(F.col("uses"))
    # Counted by file first: a popular action's files never meet in one task.
    files = (steps.withColumn("version", version).withColumn("action", action)
             .groupBy("action", "version", "repository", "filename").agg(F.count("*").alias("steps")))
    repos = (files.groupBy("action", "version", "repository")
             .agg(F.sum("steps").alias("steps"), F.count("*").alias("files")))
    used = (repos.groupBy("action", "version").agg(
        F.sum("steps").alias("steps"), F.sum("files").alias("files"), F.count("*").alias("repositories")))
    major = F.when(F.col("version").rlike(r"\Av?[0-9]+(\.[0-9]+)*\z"),
                   F.regexp_extract("version", "[0-9]+", 0).try_cast("decimal(38,0)"))
    used = used.withColumn("major", major)
    newest = used.groupBy("action").agg(F.max("major").alias("newest"))
    return used.join(newest, "action").select("action", "version", "steps", "files", "repositories",
                                              (F.col("newest") - F.col("major")).cast("long").alias("majors_behind"))


def action_version_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return action_versions(parsed_workflows(spark, tables_dir))
