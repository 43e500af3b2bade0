"""Workflow file snapshots: copy watched workflow files, preferring a fork.

A team that experiments on workflow files in forks owned by one account keeps
the fork's edited copy when the fork repository exists; a fork that exists but
lacks the file is an error, never a silent fall-back to upstream. Snapshots
are named after upstream as '<owner>_<repo>__<filename>'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmill.sources.tables import read_table

FORK_OWNER = "ci-tuning-lab"


def snapshot_name(repository: str, filename: str, sep: str = "__"):
    return F.concat(F.translate(F.col(repository), "/", "_"), F.lit(sep), F.col(filename))


def fork_snapshot_frame(watchlist: DataFrame, repos: DataFrame, files: DataFrame,
                        fork_owner: str = FORK_OWNER) -> DataFrame:
    watched = watchlist.select("repository", "filename").distinct().withColumn(
        "fork", F.concat(F.lit(fork_owner + "/"), F.expr("substr(repository, instr(repository, '/') + 1)")))
    forks_found = (repos.select(F.col("full_name").alias("fork"))
                   .join(watched.select("fork"), "fork", "left_semi").distinct()
                   .withColumn("fork_exists", F.lit(True)))
    sourced = (watched.join(forks_found, "fork", "left")
               .withColumn("source_repository",
                           F.when(F.col("fork_exists"), F.col("fork")).otherwise(F.col("repository"))))
    found = files.select(F.col("repository").alias("source_repository"), "filename", "content")
    return (sourced.join(found, ["source_repository", "filename"], "left")
            .select("repository", "filename", "source_repository",
                    snapshot_name("repository", "filename").alias("snapshot_name"), "content",
                    F.length("content").cast("int").alias("chars"),
                    F.when(F.col("content").isNull(), F.lit("file not found")).alias("error")))


def fork_workflow_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fork_snapshot_frame(read_table(spark, tables_dir, "watchlist"),
                               read_table(spark, tables_dir, "repos"),
                               read_table(spark, tables_dir, "workflow_files"))


def write_snapshot(snapshot: DataFrame, path: str) -> None:
    """Store each found file's text under its snapshot name, as a Parquet table."""
    (snapshot.where(F.col("error").isNull()).select("snapshot_name", "content", "chars")
     .write.mode("overwrite").parquet(path))


FORK_WORKFLOW_SNAPSHOT_SQL = """
WITH w AS (SELECT DISTINCT repository, filename,
                  'ci-tuning-lab/' || substr(repository, instr(repository, '/') + 1) AS fork FROM watchlist),
s AS (SELECT w.*, CASE WHEN EXISTS (SELECT 1 FROM repos r WHERE r.full_name = w.fork) THEN fork ELSE repository END AS source_repository
      FROM w)
SELECT s.repository, s.filename, s.source_repository,
       replace(s.repository, '/', '_') || '__' || s.filename AS snapshot_name, f.content,
       CAST(length(f.content) AS INTEGER) AS chars,
       CASE WHEN f.content IS NULL THEN 'file not found' END AS error
FROM s LEFT JOIN workflow_files f ON f.repository = s.source_repository AND f.filename = s.filename
"""
