"""Streaming jobs run to completion over the run and workflow-file tables.

Each job streams a table with an available-now trigger into tables under a new
folder below the session's checkpoint directory, then returns the final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkmill.session import scratch_path
from sparkmill.sources.tables import table_path
from sparkmill.streaming import audit_stream, runs_state


def _run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def runs_latest_attempt_upsert(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    work = work or scratch_path(spark, "runs_upsert")
    _run_to_end(runs_state.run_current_state_stream(
        spark, table_path(tables_dir, "runs"), f"{work}/checkpoint", f"{work}/current"))
    return runs_state.read_current_state(spark, f"{work}/current")


def run_duration_stream(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    work = work or scratch_path(spark, "run_durations")
    _run_to_end(runs_state.run_current_state_stream(
        spark, table_path(tables_dir, "runs"), f"{work}/checkpoint", f"{work}/current",
        figures_table=f"{work}/figures"))
    return runs_state.read_figures(spark, f"{work}/figures")


def daily_conclusion_windows(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    work = work or scratch_path(spark, "daily_windows")
    _run_to_end(runs_state.run_current_state_stream(
        spark, table_path(tables_dir, "runs"), f"{work}/checkpoint", f"{work}/current",
        daily_table=f"{work}/daily"))
    return runs_state.read_daily(spark, f"{work}/daily")


def workflow_audit_stream(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    work = work or scratch_path(spark, "audit_stream")
    _run_to_end(audit_stream.start_audit_stream(
        spark, table_path(tables_dir, "workflow_files"), f"{work}/findings", f"{work}/checkpoint"))
    return audit_stream.read_findings(spark, f"{work}/findings")


# --- reference SQL (DuckDB): the final tables in batch form -----------------

_CURRENT = """
SELECT d.* FROM (SELECT DISTINCT * FROM runs) d
JOIN (SELECT run_id, max(run_attempt) AS top FROM runs GROUP BY run_id) a ON a.run_id = d.run_id AND a.top = d.run_attempt
"""

RUNS_LATEST_ATTEMPT_UPSERT_SQL = f"""
SELECT run_id, repository, workflow_id, name, run_number, run_attempt, status, conclusion, created_at,
       updated_at, head_branch, event, commit_message,
       (epoch_us(updated_at) - epoch_us(created_at)) / 1000000.0 AS duration_seconds
FROM ({_CURRENT}) c
"""

RUN_DURATION_STREAM_SQL = f"""
SELECT repository, count(*) AS runs, avg(duration_seconds) AS mean_seconds, min(duration_seconds) AS min_seconds,
       max(duration_seconds) AS max_seconds
FROM ({RUNS_LATEST_ATTEMPT_UPSERT_SQL}) c WHERE status = 'completed' AND conclusion = 'success'
GROUP BY repository
"""

DAILY_CONCLUSION_WINDOWS_SQL = f"""
SELECT repository, CAST(created_at AS DATE) AS day, count(*) AS runs,
       count(*) FILTER (WHERE conclusion = 'success') AS success,
       count(*) FILTER (WHERE conclusion = 'failure') AS failure,
       count(*) FILTER (WHERE conclusion NOT IN ('success', 'failure')) AS other,
       count(*) FILTER (WHERE conclusion IS NULL) AS unfinished
FROM ({_CURRENT}) c GROUP BY ALL
"""
