"""Run a job end to end and write its outputs: ``python -m sparkmill.jobs NAME --tables DIR --out DIR``.

Queries in :mod:`sparkmill.plans` return DataFrames; a job also persists what
the team downstream reads: the cleaned purchase table, CSV reports (no file
when a report is empty), workflow snapshots and audit findings. Streams run
with ``--source DIR`` (where files arrive) and, to keep running, ``--continuous``.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from sparkmill.plans import ci_files, ci_repos, ci_runs, purchases, workflow_audit
from sparkmill.sources.csv import write_csv
from sparkmill.sources.tables import read_table

CSV_REPORTS = {
    "candidate_repos": ci_repos.candidate_repos,
    "baseline_runs": ci_runs.baseline_runs,
    "post_change_runs": ci_runs.post_change_runs,
    "post_change_runs_conclusion": ci_runs.post_change_runs_conclusion,
    "post_change_runs_50": ci_runs.post_change_runs_50,
    "post_change_cart_runs": ci_runs.post_change_cart_runs,
}


# Reports of a bounded number of rows, which readers expect as one file.
ONE_FILE = {"candidate_repos"}

STREAMS = ["run_state_stream", "workflow_audit_stream"]


def run_stream(spark: SparkSession, name: str, source: str, out_dir: str, continuous: bool = False,
               max_files_per_trigger: int | None = None) -> dict:
    """Start a streaming job over files arriving in ``source``; outputs and progress go to ``out_dir``.

    ``run_state_stream`` keeps the current-state, daily outcome and duration
    figure tables; ``workflow_audit_stream`` appends audit findings. Without
    ``continuous`` the stream processes what is present and stops.
    """
    from sparkmill.streaming import audit_stream, runs_state
    out = out_dir.rstrip("/")
    if name == "run_state_stream":
        query = runs_state.run_current_state_stream(
            spark, source, f"{out}/checkpoint", f"{out}/current", daily_table=f"{out}/daily",
            figures_table=f"{out}/figures", max_files_per_trigger=max_files_per_trigger,
            available_now=not continuous)
    elif name == "workflow_audit_stream":
        query = audit_stream.start_audit_stream(spark, source, f"{out}/findings", f"{out}/checkpoint",
                                                max_files_per_trigger, available_now=not continuous)
    else:
        raise KeyError(f"unknown stream {name!r}")
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return {"job": name, "batches": len(query.recentProgress)}


def run_job(spark: SparkSession, name: str, tables_dir: str, out_dir: str) -> dict:
    """Run job ``name`` over ``tables_dir``, writing under ``out_dir``; returns a small summary."""
    out = out_dir.rstrip("/")
    if name in CSV_REPORTS:
        written = write_csv(CSV_REPORTS[name](spark, tables_dir), f"{out}/{name}", single_file=name in ONE_FILE)
        return {"job": name, "written": written}
    if name == "purchases_clean":
        clean = purchases.write_clean_table(purchases.purchases_clean(spark, tables_dir), f"{out}/purchases_clean")
        return {"job": name, "rows": clean.count()}
    if name == "workflow_audit":
        files = read_table(spark, tables_dir, "workflow_files")
        (workflow_audit.audited_file_snapshot(files).write.mode("overwrite")
         .parquet(f"{out}/workflow_snapshots"))
        findings = workflow_audit.audit_frame(workflow_audit.parse_files(files))
        findings.write.mode("overwrite").parquet(f"{out}/workflow_findings")
        return {"job": name, "findings": spark.read.parquet(f"{out}/workflow_findings").count()}
    if name == "fork_workflow_snapshot":
        ci_files.write_snapshot(ci_files.fork_workflow_snapshot(spark, tables_dir), f"{out}/fork_snapshots")
        return {"job": name}
    if name == "run_report_csv_export":
        return {"job": name, "rows": ci_runs.run_report_csv_export(spark, tables_dir, f"{out}/run_report").count()}
    raise KeyError(f"unknown job {name!r}")


JOBS = sorted(list(CSV_REPORTS) + ["purchases_clean", "workflow_audit", "fork_workflow_snapshot",
                                   "run_report_csv_export"])


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=JOBS + STREAMS)
    parser.add_argument("--tables", help="folder with one Parquet dataset per table (batch jobs)")
    parser.add_argument("--source", help="folder where Parquet files arrive (streams)")
    parser.add_argument("--out", required=True, help="folder for the job's outputs")
    parser.add_argument("--continuous", action="store_true", help="keep a stream running")
    parser.add_argument("--max-files-per-trigger", type=int, default=None)
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; cluster default otherwise")
    args = parser.parse_args(argv)
    from sparkmill.session import build_session
    spark = build_session(master=args.master, app_name=f"sparkmill-{args.job}")
    if args.job in STREAMS:
        if not args.source:
            parser.error("streams need --source")
        print(json.dumps(run_stream(spark, args.job, args.source, args.out, args.continuous,
                                    args.max_files_per_trigger)))
    else:
        if not args.tables:
            parser.error("batch jobs need --tables")
        print(json.dumps(run_job(spark, args.job, args.tables, args.out)))


if __name__ == "__main__":
    main()
