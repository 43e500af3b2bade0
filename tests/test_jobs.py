"""Jobs write what downstream readers need, and nothing for empty reports."""

import os

from sparkmill.jobs import run_job


def test_audit_job_stores_snapshots_and_findings(spark, sf01, tmp_path):
    out = str(tmp_path)
    summary = run_job(spark, "workflow_audit", sf01, out)
    assert summary["findings"] > 0
    names = {r.snapshot_name for r in spark.read.parquet(f"{out}/workflow_snapshots").collect()}
    assert "quillstone-dev_larkspur_ci.yml" in names


def test_clean_job_writes_table(spark, sf01, tmp_path):
    out = str(tmp_path)
    assert run_job(spark, "purchases_clean", sf01, out)["rows"] > 0
    assert os.path.isdir(f"{out}/purchases_clean")


def test_fork_snapshot_job_stores_found_files(spark, sf01, tmp_path):
    out = str(tmp_path)
    run_job(spark, "fork_workflow_snapshot", sf01, out)
    rows = spark.read.parquet(f"{out}/fork_snapshots").collect()
    assert rows and all(r.chars == len(r.content) and "__" in r.snapshot_name for r in rows)


def test_run_state_stream_job(spark, sf01, tmp_path):
    from sparkmill.jobs import run_stream
    from sparkmill.plans import ci_runs
    from sparkmill.streaming import runs_state
    out = str(tmp_path / "state")
    source = tmp_path / "incoming"
    spark.read.parquet(f"{sf01}/runs.parquet").repartition(3).write.parquet(str(source))
    summary = run_stream(spark, "run_state_stream", str(source), out, max_files_per_trigger=1)
    assert summary["batches"] >= 3
    assert runs_state.read_current_state(spark, f"{out}/current").count() == \
        ci_runs.runs_current_state(spark, sf01).count()
