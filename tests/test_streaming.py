"""Streaming jobs: many batches, a stop and restart, and a replayed batch all give
the batch result."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from sparkmill.plans import ci_runs as R
from sparkmill.plans import workflow_audit as A
from sparkmill.sources.tables import SCHEMAS, read_table
from sparkmill.streaming import audit_stream, runs_state


def _bag(df, cols):
    from collections import Counter
    return Counter(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def run_parts(spark, sf01, tmp_path_factory):
    """The runs table split into six files, rows shuffled across them."""
    out = str(tmp_path_factory.mktemp("run-parts") / "all")
    read_table(spark, sf01, "runs").repartition(6).write.parquet(out)
    return out, sorted(f for f in os.listdir(out) if f.endswith(".parquet"))


def _expected(spark, sf01):
    current = R.runs_current_state(spark, sf01)
    daily = (current.groupBy("repository", F.to_date("created_at").alias("day"))
             .agg(F.count(F.lit(1)).alias("runs"),
                  F.count_if(F.col("conclusion") == "success").alias("success"),
                  F.count_if(F.col("conclusion") == "failure").alias("failure"),
                  F.count_if(~F.col("conclusion").isin("success", "failure")).alias("other"),
                  F.count_if(F.col("conclusion").isNull()).alias("unfinished")))
    return current, daily, runs_state.figures_of(current)


def _check(spark, sf01, work):
    current, daily, figures = _expected(spark, sf01)
    cols = runs_state.STATE_COLUMNS
    assert _bag(runs_state.read_current_state(spark, f"{work}/current"), cols) == _bag(current, cols)
    dcols = ["repository", "day", "runs", "success", "failure", "other", "unfinished"]
    assert _bag(runs_state.read_daily(spark, f"{work}/daily"), dcols) == _bag(daily, dcols)
    fcols = ["repository", "runs", "mean_seconds", "min_seconds", "max_seconds"]
    got = {r.repository: r for r in runs_state.read_figures(spark, f"{work}/figures").collect()}
    want = {r.repository: r for r in figures.collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert (g.runs, g.min_seconds, g.max_seconds) == (w.runs, w.min_seconds, w.max_seconds)
        assert g.mean_seconds == pytest.approx(w.mean_seconds)


def _start(spark, source, work, per_trigger):
    q = runs_state.run_current_state_stream(spark, source, f"{work}/checkpoint", f"{work}/current",
                                            daily_table=f"{work}/daily", figures_table=f"{work}/figures",
                                            max_files_per_trigger=per_trigger)
    q.awaitTermination()
    assert q.exception() is None


@pytest.mark.parametrize("ids_per_bucket", [20_000, 1_000_000])
def test_many_batches_equal_batch_result(spark, sf01, run_parts, tmp_path, monkeypatch, ids_per_bucket):
    monkeypatch.setattr(runs_state, "IDS_PER_BUCKET", ids_per_bucket)
    folder, _ = run_parts
    work = str(tmp_path / "work")
    _start(spark, folder, work, per_trigger=1)
    _check(spark, sf01, work)


def test_stop_and_restart_resumes_without_loss(spark, sf01, run_parts, tmp_path):
    folder, parts = run_parts
    source = tmp_path / "arriving"
    source.mkdir()
    work = str(tmp_path / "work")
    for name in parts[:2]:
        shutil.copy(os.path.join(folder, name), source / name)
    _start(spark, str(source), work, per_trigger=1)
    for name in parts[2:]:
        shutil.copy(os.path.join(folder, name), source / name)
    _start(spark, str(source), work, per_trigger=2)
    _check(spark, sf01, work)


def test_replayed_batch_rewrites_the_same_version(spark, tmp_path):
    work = str(tmp_path / "t")
    sink = runs_state.CurrentRunsSink(f"{work}/current", f"{work}/daily", f"{work}/figures")
    import datetime as dt
    t0 = dt.datetime(2024, 5, 1, 12)
    # Made-up run records: attempt 1 fails, then a re-run succeeds.
    first = spark.createDataFrame([(1, "o/r", 7, "CI", 1, 1, "completed", "failure", t0,
                                    t0 + dt.timedelta(seconds=30), "main", "push", None)], SCHEMAS["runs"])
    second = spark.createDataFrame([(1, "o/r", 7, "CI", 1, 2, "completed", "success", t0,
                                     t0 + dt.timedelta(seconds=90), "main", "push", None)], SCHEMAS["runs"])
    sink(first, 0)
    sink(second, 1)
    sink(second, 1)
    assert [(r.run_attempt, r.conclusion) for r in runs_state.read_current_state(spark, f"{work}/current")
            .collect()] == [(2, "success")]
    day = runs_state.read_daily(spark, f"{work}/daily").collect()
    assert [(r.runs, r.success, r.failure) for r in day] == [(1, 1, 0)]
    fig = runs_state.read_figures(spark, f"{work}/figures").collect()
    assert [(r.runs, r.mean_seconds) for r in fig] == [(1, 90.0)]


def test_audit_stream_equals_batch_audit(spark, sf01, tmp_path):
    files = read_table(spark, sf01, "workflow_files")
    parts = str(tmp_path / "files")
    files.repartition(5).write.parquet(parts)
    work = tmp_path / "audit"
    source = tmp_path / "arriving"
    source.mkdir()
    names = sorted(f for f in os.listdir(parts) if f.endswith(".parquet"))
    for batch in (names[:2], names[2:]):
        for name in batch:
            shutil.copy(os.path.join(parts, name), source / name)
        q = audit_stream.start_audit_stream(spark, str(source), str(work / "findings"),
                                            str(work / "checkpoint"), max_files_per_trigger=1)
        q.awaitTermination()
    cols = ["repository", "filename", "finding_pos", "kind", "job", "step_pos", "keyword", "message", "detail"]
    got = _bag(audit_stream.read_findings(spark, str(work / "findings")), cols)
    assert got == _bag(A.workflow_audit(spark, sf01), cols)


def test_a_batch_writes_only_its_buckets_and_old_versions_go_later(spark, tmp_path, monkeypatch):
    import datetime as dt
    monkeypatch.setattr(runs_state, "IDS_PER_BUCKET", 100)
    work = str(tmp_path / "t")
    sink = runs_state.CurrentRunsSink(f"{work}/current", f"{work}/daily", f"{work}/figures")
    t0 = dt.datetime(2024, 5, 1, 12)

    def batch(*attempts):
        # Made-up run records, one for each (run id, attempt).
        return spark.createDataFrame([(run_id, "o/r", 7, "CI", run_id, attempt, "completed", "success", t0,
                                       t0 + dt.timedelta(seconds=10 * attempt), "main", "push", None)
                                      for run_id, attempt in attempts], SCHEMAS["runs"])

    def versions():
        return {(v, b) for v in os.listdir(f"{work}/current") for b in os.listdir(f"{work}/current/{v}")
                if b.startswith("bucket=")}

    sink(batch((1, 1), (150, 1), (250, 1)), 0)
    sink(batch((1, 2), (2, 1), (1, 2)), 1)
    # Batch 1 could still run again, so what it replaced is there until batch 2 starts.
    assert versions() == {("v=0", "bucket=0"), ("v=0", "bucket=1"), ("v=0", "bucket=2"), ("v=1", "bucket=0")}
    sink(batch((250, 1), (150, 3)), 2)
    assert versions() == {("v=0", "bucket=1"), ("v=0", "bucket=2"), ("v=1", "bucket=0"), ("v=2", "bucket=1"), ("v=2", "bucket=2")}
    sink(batch((2, 1)), 3)
    assert not os.path.exists(f"{work}/current/v=0")
    rows = {r.run_id: r.run_attempt for r in runs_state.read_current_state(spark, f"{work}/current").collect()}
    assert rows == {1: 2, 2: 1, 150: 3, 250: 1}
    figures = runs_state.read_figures(spark, f"{work}/figures").collect()
    assert [(r.runs, r.mean_seconds, r.min_seconds, r.max_seconds) for r in figures] == [(4, 17.5, 10.0, 30.0)]
    assert [(r.runs, r.success) for r in runs_state.read_daily(spark, f"{work}/daily").collect()] == [(4, 4)]


def test_a_new_writer_takes_over_a_table(spark, tmp_path):
    import datetime as dt
    work, t0 = str(tmp_path / "t"), dt.datetime(2024, 5, 1, 12)
    for number, attempt in enumerate((1, 3, 2)):
        # Made-up records of one run; every batch has a writer of its own, as after a restart.
        runs_state.CurrentRunsSink(f"{work}/current")(spark.createDataFrame(
            [(5, "o/r", 7, "CI", 5, attempt, "completed", "failure", t0, t0, None, "push", None)], SCHEMAS["runs"]), number)
    assert [r.run_attempt for r in runs_state.read_current_state(spark, f"{work}/current").collect()] == [3]
