"""CI run and repository jobs: reference SQL parity, edge cases and plan shape."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sparkmill.plans import ci_files as CF
from sparkmill.plans import ci_repos as CR
from sparkmill.plans import ci_runs as R
from sparkmill.sources.tables import SCHEMAS
from tests.oracle import assert_same, duck

RUN_PAIRS = [(getattr(R, n), getattr(R, n.upper() + "_SQL")) for n in [
    "runs_current_state", "repo_duration_stats", "job_duration_stats", "workflow_conclusion_counts",
    "run_job_timings", "resolve_workflows", "baseline_runs", "baseline_duration_stats",
    "baseline_run_counts", "post_change_runs", "post_change_runs_conclusion", "post_change_runs_50",
    "post_change_cart_runs", "baseline_post_change_comparison", "run_report_csv_export"]]
REPO_PAIRS = [(getattr(CR, n), getattr(CR, n.upper() + "_SQL")) for n in [
    "repo_search", "active_repos", "recent_build_time", "workflow_text_flags", "repo_feature_flags",
    "candidate_repos", "language_candidate_counts"]]
PAIRS = RUN_PAIRS + REPO_PAIRS + [(CF.fork_workflow_snapshot, CF.FORK_WORKFLOW_SNAPSHOT_SQL)]


@pytest.mark.parametrize("fn,sql", PAIRS, ids=[f.__name__ for f, _ in PAIRS])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, fn, sql, which):
    tables = f"{data_root}/{which}"
    assert_same(fn(spark, tables), duck(tables), sql)


def test_quantiles_within_one_percent_of_rank(spark, sf01):
    got = {r.workflow_id: r for r in R.run_duration_quantiles(spark, sf01).collect()}
    ok = R.successful_runs(R.runs_current_state(spark, sf01)).select("workflow_id", "duration_seconds")
    groups = {}
    for r in ok.collect():
        groups.setdefault(r.workflow_id, []).append(r.duration_seconds)
    assert set(groups) == set(got)
    for wid, values in groups.items():
        values.sort()
        n = len(values)
        row = got[wid]
        assert row.runs == n and row.p50 <= row.p90 <= row.p99
        for p, v in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            pos = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(q - p * n) for q in pos) <= 0.01 * n + 1


def _run(run_id, repo, secs, created, attempt=1, conclusion="success", name="CI"):
    t0 = dt.datetime(2024, 3, 1) + dt.timedelta(hours=created)
    return (run_id, repo, 1, name, run_id, attempt, "completed", conclusion, t0,
            t0 + dt.timedelta(seconds=secs), "main", "push", None)


def test_hour_limit_keeps_exactly_one_hour(spark):
    runs = spark.createDataFrame([_run(1, "o/r", 3600, 1), _run(2, "o/r", 3601, 2), _run(3, "o/r", -5, 3)],
                                 SCHEMAS["runs"])
    got = {r.run_id for r in R.post_change_frame(R.current_runs(runs), 30).collect()}
    assert got == {1, 3}


def test_rerun_replaces_earlier_attempt(spark):
    runs = spark.createDataFrame([_run(1, "o/r", 50, 1, 1, "failure"), _run(1, "o/r", 70, 1, 2),
                                  _run(1, "o/r", 70, 1, 2)], SCHEMAS["runs"])
    rows = R.current_runs(runs).collect()
    assert len(rows) == 1 and rows[0].run_attempt == 2 and rows[0].attempts == 2
    assert rows[0].duration_seconds == 70.0


def test_renumbering_oldest_first_with_listing_ties(spark):
    runs = spark.createDataFrame([_run(5, "o/r", 10, 1), _run(9, "o/r", 10, 1), _run(7, "o/r", 10, 0)],
                                 SCHEMAS["runs"])
    got = [(r.seq, r.run_id) for r in R.post_change_frame(R.current_runs(runs), 30).orderBy("seq").collect()]
    assert got == [(1, 7), (2, 9), (3, 5)]


def test_first_n_plan_limits_rows_before_the_shuffle(spark, sf01):
    plan = R.post_change_runs(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_runs_scan_prunes_columns(spark, sf01):
    plan = R.repo_duration_stats(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    schemas = [line.split("ReadSchema:")[1] for line in plan.splitlines() if "ReadSchema:" in line]
    assert schemas and all("commit_message" not in s for s in schemas)


def _repo(name, stars, language="Python"):
    return (name, language, stars, dt.datetime(2024, 6, 1), f"https://example.test/{name}", None)


def test_screen_looks_only_at_the_top_of_each_language(spark):
    repos = spark.createDataFrame([_repo(f"o/r{i:03d}", 2000 - i) for i in range(61)], SCHEMAS["repos"])
    last = "o/r060"
    workflows = spark.createDataFrame([(1, last, 0, ".github/workflows/ci.yml", "CI", "active")],
                                      SCHEMAS["workflows"])
    runs = spark.createDataFrame([_run(i, last, 60, i) for i in range(60)], SCHEMAS["runs"])
    files = spark.createDataFrame([(last, "ci.yml", "jobs:\n")], SCHEMAS["workflow_files"])
    assert CR.candidate_frame(repos, workflows, runs, files).count() == 0
    assert CR.candidate_frame(repos, workflows, runs, files, scan=61).count() == 1


def test_trivial_build_times_are_screened_out(spark):
    names = ["o/zero", "o/fast", "o/ten"]
    repos = spark.createDataFrame([_repo(n, 500) for n in names], SCHEMAS["repos"])
    workflows = spark.createDataFrame([(i, n, 0, ".github/workflows/ci.yml", "CI", "active")
                                       for i, n in enumerate(names)], SCHEMAS["workflows"])
    runs = []
    for i, (n, secs, ok) in enumerate([("o/zero", 30, "failure"), ("o/fast", 9.96, "success"),
                                       ("o/ten", 10, "success")]):
        runs += [_run(i * 100 + j, n, secs, j, 1, ok) for j in range(50)]
    runs = spark.createDataFrame(runs, SCHEMAS["runs"])
    files = spark.createDataFrame([(n, "ci.yml", "jobs:\n") for n in names], SCHEMAS["workflow_files"])
    got = sorted(r.name for r in CR.candidate_frame(repos, workflows, runs, files).collect())
    assert got == ["o/ten", "o/zero"]


def test_fork_that_lacks_the_file_is_an_error(spark):
    watch = spark.createDataFrame([("up/proj", "ci.yml"), ("up/other", "ci.yml")], SCHEMAS["watchlist"])
    repos = spark.createDataFrame([_repo("up/proj", 10), _repo("ci-tuning-lab/proj", 0),
                                   _repo("up/other", 10)], SCHEMAS["repos"])
    files = spark.createDataFrame([("up/proj", "ci.yml", "a"), ("up/other", "ci.yml", "b")],
                                  SCHEMAS["workflow_files"])
    got = {r.repository: r for r in CF.fork_snapshot_frame(watch, repos, files).collect()}
    assert got["up/proj"].error == "file not found" and got["up/proj"].content is None
    assert got["up/proj"].source_repository == "ci-tuning-lab/proj"
    assert got["up/other"].content == "b" and got["up/other"].snapshot_name == "up_other__ci.yml"


def test_rank_sum_matches_pair_counting(spark):
    from sparkmill.plans.ci_trends import rank_sum_test
    a = [10.0, 12.0, 12.0, 15.0, 30.0]
    b = [12.0, 14.0, 15.0, 15.0, 40.0, 41.0]
    rows = [("o/r", "baseline", v) for v in a] + [("o/r", "post", v) for v in b] + [("o/x", "post", 1.0)]
    df = spark.createDataFrame(rows, "repository string, sample string, seconds double")
    got = rank_sum_test(df, "repository", "sample", "seconds", "baseline", "post").collect()
    assert len(got) == 1
    u = sum(1.0 if y > x else 0.5 if y == x else 0.0 for x in a for y in b)
    assert got[0].u_statistic == pytest.approx(u) and got[0].effect == pytest.approx(u / 30)
    assert (got[0].baseline_runs, got[0].post_runs) == (5, 6) and got[0].z > 0


def test_duration_change_counts_each_run_once(spark, tmp_path):
    from sparkmill.plans.ci_trends import duration_change_significance
    runs = [_run(1, "o/r", 10, 0), _run(2, "o/r", 20, 1), _run(2, "o/r", 25, 1, 2), _run(3, "o/r", 30, 2),
            _run(4, "o/r", 5, 3, 1, "failure"), _run(5, "o/r", 4000, 3), _run(6, "o/other", 10, 0)]
    spark.createDataFrame(runs, SCHEMAS["runs"]).write.parquet(str(tmp_path / "runs.parquet"))
    got = duration_change_significance(spark, str(tmp_path), "2024-03-01 01:00:00").collect()
    assert [(r.repository, r.baseline_runs, r.post_runs, r.u_statistic) for r in got] == [("o/r", 1, 2, 2.0)]


@pytest.mark.parametrize("name", ["weekly_build_time_trend", "duration_change_significance",
                                  "flaky_workflow_reruns"])
def test_trend_queries_match_reference_sql(spark, sf01, name):
    from sparkmill.plans import ci_trends as T
    assert_same(getattr(T, name)(spark, sf01), duck(sf01), getattr(T, name.upper() + "_SQL"))


def test_group_counts_keep_zero_groups_and_total(spark):
    from sparkmill.operators.profile import group_counts
    rows = spark.createDataFrame([("a",), ("a",), ("b",), ("z",)], "k string")
    expected = spark.createDataFrame([("a",), ("b",), ("c",)], "k string")
    got = {r.k: r.n for r in group_counts(rows, ["k"], expected, "n").collect()}
    assert got == {"a": 2, "b": 1, "c": 0, "ALL": 3}


def test_ordered_concat_with_limit(spark):
    from sparkmill.operators.windows import ordered_concat
    df = spark.createDataFrame([("r", "c.yml"), ("r", "a.yml"), ("r", "b.yml"), ("s", "x.yml")],
                               "repository string, filename string")
    got = {r.repository: r.joined for r in
           ordered_concat(df, ["repository"], F.col("filename"), [F.col("filename")], ", ", limit=2).collect()}
    assert got == {"r": "a.yml, b.yml", "s": "x.yml"}


def test_capped_selection_caps_both_ways(spark):
    from sparkmill.operators.windows import capped_selection
    df = spark.createDataFrame([("g", i, i % 2 == 0) for i in range(1, 21)], "g string, r int, ok boolean")
    got = [r.r for r in capped_selection(df, ["g"], [F.col("r")], F.col("ok"), scan=7, keep=10)
           .orderBy("r").collect()]
    assert got == [2, 4, 6]
    got = [r.r for r in capped_selection(df, ["g"], [F.col("r")], F.col("ok"), scan=20, keep=2)
           .orderBy("r").collect()]
    assert got == [2, 4]


def test_flaky_reruns_counts_flips(spark, tmp_path):
    from sparkmill.plans.ci_trends import flaky_workflow_reruns
    rows = [_run(1, "o/r", 10, 1, 1, "failure"), _run(1, "o/r", 12, 1, 2, "success"),
            _run(2, "o/r", 10, 2, 1, "success"), _run(2, "o/r", 10, 2, 1, "success"),
            _run(3, "o/r", 10, 3, 1, "failure"), _run(3, "o/r", 10, 3, 2, "failure")]
    spark.createDataFrame(rows, SCHEMAS["runs"]).write.parquet(str(tmp_path / "runs.parquet"))
    got = flaky_workflow_reruns(spark, str(tmp_path)).first()
    assert (got.runs, got.rerun_runs, got.flipped_runs) == (3, 2, 1)
    assert got.flip_share == pytest.approx(1 / 3)
