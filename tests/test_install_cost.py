"""Runner time of uncached installs, on made-up workflow files and runs."""

from sparkmill.plans.install_cost import install_cost_frame, runner_time, uncached_install_cost
from sparkmill.plans.workflow_audit import parse_files
from sparkmill.sources.tables import SCHEMAS

WORKFLOW = """
jobs:
  test: {steps: [{run: pip install a}, {run: npm install}]}
  docs: {name: Build docs, steps: [{run: pip install b}]}
  idle: {steps: [{run: pip install c}]}
  rest: {steps: [{run: pip install d}]}
  kept: {steps: [{uses: actions/cache@v4}, {run: pip install e}]}
"""


def test_jobs_ranked_by_runner_time(spark):
    files = spark.createDataFrame([("o/r", "ci.yml", WORKFLOW)], "repository string, filename string, content string")
    workflows = spark.createDataFrame([(1, "o/r", ".github/workflows/ci.yml")],
                                      "workflow_id long, repository string, path string")
    # The first run has a repeated row and a second attempt.
    runs = spark.createDataFrame([(1, 1, 1), (1, 1, 1), (1, 2, 1)], "run_id long, run_attempt int, workflow_id long")
    jobs = spark.createDataFrame(
        [(1, 1, "test (3.12)", 0, 4000), (1, 2, "test (3.13)", 0, 3000), (1, 2, "Build docs", 10, 9000),
         (1, 2, "docs", 0, 99999), (1, 2, "idle", 50, 50), (1, 2, "rest", None, 60), (1, 2, "kept", 0, 70)],
        "run_id long, run_attempt int, name string, a long, b long").selectExpr(
        "run_id", "run_attempt", "name", "timestamp_seconds(a) started_at", "timestamp_seconds(b) completed_at")
    got = install_cost_frame(parse_files(files), runner_time(runs, jobs), workflows).collect()
    found = {r.job: (r.timed_jobs, r.runner_seconds, r.cost_rank) for r in got}
    assert found == {"docs": (1, 8990.0, 1), "test": (2, 7000.0, 2), "idle": (0, 0.0, 3), "rest": (0, 0.0, 3)}
    assert {r.job: r.findings for r in got}["test"] >= 2


def test_ranks_agree_with_counting_larger_times(spark, sf001):
    df = uncached_install_cost(spark, sf001)
    assert df.dtypes == [("repository", "string"), ("filename", "string"), ("job", "string"), ("findings", "bigint"),
                         ("timed_jobs", "bigint"), ("runner_seconds", "double"), ("cost_rank", "bigint")]
    rows = df.collect()
    assert rows and all(r.cost_rank == 1 + sum(o.runner_seconds > r.runner_seconds for o in rows) for r in rows)


def test_files_are_parsed_once(spark, sf001):
    plan = uncached_install_cost(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" not in plan and "Window" in plan  # the ranks read the stored costs


def test_odd_rows(spark):
    files = spark.createDataFrame([("o/r", "ci.yml", "jobs: {a: {steps: [{run: npm ci}]}}")] * 2 + [("o/r", "no.yml", None)],
                                  "repository string, filename string, content string")
    workflows = spark.createDataFrame([(1, "o/r", "x/ci.yml"), (2, None, "x/ci.yml"), (3, "o/r", None)],
                                      "workflow_id long, repository string, path string")
    runs = spark.createDataFrame([(1, 1, 1), (2, 1, None), (3, 1, 2), (4, 1, 3)],
                                 "run_id long, run_attempt int, workflow_id long")
    jobs = spark.sql("SELECT id AS run_id, 1 AS run_attempt, IF(id = 5, NULL, 'a') AS name, timestamp_seconds(0) AS "
                     "started_at, timestamp_seconds(id * 10) AS completed_at FROM range(1, 6)")
    costs = install_cost_frame(parse_files(files), runner_time(runs, jobs), workflows)
    assert [tuple(r) for r in costs.collect()] == [("o/r", "ci.yml", "a", 1, 1, 10.0, 1)] * 2
    untimed = install_cost_frame(parse_files(files), runner_time(runs, jobs.limit(0)), workflows)
    assert [tuple(r)[3:] for r in untimed.collect()] == [(1, 0, 0.0, 1)] * 2
    assert install_cost_frame(parse_files(files.limit(0)), runner_time(runs, jobs), workflows).collect() == []
