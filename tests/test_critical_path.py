"""The longest chain of jobs, on made-up workflow files."""

from sparkmill.plans.critical_path import critical_path_frame, job_critical_path, seconds_by_label
from sparkmill.plans.workflow_audit import parse_files
from sparkmill.sources.tables import SCHEMAS

DOCS = {
    "branch.yml": """
jobs:
  build: {name: Build all, steps: []}
  lint: {steps: []}
  test: {needs: build, steps: []}
  ship: {needs: [test, lint], steps: []}
""",
    "cycle.yml": """
jobs:
  a: {needs: b, steps: []}
  b: {needs: a, steps: []}
""",
    "alone.yml": "jobs: {only: {steps: []}}",
}


def test_longest_chain_by_mean_seconds(spark):
    files = spark.createDataFrame([("o/r", name, text) for name, text in DOCS.items()], SCHEMAS["workflow_files"])
    workflows = spark.createDataFrame([(1, "o/r", 0, ".github/workflows/branch.yml", "CI", "active")],
                                      SCHEMAS["workflows"])
    stats = spark.createDataFrame(
        [(1, "Build all", 2, 10.0), (1, "lint", 1, 25.0), (1, "test (3.12, linux)", 1, 20.0), (1, "test (3.13)", 3, 40.0),
         (1, "ship", 1, 5.0), (1, "build", 9, 999.0)], "workflow_id long, job_name string, jobs long, mean_seconds double")
    got = {r.filename: r for r in critical_path_frame(parse_files(files), seconds_by_label(stats, workflows)).collect()}
    assert len(got) == 3
    branch = got["branch.yml"]
    assert (branch.critical_seconds, branch.critical_path, branch.untimed_jobs) == (50.0, ["build", "test", "ship"], 0)
    assert got["cycle.yml"].critical_seconds is None and got["cycle.yml"].critical_path is None
    alone = got["alone.yml"]
    assert (alone.critical_seconds, alone.critical_path, alone.untimed_jobs) == (0.0, ["only"], 1)


def test_one_row_per_file_with_jobs(spark, odd_dir):
    df = job_critical_path(spark, odd_dir)
    assert df.dtypes == [("repository", "string"), ("filename", "string"), ("critical_seconds", "double"),
                         ("critical_path", "array<string>"), ("untimed_jobs", "int")]
    assert df.where("critical_seconds > 0").count() > 0
