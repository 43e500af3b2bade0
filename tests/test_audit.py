"""Workflow audit: made-up documents with the rows they must give."""

from collections import Counter

import pytest

from sparkmill.plans import workflow_audit as A
from sparkmill.sources.tables import SCHEMAS

# Made-up workflow documents, one per shape the rules must handle.
DOCS = {
    "three-mvn.yml": """
jobs:
  build:
    runs-on: ubuntu-latest
    steps:
      - uses: actions/checkout@v4
      - run: mvn -B package
      - run: mvn verify
      - run: mvn site -Pmaven-docs
""",
    "cache-first.yml": """
jobs:
  test:
    runs-on: ubuntu-latest
    steps:
      - uses: actions/cache@v4
        with: {path: ~/.npm}
      - run: npm ci
""",
    "commented-cache.yml": """
jobs:
  test:
    runs-on: ubuntu-latest
    steps:
      # - uses: actions/cache@v4
      - run: npm install
      - uses: actions/cache@v4
""",
    "nested-run.yml": """
jobs:
  test:
    runs-on: ubuntu-latest
    steps:
      - uses: some/action@v1
        with:
          run: pip install tox
      - name: Setup
        uses: actions/setup-python@v5
        with: {cache: pip}
""",
    "twice.yml": """
jobs:
  t:
    steps:
      - run: |
          pip install -r a.txt
          pip install -r b.txt
""",
    "needs.yml": """
jobs:
  lint: {runs-on: [self-hosted, linux], steps: []}
  unit:
    strategy: {matrix: {include: [{py: "3.12"}]}}
    runs-on: ${{ matrix.os }}
  e2e: {needs: lint}
  deploy: {needs: [lint, unit, e2e]}
  loop1: {needs: loop2}
  loop2: {needs: loop1}
  orphan: {needs: missing}
  plain: just a string
""",
    "bad-yaml.yml": "jobs:\n  a: [unclosed\n",
    "tabs.yml": "jobs:\n\tbuild:\n\t\truns-on: x\n",
    "empty.yml": "",
    "no-jobs.yaml": "name: nothing here\non: push\n",
    "jobs-null.yml": "jobs:\n",
    "run-number.yml": "jobs:\n  a:\n    steps:\n      - run: 42\n",
    "name-null.yml": "jobs:\n  a:\n    steps:\n      - name:\n        run: npm ci\n",
    "bom-crlf.yml": "\ufeffjobs:\r\n  a:\r\n    steps:\r\n      - run: yarn install\r\n",
    "README.md": "jobs: not audited",
}


@pytest.fixture(scope="module")
def docs_parsed(spark):
    files = spark.createDataFrame([("made/up", name, text) for name, text in DOCS.items()],
                                  SCHEMAS["workflow_files"])
    return files, A.parse_files(files).cache()


def test_document_reports(docs_parsed):
    _, parsed = docs_parsed
    rows = A.audit_frame(parsed).select("filename", "finding_pos", "kind", "job", "step_pos", "keyword").collect()
    report = {}
    for r in sorted(rows, key=lambda r: (r.filename, r.finding_pos)):
        report.setdefault(r.filename, []).append((r.kind, r.job, r.step_pos, r.keyword))
    assert report["commented-cache.yml"] == [("caching", "test", 0, "npm install"), ("matrix", "test", None, None)]
    assert report["twice.yml"] == [("caching", "t", 0, "pip install"), ("matrix", "t", None, None)]
    assert report["cache-first.yml"] == [("matrix", "test", None, None)]


# Made up to exhaust a parser: deep nesting, and aliases that double at every level.
HOSTILE = {
    "deep.yml": "jobs: " + "[" * 12_000 + "]" * 12_000,
    "deeper.yml": "jobs: " + "[" * 100_000 + "]" * 100_000,
    "aliases.yml": "a0: &a0 [x, x]\n" + "".join(f"a{i}: &a{i} [*a{i - 1}, *a{i - 1}]\n" for i in range(1, 40))
                   + "jobs:\n  a:\n    runs-on: *a39\n    steps:\n      - with: *a39\n",
    "healthy.yml": "jobs:\n  a:\n    steps:\n      - run: yarn install\n",
}


def test_hostile_documents_get_their_own_rows(spark):
    files = spark.createDataFrame([("made/up", name, text) for name, text in HOSTILE.items()],
                                  SCHEMAS["workflow_files"])
    status = {r.filename: r.status for r in A.parse_files(files).collect()}
    assert status == {"deep.yml": "parse_error", "deeper.yml": "parse_error", "aliases.yml": "bad_shape",
                      "healthy.yml": "ok"}


def test_parsed_files_are_handed_on_in_small_parts():
    import pyarrow as pa
    from sparkmill.functions import workflow_yaml
    contents = ["jobs: {a: {steps: [{run: make}]}}"] * 1200 + ["# long\n" * 50_000, "jobs: {}", None]
    rows = pa.record_batch({"repository": ["o/r"] * 1203, "filename": [f"{i}.yml" for i in range(1203)], "content": contents})
    parts = [part.column("filename").to_pylist() for part in workflow_yaml.parse_batches([rows, rows.slice(0, 0)])]
    assert [name for part in parts for name in part] == rows.column("filename").to_pylist()
    assert max(map(len, parts)) <= 500 and len(parts) >= 3


def test_document_statuses(docs_parsed):
    _, parsed = docs_parsed
    status = {r.filename: r.status for r in parsed.collect()}
    assert "README.md" not in status
    assert status["bad-yaml.yml"] == status["tabs.yml"] == "parse_error"
    assert status["empty.yml"] == status["no-jobs.yaml"] == "no_jobs"
    assert status["jobs-null.yml"] == status["run-number.yml"] == status["name-null.yml"] == "bad_shape"
    assert status["bom-crlf.yml"] == "ok"


def test_document_findings(docs_parsed):
    _, parsed = docs_parsed
    rows = A.audit_frame(parsed).collect()
    kinds = Counter((r.filename, r.kind) for r in rows)
    assert kinds[("three-mvn.yml", "caching")] == 4 and kinds[("three-mvn.yml", "matrix")] == 1
    assert kinds[("cache-first.yml", "caching")] == 0
    assert kinds[("commented-cache.yml", "caching")] == 1
    assert kinds[("nested-run.yml", "caching")] == 0
    assert kinds[("twice.yml", "caching")] == 1
    assert kinds[("needs.yml", "matrix")] == 0 and kinds[("needs.yml", "dependency")] == 5
    no_jobs = [r for r in rows if r.filename == "no-jobs.yaml"]
    assert [(r.finding_pos, r.kind, r.message) for r in no_jobs] == [(1, "no_jobs", "No jobs found")]
    deploy = [r.message for r in rows if r.filename == "needs.yml" and r.job == "deploy"]
    assert deploy == ["Job 'deploy' depends on ['lint', 'unit', 'e2e']"]


def test_document_profiles_and_levels(docs_parsed):
    _, parsed = docs_parsed
    prof = {(r.filename, r.job): r for r in A.job_profile_frame(parsed).collect()}
    assert prof[("needs.yml", "lint")].runs_on == "['self-hosted', 'linux']"
    assert prof[("needs.yml", "unit")].runs_on == "${{ matrix.os }}" and prof[("needs.yml", "unit")].has_matrix
    assert prof[("needs.yml", "e2e")].runs_on == "unknown" and prof[("needs.yml", "e2e")].needs == ["lint"]
    assert ("needs.yml", "plain") not in prof
    assert prof[("nested-run.yml", "test")].uses_cache is False
    assert prof[("three-mvn.yml", "build")].steps == ["actions/checkout@v4", "unnamed", "unnamed", "unnamed"]
    wp = {r.filename: r for r in A.workflow_profile_frame(parsed).collect()}
    assert wp["needs.yml"].job_count == 8 and wp["needs.yml"].has_sequential_deps
    from pyspark.sql import functions as F
    jm = A.mapping_jobs(F.col("jobs"))
    lv = (parsed.where("filename = 'needs.yml'")
          .select(F.arrays_zip(jm.alias("j"), A.dependency_levels(F.col("jobs")).alias("lv")).alias("z"))
          .first().z)
    got = {z.j.name: z.lv for z in lv}
    assert got == {"lint": 0, "unit": 0, "e2e": 1, "deploy": 2, "loop1": None, "loop2": None, "orphan": None}


def test_snapshot_matches_reference_sql(spark, sf01):
    from tests.oracle import assert_same, duck
    assert_same(A.workflow_file_snapshot(spark, sf01), duck(sf01), A.WORKFLOW_FILE_SNAPSHOT_SQL)


def test_summary_counts_files_problems_and_findings(spark, tmp_path):
    names = ["three-mvn.yml", "needs.yml", "bad-yaml.yml", "README.md"]
    rows = [("made/up", name, DOCS[name]) for name in names] + [("other/one", "empty.yml", "")]
    spark.createDataFrame(rows, SCHEMAS["workflow_files"]).write.parquet(str(tmp_path / "workflow_files.parquet"))
    got = {r.repository: (r.files, r.problem_files, r.caching_findings, r.dependency_findings, r.matrix_findings)
           for r in A.repo_audit_summary(spark, str(tmp_path)).collect()}
    assert got == {"made/up": (3, 1, 4, 5, 1), "other/one": (1, 1, 0, 0, 0)}
