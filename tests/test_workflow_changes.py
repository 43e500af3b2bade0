"""Changes between workflow files, action versions, and files that would unfold without end. All files are made up."""

import time

import pytest
import yaml

from sparkmill.functions.workflow_yaml import fingerprint, parse_workflow
from sparkmill.plans.workflow_audit import audit_frame, parse_files
from sparkmill.plans.workflow_changes import action_versions, compared_jobs

BEFORE = """
on: push
jobs:
  build:
    runs-on: ubuntu
    steps:
      - name: one
        run: make
      - {run: make test, name: two}
  lint: {runs-on: ubuntu, steps: [{run: a}, {run: b}]}
  test:
    needs: build
    runs-on: ubuntu
    steps: [{run: pip install x}]
  old: {runs-on: ubuntu}
  note: plain text
"""

AFTER = """
# the same job with its keys in another order, and a comment
jobs:
  build:
    steps:
      - run: make     # as before
        name: one
      - name: two
        run: make test
    runs-on: "ubuntu"
  lint: {runs-on: ubuntu, steps: [{run: b}, {run: a}]}
  test:
    runs-on: ubuntu
    steps: [{uses: actions/cache@v4}, {run: pip install x}]
  new: {needs: [test], runs-on: ubuntu}
"""


def test_jobs_are_compared_by_their_data(spark):
    files = [("a/app", "ci.yml", BEFORE), ("lab/app", "ci.yml", AFTER), ("a/app", "only.yml", BEFORE),
             ("a/app", "broken.yml", "jobs: ["), ("lab/app", "broken.yml", BEFORE), ("z/other", "ci.yml", AFTER)]
    pairs = spark.createDataFrame([("a/app", "lab/app"), ("b/app", "lab/app")], "repository string, fork string")
    got = compared_jobs(spark.createDataFrame(files, "repository string, filename string, content string"), pairs)
    assert {tuple(r) for r in got.collect()} == {
        ("a/app", "ci.yml", "build", "same", False, False, 0, 0),
        ("a/app", "ci.yml", "lint", "changed", False, False, 0, 0),
        ("a/app", "ci.yml", "test", "changed", False, True, 1, 0),
        ("a/app", "ci.yml", "old", "removed", False, None, 0, None),
        ("a/app", "ci.yml", "new", "added", None, False, None, 1)}


def test_fingerprints():
    def of(text):
        return fingerprint(yaml.safe_load(text))

    assert of("{a: 1, b: [x, y]}") == of("b:\n- x\n- y\na: 1") == of("&k {b: [x, y], a: 1}")
    different = ["{a: 1}", "{a: '1'}", "{a: true}", "{a: null}", "{a: [1]}", "{a: {1: null}}", "{1: a}", "[a, 1]", "{a: 1, b: 1}",
                 "{a: '1|1:2'}", "{a: 2024-01-01}", "{a: '2024-01-01'}", "[[a], b]", "[[a, b]]"]
    assert len({of(text) for text in different}) == len(different)
    assert of("{x: &s [1, 2], y: *s}") == of("{x: [1, 2], y: [1, 2]}")


def _merging(levels):
    """Every mapping merges ten copies of the one before it."""
    lines = ["a0: &a0 {k: 1}"]
    lines += [f"a{i}: &a{i} {{<<: [{', '.join([f'*a{i - 1}'] * 10)}]}}" for i in range(1, levels + 1)]
    return "\n".join([*lines, "jobs: {build: {runs-on: ubuntu}}"])


def test_merge_keys_cannot_stall_the_audit(spark):
    began = time.time()
    found = parse_workflow(_merging(10))
    assert time.time() - began < 1
    assert found["status"] == "parse_error" and "merge keys" in found["detail"]
    files = [("a/b", "bad.yml", _merging(12)), ("a/b", "good.yml", _merging(2))]
    rows = audit_frame(parse_files(spark.createDataFrame(files, "repository string, filename string, content string"))).collect()
    assert {(r.filename, r.kind) for r in rows} == {("bad.yml", "parse_error"), ("good.yml", "matrix")}


def test_merge_keys_within_bounds_are_followed():
    text = "base: &b {runs-on: ubuntu, needs: x}\njobs:\n  build: {<<: *b, needs: y}\n  self: &s {runs-on: z, env: *b}"
    jobs = parse_workflow(text)["jobs"]
    assert [(j["runs_on"], j["needs"]) for j in jobs] == [("ubuntu", ["y"]), ("z", [])]


@pytest.mark.parametrize("text", ["", "# nothing", "jobs: &j {a: *j}", "a: 1\n---\njobs: {}", "jobs: !!python/object:x {}"])
def test_odd_documents_have_a_status(text):
    assert parse_workflow(text)["status"] in ("no_jobs", "parse_error", "ok", "bad_shape")


def test_action_versions(spark):
    def file(*uses):
        return "jobs:\n  a:\n    steps:\n" + "".join(f"      - uses: {u}\n" for u in uses)

    files = [("a/x", "1.yml", file("actions/Checkout@v4", "actions/checkout@v4", "actions/checkout@4.1.0", "./local/Action")),
             ("a/x", "2.yml", file("ACTIONS/checkout@v4", "actions/checkout@master", "tool/x@v1.2-beta", "me@home/x@v2")),
             ("b/y", "1.yml", file("actions/checkout@v2", "actions/checkout@v4", "tool/x@1", "tool/x@8f4b7f84864484a7bf31766abe9204da3cbe65b3")
              + "      - with: {uses: nested/one@v1}\n      # - uses: commented/out@v1\n      - uses: end/x@\n")]
    got = action_versions(parse_files(spark.createDataFrame(files, "repository string, filename string, content string")))
    assert {tuple(r) for r in got.collect()} == {
        ("actions/checkout", "v4", 4, 3, 2, 0), ("actions/checkout", "4.1.0", 1, 1, 1, 0), ("actions/checkout", "v2", 1, 1, 1, 2),
        ("actions/checkout", "master", 1, 1, 1, None), ("./local/Action", None, 1, 1, 1, None),
        ("tool/x", "v1.2-beta", 1, 1, 1, None), ("tool/x", "1", 1, 1, 1, 0), ("me@home/x", "v2", 1, 1, 1, 0),
        ("tool/x", "8f4b7f84864484a7bf31766abe9204da3cbe65b3", 1, 1, 1, None), ("end/x", "", 1, 1, 1, None)}
