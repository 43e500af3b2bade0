"""Readers and writers: CSV round trips, rejected lines, workflow file scans,
spreadsheet workbooks and JSON exports."""

import json
import os

import pytest

from sparkmill.sources import ci_export, workbooks, workflow_files
from tests.xlsx_builder import workbook

# Made-up text chosen to break naive CSV handling.
ODD_TEXT = ["a,b", 'q"uote', "line\nbreak", "crlf\r\nend", " pad ", "cr\ronly", "emoji 😀 中文", '"', "", None]


def test_workflow_scan_reads_hidden_folders_and_empty_files(spark, tmp_path):
    wf = tmp_path / "own" / "rep" / ".github" / "workflows"
    wf.mkdir(parents=True)
    (wf / "ci.yml").write_bytes("\ufeffjobs:\r\n  a: {}\r\n".encode("utf-8"))
    (wf / "empty.yaml").write_bytes(b"")
    (wf / "README.md").write_text("not a workflow")
    (wf / "old.yml.bak").write_text("jobs:")
    (wf / "UPPER.YML").write_text("jobs:")
    rows = workflow_files.scan_workflow_files(spark, str(tmp_path)).collect()
    got = {(r.repository, r.filename): r.content for r in rows}
    assert got == {("own/rep", "ci.yml"): "\ufeffjobs:\r\n  a: {}\r\n", ("own/rep", "empty.yaml"): ""}


def test_workbooks_first_sheet_typed(spark, tmp_path):
    header = ["CustomerID", "Gender", "Age", "PurchaseAmount"]
    (tmp_path / "a.xlsx").write_bytes(workbook(
        [header, [1, " Female", 30, 12.5], [2, None, None, 3], [3, "Male", 41, 1e3]],
        shared=header + ["Male"], extra_sheet_rows=[["ignored"], [99]]))
    (tmp_path / "b.xlsx").write_bytes(workbook([header, [4, "électronique", 22, 7.25]], shared=header))
    df = workbooks.read_workbooks(spark, str(tmp_path),
                                  "CustomerID bigint, Age int, Gender string, PurchaseAmount double")
    got = sorted(tuple(r) for r in df.collect())
    assert got == [(1, 30, " Female", 12.5), (2, None, None, 3.0), (3, 41, "Male", 1000.0),
                   (4, 22, "électronique", 7.25)]


def test_workbook_sheet_by_name_with_dates(spark, tmp_path):
    import datetime as dt
    formats = [22, "yyyy-mm-dd hh:mm", '0.0 "days"', "[Red]#,##0", "[h]:mm"]
    half = 45292.5  # noon of 1 January 2024
    data = [["id", "at", "shown"], [1, (half, 1), (half, 2)], [2, (45292 + 1 / 86400, 2), (half, 3)], [3, None, (half, 4)],
            [4, (45292.999999, 1), (1.5, 5)]]
    other = [["id", "at", "shown"], [99, (1, 1), "no"]]
    (tmp_path / "a.xlsx").write_bytes(workbook(data, extra_sheet_rows=other, names=("Jobs", "Notes"), formats=formats))
    (tmp_path / "b.xlsx").write_bytes(workbook(other, extra_sheet_rows=[data[0], [5, (half - 1462, 1), "é"]],
                                               names=("Notes", "jobs"), formats=formats, since_1904=True))
    schema = "id bigint, at timestamp, shown string"
    got = sorted(tuple(r) for r in workbooks.read_workbooks(spark, str(tmp_path), schema, sheet="Jobs").collect())
    noon = dt.datetime(2024, 1, 1, 12)
    assert got == [(1, noon, "2024-01-01 12:00:00"), (2, dt.datetime(2024, 1, 1, 0, 0, 1), "45292.5"), (3, None, "45292.5"),
                   (4, dt.datetime(2024, 1, 2), "1899-12-31 12:00:00"), (5, noon, "é")]
    with pytest.raises(Exception, match="no sheet 'Runs'"):
        workbooks.read_workbooks(spark, str(tmp_path), schema, sheet="Runs").collect()


def test_ci_export_flattens_and_rejects(spark, tmp_path):
    export = tmp_path / "export"
    records = {
        # Made-up export records shaped like the hosting service's objects.
        "runs": [
            {"id": 10, "repository": {"full_name": "o/r"}, "workflow_id": 1, "name": "CI", "run_number": 3,
             "run_attempt": 1, "status": "completed", "conclusion": "success",
             "created_at": "2024-02-01T10:00:00Z", "updated_at": "2024-02-01T10:01:30.5Z",
             "head_branch": None, "event": "push", "head_commit": {"message": "fix, \"quoted\"\nline"}},
            {"id": "eleven", "repository": {"full_name": "o/r"}},
            {"id": 12, "repository": {"full_name": "o/r"}, "workflow_id": 1, "name": "CI", "run_number": 4,
             "run_attempt": 2, "status": "queued", "conclusion": None, "created_at": "2024-02-02T00:00:00Z",
             "updated_at": "2024-02-02T00:00:00Z", "head_branch": "dev", "event": "push", "head_commit": None},
        ],
        "repos": [], "workflows": [], "run_jobs": [],
    }
    for entity, rows in records.items():
        (export / entity).mkdir(parents=True)
        (export / entity / "part-0.json").write_text("".join(json.dumps(r) + "\n" for r in rows))
    rejected = ci_export.ingest_export(spark, str(export), str(tmp_path / "tables"))
    assert rejected == {"repos": 0, "workflows": 0, "runs": 1, "run_jobs": 0}
    runs = {r.run_id: r for r in spark.read.parquet(str(tmp_path / "tables" / "runs")).collect()}
    assert set(runs) == {10, 12}
    assert runs[10].repository == "o/r" and runs[10].commit_message == 'fix, "quoted"\nline'
    assert (runs[10].updated_at - runs[10].created_at).total_seconds() == pytest.approx(90.5)
    assert runs[12].commit_message is None and runs[12].conclusion is None


def test_ci_export_keeps_no_copy_of_its_records(spark, tmp_path, monkeypatch):
    # Made-up job records; one has a wrong time, its last field.
    jobs = [{"id": i, "run_id": 1, "completed_at": "soon" if i == 3 else "2024-02-01T10:00:00Z"} for i in range(5)]
    (tmp_path / "export" / "run_jobs").mkdir(parents=True)
    (tmp_path / "export" / "run_jobs" / "part-0.json").write_text("".join(json.dumps(j) + "\n" for j in jobs))
    kept = []
    for name in ("cache", "persist"):
        monkeypatch.setattr(type(spark.range(1)), name, lambda df, *level: kept.append(df) or df)
    assert ci_export.ingest_export(spark, str(tmp_path / "export"), str(tmp_path / "out"), ["run_jobs"]) == {"run_jobs": 1}
    assert not kept
    assert {r.job_id for r in spark.read.parquet(str(tmp_path / "out/run_jobs")).collect()} == {0, 1, 2, 4}
    assert [json.loads(r.record) for r in spark.read.parquet(str(tmp_path / "out/_rejected/run_jobs")).collect()] == [jobs[3]]


def test_ci_export_counts_rejects_while_loading(spark, tmp_path, monkeypatch):
    # Made-up records: nulls, a repeated id, an empty line, a wrong number and a broken line.
    lines = ['{"id": 1, "name": null}', '{"id": 1, "name": null}', '{}', '', '{"id": "one"}', '{"id": 2, "na']
    for entity, text in (("run_jobs", "\n".join(lines)), ("repos", "")):
        (tmp_path / "export" / entity).mkdir(parents=True)
        (tmp_path / "export" / entity / "part-0.json").write_text(text)
    read, parquet = [], type(spark.read).parquet
    monkeypatch.setattr(type(spark.read), "parquet", lambda reader, *paths: read.append(paths) or parquet(reader, *paths))
    rejected = ci_export.ingest_export(spark, str(tmp_path / "export"), str(tmp_path / "out"), ["run_jobs", "repos"])
    assert rejected == {"run_jobs": 2, "repos": 0}
    assert not read  # what was written isn't read again to count it
    monkeypatch.undo()
    ids = [r.job_id for r in spark.read.parquet(str(tmp_path / "out/run_jobs")).collect()]
    assert sorted(ids, key=str) == [1, 1, None]
    assert {r.record for r in spark.read.parquet(str(tmp_path / "out/_rejected/run_jobs")).collect()} == set(lines[4:])
    assert spark.read.parquet(str(tmp_path / "out/_rejected/repos")).count() == 0


def test_inline_table_keeps_column_order(spark):
    from sparkmill.sources.inline import inline_table
    df = inline_table(spark, {"Name": ["Ann", "Bo"], "Age": [31, 27]})
    assert df.columns == ["Name", "Age"] and [tuple(r) for r in df.collect()] == [("Ann", 31), ("Bo", 27)]
    with pytest.raises(ValueError):
        inline_table(spark, {"a": [1], "b": [1, 2]})


def test_workflow_scan_keeps_underscored_and_empty_files(spark, tmp_path):
    from sparkmill.sources.workflow_files import scan_workflow_files
    folder = tmp_path / "owner" / "repo" / ".github" / "workflows"
    folder.mkdir(parents=True)
    (tmp_path / "owner" / "plain").mkdir()
    for name, text in {"_reusable.yml": "jobs: {}\r\n", "empty.yaml": "", "ci.yml": "é", "notes.md": "x"}.items():
        (folder / name).write_bytes(text.encode())
    want = {("owner/repo", "_reusable.yml", "jobs: {}\r\n"), ("owner/repo", "empty.yaml", ""), ("owner/repo", "ci.yml", "é")}
    for root in (str(tmp_path), f"file://{tmp_path}"):
        assert {tuple(r) for r in scan_workflow_files(spark, root).collect()} == want
