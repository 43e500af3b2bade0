"""CI workflow audit: parse every workflow file once, then find missed caching,
chained jobs and missing build matrices with native Spark expressions.

A file is audited when its name ends in '.yml' or '.yaml'. Parsing is the only
Python step (one ``mapInArrow`` pass, files are independent); each file's jobs
and steps then live as ordered arrays inside its own row, so every rule - and
the report order of a file's findings - is computed in that row without a
shuffle. A malformed file becomes a row of its own and never stops the job.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmill.functions import workflow_yaml
from sparkmill.functions.columns import is_yaml_name
from sparkmill.sources.tables import read_table

# Ship the parser by value, so executors need only PyYAML, not this package.
cloudpickle.register_pickle_by_value(workflow_yaml)

# Package-manager commands that install dependencies, in report order
# (the trailing spaces of 'mvn ' and 'gradle ' are part of the keyword).
DEPENDENCY_KEYWORDS = ["pip install", "npm install", "npm ci", "yarn install", "mvn ", "gradle ",
                       "maven", "composer install", "bundle install", "go mod download"]

FINDING = "struct<kind:string, job:string, job_pos:int, step_pos:int, keyword:string, message:string>"


def parse_files(files: DataFrame) -> DataFrame:
    """One row per audited file: status, job count, detail and its ordered jobs and steps."""
    audited = files.where(is_yaml_name("filename")).select("repository", "filename", "content")
    return spread_for_python(audited).mapInArrow(workflow_yaml.parse_batches, workflow_yaml.PARSED_SCHEMA)


def spread_for_python(df: DataFrame) -> DataFrame:
    """Give CPU-heavy Python work at least one partition per core.

    Scans split by bytes, and workflow text is small in bytes but costly to
    parse, so a small table can arrive as a single partition. Only then are
    rows dealt round-robin across the cluster's parallelism; large inputs keep
    their scan partitions and no shuffle is added.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def audited_file_snapshot(files: DataFrame) -> DataFrame:
    """Each audited file's text under the name '<owner>_<repo>_<filename>', with its length."""
    audited = files.where(is_yaml_name("filename"))
    name = F.concat(F.translate(F.col("repository"), "/", "_"), F.lit("_"), F.col("filename"))
    return audited.select("repository", "filename", name.alias("snapshot_name"), "content",
                          F.length("content").cast("int").alias("chars"))


def parsed_workflows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_files(read_table(spark, tables_dir, "workflow_files"))


# --- rules as Column expressions over one file's or one job's arrays --------

def _keywords() -> Column:
    return F.array(*[F.struct(F.lit(i + 1).alias("pos"), F.lit(k).alias("kw"))
                     for i, k in enumerate(DEPENDENCY_KEYWORDS)])


def is_cache_step(s: Column) -> Column:
    """A mapping step whose 'uses' names actions/cache or whose text holds 'cache:'."""
    return s["is_mapping"] & (F.coalesce(s["uses"], F.lit("")).contains("actions/cache")
                              | F.coalesce(s["step_text"], F.lit("")).contains("cache:"))


def step_keywords(s: Column) -> Column:
    """The dependency keywords found in a mapping step's own lower-cased 'run'."""
    return F.filter(_keywords(), lambda k: s["is_mapping"] & F.coalesce(
        F.lower(s["run"]).contains(k["kw"]), F.lit(False)))


def job_has_matrix(j: Column) -> Column:
    return F.coalesce(j["strategy_text"].contains("matrix"), F.lit(False))


def job_uses_cache(j: Column) -> Column:
    return F.exists(j["steps"], is_cache_step)


def job_installs_deps(j: Column) -> Column:
    return F.exists(j["steps"], lambda s: F.size(step_keywords(s)) > 0)


def mapping_jobs(jobs: Column) -> Column:
    return F.filter(jobs, lambda j: j["is_mapping"])


def step_labels(j: Column) -> Column:
    return F.transform(F.filter(j["steps"], lambda s: s["is_mapping"]),
                       lambda s: F.substring(F.coalesce(s["name"], s["uses"], F.lit("unnamed")), 1, 60))


def caching_findings(j: Column) -> Column:
    """Installs in job ``j`` with no cache step at or before them, in step then keyword order."""
    def per_step(s):
        cached = F.exists(j["steps"], lambda c: (c["pos"] <= s["pos"]) & is_cache_step(c))
        return F.transform(F.filter(step_keywords(s), lambda k: ~cached), lambda k: F.struct(
            F.lit("caching").alias("kind"), j["name"].alias("job"), j["pos"].alias("job_pos"),
            s["pos"].alias("step_pos"), k["kw"].alias("keyword"),
            F.concat(F.lit("Job '"), j["name"], F.lit("': runs '"), k["kw"],
                     F.lit("' without caching")).alias("message")))
    return F.flatten(F.transform(j["steps"], per_step))


def needs_text(needs: Column) -> Column:
    return F.concat(F.lit("["), F.array_join(F.transform(needs, lambda x: F.concat(F.lit("'"), x, F.lit("'"))),
                                             ", "), F.lit("]"))


def dependency_finding(j: Column) -> Column:
    return F.struct(F.lit("dependency").alias("kind"), j["name"].alias("job"), j["pos"].alias("job_pos"),
                    F.lit(None).cast("int").alias("step_pos"), F.lit(None).cast("string").alias("keyword"),
                    F.concat(F.lit("Job '"), j["name"], F.lit("' depends on "), needs_text(j["needs"]))
                    .alias("message"))


def matrix_finding(j: Column) -> Column:
    return F.struct(F.lit("matrix").alias("kind"), j["name"].alias("job"), j["pos"].alias("job_pos"),
                    F.lit(None).cast("int").alias("step_pos"), F.lit(None).cast("string").alias("keyword"),
                    F.concat(F.lit("Job '"), j["name"], F.lit("' has no matrix strategy")).alias("message"))


def file_findings(jobs: Column) -> Column:
    """All findings of an 'ok' file in report order: caching, dependency, then matrix."""
    jm = mapping_jobs(jobs)
    caching = F.flatten(F.transform(jm, caching_findings))
    dependency = F.transform(F.filter(jm, lambda j: F.size(j["needs"]) > 0), dependency_finding)
    matrix = F.when(F.exists(jm, job_has_matrix), F.array().cast(f"array<{FINDING}>")).otherwise(
        F.transform(jm, matrix_finding))
    return F.concat(caching.cast(f"array<{FINDING}>"), dependency.cast(f"array<{FINDING}>"),
                    matrix.cast(f"array<{FINDING}>"))


def dependency_levels(jobs: Column) -> Column:
    """Level of every mapping job in its file's needs graph, in job order.

    Level 0 needs nothing; otherwise 1 + the deepest prerequisite. Starting
    from all-NULL, each pass sets a job whose prerequisites all have levels;
    after as many passes as there are jobs only jobs on a cycle, needing a
    missing name, or depending on such jobs are still NULL.
    """
    jm = mapping_jobs(jobs)
    names = F.transform(jm, lambda j: j["name"])
    start = F.transform(jm, lambda j: F.lit(None).cast("int"))

    def relax(levels, _):
        def level_of(j):
            idx = F.transform(j["needs"], lambda x: F.array_position(names, x))
            known = F.transform(idx, lambda i: F.when(i > 0, F.element_at(levels, i.cast("int"))))
            return (F.when(F.size(j["needs"]) == 0, F.lit(0))
                    .when(F.forall(known, lambda v: v.isNotNull()), F.array_max(known) + 1)
                    .otherwise(F.lit(None).cast("int")))
        return F.transform(jm, level_of)

    passes = F.sequence(F.lit(1), F.greatest(F.size(jm), F.lit(1)))
    return F.aggregate(passes, start, relax)


# --- queries -----------------------------------------------------------------

def parse_workflows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsed_workflows(spark, tables_dir).select("repository", "filename", "status", "job_count",
                                                      "detail")


def job_rows(parsed: DataFrame) -> DataFrame:
    """One row per mapping job of an 'ok' file, keeping its steps array."""
    return (parsed.where(F.col("status") == "ok")
            .select("repository", "filename", F.explode("jobs").alias("j"))
            .where(F.col("j.is_mapping")))


def job_profile_frame(parsed: DataFrame) -> DataFrame:
    j = F.col("j")
    return job_rows(parsed).select(
        "repository", "filename", j["pos"].alias("job_pos"), j["name"].alias("job"),
        j["runs_on"].alias("runs_on"), j["needs"].alias("needs"), job_has_matrix(j).alias("has_matrix"),
        step_labels(j).alias("steps"), job_uses_cache(j).alias("uses_cache"),
        job_installs_deps(j).alias("installs_deps"))


def job_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return job_profile_frame(parsed_workflows(spark, tables_dir))


def workflow_profile_frame(parsed: DataFrame) -> DataFrame:
    jm = mapping_jobs(F.col("jobs"))
    return parsed.where(F.col("status") == "ok").select(
        "repository", "filename", "job_count",
        F.exists(jm, job_uses_cache).alias("has_caching"),
        F.exists(jm, job_has_matrix).alias("has_matrix"),
        F.exists(jm, lambda j: F.size(j["needs"]) > 0).alias("has_sequential_deps"))


def workflow_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workflow_profile_frame(parsed_workflows(spark, tables_dir))


def dependency_install_frame(parsed: DataFrame) -> DataFrame:
    j = F.col("j")
    steps = job_rows(parsed).select("repository", "filename", j["name"].alias("job"),
                                    j["pos"].alias("job_pos"), F.explode(j["steps"]).alias("s"))
    return (steps.select("repository", "filename", "job", "job_pos", F.col("s.pos").alias("step_pos"),
                         F.explode(step_keywords(F.col("s"))).alias("k"))
            .select("repository", "filename", "job", "step_pos", F.col("k.pos").alias("keyword_pos"),
                    F.col("k.kw").alias("keyword")))


def dependency_install_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dependency_install_frame(parsed_workflows(spark, tables_dir))


def _findings(parsed: DataFrame, kind: str) -> DataFrame:
    return (parsed.where(F.col("status") == "ok")
            .select("repository", "filename", F.explode(file_findings(F.col("jobs"))).alias("f"))
            .where(F.col("f.kind") == kind))


def caching_opportunities(spark: SparkSession, tables_dir: str) -> DataFrame:
    keyword_pos = F.array_position(F.array(*[F.lit(k) for k in DEPENDENCY_KEYWORDS]), F.col("f.keyword"))
    return _findings(parsed_workflows(spark, tables_dir), "caching").select(
        "repository", "filename", F.col("f.job").alias("job"), F.col("f.step_pos").alias("step_pos"),
        keyword_pos.cast("int").alias("keyword_pos"), F.col("f.keyword").alias("keyword"),
        F.col("f.message").alias("message"))


def dependency_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _findings(parsed_workflows(spark, tables_dir), "dependency").select(
        "repository", "filename", F.col("f.job").alias("job"), F.col("f.message").alias("message"))


def matrix_opportunities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _findings(parsed_workflows(spark, tables_dir), "matrix").select(
        "repository", "filename", F.col("f.job").alias("job"), F.col("f.message").alias("message"))


def audit_frame(parsed: DataFrame) -> DataFrame:
    """Each audited file's error row, or its findings numbered in report order."""
    error = F.array(F.struct(
        F.col("status").alias("kind"), F.lit(None).cast("string").alias("job"),
        F.lit(None).cast("int").alias("job_pos"), F.lit(None).cast("int").alias("step_pos"),
        F.lit(None).cast("string").alias("keyword"),
        F.when(F.col("status") == "no_jobs", F.lit("No jobs found")).alias("message"))).cast(f"array<{FINDING}>")
    rows = F.when(F.col("status") == "ok", file_findings(F.col("jobs"))).otherwise(error)
    return (parsed.select("repository", "filename", "detail", F.posexplode(rows).alias("p", "f"))
            .select("repository", "filename", (F.col("p") + 1).cast("int").alias("finding_pos"),
                    F.col("f.kind").alias("kind"), F.col("f.job").alias("job"),
                    F.col("f.step_pos").alias("step_pos"), F.col("f.keyword").alias("keyword"),
                    F.col("f.message").alias("message"),
                    F.when(F.col("f.kind").isin("caching", "dependency", "matrix"), F.lit(None))
                    .otherwise(F.col("detail")).cast("string").alias("detail")))


def workflow_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit_frame(parsed_workflows(spark, tables_dir))


def _count_kind(findings: Column, kind: str) -> Column:
    return F.size(F.filter(findings, lambda f: f["kind"] == kind))


def repo_audit_summary_frame(parsed: DataFrame) -> DataFrame:
    findings = F.when(F.col("status") == "ok", file_findings(F.col("jobs"))).otherwise(
        F.array().cast(f"array<{FINDING}>"))
    per_file = parsed.select(
        "repository", (F.col("status") != "ok").alias("problem"),
        *[_count_kind(findings, k).alias(k) for k in ("caching", "dependency", "matrix")])
    return per_file.groupBy("repository").agg(
        F.count(F.lit(1)).alias("files"), F.count_if("problem").alias("problem_files"),
        F.sum("caching").cast("long").alias("caching_findings"),
        F.sum("dependency").cast("long").alias("dependency_findings"),
        F.sum("matrix").cast("long").alias("matrix_findings"))


def repo_audit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repo_audit_summary_frame(parsed_workflows(spark, tables_dir))


def workflow_file_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audited_file_snapshot(read_table(spark, tables_dir, "workflow_files"))


WORKFLOW_FILE_SNAPSHOT_SQL = """
SELECT repository, filename, replace(repository, '/', '_') || '_' || filename AS snapshot_name, content,
       CAST(length(content) AS INTEGER) AS chars
FROM workflow_files WHERE ends_with(filename, '.yml') OR ends_with(filename, '.yaml')
"""


def job_dependency_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = parsed_workflows(spark, tables_dir).where(F.col("status") == "ok")
    jm = mapping_jobs(F.col("jobs"))
    with_levels = parsed.select("repository", "filename",
                                F.arrays_zip(jm.alias("j"), dependency_levels(F.col("jobs")).alias("lv"))
                                .alias("z"))
    return (with_levels.select("repository", "filename", F.explode("z").alias("z"))
            .select("repository", "filename", F.col("z.j.name").alias("job"),
                    F.col("z.lv").cast("int").alias("level"),
                    (F.col("z.lv") + 1).cast("int").alias("depth_chain")))


def duration_by_workflow_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful run durations grouped by whether a workflow's file caches or uses a matrix.

    Runs are pre-aggregated per workflow (count and sum) before they meet the
    small per-workflow flag table, so only one row per workflow is joined.
    """
    from sparkmill.plans.ci_runs import current_runs, successful_runs
    flags = workflow_profile_frame(parsed_workflows(spark, tables_dir)).select(
        "repository", "filename", "has_caching", "has_matrix")
    workflows = read_table(spark, tables_dir, "workflows").select(
        "workflow_id", "repository", F.substring_index("path", "/", -1).alias("filename"))
    per_wf = (successful_runs(current_runs(read_table(spark, tables_dir, "runs")))
              .groupBy("workflow_id").agg(F.count(F.lit(1)).alias("n"), F.sum("duration_seconds").alias("s")))
    joined = (workflows.join(flags, ["repository", "filename"], "left")
              .join(per_wf, "workflow_id", "left"))
    return (joined.groupBy("has_caching", "has_matrix")
            .agg(F.count(F.lit(1)).alias("workflows"),
                 F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("runs"),
                 (F.sum("s") / F.sum("n")).alias("mean_seconds")))
