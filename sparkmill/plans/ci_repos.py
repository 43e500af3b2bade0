"""Repository screening: find candidate repositories with active CI and
non-trivial build times, and describe their workflow files.

The screen ranks repositories by stars within a language, looks only at the
top ``scan`` of each language, and keeps the first ``keep`` that pass. Cheap
tests run first: the top-``scan`` list (at most languages x scan rows, a proven
bound) is broadcast to prune runs, workflows and files before they are counted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmill.functions.columns import (date_text, is_yaml_name, listing_order, round1,
                                         successful, text_flags, truncate_text, yes_no)
from sparkmill.operators.profile import group_counts
from sparkmill.operators.windows import (capped_selection, first_n_per_group, ordered_concat,
                                         rank_in_large_groups)
from sparkmill.plans.ci_runs import current_runs
from sparkmill.sources.tables import read_table

LANGUAGES = ["Python", "JavaScript", "Java"]
AS_OF = "2024-07-01"
STARS = (100, 2000)
LOOKBACK_DAYS = 180
MIN_RUNS = 50
RECENT_RUNS = 5
SCAN, KEEP = 60, 10
TRIVIAL_SECONDS = 10
FLAG_FILES = 3
LISTED_FILES = 5


def search_filter(repos: DataFrame, languages=LANGUAGES, as_of: str = AS_OF, stars=STARS,
                  days: int = LOOKBACK_DAYS) -> DataFrame:
    """Repositories in the languages, with stars in range, pushed after ``as_of - days``."""
    since = dt.date.fromisoformat(as_of) - dt.timedelta(days=days)
    return repos.where(F.col("language").isin(list(languages))
                       & F.col("stars").between(stars[0], stars[1])
                       & (F.to_date("pushed_at") > F.lit(since)))


def repo_search_frame(repos: DataFrame, **kw) -> DataFrame:
    """Search hits with their exact rank by stars (then name) within language.

    A language can hold a third of all repositories, so the rank is computed in
    two levels - offsets per (star count, first two name characters), then
    names within such a slice - rather than by sorting a whole language in one
    task. The slice key orders exactly like (stars descending, name).
    """
    hits = search_filter(repos, **kw).select("full_name", "language", "stars", "pushed_at")
    slice_key = F.struct((-F.col("stars")).alias("neg_stars"), F.substring("full_name", 1, 2).alias("prefix"))
    return rank_in_large_groups(hits, "language", slice_key, False,
                                [F.col("full_name").asc()], "language_rank")


def repo_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repo_search_frame(read_table(spark, tables_dir, "repos"))


def top_search_hits(repos: DataFrame, scan: int = SCAN, **kw) -> DataFrame:
    """The first ``scan`` hits per language with their rank (a partial top-k per task)."""
    hits = search_filter(repos, **kw).select("full_name", "language", "stars", "pushed_at",
                                             "html_url", "description")
    return first_n_per_group(hits, ["language"], [F.col("stars").desc(), F.col("full_name").asc()],
                             scan, rank_as="language_rank")


TOP_SCHEMA = ("full_name string, language string, stars bigint, pushed_at timestamp, html_url string, "
              "description string, language_rank int")


def yaml_files(files: DataFrame) -> DataFrame:
    return files.where(is_yaml_name("filename"))


def distinct_run_counts(runs: DataFrame) -> DataFrame:
    """Distinct run ids per repository (attempts and repeated rows do not add)."""
    return (runs.select("repository", "run_id").distinct()
            .groupBy("repository").agg(F.count(F.lit(1)).alias("total_workflow_runs")))


def active_repos_frame(repos: DataFrame, workflows: DataFrame, runs: DataFrame | None, files: DataFrame,
                       min_runs: int = MIN_RUNS, run_counts: DataFrame | None = None) -> DataFrame:
    """Repositories with a workflow, at least ``min_runs`` distinct runs and a YAML file.

    ``run_counts`` (repository, total_workflow_runs) may be passed when it is
    already at hand; otherwise it is counted from ``runs``.
    """
    wf = workflows.groupBy("repository").agg(F.count(F.lit(1)).alias("workflow_count"))
    rc = (run_counts if run_counts is not None else distinct_run_counts(runs)).where(
        F.col("total_workflow_runs") >= min_runs)
    has_yaml = yaml_files(files).select("repository")
    return (repos.select(F.col("full_name").alias("repository"))
            .join(wf, "repository").join(rc, "repository")
            .join(has_yaml, "repository", "left_semi")
            .select("repository", "workflow_count", "total_workflow_runs"))


def active_repos(spark: SparkSession, tables_dir: str) -> DataFrame:
    def t(name):
        return read_table(spark, tables_dir, name)
    return active_repos_frame(t("repos"), t("workflows"), t("runs"), t("workflow_files"))


def recent_build_time_frame(repos: DataFrame, current: DataFrame, n: int = RECENT_RUNS) -> DataFrame:
    """Per repository, the mean duration of its first ``n`` listed successful runs (0 if none)."""
    top = first_n_per_group(current.where(successful()), ["repository"], listing_order(), n)
    agg = top.groupBy("repository").agg(F.count(F.lit(1)).alias("runs_used"),
                                        F.avg("duration_seconds").alias("avg"))
    return (repos.select(F.col("full_name").alias("repository")).join(agg, "repository", "left")
            .select("repository", F.coalesce("runs_used", F.lit(0)).cast("int").alias("runs_used"),
                    F.coalesce("avg", F.lit(0.0)).alias("avg_build_time_seconds")))


def recent_build_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recent_build_time_frame(read_table(spark, tables_dir, "repos"),
                                   current_runs(read_table(spark, tables_dir, "runs")))


def workflow_text_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = read_table(spark, tables_dir, "workflow_files")
    return files.select("repository", "filename", *text_flags("content"))


def repo_feature_flags_frame(files: DataFrame, n: int = FLAG_FILES) -> DataFrame:
    """OR of the text flags over each repository's first ``n`` YAML files by name.

    The flags are taken before the files are ordered, so no file text is shuffled.
    """
    flagged = yaml_files(files).select("repository", "filename", *text_flags("content"))
    first = first_n_per_group(flagged, ["repository"], [F.col("filename").asc()], n)
    return first.groupBy("repository").agg(
        F.count(F.lit(1)).cast("int").alias("files_checked"),
        F.bool_or("uses_caching").alias("uses_caching"), F.bool_or("has_matrix").alias("has_matrix"),
        F.bool_or("has_jobs").alias("has_jobs"))


def repo_feature_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repo_feature_flags_frame(read_table(spark, tables_dir, "workflow_files"))


def listed_files(files: DataFrame, n: int = LISTED_FILES) -> DataFrame:
    """Each repository's first ``n`` YAML file names, joined with ', '."""
    return ordered_concat(yaml_files(files), ["repository"], F.col("filename"), [F.col("filename").asc()],
                          ", ", limit=n, out="workflow_files")


def candidate_frame(repos: DataFrame, workflows: DataFrame, runs: DataFrame, files: DataFrame,
                    scan: int = SCAN, keep: int = KEEP, **search) -> DataFrame:
    """The twelve-column screening report: up to ``keep`` candidates per language.

    The shortlist of the top ``scan`` hits per language holds at most
    ``len(languages) * scan`` rows, so it is computed once and its names prune
    the large tables with an IN filter that reaches the Parquet scans; every
    later step works on shortlisted repositories only.
    """
    spark = repos.sparkSession
    top_rows = top_search_hits(repos, scan, **search).collect()
    top = spark.createDataFrame(top_rows, TOP_SCHEMA)
    names = [r.full_name for r in top_rows]
    in_top = F.col("repository").isin(names)
    runs_t, files_t, workflows_t = runs.where(in_top), files.where(in_top), workflows.where(in_top)
    # One row per run id of a shortlisted repository: its count is the distinct
    # run count, and its successful rows give the recent build time.
    current_t = current_runs(runs_t)
    counts = current_t.groupBy("repository").agg(F.count(F.lit(1)).alias("total_workflow_runs"))
    active = active_repos_frame(top.select("full_name"), workflows_t, None, files_t, run_counts=counts)
    recent = recent_build_time_frame(top.select("full_name"), current_t)
    avg = F.col("avg_build_time_seconds")
    screened = (top.withColumnRenamed("full_name", "repository")
                .join(active, "repository", "left").join(recent, "repository", "left"))
    passes = F.col("workflow_count").isNotNull() & ~((avg > 0) & (avg < TRIVIAL_SECONDS))
    # At most len(languages) * keep rows.
    kept_rows = capped_selection(screened, ["language"], [F.col("language_rank").asc()], passes,
                                 scan, keep).collect()
    kept = spark.createDataFrame(kept_rows, screened.schema)
    kept_files = files_t.where(F.col("repository").isin([r.repository for r in kept_rows]))
    flags = repo_feature_flags_frame(kept_files)
    listed = listed_files(kept_files)
    return (kept.join(flags, "repository", "left").join(listed, "repository", "left")
            .select(F.col("repository").alias("name"), "language", "stars", "total_workflow_runs",
                    "workflow_count", "workflow_files",
                    yes_no(F.coalesce(F.col("uses_caching"), F.lit(False))).alias("uses_caching"),
                    yes_no(F.coalesce(F.col("has_matrix"), F.lit(False))).alias("has_matrix_builds"),
                    date_text("pushed_at").alias("last_pushed"),
                    round1(avg).alias("avg_build_time_seconds"),
                    F.col("html_url").alias("url"),
                    truncate_text("description", 100).alias("description")))


def candidate_repos(spark: SparkSession, tables_dir: str) -> DataFrame:
    def t(name):
        return read_table(spark, tables_dir, name)
    return candidate_frame(t("repos"), t("workflows"), t("runs"), t("workflow_files"))


def language_candidate_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    langs = spark.createDataFrame([(lang,) for lang in LANGUAGES], "language string")
    return group_counts(candidate_repos(spark, tables_dir), ["language"], langs, "candidates")


# --- reference SQL (DuckDB, tables registered as views) ---------------------

_YAML = "(ends_with(filename, '.yml') OR ends_with(filename, '.yaml'))"
_FLAGS = ("contains(lower(content), 'actions/cache') OR contains(lower(content), 'cache:')",
          "contains(lower(content), 'matrix')", "contains(lower(content), 'jobs:')")

REPO_SEARCH_SQL = """
SELECT full_name, language, stars, pushed_at,
       CAST(row_number() OVER (PARTITION BY language ORDER BY stars DESC, full_name) AS INTEGER) AS language_rank
FROM repos
WHERE language IN ('Python', 'JavaScript', 'Java') AND stars BETWEEN 100 AND 2000
  AND CAST(pushed_at AS DATE) > DATE '2024-07-01' - 180
"""

ACTIVE_REPOS_SQL = f"""
SELECT r.full_name AS repository, w.n AS workflow_count, u.n AS total_workflow_runs
FROM repos r
JOIN (SELECT repository, count(*) AS n FROM workflows GROUP BY 1) w ON w.repository = r.full_name
JOIN (SELECT repository, count(DISTINCT run_id) AS n FROM runs GROUP BY 1 HAVING count(DISTINCT run_id) >= 50) u
  ON u.repository = r.full_name
WHERE EXISTS (SELECT 1 FROM workflow_files f WHERE f.repository = r.full_name AND {_YAML})
"""

_CURRENT = """
SELECT d.*, (epoch_us(updated_at) - epoch_us(created_at)) / 1000000.0 AS duration_seconds
FROM (SELECT DISTINCT * FROM runs) d
JOIN (SELECT run_id, max(run_attempt) AS top FROM runs GROUP BY run_id) a ON a.run_id = d.run_id AND a.top = d.run_attempt
"""

RECENT_BUILD_TIME_SQL = f"""
WITH k AS (SELECT repository, duration_seconds,
                  row_number() OVER (PARTITION BY repository ORDER BY created_at DESC, run_id DESC) AS rn
           FROM ({_CURRENT}) c WHERE status = 'completed' AND conclusion = 'success'),
a AS (SELECT repository, count(*) AS n, avg(duration_seconds) AS m FROM k WHERE rn <= 5 GROUP BY 1)
SELECT r.full_name AS repository, CAST(coalesce(a.n, 0) AS INTEGER) AS runs_used,
       coalesce(a.m, 0.0) AS avg_build_time_seconds
FROM repos r LEFT JOIN a ON a.repository = r.full_name
"""

WORKFLOW_TEXT_FLAGS_SQL = f"""
SELECT repository, filename, {_FLAGS[0]} AS uses_caching, {_FLAGS[1]} AS has_matrix, {_FLAGS[2]} AS has_jobs
FROM workflow_files
"""

REPO_FEATURE_FLAGS_SQL = f"""
WITH y AS (SELECT *, row_number() OVER (PARTITION BY repository ORDER BY filename) AS rn
           FROM workflow_files WHERE {_YAML})
SELECT repository, CAST(count(*) AS INTEGER) AS files_checked, bool_or({_FLAGS[0]}) AS uses_caching,
       bool_or({_FLAGS[1]}) AS has_matrix, bool_or({_FLAGS[2]}) AS has_jobs
FROM y WHERE rn <= 3 GROUP BY repository
"""

CANDIDATE_REPOS_SQL = f"""
WITH s AS ({REPO_SEARCH_SQL}), a AS ({ACTIVE_REPOS_SQL}), t AS ({RECENT_BUILD_TIME_SQL}),
f AS ({REPO_FEATURE_FLAGS_SQL}),
p AS (SELECT s.*, a.workflow_count, a.total_workflow_runs, t.avg_build_time_seconds
      FROM s JOIN a ON a.repository = s.full_name JOIN t ON t.repository = s.full_name
      WHERE s.language_rank <= 60 AND NOT (t.avg_build_time_seconds > 0 AND t.avg_build_time_seconds < 10)),
k AS (SELECT *, row_number() OVER (PARTITION BY language ORDER BY language_rank) AS kr FROM p),
n AS (SELECT repository, string_agg(filename, ', ' ORDER BY filename) AS files
      FROM (SELECT repository, filename, row_number() OVER (PARTITION BY repository ORDER BY filename) AS rn
            FROM workflow_files WHERE {_YAML}) x WHERE rn <= 5 GROUP BY repository)
SELECT k.full_name AS name, k.language, k.stars, k.total_workflow_runs, k.workflow_count, n.files AS workflow_files,
       CASE WHEN f.uses_caching THEN 'Yes' ELSE 'No' END AS uses_caching,
       CASE WHEN f.has_matrix THEN 'Yes' ELSE 'No' END AS has_matrix_builds,
       strftime(k.pushed_at, '%Y-%m-%d') AS last_pushed, round_even(k.avg_build_time_seconds, 1) AS avg_build_time_seconds,
       r.html_url AS url, substr(coalesce(r.description, ''), 1, 100) AS description
FROM k JOIN repos r ON r.full_name = k.full_name LEFT JOIN f ON f.repository = k.full_name
LEFT JOIN n ON n.repository = k.full_name
WHERE kr <= 10
"""

LANGUAGE_CANDIDATE_COUNTS_SQL = f"""
WITH c AS (SELECT language, count(*) AS n FROM ({CANDIDATE_REPOS_SQL}) x GROUP BY 1),
p AS (SELECT l.language, CAST(coalesce(c.n, 0) AS BIGINT) AS candidates
      FROM (VALUES ('Python'), ('JavaScript'), ('Java')) l(language) LEFT JOIN c ON c.language = l.language)
SELECT * FROM p UNION ALL SELECT 'ALL', CAST(sum(candidates) AS BIGINT) FROM p
"""
