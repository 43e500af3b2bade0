"""Exported CI records (JSON Lines shaped like the hosting service's objects) into
typed flat tables.

Each entity is read with a declared nested schema - never inferred - and
flattened. Records that do not fit the schema are counted and written aside
instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"

EXPORT_SCHEMAS = {
    "repos": ("full_name string, language string, stargazers_count bigint, pushed_at timestamp, "
              "html_url string, description string"),
    "workflows": ("id bigint, repository struct<full_name:string>, position int, path string, "
                  "name string, state string"),
    "runs": ("id bigint, repository struct<full_name:string>, workflow_id bigint, name string, "
             "run_number bigint, run_attempt int, status string, conclusion string, "
             "created_at timestamp, updated_at timestamp, head_branch string, event string, "
             "head_commit struct<message:string>"),
    "run_jobs": ("id bigint, run_id bigint, run_attempt int, position int, name string, status string, "
                 "conclusion string, started_at timestamp, completed_at timestamp"),
}

FLATTEN = {
    "repos": ["full_name", "language", "stargazers_count AS stars", "pushed_at", "html_url",
              "description"],
    "workflows": ["id AS workflow_id", "repository.full_name AS repository", "position AS workflow_pos",
                  "path", "name", "state"],
    "runs": ["id AS run_id", "repository.full_name AS repository", "workflow_id", "name", "run_number",
             "run_attempt", "status", "conclusion", "created_at", "updated_at", "head_branch", "event",
             "head_commit.message AS commit_message"],
    "run_jobs": ["id AS job_id", "run_id", "run_attempt", "position AS job_pos", "name", "status",
                 "conclusion", "started_at", "completed_at"],
}


def read_export(spark: SparkSession, path: str, entity: str) -> DataFrame:
    """Raw records of one entity with its declared schema and a corrupt-record column."""
    st = T.StructType.fromDDL(EXPORT_SCHEMAS[entity])
    full = T.StructType(list(st.fields) + [T.StructField(CORRUPT, T.StringType(), True)])
    return (spark.read.schema(full)
            .options(mode="PERMISSIVE", columnNameOfCorruptRecord=CORRUPT)
            .json(path))


def flatten_export(raw: DataFrame, entity: str) -> tuple[DataFrame, DataFrame]:
    """(typed flat rows, rejected raw records) of one entity."""
    good = raw.where(F.col(CORRUPT).isNull()).selectExpr(*FLATTEN[entity])
    bad = raw.where(F.col(CORRUPT).isNotNull()).select(F.col(CORRUPT).alias("record"))
    return good, bad


def with_every_field(raw: DataFrame, seen: Observation) -> DataFrame:
    """``raw``, read with all its fields whatever is selected later; ``seen`` gets the number of values of each.

    Spark reads only the fields that are used, and then takes a record whose
    other fields are wrong for a good one.
    """
    return raw.observe(seen, *[F.count(name).alias(name) for name in raw.columns])


def ingest_export(spark: SparkSession, export_dir: str, out_dir: str,
                  entities=("repos", "workflows", "runs", "run_jobs")) -> dict[str, int]:
    """Write one typed Parquet table per entity and set rejected records aside.

    Exports are read from ``<export_dir>/<entity>``; tables go to
    ``<out_dir>/<entity>`` and rejects to ``<out_dir>/_rejected/<entity>``.
    Returns the number of rejected records per entity.
    """
    out = out_dir.rstrip("/")
    rejected = {}
    for entity in entities:
        raw = read_export(spark, f"{export_dir.rstrip('/')}/{entity}", entity)
        seen = Observation()
        good, _ = flatten_export(with_every_field(raw, seen), entity)
        good.write.mode("overwrite").parquet(f"{out}/{entity}")
        rejected[entity] = seen.get[CORRUPT]
        # Reading an export again takes less room than keeping it, and is needed only if a record was rejected.
        _, bad = flatten_export(with_every_field(raw, Observation()), entity)
        bad = bad if rejected[entity] else bad.limit(0)
        bad.write.mode("overwrite").parquet(f"{out}/_rejected/{entity}")
    return rejected
