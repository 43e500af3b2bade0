"""Typed readers for the Parquet tables the plans consume.

Schemas are declared, never inferred: a scan then reads only the columns a plan
selects (column pruning) and predicates reach the Parquet reader (pushdown).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PURCHASE_COLUMNS = [
    "CustomerID", "Age", "Gender", "AnnualIncome", "SpendingScore",
    "PurchaseCategory", "TotalPurchases", "PurchaseAmount", "Outcome",
]

SCHEMAS = {
    "purchases": (
        "CustomerID bigint, Age int, Gender string, AnnualIncome int, SpendingScore int, "
        "PurchaseCategory string, TotalPurchases int, PurchaseAmount double, Outcome int"
    ),
    "repos": (
        "full_name string, language string, stars bigint, pushed_at timestamp, "
        "html_url string, description string"
    ),
    "workflows": (
        "workflow_id bigint, repository string, workflow_pos int, path string, "
        "name string, state string"
    ),
    "runs": (
        "run_id bigint, repository string, workflow_id bigint, name string, run_number bigint, "
        "run_attempt int, status string, conclusion string, created_at timestamp, "
        "updated_at timestamp, head_branch string, event string, commit_message string"
    ),
    "run_jobs": (
        "job_id bigint, run_id bigint, run_attempt int, job_pos int, name string, status string, "
        "conclusion string, started_at timestamp, completed_at timestamp"
    ),
    "workflow_files": "repository string, filename string, content string",
    "watchlist": "repository string, filename string",
    "moves": "walk_id bigint, seq bigint, face int, bonus int",
}

RUN_COLUMNS = [
    "run_id", "repository", "workflow_id", "name", "run_number", "run_attempt", "status",
    "conclusion", "created_at", "updated_at", "head_branch", "event", "commit_message",
]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema.

    Times in these tables are UTC instants and every job reports them as UTC
    text and UTC calendar days, so the session time zone is pinned to UTC
    before any plan is built on them.
    """
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))
