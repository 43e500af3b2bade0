"""Keep CI run tables current as run records stream in.

Run records arrive in any order and batching: pages overlap (exact repeats),
rows come late, and a re-run repeats a run id with a higher attempt number.

The stream itself keeps no state. Each batch is merged into the current-state
table, which holds the latest attempt of every run in buckets of neighbouring
run ids. Ids grow with time, so a batch touches the newest buckets and the few
that late records and re-runs fall in, however long the history is. A merged row
remembers the batch that changed it and what it replaced. Two derived tables
follow from these changes alone:

* outcome counts per repository and day: a changed run takes its old row back
  and adds its new one, so late rows and re-runs count where they belong;
* counts per repository and duration, from which the count, mean, minimum and
  maximum of successful runs are read exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmill.functions.columns import duration_seconds, successful
from sparkmill.operators.windows import latest_per_key
from sparkmill.sources import fs
from sparkmill.sources.tables import RUN_COLUMNS, SCHEMAS
from sparkmill.streaming.bucket_tables import BucketTable, read_bucket_table

# So many neighbouring run ids share a bucket of the current-state table.
IDS_PER_BUCKET = 1_000_000

# Repositories are dealt to so many buckets of the duration counts.
REPOSITORY_BUCKETS = 64

STATE_COLUMNS = RUN_COLUMNS + ["duration_seconds"]
COUNTED = ["repository", "created_at", "status", "conclusion", "duration_seconds"]
STATE_SCHEMA = (SCHEMAS["runs"] + ", duration_seconds double, changed_by bigint, replaced struct<repository:string,"
                "created_at:timestamp,status:string,conclusion:string,duration_seconds:double>")
DAILY_COUNTS = ["runs", "success", "failure", "other", "unfinished"]
DAILY_SCHEMA = "repository string, day date, " + ", ".join(f"{c} bigint" for c in DAILY_COUNTS)
DURATIONS_SCHEMA = "repository string, duration_seconds double, n bigint"


def run_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run records under ``path`` (Parquet) as a stream, with the declared schema."""
    folder, name = fs.stream_location(spark, path)
    reader = spark.readStream.schema(SCHEMAS["runs"])
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def merge_attempts(batch: int):
    """How run records join the rows of their buckets: a later attempt replaces an earlier one."""
    def merge(current: DataFrame, records: DataFrame) -> DataFrame:
        latest = latest_per_key(records.select(*RUN_COLUMNS), "run_id", "run_attempt").withColumn(
            "duration_seconds", duration_seconds("created_at", "updated_at"))
        old, new = current.alias("old"), latest.alias("new")
        newer = F.col("old.run_id").isNull() | (F.col("new.run_attempt") > F.col("old.run_attempt"))
        take = F.coalesce(F.col("new.run_id").isNotNull() & newer, F.lit(False))
        replaced = F.when(F.col("old.run_id").isNotNull(), F.struct(*[F.col(f"old.{c}") for c in COUNTED]))
        return old.join(new, F.col("old.run_id") == F.col("new.run_id"), "full").select(
            *[F.when(take, F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c) for c in STATE_COLUMNS],
            F.when(take, F.lit(batch)).otherwise(F.col("old.changed_by")).cast("long").alias("changed_by"),
            F.when(take, replaced).otherwise(F.col("old.replaced")).alias("replaced"))
    return merge


def signed_changes(state: DataFrame, batch: int) -> DataFrame:
    """What a batch adds to (``sign`` 1) and takes from (-1) all figures that are counted over current runs."""
    changed = state.where(F.col("changed_by") == batch)
    added = changed.select(F.lit(1).alias("sign"), *COUNTED)
    return added.unionByName(changed.where("replaced is not null").select(F.lit(-1).alias("sign"), "replaced.*"))


def outcome_class(conclusion: str = "conclusion") -> Column:
    c = F.col(conclusion)
    return (F.when(c.isNull(), F.lit("unfinished")).when(c == "success", F.lit("success"))
            .when(c == "failure", F.lit("failure")).otherwise(F.lit("other")))


def _merge_daily(current: DataFrame, changes: DataFrame) -> DataFrame:
    counted = changes.select("repository", "day", F.col("sign").cast("long").alias("runs"), *[
        F.when(outcome_class() == c, F.col("sign")).otherwise(0).cast("long").alias(c) for c in DAILY_COUNTS[1:]])
    return (current.unionByName(counted).groupBy("repository", "day")
            .agg(*[F.sum(c).alias(c) for c in DAILY_COUNTS]).where("runs > 0"))


def _merge_durations(current: DataFrame, changes: DataFrame) -> DataFrame:
    counted = changes.select("repository", "duration_seconds", F.col("sign").cast("long").alias("n"))
    return (current.unionByName(counted).groupBy("repository", "duration_seconds")
            .agg(F.sum("n").alias("n")).where("n > 0"))


def figures_of(current: DataFrame) -> DataFrame:
    return (current.where(successful()).groupBy("repository")
            .agg(F.count(F.lit(1)).alias("runs"), F.avg("duration_seconds").alias("mean_seconds"),
                 F.min("duration_seconds").alias("min_seconds"),
                 F.max("duration_seconds").alias("max_seconds")))


@dataclass
class CurrentRunsSink:
    """``foreachBatch`` sink that keeps the current-state table and, where named, the derived ones."""

    state_table: str
    daily_table: str | None = None
    figures_table: str | None = None

    def __post_init__(self):
        self._state = self._daily = self._durations = None

    def _open(self) -> None:
        self._state = BucketTable(self.state_table, STATE_SCHEMA, F.floor(F.col("run_id") / IDS_PER_BUCKET))
        if self.daily_table:
            self._daily = BucketTable(self.daily_table, DAILY_SCHEMA, F.year("day") * 100 + F.month("day"))
        if self.figures_table:
            self._durations = BucketTable(self.figures_table, DURATIONS_SCHEMA,
                                          F.pmod(F.xxhash64("repository"), F.lit(REPOSITORY_BUCKETS)))

    def __call__(self, records: DataFrame, batch: int) -> None:
        if self._state is None:
            self._open()
        changes = signed_changes(self._state.update(records, batch, merge_attempts(batch)), batch)
        if self._daily:
            self._daily.update(changes.withColumn("day", F.to_date("created_at")), batch, _merge_daily)
        if self._durations:
            self._durations.update(changes.where(successful()), batch, _merge_durations)


def run_current_state_stream(spark: SparkSession, source: str, checkpoint: str, state_table: str,
                             daily_table: str | None = None, figures_table: str | None = None,
                             max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream that keeps the current-state (and optional derived) tables up to date.

    With ``available_now`` it processes everything present and stops; otherwise
    it runs until stopped. Returns the StreamingQuery.
    """
    sink = CurrentRunsSink(state_table, daily_table, figures_table)
    writer = (run_stream(spark, source, max_files_per_trigger).writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(sink))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_current_state(spark: SparkSession, state_table: str) -> DataFrame:
    """The latest attempt of every run."""
    return read_bucket_table(spark, state_table, STATE_SCHEMA).select(*STATE_COLUMNS)


def read_daily(spark: SparkSession, daily_table: str) -> DataFrame:
    """Per repository and day: runs and how they ended."""
    return read_bucket_table(spark, daily_table, DAILY_SCHEMA)


def read_figures(spark: SparkSession, figures_table: str) -> DataFrame:
    """Per repository: count, mean, least and largest duration of successful runs."""
    return (read_bucket_table(spark, figures_table, DURATIONS_SCHEMA).groupBy("repository")
            .agg(F.sum("n").alias("runs"), (F.sum(F.col("n") * F.col("duration_seconds")) / F.sum("n")).alias("mean_seconds"),
                 F.min("duration_seconds").alias("min_seconds"), F.max("duration_seconds").alias("max_seconds")))
