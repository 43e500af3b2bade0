"""Audit workflow files continuously as they arrive.

Each file is judged on its own, so the stream is stateless: parsed and audited
rows go to Spark's file sink, whose commit log makes every micro-batch land
exactly once. A stop and restart with the same checkpoint resumes after the
last committed batch; no file's findings are lost or written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkmill.plans.workflow_audit import audit_frame, parse_files
from sparkmill.sources import fs
from sparkmill.sources.tables import SCHEMAS


def workflow_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    folder, name = fs.stream_location(spark, path)
    reader = spark.readStream.schema(SCHEMAS["workflow_files"])
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def start_audit_stream(spark: SparkSession, source: str, findings_table: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True):
    """Append each arriving file's audit rows to ``findings_table`` (Parquet)."""
    findings = audit_frame(parse_files(workflow_file_stream(spark, source, max_files_per_trigger)))
    writer = (findings.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(findings_table)


def read_findings(spark: SparkSession, findings_table: str) -> DataFrame:
    return spark.read.parquet(findings_table)
