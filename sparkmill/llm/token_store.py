"""Token ids of a corpus in Parquet, ordered by document and readable in parts.

One row per text holds its ids as a list column. Row groups and pages are kept
small and carry Parquet's page indexes, rows ascend by id within and across
files, and ids are dictionary- or delta-encoded. A reader that wants some texts,
or only their lengths, therefore touches only those pages.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmill.llm.encoding import with_end, worker_encoder
from sparkmill.llm.texts import slices

WRITE_OPTIONS = {
    "compression": "zstd",
    # Version 2 pages write delta encoding wherever a dictionary doesn't pay.
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
}


def id_lists(ids: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids.view(np.int32), pa.int32()))


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                 id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, append ``end_id`` and write ``(id, ids, n_tokens)`` to ``path``.

    ``tokenizer`` is a tokenizer definition (see ``read_tokenizer``). A null text
    counts as empty and has the end id alone. Rows are in ascending order of
    ``id_col``, null ids first; repeated ids stay side by side.
    """
    def run(batches):
        encoder = worker_encoder(tokenizer)
        for rows, data, offsets in slices(batches, "text"):
            ids, first = with_end(*encoder.encode(data, offsets), end_id)
            yield pa.record_batch({"id": rows.column(0), "ids": id_lists(ids, first),
                                   "n_tokens": pa.array(np.diff(first), pa.int64())})

    kind = docs.schema[id_col].dataType.simpleString()
    (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(run, f"id {kind}, ids array<int>, n_tokens long")
     .write.options(**WRITE_OPTIONS).parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The rows written by ``write_tokens``; filters on ``id`` and unread columns stay on disk."""
    return spark.read.parquet(path)


def list_checksums(lists: pa.ListArray) -> pa.Array:
    """CRC-32 of each list of ids, taken as little-endian 32-bit numbers."""
    first = np.asarray(lists.offsets) - lists.offsets[0].as_py() if len(lists) else np.zeros(1, int)
    raw = np.asarray(lists.flatten()).astype("<u4").tobytes()
    return pa.array([zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(first[:-1].tolist(), first[1:].tolist())], pa.int64())


def _checksums(batches):
    for batch in batches:
        yield pa.record_batch([batch.column(0), batch.column(2), list_checksums(batch.column(1)), batch.column(3)],
                              names=["id", "n_tokens", "ids_crc32", "file"])


def token_checksums(tokens: DataFrame) -> DataFrame:
    """``(id, n_tokens, ids_crc32, file)`` of stored texts, from the ids read back."""
    kind = tokens.schema["id"].dataType.simpleString()
    return tokens.select("id", "ids", "n_tokens", F.col("_metadata.file_path").alias("file")).mapInArrow(
        _checksums, f"id {kind}, n_tokens long, ids_crc32 long, file string")


def with_starts(rows: DataFrame) -> DataFrame:
    """Add ``start``, the number of ids stored before each text, to ``(id, n_tokens, file, ...)``.

    Files hold ascending ranges of ids, so a text's start is the total of the
    files before its own plus a running sum within the file.
    """
    files = rows.groupBy("file").agg(F.min("id").alias("least"), F.sum("n_tokens").alias("total"))
    order = Window.orderBy(F.col("least").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    before = files.select("file", F.coalesce(F.sum("total").over(order), F.lit(0)).alias("before"))
    own = (Window.partitionBy("file").orderBy(F.col("id").asc_nulls_first(), "n_tokens", "ids_crc32")
           .rowsBetween(Window.unboundedPreceding, -1))
    return rows.withColumn("within", F.coalesce(F.sum("n_tokens").over(own), F.lit(0))).join(before, "file").withColumn(
        "start", F.col("before") + F.col("within")).drop("before", "within")
