"""Turn a table of documents into packed training sequences.

``STAGES`` lists the steps in order. Each is a function ``(spark, docs,
tables_dir)`` that works on all rows its predecessor kept; ``tables_dir`` holds
the side tables ``labels`` and ``benchmark``. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmill.llm import decontaminate, encoding, ngram_join, packing, quality, secrets
from sparkmill.llm.stages import materialize
from sparkmill.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier, fitted on all labelled ones, predicts to be poor."""
    statistics = materialize(quality.text_statistics(docs), "statistics")
    model = quality.fit_quality(quality.label_rows(statistics, read_table(spark, tables_dir, "labels")))
    return quality.without_poor(docs, model)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group linked by five-word shingles (Jaccard 0.8 or more).

    Documents without words or without an id stay; of repeated rows one stays.
    Ids should be unique: rows that share one are dropped together.
    """
    groups = ngram_join.similar_texts(docs)
    dropped = materialize(groups.where("component_id < doc_id").select("doc_id").distinct(), "similar-documents")
    # Repeated rows are found by id and hash, so that only they are compared by their texts.
    repeated = materialize(docs.where("doc_id is not null").groupBy("doc_id", F.xxhash64("text")).count()
                           .where("count > 1").select("doc_id").distinct(), "repeated-documents")
    single = docs.join(dropped.union(repeated), "doc_id", "left_anti")
    several = docs.join(repeated, "doc_id", "left_semi").join(dropped, "doc_id", "left_anti")
    return single.unionByName(several.dropDuplicates(["doc_id", "text"])).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    return decontaminate.without_benchmark(docs, read_table(spark, tables_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark and count the characters anew."""
    return secrets.redacted(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the remaining documents and pack them into sequences of 2048 ids.

    The result holds the ids piece by piece; a sequence is its pieces in order of ``offset``.
    """
    return packing.pack(docs, encoding.read_tokenizer("byte_bpe_50k.json"), end_id=1)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored and read again as the next one's input."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
