"""The text operators applied to the corpus tables ``documents``, ``labels``, ``embeddings``, ``pages``, ``benchmark``.

Every function takes ``(spark, tables_dir)``, works on its whole table and
returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmill.llm import decontaminate, embedding_dedup, encoding, html_text, language_id, ngram_join
from sparkmill.llm import packing, quality, ranked_search, repeated_passages, repeated_text, secrets, token_store
from sparkmill.llm.stages import materialize
from sparkmill.session import scratch_path
from sparkmill.sources.tables import read_table


def _id_class(column: str, classes: int):
    """The remainder that decides whether a document's label may be learned from."""
    return F.crc32(F.col(column).cast("string")) % classes


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality; a third of the documents is held out from learning."""
    statistics = materialize(quality.text_statistics(read_table(spark, tables_dir, "documents")), "statistics")
    labels = read_table(spark, tables_dir, "labels").where(_id_class("doc_id", 3) != 1)
    model = quality.fit_quality(quality.label_rows(statistics, labels))
    return quality.score_quality(statistics, model).select(
        F.col("id").alias("doc_id"), (_id_class("id", 3) == 1).alias("held_out"), "score", "predicted")


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose distinct three-word shingles have a Jaccard similarity of 0.9 or more."""
    return ngram_join.similar_texts(read_table(spark, tables_dir, "documents"), words=3, percent=90)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language; a quarter of the documents is held out from learning."""
    docs = read_table(spark, tables_dir, "documents")
    model = language_id.fit_languages(docs.where(_id_class("doc_id", 4) != 2))
    return language_id.predict_languages(docs, model).select(
        "doc_id", (_id_class("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents into the token store and report each one's place and checksum as read back."""
    path = scratch_path(spark, "tokens")
    token_store.write_tokens(read_table(spark, tables_dir, "documents"), path,
                             encoding.read_tokenizer("word_bpe_49k.json"), end_id=2)
    rows = materialize(token_store.token_checksums(token_store.read_tokens(spark, path)), "token-checksums")
    return token_store.with_starts(rows).select(F.col("id").alias("doc_id"), "start", "n_tokens", "ids_crc32")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 2048 ids."""
    pieces = packing.pack(read_table(spark, tables_dir, "documents"),
                          encoding.read_tokenizer("byte_bpe_50k.json"), end_id=1)
    return packing.piece_checksums(pieces)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and locate the secrets in every document."""
    found = secrets.with_secret_spans(read_table(spark, tables_dir, "documents").select("doc_id", "text"), into="found")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["rank"] < len(secrets.BASE_RULES))
    counts = [count(rule.kind) for rule in secrets.BASE_RULES]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the passages of the benchmark in all documents."""
    return decontaminate.benchmark_passages(read_table(spark, tables_dir, "documents"),
                                            read_table(spark, tables_dir, "benchmark"))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group embeddings that are linked by cosines of 0.95 or more."""
    return embedding_dedup.similar_vectors(read_table(spark, tables_dir, "embeddings"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = read_table(spark, tables_dir, "pages")
    return html_text.extract_text(pages, html_text.fit_pages(pages)).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove from every document the strings of 100 bytes that an earlier one, or an earlier part, holds."""
    kept = repeated_text.without_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove from every document the runs of 13 words that an earlier document holds."""
    kept = repeated_passages.without_repeated_passages(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the 20 documents that share the most telling terms with each item of the benchmark."""
    return ranked_search.search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
