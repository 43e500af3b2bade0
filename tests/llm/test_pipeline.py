"""Each stage of the corpus pipeline on the smallest tables with a few rows added."""

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkmill.llm import encoding

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_every_stage_does_its_part(spark, sf001, tmp_path):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    item = spark.read.parquet(f"{sf001}/benchmark.parquet").orderBy(F.length("text").desc()).first().text
    good = docs.join(spark.read.parquet(f"{sf001}/labels.parquet").where("quality = 1"), "doc_id").where(
        "lang = 'en' and length(text) > 1500").orderBy("doc_id").limit(3).collect()
    # Made up for this test: a near copy, a quoted benchmark item and a key that is no real one.
    words = good[0].text.split(" ")
    planted = {900001: " ".join([*words[:50], "changed", *words[51:]]), 900002: f"{good[1].text[:700]} {item} {good[2].text[:300]}",
               900003: f"{good[2].text[700:1400]} password = hunter2hunter2 {good[1].text[800:1200]}"}
    extra = spark.createDataFrame([(i, t, "en", "test", len(t)) for i, t in planted.items()], docs.schema)
    docs = docs.unionByName(extra).unionByName(extra.where("doc_id = 900003"))

    kept = []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, sf001).write.parquet(str(tmp_path / str(number)))
        result = spark.read.parquet(str(tmp_path / str(number)))
        if number < 4:
            assert result.columns == docs.columns
            kept.append({r.doc_id: r for r in result.collect()})
            assert result.count() == len(kept[-1]) + (number == 0 and 900003 in kept[-1])
        docs = result
    quality, similar, clean, redacted = kept
    assert planted.keys() <= quality.keys() and len(quality) < 203
    assert 900001 not in similar and {900002, 900003, good[0].doc_id} <= similar.keys()
    assert 900002 not in clean and 900003 in clean
    assert redacted.keys() == clean.keys() and "hunter2" not in redacted[900003].text
    assert redacted[900003].n_chars == len(redacted[900003].text)
    packed = docs.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("of")).collect()
    assert {r.doc_id for r in packed} == redacted.keys() and all(r.n == r.of for r in packed)

    # The result holds the texts themselves, as ids that fill the sequences without gaps.
    tokenizer = Tokenizer.from_str(encoding.read_tokenizer("byte_bpe_50k.json"))
    texts, sequences = {}, {}
    for r in docs.collect():
        texts.setdefault(r.doc_id, {})[r.start] = r.ids
        sequences.setdefault(r.sequence_id, {})[r.offset] = r.ids
    for doc_id, row in redacted.items():
        ids = [i for _, own in sorted(texts[doc_id].items()) for i in own]
        assert ids == tokenizer.encode(row.text or "", add_special_tokens=False).ids + [1]
    filled = [sum(map(len, own.values())) for own in sequences.values()]
    assert max(filled) == 2048 and sum(n < 2048 for n in filled) <= 1
