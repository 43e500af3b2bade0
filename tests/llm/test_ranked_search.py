"""Ranked search against scoring every document for every query, on small invented rows."""

import math
import random
import re
from collections import Counter

import pytest

from sparkmill.llm import ranked_search

TERM = "[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _terms(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(docs, queries, most):
    counts = {i: Counter(_terms(t)) for i, t in docs}
    sizes = {i: sum(c.values()) for i, c in counts.items()}
    documents, total = sum(n > 0 for n in sizes.values()), sum(sizes.values())
    held = Counter(t for c in counts.values() for t in c)
    out = []
    for name, text in queries:
        found = []
        for i, c in counts.items():
            length = 100 - 25 + 25 * sizes[i] * documents // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * held[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 12 * length)) for t in _terms(text))
            if score > 0:
                found.append((-score, i))
        out += [(name, rank, i, -score) for rank, (score, i) in enumerate(sorted(found)[:most], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("cells, masks, block", [(4_000_000, 32, 1000), (300, 1, 7)])
def test_best_documents_match_scoring_all(spark, monkeypatch, cells, masks, block):
    for name, value in (("CELLS", cells), ("MASKS", masks), ("QUERIES", block)):
        monkeypatch.setattr(ranked_search, name, value)
    rng = random.Random(masks)
    words = ["".join(rng.choice("abcdeé漢1") for _ in range(rng.randrange(1, 4))) for _ in range(150)]

    def text(most):
        return rng.choice([" ", ", ", "_"]).join(rng.choice(words) if rng.random() < 0.5 else words[rng.randrange(9)].upper()
                                                 for _ in range(rng.randrange(most)))

    texts = [None, "", " ,.", "same same", "same same", "same Same", "x" * 3000, "word " * 3000] + [text(60) for _ in range(400)]
    docs = list(enumerate(texts))
    rng.shuffle(docs)
    queries = [(0, None), (1, ""), (2, "same"), (3, "nowhere else"), (4, text(200)), (5, "same same word")]
    queries += [(i, text(30)) for i in range(6, 30)]
    got = ranked_search.search(
        spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, score int").repartition(3),
        spark.createDataFrame(queries, "item_id long, text string"), most=5)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted((tuple(r) for r in got.collect()), key=str) == _expected(docs, queries, 5)


def test_odd_queries_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "word"), (3, "word here"), (3, "word here")], "doc_id long, text string")
    queries = spark.createDataFrame([(None, "here"), (7, "here"), (7, "here")], "item_id long, text string")
    found = [(r.item_id, r.rank, r.doc_id) for r in ranked_search.search(docs, queries).collect()]
    assert sorted(found, key=str) == sorted([(None, 1, 3), (None, 2, 3)] + 2 * [(7, 1, 3), (7, 2, 3)], key=str)
    assert ranked_search.search(docs.limit(0), queries).collect() == []
    assert ranked_search.search(docs, queries.limit(0)).collect() == []
