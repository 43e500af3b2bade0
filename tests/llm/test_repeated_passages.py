"""Removing repeated passages against a plain loop over all windows, on small invented rows."""

import random
import re

import pytest

from sparkmill.llm import repeated_passages

ODD = [None, "", " ", "a", "a", "\n\t", "x" * 5000, "word " * 300, "word " * 300, "é ü 漢字 🙂", " a b\x0bc\r\n d "]


def _words(text):
    return re.findall("[^\x20\x09-\x0D]+", text or "")


def _expected(rows, window):
    """(words, removed, what stays) of each (id, text), from every window's smallest id."""
    first = {}
    for i, text in rows:
        words = _words(text)
        for k in range(len(words) - window + 1):
            key = tuple(words[k:k + window])
            first[key] = min(i, first.get(key, i))
    out = []
    for i, text in rows:
        words = _words(text)
        gone = [False] * len(words)
        for k in range(len(words) - window + 1):
            if first[tuple(words[k:k + window])] < i:
                gone[k:k + window] = [True] * window
        out.append((i, len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)))
    return sorted(out)


def _found(spark, rows, window):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id long, text string, string string")
    got = repeated_passages.without_repeated_passages(docs, window=window)
    return sorted((r.doc_id, r.n_words, r.n_removed, r.kept) for r in got.collect())


@pytest.mark.parametrize("window", [8, 13, 20])
def test_windows_of_earlier_documents_are_removed(spark, window):
    rng = random.Random(window)
    letters = [rng.choice("abcdefé") * rng.randrange(1, 4) for _ in range(30)]
    parts = [[rng.choice(letters) for _ in range(rng.randrange(5, 60))] for _ in range(15)]
    texts = list(ODD)
    for _ in range(160):
        words = []
        for _ in range(rng.randrange(6)):
            words += rng.choice(parts) if rng.random() < 0.6 else [rng.choice(letters) for _ in range(rng.randrange(20))]
        texts.append(rng.choice([" ", "  ", "\n"]).join(words))
    texts += texts[20:40] + ["a b " * 200, "a b " * 90]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    assert _found(spark, rows, window) == _expected(rows, window)


def test_a_passage_in_many_documents_with_other_words_around_it(spark):
    rng = random.Random(5)
    passage = " ".join(f"shared{k}" for k in range(30))
    rows = [(i, " ".join(f"own{rng.randrange(10**6)}" for _ in range(9)) + " " + passage + f" end{i} a b c") for i in range(300)]
    assert _found(spark, rows, 13) == _expected(rows, 13)


def test_rows_without_an_id_and_rows_that_share_one(spark):
    text, other = " ".join(f"w{k}" for k in range(20)), " ".join(f"v{k}" for k in range(20))
    rows = [(None, text), (2, text), (2, text), (3, text), (4, other), (4, text), (5, other)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in repeated_passages.without_repeated_passages(docs).collect())
    assert got == [(0, 0), (2, 0), (2, 0), (3, 20), (4, 0), (4, 0), (5, 20)]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_passages.without_repeated_passages(docs).collect() == []
