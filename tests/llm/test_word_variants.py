"""Spelling variants against a comparison of all pairs of words, on small invented words."""

import random
import re

import pytest

from sparkmill.llm import word_variants


def _near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def _expected(counts, times):
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        if best is not None and counts[best] >= times * n:
            form[w] = best
    out = {}
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        out[w] = (form.get(w), root, n, len(near[w]), counts.get(form.get(w)))
    return out


def _invented(rng, alphabet, size):
    counts = {}
    while len(counts) < size:
        word = "".join(rng.choice(alphabet) for _ in range(rng.randrange(7, 14)))
        for _ in range(rng.randrange(8)):
            counts[word] = rng.choice([2, 3, 20, 35, 300, 4000, 50_000])
            at = rng.randrange(len(word) + 1)
            word = rng.choice([word[:at] + rng.choice(alphabet) + word[at:], word[:at] + rng.choice(alphabet) + word[at + 1:],
                               word[:at] + word[at + 1:]])
            word += "a" * (7 - len(word))
    return counts


@pytest.mark.parametrize("alphabet, most", [("ab", 2), ("abcé", 2), ("abcé", 32), ("abcdefghijklmnopqrstuvwxyzø", 2)])
def test_forms_and_roots_match_all_pairs(spark, monkeypatch, alphabet, most):
    monkeypatch.setattr(word_variants, "LIST", most)
    counts = _invented(random.Random(len(alphabet) + most), alphabet, 500)
    counted = spark.createDataFrame(list(counts.items()) + [(None, 5)], "word string, n long")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in word_variants.spelling_variants(counted).collect()}
    assert got == _expected(counts, 10)


def test_words_are_counted_in_whole_texts(spark):
    texts = [None, "", "short words only", "Grammar grammar GRAMMAR", "École ÉCOLES écoles écoles x", "x " * 9000 + "grammar",
             "under_scored9letters scored1letters " + "z" * 4000 + " " + "z" * 4000]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    want = {}
    for text in texts:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), word)
            want[word] = want.get(word, 0) + 1
    got = {r.word: r.n for r in word_variants.count_words(docs).collect()}
    assert got == {w: n for w, n in want.items() if len(w) >= 7 and n >= 2}
    # Very long words take part like others.
    assert {r.word for r in word_variants.spelling_variants(word_variants.count_words(docs)).collect()} == set(got)


def test_no_words(spark):
    assert word_variants.spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []
