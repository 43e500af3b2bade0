"""Language identification: short texts, rare scripts, and code lengths against coding byte by byte."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from sparkmill.llm import language_id


def _learn(spark, rows, **options):
    return language_id.fit_languages(spark.createDataFrame(
        [(i, t, lang) for i, (t, lang) in enumerate(rows)], "doc_id long, text string, lang string"), **options)


def _predicted(spark, model, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.lang_pred for r in sorted(language_id.predict_languages(docs, model).collect())]


def test_short_texts_are_scored_from_their_first_byte(spark):
    english = ["the cat and the dog", "then they went there", "one of the other things of old", "a man and a woman"] * 5
    german = ["und der hund und die katze", "dann gingen sie der reihe nach", "das ist ein ding der tat", "ein mann und eine frau"] * 5
    model = _learn(spark, [(t, "en") for t in english] + [(t, "de") for t in german])
    assert _predicted(spark, model, ["the", "of", "The", "der", "ei", "d", "", None, "12"]) == [
        "en", "en", "en", "de", "de", "de", "und", "und", "und"]


def test_languages_of_one_rare_script_are_told_apart(spark):
    # Invented words of the Thai and Lao blocks, whose characters share their first byte, beside much English.
    rng = random.Random(2)

    def text(first, last):
        return " ".join("".join(chr(rng.randrange(first, last)) for _ in range(5)) for _ in range(12))

    rows = [(text(0x0E01, 0x0E2E), "th") for _ in range(30)] + [(text(0x0E81, 0x0EAE), "lo") for _ in range(30)]
    model = _learn(spark, rows + [("plain words of a common language " * 50, "en")] * 30)
    assert _predicted(spark, model, [text(0x0E01, 0x0E2E), text(0x0E81, 0x0EAE), "common words"]) == ["th", "lo", "en"]


def _bits(text, learned, least_count, met, order=3):
    """The code length of one text, byte by byte, with contexts counted over all languages as to their frequency."""
    size = len(met) + 1
    own, everywhere = learned
    number = {b: i + 1 for i, b in enumerate(sorted(met))}
    codes = [number.get(b, 0) for b in text.lower().encode()]

    def chance(context, code):
        lower = [1 / size] * size
        for k in range(len(context) + 1):
            tail = context[len(context) - k:]
            seen = Counter()
            for gram, n in own.items():
                if gram[order - k:order] == tail:
                    seen[gram[-1]] += n
            total, distinct = sum(seen.values()), len(seen)
            escape = 0 if distinct == size else distinct / (total + distinct) if total else 1
            left = sum(lower[c] for c in range(size) if c not in seen)
            lower = [seen[c] * (1 - escape) / total if c in seen else escape * lower[c] / left for c in range(size)]
        return lower[code]

    total = 0
    for i, code in enumerate(codes):
        context = tuple(codes[max(i - order, 0):i])
        while context and sum(n for g, n in everywhere.items() if g[order - len(context):order] == context) < least_count:
            context = context[1:]
        total -= math.log2(chance(context, code))
    return total


def test_code_lengths_match_coding_byte_by_byte(spark, monkeypatch):
    rows = [("abba abca bacab", "x"), ("abcabc é abcab", "x"), ("cabba ccc bbb aaa", "y"), ("bcbcbc é", "y")]
    model = _learn(spark, rows, least_count=3)
    met = {b for t, _ in rows for b in t.encode()}
    number = {b: i + 1 for i, b in enumerate(sorted(met))}
    grams = {lang: Counter() for lang in "xy"}
    for text, lang in rows:
        codes = [number[b] for b in text.encode()]
        grams[lang].update(tuple(codes[i:i + 4]) for i in range(len(codes) - 3))
    texts = ["", "a", "ab", "ABC", "abcab é", "zzz", "b" * 30, ""]
    raw = [t.lower().encode() for t in texts]
    want = [[_bits(t, (grams[lang], grams["x"] + grams["y"]), 3, met) for lang in "xy"] for t in texts]
    offsets = np.concatenate([[0], np.cumsum([len(r) for r in raw])])
    for chunk in (2_000_000, 16):
        monkeypatch.setattr(language_id, "SLICE_BYTES", chunk)
        got = language_id.code_lengths(model, np.frombuffer(b"".join(raw), np.uint8), offsets)
        assert got == pytest.approx(np.array(want), rel=1e-5)
