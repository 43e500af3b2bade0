"""Grouping spelling variants: words that differ by one letter, through an index of variable-length grams.

The gram dictionary is pruned by frequency: reading a word from any place, the
gram there is the shortest of 3 to 6 letters that few words hold. One edit
leaves every gram alone that does not cover the edited place, so two near words
still share the first rare gram that ends before it, or the last one that starts
behind it, in the same place. Each word is listed under its first and its last
rare gram. For places that both of them cover, no single list is short: there
the lists of all grams that the edit leaves are merged, which means that the
words agree in all their other letters. Words that meet in a list are verified.
Every list is short (``LIST`` words, or one for each letter of the alphabet), so
the work grows with the number of words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmill.llm.stages import materialize
from sparkmill.llm.texts import _power_table, scramble

SHORTEST, LONGEST = 3, 6

# A gram that more words hold, counted with those of equal hash, is not used alone.
LIST = 32

# Grams are counted by so many hash classes, which bounds what every task gets to know of them.
CLASSES = 1 << 24

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTERS = "[A-Za-zÀ-ÿ]"


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and leave all other letters as they are."""
    return F.translate(text, UPPER, LOWER)


def count_words(texts: DataFrame, text_col: str = "text", least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """How often each word of so many letters or more occurs: ``word``, ``n``."""
    found = F.regexp_extract_all(text_col, F.lit(f"({LETTERS}{{{least_letters},}})"), F.lit(1))
    return (texts.select(F.explode(found).alias("word")).groupBy(lower_ascii(F.col("word")).alias("word"))
            .agg(F.count("*").alias("n")).where(F.col("n") >= least_count))


class _Letters:
    """The letters of many words in one array, each word closed by a line feed, with hashes of all stretches."""

    def __init__(self, words: list[str]):
        self.codes = np.frombuffer(("\n".join(words) + "\n").encode("utf-32-le"), np.uint32)
        self.ends = np.flatnonzero(self.codes == 10)
        self.starts = np.concatenate([[0], self.ends[:-1] + 1])
        up, self._down = _power_table(len(self.codes) + 1)
        mixed = scramble(self.codes.astype(np.uint64) + np.uint64(1)) * up[:len(self.codes)]
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed)])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return scramble((self._sums[end] - self._sums[start]) * self._down[start])

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """(start, hash class) of every gram of one size; it may take in the line feed."""
        start = np.arange(len(self.codes) - size + 1)
        word_end = np.repeat(self.ends, self.ends - self.starts + 1)[start]
        start = start[start + size <= word_end + 1]
        return start, (self.hashes(start, start + size) % np.uint64(CLASSES)).astype(np.int64)


def _gram_counts(batches):
    for batch in batches:
        letters = _Letters(batch.column(0).to_pylist())
        found = np.concatenate([letters.grams(size)[1] for size in range(SHORTEST, LONGEST + 1)])
        classes, counts = np.unique(found, return_counts=True)
        yield pa.record_batch({"gram": pa.array(classes, pa.int32()), "n": pa.array(counts, pa.int64())})


def _from_to(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index, value) of all values from each first to its last, both included."""
    counts = np.maximum(last - first + 1, 0)
    of = np.repeat(np.arange(len(first)), counts)
    return of, np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts - first, counts)


def _index_keys(words: list[str], frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(word, key) of every list that a word is in; ``frequent`` has a bit for each class of grams."""
    letters = _Letters(words)
    start, end = letters.starts, letters.ends
    size = np.zeros(len(letters.codes), np.int64)
    for q in range(LONGEST, SHORTEST - 1, -1):
        at, gram = letters.grams(q)
        rare = (frequent[gram >> 3] >> (7 - (gram & 7)).astype(np.uint8)) & 1 == 0
        size[at[rare]] = q
    place = np.arange(len(size)) - np.repeat(start, end - start + 1)
    far = np.int64(1) << 40
    # Which rare gram ends first, and which one starts last.
    first = np.minimum.reduceat(np.where(size > 0, (place + size) * (LONGEST + 1) + size, far), start)
    last = np.maximum.reduceat(np.where(size > 0, place * (LONGEST + 1) + size, -1), start)
    word = np.arange(len(words))
    found = []

    def listed(of, *parts):
        key = np.zeros(len(of), np.uint64)
        for part in parts:
            key = scramble(key * np.uint64(0x9FB21C651E98DF25) + np.asarray(part).astype(np.uint64))
        found.append((of, key.view(np.int64)))

    has = first < far
    first_end = np.where(has, first // (LONGEST + 1), end - start + 1)
    a, b = (start + first_end - first % (LONGEST + 1))[has], (start + first_end)[has]
    listed(word[has], letters.hashes(a, b), (a - start[has]), np.full(len(a), 1))
    has = last >= 0
    last_start = np.where(has, last // (LONGEST + 1), -1)
    a = (start + last_start)[has]
    listed(word[has], letters.hashes(a, a + last[has] % (LONGEST + 1)), end[has] - a, np.full(len(a), 2))
    # Places that no such gram is free of: a letter there is another one, or missing in the other word ...
    of, at = _from_to(np.maximum(last_start, 0), np.minimum(first_end, end - start) - 1)
    listed(of, letters.hashes(start[of], start[of] + at), letters.hashes(start[of] + at + 1, end[of] + 1), at)
    # ... or the other word has one more letter there.
    of, at = _from_to(last_start + 1, np.minimum(first_end - 1, end - start))
    listed(of, letters.hashes(start[of], start[of] + at), letters.hashes(start[of] + at, end[of] + 1), at)
    return tuple(np.concatenate(x) for x in zip(*found))


def near_words(counted: DataFrame) -> DataFrame:
    """All pairs of distinct words that differ by one inserted, deleted or replaced letter: ``a``, ``b`` (word and n).

    ``counted`` has each ``word`` once, with its ``n``. A pair appears once, the
    smaller word first.
    """
    common = (counted.select("word").mapInArrow(_gram_counts, "gram int, n long").groupBy("gram")
              .agg(F.sum("n").alias("n")).where(F.col("n") > LIST).select("gram").toPandas()["gram"].to_numpy())
    frequent = np.zeros(CLASSES, bool)
    frequent[common] = True
    frequent = np.packbits(frequent)

    def keys(batches):
        for batch in batches:
            of, key = _index_keys(batch.column(0).to_pylist(), frequent)
            of = pa.array(of)
            yield pa.record_batch({"key": pa.array(key), "word": batch.column(0).take(of), "n": batch.column(1).take(of)})

    lists = (counted.select("word", "n").mapInArrow(keys, "key long, word string, n long").groupBy("key")
             .agg(F.collect_set(F.struct("word", "n")).alias("words")).where(F.size("words") > 1))
    met = lists.select("words", F.explode("words").alias("a"))
    near = F.filter("words", lambda b: (b["word"] > F.col("a.word")) & (F.levenshtein(F.col("a.word"), b["word"], 1) == 1))
    return met.select("a", F.explode(near).alias("b")).distinct()


def spelling_variants(counted: DataFrame, times: int = 10) -> DataFrame:
    """Group words with their more frequent spellings.

    ``counted`` has each ``word`` once, with its number of occurrences ``n``
    (see ``count_words``); rows without a word are left out. A word's form is
    the most frequent word that differs from it by one letter (the smallest in
    code-point order on ties), if it occurs ``times`` as often or more. Returns
    ``word``, ``form`` (null if there is none), ``root`` (the last word when
    forms are followed from form to form), ``n``, ``n_near`` (how many words
    differ by one letter) and ``form_n``.
    """
    if times < 2:
        raise ValueError("times must be 2 or more")
    counted = materialize(counted.where("word is not null").select("word", "n"), "counted-words")
    pairs = materialize(near_words(counted), "near-words")
    best = (pairs.select("a", "b").unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
            .groupBy("a").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("b.n"), F.col("b.word"))).alias("best"))
            .select("a.word", "n_near", F.col("best.word").alias("form"), (-F.col("best.col1")).alias("form_n"),
                    (-F.col("best.col1") >= times * F.col("a.n")).alias("formed")))
    best = materialize(best, "word-forms")
    # Every step multiplies the count, so chains are short; following them doubles their reach each time.
    roots = best.where("formed").select("word", F.col("form").alias("root"))
    steps, most = 1, counted.agg(F.max("n")).first()[0] or 1
    while times ** steps < most:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")),
                            "word-roots")
        steps *= 2
    formed = F.col("formed")
    return counted.join(best, "word", "left").join(roots, "word", "left").select(
        "word", F.when(formed, F.col("form")).alias("form"), F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(formed, F.col("form_n")).alias("form_n"))
