"""Removing passages that an earlier document holds, counted window by window.

A window is a run of so many words. Its minimiser is the smallest hash among the
short word grams it holds, so equal windows have equal minimisers, and
neighbouring windows mostly share theirs: such neighbours form one string (a
super-k-mer) and travel together.

1. Every string goes to its minimiser as a row of hashes. Minimisers that only
   one document holds are done. Where all holders of a minimiser have the same
   string, the earliest of them is known at once.
2. The strings that are left are cut from the text of their earliest holder and
   travel, packed, to the bucket of their minimiser, where sorting counts their
   windows. A bucket may be spread over many tasks; the counts of its parts are
   merged by window, so no minimiser has to fit in one task.
3. Each document learns which of its windows start in an earlier document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmill.llm.stages import materialize
from sparkmill.llm.texts import SEPARATOR, scramble, slices, word_hashes

GRAM = 4

_JOIN = np.uint64(0x9FB21C651E98DF25)


def run_hashes(words: np.ndarray, length: int, done: int = 1) -> np.ndarray:
    """Hash of each run of ``length`` words, from the hashes of runs of ``done`` words."""
    while done < length:
        step = min(done, length - done)
        if len(words) <= step:
            return words[:0]
        words = scramble(words[:-step] * _JOIN + words[step:])
        done += step
    return words


def super_kmers(words: np.ndarray, first: np.ndarray, window: int):
    """Runs of neighbouring windows with one minimiser: (minimiser, hash of the run, text, first word within it, windows)."""
    none = np.zeros(0, np.int64)
    if len(words) < window:
        return none, none, none, none, none
    grams = run_hashes(words, GRAM)
    whole = run_hashes(grams, window, GRAM)
    # The smallest gram of each window; a text's windows never reach into the next text.
    least, reach, places = grams, 1, window - GRAM + 1
    while reach < places:
        step = min(reach, places - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    n = len(least)
    inside = text[:n] == text[window - 1:]
    head = np.ones(n, bool)
    head[1:] = (least[1:] != least[:-1]) | (text[1:n] != text[:n - 1]) | (inside[1:] != inside[:-1])
    at = np.flatnonzero(head)
    count = np.diff(np.append(at, n))
    # Neighbours are mixed with their order, so that a run differs from its parts in another order.
    mixed = scramble(whole + (np.arange(n) - np.repeat(at, count)).astype(np.uint64))
    string = scramble(np.add.reduceat(mixed, at))
    keep = inside[at]
    at, count = at[keep], count[keep]
    return least[at].view(np.int64), string[keep].view(np.int64), text[at], at - first[text[at]], count


def spaced_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of all texts, each followed by one space: (bytes, start of each word with the total, first word of each text)."""
    texts = len(offsets) - 1
    spread = np.full(len(data) + texts, 0x20, np.uint8)
    spread[np.arange(len(data)) + np.repeat(np.arange(texts), np.diff(offsets))] = data
    inside = ~SEPARATOR[spread]
    end = np.zeros(len(spread), bool)
    end[1:] = inside[:-1] & ~inside[1:]
    keep = inside | end
    spread[end] = 0x20
    ends = np.flatnonzero(end[keep]) + 1
    starts = np.concatenate([[0], ends]).astype(np.int64)
    return spread[keep], starts, np.searchsorted(np.flatnonzero(end), offsets + np.arange(texts + 1))


def _pieces(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes of each stretch as a binary column."""
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    at = np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
    return pa.Array.from_buffers(pa.large_binary(), len(starts),
                                 [None, pa.py_buffer(offsets), pa.py_buffer(data[at])]).cast(pa.binary())


def _find_strings(window: int):
    def run(batches):
        for rows, data, offsets in slices(batches, "text"):
            words, first = word_hashes(data, offsets, lower=False)
            minimiser, string, text, start, n = super_kmers(words, first, window)
            yield pa.record_batch({
                "minimiser": pa.array(minimiser), "string": pa.array(string),
                "id": rows.column(0).take(pa.array(text)), "start": pa.array(start, pa.int32()),
                "n": pa.array(n, pa.int32())})
    return run


def _cut_strings(window: int):
    """The words of the listed strings; those of one document with one minimiser travel as one row."""
    def run(batches):
        for rows, data, offsets in slices(batches, "text"):
            data, starts, first = spaced_words(data, offsets)
            listed = rows.column(2)
            text = np.repeat(np.arange(rows.num_rows), np.asarray(pa.compute.list_value_length(listed)))
            minimiser, start, n, string = (np.asarray(listed.flatten().field(i)) for i in range(4))
            begin = first[text] + start
            end = begin + n + window - 1
            fits = end <= first[text + 1]
            text, minimiser, begin, end, n, string = (x[fits] for x in (text, minimiser, begin, end, n, string))
            if not len(text):
                continue
            head = np.ones(len(text), bool)
            head[1:] = (text[1:] != text[:-1]) | (minimiser[1:] != minimiser[:-1])
            at = np.flatnonzero(head)
            bounds = pa.array(np.append(at, len(text)), pa.int32())
            yield pa.record_batch({
                "minimiser": pa.array(minimiser[at]), "first": rows.column(0).take(pa.array(text[at])),
                "strings": pa.ListArray.from_arrays(bounds, pa.array(string)),
                "words": pa.ListArray.from_arrays(bounds, _pieces(data, starts[begin], starts[end]))})
    return run


def _windows_of(strings: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every window of packed strings: (string, hash of the window, first word within the string)."""
    found = [(np.zeros(0, np.int64),) * 3]
    table = pa.record_batch({"string": pa.array(np.arange(len(strings))), "words": strings})
    for part, data, offsets in slices([table], "words"):
        hashes, first = word_hashes(data, offsets, lower=False)
        whole = run_hashes(hashes, window).view(np.int64)
        of = np.repeat(np.arange(part.num_rows), np.diff(first))[:len(whole)]
        at = np.flatnonzero(np.arange(len(whole)) + window <= first[of + 1])
        found.append((np.asarray(part.column(0))[of[at]], whole[at], at - first[of[at]]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _count_windows(window: int):
    """Each distinct window of a part of a bucket, with its earliest document there and where its strings hold it."""
    def run(batches):
        for batch in batches:
            row = np.repeat(np.arange(batch.num_rows), np.asarray(pa.compute.list_value_length(batch.column(3))))
            string, whole, place = _windows_of(batch.column(3).flatten(), window)
            minimiser, document = (np.asarray(batch.column(i))[row[string]] for i in (0, 1))
            order = np.lexsort((document, whole, minimiser))
            string, whole, place, minimiser, document = (x[order] for x in (string, whole, place, minimiser, document))
            head = np.ones(len(order), bool)
            head[1:] = (whole[1:] != whole[:-1]) | (minimiser[1:] != minimiser[:-1])
            at = np.flatnonzero(head)
            earliest = np.repeat(document[at], np.diff(np.append(at, len(order)))) == document
            bounds = np.concatenate([[0], np.cumsum(earliest)])[np.append(at, len(order))]
            holders = pa.StructArray.from_arrays(
                [pa.array(np.asarray(batch.column(2).flatten())[string[earliest]]),
                 pa.array(place[earliest], pa.int32())], ["string", "at"])
            yield pa.record_batch({
                "minimiser": pa.array(minimiser[at]), "window": pa.array(whole[at]), "first": pa.array(document[at]),
                "holders": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), holders)})
    return run


def _remains(window: int):
    """Drop the words that the listed windows cover and join the others by one space."""
    def run(batches):
        for rows, data, offsets in slices(batches, "text"):
            data, starts, first = spaced_words(data, offsets)
            edges = np.zeros(len(starts) + 1, np.int32)
            listed = rows.column(2)
            text = np.repeat(np.arange(rows.num_rows), np.asarray(pa.compute.list_value_length(listed).fill_null(0)))
            if len(text):
                parts = listed.flatten()
                start, n = (np.asarray(parts.field(i)) for i in range(2))
                begin = first[text] + start
                new = parts.field(2)
                known = np.asarray(new.is_valid())
                np.add.at(edges, begin[~known], 1)
                np.add.at(edges, (begin + n)[~known] + window - 1, -1)
                for i in np.flatnonzero(known).tolist():
                    repeated = np.ones(n[i], bool)
                    repeated[np.asarray(new[i].values)] = False
                    at = begin[i] + np.flatnonzero(repeated)
                    np.add.at(edges, at, 1)
                    np.add.at(edges, at + window, -1)
            gone = np.cumsum(edges)[:len(starts) - 1] > 0
            kept = data[np.repeat(~gone, np.diff(starts))]
            left = np.concatenate([[0], np.cumsum(np.where(gone, 0, np.diff(starts)))])[first]
            removed = np.concatenate([[0], np.cumsum(gone)])[first]
            # Without the space after the last word.
            yield pa.record_batch({
                "id": rows.column(0), "n_words": pa.array(np.diff(first), pa.int64()),
                "n_removed": pa.array(np.diff(removed), pa.int64()),
                "kept": _pieces(kept, left[:-1], np.maximum(left[1:] - 1, left[:-1])).cast(pa.string())})
    return run


def without_repeated_passages(docs: DataFrame, window: int = 13, id_col: str = "doc_id",
                              text_col: str = "text") -> DataFrame:
    """Remove every word that a run of ``window`` words covers which also starts in a document with a smaller id.

    Words are what stands between ASCII white space, compared as they are; runs
    never cross documents and are judged on the texts as given. Returns
    ``id_col``, ``n_words``, ``n_removed`` and ``kept`` (the remaining words
    joined by one space). Null and empty texts have no words. Ids are longs:
    rows without one neither lose anything nor count as earlier, repeated rows
    are treated alike, and rows that share an id but not their text lose
    nothing but count as earlier for others. ``window`` is 8 at least. Equal
    windows are told by 128 bits of hash.
    """
    if window < 2 * GRAM:
        raise ValueError(f"window must be {2 * GRAM} or more")
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = docs.where("id is not null")
    strings = known.mapInArrow(_find_strings(window), "minimiser long, string long, id long, start int, n int")

    shared = (strings.groupBy("minimiser")
              .agg(F.min("id").alias("first"), F.max("id").alias("last"),
                   F.min("string").alias("low"), F.max("string").alias("high"))
              .where("first < last").select("minimiser", "first", (F.col("low") != F.col("high")).alias("several")))
    # Of a minimiser with one string, its first document keeps the string and all others lose it.
    held = materialize(strings.join(shared, "minimiser").where("several or id > first")
                       .select("minimiser", "string", "id", "start", "n", "several"), "shared-strings")

    several = held.where("several")
    origin = materialize(several.groupBy("minimiser", "string").agg(F.min(F.struct("id", "start", "n")).alias("at"))
                         .select("minimiser", "string", "at.*"), "string-origins")
    listed = origin.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("minimiser", "start", "n", "string"))).alias("strings"))
    packed = materialize(
        known.join(listed, "id").select("id", "text", "strings").mapInArrow(
            _cut_strings(window), "minimiser long, first long, strings array<long>, words array<binary>"),
        "packed-strings", {"compression": "zstd"})
    counted = packed.repartitionByRange("minimiser", "first").sortWithinPartitions("minimiser", "first").mapInArrow(
        _count_windows(window), "minimiser long, window long, first long, holders array<struct<string:bigint,at:int>>")
    # What is new in a string: its windows that no earlier document holds.
    new = (counted.groupBy("minimiser", "window").agg(F.min(F.struct("first", "holders")).alias("w"))
           .select("minimiser", F.explode("w.holders").alias("h"))
           .groupBy("minimiser", "h.string").agg(F.collect_set("h.at").alias("new")))
    origins = origin.select("minimiser", "string", F.col("id").alias("first")).join(new, ["minimiser", "string"], "left")
    first = F.col("id") == F.col("first")
    found = (several.join(origins, ["minimiser", "string"])
             .where(~first | F.col("new").isNull() | (F.size("new") < F.col("n")))
             .select("id", "start", "n", F.when(first, F.col("new")).alias("new")))
    found = found.unionByName(held.where("not several").select(
        "id", "start", "n", F.lit(None).cast("array<int>").alias("new")))

    # Rows that share an id but not their text can't be told apart by it.
    mixed = (known.select("id", F.xxhash64("text").alias("version")).groupBy("id")
             .agg(F.min("version").alias("low"), F.max("version").alias("high")).where("low != high").select("id"))
    plan = materialize(found.groupBy("id").agg(F.collect_set(F.struct("start", "n", "new")).alias("gone"))
                       .join(mixed, "id", "left_anti"), "repeated-windows")
    return docs.join(plan, "id", "left").select("id", "text", "gone").mapInArrow(
        _remains(window), "id long, n_words long, n_removed long, kept string").withColumnRenamed("id", id_col)
