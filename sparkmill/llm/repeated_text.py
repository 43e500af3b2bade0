"""Removing byte strings that occur earlier in the corpus, with suffix arrays.

A string of ``length`` bytes is owned by its anchor, the smallest hash of the
short grams it holds; equal strings have equal anchors at the same place.

1. Neighbouring strings with one anchor form a run. Runs whose anchor occurs
   once in the corpus hold nothing repeated. Of equal runs, all but the earliest
   are repeated as a whole.
2. Runs that differ but share an anchor may still hold equal strings. They are
   cut into pieces at fixed distances from the anchor, and pieces meet by their
   core: the bytes that all their strings hold. Pieces of eight strings whose
   core occurs once are done; the others are cut again, into pieces of two.
   Those of one core differ in one byte before it and one after it, so a passage
   that very many texts quote never fills a task.
3. Each shard of pieces sorts its suffixes by Larsson-Sadakane refinement, and
   common prefixes (Kasai) show equal strings. If the pieces of one core lie in
   two shards, the later one looks its strings up in the earlier one by binary
   search.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmill.llm.repeated_passages import _pieces
from sparkmill.llm.stages import discard, materialize
from sparkmill.llm.texts import _CODES, _power_table, scramble, slices

GRAM = 32
SHARD_BYTES = 2_000_000

# Strings of a piece: first of a wide one, which shows by its core whether it can hold
# anything repeated, then of those that are searched. Pieces of one core differ in one
# byte less than this on each side.
WIDE_SPAN, SPAN = 8, 2


def anchored_runs(data: np.ndarray, offsets: np.ndarray, length: int):
    """Runs of neighbouring strings with one anchor: (anchor hash, hash of the run, text, start within it, strings, bytes before the anchor)."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none, none, none
    grams, width = _CODES[data], 1
    while width < GRAM:
        grams = grams[:-width] * np.uint64(0x9FB21C651E98DF25 + 2 * width) + grams[width:]
        width *= 2
    grams = scramble(grams)
    # The smallest hash of each window, and the first place where it stands.
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    window, width = length - GRAM + 1, 1
    while 2 * width <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < window:
        least = np.minimum(least[:-(window - width)], least[window - width:])
    place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(place)]
    whole = np.arange(len(place)) + length <= offsets[text + 1]
    change = np.concatenate([[True], (place[1:] != place[:-1]) | (text[1:] != text[:-1]) | (whole[1:] != whole[:-1])])
    first = np.flatnonzero(change)
    count = np.diff(np.append(first, len(place)))
    first, count = first[whole[first]], count[whole[first]]
    return (grams[place[first]].view(np.int64), stretch_hashes(data, first, first + count + length - 1),
            text[first], first - offsets[text[first]], count, place[first] - first)


def stretch_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each start to its end."""
    up, down = _power_table(len(data))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_CODES[data] * up[:len(data)])])
    return scramble((total[ends] - total[starts]) * down[starts]).view(np.int64)


def suffix_order(data: np.ndarray) -> np.ndarray:
    """Positions of ``data`` in order of their suffixes."""
    n = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    key = np.zeros(n, np.uint64)
    for j in range(8):
        key = (key << np.uint64(8)) | padded[j:j + n]
    order = np.argsort(key, kind="stable")
    heads = np.concatenate([[True], key[order[1:]] != key[order[:-1]]])
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(heads, np.arange(n), 0))
    done = 8
    while True:
        # Only groups of equal ranks are sorted again, by the rank of what follows.
        ends = np.append(heads[1:], True)
        open_at = np.flatnonzero(~(heads & ends))
        if not len(open_at):
            return order
        own = order[open_at]
        after = np.where(own + done < n, rank[np.minimum(own + done, n - 1)], -1)
        by = np.lexsort((after, rank[own]))
        order[open_at] = own = own[by]
        after, group = after[by], rank[own]
        heads[open_at[1:]] |= (after[1:] != after[:-1]) & (group[1:] == group[:-1])
        rank[order] = np.maximum.accumulate(np.where(heads, np.arange(n), 0))
        done *= 2


def common_prefixes(data: np.ndarray, order: np.ndarray, most: int, stride: int = 16) -> np.ndarray:
    """Common prefix of each suffix in ``order`` with the one before it, up to ``most`` bytes.

    By Kasai's inequality a suffix shares at least what the suffix one place to
    its left shares, less one. Every ``stride``-th suffix is compared from its
    first byte, and the others start from what that leaves for them.
    """
    n = len(data)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    shared = np.zeros(n, np.int64)
    for offset in range(stride):
        at = np.arange(offset, n, stride)
        if offset:
            shared[at] = np.maximum(shared[at - 1] - 1, 0)
        at = at[before[at] >= 0]
        while len(at):
            a, b = at + shared[at], before[at] + shared[at]
            inside = (np.maximum(a, b) < n) & (shared[at] < most)
            at, a, b = at[inside], a[inside], b[inside]
            at = at[data[a] == data[b]]
            shared[at] += 1
    return shared[order]


def _repeated_in_shard(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of the strings at ``starts``, given in corpus order, equal an earlier one of them."""
    order = suffix_order(data)
    same = common_prefixes(data, order, length) >= length
    group = np.empty(len(data), np.int64)
    group[order] = np.cumsum(~same)
    repeated = np.ones(len(starts), bool)
    repeated[np.unique(group[starts], return_index=True)[1]] = False
    return repeated


def _string_starts(offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start of each string, strings of each stretch, index of each stretch's first string with the total at the end)."""
    counts = np.diff(offsets) - length + 1
    ends = np.concatenate([[0], np.cumsum(counts)])
    return np.repeat(offsets[:-1] - ends[:-1], counts) + np.arange(ends[-1]), counts, ends


def _search_shards(length: int):
    """For distinct pieces sorted by core and place in the corpus: their strings that occur earlier."""
    def strings(data, starts):
        return np.lib.stride_tricks.sliding_window_view(data, length)[starts].copy().view(f"S{length}").ravel()

    def run(batches):
        core, earlier = None, None  # strings of the core that the last shard ended with, sorted
        for batch in batches:
            # The only distinct piece of a core holds nothing repeated.
            keys = np.asarray(batch.column(0))
            alone = np.zeros(len(keys), bool)
            alone[1:-1] = (keys[1:-1] != keys[:-2]) & (keys[1:-1] != keys[2:])
            for rows, data, offsets in slices([batch.filter(pa.array(~alone))], "bytes", SHARD_BYTES):
                keys = np.asarray(rows.column(0))
                starts, counts, ends = _string_starts(offsets, length)
                key_of = np.repeat(keys, counts)
                repeated = _repeated_in_shard(data, starts, length)
                head = np.flatnonzero(key_of == core) if core is not None else []
                if len(head):
                    own = strings(data, starts[head])
                    at = np.minimum(np.searchsorted(earlier, own), len(earlier) - 1)
                    repeated[head] |= earlier[at] == own
                tail = np.flatnonzero((key_of == keys[-1]) & ~repeated)
                fresh = np.sort(strings(data, starts[tail]))
                earlier = np.sort(np.concatenate([earlier, fresh])) if core == keys[-1] else fresh
                core = keys[-1]
                found = np.flatnonzero(repeated)
                piece = np.repeat(np.arange(rows.num_rows), counts)[found]
                first = rows.column(1)
                yield pa.record_batch({
                    "id": first.field(0).take(pa.array(piece)),
                    "start": pa.array(np.asarray(first.field(1))[piece] + found - ends[piece], pa.int32()),
                    "n": pa.array(np.ones(len(found)), pa.int32())})
    return run


def _find_runs(length: int):
    def run(batches):
        for rows, data, offsets in slices(batches, "text"):
            anchor, whole, text, start, n, ahead = anchored_runs(data, offsets, length)
            yield pa.record_batch({
                "anchor": pa.array(anchor), "run": pa.array(whole), "id": rows.column(0).take(pa.array(text)),
                "start": pa.array(start, pa.int32()), "n": pa.array(n, pa.int32()), "ahead": pa.array(ahead, pa.int32())})
    return run


def _cut_pieces(length: int, span: int, packed: bool):
    """Pieces of ``span`` strings of the listed runs of each text, with the hash of their core, and with their bytes if packed."""
    def run(batches):
        for rows, data, offsets in slices(batches, "text"):
            text = np.repeat(np.arange(rows.num_rows), np.asarray(pa.compute.list_value_length(rows.column(2))))
            start, n, ahead = (np.asarray(rows.column(2).flatten().field(i)).astype(np.int64) for i in range(3))
            start = start + offsets[text]
            fits = start + n + length - 1 <= offsets[text + 1]
            text, start, n, ahead = (x[fits] for x in (text, start, n, ahead))
            # Strings are numbered by how far their anchor lies ahead, so equal strings have equal numbers.
            most, least = ahead // span, (ahead - n + 1) // span
            counts = most - least + 1
            of = np.repeat(np.arange(len(text)), counts)
            number = most[of] - (np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts))
            last = (start + ahead)[of] - span * number
            begin, end = np.maximum(start[of], last - span + 1), np.minimum((start + n - 1)[of], last)
            text, ahead = text[of], (start + ahead)[of] - begin
            found = {"core": pa.array(stretch_hashes(data, last, last - span + 1 + length)),
                     "id": rows.column(0).take(pa.array(text)), "start": pa.array(begin - offsets[text], pa.int32()),
                     "n": pa.array(end - begin + 1, pa.int32())}
            if packed:
                found |= {"piece": pa.array(stretch_hashes(data, begin, end + length)),
                          "bytes": _pieces(data, begin, end + length)}
            else:
                found["ahead"] = pa.array(ahead, pa.int32())
            yield pa.record_batch(found)
    return run


def _remains(length: int):
    """Cut the repeated strings out of each text."""
    def run(batches):
        for rows, data, offsets in slices(batches, "text"):
            sizes, removed, spans, kept = np.diff(offsets), [], [], []
            for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
                edges = np.zeros(b - a + 1, np.int32)
                if b - a >= length and rows.column(2)[i].as_py():
                    edges[0] = 1
                elif rows.column(3)[i].is_valid:
                    start, n = (np.asarray(rows.column(3)[i].values.field(j)) for j in range(2))
                    end = start + n + length - 1
                    np.add.at(edges, start[end <= b - a], 1)
                    np.add.at(edges, end[end <= b - a], -1)
                gone = np.cumsum(edges[:-1]) > 0
                removed.append(int(gone.sum()))
                spans.append(int(gone[:1].sum() + np.count_nonzero(gone[1:] & ~gone[:-1])))
                kept.append(data[a:b][~gone].tobytes())
            yield pa.record_batch({
                "id": rows.column(0), "n_bytes": pa.array(sizes, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                "n_spans": pa.array(spans, pa.int64()), "kept": pa.array(kept, pa.binary())})
    return run


def without_repeats(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte that a string of ``length`` bytes covers which also starts earlier.

    Texts are taken as UTF-8; earlier means in a text with a smaller id, or
    before in the same text. Strings are judged on the texts as given and never
    cross them. Returns ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans``
    (stretches removed) and ``kept`` (the remaining bytes, which may cut a
    character). Null texts count as empty. Ids are longs and should be unique:
    rows that share an id and a text both stay, and rows without an id neither
    lose anything nor count as earlier. ``length`` is 64 at least.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be {2 * GRAM} or more")
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = docs.where("id is not null")

    # Whole copies of an earlier text go as a whole and take no part in the search.
    digests = materialize(known.select("id", F.md5("text").alias("digest")), "text-digests")
    copies = materialize(
        digests.join(digests.groupBy("digest").agg(F.min("id").alias("first")), "digest").where("id > first")
        .select("id", F.lit(True).alias("copy")).distinct(), "text-copies")

    runs = known.mapInArrow(_find_runs(length), "anchor long, run long, id long, start int, n int, ahead int")
    shared = runs.groupBy("anchor").count().where("count > 1").select("anchor")
    held = materialize(runs.join(shared, "anchor").join(copies, "id", "left_anti"), "shared-runs")
    place = F.struct("id", "start")
    origins = materialize(held.groupBy("anchor", "run").agg(
        F.min(F.struct("id", "start", "n", "ahead")).alias("at"), F.count("*").alias("uses")), "run-origins")
    # Each kind of repeat is stored by itself, so its working files are gone before the next one is sought.
    later_runs = materialize(held.join(origins.where("uses > 1").select("anchor", "run", "at"), ["anchor", "run"])
                             .where(place > F.struct("at.id", "at.start")).select("id", "start", "n"), "later-runs")
    discard(held)

    several = origins.groupBy("anchor").count().where("count > 1").select("anchor")
    def cut(listed, span, packed, columns):
        listed = listed.groupBy("id").agg(F.collect_set(F.struct("start", "n", "ahead")).alias("runs"))
        return known.join(listed, "id").select("id", "text", "runs").mapInArrow(_cut_pieces(length, span, packed), columns)

    wide = materialize(cut(origins.join(several, "anchor").select("at.*"), WIDE_SPAN, False,
                           "core long, id long, start int, n int, ahead int"), "wide-pieces")
    discard(origins)
    pieces = materialize(cut(wide.join(wide.groupBy("core").count().where("count > 1"), "core"), SPAN, True,
                             "core long, id long, start int, n int, piece long, bytes binary"),
                         "run-pieces", {"compression": "zstd"})
    discard(wide)
    firsts = pieces.groupBy("core", "piece").agg(F.min(place).alias("first"), F.count("*").alias("uses"))
    later_pieces = materialize(pieces.join(firsts.where("uses > 1"), ["core", "piece"])
                               .where(place > F.col("first")).select("id", "start", "n"), "later-pieces")
    mixed = (pieces.groupBy("core").agg(F.min("piece").alias("low"), F.max("piece").alias("high"))
             .where("low != high").select("core"))
    repeated = materialize(
        pieces.join(mixed, "core").groupBy("core", "piece")
        .agg(F.min(place).alias("first"), F.first("bytes").alias("bytes")).select("core", "first", "bytes")
        .repartition("core").sortWithinPartitions("core", "first")
        .mapInArrow(_search_shards(length), "id long, start int, n int"), "searched-pieces")
    discard(pieces)
    gone = (later_runs.unionByName(later_pieces).unionByName(repeated)
            .groupBy("id").agg(F.collect_set(F.struct("start", "n")).alias("gone")))
    plan = materialize(gone.join(copies, "id", "full"), "text-repeats")
    discard(digests, copies, later_runs, later_pieces, repeated)
    return docs.join(plan, "id", "left").select("id", "text", "copy", "gone").mapInArrow(
        _remains(length), "id long, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_col)
