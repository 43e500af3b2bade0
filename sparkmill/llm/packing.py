"""Packing token sequences into fixed windows with hardly any padding.

Documents longer than a window give whole windows first. For the remainders:

* combinations of two or three lengths that fill a window exactly are
  enumerated, and non-negative least squares finds how often to repeat each so
  that together they use up the histogram of lengths;
* the repeat counts are rounded, and remainders take their places by rank;
* what is left over is cut into power-of-two lengths, which fill windows
  greedily, the longest first, without gaps.

Only the histogram (one count per length below the window) reaches the driver.
Places are found from lengths alone; the ids join their pieces at the end.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmill.llm.encoding import with_end, worker_encoder
from sparkmill.llm.stages import materialize
from sparkmill.llm.texts import slices
from sparkmill.llm.token_store import WRITE_OPTIONS, id_lists, list_checksums

# Ranks within one length are computed in so many slices, as one length may be very common.
RANK_SLICES = 64

PIECE = "struct<row:bigint,start:bigint,length:bigint>"


def _encode(tokenizer: str, end_id: int):
    def run(batches):
        encoder = worker_encoder(tokenizer)
        for rows, data, offsets in slices(batches, "text"):
            ids, first = with_end(*encoder.encode(data, offsets), end_id)
            yield pa.record_batch({"id": rows.column(0), "doc_tokens": pa.array(np.diff(first), pa.int64()),
                                   "ids": id_lists(ids, first)})
    return run


def window_combinations(window: int, grid: int = 48) -> np.ndarray:
    """Lengths that add up to ``window``: all pairs, and triples spread over about ``grid`` sizes.

    One row per combination, with 0 in the third column for pairs.
    """
    pairs = [(a, window - a, 0) for a in range(1, window // 2 + 1)]
    step = max(window // grid, 1)
    triples = {tuple(sorted((a, b, window - a - b), reverse=True))
               for a in range(1, window) for b in range(step, window - a, step)}
    return np.array(pairs + sorted(triples), dtype=np.int64).reshape(-1, 3)


def repeat_counts(histogram: np.ndarray, combinations: np.ndarray, rounds: int = 200) -> np.ndarray:
    """How often to use each combination: non-negative least squares, rounded within the histogram.

    ``histogram[n]`` counts the pieces of length ``n``. Multiplicative updates
    keep the solution non-negative. Rounding gives the combinations their whole
    numbers, the most used first, and never more pieces than there are.
    """
    def used(x):
        total = np.bincount(combinations.ravel(), np.repeat(x, 3), minlength=len(histogram))
        total[0] = 0
        return total

    weights = histogram.astype(float).copy()
    weights[0] = 0
    wanted = weights[combinations].sum(axis=1)
    x = np.where((weights[combinations] > 0).sum(axis=1) == (combinations > 0).sum(axis=1), 1.0, 0.0)
    for _ in range(rounds):
        x *= wanted / np.maximum(used(x)[combinations].sum(axis=1), 1e-12)
    left = histogram.copy()
    counts = np.zeros(len(combinations), np.int64)
    for c in np.argsort(-x, kind="stable"):
        if x[c] < 1e-3:
            break
        lengths, times = np.unique(combinations[c][combinations[c] > 0], return_counts=True)
        n = min(int(np.ceil(x[c])), int((left[lengths] // times).min()))
        counts[c] = n
        left[lengths] -= n * times
    return counts


@dataclass(frozen=True)
class Places:
    """For each length: how many pieces its places hold up to each, and their first sequence, its offset."""

    ends: dict[int, np.ndarray]
    sequences: dict[int, np.ndarray]
    offsets: dict[int, np.ndarray]
    n_sequences: int


def combination_places(combinations: np.ndarray, counts: np.ndarray) -> Places:
    slots: dict[int, list[tuple[int, int, int]]] = {}
    sequence = 0
    for lengths, n in zip(combinations[counts > 0].tolist(), counts[counts > 0].tolist()):
        offset = 0
        for length in lengths:
            if length:
                slots.setdefault(length, []).append((n, sequence, offset))
                offset += length
        sequence += n
    table = {k: np.array(v, np.int64) for k, v in slots.items()}
    return Places({k: np.cumsum(v[:, 0]) for k, v in table.items()}, {k: v[:, 1] for k, v in table.items()},
                  {k: v[:, 2] for k, v in table.items()}, sequence)


def _place(places: Places):
    def run(batches):
        for batch in batches:
            lengths, ranks = np.asarray(batch.column(1)), np.asarray(batch.column(2))
            sequence = np.full(len(lengths), -1)
            offset = np.full(len(lengths), -1)
            for length in np.unique(lengths).tolist():
                ends = places.ends.get(length)
                if ends is None:
                    continue
                own = np.flatnonzero((lengths == length) & (ranks < ends[-1]))
                slot = np.searchsorted(ends, ranks[own], side="right")
                before = np.where(slot > 0, ends[slot - 1], 0)
                sequence[own] = places.sequences[length][slot] + ranks[own] - before
                offset[own] = places.offsets[length][slot]
            yield pa.record_batch({"piece": batch.column(0), "sequence": pa.array(sequence, pa.int64()),
                                   "offset": pa.array(offset, pa.int64())})
    return run


def _ranked(rows: DataFrame, group: str, key: str) -> DataFrame:
    """Add ``rank``, numbering the rows of each ``group`` from 0 without gathering a group in one task."""
    rows = rows.withColumn("slice", F.pmod(F.xxhash64(key), F.lit(RANK_SLICES)))
    before = Window.partitionBy(group).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(group, "slice").agg(F.count("*").alias("n")).select(
        group, "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    own = Window.partitionBy(group, "slice").orderBy(key)
    return (rows.withColumn("within", F.row_number().over(own) - 1).join(sizes, [group, "slice"])
            .withColumn("rank", F.col("before") + F.col("within")).drop("slice", "before", "within"))


def pack(docs: DataFrame, tokenizer: str, end_id: int, window: int = 2048,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack every whole text, encoded and closed with ``end_id``, into sequences of ``window`` ids.

    ``window`` must be a power of two. Returns one row per piece: ``id_col``,
    ``start`` (ids of its text before it), ``length``, ``ids`` (its token ids),
    ``doc_tokens``, ``sequence_id`` and ``offset`` within the sequence. The ids of
    a sequence are those of its pieces in order of ``offset``. Sequences are
    numbered from 0 and have no gaps; at most one is not full. Every id lies in
    one piece. A null or empty text has the end id alone; repeated rows are packed
    as often as they occur.
    """
    if window < 2 or window & (window - 1):
        raise ValueError("window must be a power of two")
    kind = docs.schema[id_col].dataType.simpleString()
    # Rows get a number of their own, as ids may repeat; the stored table keeps it.
    encoded = materialize(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .mapInArrow(_encode(tokenizer, end_id), f"id {kind}, doc_tokens long, ids array<int>")
        .withColumn("row", F.monotonically_increasing_id()), "encoded", WRITE_OPTIONS)

    histogram = np.zeros(window, np.int64)
    rest = F.col("doc_tokens") % window
    lengths = encoded.select("row", (F.col("doc_tokens") - rest).alias("start"), rest.alias("length")).where("length > 0")
    for r in lengths.groupBy("length").count().collect():
        histogram[r["length"]] = r["count"]
    combinations = window_combinations(window)
    places = combination_places(combinations, repeat_counts(histogram, combinations))
    placed = materialize(
        _ranked(lengths, "length", "row").select(F.struct("row", "start", "length").alias("piece"), "length", "rank")
        .mapInArrow(_place(places), f"piece {PIECE}, sequence long, offset long")
        .select("piece.*", "sequence", "offset"), "places")

    columns = ["row", "start", "length", "sequence_id", "offset"]
    together = placed.where("sequence >= 0").withColumnRenamed("sequence", "sequence_id")

    # Left-over parts: all of one size stand together, larger sizes first, so none crosses a window's end.
    powers = F.array(*[F.lit(1 << k).cast("long") for k in reversed(range(window.bit_length() - 1))])
    parts = materialize(
        placed.where("sequence < 0")
        .withColumn("size", F.explode(F.filter(powers, lambda p: F.col("length").bitwiseAND(p) > 0)))
        .select("row", (F.col("start") + F.col("length") - F.col("length") % (2 * F.col("size"))).alias("start"), "size")
        .withColumn("part", F.struct("row", "start")), "parts")
    offset_of, total = {}, 0
    for r in parts.groupBy("size").count().orderBy(F.desc("size")).collect():
        offset_of[r["size"]] = total
        total += r["size"] * r["count"]
    base = F.coalesce(*[F.when(F.col("size") == s, F.lit(o)) for s, o in offset_of.items()], F.lit(0))
    at = base.cast("long") + F.col("rank") * F.col("size")
    spread = _ranked(parts, "size", "part").select(
        "row", "start", F.col("size").alias("length"), (F.floor(at / window) + places.n_sequences).alias("sequence_id"),
        F.pmod(at, F.lit(window)).alias("offset"))

    # Whole windows: numbered by their rank after all others.
    whole = (encoded.where(F.col("doc_tokens") >= window)
             .select("row", F.explode(F.sequence(F.lit(0).cast("long"), F.col("doc_tokens") - window, F.lit(window).cast("long")))
                     .alias("start"))
             .withColumn("part", F.struct("row", "start")).withColumn("all", F.lit(0)))
    done = places.n_sequences + -(-total // window)
    alone = _ranked(whole, "all", "part").select(
        "row", "start", F.lit(window).cast("long").alias("length"), (F.col("rank") + done).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"))

    pieces = together.select(*columns).unionByName(spread).unionByName(alone).groupBy("row").agg(
        F.collect_list(F.struct(*columns[1:])).alias("pieces"))

    def with_ids(p):
        own = F.slice("ids", (p["start"] + 1).cast("int"), p["length"].cast("int"))
        return F.struct(p["start"].alias("start"), p["length"].alias("length"), own.alias("ids"),
                        p["sequence_id"].alias("sequence_id"), p["offset"].alias("offset"))

    return (encoded.join(pieces, "row")
            .select("id", "doc_tokens", F.explode(F.transform("pieces", with_ids)).alias("piece"))
            .select(F.col("id").alias(id_col), "piece.start", "piece.length", "piece.ids", "doc_tokens",
                    "piece.sequence_id", "piece.offset"))


def _checksums(batches):
    for batch in batches:
        columns = batch.columns
        yield pa.record_batch([*columns[:3], list_checksums(columns[3]), *columns[4:]],
                              names=[*batch.schema.names[:3], "ids_crc32", *batch.schema.names[4:]])


def piece_checksums(pieces: DataFrame) -> DataFrame:
    """The pieces that ``pack`` returns, with the CRC-32 of their ids (``ids_crc32``) in place of the ids.

    The ids are taken as little-endian 32-bit numbers.
    """
    kinds = [("ids_crc32", "bigint") if name == "ids" else (name, kind) for name, kind in pieces.dtypes]
    return pieces.mapInArrow(_checksums, ", ".join(f"`{name}` {kind}" for name, kind in kinds))
