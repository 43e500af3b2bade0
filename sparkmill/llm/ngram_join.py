"""Near-duplicate texts by exact Jaccard similarity of their word shingles.

The join never compares all pairs. Shingles have one global order: rare ones
first, frequent ones last. Two sets above the threshold then share a shingle
among the first few of each (the prefix):

* if that first shared shingle is rare, it is an index key by itself;
* if it is frequent, all that the two share is frequent, and within a longer
  prefix two shared shingles stand next to each other in both lists, so
  combinations of neighbouring frequent shingles are the keys.

Texts under one key meet through one of them (its pivot), not pairwise; only
texts that verified links have not yet joined are compared with each other.
Every candidate pair is verified on its whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmill.llm.components import connected_components
from sparkmill.llm.stages import discard, materialize
from sparkmill.llm.texts import scramble, shingle_hashes, slices, word_hashes

# Document frequencies are summed over this many hash classes of shingles; the
# table has a fixed size however large the corpus is.
FREQUENCY_CLASSES = 1 << 16

# A group of texts that share many keys is compared with about so many of its members.
PIVOT_ORDERS = 16

PARITY_BITS = 4096

# Folded to so many 64-bit words, the bits go with a text wherever it may meet many others.
BRIEF_WORDS = 8

# Below this threshold two similar sets may share no neighbouring shingles, so
# frequent ones are index keys by themselves too.
COMBINE_FROM = 80


def _shingle_sets(batches: Iterator[pa.RecordBatch], words: int):
    """(rows, one sorted array of distinct shingle hashes per row) for slices of the batches."""
    for rows, data, offsets in slices(batches, "text"):
        hashes, heads = shingle_hashes(*word_hashes(data, offsets), words)
        yield rows, [np.unique(hashes[a:b]) for a, b in zip(heads[:-1], heads[1:])]


def _set_key(shingles: np.ndarray) -> int | None:
    """A 64-bit name of a shingle set; equal sets share it. None for the empty set."""
    if not len(shingles):
        return None
    return int.from_bytes(blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _parity(shingles: np.ndarray) -> list[int]:
    """Bits that tell whether each of ``PARITY_BITS`` hash classes has an odd number of shingles.

    Two sets differ in at least as many shingles as their bits differ in places.
    """
    odd = np.bincount((shingles >> np.uint64(32)).astype(np.int64) % PARITY_BITS, minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def _signatures(words: int):
    def run(batches):
        for rows, sets in _shingle_sets(batches, words):
            parity = [_parity(s) for s in sets]
            yield pa.record_batch({
                "id": rows.column(0), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "set_key": pa.array([_set_key(s) for s in sets], pa.int64()),
                "parity": pa.array(parity, pa.list_(pa.int64())),
                "brief": pa.array([np.bitwise_xor.reduce(np.reshape(p, (-1, BRIEF_WORDS))) for p in parity],
                                  pa.list_(pa.int64()))})
    return run


def _frequency_counts(words: int):
    def run(batches):
        total = np.zeros(FREQUENCY_CLASSES, np.int64)
        for _, sets in _shingle_sets(batches, words):
            if sets:
                total += np.bincount((np.concatenate(sets) % np.uint64(FREQUENCY_CLASSES)).astype(np.int64),
                                     minlength=FREQUENCY_CLASSES)
        used = np.flatnonzero(total)
        yield pa.record_batch({"class": pa.array(used, pa.int32()), "n": pa.array(total[used], pa.int64())})
    return run


def frequent_classes(docs: DataFrame, words: int) -> np.ndarray:
    """Which hash classes hold a shingle that far more texts contain than chance gives a class."""
    counts = (docs.select("text").mapInArrow(_frequency_counts(words), "class int, n long")
              .groupBy("class").agg(F.sum("n").alias("n")).collect())
    total = np.zeros(FREQUENCY_CLASSES, np.int64)
    for row in counts:
        total[row["class"]] = row["n"]
    usual = max(float(np.median(total)), 1.0)
    return total > usual + 8 * np.sqrt(usual) + 8


def _index_keys(shingles: np.ndarray, frequent: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Index keys of one set and how many of its shingles a partner met through each must lack.

    That is what comes before a rare shingle in the global order, and every rare
    one for a combination, as combinations serve pairs that share no rare shingle.
    """
    n = len(shingles)
    missing = n - -(-percent * n // 100)  # shingles of this set that a similar one may lack
    often = frequent[(shingles % np.uint64(FREQUENCY_CLASSES)).astype(np.int64)]
    rare = shingles[~often]
    if percent < COMBINE_FROM:
        keys = np.concatenate([rare, shingles[often]])[:missing + 1]
        return keys, np.arange(len(keys))
    keys = rare[:missing + 1]
    before = np.arange(len(keys))
    if len(rare) <= missing:
        # A similar set has at most n * 100 / percent shingles and lacks its own share of them.
        other = (n * 100 // percent) * (100 - percent) // 100 + 1
        shared = shingles[often][:max(2 * missing + other + 2 - len(rare), 0)]
        pairs = scramble(shared[:-1] * np.uint64(3) + scramble(shared[1:]))
        keys, before = np.concatenate([keys, pairs]), np.concatenate([before, np.full(len(pairs), len(rare))])
    return keys, before


def _postings(words: int, percent: int, frequent: np.ndarray):
    packed = np.packbits(frequent)

    def run(batches):
        often = np.unpackbits(packed).astype(bool)
        for _, sets in _shingle_sets(batches, words):
            sets = [s for s in sets if len(s)]
            if not sets:
                continue
            keys, before = zip(*(_index_keys(s, often, percent) for s in sets))
            lengths = [len(k) for k in keys]
            yield pa.record_batch({
                "key": pa.array(np.concatenate(keys).view(np.int64), pa.int64()),
                "node": pa.array(np.repeat(np.array([_set_key(s) for s in sets], np.int64), lengths)),
                "size": pa.array(np.repeat(np.array([len(s) for s in sets], np.int32), lengths)),
                "before": pa.array(np.concatenate(before).astype(np.int32))})
    return run


def _set_bytes(words: int):
    def run(batches):
        for _, sets in _shingle_sets(batches, words):
            yield pa.record_batch({"node": pa.array([_set_key(s) for s in sets], pa.int64()),
                                   "shingles": pa.array([s.tobytes() for s in sets], pa.binary())})
    return run


def _verify(percent: int):
    def run(batches):
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (left, right))
                both = np.sort(np.concatenate([x, y]))
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))
    return run


def _linked(pairs: DataFrame, members: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets reach the threshold.

    Parity bits rule out most of the others, so few texts must be read again.
    """
    def side(name):
        return members.select(F.col("node").alias(name), F.struct("parity", "n_shingles").alias(f"of_{name}"))

    differ = F.aggregate(F.zip_with("of_a.parity", "of_b.parity", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                         F.lit(0), lambda total, n: total + n)
    likely = materialize(
        pairs.join(side("a"), "a").join(side("b"), "b")
        .where((100 + percent) * differ <= (100 - percent) * (F.col("of_a.n_shingles") + F.col("of_b.n_shingles")))
        .select("a", "b"), "shingle-pairs")
    wanted = materialize(
        likely.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(members, "node").select("node", "id"),
        "shingle-wanted")

    def read(rows):
        return rows.select("text").mapInArrow(_set_bytes(words), "node long, shingles binary")

    # Sets that only rows without an id have are found by their key.
    unnamed = (read(docs.where("id is null")).join(wanted.where("id is null"), "node", "left_semi")
               .groupBy("node").agg(F.first("shingles").alias("shingles")))
    sets = materialize(read(docs.join(wanted, "id", "left_semi")).unionByName(unnamed), "shingle-sets")
    links = materialize(
        likely.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
        .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
        .select("a", "b", "x", "y").mapInArrow(_verify(percent), "a long, b long"), "shingle-links")
    discard(likely, wanted, sets)
    return links


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  words: int = 5, percent: int = 80) -> DataFrame:
    """Group texts whose sets of distinct ``words``-word shingles are similar.

    Words are runs of characters other than the space and tab to carriage
    return, with A to Z in lower case. Two texts link when
    ``100 * intersection >= percent * union``. A text with fewer than ``words``
    words has its whole sequence as its one shingle.

    Returns one row per input row: ``id_col``, ``n_shingles`` and
    ``component_id``, the smallest id reachable by links, itself included. Null
    and blank texts have no shingles and link with nothing; rows without an id
    take part and may have a null component. Repeated rows come back as often
    as they came. Shingles are compared by 64-bit hashes. The ids must be longs.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signatures = materialize(
        docs.mapInArrow(_signatures(words), "id long, n_shingles long, set_key long, parity array<long>, brief array<long>"), "shingle-signatures")
    frequent = frequent_classes(docs, words)
    postings = docs.select("text").mapInArrow(
        _postings(words, percent, frequent), "key long, node long, size int, before int")
    # One shuffle by key serves all that follows; windows spill, so a common key needs no memory of its size.
    of_key, of_band = Window.partitionBy("key"), Window.partitionBy("key", "band")
    # Similar sets have sizes of the same or of neighbouring bands, so they also meet in one band.
    band = F.floor(F.log("size") / F.log(F.lit(100 / percent) * 1.000001))
    banded = (postings.repartition("key").groupBy("key", "node")
              .agg(F.min("size").alias("size"), F.min("before").alias("before"))
              .where("key is not null").withColumn("uses", F.count("*").over(of_key)).where("uses > 1")
              .withColumn("band", F.explode(F.array(band, band + 1))))
    # What a set has from this key on must suffice for the smallest set in the band.
    enough = F.expr(f"{100 + percent}L * least(size - before, most) >= {percent}L * (size + smallest)")
    near = (banded.withColumn("smallest", F.min("size").over(of_band))
            .withColumn("most", F.max(F.expr("size - before")).over(of_band)).where(enough))
    # Keys choose their pivots in several orders, so a large group gets several pivots.
    turn = F.xxhash64("node", F.pmod("key", F.lit(PIVOT_ORDERS)))
    shared = materialize(
        near.withColumn("pivot", F.min(F.struct(turn.alias("turn"), "node", "size", "before")).over(of_band))
        .withColumn("uses", F.count("*").over(of_band)).where("uses > 1")
        .select(F.xxhash64("key", "band").alias("key"), "node", "size", "before", "pivot"), "shingle-shared")

    members = materialize(
        signatures.where("set_key is not null").groupBy(F.col("set_key").alias("node"))
        .agg(F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "n_shingles", "parity", "brief")).alias("one"))
        .select("node", "one.id", "one.n_shingles", "one.parity", "one.brief"), "shingle-members")

    # If a key is the first shingle that two sets share, what follows it bounds their intersection.
    fits = F.expr(f"{100 + percent}L * least(size - before, other.size - other.before) "
                  f">= {percent}L * (size + other.size)")
    first = materialize(
        shared.withColumnRenamed("pivot", "other").where("node != other.node").where(fits)
        .select(F.greatest("node", "other.node").alias("a"), F.least("node", "other.node").alias("b")).distinct(),
        "shingle-pairs")
    links = _linked(first, members, docs, words, percent)

    # What the pivots have not joined: nodes of different components under one key.
    grouped = connected_components(links)
    placed = materialize(
        shared.drop("pivot").join(grouped, "node", "left")
        .withColumn("component", F.coalesce("component", "node")), "shingle-placed")
    discard(shared)
    apart = placed.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi")
    # They may be many near copies around the threshold: parity bits tell most of those that don't reach it.
    open_keys = placed.join(apart.select("key"), "key").join(members.select("node", "brief"), "node")
    others = open_keys.select("key", F.struct("node", "size", "before", "component", "brief").alias("other"))
    differ = " + ".join(f"bit_count(brief[{i}] ^ other.brief[{i}])" for i in range(BRIEF_WORDS))
    alike = F.expr(f"{100 + percent}L * ({differ}) <= {100 - percent}L * (size + other.size)")
    rest = (open_keys.join(others, "key").where(F.col("component") < F.col("other.component")).where(fits).where(alike)
            .select(F.greatest("node", "other.node").alias("a"), F.least("node", "other.node").alias("b")).distinct()
            .join(first, ["a", "b"], "left_anti"))
    more = _linked(rest, members, docs, words, percent)
    grouped = materialize(connected_components(links.unionByName(more)), "shingle-components")
    discard(first, placed, members, links, more)

    named = signatures.drop("parity", "brief").join(grouped.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn(
        "component", F.coalesce("component", "set_key"))
    smallest = named.where("component is not null").groupBy("component").agg(F.min("id").alias("component_id"))
    return named.join(smallest, "component", "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("component").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))
