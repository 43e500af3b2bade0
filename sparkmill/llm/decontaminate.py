"""Finding benchmark passages in texts by SimHash over item-sized windows.

Every benchmark item has a 64-bit SimHash of its word shingles, and so has every
window of a text that is as long as the item, or the whole text if it is a
little shorter (windows without a single shingle of the benchmark can't resemble
an item and are skipped). Fingerprints are cut
into blocks; two within the radius differ by few bits in at least one block, so
a table per block finds all of them. Each candidate is then verified by the
exact similarity of its shingles, weighted by how often they occur.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmill.llm.texts import shingle_hashes, slices, utf8_bytes, word_hashes

# Sets with a similarity of 0.8 differ in about 10 of 64 bits, with a deviation of 3.
RADIUS = 24
BLOCKS = 8

# Items are compared with the texts in groups of so many, so a large benchmark
# takes more passes, not more memory.
ITEMS_PER_PASS = 5000

_DISTANCE = np.array([[bin(a ^ b).count("1") for b in range(256)] for a in range(256)], np.uint8)


def _bit_votes(shingles: np.ndarray) -> np.ndarray:
    """+1 or -1 per bit of each shingle hash: shape (shingles, 64)."""
    bits = np.unpackbits(shingles.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1)
    return bits.astype(np.int32) * 2 - 1


def _fingerprints(votes: np.ndarray) -> np.ndarray:
    """SimHash from summed votes, as eight bytes each."""
    return np.packbits(votes >= 0, axis=1)


@dataclass(frozen=True)
class ItemGroup:
    """The items of one length in words, with the table of each fingerprint block."""

    n_words: int
    width: int
    item_ids: list
    prints: np.ndarray
    near: np.ndarray
    shingles: list[np.ndarray]


def index_items(items: pa.Table, words: int) -> list[ItemGroup]:
    """Index benchmark items ``(item, text)`` by length; items without words are left out."""
    if not items.num_rows:
        return []
    hashes, first = word_hashes(*utf8_bytes(items["text"].combine_chunks()))
    counts = np.diff(first)
    groups = []
    for n in np.unique(counts[counts > 0]).tolist():
        width = min(words, n)
        own = np.flatnonzero(counts == n)
        shingles = [shingle_hashes(hashes[first[i]:first[i + 1]], np.array([0, n]), width)[0] for i in own]
        prints = np.concatenate([_fingerprints(_bit_votes(s).sum(axis=0, keepdims=True)) for s in shingles])
        near = np.stack([_DISTANCE[:, prints[:, b]] <= RADIUS // BLOCKS for b in range(BLOCKS)])
        groups.append(ItemGroup(n, width, [items["item"][int(i)].as_py() for i in own], prints, near, shingles))
    return groups


def _similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two shingle lists; a shingle weighs as often as it occurs."""
    shingles, which = np.unique(np.concatenate([a, b]), return_inverse=True)
    x = np.bincount(which[:len(a)], minlength=len(shingles))
    y = np.bincount(which[len(a):], minlength=len(shingles))
    return float(np.minimum(x, y).sum() / np.maximum(x, y).sum())


def _windows_with(hits: np.ndarray, n_runs: int, size: int) -> np.ndarray:
    """Starts of windows of ``size`` shingles, out of ``n_runs``, that hold at least one hit."""
    starts = np.unique((hits[:, None] - np.arange(size)).ravel())
    return starts[(starts >= 0) & (starts <= n_runs - size)]


class Matcher:
    """Finds the passages of one slice of texts that resemble indexed items."""

    def __init__(self, groups: list[ItemGroup], threshold: float):
        self.groups, self.threshold = groups, threshold
        self.known = {}
        for width in {g.width for g in groups}:
            shingles = np.unique(np.concatenate([s for g in groups if g.width == width for s in g.shingles]))
            likely = np.zeros(1 << 20, bool)
            likely[(shingles & np.uint64((1 << 20) - 1)).astype(np.int64)] = True
            self.known[width] = likely, shingles

    def find(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, object, float, int, int]]:
        """(text, item, similarity, first word, words) of the best passage for each text and item."""
        hashes, first = word_hashes(data, offsets)
        found = []
        for width, (likely, shingles) in self.known.items():
            counts = np.diff(first)
            # Texts with fewer words than a shingle can't hold an item of that length.
            runs, heads = shingle_hashes(hashes, first, width)
            hits = np.flatnonzero(likely[(runs & np.uint64((1 << 20) - 1)).astype(np.int64)])
            hits = hits[shingles[np.minimum(np.searchsorted(shingles, runs[hits]), len(shingles) - 1)] == runs[hits]]
            text_of = np.searchsorted(heads, hits, side="right") - 1
            for text in np.unique(text_of).tolist():
                if counts[text] < width:
                    continue
                own = runs[heads[text]:heads[text + 1]]
                found += self._in_text(text, own, hits[text_of == text] - heads[text], width)
        return found

    def _in_text(self, text: int, runs: np.ndarray, hits: np.ndarray, width: int):
        # Only the stretches around hits are fingerprinted.
        longest = max(g.n_words for g in self.groups if g.width == width)
        for part in np.split(hits, np.flatnonzero(np.diff(hits) > 2 * longest) + 1):
            low = max(int(part[0]) - longest, 0)
            near = runs[low:int(part[-1]) + longest + 1]
            votes = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(_bit_votes(near), axis=0, dtype=np.int32)])
            held = np.concatenate([[0], np.cumsum(np.isin(np.arange(len(near)), part - low))])
            best = {}
            for group in self.groups:
                least = self.threshold * (group.n_words - group.width + 1)
                if group.width != width or len(near) < least:
                    continue
                # Only a whole text can be shorter than the item; it is one window.
                size = min(group.n_words - group.width + 1, len(near))
                starts = _windows_with(part - low, len(near), size)
                prints = _fingerprints(votes[starts + size] - votes[starts])
                close = np.zeros((len(starts), len(group.item_ids)), bool)
                for b in range(BLOCKS):
                    close |= group.near[b][prints[:, b]]
                window, item = np.nonzero(close)
                distance = _DISTANCE[prints[window], group.prints[item]].sum(axis=1, dtype=np.int64)
                # What a window shares with an item is at most what it shares with the benchmark.
                enough = (held[starts + size] - held[starts])[window] >= least
                found = (distance <= RADIUS) & enough
                for w, i in zip(window[found].tolist(), item[found].tolist()):
                    at = int(starts[w])
                    same = _similarity(near[at:at + size], group.shingles[i])
                    key = (group.n_words, i)
                    if same >= self.threshold and same > best.get(key, (0,))[0]:
                        best[key] = (same, group.item_ids[i], low + at, size + width - 1)
            for same, item, at, n in best.values():
                yield text, item, same, at, n


def _passes(benchmark: DataFrame, item_col: str, text_col: str, words: int):
    """Item indexes of bounded size that together cover the benchmark."""
    items = benchmark.select(F.col(item_col).alias("item"), F.col(text_col).alias("text")).where("text is not null")
    n = -(-items.count() // ITEMS_PER_PASS)
    for i in range(n):
        yield index_items(items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == i).toArrow(), words)


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", item_col: str = "item_id",
                       text_col: str = "text", words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Return the passages of the texts that resemble a benchmark item.

    One row per stretch of text and item with a weighted shingle similarity of
    ``threshold`` or more: ``id_col``, ``item_col``, ``similarity``,
    ``first_word`` (counted from 0) and ``n_words`` of the best window. Case A to
    Z and white space don't matter. An item with fewer than ``words`` words is
    one shingle. Null or empty texts and items match nothing; repeated rows
    match as often as they occur.
    """
    schema = (f"id {docs.schema[id_col].dataType.simpleString()}, item {benchmark.schema[item_col].dataType.simpleString()}, "
              "similarity double, first_word long, n_words long")
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    item_type = pa.schema(benchmark.select(F.col(item_col)).limit(0).toArrow().schema).field(0).type

    def search(groups):
        def run(batches):
            matcher = Matcher(groups, threshold)
            for rows, data, offsets in slices(batches, "text"):
                found = matcher.find(data, offsets)
                if found:
                    text, item, same, at, n = zip(*found)
                    yield pa.record_batch({
                        "id": rows.column(0).take(pa.array(text)), "item": pa.array(item, item_type),
                        "similarity": pa.array(same), "first_word": pa.array(at, pa.int64()),
                        "n_words": pa.array(n, pa.int64())})
        return source.mapInArrow(run, schema)

    result = docs.sparkSession.createDataFrame([], schema)
    for groups in _passes(benchmark, item_col, text_col, words):
        result = result.unionByName(search(groups))
    return result.withColumnsRenamed({"id": id_col, "item": item_col})


def without_benchmark(docs: DataFrame, benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text",
                      words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Keep the rows whose text has no passage like a benchmark item, all columns as they are."""
    def keep(groups):
        def run(batches):
            matcher = Matcher(groups, threshold)
            for rows, data, offsets in slices(batches, text_col):
                clean = np.ones(rows.num_rows, bool)
                clean[[f[0] for f in matcher.find(data, offsets)]] = False
                yield rows.filter(pa.array(clean))
        return run

    for groups in _passes(benchmark, item_col, text_col, words):
        docs = docs.mapInArrow(keep(groups), docs.schema)
    return docs
