"""Ranked lexical search: the best documents for each of many queries, by presence masks.

Every task reads its documents once for all queries. For each query it groups
them by the query's terms that they hold, a bit mask; documents of one mask
share an upper bound of their scores. Masks are taken from the highest bound
down, their documents scored exactly, until no other mask can reach the best
ones found so far, which later documents of the task must beat too. Only a
task's best documents for each query leave it.

A term's weight falls with the documents that hold it, and its share in a score
saturates with its occurrences, more slowly in long documents. Scores are
integers, so that they are the same on every machine.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmill.llm.texts import slices, word_hashes

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
BETWEEN_TERMS = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])

# So many queries go through the documents at once.
QUERIES = 1000

# A table of documents by terms has about so many cells.
CELLS = 4_000_000

# So many masks are scored before the bound is looked at again.
MASKS = 32


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return word_hashes(data, offsets, separator=BETWEEN_TERMS)


def _query_terms(texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
    """(term, repeats) of each query."""
    found = []
    for text in texts:
        raw = np.frombuffer((text or "").encode(), np.uint8)
        found.append(np.unique(_terms(raw, np.array([0, len(raw)]))[0], return_counts=True))
    return found


def _occurrences(vocabulary: np.ndarray, words: np.ndarray, first: np.ndarray):
    """The vocabulary's terms in each text: (text, term, occurrences)."""
    at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    known = vocabulary[at] == words
    pairs, counts = np.unique(text[known] * len(vocabulary) + at[known], return_counts=True)
    return pairs // len(vocabulary), pairs % len(vocabulary), counts


def _count_documents(vocabulary: np.ndarray):
    """How many documents hold each term, with the number of documents (-1) and of all terms (-2)."""
    def run(batches):
        holders, documents, total = np.zeros(len(vocabulary), np.int64), 0, 0
        for _, data, offsets in slices(batches, "text"):
            words, first = _terms(data, offsets)
            holders += np.bincount(_occurrences(vocabulary, words, first)[1], minlength=len(vocabulary))
            documents += int((np.diff(first) > 0).sum())
            total += len(words)
        held = np.flatnonzero(holders)
        yield pa.record_batch({"term": pa.array(np.concatenate([held, [-1, -2]]), pa.int64()),
                               "n": pa.array(np.concatenate([holders[held], [documents, total]]), pa.int64())})
    return run


def _groups_by_mask(present: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(one row of each distinct mask, mask of each row) of a table of documents by terms."""
    bits = np.packbits(present, axis=1)
    wide = np.zeros((len(bits), -(-bits.shape[1] // 8) * 8), np.uint8)
    wide[:, :bits.shape[1]] = bits
    keys = wide.view(np.uint64 if wide.shape[1] == 8 else f"V{wide.shape[1]}").ravel()
    _, row, mask = np.unique(keys, return_index=True, return_inverse=True)
    return row, mask


class _Best:
    """The best documents of one query so far: highest score first, then smallest id."""

    def __init__(self, most: int):
        self.most = most
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """The score that another document must reach."""
        return int(self.scores[-1]) if len(self.scores) == self.most else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least
        ids, scores = np.concatenate([self.ids, ids[good]]), np.concatenate([self.scores, scores[good]])
        order = np.lexsort((ids, -scores))[:self.most]
        self.ids, self.scores = ids[order], scores[order]


def _search_masks(best: _Best, ids: np.ndarray, shares: np.ndarray, weights: np.ndarray, highest: np.ndarray) -> None:
    """Add the documents that belong to the best; ``shares`` has the query's terms as columns."""
    present = shares > 0
    row, mask = _groups_by_mask(present)
    bound = present[row] @ (highest * weights)
    open_masks = np.flatnonzero(bound >= best.least)
    open_masks = open_masks[np.argsort(-bound[open_masks], kind="stable")]
    for at in range(0, len(open_masks), MASKS):
        if bound[open_masks[at]] < best.least:
            break
        chosen = np.zeros(len(row), bool)
        chosen[open_masks[at:at + MASKS]] = True
        of = np.flatnonzero(chosen[mask])
        best.add(ids[of], shares[of].astype(np.int64) @ weights)


def _best_of_task(vocabulary: np.ndarray, queries: list, weights: np.ndarray, documents: int, total: int, most: int):
    columns = [(np.searchsorted(vocabulary, terms), repeats) for terms, repeats in queries]
    rows_at_once = max(1, CELLS // len(vocabulary))

    def run(batches):
        found = [_Best(most) for _ in queries]
        for rows, data, offsets in slices(batches, "text"):
            words, first = _terms(data, offsets)
            text, term, times = _occurrences(vocabulary, words, first)
            length = 75 + 25 * np.diff(first) * documents // max(total, 1)
            share = 1_000_000_000 * times // (1000 * times + 12 * length[text])
            ids = np.asarray(rows.column(0))
            for at in range(0, len(ids), rows_at_once):
                here = slice(*np.searchsorted(text, (at, at + rows_at_once)))
                shares = np.zeros((min(rows_at_once, len(ids) - at), len(vocabulary)), np.int32)
                shares[text[here] - at, term[here]] = share[here]
                highest = shares.max(axis=0).astype(np.int64)
                for best, (column, repeats) in zip(found, columns):
                    if len(column):
                        _search_masks(best, ids[at:at + rows_at_once], shares[:, column], weights[column] * repeats,
                                      highest[column])
        sizes = [len(best.ids) for best in found]
        yield pa.record_batch({"query": pa.array(np.repeat(np.arange(len(found)), sizes), pa.int32()),
                               "id": pa.array(np.concatenate([best.ids for best in found])),
                               "score": pa.array(np.concatenate([best.scores for best in found]))})
    return run


def _search_block(docs: DataFrame, texts: list[str | None], most: int) -> DataFrame | None:
    """The best documents of each text of one block: ``query`` (its place in the block), ``id``, ``score``."""
    queries = _query_terms(texts)
    vocabulary = np.unique(np.concatenate([terms for terms, _ in queries]))
    if not len(vocabulary):
        return None
    counts = dict(docs.mapInArrow(_count_documents(vocabulary), "term long, n long")
                  .groupBy("term").agg(F.sum("n")).collect())
    documents, total = counts.get(-1, 0), counts.get(-2, 0)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * counts.get(i, 0) + 1)))
                        for i in range(len(vocabulary))], np.int64)
    return docs.mapInArrow(_best_of_task(vocabulary, queries, weights, documents, total, most),
                           "query int, id long, score long")


def search(docs: DataFrame, queries: DataFrame, most: int = 20, id_col: str = "doc_id", text_col: str = "text",
           query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """Rank the documents for each query and return its ``most`` best: query id, ``rank``, ``doc_id``, ``score``.

    Terms are compared with A to Z lower-cased. Ranks start at 1; documents of
    equal score are ranked by id, and those that share no term with a query are
    not listed. Null texts have no terms. Documents without an id are left out,
    also from the statistics. Every row of ``queries`` is ranked for itself,
    also if its id is null or repeated. Queries should be short texts: each
    task holds the terms of a block of ``QUERIES`` rows, and every block takes
    two passes over the documents.
    """
    spark = docs.sparkSession
    docs = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    queries = queries.select(F.col(query_id_col).alias("query_id"), F.col(query_text_col).alias("text"))
    kind = queries.schema["query_id"].dataType.simpleString()
    results, block = [], []

    def finish():
        found = _search_block(docs, [text for _, text in block], most)
        if found is not None:
            names = spark.createDataFrame([(i, name) for i, (name, _) in enumerate(block)], f"query int, query_id {kind}")
            order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
            results.append(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
                           .join(names, "query").select("query_id", "rank", "id", "score"))
        block.clear()

    for row in queries.toLocalIterator():
        block.append(tuple(row))
        if len(block) == QUERIES:
            finish()
    if block:
        finish()
    empty = spark.createDataFrame([], f"query_id {kind}, rank int, id long, score long")
    for found in results:
        empty = empty.unionByName(found)
    return empty.select(F.col("query_id").alias(query_id_col), "rank", F.col("id").alias(id_col), "score")
