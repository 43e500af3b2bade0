"""Text quality by regularised quadratic discriminant analysis of document statistics.

Each class (label 1: good, label 0: poor) is a normal distribution over
transformed statistics of whole texts. Class covariances are shrunk towards the
pooled one and towards a multiple of the identity, so a small or narrow class
still gives a usable density. A score is the difference of the two log
densities, from Mahalanobis distances by Cholesky factors kept with the model.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmill.llm.texts import slices, word_hashes

# Every text is also measured in so many equal parts, to see junk that fills only one.
PARTS = 8

# Byte classes: upper case, lower case, digits, sentence marks, other ASCII marks, UTF-8 beyond ASCII.
BYTE_CLASS = np.zeros(256, dtype=np.int64)
BYTE_CLASS[ord("A"):ord("Z") + 1] = 1
BYTE_CLASS[ord("a"):ord("z") + 1] = 2
BYTE_CLASS[ord("0"):ord("9") + 1] = 3
BYTE_CLASS[[c for c in range(33, 127) if not chr(c).isalnum()]] = 5
BYTE_CLASS[[ord(c) for c in ".,;:?'\"-()"]] = 4
BYTE_CLASS[128:] = 6


def document_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of transformed statistics per text; an empty text has zeros."""
    lengths = np.diff(offsets)
    cuts = offsets[:-1, None] + lengths[:, None] * np.arange(PARTS + 1) // PARTS
    size = np.maximum(lengths, 1)
    part_size = np.maximum(np.diff(cuts, axis=1), 1)
    classes = BYTE_CLASS[data].astype(np.uint8)
    columns = [np.log1p(lengths)]
    for kind in range(1, 7):
        running = np.concatenate([[0], np.cumsum(classes == kind, dtype=np.int64)])
        parts = np.diff(running[cuts], axis=1)
        columns.append(np.sqrt(parts.sum(axis=1) / size))
        if kind in (1, 5):
            columns.append(np.sqrt((parts / part_size).max(axis=1)))
    words, first = word_hashes(data, offsets)
    counts = np.diff(first)
    top, distinct, again = np.zeros(len(counts)), np.zeros(len(counts)), np.zeros(len(counts))
    for i, (a, b) in enumerate(zip(first[:-1], first[1:])):
        if b > a:
            own = words[a:b]
            ordered = np.sort(own)
            edges = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1], [True]]))
            top[i] = np.diff(edges).max() / (b - a)
            distinct[i] = np.log((len(edges) - 1) / (b - a) ** 0.8)
            again[i] = np.count_nonzero(own[1:] == own[:-1]) / (b - a)
    columns += [np.log1p(counts), np.sqrt(size / np.maximum(counts, 1)), np.sqrt(top), distinct, np.sqrt(again)]
    return np.stack(columns, axis=1)


WIDTH = 14


def _statistics(batches):
    for rows, data, offsets in slices(batches, "text"):
        values = document_statistics(data, offsets)
        yield pa.record_batch({
            "id": rows.column(0),
            "statistics": pa.ListArray.from_arrays(
                pa.array(np.arange(len(values) + 1) * WIDTH, pa.int32()), pa.array(values.ravel()))})


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, statistics)``: the transformed statistics of every whole text."""
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _statistics, f"id {docs.schema[id_col].dataType.simpleString()}, statistics array<double>")


@dataclass(frozen=True)
class QualityModel:
    """Means, inverse Cholesky factors, log determinants and log priors of classes 0 and 1."""

    means: np.ndarray
    factors: np.ndarray
    log_dets: np.ndarray
    log_priors: np.ndarray

    def margins(self, x: np.ndarray) -> np.ndarray:
        """Log density of class 1 minus that of class 0, priors included."""
        logs = [p - 0.5 * ld - 0.5 * (((x - m) @ f.T) ** 2).sum(axis=1)
                for m, f, ld, p in zip(self.means, self.factors, self.log_dets, self.log_priors)]
        return logs[1] - logs[0]


def _moments(batches):
    sums = np.zeros((2, 1 + WIDTH + WIDTH * WIDTH))
    for batch in batches:
        labels = np.asarray(batch.column(0))
        x = np.asarray(batch.column(1).flatten()).reshape(-1, WIDTH)
        for label in (0, 1):
            own = x[labels == label]
            sums[label] += np.concatenate([[len(own)], own.sum(axis=0), (own.T @ own).ravel()])
    yield pa.record_batch({"cell": pa.array(np.arange(sums.size), pa.int32()), "value": pa.array(sums.ravel())})


def fit_quality(labelled: DataFrame, shrink: float = 0.1, spherical: float = 0.02) -> QualityModel:
    """Fit both classes from rows ``(label, statistics)``, in one pass over all of them.

    Covariances become ``(1 - shrink - spherical) * own + shrink * pooled +
    spherical * mean variance * identity``. A class without rows takes the mean
    and covariance of the other, so all scores are then the prior.
    """
    cells = labelled.select("label", "statistics").mapInArrow(_moments, "cell int, value double")
    total = np.zeros(2 * (1 + WIDTH + WIDTH * WIDTH))
    for row in cells.groupBy("cell").agg(F.sum("value").alias("value")).collect():
        total[row["cell"]] = row["value"]
    total = total.reshape(2, -1)
    n = total[:, 0]
    both = total.sum(axis=0)
    means, covariances = [], []
    for own in (*total, both):
        count = max(own[0], 1.0)
        mean = own[1:1 + WIDTH] / count
        means.append(mean)
        covariances.append(own[1 + WIDTH:].reshape(WIDTH, WIDTH) / count - np.outer(mean, mean))
    weights = n / max(n.sum(), 1.0)
    pooled = weights[0] * covariances[0] + weights[1] * covariances[1]
    level = max(float(np.trace(pooled)) / WIDTH, 1e-6)
    factors, log_dets = [], []
    for label in (0, 1):
        if not n[label]:
            means[label], own = means[2], pooled
        else:
            own = covariances[label]
        shrunk = (1 - shrink - spherical) * own + shrink * pooled + spherical * level * np.eye(WIDTH)
        lower = np.linalg.cholesky(shrunk)
        factors.append(np.linalg.inv(lower))
        log_dets.append(2 * float(np.log(np.diag(lower)).sum()))
    return QualityModel(np.array(means[:2]), np.array(factors), np.array(log_dets),
                        np.log((n + 1) / (n.sum() + 2)))


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` (1 from 0.5 on) to ``(id, statistics)``.

    The margin is divided by the number of statistics, which keeps clear cases
    apart from each other instead of rounding them all to 0 or 1.
    """
    def run(batches):
        for batch in batches:
            x = np.asarray(batch.column(1).flatten()).reshape(-1, WIDTH)
            score = 1 / (1 + np.exp(np.clip(-model.margins(x) / WIDTH, -700, 700)))
            yield pa.record_batch({"id": batch.column(0), "score": pa.array(score),
                                   "predicted": pa.array((score >= 0.5).astype(np.int32))})

    kind = statistics.schema["id"].dataType.simpleString()
    return statistics.select("id", "statistics").mapInArrow(run, f"id {kind}, score double, predicted int")


def label_rows(statistics: DataFrame, labels: DataFrame, id_col: str = "doc_id",
               label_col: str = "quality") -> DataFrame:
    """``(label, statistics)`` of the labelled texts; null ids or labels other than 0 and 1 are left out."""
    marks = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where(
        F.col("label").isin(0, 1)).distinct()
    return statistics.join(marks, "id").select("label", "statistics")


def without_poor(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """Keep the rows whose text scores 0.5 or more, all columns as they are."""
    def keep(batches):
        for rows, data, offsets in slices(batches, text_col):
            yield rows.filter(pa.array(model.margins(document_statistics(data, offsets)) >= 0))

    return docs.mapInArrow(keep, docs.schema)
