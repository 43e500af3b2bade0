"""Near-duplicate vectors by cosine, compared tile by tile in principal coordinates.

Vectors are rotated so that their leading coordinates hold most of the variance.
Tiles follow the first coordinate, and tiles too far apart on it are never
compared. Within a pair of tiles, products are summed over leading coordinates
first; what the rest can add is at most the product of the two remaining norms,
so most pairs are dropped early. No pair of vectors leaves a task: tiles report
link counts, and only as many links as connect their vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmill.llm.components import connected_components
from sparkmill.llm.stages import materialize

TILE_ROWS = 4096
BLOCK_ROWS = 512

# Products this close to the threshold are computed again from the unrotated vectors.
DOUBT = 1e-9


def _unit_rows(column: pa.Array, dims: int) -> np.ndarray:
    x = np.asarray(column.flatten(), dtype=np.float64).reshape(-1, dims)
    x = x / np.maximum(np.abs(x).max(axis=1, keepdims=True), 1e-300)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame, dims: int) -> np.ndarray:
    """Orthogonal axes of the unit vectors in column ``vector``, the most important first."""
    def moments(batches):
        total = np.zeros((dims, dims))
        for batch in batches:
            x = _unit_rows(batch.column(0), dims)
            total += x.T @ x
        yield pa.record_batch({"cell": pa.array(np.arange(dims * dims), pa.int32()), "value": pa.array(total.ravel())})

    total = np.zeros(dims * dims)
    sums = vectors.select("vector").mapInArrow(moments, "cell int, value double").groupBy("cell").agg(F.sum("value"))
    for cell, value in sums.collect():
        total[cell] = value
    return np.linalg.eigh(total.reshape(dims, dims))[1][:, ::-1]


def _joined_labels(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest position that each of ``n`` positions reaches over links ``(i, j)``."""
    labels = np.arange(n)
    while True:
        low = np.minimum(labels[i], labels[j])
        new = labels.copy()
        for end in (labels[i], labels[j], i, j):
            np.minimum.at(new, end, low)
        new = new[new]
        if np.array_equal(new, labels):
            return labels
        labels = new


def close_pairs(x: np.ndarray, y: np.ndarray, axes: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) of unit rows of ``x`` and ``y`` whose product reaches ``threshold``."""
    dims = len(axes)
    u, v = x @ axes, y @ axes
    stops = sorted({max(dims // 4, 1), max(dims // 2, 1), dims})
    product = u[:, :stops[0]] @ v[:, :stops[0]].T
    rest = np.outer(np.linalg.norm(u[:, stops[0]:], axis=1), np.linalg.norm(v[:, stops[0]:], axis=1))
    i, j = np.nonzero(product + rest >= threshold - DOUBT)
    if len(i) > product.size // 8:  # most survive: one more full product is cheaper than single ones
        product, at = u @ v.T, dims
    else:
        at = stops[0]
    product = product[i, j]
    for stop in [s for s in stops if s > at]:
        product = product + np.einsum("nd,nd->n", u[i, at:stop], v[j, at:stop])
        rest = np.linalg.norm(u[:, stop:], axis=1)[i] * np.linalg.norm(v[:, stop:], axis=1)[j]
        alive = product + rest >= threshold - DOUBT
        i, j, product, at = i[alive], j[alive], product[alive], stop
    doubtful = np.flatnonzero(np.abs(product - threshold) <= DOUBT)
    product[doubtful] = np.einsum("nd,nd->n", x[i[doubtful]], y[j[doubtful]])
    found = product >= threshold
    return i[found], j[found]


def _compare(axes: np.ndarray, threshold: float):
    dims = len(axes)

    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                tile, ids, copies, x, other, other_ids, other_copies, y = (c[row] for c in batch.columns)
                same = tile.as_py() == other.as_py()
                a, b = np.asarray(ids.values), np.asarray(other_ids.values)
                m, n = np.asarray(copies.values), np.asarray(other_copies.values)
                x, y = (np.frombuffer(b"".join(v.values.to_pylist())).reshape(-1, dims) for v in (x, y))
                for start in range(0, len(x), BLOCK_ROWS):
                    i, j = close_pairs(x[start:start + BLOCK_ROWS], y, axes, threshold)
                    i = i + start
                    if same:
                        i, j = i[i < j], j[i < j]
                    if not len(i):
                        continue
                    nodes, at = np.unique(np.concatenate([a[i], b[j]]), return_inverse=True)
                    links = np.bincount(at, np.concatenate([n[j], m[i]]), minlength=len(nodes))
                    labels = _joined_labels(len(nodes), at[:len(i)], at[len(i):])
                    yield pa.record_batch({"node": pa.array(nodes), "links": pa.array(links.astype(np.int64)),
                                           "near": pa.array(nodes[labels])})
    return run


def similar_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    threshold: float = 0.95) -> DataFrame:
    """Link vectors with a cosine of ``threshold`` or more, all against all.

    Returns one row per input row: ``id_col``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable by links, itself
    included) and ``kept`` (whether that is its own id). Vectors that are null,
    empty, zero or hold null or non-finite numbers link with nothing, nor do
    rows without an id. Shorter vectors count as ending in zeros. Copies link
    with each other; ids are longs and should be unique, and rows that share
    one share its links.
    """
    numbers = F.col("vector")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"),
                          F.col(vector_col).cast("array<double>").alias("vector")).withColumn(
        "valid", F.coalesce(
            F.col("id").isNotNull() & F.exists(numbers, lambda v: v != 0)
            & F.forall(numbers, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))), F.lit(False)))
    valid = rows.where("valid")
    dims = valid.agg(F.max(F.size("vector"))).first()[0]
    if not dims:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"),
                           F.col("id").alias("component_id"), F.col("id").isNotNull().alias("kept"))
    padded = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(dims) - F.size("vector")))
    distinct = materialize(
        valid.groupBy(padded.alias("vector")).agg(F.min("id").alias("node"), F.count("*").alias("copies")), "vectors")
    axes = principal_axes(distinct, dims)

    def rotate(batches):
        for batch in batches:
            x = _unit_rows(batch.column(2), dims)
            yield pa.record_batch({"node": batch.column(0), "copies": batch.column(1),
                                   "place": pa.array(x @ axes[:, 0]),
                                   "unit": pa.array([v.tobytes() for v in x], pa.binary())})

    placed = materialize(distinct.select("node", "copies", "vector").mapInArrow(
        rotate, "node long, copies long, place double, unit binary"), "vectors-rotated")
    n_tiles = -(-placed.count() // TILE_ROWS)
    cuts = (placed.approxQuantile("place", [k / n_tiles for k in range(1, n_tiles)], 0.1 / n_tiles)
            if n_tiles > 1 else [])
    # Unit vectors within the threshold differ by at most this on any axis.
    reach = float(np.sqrt(2 - 2 * threshold)) + DOUBT

    def tiles_of(batches):
        for batch in batches:
            place = np.asarray(batch.column(2))
            low, high = np.searchsorted(cuts, place, side="left"), np.searchsorted(cuts, place, side="right")
            tile = low + np.asarray(batch.column(0)) % (high - low + 1)  # equal places share their tiles
            last = np.searchsorted(cuts, place + reach, side="right")
            yield pa.record_batch([*batch.columns, pa.array(tile, pa.int64()), pa.array(last, pa.int64())],
                                  names=[*batch.schema.names, "tile", "last"])

    tiles = materialize(
        placed.mapInArrow(tiles_of, "node long, copies long, place double, unit binary, tile long, last long")
        .groupBy("tile").agg(F.max("last").alias("last"), F.collect_list(F.struct("node", "copies", "unit")).alias("rows")),
        "vector-tiles")
    left = tiles.select("tile", "rows", F.explode(F.sequence("tile", F.greatest("tile", "last"))).alias("other"))
    right = tiles.select(F.col("tile").alias("other"), F.col("rows").alias("others"))
    found = materialize(
        left.join(right, "other")
        .select("tile", "rows.node", "rows.copies", "rows.unit", "other", F.col("others.node").alias("other_node"),
                F.col("others.copies").alias("other_copies"), F.col("others.unit").alias("other_unit"))
        .mapInArrow(_compare(axes, threshold), "node long, links long, near long"), "vector-links")

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    grouped = connected_components(found.select(F.col("node").alias("a"), F.col("near").alias("b")))
    nodes = (distinct.join(links, "node", "left").join(grouped, "node", "left")
             .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    linked = valid.select("id", padded.alias("vector")).join(nodes, "vector").select("id", "n_links", "component_id")
    alone = rows.where(~F.col("valid")).select("id", F.lit(0).cast("long").alias("n_links"),
                                               F.col("id").alias("component_id"))
    return linked.unionByName(alone).select(
        F.col("id").alias(id_col), "n_links", "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"))
