"""Language identification by prediction by partial matching (PPM) over bytes.

One variable-order context tree per language gives every byte a probability
given up to three bytes before it; a text's first bytes have shorter contexts. A
byte new to its context costs an escape and is then coded in the next shorter
context, without the bytes already excluded. The trees are frozen after
learning, so the code length of any byte in any context is a constant; these
constants are tabulated once, for the contexts that occur, and a text's exact
code length per language is a sum of table entries over the whole text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmill.llm.texts import ASCII_LOWER, SLICE_BYTES, slices

ORDER = 3

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Frozen context trees.

    ``symbol`` numbers the byte values met in learning, A to Z as lower case; 0
    stands for all others, which no language knows. ``rows[k]`` finds the line of a
    context of ``k`` symbols in ``lengths``, which has bits per symbol and language.
    """

    languages: list[str]
    symbol: np.ndarray
    size: int
    rows: list[np.ndarray]
    lengths: np.ndarray


def _gram_counts(symbol: np.ndarray, size: int):
    def run(batches):
        for rows, data, offsets in slices(batches, "text"):
            codes = symbol[data].astype(np.int64)
            if len(codes) <= ORDER:
                continue
            grams = codes[:-ORDER].copy()
            for j in range(1, ORDER + 1):
                grams = grams * size + codes[j:len(codes) - ORDER + j]
            text = np.searchsorted(offsets, np.arange(len(grams)), side="right") - 1
            within = np.arange(len(grams)) + ORDER < offsets[text + 1]
            names = rows.column(0).dictionary_encode()
            language = np.asarray(names.indices)[text]
            keys, counts = np.unique((language * size ** (ORDER + 1) + grams)[within], return_counts=True)
            yield pa.record_batch({
                "lang": names.dictionary.take(pa.array(keys // size ** (ORDER + 1))),
                "gram": pa.array(keys % size ** (ORDER + 1)), "n": pa.array(counts)})
    return run


def _byte_counts(batches):
    total = np.zeros(256, np.int64)
    for _, data, _ in slices(batches, "text"):
        total += np.bincount(ASCII_LOWER[data], minlength=256)
    yield pa.record_batch({"byte": pa.array(np.arange(256), pa.int32()), "n": pa.array(total)})


def _code_probabilities(grams: np.ndarray, counts: np.ndarray, contexts: np.ndarray, longest: int, size: int) -> np.ndarray:
    """P(symbol | context) of one language for sorted contexts of ``longest`` symbols: (contexts, symbols)."""
    p = np.full((1, size), 1 / size)
    previous = np.zeros(1, np.int64)
    for order in range(longest + 1):
        # The contexts of this order that matter: suffixes of the requested ones.
        wanted = np.unique(contexts % size ** order)
        parent = np.searchsorted(previous, wanted % size ** max(order - 1, 0))
        seen = np.zeros((len(wanted), size))
        suffix = grams % size ** (order + 1)
        at = np.searchsorted(wanted, suffix // size)
        known = (at < len(wanted)) & (wanted[np.minimum(at, len(wanted) - 1)] == suffix // size)
        np.add.at(seen, (at[known], suffix[known] % size), counts[known])
        lower = p[parent]
        novel = seen == 0
        distinct = (~novel).sum(axis=1, keepdims=True)
        total = seen.sum(axis=1, keepdims=True)
        escape = np.where(total > 0, distinct / np.maximum(total + distinct, 1), 1.0)
        escape = np.where(distinct == size, 0.0, escape)
        left = np.where(novel, lower, 0).sum(axis=1, keepdims=True)
        p = np.where(novel, escape * lower / np.maximum(left, 1e-300), seen * (1 - escape) / np.maximum(total, 1))
        previous = wanted
    return p


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                  texts_per_language: int = 4000, least_count: int = 4) -> LanguageModel | None:
    """Learn one context tree per value of ``lang_col`` (null left out).

    Learning reads about ``texts_per_language`` whole texts of each language,
    chosen by a hash of ``id_col``. Contexts seen fewer than ``least_count``
    times share the line of the next shorter one. Returns None if there is
    nothing to learn from.
    """
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = {r[0]: r[1] for r in known.groupBy(lang_col).count().collect()}
    if not sizes:
        return None
    draw = F.pmod(F.xxhash64(F.col(id_col).cast("string")), F.lit(1_000_000))
    keep = F.lit(False)
    for lang, n in sizes.items():
        keep = keep | ((F.col(lang_col) == lang) & (draw < int(min(1.0, texts_per_language / n) * 1_000_000)))
    sample = known.where(keep).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))

    frequency = np.zeros(256, np.int64)
    for row in sample.mapInArrow(_byte_counts, "byte int, n long").groupBy("byte").agg(F.sum("n").alias("n")).collect():
        frequency[row["byte"]] = row["n"]
    met = np.flatnonzero(frequency)
    size = len(met) + 1
    symbol = np.zeros(256, np.uint8 if size <= 256 else np.uint16)
    symbol[met] = np.arange(1, size)
    symbol = symbol[ASCII_LOWER]

    table = (sample.mapInArrow(_gram_counts(symbol, size), "lang string, gram long, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow())
    languages = sorted(sizes)
    names = np.asarray(table["lang"].to_pandas())
    grams, counts = np.asarray(table["gram"]), np.asarray(table["n"])
    # A context that is too rare has the line of the shorter one that ends it.
    kept, rows, lines = [], [], 0
    for order in range(ORDER + 1):
        contexts, where = np.unique(grams // size % size ** order, return_inverse=True)
        often = contexts[np.bincount(where, counts, minlength=len(contexts)) >= least_count] if order else np.zeros(1, np.int64)
        found = rows[-1][np.arange(size ** order) % size ** (order - 1)] if order else np.zeros(1, np.int32)
        found[often] = lines + np.arange(len(often))
        lines += len(often)
        kept.append(often)
        rows.append(found)
    lengths = []
    for lang in languages:
        own = names == lang
        p = [_code_probabilities(grams[own], counts[own], often, order, size) for order, often in enumerate(kept) if len(often)]
        lengths.append(-np.log2(np.maximum(np.concatenate(p), 1e-12)).astype(np.float32))
    return LanguageModel(languages, symbol, size, rows, np.ascontiguousarray(np.stack(lengths, axis=2).reshape(-1, len(languages))))


def code_lengths(model: LanguageModel, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bits that each language's tree needs for each whole text: shape (texts, languages)."""
    bits = np.zeros((len(offsets) - 1, len(model.languages)))
    filled = np.flatnonzero(np.diff(offsets))
    begins, ends = offsets[filled], offsets[filled + 1]
    for start in range(0, len(data), SLICE_BYTES // 4):
        end = min(start + SLICE_BYTES // 4, len(data))
        before = min(start, ORDER)
        codes = np.concatenate([np.zeros(ORDER - before, np.int32), model.symbol[data[start - before:end]].astype(np.int32)])
        context = np.zeros(end - start, np.int32)
        for j in range(ORDER):
            context = context * model.size + codes[j:len(codes) - ORDER + j]
        row = model.rows[ORDER][context]
        here = slice(np.searchsorted(ends, start, side="right"), np.searchsorted(begins, end))
        for order in range(ORDER):
            # Bytes with so many others before them in their text.
            at = begins[here] + order
            at = at[(at < ends[here]) & (at >= start) & (at < end)] - start
            row[at] = model.rows[order][context[at] % model.size ** order]
        costs = model.lengths[row * model.size + codes[ORDER:]]
        bits[filled[here]] += np.add.reduceat(costs, np.maximum(begins[here] - start, 0), axis=0, dtype=np.float64)
    return bits


def predict_languages(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Return ``id_col``, ``lang_pred`` and ``score`` for every row, from its whole text.

    The language with the shortest code wins; ties go to the first in
    alphabetical order. ``score`` is its posterior probability with equal
    priors, computed from bits per byte so long texts keep graded scores. A null
    text, one without a letter, or any text without a model gives ``und`` and 0.
    """
    languages = model.languages if model else []

    def run(batches):
        for rows, data, offsets in slices(batches, "text"):
            if not languages:
                names, score = [UNDETERMINED] * rows.num_rows, np.zeros(rows.num_rows)
            else:
                bits = code_lengths(model, data, offsets)
                size = np.maximum(np.diff(offsets), 1)[:, None]
                weights = np.exp2((bits.min(axis=1, keepdims=True) - bits) * np.minimum(1, 64 / size))
                lettered = np.asarray(rows.column(2).fill_null(False).to_numpy(zero_copy_only=False), bool)
                best = bits.argmin(axis=1)
                names = [languages[b] if ok else UNDETERMINED for b, ok in zip(best, lettered)]
                score = np.where(lettered, 1 / weights.sum(axis=1), 0.0)
            yield pa.record_batch({"id": rows.column(0), "lang_pred": pa.array(names, pa.string()),
                                   "score": pa.array(score)})

    kind = docs.schema[id_col].dataType.simpleString()
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                         F.col(text_col).rlike(r"\p{L}").alias("lettered"))
    return source.mapInArrow(run, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)
