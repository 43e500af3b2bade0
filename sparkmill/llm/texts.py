"""Vectorised text access inside tasks: Arrow string columns as byte arrays, word and shingle hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# A slice of a batch holds about so many text bytes (or one longer text), which
# bounds the temporary arrays to some tens of bytes for each of them.
SLICE_BYTES = 500_000

# Words are separated by the space and the characters from tab to carriage return.
SEPARATOR = np.zeros(256, dtype=bool)
SEPARATOR[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_STEP = np.uint64(0xD6E8FEB86659FD93)
_MASK = (1 << 64) - 1


def utf8_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string or binary column; a null counts as an empty text."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    first = int(offsets[0]) if len(offsets) else 0
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[first:int(offsets[-1])], offsets - first


def slices(batches: Iterator[pa.RecordBatch], text_col: str,
           most: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into runs of rows with bounded text: (rows, bytes, offsets)."""
    for batch in batches:
        data, offsets = utf8_bytes(batch.column(batch.schema.get_field_index(text_col)))
        at = 0
        while at < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1
            end = min(max(end, at + 1), batch.num_rows)
            yield batch.slice(at, end - at), data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at]
            at = end


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = scramble(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


class _PerProcess(dict):
    """A cache that stays behind when the functions that use it are sent to executors."""

    def __reduce__(self):
        return _PerProcess, ()


_powers = _PerProcess()


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of them."""
    if len(_powers.get("up", ())) < n:
        size = max(n, SLICE_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            table = np.ones(size, dtype=np.uint64)
            done = 1
            while done < size:
                step = min(done, size - done)
                table[done:done + step] = table[:step] * np.uint64(pow(base, done, 1 << 64))
                done += step
            _powers[name] = table
    return _powers["up"], _powers["down"]


def byte_run_hashes(data: np.ndarray, starts: np.ndarray, codes: np.ndarray = _CODES) -> np.ndarray:
    """Hash of the bytes from each start to the next; ``codes`` gives each byte its 64-bit value."""
    up, down = _power_table(len(data))
    return scramble(np.add.reduceat(codes[data] * up[:len(data)], starts) * down[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = True,
                separator: np.ndarray = SEPARATOR) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each word, index of each text's first word with the total at the end)."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~separator[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] |= inside[heads]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    codes = np.where(separator, np.uint64(0), _CODES[ASCII_LOWER] if lower else _CODES)
    return byte_run_hashes(data, starts, codes), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each run of ``width`` words, index of each text's first run).

    A text with fewer words gives its whole sequence as one run; without words, none.
    """
    counts = np.diff(first)
    runs = np.where(counts >= width, counts - width + 1, (counts > 0).astype(np.int64))
    heads = np.concatenate([[0], np.cumsum(runs)]).astype(np.int64)
    at = np.repeat(first[:-1] - heads[:-1], runs) + np.arange(heads[-1])
    if not len(at):
        return np.zeros(0, np.uint64), heads
    span = np.repeat(np.minimum(counts, width), runs)
    short = bool((span < width).any())
    acc = words[at]
    for j in range(1, width):
        longer = scramble(acc * _STEP + words[np.minimum(at + j, len(words) - 1)])
        acc = np.where(span > j, longer, acc) if short else longer
    return acc, heads
