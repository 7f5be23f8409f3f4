"""Vectorised work on the UTF-8 bytes of Arrow text columns, used inside tasks.

Texts stay in Arrow's own buffer: one array of bytes and one of offsets. Splitting and hashing
then cost a few array passes instead of a Python call for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at a time, and bytes of text handled at a time; they bound the working memory.
HASH_BLOCK = 1 << 18
SLICE_BYTES = 1 << 20

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Bytes with A-Z changed to a-z and all others left alone.
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)

_MULTIPLIER = 0x9E3779B97F4A7C15


def text_slices(batch: pa.RecordBatch, column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of rows of about SLICE_BYTES of text: (rows, bytes, offsets).

    A null text counts as empty. A text longer than a slice is a slice of its own.
    """
    texts = pc.fill_null(batch.column(column), "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        yield batch.slice(first, last - first), data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the number of words before each text (one more at the end)."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~IS_SPACE[data]
    opens = inside[1:] & ~inside[:-1]
    closes = inside[:-1] & ~inside[1:]
    edges = offsets[1:-1]
    joined = edges[inside[edges] & inside[edges + 1]]  # a word that ends one text where the next begins
    opens[joined] = True
    closes[joined] = True
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    return starts, ends, np.searchsorted(starts, offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@cache
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2**64."""
    with np.errstate(over="ignore"):
        return tuple(np.multiply.accumulate(np.r_[np.uint64(1), np.full(length, factor, np.uint64)])
                     for factor in (_MULTIPLIER, pow(_MULTIPLIER, -1, 1 << 64)))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are in order and don't overlap."""
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        base = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, base + HASH_BLOCK, "right")))
        part = data[base:ends[last - 1]].astype(np.uint64)
        power, inverse = _powers(max(HASH_BLOCK, 1 << (len(part) - 1).bit_length()))
        part += np.uint64(1)
        part *= power[:len(part)]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part, out=sums[1:])
        at, to = starts[first:last] - base, ends[first:last] - base
        out[first:last] = (sums[to] - sums[at]) * inverse[at]
        first = last
    return mix(out)


def gather_runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate values[start:start + length] for every pair."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]
