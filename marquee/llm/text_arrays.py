"""Vectorised text handling inside Arrow tasks: words, word hashes and word shingles.

The functions turn a slice of an Arrow text column into flat numpy arrays, so no Python code
runs per word. Work is cut into slices of bounded size, whatever the length of an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
SPACE_BYTES = bytes([0x20, *range(0x09, 0x0E)])

_random = np.random.default_rng(20240229)
BYTE_CODE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Words:
    """Words of several texts, in order. ``first`` has one more entry than there are texts:
    the words of text ``i`` are ``first[i]:first[i + 1]``."""

    first: np.ndarray
    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray

    @property
    def count(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.count)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in one array, and the offsets of the texts; null is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return flat[at[0]:at[-1]], at - at[0]


def slices(batch: pa.RecordBatch, column: str = "text",
           size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``size`` bytes of text, one row at least."""
    _, at = text_bytes(batch.column(column))
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(at, at[start] + size, "right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers evenly; a bijection."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def split_words(column: pa.Array, separators: bytes = SPACE_BYTES) -> Words:
    """Words of each text after lower-casing A-Z: the longest runs without separator bytes."""
    data, at = text_bytes(column)
    data = _LOWER[data]
    code = BYTE_CODE.copy()
    code[np.frombuffer(separators, np.uint8)] = 0
    value = code[data]
    inside = value != 0
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    edges = at[:-1][np.diff(at) > 0]
    opens[edges] = inside[edges]
    start = np.flatnonzero(opens)
    if not len(start):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(len(at), np.int64), none.astype(np.uint64), none, none, data)
    span = np.diff(np.append(start, len(data)))
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    closes[edges[1:] - 1] = inside[edges[1:] - 1]
    end = np.flatnonzero(closes) + 1
    powers = np.full(int(span.max()), BASE)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    value[:start[0]] = 0
    value[start[0]:] *= powers[np.arange(start[0], len(data)) - np.repeat(start, span)]
    return Words(np.searchsorted(start, at), mix(np.add.reduceat(value, start)), start, end, data)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the offsets of the texts in them.

    A text of fewer words, but not none, has its whole word sequence as its one shingle.
    """
    count = words.count
    made = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    first = np.concatenate([[0], np.cumsum(made)])
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], made)
    padded = np.concatenate([words.hash, np.zeros(size, np.uint64)])
    total = np.zeros(len(at), np.uint64)
    short = np.repeat(np.where(count < size, count, size), made)
    for k in range(size):
        factor = np.uint64(BYTE_CODE[k])
        part = padded[at + k] * factor
        total += part if k == 0 else np.where(k < short, part, np.uint64(0))
    return mix(total + short.astype(np.uint64)), first
