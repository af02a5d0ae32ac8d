"""Runs of words that repeat a period over and over, found by internal pattern matching.

A run with period q holds a whole block of B words, B being q rounded up to a power of two, that
starts at a multiple of B. That block occurs again exactly q words further on or back. So for every
such block that occurs twice, the nearest occurrences on both sides are looked up: occurrences
closer than the block is long form a progression, whose step is a candidate period. The lookup is a
range successor query in a wavelet tree over the suffix array. Candidates are then extended as far
as the words keep their period.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marquee.llm.text_arrays import slices

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LEAST_LENGTH, LEAST_EXPONENT = 6, 4
RESULT = "doc_id long, runs array<struct<start long, length long, period long>>, collapsed_text string"


def _group_sizes(*keys: np.ndarray) -> np.ndarray:
    """Lengths of the stretches of equal entries in sorted keys."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.diff(np.append(np.flatnonzero(new), len(new)))


class Factors:
    """Ranks of all stretches of 1, 2, 4, ... words, and the suffix array they sort into.

    ``ranks[k][i] == ranks[k][j]`` if the 2^k words from i equal those from j. Ranks of stretches that
    occur once are unique. ``suffixes`` holds the starts of all pairs of words that occur twice or more,
    sorted by what follows; equal stretches are neighbours there, from their rank on.
    """

    def __init__(self, words: np.ndarray) -> None:
        n = len(words)
        pair = words * (n + 1) + np.append(words, n)[1:]
        held = np.argsort(pair, kind="stable")
        size = _group_sizes(pair[held])
        held, size = held[np.repeat(size > 1, size)], size[size > 1]
        rank = 2 * n + np.arange(n)
        rank[held] = np.repeat(np.cumsum(size) - size, size)
        self.ranks, self.suffixes = [words, rank], held.copy()
        place, step = np.arange(len(held)), 2
        while len(held):
            after = held + step
            tail = np.where(after < n, rank[np.minimum(after, n - 1)], 3 * n + held)
            order = np.lexsort((tail, rank[held]))
            held, tail = held[order], tail[order]
            size = _group_sizes(rank[held], tail)
            self.suffixes[place] = held
            rank = rank.copy()
            rank[held] = np.repeat(place[np.cumsum(size) - size], size)
            again = np.repeat(size > 1, size)
            rank[held[~again]] = 2 * n + held[~again]
            held, place, step = held[again], place[again], 2 * step
            self.ranks.append(rank)

    def common(self, i: np.ndarray, j: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words from i and j on are equal; with ``back``, before i and j."""
        n, length = len(self.ranks[0]), np.zeros(len(i), np.int64)
        for k in range(len(self.ranks) - 1, -1, -1):
            step = 1 << k
            a, b = (i - length - step, j - length - step) if back else (i + length, j + length)
            fits = (np.minimum(a, b) >= 0) & (np.maximum(a, b) < n)
            same = self.ranks[k][np.where(fits, a, 0)] == self.ranks[k][np.where(fits, b, 0)]
            length += np.where(fits & same, step, 0)
        return length


class WaveletTree:
    """Order queries on ranges of an array of small numbers."""

    def __init__(self, values: np.ndarray, bits: int) -> None:
        self.levels = []
        for level in range(bits - 1, -1, -1):
            one = (values >> level) & 1 == 1
            self.levels.append((level, np.append(0, np.cumsum(~one)), len(values) - int(one.sum())))
            values = np.concatenate([values[~one], values[one]])

    def below(self, lo: np.ndarray, hi: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many of the values in [lo, hi) are less than ``limit``."""
        count = np.zeros(len(lo), np.int64)
        for level, zeros, left in self.levels:
            lo0, hi0 = zeros[lo], zeros[hi]
            one = (limit >> level) & 1 == 1
            count += np.where(one, hi0 - lo0, 0)
            lo, hi = np.where(one, left + lo - lo0, lo0), np.where(one, left + hi - hi0, hi0)
        return count

    def smallest(self, lo: np.ndarray, hi: np.ndarray, nth: np.ndarray) -> np.ndarray:
        """The value in [lo, hi) that ``nth`` others there precede in order."""
        value = np.zeros(len(lo), np.int64)
        for level, zeros, left in self.levels:
            lo0, hi0 = zeros[lo], zeros[hi]
            one = nth >= hi0 - lo0
            value |= np.where(one, 1 << level, 0)
            nth = np.where(one, nth - (hi0 - lo0), nth)
            lo, hi = np.where(one, left + lo - lo0, lo0), np.where(one, left + hi - hi0, hi0)
        return value


def find_runs(words: np.ndarray) -> np.ndarray:
    """Start, length and period of every run in an array of word numbers; one row each, sorted.

    A run has its smallest period, at least ``LEAST_EXPONENT`` periods and ``LEAST_LENGTH`` words, and
    cannot be extended.
    """
    factors = Factors(words)
    tree = WaveletTree(factors.suffixes, max(1, len(words).bit_length()))
    found = [np.zeros((0, 3), np.int64)]
    for k, rank in enumerate(factors.ranks[1:], 1):
        block = 1 << k
        size = np.bincount(rank[rank < len(words)], minlength=1)
        at = np.arange(0, len(words), block)
        at = at[rank[at] < len(words)]
        lo = rank[at]
        hi = lo + size[lo]
        nth = tree.below(lo, hi, at)
        for side, near in (((nth + 1 < hi - lo), nth + 1), (nth > 0, nth - 1)):
            start = at[side]
            other = tree.smallest(lo[side], hi[side], near[side])
            period = np.abs(other - start)
            close = (period <= block) & (period > (block >> 1 if k > 1 else 0))
            left, period = np.minimum(start, other)[close], period[close]
            before = factors.common(left, left + period, back=True)
            length = before + period + factors.common(left, left + period)
            long = length >= np.maximum(LEAST_LENGTH, LEAST_EXPONENT * period)
            found.append(np.stack([left - before, length, period], 1)[long])
    return np.unique(np.concatenate(found), axis=0)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, the runs of its words, and collapsed_text.

    Words are runs without white space, numbered from 0. ``runs`` is sorted by start and period.
    collapsed_text joins the words by single spaces, without those that follow the first period of a
    run they are in. Null and empty texts have no runs and collapse to an empty text. Repeated rows
    and doc_ids are treated row by row; an empty table gives no rows. Other columns are ignored.
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = [WORD.findall(text or "") for text in part.column("text").to_pylist()]
                count = np.array([len(words) for words in texts])
                first = np.cumsum(count) - count
                owner = np.repeat(np.arange(len(texts)), count)
                flat = pa.array([word for words in texts for word in words], pa.large_string())
                number = flat.dictionary_encode().indices.to_numpy()
                # words of different texts are different, so no run leaves its text
                _, number = np.unique(owner * len(flat) + number, return_inverse=True)
                runs = find_runs(number)
                text_of = owner[runs[:, 0]]
                change = np.zeros(len(flat) + 1, np.int64)
                np.add.at(change, runs[:, 0] + runs[:, 2], 1)
                np.add.at(change, runs[:, 0] + runs[:, 1], -1)
                dropped = np.cumsum(change[:-1]) > 0
                runs[:, 0] -= first[text_of]
                edges = np.searchsorted(text_of, np.arange(len(texts) + 1))
                rows = pa.StructArray.from_arrays([pa.array(x) for x in runs.T], ["start", "length", "period"])
                collapsed = [" ".join(words) if a == b else
                             " ".join(word for word, gone in zip(words, dropped[at:at + len(words)], strict=True) if not gone)
                             for words, at, a, b in zip(texts, first, edges, edges[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(edges, pa.int32()), rows),
                     pa.array(collapsed, pa.string())], ["doc_id", "runs", "collapsed_text"])

    return docs.selectExpr("cast(doc_id as long) AS doc_id", "text").mapInArrow(collapse, RESULT)
