"""Near-duplicate passages inside texts, found with compact windows.

For one hash function, the shingles of a text form a Cartesian tree: each node is the smallest
hash of the stretch below it. So a single node (a compact window) stands for all passages whose
min-hash it is, and passages that two texts share meet in equal nodes. Texts whose nodes for a
passage are equal under several hash functions are compared there shingle by shingle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.tables import pinned
from marquee.llm.text_arrays import BYTE_CODE, mix, shingles, slices, split_words


def _levels(values: np.ndarray, size: int, pick: Callable) -> list[np.ndarray]:
    """Entry k holds ``pick`` over each value and the next 2**k - 1, for stretches up to ``size``."""
    levels = [values]
    while 2 << len(levels) - 1 <= size:
        half, step = levels[-1], 1 << len(levels) - 1
        levels.append(pick(half[:-step], half[step:]))
    return levels


def compact_windows(values: np.ndarray, width: int, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nodes of the Cartesian trees that span ``width`` values at least: first, centre, last.

    ``values`` are hashes with a 0 before, between and after the texts; ``longest`` is the size of
    the largest text. Among equal values the first one is the centre.
    """
    if len(values) < width + 2:
        return (np.zeros(0, np.int64),) * 3
    least = _levels(values, longest + 1, np.minimum)

    def slide(levels: list[np.ndarray], pick: Callable) -> np.ndarray:
        top = levels[width.bit_length() - 1]
        gap = width - (1 << width.bit_length() - 1)
        return pick(top[:len(top) - gap], top[gap:])

    if longest < width:
        return (np.zeros(0, np.int64),) * 3
    lowest = np.zeros(len(values) + width - 1, np.uint64)
    inner = slide(least, np.minimum)
    lowest[width - 1:width - 1 + len(inner)] = inner
    centre = np.flatnonzero((slide(_levels(lowest, width, np.maximum), np.maximum)[:len(values)] == values)
                            & (values != 0))
    first, last, value = centre.copy(), centre.copy(), values[centre]
    for k in range(len(least) - 1, -1, -1):
        level, step = least[k], 1 << k
        grow = (first >= step) & (level[np.maximum(first - step, 0)] > value)
        first[grow] -= step
        grow = (last + step < len(values)) & (level[np.minimum(last + 1, len(level) - 1)] >= value)
        last[grow] += step
    wide = last - first + 1 >= width
    return first[wide], centre[wide], last[wide]


def _short_hashes(part: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingles of the texts, their offsets, and the number of words of each text."""
    words = split_words(part.column("text"))
    found, first = shingles(words, size)
    return found, first, words.count


def _agreements(row: np.ndarray, signature: np.ndarray, place: np.ndarray, hashes: int,
                agreeing: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Keys for each choice of ``agreeing`` hash functions: their nodes for the same passage, and
    the distances between these. Yields text, key, first centre, and the passages' first and last
    start."""
    centre, kind = place >> 32, signature & hashes - 1
    base = row.astype(np.int64) << 32
    first, last = base + centre - (place >> 16 & 0xFFFF), base + centre - (place & 0xFFFF)
    own = []
    for k in range(hashes):
        some = np.flatnonzero(kind == k)
        some = some[np.argsort(first[some])]
        own.append((first[some], last[some], base[some] + centre[some], signature[some].view(np.uint64)))
    for chosen in combinations(own, agreeing):
        start, stop, middle, key = chosen[0]
        for begin, end, other, value in chosen[1:]:
            low = np.searchsorted(end, start, "left")
            count = np.maximum(np.searchsorted(begin, stop, "right") - low, 0)
            left = np.repeat(np.arange(len(start)), count)
            right = np.arange(len(left)) + np.repeat(low - np.cumsum(count) + count, count)
            start, stop = np.maximum(start[left], begin[right]), np.minimum(stop[left], end[right])
            middle = middle[left]
            key = mix(mix(key[left]) + value[right] + (other[right] - middle).view(np.uint64))
        text = start >> 32
        yield text, key, middle - (text << 32), start - (text << 32), stop - (text << 32)


def _alike(a: np.ndarray, b: np.ndarray, width: int,
           percent: int) -> Iterator[tuple[int, int, int, int, float]]:
    """Similar passages of two runs of shingles: start and stop in each, and the similarity.

    What both share is one passage if it is similar as a whole, with all that lies between.
    Otherwise it is cut at the longest gap, and either part is looked at in the same way.
    """
    if not len(b):
        return
    order = np.sort((b.astype(np.uint64) << np.uint64(32)) + np.arange(len(b), dtype=np.uint64))
    wanted = (a.astype(np.uint64) << np.uint64(32)) + np.arange(len(a), dtype=np.uint64)
    after = np.searchsorted(order, wanted)
    near = [order[np.clip(after - k, 0, len(b) - 1)] for k in (0, 1)]
    gap = [np.where(x >> np.uint64(32) == a, np.abs((x & np.uint64(0xFFFFFFFF)).astype(np.int64) - np.arange(len(a))),
                    len(a) + len(b)) for x in near]
    in_a = np.flatnonzero(np.minimum(*gap) < len(a) + len(b))
    place = (np.where(gap[0] <= gap[1], *near) & np.uint64(0xFFFFFFFF)).astype(np.int64)[in_a]
    parts = [(0, len(in_a))]
    while parts:
        low, high = parts.pop()
        if high <= low:
            continue
        start, stop = int(in_a[low]), int(in_a[high - 1]) + 1
        other, end = int(place[low:high].min()), int(place[low:high].max()) + 1
        if stop - start < width:
            continue
        if end - other >= width:
            one, two = np.unique(a[start:stop]), np.unique(b[other:end])
            common = len(np.intersect1d(one, two, assume_unique=True))
            united = len(one) + len(two) - common
            if 100 * common >= percent * united:
                yield start, stop, other, end, common / united
                continue
        if high - low > 1:
            cut = low + 1 + int(np.argmax(np.maximum(np.diff(in_a[low:high]), np.abs(np.diff(place[low:high])))))
            parts += [(low, cut), (cut, high)]


def shared_passages(docs: DataFrame, words: int = 50, shingle: int = 5, percent: int = 80,
                    hashes: int = 4, agreeing: int = 2) -> DataFrame:
    """Passages of more than ``words`` words that two rows of ``docs`` (doc_id, text) share nearly.

    Returns doc_id, start, n_words, match_doc_id, match_start, match_n_words and similarity, the
    Jaccard similarity of the passages' shingles, ``percent`` % at least. Places count words from
    0. Texts that hold a passage are matched to one of them that is similar, so copies don't meet in
    all pairs; each match stands in both directions. Equal rows are one text. Passages are compared
    if ``agreeing`` of ``hashes`` hash functions, a power of two, agree on them. Null, empty and shorter texts have no passages. Other columns are ignored.
    """
    width = words + 1 - shingle
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
        .withColumn("text_id", F.xxhash64("doc_id", "text"))

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found, at, _ = _short_hashes(part, shingle)
                text = np.repeat(np.arange(part.num_rows), np.diff(at))
                for k in range(hashes):
                    values = np.zeros(len(found) + part.num_rows + 1, np.uint64)
                    values[np.arange(len(found)) + text + 1] = mix(found ^ BYTE_CODE[k]) | np.uint64(1)
                    first, centre, last = compact_windows(values, width, int(np.diff(at).max(initial=0)))
                    edge = at + np.arange(part.num_rows + 1)
                    row = np.searchsorted(edge, centre, "left") - 1
                    most = np.minimum(centre - first, width - 1)
                    least = np.maximum(centre - last + width - 1, 0)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("text_id").take(pa.array(row)),
                         pa.array((values[centre] - values[centre] % np.uint64(hashes) + np.uint64(k)).view(np.int64)),
                         pa.array((centre - edge[row] - 1 << 32) + (most << 16) + least)],
                        ["text_id", "signature", "place"])

    # Rows are many, so they are narrow: place holds the centre, and how far before it the passages
    # of ``width`` shingles start whose smallest hash it is, at most and at least.
    windows = texts.select("text_id", "text").mapInArrow(nodes, "text_id long, signature long, place long")
    alike = Window.partitionBy("signature")
    known = windows.withColumn("others", F.min("text_id").over(alike) != F.max("text_id").over(alike)) \
        .where("others").groupBy("text_id").agg(F.collect_list(F.struct("signature", "place")).alias("nodes"))

    def agreements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch.column("nodes")).to_numpy())
            signature, place = (x.to_numpy() for x in batch.column("nodes").flatten().flatten())
            for text, key, centre, start, stop in _agreements(row, signature, place, hashes, agreeing):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("text_id").take(pa.array(text)), pa.array(key.view(np.int64)),
                     *(pa.array(x.astype(np.int32)) for x in (centre, start, stop))],
                    ["text_id", "key", "centre", "start", "stop"])

    keys = known.mapInArrow(agreements, "text_id long, key long, centre int, start int, stop int")

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found, at, _ = _short_hashes(part, shingle)
                low = found.astype(np.uint32)
                row = np.repeat(np.arange(part.num_rows), pc.list_value_length(part.column("asked")).to_numpy())
                pair, side, start, stop = part.column("asked").flatten().flatten()
                start = np.maximum(start.to_numpy(), 0)
                begin, end = start + at[row], np.minimum(stop.to_numpy() + at[row] + 1, at[row + 1])
                yield pa.RecordBatch.from_arrays(
                    [pair, side, part.column("doc_id").take(pa.array(row)), pa.array(start),
                     pa.array([low[b:e].tobytes() for b, e in zip(begin, end, strict=True)], pa.binary())],
                    ["pair", "side", "doc_id", "start", "shingles"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                a, b = (np.frombuffer(row[f"shingles_{k}"], np.uint32) for k in (0, 1))
                for start, stop, other, end, similarity in _alike(a, b, width, percent):
                    rows.append((row["pair"], row["doc_0"], row["start_0"] + start, stop - start + shingle - 1,
                                 row["doc_1"], row["start_1"] + other, end - other + shingle - 1, similarity))
            columns = list(zip(*rows, strict=True)) or [()] * 8
            kinds = [pa.int64()] + [pa.int64(), pa.int32(), pa.int32()] * 2 + [pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["pair", *names])

    names = ["doc_id", "start", "n_words", "match_doc_id", "match_start", "match_n_words", "similarity"]
    place = ["text_id", "key", "centre", "start", "stop"]
    pivot = [F.max(F.when(F.col("side") == k, F.struct("doc_id", "start", "shingles"))).alias(f"side_{k}") for k in (0, 1)]

    def compare(overlaps: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Passages that rows of keys share with the row ``b`` beside them, and the rows without any."""
        shift = F.col("b.centre") - F.col("centre")
        one_shift = Window.partitionBy("text_id", "other", "shift").orderBy("from", "to")
        reached = F.max("to").over(one_shift.rowsBetween(Window.unboundedPreceding, -1))
        apart = F.coalesce(F.col("from") > reached + 1, F.lit(False)).cast("int")
        rows = pinned(overlaps.where(F.col("b.text_id") != F.col("text_id")).select(
            *place, F.col("b.text_id").alias("other"), shift.alias("shift"),
            (F.greatest("start", F.col("b.start") - shift) - width).alias("from"),
            (F.least("stop", F.col("b.stop") - shift) + 2 * width - 1).alias("to"))
            .withColumn("apart", apart)
            .withColumn("stretch", F.sum("apart").over(one_shift.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("pair", F.xxhash64("text_id", "other", "shift", "stretch")).drop("apart", "stretch"))
        pairs = rows.where(F.col("to") - F.col("from") >= 3 * width - 1).groupBy("pair", "text_id", "other", "shift") \
            .agg(F.min("from").alias("start"), F.max("to").alias("stop"))
        asked = pairs.select(F.explode(F.array(
            F.struct("text_id", F.struct("pair", F.lit(0).alias("side"), "start", "stop").alias("ask")),
            F.struct(F.col("other").alias("text_id"), F.struct(
                "pair", F.lit(1).alias("side"), (F.col("start") + F.col("shift")).alias("start"),
                (F.col("stop") + F.col("shift")).alias("stop")).alias("ask")))).alias("x")).select("x.*") \
            .groupBy("text_id").agg(F.collect_list("ask").alias("asked"))
        sides = texts.join(asked, "text_id").select("doc_id", "text", "asked").mapInArrow(
            passages, "pair long, side int, doc_id long, start int, shingles binary")
        both = sides.groupBy("pair").agg(*pivot).select("pair", *(
            F.col(f"side_{k}.{name}").alias(f"{kind}_{k}") for k in (0, 1)
            for name, kind in (("doc_id", "doc"), ("start", "start"), ("shingles", "shingles"))))
        found = pinned(both.mapInArrow(verify, "pair long, doc_id long, start int, n_words int, match_doc_id long, "
                                               "match_start int, match_n_words int, similarity double"))
        alike = found.select("pair", F.lit(True).alias("alike")).distinct()
        return found.select(names), rows.join(alike, "pair", "left").groupBy(place).agg(F.max("alike").alias("alike")) \
            .where(F.col("alike").isNull()).select(place)

    # Texts with a key in common agree in enough hashes at the same distance. Each is compared with
    # one of them, so large groups of near copies need no more comparisons than they have texts.
    # Those that differ from it go on to the next ones, four times as many each time.
    one_key = Window.partitionBy("key")
    found, left = compare(keys.withColumn("b", F.min(F.struct("text_id", "centre", "start", "stop")).over(one_key)))
    heads = 1
    while not (left := pinned(left.withColumn("others", F.min("text_id").over(one_key) != F.max("text_id").over(one_key))
                              .where("others").select(*place, F.dense_rank().over(one_key.orderBy("text_id")).alias("rank")))).isEmpty():
        heads *= 4
        first = left.where(F.col("rank") <= heads).select(
            "key", F.col("rank").alias("head"), F.struct("text_id", "centre", "start", "stop").alias("b"))
        more, failed = compare(left.join(first, "key").where(F.col("head") < F.col("rank")))
        found = found.unionByName(more)
        left = failed.join(left.where(F.col("rank") > heads).select(place), place, "left_semi")
    turned = found.select(*(F.col(c).alias(n) for c, n in zip(names[3:6] + names[:3] + names[6:], names, strict=True)))
    return found.unionByName(turned).distinct()
