"""Exact removal of long byte strings that occur more than once in a corpus.

Positions are ranked by the strings that start at them, and ranked again by longer strings for as
long as they share a rank, as in the construction of a suffix array by prefix doubling. Two things
keep this small. Ranks are hashes of byte strings, so no table of ranks has to be passed around.
And of all positions only anchors are sorted: those with the smallest hash of the next ``CORE``
bytes within some ``REACH`` starts. Equal strings of ``LENGTH`` bytes have an anchor at the same
place, so the anchors around a string decide whether it repeats.

1. Anchors sort by their core. A core that occurs once has no repeated string around it.
2. Anchors with equal cores sort by all ``LENGTH``-byte strings that hold the core, taken
   together. If these agree as a whole, all of the strings repeat.
3. What is left lies at the edge of a repeated passage: each single string is compared. Those
   around a core with more than ``MANY`` anchors are counted by hash, so no task needs them all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.tables import pinned, small
from marquee.llm.text_arrays import BASE, BYTE_CODE, mix, slices, text_bytes

LENGTH, REACH = 200, 128
CORE = LENGTH - REACH + 1
WIDTH = LENGTH + REACH - 1
# Comparing an anchor in a task takes 2.6 KB of its memory; counting its strings takes ten times the
# disk. So only cores with more anchors than a task can hold are counted.
MANY = 50_000
_INVERSE = pow(int(BASE), -1, 2**64)


class Hashes:
    """Hashes of any substring of ``data``, from one pass over it."""

    _powers = _inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray) -> None:
        if len(Hashes._powers) <= len(data):
            size = max(1 << 20, 2 * len(data))
            for name, base in (("_powers", int(BASE)), ("_inverses", _INVERSE)):
                row = np.full(size, base, np.uint64)
                row[0] = 1
                setattr(Hashes, name, np.multiply.accumulate(row))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_CODE[data] * Hashes._powers[:len(data)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return (self.sums[stop] - self.sums[start]) * Hashes._inverses[start]


def _extremes(values: np.ndarray, pick: Callable) -> np.ndarray:
    """``pick`` of each value and the REACH - 1 after it; the last ones see fewer."""
    values, step = values.copy(), 1
    while step < REACH:
        pick(values[:-step], values[step:], out=values[:-step])
        step *= 2
    return values


def find_anchors(data: np.ndarray, at: np.ndarray) -> tuple[Hashes, np.ndarray, np.ndarray]:
    """Hashes of the texts' bytes, the anchors' places among them and the texts they are in."""
    hashes = Hashes(data)
    if len(data) < LENGTH:
        return hashes, np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts = np.arange(len(data) - CORE + 1)
    core = hashes(slice(0, len(starts)), slice(CORE, None))
    least = _extremes(core, np.minimum)[:len(data) - LENGTH + 1]
    stop = np.repeat(at[1:], np.diff(at))[:len(least)]
    least[starts[:len(least)] + LENGTH > stop] = 0
    padded = np.zeros(len(core) + REACH - 1, np.uint64)
    padded[REACH - 1:REACH - 1 + len(least)] = least
    place = np.flatnonzero((_extremes(padded, np.maximum)[:len(core)] == core) & (core != 0))
    return hashes, place, np.searchsorted(at, place, "right") - 1


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, size=1 << 19):
            data, at = text_bytes(part.column("text"))
            hashes, place, text = find_anchors(data, at)
            left = np.maximum(place - REACH + 1, at[text])
            right = np.minimum(place + LENGTH, at[text + 1])
            hull = mix(hashes(left, right) + (place - left).astype(np.uint64)) ^ (right - place).astype(np.uint64)
            yield pa.RecordBatch.from_arrays(
                [part.column("text_id").take(pa.array(text)), pa.array((place - at[text]).astype(np.int32)),
                 pa.array(hashes(place, place + CORE).view(np.int64)), pa.array(hull.view(np.int64))],
                ["text_id", "at", "core", "hull"])


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes around the anchors listed in ``asked``, as ``around`` with zeros past the ends."""
    for batch in batches:
        for part in slices(batch, size=1 << 19):
            asked = part.column("asked")
            count = pc.list_value_length(asked).to_numpy()
            text = np.repeat(np.arange(part.num_rows), count)
            data, at = text_bytes(part.column("text"))
            place = asked.flatten().to_numpy() + at[text]
            left = np.maximum(place - REACH + 1, at[text])
            right = np.minimum(place + LENGTH, at[text + 1])
            core = Hashes(data)(place, place + CORE)
            for some in np.array_split(np.arange(len(place)), len(place) // 5000 + 1):
                column = place[some, None] - REACH + 1 + np.arange(WIDTH)
                inside = (column >= left[some, None]) & (column < right[some, None])
                around = np.where(inside, data[np.where(inside, column, 0)], 0).astype(np.uint8)
                offsets = pa.array(np.arange(len(some) + 1, dtype=np.int32) * WIDTH).buffers()[1]
                yield pa.RecordBatch.from_arrays(
                    [part.column("text_id").take(pa.array(text[some])),
                     pa.array((place - at[text])[some].astype(np.int32)),
                     pa.array((place - left)[some].astype(np.int32)),
                     pa.array((right - place)[some].astype(np.int32)), pa.array(core[some].view(np.int64)),
                     pa.Array.from_buffers(pa.binary(), len(some), [None, offsets, pa.py_buffer(around.tobytes())])],
                    ["text_id", "at", "left", "right", "core", "around"])


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the strings around the anchors listed in ``many``, by how far before it they start."""
    for batch in batches:
        for part in slices(batch, size=1 << 19):
            many = part.column("many")
            text = np.repeat(np.arange(part.num_rows), pc.list_value_length(many).to_numpy())
            data, at = text_bytes(part.column("text"))
            hashes, place = Hashes(data), many.flatten().to_numpy() + at[text]
            for back in range(REACH):
                some = np.flatnonzero((place - back >= at[text]) & (place - back + LENGTH <= at[text + 1]))
                start = place[some] - back
                value = mix(hashes(start, start + LENGTH) + np.uint64(back))
                yield pa.RecordBatch.from_arrays(
                    [part.column("text_id").take(pa.array(text[some])), pa.array((place - at[text])[some].astype(np.int32)),
                     pa.array(np.full(len(some), back, np.int32)), pa.array(value.view(np.int64))],
                    ["text_id", "at", "back", "string"])


def _edges(table: pa.Table) -> pa.Table:
    """Compare every string around the anchors of one bucket. Those that repeat around one anchor
    all hold its core, so together they cover one span."""
    table = table.combine_chunks()
    count = table.num_rows
    place, left, right = (table[name].to_numpy().astype(np.int64) for name in ("at", "left", "right"))
    around = np.frombuffer(b"".join(table["around"].to_pylist()), np.uint8).reshape(count, WIDTH)
    powers = np.multiply.accumulate(np.full(WIDTH + 1, BASE))
    sums = np.zeros((WIDTH + 1, count), np.uint64)
    for column in range(WIDTH):
        sums[column + 1] = sums[column] + BYTE_CODE[around[:, column]] * powers[column]
    first, last = np.full(count, WIDTH), np.full(count, -1)
    for back in range(REACH):
        valid = np.flatnonzero((left >= back) & (right + back >= LENGTH))
        begin = REACH - 1 - back
        value = sums[begin + LENGTH, valid] - sums[begin, valid]
        order = np.argsort(value)
        equal = value[order[1:]] == value[order[:-1]]
        again = valid[np.unique(np.concatenate([order[1:][equal], order[:-1][equal]]))]
        first[again] = np.minimum(first[again], back)
        last[again] = back
    found = last >= 0
    return pa.table({"text_id": table["text_id"].filter(pa.array(found)),
                     "start": pa.array((place - last)[found].astype(np.int32)),
                     "stop": pa.array((place - first + LENGTH)[found].astype(np.int32))})


def repeated_spans(texts: DataFrame) -> DataFrame:
    """Byte spans (text_id, start, stop) covered by repeated strings; they may overlap, and the last
    one of a text may reach past its end.

    ``texts`` has text_id and text. Every string that ``LENGTH`` bytes long starts at two places
    or more, in one text or several, is covered at all of them.
    """
    anchors = texts.mapInArrow(_anchor_rows, "text_id long, at int, core long, hull long")
    one_core = Window.partitionBy("core")
    ordered = one_core.orderBy("hull")
    before, after = F.lag("hull").over(ordered), F.lead("hull").over(ordered)
    ranked = anchors.select("*", before.alias("before"), after.alias("after"),
                            (F.min("hull").over(one_core) != F.max("hull").over(one_core)).alias("mixed"),
                            (F.count("*").over(one_core) > MANY).alias("crowded")) \
        .where(F.col("before").isNotNull() | F.col("after").isNotNull())
    whole = F.coalesce(F.col("before") == F.col("hull"), F.lit(False)) \
        | F.coalesce(F.col("after") == F.col("hull"), F.lit(False))
    asked = F.col("mixed") & F.coalesce(F.col("before") != F.col("hull"), F.lit(True))
    marks = pinned(ranked.groupBy("text_id").agg(
        F.collect_list(F.when(whole, F.col("at"))).alias("whole"),
        F.collect_list(F.when(asked, F.when(F.col("crowded"), -1 - F.col("at")).otherwise(F.col("at")))).alias("asked")))
    # Only texts at the edge of a repeated passage are needed again.
    marked = texts.join(small(marks.where(F.size("asked") > 0).select("text_id", "asked")), "text_id")
    buckets = max(1, texts.count() // 2000)
    # Anchors of crowded cores are negative in the one list.
    few, many = F.filter("asked", lambda at: at >= 0), F.transform(F.filter("asked", lambda at: at < 0), lambda at: -1 - at)
    edges = marked.where(F.size(few) > 0).select("text_id", "text", few.alias("asked")) \
        .mapInArrow(_contexts, "text_id long, at int, left int, right int, core long, around binary") \
        .groupBy(F.pmod(F.xxhash64("core"), F.lit(buckets))) \
        .applyInArrow(_edges, "text_id long, start int, stop int")
    strings = marked.where(F.size(many) > 0).select("text_id", "text", many.alias("many")) \
        .mapInArrow(_strings, "text_id long, at int, back int, string long")
    again = strings.groupBy("string").count().where("count > 1")
    crowded = strings.join(again, "string", "left_semi").groupBy("text_id", "at").agg(
        F.max("back").alias("most"), F.min("back").alias("least")) \
        .select("text_id", (F.col("at") - F.col("most")).alias("start"), (F.col("at") - F.col("least") + LENGTH).alias("stop"))
    inner = marks.select("text_id", F.explode("whole").alias("at")).select(
        "text_id", F.greatest(F.col("at") - REACH + 1, F.lit(0)).alias("start"), (F.col("at") + LENGTH).alias("stop"))
    return inner.unionByName(edges).unionByName(crowded)


def remove_repeated_strings(docs: DataFrame, carried: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Cut repeated strings of ``LENGTH`` bytes out of ``docs`` (doc_id, text), everywhere.

    Returns per row the ``carried`` columns and n_bytes, n_removed, n_spans (maximal removed runs),
    kept_sha256 of the remaining bytes, and kept_text. Strings are cut at any byte; kept_text
    leaves out characters of which only a part remains. A null text counts as empty. Equal rows
    repeat each other. Other columns are ignored.
    """
    carried = list(carried)
    texts = docs.select(*carried, F.col("doc_id").alias("_id"), F.coalesce("text", F.lit("")).alias("_text")) \
        .withColumn("text_id", F.xxhash64("_id", "_text"))
    spans = repeated_spans(texts.select("text_id", F.col("_text").alias("text"))).groupBy("text_id") \
        .agg(F.collect_list(F.struct("start", "stop")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                data, at = text_bytes(part.column("_text"))
                spans, kept = part.column("spans"), []
                removed, runs = np.zeros(part.num_rows, np.int64), np.zeros(part.num_rows, np.int64)
                for i in range(part.num_rows):
                    whole = data[at[i]:at[i + 1]]
                    if spans[i].is_valid and len(spans[i].values):
                        edge = np.zeros(len(whole) + 1, np.int32)
                        np.add.at(edge, spans[i].values.field("start").to_numpy(), 1)
                        np.add.at(edge, np.minimum(spans[i].values.field("stop").to_numpy(), len(whole)), -1)
                        gone = np.cumsum(edge[:-1]) > 0
                        removed[i] = gone.sum()
                        runs[i] = gone[0] + (gone[1:] & ~gone[:-1]).sum()
                        whole = whole[~gone]
                    kept.append(whole.tobytes())
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in carried), pa.array(np.diff(at)), pa.array(removed), pa.array(runs),
                     pa.array([hashlib.sha256(x).hexdigest() for x in kept], pa.string()),
                     pa.array([x.decode("utf-8", "ignore") for x in kept], pa.string())], [*carried, *added])

    added = {"n_bytes": "long", "n_removed": "long", "n_spans": "long", "kept_sha256": "string", "kept_text": "string"}
    schema = docs.select(*carried, *(F.lit(None).cast(kind).alias(name) for name, kind in added.items())).schema
    return texts.join(spans.hint("shuffle_merge"), "text_id", "left").select(*carried, "_text", "spans") \
        .mapInArrow(cut, schema)
