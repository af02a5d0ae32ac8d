"""Exact similarity self-join of texts on the Jaccard similarity of their word shingles.

Two sets that are similar enough differ in few shingles, so they share one of their rarest, however
common their passages are. How many texts hold a shingle is counted over all texts. A text with too
many shingles of its own is similar to none and needs no comparison. Groups of texts that share rare
shingles are then searched: the lists of a text's rarest shingles give candidates, and its other
shingles are only looked up in those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.llm.components import connected_components
from marquee.llm.tables import pinned, small
from marquee.llm.text_arrays import mix, shingles, slices, split_words

# Text whose shingles are counted and looked up together in one task.
CHUNK_BYTES = 12 << 20
# Text of a chunk that is split into words at a time; this takes about 40 times its size in memory.
PART_BYTES = 256 << 10
# Shingles compared in one task at a time, at most twice as many.
BLOCK = 1_500_000


def required_overlap(a: np.ndarray | int, b: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Least number of common shingles for two sets of sizes a and b."""
    return -(-percent * (a + b) // (100 + percent))


def _sets(part: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingles of each text."""
    found, first = shingles(split_words(part.column("text")), size)
    for start, stop in zip(first[:-1], first[1:], strict=True):
        yield np.unique(found[start:stop])


def _set_key(found: np.ndarray) -> int:
    return int(mix(np.array([mix(found).sum(dtype=np.uint64)]) + np.uint64(len(found)))[0])


def _parts(table: pa.Table) -> Iterator[pa.RecordBatch]:
    for batch in table.to_batches():
        yield from slices(batch, size=PART_BYTES)


def _codes(sets: list[np.ndarray]) -> np.ndarray:
    """The leading 40 bits of all shingles; enough for counts, which two shingles may share."""
    codes = np.concatenate([np.zeros(0, np.uint64), *sets])
    codes >>= np.uint64(24)
    return codes


def _changes(values: np.ndarray) -> np.ndarray:
    """Where each distinct one of ascending ``values`` stands first."""
    return np.flatnonzero(np.concatenate([np.ones(min(len(values), 1), bool), values[1:] != values[:-1]]))


def _ranks(codes: np.ndarray) -> np.ndarray:
    """Place of each code among the distinct ones in ascending order."""
    order = np.argsort(codes)
    codes = codes[order]
    place = np.zeros(len(codes), np.int32)
    np.cumsum(codes[1:] != codes[:-1], dtype=np.int32, out=place[1:])
    del codes
    ranks = np.empty_like(place)
    ranks[order] = place
    return ranks


def _squeeze(values: np.ndarray) -> bytes:
    """Ascending numbers as the bytes of their steps, the lowest bytes of all steps first."""
    steps = np.diff(values, prepend=np.uint64(0))
    return pa.compress(np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T).tobytes(), "zstd", asbytes=True)


def _open(value: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(value, 8 * count, "zstd", asbytes=True), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def _describe(texts: DataFrame, shingle: int, percent: int, chunk_bytes: int) -> DataFrame:
    """Per text: doc_id, n_shingles, set_key and signatures.

    Signatures are shingles of which two sets share at least one if they are similar enough: the
    rarest ones of each set, without those that occur only once. Texts are dealt to chunks, and the
    shingles of a chunk to ranges. Each range adds up its counts and sends them back to the chunks.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = 1 + size // chunk_bytes
    dealt = texts.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(count)))

    def deal(table: pa.Table) -> pa.Table:
        codes = _codes([shingles(split_words(part.column("text")), shingle)[0] for part in _parts(table)])
        codes.sort()
        first = _changes(codes)
        held = np.diff(first, append=len(codes)).astype(np.uint32)
        codes = codes[first]
        place = codes * np.uint64(count)
        place >>= np.uint64(40)
        first = _changes(place)
        ranges = place[first]
        del place
        parts = [slice(a, b) for a, b in zip(first, [*first[1:], len(codes)], strict=True)]
        return pa.table({
            "chunk": pa.array([table["chunk"][0].as_py()] * len(parts), pa.int64()),
            "range": pa.array(ranges.astype(np.int64)), "n": pa.array([p.stop - p.start for p in parts], pa.int64()),
            "codes": pa.array([_squeeze(codes[p]) for p in parts], pa.binary()),
            "held": pa.array([held[p].tobytes() for p in parts], pa.binary())})

    def add_up(table: pa.Table) -> pa.Table:
        sizes = table["n"].to_pylist()
        codes = np.concatenate([_open(c, n) for c, n in zip(table["codes"].to_pylist(), sizes, strict=True)])
        held = np.concatenate([np.frombuffer(h, np.uint32) for h in table["held"].to_pylist()])
        at = _ranks(codes)
        del codes
        # Eighths of powers of two fit a byte; only a shingle that occurs once gets 0.
        often = np.minimum(8 * np.log2(np.bincount(at, held)), 255).astype(np.uint8)[at]
        return pa.table({"chunk": table["chunk"], "range": table["range"], "often": pa.array(
            [x.tobytes() for x in np.split(often, np.cumsum(sizes)[:-1])], pa.binary())})

    def sign(table: pa.Table, counts: pa.Table) -> pa.Table:
        sets = [found for part in _parts(table) for found in _sets(part, shingle)]
        often = np.frombuffer(b"".join(counts.sort_by("range")["often"].to_pylist()), np.uint8)
        often = often[_ranks(_codes(sets))]
        signatures = []
        for found, seen in zip(sets, np.split(often, np.cumsum([len(s) for s in sets])[:-1]), strict=True):
            rarest = np.argsort(seen, kind="stable")[:len(found) + 1 - -(-percent * len(found) // 100)]
            signatures.append(found[rarest[seen[rarest] > 0]].view(np.int64))
        return pa.table({
            "doc_id": table["doc_id"], "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "set_key": pa.array(np.array([_set_key(s) for s in sets], np.uint64).view(np.int64)),
            "signatures": pa.array(signatures, pa.list_(pa.int64()))})

    counts = dealt.groupBy("chunk").applyInArrow(deal, "chunk long, range long, n long, codes binary, held binary") \
        .groupBy("range").applyInArrow(add_up, "chunk long, range long, often binary")
    return dealt.groupBy("chunk").cogroup(counts.groupBy("chunk")).applyInArrow(
        sign, "doc_id long, n_shingles long, set_key long, signatures array<long>")


def _narrow(found: np.ndarray) -> bytes:
    """The leading 40 bits of sorted hashes; enough to tell apart the shingles of two texts."""
    return (found >> np.uint64(32)).astype(np.uint32).tobytes() + (found >> np.uint64(24)).astype(np.uint8).tobytes()


def _widen(value: bytes) -> np.ndarray:
    count = len(value) // 5
    high, low = np.frombuffer(value, np.uint32, count), np.frombuffer(value, np.uint8, count, 4 * count)
    return (high.astype(np.uint64) << np.uint64(8)) | low


def _similar(sets: list[np.ndarray], keys: np.ndarray, percent: int) -> tuple[list[int], list[int]]:
    """Links that connect all similar sets; pairs that are connected already are not compared."""
    size = np.array([len(s) for s in sets])
    every = np.concatenate(sets)
    kinds, count = np.unique(every, return_counts=True)
    kinds, count = kinds[count > 1], count[count > 1]
    if not len(kinds):
        return [], []
    token = np.searchsorted(kinds, every)
    token[token == len(kinds)] = 0
    shared = np.flatnonzero(kinds[token] == every)
    owner, token = np.repeat(np.arange(len(sets), dtype=np.int32), size)[shared], token[shared].astype(np.int32)
    del every, shared
    order = np.lexsort((token, count[token], owner))
    owner, token = owner[order], token[order]
    held = np.bincount(owner, minlength=len(sets))
    # Shingles that no other set has are the rarest ones and have no lists to merge.
    rank = np.arange(len(token)) - np.repeat(np.cumsum(held) - held, held) + (size - held)[owner]
    short = rank <= (size - -(-percent * size // 100))[owner]
    owner, token = owner[short], token[short]
    by_token = np.argsort(token, kind="stable")
    lists, edge = owner[by_token], np.searchsorted(token[by_token], np.arange(len(kinds) + 1))
    label, a, b = np.arange(len(sets)), [], []
    members = {i: [i] for i in range(len(sets))}
    wanted_of = np.split(token, np.searchsorted(owner, np.arange(1, len(sets))))
    for i in np.argsort(size, kind="stable"):
        tested: set[int] = set()
        for t in wanted_of[i]:
            near = lists[edge[t]:edge[t + 1]]
            near = near[(label[near] != label[i]) & (size[near] <= size[i]) & (100 * size[near] >= percent * size[i])]
            while len(near):
                j, near = int(near[0]), near[1:]
                if j in tested:
                    continue
                tested.add(j)
                at = np.searchsorted(sets[i], sets[j])
                common = (sets[i][np.minimum(at, size[i] - 1)] == sets[j]).sum()
                if common >= required_overlap(size[i], size[j], percent):
                    a.append(int(keys[i]))
                    b.append(int(keys[j]))
                    keep, gone = sorted((label[i], label[j]), key=lambda x: -len(members[x]))
                    label[members[gone]] = keep
                    members[keep] += members.pop(gone)
                    near = near[label[near] != label[i]]
    return a, b


def similar_groups(docs: DataFrame, shingle: int = 5, percent: int = 80, block: int = BLOCK,
                   chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles and component_id.

    Texts are sets of runs of ``shingle`` lower-cased words, and a shorter text has its whole
    word sequence. Two texts link if 100 * common >= ``percent`` * united shingles. component_id
    is the smallest doc_id reachable by links. Texts without words, or null, have no shingles and
    link with nothing. Shingles are counted in chunks of about ``chunk_bytes`` of text, and groups of
    more than ``block`` shingles are compared block by block. Repeated doc_ids are texts of their own
    with one id; a text whose doc_id is null is linked only to equal ones. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = pinned(_describe(texts, shingle, percent, chunk_bytes))
    keys = described.select(F.col("set_key").alias("a"), F.explode("signatures").alias("signature")).distinct()
    lowest = keys.groupBy("signature").agg(F.min("a").alias("b"), F.count("*").alias("n")).where("n > 1")
    shared = keys.join(lowest, "signature").where(F.col("a") != F.col("b"))
    groups = pinned(connected_components(shared))

    documents = described.select("doc_id", "n_shingles", "set_key")
    distinct = documents.where(F.col("n_shingles") > 0).groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles"))
    members = pinned(groups.join(distinct, groups["node"] == distinct["set_key"]).groupBy("component")
                     .agg(F.sum("n_shingles").alias("shingles")))
    # small groups share tasks
    least = max(block // 4, 1)
    together = members.where(F.col("shingles") <= least).agg(F.sum("shingles")).first()[0] or 0
    buckets = F.lit(together // least + 1)
    large = F.col("shingles") > least
    blocks = F.ceil(F.col("shingles") / block).cast("int")
    placed = groups.join(members, "component").select(
        F.col("node").alias("set_key"), F.when(large, F.col("component")).alias("component"),
        F.when(~large, F.pmod(F.xxhash64("component"), buckets)).alias("bucket"),
        blocks.alias("blocks"), F.pmod(F.xxhash64("node"), blocks).cast("int").alias("own"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = placed.select("set_key", "component", "bucket", "own", other.alias("other")).select(
        "set_key", F.struct("component", "bucket", F.least("own", "other").alias("low"),
                            F.greatest("own", "other").alias("high")).alias("place"))

    located = pinned(distinct.join(placed, "set_key").groupBy("doc_id")
                     .agg(F.collect_list(F.struct("set_key", "place")).alias("places")))
    place = located.schema["places"].dataType.elementType["place"].dataType

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows = [(item["place"], item["set_key"], _narrow(found))
                        for found, places in zip(_sets(part, shingle), part.column("places").to_pylist(), strict=True)
                        for item in places if item["set_key"] == int(np.uint64(_set_key(found)).astype(np.int64))]
                at, keys, sets = zip(*rows, strict=True) if rows else ((), (), ())
                kind = part.schema.field("places").type.value_type.field("place").type
                yield pa.RecordBatch.from_arrays(
                    [pa.array(at, kind), pa.array(keys, pa.int64()), pa.array(sets, pa.binary())],
                    ["place", "set_key", "shingles"])

    def search(table: pa.Table) -> pa.Table:
        keys, at = np.unique(table["set_key"].to_numpy(), return_index=True)
        sets = [_widen(x) for x in table["shingles"].take(pa.array(at)).to_pylist()]
        a, b = _similar(sets, keys, percent)
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    schema = StructType().add("place", place).add("set_key", "long").add("shingles", "binary")
    links = texts.join(small(located), "doc_id").select("text", "places").mapInArrow(spread, schema) \
        .groupBy("place").applyInArrow(search, "a long, b long")
    linked = connected_components(links).withColumnRenamed("node", "set_key")
    classes = documents.join(linked, "set_key", "left") \
        .withColumn("class", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_key")))
    least = classes.where(F.col("class").isNotNull()).groupBy("class").agg(F.min("doc_id").alias("least"))
    return classes.join(least, "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))
