"""Exact top-k search over binary codes by incremental multi-index hashing.

A code is cut into segments, each with its own index. If two codes differ in at most
``segments * (r + 1) - 1`` bits, one of their segments differs in at most r. So the search looks
up segments at growing radius r and stops once the k-th verified distance is within that bound.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEGMENTS, SEGMENT_BITS = 4, 16


def sign_codes(vectors: DataFrame) -> DataFrame:
    """Per row: vec_id and a 64-bit code. A bit says if a component lies above the mean.

    Vectors longer than 64 fold: bit i sums components i, i + 64 and so on. Null vectors have no
    row; null components count as 0.
    """
    parts = vectors.where(F.col("embedding").isNotNull() & F.col("vec_id").isNotNull()) \
        .select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    means = parts.select(F.posexplode("embedding").alias("at", "x")).groupBy("at") \
        .agg(F.avg(F.coalesce(F.col("x"), F.lit(0.0))).alias("mean")).toPandas().set_index("at")["mean"]
    mean = means.reindex(range(int(means.index.max()) + 1 if len(means) else 0), fill_value=0.0).to_numpy()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("embedding")
            length = np.diff(column.offsets.to_numpy())
            value = column.flatten().fill_null(0.0).to_numpy(zero_copy_only=False)
            at = np.arange(len(value)) - np.repeat(np.cumsum(length) - length, length)
            row = np.repeat(np.arange(len(length)), length)
            total = np.bincount(row * 64 + at % 64, value - mean[at], 64 * len(length))
            bits = np.packbits(total.reshape(-1, 64) > 0, axis=1).view(np.int64).ravel()
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(bits)], ["vec_id", "code"])

    return parts.mapInArrow(run, "vec_id long, code long")


def _flips(radius: int) -> np.ndarray:
    """All segment values with exactly ``radius`` bits set."""
    return np.array([sum(1 << b for b in bits) for bits in combinations(range(SEGMENT_BITS), radius)])


FLIPS = [_flips(r) for r in range(5)]


def search_block(ids: np.ndarray, codes: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
                 k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Nearest k of a block for each query, itself left out: query id, ids, distances.

    Ties go to the smaller id. When the last tabled radius doesn't settle a query, every code of
    the block is verified.
    """
    parts = codes.view(np.uint16).reshape(-1, SEGMENTS)
    index = []
    for s in range(SEGMENTS):
        order = np.argsort(parts[:, s], kind="stable")
        index.append((order, np.searchsorted(parts[order, s], np.arange((1 << SEGMENT_BITS) + 1))))
    for query_id, query in zip(query_ids, queries, strict=True):
        own = np.array([query]).view(np.uint16)
        seen = np.zeros(len(codes), bool)
        near, far = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for radius in range(len(FLIPS) + 1):
            if radius == len(FLIPS):
                rows = np.flatnonzero(~seen)
            else:
                found = []
                for s, (order, first) in enumerate(index):
                    value = FLIPS[radius] ^ int(own[s])
                    start, size = first[value], first[value + 1] - first[value]
                    used = size > 0
                    start, size = start[used], size[used]
                    at = np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)
                    found.append(order[at])
                rows = np.unique(np.concatenate(found))
                rows = rows[~seen[rows]]
            seen[rows] = True
            distance = np.bitwise_count(codes[rows] ^ query).astype(np.int64)
            other = ids[rows] != query_id
            near, far = np.append(near, ids[rows[other]]), np.append(far, distance[other])
            best = np.lexsort((near, far))[:k]
            near, far = near[best], far[best]
            if len(far) == k and far[-1] <= SEGMENTS * (radius + 1) - 1:
                break
        yield query_id, near, far


def _packed(codes: DataFrame, rows: int) -> DataFrame:
    """Blocks of about ``rows`` codes, each in one row of two binary columns."""
    blocks = max(1, -(-codes.count() // rows))

    def pack(block: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"ids": [block["vec_id"].to_numpy(np.int64).tobytes()],
                             "codes": [block["code"].to_numpy(np.int64).tobytes()]})

    return codes.withColumn("block", F.pmod(F.xxhash64("vec_id", "code"), F.lit(blocks))) \
        .groupBy("block").applyInPandas(pack, "ids binary, codes binary")


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10, block_rows: int = 1 << 17,
                  query_rows: int = 1 << 11) -> DataFrame:
    """The k nearest codes of each query by Hamming distance: query_id, rank, vec_id, distance.

    Both inputs have columns vec_id and code. A vector is not its own neighbour; equal distances
    rank by vec_id, and repeated rows count once. With fewer than k others a query has as many
    rows. Every block of queries meets every block of codes.
    """
    blocks = _packed(codes.distinct(), block_rows)
    asked = _packed(queries.distinct(), query_rows) \
        .select(F.col("ids").alias("query_ids"), F.col("codes").alias("query_codes"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                array = {name: np.frombuffer(value, np.int64) for name, value in row.items()}
                for query, near, far in search_block(array["ids"], array["codes"], array["query_codes"],
                                                     array["query_ids"], k):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(near), query)), pa.array(near), pa.array(far)],
                        ["query_id", "vec_id", "distance"])

    pairs = blocks.crossJoin(asked).repartition(F.xxhash64("ids", "query_ids"))
    found = pairs.mapInArrow(run, "query_id long, vec_id long, distance long") \
        .groupBy("query_id", "vec_id").agg(F.min("distance").alias("distance"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "distance").where(F.col("rank") <= k)
