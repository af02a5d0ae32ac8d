"""Quality filtering by importance resampling over hashed n-grams.

Two bag-of-n-grams models share one set of hash buckets: one of good texts, one of the whole
corpus. A text's importance is the ratio of its likelihoods under them. Adding Gumbel noise to
the logarithm and keeping the largest values draws texts without replacement, each in proportion
to its importance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import kth_largest, pinned
from marquee.llm.text_arrays import shingles, slices, split_words

_KEY_SCALE, _KEY_MIDDLE = 2.0**20, 2**61


def _buckets(part: pa.RecordBatch, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every word and pair of neighbouring words, and the text each belongs to."""
    words = split_words(part.column("text"))
    pairs, first = shingles(words, 2)
    text = np.concatenate([words.text_of, np.repeat(np.arange(part.num_rows), np.diff(first))])
    return (np.concatenate([words.hash, pairs]) % np.uint64(buckets)).astype(np.int64), text


def bucket_counts(docs: DataFrame, buckets: int) -> np.ndarray:
    """N-grams of all texts in each bucket. Tasks add up their own first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch):
                total += np.bincount(_buckets(part, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = docs.select("text").mapInArrow(run, "bucket long, n long") \
        .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(buckets)
    counts[rows["bucket"].to_numpy(np.int64)] = rows["n"]
    return counts


def resample_by_quality(docs: DataFrame, good: DataFrame, share: float = 0.8,
                        buckets: int = 1 << 17, smoothing: float = 1.0, seed: int = 7) -> DataFrame:
    """Per row of ``docs``: doc_id, log_weight, sample_key and selected.

    ``good`` holds example texts. log_weight is the log ratio of the text's likelihoods under the
    good and the raw model, sample_key adds Gumbel noise drawn from doc_id and ``seed``. The
    ``share`` of rows with the largest keys is selected; rows tied at the limit all are. A text
    without words, or null, says nothing about its quality: its log_weight is null and it is
    never selected. With no good texts both models are flat and the draw is uniform.
    """
    target, raw = bucket_counts(good, buckets), bucket_counts(docs, buckets)
    if not target.sum():
        target = raw
    def log_share(counts: np.ndarray) -> np.ndarray:
        smooth = counts + smoothing * counts.sum() / max(raw.sum(), 1)
        return np.log(np.maximum(smooth, 1e-9) / max(smooth.sum(), 1e-9))

    shared = docs.sparkSession.sparkContext.broadcast((log_share(target) - log_share(raw)).astype(np.float32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                bucket, text = _buckets(part, buckets)
                weight = np.bincount(text, shared.value[bucket], part.num_rows)
                silent = np.bincount(text, minlength=part.num_rows) == 0
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(weight, mask=silent)], ["doc_id", "log_weight"])

    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
        .mapInArrow(run, "doc_id long, log_weight double")
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(2**53 - 1)) + 0.5) / F.lit(2.0**53)
    scored = pinned(scored.withColumn("sample_key", F.col("log_weight") - F.log(-F.log(uniform))))
    key = (F.col("sample_key") * _KEY_SCALE).cast("long") + F.lit(_KEY_MIDDLE)
    usable = scored.where(F.col("sample_key").isNotNull())
    limit = kth_largest(usable, key, max(1, math.ceil(share * scored.count())))
    chosen = F.lit(True) if limit is None else key >= limit
    return scored.withColumn("selected", F.col("sample_key").isNotNull() & chosen)
