"""Helpers shared by the corpus operators: checkpoints and exact ranks without a global sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.session import checkpoint_root


def pinned(df: DataFrame) -> DataFrame:
    """The same rows, stored in the shared checkpoint folder and cut off from their lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def small(df: DataFrame, rows: int = 200_000) -> DataFrame:
    """Broadcast a list of short keys in joins up to a counted size; a longer one is shuffled."""
    return F.broadcast(df) if df.count() <= rows else df


def kth_largest(df: DataFrame, key: Column, k: int) -> int | None:
    """The k-th largest value of a non-negative long column; None if there are fewer values.

    Sixteen bits are settled in each pass, so the driver sees 65,536 counts at most.
    """
    found, rows = 0, df.select(key.alias("key"))
    for shift in (48, 32, 16, 0):
        counts = rows.groupBy(F.shiftright("key", shift).alias("part")).count().collect()
        for part, count in sorted(counts, reverse=True):
            if k <= count:
                break
            k -= count
        else:
            return None
        found = part << shift
        rows = rows.where(F.shiftright("key", shift) == part)
    return found
