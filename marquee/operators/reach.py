"""How many different films and halls a city used over any range of days, from daily sketches.

A day's sketch has a fixed size however many sessions it sums up, and sketches of several days merge
into one that counts a film shown on all of them once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# 2^14 registers: a standard error of 0.8 %.
PRECISION = 14


def daily_sketches(detail: DataFrame) -> DataFrame:
    """One summary per city and business day of ``session_detail`` rows."""
    located = detail.where(F.col("city").isNotNull())
    hall = F.when(F.col("hall").isNotNull(), F.xxhash64("source_cinema", "hall"))
    return located.groupBy("city", "op_date").agg(
        F.hll_sketch_agg("film", PRECISION).alias("films"), F.hll_sketch_agg(hall, PRECISION).alias("halls"))


def city_reach(sketches: DataFrame, ranges: tuple[int, ...] = (7, 28)) -> DataFrame:
    """Estimates for the ranges of ``ranges`` days that end on each day of ``sketches``."""
    ends = sketches.select("city", "op_date")
    days = F.explode(F.array(*map(F.lit, ranges)))
    counted = sketches.withColumn("days", days).withColumn(
        "op_date", F.explode(F.sequence("op_date", F.date_add("op_date", F.col("days") - 1))))
    merged = counted.join(ends, ["city", "op_date"], "left_semi").groupBy("city", "op_date", "days").agg(
        *[F.hll_sketch_estimate(F.hll_union_agg(c)).alias(f"approx_{c}") for c in ("films", "halls")])
    return merged.fillna(0, ["approx_films", "approx_halls"])
