"""Unusual combinations of format and language tags, found level by level.

A combination can only be common if all smaller ones inside it are. So sets of one more tag are built
from common sets alone, and a set that occurs but is not common is reported where it first appears.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from marquee.functions import expected_format, r2
from marquee.functions.tags import EDGE_SPACE

COMMON_PERCENT = 1


def rare_tag_sets(sessions: DataFrame) -> DataFrame:
    """Smallest tag sets that occur in less than ``COMMON_PERCENT`` of a screen format's sessions.

    ``support_percent`` is the share of the format's sessions with the set, ``confidence_percent`` that
    among the sessions of its rarest smaller set. Sessions are counted by distinct tag list first, so
    the rounds work on a short table.
    """
    keys = ["expected_format", "tags"]
    raw = sessions.groupBy("film_raw", "film_feature").agg(F.count(F.lit(1)).alias("n"))
    stripped = F.transform(F.split("film_feature", r"\|", -1), lambda t: F.regexp_replace(t, EDGE_SPACE, ""))
    lists = raw.select(expected_format("film_raw").alias("expected_format"),
                       F.array_sort(F.array_distinct(F.filter(stripped, lambda t: t != ""))).alias("held"), "n") \
        .where("expected_format is not null and held is not null") \
        .groupBy("expected_format", "held").agg(F.sum("n").alias("n"))
    none = F.array().cast("array<string>")
    held = lists.withColumn("tags", none).checkpoint()
    totals = held.groupBy("expected_format").agg(F.sum("n").alias("total")).checkpoint()
    common = totals.select("expected_format", none.alias("tags"), F.col("total").alias("sessions"))
    rare = []
    while not common.isEmpty():
        last = F.try_element_at("tags", F.lit(-1))
        following = F.filter("held", lambda t: last.isNull() | (t > last))
        grown = held.withColumn("tag", F.explode(following)).withColumn("tags", F.concat("tags", F.array("tag"))).drop("tag")
        smaller = F.transform("tags", lambda _, i: F.filter("tags", lambda _, j: i != j))
        counts = grown.groupBy(*keys).agg(F.sum("n").alias("sessions")).withColumn("smaller", F.explode(smaller))
        within = common.select("expected_format", F.col("tags").alias("smaller"), F.col("sessions").alias("of"))
        found = counts.join(within, ["expected_format", "smaller"]).groupBy(*keys, "sessions").agg(
            F.min("of").alias("of"), F.count(F.lit(1)).alias("parts")).where(F.col("parts") == F.size("tags")) \
            .join(totals, "expected_format").checkpoint()
        is_common = 100 * F.col("sessions") >= COMMON_PERCENT * F.col("total")
        rare.append(found.where(~is_common))
        common = found.where(is_common)
        held = grown.join(common.select(*keys), keys, "left_semi").checkpoint()
    columns = "expected_format string, tags string, sessions bigint, support_percent double, confidence_percent double"
    if not rare:
        return sessions.sparkSession.createDataFrame([], columns)
    return reduce(DataFrame.unionByName, rare).select(
        "expected_format", F.array_join("tags", "|").alias("tags"), "sessions",
        r2(F.col("sessions") / F.col("total") * 100).alias("support_percent"),
        r2(F.col("sessions") / F.col("of") * 100).alias("confidence_percent"))
