"""Accounting for every landed screening row: reported, or left out and why."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marquee.constants import ACTIVE_STATUSES, KPI_HORIZON_DAYS
from marquee.functions import clean_title
from marquee.operators.sessions import snapshot_catalog, split_repeats, with_business_date
from marquee.schemas import SCREENING_COLUMNS


def newest_row_fates(screenings: DataFrame, cinemas: DataFrame) -> DataFrame:
    """Distinct rows of each fetch date's newest snapshot with their ``fate`` and ``copies``.

    Fates in the order they are tried: other_day (another fetch date governs the business day, or
    none does), inactive, untitled, unknown_cinema, reported.
    """
    # One row per fetch date.
    catalog = F.broadcast(snapshot_catalog(screenings))
    columns = [*SCREENING_COLUMNS, "next_fetch_date"]
    single, others = split_repeats(screenings.join(catalog, ["fetch_date", "snapshot_ts"]).select(*columns))
    copies = F.count(F.lit(1)).alias("copies")
    rows = single.withColumn("copies", F.lit(1).cast("bigint")).unionByName(others.groupBy(*columns).agg(copies))
    known = cinemas.select("source_cinema").distinct().withColumn("known", F.lit(True))
    last = F.least(F.date_add("fetch_date", KPI_HORIZON_DAYS), F.date_sub("next_fetch_date", 1))
    fate = F.when(~F.col("op_date").between(F.col("fetch_date"), last), "other_day") \
        .when(~F.coalesce(F.col("session_status").isin(*ACTIVE_STATUSES), F.lit(False)), "inactive") \
        .when(clean_title("film_raw").isNull(), "untitled") \
        .when(F.col("known").isNull(), "unknown_cinema").otherwise("reported")
    return with_business_date(rows).join(known, "source_cinema", "left") \
        .select(*SCREENING_COLUMNS, "copies", fate.alias("fate"))


def load_reconciliation(screenings: DataFrame, fates: DataFrame) -> DataFrame:
    """Rows and box office per fetch date and fate; ``fates`` comes from ``newest_row_fates``.

    Rows of older snapshots are superseded, and copies beyond the first are repeated. The counts
    of a fetch date add up to its landed rows.
    """
    newest = F.broadcast(snapshot_catalog(screenings).select("fetch_date", "snapshot_ts"))
    old = screenings.join(newest, ["fetch_date", "snapshot_ts"], "left_anti") \
        .select("fetch_date", F.lit("superseded").alias("fate"), F.lit(1).cast("bigint").alias("n"), "bo")
    parts = F.array(F.struct("fate", F.lit(1).cast("bigint").alias("n")),
                    F.struct(F.lit("repeated").alias("fate"), (F.col("copies") - 1).alias("n")))
    rest = fates.select("fetch_date", F.inline(parts), "bo").where(F.col("n") > 0)
    return old.unionByName(rest).groupBy("fetch_date", "fate").agg(
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.col("bo") * F.col("n")), F.lit(0)).cast("decimal(28,2)").alias("bo"))
