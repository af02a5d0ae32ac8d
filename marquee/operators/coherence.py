"""Forecasts that add up: cinemas, cities, centres and the chain adjusted together.

The adjusted values lie as near as possible to every level's own base value, in squares relative to it.
At that optimum a cinema's value is its base times one plus the lifts of the areas it belongs to, so
only one lift per area has to be solved for, however many cinemas there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

DATES = ["fetch_date", "predict_date"]
LIFTS = "fetch_date date, predict_date date, level string, area string, lift double"


def solve_lifts(rows: pd.DataFrame) -> pd.DataFrame:
    """Lifts of one pair of dates. ``rows`` has, per city and centre, the cinemas' bases as ``own``, and
    the base values of the areas; areas without one above 0 pull on nothing."""
    levels = [("chain", None, "chain_base"), ("center", "film_center", "center_base"), ("city", "city", "city_base")]
    bases: dict[tuple, float] = {}
    members = []
    for row in rows.to_dict("records"):
        areas = [(level, row[name] if name else "") for level, name, _ in levels]
        found = [(area, row[base]) for area, (_, _, base) in zip(areas, levels, strict=True)
                 if area[1] is not None and row[base] > 0]
        bases.update(found)
        members.append([area for area, _ in found])
    at = {area: i for i, area in enumerate(bases)}
    base = np.array(list(bases.values()), float)
    shared = np.zeros((len(at), len(at)))
    for areas, own in zip(members, rows["own"], strict=True):
        index = [at[a] for a in areas]
        shared[np.ix_(index, index)] += own
    lift = np.linalg.solve(shared + np.diag(base), base - np.diag(shared)) if len(at) else base
    dates = {c: rows[c].iloc[0] for c in DATES}
    return pd.DataFrame([{**dates, "level": level, "area": area, "lift": x} for (level, area), x in zip(at, lift, strict=True)],
                        columns=[*DATES, "level", "area", "lift"])


def coherent_forecasts(forecasts: DataFrame, kpis: DataFrame) -> DataFrame:
    """Base and adjusted box office per pair of dates, level and area.

    A cinema's base is its forecast; that of an area is what the forecast films took there a week before,
    from ``kpis`` with all levels. Cinemas without a forecast above 0 get 0. The equations of a pair of
    dates have one unknown per city and centre.
    """
    rows = forecasts.dropDuplicates()
    cinemas = rows.groupBy(*DATES, "cinema").agg(
        F.coalesce(F.sum("predict_bo"), F.lit(0)).cast("decimal(28,2)").alias("base_bo"),
        F.max("city").alias("city"), F.max("film_center").alias("film_center")).checkpoint()
    films = rows.select(*DATES, "film", F.date_sub("predict_date", 7).alias("op_date")).distinct()
    bases = kpis.where(F.col("level") != "cinema").drop("fetch_date").join(films, ["op_date", "film"]) \
        .groupBy(*DATES, "level", F.coalesce("area", F.lit("")).alias("area")).agg(F.sum("bo").alias("base_bo")).checkpoint()

    own = F.sum(F.greatest("base_bo", F.lit(0))).cast("double").alias("own")
    grouped = cinemas.groupBy(*DATES, "city", "film_center").agg(own)
    for level, area in (("chain", F.lit("")), ("center", F.col("film_center")), ("city", F.col("city"))):
        base = bases.where(F.col("level") == level).select(*DATES, F.col("area").alias("_area"),
                                                           F.col("base_bo").cast("double").alias(f"{level}_base"))
        grouped = grouped.withColumn("_area", area).join(base, [*DATES, "_area"], "left").drop("_area") \
            .withColumn(f"{level}_base", F.coalesce(f"{level}_base", F.lit(0.0)))
    lifts = grouped.groupBy(*DATES).applyInPandas(solve_lifts, LIFTS)

    areas = F.array(*[F.struct(F.lit(level).alias("level"), area.alias("area")) for level, area in (
        ("chain", F.lit("")), ("center", F.col("film_center")), ("city", F.col("city")), ("cinema", F.col("cinema")))])
    members = cinemas.withColumn("of", F.explode(areas)).where(F.col("of.area").isNotNull()) \
        .select(*DATES, "cinema", "base_bo", "of.level", "of.area")
    adjusted = members.join(lifts, [*DATES, "level", "area"], "left").groupBy(*DATES, "cinema", "base_bo").agg(
        (F.greatest("base_bo", F.lit(0)).cast("double") * (1 + F.coalesce(F.sum("lift"), F.lit(0.0)))).alias("value"))
    sums = members.join(adjusted.drop("base_bo"), [*DATES, "cinema"]).groupBy(*DATES, "level", "area").agg(
        F.sum("value").alias("coherent_bo"), F.sum("base_bo").alias("own_bo"))
    base = F.when(F.col("level") == "cinema", F.col("own_bo")).otherwise(F.coalesce("base_bo", F.lit(0)))
    return sums.join(bases, [*DATES, "level", "area"], "left").select(
        *DATES, "level", F.nullif("area", F.lit("")).alias("area"), base.cast("decimal(28,2)").alias("base_bo"), "coherent_bo")
