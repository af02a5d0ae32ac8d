"""Advance sales: each snapshot day's view of the next show days, kept per snapshot day.

Unlike the operating KPIs, presale rows are never superseded by a later
snapshot day: a show day appears under up to three fetch dates, and the series
of its values across fetch dates is the trend curve the reports chart.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from marquee.constants import PRESALE_LEAD_DAYS, PRESALE_SNAPSHOT_DAYS
from marquee.operators import kpis
from marquee.operators.sessions import (fetched_for, latest_catalog_row, on_business_days,
                                        open_only, snapshot_catalog, with_business_date, without_repeats)
from marquee.schemas import SCREENING_COLUMNS


def presale_calendar(screenings: DataFrame, days: int = PRESALE_SNAPSHOT_DAYS,
                     lead: int = PRESALE_LEAD_DAYS) -> DataFrame:
    """Snapshot days L .. L+days-1, each paired with itself and the next ``lead`` days."""
    start = latest_catalog_row(snapshot_catalog(screenings)).select(
        F.col("fetch_date").alias("start"))
    snap_days = start.select(F.explode(F.sequence(
        F.col("start"), F.date_add(F.col("start"), days - 1))).alias("fetch_date"))
    return snap_days.select("fetch_date", F.explode(F.sequence(
        F.col("fetch_date"), F.date_add(F.col("fetch_date"), lead))).alias("presale_date"))


def presale_sessions(screenings: DataFrame, lead: int = PRESALE_LEAD_DAYS,
                     calendar: DataFrame | None = None,
                     days: tuple[dt.date, dt.date] | None = None, repeats: bool = True) -> DataFrame:
    """Open sessions of each fetch date's newest snapshot showing on that day or the next ``lead``.

    With a ``calendar`` of (fetch_date, presale_date) pairs, only listed pairs
    are kept (a broadcast semi join: the calendar has a few rows per day). With
    ``days`` (first and last show day, inclusive) only the fetch dates that see
    those days are read. Without ``repeats``, the screenings are known to hold no exact copies.
    """
    if days is not None:
        screenings = fetched_for(screenings, days, lead)
    catalog = snapshot_catalog(screenings).select("fetch_date", "snapshot_ts")
    if days is not None:
        screenings = on_business_days(screenings, *days)
    rows = with_business_date(screenings, name="presale_date").join(
        F.broadcast(catalog), ["fetch_date", "snapshot_ts"], "left_semi")
    window = F.col("presale_date").between(F.col("fetch_date"),
                                           F.date_add(F.col("fetch_date"), lead))
    kept = open_only(rows.where(window))
    if calendar is not None:
        pairs = calendar.select("fetch_date", "presale_date").distinct()
        kept = kept.join(F.broadcast(pairs), ["fetch_date", "presale_date"], "left_semi")
    kept = kept.select(*SCREENING_COLUMNS, "presale_date")
    return without_repeats(kept) if repeats else kept


def presale_kpis(screenings: DataFrame, cinemas: DataFrame, aliases: DataFrame,
                 level: str, days: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Advance-sales KPIs per (fetch_date, presale_date, area, film) at ``level``."""
    return kpis.film_kpis(presale_sessions(screenings, days=days), cinemas, aliases, level, kpis.PRESALE_DAYS)


def presale_kpis_all_levels(screenings: DataFrame, cinemas: DataFrame,
                            aliases: DataFrame) -> DataFrame:
    return kpis.film_kpis_all_levels(presale_sessions(screenings), cinemas, aliases,
                                     kpis.PRESALE_DAYS)


def presale_trend(city_kpis: DataFrame, metric: str, presale_date: dt.date,
                  city: str, lead: int = PRESALE_LEAD_DAYS) -> DataFrame:
    """Dense (film, fetch_date) series of one metric for one show day and city.

    A show day is seen by the snapshot days from ``lead`` days before it up to
    itself, so those are the only candidate axis dates: pivoting on them (one
    column each) and unpivoting back fills a film's gaps with 0 without pairing
    tables. Candidate dates where no film has a row are not on the axis.
    """
    rows = city_kpis.where((F.col("presale_date") == F.lit(presale_date))
                           & (F.col("city") == F.lit(city)))
    days = [(presale_date - dt.timedelta(days=i)).isoformat() for i in range(lead, -1, -1)]
    cells = rows.select("film", F.date_format("fetch_date", "yyyy-MM-dd").alias("day"),
                        F.col(metric).cast("double").alias("value"),
                        F.lit(True).alias("seen"))
    wide = cells.groupBy("film").pivot("day", days).agg(
        F.first("value").alias("value"), F.max("seen").alias("seen"))
    long = wide.select("film", F.explode(F.array(*[
        F.struct(F.lit(d).alias("day"), F.col(f"{d}_value").alias("value"),
                 F.coalesce(F.col(f"{d}_seen"), F.lit(False)).alias("seen")) for d in days
    ])).alias("cell")).select("film", "cell.*")
    on_axis = Window.partitionBy("day")
    dense = long.withColumn("axis", F.max("seen").over(on_axis)).where(F.col("axis"))
    return dense.select("film", F.to_date("day").alias("fetch_date"),
                        F.coalesce(F.col("value"), F.lit(0.0)).alias("value"))


def presale_trend_wide(trend: DataFrame) -> DataFrame:
    """One row per film: the axis dates ascending and the values in the same order."""
    points = trend.groupBy("film").agg(
        F.sort_array(F.collect_list(F.struct("fetch_date", "value"))).alias("points"))
    return points.select("film", F.transform("points", lambda p: p["fetch_date"]).alias("dates"),
                         F.transform("points", lambda p: p["value"]).alias("values"))


def first_per_key(df: DataFrame, keys: list[str], order: str, values: list[str]) -> DataFrame:
    """For each key, ``values`` of the row with the smallest ``order`` (first inserted).

    ``min_by`` is an ordinary aggregate with a map-side partial step, so a key
    with very many stored rows never gathers them in one task.
    """
    return df.groupBy(*keys).agg(*[F.min_by(v, order).alias(v) for v in values])


def stored_presale_city_rows(screenings: DataFrame, cinemas: DataFrame,
                             aliases: DataFrame) -> DataFrame:
    """City presale KPIs as the intraday job stores them: one set per snapshot taken.

    Every snapshot of a fetch date is a separate insert; the cells of the
    same (fetch_date, presale_date, city, film) repeat across them.
    """
    rows = with_business_date(screenings, name="presale_date")
    window = F.col("presale_date").between(F.col("fetch_date"),
                                           F.date_add(F.col("fetch_date"), PRESALE_LEAD_DAYS))
    sessions = without_repeats(open_only(rows.where(window)).select(*SCREENING_COLUMNS, "presale_date"))
    days = ("presale_date", "fetch_date", "snapshot_ts")
    return kpis.film_kpis(sessions, cinemas, aliases, "city", days)


def trend_cell_first_value(screenings: DataFrame, cinemas: DataFrame, aliases: DataFrame,
                           metric: str = "bo_percent") -> DataFrame:
    """Per trend cell, the metric of its first stored row (earliest snapshot)."""
    stored = stored_presale_city_rows(screenings, cinemas, aliases)
    first = first_per_key(stored, ["fetch_date", "presale_date", "city", "film"],
                          "snapshot_ts", [metric])
    return first.select("fetch_date", "presale_date", "city", "film",
                        F.col(metric).alias("value"))
