"""How schedules and advance sales move from one snapshot day to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from marquee.constants import KPI_HORIZON_DAYS
from marquee.functions import r2, safe_div
from marquee.operators.kpis import cinema_measures
from marquee.operators.sessions import (active, newest_snapshots, open_only, snapshot_catalog,
                                        with_business_date, within_horizon)
from marquee.operators.titles import with_film


def booking_curve(screenings: DataFrame, aliases: DataFrame) -> DataFrame:
    """Open sessions and sales of every film and show day, as each snapshot day saw them.

    Show days are those that have a snapshot of their own, whose values are final. Snapshot days
    on which a film had no open session have a row of zeros. Shares are percentages of the final
    values and pass 100 after cancellations.
    """
    dates = screenings.select("fetch_date").distinct()
    # One row per day, with at most 22 dates each.
    seen_on = dates.select("fetch_date", F.explode(F.sequence(
        "fetch_date", F.date_add("fetch_date", KPI_HORIZON_DAYS))).alias("op_date")) \
        .join(dates.select(F.col("fetch_date").alias("op_date")), "op_date", "left_semi") \
        .groupBy("op_date").agg(F.collect_list("fetch_date").alias("dates"))
    sessions = open_only(within_horizon(with_business_date(newest_snapshots(screenings))))
    totals = cinema_measures(sessions, aliases).where(F.col("film").isNotNull()) \
        .groupBy("op_date", "film", "fetch_date").agg(
            F.sum("session").alias("sessions"), F.coalesce(F.sum("people"), F.lit(0)).alias("people"),
            F.coalesce(F.sum("bo"), F.lit(0)).cast("decimal(18,2)").alias("bo"))
    points = totals.groupBy("op_date", "film").agg(F.map_from_entries(F.collect_list(
        F.struct("fetch_date", F.struct("sessions", "people", "bo")))).alias("seen"))
    rows = points.join(F.broadcast(seen_on), "op_date").select(
        "op_date", "film", F.explode("dates").alias("fetch_date"), "seen",
        F.try_element_at("seen", F.col("op_date")).alias("final")) \
        .withColumn("at", F.try_element_at("seen", F.col("fetch_date")))

    def count(name: str, kind: str):
        return F.coalesce(F.col(f"at.{name}"), F.lit(0)).cast(kind).alias(name)

    return rows.select(
        "op_date", "film", "fetch_date", F.datediff("op_date", "fetch_date").alias("lead_days"),
        count("sessions", "bigint"), count("people", "bigint"), count("bo", "decimal(18,2)"),
        *[r2(safe_div(f"at.{m}", f"final.{m}") * F.lit(100.0)).alias(f"{m}_percent")
          for m in ("people", "bo")])


def schedule_changes(screenings: DataFrame, cinemas: DataFrame, aliases: DataFrame) -> DataFrame:
    """Showings added, dropped and kept since the snapshot day before, per day, cinema and film.

    A showing is an active session's cinema, hall, film and time, so one that moved counts as
    dropped and added. Films without a change have no row. Every snapshot is read once and stands
    for its own day and, as the earlier side, for the next.
    """
    by_day = Window.orderBy("fetch_date")
    # One row per snapshot day.
    catalog = snapshot_catalog(screenings).withColumn(
        "previous_fetch_date", F.lag("fetch_date").over(by_day))
    rows = active(with_business_date(screenings)).join(
        F.broadcast(catalog), ["fetch_date", "snapshot_ts"])
    sides = F.array(
        F.struct(F.col("fetch_date").alias("day"), F.col("previous_fetch_date").alias("before"),
                 F.lit(True).alias("new")),
        F.struct(F.col("next_fetch_date").alias("day"), F.col("fetch_date").alias("before"),
                 F.lit(False).alias("new")))
    seen = rows.select("source_cinema", "hall", "film_raw", "show_ts", "op_date", F.inline(sides)) \
        .where(F.col("op_date").between(F.col("day"), F.date_add("before", KPI_HORIZON_DAYS)))
    keys = ["day", "before", "op_date", "source_cinema", "film"]
    showings = with_film(seen, aliases).where(F.col("film").isNotNull()) \
        .groupBy(*keys, "hall", "show_ts").agg(
            F.max("new").alias("now"), F.max(~F.col("new")).alias("then"))
    counts = showings.groupBy(*keys).agg(
        F.count_if(~F.col("then")).alias("added"), F.count_if(~F.col("now")).alias("dropped"),
        F.count_if(F.col("now") & F.col("then")).alias("kept"))
    area = cinemas.select("source_cinema", "cinema", "city", "film_center")
    return counts.where(F.col("added") + F.col("dropped") > 0).join(area, "source_cinema", "left").select(
        F.col("day").alias("fetch_date"), F.col("before").alias("previous_fetch_date"), "op_date",
        "source_cinema", "cinema", "city", "film_center", "film", "added", "dropped", "kept")


def showing_plan(forecasts: DataFrame, screenings: DataFrame, cinemas: DataFrame,
                 aliases: DataFrame) -> DataFrame:
    """Tomorrow's showings of each cinema, split anew in line with the films' forecast box office.

    The showings are those that the eve's newest snapshot schedules for films with a forecast made
    that day; of several forecasts the lowest counts. Each film gets its exact quota rounded down,
    and the showings left over go to the largest fractions, so the cinema's total stays the same.
    Cinemas without such showings, or whose forecasts are all zero, have no rows.
    """
    keys = ["cinema", "predict_date", "film"]
    wanted = forecasts.where((F.col("fetch_date") == F.date_sub("predict_date", 1)) & (F.col("predict_bo") >= 0)) \
        .groupBy(*keys).agg(F.min("predict_bo").cast("decimal(18,2)").alias("forecast"))
    tomorrow = active(with_business_date(newest_snapshots(screenings))) \
        .where(F.col("op_date") == F.date_add("fetch_date", 1))
    scheduled = cinema_measures(tomorrow, aliases) \
        .join(cinemas.select("source_cinema", "cinema").distinct(), "source_cinema") \
        .groupBy("cinema", F.col("op_date").alias("predict_date"), "film").agg(F.sum("session").alias("scheduled"))
    # A cinema has a few dozen films a day, so these windows stay small.
    cinema_day = Window.partitionBy("cinema", "predict_date")
    films = wanted.join(scheduled, keys, "left").fillna(0, ["scheduled"]) \
        .withColumn("showings", F.sum("scheduled").over(cinema_day)) \
        .withColumn("cents", (F.col("forecast") * 100).cast("decimal(18,0)")) \
        .withColumn("all_cents", F.sum("cents").over(cinema_day).cast("decimal(18,0)")) \
        .where((F.col("showings") > 0) & (F.col("all_cents") > 0)) \
        .withColumn("weight", F.col("showings").cast("decimal(10,0)") * F.col("cents")) \
        .withColumn("whole", F.expr("weight div all_cents")).withColumn("rest", F.expr("weight % all_cents"))
    by_rest = cinema_day.orderBy(F.desc("rest"), "film")
    extra = F.row_number().over(by_rest) <= F.col("showings") - F.sum("whole").over(cinema_day)
    return films.withColumn("proposed", F.col("whole") + extra.cast("bigint")).select(
        *keys, "forecast", "scheduled", "proposed", (F.col("proposed") - F.col("scheduled")).alias("change"))
