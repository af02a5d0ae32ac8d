"""Schedule coverage: status counts, unscheduled cinema-film pairs and top-film gaps.

All of these describe the newest snapshot of the latest fetch date L. Counting
happens per raw title before titles are cleaned, and cinema areas are attached
to aggregated rows, so the hot flagship cinema is combined map-side.

Grids of cinemas by days are generated per cinema with ``sequence`` and joined
to the day's films on the day: no cross join is planned, and the grid is only
as large as the result it is filtered into.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from marquee.constants import (KPI_HORIZON_DAYS, STATUS_APPROVED, STATUS_HORIZON_DAYS,
                               STATUS_OPEN, STATUS_PLANNED)
from marquee.operators.sessions import (active, latest_fetch_date, latest_sessions, latest_snapshot,
                                        within_horizon)
from marquee.operators.titles import with_film

STATUS_COUNTS = {"status_open": STATUS_OPEN, "status_plan": STATUS_PLANNED,
                 "status_approve": STATUS_APPROVED}


def _status_rows(screenings: DataFrame, aliases: DataFrame, as_of: dt.date,
                 horizon_days: int, repeats: bool) -> DataFrame:
    """Status counts per (op_date, source_cinema, non-null film) in [L, L + horizon]."""
    rows = active(within_horizon(latest_sessions(screenings, as_of, repeats), "fetch_date", horizon_days))
    raw = rows.groupBy("op_date", "source_cinema", "film_raw").agg(*[
        F.count_if(F.col("session_status") == F.lit(s)).alias(c) for c, s in STATUS_COUNTS.items()])
    titled = with_film(raw, aliases).where(F.col("film").isNotNull())
    return titled.groupBy("op_date", "source_cinema", "film").agg(
        *[F.sum(c).alias(c) for c in STATUS_COUNTS])


def _operating(cinemas: DataFrame) -> DataFrame:
    return cinemas.where(F.col("op_status") == 1).select(
        "source_cinema", "cinema_code", "cinema", "city", "film_center")


def status_counts(screenings: DataFrame, cinemas: DataFrame, aliases: DataFrame,
                  as_of: dt.date | None = None,
                  horizon_days: int = STATUS_HORIZON_DAYS, repeats: bool = True) -> DataFrame:
    """Open, planned and approved counts per business day, feed cinema and film.

    Without ``repeats``, the screenings are known to hold no exact copies.
    """
    as_of = as_of or latest_fetch_date(screenings)
    counts = _status_rows(screenings, aliases, as_of, horizon_days, repeats)
    area = _operating(cinemas).drop("cinema_code")
    return counts.join(area, "source_cinema", "left").select(
        "op_date", "source_cinema", "cinema", "city", "film_center", "film",
        *list(STATUS_COUNTS),
        (F.col("status_open") + F.col("status_plan") + F.col("status_approve")).alias("status_total"),
        F.lit(as_of).alias("fetch_date"))


def cinema_days(cinemas: DataFrame, first_day: dt.date, days: int) -> DataFrame:
    """Each cinema row once per day in [first_day, first_day + days]."""
    span = F.sequence(F.lit(first_day), F.date_add(F.lit(first_day), days))
    return cinemas.withColumn("op_date", F.explode(span))


def unscheduled_films(screenings: DataFrame, cinemas: DataFrame, aliases: DataFrame,
                      as_of: dt.date | None = None,
                      horizon_days: int = STATUS_HORIZON_DAYS, repeats: bool = True) -> DataFrame:
    """Operating cinema × film pairs per day where the film shows somewhere but not there.

    Without ``repeats``, the screenings are known to hold no exact copies.
    """
    as_of = as_of or latest_fetch_date(screenings)
    # small aggregate read twice below: pinned once
    counts = _status_rows(screenings, aliases, as_of, horizon_days, repeats).checkpoint()
    # one row per day of the horizon, with the films shown anywhere that day
    day_films = F.broadcast(counts.groupBy("op_date").agg(F.collect_set("film").alias("films")))
    grid = cinema_days(_operating(cinemas).drop("cinema_code"), as_of, horizon_days)
    candidates = grid.join(day_films, "op_date").withColumn("film", F.explode("films"))
    scheduled = counts.select("op_date", "source_cinema", "film")
    return candidates.join(scheduled, ["op_date", "source_cinema", "film"], "left_anti").select(
        "op_date", "source_cinema", "cinema", "city", "film_center", "film",
        F.lit(as_of).alias("fetch_date"))


def eligible_cinemas(cinemas: DataFrame, suspended: DataFrame) -> DataFrame:
    """Operating cinemas whose display name is not on the suspended list."""
    return (cinemas.where(F.col("op_status") == 1)
            .join(suspended.select("cinema"), "cinema", "left_anti")
            .select("cinema_code", "cinema", "city", "film_center"))


def _latest_film_counts(screenings: DataFrame, aliases: DataFrame, as_of: dt.date,
                        horizon_days: int) -> DataFrame:
    """Active and open session counts per (op_date, source_cinema, film) of the latest snapshot."""
    rows = active(within_horizon(latest_sessions(screenings, as_of), "fetch_date", horizon_days))
    raw = rows.groupBy("op_date", "source_cinema", "film_raw").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("session_status") == F.lit(STATUS_OPEN)).alias("n_open"))
    titled = with_film(raw, aliases).where(F.col("film").isNotNull())
    return titled.groupBy("op_date", "source_cinema", "film").agg(
        F.sum("n").alias("n"), F.sum("n_open").alias("n_open"))


def _rank_films(counts: DataFrame, cinemas: DataFrame, n: int) -> DataFrame:
    known = counts.join(cinemas.select("source_cinema"), "source_cinema", "left_semi")
    per_film = known.groupBy("op_date", "film").agg(F.sum("n").alias("total_session"))
    order = Window.partitionBy("op_date").orderBy(F.desc("total_session"), F.asc("film"))
    return (per_film.withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= n)
            .select("op_date", "rank", "film", "total_session"))


def top_films_per_day(screenings: DataFrame, cinemas: DataFrame, aliases: DataFrame,
                      as_of: dt.date | None = None, n: int = 3,
                      horizon_days: int = KPI_HORIZON_DAYS) -> DataFrame:
    """The ``n`` films with most active sessions per business day at known cinemas."""
    as_of = as_of or latest_fetch_date(screenings)
    return _rank_films(_latest_film_counts(screenings, aliases, as_of, horizon_days), cinemas, n)


def top_film_gaps(screenings: DataFrame, cinemas: DataFrame, suspended: DataFrame,
                  aliases: DataFrame, as_of: dt.date | None = None, n: int = 3,
                  lead_days: tuple[int, ...] = (1, 2)) -> DataFrame:
    """Eligible cinemas with no open session of a top film on the next days.

    Planned or approved sessions do not close a gap: only open ones do.
    """
    as_of = as_of or latest_fetch_date(screenings)
    days = [as_of + dt.timedelta(days=d) for d in lead_days]
    # one small aggregate feeds both the ranking and the open-session check
    counts = _latest_film_counts(screenings, aliases, as_of, KPI_HORIZON_DAYS).checkpoint()
    top = (_rank_films(counts, cinemas, n).where(F.col("op_date").isin(days))
           .select(F.col("op_date").alias("presale_date"), "film"))
    eligible = (eligible_cinemas(cinemas, suspended)
                .join(cinemas.select("cinema_code", "source_cinema"), "cinema_code")
                .withColumn("presale_date", F.explode(F.array(*[F.lit(d) for d in days]))))
    candidates = eligible.join(top, "presale_date", "inner")
    open_films = counts.where(F.col("n_open") > 0).select(
        F.col("op_date").alias("presale_date"), "source_cinema", "film")
    return candidates.join(open_films, ["presale_date", "source_cinema", "film"], "left_anti").select(
        "presale_date", "cinema_code", "cinema", "city", "film_center", "film")


def gap_slots(screenings: DataFrame, cinemas: DataFrame, suspended: DataFrame, aliases: DataFrame,
              as_of: dt.date | None = None, minutes: int = 150, opening_hour: int = 7,
              closing_hour: int = 23) -> DataFrame:
    """Free hall times of the cinemas in ``top_film_gaps``, long enough for a showing.

    A session holds its hall for ``minutes``. A free stretch reaches from the latest end among the
    sessions before to the next start, between opening and closing on the calendar day. The sweep runs
    hall by hall, so a flagship with many halls is many small groups.
    """
    as_of = as_of or latest_fetch_date(screenings)
    gaps = top_film_gaps(screenings, cinemas, suspended, aliases, as_of)
    missing = gaps.groupBy("presale_date", "cinema_code", "cinema").agg(
        F.array_sort(F.collect_set("film")).alias("films"))
    midnight = F.col("presale_date").cast("timestamp_ntz")
    snapshot = latest_snapshot(screenings, as_of).where(F.col("hall").isNotNull())
    length = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))
    # the snapshot's halls and sessions are each read once for at most a few days
    halls = (missing.join(cinemas.select("cinema_code", "source_cinema"), "cinema_code")
             .join(snapshot.select("source_cinema", "hall").distinct(), "source_cinema")
             .withColumn("opening", midnight + F.make_dt_interval(F.lit(0), F.lit(opening_hour)))
             .withColumn("closing", midnight + F.make_dt_interval(F.lit(0), F.lit(closing_hour)))).checkpoint()
    held = active(snapshot).select("source_cinema", "hall", F.col("show_ts").alias("start"),
                                   (F.col("show_ts") + length).alias("stop")).distinct()
    sessions = halls.join(held, ["source_cinema", "hall"]).where("stop > opening and start < closing")
    ends = halls.withColumn("start", F.col("closing")).withColumn("stop", F.col("closing"))
    before = Window.partitionBy("presale_date", "cinema_code", "hall").orderBy("start") \
        .rowsBetween(Window.unboundedPreceding, -1)
    swept = sessions.unionByName(ends).withColumn(
        "free_from", F.greatest("opening", F.max("stop").over(before))).withColumnRenamed("start", "free_until")
    free = F.col("free_until") - F.col("free_from")
    free_minutes = F.extract(F.lit("HOUR"), free) * 60 + F.extract(F.lit("MINUTE"), free)
    return swept.where(free >= length).select(
        "presale_date", "cinema_code", "cinema", "hall", "free_from", "free_until",
        F.floor(free_minutes / minutes).cast("int").alias("showings"), "films")
