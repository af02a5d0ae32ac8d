"""Compliance checks: watch-list time bands and the format-tag audit.

Watch-list films must be scheduled inside the 07:00-23:00 band. In-band
sessions are counted per calendar day and cinema; out-of-band ones are listed
one by one. The tag audit lists open sessions whose format and language tags
do not add up to exactly two recognised tags.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from marquee.constants import EXPECTED_TAG_COUNT, STATUS_OPEN
from marquee.functions import (business_date, calendar_date, expected_format, first_bracket,
                               in_time_band, known_tag_count, r2, safe_div, time_of_day)
from marquee.operators.coverage import STATUS_COUNTS
from marquee.operators.sessions import latest_snapshot
from marquee.operators.titles import with_film


def time_band_flags(screenings: DataFrame) -> DataFrame:
    """Every screening row with ``in_band``: time of day in [07:00:00, 23:00:00)."""
    return screenings.withColumn("in_band", in_time_band("show_ts"))


def watchlist_rows(sessions: DataFrame, watchlist: DataFrame, aliases: DataFrame) -> DataFrame:
    """Governing sessions whose cleaned, aliased title is on the watch-list.

    A semi join, so a repeated watch-list entry never repeats a session.
    """
    titled = with_film(sessions, aliases)
    return titled.join(watchlist.select("film"), "film", "left_semi")


def watchlist_sessions(sessions: DataFrame, watchlist: DataFrame, aliases: DataFrame) -> DataFrame:
    return watchlist_rows(sessions, watchlist, aliases).select(
        "source_cinema", "hall", "film", "show_ts", "session_status", "op_date", "fetch_date")


def _area(cinemas: DataFrame) -> DataFrame:
    return cinemas.select("source_cinema", "cinema", "city", "film_center")


def watchlist_counts(sessions: DataFrame, watchlist: DataFrame, aliases: DataFrame,
                     cinemas: DataFrame) -> DataFrame:
    """In-band watch-list sessions counted per calendar day and feed cinema."""
    rows = watchlist_rows(sessions, watchlist, aliases).where(in_time_band("show_ts"))
    counts = rows.groupBy(calendar_date("show_ts").alias("op_date"), "source_cinema").agg(
        *[F.count_if(F.col("session_status") == F.lit(s)).alias(c)
          for c, s in STATUS_COUNTS.items()],
        F.max("fetch_date").alias("fetch_date"))
    return counts.join(_area(cinemas), "source_cinema", "left").select(
        "op_date", "source_cinema", "cinema", "city", "film_center", *list(STATUS_COUNTS),
        (F.col("status_open") + F.col("status_plan") + F.col("status_approve")).alias("status_total"),
        "fetch_date")


def watchlist_exceptions(sessions: DataFrame, watchlist: DataFrame, aliases: DataFrame,
                         cinemas: DataFrame, keep_business_day: bool = False) -> DataFrame:
    """Out-of-band watch-list sessions, one row each, on every day.

    ``op_date`` is the calendar day shown; with ``keep_business_day`` the
    session's business day is added as ``business_day`` for partitioning.
    """
    rows = watchlist_rows(sessions, watchlist, aliases).where(~in_time_band("show_ts"))
    extra = [F.col("op_date").alias("business_day")] if keep_business_day else []
    return rows.join(_area(cinemas), "source_cinema", "left").select(
        "cinema", "city", "film_center", "hall", "film",
        time_of_day("show_ts").alias("session_time"), "bo", "people", "session_status", "seats",
        F.col("source_occupancy").alias("occupancy"),
        calendar_date("show_ts").alias("op_date"), "fetch_date", *extra)


def watchlist_range(counts: DataFrame, start: dt.date, end: dt.date, city: str) -> DataFrame:
    """Watch-list counts summed per cinema over an inclusive date range for one city."""
    rows = counts.where(F.col("op_date").between(F.lit(start), F.lit(end))
                        & (F.col("city") == F.lit(city)))
    return rows.groupBy("source_cinema", "cinema", "city", "film_center").agg(
        *[F.sum(c).alias(c) for c in [*STATUS_COUNTS, "status_total"]])


def expected_formats(screenings: DataFrame) -> DataFrame:
    """Distinct raw titles with their first full-width bracket and promised format."""
    titles = screenings.select("film_raw").where(F.col("film_raw").isNotNull()).distinct()
    return titles.select("film_raw", first_bracket("film_raw").alias("bracket"),
                         expected_format("film_raw").alias("expected_format"))


def tag_counts(screenings: DataFrame) -> DataFrame:
    """Distinct (title, tag list) pairs with their recognised tag count."""
    pairs = screenings.select("film_raw", "film_feature").distinct()
    with_format = pairs.withColumn("expected_format", expected_format("film_raw"))
    counted = with_format.withColumn(
        "known_tags", known_tag_count("film_feature", "expected_format"))
    return counted.withColumn("passes", F.col("known_tags") == F.lit(EXPECTED_TAG_COUNT))


def tag_audit(screenings: DataFrame, cinemas: DataFrame, as_of: dt.date | None = None,
              repeats: bool = True) -> DataFrame:
    """Open sessions of the latest snapshot whose recognised tag count is not two.

    Without ``repeats``, the screenings are known to hold no exact copies.
    """
    rows = latest_snapshot(screenings, as_of, repeats).where(F.col("session_status") == F.lit(STATUS_OPEN))
    flagged = rows.where(
        known_tag_count("film_feature", expected_format("film_raw")) != F.lit(EXPECTED_TAG_COUNT))
    area = cinemas.where(F.col("op_status") == 1).select(
        "source_cinema", "cinema", "city", "film_center")
    people = F.coalesce("people", F.lit(0))
    return flagged.join(area, "source_cinema", "left").select(
        "cinema", "city", "film_center", F.col("hall").alias("cinema_hall"),
        F.col("film_raw").alias("film"), time_of_day("show_ts").alias("session_time"),
        "people", "bo", "session_status", "seats",
        r2(safe_div(people, F.coalesce("seats", F.lit(0))) * F.lit(100.0)).alias("occupancy"),
        "film_feature", business_date("show_ts").alias("op_date"), "fetch_date")


def audit_report(audit: DataFrame, op_date: dt.date, city: str) -> DataFrame:
    """One day and city of the tag audit."""
    return audit.where((F.col("op_date") == F.lit(op_date)) & (F.col("city") == F.lit(city)))
