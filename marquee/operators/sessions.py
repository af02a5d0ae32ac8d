"""Picking the snapshot rows each report is built from.

Every snapshot restates all screenings it knows for its day and up to three
weeks ahead, so snapshots must never be summed together. Two selections exist:

- the *latest* snapshot: the newest snapshot of the greatest fetch date, used by
  the status, tag-audit and gap jobs that always describe "now";
- the *governing* snapshot of a business day b: the newest snapshot of F, the
  greatest fetch date not after b, provided b lies within F's 21-day horizon.

Both are decided on a catalog holding one row per fetch date, which is
broadcast to filter the screenings where they are scanned: no shuffle of the
large table is needed to pick the rows. Exact repeated rows (a snapshot landed
twice, or a line repeated inside one) are removed after filtering; only rows
that may have a copy are shuffled for it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from marquee.constants import (ACTIVE_STATUSES, BUSINESS_DAY_CUTOFF_HOURS, KPI_HORIZON_DAYS,
                               STATUS_OPEN)
from marquee.functions import business_date, calendar_date, hour_minute, time_of_day
from marquee.schemas import SCREENING_COLUMNS


REPEAT_BITS = 1 << 25


def split_repeats(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those that have no exact copy for certain, and all others.

    Only a hash of each row is shuffled to find the copies. Hashes seen more than once are marked in a
    bit field of fixed size, which is broadcast, so its size does not depend on the number of copies. A
    few rows without a copy share a bit with others and are in the second part too.
    """
    code = F.xxhash64(*rows.columns)
    word, bit = F.pmod(F.shiftright(code, 6), F.lit(REPEAT_BITS // 64)), F.expr("shiftleft(1L, cast(_code & 63 as int))")
    repeated = rows.select(code.alias("_code")).groupBy("_code").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    # at most REPEAT_BITS / 64 rows
    marks = F.broadcast(repeated.groupBy(F.pmod(F.shiftright("_code", 6), F.lit(REPEAT_BITS // 64)).alias("_word"))
                        .agg(F.bit_or(bit).alias("_marks")))
    marked = rows.withColumn("_code", code).withColumn("_word", word).join(marks, "_word", "left") \
        .withColumn("_marked", F.coalesce(F.col("_marks").bitwiseAND(bit) != 0, F.lit(False)))
    return tuple(marked.where(part).select(*rows.columns) for part in (~F.col("_marked"), F.col("_marked")))


def without_repeats(rows: DataFrame) -> DataFrame:
    """``rows`` with exact copies once."""
    single, others = split_repeats(rows)
    return single.unionByName(others.dropDuplicates())


def snapshot_catalog(screenings: DataFrame) -> DataFrame:
    """One row per fetch date: its newest ``snapshot_ts`` and the next fetch date.

    The result has one row per distinct fetch date, so it stays a few thousand
    rows even over decades of history; the ordered window over it runs in a
    single task by design.
    """
    per_day = screenings.groupBy("fetch_date").agg(F.max("snapshot_ts").alias("snapshot_ts"))
    by_day = Window.orderBy("fetch_date")
    return per_day.withColumn("next_fetch_date", F.lead("fetch_date").over(by_day))


def latest_catalog_row(catalog: DataFrame) -> DataFrame:
    """The catalog row of the greatest fetch date."""
    return catalog.where(F.col("next_fetch_date").isNull()).drop("next_fetch_date")


def _keep_snapshots(screenings: DataFrame, snapshots: DataFrame) -> DataFrame:
    # ``snapshots`` holds at most one row per fetch date (see snapshot_catalog).
    return screenings.join(F.broadcast(snapshots.select("fetch_date", "snapshot_ts")),
                           ["fetch_date", "snapshot_ts"], "left_semi")


def newest_snapshots(screenings: DataFrame) -> DataFrame:
    """Each fetch date's newest snapshot, exact repeats once, columns unchanged."""
    kept = _keep_snapshots(screenings, snapshot_catalog(screenings))
    return without_repeats(kept.select(*SCREENING_COLUMNS))


def latest_fetch_date(screenings: DataFrame):
    """The greatest fetch date (one scalar; reads the ``fetch_date`` column only)."""
    return screenings.agg(F.max("fetch_date")).first()[0]


def latest_snapshot(screenings: DataFrame, as_of=None, repeats: bool = True) -> DataFrame:
    """Rows of the newest snapshot of fetch date ``as_of``, exact repeats once.

    ``as_of`` defaults to the greatest fetch date, resolved first as one scalar,
    so the day predicate is a literal that reaches the Parquet scan and skips
    every row group (or partition) of other days. The day's newest snapshot
    time is a one-row aggregate of the same pruned scan, broadcast as a filter.
    Without ``repeats``, the screenings are known to hold no exact copies.
    """
    if as_of is None:
        as_of = latest_fetch_date(screenings)
    day = screenings.where(F.col("fetch_date") == F.lit(as_of))
    newest = day.agg(F.max("snapshot_ts").alias("snapshot_ts"))
    rows = day.join(F.broadcast(newest), "snapshot_ts", "left_semi").select(*SCREENING_COLUMNS)
    return without_repeats(rows) if repeats else rows


def snapshot_rows(screenings: DataFrame, fetch_date, snapshot_ts) -> DataFrame:
    """Rows of one snapshot (fetch date and snapshot time), exact repeats once."""
    rows = screenings.where((F.col("fetch_date") == F.lit(fetch_date))
                            & (F.col("snapshot_ts") == F.lit(snapshot_ts)))
    return without_repeats(rows.select(*SCREENING_COLUMNS))


def with_business_date(df: DataFrame, ts: str = "show_ts", name: str = "op_date") -> DataFrame:
    return df.withColumn(name, business_date(ts))


def active(df: DataFrame, statuses: tuple[str, ...] = ACTIVE_STATUSES) -> DataFrame:
    """Rows whose status is exactly one of ``statuses``; null and others drop."""
    return df.where(F.col("session_status").isin(list(statuses)))


def open_only(df: DataFrame) -> DataFrame:
    return active(df, (STATUS_OPEN,))


def within_horizon(df: DataFrame, start: str = "fetch_date", days: int = KPI_HORIZON_DAYS,
                   day: str = "op_date") -> DataFrame:
    """Rows whose business day lies in [start, start + days]."""
    return df.where(F.col(day).between(F.col(start), F.date_add(F.col(start), days)))


def on_business_days(df: DataFrame, first_day, last_day) -> DataFrame:
    """Rows whose business day is in [first_day, last_day], as a range on ``show_ts``.

    The half-open range [first_day 06:00, last_day + 1 06:00) compares the raw
    column with literals, so it reaches the Parquet scan as a pushed filter.
    """
    def opening(day: dt.date):
        start = dt.datetime.combine(day, dt.time(BUSINESS_DAY_CUTOFF_HOURS))
        return F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz")

    return df.where((F.col("show_ts") >= opening(first_day))
                    & (F.col("show_ts") < opening(last_day + dt.timedelta(days=1))))


def fetched_for(screenings: DataFrame, days: tuple[dt.date, dt.date], lead: int) -> DataFrame:
    """Rows of the fetch dates that can see business days ``days`` (first and last, inclusive)
    when a fetch date sees ``lead`` days ahead. Both bounds reach the scan."""
    return screenings.where(F.col("fetch_date").between(
        F.lit(days[0] - dt.timedelta(days=lead)), F.lit(days[1])))


def governing_sessions(screenings: DataFrame, statuses: tuple[str, ...] = ACTIVE_STATUSES,
                       horizon_days: int = KPI_HORIZON_DAYS,
                       days: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Sessions of each business day from the snapshot that governs that day.

    Returns the 13 screening columns plus ``op_date``; ``fetch_date`` is the
    governing fetch date F of the row's business day. With ``days`` (first and
    last, inclusive) only those business days are returned, and only the fetch
    dates that can govern them are read.
    """
    if days is not None:
        screenings = fetched_for(screenings, days, horizon_days)
    catalog = snapshot_catalog(screenings)
    if days is not None:
        screenings = on_business_days(screenings, *days)
    rows = (with_business_date(screenings)
            # one row per fetch date: bounded by the number of snapshot days
            .join(F.broadcast(catalog), ["fetch_date", "snapshot_ts"], "inner"))
    governed = (F.col("op_date") >= F.col("fetch_date")) & (
        F.col("op_date") <= F.date_add(F.col("fetch_date"), horizon_days)) & (
        F.col("next_fetch_date").isNull() | (F.col("op_date") < F.col("next_fetch_date")))
    return without_repeats(active(rows.where(governed), statuses).select(*SCREENING_COLUMNS, "op_date"))


def latest_sessions(screenings: DataFrame, as_of=None, repeats: bool = True) -> DataFrame:
    """The latest snapshot with its business day as ``op_date``; see ``latest_snapshot``."""
    return with_business_date(latest_snapshot(screenings, as_of, repeats))


def horizon_filter(screenings: DataFrame, days: int = KPI_HORIZON_DAYS) -> DataFrame:
    """Latest snapshot rows whose business day is in [L, L + days], columns unchanged."""
    rows = latest_sessions(screenings)
    return within_horizon(rows, "fetch_date", days).select(*SCREENING_COLUMNS)


def enrich_area(df: DataFrame, cinemas: DataFrame, operating_only: bool = False,
                how: str = "left") -> DataFrame:
    """Add ``cinema``, ``city`` and ``film_center`` by exact feed cinema name.

    ``source_cinema`` is unique in the dimension, so a left join keeps the row
    count. The planner broadcasts the dimension while it is under the broadcast
    threshold and falls back to a shuffle join beyond it.
    """
    dim = cinemas
    if operating_only:
        dim = dim.where(F.col("op_status") == 1)
    dim = dim.select("source_cinema", "cinema", "city", "film_center")
    return df.join(dim, "source_cinema", how)


def area_enrichment(screenings: DataFrame, cinemas: DataFrame) -> DataFrame:
    """Latest snapshot rows with the cinema's display name, city and centre."""
    return enrich_area(latest_snapshot(screenings), cinemas).select(
        *SCREENING_COLUMNS, "cinema", "city", "film_center")


def business_dates(screenings: DataFrame) -> DataFrame:
    """Distinct show times with their business day."""
    return screenings.select("show_ts").distinct().withColumn("op_date", business_date("show_ts"))


def split_show_time(screenings: DataFrame) -> DataFrame:
    """Distinct show times split into calendar date, ``HH:mm:ss`` and ``HH:mm``."""
    ts = F.col("show_ts")
    return screenings.select("show_ts").distinct().select(
        "show_ts", calendar_date(ts).alias("show_date"), time_of_day(ts).alias("show_time"),
        hour_minute(ts).alias("show_hhmm"))


def stack(frames: list[DataFrame]) -> DataFrame:
    """Union-all aligned by column name; every row is kept."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out
