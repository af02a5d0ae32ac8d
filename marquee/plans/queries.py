"""The report queries, each over the whole input tables under ``root``.

Parameters default to the values the report pages ask for most and can be
passed explicitly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from marquee.operators import (breaks, coherence, competitors, compliance, coverage, forecast, kpis,
                               planning, presale, reach, reports, sessions, tag_sets, titles)
from marquee.plans import jobs, replication
from marquee.schemas import SCREENING_COLUMNS
from marquee.session import new_work_dir
from marquee.sources import sinks
from marquee.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# First and last business day of a lookup, inclusive; None for the whole history.
Days = tuple[dt.date, dt.date] | None


def _governing(spark: SparkSession, root: str, days: Days = None) -> DataFrame:
    return sessions.governing_sessions(_t(spark, root, "screenings"), days=days)


# --- KPI family -------------------------------------------------------------

def film_kpis_level(spark: SparkSession, root: str, level: str, days: Days = None) -> DataFrame:
    return kpis.film_kpis(_governing(spark, root, days), _t(spark, root, "cinemas"),
                          _t(spark, root, "title_aliases"), level)


def film_kpis_chain(spark: SparkSession, root: str) -> DataFrame:
    """Per business day and film, chain-wide totals, shares and ratios."""
    return film_kpis_level(spark, root, "chain")


def film_kpis_center(spark: SparkSession, root: str) -> DataFrame:
    """Per business day, scheduling centre and film, KPIs as shares of the centre."""
    return film_kpis_level(spark, root, "center")


def film_kpis_city(spark: SparkSession, root: str, days: Days = None) -> DataFrame:
    """Per business day, city and film, KPIs as shares of the city."""
    return film_kpis_level(spark, root, "city", days)


def film_kpis_cinema(spark: SparkSession, root: str) -> DataFrame:
    """Per business day, cinema and film, KPIs as shares of the cinema."""
    return film_kpis_level(spark, root, "cinema")


def film_kpis_all_levels(spark: SparkSession, root: str) -> DataFrame:
    """All four KPI levels from one pass over the governing sessions."""
    return kpis.film_kpis_all_levels(_governing(spark, root), _t(spark, root, "cinemas"),
                                     _t(spark, root, "title_aliases"))


def film_kpis_week(spark: SparkSession, root: str) -> DataFrame:
    """KPIs per ISO week, level, area and film, with shares of the whole week."""
    return kpis.week_kpis(_governing(spark, root), _t(spark, root, "cinemas"),
                          _t(spark, root, "title_aliases"))


def base_measures(spark: SparkSession, root: str) -> DataFrame:
    """Counts and sums per business day, feed cinema and film."""
    return kpis.base_measures(_governing(spark, root), _t(spark, root, "title_aliases"))


def unit_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Occupancy, admissions per session and average price per day, cinema and film."""
    return kpis.unit_metrics(base_measures(spark, root))


def efficiency_indexes(spark: SparkSession, root: str) -> DataFrame:
    """Supply-demand ratio, seat efficiency and seat yield of the chain rows."""
    return kpis.efficiency_indexes(film_kpis_chain(spark, root))


def session_detail(spark: SparkSession, root: str, days: Days = None) -> DataFrame:
    """One row per governing active session with area, average price and occupancy."""
    return kpis.session_detail(_governing(spark, root, days), _t(spark, root, "cinemas"),
                               _t(spark, root, "title_aliases"))


# --- snapshot selection and row-level transforms ------------------------------

def latest_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Each fetch date's newest snapshot, exact repeats once."""
    return sessions.newest_snapshots(_t(spark, root, "screenings"))


def active_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Screening rows with an active status, repeats kept."""
    return sessions.active(_t(spark, root, "screenings"))


def horizon_filter(spark: SparkSession, root: str) -> DataFrame:
    """Latest snapshot rows from its business day up to 21 days ahead."""
    return sessions.horizon_filter(_t(spark, root, "screenings"))


def area_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Latest snapshot rows with cinema display name, city and centre."""
    return sessions.area_enrichment(_t(spark, root, "screenings"), _t(spark, root, "cinemas"))


def business_dates(spark: SparkSession, root: str) -> DataFrame:
    """Distinct show times with their business day."""
    return sessions.business_dates(_t(spark, root, "screenings"))


def split_show_time(spark: SparkSession, root: str) -> DataFrame:
    """Distinct show times with calendar date, HH:mm:ss and HH:mm."""
    return sessions.split_show_time(_t(spark, root, "screenings"))


def clean_titles(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw titles with their cleaned title."""
    return titles.clean_titles(_t(spark, root, "screenings"))


def apply_aliases(spark: SparkSession, root: str) -> DataFrame:
    """Distinct cleaned titles with the title reports use."""
    return titles.apply_aliases(_t(spark, root, "screenings"), _t(spark, root, "title_aliases"))


def alias_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Titles that look like spelling variants of another, proposed for the alias table."""
    return titles.alias_candidates(_t(spark, root, "screenings"))


# --- coverage ------------------------------------------------------------------

def status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Open, planned and approved counts per business day, cinema and film, next 16 days."""
    return coverage.status_counts(_t(spark, root, "screenings"), _t(spark, root, "cinemas"),
                                  _t(spark, root, "title_aliases"))


def unscheduled_films(spark: SparkSession, root: str) -> DataFrame:
    """Operating cinemas paired with films showing elsewhere that day but not there."""
    return coverage.unscheduled_films(_t(spark, root, "screenings"), _t(spark, root, "cinemas"),
                                      _t(spark, root, "title_aliases"))


def eligible_cinemas(spark: SparkSession, root: str) -> DataFrame:
    """Operating cinemas not on the suspended list."""
    return coverage.eligible_cinemas(_t(spark, root, "cinemas"),
                                     _t(spark, root, "suspended_cinemas"))


def top_films_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Three films with most scheduled sessions per business day in the latest snapshot."""
    return coverage.top_films_per_day(_t(spark, root, "screenings"), _t(spark, root, "cinemas"),
                                      _t(spark, root, "title_aliases"))


def top_film_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Eligible cinemas missing an open session of a top film tomorrow or the day after."""
    return coverage.top_film_gaps(_t(spark, root, "screenings"), _t(spark, root, "cinemas"),
                                  _t(spark, root, "suspended_cinemas"),
                                  _t(spark, root, "title_aliases"))


def gap_slots(spark: SparkSession, root: str) -> DataFrame:
    """Hall times still free for a top film at the cinemas that miss it."""
    return coverage.gap_slots(_t(spark, root, "screenings"), _t(spark, root, "cinemas"),
                              _t(spark, root, "suspended_cinemas"), _t(spark, root, "title_aliases"))


# --- compliance ------------------------------------------------------------------

def _watch_args(spark: SparkSession, root: str, days: Days = None):
    return (_governing(spark, root, days), _t(spark, root, "watchlist"),
            _t(spark, root, "title_aliases"))


def watchlist_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Governing active sessions whose title is on the watch-list."""
    return compliance.watchlist_sessions(*_watch_args(spark, root))


def time_band_flags(spark: SparkSession, root: str) -> DataFrame:
    """Every screening row flagged inside or outside the 07:00-23:00 band."""
    return compliance.time_band_flags(_t(spark, root, "screenings"))


def watchlist_counts(spark: SparkSession, root: str, days: Days = None) -> DataFrame:
    """In-band watch-list session counts per calendar day and cinema."""
    return compliance.watchlist_counts(*_watch_args(spark, root, days), _t(spark, root, "cinemas"))


def watchlist_exceptions(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-band watch-list sessions, one row each."""
    return compliance.watchlist_exceptions(*_watch_args(spark, root), _t(spark, root, "cinemas"))


def watchlist_range(spark: SparkSession, root: str, start: dt.date = dt.date(2025, 3, 17),
                    end: dt.date = dt.date(2025, 3, 23), city: str = "雾港市") -> DataFrame:
    """Watch-list counts summed per cinema over a date range for one city."""
    # Sessions after midnight belong to the business day before their calendar day.
    counts = watchlist_counts(spark, root, (start - dt.timedelta(days=1), end))
    return compliance.watchlist_range(counts, start, end, city)


def expected_format(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw titles with the screen format their bracket promises."""
    return compliance.expected_formats(_t(spark, root, "screenings"))


def tag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Recognised tag counts of each distinct title and tag list."""
    return compliance.tag_counts(_t(spark, root, "screenings"))


def tag_audit(spark: SparkSession, root: str) -> DataFrame:
    """Open sessions of the latest snapshot whose tags are wrong."""
    return compliance.tag_audit(_t(spark, root, "screenings"), _t(spark, root, "cinemas"))


def audit_report(spark: SparkSession, root: str, op_date: dt.date = dt.date(2025, 3, 31),
                 city: str = "雾港市") -> DataFrame:
    """One day and city of the tag audit."""
    return compliance.audit_report(tag_audit(spark, root), op_date, city)


# --- presale -----------------------------------------------------------------------

def presale_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Seven snapshot days from the latest, each with itself and the next two show days."""
    return presale.presale_calendar(_t(spark, root, "screenings"))


def presale_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Open sessions of each day's newest snapshot showing that day or the next two."""
    return presale.presale_sessions(_t(spark, root, "screenings"))


def presale_kpis_level(spark: SparkSession, root: str, level: str,
                       days: Days = None) -> DataFrame:
    return presale.presale_kpis(_t(spark, root, "screenings"), _t(spark, root, "cinemas"),
                                _t(spark, root, "title_aliases"), level, days)


def presale_kpis_chain(spark: SparkSession, root: str) -> DataFrame:
    """Advance-sales KPIs per snapshot day, show day and film."""
    return presale_kpis_level(spark, root, "chain")


def presale_kpis_center(spark: SparkSession, root: str) -> DataFrame:
    """Advance-sales KPIs per snapshot day, show day, centre and film."""
    return presale_kpis_level(spark, root, "center")


def presale_kpis_city(spark: SparkSession, root: str, days: Days = None) -> DataFrame:
    """Advance-sales KPIs per snapshot day, show day, city and film."""
    return presale_kpis_level(spark, root, "city", days)


def presale_kpis_cinema(spark: SparkSession, root: str) -> DataFrame:
    """Advance-sales KPIs per snapshot day, show day, cinema and film."""
    return presale_kpis_level(spark, root, "cinema")


def presale_trend(spark: SparkSession, root: str, metric: str = "bo_percent",
                  presale_date: dt.date = dt.date(2025, 3, 30), city: str = "雾港市") -> DataFrame:
    """Dense film by snapshot-day series of one presale metric, gaps as zero."""
    shown = presale_kpis_city(spark, root, (presale_date, presale_date))
    return presale.presale_trend(shown, metric, presale_date, city)


def presale_trend_wide(spark: SparkSession, root: str, metric: str = "bo_percent",
                       presale_date: dt.date = dt.date(2025, 3, 30),
                       city: str = "雾港市") -> DataFrame:
    """The presale trend as one row per film with values in snapshot-day order."""
    return presale.presale_trend_wide(presale_trend(spark, root, metric, presale_date, city))


def trend_cell_first_value(spark: SparkSession, root: str) -> DataFrame:
    """Per presale trend cell, the value of its first stored row."""
    return presale.trend_cell_first_value(_t(spark, root, "screenings"),
                                          _t(spark, root, "cinemas"),
                                          _t(spark, root, "title_aliases"))


# --- competitor prices ---------------------------------------------------------------

def dedupe_rows(spark: SparkSession, root: str) -> DataFrame:
    """The competitor list without exact duplicate rows."""
    return competitors.dedupe(_t(spark, root, "competitors"))


def price_feed_flatten(spark: SparkSession, root: str) -> DataFrame:
    """The latest price pull flattened to one row per listed screening."""
    return competitors.price_feed_flatten(_t(spark, root, "price_pages"))


def merged_site_expansion(spark: SparkSession, root: str) -> DataFrame:
    """Competitor rows with merged-site codes replaced by their real cinemas."""
    return competitors.merged_site_expansion(_t(spark, root, "competitors"),
                                             _t(spark, root, "merged_sites"))


def comparison_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Each operating cinema with itself and its competitors."""
    return competitors.comparison_pairs(_t(spark, root, "cinemas"),
                                        _t(spark, root, "competitors"),
                                        _t(spark, root, "merged_sites"))


def competitor_prices(spark: SparkSession, root: str) -> DataFrame:
    """Own and competitor ticket prices of the latest pull, one row per screening."""
    pages = _t(spark, root, "price_pages")
    pull = competitors.latest_pull_date(pages)
    return competitors.competitor_prices(comparison_pairs(spark, root),
                                         competitors.price_feed_flatten(pages, pull), pull)


def price_search(spark: SparkSession, root: str, cinema_code: str = "70000000",
                 show_date: dt.date = dt.date(2025, 4, 2), begin_time: str | None = "18:00:00",
                 end_time: str | None = "22:00:00", movie_name: str | None = None,
                 relation: str | None = None) -> DataFrame:
    """One cinema's and its competitors' prices in a show-time window."""
    return competitors.price_search(competitor_prices(spark, root), cinema_code, show_date,
                                    begin_time, end_time, movie_name, relation)


def priced_titles(spark: SparkSession, root: str, cinema_code: str = "70000000",
                  show_date: dt.date = dt.date(2025, 4, 2)) -> DataFrame:
    """Titles on sale at one cinema or its competitors on one show date."""
    return competitors.priced_titles(competitor_prices(spark, root), cinema_code, show_date)


def _all_pages(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root, "price_history").unionByName(_t(spark, root, "price_pages"))


def price_trend(spark: SparkSession, root: str) -> DataFrame:
    """Own and competitor prices per title and show date across all pulls of the feed."""
    return competitors.price_trend(comparison_pairs(spark, root), _all_pages(spark, root))


def price_position(spark: SparkSession, root: str) -> DataFrame:
    """Each cinema's average price against the cheapest competitor price known at its snapshot."""
    return competitors.price_position(_t(spark, root, "screenings"), _t(spark, root, "cinemas"),
                                      _t(spark, root, "title_aliases"), comparison_pairs(spark, root),
                                      _all_pages(spark, root))


def local_markets(spark: SparkSession, root: str) -> DataFrame:
    """Own and competing cinemas of each city, grouped by whom they compete with."""
    return competitors.local_markets(comparison_pairs(spark, root), _t(spark, root, "cinemas"))


def market_share(spark: SparkSession, root: str) -> DataFrame:
    """Each operating cinema's share of showings, seats and tickets against its competitors."""
    return competitors.market_share(comparison_pairs(spark, root), price_feed_flatten(spark, root))


def competitor_price_gap(spark: SparkSession, root: str) -> DataFrame:
    """Lowest own against lowest competitor price per cinema, show date and title."""
    return competitors.competitor_price_gap(competitor_prices(spark, root))


# --- report lookups ------------------------------------------------------------------

REPORT_DAY = dt.date(2025, 3, 31)
REPORT_CITY = "雾港市"
LISTED_CITIES = ["雾港市", "青岚市", "星桥市"]


def scoped_rows(spark: SparkSession, root: str, username: str = "viewer_city") -> DataFrame:
    """Session detail rows one signed-in user may see."""
    return reports.scope_rows(session_detail(spark, root), _t(spark, root, "user_grants"),
                              username)


def daily_report(spark: SparkSession, root: str, op_date: dt.date = REPORT_DAY,
                 city: str = REPORT_CITY, film: str | None = None) -> DataFrame:
    """One day of the city KPI report for one city, busiest films first."""
    return reports.daily_report(film_kpis_city(spark, root, (op_date, op_date)), op_date, city, film)


def range_report(spark: SparkSession, root: str, start: dt.date = dt.date(2025, 3, 24),
                 end: dt.date = dt.date(2025, 3, 30), city: str = REPORT_CITY) -> DataFrame:
    """City KPI rows over an inclusive date range for one city."""
    return reports.range_report(film_kpis_city(spark, root, (start, end)), start, end, city)


def report_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of rows of the daily report."""
    return reports.report_count(daily_report(spark, root))


def report_page(spark: SparkSession, root: str, page: int = 2, size: int = 30) -> DataFrame:
    """One page of the daily report."""
    return reports.report_page(daily_report(spark, root), page, size)


def report_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total line of the range report."""
    return reports.report_totals(range_report(spark, root))


def sort_report(spark: SparkSession, root: str, op_date: dt.date = REPORT_DAY) -> DataFrame:
    """One day of session detail in display order, numbered."""
    return reports.sort_report(session_detail(spark, root, (op_date, op_date)), op_date)


def order_by_area(spark: SparkSession, root: str) -> DataFrame:
    """City KPI rows of listed cities in list order, numbered."""
    return reports.order_by_area(film_kpis_city(spark, root), LISTED_CITIES)


def listed_areas(spark: SparkSession, root: str) -> DataFrame:
    """City KPI rows of the listed cities only."""
    return reports.listed_areas(film_kpis_city(spark, root), LISTED_CITIES)


def top_films(spark: SparkSession, root: str, op_date: dt.date = REPORT_DAY,
              city: str = REPORT_CITY, k: int = 10) -> DataFrame:
    """The ten titles with most sessions for a day and city."""
    return reports.top_films(film_kpis_city(spark, root, (op_date, op_date)), op_date, city, k)


def child_areas(spark: SparkSession, root: str, center: str = "东南排片中心",
                city: str = REPORT_CITY) -> DataFrame:
    """Cities of a centre and operating cinemas of a city."""
    return reports.child_areas(_t(spark, root, "cinemas"), center, city)


def search_titles(spark: SparkSession, root: str, op_date: dt.date = REPORT_DAY,
                  city: str = REPORT_CITY, keyword: str = "night") -> DataFrame:
    """Titles of a day's city report containing a keyword."""
    return reports.search_titles(film_kpis_city(spark, root, (op_date, op_date)), op_date, city, keyword)


def forecast_report(spark: SparkSession, root: str,
                    predict_date: dt.date = dt.date(2025, 3, 28),
                    fetch_date: dt.date = dt.date(2025, 3, 27),
                    city: str = REPORT_CITY) -> DataFrame:
    """Stored forecasts for one predicted day and city."""
    return reports.forecast_report(_t(spark, root, "forecasts"), predict_date, fetch_date, city)


def record_load(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot day loaded, the time of its newest snapshot."""
    return reports.record_load(_t(spark, root, "screenings"))


def last_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The most recent load."""
    return reports.last_refresh(record_load(spark, root))


def stack_snapshots(spark: SparkSession, root: str,
                    days: tuple[dt.date, ...] = (dt.date(2025, 3, 20), dt.date(2025, 3, 21),
                                                 dt.date(2025, 3, 22))) -> DataFrame:
    """Several days' snapshot reads combined by column name, every row kept."""
    screenings = _t(spark, root, "screenings")
    reads = [screenings.where(F.col("fetch_date") == F.lit(d)) for d in days]
    # each read is re-ordered differently to show the union binds by name
    reads = [r.select(*reversed(r.columns)) if i % 2 else r for i, r in enumerate(reads)]
    return sessions.stack(reads).select(*SCREENING_COLUMNS)


# --- refresh jobs and table sinks ------------------------------------------------------

def _store(spark: SparkSession, purpose: str) -> jobs.Store:
    return jobs.Store(spark, new_work_dir(spark, purpose))


def close_day(spark: SparkSession, root: str) -> DataFrame:
    """Restate yesterday's business day from yesterday's last snapshot."""
    out = jobs.close_day(_t(spark, root, "screenings"), _t(spark, root, "cinemas"),
                         _t(spark, root, "title_aliases"), _t(spark, root, "watchlist"),
                         _store(spark, "close-day"))
    return out if out is not None else spark.createDataFrame([], jobs.ALL_LEVELS)


def presale_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Store today's advance-sales KPIs for today and the next two show days."""
    return jobs.presale_refresh(_t(spark, root, "screenings"), _t(spark, root, "cinemas"),
                                _t(spark, root, "title_aliases"), _store(spark, "presale"))


def watchlist_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Store today's watch-list counts and exceptions."""
    return jobs.watchlist_refresh(_t(spark, root, "screenings"), _t(spark, root, "cinemas"),
                                  _t(spark, root, "title_aliases"), _t(spark, root, "watchlist"),
                                  _store(spark, "watchlist"))


def status_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Reload status counts and unscheduled pairs."""
    return jobs.status_refresh(_t(spark, root, "screenings"), _t(spark, root, "cinemas"),
                               _t(spark, root, "title_aliases"), _store(spark, "status"))


def tag_audit_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Reload the tag audit table."""
    return jobs.tag_audit_refresh(_t(spark, root, "screenings"), _t(spark, root, "cinemas"),
                                  _store(spark, "tag-audit"))


def competitor_price_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Reload own and competitor prices from the latest valid feed pull."""
    return jobs.competitor_price_refresh(_t(spark, root, "price_pages"), _t(spark, root, "cinemas"),
                                         _t(spark, root, "competitors"),
                                         _t(spark, root, "merged_sites"), _store(spark, "prices"))


def top_film_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Export the daily top-film gap report and return its rows."""
    export = new_work_dir(spark, "gap-report") + "/report"
    return jobs.top_film_gap_report(_t(spark, root, "screenings"), _t(spark, root, "cinemas"),
                                    _t(spark, root, "suspended_cinemas"),
                                    _t(spark, root, "title_aliases"), export)


def report_replication(spark: SparkSession, root: str) -> DataFrame:
    """Load today's KPI and presale slices, then copy the cinema slices to a second store."""
    screenings = _t(spark, root, "screenings")
    as_of = sessions.latest_fetch_date(screenings)
    primary = _store(spark, "primary")
    args = (screenings, _t(spark, root, "cinemas"), _t(spark, root, "title_aliases"))
    snapshot = jobs.pinned_snapshot(screenings, as_of)
    jobs.intraday_kpi_refresh(*args, primary, as_of, snapshot)
    jobs.presale_refresh(*args, primary, as_of, snapshot)
    return jobs.report_replication(primary, _store(spark, "replica"), as_of)


def closed_day_replication(spark: SparkSession, root: str) -> DataFrame:
    """Copy yesterday's KPIs to a second store while the day runs, and again once it is closed."""
    screenings = _t(spark, root, "screenings")
    args = (_t(spark, root, "cinemas"), _t(spark, root, "title_aliases"))
    as_of = sessions.latest_fetch_date(screenings)
    day = as_of - dt.timedelta(days=1)
    primary, replica = _store(spark, "primary"), _store(spark, "replica")
    first = screenings.where(F.col("fetch_date") == F.lit(day)).agg(F.min("snapshot_ts")).first()[0]
    if first is not None:
        early = sessions.with_business_date(sessions.snapshot_rows(screenings, day, first)).checkpoint()
        for snapshot in (early, jobs.pinned_snapshot(screenings, day)):
            jobs.intraday_kpi_refresh(screenings, *args, primary, day, snapshot)
            copied = jobs.closed_day_replication(primary, replica, as_of)
        return copied
    return film_kpis_cinema(spark, root).limit(0)


def kpi_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """What each snapshot changed in the cinema KPIs, as sent to a second store."""
    return replication.send_changes(_t(spark, root, "screenings"), _t(spark, root, "cinemas"),
                                    _t(spark, root, "title_aliases"), _store(spark, "changes"))


def append_table(spark: SparkSession, root: str,
                 days: tuple[dt.date, ...] = (dt.date(2025, 3, 30), dt.date(2025, 3, 31))) -> DataFrame:
    """Append two days of city KPIs to an empty table, one slice after the other."""
    cols = ["city", "film", "session", "bo", "op_date", "fetch_date"]
    city = film_kpis_city(spark, root, (min(days), max(days))).select(*cols)
    target = _store(spark, "append").path("film_city")
    for day in days:
        sinks.append_table(city.where(F.col("op_date") == F.lit(day)), target, ["op_date"])
    return sinks.read_stored(spark, target).select(*cols)


def replace_slice(spark: SparkSession, root: str) -> DataFrame:
    """Store one fetch date's cinema KPIs from its oldest snapshot, then replace them from its newest."""
    screenings = _t(spark, root, "screenings")
    per_day = screenings.groupBy("fetch_date").agg(
        F.count_distinct("snapshot_ts").alias("n"), F.min("snapshot_ts").alias("oldest"),
        F.max("snapshot_ts").alias("newest"))
    day = per_day.where(F.col("n") >= 2).orderBy(F.desc("fetch_date")).first()
    cols = ["op_date", "source_cinema", "film", "session", "bo", "fetch_date"]
    target = _store(spark, "slice").path("film_cinema")
    if day is None:
        return spark.createDataFrame([], "op_date date, source_cinema string, film string, "
                                         "session bigint, bo decimal(18,2), fetch_date date")
    horizon_end = day["fetch_date"] + dt.timedelta(days=21)

    def cinema_kpis(snapshot_ts):
        rows = sessions.with_business_date(
            sessions.snapshot_rows(screenings, day["fetch_date"], snapshot_ts))
        rows = sessions.active(rows.where(
            F.col("op_date").between(F.lit(day["fetch_date"]), F.lit(horizon_end))))
        out = kpis.film_kpis(rows, _t(spark, root, "cinemas"), _t(spark, root, "title_aliases"),
                             "cinema")
        return out.select(*cols)

    static = {"fetch_date": day["fetch_date"]}
    sinks.replace_partitions(cinema_kpis(day["oldest"]), target, ["fetch_date", "op_date"], static)
    newest = cinema_kpis(day["newest"])
    for _ in range(2):  # a replayed replacement leaves the same table
        sinks.replace_partitions(newest, target, ["fetch_date", "op_date"], static)
    return sinks.read_stored(spark, target).select(*cols)


def replace_table(spark: SparkSession, root: str) -> DataFrame:
    """Load status counts as of the previous fetch date, then fully reload them as of the latest."""
    screenings = _t(spark, root, "screenings")
    days = [r[0] for r in screenings.select("fetch_date").distinct()
            .orderBy(F.desc("fetch_date")).limit(2).collect()]
    cols = ["op_date", "source_cinema", "film", "status_total", "fetch_date"]
    target = _store(spark, "reload").path("film_session_status")
    args = (screenings, _t(spark, root, "cinemas"), _t(spark, root, "title_aliases"))
    for as_of in reversed(days):
        sinks.replace_table(coverage.status_counts(*args, as_of).select(*cols), target)
    return sinks.read_stored(spark, target).select(*cols)


def box_office_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next-day box office and share per cinema and film, as the last eight days foresaw them."""
    return forecast.box_office_forecast(_t(spark, root, "screenings"), _t(spark, root, "cinemas"),
                                        _t(spark, root, "title_aliases"),
                                        _t(spark, root, "forecasts"))


def booking_curve(spark: SparkSession, root: str) -> DataFrame:
    """How early each film sells: sales at every snapshot day as shares of the final result."""
    return planning.booking_curve(_t(spark, root, "screenings"), _t(spark, root, "title_aliases"))


def schedule_changes(spark: SparkSession, root: str) -> DataFrame:
    """Showings added, dropped and kept from one snapshot day to the next."""
    return planning.schedule_changes(_t(spark, root, "screenings"), _t(spark, root, "cinemas"),
                                     _t(spark, root, "title_aliases"))


def showing_plan(spark: SparkSession, root: str) -> DataFrame:
    """Tomorrow's showings of each cinema, split in line with the films' forecast box office."""
    return planning.showing_plan(_t(spark, root, "forecasts"), _t(spark, root, "screenings"),
                                 _t(spark, root, "cinemas"), _t(spark, root, "title_aliases"))


def load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Every landed screening row accounted for: reported, or left out and why."""
    return jobs.load_reconciliation(_t(spark, root, "screenings"), _t(spark, root, "cinemas"),
                                    _store(spark, "reconciliation"))


def forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Stored forecasts against what each cinema then took."""
    return forecast.forecast_accuracy(_t(spark, root, "forecasts"), _t(spark, root, "screenings"),
                                      _t(spark, root, "cinemas"), _t(spark, root, "title_aliases"))


def coherent_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Stored forecasts adjusted so that cinemas, cities, centres and the chain add up."""
    forecasts = _t(spark, root, "forecasts")
    first, last = forecasts.agg(F.min("predict_date"), F.max("predict_date")).first()
    week = dt.timedelta(days=7)
    days = (first - week, last - week) if first else None
    levels = kpis.film_kpis_all_levels(_governing(spark, root, days), _t(spark, root, "cinemas"),
                                       _t(spark, root, "title_aliases"))
    return coherence.coherent_forecasts(forecasts, levels)


def rare_tag_sets(spark: SparkSession, root: str) -> DataFrame:
    """Unusual combinations of format and language tags per screen format."""
    return tag_sets.rare_tag_sets(_governing(spark, root))


def city_reach(spark: SparkSession, root: str) -> DataFrame:
    """Different films and halls of each city over 7 and 28 days, from stored daily summaries."""
    store = _store(spark, "reach")
    sinks.replace_table(reach.daily_sketches(session_detail(spark, root)), store.path("city_days"))
    return reach.city_reach(store.read("city_days"))


def film_trend_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a film's share of the chain's admissions shifted to a new level."""
    return breaks.film_trend_breaks(film_kpis_chain(spark, root), _t(spark, root, "screenings").select("fetch_date"))


def presale_kpis_all_levels(spark: SparkSession, root: str) -> DataFrame:
    """All four presale KPI levels from one pass over the presale sessions."""
    return presale.presale_kpis_all_levels(_t(spark, root, "screenings"),
                                           _t(spark, root, "cinemas"),
                                           _t(spark, root, "title_aliases"))
