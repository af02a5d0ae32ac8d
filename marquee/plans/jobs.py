"""Refresh jobs: compute report slices and write them to a store of report tables.

A store is a folder with one partitioned Parquet table per report. Every job
replaces exactly the slice it recomputes, so reruns and replays leave the
same tables, and writes the load log last: a reader that sees a load logged
also sees its tables.

Operating tables (KPIs, session detail) are partitioned by
``(fetch_date, op_date)``; a business day is read from the greatest fetch
date loaded that is not after it (see ``lookups.stored_kpis``). Presale tables keep every fetch
date and are partitioned by it. Watch-list tables hold each business day once, as its newest load
left it. The streaming refreshes write the same tables in the same layout.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from marquee.constants import ACTIVE_STATUSES, KPI_HORIZON_DAYS
from marquee.operators import (competitors, compliance, coverage, kpis, reconciliation, reports,
                               sessions)
from marquee.schemas import KPI_COLUMNS
from marquee.sources.sinks import (export_report, read_stored, replace_days, replace_partitions,
                                   replace_table, table_exists)
from marquee.sources.snapshots import read_snapshot

KPI_TABLES = {"chain": "film_total", "center": "film_center", "city": "film_city",
              "cinema": "film_cinema"}
PRESALE_TABLES = {level: f"presale_{name}" for level, name in KPI_TABLES.items()}
OPERATING_PARTITIONS = ["fetch_date", "op_date"]
PRESALE_PARTITIONS = ["fetch_date"]
KPI_LOADS = "film_kpi_loads"
ALL_LEVELS = ("level string, area string, film string, session bigint, people bigint, seats bigint, "
              "bo decimal(18,2), session_percent double, people_percent double, seats_percent double, "
              "bo_percent double, supply_demand_ratio double, arrange_film_effect double, "
              "arrange_film_benefit double, occupancy double, people_per_session double, "
              "avg_price double, op_date date, fetch_date date")
GAP_REPORT_LABELS = {"presale_date": "日期", "cinema_code": "影院编码", "cinema": "影院",
                     "city": "城市", "film_center": "排片中心", "film": "影片"}


class Store:
    """A folder of report tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def read(self, table: str) -> DataFrame:
        return read_stored(self.spark, self.path(table))

    def exists(self, table: str) -> bool:
        return table_exists(self.spark, self.path(table))


def pinned_snapshot(screenings: DataFrame, fetch_date: dt.date) -> DataFrame:
    """``fetch_date``'s newest snapshot with business days, pinned once for several writes.

    One day's snapshot is selected with pushed-down literal filters and saved
    with a reliable checkpoint, so the tables built from it neither rescan the
    input nor depend on a lost executor's memory.
    """
    return sessions.latest_sessions(screenings, fetch_date).checkpoint()


def _in_days(snapshot: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Active sessions of a pinned snapshot with business days in [first_day, last_day]."""
    return sessions.active(snapshot.where(
        F.col("op_date").between(F.lit(first_day), F.lit(last_day))), ACTIVE_STATUSES)


def _has_snapshot(screenings: DataFrame, fetch_date: dt.date) -> bool:
    return screenings.where(F.col("fetch_date") == F.lit(fetch_date)).limit(1).count() > 0


def _write_kpi_levels(sessions_df: DataFrame, cinemas: DataFrame, aliases: DataFrame,
                      store: Store, static: dict, days=kpis.OPERATING_DAYS,
                      tables=KPI_TABLES, partitions=OPERATING_PARTITIONS) -> None:
    # The cinema measures feed four writes; a reliable checkpoint keeps them
    # from rescanning the snapshot and survives the loss of an executor.
    measures = kpis.cinema_measures(sessions_df, aliases, days).checkpoint()
    for level, table in tables.items():
        replace_partitions(kpis.level_kpis(measures, cinemas, level, days), store.path(table),
                           partitions, static)


def _log_load(snapshot: DataFrame, store: Store, fetch_date: dt.date, kpis_loaded: bool = False) -> None:
    """Log the load; ``kpis_loaded`` also lets lookups read the KPI tables of ``fetch_date``."""
    newest = snapshot.agg(F.max("snapshot_ts")).first()[0]
    log = snapshot.sparkSession.createDataFrame(
        [(fetch_date, newest)], "fetch_date date, update_time timestamp_ntz")
    for table in [KPI_LOADS] * kpis_loaded + ["update_timelist"]:
        replace_partitions(log, store.path(table), ["fetch_date"], {"fetch_date": fetch_date})


def read_all_levels(store: Store, tables=KPI_TABLES, days=("op_date", "fetch_date")) -> DataFrame:
    parts = []
    for level, table in tables.items():
        area = kpis.LEVEL_AREA[level]
        rows = store.read(table)
        area_col = F.lit(None).cast("string") if area is None else F.col(area)
        parts.append(rows.select(F.lit(level).alias("level"), area_col.alias("area"),
                                 *KPI_COLUMNS, *days))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def intraday_kpi_refresh(screenings: DataFrame, cinemas: DataFrame, aliases: DataFrame,
                         store: Store, as_of: dt.date | None = None,
                         snapshot: DataFrame | None = None) -> DataFrame | None:
    """Rebuild the four KPI tables and session detail for [L, L+21] from L's newest snapshot.

    Replaces the slice ``fetch_date = L`` and logs the load last. Returns the
    stored KPI rows of that slice; None, with nothing written, if L has no snapshot.
    """
    as_of = as_of or sessions.latest_fetch_date(screenings)
    if as_of is None or not _has_snapshot(screenings, as_of):
        return None
    snapshot = snapshot if snapshot is not None else pinned_snapshot(screenings, as_of)
    rows = _in_days(snapshot, as_of, as_of + dt.timedelta(days=KPI_HORIZON_DAYS))
    static = {"fetch_date": as_of}
    _write_kpi_levels(rows, cinemas, aliases, store, static)
    replace_partitions(kpis.session_detail(rows, cinemas, aliases), store.path("session_detail"),
                       OPERATING_PARTITIONS, static)
    _log_load(snapshot, store, as_of, kpis_loaded=True)
    return read_all_levels(store).where(F.col("fetch_date") == F.lit(as_of))


def refresh_from_file(spark: SparkSession, landing: str, fetch_date: dt.date, cinemas: DataFrame,
                      aliases: DataFrame, store: Store, null_value: str = "") -> DataFrame | None:
    """Run the intraday refresh on the snapshot file landed for ``fetch_date``.

    A missing file loads nothing and leaves the store as it is; the result is then None.
    """
    rows = read_snapshot(spark, landing, fetch_date, null_value)
    return intraday_kpi_refresh(rows, cinemas, aliases, store, fetch_date)


def rebuild_kpi_tables(screenings: DataFrame, cinemas: DataFrame, aliases: DataFrame, store: Store) -> None:
    """Reload the four KPI tables whole, for every business day, in one pass.

    Each day is stored once, under the fetch date that governs it. The loads are logged last.
    """
    loads = reports.record_load(screenings).checkpoint()
    measures = kpis.cinema_measures(sessions.governing_sessions(screenings), aliases).checkpoint()
    for level, table in KPI_TABLES.items():
        replace_table(kpis.level_kpis(measures, cinemas, level), store.path(table), OPERATING_PARTITIONS)
    for table in (KPI_LOADS, "update_timelist"):
        replace_table(loads, store.path(table), ["fetch_date"])


def presale_refresh(screenings: DataFrame, cinemas: DataFrame, aliases: DataFrame,
                    store: Store, as_of: dt.date | None = None,
                    snapshot: DataFrame | None = None, log: bool = True) -> DataFrame:
    """Store presale KPIs of L's newest snapshot for show days L..L+2 at all four levels.

    Only the slice ``fetch_date = L`` is replaced; earlier fetch dates stay, so
    trends across snapshot days remain. Returns the stored cinema rows of L.
    """
    as_of = as_of or sessions.latest_fetch_date(screenings)
    snapshot = snapshot if snapshot is not None else pinned_snapshot(screenings, as_of)
    rows = sessions.open_only(_in_days(snapshot, as_of, as_of + dt.timedelta(days=2)))
    rows = rows.withColumnRenamed("op_date", "presale_date")
    _write_kpi_levels(rows, cinemas, aliases, store, {"fetch_date": as_of}, kpis.PRESALE_DAYS,
                      PRESALE_TABLES, PRESALE_PARTITIONS)
    if log:
        _log_load(snapshot, store, as_of)
    cinema_cols = ["source_cinema", "cinema", "city", "film_center", *KPI_COLUMNS,
                   "presale_date", "fetch_date"]
    return store.read(PRESALE_TABLES["cinema"]).where(
        F.col("fetch_date") == F.lit(as_of)).select(*cinema_cols)


def watchlist_refresh(screenings: DataFrame, cinemas: DataFrame, aliases: DataFrame,
                      watchlist: DataFrame, store: Store, as_of: dt.date | None = None,
                      snapshot: DataFrame | None = None, days: int = KPI_HORIZON_DAYS,
                      log: bool = True) -> DataFrame:
    """Count in-band watch-list sessions and list out-of-band ones from L's newest snapshot.

    Both tables replace the business days from L to L + ``days``, whatever fetch date stored them.
    Sessions inside the time band have the same calendar and business day; exceptions in the small
    hours stay with the day that scheduled them. Returns the stored counts that come from L.
    """
    as_of = as_of or sessions.latest_fetch_date(screenings)
    snapshot = snapshot if snapshot is not None else pinned_snapshot(screenings, as_of)
    rows = _in_days(snapshot, as_of, as_of + dt.timedelta(days=days))
    counts = replace_watchlist_days(rows, watchlist, aliases, cinemas, store,
                                    [as_of + dt.timedelta(days=n) for n in range(days + 1)])
    if log:
        _log_load(snapshot, store, as_of)
    return store.read("red_film_data").where(F.col("fetch_date") == F.lit(as_of)).select(
        *counts.columns)


def replace_watchlist_days(rows: DataFrame, watchlist: DataFrame, aliases: DataFrame, cinemas: DataFrame,
                           store: Store, days: list[dt.date]) -> DataFrame:
    """Replace ``days`` in both watch-list tables with what ``rows`` has of them; return the counts."""
    counts = compliance.watchlist_counts(rows, watchlist, aliases, cinemas)
    replace_days(counts, store.path("red_film_data"), "op_date", days)
    exceptions = compliance.watchlist_exceptions(rows, watchlist, aliases, cinemas, keep_business_day=True)
    replace_days(exceptions, store.path("red_film_abnormal"), "business_day", days)
    return counts


def status_refresh(screenings: DataFrame, cinemas: DataFrame, aliases: DataFrame,
                   store: Store, as_of: dt.date | None = None) -> DataFrame:
    """Full reload of status counts and unscheduled pairs for the next 16 business days."""
    as_of = as_of or sessions.latest_fetch_date(screenings)
    replace_table(coverage.status_counts(screenings, cinemas, aliases, as_of),
                  store.path("film_session_status"))
    replace_table(coverage.unscheduled_films(screenings, cinemas, aliases, as_of),
                  store.path("not_open_film_cinema"))
    return store.read("film_session_status")


def tag_audit_refresh(screenings: DataFrame, cinemas: DataFrame, store: Store,
                      as_of: dt.date | None = None) -> DataFrame:
    """Full reload of the tag audit table."""
    replace_table(compliance.tag_audit(screenings, cinemas, as_of), store.path("film_feature_check"))
    return store.read("film_feature_check")


def competitor_price_refresh(price_pages: DataFrame, cinemas: DataFrame,
                             competitor_list: DataFrame, merged_sites: DataFrame,
                             store: Store) -> DataFrame:
    """Flatten the latest valid pull and fully reload own and competitor prices."""
    pull = competitors.latest_pull_date(price_pages)
    pairs = competitors.comparison_pairs(cinemas, competitor_list, merged_sites)
    prices = competitors.competitor_prices(
        pairs, competitors.price_feed_flatten(price_pages, pull), pull)
    replace_table(prices, store.path("competitor_prices"))
    return store.read("competitor_prices").select(*competitors.PRICE_COLUMNS)


def price_feed_intake(spark: SparkSession, landing: str, cinemas: DataFrame, competitor_list: DataFrame,
                      merged_sites: DataFrame, store: Store) -> DataFrame:
    """Take in the price pages landed in ``landing`` and account for every pull.

    Failed and unreadable pages are stored apart with their pull, in ``failed_price_pages``; the price
    table is reloaded from the latest pull. Returns the counts of each pull.
    """
    landed = competitors.read_price_pages(spark, landing).checkpoint()
    readable = landed.where(F.col("unreadable").isNull()).drop("unreadable")
    failed = landed.where(F.col("unreadable").isNotNull() | F.col("data").isNull() | F.col("status").isNull()
                          | (F.col("status") != 1))
    replace_table(failed.select("fetch_date", "page", "status", "unreadable"), store.path("failed_price_pages"))
    competitor_price_refresh(readable, cinemas, competitor_list, merged_sites, store)
    return competitors.page_counts(readable)


def top_film_gap_report(screenings: DataFrame, cinemas: DataFrame, suspended: DataFrame,
                        aliases: DataFrame, export_path: str,
                        as_of: dt.date | None = None) -> DataFrame:
    """Export the top-film gap report (sorted by centre, date, cinema) and return its rows."""
    gaps = coverage.top_film_gaps(screenings, cinemas, suspended, aliases, as_of)
    ordered = gaps.orderBy(F.asc_nulls_last("film_center"), "presale_date", "cinema", "film")
    export_report(ordered, export_path, GAP_REPORT_LABELS)
    return gaps


def close_day(screenings: DataFrame, cinemas: DataFrame, aliases: DataFrame,
              watchlist: DataFrame, store: Store, as_of: dt.date | None = None) -> DataFrame | None:
    """Restate yesterday's business day D = L - 1 from D's newest snapshot.

    Replaces op_date D in the KPI tables and session detail, the presale rows
    of fetch date D, and day D of the watch-list tables; logs the load last.
    Nothing is written when D has no snapshot.
    """
    as_of = as_of or sessions.latest_fetch_date(screenings)
    day = as_of - dt.timedelta(days=1)
    if not _has_snapshot(screenings, day):
        return None
    snapshot = pinned_snapshot(screenings, day)
    rows = _in_days(snapshot, day, day)
    static = {"fetch_date": day, "op_date": day}
    _write_kpi_levels(rows, cinemas, aliases, store, static)
    replace_partitions(kpis.session_detail(rows, cinemas, aliases), store.path("session_detail"),
                       OPERATING_PARTITIONS, static)
    presale_refresh(screenings, cinemas, aliases, store, day, snapshot, log=False)
    watchlist_refresh(screenings, cinemas, aliases, watchlist, store, day, snapshot, days=0, log=False)
    for table in [*KPI_TABLES.values(), "session_detail"]:
        _drop_forecasts_of(store, table, day)
    _log_load(snapshot, store, day, kpis_loaded=True)
    return read_all_levels(store).where(
        (F.col("fetch_date") == F.lit(day)) & (F.col("op_date") == F.lit(day)))


def _drop_forecasts_of(store: Store, table: str, day: dt.date) -> None:
    """Clear the rows that earlier fetch dates stored for ``day``, now that it is closed."""
    rows = store.read(table)
    earlier = rows.where((F.col("op_date") == F.lit(day)) & (F.col("fetch_date") != F.lit(day)))
    for row in earlier.select("fetch_date").distinct().collect():
        replace_partitions(rows.limit(0), store.path(table), OPERATING_PARTITIONS,
                           {"fetch_date": row["fetch_date"], "op_date": day})


def report_replication(primary: Store, replica: Store, as_of: dt.date) -> DataFrame:
    """Copy the current cinema KPI slice and presale slice of ``as_of`` to a second store.

    The copies replace the same slices in the replica, so every run leaves the
    replica equal to the primary's slice. Returns the KPI rows copied.
    """
    kpi_rows = primary.read(KPI_TABLES["cinema"]).where(
        (F.col("fetch_date") == F.lit(as_of)) & (F.col("op_date") >= F.lit(as_of)))
    replace_partitions(kpi_rows, replica.path(KPI_TABLES["cinema"]), OPERATING_PARTITIONS,
                       {"fetch_date": as_of})
    presale_rows = primary.read(PRESALE_TABLES["cinema"]).where(F.col("fetch_date") == F.lit(as_of))
    replace_partitions(presale_rows, replica.path(PRESALE_TABLES["cinema"]), PRESALE_PARTITIONS,
                       {"fetch_date": as_of})
    cols = ["source_cinema", "cinema", "city", "film_center", *KPI_COLUMNS, "op_date", "fetch_date"]
    return replica.read(KPI_TABLES["cinema"]).where(F.col("fetch_date") == F.lit(as_of)).select(*cols)


def closed_day_replication(primary: Store, replica: Store, as_of: dt.date) -> DataFrame | None:
    """Copy the closed cinema KPIs of D = L - 1 to a second store; return the rows copied.

    They take the place of everything the second store holds for that business day, whichever load
    copied it; its other days stay. Nothing is copied if the first store has no load of D.
    """
    day = as_of - dt.timedelta(days=1)
    table = KPI_TABLES["cinema"]
    if not primary.exists(KPI_LOADS) or primary.read(KPI_LOADS).where(F.col("fetch_date") == F.lit(day)).isEmpty():
        return None
    closed = (F.col("fetch_date") == F.lit(day)) & (F.col("op_date") == F.lit(day))
    replace_partitions(primary.read(table).where(closed), replica.path(table), OPERATING_PARTITIONS,
                       {"fetch_date": day, "op_date": day})
    _drop_forecasts_of(replica, table, day)
    cols = ["source_cinema", "cinema", "city", "film_center", *KPI_COLUMNS, "op_date", "fetch_date"]
    return replica.read(table).where(closed).select(*cols)


def load_reconciliation(screenings: DataFrame, cinemas: DataFrame, store: Store) -> DataFrame:
    """Landed rows per fetch date and fate; rows without a title or a known cinema are stored in
    ``unplaced_rows`` for follow-up."""
    fates = reconciliation.newest_row_fates(screenings, cinemas).checkpoint()
    replace_table(fates.where(F.col("fate").isin("untitled", "unknown_cinema")),
                  store.path("unplaced_rows"), ["fate"])
    return reconciliation.load_reconciliation(screenings, fates)
