"""Streaming refresh of the advance-sales, schedule and compliance tables.

Snapshots arrive as in ``refresh``. Each newer one restates what it governs:

- advance sales: the slice of its fetch date, at all four levels;
- watch-list tables: the business days from its fetch date up to the next one loaded;
- status counts, unscheduled films and the tag audit: the whole table, if no later fetch date
  is loaded, since these tables describe the newest snapshot only.

The load log is written last, so an interrupted batch is simply applied again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.constants import KPI_HORIZON_DAYS
from marquee.operators import compliance, coverage, kpis, presale, sessions
from marquee.plans.jobs import PRESALE_TABLES, Store, replace_watchlist_days
from marquee.schemas import SCREENINGS
from marquee.session import new_work_dir
from marquee.sources.sinks import replace_days, replace_table
from marquee.streaming.refresh import log_loads, logged_loads, stage_batch, start_refresh

LOG_TABLE = "report_loads"
STAGED_TABLE = "staged_report_snapshots"

# Report name, its stored table, the column of the day it describes and of its session count.
STORED_REPORTS = [
    ("presale_kpis_cinema", PRESALE_TABLES["cinema"], "presale_date", "session"),
    ("status_counts", "film_session_status", "op_date", "status_total"),
    ("unscheduled_films", "not_open_film_cinema", "op_date", None),
    ("watchlist_counts", "red_film_data", "op_date", "status_total"),
    ("watchlist_exceptions", "red_film_abnormal", "op_date", None),
    ("tag_audit", "film_feature_check", "op_date", None),
]
ONE_SESSION_PER_ROW = ("watchlist_exceptions", "tag_audit")


def governed_days(fetch_dates: list[dt.date], loaded: set[dt.date]) -> dict[dt.date, dt.date]:
    """The last business day that each of ``fetch_dates`` governs among all ``loaded`` ones."""
    last = {}
    for day in fetch_dates:
        later = [d for d in loaded if d > day]
        horizon = day + dt.timedelta(days=KPI_HORIZON_DAYS)
        last[day] = min([horizon, *(d - dt.timedelta(days=1) for d in later)])
    return last


def apply_reports(batch: DataFrame, cinemas: DataFrame, aliases: DataFrame, watchlist: DataFrame,
                  store: Store, batch_id: int) -> None:
    """Restate the report tables from the snapshots of a micro-batch that are not outdated."""
    spark = batch.sparkSession
    rows, fresh = stage_batch(batch, store, batch_id, STAGED_TABLE, LOG_TABLE)
    if not fresh:
        return
    # Read by every report below. As Parquet, the rows take a fraction of a checkpoint's size.
    current = new_work_dir(spark, "report-rows")
    rows.write.parquet(current)
    rows = spark.read.schema(SCREENINGS).parquet(current)
    days = [day for day, _ in fresh]
    loaded = {*logged_loads(store, LOG_TABLE), *days}

    measures = kpis.cinema_measures(presale.presale_sessions(rows, repeats=False), aliases, kpis.PRESALE_DAYS).checkpoint()
    for level, table in PRESALE_TABLES.items():
        replace_days(kpis.level_kpis(measures, cinemas, level, kpis.PRESALE_DAYS), store.path(table),
                     "fetch_date", days)

    last = governed_days(days, loaded)
    # one row per fetch date of the batch
    spans = F.broadcast(spark.createDataFrame(list(last.items()), "fetch_date date, last_day date"))
    governed = sessions.active(sessions.with_business_date(rows).join(spans, "fetch_date")
                               .where(F.col("op_date").between(F.col("fetch_date"), F.col("last_day"))))
    restated = [first + dt.timedelta(days=n) for first, end in last.items()
                for n in range((end - first).days + 1)]
    replace_watchlist_days(governed, watchlist, aliases, cinemas, store, restated)

    newest = max(loaded)
    if newest in days:
        replace_table(coverage.status_counts(rows, cinemas, aliases, newest, repeats=False),
                      store.path("film_session_status"))
        replace_table(coverage.unscheduled_films(rows, cinemas, aliases, newest, repeats=False),
                      store.path("not_open_film_cinema"))
        replace_table(compliance.tag_audit(rows, cinemas, newest, repeats=False), store.path("film_feature_check"))
    log_loads(spark, store, fresh, LOG_TABLE)


def start_report_refresh(spark: SparkSession, landing: str, store: Store, checkpoint: str,
                         cinemas: DataFrame, aliases: DataFrame, watchlist: DataFrame,
                         available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Start the refresh of the report tables; see ``refresh.start_refresh``."""
    return start_refresh(spark, landing, checkpoint,
                         lambda batch, n: apply_reports(batch, cinemas, aliases, watchlist, store, n),
                         available_now, files_per_batch)


def stored_summary(store: Store) -> DataFrame:
    """Rows, sessions and box office that each report table holds per day and fetch date."""
    parts = []
    for report, table, day, count in STORED_REPORTS:
        rows = store.read(table)
        n = F.count(F.lit(1))
        found = F.sum(count) if count else n if report in ONE_SESSION_PER_ROW else F.lit(0)
        bo = F.coalesce(F.sum("bo"), F.lit(0)) if "bo" in rows.columns else F.lit(None)
        parts.append(rows.groupBy(F.col(day).alias("op_date"), "fetch_date").agg(
            n.alias("row_count"), found.cast("bigint").alias("sessions"), bo.cast("decimal(28,2)").alias("bo"))
            .select(F.lit(report).alias("report"), "op_date", "fetch_date", "row_count", "sessions", "bo"))
    return sessions.stack(parts)
