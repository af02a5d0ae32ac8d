"""What the refresh jobs leave in their stores. Rows added to the input tables are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marquee.operators import competitors, compliance, coverage, kpis, presale, sessions
from marquee.plans import jobs, queries as Q, replication
from marquee.schemas import KPI_COLUMNS, SCREENINGS
from marquee.sources.tables import read_table
from tests import fixtures as fx

LAST = dt.date(2025, 3, 30)
CLOSED = LAST - dt.timedelta(days=1)


@pytest.fixture(scope="module")
def tables(spark, sf0001):
    names = ("screenings", "cinemas", "title_aliases", "watchlist", "suspended_cinemas", "price_pages", "competitors",
             "merged_sites")
    return {n: read_table(spark, sf0001, n) for n in names}


@pytest.fixture(scope="module")
def base(tables):
    return tables["screenings"], tables["cinemas"], tables["title_aliases"]


def _same(a, b):
    columns = b.columns
    assert sorted(map(tuple, a.select(*columns).collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_closing_a_day_leaves_one_fetch_date_of_it_in_the_watchlist_tables(spark, tmp_path, base, tables):
    store = jobs.Store(spark, str(tmp_path))
    for as_of in (CLOSED - dt.timedelta(days=2), LAST):
        jobs.watchlist_refresh(*base, tables["watchlist"], store, as_of)
    jobs.close_day(*base, tables["watchlist"], store, LAST)
    governed = sessions.governing_sessions(base[0], days=(CLOSED, CLOSED + dt.timedelta(days=9)))
    args = (governed, tables["watchlist"], base[2], base[1])
    for table, day, want in [("red_film_data", "op_date", compliance.watchlist_counts(*args)),
                             ("red_film_abnormal", "business_day", compliance.watchlist_exceptions(*args, keep_business_day=True))]:
        rows = store.read(table).where(F.col(day).between(F.lit(CLOSED), F.lit(CLOSED + dt.timedelta(days=9))))
        assert rows.count() > 0
        _same(rows, want)


def test_replicas_equal_the_first_store(spark, tmp_path, base):
    first, second = jobs.Store(spark, f"{tmp_path}/a"), jobs.Store(spark, f"{tmp_path}/b")
    for as_of in (CLOSED, LAST):
        jobs.intraday_kpi_refresh(*base, first, as_of)
        jobs.presale_refresh(*base, first, as_of)
        for _ in range(2):
            jobs.report_replication(first, second, as_of)
    for table in ("film_cinema", "presale_film_cinema"):
        _same(second.read(table), first.read(table))


def test_a_closed_day_replaces_what_was_copied_before(spark, tmp_path, base):
    first, second = jobs.Store(spark, f"{tmp_path}/a"), jobs.Store(spark, f"{tmp_path}/b")
    assert jobs.closed_day_replication(first, second, LAST) is None
    for as_of in (CLOSED - dt.timedelta(days=1), CLOSED):
        jobs.intraday_kpi_refresh(*base, first, as_of)
        jobs.presale_refresh(*base, first, as_of)
        jobs.report_replication(first, second, as_of)
    others = second.read("film_cinema").where(F.col("op_date") != F.lit(CLOSED)).checkpoint()
    want = kpis.film_kpis(sessions.governing_sessions(base[0], days=(CLOSED, CLOSED)), *base[1:], "cinema")
    for _ in range(2):
        _same(jobs.closed_day_replication(first, second, LAST), want)
        _same(second.read("film_cinema").where(F.col("op_date") == F.lit(CLOSED)), want)
        _same(second.read("film_cinema").where(F.col("op_date") != F.lit(CLOSED)), others)


def test_full_reloads_equal_their_reports(spark, tmp_path, base, tables):
    store = jobs.Store(spark, str(tmp_path))
    pairs = competitors.comparison_pairs(tables["cinemas"], tables["competitors"], tables["merged_sites"])
    pull = competitors.latest_pull_date(tables["price_pages"])
    for _ in range(2):
        jobs.status_refresh(*base, store)
        jobs.tag_audit_refresh(*base[:2], store)
        jobs.competitor_price_refresh(tables["price_pages"], tables["cinemas"], tables["competitors"],
                                      tables["merged_sites"], store)
    _same(store.read("film_session_status"), coverage.status_counts(*base))
    _same(store.read("not_open_film_cinema"), coverage.unscheduled_films(*base))
    _same(store.read("film_feature_check"), compliance.tag_audit(*base[:2]))
    _same(store.read("competitor_prices"), competitors.competitor_prices(
        pairs, competitors.price_feed_flatten(tables["price_pages"], pull), pull))


def test_exported_gap_report_reads_back(spark, tmp_path, base, tables):
    path = f"{tmp_path}/report"
    gaps = jobs.top_film_gap_report(*base[:2], tables["suspended_cinemas"], base[2], path)
    labels = jobs.GAP_REPORT_LABELS
    exported = spark.read.option("header", True).csv(path)
    assert set(exported.columns) == set(labels.values())
    _same(exported.select(*labels.values()), gaps.select(*[F.col(c).cast("string").alias(v) for c, v in labels.items()]))


def test_first_stored_value_of_a_trend_cell_stays(spark):
    early, late = dt.datetime(2024, 1, 1, 12), dt.datetime(2024, 1, 1, 23)
    told = [(early, "星河", 300), (early, "远山", 100), (late, "星河", 100), (late, "远山", 100), (late, "迷城", 200)]
    rows = [fx.screening("POS-A", film, dt.datetime(2024, 1, 1, 20), "开启", bo, 1, 10, None, snapshot_ts=taken)
            for taken, film, bo in told]
    found = presale.trend_cell_first_value(spark.createDataFrame(rows, SCREENINGS), fx.cinemas(spark), fx.aliases(spark))
    assert found.columns == ["fetch_date", "presale_date", "city", "film", "value"]
    assert {r.film: r.value for r in found.collect()} == {"星河": 75.0, "远山": 25.0, "迷城": 50.0}


def test_changes_add_up_to_the_kpis(spark, tmp_path, base):
    replica = jobs.Store(spark, str(tmp_path))
    screenings, cinemas, aliases = base
    early = screenings.where(F.col("fetch_date") <= F.lit(dt.date(2025, 3, 15)))
    replication.send_changes(early, cinemas, aliases, replica)
    replication.send_changes(screenings, cinemas, aliases, replica)
    again = replication.send_changes(screenings, cinemas, aliases, replica)
    assert again.select("fetch_date").distinct().collect() == [(LAST,)]
    changes = replication.kpi_changes(screenings, cinemas, aliases)
    _same(replica.read(replication.CHANGES), changes)
    measures = ["op_date", "source_cinema", "film", "session", "people", "seats", "bo"]
    want = kpis.film_kpis(sessions.governing_sessions(screenings), cinemas, aliases, "cinema")
    _same(replication.current_sums(replica), want.select(*measures))
    snapshots = screenings.select("fetch_date", "snapshot_ts").distinct().orderBy("fetch_date", "snapshot_ts").collect()
    upto = screenings.where((F.col("fetch_date") < F.lit(snapshots[9][0])) | (
        (F.col("fetch_date") == F.lit(snapshots[9][0])) & (F.col("snapshot_ts") <= F.lit(str(snapshots[9][1])).cast("timestamp_ntz"))))
    state = kpis.film_kpis(sessions.governing_sessions(upto), cinemas, aliases, "cinema").select(*measures)
    sums = changes.join(upto.select("fetch_date", "snapshot_ts").distinct(), ["fetch_date", "snapshot_ts"], "left_semi") \
        .groupBy(*measures[:3]).agg(*[F.sum(f"{m}_change").alias(m) for m in measures[3:]]).where("session > 0")
    _same(sums, state)


def test_slices_of_one_table_are_appended_and_replaced(spark, sf0001):
    days = (dt.date(2025, 3, 30), dt.date(2025, 3, 31))
    _same(Q.append_table(spark, sf0001), Q.film_kpis_city(spark, sf0001, days).select(
        "city", "film", "session", "bo", "op_date", "fetch_date"))
    counts = Q.replace_table(spark, sf0001)
    _same(counts, Q.status_counts(spark, sf0001).select(*counts.columns))
    cinema = Q.replace_slice(spark, sf0001)
    day = cinema.first()["fetch_date"]
    screenings = read_table(spark, sf0001, "screenings").where(F.col("fetch_date") == F.lit(day))
    want = kpis.film_kpis(sessions.governing_sessions(screenings), read_table(spark, sf0001, "cinemas"),
                          read_table(spark, sf0001, "title_aliases"), "cinema")
    _same(cinema, want.select(*cinema.columns))
    assert set(KPI_COLUMNS) <= set(want.columns)
