"""Sinks and refresh jobs: slices replace cleanly, replays change nothing."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from marquee.operators import reports
from marquee.plans import jobs
from marquee.sources import sinks
from marquee.sources.tables import read_table
from tests import fixtures as fx


def _folder():
    return tempfile.mkdtemp(prefix="marquee-test-")


def test_replace_partitions_clears_emptied_partitions(spark):
    path = _folder() + "/t"
    day = dt.date(2024, 1, 1)
    first = spark.createDataFrame(
        [(day, dt.date(2024, 1, 1), "a", 1), (day, dt.date(2024, 1, 2), "b", 2),
         (dt.date(2023, 12, 31), dt.date(2024, 1, 1), "keep", 9)],
        "fetch_date date, op_date date, k string, v int")
    sinks.replace_partitions(first, path, ["fetch_date", "op_date"], {"fetch_date": day})
    sinks.replace_partitions(first.where(F.col("fetch_date") != day), path,
                             ["fetch_date", "op_date"], {"fetch_date": dt.date(2023, 12, 31)})
    second = spark.createDataFrame([(day, dt.date(2024, 1, 1), "a2", 5)],
                                   "fetch_date date, op_date date, k string, v int")
    for _ in range(2):
        sinks.replace_partitions(second, path, ["fetch_date", "op_date"], {"fetch_date": day})
        got = sorted((r.k, r.v) for r in sinks.read_stored(spark, path).collect())
        assert got == [("a2", 5), ("keep", 9)]


def test_append_keeps_existing_rows(spark):
    path = _folder() + "/t"
    df = spark.createDataFrame([(dt.date(2024, 1, 1), 1)], "op_date date, v int")
    sinks.append_table(df, path, ["op_date"])
    sinks.append_table(df.withColumn("v", F.lit(2)), path, ["op_date"])
    assert sorted(r.v for r in sinks.read_stored(spark, path).collect()) == [1, 2]


def test_intraday_refresh_is_idempotent(spark):
    store = jobs.Store(spark, _folder())
    scr, cin, ali = fx.screenings(spark), fx.cinemas(spark), fx.aliases(spark)
    first = sorted(jobs.intraday_kpi_refresh(scr, cin, ali, store).collect())
    again = sorted(jobs.intraday_kpi_refresh(scr, cin, ali, store).collect())
    assert first == again and len(first) > 0
    log = store.read("update_timelist").collect()
    assert [(r.fetch_date, r.update_time) for r in log] == [(fx.D1, fx.SNAP)]


def test_newer_snapshot_empties_a_day(spark):
    store = jobs.Store(spark, _folder())
    cin, ali = fx.cinemas(spark), fx.aliases(spark)
    jobs.intraday_kpi_refresh(fx.screenings(spark), cin, ali, store)
    # a later snapshot of the same day cancels every screening of the next day
    later = dt.datetime(2024, 1, 1, 23, 30)
    rows = [r for r in fx.SESSION_ROWS if r[2] < dt.datetime(2024, 1, 2, 6)]
    rows += [(*r[:3], "已取消", *r[4:]) for r in fx.SESSION_ROWS if r[2] >= dt.datetime(2024, 1, 2, 6)]
    from marquee.schemas import SCREENINGS
    newer = spark.createDataFrame([fx.screening(*r, snapshot_ts=later) for r in rows], SCREENINGS)
    out = jobs.intraday_kpi_refresh(newer, cin, ali, store)
    assert out.where(F.col("op_date") == fx.D2).count() == 0
    assert store.read("film_total").where(F.col("op_date") == fx.D2).count() == 0


def test_number_rows_matches_a_single_sort(spark):
    data = [(i % 7, f"k{i:03d}", None if i % 11 == 0 else i % 5) for i in range(500)]
    df = spark.createDataFrame(data, "a int, b string, c int").repartition(9)
    order = [F.desc("a"), F.asc_nulls_last("c"), F.asc("b")]
    got = [(r.row_no, r.b) for r in reports.number_rows(df, order).orderBy("row_no").collect()]
    want = sorted(data, key=lambda r: (-r[0], r[2] is None, r[2] or 0, r[1]))
    assert [n for n, _ in got] == list(range(1, 501))
    assert [b for _, b in got] == [r[1] for r in want]


def test_scope_rows_by_role(spark):
    detail = spark.createDataFrame([("X", "A"), ("Y", "C"), (None, "Z")], "city string, cinema string")
    grants = spark.createDataFrame(
        [("boss", "admin", None), ("cx", "city", "X"), ("cc", "cinema", "C"), ("odd", "viewer", "X")],
        "username string, role string, area string")
    seen = {u: sorted((tuple(r) for r in reports.scope_rows(detail, grants, u).collect()), key=repr)
            for u in ("boss", "cx", "cc", "odd", "nobody")}
    assert len(seen["boss"]) == 3
    assert seen["cx"] == [("X", "A")]
    assert seen["cc"] == [("Y", "C")]
    assert seen["odd"] == [] and seen["nobody"] == []


def test_report_pages_concatenate(spark):
    kpis_rows = spark.createDataFrame(
        [(dt.date(2024, 1, 1), "X", f"f{i:02d}", 100 - i) for i in range(65)],
        "op_date date, city string, film string, session bigint")
    from marquee.schemas import KPI_COLUMNS
    for c in KPI_COLUMNS:
        if c not in kpis_rows.columns:
            kpis_rows = kpis_rows.withColumn(c, F.lit(0))
    kpis_rows = kpis_rows.withColumn("fetch_date", F.col("op_date"))
    report = reports.daily_report(kpis_rows, dt.date(2024, 1, 1), "X")
    pages = [reports.report_page(report, p, 30).orderBy("row_no").collect() for p in (1, 2, 3, 4)]
    assert [len(p) for p in pages] == [30, 30, 5, 0]
    films = [r.film for p in pages for r in p]
    assert films == [f"f{i:02d}" for i in range(65)]
    assert reports.report_count(report).first().n == 65


def test_closing_a_day_leaves_one_version_of_it(spark, tmp_path, sf0001):
    store = jobs.Store(spark, str(tmp_path / "store"))
    screenings, cinemas, aliases, watchlist = (
        read_table(spark, sf0001, n) for n in ("screenings", "cinemas", "title_aliases", "watchlist"))
    last = dt.date(2025, 3, 30)
    jobs.intraday_kpi_refresh(screenings, cinemas, aliases, store, last - dt.timedelta(days=2))
    jobs.close_day(screenings, cinemas, aliases, watchlist, store, last)
    day = store.read("film_total").where(F.col("op_date") == F.lit(last - dt.timedelta(days=1)))
    assert day.count() == day.select("film").distinct().count() > 0


def test_a_load_without_sessions_leaves_readable_tables(spark, tmp_path, sf0001):
    store = jobs.Store(spark, str(tmp_path / "store"))
    screenings = read_table(spark, sf0001, "screenings").withColumn("session_status", F.lit("已取消"))
    cinemas, aliases = read_table(spark, sf0001, "cinemas"), read_table(spark, sf0001, "title_aliases")
    assert not store.exists("film_total")
    assert jobs.intraday_kpi_refresh(screenings, cinemas, aliases, store).count() == 0
    assert store.exists("film_total")
