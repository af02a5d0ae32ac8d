"""Row-level operators checked against brute-force versions on rows built in the tests."""

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from marquee.functions import business_date
from marquee.operators import competitors, presale, reports, sessions
from marquee.schemas import PRICE_PAGE
from tests import fixtures as fx


def test_business_day_range_equals_business_date_filter(spark):
    times = [dt.datetime(2024, 1, 1, 0, 0) + dt.timedelta(minutes=37 * i) for i in range(300)]
    rows = [("POS-A", "片", t, "开启", 1, 1, 1, None) for t in times]
    df = fx.screenings(spark, rows)
    first, last = dt.date(2024, 1, 2), dt.date(2024, 1, 4)
    fast = sessions.on_business_days(df, first, last).select("show_ts")
    slow = df.where(business_date("show_ts").between(F.lit(first), F.lit(last))).select("show_ts")
    assert sorted(fast.collect()) == sorted(slow.collect())
    assert fast.count() > 0


def test_paginate_pages_concatenate(spark):
    df = spark.createDataFrame([(i % 4, f"r{i:03d}") for i in range(101)], "g int, k string")
    order = [F.desc("g"), F.asc("k")]
    pages = [reports.paginate(df, order, p, 30).collect() for p in range(1, 6)]
    assert [len(p) for p in pages] == [30, 30, 30, 11, 0]
    flat = [r.k for p in pages for r in p]
    assert flat == [r.k for r in df.orderBy(*order).collect()]


def test_price_pages_from_json(spark):
    # made-up pages: one valid with two rows, one repeated, one failed page
    row = ("C1", "Rival", "m1", "星河 ", "2025-04-02 18:30:00", Decimal("45.00"), 3, "1号厅", 120, "2D")
    pages = [(dt.date(2025, 3, 30), 1, 2, 1, [row, row[:5] + (None,) + row[6:]]),
             (dt.date(2025, 3, 30), 1, 2, 1, [row]),
             (dt.date(2025, 3, 30), 2, 2, 0, None),
             (dt.date(2025, 3, 29), 1, 1, 1, [row])]
    path = tempfile.mkdtemp(prefix="marquee-pages-") + "/pages"
    spark.createDataFrame(pages, PRICE_PAGE).write.json(path)
    read = competitors.read_price_pages(spark, path)
    flat = competitors.price_feed_flatten(read)
    got = sorted(((r.movie_name, r.price, r.fetch_date) for r in flat.collect()), key=repr)
    assert got == sorted([("星河 ", Decimal("45.00"), dt.date(2025, 3, 30)),
                          ("星河 ", None, dt.date(2025, 3, 30)),
                          ("星河 ", Decimal("45.00"), dt.date(2025, 3, 30))], key=repr)


def test_presale_calendar_restricts_sessions(spark):
    rows = [("POS-A", "片", dt.datetime(2024, 1, 1 + d, 12), "开启", 1, 1, 1, None) for d in range(4)]
    df = fx.screenings(spark, rows)
    every = presale.presale_sessions(df)
    assert sorted(r.presale_date.day for r in every.collect()) == [1, 2, 3]
    cal = spark.createDataFrame([(fx.D1, fx.D1), (fx.D1, dt.date(2024, 1, 3))],
                                "fetch_date date, presale_date date")
    listed = presale.presale_sessions(df, calendar=cal)
    assert sorted(r.presale_date.day for r in listed.collect()) == [1, 3]


def test_presale_trend_fills_gaps_and_drops_empty_dates(spark):
    cells = [("X", "甲", dt.date(2024, 1, 3), dt.date(2024, 1, 1), 10.0),
             ("X", "乙", dt.date(2024, 1, 3), dt.date(2024, 1, 3), 20.0),
             ("Y", "丙", dt.date(2024, 1, 3), dt.date(2024, 1, 2), 30.0)]
    df = spark.createDataFrame(cells, "city string, film string, presale_date date, "
                                      "fetch_date date, bo_percent double")
    trend = presale.presale_trend(df, "bo_percent", dt.date(2024, 1, 3), "X")
    got = sorted((r.film, r.fetch_date.day, r.value) for r in trend.collect())
    assert got == [("乙", 1, 0.0), ("乙", 3, 20.0), ("甲", 1, 10.0), ("甲", 3, 0.0)]
    wide = {r.film: (r.dates, r.values) for r in presale.presale_trend_wide(trend).collect()}
    assert wide["甲"] == ([dt.date(2024, 1, 1), dt.date(2024, 1, 3)], [10.0, 0.0])
