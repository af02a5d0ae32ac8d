"""Hand-worked cases on a tiny chain: KPI values, statuses, bands and tag counts."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marquee.functions import clean_title, r2
from marquee.operators import competitors, compliance, coverage, forecast, kpis, sessions
from marquee.schemas import FORECASTS, PRICE_PAGE
from tests import fixtures as fx


def _kpi_rows(df, key):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


@pytest.fixture(scope="module")
def chain(spark):
    gov = sessions.governing_sessions(fx.screenings(spark))
    return gov, fx.cinemas(spark), fx.aliases(spark)


def test_chain_kpis(chain):
    gov, cin, ali = chain
    rows = _kpi_rows(kpis.film_kpis(gov, cin, ali, "chain"), ["op_date", "film"])
    assert set(rows) == {(fx.D1, "星河"), (fx.D1, "远山"), (fx.D2, "远山")}
    star = rows[(fx.D1, "星河")]
    assert (star["session"], star["people"], star["seats"], float(star["bo"])) == (4, 35, 450, 1550)
    assert [star[c] for c in ("session_percent", "people_percent", "seats_percent", "bo_percent")] \
        == [66.67, 97.22, 34.62, 97.79]
    assert [star[c] for c in ("supply_demand_ratio", "arrange_film_effect", "arrange_film_benefit",
                              "occupancy", "people_per_session", "avg_price")] \
        == [1.47, 2.81, 2.82, 7.78, 8.75, 44.29]
    hill = rows[(fx.D1, "远山")]
    assert [hill[c] for c in ("supply_demand_ratio", "arrange_film_effect", "arrange_film_benefit",
                              "occupancy", "people_per_session", "avg_price")] \
        == [0.07, 0.04, 0.03, 0.12, 0.5, 35.0]
    next_day = rows[(fx.D2, "远山")]
    assert (next_day["session"], next_day["session_percent"], next_day["avg_price"]) == (1, 100.0, 0.0)


def test_city_kpis_skip_unknown_cinema(chain):
    gov, cin, ali = chain
    rows = _kpi_rows(kpis.film_kpis(gov, cin, ali, "city"), ["op_date", "city", "film"])
    assert set(rows) == {(fx.D1, "X", "星河"), (fx.D1, "X", "远山"), (fx.D2, "X", "远山")}
    star = rows[(fx.D1, "X", "星河")]
    assert (star["session"], star["people"], star["seats"], float(star["bo"])) == (3, 30, 400, 1300)
    assert [star[c] for c in ("session_percent", "people_percent", "seats_percent", "bo_percent",
                              "supply_demand_ratio", "arrange_film_effect", "arrange_film_benefit",
                              "occupancy", "people_per_session", "avg_price")] \
        == [60.0, 96.77, 32.0, 97.38, 1.62, 3.02, 3.04, 7.5, 10.0, 43.33]


def test_all_levels_equal_single_levels(chain):
    gov, cin, ali = chain
    union = kpis.film_kpis_all_levels(gov, cin, ali)
    for level, area in kpis.LEVEL_AREA.items():
        single = kpis.film_kpis(gov, cin, ali, level)
        part = union.where(F.col("level") == level).drop("level", "area")
        assert sorted(part.collect()) == sorted(single.select(*part.columns).collect())
        if area:
            assert union.where((F.col("level") == level) & F.col("area").isNull()).count() == 0


def test_status_counts_and_unscheduled(spark, chain):
    _, cin, ali = chain
    scr = fx.screenings(spark)
    counts = {(r.op_date, r.source_cinema, r.film): (r.status_open, r.status_plan, r.status_approve)
              for r in coverage.status_counts(scr, cin, ali).collect()}
    assert counts == {
        (fx.D1, "POS-A", "星河"): (2, 0, 0), (fx.D1, "POS-A", "远山"): (0, 1, 0),
        (fx.D1, "POS-B", "星河"): (0, 0, 1), (fx.D1, "POS-B", "远山"): (1, 0, 0),
        (fx.D1, "POS-Z", "星河"): (1, 0, 0), (fx.D2, "POS-B", "远山"): (1, 0, 0)}
    gaps = {(r.op_date, r.cinema, r.film) for r in coverage.unscheduled_films(scr, cin, ali).collect()}
    assert gaps == {(fx.D1, "C", "星河"), (fx.D1, "C", "远山"), (fx.D2, "A", "远山"),
                    (fx.D2, "C", "远山")}


def test_watchlist_band_partition(spark, chain):
    gov, cin, ali = chain
    wl = fx.watchlist(spark)
    inside = compliance.watchlist_counts(gov, wl, ali, cin).collect()
    assert sum(r.status_total for r in inside) == 2
    outside = compliance.watchlist_exceptions(gov, wl, ali, cin).collect()
    assert sorted(r.session_time for r in outside) == ["06:00:00", "23:00:00"]


def test_tag_counts_and_audit(spark):
    scr = fx.screenings(spark)
    counted = {(r.film_raw, r.film_feature): r.known_tags
               for r in compliance.tag_counts(scr).collect()}
    expected = [2, 1, None, None, 2, 3, 2]
    for row, want in zip(fx.SESSION_ROWS, expected):
        if want is not None:
            assert counted[(row[1], row[7])] == want
    flagged = compliance.tag_audit(scr, fx.cinemas(spark)).collect()
    assert sorted(r.film for r in flagged) == ["星 河（数字3D）", "远山（数字）"]


def test_rounding_half_even_on_doubles(spark):
    # rounding acts on the double product x * 100: 1.015 * 100 is just below
    # 101.5, while 2.675 * 100 is exactly 267.5 and goes to the even 268
    got = spark.createDataFrame([(0.125,), (1.015,), (2.675,), (-0.125,)], "x double") \
        .select(r2("x").alias("y")).collect()
    assert [r.y for r in got] == [0.12, 1.01, 2.68, -0.12]


@pytest.mark.parametrize("raw,want", [
    ("甲（乙（丙））丁", "甲）丁"),
    ("甲（乙)丙", "甲（乙)丙"),
    ("　星 河 （数字）", "星河"),
    (" Night Harbor (preview)", "NightHarbor"),
    ("（数字）", None),
    (None, None),
])
def test_clean_title(spark, raw, want):
    got = spark.createDataFrame([(raw,)], "raw string").select(clean_title("raw").alias("t")).first()
    assert got.t == want


def test_alias_applies_once(spark):
    rows = [("POS-A", "星河记（数字）", dt.datetime(2024, 1, 1, 9), "开启", 10, 1, 10, None)]
    gov = sessions.governing_sessions(fx.screenings(spark, rows))
    out = kpis.film_kpis(gov, fx.cinemas(spark), fx.aliases(spark, [("星河记", "星河"), ("星河", "银河")]),
                         "chain")
    assert [r.film for r in out.collect()] == ["星河"]


def test_governing_snapshot_per_business_day(spark):
    d0, d1 = dt.date(2024, 1, 1), dt.date(2024, 1, 3)
    rows = [
        # the older snapshot of the first day must lose to its newer one
        ("POS-A", "老片", dt.datetime(2024, 1, 1, 10), "开启", 1, 1, 10, None, d0,
         dt.datetime(2024, 1, 1, 8)),
        ("POS-A", "新片", dt.datetime(2024, 1, 1, 10), "开启", 1, 1, 10, None, d0,
         dt.datetime(2024, 1, 1, 20)),
        ("POS-A", "新片", dt.datetime(2024, 1, 2, 10), "开启", 1, 1, 10, None, d0,
         dt.datetime(2024, 1, 1, 20)),
        ("POS-A", "新片", dt.datetime(2024, 1, 3, 10), "开启", 1, 1, 10, None, d0,
         dt.datetime(2024, 1, 1, 20)),
        # a later fetch date governs its own days; repeated line counts once
        ("POS-A", "后片", dt.datetime(2024, 1, 3, 10), "开启", 1, 1, 10, None, d1,
         dt.datetime(2024, 1, 3, 9)),
        ("POS-A", "后片", dt.datetime(2024, 1, 3, 10), "开启", 1, 1, 10, None, d1,
         dt.datetime(2024, 1, 3, 9)),
    ]
    data = [fx.screening(*r[:8], fetch_date=r[8], snapshot_ts=r[9]) for r in rows]
    from marquee.schemas import SCREENINGS
    gov = sessions.governing_sessions(spark.createDataFrame(data, SCREENINGS))
    got = sorted((r.op_date, r.film_raw, r.fetch_date) for r in gov.collect())
    assert got == [(dt.date(2024, 1, 1), "新片", d0), (dt.date(2024, 1, 2), "新片", d0),
                   (dt.date(2024, 1, 3), "后片", d1)]


def test_week_kpis_recompute_shares(chain):
    rows = _kpi_rows(kpis.week_kpis(*chain).where("level = 'chain'"), ["week_start", "film"])
    assert set(rows) == {(fx.D1, "星河"), (fx.D1, "远山")}
    hill = rows[(fx.D1, "远山")]
    assert (hill["session"], hill["people"], hill["seats"], float(hill["bo"])) == (3, 1, 850, 35)
    assert (hill["session_percent"], hill["people_per_session"], hill["avg_price"]) == (42.86, 0.33, 35.0)


def test_price_trend_compares_with_the_pull_before(spark):
    def page(day, *listed):
        rows = [(code, None, None, film, "2024-02-01 19:00:00", price and Decimal(price), 0, "H", 9, "2D")
                for code, film, price in listed]
        return (dt.date(2024, 1, day), 1, 1, 1, rows)

    first = page(1, ("R", " 星河\u3000", 30), ("R", "星河", 40), ("R", "远山", None))
    pages = spark.createDataFrame([first, first, page(2, ("Z", "星河", 5)), page(4, ("R", "星河", 25))], PRICE_PAGE)
    pairs = spark.createDataFrame([("A", "R", "rival"), ("B", "R", "rival"), ("A", "A", "own")],
                                  "cinema_code string, compete_cinema_code string, compete_relation string")
    found = sorted(competitors.price_trend(pairs, pages).collect())
    assert [(r.cinema_code, r.title, r.fetch_date.day, r.min_price, r.max_price, r.previous_min_price,
             r.price_change) for r in found] == [
        (owner, "星河", *rest) for owner in "AB" for rest in ((1, 30, 40, None, None), (4, 25, 25, 30, -5))]


def test_forecast_accuracy_counts_films_that_took_nothing(spark, chain):
    made = [("A", "X", "South", film, value and Decimal(value), None, fx.D1, dt.date(2023, 12, 31))
            for film, value in (("星河", 1000), ("星河", 1000), ("新片", 50), ("远山", None))]
    row, = forecast.forecast_accuracy(spark.createDataFrame(made, FORECASTS), fx.screenings(spark),
                                      fx.cinemas(spark), fx.aliases(spark)).collect()
    assert (row.forecasts, row.predict_bo, row.actual_bo, row.abs_error, row.error_percent) \
        == (2, 1050, 1300, 350, 26.92)
