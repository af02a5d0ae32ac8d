"""Booking curves, schedule changes and market shares against plain loops over the same rows."""

import datetime as dt
import os
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from marquee.functions import clean_title
from marquee.plans import queries as Q
from marquee.sources.tables import read_table

ACTIVE = {"开启", "已计划", "已批准"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def snapshots(spark, root):
    """Distinct rows of each fetch date's newest snapshot, with film and business day."""
    rows = read_table(spark, root, "screenings").withColumn("title", clean_title("film_raw")).distinct().collect()
    names = {r.variant: r.film for r in read_table(spark, root, "title_aliases").collect()}
    newest = {}
    for r in rows:
        newest[r.fetch_date] = max(newest.get(r.fetch_date, r.snapshot_ts), r.snapshot_ts)
    days = defaultdict(list)
    for r in rows:
        if r.snapshot_ts == newest[r.fetch_date]:
            days[r.fetch_date].append((r, names.get(r.title, r.title), (r.show_ts - dt.timedelta(hours=6)).date()))
    return dict(sorted(days.items()))


def test_schedule_changes(spark, root, snapshots):
    expected, dates = Counter(), list(snapshots)
    for before, day in zip(dates, dates[1:]):
        then, now = ({(op, r.source_cinema, film, r.hall, r.show_ts) for r, film, op in snapshots[d]
                      if film is not None and r.session_status in ACTIVE
                      and day <= op <= before + dt.timedelta(days=21)} for d in (before, day))
        for kind, showings in (("added", now - then), ("dropped", then - now), ("kept", now & then)):
            expected.update((day, before, *s[:3], kind) for s in showings)
    changed = {k[:5] for k in expected if k[5] != "kept"}
    found = {(r.fetch_date, r.previous_fetch_date, r.op_date, r.source_cinema, r.film, kind): r[kind]
             for r in Q.schedule_changes(spark, root).collect() for kind in ("added", "dropped", "kept") if r[kind]}
    assert found == {k: n for k, n in expected.items() if k[:5] in changed}


def test_booking_curve(spark, root, snapshots):
    sold = defaultdict(lambda: [0, 0, 0])
    for day, rows in snapshots.items():
        for r, film, op in rows:
            if film is not None and r.session_status == "开启" and op in snapshots and 0 <= (op - day).days <= 21:
                for i, value in enumerate((1, r.people or 0, r.bo or 0)):
                    sold[op, film, day][i] += value
    expected = {(op, film, day): tuple(sold.get((op, film, day), (0, 0, 0)))
                for op, film in {k[:2] for k in sold} for day in snapshots if 0 <= (op - day).days <= 21}
    found = Q.booking_curve(spark, root).collect()
    assert {(r.op_date, r.film, r.fetch_date): (r.sessions, r.people, r.bo) for r in found} == expected
    assert len(found) == len(expected)
    assert all(r.people_percent == (100.0 if r.people else 0.0) for r in found if r.lead_days == 0)


def test_market_share(spark, root):
    listed = defaultdict(lambda: [0, 0, 0])
    for r in Q.price_feed_flatten(spark, root).distinct().collect():
        if r.movie_name is not None and r.showtime is not None:
            for i, value in enumerate((1, r.seats or 0, r.sold_count or 0)):
                listed[r.cinema_code, r.showtime[:10], r.movie_name.strip()][i] += value
    sides = {(r.cinema_code, r.compete_cinema_code) for r in Q.comparison_pairs(spark, root).collect()}
    expected = defaultdict(lambda: [0] * 6)
    for owner, code in sides:
        for (at, day, title), values in listed.items():
            if at == code:
                for i, value in enumerate(values):
                    expected[owner, day, title][i + 3 * (owner != code)] += value
    found = {(r.cinema_code, str(r.show_date), r.title): list(r[3:9]) for r in Q.market_share(spark, root).collect()}
    assert found == dict(expected)


def test_showing_plan(spark, root, snapshots):
    forecasts = {}
    for r in read_table(spark, root, "forecasts").collect():
        if r.fetch_date == r.predict_date - dt.timedelta(days=1) and r.predict_bo is not None and r.predict_bo >= 0:
            films = forecasts.setdefault((r.cinema, r.predict_date), {})
            films[r.film] = min(films.get(r.film, r.predict_bo), r.predict_bo)
    names = {r.source_cinema: r.cinema for r in read_table(spark, root, "cinemas").collect()}
    scheduled = Counter(
        (names.get(r.source_cinema), op, film) for day, rows in snapshots.items() for r, film, op in rows
        if op == day + dt.timedelta(days=1) and r.session_status in ACTIVE)
    expected = set()
    for (cinema, day), films in forecasts.items():
        now = {f: scheduled[cinema, day, f] for f in films}
        showings, total = sum(now.values()), sum(Fraction(x) for x in films.values())
        if showings and total:
            quota = {f: showings * Fraction(x) / total for f, x in films.items()}
            plan = {f: int(q) for f, q in quota.items()}
            for f in sorted(films, key=lambda f: (plan[f] - quota[f], f))[:showings - sum(plan.values())]:
                plan[f] += 1
            expected |= {(cinema, day, f, films[f], now[f], plan[f], plan[f] - now[f]) for f in films}
    found = [tuple(r) for r in Q.showing_plan(spark, root).collect()]
    assert len(found) == len(expected) > 0 and set(found) == expected
