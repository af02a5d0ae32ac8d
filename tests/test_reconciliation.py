"""Landed rows add up over their fates, and the reported ones are those of the KPI tables."""

import os

import pytest

from marquee.operators import kpis, sessions
from marquee.plans import jobs
from marquee.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_row_has_one_fate(spark, folder, tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    screenings, cinemas, aliases = (read_table(spark, root, t) for t in ("screenings", "cinemas", "title_aliases"))
    store = jobs.Store(spark, str(tmp_path))
    found = {(r.fetch_date, r.fate): (r.row_count, r.bo)
             for r in jobs.load_reconciliation(screenings, cinemas, store).collect()}
    landed = {r.fetch_date: r["count"] for r in screenings.groupBy("fetch_date").count().collect()}
    assert {day: sum(n for (d, _), (n, _) in found.items() if d == day) for day in landed} == landed
    shown = kpis.film_kpis(sessions.governing_sessions(screenings), cinemas, aliases, "cinema")
    expected = {r[0]: (r[1], r[2]) for r in shown.groupBy("fetch_date").agg({"session": "sum", "bo": "sum"})
                .select("fetch_date", "sum(session)", "sum(bo)").collect()}
    assert {day: value for (day, fate), value in found.items() if fate == "reported"} == expected
    unplaced = sum(found.get((day, fate), (0,))[0] for day in landed for fate in ("untitled", "unknown_cinema"))
    assert 0 < store.read("unplaced_rows").count() <= unplaced
