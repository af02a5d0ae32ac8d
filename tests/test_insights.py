"""Coherent forecasts, rare tag sets, reach and trend breaks against plain computations."""

import itertools
import math
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.operators.breaks import best_cuts
from marquee.operators.sessions import governing_sessions
from marquee.plans import queries as Q
from marquee.sources.tables import read_table


def test_coherent_forecasts_add_up_and_no_other_values_are_nearer(spark, odd):
    rows = Q.coherent_forecasts(spark, odd).collect()
    forecasts = read_table(spark, odd, "forecasts").dropDuplicates().collect()
    areas, base = defaultdict(lambda: defaultdict(set)), defaultdict(Decimal)
    for r in forecasts:
        areas[r.fetch_date, r.predict_date][r.cinema] |= {("city", r.city), ("center", r.film_center)}
        base[r.fetch_date, r.predict_date, r.cinema] += r.predict_bo or 0
    found = defaultdict(dict)
    for r in rows:
        found[r.fetch_date, r.predict_date][r.level, r.area] = r
    assert set(found) == set(areas)
    for dates, values in list(found.items())[:6]:
        cinemas = sorted(areas[dates])
        b = np.array([max(float(base[(*dates, c)]), 0) for c in cinemas])
        inside, wanted = [np.ones(len(b))], [float(values["chain", None].base_bo)]
        for level in ("city", "center"):
            own = [max((a for kind, a in areas[dates][c] if kind == level and a), default=None) for c in cinemas]
            for area in sorted({a for a in own if a}):
                inside.append(np.array([float(a == area) for a in own]))
                wanted.append(float(values[level, area].base_bo))
                assert values[level, area].coherent_bo == pytest.approx(
                    sum(values["cinema", c].coherent_bo for c, a in zip(cinemas, own) if a == area))
        # least squares over all cinemas and areas with a base, solved at once
        use = b > 0
        A = np.array([row[use] / math.sqrt(w) for row, w in zip(inside, wanted) if w > 0] + list(np.diag(1 / np.sqrt(b[use]))))
        y = np.concatenate([[math.sqrt(w) for w in wanted if w > 0], np.sqrt(b[use])])
        want = np.zeros(len(b))
        want[use] = np.linalg.lstsq(A, y, rcond=None)[0]
        assert [values["cinema", c].coherent_bo for c in cinemas] == pytest.approx(list(want), rel=1e-6, abs=1e-6)


def test_rare_tag_sets_equal_a_count_of_all_sets(spark, odd):
    formats = {r.film_raw: r.expected_format for r in Q.expected_format(spark, odd).collect()}
    sets, totals = Counter(), Counter()
    for r in governing_sessions(read_table(spark, odd, "screenings")).select("film_raw", "film_feature").collect():
        kind = formats.get(r.film_raw)
        if kind is not None and r.film_feature is not None:
            tags = sorted({t.strip() for t in r.film_feature.split("|")} - {""})
            totals[kind] += 1
            sets.update((kind, s) for k in range(min(len(tags), 5) + 1) for s in itertools.combinations(tags, k))
    want = set()
    for (kind, tags), n in sets.items():
        smaller = [sets[kind, tags[:i] + tags[i + 1:]] for i in range(len(tags))]
        if 100 * n < totals[kind] and smaller and all(100 * s >= totals[kind] for s in smaller):
            want.add((kind, "|".join(tags), n, round(100 * n / totals[kind], 2), round(100 * n / min(smaller), 2)))
    got = {tuple(r) for r in Q.rare_tag_sets(spark, odd).collect()}
    assert {r[:3] for r in got} == {r[:3] for r in want} and len(got) > 0
    assert sorted(x for r in got for x in r[3:]) == pytest.approx(sorted(x for r in want for x in r[3:]), abs=0.011)


def test_reach_is_near_the_true_counts(spark, odd):
    detail = Q.session_detail(spark, odd).where("city is not null").select("city", "op_date", "film", "source_cinema", "hall")
    rows = detail.distinct().toPandas()
    got = Q.city_reach(spark, odd).toPandas()
    assert len(got) == 2 * len(rows[["city", "op_date"]].drop_duplicates())
    for city, own in rows.groupby("city"):
        for r in got[got.city == city].itertuples():
            age = own.op_date.map(lambda day: (r.op_date - day).days)
            inside = own[(age >= 0) & (age < r.days)]
            halls = inside.dropna(subset=["hall"])[["source_cinema", "hall"]].drop_duplicates()
            for estimate, true in ((r.approx_films, inside.film.nunique()), (r.approx_halls, len(halls))):
                assert abs(estimate - true) <= max(2, 0.05 * true)


def _all_cuts(values):
    """Try every way to cut a short series."""
    n = len(values)
    penalty = 3 * np.mean(np.diff(values) ** 2) / 2 * math.log(n)
    ways = [cuts for k in range(n) for cuts in itertools.combinations(range(1, n), k)]
    return list(min(ways, key=lambda cuts: (round(sum(np.var(values[a:b]) * (b - a) for a, b in zip((0, *cuts), (*cuts, n)))
                                                  + penalty * len(cuts), 6), len(cuts), cuts)))


def test_cuts_are_the_best_of_all():
    source = np.random.default_rng(3)
    for _ in range(40):
        values = source.normal(0, 1, 9) + np.repeat(source.integers(0, 8, 3), 3)
        assert best_cuts(values) == best_cuts(values * 7) == _all_cuts(values)
    assert best_cuts(np.full(20, 3.5)) == []
    assert best_cuts(np.repeat([1.0, 9.0, 9.1, 1.1], 8)) == [8, 24]


def test_trend_breaks_of_all_films(spark, odd):
    chain = Q.film_kpis_chain(spark, odd)
    days = {r[0] for r in read_table(spark, odd, "screenings").select("fetch_date").distinct().collect()}
    series = defaultdict(dict)
    for r in chain.where(F.col("op_date").isin(list(days))).collect():
        series[r.film][r.op_date] = r.people_percent
    calendar = sorted({day for own in series.values() for day in own})
    want = set()
    for film, own in series.items():
        span = [day for day in calendar if min(own) <= day <= max(own)]
        if len(span) >= 7:
            want |= {(film, span[i]) for i in best_cuts(np.array([own.get(day, 0.0) for day in span]))}
    assert {(r.film, r.break_date) for r in Q.film_trend_breaks(spark, odd).collect()} == want
