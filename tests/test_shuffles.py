"""Screenings are many, so reports shuffle hashes or sums of them, not the rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marquee.operators import changes, competitors, compliance, coverage, kpis, presale, reconciliation, sessions
from marquee.schemas import PRICE_PAGE, SCREENINGS
from marquee.sources.sinks import read_stored, replace_partitions

DAY, TAKEN = dt.date(2025, 3, 1), dt.datetime(2025, 3, 1, 8)


def _row(n: int, film: str | None = "A") -> tuple:
    return (f"c{n % 3}", "1", film, dt.datetime(2025, 3, 1, 10, n % 60), "开启", Decimal("10.00"), 2, 50, 4.0, None, TAKEN, "1", DAY)


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up screenings: 60 different ones, of which 5 stand there twice and one four times."""
    single = [_row(n) for n in range(59)] + [_row(59, None)]
    return spark.createDataFrame(single + single[:5] + [single[59]] * 3, SCREENINGS).repartition(4)


@pytest.fixture(scope="module")
def cinemas(spark):
    return spark.createDataFrame([(f"c{n}", f"k{n}", "C", "city", "center", 1) for n in range(3)],
                                 "source_cinema string, cinema_code string, cinema string, city string, film_center string, op_status int")


@pytest.fixture(scope="module")
def aliases(spark):
    return F.broadcast(spark.createDataFrame([("B", "A")], "variant string, film string"))


def _shuffles(df, capsys) -> list[str]:
    capsys.readouterr()
    df.explain()
    return [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]


def test_copies_are_removed(rows):
    found = sessions.without_repeats(rows).collect()
    assert len(found) == 60 and set(found) == set(rows.collect())


def test_rows_without_a_copy_are_not_shuffled(rows, capsys):
    single, others = sessions.split_repeats(sessions.newest_snapshots(rows).unionByName(rows))
    assert single.count() == 0 and others.count() == 60 + 68
    single, others = sessions.split_repeats(rows)
    assert single.count() + others.count() == 68 and others.distinct().count() < 60
    assert all("hall" not in line for line in _shuffles(single, capsys))


def test_each_report_of_newest_snapshots_shuffles_only_possible_copies(rows, capsys):
    whole_rows = [line for line in _shuffles(sessions.newest_snapshots(rows), capsys) if "hall" in line]
    assert len(whole_rows) == 1 and any("_code" in line for line in _shuffles(sessions.newest_snapshots(rows), capsys))


def test_sessions_are_summed_in_one_shuffle(rows, cinemas, aliases, capsys):
    dated = sessions.with_business_date(rows)
    assert len(_shuffles(kpis.cinema_measures(dated, aliases), capsys)) == 1
    stored = presale.stored_presale_city_rows(rows, cinemas, aliases)
    assert not [line for line in _shuffles(stored, capsys) if "film_raw" in line and "hall" not in line]


def test_changes_are_summed_in_one_shuffle(rows, cinemas, aliases, capsys):
    changed = changes.kpi_changes(rows, cinemas, aliases)
    assert not [line for line in _shuffles(changed, capsys) if "film_raw" in line and "hall" not in line]


def test_prices_are_summed_in_one_shuffle(spark, rows, cinemas, aliases, capsys):
    pairs = spark.createDataFrame([("k0", "x", "竞对")], "cinema_code string, compete_cinema_code string, compete_relation string")
    pages = spark.createDataFrame([], PRICE_PAGE)
    found = competitors.price_position(rows, cinemas, aliases, pairs, pages)
    assert not [line for line in _shuffles(found, capsys) if "film_raw" in line and "hall" not in line]


def test_copies_of_accounted_rows_are_counted(rows, cinemas, capsys):
    fates = reconciliation.newest_row_fates(rows, cinemas)
    assert sorted(r.copies for r in fates.collect()) == [1] * 54 + [2] * 5 + [4]
    assert any("_code" in line for line in _shuffles(fates, capsys))


def test_staged_rows_are_written_where_they_are(rows, tmp_path):
    replace_partitions(rows, f"{tmp_path}/staged", ["fetch_date"], gather=False)
    stored = read_stored(rows.sparkSession, f"{tmp_path}/staged")
    assert stored.count() == 68 and len(stored.inputFiles()) == 4


def test_copies_are_looked_for_only_where_there_may_be_some(rows, cinemas, aliases, capsys):
    single = rows.distinct().checkpoint()
    for report in (lambda r, **known: coverage.status_counts(r, cinemas, aliases, DAY, **known),
                   lambda r, **known: compliance.tag_audit(r, cinemas, DAY, **known),
                   lambda r, **known: presale.presale_sessions(r, **known)):
        assert any("_code" in line for line in _shuffles(report(single), capsys))
        assert not any("_code" in line for line in _shuffles(report(single, repeats=False), capsys))
        assert sorted(report(single, repeats=False).collect(), key=repr) == sorted(report(rows).collect(), key=repr)
