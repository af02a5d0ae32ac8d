"""Physical plans stay in the JVM, avoid pair-producing joins, and push day filters to the scan."""

import os

import pytest

from marquee.plans import queries as Q

JVM_ONLY = ["film_kpis_city", "film_kpis_all_levels", "session_detail", "status_counts",
            "unscheduled_films", "top_film_gaps", "tag_audit", "watchlist_counts",
            "competitor_prices", "presale_kpis_cinema", "presale_trend", "sort_report"]


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_or_pair_joins(spark, root, name, capsys):
    plan = _plan(getattr(Q, name)(spark, root), capsys)
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} plans {node}"


def test_latest_snapshot_day_reaches_the_scan(spark, root, capsys):
    plan = _plan(Q.horizon_filter(spark, root), capsys)
    assert "PushedFilters: [IsNotNull(fetch_date), EqualTo(fetch_date," in plan


@pytest.mark.parametrize("name", ["daily_report", "range_report", "report_count", "report_page",
                                  "report_totals", "top_films", "search_titles",
                                  "watchlist_range", "presale_trend", "presale_trend_wide"])
def test_lookups_read_only_the_fetch_dates_they_need(spark, root, name, capsys):
    plan = _plan(getattr(Q, name)(spark, root), capsys)
    scans = [line for line in plan.splitlines() if "PushedFilters" in line and "fetch_date" in line]
    assert len(scans) >= 2
    for line in scans:
        assert "GreaterThanOrEqual(fetch_date," in line and "LessThanOrEqual(fetch_date," in line


def test_catalog_is_broadcast(spark, root, capsys):
    plan = _plan(Q.film_kpis_chain(spark, root), capsys)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
