"""Each query against its reference SQL over the shared test tables."""

import pytest

from marquee.operators import reference_sql as R
from marquee.plans import queries as Q
from tests.helpers import assert_same, duck

CASES = {
    "active_sessions": R.ACTIVE_SESSIONS,
    "apply_aliases": R.APPLY_ALIASES,
    "area_enrichment": R.AREA_ENRICHMENT,
    "audit_report": R.AUDIT_REPORT,
    "base_measures": R.BASE_MEASURES,
    "business_dates": R.BUSINESS_DATES,
    "child_areas": R.CHILD_AREAS,
    "clean_titles": R.CLEAN_TITLES,
    "comparison_pairs": R.COMPARISON_PAIRS,
    "competitor_price_gap": R.COMPETITOR_PRICE_GAP,
    "competitor_prices": R.COMPETITOR_PRICES,
    "daily_report": R.DAILY_REPORT,
    "dedupe_rows": R.DEDUPE_ROWS,
    "efficiency_indexes": R.EFFICIENCY_INDEXES,
    "eligible_cinemas": R.ELIGIBLE_CINEMAS,
    "expected_format": R.EXPECTED_FORMAT,
    "film_kpis_all_levels": R.FILM_KPIS_ALL_LEVELS,
    "film_kpis_center": R.FILM_KPIS_CENTER,
    "film_kpis_chain": R.FILM_KPIS_CHAIN,
    "film_kpis_cinema": R.FILM_KPIS_CINEMA,
    "film_kpis_city": R.FILM_KPIS_CITY,
    "forecast_report": R.FORECAST_REPORT,
    "gap_slots": R.GAP_SLOTS,
    "horizon_filter": R.HORIZON_FILTER,
    "last_refresh": R.LAST_REFRESH,
    "latest_snapshots": R.LATEST_SNAPSHOTS,
    "listed_areas": R.LISTED_AREAS,
    "local_markets": R.LOCAL_MARKETS,
    "merged_site_expansion": R.MERGED_SITE_EXPANSION,
    "order_by_area": R.ORDER_BY_AREA,
    "presale_calendar": R.PRESALE_CALENDAR,
    "presale_kpis_center": R.PRESALE_KPIS_CENTER,
    "presale_kpis_chain": R.PRESALE_KPIS_CHAIN,
    "presale_kpis_cinema": R.PRESALE_KPIS_CINEMA,
    "presale_kpis_all_levels": R.PRESALE_KPIS_ALL_LEVELS,
    "presale_kpis_city": R.PRESALE_KPIS_CITY,
    "presale_sessions": R.PRESALE_SESSIONS,
    "presale_trend": R.PRESALE_TREND,
    "price_position": R.PRICE_POSITION,
    "price_feed_flatten": R.PRICE_FEED_FLATTEN,
    "price_search": R.PRICE_SEARCH,
    "priced_titles": R.PRICED_TITLES,
    "range_report": R.RANGE_REPORT,
    "record_load": R.RECORD_LOAD,
    "report_count": R.REPORT_COUNT,
    "report_page": R.REPORT_PAGE,
    "report_totals": R.REPORT_TOTALS,
    "scoped_rows": R.SCOPED_ROWS,
    "search_titles": R.SEARCH_TITLES,
    "session_detail": R.SESSION_DETAIL,
    "sort_report": R.SORT_REPORT,
    "split_show_time": R.SPLIT_SHOW_TIME,
    "stack_snapshots": R.STACK_SNAPSHOTS,
    "status_counts": R.STATUS_COUNTS,
    "tag_audit": R.TAG_AUDIT,
    "tag_counts": R.TAG_COUNTS,
    "time_band_flags": R.TIME_BAND_FLAGS,
    "top_film_gaps": R.TOP_FILM_GAPS,
    "top_films": R.TOP_FILMS,
    "top_films_per_day": R.TOP_FILMS_PER_DAY,
    "unit_metrics": R.UNIT_METRICS,
    "unscheduled_films": R.UNSCHEDULED_FILMS,
    "watchlist_counts": R.WATCHLIST_COUNTS,
    "watchlist_exceptions": R.WATCHLIST_EXCEPTIONS,
    "watchlist_range": R.WATCHLIST_RANGE,
    "watchlist_sessions": R.WATCHLIST_SESSIONS,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, name, folder):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    expected = duck(root).execute(CASES[name]).df()
    assert_same(getattr(Q, name)(spark, root), expected)
