"""The streaming refresh over snapshot files built in the test."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from marquee.operators import compliance, coverage, presale, sessions
from marquee.plans.jobs import PRESALE_TABLES, Store
from marquee.schemas import SCREENINGS
from marquee.streaming.reports import governed_days, start_report_refresh
from tests import fixtures as fx


def _snapshot(spark, rows, snapshot_ts, fetch_date=fx.D1):
    data = [fx.screening(*r, fetch_date=fetch_date, snapshot_ts=snapshot_ts) for r in rows]
    return spark.createDataFrame(data, SCREENINGS)


def test_a_fetch_date_governs_up_to_the_next_one():
    last = governed_days([fx.D1, fx.D2], {fx.D1, fx.D2})
    assert last == {fx.D1: fx.D1, fx.D2: fx.D2 + dt.timedelta(days=21)}


def test_report_stream_equals_recomputed_reports(spark, tmp_path):
    landing, store = str(tmp_path / "landing"), Store(spark, str(tmp_path / "store"))
    cin, ali, watch = fx.cinemas(spark), fx.aliases(spark), fx.watchlist(spark, ("星河", "远山"))
    older = _snapshot(spark, fx.SESSION_ROWS, dt.datetime(2024, 1, 1, 12))
    newer = _snapshot(spark, fx.SESSION_ROWS[1:5], dt.datetime(2024, 1, 1, 23))
    following = _snapshot(spark, fx.SESSION_ROWS[5:6], dt.datetime(2024, 1, 2, 22), fx.D2)
    half = F.col("source_cinema") == "POS-A"
    waves = [older.unionByName(newer.where(half)), following, newer.where(~half).unionByName(older)]
    for n, wave in enumerate(waves):
        wave.coalesce(1).write.parquet(f"{landing}/{n}")
        start_report_refresh(spark, landing, store, str(tmp_path / "progress"), cin, ali, watch).awaitTermination()
    everything = older.unionByName(newer).unionByName(following)
    governing = sessions.governing_sessions(everything)
    wanted = {
        **{table: presale.presale_kpis(everything, cin, ali, level) for level, table in PRESALE_TABLES.items()},
        "red_film_data": compliance.watchlist_counts(governing, watch, ali, cin),
        "red_film_abnormal": compliance.watchlist_exceptions(governing, watch, ali, cin),
        "film_session_status": coverage.status_counts(everything, cin, ali),
        "not_open_film_cinema": coverage.unscheduled_films(everything, cin, ali),
        "film_feature_check": compliance.tag_audit(everything, cin),
    }
    for table, want in wanted.items():
        got = store.read(table).select(*want.columns).collect()
        assert sorted(got, key=repr) == sorted(want.collect(), key=repr), table
