"""Accuracy of the next-day box-office forecast, and of stored forecasts."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from marquee.operators import forecast
from marquee.plans import queries as Q
from marquee.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_beats_a_split_by_sessions(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    keys = ["fetch_date", "source_cinema", "film"]
    made = Q.box_office_forecast(spark, root).toPandas()
    assert len(made) > 100 and not made.duplicated(keys).any()
    known = forecast.forecast_examples(*(read_table(spark, root, t) for t in (
        "screenings", "cinemas", "title_aliases"))).where(F.col("actual_bo").isNotNull()).toPandas()
    rows = made.merge(known, on=keys)
    day = rows.groupby("fetch_date")
    split = day["actual_bo"].transform("sum") * rows["session"] / day["session"].transform("sum")
    model = (rows["predict_bo"].astype(float) - rows["actual_bo"]).abs().sum()
    assert model <= 0.8 * (split - rows["actual_bo"]).abs().sum()


def test_later_snapshots_leave_earlier_forecasts_alone(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    screenings, *rest = (read_table(spark, root, t) for t in (
        "screenings", "cinemas", "title_aliases", "forecasts"))
    latest = screenings.agg(F.max("fetch_date")).first()[0]
    cut = latest - dt.timedelta(days=2)

    def forecasts(rows):
        made = forecast.box_office_forecast(rows, *rest)
        return sorted(map(repr, made.where(F.col("fetch_date") == F.lit(cut)).collect()))

    found = forecasts(screenings)
    assert found and found == forecasts(screenings.where(F.col("fetch_date") <= F.lit(cut)))
