"""A small cinema chain built in the tests; every row is made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from marquee.schemas import CINEMAS, SCREENINGS, TITLE_ALIASES, WATCHLIST

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
SNAP = dt.datetime(2024, 1, 1, 23, 0, 0)

CINEMA_ROWS = [
    ("POS-A", "A", "C-A", "X", "South", 1),
    ("POS-B", "B", "C-B", "X", "South", 1),
    ("POS-C", "C", "C-C", "Y", "North", 1),
    ("POS-D", "D", "C-D", "Y", "North", 0),
]

# (source_cinema, film_raw, show_ts, status, bo, people, seats, film_feature)
SESSION_ROWS = [
    ("POS-A", "星河（数字）", dt.datetime(2024, 1, 1, 6, 0, 0), "开启", 400, 10, 100, "数字2D|国语"),
    ("POS-A", "星 河（数字3D）", dt.datetime(2024, 1, 1, 7, 0, 0), "开启", 900, 20, 100, "数字3D"),
    ("POS-A", "远山 (preview)", dt.datetime(2024, 1, 1, 22, 59, 59), "已计划", 0, 0, 50, None),
    ("POS-B", "星河（数字3D）", dt.datetime(2024, 1, 1, 23, 0, 0), "已批准", 0, 0, 200, "数字3D|国语"),
    ("POS-B", "远山（数字3D）", dt.datetime(2024, 1, 2, 5, 59, 59), "开启", 35, 1, 800, "数字2D|国语"),
    ("POS-B", "远山（数字）", dt.datetime(2024, 1, 2, 6, 0, 0), "开启", 0, 0, 0, "数字2D|国语|英语"),
    ("POS-Z", "星河（CINITY）", dt.datetime(2024, 1, 1, 12, 0, 0), "开启", 250, 5, 50, "CINITY2D|国语"),
    ("POS-A", "星河（数字）", dt.datetime(2024, 1, 1, 15, 0, 0), "已取消", 999, 9, 100, "数字2D|国语"),
]


def screening(source, film_raw, show_ts, status, bo, people, seats, feature,
              fetch_date=D1, snapshot_ts=SNAP, hall="H1"):
    occupancy = round(people / seats * 100, 2) if seats else 0.0
    return (source, hall, film_raw, show_ts, status, Decimal(bo).quantize(Decimal("0.01")),
            people, seats, occupancy, feature, snapshot_ts, "1", fetch_date)


def screenings(spark, rows=None):
    data = [screening(*r) for r in (rows or SESSION_ROWS)]
    return spark.createDataFrame(data, SCREENINGS)


def cinemas(spark):
    return spark.createDataFrame(CINEMA_ROWS, CINEMAS)


def aliases(spark, pairs=()):
    return spark.createDataFrame(list(pairs), TITLE_ALIASES)


def watchlist(spark, films=("星河",)):
    return spark.createDataFrame([(f,) for f in films], WATCHLIST)
