"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("screenings", "cinemas", "competitors", "merged_sites", "price_pages", "price_history", "watchlist",
          "title_aliases", "suspended_cinemas", "user_grants", "forecasts")


def data_root(sf: str) -> str:
    """Folder of one scale factor below ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, float, decimal.Decimal, np.integer, np.floating)):
        return round(float(v), 6)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        v = pd.Timestamp(v)
        return v.date().isoformat() if v == v.normalize() else v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return str(v)


def rows(pdf: pd.DataFrame) -> list[tuple]:
    """Rows as normalised tuples, sorted, so results compare as multisets."""
    values = pdf.astype(object).values.tolist()
    return sorted((tuple(_norm(v) for v in r) for r in values), key=repr)


def assert_same(spark_df, duck_pdf: pd.DataFrame) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(duck_pdf.columns)
    a, b = rows(got), rows(duck_pdf)
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(
            f"{len(a)} vs {len(b)} rows; only in Spark: {sorted(sa - sb, key=repr)[:3]};"
            f" only in SQL: {sorted(sb - sa, key=repr)[:3]}")
