"""Days on which a film's share of admissions shifted to a new level."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

LEAST_DAYS = 7
BREAKS = "film string, break_date date, mean_before double, mean_after double"


def best_cuts(values: np.ndarray) -> list[int]:
    """Where to cut a series so that squared deviations from the stretches' means, plus a penalty per
    cut, are least; among equals the fewest cuts, then the earliest first one.

    The penalty grows with the noise, taken from the differences between neighbours, so scaling a
    series moves no cut.
    """
    n = len(values)
    penalty = 3 * np.mean(np.diff(values) ** 2) / 2 * math.log(n)
    if penalty == 0:
        return []
    values = (values - values.mean()) / math.sqrt(penalty)
    sums, squares = (np.append(0, np.cumsum(x)) for x in (values, values ** 2))
    best: list[tuple] = [(0.0, 0, ())]
    for stop in range(1, n + 1):
        options = []
        for start in range(stop):
            cost, cuts, places = best[start]
            spread = squares[stop] - squares[start] - (sums[stop] - sums[start]) ** 2 / (stop - start)
            options.append((round(cost + max(spread, 0.0) + (start > 0), 9), cuts + (start > 0), (*places, start) if start else ()))
        best.append(min(options))
    return list(best[n][2])


def film_trend_breaks(chain: DataFrame, snapshot_days: DataFrame) -> DataFrame:
    """Breaks in each film's ``people_percent`` of the chain KPIs on days with a snapshot of their own.

    A film's series runs from its first to its last day, with 0 on days without it; one of fewer than
    ``LEAST_DAYS`` days has no breaks. One film's series has a value per day, so it fits a task.
    """
    shares = chain.join(snapshot_days.select(F.col("fetch_date").alias("op_date")).distinct(), "op_date", "left_semi") \
        .select("film", "op_date", "people_percent").checkpoint()
    # one entry per day of history
    calendar: list[dt.date] = sorted(r[0] for r in shares.select("op_date").distinct().collect())

    def breaks(rows: pd.DataFrame) -> pd.DataFrame:
        known = dict(zip(rows["op_date"], rows["people_percent"], strict=True))
        days = [day for day in calendar if min(known) <= day <= max(known)]
        values = np.array([known.get(day, 0.0) for day in days])
        edges = [0, *(best_cuts(values) if len(days) >= LEAST_DAYS else []), len(days)]
        means = [values[a:b].mean() for a, b in zip(edges, edges[1:])]
        return pd.DataFrame({"film": rows["film"].iloc[0], "break_date": pd.Series([days[i] for i in edges[1:-1]], dtype=object),
                             "mean_before": means[:-1], "mean_after": means[1:]})

    return shares.groupBy("film").applyInPandas(breaks, BREAKS)
