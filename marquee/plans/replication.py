"""Keeping a second store of cinema KPIs current by sending only what changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from marquee.operators.changes import GROUP, SNAPSHOT, kpi_changes
from marquee.plans.jobs import Store
from marquee.schemas import MEASURES
from marquee.sources.sinks import replace_partitions

CHANGES = "film_cinema_changes"


def send_changes(screenings: DataFrame, cinemas: DataFrame, aliases: DataFrame, replica: Store,
                 since: dt.date | None = None) -> DataFrame:
    """Send the changes made by the snapshots of ``since`` and later days; return the changes sent.

    ``since`` defaults to the last day sent, whose later snapshots may have arrived meanwhile. The
    second store gains rows for changed groups only, in a slice per fetch date, and nothing else in it
    is written. Sending a day again replaces its slice, so a repeated run changes nothing.
    """
    sent = replica.exists(CHANGES)
    if since is None and sent:
        since = replica.read(CHANGES).agg(F.max("fetch_date")).first()[0]
    if since is not None:
        # the first snapshot sent changes what the one before it reported
        before = screenings.where(F.col("fetch_date") < F.lit(since)).agg(F.max("fetch_date")).first()[0]
        screenings = screenings.where(F.col("fetch_date") >= F.lit(before or since))
    changes = kpi_changes(screenings, cinemas, aliases)
    if since is not None:
        changes = changes.where(F.col("fetch_date") >= F.lit(since))
    changes = changes.checkpoint()
    replace_partitions(changes, replica.path(CHANGES), ["fetch_date"])
    if sent and since is not None:
        stored = replica.read(CHANGES)
        days = stored.where(F.col("fetch_date") >= F.lit(since)).select("fetch_date").distinct()
        for row in days.join(changes.select("fetch_date").distinct(), "fetch_date", "left_anti").collect():
            replace_partitions(stored.limit(0), replica.path(CHANGES), ["fetch_date"], {"fetch_date": row["fetch_date"]})
    return changes.select(*SNAPSHOT, *GROUP, *[f"{m}_change" for m in MEASURES])


def current_sums(replica: Store) -> DataFrame:
    """Sessions, people, seats and box office per day, cinema and film, as the changes add up."""
    sums = replica.read(CHANGES).groupBy(*GROUP).agg(*[F.sum(f"{m}_change").alias(m) for m in MEASURES])
    return sums.where(F.col("session") > 0)
