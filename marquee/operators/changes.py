"""What each arriving snapshot changes in the cinema KPIs.

A snapshot restates the business days from its fetch date to three weeks ahead. Before it came, those
days were reported from the snapshot before it. So its changes are its own sums less those of that
snapshot: every session is added by its snapshot and taken back by the next one, in one aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from marquee.operators import sessions
from marquee.operators.titles import with_film
from marquee.schemas import MEASURES, SCREENING_COLUMNS

SNAPSHOT = ("fetch_date", "snapshot_ts")
GROUP = ("op_date", "source_cinema", "film")


def kpi_changes(screenings: DataFrame, cinemas: DataFrame, aliases: DataFrame) -> DataFrame:
    """Signed changes of sessions, people, seats and box office per snapshot, day, cinema and film.

    Groups that a snapshot leaves as they were have no row. A snapshot landed twice counts once.
    """
    in_order = Window.orderBy(*SNAPSHOT)
    # one row per snapshot taken: a few per day
    following = screenings.select(*SNAPSHOT).distinct().select(
        *SNAPSHOT, *[F.lead(c).over(in_order).alias(f"next_{c}") for c in SNAPSHOT])
    rows = sessions.within_horizon(sessions.with_business_date(screenings))
    told = sessions.without_repeats(sessions.active(rows).select(*SCREENING_COLUMNS, "op_date"))
    added = F.struct(*SNAPSHOT, F.lit(1).alias("sign"))
    taken_back = F.struct(*[F.col(f"next_{c}").alias(c) for c in SNAPSHOT], F.lit(-1).alias("sign"))
    effect = F.explode(F.array(added, F.when(F.col("op_date") >= F.col("next_fetch_date"), taken_back)))
    signed = with_film(told, aliases).where(F.col("film").isNotNull()) \
        .join(cinemas.select("source_cinema"), "source_cinema", "left_semi") \
        .join(F.broadcast(following), list(SNAPSHOT)) \
        .select(*GROUP, F.lit(1).alias("session"), "people", "seats", "bo", effect.alias("by")) \
        .where(F.col("by").isNotNull())
    changes = signed.groupBy(*[F.col(f"by.{c}").alias(c) for c in SNAPSHOT], *GROUP).agg(*[
        F.coalesce(F.sum(F.col(m) * F.col("by.sign")), F.lit(0))
        .cast("decimal(18,2)" if m == "bo" else "bigint").alias(f"{m}_change") for m in MEASURES])
    return changes.where(" or ".join(f"{m}_change <> 0" for m in MEASURES))
