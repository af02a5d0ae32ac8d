"""Next-day box-office forecast per cinema and film, and how well stored forecasts did.

On fetch date f the newest snapshot shows what day f took and what is already on sale for
f + 1. The final box office of a day is what the newest snapshot of that day reports. Every
fetch date has its own model, a ridge regression fitted on the days known by then, so later
snapshots never change an earlier prediction.

Spark builds the examples and one small matrix of sums per day; only these reach the driver.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from marquee.functions import r2, safe_div
from marquee.operators.kpis import cinema_measures
from marquee.operators.sessions import active, governing_sessions, newest_snapshots, with_business_date
from marquee.session import checkpoint_root

# Each feature is an estimate of the day's box office, so the weights are shares that start out
# at START and move as days become known.
FEATURES = ("presale_bo", "film_pace", "cinema_pace", "own_pace")
START = np.array([0.0, 0.4, 0.3, 0.3])
PENALTY = 0.02


def _pace(today: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Box office per session of day f for each of ``keys``."""
    return today.groupBy("fetch_date", *keys).agg(
        (F.sum("bo") / F.sum("session")).alias(name))


def forecast_examples(screenings: DataFrame, cinemas: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per (fetch date, cinema, film) on sale for the next day: features and outcome.

    ``actual_bo`` is null while the predicted day has no snapshot, and 0 if it has one without
    the film. Paces are box office per session of the day before, times the sessions planned.
    """
    checkpoint_root(screenings.sparkSession)
    rows = active(with_business_date(newest_snapshots(screenings)))
    near = rows.where(F.col("op_date").between(F.col("fetch_date"), F.date_add("fetch_date", 1)))
    seen = cinema_measures(near, aliases).where(F.col("film").isNotNull()) \
        .join(cinemas.select("source_cinema"), "source_cinema", "left_semi") \
        .withColumn("bo", F.coalesce(F.col("bo").cast("double"), F.lit(0.0))).checkpoint()
    today = seen.where(F.col("op_date") == F.col("fetch_date"))
    out = seen.where(F.col("op_date") > F.col("fetch_date")).select(
        "fetch_date", F.col("op_date").alias("predict_date"), "source_cinema", "film", "session",
        F.col("bo").alias("presale_bo"))
    for name, keys in (("chain", []), ("film_pace", ["film"]), ("cinema_pace", ["source_cinema"]),
                       ("own_pace", ["source_cinema", "film"])):
        out = out.join(_pace(today, keys, name), ["fetch_date", *keys], "left")
    known = F.coalesce("chain", F.lit(0.0))
    film, cinema = F.coalesce("film_pace", known), F.coalesce("cinema_pace", known)
    # A film that the cinema did not show yet: the film's pace, scaled by how busy the cinema is.
    own = F.coalesce("own_pace", F.when(known > 0, film * cinema / known), F.lit(0.0))
    out = out.withColumns({"film_pace": film * F.col("session"), "cinema_pace": cinema * F.col("session"),
                           "own_pace": own * F.col("session")})
    final = today.select("source_cinema", "film", F.col("fetch_date").alias("predict_date"),
                         F.col("bo").alias("_bo"))
    days = today.select(F.col("fetch_date").alias("predict_date")).distinct().withColumn("_over", F.lit(True))
    return out.join(final, ["source_cinema", "film", "predict_date"], "left") \
        .join(days, "predict_date", "left") \
        .withColumn("actual_bo", F.when(F.col("_over"), F.coalesce("_bo", F.lit(0.0)))) \
        .select("fetch_date", "predict_date", "source_cinema", "film", "session", *FEATURES, "actual_bo")


def fit_by_day(examples: DataFrame, fetch_dates: list[dt.date]) -> dict[dt.date, np.ndarray]:
    """Weights for each fetch date from the days that were over by then."""
    xs = F.array(*FEATURES)
    # Large and small cinemas count alike: an example weighs less the more it is expected to take.
    weight = F.lit(1.0) / (F.lit(1.0) + sum((F.col(f) for f in FEATURES), F.lit(0.0)))

    def total(product: Column) -> Column:
        return F.sum(product * weight)

    size = len(FEATURES)
    sums = [total(xs[i] * xs[j]) for i in range(size) for j in range(size)]
    sums += [total(xs[i] * F.col("actual_bo")) for i in range(size)]
    per_day = examples.where(F.col("actual_bo").isNotNull()).groupBy("predict_date").agg(
        F.array(*sums).alias("sums")).collect()
    weights = {}
    for day in fetch_dates:
        known = sum((np.array(r.sums) for r in per_day if r.predict_date <= day),
                    np.zeros(size * size + size))
        gram, target = known[:size * size].reshape(size, size), known[size * size:]
        ridge = (PENALTY * np.trace(gram) / size + 1e-9) * np.eye(size)
        weights[day] = START + np.linalg.solve(gram + ridge, target - gram @ START)
    return weights


def box_office_forecast(screenings: DataFrame, cinemas: DataFrame, aliases: DataFrame,
                        forecasts: DataFrame, days: int = 7) -> DataFrame:
    """Forecasts made on the latest fetch date and the ``days`` before it, each for the next day.

    ``predict_bo_percent`` is the film's share of its cinema's predicted day, and
    ``stored_predict_bo`` the least stored forecast for the same cinema, film and dates.
    """
    examples = forecast_examples(screenings, cinemas, aliases).checkpoint()
    latest = screenings.agg(F.max("fetch_date")).first()[0]
    made = [latest - dt.timedelta(days=i) for i in range(days, -1, -1)] if latest else []
    estimate = F.lit(None).cast("double")
    for day, weights in fit_by_day(examples, made).items():
        value = sum((F.lit(float(w)) * F.col(f) for w, f in zip(weights, FEATURES, strict=True)), F.lit(0.0))
        estimate = F.when(F.col("fetch_date") == F.lit(day), value).otherwise(estimate)
    scored = examples.where(F.col("fetch_date").isin(made)).withColumn(
        "predict_bo", F.round(F.greatest(estimate, F.lit(0.0)), 2).cast("decimal(18,2)"))
    totals = scored.groupBy("fetch_date", "source_cinema").agg(F.sum("predict_bo").alias("_total"))
    stored = forecasts.groupBy("cinema", "film", "predict_date", "fetch_date").agg(
        F.min("predict_bo").alias("stored_predict_bo"))
    return scored.join(totals, ["fetch_date", "source_cinema"]) \
        .join(cinemas.select("source_cinema", "cinema", "city", "film_center"), "source_cinema") \
        .join(stored, ["cinema", "film", "predict_date", "fetch_date"], "left") \
        .select("source_cinema", "cinema", "city", "film_center", "film", "predict_bo",
                r2(safe_div("predict_bo", "_total") * F.lit(100.0)).alias("predict_bo_percent"),
                "stored_predict_bo", "predict_date", "fetch_date")


def forecast_accuracy(forecasts: DataFrame, screenings: DataFrame, cinemas: DataFrame,
                      aliases: DataFrame) -> DataFrame:
    """Stored forecasts against what each cinema took, once the predicted day is over.

    One row per cinema and pair of dates. Repeated forecast rows count once; a film that took
    nothing counts as 0, and films without a forecast don't count.
    """
    over = screenings.select(F.col("fetch_date").alias("predict_date")).distinct()
    made = forecasts.where(F.col("predict_bo").isNotNull()).distinct() \
        .join(over, "predict_date", "left_semi")
    taken = cinema_measures(governing_sessions(screenings), aliases) \
        .join(cinemas.select("source_cinema", "cinema"), "source_cinema") \
        .groupBy("cinema", "film", F.col("op_date").alias("predict_date")).agg(F.sum("bo").alias("bo"))
    rows = made.join(taken, ["cinema", "film", "predict_date"], "left") \
        .withColumn("actual", F.coalesce("bo", F.lit(0)).cast("decimal(18,2)"))
    money = "decimal(28,2)"
    out = rows.groupBy("cinema", "predict_date", "fetch_date").agg(
        F.count(F.lit(1)).alias("forecasts"), F.sum("predict_bo").cast(money).alias("predict_bo"),
        F.sum("actual").cast(money).alias("actual_bo"),
        F.sum(F.abs(F.col("predict_bo") - F.col("actual"))).cast(money).alias("abs_error"))
    return out.withColumn("error_percent", r2(safe_div("abs_error", "actual_bo") * F.lit(100.0)))
