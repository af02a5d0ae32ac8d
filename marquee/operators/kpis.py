"""Film KPIs at chain, centre, city and cinema level.

For each day and area every film gets its session, admission, seat and box
office totals, its percentage share of the area's day, three efficiency ratios
of those shares and three unit metrics.

Plan shape, chosen for very large snapshot tables:

1. titles are cleaned and aliased where sessions are read, and sessions are counted and
   summed per (days, feed cinema, film) with a map-side partial aggregate: the shared
   *cinema measures*. A hot cinema or film never lands whole in one task, and sessions
   are shuffled once;
2. every level is a further aggregate of the cinema measures (joined to the
   cinema dimension for its area), and the area's day totals are a window
   over the already small level rows.

All four levels derive from the same cinema measures; a result holding several
levels checkpoints them once and reads them four times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marquee.functions import hour_minute, r2, safe_div
from marquee.functions.metrics import r2_sql, safe_div_sql
from marquee.operators.titles import with_film
from marquee.schemas import KPI_COLUMNS, MEASURES

OPERATING_DAYS = ("op_date", "fetch_date")
PRESALE_DAYS = ("presale_date", "fetch_date")

LEVEL_AREA = {"chain": None, "center": "film_center", "city": "city", "cinema": "source_cinema"}
LEVELS = tuple(LEVEL_AREA)


def cinema_measures(sessions: DataFrame, aliases: DataFrame,
                    days: tuple[str, ...] = OPERATING_DAYS) -> DataFrame:
    """Session count and sums per (days, ``source_cinema``, film), null films kept.

    ``people``, ``seats`` and ``bo`` sums ignore nulls and stay null when every
    input is null; level outputs turn that into 0.
    """
    return with_film(sessions, aliases).groupBy(*days, "source_cinema", "film").agg(
        F.count(F.lit(1)).alias("session"), F.sum("people").alias("people"),
        F.sum("seats").alias("seats"), F.sum("bo").alias("bo"))


def _level_rows(measures: DataFrame, group: list[str]) -> DataFrame:
    return measures.groupBy(*group, "film").agg(
        F.sum("session").alias("session"),
        F.coalesce(F.sum("people"), F.lit(0)).cast("bigint").alias("people"),
        F.coalesce(F.sum("seats"), F.lit(0)).cast("bigint").alias("seats"),
        F.coalesce(F.sum("bo"), F.lit(0)).cast("decimal(18,2)").alias("bo"))


def with_kpi_formulas(rows: DataFrame, parent: list[str]) -> DataFrame:
    """Shares of the parent's totals (over all its rows), then ratios and unit metrics.

    Rows with a null film take part in the parent totals and are dropped after.
    """
    day_area = ", ".join(f"`{c}`" for c in parent)
    totals = rows.selectExpr(
        "*", *[f"sum({m}) OVER (PARTITION BY {day_area}) AS _total_{m}" for m in MEASURES])
    kept = totals.where(F.col("film").isNotNull())
    shares = [f"{r2_sql(safe_div_sql(m, '_total_' + m) + ' * 100D')} AS {m}_percent"
              for m in MEASURES]
    shared = kept.selectExpr(*[f"`{c}`" for c in rows.columns], *shares)
    return shared.selectExpr(
        "*",
        f"{r2_sql(safe_div_sql('bo_percent', 'session_percent'))} AS supply_demand_ratio",
        f"{r2_sql(safe_div_sql('people_percent', 'seats_percent'))} AS arrange_film_effect",
        f"{r2_sql(safe_div_sql('bo_percent', 'seats_percent'))} AS arrange_film_benefit",
        f"{r2_sql(safe_div_sql('people', 'seats') + ' * 100D')} AS occupancy",
        f"{r2_sql(safe_div_sql('people', 'session'))} AS people_per_session",
        f"{r2_sql(safe_div_sql('bo', 'people'))} AS avg_price")


def _dimension(cinemas: DataFrame) -> DataFrame:
    return cinemas.select("source_cinema", "cinema", "city", "film_center")


def level_kpis(measures: DataFrame, cinemas: DataFrame, level: str,
               days: tuple[str, ...] = OPERATING_DAYS) -> DataFrame:
    """KPIs of one level from cinema measures, in the level's report column order."""
    days = list(days)
    if level == "chain":
        rows = _level_rows(measures.where(F.col("film").isNotNull()), days)
        return with_kpi_formulas(rows, days).select(*KPI_COLUMNS, *days)
    located = measures.join(_dimension(cinemas), "source_cinema", "inner")
    if level == "cinema":
        rows = _level_rows(located, [*days, "source_cinema", "cinema", "city", "film_center"])
        return with_kpi_formulas(rows, [*days, "source_cinema"]).select(
            "source_cinema", "cinema", "city", "film_center", *KPI_COLUMNS, *days)
    area = LEVEL_AREA[level]
    rows = _level_rows(located.where(F.col(area).isNotNull()), [*days, area])
    return with_kpi_formulas(rows, [*days, area]).select(area, *KPI_COLUMNS, *days)


def film_kpis(sessions: DataFrame, cinemas: DataFrame, aliases: DataFrame, level: str,
              days: tuple[str, ...] = OPERATING_DAYS) -> DataFrame:
    """KPIs per day, area and film for ``level`` in chain, center, city or cinema."""
    return level_kpis(cinema_measures(sessions, aliases, days), cinemas, level, days)


def film_kpis_all_levels(sessions: DataFrame, cinemas: DataFrame, aliases: DataFrame,
                         days: tuple[str, ...] = OPERATING_DAYS) -> DataFrame:
    """The four levels as one result with ``level`` and ``area`` columns.

    The cinema measures are computed once and pinned with a reliable
    checkpoint (they are aggregated, so small): each level pushes its own
    filters down, which would otherwise make Spark rescan the snapshots per
    level instead of sharing one exchange.
    """
    measures = cinema_measures(sessions, aliases, days).checkpoint()
    parts = []
    for level, area in LEVEL_AREA.items():
        rows = level_kpis(measures, cinemas, level, days)
        area_col = F.lit(None).cast("string") if area is None else F.col(area)
        parts.append(rows.select(F.lit(level).alias("level"), area_col.alias("area"),
                                 *KPI_COLUMNS, *days))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def week_kpis(sessions: DataFrame, cinemas: DataFrame, aliases: DataFrame) -> DataFrame:
    """The four levels summed over ISO weeks; ``week_start`` is the Monday.

    Shares and ratios are recomputed from the week's sums, never averaged from days.
    """
    monday = F.date_sub("op_date", F.weekday("op_date"))
    weekly = film_kpis_all_levels(sessions.withColumn("week_start", monday), cinemas, aliases,
                                  ("week_start",))
    return weekly.select("week_start", "level", "area", *KPI_COLUMNS)


def base_measures(sessions: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per business day, feed cinema and non-null film: count and sums (0 when all null)."""
    measures = cinema_measures(sessions, aliases).where(F.col("film").isNotNull())
    return measures.select(
        "op_date", "source_cinema", "film", "session",
        F.coalesce("people", F.lit(0)).cast("bigint").alias("people"),
        F.coalesce("seats", F.lit(0)).cast("bigint").alias("seats"),
        F.coalesce("bo", F.lit(0)).cast("decimal(18,2)").alias("bo"))


def unit_metrics(base: DataFrame) -> DataFrame:
    """Occupancy, admissions per session and average price of base measure rows."""
    return base.select(
        "op_date", "source_cinema", "film",
        r2(safe_div("people", "seats") * F.lit(100.0)).alias("occupancy"),
        r2(safe_div("people", "session")).alias("people_per_session"),
        r2(safe_div("bo", "people")).alias("avg_price"))


def efficiency_indexes(chain: DataFrame) -> DataFrame:
    """The three ratios of chain rows, recomputed from their rounded shares."""
    return chain.select(
        "op_date", "film",
        r2(safe_div("bo_percent", "session_percent")).alias("supply_demand_ratio"),
        r2(safe_div("people_percent", "seats_percent")).alias("arrange_film_effect"),
        r2(safe_div("bo_percent", "seats_percent")).alias("arrange_film_benefit"))


def session_detail(sessions: DataFrame, cinemas: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per governing active session with its area and unit metrics."""
    rows = with_film(sessions, aliases)
    rows = rows.join(_dimension(cinemas), "source_cinema", "left")
    people = F.coalesce("people", F.lit(0))
    return rows.select(
        "source_cinema", "cinema", "city", "film_center", "hall", "film",
        hour_minute("show_ts").alias("session_time"), "bo", "people",
        r2(safe_div(F.coalesce("bo", F.lit(0)), people)).alias("avg_price"), "seats",
        r2(safe_div(people, F.coalesce("seats", F.lit(0))) * F.lit(100.0)).alias("occupancy"),
        "session_status", "op_date", "fetch_date")
