"""Report lookups: filtering, row security, numbering, paging, totals and pickers.

Row security is applied before counting or paging, so counts and pages only
ever describe rows the user may see.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from marquee.constants import DEFAULT_PAGE_SIZE
from marquee.schemas import KPI_COLUMNS, MEASURES
from marquee.session import checkpoint_root


def scope_rows(df: DataFrame, grants: DataFrame, username: str) -> DataFrame:
    """Rows ``username`` may see: admin all, city or cinema users their own area.

    ``username`` is unique among grants, so the broadcast side is at most one
    row. An unknown user, another role, or a table without the role's area
    column yields no rows.
    """
    grant = grants.where(F.col("username") == F.lit(username)).select(
        F.col("role").alias("_role"), F.col("area").alias("_area"))
    visible = F.col("_role") == F.lit("admin")
    for role, column in (("city", "city"), ("cinema", "cinema")):
        if column in df.columns:
            visible = visible | ((F.col("_role") == F.lit(role)) & (df[column] == F.col("_area")))
    return df.join(F.broadcast(grant), visible, "left_semi")


def number_rows(df: DataFrame, order: list[Column], name: str = "row_no") -> DataFrame:
    """Number rows 1..n in ``order`` without gathering them in one task.

    Rows are range-partitioned and sorted in their partitions, then pinned with
    a reliable checkpoint so partition contents cannot change between the two
    uses below. Each row's number is its position inside its partition plus
    the sizes of all earlier partitions (a table of one row per partition).
    """
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    pinned = ranged.withColumns({
        "_part": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}).checkpoint()
    sizes = pinned.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # position inside the partition: the id's low 33 bits count rows from 0
    local = F.col("_id") - F.shiftleft(F.col("_part").cast("bigint"), 33) + F.lit(1)
    numbered = pinned.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + local).cast("bigint"))
    return numbered.drop("_part", "_id", "_offset")


def paginate(df: DataFrame, order: list[Column], page: int = 1,
             size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """One 1-based page of ``df`` in ``order`` (which should end in a unique tie-break).

    Planned as a per-partition top-(page * size) followed by a small merge.
    """
    return df.orderBy(*order).offset((page - 1) * size).limit(size)


def daily_report(city_kpis: DataFrame, op_date: dt.date, city: str,
                 film: str | None = None) -> DataFrame:
    """One day of the city KPI report for one city, busiest films first, numbered.

    One city-day holds at most one row per title showing that day.
    """
    cond = (F.col("op_date") == F.lit(op_date)) & (F.col("city") == F.lit(city))
    if film is not None:
        cond = cond & (F.col("film") == F.lit(film))
    order = Window.partitionBy("op_date", "city").orderBy(F.desc("session"), F.asc("film"))
    rows = city_kpis.where(cond).withColumn("row_no", F.row_number().over(order).cast("bigint"))
    return rows.select("row_no", "city", *KPI_COLUMNS, "op_date", "fetch_date")


def report_page(report: DataFrame, page: int = 1, size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Rows ``(page-1)*size+1`` .. ``page*size`` of a numbered report."""
    first = (page - 1) * size + 1
    return report.where(F.col("row_no").between(first, first + size - 1))


def report_count(report: DataFrame) -> DataFrame:
    """Number of rows matching the filters (all pages)."""
    return report.agg(F.count(F.lit(1)).alias("n"))


def range_report(city_kpis: DataFrame, start: dt.date, end: dt.date, city: str) -> DataFrame:
    """City KPI rows over an inclusive date range; the area filters rows and count alike."""
    return city_kpis.where(F.col("op_date").between(F.lit(start), F.lit(end))
                           & (F.col("city") == F.lit(city)))


def report_totals(report: DataFrame) -> DataFrame:
    """Additive measures summed over the whole filtered result, with its row count."""
    return report.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.sum(m).cast("bigint").alias(m) for m in MEASURES if m != "bo"],
        F.sum("bo").cast("decimal(18,2)").alias("bo"))


def sort_report(detail: DataFrame, op_date: dt.date) -> DataFrame:
    """One day of session detail in display order: area descending, hall and time ascending."""
    rows = detail.where(F.col("op_date") == F.lit(op_date))
    order = [F.desc_nulls_last("film_center"), F.desc_nulls_last("city"),
             F.desc_nulls_last("cinema"), F.asc_nulls_last("hall"),
             F.asc_nulls_last("session_time"),
             *[F.asc_nulls_last(c) for c in ("film", "source_cinema", "session_status",
                                              "seats", "people", "bo")]]
    numbered = number_rows(rows, order)
    return numbered.select("row_no", *detail.columns)


def order_by_area(city_kpis: DataFrame, cities: list[str]) -> DataFrame:
    """City KPI rows of the listed cities, numbered by list position, day, sessions."""
    listed = F.array(*[F.lit(c) for c in cities])
    rows = city_kpis.where(F.col("city").isin(cities)).withColumn(
        "_pos", F.array_position(listed, F.col("city")))
    order = [F.asc("_pos"), F.asc("op_date"), F.desc("session"), F.asc("film")]
    return number_rows(rows, order).select("row_no", "city", *KPI_COLUMNS, "op_date", "fetch_date")


def listed_areas(city_kpis: DataFrame, cities: list[str]) -> DataFrame:
    """City KPI rows whose city is listed; a repeated list entry repeats nothing."""
    return city_kpis.where(F.col("city").isin(sorted(set(cities)))).select(
        "city", "film", "session", "op_date", "fetch_date")


def top_films(city_kpis: DataFrame, op_date: dt.date, city: str, k: int = 10) -> DataFrame:
    """The ``k`` titles with most sessions for one day and city."""
    rows = city_kpis.where((F.col("op_date") == F.lit(op_date)) & (F.col("city") == F.lit(city)))
    order = Window.partitionBy("op_date", "city").orderBy(F.desc("session"), F.asc("film"))
    ranked = rows.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select("rank", "film", "session")


def child_areas(cinemas: DataFrame, center: str, city: str) -> DataFrame:
    """Cities of a centre (any status) and operating cinemas of a city."""
    cities = cinemas.where((F.col("film_center") == F.lit(center)) & F.col("city").isNotNull()) \
        .select(F.lit("city").alias("kind"), F.col("city").alias("name"))
    halls = cinemas.where((F.col("op_status") == 1) & (F.col("city") == F.lit(city))) \
        .select(F.lit("cinema").alias("kind"), F.col("cinema").alias("name"))
    return cities.unionByName(halls).distinct()


def search_titles(city_kpis: DataFrame, op_date: dt.date, city: str, keyword: str) -> DataFrame:
    """Titles of one day and city containing ``keyword`` literally, ignoring case."""
    rows = city_kpis.where((F.col("op_date") == F.lit(op_date)) & (F.col("city") == F.lit(city)))
    hit = F.lower(F.col("film")).contains(F.lower(F.lit(keyword)))
    return rows.where(hit).select("film").distinct()


def forecast_report(forecasts: DataFrame, predict_date: dt.date, fetch_date: dt.date,
                    city: str) -> DataFrame:
    """Stored forecasts for one predicted day and city, largest predicted share first."""
    rows = forecasts.where((F.col("predict_date") == F.lit(predict_date))
                           & (F.col("fetch_date") == F.lit(fetch_date))
                           & (F.col("city") == F.lit(city)))
    return rows.orderBy(F.desc_nulls_last("predict_bo_percent"), "cinema", "film")


def record_load(screenings: DataFrame) -> DataFrame:
    """Per fetch date loaded, the time of its newest snapshot."""
    return screenings.groupBy("fetch_date").agg(F.max("snapshot_ts").alias("update_time"))


def last_refresh(loads: DataFrame) -> DataFrame:
    """The load with the greatest update time."""
    return loads.agg(F.max_by("fetch_date", "update_time").alias("fetch_date"),
                     F.max("update_time").alias("update_time"))
