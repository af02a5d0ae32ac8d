"""Ticket prices of the chain's cinemas against their competitors.

The price feed arrives as pages, each holding an array of screenings. A page
may be received twice, fail (status other than 1) or list a cinema with no
screenings. Competitor lists name owners by cinema code; a placeholder
"merged site" code stands for several real cinemas, which inherit its
competitors.

The feed is the large side. It is joined to the comparison pairs (one row per
owner and competitor: dimension sized) with an inner join, so the feed is
never shuffled to meet the pairs and a busy competitor cannot skew a task;
pairs with no feed rows are added back by an anti join on the feed's
distinct cinema codes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marquee.constants import RELATION_COMPETITOR, RELATION_OWN
from marquee.functions import calendar_date, r2, safe_div
from marquee.operators.groups import connected_groups
from marquee.operators.sessions import active, newest_snapshots
from marquee.operators.titles import with_film
from marquee.schemas import PRICE_PAGE, PRICE_ROW

PAIR_COLUMNS = ["cinema_code", "cinema", "compete_cinema_code", "compete_cinema_name",
                "compete_relation", "city", "film_center"]
FEED_COLUMNS = ["movie_name", "show_date", "show_time", "price", "sold_count", "hall_name",
                "seats", "version"]
PRICE_COLUMNS = [*PAIR_COLUMNS, *FEED_COLUMNS, "fetch_date"]


def dedupe(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Exact duplicate rows removed; nulls compare equal."""
    return df.dropDuplicates(columns) if columns else df.dropDuplicates()


def read_price_pages(spark, path: str) -> DataFrame:
    """Landed price-feed pages (JSON lines, one page per line) with the declared nested schema.

    ``unreadable`` holds the text of lines that are no such page; their fetch date is taken from the
    text if it is there.
    """
    pages = spark.read.schema(StructType([*PRICE_PAGE.fields, StructField("unreadable", StringType())])) \
        .option("columnNameOfCorruptRecord", "unreadable").json(path)
    named = F.regexp_extract("unreadable", r'"fetch_date"\s*:\s*"(\d{4}-\d{2}-\d{2})', 1)
    return pages.withColumn("fetch_date", F.coalesce("fetch_date", F.try_to_date(F.nullif(named, F.lit("")))))


def page_counts(pages: DataFrame) -> DataFrame:
    """Per pull of ``pages``: pages received and repeated, page numbers without a valid page, and the
    screenings listed on its different valid pages, in all and without a price."""
    copies = pages.groupBy(*pages.columns).agg(F.count(F.lit(1)).alias("n"))
    valid = F.coalesce((F.col("status") == 1) & F.col("data").isNotNull(), F.lit(False))
    listed = F.when(valid, F.filter("data", lambda row: row.isNotNull()))
    per_page = copies.select("fetch_date", "page", "n", valid.alias("valid"), listed.alias("listed")) \
        .groupBy("fetch_date", "page").agg(
            F.sum("n").alias("received"), F.count(F.lit(1)).alias("different"), F.max("valid").alias("valid"),
            F.coalesce(F.sum(F.array_size("listed")), F.lit(0)).cast("bigint").alias("listings"),
            F.coalesce(F.sum(F.array_size(F.filter("listed", lambda row: row["price"].isNull()))), F.lit(0)).cast("bigint").alias("unpriced"))
    return per_page.groupBy("fetch_date").agg(
        F.sum("received").alias("received"), F.sum(F.col("received") - F.col("different")).alias("repeated"),
        F.count_if(~F.col("valid")).alias("failed"), F.sum("listings").alias("listings"), F.sum("unpriced").alias("unpriced"))


def latest_pull_date(price_pages: DataFrame):
    """The greatest fetch date of the feed (one scalar)."""
    return price_pages.agg(F.max("fetch_date")).first()[0]


def latest_pull(price_pages: DataFrame, pull_date=None) -> DataFrame:
    """Pages of one pull, by default the latest; the date filter reaches the scan."""
    pull_date = pull_date or latest_pull_date(price_pages)
    return price_pages.where(F.col("fetch_date") == F.lit(pull_date))


def flatten_pages(pages: DataFrame) -> DataFrame:
    """One row per listed screening of every valid page; repeats kept."""
    valid = pages.where(F.col("status") == 1)
    fields = [f.name for f in PRICE_ROW.fields]
    return valid.select(F.explode("data").alias("row"), "fetch_date").select(
        *[F.col(f"row.{f}").alias(f) for f in fields], "fetch_date")


def price_feed_flatten(price_pages: DataFrame, pull_date=None) -> DataFrame:
    """The latest pull's valid pages flattened to one row per screening."""
    return flatten_pages(latest_pull(price_pages, pull_date))


def merged_site_expansion(competitors: DataFrame, merged_sites: DataFrame) -> DataFrame:
    """Competitor rows with placeholder site codes replaced by the real cinemas."""
    sites = merged_sites.select(F.col("site_code").alias("_site"),
                                F.col("cinema_code").alias("_code"),
                                F.col("cinema").alias("_cinema"))
    plain = competitors.join(sites, competitors["cinema_code"] == sites["_site"], "left_anti")
    expanded = competitors.join(sites, competitors["cinema_code"] == sites["_site"], "inner").select(
        F.col("_code").alias("cinema_code"), F.col("_cinema").alias("cinema"),
        "compete_cinema_code", "compete_cinema_name")
    return plain.select("cinema_code", "cinema", "compete_cinema_code",
                        "compete_cinema_name").unionByName(expanded)


def comparison_pairs(cinemas: DataFrame, competitors: DataFrame,
                     merged_sites: DataFrame) -> DataFrame:
    """Each operating cinema with itself (own) and its competitors, owner's area attached."""
    owners = cinemas.where(F.col("op_status") == 1).select(
        "cinema_code", F.col("cinema").alias("_owner"), "city", "film_center")
    own = owners.select(
        "cinema_code", F.col("_owner").alias("cinema"),
        F.col("cinema_code").alias("compete_cinema_code"),
        F.col("_owner").alias("compete_cinema_name"),
        F.lit(RELATION_OWN).alias("compete_relation"), "city", "film_center")
    rivals = merged_site_expansion(competitors, merged_sites).join(
        owners.drop("_owner"), "cinema_code", "inner").select(
        "cinema_code", "cinema", "compete_cinema_code", "compete_cinema_name",
        F.lit(RELATION_COMPETITOR).alias("compete_relation"), "city", "film_center")
    return own.unionByName(rivals).dropDuplicates()


def _parse_showtime(feed: DataFrame) -> DataFrame:
    shown = F.try_to_timestamp(F.col("showtime"), F.lit("yyyy-MM-dd HH:mm:ss"))
    return feed.withColumns({
        "show_date": F.to_date(shown),
        "show_time": F.date_format(shown, "HH:mm:ss"),
    })


def competitor_prices(pairs: DataFrame, feed: DataFrame, fetch_date: dt.date) -> DataFrame:
    """Pairs joined to the feed on the competitor's code; pairs with no rows keep one null row.

    ``fetch_date`` is the pull date stamped on every row. ``pairs`` are distinct,
    so copies in the feed (a page received twice) are removed before the join
    multiplies its rows.
    """
    listed = _parse_showtime(feed).select(
        F.col("cinema_code").alias("compete_cinema_code"), *FEED_COLUMNS).dropDuplicates()
    matched = pairs.join(listed, "compete_cinema_code", "inner")
    codes = listed.select("compete_cinema_code").distinct()
    unmatched = pairs.join(codes, "compete_cinema_code", "left_anti").withColumns({
        c: F.lit(None).cast(t) for c, t in [
            ("movie_name", "string"), ("show_date", "date"), ("show_time", "string"),
            ("price", "decimal(10,2)"), ("sold_count", "bigint"), ("hall_name", "string"),
            ("seats", "bigint"), ("version", "string")]})
    rows = matched.unionByName(unmatched)
    return rows.select(*PAIR_COLUMNS, *FEED_COLUMNS,
                       F.lit(fetch_date).cast("date").alias("fetch_date"))


def price_search(prices: DataFrame, cinema_code: str, show_date: dt.date,
                 begin_time: str | None = None, end_time: str | None = None,
                 movie_name: str | None = None, relation: str | None = None) -> DataFrame:
    """One cinema's and its competitors' prices; every filter left out means no filter."""
    cond = (F.col("cinema_code") == F.lit(cinema_code)) & (F.col("show_date") == F.lit(show_date))
    if begin_time is not None:
        cond = cond & (F.col("show_time") >= F.lit(begin_time))
    if end_time is not None:
        cond = cond & (F.col("show_time") <= F.lit(end_time))
    if movie_name is not None:
        cond = cond & (F.col("movie_name") == F.lit(movie_name))
    if relation is not None:
        cond = cond & (F.col("compete_relation") == F.lit(relation))
    return prices.where(cond).orderBy("show_time", "compete_cinema_code", "movie_name",
                                      "hall_name", "price")


def priced_titles(prices: DataFrame, cinema_code: str, show_date: dt.date) -> DataFrame:
    """Distinct titles on sale at a cinema or its competitors on one show date."""
    return (prices.where((F.col("cinema_code") == F.lit(cinema_code))
                         & (F.col("show_date") == F.lit(show_date))
                         & F.col("movie_name").isNotNull())
            .select("movie_name").distinct())


def _title(name: str = "movie_name") -> Column:
    """A listed title without white space around it."""
    return F.regexp_replace(name, r"(?U)^\s+|\s+$", "")


def price_trend(pairs: DataFrame, pages: DataFrame) -> DataFrame:
    """Least and greatest price per pair, title and show date at every pull, and the change.

    Prices are aggregated and compared with the pull before per listed cinema, before the
    comparison pairs multiply them. A later pull never changes the rows of earlier ones.
    """
    listed = _parse_showtime(flatten_pages(pages)).select(
        F.col("cinema_code").alias("compete_cinema_code"), _title().alias("title"), "show_date",
        "fetch_date", "price").where("price is not null and title is not null and show_date is not null")
    pulls = listed.groupBy("compete_cinema_code", "title", "show_date", "fetch_date").agg(
        F.min("price").alias("min_price"), F.max("price").alias("max_price"))
    earlier = Window.partitionBy("compete_cinema_code", "title", "show_date").orderBy("fetch_date")
    moved = pulls.withColumn("previous_min_price", F.lag("min_price").over(earlier))
    keys = ["cinema_code", "compete_relation", "compete_cinema_code"]
    return moved.join(pairs.select(*keys).distinct(), "compete_cinema_code").select(
        *keys, "title", "show_date", "fetch_date", "min_price", "max_price", "previous_min_price",
        (F.col("min_price") - F.col("previous_min_price")).cast("decimal(11,2)").alias("price_change"))


def market_share(pairs: DataFrame, feed: DataFrame) -> DataFrame:
    """Each own cinema's share of showings, seats and tickets against all its competitors.

    Copies in the feed count once, and so does a competitor that is paired more than once. Sums
    are taken per listed cinema before the pairs multiply them.
    """
    listed = _parse_showtime(feed.drop("fetch_date").dropDuplicates()).where(
        F.col("movie_name").isNotNull() & F.col("showtime").isNotNull())
    sums = listed.groupBy(F.col("cinema_code").alias("compete_cinema_code"), "show_date",
                          _title().alias("title")).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("seats").alias("seats"), F.sum("sold_count").alias("sold"))
    own = F.col("cinema_code") == F.col("compete_cinema_code")
    sides = pairs.where(own | (F.col("compete_relation") == F.lit(RELATION_COMPETITOR))) \
        .select("cinema_code", "compete_cinema_code", own.alias("own")).distinct()
    measures = ("sessions", "seats", "sold")
    totals = sums.join(sides, "compete_cinema_code").groupBy("cinema_code", "show_date", "title").agg(*[
        F.coalesce(F.sum(F.when(side, F.col(m))), F.lit(0)).alias(f"{name}_{m}")
        for name, side in (("own", F.col("own")), ("competitor", ~F.col("own"))) for m in measures])
    return totals.select("*", *[
        r2(safe_div(f"own_{m}", F.col(f"own_{m}") + F.col(f"competitor_{m}")) * F.lit(100.0)).alias(share)
        for m, share in zip(measures, ("session_share", "seat_share", "sold_share"), strict=True)])


def competitor_price_gap(prices: DataFrame) -> DataFrame:
    """Lowest own price against lowest competitor price per cinema, show date and title."""
    rows = prices.where(F.col("price").isNotNull() & F.col("movie_name").isNotNull()).withColumn(
        "title", _title())
    own = F.col("compete_relation") == F.lit(RELATION_OWN)
    rival = F.col("compete_relation") == F.lit(RELATION_COMPETITOR)
    mins = rows.groupBy("cinema_code", "show_date", "title").agg(
        F.min(F.when(own, F.col("price"))).alias("own_min_price"),
        F.min(F.when(rival, F.col("price"))).alias("competitor_min_price"))
    both = mins.where(F.col("own_min_price").isNotNull()
                      & F.col("competitor_min_price").isNotNull())
    return both.withColumn(
        "price_gap", (F.col("own_min_price") - F.col("competitor_min_price")).cast("decimal(11,2)"))


def known_prices(pages: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per listed cinema, film and show date: ``pulls``, its least price at each pull that has one.

    A screening is listed for two weeks at most, so the pulls of a show date fit one short array.
    """
    keys = ["compete_cinema_code", "show_date", "fetch_date"]
    listed = _parse_showtime(flatten_pages(pages)).where("price is not null and show_date is not null") \
        .withColumnRenamed("cinema_code", "compete_cinema_code")
    raw = listed.groupBy(*keys, "movie_name").agg(F.min("price").alias("price"))
    least = with_film(raw, aliases, "movie_name").where(F.col("film").isNotNull()) \
        .groupBy(*keys, "film").agg(F.min("price").alias("price"))
    return least.groupBy("compete_cinema_code", "film", "show_date").agg(
        F.sort_array(F.collect_list(F.struct("fetch_date", "price"))).alias("pulls"))


def price_position(screenings: DataFrame, cinemas: DataFrame, aliases: DataFrame, pairs: DataFrame,
                   pages: DataFrame) -> DataFrame:
    """Average ticket price of each operating cinema against its cheapest competitor, as known then.

    For every snapshot day, film and show date, each competitor counts with its price in the latest
    pull up to that day. All pulls of a listing are in one row, so the join finds one row per
    competitor and picks the pull from it. Later pulls never change the rows of earlier days.
    """
    keys = ["fetch_date", "source_cinema", "show_date"]
    shown = active(newest_snapshots(screenings)).withColumn("show_date", calendar_date("show_ts"))
    sold = with_film(shown, aliases).groupBy(*keys, "film").agg(F.sum("bo").alias("bo"), F.sum("people").alias("people"))
    codes = cinemas.where(F.col("op_status") == 1).select("source_cinema", "cinema_code")
    own = sold.where(F.col("film").isNotNull() & (F.col("people") != 0)).join(codes, "source_cinema") \
        .withColumn("own_price", r2(safe_div("bo", "people")))
    rivals = pairs.where((F.col("compete_relation") == F.lit(RELATION_COMPETITOR))
                         & (F.col("compete_cinema_code") != F.col("cinema_code"))) \
        .select("cinema_code", "compete_cinema_code").distinct()
    seen = own.join(rivals, "cinema_code").join(known_prices(pages, aliases),
                                                ["compete_cinema_code", "film", "show_date"])
    known = F.element_at(F.filter("pulls", lambda pull: pull["fetch_date"] <= F.col("snapshot_day")), -1)
    seen = seen.withColumn("snapshot_day", F.col("fetch_date")).where(F.col("pulls")[0]["fetch_date"] <= F.col("fetch_date"))
    # the least price first, then the latest pull
    rank = F.struct(known["price"].alias("price"), (-F.unix_date(known["fetch_date"])).alias("age"))
    best = seen.groupBy(*keys, "film", "own_price").agg(F.min(rank).alias("best"))
    price = F.col("best.price")
    return best.select(*keys, "film", "own_price", price.alias("competitor_price"),
                       F.date_from_unix_date(-F.col("best.age")).alias("pull_date"),
                       r2(F.col("own_price") - price.cast("double")).alias("price_gap"))


def local_markets(pairs: DataFrame, cinemas: DataFrame) -> DataFrame:
    """Own and competing cinemas of each city that compete directly or through others.

    A market is named by its first code; a competitor of cinemas in two cities is in a market of each.
    """
    def cinema(code: str) -> Column:
        return F.struct("city", F.col(code).alias("cinema_code"))

    links = pairs.where(F.col("city").isNotNull()).select(
        cinema("cinema_code").alias("a"), cinema("compete_cinema_code").alias("b"))
    own = cinemas.where(F.col("op_status") == 1).select("cinema_code", F.lit(True).alias("is_own"))
    members = connected_groups(links).select("node.*", F.col("root.cinema_code").alias("market")) \
        .join(own, "cinema_code", "left").withColumn("is_own", F.coalesce("is_own", F.lit(False)))
    sizes = members.groupBy("city", "market").agg(
        F.count(F.lit(1)).alias("market_size"), F.count_if("is_own").alias("own_size"))
    return members.join(sizes, ["city", "market"]).select(
        "city", "cinema_code", "market", "is_own", "market_size", "own_size")
