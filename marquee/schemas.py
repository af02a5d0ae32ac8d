"""Declared schemas of the inputs and the column lists of the report tables."""

from pyspark.sql import types as T

SCREENINGS = T.StructType([
    T.StructField("source_cinema", T.StringType()),
    T.StructField("hall", T.StringType()),
    T.StructField("film_raw", T.StringType()),
    T.StructField("show_ts", T.TimestampNTZType()),
    T.StructField("session_status", T.StringType()),
    T.StructField("bo", T.DecimalType(18, 2)),
    T.StructField("people", T.LongType()),
    T.StructField("seats", T.LongType()),
    T.StructField("source_occupancy", T.DoubleType()),
    T.StructField("film_feature", T.StringType()),
    T.StructField("snapshot_ts", T.TimestampNTZType()),
    T.StructField("is_latest", T.StringType()),
    T.StructField("fetch_date", T.DateType()),
])
SCREENING_COLUMNS = [f.name for f in SCREENINGS.fields]

# Headers of the ticketing feed's session CSV, mapped to the canonical names.
FEED_HEADERS = {
    "影院": "source_cinema",
    "影厅": "hall",
    "影片": "film_raw",
    "场次时间": "show_ts",
    "场次状态": "session_status",
    "票房": "bo",
    "人数": "people",
    "总座位数": "seats",
    "上座率": "source_occupancy",
    "场次特征": "film_feature",
    "数据获取时间": "snapshot_ts",
    "是否最新": "is_latest",
}

PRICE_ROW = T.StructType([
    T.StructField("cinema_code", T.StringType()),
    T.StructField("cinema_name", T.StringType()),
    T.StructField("movie_id", T.StringType()),
    T.StructField("movie_name", T.StringType()),
    T.StructField("showtime", T.StringType()),
    T.StructField("price", T.DecimalType(10, 2)),
    T.StructField("sold_count", T.LongType()),
    T.StructField("hall_name", T.StringType()),
    T.StructField("seats", T.LongType()),
    T.StructField("version", T.StringType()),
])
PRICE_PAGE = T.StructType([
    T.StructField("fetch_date", T.DateType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("totalpage", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("data", T.ArrayType(PRICE_ROW)),
])

MEASURES = ["session", "people", "seats", "bo"]
SHARES = ["session_percent", "people_percent", "seats_percent", "bo_percent"]
INDEXES = ["supply_demand_ratio", "arrange_film_effect", "arrange_film_benefit"]
UNIT_METRICS = ["occupancy", "people_per_session", "avg_price"]
KPI_COLUMNS = ["film", *MEASURES, *SHARES, *INDEXES, *UNIT_METRICS]

AREA_COLUMNS = ["cinema", "city", "film_center"]
STATUS_COLUMNS = ["status_open", "status_plan", "status_approve", "status_total"]

CINEMAS = T.StructType([
    T.StructField("source_cinema", T.StringType()),
    T.StructField("cinema", T.StringType()),
    T.StructField("cinema_code", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("film_center", T.StringType()),
    T.StructField("op_status", T.IntegerType()),
])
COMPETITORS = T.StructType([
    T.StructField("cinema_code", T.StringType()),
    T.StructField("cinema", T.StringType()),
    T.StructField("compete_cinema_code", T.StringType()),
    T.StructField("compete_cinema_name", T.StringType()),
])
MERGED_SITES = T.StructType([
    T.StructField("site_code", T.StringType()),
    T.StructField("cinema_code", T.StringType()),
    T.StructField("cinema", T.StringType()),
])
WATCHLIST = T.StructType([T.StructField("film", T.StringType())])
TITLE_ALIASES = T.StructType([
    T.StructField("variant", T.StringType()),
    T.StructField("film", T.StringType()),
])
SUSPENDED_CINEMAS = T.StructType([T.StructField("cinema", T.StringType())])
USER_GRANTS = T.StructType([
    T.StructField("username", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("area", T.StringType()),
])
FORECASTS = T.StructType([
    T.StructField("cinema", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("film_center", T.StringType()),
    T.StructField("film", T.StringType()),
    T.StructField("predict_bo", T.DecimalType(18, 2)),
    T.StructField("predict_bo_percent", T.DoubleType()),
    T.StructField("predict_date", T.DateType()),
    T.StructField("fetch_date", T.DateType()),
])

# Declared schema of every input table, by table name.
INPUTS = {
    "screenings": SCREENINGS, "cinemas": CINEMAS, "competitors": COMPETITORS,
    "merged_sites": MERGED_SITES, "price_pages": PRICE_PAGE,
    "price_history": PRICE_PAGE, "watchlist": WATCHLIST,
    "title_aliases": TITLE_ALIASES, "suspended_cinemas": SUSPENDED_CINEMAS,
    "user_grants": USER_GRANTS, "forecasts": FORECASTS,
}
