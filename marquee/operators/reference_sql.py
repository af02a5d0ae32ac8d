r"""Reference SQL (DuckDB dialect) stating what the snapshot and KPI queries return.

Tests run these over the same Parquet tables, registered as views under their
table names, and compare the results with the Spark plans. They restate the
rules independently of the DataFrame code: the governing snapshot, exact
repeats counted once, title cleaning, half-even rounding on doubles and
division by zero giving zero.
"""

ACTIVE = "('开启', '已计划', '已批准')"
BUSINESS_DAY = "CAST(show_ts - INTERVAL 6 HOUR AS DATE)"
# Shortest （…） or (…) groups, then every Unicode white space character.
CLEAN_TITLE = (r"nullif(regexp_replace(regexp_replace(film_raw, '(?s)（.*?）|\(.*?\)', '', 'g'),"
               r" '[\s\x0b\x{85}\p{Z}]+', '', 'g'), '')")


def div(a: str, b: str) -> str:
    return f"(CASE WHEN ({b}) = 0 THEN 0.0 ELSE CAST({a} AS DOUBLE) / CAST({b} AS DOUBLE) END)"


def r2(x: str) -> str:
    return f"(round_even(({x}) * 100.0, 0) / 100.0)"


CATALOG = """catalog AS (
  SELECT fetch_date, max(snapshot_ts) AS snapshot_ts,
         lead(fetch_date) OVER (ORDER BY fetch_date) AS next_fetch_date
  FROM screenings GROUP BY fetch_date)"""

GOVERNING = f"""governing AS (
  SELECT DISTINCT s.*, {BUSINESS_DAY} AS op_date
  FROM screenings s JOIN catalog c ON s.fetch_date = c.fetch_date AND s.snapshot_ts = c.snapshot_ts
  WHERE {BUSINESS_DAY} BETWEEN c.fetch_date AND c.fetch_date + 21
    AND (c.next_fetch_date IS NULL OR {BUSINESS_DAY} < c.next_fetch_date)
    AND s.session_status IN {ACTIVE})"""

LATEST = f"""latest AS (
  SELECT DISTINCT s.*, {BUSINESS_DAY} AS op_date
  FROM screenings s JOIN catalog c ON s.fetch_date = c.fetch_date AND s.snapshot_ts = c.snapshot_ts
  WHERE c.next_fetch_date IS NULL)"""

PRESALE = f"""presale AS (
  SELECT DISTINCT s.*, {BUSINESS_DAY} AS presale_date
  FROM screenings s JOIN catalog c ON s.fetch_date = c.fetch_date AND s.snapshot_ts = c.snapshot_ts
  WHERE s.session_status = '开启'
    AND {BUSINESS_DAY} BETWEEN s.fetch_date AND s.fetch_date + 2)"""


def titled(source: str, name: str = "titled") -> str:
    return f"""{name} AS (
  SELECT x.*, coalesce(a.film, x.clean) AS film
  FROM (SELECT *, {CLEAN_TITLE} AS clean FROM {source}) x
  LEFT JOIN title_aliases a ON a.variant = x.clean)"""


MEASURE_SELECT = """count(*)::BIGINT AS session, coalesce(sum(people), 0)::BIGINT AS people,
    coalesce(sum(seats), 0)::BIGINT AS seats, coalesce(sum(bo), 0)::DECIMAL(18,2) AS bo"""

KPI_TAIL = ", ".join([
    "session", "people", "seats", "bo", "session_percent", "people_percent", "seats_percent",
    "bo_percent",
    f"{r2(div('bo_percent', 'session_percent'))} AS supply_demand_ratio",
    f"{r2(div('people_percent', 'seats_percent'))} AS arrange_film_effect",
    f"{r2(div('bo_percent', 'seats_percent'))} AS arrange_film_benefit",
    f"{r2(div('people', 'seats') + ' * 100.0')} AS occupancy",
    f"{r2(div('people', 'session'))} AS people_per_session",
    f"{r2(div('bo', 'people'))} AS avg_price",
])


def kpi_sql(level: str, source: str, source_cte: str, days: tuple[str, str]) -> str:
    """KPIs of one level over the sessions of ``source`` grouped by ``days``."""
    day_cols = ", ".join(days)
    if level == "chain":
        prefix, group, parent, where = [], [], [], "film IS NOT NULL"
        located = "SELECT * FROM titled"
    elif level == "cinema":
        prefix = ["source_cinema", "cinema", "city", "film_center"]
        group, parent, where = prefix, ["source_cinema"], "TRUE"
        located = "SELECT t.*, c.cinema, c.city, c.film_center FROM titled t JOIN cinemas c USING (source_cinema)"
    else:
        prefix = group = parent = [level]
        where = f"{level} IS NOT NULL"
        located = "SELECT t.*, c.cinema, c.city, c.film_center FROM titled t JOIN cinemas c USING (source_cinema)"
    keys = ", ".join([*group, day_cols, "film"])
    part = ", ".join([*parent, day_cols])
    shares = ", ".join(
        f"{r2(div(m, f'sum({m}) OVER p') + ' * 100.0')} AS {m}_percent"
        for m in ("session", "people", "seats", "bo"))
    pre = "".join(f"{c}, " for c in prefix)
    return f"""WITH {CATALOG},
{source_cte},
{titled(source)},
located AS ({located}),
grouped AS (SELECT {keys}, {MEASURE_SELECT} FROM located WHERE {where} GROUP BY {keys}),
shared AS (SELECT *, {shares} FROM grouped WINDOW p AS (PARTITION BY {part}))
SELECT {pre}film, {KPI_TAIL}, {day_cols} FROM shared WHERE film IS NOT NULL"""


FILM_KPIS_CHAIN = kpi_sql("chain", "governing", GOVERNING, ("op_date", "fetch_date"))
FILM_KPIS_CENTER = kpi_sql("film_center", "governing", GOVERNING, ("op_date", "fetch_date"))
FILM_KPIS_CITY = kpi_sql("city", "governing", GOVERNING, ("op_date", "fetch_date"))
FILM_KPIS_CINEMA = kpi_sql("cinema", "governing", GOVERNING, ("op_date", "fetch_date"))

PRESALE_KPIS_CHAIN = kpi_sql("chain", "presale", PRESALE, ("presale_date", "fetch_date"))
PRESALE_KPIS_CENTER = kpi_sql("film_center", "presale", PRESALE, ("presale_date", "fetch_date"))
PRESALE_KPIS_CITY = kpi_sql("city", "presale", PRESALE, ("presale_date", "fetch_date"))
PRESALE_KPIS_CINEMA = kpi_sql("cinema", "presale", PRESALE, ("presale_date", "fetch_date"))

BASE_MEASURES = f"""WITH {CATALOG},
{GOVERNING},
{titled('governing')}
SELECT op_date, source_cinema, film, {MEASURE_SELECT}
FROM titled WHERE film IS NOT NULL GROUP BY op_date, source_cinema, film"""

SESSION_DETAIL = f"""WITH {CATALOG},
{GOVERNING},
{titled('governing')}
SELECT t.source_cinema, c.cinema, c.city, c.film_center, t.hall, t.film,
  strftime(t.show_ts, '%H:%M') AS session_time, t.bo, t.people,
  {r2(div('coalesce(t.bo, 0)', 'coalesce(t.people, 0)'))} AS avg_price, t.seats,
  {r2(div('coalesce(t.people, 0)', 'coalesce(t.seats, 0)') + ' * 100.0')} AS occupancy,
  t.session_status, t.op_date, t.fetch_date
FROM titled t LEFT JOIN cinemas c USING (source_cinema)"""

LATEST_SNAPSHOTS = f"""WITH {CATALOG}
SELECT DISTINCT s.* FROM screenings s
JOIN catalog c ON s.fetch_date = c.fetch_date AND s.snapshot_ts = c.snapshot_ts"""

HORIZON_FILTER = f"""WITH {CATALOG}, {LATEST}
SELECT * EXCLUDE (op_date) FROM latest WHERE op_date BETWEEN fetch_date AND fetch_date + 21"""

PRESALE_SESSIONS = f"""WITH {CATALOG}, {PRESALE}
SELECT * FROM presale"""

CLEAN_TITLES = f"""SELECT DISTINCT film_raw, {CLEAN_TITLE} AS film FROM screenings WHERE film_raw IS NOT NULL"""


# --- coverage -------------------------------------------------------------------

_LATEST_CTES = f"""{CATALOG},
{LATEST},
{titled('latest', 'titled_latest')}"""

_STATUS_BASE = f"""WITH {_LATEST_CTES},
win AS (SELECT * FROM titled_latest
        WHERE op_date BETWEEN fetch_date AND fetch_date + 15
          AND session_status IN {ACTIVE} AND film IS NOT NULL),
counts AS (
  SELECT op_date, source_cinema, film,
    count(*) FILTER (WHERE session_status = '开启')::BIGINT AS status_open,
    count(*) FILTER (WHERE session_status = '已计划')::BIGINT AS status_plan,
    count(*) FILTER (WHERE session_status = '已批准')::BIGINT AS status_approve,
    max(fetch_date) AS fetch_date
  FROM win GROUP BY op_date, source_cinema, film),
operating AS (SELECT * FROM cinemas WHERE op_status = 1)"""

STATUS_COUNTS = f"""{_STATUS_BASE}
SELECT k.op_date, k.source_cinema, o.cinema, o.city, o.film_center, k.film,
  k.status_open, k.status_plan, k.status_approve,
  (k.status_open + k.status_plan + k.status_approve)::BIGINT AS status_total, k.fetch_date
FROM counts k LEFT JOIN operating o USING (source_cinema)"""

UNSCHEDULED_FILMS = f"""{_STATUS_BASE},
day_films AS (SELECT DISTINCT op_date, film FROM counts),
l AS (SELECT max(fetch_date) AS l FROM screenings)
SELECT d.op_date, o.source_cinema, o.cinema, o.city, o.film_center, d.film, l.l AS fetch_date
FROM day_films d CROSS JOIN operating o CROSS JOIN l
WHERE NOT EXISTS (SELECT 1 FROM counts k WHERE k.op_date = d.op_date
                  AND k.source_cinema = o.source_cinema AND k.film = d.film)"""

ELIGIBLE_CINEMAS = """SELECT cinema_code, cinema, city, film_center FROM cinemas
WHERE op_status = 1 AND cinema NOT IN (SELECT cinema FROM suspended_cinemas)"""

_TOP_FILMS = f"""{_LATEST_CTES},
top AS (
  SELECT op_date, rank, film, total_session FROM (
    SELECT op_date, film, count(*)::BIGINT AS total_session,
      CAST(row_number() OVER (PARTITION BY op_date ORDER BY count(*) DESC, film) AS INTEGER) AS rank
    FROM titled_latest
    WHERE session_status IN {ACTIVE} AND film IS NOT NULL
      AND op_date BETWEEN fetch_date AND fetch_date + 21
      AND source_cinema IN (SELECT source_cinema FROM cinemas)
    GROUP BY op_date, film) WHERE rank <= 3)"""

TOP_FILMS_PER_DAY = f"""WITH {_TOP_FILMS}
SELECT * FROM top"""

TOP_FILM_GAPS = f"""WITH {_TOP_FILMS},
l AS (SELECT max(fetch_date) AS l FROM screenings),
eligible AS ({ELIGIBLE_CINEMAS.replace('SELECT cinema_code,', 'SELECT source_cinema, cinema_code,')})
SELECT t.op_date AS presale_date, e.cinema_code, e.cinema, e.city, e.film_center, t.film
FROM top t JOIN l ON t.op_date IN (l.l + 1, l.l + 2) CROSS JOIN eligible e
WHERE NOT EXISTS (SELECT 1 FROM titled_latest s WHERE s.session_status = '开启'
                  AND s.op_date = t.op_date AND s.source_cinema = e.source_cinema
                  AND s.film = t.film)"""

# --- compliance -------------------------------------------------------------------

_WATCH = f"""WITH {CATALOG},
{GOVERNING},
{titled('governing')},
watched AS (SELECT * FROM titled WHERE film IN (SELECT film FROM watchlist))"""

WATCHLIST_SESSIONS = f"""{_WATCH}
SELECT source_cinema, hall, film, show_ts, session_status, op_date, fetch_date FROM watched"""

_WATCH_COUNTS = f"""counts AS (
  SELECT CAST(show_ts AS DATE) AS op_date, source_cinema,
    count(*) FILTER (WHERE session_status = '开启')::BIGINT AS status_open,
    count(*) FILTER (WHERE session_status = '已计划')::BIGINT AS status_plan,
    count(*) FILTER (WHERE session_status = '已批准')::BIGINT AS status_approve,
    max(fetch_date) AS fetch_date
  FROM watched WHERE hour(show_ts) >= 7 AND hour(show_ts) < 23
  GROUP BY CAST(show_ts AS DATE), source_cinema),
wc AS (
  SELECT k.op_date, k.source_cinema, c.cinema, c.city, c.film_center, k.status_open,
    k.status_plan, k.status_approve,
    (k.status_open + k.status_plan + k.status_approve)::BIGINT AS status_total, k.fetch_date
  FROM counts k LEFT JOIN cinemas c USING (source_cinema))"""

WATCHLIST_COUNTS = f"""{_WATCH},
{_WATCH_COUNTS}
SELECT * FROM wc"""

WATCHLIST_EXCEPTIONS = f"""{_WATCH}
SELECT c.cinema, c.city, c.film_center, w.hall, w.film, strftime(w.show_ts, '%H:%M:%S') AS session_time,
  w.bo, w.people, w.session_status, w.seats, w.source_occupancy AS occupancy,
  CAST(w.show_ts AS DATE) AS op_date, w.fetch_date
FROM watched w LEFT JOIN cinemas c USING (source_cinema)
WHERE NOT (hour(w.show_ts) >= 7 AND hour(w.show_ts) < 23)"""

WATCHLIST_RANGE = f"""{_WATCH},
{_WATCH_COUNTS}
SELECT source_cinema, cinema, city, film_center, sum(status_open)::BIGINT AS status_open,
  sum(status_plan)::BIGINT AS status_plan, sum(status_approve)::BIGINT AS status_approve,
  sum(status_total)::BIGINT AS status_total
FROM wc WHERE op_date BETWEEN DATE '2025-03-17' AND DATE '2025-03-23' AND city = '雾港市'
GROUP BY source_cinema, cinema, city, film_center"""

BRACKET = "(CASE WHEN regexp_matches(film_raw, '(?s)（.*?）') THEN regexp_extract(film_raw, '(?s)（(.*?)）', 1) END)"
FORMAT_CASE = f"""(CASE {BRACKET} WHEN '数字' THEN '数字2D' WHEN '数字3D' THEN '数字3D'
  WHEN '数字IMAX' THEN 'IMAX2D' WHEN '数字IMAX3D' THEN 'IMAX3D'
  WHEN 'CINITY' THEN 'CINITY2D,CINITY3D' WHEN '杜比视界' THEN '杜比视界2D,杜比视界3D'
  WHEN '中国巨幕' THEN '中国巨幕2D,中国巨幕3D' END)"""
_FORMAT_VALUES = ("'数字2D', '数字3D', 'IMAX2D', 'IMAX3D', 'CINITY2D,CINITY3D', "
                  "'杜比视界2D,杜比视界3D', '中国巨幕2D,中国巨幕3D'")
_LANGUAGE_VALUES = ", ".join(f"'{x}'" for x in (
    "国语 英语 日语 韩语 俄语 法语 德语 粤语 泰语 西班牙语 印度语 阿拉伯语 保加利亚语 波兰语 丹麦语 "
    "荷兰语 罗马尼亚语 蒙古语 闽南语 葡萄牙语 瑞典语 土耳其语 维吾尔语 意大利语 越南语 武汉话 "
    "四川方言 河南方言 湖北方言 湖南方言 陕西方言 泰米尔语").split())
_STRIP = r"regexp_replace(t, '^[\s\x0b\x{85}\p{Z}]+|[\s\x0b\x{85}\p{Z}]+$', '', 'g')"
KNOWN_TAGS = f"""coalesce(len(list_filter(string_split(film_feature, '|'), lambda t:
  {_STRIP} = '' OR coalesce(contains(expected_format, {_STRIP}), false)
  OR {_STRIP} IN ({_FORMAT_VALUES}) OR {_STRIP} IN ({_LANGUAGE_VALUES}))), 0)::INTEGER"""

EXPECTED_FORMAT = f"""SELECT film_raw, {BRACKET} AS bracket, {FORMAT_CASE} AS expected_format
FROM (SELECT DISTINCT film_raw FROM screenings WHERE film_raw IS NOT NULL)"""

TAG_COUNTS = f"""WITH pairs AS (SELECT DISTINCT film_raw, film_feature FROM screenings),
fmt AS (SELECT *, {FORMAT_CASE} AS expected_format FROM pairs),
counted AS (SELECT *, {KNOWN_TAGS} AS known_tags FROM fmt)
SELECT film_raw, film_feature, expected_format, known_tags, known_tags = 2 AS passes FROM counted"""

TAG_AUDIT = f"""WITH {CATALOG},
{LATEST},
fmt AS (SELECT *, {FORMAT_CASE} AS expected_format FROM latest WHERE session_status = '开启'),
counted AS (SELECT *, {KNOWN_TAGS} AS known_tags FROM fmt)
SELECT o.cinema, o.city, o.film_center, k.hall AS cinema_hall, k.film_raw AS film,
  strftime(k.show_ts, '%H:%M:%S') AS session_time, k.people, k.bo, k.session_status, k.seats,
  {r2(div('coalesce(k.people, 0)', 'coalesce(k.seats, 0)') + ' * 100.0')} AS occupancy,
  k.film_feature, k.op_date, k.fetch_date
FROM counted k LEFT JOIN (SELECT * FROM cinemas WHERE op_status = 1) o USING (source_cinema)
WHERE k.known_tags <> 2"""

AUDIT_REPORT = f"""SELECT * FROM ({TAG_AUDIT}) WHERE op_date = DATE '2025-03-31' AND city = '雾港市'"""

# --- presale ---------------------------------------------------------------------

PRESALE_CALENDAR = """WITH l AS (SELECT max(fetch_date) AS l FROM screenings),
days AS (SELECT CAST(l.l + CAST(i AS INTEGER) AS DATE) AS fetch_date FROM l, range(0, 7) r(i))
SELECT fetch_date, CAST(fetch_date + CAST(j AS INTEGER) AS DATE) AS presale_date FROM days, range(0, 3) s(j)"""

PRESALE_TREND = f"""WITH rows AS (SELECT * FROM ({PRESALE_KPIS_CITY})
                   WHERE presale_date = DATE '2025-03-30' AND city = '雾港市'),
axis AS (SELECT DISTINCT fetch_date FROM rows),
films AS (SELECT DISTINCT film FROM rows)
SELECT f.film, a.fetch_date, coalesce(r.bo_percent, 0.0) AS value
FROM films f CROSS JOIN axis a LEFT JOIN rows r ON r.film = f.film AND r.fetch_date = a.fetch_date"""

# --- competitor prices -----------------------------------------------------------

DEDUPE_ROWS = "SELECT DISTINCT * FROM competitors"

MERGED_SITE_EXPANSION = """SELECT cinema_code, cinema, compete_cinema_code, compete_cinema_name
FROM competitors WHERE cinema_code NOT IN (SELECT site_code FROM merged_sites)
UNION ALL
SELECT m.cinema_code, m.cinema, c.compete_cinema_code, c.compete_cinema_name
FROM competitors c JOIN merged_sites m ON c.cinema_code = m.site_code"""

COMPARISON_PAIRS = f"""WITH owners AS (SELECT cinema_code, cinema, city, film_center FROM cinemas WHERE op_status = 1),
expanded AS ({MERGED_SITE_EXPANSION})
SELECT DISTINCT * FROM (
  SELECT cinema_code, cinema, cinema_code AS compete_cinema_code, cinema AS compete_cinema_name,
    '直营' AS compete_relation, city, film_center FROM owners
  UNION ALL
  SELECT e.cinema_code, e.cinema, e.compete_cinema_code, e.compete_cinema_name, '竞对',
    o.city, o.film_center FROM expanded e JOIN owners o USING (cinema_code))"""

PRICE_FEED_FLATTEN = """WITH pull AS (SELECT max(fetch_date) AS p FROM price_pages),
rows AS (SELECT unnest(data) AS r, fetch_date FROM price_pages, pull
         WHERE fetch_date = pull.p AND status = 1)
SELECT r.cinema_code, r.cinema_name, r.movie_id, r.movie_name, r.showtime, r.price, r.sold_count,
  r.hall_name, r.seats, r.version, fetch_date FROM rows"""

COMPETITOR_PRICES = f"""WITH pairs AS ({COMPARISON_PAIRS}),
feed AS ({PRICE_FEED_FLATTEN}),
pull AS (SELECT max(fetch_date) AS p FROM price_pages)
SELECT DISTINCT p.cinema_code, p.cinema, p.compete_cinema_code, p.compete_cinema_name,
  p.compete_relation, p.city, p.film_center, f.movie_name,
  CAST(try_strptime(f.showtime, '%Y-%m-%d %H:%M:%S') AS DATE) AS show_date,
  strftime(try_strptime(f.showtime, '%Y-%m-%d %H:%M:%S'), '%H:%M:%S') AS show_time,
  f.price, f.sold_count, f.hall_name, f.seats, f.version, pull.p AS fetch_date
FROM pairs p LEFT JOIN feed f ON f.cinema_code = p.compete_cinema_code CROSS JOIN pull"""

PRICE_SEARCH = f"""SELECT * FROM ({COMPETITOR_PRICES})
WHERE cinema_code = '70000000' AND show_date = DATE '2025-04-02'
  AND show_time BETWEEN '18:00:00' AND '22:00:00'"""

PRICED_TITLES = f"""SELECT DISTINCT movie_name FROM ({COMPETITOR_PRICES})
WHERE cinema_code = '70000000' AND show_date = DATE '2025-04-02' AND movie_name IS NOT NULL"""

COMPETITOR_PRICE_GAP = f"""WITH rows AS (
  SELECT *, regexp_replace(movie_name, '^[\\s\\x0b\\x{{85}}\\p{{Z}}]+|[\\s\\x0b\\x{{85}}\\p{{Z}}]+$', '', 'g') AS title
  FROM ({COMPETITOR_PRICES}) WHERE price IS NOT NULL AND movie_name IS NOT NULL),
m AS (SELECT cinema_code, show_date, title,
        min(price) FILTER (WHERE compete_relation = '直营') AS own_min_price,
        min(price) FILTER (WHERE compete_relation = '竞对') AS competitor_min_price
      FROM rows GROUP BY cinema_code, show_date, title)
SELECT *, CAST(own_min_price - competitor_min_price AS DECIMAL(11,2)) AS price_gap
FROM m WHERE own_min_price IS NOT NULL AND competitor_min_price IS NOT NULL"""

# --- report lookups -------------------------------------------------------------

DAILY_REPORT = f"""SELECT row_number() OVER (ORDER BY session DESC, film) AS row_no, *
FROM ({FILM_KPIS_CITY}) WHERE op_date = DATE '2025-03-31' AND city = '雾港市'"""

REPORT_COUNT = f"SELECT count(*)::BIGINT AS n FROM ({DAILY_REPORT})"

REPORT_PAGE = f"SELECT * FROM ({DAILY_REPORT}) WHERE row_no BETWEEN 31 AND 60"

RANGE_REPORT = f"""SELECT * FROM ({FILM_KPIS_CITY})
WHERE op_date BETWEEN DATE '2025-03-24' AND DATE '2025-03-30' AND city = '雾港市'"""

REPORT_TOTALS = f"""SELECT count(*)::BIGINT AS rows, sum(session)::BIGINT AS session,
  sum(people)::BIGINT AS people, sum(seats)::BIGINT AS seats, sum(bo)::DECIMAL(18,2) AS bo
FROM ({RANGE_REPORT})"""

SORT_REPORT = f"""SELECT row_number() OVER (ORDER BY film_center DESC NULLS LAST, city DESC NULLS LAST,
    cinema DESC NULLS LAST, hall ASC NULLS LAST, session_time ASC NULLS LAST, film ASC NULLS LAST,
    source_cinema ASC NULLS LAST, session_status ASC NULLS LAST, seats ASC NULLS LAST,
    people ASC NULLS LAST, bo ASC NULLS LAST) AS row_no, *
FROM ({SESSION_DETAIL}) WHERE op_date = DATE '2025-03-31'"""

ORDER_BY_AREA = f"""SELECT row_number() OVER (ORDER BY list_position(['雾港市', '青岚市', '星桥市'], city),
    op_date, session DESC, film) AS row_no, *
FROM ({FILM_KPIS_CITY}) WHERE city IN ('雾港市', '青岚市', '星桥市')"""

LISTED_AREAS = f"""SELECT city, film, session, op_date, fetch_date FROM ({FILM_KPIS_CITY})
WHERE city IN ('雾港市', '青岚市', '星桥市')"""

TOP_FILMS = f"""SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY session DESC, film) AS INTEGER) AS rank, film, session
  FROM ({FILM_KPIS_CITY}) WHERE op_date = DATE '2025-03-31' AND city = '雾港市') WHERE rank <= 10"""

CHILD_AREAS = """SELECT DISTINCT 'city' AS kind, city AS name FROM cinemas
WHERE film_center = '东南排片中心' AND city IS NOT NULL
UNION
SELECT DISTINCT 'cinema', cinema FROM cinemas WHERE op_status = 1 AND city = '雾港市'"""

SEARCH_TITLES = f"""SELECT DISTINCT film FROM ({FILM_KPIS_CITY})
WHERE op_date = DATE '2025-03-31' AND city = '雾港市' AND contains(lower(film), lower('night'))"""

FORECAST_REPORT = """SELECT * FROM forecasts WHERE predict_date = DATE '2025-03-28'
  AND fetch_date = DATE '2025-03-27' AND city = '雾港市'"""

RECORD_LOAD = "SELECT fetch_date, max(snapshot_ts) AS update_time FROM screenings GROUP BY fetch_date"

LAST_REFRESH = f"SELECT fetch_date, update_time FROM ({RECORD_LOAD}) ORDER BY update_time DESC LIMIT 1"

SCOPED_ROWS = f"""WITH g AS (SELECT * FROM user_grants WHERE username = 'viewer_city')
SELECT d.* FROM ({SESSION_DETAIL}) d
WHERE EXISTS (SELECT 1 FROM g WHERE g.role = 'admin'
              OR (g.role = 'city' AND d.city = g.area) OR (g.role = 'cinema' AND d.cinema = g.area))"""

AREA_ENRICHMENT = f"""WITH {CATALOG}, {LATEST}
SELECT l.* EXCLUDE (op_date), c.cinema, c.city, c.film_center
FROM latest l LEFT JOIN cinemas c USING (source_cinema)"""

ACTIVE_SESSIONS = f"SELECT * FROM screenings WHERE session_status IN {ACTIVE}"

TIME_BAND_FLAGS = "SELECT *, hour(show_ts) >= 7 AND hour(show_ts) < 23 AS in_band FROM screenings"

BUSINESS_DATES = f"SELECT show_ts, {BUSINESS_DAY} AS op_date FROM (SELECT DISTINCT show_ts FROM screenings)"

SPLIT_SHOW_TIME = """SELECT show_ts, CAST(show_ts AS DATE) AS show_date,
  strftime(show_ts, '%H:%M:%S') AS show_time, strftime(show_ts, '%H:%M') AS show_hhmm
FROM (SELECT DISTINCT show_ts FROM screenings)"""

APPLY_ALIASES = f"""WITH t AS (SELECT DISTINCT {CLEAN_TITLE} AS title FROM screenings)
SELECT t.title, coalesce(a.film, t.title) AS film FROM t LEFT JOIN title_aliases a ON a.variant = t.title
WHERE t.title IS NOT NULL"""

UNIT_METRICS = f"""SELECT op_date, source_cinema, film,
  {r2(div('people', 'seats') + ' * 100.0')} AS occupancy, {r2(div('people', 'session'))} AS people_per_session,
  {r2(div('bo', 'people'))} AS avg_price
FROM ({BASE_MEASURES})"""

EFFICIENCY_INDEXES = f"""SELECT op_date, film, supply_demand_ratio, arrange_film_effect, arrange_film_benefit
FROM ({FILM_KPIS_CHAIN})"""

_KPI_COLS = ("film, session, people, seats, bo, session_percent, people_percent, seats_percent, "
             "bo_percent, supply_demand_ratio, arrange_film_effect, arrange_film_benefit, "
             "occupancy, people_per_session, avg_price, op_date, fetch_date")

FILM_KPIS_ALL_LEVELS = f"""SELECT 'chain' AS level, CAST(NULL AS VARCHAR) AS area, {_KPI_COLS} FROM ({FILM_KPIS_CHAIN})
UNION ALL SELECT 'center', film_center, {_KPI_COLS} FROM ({FILM_KPIS_CENTER})
UNION ALL SELECT 'city', city, {_KPI_COLS} FROM ({FILM_KPIS_CITY})
UNION ALL SELECT 'cinema', source_cinema, {_KPI_COLS} FROM ({FILM_KPIS_CINEMA})"""

STACK_SNAPSHOTS = """SELECT * FROM screenings
WHERE fetch_date IN (DATE '2025-03-20', DATE '2025-03-21', DATE '2025-03-22')"""

INTRADAY_KPI_REFRESH = f"""SELECT * FROM ({FILM_KPIS_ALL_LEVELS})
WHERE op_date >= (SELECT max(fetch_date) FROM screenings)"""

_PRESALE_COLS = _KPI_COLS.replace("op_date", "presale_date")

PRESALE_KPIS_ALL_LEVELS = f"""SELECT 'chain' AS level, CAST(NULL AS VARCHAR) AS area, {_PRESALE_COLS} FROM ({PRESALE_KPIS_CHAIN})
UNION ALL SELECT 'center', film_center, {_PRESALE_COLS} FROM ({PRESALE_KPIS_CENTER})
UNION ALL SELECT 'city', city, {_PRESALE_COLS} FROM ({PRESALE_KPIS_CITY})
UNION ALL SELECT 'cinema', source_cinema, {_PRESALE_COLS} FROM ({PRESALE_KPIS_CINEMA})"""

# --- planning on top of the reports -----------------------------------------------

# Every competitor price known at a snapshot is listed; the newest of each competitor counts.
PRICE_POSITION = f"""WITH {CATALOG},
newest AS (SELECT DISTINCT s.* FROM screenings s JOIN catalog USING (fetch_date, snapshot_ts) WHERE session_status IN {ACTIVE}),
{titled('newest', 'shown')},
own AS (
  SELECT fetch_date, source_cinema, CAST(show_ts AS DATE) AS show_date, film, {r2(div('coalesce(sum(bo), 0)', 'sum(people)'))} AS own_price
  FROM shown WHERE film IS NOT NULL GROUP BY ALL HAVING sum(people) <> 0),
pages AS (SELECT fetch_date, unnest(data) AS r FROM (SELECT * FROM price_history UNION ALL SELECT * FROM price_pages) WHERE status = 1),
feed AS (SELECT fetch_date AS pull, r.cinema_code AS code, r.movie_name AS film_raw, CAST(r.showtime AS DATE) AS show_date, r.price AS price FROM pages),
{titled('feed', 'listed')},
pairs AS (SELECT DISTINCT cinema_code, compete_cinema_code AS code FROM ({COMPARISON_PAIRS})
          WHERE compete_relation = '竞对' AND compete_cinema_code <> cinema_code),
known AS (
  SELECT o.*, l.code, l.pull, l.price, max(l.pull) OVER (PARTITION BY o.fetch_date, o.source_cinema, o.show_date, o.film, l.code) AS last_pull
  FROM own o JOIN cinemas c ON c.source_cinema = o.source_cinema AND c.op_status = 1 JOIN pairs USING (cinema_code)
  JOIN listed l ON l.code = pairs.code AND l.film = o.film AND l.show_date = o.show_date AND l.pull <= o.fetch_date AND l.price IS NOT NULL),
least AS (SELECT *, min(price) OVER (PARTITION BY fetch_date, source_cinema, show_date, film, code) AS code_price FROM known WHERE pull = last_pull),
best AS (SELECT *, min(code_price) OVER (PARTITION BY fetch_date, source_cinema, show_date, film) AS competitor_price FROM least)
SELECT fetch_date, source_cinema, show_date, film, own_price, competitor_price, max(pull) AS pull_date,
  {r2('own_price - CAST(competitor_price AS DOUBLE)')} AS price_gap
FROM best WHERE code_price = competitor_price GROUP BY ALL"""

# A free stretch starts at opening or at the end of a session, where no session is running.
GAP_SLOTS = f"""WITH {CATALOG}, {LATEST},
gaps AS (SELECT presale_date, cinema_code, cinema, list_sort(list(DISTINCT film)) AS films FROM ({TOP_FILM_GAPS}) GROUP BY ALL),
halls AS (
  SELECT DISTINCT g.*, source_cinema, hall, presale_date + INTERVAL 7 HOUR AS opening, presale_date + INTERVAL 23 HOUR AS closing
  FROM gaps g JOIN cinemas USING (cinema_code) JOIN latest USING (source_cinema) WHERE hall IS NOT NULL),
held AS (SELECT source_cinema, hall, show_ts AS start, show_ts + INTERVAL 150 MINUTE AS stop FROM latest WHERE session_status IN {ACTIVE}),
starts AS (
  SELECT *, opening AS free_from FROM halls
  UNION SELECT h.*, s.stop FROM halls h JOIN held s ON s.source_cinema = h.source_cinema AND s.hall = h.hall AND s.stop > opening AND s.stop < closing),
free AS (
  SELECT *, coalesce((SELECT min(start) FROM held s WHERE s.source_cinema = t.source_cinema AND s.hall = t.hall
                      AND start >= free_from AND start < closing), closing) AS free_until
  FROM starts t WHERE NOT EXISTS (SELECT 1 FROM held s WHERE s.source_cinema = t.source_cinema AND s.hall = t.hall
                                  AND start < free_from AND stop > free_from))
SELECT presale_date, cinema_code, cinema, hall, free_from, free_until,
  CAST(date_diff('minute', free_from, free_until) // 150 AS INTEGER) AS showings, films
FROM free WHERE free_until - free_from >= INTERVAL 150 MINUTE"""

LOCAL_MARKETS = f"""WITH RECURSIVE links AS (
  SELECT DISTINCT city, cinema_code AS a, compete_cinema_code AS b FROM ({COMPARISON_PAIRS}) WHERE city IS NOT NULL),
sides AS (SELECT * FROM links UNION SELECT city, b, a FROM links),
reach AS (SELECT city, a, a AS b FROM sides UNION SELECT r.city, r.a, l.b FROM reach r JOIN sides l ON l.city = r.city AND l.a = r.b),
markets AS (SELECT city, a AS cinema_code, min(b) AS market FROM reach GROUP BY ALL),
marked AS (SELECT *, cinema_code IN (SELECT cinema_code FROM cinemas WHERE op_status = 1) AS is_own FROM markets)
SELECT *, count(*) OVER m AS market_size, count(*) FILTER (is_own) OVER m AS own_size
FROM marked WINDOW m AS (PARTITION BY city, market)"""
