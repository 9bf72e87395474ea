"""Page-view and visitor reports over the web-server access log (table ``access_log``).

``access_log`` holds one row per log line: ``log_file, byte_offset, line``.
Repeated rows (the same file and offset) are counted as often as they appear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.functions.times import parse_access_time
from tallystream.operators import weblog as L
from tallystream.operators.funnels import funnel
from tallystream.operators.paths import transitions
from tallystream.operators.related import related_items
from tallystream.sources.files import read_table
from tallystream.sources.rejects import store_rejects

ACCESS_TABLE = "access_log"
# The order of a visitor's lines.
LINE_ORDER = ["time", "log_file", "byte_offset"]


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ACCESS_TABLE)


def page_views(spark: SparkSession, folder: str) -> DataFrame:
    return L.page_views(_log(spark, folder))


def keep_rejects(spark: SparkSession, folder: str, store: str) -> None:
    """Keep the lines without a visitor in a store of rejected lines."""
    named = _log(spark, folder).withColumnsRenamed({"log_file": "file", "byte_offset": "position"})
    store_rejects(spark, store, ACCESS_TABLE, L.bad_lines(named).withColumn("reason", F.lit("no_visitor")), named)


def unique_visitors(spark: SparkSession, folder: str, rejects: str | None = None) -> DataFrame:
    """Distinct visitors and lines without one, which are kept in the store ``rejects`` if given."""
    if rejects:
        keep_rejects(spark, folder, rejects)
    return L.unique_visitors(_log(spark, folder))


def distinct_visitors(spark: SparkSession, folder: str) -> DataFrame:
    return L.distinct_visitors(_log(spark, folder))


def page_views_per_visitor(spark: SparkSession, folder: str) -> DataFrame:
    return L.views_per_visitor(_log(spark, folder))


def top_visitors(spark: SparkSession, folder: str) -> DataFrame:
    return L.top_visitors(_log(spark, folder), k=10)


def approx_unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    return L.approx_unique_visitors(_log(spark, folder))


def hourly_page_views(spark: SparkSession, folder: str) -> DataFrame:
    return L.hourly_page_views(_log(spark, folder))


def hourly_unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    return L.hourly_unique_visitors(_log(spark, folder))


def approx_hourly_unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    return L.approx_hourly_unique_visitors(_log(spark, folder))


def page_views_without_replays(spark: SparkSession, folder: str) -> DataFrame:
    """Page views counting each stored line (file and byte offset) once.

    Log shippers replay chunks after a failure, so the same line can arrive twice
    with the same file and offset; this is the view count without those copies.
    """
    return L.page_views(_log(spark, folder).select("log_file", "byte_offset").dropDuplicates())


def visits_per_visitor(spark: SparkSession, folder: str, gap_seconds: int = 1800) -> DataFrame:
    """Page views grouped into visits: a visitor's new visit starts after more than
    ``gap_seconds`` (30 minutes) without a request. Good lines with a request time
    only; repeated rows count as views. Columns: ``visitor, visit_start,
    visit_end, views``."""
    timed = L.good_visits(_log(spark, folder)).select(
        "visitor", parse_access_time("line").alias("ts")).where(F.col("ts").isNotNull())
    return L.visits(timed, "visitor", "ts", gap_seconds)


def _opened_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with a visitor, a time and a page: ``visitor, page, time, log_file, byte_offset``."""
    opened = L.with_page(L.good_visits(_log(spark, folder))).withColumn("time", parse_access_time("line"))
    return opened.where("page IS NOT NULL AND time IS NOT NULL").select("visitor", "page", *LINE_ORDER)


def page_transitions(spark: SparkSession, folder: str, within_seconds: int = 1800) -> DataFrame:
    """Which page visitors open next after each page, and how many of them do.

    Each stored line (file and offset) counts once. A visitor's next page counts if it
    is opened within 30 minutes. Columns: ``from_page, to_page, transitions, visitors``.
    """
    opened = _opened_pages(spark, folder).dropDuplicates(["log_file", "byte_offset"])
    found = transitions(opened, "visitor", "page", LINE_ORDER, within_seconds)
    return found.select(F.col("from_state").alias("from_page"), F.col("to_state").alias("to_page"), "transitions", F.col("keys").alias("visitors"))


def checkout_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """How many visitors get from the catalogue (1) to the cart (2) and to checkout (3).

    Columns: ``step, visitors, median_seconds`` (the median time since step 1).
    """
    page = F.col("page")
    step = (F.when((page == "/catalog") | page.startswith("/catalog/"), 1).when(page == "/cart", 2).when(page == "/checkout", 3))
    steps = _opened_pages(spark, folder).withColumn("step", step).where("step IS NOT NULL")
    return funnel(steps, "visitor", "step", LINE_ORDER, 3).withColumnRenamed("keys", "visitors")


def related_pages(spark: SparkSession, folder: str, one_in: int = 1000, k: int = 5) -> DataFrame:
    """The ``k`` pages that most share the visitors of each page that at least one in ``one_in`` visitors opens.

    Columns: ``page, rank, related_page, common_visitors, similarity``.
    """
    found = related_items(L.with_page(L.good_visits(_log(spark, folder))), "visitor", "page", one_in, k)
    return found.select(F.col("item").alias("page"), "rank", F.col("related").alias("related_page"),
                        F.col("common_keys").alias("common_visitors"), "similarity")


def visitor_hourly_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Visitors by the hour of their first request, and how many come back in later hours."""
    return L.hourly_retention(_log(spark, folder))


def access_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    return L.bad_lines(_log(spark, folder)).select("log_file", "byte_offset", "line")


# DuckDB statements over the same tables, stating what the reports return.
_VISITS_CTE = """
WITH v AS (
  SELECT log_file, byte_offset, line,
         CASE WHEN line = '' THEN ''
              WHEN rtrim(line, ' ') = '' THEN NULL
              ELSE split_part(line, ' ', 1) END AS visitor,
         regexp_extract(line, '^[^\\[]*\\[([^\\]]*)\\]', 1) AS time_text
  FROM access_log),
t AS (
  SELECT *, CASE WHEN regexp_full_match(time_text, '[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}')
            THEN make_timestamp((epoch_us(try_strptime(time_text, '%d/%b/%Y:%H:%M:%S %z')) // 3600000000) * 3600000000)
            END AS hour
  FROM v)
"""

PAGE_VIEWS_SQL = "SELECT count(*)::BIGINT AS pv FROM access_log"

PAGE_VIEWS_WITHOUT_REPLAYS_SQL = """
SELECT count(*)::BIGINT AS pv FROM (SELECT DISTINCT log_file, byte_offset FROM access_log)
"""

UNIQUE_VISITORS_SQL = _VISITS_CTE + """
SELECT count(DISTINCT visitor)::BIGINT AS uv, count(*) FILTER (WHERE visitor IS NULL)::BIGINT AS bad FROM v
"""

DISTINCT_VISITORS_SQL = _VISITS_CTE + "SELECT DISTINCT visitor FROM v WHERE visitor IS NOT NULL"

PAGE_VIEWS_PER_VISITOR_SQL = _VISITS_CTE + """
SELECT visitor, count(*)::BIGINT AS views FROM v WHERE visitor IS NOT NULL GROUP BY visitor
"""

TOP_VISITORS_SQL = _VISITS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, visitor) AS INTEGER) AS rank,
       visitor, count(*)::BIGINT AS views
FROM v WHERE visitor IS NOT NULL GROUP BY visitor ORDER BY rank LIMIT 10
"""

HOURLY_PAGE_VIEWS_SQL = _VISITS_CTE + """
SELECT hour, count(*)::BIGINT AS pv FROM t WHERE hour IS NOT NULL GROUP BY hour
"""

HOURLY_UNIQUE_VISITORS_SQL = _VISITS_CTE + """
SELECT hour, count(DISTINCT visitor)::BIGINT AS uv FROM t
WHERE hour IS NOT NULL AND visitor IS NOT NULL GROUP BY hour
"""

VISITS_PER_VISITOR_SQL = _VISITS_CTE + """,
e AS (
  SELECT visitor, log_file, byte_offset,
         CASE WHEN regexp_full_match(time_text, '[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}')
              THEN make_timestamp(epoch_us(try_strptime(time_text, '%d/%b/%Y:%H:%M:%S %z'))) END AS ts
  FROM v WHERE visitor IS NOT NULL),
s AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch(ts) - epoch(lag(ts) OVER w) > 1800 THEN 1 ELSE 0 END AS st
  FROM e WHERE ts IS NOT NULL
  WINDOW w AS (PARTITION BY visitor ORDER BY ts, log_file, byte_offset)),
n AS (
  SELECT *, sum(st) OVER (PARTITION BY visitor ORDER BY ts, log_file, byte_offset
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit_no
  FROM s)
SELECT visitor, min(ts) AS visit_start, max(ts) AS visit_end, count(*)::BIGINT AS views
FROM n GROUP BY visitor, visit_no
"""

ACCESS_BAD_LINES_SQL = _VISITS_CTE + """
SELECT log_file, byte_offset, line FROM v WHERE visitor IS NULL
"""

PAGE_TRANSITIONS_SQL = _VISITS_CTE + """,
d AS (
  SELECT DISTINCT visitor, log_file, byte_offset, hour,
         make_timestamp(epoch_us(try_strptime(time_text, '%d/%b/%Y:%H:%M:%S %z'))) AS ts,
         split_part(string_split(regexp_extract(line, '^[^"]*"([^"]*)"', 1), ' ')[2], '?', 1) AS page
  FROM t WHERE hour IS NOT NULL AND visitor IS NOT NULL),
n AS (
  SELECT visitor, page, ts, lag(page) OVER w AS from_page, lag(ts) OVER w AS before
  FROM d WHERE page <> ''
  WINDOW w AS (PARTITION BY visitor ORDER BY ts, log_file, byte_offset))
SELECT from_page, page AS to_page, count(*)::BIGINT AS transitions, count(DISTINCT visitor)::BIGINT AS visitors
FROM n WHERE epoch(ts) - epoch(before) <= 1800 GROUP BY from_page, page
"""

VISITOR_HOURLY_RETENTION_SQL = _VISITS_CTE + """,
a AS (SELECT DISTINCT visitor, hour FROM t WHERE hour IS NOT NULL AND visitor IS NOT NULL),
c AS (SELECT *, min(hour) OVER (PARTITION BY visitor) AS cohort_hour FROM a)
SELECT cohort_hour, CAST((epoch(hour) - epoch(cohort_hour)) / 3600 AS INTEGER) AS hours_later, count(*)::BIGINT AS visitors
FROM c GROUP BY 1, 2
"""

_PAGES_CTE = _VISITS_CTE + """,
g AS (
  SELECT visitor, log_file, byte_offset,
         CASE WHEN hour IS NOT NULL THEN make_timestamp(epoch_us(try_strptime(time_text, '%d/%b/%Y:%H:%M:%S %z'))) END AS ts,
         split_part(string_split(regexp_extract(line, '^[^"]*"([^"]*)"', 1), ' ')[2], '?', 1) AS page
  FROM t WHERE visitor IS NOT NULL)
"""

CHECKOUT_FUNNEL_SQL = _PAGES_CTE + """,
e AS (
  SELECT visitor, ts, {'t': ts, 'f': log_file, 'o': byte_offset} AS place,
         CASE WHEN page = '/catalog' OR starts_with(page, '/catalog/') THEN 1 WHEN page = '/cart' THEN 2
              WHEN page = '/checkout' THEN 3 END AS step
  FROM g WHERE ts IS NOT NULL),
r1 AS (SELECT visitor, min(place) AS place, min(ts) AS start FROM e WHERE step = 1 GROUP BY visitor),
r2 AS (SELECT visitor, min(e.place) AS place, start FROM e JOIN r1 USING (visitor) WHERE step = 2 AND e.place > r1.place GROUP BY visitor, start),
r3 AS (SELECT visitor, min(e.place) AS place, start FROM e JOIN r2 USING (visitor) WHERE step = 3 AND e.place > r2.place GROUP BY visitor, start),
r AS (SELECT 1 AS step, * FROM r1 UNION ALL BY NAME SELECT 2 AS step, * FROM r2 UNION ALL BY NAME SELECT 3 AS step, * FROM r3)
SELECT s.step::INTEGER AS step, count(visitor)::BIGINT AS visitors, median(epoch(place.t) - epoch(start)) AS median_seconds
FROM (SELECT unnest([1, 2, 3]) AS step) s LEFT JOIN r USING (step) GROUP BY s.step
"""

RELATED_PAGES_SQL = _PAGES_CTE + """,
u AS (SELECT DISTINCT visitor, page FROM g WHERE page <> ''),
o AS (SELECT page, count(*) AS n FROM u GROUP BY page HAVING count(*) * 1000 >= (SELECT count(DISTINCT visitor) FROM u)),
p AS (
  SELECT a.page, b.page AS related_page, count(*)::BIGINT AS common_visitors
  FROM u a JOIN u b ON a.visitor = b.visitor AND a.page <> b.page GROUP BY ALL),
s AS (
  SELECT p.*, common_visitors::DOUBLE / (a.n + b.n - common_visitors) AS similarity
  FROM p JOIN o a ON a.page = p.page JOIN o b ON b.page = p.related_page)
SELECT page, CAST(row_number() OVER (PARTITION BY page ORDER BY similarity DESC, related_page) AS INTEGER) AS rank,
       related_page, common_visitors, similarity
FROM s QUALIFY rank <= 5
"""
