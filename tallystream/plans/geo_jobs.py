"""IP geolocation reports over ``ip_segments`` (segment file lines) and ``request_log``.

``ip_segments``: ``line_no, line``. ``request_log``: ``log_file, byte_offset, line`` with
lines ``time|client_ip|method|url|status|bytes|user_agent``. Every request row counts,
repeated rows included.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystream.functions.numbers import digits_to_long
from tallystream.functions.text import field_at, jvm_split
from tallystream.operators import geo as G
from tallystream.operators.rates import peak_rates
from tallystream.operators.words import approx_distinct_count
from tallystream.session import materialize, scratch_path
from tallystream.sources.files import read_table
from tallystream.sources.jdbc import in_process_database, jdbc_insert_columns, jdbc_read
from tallystream.sources.loads import add_load, latest_by
from tallystream.sources.rejects import store_rejects

SEGMENT_TABLE = "ip_segments"
REQUEST_TABLE = "request_log"
LOCATION_TABLE = "iplocation"
LOCATION_COLUMNS = ("longitude", "latitude", "total_count")


# Parsed segment files of this process, by (application, path): the file listing
# they were parsed from and the result. The segment file is small reference data
# that many reports join against; it is parsed again whenever its files change.
_PARSED_SEGMENTS: dict[tuple[str, str], tuple[tuple, G.SegmentSets]] = {}


def _file_listing(spark: SparkSession, path: str) -> tuple:
    """(path, length, modification time) of every file under ``path``; contents are not read."""
    files = spark.read.format("binaryFile").load(path).select("path", "length", "modificationTime")
    return tuple(sorted(tuple(r) for r in files.collect()))


def segments(spark: SparkSession, folder: str) -> G.SegmentSets:
    """The parsed segment table, reused while its files are unchanged."""
    path = f"{folder.rstrip('/')}/{SEGMENT_TABLE}.parquet"
    key = (spark.sparkContext.applicationId, path)
    listing = _file_listing(spark, path)
    cached = _PARSED_SEGMENTS.get(key)
    if cached is not None and cached[0] == listing:
        return cached[1]
    parsed = G.parse_segments(read_table(spark, folder, SEGMENT_TABLE))
    # The kept segments feed every join: write them once.
    parsed = dataclasses.replace(parsed, kept=materialize(parsed.kept, "kept-segments"))
    _PARSED_SEGMENTS[key] = (listing, parsed)
    return parsed


def requests(spark: SparkSession, folder: str) -> DataFrame:
    return G.parse_requests(read_table(spark, folder, REQUEST_TABLE))


def _good(spark: SparkSession, folder: str) -> DataFrame:
    return requests(spark, folder).where(F.col("reason").isNull())


def _index(spark: SparkSession, folder: str) -> G.SegmentIndex:
    return G.index_parsed(segments(spark, folder))


def ip_segment_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Usable segments: ``line_no, start_num, end_num, longitude, latitude``."""
    return segments(spark, folder).kept.select("line_no", "start_num", "end_num", "longitude", "latitude")


def ip_segment_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Unusable segment lines with the reason: malformed, inverted or overlap."""
    return segments(spark, folder).rejects


def request_client_ip(spark: SparkSession, folder: str) -> DataFrame:
    return requests(spark, folder).select("log_file", "byte_offset", "client")


def ipv4_to_number(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct client text with its number (NULL when invalid)."""
    return (requests(spark, folder).where(F.col("client").isNotNull())
            .select("client", "ip_num").distinct())


def request_ip_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return (requests(spark, folder).where(F.col("reason").isNotNull())
            .select("log_file", "byte_offset", "line", "reason"))


def request_range_match(spark: SparkSession, folder: str) -> DataFrame:
    # Bad rows have no address and match no segment, so no separate filter is needed.
    good = requests(spark, folder).select("log_file", "byte_offset", "ip_num")
    return G.locate(good, _index(spark, folder), "inner")


def request_range_match_left(spark: SparkSession, folder: str) -> DataFrame:
    good = _good(spark, folder).select("log_file", "byte_offset", "ip_num")
    return G.locate(good, _index(spark, folder), "left")


def hits_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Located requests per coordinate pair: ``longitude, latitude, total_count``."""
    return G.count_located(requests(spark, folder), _index(spark, folder), (),
                           ("longitude", "latitude"), "total_count")


def keep_rejects(spark: SparkSession, folder: str, store: str) -> None:
    """Keep the segment lines and request lines that can't be used in a store of rejected lines."""
    # The segment lines are one file without a name.
    unnamed = segments(spark, folder).rejects.select(F.lit("").alias("file"), F.col("line_no").alias("position"), "reason", "line")
    store_rejects(spark, store, SEGMENT_TABLE, unnamed, spark.range(1).select(F.lit("").alias("file")))
    named = requests(spark, folder).withColumnsRenamed({"log_file": "file", "byte_offset": "position"})
    store_rejects(spark, store, REQUEST_TABLE, named.where(F.col("reason").isNotNull()), named)


def ip_location_report(spark: SparkSession, folder: str, url: str | None = None,
                       properties: Mapping[str, str] | None = None,
                       table: str = LOCATION_TABLE, rejects: str | None = None) -> DataFrame:
    """Count located requests per coordinate pair and append the counts to ``table``.

    Bad segment and request lines are kept in the store ``rejects`` if given (see ``sources.rejects``).
    The counts are computed once and written to the shared folder, then inserted
    over JDBC and returned. Without a ``url`` an in-process database is used (local
    sessions only).
    """
    if url is None:
        url, properties = in_process_database(spark, "iplocation")
    if rejects:
        keep_rejects(spark, folder, rejects)
    counts = materialize(hits_by_location(spark, folder), "location-counts")
    jdbc_insert_columns(counts, url, table, LOCATION_COLUMNS, properties)
    return counts


def location_table_read(spark: SparkSession, folder: str, url: str | None = None,
                        properties: Mapping[str, str] | None = None,
                        table: str = LOCATION_TABLE) -> DataFrame:
    """Read the location table back; without a ``url`` a fresh in-process database is
    filled by one run of ``ip_location_report`` first."""
    if url is None:
        url, properties = in_process_database(spark, "iplocation")
        ip_location_report(spark, folder, url, properties, table)
    return jdbc_read(spark, url, table, properties).select(*LOCATION_COLUMNS)


def hits_by_location_without_replays(spark: SparkSession, folder: str) -> DataFrame:
    """Located requests per coordinate pair, each stored line (file, offset) counted once."""
    once = requests(spark, folder).dropDuplicates(["log_file", "byte_offset"])
    return G.count_located(once, _index(spark, folder), (), ("longitude", "latitude"), "total_count")


def bytes_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Located requests and response bytes served per coordinate pair.

    Bytes are field 5 of the request line when it is a digit string; other rows
    still count as requests but add no bytes. Columns: ``longitude, latitude,
    requests, bytes``.
    """
    fields = jvm_split("line", "|")
    with_bytes = requests(spark, folder).withColumn("bytes", digits_to_long(field_at(fields, 5)))
    return G.sum_located(with_bytes, _index(spark, folder), "bytes", ("longitude", "latitude"),
                         "requests", "bytes")


def top_request_urls(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most requested URLs (field 3 of the request line): ``rank, url, hits``.

    Every row with a field 3 counts, repeats included; ties go to the smaller URL.
    """
    url = field_at(jvm_split("line", "|"), 3)
    hits = (read_table(spark, folder, REQUEST_TABLE).select(url.alias("url")).where(F.col("url").isNotNull())
            .groupBy("url").agg(F.count(F.lit(1)).alias("hits")))
    order = [F.col("hits").desc(), F.col("url").asc()]
    head = hits.orderBy(*order).limit(k)
    return head.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "url", "hits")


def hourly_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Request lines per hour of request time and HTTP status class (``2xx``, ``4xx``, ...).

    The status is field 4 of the request line, three digits from 100 to 599; lines
    without a request time or such a status are left out. Columns: ``hour,
    status_class, requests``.
    """
    status = field_at(jvm_split("line", "|"), 4)
    timed = G.with_hour(requests(spark, folder).where(F.col("request_time").isNotNull()))
    classes = timed.select("hour", status.alias("status")).where(F.col("status").rlike(r"^[1-5][0-9]{2}\z"))
    return (classes.select("hour", F.concat(F.substring("status", 1, 1), F.lit("xx")).alias("status_class"))
            .groupBy("hour", "status_class").agg(F.count(F.lit(1)).alias("requests")))


def file_hour(log_file: str) -> Column:
    """The hour in a file name that ends in ``YYYY-MM-DD-HH.log`` (UTC), or NULL."""
    named = F.regexp_extract(log_file, r"([0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2})\.log\z", 1)
    return F.when(named != F.lit(""), F.try_to_timestamp(F.concat(named, F.lit("Z")), F.lit("yyyy-MM-dd-HHX")))


def late_request_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Requests stored in the log file of a later hour than their own request time.

    The hour of a file comes from its name (``.../YYYY-MM-DD-HH.log``, UTC).
    Columns: ``log_file, byte_offset, request_time, file_hour, delay_seconds``
    (file hour minus request time).
    """
    timed = (G.with_hour(requests(spark, folder).where(F.col("request_time").isNotNull()))
             .withColumn("file_hour", file_hour("log_file")))
    late = timed.where(F.col("hour") < F.col("file_hour"))
    delay = (F.unix_seconds("file_hour") - F.unix_seconds("request_time")).cast("bigint")
    return late.select("log_file", "byte_offset", "request_time", "file_hour", delay.alias("delay_seconds"))


def hits_by_range(spark: SparkSession, folder: str) -> DataFrame:
    return G.count_located(requests(spark, folder), _index(spark, folder), (),
                           ("line_no", "start_num", "end_num"), "hits")


def unmatched_request_count(spark: SparkSession, folder: str) -> DataFrame:
    """One row: ``bad``, ``unmatched`` and ``matched`` requests (they sum to all rows)."""
    per_text = requests(spark, folder).groupBy("client").agg(F.count(F.lit(1)).alias("_n"))
    parsed = per_text.withColumn("ip_num", G.ipv4_to_number("client"))
    located = G.locate(parsed, _index(spark, folder), "left", ("line_no",))

    def total(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("_n"))), F.lit(0)).cast("bigint")

    return located.agg(
        total(F.col("ip_num").isNull()).alias("bad"),
        total(F.col("ip_num").isNotNull() & F.col("line_no").isNull()).alias("unmatched"),
        total(F.col("line_no").isNotNull()).alias("matched"),
    )


def unlocated_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """The address ranges that send requests but lie in no segment, to show what the segment file lacks.

    Columns: ``start_num, end_num`` (a longest run without a segment), ``requests`` and
    ``clients`` (distinct addresses).
    """
    per_text = requests(spark, folder).groupBy("client").agg(F.count(F.lit(1)).alias("n"))
    per_address = per_text.withColumn("ip_num", G.ipv4_to_number("client")).groupBy("ip_num").agg(F.sum("n").alias("n"))
    ranges = G.index_segments(G.gaps(segments(spark, folder).kept))
    found = G.locate(per_address, ranges, "inner", ("start_num", "end_num"))
    return found.groupBy("start_num", "end_num").agg(F.sum("n").alias("requests"), F.count(F.lit(1)).alias("clients"))


def _distinct_ips(spark: SparkSession, folder: str) -> DataFrame:
    # Distinct addresses, combined on each task before the shuffle. Invalid ones
    # stay as one NULL row, which the join drops; filtering here would make the
    # optimizer repeat the address parse inside the scan filter.
    return requests(spark, folder).select("ip_num").distinct()


def distinct_ips_by_location(spark: SparkSession, folder: str) -> DataFrame:
    ips = _distinct_ips(spark, folder)
    located = G.locate(ips, _index(spark, folder), "inner", ("longitude", "latitude"))
    return located.groupBy("longitude", "latitude").agg(F.count(F.lit(1)).alias("clients"))


def approx_unique_ips_by_location(spark: SparkSession, folder: str) -> DataFrame:
    located = G.locate(_distinct_ips(spark, folder), _index(spark, folder), "inner",
                       ("longitude", "latitude"))
    return located.groupBy("longitude", "latitude").agg(
        approx_distinct_count("ip_num").alias("clients_estimate"))


def top_locations(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    order = [F.col("total_count").desc(), F.col("longitude").asc(), F.col("latitude").asc()]
    head = hits_by_location(spark, folder).orderBy(*order).limit(k)
    return head.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "longitude", "latitude", "total_count")


def hourly_location_hits(spark: SparkSession, folder: str) -> DataFrame:
    timed = G.with_hour(requests(spark, folder).where(F.col("request_time").isNotNull()))
    return G.count_located(timed, _index(spark, folder), ("hour",), ("longitude", "latitude"), "hits")


def client_peak_rates(spark: SparkSession, folder: str, span_seconds: int = 60) -> DataFrame:
    """The busiest ``span_seconds`` of every client address, to set rate limits and spot crawlers.

    Each stored line (file and offset) counts once; lines without a time or a valid
    address are left out. Columns: ``ip_num, requests, peak_requests, peak_start``.
    """
    good = _good(spark, folder).where(F.col("request_time").isNotNull())
    once = good.select("log_file", "byte_offset", "ip_num", "request_time").dropDuplicates(["log_file", "byte_offset"])
    peaks = peak_rates(once, "ip_num", "request_time", span_seconds)
    return peaks.select("ip_num", F.col("events").alias("requests"), F.col("peak_events").alias("peak_requests"), "peak_start")


def hourly_location_hits_by_file_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Located requests per coordinate pair by the hour of their log file and by that of the request.

    Requests are counted once per pair of hours; each count is then added to both of its
    hours. ``late_hits`` are those whose file belongs to a later hour than the request.
    Requests without a time or with a file name that holds no hour are left out.
    """
    timed = G.with_hour(requests(spark, folder).where(F.col("request_time").isNotNull()))
    timed = timed.withColumn("file_hour", file_hour("log_file")).where(F.col("file_hour").isNotNull())
    hits = G.count_located(timed, _index(spark, folder), ("hour", "file_hour"), ("longitude", "latitude"), "n")
    none = F.lit(0).cast("bigint")
    late = F.when(F.col("hour") < F.col("file_hour"), F.col("n")).otherwise(none)
    by_file = F.struct(F.col("file_hour").alias("hour"), F.col("n").alias("file_hits"), none.alias("request_hits"), late.alias("late_hits"))
    by_request = F.struct("hour", none.alias("file_hits"), F.col("n").alias("request_hits"), none.alias("late_hits"))
    both = hits.select("longitude", "latitude", F.explode(F.array(by_file, by_request)).alias("h")).select("h.*", "longitude", "latitude")
    return both.groupBy("hour", "longitude", "latitude").agg(*[F.sum(c).alias(c) for c in ("file_hits", "request_hits", "late_hits")])


def load_located_requests(spark: SparkSession, folder: str, store: str) -> None:
    """Load the located requests of all log files into ``store``, replacing what it holds of them.

    Tables of the store: ``files`` (what each log file gave), ``hits`` (located requests per
    log file and coordinate pair), ``rejected_requests`` and ``rejected_segments`` (lines
    that cannot be used, with the reason). See ``sources.loads`` for reading them.
    """
    parsed = requests(spark, folder)
    sets = segments(spark, folder)
    # One row per file and client text; each text is located once.
    clients = parsed.groupBy("log_file", "client").agg(F.count(F.lit(1)).alias("n"))
    found = G.locate(clients.withColumn("ip_num", G.ipv4_to_number("client")), G.index_parsed(sets), "left")
    outcome = (F.when(F.col("client").isNull(), "no_client").when(F.col("ip_num").isNull(), "bad_address")
               .when(F.col("line_no").isNull(), "unmatched").otherwise("located"))
    outcomes = materialize(
        found.groupBy("log_file", outcome.alias("outcome"), "longitude", "latitude").agg(F.sum("n").alias("n")), "file-outcomes")
    of = {name: F.coalesce(F.sum(F.when(F.col("outcome") == name, F.col("n"))), F.lit(0)).alias(name)
          for name in ("no_client", "bad_address", "unmatched", "located")}
    add_load(spark, store, {
        "hits": outcomes.where("outcome = 'located'").select("log_file", "longitude", "latitude", F.col("n").alias("hits")),
        "rejected_requests": parsed.where(F.col("reason").isNotNull()).select("log_file", "byte_offset", "line", "reason"),
        "rejected_segments": sets.rejects,
        "files": outcomes.groupBy("log_file").agg(F.sum("n").alias("lines"), *of.values()),
    })


def location_load_by_file(spark: SparkSession, folder: str, store: str | None = None, runs: int = 2) -> DataFrame:
    """What each log file gave after ``runs`` loads of the same files into ``store``.

    A later load replaces the rows of an earlier one, so any number of them leaves the
    same rows. Without a ``store`` a new one is made in the shared folder. Columns:
    ``log_file, lines, no_client, bad_address, unmatched, located``.
    """
    store = store or scratch_path(spark, "located-requests")
    for _ in range(runs):
        load_located_requests(spark, folder, store)
    return latest_by(spark, store, "files", ["log_file"], "files")


def hits_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return G.count_located(requests(spark, folder), _index(spark, folder), (),
                           ("country", "region", "city"), "hits")


# DuckDB statements over the same tables, stating what the reports return. The
# overlap check is a plain pairwise comparison, independent of the bucketed join.
_GEO_CTE = r"""
WITH sl AS (
  SELECT line_no, line,
         CASE WHEN line = '' THEN [''] WHEN rtrim(line, '|') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, '|'), '|') END AS f
  FROM ip_segments),
sp AS (
  SELECT line_no, line, len(f) AS n,
         CASE WHEN regexp_full_match(f[3], '[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS start_num,
         CASE WHEN regexp_full_match(f[4], '[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS end_num,
         f[-2] AS longitude, f[-1] AS latitude, f[5] AS country, f[6] AS region, f[7] AS city
  FROM sl),
sc AS (
  SELECT *, CASE WHEN n < 6 OR start_num IS NULL OR end_num IS NULL
                   OR NOT coalesce(regexp_full_match(longitude, '-?[0-9]+(\.[0-9]+)?'), false)
                   OR NOT coalesce(regexp_full_match(latitude, '-?[0-9]+(\.[0-9]+)?'), false)
                 THEN 'malformed'
                 WHEN start_num > end_num THEN 'inverted' END AS problem
  FROM sp),
su AS (
  SELECT min(line_no) AS line_no, start_num, end_num, longitude, latitude,
         arg_min(country, line_no) AS country, arg_min(region, line_no) AS region,
         arg_min(city, line_no) AS city
  FROM sc WHERE problem IS NULL GROUP BY start_num, end_num, longitude, latitude),
so AS (
  SELECT a.*, EXISTS (SELECT 1 FROM su b WHERE b.line_no <> a.line_no
                      AND b.start_num <= a.end_num AND a.start_num <= b.end_num) AS has_overlap
  FROM su a),
kept AS (SELECT * FROM so WHERE NOT has_overlap),
rq AS (
  SELECT log_file, byte_offset, line,
         CASE WHEN line = '' THEN [''] WHEN rtrim(line, '|') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, '|'), '|') END AS f
  FROM request_log),
rp AS (
  SELECT log_file, byte_offset, line, f[2] AS client, f[1] AS t0,
         string_split(f[2], '.') AS p
  FROM rq),
rn AS (
  SELECT log_file, byte_offset, line, client,
         CASE WHEN regexp_full_match(client, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
                   AND CAST(p[1] AS INT) <= 255 AND CAST(p[2] AS INT) <= 255
                   AND CAST(p[3] AS INT) <= 255 AND CAST(p[4] AS INT) <= 255
              THEN CAST(p[1] AS BIGINT) * 16777216 + CAST(p[2] AS BIGINT) * 65536
                   + CAST(p[3] AS BIGINT) * 256 + CAST(p[4] AS BIGINT) END AS ip_num,
         CASE WHEN regexp_full_match(t0, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
              THEN date_trunc('hour', try_strptime(t0, '%Y-%m-%dT%H:%M:%SZ')) END AS hour
  FROM rp),
good AS (SELECT * FROM rn WHERE ip_num IS NOT NULL),
matched AS (
  SELECT g.*, k.line_no, k.start_num, k.end_num, k.longitude, k.latitude, k.country, k.region, k.city
  FROM good g JOIN kept k ON g.ip_num BETWEEN k.start_num AND k.end_num)
"""

IP_SEGMENT_PARSE_SQL = _GEO_CTE + "SELECT line_no, start_num, end_num, longitude, latitude FROM kept"

IP_SEGMENT_REJECTS_SQL = _GEO_CTE + """
SELECT line_no, line, problem AS reason FROM sc WHERE problem IS NOT NULL
UNION ALL
SELECT c.line_no, c.line, 'overlap' FROM sc c JOIN so o USING (start_num, end_num, longitude, latitude)
WHERE c.problem IS NULL AND o.has_overlap
"""

REQUEST_CLIENT_IP_SQL = _GEO_CTE + "SELECT log_file, byte_offset, client FROM rn"

IPV4_TO_NUMBER_SQL = _GEO_CTE + "SELECT DISTINCT client, ip_num FROM rn WHERE client IS NOT NULL"

REQUEST_IP_REJECTS_SQL = _GEO_CTE + """
SELECT log_file, byte_offset, line, CASE WHEN client IS NULL THEN 'no_client' ELSE 'bad_address' END AS reason
FROM rn WHERE ip_num IS NULL
"""

REQUEST_RANGE_MATCH_SQL = _GEO_CTE + """
SELECT log_file, byte_offset, ip_num, line_no, longitude, latitude FROM matched
"""

REQUEST_RANGE_MATCH_LEFT_SQL = _GEO_CTE + """
SELECT g.log_file, g.byte_offset, g.ip_num, k.line_no, k.longitude, k.latitude
FROM good g LEFT JOIN kept k ON g.ip_num BETWEEN k.start_num AND k.end_num
"""

HITS_BY_LOCATION_SQL = _GEO_CTE + """
SELECT longitude, latitude, count(*)::BIGINT AS total_count FROM matched GROUP BY longitude, latitude
"""

HITS_BY_LOCATION_WITHOUT_REPLAYS_SQL = _GEO_CTE + """
SELECT longitude, latitude, count(*)::BIGINT AS total_count
FROM (SELECT DISTINCT log_file, byte_offset, longitude, latitude FROM matched) GROUP BY longitude, latitude
"""

LATE_REQUEST_ROWS_SQL = r"""
WITH r AS (
  SELECT log_file, byte_offset,
         CASE WHEN line = '' THEN '' WHEN rtrim(line, '|') = '' THEN NULL ELSE split_part(line, '|', 1) END AS t0,
         regexp_extract(log_file, '([0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2})\.log$', 1) AS named
  FROM request_log),
t AS (
  SELECT log_file, byte_offset,
         CASE WHEN regexp_full_match(t0, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
              THEN try_strptime(t0, '%Y-%m-%dT%H:%M:%SZ') END AS request_time,
         CASE WHEN named <> '' THEN try_strptime(named, '%Y-%m-%d-%H') END AS file_hour
  FROM r)
SELECT log_file, byte_offset, request_time, file_hour,
       CAST(epoch(file_hour) - epoch(request_time) AS BIGINT) AS delay_seconds
FROM t WHERE request_time IS NOT NULL AND date_trunc('hour', request_time) < file_hour
"""

BYTES_BY_LOCATION_SQL = _GEO_CTE + """
SELECT longitude, latitude, count(*)::BIGINT AS requests,
       coalesce(sum(CASE WHEN regexp_full_match(b, '[0-9]+') THEN TRY_CAST(b AS BIGINT) END), 0)::BIGINT AS bytes
FROM (SELECT longitude, latitude, string_split(rtrim(line, '|'), '|')[6] AS b FROM matched)
GROUP BY longitude, latitude
"""

HOURLY_STATUS_COUNTS_SQL = r"""
WITH r AS (
  SELECT CASE WHEN line = '' THEN [''] WHEN rtrim(line, '|') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, '|'), '|') END AS f
  FROM request_log),
t AS (
  SELECT CASE WHEN regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
              THEN date_trunc('hour', try_strptime(f[1], '%Y-%m-%dT%H:%M:%SZ')) END AS hour,
         f[5] AS status
  FROM r)
SELECT hour, substr(status, 1, 1) || 'xx' AS status_class, count(*)::BIGINT AS requests
FROM t WHERE hour IS NOT NULL AND regexp_full_match(status, '[1-5][0-9]{2}')
GROUP BY ALL
"""

TOP_REQUEST_URLS_SQL = """
WITH u AS (
  SELECT (CASE WHEN line = '' THEN [''] WHEN rtrim(line, '|') = '' THEN []::VARCHAR[]
               ELSE string_split(rtrim(line, '|'), '|') END)[4] AS url
  FROM request_log)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, url) AS INTEGER) AS rank, url, count(*)::BIGINT AS hits
FROM u WHERE url IS NOT NULL GROUP BY url ORDER BY rank LIMIT 10
"""

HITS_BY_RANGE_SQL = _GEO_CTE + """
SELECT line_no, start_num, end_num, count(*)::BIGINT AS hits FROM matched GROUP BY ALL
"""

UNMATCHED_REQUEST_COUNT_SQL = _GEO_CTE + """
SELECT (SELECT count(*) FROM rn WHERE ip_num IS NULL)::BIGINT AS bad,
       (SELECT count(*) FROM good)::BIGINT - (SELECT count(*) FROM matched)::BIGINT AS unmatched,
       (SELECT count(*) FROM matched)::BIGINT AS matched
"""

DISTINCT_IPS_BY_LOCATION_SQL = _GEO_CTE + """
SELECT longitude, latitude, count(DISTINCT ip_num)::BIGINT AS clients FROM matched GROUP BY ALL
"""

TOP_LOCATIONS_SQL = _GEO_CTE + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, longitude, latitude) AS INTEGER) AS rank,
       longitude, latitude, count(*)::BIGINT AS total_count
FROM matched GROUP BY longitude, latitude ORDER BY rank LIMIT 10
"""

HOURLY_LOCATION_HITS_SQL = _GEO_CTE + """
SELECT hour, longitude, latitude, count(*)::BIGINT AS hits FROM matched WHERE hour IS NOT NULL GROUP BY ALL
"""

HITS_BY_CITY_SQL = _GEO_CTE + """
SELECT country, region, city, count(*)::BIGINT AS hits FROM matched GROUP BY ALL
"""

CLIENT_PEAK_RATES_SQL = _GEO_CTE + """,
once AS (
  SELECT DISTINCT g.log_file, g.byte_offset, g.ip_num, try_strptime(p.t0, '%Y-%m-%dT%H:%M:%SZ') AS ts
  FROM good g JOIN rp p USING (log_file, byte_offset) WHERE g.hour IS NOT NULL),
spans AS (
  SELECT ip_num, ts, count(*) OVER (PARTITION BY ip_num ORDER BY ts
                                    RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECONDS FOLLOWING) AS n
  FROM once)
SELECT ip_num, count(*)::BIGINT AS requests, max(n)::BIGINT AS peak_requests, arg_min(ts, (-n, ts)) AS peak_start
FROM spans GROUP BY ip_num
"""

HOURLY_LOCATION_HITS_BY_FILE_HOUR_SQL = _GEO_CTE + r"""
, h AS (
  SELECT longitude, latitude, hour AS request_hour,
         try_strptime(nullif(regexp_extract(log_file, '([0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2})\.log$', 1), ''), '%Y-%m-%d-%H') AS file_hour
  FROM matched WHERE hour IS NOT NULL),
k AS (SELECT * FROM h WHERE file_hour IS NOT NULL),
f AS (SELECT file_hour AS hour, longitude, latitude, count(*) AS file_hits, count(*) FILTER (request_hour < file_hour) AS late_hits
      FROM k GROUP BY ALL),
r AS (SELECT request_hour AS hour, longitude, latitude, count(*) AS request_hits FROM k GROUP BY ALL)
SELECT hour, longitude, latitude, coalesce(file_hits, 0)::BIGINT AS file_hits, coalesce(request_hits, 0)::BIGINT AS request_hits,
       coalesce(late_hits, 0)::BIGINT AS late_hits
FROM f FULL JOIN r USING (hour, longitude, latitude)
"""

LOCATION_LOAD_BY_FILE_SQL = _GEO_CTE + """
SELECT log_file, count(*)::BIGINT AS lines, count(*) FILTER (client IS NULL)::BIGINT AS no_client,
       count(*) FILTER (client IS NOT NULL AND ip_num IS NULL)::BIGINT AS bad_address,
       count(*) FILTER (ip_num IS NOT NULL AND NOT in_segment)::BIGINT AS unmatched,
       count(*) FILTER (in_segment)::BIGINT AS located
FROM (SELECT *, ip_num IS NOT NULL AND EXISTS (SELECT 1 FROM kept k WHERE rn.ip_num BETWEEN k.start_num AND k.end_num) AS in_segment FROM rn)
GROUP BY log_file
"""

UNLOCATED_RANGES_SQL = _GEO_CTE + """,
lone AS (SELECT ip_num FROM good WHERE NOT EXISTS (SELECT 1 FROM kept k WHERE ip_num BETWEEN k.start_num AND k.end_num)),
placed AS (
  SELECT ip_num, coalesce((SELECT max(end_num) FROM kept WHERE end_num < ip_num), -1) + 1 AS start_num,
         least(coalesce((SELECT min(start_num) FROM kept WHERE start_num > ip_num), 4294967296), 4294967296) - 1 AS end_num
  FROM lone)
SELECT start_num, end_num, count(*)::BIGINT AS requests, count(DISTINCT ip_num)::BIGINT AS clients
FROM placed GROUP BY start_num, end_num
"""
