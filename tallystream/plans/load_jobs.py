"""Loads that are safe to run again: both web logs as one typed table, and rejected lines of all inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.operators.weblog import typed_access_lines, typed_request_lines
from tallystream.plans import geo_jobs, people_jobs, weblog_jobs
from tallystream.session import materialize, scratch_path
from tallystream.sources.files import read_table
from tallystream.sources.loads import add_load, latest_by
from tallystream.sources.rejects import read_rejects

LOG_KEYS = ["source", "log_file"]


def load_web_logs(spark: SparkSession, folder: str, store: str) -> None:
    """Load the request log and the access log into ``store``, replacing what it holds of their files.

    Tables of the store: ``requests`` (typed columns), ``rejects`` (lines without a request
    time) and ``files`` (lines stored and rejected per file). A line that was shipped twice
    counts once. Requests are written in order of time, so that reading an hour skips all
    files and row groups of other hours, and a busy hour spreads over several tasks.
    Copies are left out before lines are parsed, and only rejected lines keep their text, so
    that a line is not moved or written together with its own columns.
    """
    place = [*LOG_KEYS, "byte_offset"]
    typed = [parse(read_table(spark, folder, table).dropDuplicates(["log_file", "byte_offset"])).withColumn("source", F.lit(table))
             for table, parse in ((geo_jobs.REQUEST_TABLE, typed_request_lines), (weblog_jobs.ACCESS_TABLE, typed_access_lines))]
    timed = F.col("request_time").isNotNull()
    lines = materialize(typed[0].unionByName(typed[1]).withColumn("line", F.when(~timed, F.col("line"))), "typed-requests")
    columns = ["request_time", "client", "method", "url", "status", "bytes", "user_agent"]
    add_load(spark, store, {
        "requests": lines.where(timed).select(*place, *columns).orderBy("request_time", *place),
        "rejects": lines.where(~timed).select(*place, "line"),
        "files": lines.groupBy(*LOG_KEYS).agg(F.count_if(timed).alias("stored"), F.count_if(~timed).alias("rejected")),
    })


def web_log_load(spark: SparkSession, folder: str, store: str | None = None, runs: int = 2) -> DataFrame:
    """The requests of both web logs after ``runs`` loads of the same files into ``store``.

    Without a ``store`` a new one is made in the shared folder. Columns: ``source, log_file,
    byte_offset, request_time, client, method, url, status, bytes, user_agent``.
    """
    store = store or scratch_path(spark, "web-requests")
    for _ in range(runs):
        load_web_logs(spark, folder, store)
    return latest_by(spark, store, "requests", LOG_KEYS, "files")


def rejected_lines_store(spark: SparkSession, folder: str, store: str | None = None, runs: int = 2) -> DataFrame:
    """The lines of all inputs that the batch jobs reject, after ``runs`` runs over the same files.

    Without a ``store`` a new one is made in the shared folder. Columns: ``source, file,
    position, reason, line``.
    """
    store = store or scratch_path(spark, "rejected-lines")
    for _ in range(runs):
        geo_jobs.keep_rejects(spark, folder, store)
        people_jobs.keep_rejects(spark, people_jobs.all_people(spark, folder), store)
        weblog_jobs.keep_rejects(spark, folder, store)
    return read_rejects(spark, store)


# DuckDB statements over the same tables, stating what the loads leave.
WEB_LOG_LOAD_SQL = r"""
WITH r AS (
  SELECT DISTINCT 'request_log' AS source, log_file, byte_offset, string_split(line, '|') AS f FROM request_log),
a AS (
  SELECT DISTINCT 'access_log' AS source, log_file, byte_offset, line, string_split(line, '"') AS q,
         regexp_extract(line, '^[^\[]*\[([^\]]*)\]', 1) AS time_text
  FROM access_log),
t AS (
  SELECT source, log_file, byte_offset,
         CASE WHEN regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
              THEN try_strptime(f[1], '%Y-%m-%dT%H:%M:%SZ') END AS request_time,
         f[2] AS client, f[3] AS method, f[4] AS url, f[5] AS status, f[6] AS bytes, f[7] AS user_agent
  FROM r
  UNION ALL
  SELECT source, log_file, byte_offset,
         CASE WHEN regexp_full_match(time_text, '[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} \+0000')
              THEN make_timestamp(epoch_us(try_strptime(time_text, '%d/%b/%Y:%H:%M:%S %z'))) END,
         split_part(line, ' ', 1), string_split(q[2], ' ')[1], string_split(q[2], ' ')[2],
         list_filter(string_split(q[3], ' '), lambda x: x <> '')[1], list_filter(string_split(q[3], ' '), lambda x: x <> '')[2], q[6]
  FROM a)
SELECT source, log_file, byte_offset, request_time, nullif(client, '') AS client, nullif(method, '') AS method, nullif(url, '') AS url,
       CASE WHEN regexp_full_match(status, '[0-9]+') THEN TRY_CAST(status AS INTEGER) END AS status,
       CASE WHEN regexp_full_match(bytes, '[0-9]+') THEN TRY_CAST(bytes AS BIGINT) END AS bytes, nullif(user_agent, '') AS user_agent
FROM t WHERE request_time IS NOT NULL
"""

REJECTED_LINES_STORE_SQL = f"""
SELECT 'ip_segments' AS source, '' AS file, line_no AS position, reason, line FROM ({geo_jobs.IP_SEGMENT_REJECTS_SQL})
UNION ALL
SELECT DISTINCT 'request_log', log_file, byte_offset, reason, line FROM ({geo_jobs.REQUEST_IP_REJECTS_SQL})
UNION ALL
SELECT 'person_lines', source_file, line_no, reason, line FROM ({people_jobs.PERSON_BAD_ROWS_SQL})
UNION ALL
SELECT DISTINCT 'access_log', log_file, byte_offset, 'no_visitor', line FROM ({weblog_jobs.ACCESS_BAD_LINES_SQL})
"""
