"""Streaming jobs run over stored tables: the topic table ``feed_messages`` and the
request log ``request_log`` are replayed as streams, drained, and the sinks read back.

Each function starts its job with a new sink and checkpoint under the shared
folder, runs it until the stored rows are consumed (``availableNow``), and returns
the result table. Live use passes a socket or Kafka stream to the same
``tallystream.streaming`` functions instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tallystream.operators import geo as G
from tallystream.plans import geo_jobs
from tallystream.plans.geo_jobs import _GEO_CTE, HOURLY_LOCATION_HITS_SQL
from tallystream.session import scratch_path
from tallystream.sources.streams import KAFKA_SCHEMA, message_values, replay_files
from tallystream.streaming import devicestreams as DS
from tallystream.streaming import requeststreams as RS
from tallystream.streaming import wordstreams as WS
from tallystream.streaming.sinks import read_file_sink, run_until_done

FEED_TABLE = "feed_messages"
REQUEST_TABLE = "request_log"
DRAIN = {"availableNow": True}
# Rows that the per-batch counts print of each batch.
PRINTED_ROWS = 10
REQUEST_LINE_SCHEMA = T.StructType([
    T.StructField("log_file", T.StringType()),
    T.StructField("byte_offset", T.LongType()),
    T.StructField("line", T.StringType()),
])
DECODED_SCHEMA = T.StructType([T.StructField("value", T.StringType())])


def table_pattern(folder: str, name: str) -> str:
    """A glob naming the stored table, whether it is one file or a folder of files."""
    base = f"{folder.rstrip('/')}/{name}.parquet"
    return base[:-1] + "[" + base[-1] + "]"


def feed_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The topic table as a stream of decoded lines: ``value, timestamp``."""
    return message_values(replay_files(spark, table_pattern(folder, FEED_TABLE), KAFKA_SCHEMA))


def request_stream(spark: SparkSession, folder: str) -> DataFrame:
    return replay_files(spark, table_pattern(folder, REQUEST_TABLE), REQUEST_LINE_SCHEMA)


def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = scratch_path(spark, name)
    return f"{base}/sink", f"{base}/checkpoint"


def socket_batch_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Words per one-second batch of arrival time, no state between batches."""
    sink, ck = _dirs(spark, "batch-words-1s")
    run_until_done(WS.start_batch_word_count(feed_stream(spark, folder), sink, ck, 1, DRAIN, PRINTED_ROWS))
    return WS.read_batch_word_counts(spark, sink)


def kafka_batch_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Topic words per five-second batch (key dropped)."""
    sink, ck = _dirs(spark, "batch-words-5s")
    run_until_done(WS.start_batch_word_count(feed_stream(spark, folder), sink, ck, 5, DRAIN, PRINTED_ROWS))
    return WS.read_batch_word_counts(spark, sink)


def running_word_count(spark: SparkSession, folder: str) -> DataFrame:
    sink, ck = _dirs(spark, "running-words")
    run_until_done(WS.start_running_word_count(feed_stream(spark, folder), sink, ck, "complete", DRAIN))
    return WS.read_running_word_count(spark, sink)


def running_word_count_update_mode(spark: SparkSession, folder: str) -> DataFrame:
    """The changed totals emitted by each batch: ``batch_id, word, count``."""
    sink, ck = _dirs(spark, "running-words-update")
    run_until_done(WS.start_running_word_count(feed_stream(spark, folder), sink, ck, "update", DRAIN))
    return WS.read_word_count_changes(spark, sink)


def windowed_word_count(spark: SparkSession, folder: str) -> DataFrame:
    sink, ck = _dirs(spark, "window-words")
    run_until_done(WS.start_window_word_count(feed_stream(spark, folder), sink, ck, 10, None, DRAIN))
    return WS.read_window_word_counts(spark, sink)


def sliding_word_count(spark: SparkSession, folder: str) -> DataFrame:
    sink, ck = _dirs(spark, "sliding-words")
    run_until_done(WS.start_window_word_count(feed_stream(spark, folder), sink, ck, 10, 5, DRAIN))
    return WS.read_window_word_counts(spark, sink)


def _hot_words(spark: SparkSession, folder: str, slide: int | None, k: int | None) -> DataFrame:
    sink, ck = _dirs(spark, "hot-words")
    run_until_done(WS.start_hot_words(feed_stream(spark, folder), sink, ck, 10, slide, 3, DRAIN))
    return WS.read_hot_words(spark, sink, k)


def hot_words_per_window(spark: SparkSession, folder: str) -> DataFrame:
    return _hot_words(spark, folder, None, 3)


def sliding_hot_words(spark: SparkSession, folder: str) -> DataFrame:
    return _hot_words(spark, folder, 5, 3)


def hot_words_full_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return _hot_words(spark, folder, None, None)


def rising_words_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """The three words of each hour whose count rose most over the hour before."""
    sink, ck = _dirs(spark, "hour-words")
    run_until_done(WS.start_window_word_count(feed_stream(spark, folder), sink, ck, 3600, None, DRAIN))
    return WS.read_rising_words(spark, sink).withColumnRenamed("window_start", "hour")


def device_silences(spark: SparkSession, folder: str) -> DataFrame:
    """Devices without a message for more than two hours: ``device, silent_from, silent_until``."""
    sink, ck = _dirs(spark, "device-activity")
    messages = replay_files(spark, table_pattern(folder, FEED_TABLE), KAFKA_SCHEMA)
    run_until_done(DS.start_device_activity(messages, sink, ck, DRAIN))
    return DS.read_silences(spark, sink)


def event_time_word_count_append(spark: SparkSession, folder: str) -> DataFrame:
    """Windows by event time, emitted when the zero-delay watermark closes them."""
    sink, ck = _dirs(spark, "event-time-words")
    run_until_done(WS.start_event_time_word_count(feed_stream(spark, folder), sink, ck, 10, "0 seconds", DRAIN))
    return WS.read_event_time_word_count(spark, sink)


def feed_message_decode(spark: SparkSession, folder: str) -> DataFrame:
    sink, ck = _dirs(spark, "decoded")
    decoded = feed_stream(spark, folder).select("value")
    run_until_done(decoded.writeStream.option("checkpointLocation", ck).trigger(**DRAIN)
                   .format("parquet").option("path", sink).start())
    return read_file_sink(spark, sink, DECODED_SCHEMA)


def request_stream_location_counts(spark: SparkSession, folder: str) -> DataFrame:
    sink, ck = _dirs(spark, "stream-location-hits")
    index = G.index_parsed(geo_jobs.segments(spark, folder))
    run_until_done(RS.start_location_hits(request_stream(spark, folder), index, sink, ck, DRAIN))
    return RS.read_location_hits(spark, sink)


def request_stream_views_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    sink, ck = _dirs(spark, "stream-minute-views")
    run_until_done(RS.start_views_per_minute(request_stream(spark, folder), sink, ck, DRAIN))
    return RS.read_views_per_minute(spark, sink)


def running_unique_clients_stream(spark: SparkSession, folder: str) -> DataFrame:
    sink, ck = _dirs(spark, "stream-clients")
    run_until_done(RS.start_unique_clients(request_stream(spark, folder), sink, ck, DRAIN))
    return RS.read_unique_clients(spark, sink)


def approx_running_unique_clients_stream(spark: SparkSession, folder: str) -> DataFrame:
    sink, ck = _dirs(spark, "stream-clients-approx")
    run_until_done(RS.start_approx_unique_clients(request_stream(spark, folder), sink, ck, DRAIN))
    return RS.read_approx_unique_clients(spark, sink)


# DuckDB statements over the same tables, stating what the drained jobs return.
_FEED_WORDS_CTE = """
WITH fv AS (SELECT timestamp AS ts, decode(value) AS v FROM feed_messages WHERE value IS NOT NULL),
fw AS (
  SELECT ts, epoch_us(ts) AS us,
         unnest(CASE WHEN v = '' THEN [''] WHEN rtrim(v, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(v, ' '), ' ') END) AS word
  FROM fv)
"""


def _bucket_sql(seconds: int) -> str:
    step = seconds * 1_000_000
    return f"make_timestamp((us // {step}) * {step})"


SOCKET_BATCH_WORD_COUNT_SQL = _FEED_WORDS_CTE + f"""
SELECT {_bucket_sql(1)} AS batch_start, word, count(*)::BIGINT AS count FROM fw GROUP BY ALL
"""

KAFKA_BATCH_WORD_COUNT_SQL = _FEED_WORDS_CTE + f"""
SELECT {_bucket_sql(5)} AS batch_start, word, count(*)::BIGINT AS count FROM fw GROUP BY ALL
"""

RUNNING_WORD_COUNT_SQL = _FEED_WORDS_CTE + "SELECT word, count(*)::BIGINT AS count FROM fw GROUP BY word"

WINDOWED_WORD_COUNT_SQL = _FEED_WORDS_CTE + f"""
SELECT {_bucket_sql(10)} AS window_start, word, count(*)::BIGINT AS count FROM fw GROUP BY ALL
"""

SLIDING_WORD_COUNT_SQL = _FEED_WORDS_CTE + """
SELECT make_timestamp(s) AS window_start, word, count(*)::BIGINT AS count
FROM (SELECT word, unnest([(us // 5000000) * 5000000, (us // 5000000) * 5000000 - 5000000]) AS s FROM fw)
GROUP BY ALL
"""


def _ranked_sql(counts_sql: str, k: int | None) -> str:
    cut = f"WHERE rank <= {k}" if k else ""
    return f"""
SELECT window_start, rank, word, count FROM (
  SELECT window_start, word, count,
         CAST(row_number() OVER (PARTITION BY window_start ORDER BY count DESC, word) AS INTEGER) AS rank
  FROM ({counts_sql})) {cut}
"""


HOT_WORDS_PER_WINDOW_SQL = _FEED_WORDS_CTE + _ranked_sql(
    f"SELECT {_bucket_sql(10)} AS window_start, word, count(*)::BIGINT AS count FROM fw GROUP BY ALL", 3)

HOT_WORDS_FULL_RANKING_SQL = _FEED_WORDS_CTE + _ranked_sql(
    f"SELECT {_bucket_sql(10)} AS window_start, word, count(*)::BIGINT AS count FROM fw GROUP BY ALL", None)

SLIDING_HOT_WORDS_SQL = _FEED_WORDS_CTE + _ranked_sql(
    "SELECT make_timestamp(s) AS window_start, word, count(*)::BIGINT AS count FROM "
    "(SELECT word, unnest([(us // 5000000) * 5000000, (us // 5000000) * 5000000 - 5000000]) AS s FROM fw) "
    "GROUP BY ALL", 3)

RISING_WORDS_PER_HOUR_SQL = _FEED_WORDS_CTE + f""",
c AS (SELECT {_bucket_sql(3600)} AS hour, word, count(*)::BIGINT AS count FROM fw GROUP BY ALL),
p AS (
  SELECT c.hour, c.word, c.count, coalesce(b.count, 0)::BIGINT AS previous_count
  FROM c LEFT JOIN c b ON b.word = c.word AND b.hour = c.hour - INTERVAL 1 HOUR),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY hour ORDER BY count - previous_count DESC, word) AS INTEGER) AS rank
  FROM p WHERE count > previous_count)
SELECT hour, rank, word, count, previous_count FROM r WHERE rank <= 3
"""

FEED_MESSAGE_DECODE_SQL = "SELECT decode(value) AS value FROM feed_messages"

REQUEST_STREAM_VIEWS_PER_MINUTE_SQL = r"""
WITH t AS (
  SELECT CASE WHEN line = '' THEN '' WHEN rtrim(line, '|') = '' THEN NULL
              ELSE split_part(line, '|', 1) END AS t0
  FROM request_log)
SELECT date_trunc('minute', try_strptime(t0, '%Y-%m-%dT%H:%M:%SZ')) AS minute_start, count(*)::BIGINT AS views
FROM t WHERE regexp_full_match(t0, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
  AND try_strptime(t0, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL
GROUP BY ALL
"""

REQUEST_STREAM_LOCATION_COUNTS_SQL = HOURLY_LOCATION_HITS_SQL

RUNNING_UNIQUE_CLIENTS_STREAM_SQL = _GEO_CTE + "SELECT count(DISTINCT ip_num)::BIGINT AS clients FROM good"

DEVICE_SILENCES_SQL = """
WITH m AS (SELECT DISTINCT decode(key) AS device, timestamp FROM feed_messages),
s AS (
  SELECT device, timestamp AS silent_from, lead(timestamp) OVER (PARTITION BY device ORDER BY timestamp) AS silent_until
  FROM m WHERE device IS NOT NULL)
SELECT * FROM s
WHERE epoch_us(coalesce(silent_until, (SELECT max(timestamp) FROM feed_messages))) - epoch_us(silent_from) > 7200000000
"""
