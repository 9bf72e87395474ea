"""The counting jobs over raw text folders, as the original jobs received their input.

Each job reads one or more folders of text files (one row per line, blank lines
included) and returns its result lazily; the caller shows or writes it. Stream
jobs take a live source and run until stopped.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tallystream.operators import geo as G
from tallystream.operators import records as R
from tallystream.operators import weblog as L
from tallystream.operators import words as W
from tallystream.session import materialize
from tallystream.sources.catalog import append_rows, create_delimited_table
from tallystream.sources.files import read_text_folder
from tallystream.sources.jdbc import jdbc_append, jdbc_insert_columns, jdbc_read
from tallystream.sources.streams import kafka_messages, message_values, socket_lines
from tallystream.streaming import wordstreams as WS


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return read_text_folder(spark, path).withColumnRenamed("value", "line")


def word_count_job(spark: SparkSession, path: str) -> DataFrame:
    """Words of every line under ``path`` with their counts, most frequent first."""
    return W.sort_by_count(W.word_counts(W.tokens(_lines(spark, path))))


def page_view_job(spark: SparkSession, path: str) -> DataFrame:
    """One row, ``pv``: all lines of the access logs under ``path``."""
    return L.page_views(_lines(spark, path))


def unique_visitor_job(spark: SparkSession, path: str) -> DataFrame:
    """One row: ``uv`` distinct visitors and ``bad`` lines without a visitor."""
    return L.unique_visitors(_lines(spark, path))


def ip_location_job(spark: SparkSession, segments_path: str, requests_path: str, url: str,
                    properties: Mapping[str, str] | None = None, table: str = "iplocation") -> DataFrame:
    """Locate the requests under ``requests_path`` in the segment files under
    ``segments_path``, count requests per coordinate pair and append the counts to
    ``table`` over JDBC. Returns the counts."""
    seg_lines = _lines(spark, segments_path).withColumn("line_no", F.monotonically_increasing_id())
    index = G.index_parsed(G.parse_segments(seg_lines))
    counts = G.count_located(G.parse_requests(_lines(spark, requests_path)), index, (),
                             ("longitude", "latitude"), "total_count")
    counts = materialize(counts, "location-counts")
    jdbc_insert_columns(counts, url, table, ("longitude", "latitude", "total_count"), properties)
    return counts


def location_table_job(spark: SparkSession, url: str, properties: Mapping[str, str] | None = None,
                       table: str = "iplocation") -> DataFrame:
    """The location count table, read over JDBC."""
    return jdbc_read(spark, url, table, properties).select("longitude", "latitude", "total_count")


def record_job(spark: SparkSession, path: str, sep: str, schema: T.StructType | type,
               on_error: str = "drop") -> DataFrame:
    """Delimited records under ``path`` as typed rows of ``schema`` (a StructType or a
    dataclass); bad lines are dropped, made NULL or fail the job (``on_error``)."""
    if not isinstance(schema, T.StructType):
        schema = R.schema_of(schema)
    parsed = R.parse_delimited(_lines(spark, path), sep, schema)
    return R.typed_rows(parsed, schema, on_error)


def record_rejects_job(spark: SparkSession, path: str, sep: str, schema: T.StructType | type) -> DataFrame:
    """The lines ``record_job`` cannot use: ``path, line, reason``."""
    if not isinstance(schema, T.StructType):
        schema = R.schema_of(schema)
    parsed = R.parse_delimited(_lines(spark, path), sep, schema, keep=("path",))
    return parsed.where(F.col("reason").isNotNull()).select("path", "line", "reason")


def person_sql_job(spark: SparkSession, path: str, sep: str, query: str, view: str = "t_person",
                   args: Mapping[str, object] | None = None) -> DataFrame:
    """Register the good person records under ``path`` as ``view`` and run ``query``."""
    record_job(spark, path, sep, R.PERSON_SCHEMA).createOrReplaceTempView(view)
    return spark.sql(query, args=dict(args or {}))


def person_to_db_job(spark: SparkSession, path: str, url: str, properties: Mapping[str, str] | None = None,
                     table: str = "user1", sep: str = ",", min_age: int = 10) -> DataFrame:
    """People older than ``min_age`` appended to ``table``; returns the appended rows."""
    older = person_sql_job(spark, path, sep, "SELECT id, name, age FROM t_person WHERE age > :min_age",
                           args={"min_age": min_age})
    older = materialize(older, "people-to-db")
    jdbc_append(older, url, table, properties)
    return older


def person_table_job(spark: SparkSession, path: str, table: str, sep: str = ",") -> DataFrame:
    """Create the delimited table if missing, load the files under ``path`` into it
    (appending) and read it by name."""
    create_delimited_table(spark, table, "id INT, name STRING, age INT", sep)
    append_rows(R.delimited_table_rows(_lines(spark, path), sep), table)
    return spark.table(table)


def socket_word_count_job(spark: SparkSession, host: str, port: int, sink: str, checkpoint: str,
                          interval_seconds: int = 1, print_rows: int | None = 10) -> StreamingQuery:
    """Words per batch of a socket line stream, printed and written per batch."""
    trigger = {"processingTime": f"{interval_seconds} seconds"}
    return WS.start_batch_word_count(socket_lines(spark, host, port), sink, checkpoint, interval_seconds,
                                     trigger, print_rows)


def kafka_word_count_job(spark: SparkSession, bootstrap_servers: str, topics: str, sink: str,
                         checkpoint: str, interval_seconds: int = 5,
                         print_rows: int | None = 10) -> StreamingQuery:
    """Words per five-second batch of a topic set; offsets are kept in the checkpoint."""
    lines = message_values(kafka_messages(spark, bootstrap_servers, topics, "latest"))
    trigger = {"processingTime": f"{interval_seconds} seconds"}
    return WS.start_batch_word_count(lines, sink, checkpoint, interval_seconds, trigger, print_rows)


def socket_running_count_job(spark: SparkSession, host: str, port: int, sink: str, checkpoint: str,
                             interval_seconds: int = 5, print_rows: int | None = 10) -> StreamingQuery:
    """Running word totals of a socket stream, all totals emitted after each batch."""
    trigger = {"processingTime": f"{interval_seconds} seconds"}
    return WS.start_running_word_count(socket_lines(spark, host, port), sink, checkpoint, "complete",
                                       trigger, print_rows)


def socket_hot_words_job(spark: SparkSession, host: str, port: int, sink: str, checkpoint: str,
                         length_seconds: int = 10, slide_seconds: int = 10, k: int = 3,
                         interval_seconds: int = 1) -> StreamingQuery:
    """The top ``k`` words of each window of a socket stream, printed whenever a window changes."""
    trigger = {"processingTime": f"{interval_seconds} seconds"}
    return WS.start_hot_words(socket_lines(spark, host, port), sink, checkpoint, length_seconds,
                              slide_seconds, k, trigger)
