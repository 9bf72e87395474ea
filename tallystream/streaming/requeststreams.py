"""Request-log streams: located hits per hour, views per minute, distinct clients.

The input is a streaming DataFrame of request lines (column ``line``,
``time|client_ip|...``). The segment table is static; its bucketed index is
joined to every micro-batch (broadcast when its size bound allows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tallystream.functions.text import field_zero
from tallystream.functions.times import floor_to_seconds, parse_iso_utc
from tallystream.operators import geo as G
from tallystream.operators.words import approx_distinct_count
from tallystream.streaming.sinks import increments_writer, merged_counts, read_file_sink, read_snapshot, snapshot_writer

HOURLY_HITS_SCHEMA = T.StructType([
    T.StructField("hour", T.TimestampType()),
    T.StructField("longitude", T.StringType()),
    T.StructField("latitude", T.StringType()),
    T.StructField("hits", T.LongType()),
])
MINUTE_VIEWS_SCHEMA = T.StructType([
    T.StructField("minute_start", T.TimestampType()),
    T.StructField("views", T.LongType()),
])
CLIENT_SCHEMA = T.StructType([T.StructField("ip_num", T.LongType())])
CLIENT_ESTIMATE_SCHEMA = T.StructType([T.StructField("clients_estimate", T.LongType())])


def _writer(df: DataFrame, checkpoint: str, trigger: dict | None):
    w = df.writeStream.option("checkpointLocation", checkpoint)
    return w.trigger(**trigger) if trigger else w


def start_location_hits(request_lines: DataFrame, index: G.SegmentIndex, sink: str, checkpoint: str,
                        trigger: dict | None = None, line_col: str = "line") -> StreamingQuery:
    """Located requests per (hour of request time, longitude, latitude), as increments.

    Rows without a valid client or request time are left out.
    """

    def compute(batch: DataFrame) -> DataFrame:
        parsed = G.with_hour(G.parse_requests(batch.select(line_col), line_col))
        timed = parsed.where(F.col("request_time").isNotNull())
        return G.count_located(timed, index, ("hour",), ("longitude", "latitude"), "hits")

    return _writer(request_lines, checkpoint, trigger).foreachBatch(increments_writer(compute, sink)).start()


def read_location_hits(spark: SparkSession, sink: str) -> DataFrame:
    return merged_counts(spark, sink, HOURLY_HITS_SCHEMA, ("hour", "longitude", "latitude"), "hits")


def start_views_per_minute(request_lines: DataFrame, sink: str, checkpoint: str,
                           trigger: dict | None = None, line_col: str = "line") -> StreamingQuery:
    """Request rows per minute of request time (field 0), late rows included."""

    def compute(batch: DataFrame) -> DataFrame:
        minute = floor_to_seconds(parse_iso_utc(field_zero(line_col, "|")), 60)
        timed = batch.select(minute.alias("minute_start")).where(F.col("minute_start").isNotNull())
        return timed.groupBy("minute_start").agg(F.count(F.lit(1)).alias("views"))

    return _writer(request_lines, checkpoint, trigger).foreachBatch(increments_writer(compute, sink)).start()


def read_views_per_minute(spark: SparkSession, sink: str) -> DataFrame:
    return merged_counts(spark, sink, MINUTE_VIEWS_SCHEMA, ("minute_start",), "views")


def _client_numbers(request_lines: DataFrame, line_col: str) -> DataFrame:
    parsed = G.parse_requests(request_lines.select(line_col), line_col)
    return parsed.where(F.col("reason").isNull()).select("ip_num")


def start_unique_clients(request_lines: DataFrame, sink: str, checkpoint: str,
                         trigger: dict | None = None, line_col: str = "line") -> StreamingQuery:
    """Exact distinct client numbers: each number is emitted the first time it is seen.

    The set of seen numbers lives in the state store (at most 2^32 keys). The sink
    holds one row per distinct client; its row count is the running count.
    """
    firsts = _client_numbers(request_lines, line_col).dropDuplicates(["ip_num"])
    return (_writer(firsts, checkpoint, trigger).outputMode("append")
            .format("parquet").option("path", sink).start())


def read_unique_clients(spark: SparkSession, sink: str) -> DataFrame:
    """One row: ``clients``, the distinct client numbers seen so far."""
    return read_file_sink(spark, sink, CLIENT_SCHEMA).agg(F.count(F.lit(1)).alias("clients"))


def start_approx_unique_clients(request_lines: DataFrame, sink: str, checkpoint: str,
                                trigger: dict | None = None, line_col: str = "line") -> StreamingQuery:
    """Sketch estimate of distinct clients; the state is one bounded-size sketch."""
    est = _client_numbers(request_lines, line_col).agg(
        approx_distinct_count("ip_num").alias("clients_estimate"))
    return _writer(est, checkpoint, trigger).outputMode("complete").foreachBatch(snapshot_writer(sink)).start()


def read_approx_unique_clients(spark: SparkSession, sink: str) -> DataFrame:
    return read_snapshot(spark, sink, CLIENT_ESTIMATE_SCHEMA)
