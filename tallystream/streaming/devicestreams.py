"""Devices that fall silent: spans without a message, found while they last."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tallystream.functions.times import floor_to_seconds
from tallystream.streaming.sinks import increments_writer, read_increments

HOUR = 3600
ACTIVITY_SCHEMA = T.StructType([
    T.StructField("device", T.StringType()),
    T.StructField("hour", T.TimestampType()),
    T.StructField("first", T.TimestampType()),
    T.StructField("last", T.TimestampType()),
])


def _span(first: str, last: str) -> list:
    return [F.min(first).alias("first"), F.max(last).alias("last")]


def start_device_activity(messages: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the first and last message time of each device and hour (``key, timestamp`` in).

    The device is the message key as text; messages without one are kept under NULL. Each
    batch adds rows of its own and no state is held, so late messages count as well, and
    a stopped job goes on from its checkpoint.
    """

    def compute(batch: DataFrame) -> DataFrame:
        device = F.col("key").cast("string").alias("device")
        return batch.groupBy(device, floor_to_seconds("timestamp", HOUR).alias("hour")).agg(*_span("timestamp", "timestamp"))

    w = messages.writeStream.option("checkpointLocation", checkpoint)
    return (w.trigger(**trigger) if trigger else w).foreachBatch(increments_writer(compute, sink)).start()


def read_silences(spark: SparkSession, sink: str, longer_than_seconds: int = 2 * HOUR) -> DataFrame:
    """Silences of more than ``longer_than_seconds`` up to now: ``device, silent_from, silent_until``.

    A silence that still lasts has no ``silent_until``; "now" is the newest message of any
    device, or of none. It can be read at any time while the job runs. A silence is
    at least an hour long, so none is hidden between the first and last message of an hour.
    """
    if longer_than_seconds < HOUR:
        raise ValueError("a silence must last at least an hour")
    active = read_increments(spark, sink, ACTIVITY_SCHEMA)
    newest = active.agg(F.unix_micros(F.max("last"))).first()[0]
    hours = active.where(F.col("device").isNotNull()).groupBy("device", "hour").agg(*_span("first", "last"))
    following = F.lead("first").over(Window.partitionBy("device").orderBy("hour"))
    spans = hours.select("device", F.col("last").alias("silent_from"), following.alias("silent_until"))
    until = F.coalesce(F.unix_micros("silent_until"), F.lit(newest).cast("bigint"))
    return spans.where(until - F.unix_micros("silent_from") > longer_than_seconds * 1_000_000)
