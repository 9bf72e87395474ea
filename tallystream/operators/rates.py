"""Peak rates: the busiest span of a fixed length for every key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Seconds of one key that are compared in one task, at least.
SLICE_SECONDS = 3600


def peak_rates(events: DataFrame, key: str, time: str, span_seconds: int = 60) -> DataFrame:
    """Events of each key, and the most that fall in any span of ``span_seconds``.

    Columns: ``key, events, peak_events, peak_start``. A span is half-open and starts at
    an event; ``peak_start`` is the earliest start of a busiest one. Rows without a key or
    a time are left out.

    Events are first counted per key and second on each task, so a busy key costs at most
    one row per task and second. The seconds of a key are cut into slices, each compared
    on its own; the seconds at the start of a slice are also given to the slice before it,
    where spans run into them. So a key that is busy for months spreads over many tasks.
    """
    length = max(SLICE_SECONDS, span_seconds)
    per_second = (
        events.select(F.col(key).alias("_key"), F.unix_seconds(time).alias("_second"))
        .where(F.col("_key").isNotNull() & F.col("_second").isNotNull())
        .groupBy("_key", "_second").agg(F.count(F.lit(1)).alias("_n"))
    )
    own = F.floor(F.col("_second") / length)
    into_earlier = F.pmod("_second", F.lit(length)) < span_seconds - 1
    sliced = per_second.select("*", own.alias("_own"), F.explode(F.when(into_earlier, F.array(own, own - 1)).otherwise(F.array(own))).alias("_slice"))
    ahead = Window.partitionBy("_key", "_slice").orderBy("_second").rangeBetween(0, span_seconds - 1)
    spans = sliced.withColumn("_in_span", F.sum("_n").over(ahead)).where(F.col("_own") == F.col("_slice"))
    best = F.max(F.struct("_in_span", (-F.col("_second")).alias("_earliest")))
    return spans.groupBy("_key").agg(F.sum("_n").alias("events"), best.alias("_best")).select(
        F.col("_key").alias(key), "events", F.col("_best._in_span").alias("peak_events"),
        F.timestamp_seconds(-F.col("_best._earliest")).alias("peak_start"),
    )
