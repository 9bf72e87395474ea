"""Funnels: how many keys pass through a row of steps, and how long they take."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.operators.paths import SLICE_SECONDS


def _first_after(events: DataFrame, reached: DataFrame) -> DataFrame:
    """Each key's first event after ``reached.at``: ``key, start, at``.

    That event lies in the minute of ``reached.at``, or is the first of a later minute. Only
    events of that one minute are compared one by one; all others are first reduced to
    one row per minute. So a key with a large share of all events doesn't fill a task.
    """
    firsts = events.groupBy("key", "minute").agg(F.min("at").alias("at"))
    after = reached.select("key", "start", F.col("at").alias("after"), F.col("minute").alias("after_minute"))
    later = firsts.join(after, "key").where("minute > after_minute")
    same = events.join(after.withColumnRenamed("after_minute", "minute"), ["key", "minute"]).where("at > after")
    found = later.select("key", "start", "at").unionByName(same.select("key", "start", "at"))
    return found.groupBy("key", "start").agg(F.min("at").alias("at"))


def funnel(events: DataFrame, key: str, step: str, order: Sequence[str], steps: int) -> DataFrame:
    """How many keys reach each of the steps 1 to ``steps``: ``step, keys, median_seconds``.

    A key reaches step 1 with its first event for it, and each further step with its first
    event for it after the one that reached the step before. ``order``, whose first column
    is a time, puts a key's events in order; repeated events change nothing. The
    median is that of the times since step 1, NULL if no key got there.
    """
    at = F.struct(*order)
    minute = F.floor(F.unix_seconds(order[0]) / SLICE_SECONDS)
    placed = events.select(F.col(key).alias("key"), F.col(step).alias("step"), at.alias("at"), minute.alias("minute"))
    first = placed.where("step = 1").groupBy("key").agg(F.min("at").alias("at"))
    reached = first.select("key", F.col("at")[order[0]].alias("start"), "at")
    times = None
    for number in range(1, steps + 1):
        if number > 1:
            since = reached.withColumn("minute", F.floor(F.unix_seconds(F.col("at")[order[0]]) / SLICE_SECONDS))
            reached = _first_after(placed.where(F.col("step") == number), since)
        seconds = (F.unix_micros(F.col("at")[order[0]]) - F.unix_micros("start")) / 1_000_000
        # An aggregate without keys has one row, also when nobody got here.
        row = reached.agg(F.count(F.lit(1)).alias("keys"), F.median(seconds).alias("median_seconds"))
        row = row.select(F.lit(number).alias("step"), "keys", "median_seconds")
        times = row if times is None else times.unionByName(row)
    return times
