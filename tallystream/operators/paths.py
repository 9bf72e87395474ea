"""Neighbouring events of the same key, such as the pages a visitor opens one after another."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Length of the slices of time in which a key's events are ordered.
SLICE_SECONDS = 60


def with_previous(events: DataFrame, key: str, order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Add ``previous``: a struct of ``order`` and ``columns`` of the same key's event before, or NULL.

    Events are ordered by ``order``, whose first column is a time. The events of a key
    are ordered within each minute only, and every minute is handed the last event of the
    key's minute with events before it. So a key with a large share of all events spreads
    over as many tasks as it has minutes.
    """
    minute = F.floor(F.unix_seconds(order[0]) / SLICE_SECONDS)
    event = F.struct(*order, *columns)
    rows = events.select("*", minute.alias("_minute"), event.alias("_event"))
    last = rows.groupBy(key, "_minute").agg(F.max("_event").alias("_event"))
    handed = last.select(key, F.lead("_minute").over(Window.partitionBy(key).orderBy("_minute")).alias("_minute"), "_event")
    both = rows.withColumn("_own", F.lit(True)).unionByName(
        handed.where(F.col("_minute").isNotNull()).withColumn("_own", F.lit(False)), allowMissingColumns=True
    )
    previous = F.lag("_event").over(Window.partitionBy(key, "_minute").orderBy("_event"))
    return both.withColumn("previous", previous).where("_own").drop("_minute", "_event", "_own")


def transitions(events: DataFrame, key: str, state: str, order: Sequence[str], within_seconds: int) -> DataFrame:
    """How often each state follows each other one, and for how many keys.

    Two neighbouring events of a key are a transition if they are at most
    ``within_seconds`` apart. Columns: ``from_state, to_state, transitions, keys``.
    """
    follows = with_previous(events.select(key, state, *order), key, order, [state])
    apart = F.unix_micros(order[0]) - F.unix_micros(F.col("previous")[order[0]])
    near = follows.where(apart <= within_seconds * 1_000_000)
    per_key = near.groupBy(F.col("previous")[state].alias("from_state"), F.col(state).alias("to_state"), key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.groupBy("from_state", "to_state").agg(F.sum("n").alias("transitions"), F.count(F.lit(1)).alias("keys"))
