"""Items that are related because the same keys use them, such as pages with common visitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystream.session import materialize


def related_items(uses: DataFrame, key: str, item: str, one_in: int, k: int) -> DataFrame:
    """The ``k`` items that share most keys with each item that at least one in ``one_in`` keys uses.

    Columns: ``item, rank, related, common_keys, similarity``. The similarity of two items is
    the number of keys that use both, divided by the number that use at least one of them.
    Ties go to the smaller item. Rows without a key or an item are left out.

    There are at most ``one_in`` times as many such items as a key uses on average, however
    many rows there are. That bounds the pairs of one key, and they are summed on each task
    before they are shuffled.
    """
    used = materialize(uses.select(F.col(key).alias("key"), F.col(item).alias("item")).dropna().distinct(), "distinct-uses")
    keys = used.select("key").distinct().count()
    often = used.groupBy("item").agg(F.count(F.lit(1)).alias("keys")).where(F.col("keys") * one_in >= keys)
    uses_often = used.join(often, "item")
    other = uses_often.select("key", F.col("item").alias("other"), F.col("keys").alias("other_keys"))
    pairs = (uses_often.join(other, (uses_often["key"] == other["key"]) & (F.col("item") < F.col("other")))
             .groupBy("item", "other", "keys", "other_keys").agg(F.count(F.lit(1)).alias("common_keys")))
    similarity = F.col("common_keys") / (F.col("keys") + F.col("other_keys") - F.col("common_keys"))
    ways = F.array(F.struct("item", F.col("other").alias("related")), F.struct(F.col("other").alias("item"), F.col("item").alias("related")))
    both = pairs.select(F.explode(ways).alias("way"), "common_keys", similarity.alias("similarity")).select("way.*", "common_keys", "similarity")
    order = Window.partitionBy("item").orderBy(F.desc("similarity"), "related")
    ranked = both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item", "rank", "related", "common_keys", "similarity")
