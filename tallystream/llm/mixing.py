"""Choosing documents so that sources fill target shares of a training mix.

A source's budget is met by whole copies of the source, a seeded choice in proportion
to how many documents have each length, and a bounded knapsack over the lengths that
are left. The knapsack works on counts of documents by length, never on documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystream.session import materialize

#: Documents of one source and length that one task ranks, about.
RANKED_TOGETHER = 2_000
#: Words that the knapsack fills; what is larger is filled by the longest documents first.
KNAPSACK_WORDS = 20_000


def count_words(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), most_copies: int = 3) -> DataFrame:
    """``source_size`` and ``target`` of each source, from rows (source, size).

    Sources in order of code points, null last, take the weights in turn and share the
    size of all documents. A target stops at ``most_copies`` times its source's size; the
    excess goes to the others by weight until none is above. A source is full if its
    limit is low for its weight, so the full ones are a prefix in that order.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("level", F.col("source").asc_nulls_last())
    before, after = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    shares = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.array(*[F.lit(float(w)) for w in weights])[turn])
        .withColumn("limit", F.col("source_size") * float(most_copies))
        .withColumn("level", F.col("limit") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(Window.partitionBy()))
        .withColumn("fair", (F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after))
    )
    # the level of water: for sources that are not full, `fair` is largest at the first
    water = F.max(F.when(F.col("fair") < F.col("level"), F.col("fair"))).over(Window.partitionBy())
    return shares.withColumn("water", water).select(
        "source", "source_size",
        F.when(F.col("water").isNull() | (F.col("level") <= F.col("water")), F.col("limit"))
        .otherwise(F.col("weight") * F.col("water")).alias("target"),
    )


def fill_budget(counts: dict[int, int], budget: int) -> dict[int, int]:
    """How many documents of each length to take so that their sum comes nearest to ``budget``.

    First the same share of every length, then the longest that still fit, and for the
    last KNAPSACK_WORDS words the best sum that the remaining documents can form.
    """
    total = sum(length * n for length, n in counts.items())
    taken = {length: n * budget // total for length, n in counts.items()} if total else {}
    left = budget - sum(length * n for length, n in taken.items())
    for length in sorted(taken, reverse=True):
        more = min(counts[length] - taken[length], max(0, left - KNAPSACK_WORDS) // length)
        taken[length] += more
        left -= more * length
    # the knapsack: sums[i] has a bit for each sum that the first i bundles can form
    room = left + min((length for length in taken if taken[length] < counts[length]), default=0)
    bundles, sums = [], [1]
    mask = (1 << room + 1) - 1
    for length in sorted(taken):
        spare, size = min(counts[length] - taken[length], room // length), 1
        while spare:
            size = min(size, spare)
            bundles.append((length, size))
            sums.append((sums[-1] | sums[-1] << length * size) & mask)
            spare, size = spare - size, size * 2
    best = min((s for s in range(room + 1) if sums[-1] >> s & 1), key=lambda s: (abs(left - s), s))
    for i in range(len(bundles), 0, -1):
        if not sums[i - 1] >> best & 1:
            length, size = bundles[i - 1]
            taken[length] += size
            best -= length * size
    return taken


def mix(
    docs: DataFrame, seed: int = 0, weights: Sequence[float] = (1, 2, 3), most_copies: int = 3,
    text: str = "text", source: str = "source", key: str = "doc_id",
) -> DataFrame:
    """Every document with its share in the mix.

    Returns doc_id, size (words), source_size, target (of its source) and copies, how
    often the mix takes the document: 0 to ``most_copies``. Documents of a source and
    length are chosen by a seeded hash of key and text, so a rerun takes the same ones;
    only identical rows are interchangeable. A null source is a source of its own, and
    documents without words are never taken.
    """
    # the counts below and the choice read these few columns, not the texts again
    chance = F.xxhash64(F.lit(seed), key, text)
    sized = materialize(
        docs.select(F.col(key).alias("doc_id"), F.col(source).alias("source"), count_words(F.col(text)).alias("size"), chance.alias("chance")),
        "mix-sizes",
    )
    lengths = sized.groupBy("source", "size").agg(F.count("*").alias("n"))
    targets = source_targets(lengths.select("source", (F.col("size") * F.col("n")).alias("size")), weights, most_copies)

    def plan(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in groups:
            for row in group.itertuples():
                counts = {h["size"]: h["n"] for h in row.lengths if h["size"]}
                whole, rest = divmod(round(row.target), max(1, row.source_size))
                extra = fill_budget(counts, rest)
                yield pd.DataFrame(
                    [(row.number, row.source_size, row.target, h["size"], h["n"], whole if h["size"] else 0, extra.get(h["size"], 0)) for h in row.lengths]
                )

    # a row for each source holds its document counts by length; sources get numbers, as null joins nothing
    histogram = lengths.groupBy("source").agg(F.collect_list(F.struct("size", "n")).alias("lengths"))
    planned = (
        histogram.join(targets, histogram["source"].eqNullSafe(targets["source"]))
        .select(F.xxhash64(F.lit(seed), histogram["source"], histogram["source"].isNull()).alias("number"), "source_size", "target", "lengths")
        .mapInPandas(plan, "number long, source_size long, target double, size long, n long, whole long, extra long")
    )
    planned = materialize(planned, "mix-plan")
    docs_by_length = sized.withColumn("number", F.xxhash64(F.lit(seed), "source", F.col("source").isNull())).join(planned, ["number", "size"])
    # the `extra` smallest hashes are taken: whole slices of the hash range, and a ranking only inside one slice
    slices = F.greatest(F.lit(1), F.col("n") / RANKED_TOGETHER).cast("long")
    sliced = docs_by_length.withColumn("slice", F.pmod(F.shiftrightunsigned("chance", 1), slices))
    group = ["number", "size"]
    before = Window.partitionBy(*group).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    edges = (
        sliced.where("extra > 0 AND extra < n").groupBy(*group, "slice", "extra").agg(F.count("*").alias("held"))
        .withColumn("earlier", F.coalesce(F.sum("held").over(before), F.lit(0)))
        .where("earlier < extra AND earlier + held >= extra")
        .select(*group, F.col("slice").alias("edge"), (F.col("extra") - F.col("earlier")).alias("edge_take"))
    )
    marked = sliced.join(edges, group, "left")
    is_edge = F.col("slice") == F.col("edge")
    ranks = Window.partitionBy(*group, "slice").orderBy("chance", "doc_id")
    columns = ["doc_id", "size", "source_size", "target", "chance"]

    def copies(chosen: Column) -> Column:
        return (F.col("whole") + F.when(chosen, 1).otherwise(0)).cast("int").alias("copies")

    settled = marked.where(F.coalesce(~is_edge, F.lit(True))).select(
        *columns, copies((F.col("extra") >= F.col("n")) & (F.col("extra") > 0) | F.coalesce(F.col("slice") < F.col("edge"), F.lit(False)))
    )
    ranked = marked.where(is_edge).withColumn("rank", F.row_number().over(ranks)).select(*columns, copies(F.col("rank") <= F.col("edge_take")))
    return settled.unionByName(ranked)
