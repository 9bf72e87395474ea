"""Word tokens and word counts, exact and approximate.

Words are the JVM split of a line on U+0020 (see ``functions.text``): case,
punctuation, tabs and Unicode form stay inside words, and doubled or leading
spaces make empty words.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystream.functions.text import split_words
from tallystream.session import materialize


def tokens(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = (),
           with_pos: bool = False, drop_empty: bool = False) -> DataFrame:
    """One row per word occurrence: ``*keep, [pos,] word``; ``pos`` is 1-based."""
    keep_cols = [F.col(k) for k in keep]
    if with_pos:
        out = lines.select(*keep_cols, F.posexplode(split_words(line_col)).alias("pos0", "word"))
        out = out.select(*keep, (F.col("pos0") + 1).cast("int").alias("pos"), "word")
    else:
        out = lines.select(*keep_cols, F.explode(split_words(line_col)).alias("word"))
    if drop_empty:
        out = out.where(F.col("word") != F.lit(""))
    return out


def word_counts(words: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``*by, word, count``: occurrences per word (partial aggregation before the shuffle)."""
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))


def count_order() -> list[Column]:
    """Most frequent first; ties by word in UTF-8 byte order."""
    return [F.col("count").desc(), F.col("word").asc()]


def sort_by_count(counts: DataFrame) -> DataFrame:
    """Total order by count descending, then word ascending."""
    return counts.orderBy(*count_order())


def top_k(counts: DataFrame, k: int) -> DataFrame:
    """``rank, *cols``: the k most frequent rows; ties are cut by the word order.

    Plans as a bounded top-k (``TakeOrderedAndProject``), never a global sort.
    """
    head = counts.orderBy(*count_order()).limit(k)
    ranked = head.withColumn("rank", F.row_number().over(Window.orderBy(*count_order())).cast("int"))
    return ranked.select("rank", *counts.columns)


def rank_within(counts: DataFrame, group: Sequence[str], k: int | None = None) -> DataFrame:
    """``*group, rank, word, count``: words ranked inside each group, top ``k`` or all.

    With a ``k`` Spark applies the rank limit on each map task before the shuffle
    (window group limit), so at most ``k`` rows per group and task are exchanged.
    Without one, every row is ranked by ``rank_all_within``, which spreads a large group
    over many tasks.
    """
    if k is None:
        return rank_all_within(counts, group)
    w = Window.partitionBy(*group).orderBy(*count_order())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select(*group, "rank", "word", "count")


def rank_all_within(counts: DataFrame, group: Sequence[str]) -> DataFrame:
    """``*group, rank, word, count``: every word ranked inside its group, no cut-off.

    No group has to fit one task: the rows are sorted globally (range partitioning
    splits a large group over several tasks), each sorted partition numbers its
    rows consecutively, and a word's rank is its number minus the first number of
    its group in that partition, plus the rows of its group in earlier partitions.
    Those per-(group, partition) offsets form a table no larger than groups plus
    partitions. The numbered rows are written to the shared folder once, so the
    offsets and the rows come from the same sort.
    """
    order = [F.col(g).asc() for g in group] + count_order()
    numbered = materialize(
        counts.orderBy(*order).select(
            *group, "word", "count",
            F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_seq")),
        "ranked-rows")
    spans = numbered.groupBy(*group, "_part").agg(
        F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spans.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    ranked = numbered.join(offsets.select(*group, "_part", "_first", "_before"), [*group, "_part"])
    rank = (F.col("_before") + F.col("_seq") - F.col("_first") + 1).cast("int")
    return ranked.select(*group, rank.alias("rank"), "word", "count")


def search_index(lines: DataFrame, document: str, line_col: str = "line") -> DataFrame:
    """``word, document, count, docs, weight``: the documents that hold each word.

    ``count`` is the word's occurrences in the document, ``docs`` the documents that hold
    it, and ``weight`` is ``count * ln(all documents / docs)``. Empty words are left out,
    but documents without words count. Words are counted per document on each task;
    the documents of a word are counted apart and joined back, so a word of every
    document needs no task of its own.
    """
    counts = word_counts(tokens(lines, line_col, (document,), drop_empty=True), (document,))
    holders = counts.groupBy("word").agg(F.count(F.lit(1)).alias("docs"))
    documents = lines.agg(F.count_distinct(document)).scalar()
    return counts.join(holders, "word").select(
        "word", document, "count", "docs", (F.col("count") * F.log(documents / F.col("docs"))).alias("weight"))


def search(index: DataFrame, document: str, words: Sequence[str], k: int = 10) -> DataFrame:
    """``document, weight``: the ``k`` documents with the highest summed weight of ``words``."""
    found = index.where(F.col("word").isin(*words)).groupBy(document).agg(F.sum("weight").alias("weight"))
    return found.orderBy(F.desc("weight"), document).limit(k)


def distinct_word_stats(words: DataFrame) -> DataFrame:
    """One row: ``words`` distinct (exact), ``total`` occurrences; one shuffle by word."""
    return word_counts(words).agg(
        F.count(F.lit(1)).alias("words"), F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("total")
    )


# Sketch size for distinct-count estimates: 2^14 HyperLogLog buckets give a
# relative standard error near 0.8%, so a 5% bound holds with probability well
# above 0.99. Small sets are kept as exact coupon lists inside the sketch, so
# small groups are counted without the collisions of a plain register array.
SKETCH_LG_K = 14


def approx_distinct_count(col: str | Column, lg_k: int = SKETCH_LG_K) -> Column:
    """Aggregate: estimated number of distinct non-null values (HyperLogLog sketch, mergeable).

    The sketch ignores empty strings, so values enter it as hashes.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.when(c.isNotNull(), F.xxhash64(c)), lg_k)).cast("bigint")


def approx_distinct(df: DataFrame, col: str, alias: str, by: Sequence[str] = (),
                    lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct ``col`` values (per ``by`` group if given)."""
    agg = approx_distinct_count(col, lg_k).alias(alias)
    return df.groupBy(*by).agg(agg) if by else df.agg(agg)


# Items a frequent-items sketch tracks per task. Its error is about 3.5/size of the
# total count; ``HEAVY_HITTER_ERROR`` is a safe bound on it used for thresholds.
HEAVY_HITTER_ITEMS = 8192
HEAVY_HITTER_ERROR = 10.0 / HEAVY_HITTER_ITEMS


def heavy_hitters(words: DataFrame, support: float = 0.01, max_items: int = HEAVY_HITTER_ITEMS,
                  error: float | None = None) -> DataFrame:
    """Words occurring at least ``support * N`` times, each with an estimated count.

    Bounded memory and one pass: a frequent-items sketch (``approx_top_k``) keeps at
    most ``max_items`` items per task, sketches merge across tasks, and each
    estimate is within ``error * N`` of the true count. A word is reported when its
    estimate reaches ``(support - error) * N``: every word with ``support * N``
    occurrences is reported, and none with fewer than ``(support - 2 * error) * N``.
    At most ``1 / (support - 2 * error)`` words can qualify, so the sketch is asked
    for that many. Columns: ``word, count_estimate``.
    """
    error = HEAVY_HITTER_ERROR * HEAVY_HITTER_ITEMS / max_items if error is None else error
    if support <= 2 * error:
        raise ValueError("support must exceed twice the sketch error; track more items")
    k = min(max_items, math.ceil(1 / (support - 2 * error)) + 1)
    summary = words.agg(
        F.expr(f"approx_top_k(word, {k}, {max_items})").alias("top"),
        F.count(F.lit(1)).alias("n"),
    )
    items = summary.select(F.explode("top").alias("t"), "n").select(
        F.col("t.item").alias("word"), F.col("t.count").cast("bigint").alias("count_estimate"), "n")
    return items.where(F.col("count_estimate") >= F.lit(support - error) * F.col("n")).select(
        "word", "count_estimate")


def collocations(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``first_word, second_word, count, lift``: neighbouring words of a line, empty ones left out.

    ``lift`` is how much more often the pair occurs than by chance: its count times the
    number of all pairs, divided by the pairs with this first word and by those with
    this second word. Pairs are counted once and written to the shared folder, as the
    totals are sums of these counts.
    """
    words = F.filter(split_words(line_col), lambda w: w != F.lit(""))
    found = lines.select(words.alias("w")).where(F.size("w") > 1)
    pair = F.explode(F.arrays_zip(F.slice("w", F.lit(1), F.size("w") - 1).alias("first_word"), F.slice("w", F.lit(2), F.size("w") - 1).alias("second_word")))
    counts = materialize(
        found.select(pair.alias("p")).groupBy(F.col("p.first_word").alias("first_word"), F.col("p.second_word").alias("second_word"))
        .agg(F.count(F.lit(1)).alias("count")), "word-pairs")
    pairs = float(counts.agg(F.sum("count")).first()[0] or 0)
    firsts = counts.groupBy("first_word").agg(F.sum("count").cast("double").alias("_f"))
    seconds = counts.groupBy("second_word").agg(F.sum("count").cast("double").alias("_s"))
    lift = F.col("count") * F.lit(pairs) / (F.col("_f") * F.col("_s"))
    return counts.join(firsts, "first_word").join(seconds, "second_word").select("first_word", "second_word", "count", lift.alias("lift"))
