"""Hard negatives: rows of another label that score close below an anchor's positives.

Scores are inner products of whole numbers, so they are exact. An anchor's positives are
its best rows of the same label. Each of them asks for the best rows of other labels
within a window that ends a little below its own score. The windows of one anchor
overlap, but their upper limits cut the scores into disjoint slots. Every block of rows
keeps the best few of each slot, blocks are merged slot by slot, and going through the
slots from the lowest one up answers all windows at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.llm.vectors import from_bytes, to_bytes
from tallystream.session import materialize

#: Rows of a block, on average; a task compares one block of anchors with one of all rows.
BLOCK_ROWS = 16_384
#: Anchors whose scores with a whole block are held at once.
ANCHORS_AT_ONCE = 256
#: Below this bound every sum of products is exact in single or double precision.
EXACT = {np.float32: 1 << 24, np.float64: 1 << 53}


def comparable_rows(rows: DataFrame, vector: str = "embedding", scale: int = 256) -> DataFrame:
    """Rows (vec_id, label, whole) that take part, one per id.

    ``whole`` holds the components times ``scale``, rounded down. Left out are null ids and
    labels, and vectors that are null, hold a component that is null or not finite, or are so
    long that a hundred times an inner product might not fit 64 bits. Of several rows
    with one id, the one with the smallest vector and label stays.
    """
    squares = F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    fits = squares < 2.0**56 / scale**2  # neither null nor NaN passes
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & fits)
    one = usable.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.struct(F.col(vector).alias("v"), F.col("label").alias("l"))).alias("row"))
    return one.select("vec_id", F.col("row.l").alias("label"), F.transform("row.v", lambda x: F.floor(x.cast("double") * scale)).alias("whole"))


def matrix(lists) -> np.ndarray:
    """Lists of whole numbers as rows; short ones end in zeros."""
    width = max(map(len, lists))
    return np.stack([np.pad(x, (0, width - len(x))) for x in lists]) if any(len(x) < width for x in lists) else np.stack([*lists])


def pack(rows: DataFrame, name: str, blocks: int) -> DataFrame:
    """Rows dealt by hash into ``blocks`` blocks: (``name``, packed)."""
    others = [c for c in rows.columns if c not in ("vec_id", "whole")]

    def build(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("vec_id")
        arrays = {c: matrix(group[c]) if group[c].dtype == object else group[c].to_numpy() for c in ["whole", *others]}
        return pd.DataFrame({name: group[name].iloc[:1], "packed": [to_bytes(ids=group["vec_id"].to_numpy(np.int64), **arrays)]})

    dealt = rows.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    return dealt.groupBy(name).applyInPandas(build, f"{name} int, packed binary")


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of whole-number rows as 64-bit integers, exact.

    No partial sum is larger than the product of two lengths, so the fastest type that
    holds that bound exactly is used. Vectors of unequal size end in zeros.
    """
    size = min(left.shape[1], right.shape[1])
    left, right = left[:, :size], right[:, :size]
    longest = [float(np.sqrt((x.astype(np.float64) ** 2).sum(axis=1).max(initial=0))) for x in (left, right)]
    for kind, bound in EXACT.items():
        if longest[0] * longest[1] * 1.001 < bound:
            return (left.astype(kind) @ right.astype(kind).T).astype(np.int64)
    return left @ right.T


def best(scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest allowed scores of each row, ties by smaller id, as (row, id, score).

    ``ids`` must ascend.
    """
    scores = np.where(allowed, scores, -(1 << 62))
    if scores.shape[1] > k:
        edge = -np.partition(-scores, k - 1, axis=1)[:, k - 1]
        row, column = np.nonzero((scores >= edge[:, None]) & allowed)
    else:
        row, column = np.nonzero(allowed)
    order = np.lexsort([column, -scores[row, column], row])
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    row, column = row[place < k], column[place < k]
    return row, ids[column], scores[row, column]


def compare(anchors: DataFrame, rows: DataFrame, sizes: tuple[int, int], find, schema: str) -> DataFrame:
    """Apply ``find`` to the arrays of every anchor block and row block, pair by pair.

    ``find`` gets some anchors' arrays, the rows' arrays and their inner products.
    """
    n, m = sizes
    pairs = anchors.select("few", F.col("packed").alias("left"), F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias("many"))
    others = rows.select("many", F.col("packed").alias("right"), F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("few"))
    pairs = pairs.repartition(n * m, "few", "many").join(others.repartition(n * m, "few", "many"), ["few", "many"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for one, other in zip(batch["left"], batch["right"], strict=True):
                left, right = from_bytes(one), from_bytes(other)
                for at in range(0, len(left["ids"]), ANCHORS_AT_ONCE):
                    part = {c: v[at : at + ANCHORS_AT_ONCE] for c, v in left.items()}
                    yield find(part, right, products(part["whole"], right["whole"]))

    return pairs.select("left", "right").mapInPandas(run, schema)


def merge_best(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The ``k`` best of what the blocks have found per key: ``best``, an array of (score, vec_id).

    A key has at most ``k`` rows of each block.
    """
    ordered = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("minus"), "vec_id")))
    return found.groupBy(*keys).agg(F.transform(F.slice(ordered, 1, k), lambda x: F.struct((-x["minus"]).alias("score"), x["vec_id"].alias("vec_id"))).alias("best"))


def share(score: Column, percent: int) -> Column:
    """``percent`` hundredths of a whole score, rounded down."""
    times = score * percent
    return F.call_function("div", times - F.pmod(times, F.lit(100)), F.lit(100))


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   window: tuple[int, int] = (50, 95), vector: str = "embedding") -> DataFrame:
    """Hard negatives of every anchor and positive, best first.

    ``rows`` has vec_id, label and the vector; other columns play no part. A row's score is
    its inner product with the anchor, of components times 256 rounded down. An anchor's
    positives are its ``positives`` best other rows of the same label. A negative has
    another label and a score from ``window[0]`` to ``window[1]`` percent of the
    positive's; the ``negatives`` best are returned, so below a score of 0 there are none.
    Ties go to the smaller vec_id. Rows that ``comparable_rows`` leaves out take no part;
    an empty table gives no rows. Columns: anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score.
    """
    low, high = window
    usable = materialize(comparable_rows(rows, vector), "whole-vectors")
    anchors = usable.where(is_anchor)
    sizes = tuple(max(1, -(-x.count() // BLOCK_ROWS)) for x in (anchors, usable))
    packed = materialize(pack(usable, "many", sizes[1]), "row-blocks")

    def find_positives(part, block, scores) -> pd.DataFrame:
        allowed = (part["label"][:, None] == block["label"]) & (part["ids"][:, None] != block["ids"])
        row, found, score = best(scores, block["ids"], allowed, positives)
        return pd.DataFrame({"anchor_id": part["ids"][row], "vec_id": found, "score": score})

    near = compare(pack(anchors, "few", sizes[0]), packed, sizes, find_positives, "anchor_id long, vec_id long, score long")
    chosen = materialize(merge_best(near, ["anchor_id"], positives).withColumnRenamed("best", "positives"), "positives")

    # the highest score that each positive allows; missing positives repeat the last one
    limits = F.transform(
        F.sequence(F.lit(1), F.lit(positives)),
        lambda i: share(F.element_at("positives", F.least(i, F.size("positives")))["score"], high),
    )
    asking = anchors.join(chosen.select(F.col("anchor_id").alias("vec_id"), limits.alias("limits")), "vec_id")

    def find_negatives(part, block, scores) -> pd.DataFrame:
        other = part["label"][:, None] != block["label"]
        found = []
        for slot in range(positives):
            within = other & (scores <= part["limits"][:, slot, None])
            if slot + 1 < positives:
                within &= scores > part["limits"][:, slot + 1, None]
            row, ids, score = best(scores, block["ids"], within, negatives)
            found.append(pd.DataFrame({"anchor_id": part["ids"][row], "slot": slot, "vec_id": ids, "score": score}))
        return pd.concat(found)

    slots = compare(pack(asking, "few", sizes[0]), packed, sizes, find_negatives, "anchor_id long, slot int, vec_id long, score long")
    slots = merge_best(slots, ["anchor_id", "slot"], negatives)
    # from the lowest slot up: the best of a slot and of all below it answer that slot's window
    below, answers = F.array().cast(slots.schema["best"].dataType), []
    for slot in reversed(range(positives)):
        here = F.max(F.when(F.col("slot") == slot, F.col("best")))
        below = F.slice(F.concat(F.coalesce(here, F.array().cast(slots.schema["best"].dataType)), below), 1, negatives)
        answers.insert(0, below)
    answered = slots.groupBy("anchor_id").agg(F.array(*answers).alias("answers"))
    asked = chosen.join(answered, "anchor_id").select("anchor_id", "answers", F.posexplode("positives").alias("slot", "positive"))
    enough = F.filter(F.get("answers", F.col("slot")), lambda n: n["score"] * 100 >= F.col("positive.score") * low)
    return asked.select("anchor_id", "positive", F.posexplode(enough).alias("place", "negative")).select(
        "anchor_id", F.col("positive.vec_id").alias("positive_id"), (F.col("place") + 1).alias("rank"), F.col("negative.vec_id").alias("negative_id"),
        F.col("positive.score").alias("positive_score"), F.col("negative.score").alias("negative_score"),
    )
