"""Nearest neighbours by a permutation index.

A vector is represented by the order in which a few hundred pivots lie nearest to it.
Every pivot has an inverted file of the vectors that count it among their nearest, with
its place in their order. A query reads the files of its own nearest pivots, ranks the
vectors by the footrule distance between the two orders, and compares the best with
exact cosines.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystream.llm.vectors import meet_blocks, pack_blocks, usable_vectors
from tallystream.session import materialize

#: Vectors of an index block, queries of a query block.
BLOCK_ROWS = 4096
#: Vectors whose order agrees with a query's by this share of the k-th best are compared too.
CLOSE = 0.9


def nearest_pivots(unit: np.ndarray, pivots: np.ndarray, posted: int) -> np.ndarray:
    """The ``posted`` nearest pivots of every row, nearest first."""
    return np.argsort(-(unit @ pivots.T), axis=1, kind="stable")[:, :posted]


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", column: str = "embedding",
    pivots: int = 256, posted: int = 128, reranked: float = 0.03,
) -> DataFrame:
    """The ``k`` nearest vectors of each query row: query_id, rank, vec_id, score (cosine).

    Every row is indexed and is a candidate of every query but itself. Pivots are the
    ``pivots`` vectors with the smallest hash. ``reranked`` is the share of each index
    block that exact cosines compare, at least 20 k; equal vectors count once there,
    so copies do not push others out. Where more orders are about as near as the best ones,
    as in a large group of near copies, all of these are compared. Ties go to the smaller id. Rows without a usable
    vector take no part; a query without any other vector has no rows.
    """
    usable = materialize(usable_vectors(vectors, key, column), "vectors")
    total = usable.count()
    chosen = usable.orderBy(F.xxhash64("vec_id", F.lit("pivot")), "vec_id").limit(pivots).toPandas()
    ids = vectors.where(is_query).select(F.col(key).alias("vec_id")).distinct()
    queries = materialize(usable.join(ids, "vec_id", "left_semi"), "query-vectors")
    schema = "query_id long, vec_id long, score double"
    if not total or not (asked := queries.count()):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    centres = np.vstack(chosen["vector"]).astype(np.float64)
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    posted = min(posted, len(centres))

    def index(ids: np.ndarray, unit: np.ndarray) -> dict[str, np.ndarray]:
        near = nearest_pivots(unit, centres, posted)
        order = np.argsort(near, axis=None, kind="stable")
        return {
            "ids": ids, "unit": unit,
            "rows": (order // posted).astype(np.int32),
            "left": (posted - order % posted).astype(np.int32),
            "starts": np.searchsorted(near.ravel()[order], np.arange(len(centres) + 1)),
        }

    def search(block: dict[str, np.ndarray], asked: dict[str, np.ndarray]) -> pd.DataFrame:
        found = []
        _, equal = np.unique(block["unit"], axis=0, return_inverse=True)
        copies = np.argsort(equal, kind="stable")  # ids stay ascending inside a group of equal vectors
        begins = np.searchsorted(equal[copies], np.arange(equal.max() + 2))
        first = np.zeros(len(equal), bool)
        first[copies[begins[:-1]]] = True
        width = min(first.sum(), max(20 * k, int(reranked * len(equal))))
        for query, unit, near in zip(asked["ids"], asked["unit"], nearest_pivots(asked["unit"], centres, posted), strict=True):
            # footrule distance is a constant minus twice this sum over shared pivots
            shared = np.zeros(len(equal), np.int32)
            for place, pivot in enumerate(near):
                file = slice(block["starts"][pivot], block["starts"][pivot + 1])
                shared[block["rows"][file]] += np.minimum(block["left"][file], posted - place)
            shared[~first] = -1
            ranked = np.partition(shared, len(shared) - 1 - min(k, width - 1))
            close = np.count_nonzero(shared >= max(1, CLOSE * ranked[len(shared) - 1 - min(k, width - 1)]))
            best = np.argpartition(-shared, max(width, close) - 1)[: max(width, close)]
            rows = np.concatenate([copies[begins[e] : min(begins[e] + k + 1, begins[e + 1])] for e in equal[best]])
            rows = rows[block["ids"][rows] != query]
            scores = np.clip((block["unit"][rows] * unit).sum(axis=1), -1, 1)
            top = np.lexsort((block["ids"][rows], -scores))[:k]
            found.append(pd.DataFrame({"query_id": query, "vec_id": block["ids"][rows[top]], "score": scores[top]}))
        return pd.concat(found)

    sizes = -(-total // BLOCK_ROWS), -(-asked // BLOCK_ROWS)
    blocks = materialize(pack_blocks(usable, "part", sizes[0], index), "pivot-files")
    found = meet_blocks(blocks, pack_blocks(queries, "batch", sizes[1]), sizes, search, schema)
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
