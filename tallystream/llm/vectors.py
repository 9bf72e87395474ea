"""Vectors packed into blocks, so that a set of queries can meet all rows block by block."""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(vectors: DataFrame, key: str, column: str) -> DataFrame:
    """One row (vec_id, vector) per id whose vector has a direction.

    Left out are null ids and vectors that are null, all zero or hold a null, infinite
    or NaN component. Of several rows with one id, the smallest vector stays.
    """
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.where(F.col(key).isNotNull() & finite & F.exists(column, lambda x: x != 0))
        .groupBy(F.col(key).alias("vec_id")).agg(F.min(column).alias("vector"))
    )


def to_bytes(**arrays: np.ndarray) -> bytes:
    """Arrays as one binary value."""
    out = io.BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


def from_bytes(value: bytes) -> dict[str, np.ndarray]:
    """The arrays that ``to_bytes`` has packed."""
    with np.load(io.BytesIO(value)) as arrays:
        return dict(arrays)


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision, also if they are huge or tiny."""
    matrix = matrix.astype(np.float64)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def pack_blocks(vectors: DataFrame, name: str, blocks: int, build=None) -> DataFrame:
    """Rows (vec_id, vector and others) dealt by hash into ``blocks`` rows (``name``, packed).

    A block packs its ids, unit vectors and other columns as arrays, or what ``build``
    makes of them.
    """
    others = [c for c in vectors.columns if c not in ("vec_id", "vector")]

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("vec_id")
        arrays = {"ids": group["vec_id"].to_numpy(np.int64), "unit": unit_rows(np.vstack(group["vector"]))}
        arrays |= {c: group[c].to_numpy() for c in others}
        packed = to_bytes(**(build(**arrays) if build else arrays))
        return pd.DataFrame({name: group["block"].iloc[:1], "packed": [packed]})

    dealt = vectors.select("vec_id", "vector", *others, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"))
    return dealt.repartition(blocks, "block").groupBy("block").applyInPandas(pack, f"{name} int, packed binary")


def meet_blocks(left: DataFrame, right: DataFrame, sizes: tuple[int, int], meet, schema: str) -> DataFrame:
    """Apply ``meet`` to the arrays of every left and right block, each pair in its own row."""
    (a, b), (n, m) = (left.columns[0], right.columns[0]), sizes
    pairs = (
        left.select(a, F.col("packed").alias("left"), F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(b)).repartition(n * m, a, b)
        .join(right.select(b, F.col("packed").alias("right"), F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(a)).repartition(n * m, a, b), [a, b])
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for one, other in zip(batch["left"], batch["right"], strict=True):
                yield meet(from_bytes(one), from_bytes(other))

    return pairs.select("left", "right").mapInPandas(run, schema)
