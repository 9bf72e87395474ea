"""Near-duplicate vectors, found through navigable small-world graphs.

Every vector belongs to the cell of its nearest centre, and each cell gets a hierarchical
graph: every vector is linked to its nearest ones on the bottom layer, and ever smaller
random subsets are linked on the layers above, where a search starts. A vector queries its
own cell and those whose centres are almost as near. How near, and how wide the search beam
of a graph is, is set so that planted near copies are found again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.llm.batches import row_slices
from tallystream.llm.components import connected_components
from tallystream.llm.vectors import from_bytes, to_bytes, unit_rows, usable_vectors
from tallystream.session import materialize

#: Vectors of a cell on average. One with twice as many or more is split into several graphs.
CELL_ROWS = 4096
#: Vectors that query a graph in one task.
BLOCK_ROWS = 8192
#: Links that a vector starts with; others that link to it come on top.
LINKS = 12
#: Links of one vector that a beam follows; the search for all near copies follows the rest too.
FOLLOWED = 32
#: Vectors with at least this cosine count as copies when links are chosen.
COPIES = 0.8
#: Each layer holds about one in so many vectors of the one below.
LAYER_RATIO = 16
#: Planted near copies of a shard's audit, and the share that a beam must find.
AUDITED, AUDIT_RECALL = 256, 0.995
#: Planted near copies that the choice of cells is set by, and the share that must meet in one.
ROUTED, ROUTE_RECALL = 2048, 0.999
#: Found vectors whose links are followed at once.
STEP_ROWS = 50_000


@dataclass
class Graph:
    """Links of a cell: ``layers[0]`` holds all vectors, the last one the fewest."""

    unit: np.ndarray
    layers: list[np.ndarray]
    more: np.ndarray

    def beam(self, queries: np.ndarray, width: int, rows: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest vectors found for each query, and their cosines, best first.

        Vectors that are missing are -1 with cosine -2. Row 0 is on every layer.
        """
        best = np.zeros((len(queries), 1), np.int64)
        score = queries @ self.unit[0][:, None]
        for layer in reversed(self.layers):
            best, score = self.descend(queries, layer, best, score, width if layer is self.layers[0] else 4)
        return best, score

    def descend(self, queries, links, best, score, width):
        seen = np.zeros((len(queries), len(self.unit)), bool)
        seen[np.arange(len(queries))[:, None], best] = True
        pad = max(0, width - best.shape[1])
        best = np.pad(best, ((0, 0), (0, pad)), constant_values=-1)
        score = np.pad(score, ((0, 0), (0, pad)), constant_values=-2)
        done = best < 0
        active = np.arange(len(queries))
        while len(active):
            # follow the two best vectors of each beam that were not followed yet
            open_score = np.where(done[active], -3, score[active])
            picks = np.argpartition(-open_score, min(1, width - 1), axis=1)[:, :2]
            usable = np.take_along_axis(open_score, picks, 1) > -3
            nodes = np.where(usable, best[active[:, None], picks], -1)
            done[active[:, None], picks] = True
            near = np.where(nodes[:, :, None] >= 0, links[nodes], -1).reshape(len(active), -1)
            row, col = np.nonzero((near >= 0) & ~seen[active[:, None], near])
            node = near[row, col]
            _, once = np.unique(row * len(self.unit) + node, return_index=True)
            row, col, node = row[once], col[once], node[once]
            seen[active[row], node] = True
            fresh = np.full(near.shape, -2, queries.dtype)
            fresh[row, col] = np.einsum("ij,ij->i", self.unit[node], queries[active[row]])
            every = np.concatenate([score[active], fresh], axis=1)
            keep = np.argpartition(-every, width - 1, axis=1)[:, :width]
            score[active] = np.take_along_axis(every, keep, 1)
            best[active] = np.take_along_axis(np.concatenate([best[active], near], axis=1), keep, 1)
            done[active] = np.take_along_axis(np.concatenate([done[active], fresh <= -2], axis=1), keep, 1) | (score[active] <= -2)
            active = active[~done[active].all(axis=1)]
        order = np.argsort(-score, axis=1, kind="stable")
        score = np.take_along_axis(score, order, 1)
        return np.where(score > -2, np.take_along_axis(best, order, 1), -1), score

    def within(self, queries: np.ndarray, least: float, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All pairs (query row, vector) with a cosine of ``least`` that are found, in pieces.

        Starts from a beam; where it holds such vectors or ones half as near, it grows
        without limit through the links of all of them until they lead to no others.
        """
        follow, n = 2 * least - 1, len(self.unit)
        nodes, score = self.beam(queries, width)
        row, col = np.nonzero(score >= follow)
        seen = np.zeros(len(queries) * n, bool)
        waiting = [(row * n + nodes[row, col], score[row, col])]
        seen[waiting[0][0]] = True
        while waiting:
            keys, score = waiting.pop()
            if len(keys) > STEP_ROWS:
                waiting.append((keys[STEP_ROWS:], score[STEP_ROWS:]))
                keys, score = keys[:STEP_ROWS], score[:STEP_ROWS]
            row, node = keys // n, keys % n
            yield row[score >= least], node[score >= least]
            begin = self.more[node]
            sizes = self.more[node + 1] - begin
            at = np.repeat(begin - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            keys = np.repeat(row * n, sizes) + self.more[n + 1 + at]
            keys = np.unique(keys[~seen[keys]])
            seen[keys] = True
            score = np.concatenate([np.zeros(0, queries.dtype), *(
                np.einsum("ij,ij->i", self.unit[k % n], queries[k // n]) for k in np.split(keys, range(STEP_ROWS, len(keys), STEP_ROWS))
            )])
            if (score >= follow).any():
                waiting.append((keys[score >= follow], score[score >= follow]))


def nearest_rows(unit: np.ndarray, among: np.ndarray, count: int) -> np.ndarray:
    """For each of ``among``, up to ``count`` nearest others, then half as many that are no copies.

    Without the latter, a group of near copies would only be linked to itself.
    """
    score = unit[among] @ unit[among].T
    np.fill_diagonal(score, -2)
    near = np.argsort(-score, axis=1)[:, : min(count, len(among) - 1)]
    other = np.argsort(np.where(score < COPIES, -score, 2), axis=1)[:, : min(count // 2, len(among) - 1)]
    return among[np.concatenate([near, other], axis=1)]


def build_graph(unit: np.ndarray, batch: int = 512, width: int = 32) -> Graph:
    """Link the rows of ``unit`` (lengths 1), which come in random order.

    The first n / 16, n / 256, ... rows make the upper layers. Rows join the bottom layer
    in batches: each is linked to the nearest that a search finds among earlier rows and
    to the nearest of its own batch.
    """
    unit = unit.astype(np.float32)
    n, layers = len(unit), []
    size = n // LAYER_RATIO
    while size > 1:
        links = np.full((size, FOLLOWED), -1, np.int32)
        for start in range(0, size, 4096):  # the upper layers are small enough to compare in blocks
            block = np.arange(start, min(start + 4096, size))
            near = nearest_rows(unit, block, LINKS)
            links[block, : near.shape[1]] = near
        layers.append(links)
        size //= LAYER_RATIO
    bottom = np.full((n, FOLLOWED), -1, np.int32)
    degree = np.zeros(n, np.int64)
    graph, pairs = Graph(unit, [bottom, *layers], np.zeros(0, np.int64)), []
    for start in range(0, n, batch):
        rows = np.arange(start, min(start + batch, n))
        near = nearest_rows(unit, rows, LINKS)
        if start:
            other = near[:, LINKS:]
            near = np.concatenate([near[:, :LINKS], graph.beam(unit[rows], width)[0]], axis=1)
            score = np.where(near >= 0, np.einsum("ijk,ik->ij", unit[near], unit[rows]), -2)
            near = np.concatenate([np.take_along_axis(near, np.argsort(-score, axis=1)[:, :LINKS], 1), other], axis=1)
        a, b = np.repeat(rows, near.shape[1]), near.ravel()
        a, b = a[b >= 0], b[b >= 0]
        both = np.unique(np.concatenate([a * n + b, b * n + a]))
        if pairs:
            both = both[~np.isin(both, pairs[-1])]
        pairs.append(both)
        a, b = both // n, both % n
        place = degree[a] + np.arange(len(a)) - np.searchsorted(a, a)
        np.add.at(degree, a, 1)
        # a full row of links gives up random ones: those that came later lead to new vectors
        place = np.where(place < FOLLOWED, place, LINKS + (place * 7919 + b) % (FOLLOWED - LINKS))
        bottom[a, place] = b
    both = np.unique(np.concatenate(pairs)) if pairs else np.zeros(0, np.int64)
    graph.more = np.concatenate([np.searchsorted(both, np.arange(n + 1) * n), both % n])
    return graph


def planted_copies(real: np.ndarray, towards: np.ndarray, least: float) -> np.ndarray:
    """Vectors with the cosine ``least`` to these, each in the direction of its row of ``towards``."""
    side = towards - (towards * real).sum(axis=1, keepdims=True) * real
    length = np.linalg.norm(side, axis=1, keepdims=True)
    return least * real + np.sqrt(1 - least**2) * side / np.maximum(length, 1e-9)


def audited_width(graph: Graph, least: float, width: int = 32) -> int:
    """The beam width that finds planted near copies, doubled until it does."""
    random = np.random.default_rng(7)
    rows = random.choice(len(graph.unit), min(AUDITED, len(graph.unit)), replace=False)
    real = graph.unit[rows]
    copies = planted_copies(real, random.standard_normal(real.shape).astype(np.float32), least)
    while width < len(graph.unit):
        found = graph.beam(copies, width)[1][:, 0]
        if (found >= (copies * real).sum(axis=1) - 1e-5).mean() >= AUDIT_RECALL:
            break
        width *= 2
    return min(width, len(graph.unit))


def audited_margin(unit: np.ndarray, centres: np.ndarray, least: float) -> float:
    """How much less than to its nearest centre a vector's cosine may be to others that it asks.

    Copies are planted on the way from each vector to another one. Enough of them must ask
    the cell of their original, or be asked for by it.
    """
    copies = planted_copies(unit, np.roll(unit, 1, axis=0), least)
    own, other, rows = unit @ centres.T, copies @ centres.T, np.arange(len(unit))
    short = np.minimum(own.max(axis=1) - own[rows, other.argmax(axis=1)], other.max(axis=1) - other[rows, own.argmax(axis=1)])
    return float(np.quantile(short, ROUTE_RECALL, method="higher")) + 1e-6


def asked_cells(unit: np.ndarray, centres: np.ndarray, margin: float) -> tuple[np.ndarray, np.ndarray]:
    """How many cells each vector asks, and these in a line, its own first."""
    score = unit @ centres.T
    row, cell = np.nonzero(score >= score.max(axis=1, keepdims=True) - margin)
    order = np.lexsort((cell != score.argmax(axis=1)[row], row))
    return np.bincount(row, minlength=len(unit)), cell[order]


def local_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids of the links a-b, and the smallest id that each reaches."""
    ids, flat = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = flat[: len(a)], flat[len(a) :]
    root = np.arange(len(ids))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return ids, ids[root]
        root = new


def in_cells(vectors: DataFrame, least: float) -> DataFrame:
    """Rows (vec_id, vector and others) with ``cells``, the numbers of the cells that each asks, its own first.

    One in CELL_ROWS vectors is a centre; these and the audited ones reach the driver.
    """
    count = max(1, -(-vectors.count() // CELL_ROWS))
    sample = vectors.orderBy(F.xxhash64("vec_id", F.lit("centre")), "vec_id").limit(count + ROUTED).toPandas()["vector"]
    if not len(sample):
        return vectors.withColumn("cells", F.array(F.lit(0)))
    unit = unit_rows(np.vstack(sample))
    centres = unit[:count]
    margin = audited_margin(unit[count:] if len(unit) > count else unit, centres, least)

    @F.arrow_udf("array<int>")
    def cells(vector: pa.Array) -> pa.Array:
        sizes, asked = [np.zeros(1, np.int64)], [np.zeros(0, np.int64)]
        for part in row_slices(vector):
            size, cell = asked_cells(unit_rows(part.flatten().to_numpy().reshape(len(part), -1)), centres, margin)
            sizes.append(size)
            asked.append(cell)
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()), pa.array(np.concatenate(asked), pa.int32()))

    return vectors.withColumn("cells", cells("vector"))


def index_cell(rows: pd.DataFrame, least: float) -> bytes:
    """The graph of these vectors, with what a search has to know of them."""
    rows = rows.sort_values("vec_id")
    rows = rows.iloc[np.random.default_rng(len(rows)).permutation(len(rows))]
    vectors, sizes = np.vstack(rows["vector"]), rows["cells"].map(len).to_numpy()
    graph = build_graph(unit_rows(vectors))
    asks = np.full((len(rows), sizes.max()), -1, np.int32)
    asks[np.arange(sizes.max()) < sizes[:, None]] = np.concatenate(rows["cells"].to_list())
    layers = {f"layer{i}": links for i, links in enumerate(graph.layers)}
    return to_bytes(
        ids=rows["vec_id"].to_numpy(), vectors=vectors, copies=rows["copies"].to_numpy(), asks=asks, more=graph.more.astype(np.int32),
        width=np.array(audited_width(graph, least)), **layers,
    )


def search_cell(shard: dict[str, np.ndarray], asked: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links between the vectors of a graph and those that ask it: vec_id, root, links.

    ``root`` is the smallest id that a vector reaches by them. Each link counts for the vector that
    asks, and for the other one only if that does not ask the first one's cell itself.
    """
    unit = unit_rows(shard["vectors"])
    graph = Graph(unit.astype(np.float32), [shard[f"layer{i}"] for i in range(sum(k.startswith("layer") for k in shard))], shard["more"].astype(np.int64))
    ids, homes, copies, queries = (asked[c].to_numpy() for c in ("vec_id", "home", "copies", "vector"))
    queries = unit_rows(np.vstack(queries))
    asking, answering = np.zeros(len(ids), np.int64), np.zeros(len(unit), np.int64)
    nodes, roots = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for start in range(0, len(ids), 1024):
        for row, node in graph.within(queries[start : start + 1024].astype(np.float32), least - 1e-5, int(shard["width"])):
            row = row + start
            sure = (np.einsum("ij,ij->i", queries[row], unit[node]) >= least) & (ids[row] != shard["ids"][node])
            row, node = row[sure], node[sure]
            if len(row):
                np.add.at(asking, row, shard["copies"][node])  # a link to copies counts for each
                silent = (shard["asks"][node] != homes[row][:, None]).all(axis=1)
                np.add.at(answering, node[silent], copies[row[silent]])
                for found, reached in zip((nodes, roots), local_roots(ids[row], shard["ids"][node]), strict=True):
                    found.append(reached)
    linked, root = local_roots(np.concatenate(nodes), np.concatenate(roots))
    links = np.zeros(len(linked), np.int64)
    for some, counts in ((ids, asking), (shard["ids"], answering)):
        links[np.searchsorted(linked, some[counts > 0])] += counts[counts > 0]
    return pd.DataFrame({"vec_id": linked, "root": root, "links": links})


def find_links(vectors: DataFrame, least: float) -> DataFrame:
    """Links of distinct vectors (vec_id, vector, copies), summed up by cell: vec_id, root, links."""
    placed = materialize(in_cells(vectors, least), "vector-cells")
    home = F.col("cells")[0]
    sizes = (
        placed.select(home.alias("home"), F.explode("cells").alias("cell")).groupBy("cell")
        .agg(F.count_if(F.col("home") == F.col("cell")).alias("size"), F.count("*").alias("asked")).where("size > 0")
    )
    cells = materialize(sizes.selectExpr("cell", f"int(greatest(1, size div {CELL_ROWS})) parts", f"int(ceil(asked / {BLOCK_ROWS})) batches"), "cells")
    graphs, tasks = cells.agg(F.sum("parts"), F.sum(F.col("parts") * F.col("batches"))).first()
    hashed, spread = F.xxhash64("vec_id"), 4  # with more partitions than groups, few tasks get several

    def index(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"cell": [key[0]], "part": [key[1]], "packed": [index_cell(rows, least)]})

    def search(shard: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(shard) or not len(asked):
            return pd.DataFrame({"vec_id": [], "root": [], "links": []}, dtype=np.int64)
        return search_cell(from_bytes(shard["packed"].iloc[0]), asked, least)

    def grouped(rows: DataFrame, groups: int | None, *keys: str):
        return rows.repartition(spread * (groups or 1), *keys).groupBy(*keys)

    dealt = placed.withColumn("cell", home).join(cells, "cell").withColumn("part", F.pmod(hashed, "parts").cast("int"))
    indexed = materialize(
        grouped(dealt.select("cell", "part", "vec_id", "vector", "copies", "cells"), graphs, "cell", "part")
        .applyInPandas(index, "cell int, part int, packed binary"), "vector-graphs", 1,
    )
    shards = indexed.join(cells, "cell").select("cell", "part", F.explode(F.expr("sequence(0, batches - 1)")).alias("batch"), "packed")
    asked = (
        placed.select("vec_id", "vector", "copies", home.alias("home"), F.explode("cells").alias("cell")).join(cells, "cell")
        .select("cell", F.explode(F.expr("sequence(0, parts - 1)")).alias("part"), F.pmod(hashed, "batches").cast("int").alias("batch"), "vec_id", "vector", "copies", "home")
    )
    keys = ("cell", "part", "batch")
    found = grouped(shards, tasks, *keys).cogroup(grouped(asked, tasks, *keys)).applyInPandas(search, "vec_id long, root long, links long")
    return materialize(found, "vector-links")


def near_copies(vectors: DataFrame, least: float = 0.95, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """Vectors with their near copies: vec_id, n_links, component_id, kept.

    Two vectors are linked if they are found and their cosine in double precision is at
    least ``least``. ``n_links`` counts the vectors linked directly, ``component_id`` is
    the smallest id reachable, and ``kept`` marks that one. Equal vectors are searched
    once. Rows without a usable vector keep no links; repeated and null ids give one row
    each.
    """
    usable = materialize(usable_vectors(vectors, key, column), "vectors")
    distinct = materialize(usable.groupBy("vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "distinct-vectors")
    found = find_links(distinct, least)
    members = connected_components(found.select("vec_id", "root"))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = materialize(
        distinct.join(links, "vec_id", "left").join(members.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")),
        "vector-groups",
    )
    placed = usable.join(groups, "vector").select("vec_id", "n_links", "component_id")
    all_ids = vectors.select(F.col(key).alias("vec_id")).distinct()
    return all_ids.join(placed, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )
