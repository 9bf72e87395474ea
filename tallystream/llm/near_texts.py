"""Near-duplicate documents by BagMinHash signatures of their word shingles.

A document is a bag of shingles, and two documents are alike by the weighted Jaccard
index: shared occurrences over all occurrences. Every shingle has Poisson processes of
points over its possible counts, one for each range 1, 2, 3-4, 5-8, ... A document owns
the points up to its own counts. Each signature component keeps the first point that
falls to it, so two components agree with exactly the weighted Jaccard index as
probability. Only points that can still be first are made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.llm.batches import release_memory, row_slices
from tallystream.llm.components import connected_components
from tallystream.session import materialize

#: Bands of a signature and components in each: documents alike by 0.8 share a band
#: with a probability of 0.9999, those alike by 0.4 with one of 0.2.
BANDS, BAND_ROWS = 24, 5
#: Documents and words of a bucket that are compared in one piece, on average at most.
PIECE_DOCS, PIECE_WORDS = 256, 2_000_000


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def to_unit(x: np.ndarray) -> np.ndarray:
    """Numbers above 0 and up to 1 from the upper 53 bits."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1) / 2**53


def bag_of_shingles(words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of runs of ``size`` words and their counts; a shorter text is one run."""
    if not len(words):
        return words, np.zeros(0, np.int64)
    runs = max(1, len(words) - size + 1)
    hashes = np.zeros(runs, np.uint64)
    for i in range(min(size, len(words))):
        hashes = mix64(hashes + words[i : i + runs] + np.uint64(i + 1))
    return np.unique(hashes, return_counts=True)


def signatures(rows: np.ndarray, shingles: np.ndarray, counts: np.ndarray, documents: int, size: int) -> np.ndarray:
    """BagMinHash signatures, a row of ``size`` hashes per document.

    ``rows`` names the document of each shingle. Documents without shingles get zeros.
    """
    best = np.full(documents * size, np.inf)
    out = np.zeros(documents * size, np.uint64)
    total = np.bincount(rows, counts, documents)
    # ranges of counts: level 0 is count 1, level j is 2^(j-1)+1 to 2^j
    levels = np.ceil(np.log2(counts)).astype(np.int64) + 1
    row, count = np.repeat(rows, levels), np.repeat(counts, levels)
    level = np.arange(len(row)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level == 0, 0, 1 << np.maximum(level - 1, 0))
    width = np.where(level == 0, 1, low)
    start = mix64(np.repeat(shingles, levels) + mix64(level.astype(np.uint64) + np.uint64(17)))
    reach = (np.log(size) + 2) / np.maximum(total, 1)  # most signatures are full by then
    pending = np.flatnonzero(total > 0)
    while len(pending):
        waits = np.zeros(documents, bool)
        waits[pending] = True
        live = np.flatnonzero(waits[row])
        r, state, wide, below, most = row[live], start[live], width[live], low[live], count[live]
        at = -np.log(to_unit(state)) / (wide * size)
        while len(r):
            near = at <= reach[r]
            r, state, wide, below, most, at = r[near], state[near], wide[near], below[near], most[near], at[near]
            place = mix64(state + np.uint64(1))
            component = r * size + (place % np.uint64(size)).astype(np.int64)
            # a point belongs to one count of its range, and to the documents that reach it
            own = below + ((place >> np.uint64(32)) % wide.astype(np.uint64)).astype(np.int64) < most
            order = np.flatnonzero(own & (at < best[component]))
            order = order[np.lexsort((-at[order], component[order]))]  # the earliest of a component comes last
            best[component[order]], out[component[order]] = at[order], state[order]
            state = mix64(state + np.uint64(2))
            at = at - np.log(to_unit(state)) / (wide * size)
        full = np.isfinite(best.reshape(documents, size)[pending]).all(axis=1)
        pending = pending[~full]
        reach[pending] *= 2
    return out.reshape(documents, size)


def word_hashes(text: Column) -> Column:
    """Hashes (int) of the lower-case words between blanks; none for null."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")
    return F.transform(words, lambda w: F.hash(w))


def band_keys(words: Column, shingle: int) -> Column:
    """Keys of the signature bands of each document; null for one without words."""

    @F.arrow_udf("array<long>")
    def keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_memory()
        for batch in batches:
            for part in row_slices(batch, 500):
                yield bands_of(part, shingle)

    return keys(words)


def bands_of(batch: pa.Array, shingle: int) -> pa.Array:
    """Band keys of a few documents, given as lists of word hashes."""
    bags = [bag_of_shingles(x.values.to_numpy().astype(np.uint64), shingle) for x in batch]
    rows = np.repeat(np.arange(len(bags)), [len(h) for h, _ in bags])
    shingles, counts = (np.concatenate(x) for x in zip(*bags, strict=True))
    signature = signatures(rows, shingles, counts, len(bags), BANDS * BAND_ROWS).reshape(len(bags), BANDS, BAND_ROWS)
    keys = np.zeros((len(bags), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for i in range(BAND_ROWS):
        keys = mix64(keys + signature[:, :, i])
    return pa.array([k if len(h) else None for k, (h, _) in zip(keys.view(np.int64), bags, strict=True)], pa.list_(pa.int64()))


def occurrences(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each occurrence of each shingle, so that shared ones can be counted as a set."""
    shingles, counts = bag_of_shingles(words, size)
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return mix64(np.repeat(shingles, counts) + nth.astype(np.uint64))


def joining_links(piece: pa.Table, least: float, shingle: int) -> pa.Table:
    """Links (a, b) of at least ``least`` that join groups of one piece of a bucket.

    Every node that ``asks`` is compared with all nodes of other groups. Links inside a
    group that earlier ones have joined are left out: there are fewer links than nodes.
    """
    node, asks = piece["node"].to_numpy(), piece["asks"].to_numpy()
    group = piece["group"].to_numpy().copy()
    bags = [occurrences(np.asarray(words.values, np.int64).astype(np.uint64), shingle) for words in piece["words"]]
    sizes = np.array([len(bag) for bag in bags])
    starts = np.cumsum(sizes) - sizes
    known, token = np.unique(np.concatenate(bags), return_inverse=True)
    links = []
    for i in np.flatnonzero(asks):
        if (group == group[0]).all():
            break
        has = np.zeros(len(known), bool)
        has[token[starts[i] : starts[i] + sizes[i]]] = True
        shared = np.add.reduceat(has[token], starts, dtype=np.int64)
        near = np.flatnonzero((shared >= least * (sizes + sizes[i] - shared)) & (group != group[i]))
        joined, first = np.unique(group[near], return_index=True)
        links += [(node[i], node[j]) for j in near[first]]
        group[np.isin(group, joined)] = group[i]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def compare(entries: DataFrame, words: DataFrame, least: float, shingle: int) -> DataFrame:
    """Links (a, b) found in the pieces of buckets: band, piece, node, group, asks."""
    return materialize(
        entries.join(words.select("node", "words"), "node").groupBy("band", "piece")
        .applyInArrow(lambda piece: joining_links(piece, least, shingle), "a long, b long"),
        "links",
    )


def pieces(docs: Column, words: Column) -> Column:
    """In how many pieces so many documents with so many words are compared."""
    return F.ceil(F.greatest(docs / PIECE_DOCS, words / PIECE_WORDS)).cast("int")


def piece_of(node: Column, band: Column, among: Column) -> Column:
    """The piece of a node, by a hash."""
    return F.pmod(F.xxhash64(node, band), among).cast("int")


def split_buckets(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """Pieces that compare what is still apart in buckets of several pieces.

    All nodes outside the largest group of a bucket ask all of its nodes, piece by piece.
    """
    grouped = buckets.where("among > 1").join(groups.withColumnRenamed("component", "group"), "node", "left").withColumn("group", F.coalesce("group", "node"))
    sizes = grouped.groupBy("band", "group").agg(F.count("*").alias("docs"), F.sum("length").alias("words"))
    apart = sizes.groupBy("band").agg(
        F.max_by("group", F.struct("docs", "group")).alias("largest"),
        pieces(F.sum("docs") - F.max("docs"), F.sum("words") - F.max_by("words", F.struct("docs", "group"))).alias("asking"), F.count("*").alias("groups"),
    ).where("groups > 1")
    rows = materialize(grouped.join(apart, "band").withColumn("own", piece_of(F.col("node"), F.col("band"), F.col("among"))), "apart")
    asked = rows.withColumns({"asks": F.lit(False), "one": F.explode(F.sequence(F.lit(0), F.col("asking") - 1)), "other": F.col("own")})
    asking = rows.where("group != largest").withColumns({
        "asks": F.lit(True), "one": piece_of(F.col("node"), F.col("band"), F.col("asking")), "other": F.explode(F.sequence(F.lit(0), F.col("among") - 1)),
    })
    return asked.unionByName(asking).select("band", F.struct("one", "other").alias("piece"), "node", "group", "asks")


def near_copy_groups(docs: DataFrame, least: float = 0.8, shingle: int = 5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The near-duplicate group of every document: doc_id, group_id, kept.

    ``group_id`` is the smallest doc_id that links of at least ``least`` reach, and
    ``kept`` marks that document. Texts with equal words are one node. Nodes that share a
    band form a bucket, and all of its nodes in different groups are compared. A large
    bucket is first compared within pieces of bounded size, which joins most near copies;
    then the nodes outside its largest group are compared with all others. Documents
    without words and null ids stand alone. Rows with one id are one document, linked by
    each of their texts.
    """
    hashed = docs.select(F.col(key).alias("doc_id"), word_hashes(F.col(text)).alias("words"))
    node = F.when(F.size("words") > 0, F.xxhash64("words"))
    sketched = materialize(
        hashed.select("doc_id", node.alias("node"), F.size("words").alias("length"), band_keys(F.col("words"), shingle).alias("bands")), "bands"
    )
    nodes = sketched.where("node IS NOT NULL AND doc_id IS NOT NULL")
    distinct = nodes.groupBy("node").agg(F.first("bands").alias("bands"), F.min("doc_id").alias("doc_id"), F.first("length").alias("length"))
    entries = distinct.select("node", "doc_id", "length", F.explode("bands").alias("band"))
    shared = entries.groupBy("band").agg(F.count("*").alias("docs"), F.sum("length").alias("words"), F.bit_xor(F.xxhash64("node")).alias("nodes")).where("docs > 1")
    # of buckets that hold the same nodes, one is enough
    shared = shared.groupBy("docs", "words", "nodes").agg(F.min("band").alias("band")).select("band", pieces(F.col("docs"), F.col("words")).alias("among"))
    buckets = materialize(entries.join(shared, "band"), "buckets")
    # Only one document of each node that shares a band gives its words. They are shuffled
    # once, by document, so that many copies of a text don't meet in one task.
    wanted = buckets.select("doc_id", "node").distinct().hint("merge")
    words = materialize(
        hashed.select("doc_id", node.alias("node"), "words").join(wanted, ["doc_id", "node"], "left_semi")
        .groupBy("doc_id", "node").agg(F.first("words").alias("words")),
        "words",
    )
    first = buckets.select(
        "band", piece_of(F.col("node"), F.col("band"), F.col("among")).alias("piece"), "node", F.col("node").alias("group"), F.lit(True).alias("asks")
    )
    links = compare(first, words, least, shingle)
    groups = connected_components(links)
    rest = compare(split_buckets(buckets, groups), words, least, shingle)
    if not rest.isEmpty():
        groups = connected_components(links.unionByName(rest))
    return smallest_ids(docs.select(F.col(key).alias("doc_id")), nodes, groups)


def smallest_ids(ids: DataFrame, nodes: DataFrame, groups: DataFrame) -> DataFrame:
    """Turn groups of texts into groups of documents named by their smallest id."""
    joined = nodes.select("doc_id", "node").join(groups, "node", "left").select("doc_id", F.coalesce("component", "node").alias("group"))
    named = materialize(joined.groupBy("group").agg(F.min("doc_id").alias("group_id"), F.count("*").alias("n")).where("n > 1"), "group-names")
    members = joined.join(named, "group").groupBy("doc_id").agg(F.min("group_id").alias("group_id"))
    return ids.join(members, "doc_id", "left").select(
        "doc_id", F.coalesce("group_id", "doc_id").alias("group_id"), F.coalesce(F.col("group_id") == F.col("doc_id"), F.lit(True)).alias("kept")
    )
