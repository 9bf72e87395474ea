"""Ranked word search in an index whose documents are grouped by their length.

The score of a term falls with the document's normaliser, a whole number that grows with
its length. Documents with the same normaliser form a stratum. A term's postings are
ordered by stratum and, within it, by how often the term occurs, the highest first. So one
impact is computed for all documents of a stratum that hold the term equally often, and the
first one bounds the rest. For a query, the bounds of its terms add up to what any
document of a stratum can score. The strata are visited from the highest bound down, and
the search ends where no other document can reach the best ones found.

The index is built in pieces where the documents lie, without a shuffle. Each piece answers
all queries, and only its best documents leave it.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystream.llm.vectors import from_bytes, to_bytes
from tallystream.session import materialize

#: Everything but ASCII letters and digits separates terms; all other characters belong to them.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: The same for bytes of UTF-8: separators become blanks, A to Z become small letters.
BYTES = bytes(b if b > 127 or chr(b).isdigit() else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
#: Terms after which a piece of the index ends, at the next end of a document.
PIECE_TERMS = 3_000_000
#: Queries that are answered together.
QUERIES = 1000
#: Strata of the first visit; each further visit takes twice as many.
FIRST_STRATA = 8


class Piece:
    """Documents gathered for one piece of the index."""

    def __init__(self):
        self.numbers: dict[bytes, int] = {}
        self.terms: list[np.ndarray] = []
        self.doc_ids: list[int] = []
        self.held = 0

    def add(self, doc_id: int, text: bytes) -> None:
        numbers = self.numbers
        words = text.translate(BYTES).split()
        if words:
            for word in set(words).difference(numbers):
                numbers[word] = len(numbers)
            self.terms.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
            self.doc_ids.append(doc_id)
            self.held += len(words)

    def row(self, documents: int, terms: int) -> tuple[list[bytes], np.ndarray, bytes]:
        """Terms, the documents that hold each, and the packed postings."""
        sizes = np.fromiter(map(len, self.terms), np.int64, len(self.terms))
        normalisers = normaliser(sizes, documents, terms)
        order = np.argsort(normalisers, kind="stable")
        number = np.empty(len(order), np.int64)
        number[order] = np.arange(len(order))
        pairs, often = np.unique(np.concatenate(self.terms) * len(order) + np.repeat(number, sizes), return_counts=True)
        term, doc = np.divmod(pairs, len(order))
        strata, stratum = np.unique(normalisers[order], return_inverse=True)
        key = (term * len(strata) + stratum[doc]) * (often.max() + 1) + often.max() - often
        arranged = np.argsort(key, kind="stable")
        holders = np.bincount(term, minlength=len(self.numbers))
        packed = to_bytes(
            doc_ids=np.array(self.doc_ids, np.int64)[order], strata=strata, stratum=stratum.astype(np.int32),
            docs=doc[arranged].astype(np.int32), often=often[arranged].astype(np.int32), ends=np.cumsum(holders),
        )
        return [*self.numbers], holders, packed


def normaliser(sizes: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """How strongly a document's length weighs: 100 for the average one, 25 at least."""
    return 25 + 75 * sizes * documents // terms


def build_index(docs: DataFrame) -> tuple[DataFrame, int]:
    """The index of all documents, and how many have terms.

    Each piece is a row with its terms, the number of its documents that hold each one,
    and the packed postings. The texts are read twice, as normalisers need the average length.
    """
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    size = F.regexp_count("text", F.lit(TERM)).cast("long")
    total = docs.select(size.alias("n")).where("n > 0").agg(F.count("*").alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finished() -> pa.RecordBatch:
            terms, holders, packed = piece.row(total.documents, total.terms)
            return pa.record_batch(
                [pa.array([terms], pa.list_(pa.binary())), pa.array([holders], pa.list_(pa.int64())), pa.array([packed], pa.binary())],
                ["terms", "holders", "postings"],
            )

        piece = Piece()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                piece.add(doc_id.as_py(), text.as_buffer().to_pybytes())
                if piece.held >= PIECE_TERMS:
                    yield finished()
                    piece = Piece()
        if piece.held:
            yield finished()

    return materialize(docs.mapInArrow(build, "terms array<binary>, holders array<long>, postings binary"), "word-index"), total.documents


def weigh_queries(queries: DataFrame, index: DataFrame, documents: int) -> DataFrame:
    """The terms of every query that are in the index: (query, term, weight).

    A term that a query repeats weighs as often.
    """
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = queries.select("query", F.explode(F.regexp_extract_all(lower, F.lit(TERM), F.lit(0)).cast("array<binary>")).alias("term"))
    words = words.groupBy("query", "term").agg(F.count("*").alias("times"))
    held = index.select(F.explode(F.arrays_zip("terms", "holders")).alias("t")).select(F.col("t.terms").alias("term"), F.col("t.holders").alias("n"))
    held = held.join(words.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("n").alias("n"))
    weight = F.floor(1000 * F.log((2 * F.lit(documents) + 2).cast("double") / (2 * F.col("n") + 1)))
    return words.join(held, "term").select("query", "term", (weight * F.col("times")).alias("weight")).where("weight > 0")


def best_documents(piece: dict[str, np.ndarray], terms: np.ndarray, weights: np.ndarray, best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the ``k`` best documents among ``best`` and those of a piece.

    ``terms`` are numbers of the piece's terms.
    """
    ends = piece["ends"][terms]
    sizes = ends - np.where(terms > 0, piece["ends"][terms - 1], 0)
    posting = np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
    docs, often, term = piece["docs"][posting], piece["often"][posting].astype(np.int64), np.repeat(np.arange(len(terms)), sizes)
    stratum = piece["stratum"][docs]
    # postings of one term and stratum with one frequency share their impact
    new_stratum = np.concatenate([[True], (term[1:] != term[:-1]) | (stratum[1:] != stratum[:-1])])
    first = np.flatnonzero(new_stratum | np.concatenate([[True], often[1:] != often[:-1]]))
    impact = weights[term[first]] * (1_000_000_000 * often[first] // (1000 * often[first] + 8 * piece["strata"][stratum[first]]))
    bounds = np.zeros(len(piece["strata"]), np.int64)
    highest = new_stratum[first]
    np.add.at(bounds, stratum[first][highest], impact[highest])

    impacts = np.repeat(impact, np.diff(first, append=len(posting)))
    visits = np.argsort(-bounds, kind="stable")
    at, strata = 0, FIRST_STRATA
    while at < len(visits) and bounds[visits[at]] >= max(1, best[0][-1] if len(best[0]) == k else 1):
        here = np.zeros(len(bounds), bool)
        here[visits[at : at + strata]] = True
        taken = here[stratum]
        scores = np.zeros(len(piece["doc_ids"]), np.int64)
        np.add.at(scores, docs[taken], impacts[taken])
        found = np.flatnonzero(scores)
        scores, ids = np.concatenate([best[0], scores[found]]), np.concatenate([best[1], piece["doc_ids"][found]])
        order = np.lexsort([ids, -scores])[:k]
        best = scores[order], ids[order]
        at, strata = at + strata, strata * 2
    return best


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring documents of each query, ties by smaller doc_id.

    ``docs`` has doc_id and text, ``queries`` item_id and text; other columns play no part.
    Documents without an id are left out, and a null text has no terms. Of repeated rows
    each is a document or a query of its own. Queries without a term that tells documents
    apart have no rows. Columns: query (number of the query's row), item_id, rank, doc_id, score.
    """
    queries = materialize(queries.select(F.monotonically_increasing_id().alias("query"), "item_id", "text"), "queries")
    index, documents = build_index(docs)
    blocks = -(-queries.count() // QUERIES) or 1
    weighed = weigh_queries(queries, index, documents).withColumn("block", F.pmod(F.xxhash64("query"), F.lit(blocks)).cast("int"))
    asked = materialize(weighed.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("query", "term", "weight"))).alias("asked")), "query-blocks")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.array([], np.int64), np.array([], np.int64)
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for terms, postings, block in zip(batch["terms"], batch["postings"], batch["asked"], strict=True):
                piece, (query, term, weight) = from_bytes(postings.as_py()), block.values.flatten()
                number = pc.index_in(term, value_set=terms.values)
                known = number.is_valid().to_numpy(zero_copy_only=False)
                number, query, weight = (x.to_numpy(zero_copy_only=False)[known].astype(np.int64) for x in (number, query, weight))
                starts = np.flatnonzero(np.diff(query, prepend=-1))
                for a, b in zip(starts, [*starts[1:], len(query)], strict=False):
                    best[query[a]] = best_documents(piece, number[a:b], weight[a:b], best.get(query[a], none), k)
        for query, (scores, ids) in best.items():
            yield pa.record_batch([pa.array(np.full(len(ids), query)), pa.array(ids), pa.array(scores)], ["query", "doc_id", "score"])

    # every piece meets every block of queries
    pieces = index.select("terms", "postings", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    found = pieces.join(asked, "block").select("terms", "postings", "asked").mapInArrow(search, "query long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    top = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return top.join(queries.select("query", "item_id"), "query").select("query", "item_id", "rank", "doc_id", "score")
