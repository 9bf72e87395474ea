"""Scoring documents by masked pseudo-likelihood.

A small network predicts every word from the words on both sides of it, and the sum of
the log-probabilities scores a document. A word's probability is that of its class, from
the network, times the word's share of the class, from counts over the whole corpus. The
most frequent words stand alone; the others are in one class with words that have like
neighbours. Counts, classes and shares are in a table with a row per word. Each task
trains on its own documents, and the weights are averaged after every round.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.llm.batches import row_slices
from tallystream.session import materialize

#: Rows of the network's input table: as a neighbour, a word is known by its hash.
TOKENS = 1 << 14
CLASSES, WIDTH, WINDOW = 64, 16, 2
#: Half of the classes are the most frequent words, which stand alone.
ALONE = CLASSES // 2
#: Sums that describe a word's neighbours, and the frequent words that the classes are formed from.
SIDES, FORMING = 8, 4096
BATCH, TRAINED_TOGETHER = 512, 1024
#: Words of the documents that are packed into one row, unless a single text is longer.
CHUNK_WORDS = 1 << 20
#: Packed rows of a stored file, which a task may hold all at once.
CHUNKS_PER_FILE = 4
OFFSETS = np.array([*range(-WINDOW, 0), *range(1, WINDOW + 1)])


def words_of(text: Column) -> Column:
    """64-bit hashes of the lower-case words between blanks; none for null."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def one_row(**values: pa.Array) -> pa.RecordBatch:
    """A single row whose columns are arrays of these values."""
    return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for v in values.values()], [*values])


def squeezed(numbers: np.ndarray) -> np.ndarray:
    """32-bit numbers as compressed bytes, all lowest bytes first."""
    planes = np.ascontiguousarray(numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T)
    return np.frombuffer(pa.compress(planes.tobytes(), "zstd", asbytes=True), np.int8)


def unsqueezed(packed: np.ndarray, size: int) -> np.ndarray:
    """The numbers that ``squeezed`` has packed."""
    planes = pa.decompress(packed.tobytes(), 4 * size, "zstd", asbytes=True) if size else b""
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<i4").ravel()


def pack_documents(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Documents in chunks: their keys and sizes, the distinct words, and each word's place among these."""

    def pack(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        keys, lists = pa.concat_arrays([r.column(0) for r in rows]), pa.concat_arrays([r.column(1) for r in rows])
        words, places, times = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
        order = np.argsort(-times)  # frequent words get small numbers, which compress well
        rank = np.empty(len(order), np.int32)
        rank[order] = np.arange(len(order))
        return one_row(keys=keys, sizes=lists.value_lengths(), words=pa.array(words[order], pa.int64()), places=pa.array(squeezed(rank[places])))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for part in (part for batch in batches for part in row_slices(batch)):
            waiting.append(part)
            size += len(part.column(1).flatten())
            if size >= CHUNK_WORDS:
                yield pack(waiting)
                waiting, size = [], 0
        if waiting:
            yield pack(waiting)

    rows = docs.select(F.col(key).alias("key"), words_of(F.col(text)).alias("words"))
    kind = rows.schema["key"].dataType.simpleString()
    chunks = rows.mapInArrow(packed, f"keys array<{kind}>, sizes array<int>, words array<long>, places array<byte>")
    return materialize(chunks.withColumn("chunk", F.monotonically_increasing_id()), "word-chunks", CHUNKS_PER_FILE)


def neighbour_sums(words: np.ndarray, places: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each word occurs, and a random projection of the counts of its two neighbours."""
    signs = np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int8) * 2 - 1
    signs = np.concatenate([signs, np.zeros((1, 64), np.int8)])  # beyond the ends of a document
    before, after = np.ascontiguousarray(signs[:, :SIDES]), np.ascontiguousarray(signs[:, SIDES : 2 * SIDES])
    line, at = in_context(places, sizes, len(words))
    order = np.argsort(places, kind="stable")
    at, times = at[order], np.bincount(places, minlength=len(words))
    return times, np.add.reduceat(before[line[at - 1]] + after[line[at + 1]], np.cumsum(times) - times, axis=0, dtype=np.int32)


def nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmax(points @ centres.T - (centres**2).sum(axis=1) / 2, axis=1)


def form_classes(points: np.ndarray, times: np.ndarray, classes: int) -> np.ndarray:
    """Centres of k-means over the words' mean neighbours, each word weighing as often as it occurs."""
    centres = points[:classes].copy() if len(points) else np.zeros((1, SIDES))
    for _ in range(20 if len(points) else 0):
        nearest = nearest_centres(points, centres)
        weight = np.bincount(nearest, times, len(centres))
        sums = np.stack([np.bincount(nearest, times * x, len(centres)) for x in points.T], axis=1)
        centres = np.where(weight[:, None] > 0, sums / np.maximum(weight, 1)[:, None], centres)
    return centres


@dataclass
class Vocabulary:
    """A table with a row per word (word, times, class, share), and the summed counts of each class.

    ``share`` is the logarithm of the word's share of its class. A word that the table
    lacks counts as half an occurrence in the class ``other``.
    """

    words: DataFrame
    sums: np.ndarray
    other: int


def count_words(chunks: DataFrame) -> Vocabulary:
    """The vocabulary of packed documents."""
    sides = [f"side{i}" for i in range(SIDES)]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, places, sizes in (c for batch in batches for c in chunk_arrays(batch, "words", "places", "sizes")):
            if len(words):
                times, sums = neighbour_sums(words, unsqueezed(places, sizes.sum()), sizes)
                yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(times, pa.int64()), *map(pa.array, np.ascontiguousarray(sums.T))], ["word", "times", *sides])

    parts = chunks.select("words", "places", "sizes").mapInArrow(counted, "word long, times long, " + ", ".join(f"{s} int" for s in sides))
    counts = materialize(parts.groupBy("word").agg(*[F.sum(c).alias(c) for c in ("times", *sides)]), "word-counts")
    top = counts.orderBy(F.desc("times"), "word").limit(ALONE + FORMING).toPandas()
    alone, rest = top["word"].to_numpy(np.int64)[:ALONE], top[ALONE:]
    times = rest["times"].to_numpy(float)
    centres = form_classes(rest[sides].to_numpy(float) / times[:, None], times, CLASSES - ALONE)

    @F.arrow_udf("int")
    def class_of(word: pa.Array, times: pa.Array, *sums: pa.Array) -> pa.Array:
        words, points = word.to_numpy(), np.stack([s.to_numpy() for s in sums], axis=1) / times.to_numpy()[:, None]
        classes, order = ALONE + nearest_centres(points, centres), np.argsort(alone)
        at = order[np.minimum(np.searchsorted(alone, words, sorter=order), len(alone) - 1)]
        return pa.array(np.where(alone[at] == words, at, classes), pa.int32())

    classed = materialize(counts.select("word", "times", class_of("word", "times", *sides).alias("class")), "word-classes")
    found = classed.groupBy("class").agg(F.sum(F.col("times") + 0.5).alias("sum"), F.count("*").alias("words")).toPandas()
    sums = np.full(CLASSES, 0.5)
    sums[found["class"].to_numpy(int)] += found["sum"]
    other = int(found["class"][found["words"].argmax()]) if len(found) else 0
    total = F.element_at(F.array(*[F.lit(float(x)) for x in sums]), F.col("class") + 1)
    return Vocabulary(classed.withColumn("share", F.log((F.col("times") + 0.5) / total).cast("float")), sums, other)


def with_classes(chunks: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Packed documents with the token, class and share of each of their distinct words."""
    entry = F.struct(
        "at", F.coalesce("class", F.lit(vocabulary.other)).cast("short").alias("class"),
        F.coalesce("share", F.lit(float(np.log(0.5 / vocabulary.sums[vocabulary.other]))).cast("float")).alias("share"),
    )
    entries = (
        chunks.select("chunk", F.posexplode("words").alias("at", "word")).join(vocabulary.words, "word", "left")
        .groupBy("chunk").agg(F.collect_list(entry).alias("e"))
        .select("chunk", F.col("e.at").alias("at"), F.col("e.class").alias("classes"), F.col("e.share").alias("shares"))
    )
    tokens = F.transform("words", lambda w: F.pmod(w, F.lit(TOKENS)).cast("short"))
    return materialize(chunks.select("chunk", "keys", "sizes", "places", tokens.alias("tokens")).join(entries, "chunk", "left"), "classed-chunks", CHUNKS_PER_FILE)


def chunk_arrays(batch: pa.RecordBatch, *names: str) -> Iterator[list[np.ndarray]]:
    """These columns of each chunk; null is empty."""
    for i in range(len(batch)):
        lists = [batch.column(name)[i].values for name in names]
        yield [np.zeros(0, np.int64) if x is None else x.to_numpy(zero_copy_only=False) for x in lists]


def summed_rows(values: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct tokens, and for each the sum of its rows of ``values``."""
    distinct = np.flatnonzero(np.bincount(tokens, minlength=TOKENS + 1))
    place = np.zeros(TOKENS + 1, np.int64)
    place[distinct] = np.arange(len(distinct)) * WIDTH
    cells = place.take(tokens)[:, None] + np.arange(WIDTH)
    return distinct, np.bincount(cells.ravel(), values.ravel(), len(distinct) * WIDTH).reshape(-1, WIDTH).astype(np.float32)


@dataclass
class MaskedModel:
    """Weights of the network."""

    near: np.ndarray
    place: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    @classmethod
    def start(cls, sums: np.ndarray) -> MaskedModel:
        """An untrained model that predicts the classes' overall frequencies."""
        random = np.random.default_rng(0)
        return cls(
            np.concatenate([random.normal(0, 0.3, (TOKENS, WIDTH)), np.zeros((1, WIDTH))]).astype(np.float32),
            np.ones((len(OFFSETS), WIDTH), np.float32), random.normal(0, 0.1, (WIDTH, CLASSES)).astype(np.float32),
            np.log(sums / sums.sum()).astype(np.float32),
        )

    def weights(self) -> list[np.ndarray]:
        return [self.near, self.place, self.out, self.bias]

    def flat(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights()])

    def with_flat(self, values: np.ndarray) -> MaskedModel:
        """The model with other weights, given as ``flat`` lists them."""
        parts = np.split(np.asarray(values, np.float32), np.cumsum([w.size for w in self.weights()])[:-1])
        return MaskedModel(*(p.reshape(w.shape).copy() for p, w in zip(parts, self.weights(), strict=True)))

    def predict(self, around: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Inputs, hidden layer and class probabilities for words with these neighbours."""
        inputs = self.near.take(around, axis=0)
        hidden = np.tanh(np.einsum("bjw,jw->bw", inputs, self.place))
        chances = self.out.T @ hidden.T  # a column per word: sums over classes then run along memory
        chances += self.bias[:, None]
        chances -= chances.max(axis=0)
        np.exp(chances, out=chances)
        chances /= chances.sum(axis=0)
        return inputs, hidden, chances.T

    def train(self, classes: np.ndarray, around: np.ndarray, rate: float, past: list[np.ndarray]) -> None:
        """One step of AdaGrad on a batch of masked words; ``past`` sums squared gradients."""
        inputs, hidden, error = self.predict(around)
        error[np.arange(len(classes)), classes] -= 1
        back = (error @ self.out.T) * (1 - hidden**2)
        rows, near = summed_rows((back[:, None, :] * self.place).reshape(-1, WIDTH), around.ravel())
        gradients = [near, np.einsum("bw,bjw->jw", back, inputs), hidden.T @ error, error.sum(axis=0)]
        for i, (weight, gradient) in enumerate(zip(self.weights(), gradients, strict=True)):
            at = slice(None) if i else rows
            squares = past[i][at] + gradient**2
            past[i][at] = squares
            weight[at] -= rate * gradient / np.sqrt(squares + 1e-8)
        self.near[-1] = 0  # beyond the ends of a document

    def score(self, classes: np.ndarray, around: np.ndarray) -> np.ndarray:
        """Log-probability of the class of each word, given the word's neighbours."""
        return np.log(np.maximum(self.predict(around)[2][np.arange(len(classes)), classes], 1e-30))


def in_context(values: np.ndarray, sizes: np.ndarray, blank: int = TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """The words of documents of these sizes in a line, blanks between documents, and where each word is."""
    line = np.full(len(values) + WINDOW * (len(sizes) + 1), blank, np.int32)
    at = np.arange(len(values)) + WINDOW * (1 + np.repeat(np.arange(len(sizes)), sizes))
    line[at] = values
    return line, at


def classed_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Of each chunk: the line of tokens, where its words are, their classes and shares, and the documents' sizes."""
    for batch in batches:
        for tokens, places, sizes, at, classes, shares in chunk_arrays(batch, "tokens", "places", "sizes", "at", "classes", "shares"):
            order, places = np.argsort(at), unsqueezed(places, sizes.sum())
            yield *in_context(tokens[places], sizes), classes[order][places], shares[order][places], sizes


def masked_together(words: int, turn: int) -> Iterator[np.ndarray]:
    """The batches of a round in random order; every word is masked once."""
    mixed = np.random.default_rng([turn, words]).permutation(words)
    for start in range(0, words, TRAINED_TOGETHER):
        yield mixed[start : start + TRAINED_TOGETHER]


def fit_masked_model(classed: DataFrame, vocabulary: Vocabulary, rounds: int = 1, rate: float = 0.1) -> MaskedModel:
    """Train on all documents, packed ``with_classes``; only weights reach the driver."""
    model = MaskedModel.start(vocabulary.sums)
    for turn in range(rounds):

        def train(batches: Iterator[pa.RecordBatch], model: MaskedModel = model, turn: int = turn) -> Iterator[pa.RecordBatch]:
            own, seen = model.with_flat(model.flat()), 0
            past = [np.zeros_like(w) for w in own.weights()]
            for line, places, classes, *_ in classed_words(batches):
                for masked in masked_together(len(places), turn):
                    own.train(classes[masked], line[places[masked][:, None] + OFFSETS], rate, past)
                seen += len(places)
            if seen:
                yield pa.RecordBatch.from_pydict({"seen": [float(seen)], "weights": [own.flat()]}, pa.schema([("seen", pa.float64()), ("weights", pa.list_(pa.float32()))]))

        trained = materialize(classed.drop("chunk", "keys").mapInArrow(train, "seen double, weights array<float>"), "weights")
        mean = (F.sum(F.col("value") * F.col("seen")) / F.sum("seen")).cast("float").alias("value")
        averaged = trained.select("seen", F.posexplode("weights").alias("at", "value")).groupBy("at").agg(mean).toPandas()
        if len(averaged):
            model = model.with_flat(averaged.sort_values("at")["value"].to_numpy())
    return model


def score_documents(classed: DataFrame, model: MaskedModel, key: str = "doc_id") -> DataFrame:
    """Rows (``key``, words, log_likelihood) of all documents, packed ``with_classes``.

    The likelihood is summed over all words of a text. A text without words has 0 of both.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, (line, places, classes, shares, sizes) in zip(batch.column("keys"), classed_words([batch]), strict=True):
                logs = [np.zeros(1)]
                for start in range(0, len(places), BATCH):
                    some = slice(start, start + BATCH)
                    logs.append(model.score(classes[some], line[places[some][:, None] + OFFSETS]) + shares[some].astype(float))
                sums = np.cumsum(np.concatenate(logs))[np.cumsum([0, *sizes])]
                yield pa.RecordBatch.from_arrays([keys.values, pa.array(sizes, pa.int64()), pa.array(np.diff(sums))], [key, "words", "log_likelihood"])

    kind = classed.schema["keys"].dataType.elementType.simpleString()
    return classed.drop("chunk").mapInArrow(scored, f"`{key}` {kind}, words long, log_likelihood double")
