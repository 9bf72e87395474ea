"""Language identification by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a published vocabulary. A word's
probability is the sum over all ways to cut it into pieces, which a forward pass
computes; a text's is the product over its words. The probabilities are fitted by
expectation maximisation over the same sums.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystream.llm.batches import text_chunks

UNKNOWN = "und"
WORD = regex.compile(r"[\p{L}\p{M}]{1,24}")
LETTER = regex.compile(r"\p{L}")
#: Probability share of letters that the vocabulary or the fitted texts lack.
UNSEEN = 1e-6
#: Words that one pass works on.
BLOCK = 10_000
#: Stretches of text kept per task before the table of known ones starts anew.
KNOWN_PARTS = 150_000
#: Of the polynomial hash that finds pieces inside words.
MULTIPLIER = 0x9E3779B97F4A7C15


def word_pieces(lines: list[str]) -> list[str]:
    """The distinct lower-case letter strings among a vocabulary's tokens."""
    return sorted({p for t in lines if WORD.fullmatch(p := t.lower())})


def words_of(text: str) -> list[str]:
    """Lower-case runs of letters; runs over 24 letters are cut into several."""
    return WORD.findall(text.lower())


class Segmenter:
    """Finds the pieces inside words and sums over segmentations, many words at once."""

    def __init__(self, pieces: list[str]):
        keys, self.longest = [], max(map(len, pieces), default=1)
        for piece in pieces:
            key = 0
            for letter in piece:
                key = (key * MULTIPLIER + ord(letter) + 1) % 2**64
            keys.append(key)
        self.keys = np.array(keys, np.uint64)
        self.order = np.argsort(self.keys)
        self.keys = self.keys[self.order]
        self.hints = np.zeros(1 << 20, bool)  # by the first 20 bits: few other strings pass
        self.hints[self.keys >> np.uint64(44)] = True

    def cut(self, words: list[str]) -> dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]:
        """By (end, length): the words that hold a piece there, and the piece's number.

        ``words`` come shortest first. Numbers start at 1; -1 is a letter that is no piece.
        """
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        letters = np.zeros((sizes[-1], len(words)), np.uint64)
        row = np.repeat(np.arange(len(words)), sizes)
        at = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        letters[at, row] = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32) + np.uint64(1)
        begins = np.searchsorted(sizes, np.arange(sizes[-1] + 1))  # first word of at least that length
        found = {}
        for end in range(1, sizes[-1] + 1):
            first = begins[end]
            keys = np.zeros(len(words) - first, np.uint64)
            power = 1
            for size in range(1, min(end, self.longest) + 1):
                keys = keys + letters[end - size, first:] * np.uint64(power)
                power = power * MULTIPLIER % 2**64
                maybe = np.flatnonzero(self.hints[keys >> np.uint64(44)])
                place = np.minimum(np.searchsorted(self.keys, keys[maybe]), len(self.keys) - 1)
                hit = self.keys[place] == keys[maybe]
                rows, numbers = maybe[hit], self.order[place[hit]] + 1
                if size == 1:
                    every = np.full(len(keys), -1)
                    every[rows] = numbers
                    rows, numbers = np.arange(len(keys)), every
                found[end, size] = rows + first, numbers
        return found

    def forward(self, found: dict, words: int, chances: np.ndarray) -> np.ndarray:
        """Summed probabilities by [position, word, language] of all cuts up to there.

        ``chances`` has a row per piece number, the last one for letters that are no piece.
        """
        sums = np.zeros((max(end for end, _ in found) + 1, words, chances.shape[1]))
        sums[0] = 1
        for (end, size), (rows, numbers) in found.items():
            sums[end, rows] += sums[end - size, rows] * chances[numbers]
        return sums


def fit_pieces(counts: Counter[str], pieces: list[str], rounds: int) -> np.ndarray:
    """Piece probabilities of one language from its word counts (last: unseen letters)."""
    chances = np.full(len(pieces) + 2, 1 / (len(pieces) + 1))
    chances[0] = 0
    if not counts:
        return chances
    segmenter, words = Segmenter(pieces), sorted(counts, key=len)
    blocks = [words[i : i + BLOCK] for i in range(0, len(words), BLOCK)]
    cuts = [(segmenter.cut(b), np.array([counts[w] for w in b], float), np.array([*map(len, b)])) for b in blocks]
    for _ in range(rounds):
        expected = np.zeros(len(chances))
        for found, times, lengths in cuts:
            sums = segmenter.forward(found, len(lengths), chances[:, None])[:, :, 0]
            rest = np.zeros_like(sums)
            rest[lengths, np.arange(len(lengths))] = times / sums[lengths, np.arange(len(lengths))]
            for (end, size), (rows, numbers) in reversed(found.items()):
                share = chances[numbers] * rest[end, rows]
                expected += np.bincount(numbers % len(expected), sums[end - size, rows] * share, len(expected))
                rest[end - size, rows] += share
        chances = expected / expected.sum()
        chances = (1 - UNSEEN * len(chances)) * chances + UNSEEN
        chances[0] = 0
    return chances


@dataclass
class LanguageModel:
    """Piece probabilities of every learned language."""

    pieces: list[str]
    languages: list[str]
    chances: np.ndarray


def fit_languages(
    docs: DataFrame, pieces: list[str], text: str = "text", lang: str = "lang", key: str = "doc_id",
    texts_per_language: int = 400, rounds: int = 3,
) -> LanguageModel:
    """Learn piece probabilities from labelled rows.

    Rows without text or language are left out. The fit uses at most
    ``texts_per_language`` whole texts of each language, those with the smallest hash
    of ``key``; each language is fitted in a task of its own.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("key"), "key")
    sample = (
        docs.select(F.col(key).alias("key"), F.col(lang).alias("lang"), F.col(text).alias("text"))
        .where("lang IS NOT NULL AND text IS NOT NULL")
        .select("key", "lang")
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= texts_per_language)
    )
    rows = docs.select(F.col(key).alias("key"), F.col(lang).alias("lang"), F.col(text).alias("text")).join(
        F.broadcast(sample.select("key", "lang").distinct()), ["key", "lang"]
    )

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        counts = Counter(chain.from_iterable(map(words_of, group["text"].dropna())))
        return pd.DataFrame({"lang": group["lang"].iloc[:1], "chances": [fit_pieces(counts, pieces, rounds)]})

    fitted = sorted(rows.groupBy("lang").applyInPandas(fit, "lang string, chances array<double>").collect())
    return LanguageModel(pieces, [r.lang for r in fitted], np.array([r.chances for r in fitted]).T)


def identify(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang`` and ``score``, the language's share of the summed probability.

    Whole texts are read. A text that is null or has no letter is ``und`` with score 0,
    as is every text when no language was learned. Ties go to the smaller name.
    """
    if not model.languages:
        return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))

    @F.arrow_udf("struct<lang string, score double>")
    def identified(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = WordScores(model)
        for texts in chain.from_iterable(map(text_chunks, batches)):
            scores = scorer.texts(texts)
            best = scores.argmax(axis=1)
            share = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
            known = np.array([bool(LETTER.search(t)) for t in texts], bool)
            names = np.where(known, np.array(model.languages, object)[best], UNKNOWN)
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(np.where(known, share, 0.0), pa.float64())], ["lang", "score"]
            )

    # otherwise Spark repeats the call wherever a filter or another column reads its result
    return identified.asNondeterministic()(text)


class WordScores:
    """Log-probabilities by language of the stretches between blanks, each computed once."""

    def __init__(self, model: LanguageModel):
        self.segmenter, self.chances = Segmenter(model.pieces), model.chances
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.logs = np.zeros((0, self.chances.shape[1]))

    def learn(self, parts: list[str]) -> None:
        """Score stretches of text that were not met before."""
        words = [*map(words_of, parts)]
        distinct = sorted({w for x in words for w in x}, key=len)
        number = dict(zip(distinct, range(len(distinct)), strict=True))
        logs = [np.zeros((0, self.chances.shape[1]))]
        for block in (distinct[i : i + BLOCK] for i in range(0, len(distinct), BLOCK)):
            sums = self.segmenter.forward(self.segmenter.cut(block), len(block), self.chances)
            logs.append(np.log(sums[np.fromiter(map(len, block), np.int64, len(block)), np.arange(len(block))]))
        self.known.update(zip(parts, range(len(self.known), len(self.known) + len(parts)), strict=True))
        order = np.array([number[w] for x in words for w in x], np.int64)
        self.logs = np.concatenate([self.logs, sum_runs(np.concatenate(logs)[order], [*map(len, words)])])

    def texts(self, texts: list[str]) -> np.ndarray:
        """Summed log-probability of each text by language."""
        if len(self.known) > KNOWN_PARTS:
            self.forget()
        parts = [t.lower().split() for t in texts]
        flat = [*chain.from_iterable(parts)]
        if new := [*set(flat).difference(self.known)]:
            self.learn(new)
        number = np.fromiter(map(self.known.__getitem__, flat), np.int64, len(flat))
        return sum_runs(self.logs[number], [*map(len, parts)])


def sum_runs(rows: np.ndarray, sizes: list[int]) -> np.ndarray:
    """Sums of consecutive runs of rows, of the given sizes."""
    sums = np.concatenate([np.zeros((1, rows.shape[1])), np.cumsum(rows, axis=0)])
    return np.diff(sums[np.cumsum([0, *sizes])], axis=0)
