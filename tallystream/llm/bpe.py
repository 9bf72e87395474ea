"""Byte-pair encoding with a published vocabulary, and its decoding.

The distinct words of a stretch of texts are laid out in one symbol array, and an
index maps each mergeable pair to all its positions there. Merge ranks are applied
in ascending order to all positions at once, and only the lists of the pairs beside
a merge are updated. So a rank is looked up once for all words that hold its pair,
and a word is encoded once however often it occurs.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallystream.llm.batches import release_memory, text_chunks

#: Stands between two words in the symbol array; no pair with it can merge.
GAP = 0xFFFF
#: Stretches of text kept per task before the table of known ones starts anew.
KNOWN_PARTS = 150_000


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(rest)) for b in range(256)]


@dataclass
class Vocabulary:
    """Tokens, merges and split pattern of a word-end BPE file (``tokenizers`` JSON)."""

    tokens: list[str]
    keys: np.ndarray
    ranks: np.ndarray
    made: list[int]
    pairs: list[tuple[int, int]]
    inner: list[int]
    final: list[int]
    pattern: str
    specials: dict[str, int] = field(default_factory=dict)

    @classmethod
    def read(cls, text: str) -> Vocabulary:
        """Parse the JSON text of a vocabulary with an end-of-word suffix."""
        spec = json.loads(text)
        model = spec["model"]
        ids, end = model["vocab"], model["end_of_word_suffix"]
        specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if len(ids) + len(specials) >= GAP:
            raise ValueError("vocabularies of 65,535 tokens or more are not supported")
        tokens = [""] * (max([*ids.values(), *specials.values()]) + 1)
        for token, i in [*ids.items(), *specials.items()]:
            tokens[i] = token
        pairs = [tuple(ids[x] for x in (m.split(" ") if isinstance(m, str) else m)) for m in model["merges"]]
        made = [ids[tokens[a] + tokens[b]] for a, b in pairs]
        keys, ranks = np.unique(np.array([a << 16 | b for a, b in pairs], np.int64), return_index=True)
        letters = byte_letters()
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        return cls(
            tokens, keys, ranks, made, pairs, [ids[c] for c in letters], [ids[c + end] for c in letters],
            split["pattern"]["Regex"], specials,
        )


def merge_words(vocabulary: Vocabulary, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all ``words`` one after another, and the number of tokens of each."""
    if not words:
        return np.array([], np.int32), np.array([], np.int64)
    encoded = [w.encode() for w in words]
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
    ends = np.cumsum(sizes + 1) - 1
    flat = np.frombuffer(b"\0".join([*encoded, b""]), np.uint8)
    symbols = np.array(vocabulary.inner, np.int64)[flat]
    symbols[ends - 1] = np.array(vocabulary.final, np.int64)[flat[ends - 1]]
    symbols[ends] = GAP

    # the index: for each active rank, the positions of its pair
    where: dict[int, list[np.ndarray]] = {}
    active: list[int] = []

    def list_pairs(places: np.ndarray, pairs: np.ndarray) -> None:
        at = np.minimum(np.searchsorted(vocabulary.keys, pairs), len(vocabulary.keys) - 1)
        known = np.flatnonzero(vocabulary.keys[at] == pairs)
        ranks = vocabulary.ranks[at[known]]
        order = np.argsort(ranks, kind="stable")
        ranks, places = ranks[order], places[known[order]]
        changes = np.empty(len(ranks), bool)
        changes[:1], changes[1:] = True, ranks[1:] != ranks[:-1]
        starts = np.flatnonzero(changes)
        for rank, start, end in zip(ranks[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(ranks)], strict=False):
            if rank not in where:
                where[rank] = []
                heapq.heappush(active, rank)
            where[rank].append(places[start:end])

    following = np.arange(1, len(symbols) + 1)
    before = np.arange(-1, len(symbols) - 1)
    list_pairs(np.arange(len(symbols) - 1), symbols[:-1] << 16 | symbols[1:])
    while active:
        rank = heapq.heappop(active)
        (left, right), new = vocabulary.pairs[rank], vocabulary.made[rank]
        listed = where.pop(rank)
        places = listed[0] if len(listed) == 1 else np.concatenate(listed)
        places.sort()  # two merges side by side list the pair between them twice
        places = places[np.concatenate([[True], places[1:] != places[:-1]])]
        nexts = following[places]
        still = (symbols[places] == left) & (symbols[nexts] == right)  # else an earlier merge took a part
        places, nexts = places[still], nexts[still]
        if left == right and len(places):  # in a run of one symbol, every other pair merges
            number = np.arange(len(places))
            begins = np.concatenate([[True], nexts[:-1] != places[1:]])
            merged = (number - np.maximum.accumulate(np.where(begins, number, 0))) % 2 == 0
            places, nexts = places[merged], nexts[merged]
        symbols[places], symbols[nexts] = new, -1
        after = following[nexts]
        following[places], before[after] = after, places
        first = before[places]
        list_pairs(np.concatenate([first, places]), np.concatenate([symbols[first] << 16 | new, new << 16 | symbols[after]]))
    done = symbols[symbols >= 0]
    gaps = np.flatnonzero(done == GAP)
    return done[done != GAP].astype(np.int32), np.diff(gaps, prepend=-1) - 1


class Encoder:
    """Encodes texts, keeping the tokens of the words met so far."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.find = regex.compile(vocabulary.pattern).findall
        self.special = regex.compile("(" + "|".join(map(regex.escape, vocabulary.specials)) + ")") if vocabulary.specials else None
        self.forget()

    def forget(self) -> None:
        specials = self.vocabulary.specials
        self.known = {" " + token: i for i, token in enumerate(specials)}  # no other part holds a blank
        self.ids = np.array([*specials.values()], np.int32)
        self.sizes = np.ones(len(specials), np.int64)

    def parts(self, text: str) -> list[str]:
        """Special tokens of a text, and the stretches between blanks of what lies between."""
        if self.special and (parts := self.special.split(text))[1:]:
            return [w for i, part in enumerate(parts) for w in ([" " + part] if i % 2 else self.parts(part))]
        # characters are lower-cased one by one, so a sigma at a word's end stays a plain one
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return text.replace("\n", " ").split(" ")

    def learn(self, parts: list[str]) -> None:
        """Encode stretches of text that were not met before."""
        words = [self.find(p) for p in parts]
        distinct = [*{w for x in words for w in x}]
        ids, sizes = merge_words(self.vocabulary, distinct)
        number = dict(zip(distinct, range(len(distinct)), strict=True))
        order = np.array([number[w] for x in words for w in x], np.int64)
        counts = np.fromiter(map(len, words), np.int64, len(words))
        self.known.update(zip(parts, range(len(self.sizes), len(self.sizes) + len(parts)), strict=True))
        total = np.concatenate([[0], np.cumsum(sizes[order])])[np.cumsum(counts)]
        self.ids = np.concatenate([self.ids, gather(ids, sizes, order)])
        self.sizes = np.concatenate([self.sizes, np.diff(total, prepend=0)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts one after another, and the number of tokens of each."""
        if len(self.known) > KNOWN_PARTS:
            self.forget()
        split = [self.parts(t) for t in texts]
        flat = [*chain.from_iterable(split)]
        if new := [*set(flat).difference(self.known)]:
            self.learn(new)
        part = np.fromiter(map(self.known.__getitem__, flat), np.int64, len(flat))
        total = np.concatenate([[0], np.cumsum(self.sizes[part])])[np.cumsum([*map(len, split)])]
        return gather(self.ids, self.sizes, part), np.diff(total, prepend=0)


def gather(values: np.ndarray, sizes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The values of the given rows one after another; ``sizes`` has the length of every row."""
    starts, taken = (np.cumsum(sizes) - sizes)[rows], sizes[rows]
    ends = np.cumsum(taken)
    return values[np.repeat(starts - ends + taken, taken) + np.arange(ends[-1] if len(ends) else 0)]


def encode(text: Column, vocabulary_json: str) -> Column:
    """Token ids (array of int) of whole texts; a null or empty text has none.

    ``vocabulary_json`` is the content of the vocabulary file. No tokens are added at
    the ends; the strings of special tokens in a text become those tokens.
    """

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_memory()
        encoder = Encoder(Vocabulary.read(vocabulary_json))
        for batch in batches:
            for texts in text_chunks(batch):
                ids, sizes = encoder.encode(texts)
                yield pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(ids, pa.int32()))

    return encoded(text)


def decode(ids: Column, vocabulary_json: str) -> Column:
    """The tokens of ``ids`` joined by single spaces, special tokens included.

    The vocabulary's file names no decoder that would join word parts. Ids without a
    token are left out; null stays null. Spark itself looks the tokens up, so a task that
    also encodes needs no second Python process.
    """
    tokens = F.from_json(F.lit(json.dumps(Vocabulary.read(vocabulary_json).tokens)), "array<string>")
    return F.array_join(F.transform(ids, lambda i: F.get(tokens, i)), " ")
