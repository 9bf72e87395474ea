"""Token ids of a corpus in compact binary files, in the order of the document ids.

One canonical Huffman code, built from the counts of all ids and limited in length, is
used in every file. A file holds the ids of some consecutive documents and can be read
alone. Its bytes, all integers little-endian:

    4   "HIDS"
    72  nine 64-bit integers: position of the file's first id in the corpus, documents,
        ids, and the sizes in bytes of the six parts that follow
        code lengths    one byte per id of the vocabulary, 0 if unused; deflated
        document ids    64-bit integers
        named           one byte per document, 0 if its id is null
        lengths         ids per document, 64-bit integers
        checkpoints     bit offset of every block of BLOCK ids, 64-bit integers
        bits            the codes, highest bit first, and padding

Spark's text writer stores each file and ends it with a line feed, which readers ignore.
So files reach any file system that Spark can write to, and a repeated task leaves none twice.
"""

from __future__ import annotations

import json
import struct
import unicodedata
import zlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import filterfalse, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallystream.llm.batches import text_chunks
from tallystream.llm.bpe import byte_letters, gather
from tallystream.session import materialize

MAGIC = b"HIDS"
HEADER = struct.Struct("<9q")
#: Longest code in bits; the decoding table has two to this power entries.
LONGEST = 20
#: Ids between two checkpoints. All blocks of a file are decoded side by side.
BLOCK = 256
#: Ids after which a file ends, at the next end of a document.
FILE_IDS = 1 << 20
#: Words whose ids a Python process keeps.
KNOWN_WORDS = 600_000
#: Characters of text encoded at once; the more, the fewer distinct stretches in all.
ENCODED_CHARS = 3_000_000
#: A pattern by which a run of letters is a word, and so is a run of other signs after it.
LETTER_RUNS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


class TextEncoder:
    """Encodes texts with the model of a ``tokenizers`` file that splits words at blanks.

    Each distinct stretch between blanks is split into words once per call, and the
    library's model is asked once for each distinct word, whose ids are kept.
    """

    def __init__(self, tokenizer_json: str):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = tokenizer.model
        self.specials = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        self.find_special = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")") if self.specials else None
        # capitals stand for special tokens, as lower-cased text has none
        self.marks = {token: "A" * n for n, token in enumerate(self.specials, 1)}
        pattern = split_pattern(tokenizer_json)
        self.find_words = regex.compile(pattern).findall
        self.is_word = str.isalpha if pattern == LETTER_RUNS else {*self.marks.values()}.__contains__
        self.letters = dict(enumerate(byte_letters()))
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = defaultdict()
        self.known.default_factory = self.known.__len__  # a new word gets the next number
        self.known.update({mark: i for i, mark in enumerate(self.marks.values())})
        self.ids = np.array([*self.specials.values()], np.int32)
        self.sizes = np.ones(len(self.specials), np.int64)

    def normal(self, text: str) -> str:
        """A text as the model's words have it, with a mark between blanks for each special token."""
        if self.find_special and (parts := self.find_special.split(text))[1:]:
            return " ".join(self.marks[part] if i % 2 else self.normal(part) for i, part in enumerate(parts))
        # letter by letter, so a sigma at a word's end becomes a plain one
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower().replace("\n", " ")

    def words(self, stretch: str) -> Sequence[str]:
        """The words of a stretch without blanks; most are one word and a sign that ends a clause."""
        word = stretch.rstrip(".,;:!?")
        return (word, stretch[len(word) :]) if self.is_word(word) and word != stretch else self.find_words(stretch)

    def learn(self, words: list[str]) -> None:
        """Ask the model for the ids of words that were not met before."""
        ids: list[int] = []
        sizes = []
        for word in words:
            tokens = self.model.tokenize(word.encode().decode("latin-1").translate(self.letters))
            ids += [t.id for t in tokens]
            sizes.append(len(tokens))
        self.ids = np.concatenate([self.ids, np.array(ids, np.int32)])
        self.sizes = np.concatenate([self.sizes, np.array(sizes, np.int64)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and the number of ids of each."""
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        split = pc.split_pattern(pa.array(map(self.normal, texts), pa.large_string()), " ")
        stretches = split.values.dictionary_encode()
        distinct = stretches.dictionary.to_numpy(zero_copy_only=False).tolist()
        # stretches of one word come first, then the words of the others
        single = np.fromiter(map(self.is_word, distinct), bool, len(distinct))
        words = [*filter(self.is_word, distinct)]
        counts = [1] * len(words)
        for stretch in filterfalse(self.is_word, distinct):
            found = self.words(stretch)
            words += found
            counts.append(len(found))
        number = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        if new := [*islice(reversed(self.known), len(self.known) - len(self.sizes))]:
            self.learn(new[::-1])
        sizes = sums(self.sizes[number], np.cumsum(counts, dtype=np.int64))
        place = np.where(single, np.cumsum(single), single.sum() + np.cumsum(~single)) - 1
        order = place[stretches.indices.to_numpy()]
        return gather(gather(self.ids, self.sizes, number), sizes, order), sums(sizes[order], split.offsets.to_numpy()[1:])


def sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of the stretches of ``values`` that stop before each of ``ends``."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[ends], prepend=0)


@cache
def task_encoder(tokenizer_json: str) -> TextEncoder:
    """One encoder per Python process, so that later tasks know the words of earlier ones."""
    return TextEncoder(tokenizer_json)


def split_pattern(tokenizer_json: str) -> str:
    """The pattern of the words in a tokenizer file whose splitter drops what lies between."""
    steps = json.loads(tokenizer_json)["pre_tokenizer"]["pretokenizers"]
    return next(s for s in steps if s["type"] == "Split")["pattern"]["Regex"]


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Bits of each id's code, 0 for ids that never occur: the shortest total with no code over ``longest``.

    Package-merge: per level, the ids are merged with pairs of the level before; how
    often an id is among the cheapest items of all levels is the length of its code.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} ids need codes of more than {longest} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    single, packages, levels = counts[used].astype(np.float64), np.array([]), []
    for _ in range(longest):
        items = np.concatenate([single, packages])
        order = np.argsort(items, kind="stable")
        levels.append(order < len(single))
        packages = items[order[: len(items) // 2 * 2]].reshape(-1, 2).sum(axis=1)
    take = 2 * len(used) - 2
    for is_single in reversed(levels):
        singles = int(is_single[:take].sum())
        lengths[used[:singles]] += 1
        take = 2 * (take - singles)
    return lengths


def canonical_order(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Used ids by length of code, then id, and how many table entries begin with each one's code."""
    ids = np.flatnonzero(lengths)
    ids = ids[np.argsort(lengths[ids], kind="stable")]
    return ids, 1 << (LONGEST - lengths[ids].astype(np.int64))


def pack_codes(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Checkpoints and bits of a sequence of ids."""
    order, entries = canonical_order(lengths)
    codes = np.zeros(len(lengths), np.uint64)
    codes[order] = (np.cumsum(entries) - entries) << (64 - LONGEST)  # at the top of 64 bits
    sizes = lengths[ids].astype(np.int64)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    value = codes[ids] >> (starts % 32).astype(np.uint64)
    words = starts // 32
    length = int(ends[-1]) // 32 + 2 if len(ids) else 2
    # codes share no bits, so sums of at most 2^32 put them together exactly
    packed = np.bincount(words, (value >> np.uint64(32)).astype(np.float64), length)
    packed += np.bincount(words + 1, (value & np.uint64(0xFFFFFFFF)).astype(np.float64), length)
    return starts[::BLOCK], packed.astype(">u4").tobytes()


def unpack_codes(bits: bytes, checkpoints: np.ndarray, count: int, lengths: np.ndarray) -> np.ndarray:
    """The ids of a sequence; step by step, the next one of every block is looked up."""
    order, entries = canonical_order(lengths)
    table = np.zeros(1 << LONGEST, np.int64)
    table[: entries.sum()] = np.repeat(order << 5 | lengths[order], entries)
    windows = np.ndarray(len(bits) - 3, ">u4", bits, strides=(1,))
    out = np.zeros((BLOCK, len(checkpoints)), np.int32)
    at = checkpoints.astype(np.int64)
    for step in range(min(BLOCK, count)):
        if step == count - (len(checkpoints) - 1) * BLOCK:
            at = at[:-1]  # the last block ends here
        window = windows[at >> 3].astype(np.int64) >> (32 - LONGEST - (at & 7))
        found = table[window & ((1 << LONGEST) - 1)]
        out[step, : len(at)] = found >> 5
        at = at + (found & 31)
    return out.T.ravel()[:count]


def to_file(start: int, doc_ids: np.ndarray, named: np.ndarray, sizes: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> bytes:
    """Content of one file."""
    checkpoints, bits = pack_codes(ids, lengths)
    parts = [zlib.compress(lengths.tobytes()), doc_ids.tobytes(), named.astype(np.uint8).tobytes(), sizes.tobytes(), checkpoints.tobytes(), bits]
    return MAGIC + HEADER.pack(start, len(doc_ids), len(ids), *map(len, parts)) + b"".join(parts)


def from_file(content: bytes) -> tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, document ids, whether each is named, lengths and ids of one file."""
    if content[:4] != MAGIC:
        raise ValueError("not a token file")
    start, _, count, *sizes = HEADER.unpack_from(content, 4)
    ends = np.cumsum([4 + HEADER.size, *sizes]).tolist()
    lengths, doc_ids, named, per_doc, checkpoints, bits = (content[a:b] for a, b in zip(ends, ends[1:], strict=False))
    ids = unpack_codes(bits, np.frombuffer(checkpoints, np.int64), count, np.frombuffer(zlib.decompress(lengths), np.uint8))
    return start, np.frombuffer(doc_ids, np.int64), np.frombuffer(named, np.uint8).astype(bool), np.frombuffer(per_doc, np.int64), ids


STRETCH = "part int, before long, doc_ids binary, named binary, sizes binary, ids binary"


def id_type(tokenizer_json: str, end: int) -> str:
    """The smallest type that holds all ids."""
    return "<u2" if max(Tokenizer.from_str(tokenizer_json).get_vocab_size(), end + 1) <= 1 << 16 else "<u4"


def encode_in_order(docs: DataFrame, tokenizer_json: str, end: int) -> DataFrame:
    """Stretches of about FILE_IDS token ids, in ascending order of (part, before).

    ``before`` counts the ids of the same part that come earlier. Documents are sorted
    by doc_id, then by a hash of the text; null ids come first.
    """
    kind = id_type(tokenizer_json, end)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = task_encoder(tokenizer_json), TaskContext.get().partitionId()
        before, waiting, held = 0, [], 0

        def stretch() -> pa.RecordBatch:
            doc_ids, named, sizes, ids = map(np.concatenate, zip(*waiting, strict=True))
            row = [part, before, doc_ids.tobytes(), named.tobytes(), sizes.tobytes(), ids.tobytes()]
            types = [pa.int32(), pa.int64(), *[pa.binary()] * 4]
            return pa.record_batch([pa.array([v], t) for v, t in zip(row, types, strict=True)], [c.split()[0] for c in STRETCH.split(", ")])

        for batch in batches:
            doc_ids, named = batch["doc_id"].fill_null(0).to_numpy(zero_copy_only=False), batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
            done = 0
            for texts in text_chunks(batch["text"], ENCODED_CHARS):
                ids, sizes = encoder.encode(texts)
                ids, sizes = np.insert(ids, np.cumsum(sizes), end), sizes + 1
                waiting.append((doc_ids[done : done + len(texts)], named[done : done + len(texts)], sizes, ids.astype(kind)))
                done, held = done + len(texts), held + len(ids)
                if held >= FILE_IDS:
                    yield stretch()
                    before, waiting, held = before + held, [], 0
        if waiting:
            yield stretch()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").orderBy("doc_id", F.xxhash64("text"))
    return ordered.mapInArrow(encode, STRETCH)


def count_ids(stretches: DataFrame, kind: str) -> np.ndarray:
    """How often each id occurs in all stretches; as long as the vocabulary at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                found = np.bincount(np.frombuffer(ids.as_buffer(), kind), minlength=len(total))
                found[: len(total)] += total
                total = found
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["id", "n"])

    rows = stretches.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(rows["id"].max() + 1 if len(rows) else 0, np.int64)
    counts[rows["id"]] = rows["n"]
    return counts


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end: int) -> None:
    """Encode the ``text`` of all documents and write the ids to new files under ``path``.

    ``end`` is added after every document. A null text is empty, and its document has
    that one id. Documents are ordered by doc_id, those without one first, and rows that
    share an id by their text; repeated rows all stay. Other columns play no part. The
    ids are written once to the shared folder before the code is built from their counts.
    """
    stretches = materialize(encode_in_order(docs, tokenizer_json, end), "token-ids")
    kind = id_type(tokenizer_json, end)
    lengths = code_lengths(count_ids(stretches, kind))
    # one number per task of the sort: the ids before its first
    totals = stretches.groupBy("part").agg((F.sum(F.octet_length("ids")) / np.dtype(kind).itemsize).cast("long").alias("n")).orderBy("part").toPandas()
    starts = dict(zip(totals["part"], (totals["n"].cumsum() - totals["n"]).tolist(), strict=True))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                part, before, *arrays = (column[i] for column in batch.columns)
                doc_ids, named, sizes, ids = (np.frombuffer(a.as_buffer(), t) for a, t in zip(arrays, (np.int64, bool, np.int64, kind), strict=True))
                content = to_file(starts[part.as_py()] + before.as_py(), doc_ids, named, sizes, ids, lengths)
                yield pa.record_batch([pa.array([content], pa.binary())], ["file"])

    files = stretches.mapInArrow(pack, "file binary")
    files.select(F.col("file").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of all files under ``path``: doc_id, start, n_tokens and ids.

    ``start`` counts the ids of all documents before this one; ``ids`` holds the ids as
    little-endian 32-bit integers.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                start, doc_ids, named, sizes, ids = from_file(content.as_py())
                ends = np.cumsum(sizes)
                offsets = np.concatenate([[0], ends * 4]).astype(np.int32)
                values = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<i4"))])
                yield pa.record_batch(
                    [pa.array(doc_ids, mask=~named), pa.array(start + ends - sizes), pa.array(sizes), values],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    files = spark.read.format("binaryFile").load(path).where("length > 0").select("content")
    return files.mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary")
