"""Ranked search, hard negatives and token files, against plain versions.

All texts, vectors and ids here are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
import struct
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallystream.llm import jobs, negatives, ranking, token_files
from tallystream.session import scratch_path

TERM = re.compile(r"[0-9A-Za-z\u0080-\U0010ffff]+")
ODD_TEXTS = ["The cat, the CAT!", "", None, "Überweg überweg ÜBERWEG 12a", "\x00\t-", "cat " * 4000, "the cat", "the cat", "日本 語🙂 the", "Ab̀c İx"]


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked_by_hand(docs, items, k=10):
    bags = [(i, Counter(terms(t))) for i, t in docs if i is not None]
    bags = [(i, bag, bag.total()) for i, bag in bags if bag]
    total, held = sum(n for _, _, n in bags), Counter(t for _, bag, _ in bags for t in bag)
    found = []
    for item, text in items:
        scores = []
        for i, bag, n in bags:
            m = 25 + 75 * n * len(bags) // total
            score = sum(math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * held[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m)) for t in terms(text) if t in bag)
            if score:
                scores.append((-score, i))
        found += [(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k])]
    return sorted(found, key=str)


@pytest.mark.parametrize("piece_terms, queries", [(3_000_000, 1000), (300, 7)])
def test_ranking_equals_scoring_every_document(spark, monkeypatch, piece_terms, queries):
    monkeypatch.setattr(ranking, "PIECE_TERMS", piece_terms)
    monkeypatch.setattr(ranking, "QUERIES", queries)
    draw = random.Random(3)
    words = [f"w{int(draw.paretovariate(0.6))}" for _ in range(9000)]
    docs = [(i, " ".join(draw.choices(words, k=draw.choice([3, 20, 20, 150])))) for i in range(300)]
    docs += [(1000 + i, t) for i, t in enumerate(ODD_TEXTS)] + [(None, "the cat w1")] + [(2000 + i, docs[5][1]) for i in range(40)]
    items = [(i, " ".join(draw.choices(words, k=12))) for i in range(25)] + [(100, "the the cat"), (101, None), (102, ""), (103, "unheard-of"), (None, "Cat w7"), (104, docs[5][1])]
    docs_df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, query int").repartition(5)
    got = ranking.rank_documents(docs_df, spark.createDataFrame([(*x, "x") for x in items], "item_id long, text string, score string"))
    assert sorted((tuple(r)[1:] for r in got.collect()), key=str) == ranked_by_hand(docs, items)


def test_ranking_of_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranking.rank_documents(docs.where("false"), items).count() == ranking.rank_documents(docs, items.where("false")).count() == 0


def negatives_by_hand(rows, anchors, positives=5, k=3):
    whole = {i: [math.floor(256 * x) for x in v] for i, v, _ in rows}
    label, found = {i: lab for i, _, lab in rows}, []
    for a in (i for i in whole if i in anchors):
        ranked = sorted(((-sum(x * y for x, y in zip(whole[a], v)), i) for i, v in whole.items()))
        for p, positive in [x for x in ranked if label[x[1]] == label[a] and x[1] != a][:positives]:
            near = [x for x in ranked if label[x[1]] != label[a] and 50 * -p <= 100 * -x[0] <= 95 * -p][:k]
            found += [(a, positive, rank + 1, i, -p, -s) for rank, (s, i) in enumerate(near)]
    return sorted(found)


@pytest.mark.parametrize("block", [16_384, 60])
@pytest.mark.parametrize("scale", [1, 5000, 100_000])
def test_negatives_equal_a_comparison_of_all_pairs(spark, monkeypatch, block, scale):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", block)
    draw = np.random.default_rng(2)
    centres = draw.standard_normal((6, 8))
    rows = [(i, ((centres[draw.integers(6)] + 0.4 * draw.standard_normal(8)) * scale).round(2).tolist(), int(draw.integers(4))) for i in range(200)]
    rows += [(300 + i, rows[7][1], i % 4) for i in range(60)] + [(400, [0.0] * 8, 1), (401, rows[9][1], 99)]
    odd = [(500, None, 1), (501, [1.0, None] * 4, 1), (502, [float("nan")] * 8, 1), (503, [float("inf")] * 8, 1), (504, [1.0] * 8, None), (None, [1.0] * 8, 1), (505, [1e300] * 8, 1)]
    vectors = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, embedding array<double>, label int, anchor_id int").repartition(4)
    got = negatives.hard_negatives(vectors, F.col("vec_id") % 20 == 0)
    assert sorted(tuple(r) for r in got.collect()) == negatives_by_hand(rows, range(0, 600, 20))
    assert negatives.hard_negatives(vectors.where("false"), F.col("vec_id") % 20 == 0).count() == 0


def test_codes_are_the_shortest_within_the_limit():
    counts = np.array([0, 1, 1, 2, 4, 8, 16, 32, 64, 0, 128])
    assert token_files.code_lengths(counts).tolist() == [0, 8, 8, 7, 6, 5, 4, 3, 2, 0, 1]
    limited = token_files.code_lengths(counts, 4)
    assert limited.max() == 4 and sum(2.0 ** -limited[limited > 0].astype(float)) == 1
    # no other lengths of at most 4 bits that form a code take less
    import itertools

    used = sorted(counts[counts > 0], reverse=True)
    codes = (x for x in itertools.combinations_with_replacement(range(1, 5), len(used)) if sum(2.0**-b for b in x) <= 1)
    assert (limited * counts).sum() == min(sum(n * b for n, b in zip(used, x)) for x in codes)
    assert token_files.code_lengths(np.array([0, 7])).tolist() == [0, 1] and token_files.code_lengths(np.zeros(3, int)).tolist() == [0, 0, 0]


@pytest.mark.parametrize("count", [0, 1, 255, 256, 257, 5000])
def test_codes_are_read_back_exactly(count):
    ids = np.minimum(np.random.default_rng(count).zipf(1.3, count), 40_000)
    lengths = token_files.code_lengths(np.bincount(ids, minlength=50_000))
    checkpoints, bits = token_files.pack_codes(ids, lengths)
    assert len(checkpoints) == -(-count // token_files.BLOCK)
    assert (token_files.unpack_codes(bits, checkpoints, count, lengths) == ids).all()


@pytest.mark.parametrize("file_ids", [1 << 20, 500])
def test_token_files_hold_the_ids_of_the_library(spark, monkeypatch, file_ids):
    monkeypatch.setattr(token_files, "FILE_IDS", file_ids)
    vocabulary = jobs.bpe_vocabulary(os.environ["TOKENIZER_DIR"])
    library = Tokenizer.from_str(vocabulary)
    library.no_truncation()
    library.no_padding()
    draw = random.Random(1)
    texts = [*ODD_TEXTS, "ΑΣ ΟΔΟΣ, don't<|endoftext|>stop\n\nnow   x", " ̈a", "word " * 30_000]
    texts += [" ".join(draw.choice(["Lorem", "ipsum,", "dolor's", f"n{i}", "çédille"]) for _ in range(50)) for i in range(60)]
    rows = [(7 * i % 101, t) for i, t in enumerate(texts)] + [(None, "no id"), (None, None), (5000, "same"), (5000, "same")]
    path = scratch_path(spark, "files")
    token_files.write_token_files(spark.createDataFrame([(*r, 0, 0) for r in rows], "doc_id long, text string, start int, ids int").repartition(6), path, vocabulary, 2)
    got = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
    ids = lambda t: (*library.encode(t or "", add_special_tokens=False).ids, 2)
    assert Counter((r.doc_id, struct.unpack(f"<{r.n_tokens}i", r.ids)) for r in got) == Counter((i, ids(t)) for i, t in rows)


def test_words_are_encoded_once_whatever_signs_follow_them():
    encoder, asked = token_files.TextEncoder(jobs.bpe_vocabulary()), []
    model = encoder.model
    encoder.model = SimpleNamespace(tokenize=lambda word: asked.append(word) or model.tokenize(word))
    for text in ["one two. one", "Two, one! three", "three; two one."]:
        encoder.encode([text])
    assert sorted(asked) == ["!", ",", ".", ";", "one", "three", "two"]


def test_stretches_of_letters_and_signs_are_encoded_as_by_the_library():
    vocabulary, draw = jobs.bpe_vocabulary(), random.Random(3)
    pieces = [*"abStT.,;:!?'\"1٣ßÖİΣσς五\n\t-<|>_\u0301\u212b🙂", "'ll", "<|endoftext|>", "<|startoftext|>", " ", " ", " "]
    texts = ["".join(draw.choices(pieces, k=draw.randint(0, 40))) for _ in range(3000)]
    ids, sizes = token_files.TextEncoder(vocabulary).encode(texts)
    expected = [e.ids for e in Tokenizer.from_str(vocabulary).encode_batch(texts, add_special_tokens=False)]
    assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == expected


def test_token_files_of_an_empty_table(spark):
    path = scratch_path(spark, "files")
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, jobs.bpe_vocabulary(), 2)
    assert token_files.read_token_files(spark, path).count() == 0
