"""Splitting, tokenizing and word counts."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallystream.functions.text import field_one, field_zero, first_word, jvm_split, leading_fields
from tallystream.operators import words as W
from tallystream.plans import text_jobs
from tests.oracle import assert_same_rows


def java_split(s: str, sep: str) -> list[str]:
    """String.split(sep) of the JVM for a one-character literal separator."""
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_split_follows_jvm_rules(spark):
    # Made-up lines covering doubled, leading and trailing spaces and tabs.
    cases = ["a  b", " a", "", "a b  ", "  ", "a\tb c", "x"]
    df = spark.createDataFrame([(c,) for c in cases], "s string")
    got = [r[0] for r in df.select(jvm_split("s", " ")).collect()]
    assert got == [java_split(c, " ") for c in cases]
    assert got[3] == ["a", "b"] and got[4] == [] and got[2] == [""]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet="ab |.,\t", max_size=12), min_size=1, max_size=20),
       st.sampled_from([" ", "|", ".", ","]))
def test_split_matches_jvm_on_random_text(spark, lines, sep):
    df = spark.createDataFrame([(s,) for s in lines], "s string")
    rows = df.select(jvm_split("s", sep).alias("f"), field_zero("s", sep).alias("z"),
                     field_one("s", sep).alias("o"), leading_fields("s", sep, 2).alias("h")).collect()
    for s, r in zip(lines, rows):
        expected = java_split(s, sep)
        assert r["f"] == expected
        assert r["z"] == (expected[0] if expected else None)
        assert r["o"] == (expected[1] if len(expected) > 1 else None)
        assert r["h"][:2] == expected[:2]


def test_first_word_is_field_zero(spark):
    df = spark.createDataFrame([("a b",), (" a",), ("",), ("   ",), ("a\tb c",)], "s string")
    assert [r[0] for r in df.select(first_word("s")).collect()] == ["a", "", "", None, "a\tb"]


def test_word_counts_on_small_lines(spark):
    # Made-up lines.
    lines = spark.createDataFrame([(x,) for x in ["a b a", "b  A", " a", "c  ", "", "  "]], "line string")
    counts = W.sort_by_count(W.word_counts(W.tokens(lines)))
    assert [tuple(r) for r in counts.collect()] == [("", 3), ("a", 3), ("b", 2), ("A", 1), ("c", 1)]
    top = W.top_k(W.word_counts(W.tokens(lines)), 3)
    assert [tuple(r) for r in top.collect()] == [(1, "", 3), (2, "a", 3), (3, "b", 2)]
    no_empty = W.word_counts(W.tokens(lines, drop_empty=True))
    assert sorted(tuple(r) for r in no_empty.collect()) == [("A", 1), ("a", 3), ("b", 2), ("c", 1)]


def test_positions_are_one_based(spark):
    lines = spark.createDataFrame([("p", 1, " x y")], "doc_path string, line_no long, line string")
    got = [tuple(r) for r in W.tokens(lines, keep=("doc_path", "line_no"), with_pos=True).collect()]
    assert got == [("p", 1, 1, ""), ("p", 1, 2, "x"), ("p", 1, 3, "y")]


def test_top_k_plans_without_a_global_sort(spark, sf001):
    plan = text_jobs.top3_words(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


CASES = [
    ("word_count_sorted", "WORD_COUNT_SORTED_SQL", True),
    ("word_count_drop_empty", "WORD_COUNT_DROP_EMPTY_SQL", False),
    ("top3_words", "TOP3_WORDS_SQL", True),
    ("distinct_word_count", "DISTINCT_WORD_COUNT_SQL", False),
    ("word_count_by_source", "WORD_COUNT_BY_SOURCE_SQL", False),
    ("top_words_per_source", "TOP_WORDS_PER_SOURCE_SQL", False),
    ("text_folder_scan", "TEXT_FOLDER_SCAN_SQL", False),
    ("text_line_split", "TEXT_LINE_SPLIT_SQL", False),
    ("text_tokens", "TEXT_TOKENS_SQL", False),
    ("word_search_index", "WORD_SEARCH_INDEX_SQL", False),
    ("word_collocations", "WORD_COLLOCATIONS_SQL", False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_reports_match_sql(spark, request, which, name, sql, ordered):
    folder = request.getfixturevalue(which)
    assert_same_rows(getattr(text_jobs, name)(spark, folder), folder, getattr(text_jobs, sql), ordered)


def test_approximate_counts_keep_their_bounds(spark, sf01):
    from tests.oracle import duck

    _, rows = duck(sf01, text_jobs.WORD_COUNT_SORTED_SQL)
    exact = dict(rows)
    n = sum(exact.values())
    est = text_jobs.approx_distinct_words(spark, sf01).first()[0]
    assert abs(est - len(exact)) <= 0.05 * len(exact)
    hitters = {r["word"]: r["count_estimate"] for r in text_jobs.approx_top_words(spark, sf01).collect()}
    for w, c in exact.items():
        if c >= 0.01 * n:
            assert w in hitters
    for w, c in hitters.items():
        assert exact[w] >= 0.005 * n
        assert abs(exact[w] - c) <= 0.005 * n


def test_search_index_weighs_words_by_how_typical_they_are(spark):
    import math

    # Made-up documents; one has no words, one word is in all others.
    lines = spark.createDataFrame([("a", "x the x"), ("b", "the  y"), ("b", "the"), ("c", "the x "), ("d", " ")], "doc string, line string")
    index = W.search_index(lines, "doc")
    got = {(r.word, r.doc): (r["count"], r.docs, round(r.weight, 9)) for r in index.collect()}
    ln = {n: math.log(4 / n) for n in (1, 2, 3)}
    assert got == {("x", "a"): (2, 2, round(2 * ln[2], 9)), ("x", "c"): (1, 2, round(ln[2], 9)), ("y", "b"): (1, 1, round(ln[1], 9)),
                   ("the", "a"): (1, 3, round(ln[3], 9)), ("the", "b"): (2, 3, round(2 * ln[3], 9)), ("the", "c"): (1, 3, round(ln[3], 9))}
    assert [r.doc for r in W.search(index, "doc", ["x", "y", "gone"], 2).collect()] == ["a", "b"]


def test_heavy_hitters_with_a_small_sketch(spark):
    # Made-up skewed words: with 64 tracked items per task the guarantee still holds.
    words = ["the"] * 400 + ["of"] * 200 + ["and"] * 120 + [f"w{i}" for i in range(280)]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(4)
    error = 3.5 / 64
    got = {r[0]: r[1] for r in W.heavy_hitters(df, support=0.15, max_items=64, error=error).collect()}
    n = len(words)
    assert set(got) >= {"the", "of"}
    for w, c in got.items():
        true = words.count(w)
        assert abs(c - true) <= error * n
        assert true >= (0.15 - 2 * error) * n


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["g1", "g2"]), st.text(alphabet="abcxyz", min_size=1, max_size=3),
                          st.integers(min_value=1, max_value=6)), min_size=1, max_size=60),
       st.integers(min_value=1, max_value=9))
def test_spread_ranking_on_random_counts(spark, raw, partitions):
    # Made-up counts: one row per (group, word), many ties in count.
    rows = list({(g, w): (g, w, c) for g, w, c in raw}.values())
    df = spark.createDataFrame(rows, "source string, word string, count long").repartition(partitions)
    got = sorted(tuple(r) for r in W.rank_all_within(df, ("source",)).collect())
    expected = []
    for g in sorted({r[0] for r in rows}):
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1].encode()))
        expected += [(g, i + 1, w, c) for i, (_, w, c) in enumerate(ordered)]
    assert got == sorted(expected)


def test_collocations_of_made_up_lines(spark):
    lines = spark.createDataFrame([("a  b a b ",), ("b",), ("",), ("  ",), (" c a\tb a",), (None,)], "line string")
    got = {(r[0], r[1]): tuple(r)[2:] for r in W.collocations(lines).collect()}
    assert got == {("a", "b"): (2, 5 * 2 / (2 * 2)), ("b", "a"): (1, 5 / 2), ("c", "a\tb"): (1, 5.0), ("a\tb", "a"): (1, 5 / 2)}
