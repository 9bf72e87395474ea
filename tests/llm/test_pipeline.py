"""Stages of the corpus pipeline on small tables. All texts and names are made up for the tests."""

from __future__ import annotations

from hashlib import sha256

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
ENGLISH = "the house is near the old river and they walk there every day with some friends"
GERMAN = "das Haus steht nahe am alten Fluss und sie gehen dort jeden Tag mit einigen Freunden"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, lang, s, None if t is None else len(t)) for i, t, lang, s in rows], DOCS)


@pytest.fixture(scope="module")
def stages():
    return dict(corpus_pipeline.STAGES)


def test_languages_are_filled_in_and_found_once(spark, stages):
    rows = [(i, f"{ENGLISH} {i}", "en", "a") for i in range(8)] + [(10 + i, f"{GERMAN} {i}", "de", "a") for i in range(8)]
    docs = documents(spark, [*rows, (30, "they walk near the river", None, None), (31, "12 34", "en", "a"), (32, None, "en", "a"), (None, ENGLISH, None, "a")])
    kept = stages["language"](spark, docs, "")
    assert kept.columns == docs.columns
    assert kept._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    got = {r.doc_id: r.lang for r in kept.collect()}
    assert got == {**{r[0]: r[2] for r in rows}, 30: "en", None: "en"}


def test_one_document_of_each_group_stays(spark, stages):
    words = [f"w{i}" for i in range(200)]
    near = " ".join([*words[:-1], "other"])
    docs = documents(spark, [(5, " ".join(words), "en", "a"), (3, near, "en", "b"), (9, " ".join(words), "en", "a"), (4, ENGLISH, "en", "a"), (None, ENGLISH, None, None)])
    kept = stages["near copies"](spark, docs, "")
    assert kept.columns == docs.columns and sorted(kept.select("doc_id").collect(), key=str) == sorted([(3,), (4,), (None,)], key=str)


def test_personal_data_goes_and_the_rest_stays(spark, stages):
    docs = documents(spark, [(1, "Write to ann.lee@example.org today", "en", "a"), (2, ENGLISH, "en", "a"), (3, None, None, None)])
    got = {r.doc_id: r for r in stages["personal data"](spark, docs, "").collect()}
    assert "ann.lee" not in got[1].text and got[1].text.startswith("Write to ") and got[1].n_chars == len(got[1].text)
    assert got[2].text == ENGLISH and got[3].text is None


def test_mixed_documents_are_those_of_the_input(spark, stages):
    docs = documents(spark, [(i, f"{ENGLISH} {i}", "en", "ab"[i % 2]) for i in range(40)])
    mixed = stages["mix"](spark, docs, "")
    assert mixed.columns == docs.columns and 0 < mixed.count() and mixed.subtract(docs).count() == 0


def test_tokens_take_one_python_process_a_task(spark, stages):
    tokens = stages["tokens"](spark, documents(spark, [(1, ENGLISH, "en", "a"), (2, None, None, None)]), "")
    assert tokens._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    got = {r.doc_id: r for r in tokens.collect()}
    assert got[1].n_tokens == len(got[1].ids) > 0 and got[2].ids == [] and got[2].decoded_sha256 == sha256(b"").hexdigest()


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_of_an_empty_table(spark, stages, name):
    assert stages[name](spark, documents(spark, [(1, "", "", "")]).where("false"), "").count() == 0
