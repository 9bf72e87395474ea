"""Vectors, page addresses and tool calls. All pages and chats are made up for the tests."""

from __future__ import annotations

import json
from urllib.parse import urljoin

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallystream.llm import jobs, pivots, tool_calls, url_rules, vector_graph
from tallystream.llm.components import connected_components

VECTORS = "vec_id long, embedding array<float>, label int"
UNUSABLE = [(9001, None, 0), (9002, [0.0] * 16, 0), (9003, [float("nan")] * 16, 0), (9004, [None] * 16, 0), (None, [1.0] * 16, 0)]


def unit(rows):
    matrix = np.array([r[1] for r in rows], np.float32).astype(float)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def test_nearest_neighbours_reach_the_recall(spark, sf01):
    rows = jobs.read(spark, sf01, "embeddings").select("vec_id", "embedding", "label").collect()
    found = {}
    for r in pivots.nearest_neighbours(spark.createDataFrame([*rows, *UNUSABLE], VECTORS), F.col("vec_id") % 50 == 0).collect():
        found.setdefault(r.query_id, {})[r.rank] = r.vec_id
    ids, score = np.array([r.vec_id for r in rows]), unit(rows) @ unit(rows).T
    np.fill_diagonal(score, -2)
    asked = [i for i, v in enumerate(ids) if v % 50 == 0]
    hits = sum(len(set(ids[np.argsort(-score[i])[:5]]) & set(found[ids[i]].values())) for i in asked)
    assert set(found) == {ids[i] for i in asked} and hits / (5 * len(asked)) >= 0.9


@pytest.mark.parametrize("near_copies", [0, 4096])
def test_nearest_neighbours_of_several_blocks(spark, near_copies):
    draw = np.random.default_rng(8)
    centres = draw.standard_normal((600, 64))
    matrix = centres[draw.integers(0, 600, 3 * pivots.BLOCK_ROWS)] + 0.5 * draw.standard_normal((3 * pivots.BLOCK_ROWS, 64))
    matrix[:near_copies] = centres[0] + 0.05 * draw.standard_normal((near_copies, 64))
    rows = [(i, v.tolist(), 0) for i, v in enumerate(matrix)]
    found = {}
    for r in pivots.nearest_neighbours(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 50 == 0).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    score = unit(rows)[::50] @ unit(rows).T
    score[np.arange(len(score)), np.arange(len(score)) * 50] = -2
    hits = [len(set(np.argsort(-s)[:5]) & found[50 * i]) / 5 for i, s in enumerate(score)]
    assert np.mean(hits) >= 0.9 and np.mean(hits[: near_copies // 50 or None]) >= 0.9


def test_near_vectors_equal_a_comparison_of_all_pairs(spark):
    draw = np.random.default_rng(4)
    centres = draw.standard_normal((60, 16))
    near = centres[draw.integers(0, 60, 700)] + draw.standard_normal((700, 16)) * 0.12
    rows = [(i, [float(x) for x in v], 0) for i, v in enumerate(near)]
    rows += [(1000 + i, rows[3][1], 0) for i in range(30)]
    links = unit(rows) @ unit(rows).T >= 0.95
    np.fill_diagonal(links, False)
    got = {r.vec_id: r for r in vector_graph.near_copies(spark.createDataFrame([*rows, *UNUSABLE[:4]], VECTORS)).collect()}
    assert np.mean([got[r[0]].n_links == n for r, n in zip(rows, links.sum(axis=1), strict=True)]) > 0.99
    assert all(got[i].n_links == 0 and got[i].kept for i in (9001, 9002, 9003, 9004))
    assert vector_graph.near_copies(spark.createDataFrame([], VECTORS)).count() == 0


def test_near_vectors_meet_although_each_asks_few_cells(spark, monkeypatch):
    monkeypatch.setattr(vector_graph, "CELL_ROWS", 256)
    monkeypatch.setattr(vector_graph, "BLOCK_ROWS", 512)
    draw = np.random.default_rng(5)
    matrix = draw.standard_normal((5000, 48))
    matrix[1000:2000] = matrix[:1000] + 0.25 * draw.standard_normal((1000, 48))
    matrix[2000:3200] = matrix[0] + 0.1 * draw.standard_normal((1200, 48))  # fills several graphs of one cell
    rows = [(i, [float(x) for x in v], 0) for i, v in enumerate(matrix)]
    vectors = spark.createDataFrame(rows, VECTORS)
    asked = vector_graph.in_cells(vectors.select("vec_id", F.col("embedding").alias("vector")), 0.95).select(F.size("cells")).toPandas()
    assert asked.iloc[:, 0].between(1, 20).all() and asked.iloc[:, 0].mean() < 10
    links = unit(rows) @ unit(rows).T >= 0.95
    np.fill_diagonal(links, False)
    got = vector_graph.near_copies(vectors).toPandas().set_index("vec_id").loc[range(5000)]
    assert got["n_links"].sum() > 0.999 * links.sum() and (got["n_links"] <= links.sum(axis=1)).all()
    assert (got["n_links"].to_numpy() == links.sum(axis=1)).mean() > 0.99


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(500, i) for i in range(501, 900)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {i: 500 for i in range(500, 900)}


def test_blocks_reach_aliases_unless_one_is_allowed(spark):
    link = '<link rel="canonical" href="{}">'
    pages = [
        (1, "https://A.net/x#top", link.format("https://shop.com/de/1")), (2, "http://b.net/y", '<meta http-equiv="refresh" content="0; url=//a.net/x">'),
        (3, "https://shop.com/de/1", ""), (4, "http://c.net/z", link.format("http://shop.com/de/2")), (5, "http://d.org/", link.format("http://shop.com/de/2")),
        (6, None, None), (7, "no address", ""), (8, "http://sub.example.org/en/12?q=/es/", None), (9, "http://x.com", ""),
    ]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_addresses(spark.createDataFrame(pages, "page_id long, url string, html string"), jobs.URL_RULES).collect()}
    assert got == {
        1: ("a.net", "/x", None, "block"), 2: ("b.net", "/y", None, "block"), 3: ("shop.com", "/de/1", "com/de/", "block"),
        4: ("c.net", "/z", None, "allow"), 5: ("d.org", "/", "org/", "allow"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"),
        8: ("sub.example.org", "/en/12", "example.org/en/1", "block"), 9: ("x.com", "", None, "allow"),
    }


def test_relative_links_are_resolved(spark):
    # Made-up links on one page, resolved by the standard library as well.
    page = "http://A.net/b/c/d.html?q=1#top"
    targets = ["e.html", "./e", "../e?x=../y", "../../../e", "..", ".", "?p=2", "/x/./y/../z", "//h.org", "https://h.org/a/b", ".hidden/..x"]
    rows = [(page, t) for t in targets] + [("http://a.net", "e")]
    got = spark.createDataFrame(rows, "page string, target string").select(url_rules.resolved(F.col("target"), F.col("page"))).collect()
    assert [r[0] for r in got] == [urljoin(p, t) for p, t in rows]
    # the standard library drops empty segments, which RFC 3986 keeps
    kept = spark.createDataFrame([(page, "e//f/")], "page string, target string").select(url_rules.resolved(F.col("target"), F.col("page")))
    assert kept.first()[0] == "http://A.net/b/c/e//f/"
    html = '<link rel="canonical" href="{}">'
    pages = [(1, "http://c.net/z/1", html.format("../de/2")), (2, "http://c.net/z/2", html.format("#here")), (3, "http://c.net/z/3", html.format("mailto:x@y.org"))]
    links = url_rules.alias_links(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert [tuple(r) for r in links.collect()] == [("c.net/z/1", "c.net/de/2")]


def test_tool_calls_are_linked_ordered_and_checked(spark):
    calls = [
        (1, 1, "a", "add", '{"y":2,"x":1}', ["b"]), (1, 2, "b", "add", '{"x":"1"}', []), (1, 3, "c", "add", '{"x":1,"y":2.5,"z":0}', ["a", "gone"]),
        (1, 4, "d", "add", "[1]", ["e"]), (1, 5, "e", "none", None, ["d"]), (2, 1, "a", "other", "{}", None), (1, 6, "a", "add", "{}", []), (3, 1, None, "add", "{}", []),
    ]
    calls = spark.createDataFrame(calls, "chat_id long, turn long, call_id string, tool string, arguments string, uses array<string>")
    results = spark.createDataFrame([(1, 2, "a", "3"), (1, 9, "a", "late"), (1, 3, "q", "?")], "chat_id long, turn long, call_id string, content string")
    tools = spark.createDataFrame([("add", "x", "integer", True), ("add", "y", "number", True), ("none", None, None, None)], "tool string, name string, type string, required boolean")
    got = {(r.chat_id, r.call_id): r for r in tool_calls.link_tool_calls(calls, results, tools).collect()}
    assert {k: (r.step, r.status) for k, r in got.items()} == {
        (1, "a"): (1, "ok"), (1, "b"): (0, "invalid"), (1, "c"): (2, "invalid"), (1, "d"): (None, "circular"), (1, "e"): (None, "circular"),
        (2, "a"): (0, "invalid"), (1, "q"): (None, "stray"),
    }
    assert got[1, "a"].message == '{"arguments":{"x":1,"y":2},"id":"a","result":"3","tool":"add"}'
    assert got[1, "b"].problems == ["x is no integer", "missing y"] and got[1, "c"].problems == ["unknown z"]
    assert all(json.loads(r.message) for r in got.values())
