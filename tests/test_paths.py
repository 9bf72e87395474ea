"""Neighbouring events of a key, against a plain loop."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from collections import defaultdict

import pytest

from tallystream.operators.funnels import funnel
from tallystream.operators.paths import transitions
from tallystream.operators.related import related_items
from tallystream.plans import weblog_jobs

BASE = dt.datetime(2026, 11, 2)


def _transitions_by_hand(events, within):
    found = defaultdict(list)
    for visitor in {e[0] for e in events}:
        own = sorted((e[2], e[3], e[1]) for e in events if e[0] == visitor)
        for (t, _, page), (u, _, following) in zip(own, own[1:]):
            if (u - t).total_seconds() <= within:
                found[page, following].append(visitor)
    return sorted((*pages, len(v), len(set(v))) for pages, v in found.items())


# Made-up visits: visitor "a" has most events, many in one second, and long pauses.
@pytest.mark.parametrize("within", [30, 200, 1800])
def test_transitions_equal_a_plain_loop(spark, within):
    draw = random.Random(within)
    events = [(draw.choice("aaaabc"), draw.choice("pqr"), BASE + dt.timedelta(seconds=draw.choice([5, draw.randrange(20000)])), i)
              for i in range(300)]
    rows = spark.createDataFrame(events, "visitor string, page string, time timestamp, n long").repartition(5)
    got = transitions(rows, "visitor", "page", ["time", "n"], within)
    assert sorted(tuple(r) for r in got.collect()) == _transitions_by_hand(events, within)


def test_replays_and_lines_without_a_page(spark, tmp_path):
    # Access lines made up for the test: a replayed line, a late file, a bad request and a stranger.
    def line(visitor, second, request):
        return f'{visitor} - - [02/Nov/2026:10:00:{second:02d} +0000] "{request}" 200 1'

    rows = [("a.log", 0, line("v", 1, "GET /home?x=1 HTTP/1.1")), ("a.log", 0, line("v", 1, "GET /home?x=1 HTTP/1.1")),
            ("b.log", 5, line("v", 3, "GET /cart HTTP/1.1")), ("a.log", 9, line("v", 2, "GET  /none")),
            ("a.log", 12, line("v", 4, "GET /cart?y")), ("a.log", 20, line("w", 4, "GET /home")), ("a.log", 30, "v no time"), ("a.log", 31, "")]
    spark.createDataFrame(rows, "log_file string, byte_offset long, line string").write.parquet(f"{tmp_path}/access_log.parquet")
    got = sorted(tuple(r) for r in weblog_jobs.page_transitions(spark, str(tmp_path)).collect())
    assert got == [("/cart", "/cart", 1, 1), ("/home", "/cart", 1, 1)]


def _funnel_by_hand(events, steps):
    times = {step: [] for step in range(1, steps + 1)}
    for visitor in {e[0] for e in events}:
        step, start = 1, None
        for time, _, reached in sorted((e[2], e[3], e[1]) for e in events if e[0] == visitor):
            if reached == step:
                start = start or time
                times[step].append((time - start).total_seconds())
                step += 1
    return [(step, len(found), statistics.median(found) if found else None) for step, found in times.items()]


# Made-up visits: visitor "a" has most events; some share a second; the last step may stay empty.
@pytest.mark.parametrize("seed", [1, 2, 3])
def test_funnel_equals_a_plain_loop(spark, seed):
    draw = random.Random(seed)
    events = [(draw.choice("aaaaaabcdefg"), draw.choice([1, 2, 2, 3, 3]), BASE + dt.timedelta(seconds=draw.choice([5, 7, draw.randrange(9000)])), i)
              for i in range(120)]
    rows = spark.createDataFrame(events + events[:40], "visitor string, step int, time timestamp, n long").repartition(5)
    got = funnel(rows, "visitor", "step", ["time", "n"], 4)
    assert sorted(tuple(r) for r in got.collect()) == _funnel_by_hand(events, 4)


def test_funnel_without_events(spark):
    empty = spark.createDataFrame([], "visitor string, step int, time timestamp")
    assert sorted(tuple(r) for r in funnel(empty, "visitor", "step", ["time"], 2).collect()) == [(1, 0, None), (2, 0, None)]


def test_related_items_leave_out_rare_ones_and_break_ties(spark):
    # Made-up uses: "rare" has one of four keys, and one in two is asked for; repeats and NULLs change nothing.
    uses = [(k, i) for i, keys in {"p": "abcd", "q": "abc", "r": "abc", "s": "cd", "rare": "a"}.items() for k in keys]
    rows = spark.createDataFrame(uses + uses[:5] + [(None, "p"), ("z", None)], "key string, item string")
    got = related_items(rows, "key", "item", one_in=2, k=2)
    assert sorted(tuple(r) for r in got.collect()) == [
        ("p", 1, "q", 3, 0.75), ("p", 2, "r", 3, 0.75), ("q", 1, "r", 3, 1.0), ("q", 2, "p", 3, 0.75),
        ("r", 1, "q", 3, 1.0), ("r", 2, "p", 3, 0.75), ("s", 1, "p", 2, 0.5), ("s", 2, "q", 1, 0.25)]
