"""Page views and visitors."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallystream.operators import weblog as L
from tallystream.plans import weblog_jobs
from tests.oracle import assert_same_rows


def _log(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def test_views_and_visitors_on_small_log(spark):
    # Log lines made up for the test (documentation addresses).
    log = _log(spark, ["192.0.2.1 GET /", "192.0.2.2 GET /a", "192.0.2.1 GET /b", ""])
    assert L.page_views(log).first()["pv"] == 4
    assert tuple(L.unique_visitors(log).first()) == (3, 0)
    spaced = _log(spark, ["192.0.2.1 GET /", "192.0.2.2 GET /a", "192.0.2.1 GET /b", "", "   "])
    assert L.page_views(spaced).first()["pv"] == 5
    assert tuple(L.unique_visitors(spaced).first()) == (3, 1)
    assert [r[0] for r in L.bad_lines(spaced).collect()] == ["   "]


def test_hour_of_access_time(spark):
    # Made-up lines: one well-formed time, one broken, one missing.
    log = _log(spark, ['1.2.3.4 - - [02/Nov/2026:13:59:59 +0000] "GET /"', "x [bad] y", "no time"])
    got = [r["hour"] for r in L.with_hour(log).collect()]
    assert str(got[0]) == "2026-11-02 13:00:00" and got[1] is None and got[2] is None


CASES = ["page_views", "page_views_without_replays", "unique_visitors", "distinct_visitors", "page_views_per_visitor", "top_visitors",
         "hourly_page_views", "hourly_unique_visitors", "access_bad_lines", "visits_per_visitor",
         "page_transitions", "visitor_hourly_retention", "checkout_funnel", "related_pages"]


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_reports_match_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    assert_same_rows(getattr(weblog_jobs, name)(spark, folder), folder,
                     getattr(weblog_jobs, name.upper() + "_SQL"), ordered=name == "top_visitors")


def test_retention_adds_up_to_the_visitors_of_each_hour(spark, odd):
    import datetime as dt

    hours = {}
    for cohort, later, visitors in weblog_jobs.visitor_hourly_retention(spark, odd).collect():
        hours[cohort + dt.timedelta(hours=later)] = hours.get(cohort + dt.timedelta(hours=later), 0) + visitors
    assert hours == {r.hour: r.uv for r in weblog_jobs.hourly_unique_visitors(spark, odd).collect()}


def test_approximate_visitors_within_five_percent(spark, odd):
    exact = weblog_jobs.unique_visitors(spark, odd).first()["uv"]
    est = weblog_jobs.approx_unique_visitors(spark, odd).first()["uv_estimate"]
    assert abs(est - exact) <= 0.05 * exact
    hourly = {r[0]: r[1] for r in weblog_jobs.hourly_unique_visitors(spark, odd).collect()}
    for hour, e in weblog_jobs.approx_hourly_unique_visitors(spark, odd).collect():
        assert abs(e - hourly[hour]) <= 0.05 * hourly[hour]


def _visits_by_hand(events, gap):
    out = []
    for key in sorted({k for k, _ in events}):
        times = sorted(t for k, t in events if k == key)
        start = prev = times[0]
        n = 0
        for t in times:
            if (t - prev).total_seconds() > gap:
                out.append((key, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        out.append((key, start, prev, n))
    return sorted(out)


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_visits_match_a_plain_loop(spark, partitions):
    import datetime as dt
    import random

    # Made-up events: three visitors, one of them holding most rows, with ties.
    rnd = random.Random(7)
    base = dt.datetime(2026, 11, 2)
    events = [(rnd.choice(["a", "a", "a", "b", "c"]), base + dt.timedelta(seconds=rnd.randrange(0, 20000, 30)))
              for _ in range(400)]
    df = spark.createDataFrame(events, "visitor string, ts timestamp").repartition(partitions)
    for gap in (60, 600):
        got = sorted(tuple(r) for r in L.visits(df, gap_seconds=gap).collect())
        assert got == _visits_by_hand(events, gap)


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(min_value=0, max_value=5000)),
                min_size=1, max_size=80),
       st.integers(min_value=1, max_value=12), st.sampled_from([0, 30, 300]))
def test_visits_on_random_events(spark, raw, partitions, gap):
    import datetime as dt

    # Made-up events: few visitors, many ties and gaps of every size.
    base = dt.datetime(2026, 11, 2)
    events = [(k, base + dt.timedelta(seconds=s)) for k, s in raw]
    df = spark.createDataFrame(events, "visitor string, ts timestamp").repartition(partitions)
    assert sorted(tuple(r) for r in L.visits(df, gap_seconds=gap).collect()) == _visits_by_hand(events, gap)


def test_the_empty_visitor_counts_in_estimates(spark):
    from tallystream.operators.words import approx_distinct

    rows = spark.createDataFrame([("a", ""), ("a", ""), ("b", "x"), ("b", ""), ("c", None)], "hour string, visitor string")
    assert {r.hour: r.n for r in approx_distinct(rows, "visitor", "n", ["hour"]).collect()} == {"a": 1, "b": 2, "c": 0}
