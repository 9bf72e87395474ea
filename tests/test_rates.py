"""Peak rates of keys, against a plain loop."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tallystream.operators import rates

BASE = dt.datetime(2026, 11, 2)


def _peaks_by_hand(events, span):
    out = set()
    for key in {k for k, _ in events}:
        times = sorted(t for k, t in events if k == key)
        spans = [(sum(t <= u < t + span for u in times), -t) for t in times]
        most, start = max(spans)
        out.add((key, len(times), most, BASE + dt.timedelta(seconds=-start)))
    return out


# Made-up events: one key holds most of them, and spans cross the edges of slices.
@pytest.mark.parametrize("span", [1, 7, 60])
@pytest.mark.parametrize("slice_seconds", [60, 3600])
def test_peaks_equal_a_plain_loop(spark, monkeypatch, span, slice_seconds):
    monkeypatch.setattr(rates, "SLICE_SECONDS", slice_seconds)
    draw = random.Random(span)
    events = [(draw.choice([1, 1, 1, 1, 2, 3]), draw.choice([draw.randrange(600), draw.randrange(55, 66)])) for _ in range(400)]
    rows = spark.createDataFrame([(k, BASE + dt.timedelta(seconds=t)) for k, t in events], "ip long, time timestamp")
    got = rates.peak_rates(rows, "ip", "time", span)
    assert got.columns == ["ip", "events", "peak_events", "peak_start"]
    assert {tuple(r) for r in got.collect()} == _peaks_by_hand(events, span)


def test_rows_without_key_or_time_are_left_out(spark):
    rows = spark.createDataFrame([(None, BASE), (1, None), (2, BASE)], "ip long, time timestamp")
    assert [tuple(r) for r in rates.peak_rates(rows, "ip", "time").collect()] == [(2, 1, 1, BASE)]
    assert rates.peak_rates(rows.where("ip = 9"), "ip", "time").count() == 0


def test_a_key_that_is_busy_all_day(spark):
    # One made-up key with an event in each second of a day, and one second with two.
    day = spark.range(86401).selectExpr("1L AS ip", "timestamp_seconds(id % 86400 + IF(id = 86400, 50000, 0)) AS time")
    (peak,) = rates.peak_rates(day, "ip", "time").collect()
    assert tuple(peak)[:3] == (1, 86401, 61) and peak.peak_start == dt.datetime(1970, 1, 1) + dt.timedelta(seconds=50000 - 59)
