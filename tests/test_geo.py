"""IPv4 numbers, segment parsing and the range join."""

from __future__ import annotations

import ipaddress
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallystream.functions.ipv4 import ipv4_to_number
from tallystream.operators import geo as G
from tallystream.plans import geo_jobs
from tests.oracle import assert_same_rows

# Segment lines and addresses made up for the test.
SEGMENTS = [
    "10.0.0.0|10.0.0.255|167772160|167772415|north|100.50|20.10",
    "10.0.2.0|10.1.0.255|167772672|167837951|south|extra|101.50|21.10",
    "10.2.0.0|10.2.0.255|167903232|167903487|north|100.50|20.10",
]
ADDRESSES = ["10.0.0.0", "10.0.0.255", "10.1.0.7", "10.2.0.1", "10.0.1.0", "0.0.0.0", "255.255.255.255"]


def _segments(spark, lines):
    return spark.createDataFrame([(i + 1, s) for i, s in enumerate(lines)], "line_no long, line string")


def _requests(spark, addresses):
    return spark.createDataFrame([(f"f", i, f"2026-11-02T00:00:0{i % 10}Z|{a}|/index") for i, a in enumerate(addresses)],
                                 "log_file string, byte_offset long, line string")


def _hits(spark, seg_lines, addresses):
    kept = G.parse_segments(_segments(spark, seg_lines)).kept
    reqs = G.parse_requests(_requests(spark, addresses))
    counts = G.count_located(reqs, G.index_segments(kept), (), ("longitude", "latitude"), "n")
    return sorted(tuple(r) for r in counts.collect())


def test_bounds_gaps_and_last_range(spark):
    assert _hits(spark, SEGMENTS, ADDRESSES) == [("100.50", "20.10", 3), ("101.50", "21.10", 1)]


def test_shuffled_ranges_give_the_same_counts(spark):
    assert _hits(spark, SEGMENTS[::-1], ADDRESSES) == [("100.50", "20.10", 3), ("101.50", "21.10", 1)]


def test_empty_segment_table(spark):
    assert _hits(spark, [], ADDRESSES) == []


def test_overlaps_and_bad_lines_are_set_aside(spark):
    # Deliberately broken segment lines, made up for the test.
    lines = SEGMENTS + [
        "x|y|167772400|167772500|west|1.0|2.0",  # overlaps segment 1
        "x|y|5|3|c|1.0|2.0",  # inverted
        "x|y|N/A|9|c|1.0|2.0",  # bad bound
        "x|y|1|2|c|1.0|",  # blank latitude: the last two fields shift
        "",
        SEGMENTS[1],  # repeat of a kept line
    ]
    sets = G.parse_segments(_segments(spark, lines))
    kept = sorted(r["line_no"] for r in sets.kept.collect())
    rejects = sorted((r["line_no"], r["reason"]) for r in sets.rejects.collect())
    assert kept == [2, 3]
    assert rejects == [(1, "overlap"), (4, "overlap"), (5, "inverted"), (6, "malformed"),
                       (7, "malformed"), (8, "malformed")]


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_overlaps_equal_a_comparison_of_all_pairs(spark, partitions):
    # Made-up bounds: many touch or nest, some lie above the IPv4 range.
    draw = random.Random(partitions)
    starts = [draw.choice([draw.randrange(3000), 2**32 + draw.randrange(500)]) for _ in range(150)]
    rows = [(i, s, s + draw.choice([0, 1, 3, 40])) for i, s in enumerate(starts)]
    got = {r.line_no: r.overlaps for r in G.flag_overlaps(
        spark.createDataFrame(rows, "line_no long, start_num long, end_num long").repartition(partitions)).collect()}
    assert got == {i: any(i != j and s <= f and t <= e for j, t, f in rows) for i, s, e in rows}


def test_wide_overlapping_segments_stay_one_row_each(spark):
    # 20,000 made-up lines that each cover the whole IPv4 range.
    lines = spark.range(1, 20001).selectExpr("id AS line_no", "concat('x|y|', id, '|4294967295|c|1.0|2.0') AS line")
    sets = G.parse_segments(lines)
    assert sets.kept.count() == 0 and sets.rejects.count() == 20000


def test_bad_addresses_have_no_number(spark):
    # Made-up invalid and edge-case addresses.
    df = spark.createDataFrame([(a,) for a in ["1.2.3", "1.2.3.256", "a.b.c.d", " 10.4.5.6", "::1",
                                               "010.037.7.9", "1.2.3.4.5", "255.255.255.255"]], "c string")
    got = [r[0] for r in df.select(ipv4_to_number("c")).collect()]
    assert got == [None, None, None, None, None, (10 << 24) + (37 << 16) + (7 << 8) + 9, None, 2**32 - 1]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=2**32 - 1), min_size=1, max_size=30))
def test_ipv4_number_matches_ipaddress(spark, numbers):
    texts = [str(ipaddress.IPv4Address(n)) for n in numbers]
    df = spark.createDataFrame([(t,) for t in texts], "c string")
    assert [r[0] for r in df.select(ipv4_to_number("c")).collect()] == numbers


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=2**20), min_size=1, max_size=12, unique=True),
       st.lists(st.integers(min_value=0, max_value=2**21), min_size=1, max_size=40))
def test_bucketed_join_equals_plain_between_join(spark, cuts, points):
    cuts = sorted(cuts)
    segs = [(i, lo * 3, lo * 3 + (i % 3) * 70000, f"{i}.0", "0.0", None, None, None)
            for i, lo in enumerate(cuts)]
    # Keep the segments disjoint, as parsing guarantees.
    disjoint, last = [], -1
    for s in segs:
        if s[1] > last:
            disjoint.append(s)
            last = s[2]
    kept = spark.createDataFrame(disjoint, "line_no long, start_num long, end_num long, longitude string, "
                                           "latitude string, country string, region string, city string")
    reqs = spark.createDataFrame([(p,) for p in points], "ip_num long")
    got = sorted(tuple(r) for r in G.locate(reqs, G.index_segments(kept), "left", ("line_no",)).collect())
    plain = reqs.join(kept, reqs.ip_num.between(kept.start_num, kept.end_num), "left").select("ip_num", "line_no")
    assert got == sorted(tuple(r) for r in plain.collect())


def test_range_join_plans_as_hash_join(spark, sf001):
    plan = geo_jobs.request_range_match(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "NestedLoop" not in plan
    assert "Python" not in plan


CASES = ["ip_segment_parse", "ip_segment_rejects", "request_client_ip", "ipv4_to_number", "request_ip_rejects",
         "request_range_match", "request_range_match_left", "hits_by_location", "hits_by_range",
         "unmatched_request_count", "distinct_ips_by_location", "top_locations", "hourly_location_hits",
         "hits_by_city", "hits_by_location_without_replays", "late_request_rows", "bytes_by_location",
         "top_request_urls", "hourly_status_counts", "client_peak_rates", "location_load_by_file", "unlocated_ranges",
         "hourly_location_hits_by_file_hour"]


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_reports_match_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    assert_same_rows(getattr(geo_jobs, name)(spark, folder), folder,
                     getattr(geo_jobs, name.upper() + "_SQL"), ordered=name.startswith("top_"))


def test_approximate_clients_within_five_percent(spark, odd):
    exact = {(r[0], r[1]): r[2] for r in geo_jobs.distinct_ips_by_location(spark, odd).collect()}
    for lon, lat, est in geo_jobs.approx_unique_ips_by_location(spark, odd).collect():
        assert abs(est - exact[(lon, lat)]) <= 0.05 * exact[(lon, lat)]


def test_shuffled_join_gives_the_same_counts(spark, odd, request):
    from tests.oracle import duck

    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    request.addfinalizer(lambda: spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold))
    small = G.index_segments(geo_jobs.segments(spark, odd).kept)
    reqs = geo_jobs.requests(spark, odd)
    counts = G.count_located(reqs, small, (), ("longitude", "latitude"), "total_count")
    _, expected = duck(odd, geo_jobs.HITS_BY_LOCATION_SQL)
    assert sorted(tuple(r) for r in counts.collect()) == sorted(expected)
    rows = G.locate(reqs.select("log_file", "byte_offset", "ip_num"), small, "left")
    assert_same_rows(rows.where("ip_num IS NOT NULL"), odd, geo_jobs.REQUEST_RANGE_MATCH_LEFT_SQL)


def test_one_huge_segment_leaves_the_other_buckets_alone(spark):
    columns = "line_no long, start_num long, end_num long, longitude string, latitude string, country string, region string, city string"
    rows = [(i, i * 256, i * 256 + 255, "1.0", "2.0", None, None, None) for i in range(3000)]
    huge = (9999, 2**33, 2**60, "0.0", "0.0", None, None, None)

    def largest(segments) -> int:
        return G._spread(spark.createDataFrame(segments, columns)).groupBy("bucket").count().agg({"count": "max"}).first()[0]

    assert largest([*rows, huge]) == largest(rows) == 256
    flagged = G.flag_overlaps(spark.createDataFrame([*rows, huge, (10000, 2**50, 2**62, "0.0", "0.0", None, None, None)], columns))
    assert sorted(r.line_no for r in flagged.where("overlaps").collect()) == [9999, 10000]
    index = G.index_segments(spark.createDataFrame([(1, 0, 2**40, "0.0", "0.0", None, None, None)], columns))
    reqs = spark.createDataFrame([(5,), (2**32 - 1,), (None,)], "ip_num long")
    assert sorted(r.line_no or 0 for r in G.locate(reqs, index, "left", ("line_no",)).collect()) == [0, 1, 1]



def test_huge_bounds_do_not_blow_up_the_overlap_check(spark):
    # Made-up segments with bounds far beyond IPv4.
    lines = SEGMENTS + ["x|y|1000000000000|900000000000000|far|5.0|5.0",
                        "x|y|1000000000001|1000000000002|near|6.0|6.0"]
    sets = G.parse_segments(_segments(spark, lines))
    assert sorted(r["line_no"] for r in sets.kept.collect()) == [1, 2, 3]
    assert sorted((r["line_no"], r["reason"]) for r in sets.rejects.collect()) == [(4, "overlap"), (5, "overlap")]
    assert _hits(spark, lines, ADDRESSES) == [("100.50", "20.10", 3), ("101.50", "21.10", 1)]


def test_parsed_segments_follow_file_changes(spark):
    import os
    import tempfile
    import time

    import pandas as pd

    folder = tempfile.mkdtemp(prefix="segments-")
    path = os.path.join(folder, "ip_segments.parquet")

    def write(lines):
        pd.DataFrame({"line_no": list(range(1, len(lines) + 1)), "line": lines}).to_parquet(path, index=False)

    write(SEGMENTS)
    assert geo_jobs.ip_segment_parse(spark, folder).count() == 3
    assert geo_jobs.ip_segment_parse(spark, folder).count() == 3
    time.sleep(1.1)
    write(SEGMENTS[:2])
    assert geo_jobs.ip_segment_parse(spark, folder).count() == 2


def test_gaps_are_what_no_segment_covers(spark):
    # Made-up disjoint segments: touching, in one bucket, over many buckets, and beyond the last address.
    spans = [(5, 9), (10, 12), (14, 14), (70000, 70010), (70012, 500000), (4294967290, 4294967299), (4294967300, 4294967301)]
    kept = spark.createDataFrame(spans, "start_num long, end_num long").repartition(4)
    assert sorted(tuple(r) for r in G.gaps(kept).collect()) == [
        (0, 4), (13, 13), (15, 69999), (70011, 70011), (500001, 4294967289)]
    assert [tuple(r) for r in G.gaps(kept.where("start_num < 0")).collect()] == [(0, 4294967295)]
