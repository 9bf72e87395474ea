"""Physical plans of the batch reports: no Python evaluation, no pairwise joins."""

from __future__ import annotations

import pytest

from tallystream.plans import geo_jobs, people_jobs, text_jobs, weblog_jobs

REPORTS = [
    (text_jobs, ["word_count_sorted", "text_tokens", "word_count_drop_empty", "top3_words", "distinct_word_count",
                 "approx_distinct_words", "approx_top_words", "word_count_by_source", "top_words_per_source",
                 "word_search_index", "word_collocations"]),
    (weblog_jobs, ["page_views", "unique_visitors", "distinct_visitors", "page_views_per_visitor", "top_visitors",
                   "approx_unique_visitors", "hourly_page_views", "hourly_unique_visitors",
                   "approx_hourly_unique_visitors", "access_bad_lines", "page_views_without_replays",
                   "visits_per_visitor", "page_transitions", "visitor_hourly_retention",
                   "checkout_funnel", "related_pages"]),
    (geo_jobs, ["ip_segment_parse", "ip_segment_rejects", "request_range_match", "request_range_match_left",
                "hits_by_location", "hits_by_range", "unmatched_request_count", "distinct_ips_by_location",
                "approx_unique_ips_by_location", "top_locations", "hourly_location_hits", "hits_by_city",
                "late_request_rows", "bytes_by_location", "top_request_urls",
                "hourly_status_counts", "client_peak_rates", "hourly_location_hits_by_file_hour",
                "unlocated_ranges"]),
    (people_jobs, ["person_records_comma", "person_bad_rows", "person_strict_sorted", "persons_over_30_count",
                   "persons_per_age", "person_first_rows"]),
]
CASES = [(m, n) for m, names in REPORTS for n in names]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonMapInArrow", "MapInPandas", "BroadcastNestedLoopJoin",
             "CartesianProduct")


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_plan_stays_in_the_jvm(spark, sf001, module, name):
    plan = getattr(module, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for node in FORBIDDEN:
        assert node not in plan, (name, node)


def test_scans_read_only_the_needed_columns(spark, sf001):
    plan = weblog_jobs.page_views_without_replays(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<log_file:string,byte_offset:bigint>" in plan
    plan = text_jobs.word_count_sorted(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<line:string>" in plan
