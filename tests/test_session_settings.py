"""Results do not depend on the session time zone or on ANSI mode."""

from __future__ import annotations

import pytest

from tallystream.plans import geo_jobs, people_jobs, stream_jobs, weblog_jobs
from tests.oracle import assert_same_rows

CASES = [
    (weblog_jobs, "hourly_page_views"), (weblog_jobs, "hourly_unique_visitors"),
    (geo_jobs, "hourly_location_hits"), (geo_jobs, "late_request_rows"), (geo_jobs, "ipv4_to_number"),
    (people_jobs, "person_bad_rows"), (stream_jobs, "windowed_word_count"),
    (stream_jobs, "request_stream_views_per_minute"),
]


@pytest.fixture()
def other_settings(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled")}
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_same_results_in_another_zone_without_ansi(spark, odd, other_settings, module, name):
    assert_same_rows(getattr(module, name)(spark, odd), odd, getattr(module, name.upper() + "_SQL"))
