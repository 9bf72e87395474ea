"""Stores that can be loaded again, and the jobs that use them."""

from __future__ import annotations

import datetime as dt

import pytest

from tallystream.plans import load_jobs
from tests.oracle import assert_same_rows


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _tables(spark, folder, requests, accesses):
    for name, rows in (("request_log", requests), ("access_log", accesses)):
        spark.createDataFrame(rows, "log_file string, byte_offset long, line string").write.parquet(f"{folder}/{name}.parquet")


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name", ["web_log_load", "rejected_lines_store"])
def test_loads_match_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    assert_same_rows(getattr(load_jobs, name)(spark, folder), folder, getattr(load_jobs, name.upper() + "_SQL"))
