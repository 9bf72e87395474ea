"""Command line: ``python -m tallystream <job> <paths...> [--out DIR] [--show N]``.

Batch jobs over text folders: ``words PATH``, ``page-views PATH``,
``visitors PATH``, ``records PATH --sep , `` (person records), and
``ip-location SEGMENTS REQUESTS --url JDBC_URL [--property key=value ...]``, which
also appends the counts to the ``iplocation`` table (``--table``). The result is
written as Parquet to ``--out`` or its first rows are printed.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tallystream.operators.records import PERSON_SCHEMA
from tallystream.plans import file_jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tallystream")
    parser.add_argument("job", choices=["words", "page-views", "visitors", "records", "ip-location"])
    parser.add_argument("path")
    parser.add_argument("requests", nargs="?", help="request log folder (ip-location)")
    parser.add_argument("--url", help="JDBC URL of the location table (ip-location)")
    parser.add_argument("--property", action="append", default=[], help="JDBC connection setting key=value")
    parser.add_argument("--table", default="iplocation")
    parser.add_argument("--sep", default=",")
    parser.add_argument("--on-error", default="drop", choices=["drop", "null", "fail"])
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tallystream-{args.job}").getOrCreate()
    jobs = {
        "words": lambda: file_jobs.word_count_job(spark, args.path),
        "page-views": lambda: file_jobs.page_view_job(spark, args.path),
        "visitors": lambda: file_jobs.unique_visitor_job(spark, args.path),
        "records": lambda: file_jobs.record_job(spark, args.path, args.sep, PERSON_SCHEMA, args.on_error),
        "ip-location": lambda: file_jobs.ip_location_job(
            spark, args.path, args.requests, args.url, dict(p.split("=", 1) for p in args.property), args.table),
    }
    if args.job == "ip-location" and not (args.requests and args.url):
        parser.error("ip-location needs a request folder and --url")
    result = jobs[args.job]()
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
