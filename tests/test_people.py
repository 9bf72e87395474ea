"""Person records: parsing modes, SQL views, database and catalog round trips."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from tallystream.operators import records as R
from tallystream.plans import people_jobs
from tests.oracle import assert_same_rows

# Person lines made up for the test; BAD holds deliberately broken ones.
GOOD = ["1,ana,10", "2,bo,30", "3,cy,31", "4,di,31,extra"]
BAD = ["5,ed", "6,fay,x", "7,gus,2147483648"]


def _lines(spark, lines, sep=","):
    return spark.createDataFrame([(i + 1, s.replace(",", sep)) for i, s in enumerate(lines)], "line_no long, line string")


@pytest.mark.parametrize("sep", [",", " "])
def test_good_lines_and_filters(spark, sep):
    people = R.good_people(R.parse_people(_lines(spark, GOOD + BAD, sep), sep))
    assert sorted(r.id for r in people.where("age > 30").collect()) == [3, 4]
    assert sorted(r.id for r in people.where("age > 10").collect()) == [2, 3, 4]
    assert {r.age: r[1] for r in people.groupBy("age").count().collect()} == {10: 1, 30: 1, 31: 2}
    assert [r.id for r in people.orderBy(people.age.desc(), "id").collect()] == [3, 4, 2, 1]


def test_bad_lines_have_reasons(spark):
    # Made-up lines: empty, a bad id, and spaces around the numbers.
    parsed = R.parse_people(_lines(spark, GOOD + BAD + ["", "x,y,1", " 8 ,hu, +9 "]), ",", keep=("line_no",))
    reasons = {r.line_no: r.reason for r in parsed.collect()}
    assert reasons[5] == "too_few_fields" and reasons[6] == "bad_age" and reasons[7] == "bad_age"
    assert reasons[8] == "too_few_fields" and reasons[9] == "bad_id" and reasons[10] is None
    nulls = R.people_with_nulls(parsed).collect()
    assert tuple(nulls[5]) == (6, "fay", None) and tuple(nulls[7]) == (None, None, None)


def test_fail_fast_raises_on_any_bad_line(spark):
    parsed = R.parse_people(_lines(spark, GOOD + BAD), ",")
    with pytest.raises(PySparkException):
        R.people_or_fail(parsed).count()
    assert R.people_or_fail(R.parse_people(_lines(spark, GOOD), ",")).count() == 4


def test_strict_schema_declares_not_null(spark):
    strict = R.strict_people(R.good_people(R.parse_people(_lines(spark, GOOD), ",")))
    nullable = {f.name: f.nullable for f in strict.schema.fields}
    assert nullable == {"id": True, "name": False, "age": False}


def test_age_plus_one_overflow_fails(spark):
    good = R.good_people(R.parse_people(_lines(spark, ["1,a,2147483647"]), ","))
    with pytest.raises(PySparkException):
        R.age_plus_one(good).collect()


CASES = [
    ("person_records_comma", False), ("person_parse_null_bad", False), ("person_bad_rows", False),
    ("person_space_view", False), ("person_strict_sorted", True), ("person_names", False),
    ("person_name_age_plus_one", False), ("persons_over_30", False), ("persons_over_30_count", False),
    ("persons_per_age", False), ("person_first_rows", True), ("person_filter_to_db", False),
    ("person_db_roundtrip", False), ("person_catalog_load", False), ("person_catalog_load_twice", False),
    ("person_current_records", False),
]


@pytest.mark.parametrize("name,ordered", CASES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_jobs_match_sql(spark, request, which, name, ordered):
    folder = request.getfixturevalue(which)
    assert_same_rows(getattr(people_jobs, name)(spark, folder), folder,
                     getattr(people_jobs, name.upper() + "_SQL"), ordered)


def test_fail_fast_job_fails_on_the_tables(spark, odd):
    with pytest.raises(PySparkException):
        people_jobs.person_parse_fail_fast(spark, odd).collect()


def test_loading_a_table_twice_appends(spark, sf001):
    from tallystream.sources.catalog import fresh_database

    table = f"{fresh_database(spark)}.`user`"
    once = people_jobs.load_people_table(spark, sf001, table, 1).count()
    assert people_jobs.load_people_table(spark, sf001, table, 1).count() == 2 * once


def test_catalog_table_keeps_names_exact(spark):
    from tallystream.sources.catalog import append_rows, create_delimited_table, fresh_database

    # Names made up for the test, with characters that delimited text treats specially.
    names = ["a\rb", "\r", "\\N", 'q"u', '"q"', '""', "back\\", '\\"', " blank ", "", "#x", None]
    table = f"{fresh_database(spark)}.`user`"
    create_delimited_table(spark, table, "id int, name string, age int")
    append_rows(spark.createDataFrame([(i, n, None) for i, n in enumerate(names)], "id int, name string, age int"), table)
    assert [tuple(r) for r in spark.table(table).orderBy("id").collect()] == [(i, n, None) for i, n in enumerate(names)]


def test_people_are_read_back_over_several_connections(spark, sf001):
    assert people_jobs.person_db_roundtrip(spark, sf001).rdd.getNumPartitions() == 4


def test_fail_fast_job_returns_nothing_when_the_last_line_is_bad(spark, tmp_path):
    lines = [("people/comma/a.txt", i, f"{i},n{i},{i}") for i in range(50)] + [("people/comma/a.txt", 50, "bad")]
    spark.createDataFrame(lines, "source_file string, line_no long, line string").coalesce(1).write.parquet(str(tmp_path / "person_lines.parquet"))
    with pytest.raises(Exception, match="bad line"):
        people_jobs.person_parse_fail_fast(spark, str(tmp_path)).take(1)
