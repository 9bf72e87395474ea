"""Person-record jobs over ``person_lines`` (``source_file, line_no, line``).

Files under ``people/comma/`` are comma-separated, files under ``people/space/``
space-separated. Repeated lines and ids stay separate rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystream.operators import records as R
from tallystream.session import materialize, scratch_path
from tallystream.sources.catalog import append_rows, create_delimited_table, fresh_database
from tallystream.sources.files import read_table
from tallystream.sources.jdbc import in_process_database, jdbc_append, jdbc_read
from tallystream.sources.loads import add_load, latest_load
from tallystream.sources.rejects import store_rejects

PERSON_TABLE = "person_lines"
COMMA_FOLDER = "people/comma/"
SPACE_FOLDER = "people/space/"
PERSON_VIEW = "t_person"
PERSON_COLUMNS_DDL = "id INT, name STRING, age INT"


def _lines(spark: SparkSession, folder: str, prefix: str) -> DataFrame:
    return read_table(spark, folder, PERSON_TABLE).where(F.col("source_file").startswith(prefix))


def comma_people(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed comma-file lines with ``reason`` (see ``records.parse_people``)."""
    return R.parse_people(_lines(spark, folder, COMMA_FOLDER), ",", keep=("source_file", "line_no"))


def space_people(spark: SparkSession, folder: str) -> DataFrame:
    return R.parse_people(_lines(spark, folder, SPACE_FOLDER), " ", keep=("source_file", "line_no"))


def person_records_comma(spark: SparkSession, folder: str) -> DataFrame:
    return R.good_people(comma_people(spark, folder))


def person_parse_fail_fast(spark: SparkSession, folder: str) -> DataFrame:
    """Comma records; if any line is bad, the job fails before it returns or stores a row.

    The checked rows are written to the shared folder first, so all lines are seen.
    """
    return materialize(R.people_or_fail(comma_people(spark, folder)), "checked-people")


def person_parse_null_bad(spark: SparkSession, folder: str) -> DataFrame:
    return R.people_with_nulls(comma_people(spark, folder))


def all_people(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed lines of both folders with ``reason``."""
    return comma_people(spark, folder).unionByName(space_people(spark, folder))


def keep_rejects(spark: SparkSession, parsed: DataFrame, store: str) -> None:
    """Keep the bad ones of parsed person lines in a store of rejected lines."""
    named = parsed.withColumnsRenamed({"source_file": "file", "line_no": "position"})
    store_rejects(spark, store, PERSON_TABLE, named.where(F.col("reason").isNotNull()), named)


def person_bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Bad lines of both folders: ``source_file, line_no, line, reason``."""
    return all_people(spark, folder).where(F.col("reason").isNotNull()).select("source_file", "line_no", "line", "reason")


def person_space_view(spark: SparkSession, folder: str, view: str = PERSON_VIEW) -> DataFrame:
    """Good space-file rows registered as the temporary view ``view`` and read through it."""
    R.good_people(space_people(spark, folder)).createOrReplaceTempView(view)
    return spark.sql(f"SELECT id, name, age FROM {view}")


def person_strict_sorted(spark: SparkSession, folder: str, view: str = "t_person_strict") -> DataFrame:
    """Name and age declared NOT NULL; oldest first via SQL over a view."""
    R.strict_people(R.good_people(space_people(spark, folder))).createOrReplaceTempView(view)
    return spark.sql(f"SELECT id, name, age FROM {view} ORDER BY age DESC, id ASC, name ASC")


def person_names(spark: SparkSession, folder: str) -> DataFrame:
    return R.good_people(space_people(spark, folder)).select("name")


def person_name_age_plus_one(spark: SparkSession, folder: str) -> DataFrame:
    return R.age_plus_one(R.good_people(space_people(spark, folder)))


def persons_over_30(spark: SparkSession, folder: str) -> DataFrame:
    return R.good_people(space_people(spark, folder)).where(F.col("age") > 30)


def persons_over_30_count(spark: SparkSession, folder: str) -> DataFrame:
    return persons_over_30(spark, folder).agg(F.count(F.lit(1)).alias("n"))


def persons_per_age(spark: SparkSession, folder: str) -> DataFrame:
    return R.good_people(space_people(spark, folder)).groupBy("age").agg(F.count(F.lit(1)).alias("count"))


def person_first_rows(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """The first ``n`` good lines in file order (file, then line number): ``pos, id, name, age``."""
    good = space_people(spark, folder).where(F.col("reason").isNull())
    head = good.orderBy("source_file", "line_no").limit(n)
    pos = F.row_number().over(Window.orderBy("source_file", "line_no")).cast("int")
    return head.select(pos.alias("pos"), "id", "name", "age")


def merge_people(spark: SparkSession, parsed: DataFrame, store: str) -> None:
    """Merge parsed person lines into the one current record per id that ``store`` holds.

    Of all lines ever merged, the last good one in file order (file, then line) counts,
    so merging files again, or in another order, changes nothing. Tables of the store:
    ``people`` and ``bad_lines`` (with the reason; a file merged again replaces its own).
    """
    place = ["source_file", "line_no"]
    good = parsed.where(F.col("reason").isNull()).select("id", "name", "age", *place)
    before = latest_load(spark, store, "people")
    known = good if before is None else good.unionByName(before)
    last = known.groupBy("id").agg(F.max(F.struct(*place, "name", "age")).alias("last"))
    add_load(spark, store, {
        "people": last.select("id", "last.name", "last.age", "last.source_file", "last.line_no"),
        "bad_lines": parsed.where(F.col("reason").isNotNull()).select(*place, "line", "reason"),
        "files": parsed.select("source_file").distinct(),
    })


def person_current_records(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """One current record per id after merging the comma files, then the space files.

    Without a ``store`` a new one is made in the shared folder. Columns: ``id, name, age,
    source_file, line_no``.
    """
    store = store or scratch_path(spark, "current-people")
    for parsed in (comma_people(spark, folder), space_people(spark, folder)):
        merge_people(spark, parsed, store)
    return latest_load(spark, store, "people")


def person_filter_to_db(spark: SparkSession, folder: str, url: str | None = None,
                        properties: Mapping[str, str] | None = None, table: str = "user1",
                        view: str = "t_person_comma", min_age: int = 10, rejects: str | None = None) -> DataFrame:
    """Comma records older than ``min_age``, selected with SQL and appended to ``table``.

    Bad lines are kept in the store ``rejects`` if given (see ``sources.rejects``).

    Without a ``url`` an in-process database is used (local sessions only). The
    selected rows are written once to the shared folder, then inserted and returned.
    """
    if url is None:
        url, properties = in_process_database(spark, "people")
    parsed = comma_people(spark, folder)
    if rejects:
        keep_rejects(spark, parsed, rejects)
    R.good_people(parsed).createOrReplaceTempView(view)
    older = materialize(spark.sql(f"SELECT id, name, age FROM {view} WHERE age > :min_age",
                                  args={"min_age": min_age}), "people-over-10")
    jdbc_append(older, url, table, properties)
    return older


def person_db_roundtrip(spark: SparkSession, folder: str, url: str | None = None,
                        properties: Mapping[str, str] | None = None,
                        table: str = "people", connections: int = 4) -> DataFrame:
    """Append the good comma records to ``table`` and read the table back, in ranges of
    ``id`` over several ``connections``."""
    if url is None:
        url, properties = in_process_database(spark, "people")
    jdbc_append(person_records_comma(spark, folder), url, table, properties)
    ids = jdbc_read(spark, url, table, properties).agg(F.min("id").alias("low"), F.max("id").alias("high")).first()
    ranges = {} if ids.low is None else {
        "partition_column": "id", "lower_bound": ids.low, "upper_bound": ids.high + 1, "num_partitions": connections}
    return jdbc_read(spark, url, table, properties, **ranges).select("id", "name", "age")


def load_people_table(spark: SparkSession, folder: str, table: str, times: int = 1) -> DataFrame:
    """Create the comma-delimited table if missing, load the comma files ``times`` times
    (each load appends) and read the table by name."""
    create_delimited_table(spark, table, PERSON_COLUMNS_DDL, ",")
    rows = R.delimited_table_rows(_lines(spark, folder, COMMA_FOLDER), ",")
    for _ in range(times):
        append_rows(rows, table)
    return spark.table(table)


def person_catalog_load(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Load the comma files into catalog table ``user`` (in a new database unless named)."""
    return load_people_table(spark, folder, table or f"{fresh_database(spark)}.`user`", 1)


def person_catalog_load_twice(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    return load_people_table(spark, folder, table or f"{fresh_database(spark)}.`user`", 2)


# DuckDB statements over the same tables, stating what the jobs return.
_PEOPLE_CTE = r"""
WITH pl AS (
  SELECT source_file, line_no, line,
         CASE WHEN source_file LIKE 'people/comma/%' THEN ',' ELSE ' ' END AS sep
  FROM person_lines
  WHERE source_file LIKE 'people/comma/%' OR source_file LIKE 'people/space/%'),
pf AS (
  SELECT *, CASE WHEN line = '' THEN [''] WHEN rtrim(line, sep) = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(line, sep), sep) END AS f
  FROM pl),
pp AS (
  SELECT source_file, line_no, line, sep, len(f) AS n,
         TRY_CAST(regexp_extract(f[1], '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS id,
         f[2] AS name,
         TRY_CAST(regexp_extract(f[3], '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS age
  FROM pf),
pr AS (
  SELECT *, CASE WHEN n < 3 THEN 'too_few_fields' WHEN id IS NULL THEN 'bad_id'
                 WHEN age IS NULL THEN 'bad_age' END AS reason
  FROM pp),
comma_good AS (SELECT id, name, age FROM pr WHERE sep = ',' AND reason IS NULL),
space_good AS (SELECT source_file, line_no, id, name, age FROM pr WHERE sep = ' ' AND reason IS NULL)
"""

PERSON_RECORDS_COMMA_SQL = _PEOPLE_CTE + "SELECT id, name, age FROM comma_good"

PERSON_PARSE_NULL_BAD_SQL = _PEOPLE_CTE + "SELECT id, name, age FROM pr WHERE sep = ','"

PERSON_BAD_ROWS_SQL = _PEOPLE_CTE + "SELECT source_file, line_no, line, reason FROM pr WHERE reason IS NOT NULL"

PERSON_SPACE_VIEW_SQL = _PEOPLE_CTE + "SELECT id, name, age FROM space_good"

PERSON_STRICT_SORTED_SQL = _PEOPLE_CTE + "SELECT id, name, age FROM space_good ORDER BY age DESC, id, name"

PERSON_NAMES_SQL = _PEOPLE_CTE + "SELECT name FROM space_good"

PERSON_NAME_AGE_PLUS_ONE_SQL = _PEOPLE_CTE + "SELECT name, age + 1 AS age_plus_one FROM space_good"

PERSONS_OVER_30_SQL = _PEOPLE_CTE + "SELECT id, name, age FROM space_good WHERE age > 30"

PERSONS_OVER_30_COUNT_SQL = _PEOPLE_CTE + "SELECT count(*)::BIGINT AS n FROM space_good WHERE age > 30"

PERSONS_PER_AGE_SQL = _PEOPLE_CTE + "SELECT age, count(*)::BIGINT AS count FROM space_good GROUP BY age"

PERSON_FIRST_ROWS_SQL = _PEOPLE_CTE + """
SELECT CAST(row_number() OVER (ORDER BY source_file, line_no) AS INTEGER) AS pos, id, name, age
FROM space_good ORDER BY source_file, line_no LIMIT 3
"""

PERSON_CURRENT_RECORDS_SQL = _PEOPLE_CTE + """
SELECT id, unnest(arg_max({'name': name, 'age': age, 'source_file': source_file, 'line_no': line_no}, (source_file, line_no)))
FROM pr WHERE reason IS NULL GROUP BY id
"""

PERSON_FILTER_TO_DB_SQL = _PEOPLE_CTE + "SELECT id, name, age FROM comma_good WHERE age > 10"

PERSON_DB_ROUNDTRIP_SQL = PERSON_RECORDS_COMMA_SQL

PERSON_CATALOG_LOAD_SQL = r"""
WITH c AS (
  SELECT string_split(line, ',') AS f FROM person_lines
  WHERE source_file LIKE 'people/comma/%' AND line <> '')
SELECT TRY_CAST(regexp_extract(f[1], '^([+-]?[0-9]+)$', 1) AS INTEGER) AS id,
       f[2] AS name,
       TRY_CAST(regexp_extract(f[3], '^([+-]?[0-9]+)$', 1) AS INTEGER) AS age
FROM c
"""

PERSON_CATALOG_LOAD_TWICE_SQL = (
    "SELECT * FROM (" + PERSON_CATALOG_LOAD_SQL + ") UNION ALL SELECT * FROM (" + PERSON_CATALOG_LOAD_SQL + ")"
)
