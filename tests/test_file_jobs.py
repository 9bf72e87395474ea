"""Jobs over raw text folders: each table is written out as text files and read back."""

from __future__ import annotations

import dataclasses
import os
import tempfile

import pytest
from pyspark.errors import PySparkException

from tallystream.__main__ import main
from tallystream.plans import file_jobs, text_jobs, weblog_jobs
from tallystream.sources.catalog import fresh_database
from tests.oracle import assert_same_rows, duck


def _write_text_files(folder: str, table: str, file_col: str, order_col: str, line_col: str) -> str:
    """Write a line table as text files, one per file name, lines in order."""
    out = tempfile.mkdtemp(prefix=f"text-{table}-")
    _, rows = duck(folder, f"SELECT {file_col} AS f, {line_col} FROM {table} ORDER BY 1, {order_col}")
    files: dict[str, list[str]] = {}
    for name, line in rows:
        files.setdefault(str(name), []).append(line)
    for i, (name, lines) in enumerate(sorted(files.items())):
        with open(os.path.join(out, f"f{i:05d}.txt"), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
    return out


@pytest.fixture(scope="module")
def text_dirs(sf001):
    return {
        "text": _write_text_files(sf001, "text_lines", "doc_path", "line_no", "line"),
        "access": _write_text_files(sf001, "access_log", "log_file", "byte_offset", "line"),
        "requests": _write_text_files(sf001, "request_log", "log_file", "byte_offset", "line"),
        "segments": _write_text_files(sf001, "ip_segments", "line_no // 1000000", "line_no", "line"),
    }


def test_text_folder_reads_every_line(spark, sf001, text_dirs):
    from tallystream.sources.files import read_text_folder

    assert read_text_folder(spark, text_dirs["text"]).count() == duck(sf001, "SELECT count(*) FROM text_lines")[1][0][0]


def test_word_count_job(spark, sf001, text_dirs):
    assert_same_rows(file_jobs.word_count_job(spark, text_dirs["text"]), sf001,
                     text_jobs.WORD_COUNT_SORTED_SQL, ordered=True)


def test_page_view_and_visitor_jobs(spark, sf001, text_dirs):
    assert_same_rows(file_jobs.page_view_job(spark, text_dirs["access"]), sf001, weblog_jobs.PAGE_VIEWS_SQL)
    assert_same_rows(file_jobs.unique_visitor_job(spark, text_dirs["access"]), sf001,
                     weblog_jobs.UNIQUE_VISITORS_SQL)


@dataclasses.dataclass
class Person:
    id: int
    name: str
    age: int


@pytest.fixture()
def people_dir():
    d = tempfile.mkdtemp(prefix="people-")
    # Person lines made up for the test, the last one too short.
    with open(os.path.join(d, "p.txt"), "w") as fh:
        fh.write("1,ana,10\n2,bo,30\n3,cy,31\n4,di,31,extra\n5,ed\n")
    return d


def test_record_job_modes(spark, people_dir):
    good = file_jobs.record_job(spark, people_dir, ",", Person)
    assert sorted(tuple(r) for r in good.collect()) == [(1, "ana", 10), (2, "bo", 30), (3, "cy", 31), (4, "di", 31)]
    assert {f.name: f.nullable for f in good.schema.fields} == {"id": False, "name": True, "age": False}
    nulls = file_jobs.record_job(spark, people_dir, ",", Person, "null").collect()
    assert len(nulls) == 5 and tuple(nulls[-1]) == (5, "ed", None)
    with pytest.raises(PySparkException):
        file_jobs.record_job(spark, people_dir, ",", Person, "fail").collect()
    rejects = file_jobs.record_rejects_job(spark, people_dir, ",", Person).collect()
    assert [(r.line, r.reason) for r in rejects] == [("5,ed", "too_few_fields")]


def test_person_sql_and_table_jobs(spark, people_dir):
    over = file_jobs.person_sql_job(spark, people_dir, ",", "SELECT id FROM t_person WHERE age > :n", args={"n": 30})
    assert sorted(r.id for r in over.collect()) == [3, 4]
    table = f"{fresh_database(spark)}.people"
    assert file_jobs.person_table_job(spark, people_dir, table).count() == 5
    assert file_jobs.person_table_job(spark, people_dir, table).count() == 10


def test_command_line_writes_a_table(spark, people_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "words")
    main(["words", people_dir, "--out", out])
    assert spark.read.parquet(out).count() == 5
