"""The delimited catalog table with Hive support, in a session of its own process."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile
import textwrap

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = textwrap.dedent('''
    import os, sys
    sys.path.insert(0, {root!r})
    from pyspark.sql import SparkSession
    here = os.getcwd()
    spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
             .config("spark.sql.warehouse.dir", os.path.join(here, "warehouse"))
             .config("spark.hadoop.javax.jdo.option.ConnectionURL",
                     "jdbc:derby:;databaseName=" + os.path.join(here, "metastore_db") + ";create=true")
             .config("spark.driver.extraJavaOptions", "-Dderby.system.home=" + here)
             .enableHiveSupport().getOrCreate())
    if not (spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)):
        spark.sparkContext.setCheckpointDir(os.path.join(here, "checkpoints"))
    assert spark.conf.get("spark.sql.catalogImplementation") == "hive"
    from tallystream.plans import people_jobs
    from tests.oracle import assert_same_rows
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same_rows(people_jobs.person_catalog_load(spark, folder), folder, people_jobs.PERSON_CATALOG_LOAD_SQL)
    assert_same_rows(people_jobs.person_catalog_load_twice(spark, folder), folder,
                     people_jobs.PERSON_CATALOG_LOAD_TWICE_SQL)
    from tallystream.sources.catalog import append_rows, create_delimited_table
    # names made up for the test: carriage return, null marker, backslash, quotes, blanks
    names = ["a" + chr(13) + "b", chr(92) + "N", "back" + chr(92), '"q"', " blank ", "", None]
    create_delimited_table(spark, "exact_names", "id int, name string")
    append_rows(spark.createDataFrame(list(enumerate(names)), "id int, name string"), "exact_names")
    assert [r.name for r in spark.table("exact_names").orderBy("id").collect()] == names
    print("HIVE-TABLE-OK")
''')


def test_hive_text_table_round_trip():
    work = tempfile.mkdtemp(prefix="hive-session-")
    script = os.path.join(work, "run.py")
    with open(script, "w") as fh:
        fh.write(SCRIPT.format(root=ROOT))
    done = subprocess.run([sys.executable, script], cwd=work, capture_output=True, text=True, timeout=600)
    assert "HIVE-TABLE-OK" in done.stdout, done.stderr[-3000:]
