"""Catalog tables of delimited text.

With Hive support the table is a Hive text table of delimited, escaped fields;
otherwise it is a CSV data-source table that keeps values exactly: white space is
kept, values holding quotes are quoted on write and unquoted on read, a quoted
separator stands for NULL and ``""`` for the empty string. Loading appends rows; it never replaces them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tallystream.session import scratch_path


def _hive(spark: SparkSession) -> bool:
    return spark.conf.get("spark.sql.catalogImplementation", "in-memory") == "hive"


def create_delimited_table(spark: SparkSession, name: str, columns_ddl: str, sep: str = ",") -> None:
    """``CREATE TABLE IF NOT EXISTS`` a delimited-text table in the current catalog."""
    if _hive(spark):
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}) "
            "ROW FORMAT SERDE 'org.apache.hadoop.hive.serde2.lazy.LazySimpleSerDe' WITH SERDEPROPERTIES ("
            f"'field.delim' = '{sep}', 'escape.delim' = '\\\\', 'serialization.escape.crlf' = 'true') STORED AS TEXTFILE"
        )
    else:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}) USING csv OPTIONS ("
            f"sep '{sep}', nullValue '{sep}', lineSep '\\n', escape '\"', "
            "ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false', header 'false')"
        )


def append_rows(df: DataFrame, name: str) -> None:
    """Append ``df`` to the table, matching columns by position (like a load)."""
    df.write.insertInto(name, overwrite=False)


def fresh_database(spark: SparkSession, prefix: str = "tallystream") -> str:
    """Create a new, empty database under the shared folder and return its name."""
    db = f"{prefix}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{scratch_path(spark, db)}'")
    return db
