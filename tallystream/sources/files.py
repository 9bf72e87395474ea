"""Batch file sources.

Log and prose folders arrive either as raw text files (one row per line) or as
tables that already carry the file name and position of each line. Both forms end
up as DataFrames of lines; nothing here parses the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_text_folder(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """One row per line of every text file under ``path``, empty lines included.

    Columns: ``path`` (the file), ``value`` (the line without its line break).
    Lines end at ``line_sep`` only, so a carriage return before it stays in the
    line. Splitting of large files across tasks is left to the text source.
    """
    return spark.read.option("lineSep", line_sep).text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("value")
    )
