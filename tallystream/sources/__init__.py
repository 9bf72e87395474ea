"""Readers and writers: text folders, Parquet tables, JDBC, catalog tables, streams."""
