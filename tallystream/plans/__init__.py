"""Whole jobs over the project's tables.

Each report is a function ``(spark, folder) -> DataFrame`` that reads the tables it
needs from ``folder`` (``<folder>/<table>.parquet``) and returns a lazy result.
Where a report can be stated as SQL, a DuckDB statement over the same tables sits
beside it as a module constant; the tests compare the two.
"""
