"""Session helpers: where a job may write its intermediate tables.

Spark jobs that cut lineage (materialized tables, streaming checkpoints, sinks that
are read back) write under the shared folder named by ``spark.checkpoint.dir``. The
setting is read from the session; a local session without it gets a private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    On a cluster the folder must be configured (``spark.checkpoint.dir``), because
    every executor has to reach it. Only a ``local`` master may fall back to a
    folder of its own, which is then registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster job needs a shared folder for "
            "checkpoints and intermediate tables"
        )
    local = tempfile.mkdtemp(prefix="tallystream-")
    sc.setCheckpointDir(local)
    return (sc.getCheckpointDir() or local).rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/tallystream/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and return the re-read table.

    Used where a result feeds more than one action (for example, a report that is
    both written to a database and returned): the plan runs once, lineage is cut,
    and a lost executor only costs re-reading files, not recomputing the job.
    Spark reads thousands of rows of a file at once; where single rows take megabytes,
    ``rows_per_file`` bounds how many that can be.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file).parquet(path)
    return spark.read.parquet(path)
