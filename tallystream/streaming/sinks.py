"""Sinks used by the streaming jobs, and readers of what they wrote."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def batch_folder(sink: str, batch_id: int) -> str:
    return f"{sink.rstrip('/')}/batch_id={batch_id}"


def increments_writer(compute: Callable[[DataFrame], DataFrame], sink: str,
                      print_rows: int | None = None,
                      after: Callable[[DataFrame], None] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing ``compute(batch)`` under its batch id.

    Each batch goes to the partition folder ``batch_id=<id>``, overwritten on a
    retry, which makes the write idempotent; readers can prune by batch id. With
    ``print_rows`` the first rows of each batch are printed; ``after`` is called with all
    its stored rows. An empty batch -1 is written at once, so that a sink without
    batches can be told from a wrong path.
    """
    SparkSession.active().range(0).write.mode("ignore").parquet(batch_folder(sink, -1))

    def write(batch: DataFrame, batch_id: int) -> None:
        path = batch_folder(sink, batch_id)
        compute(batch).write.mode("overwrite").parquet(path)
        if print_rows or after:
            print(f"-------- batch {batch_id} --------")
            stored = batch.sparkSession.read.parquet(path)
            if print_rows:
                stored.show(print_rows, truncate=False)
            if after:
                after(stored)

    return write


def snapshot_writer(sink: str, print_rows: int | None = None,
                    transform: Callable[[DataFrame], DataFrame] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function replacing the table at ``sink`` with each batch.

    For ``complete`` output, where every batch carries the whole result. Two folders
    take turns, and a batch is noted under ``finished`` once it is written, so readers
    always find the last whole table.
    """
    SparkSession.active().range(0).write.mode("ignore").parquet(f"{sink}/finished")

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(snapshot_folder(sink, batch_id))
        batch.sparkSession.range(batch_id, batch_id + 1, 1, 1).write.mode("append").parquet(f"{sink}/finished")
        if print_rows:
            print(f"-------- batch {batch_id} --------")
            batch.sparkSession.read.parquet(snapshot_folder(sink, batch_id)).show(print_rows, truncate=False)

    return write


def snapshot_folder(sink: str, batch_id: int) -> str:
    return f"{sink.rstrip('/')}/table-{batch_id % 2}"


def _with_batch_id(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])


def read_increments(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    """All increment rows (``schema`` plus ``batch_id``); empty when nothing was written."""
    return spark.read.schema(_with_batch_id(schema)).option("basePath", sink).parquet(f"{sink}/batch_id=*")


def compact_increments(spark: SparkSession, sink: str, schema: T.StructType, keys: Sequence[str],
                       count_col: str, out: str, previous: str | None = None) -> int | None:
    """Fold the increments written so far (and an earlier compaction) into one table.

    Writes the summed counts to the new folder ``out`` with ``batch_id`` set to the
    last batch folded in, and returns that id (None when there is nothing yet).
    Readers pass ``out`` to ``merged_counts`` and then only read newer batches,
    so reading stays proportional to the data since the last compaction.
    """
    base = read_compacted(spark, previous, schema) if previous else None
    through = None if base is None else base.agg(F.max("batch_id")).first()[0]
    after = -1 if through is None else through
    inc = read_increments(spark, sink, schema).where(F.col("batch_id") > after)
    last = inc.agg(F.max("batch_id")).first()[0]
    if last is None:
        return None
    rows = inc.where(F.col("batch_id") <= last)
    if base is not None:
        rows = rows.unionByName(base)
    merged = rows.groupBy(*keys).agg(F.sum(count_col).cast("bigint").alias(count_col))
    merged.withColumn("batch_id", F.lit(last).cast("bigint")).write.mode("errorifexists").parquet(out)
    return int(last)


def read_compacted(spark: SparkSession, compacted: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(_with_batch_id(schema)).parquet(compacted)


def merged_counts(spark: SparkSession, sink: str, schema: T.StructType, keys: Sequence[str],
                  count_col: str, compacted: str | None = None) -> DataFrame:
    """Current counts: the increments summed per key (after a compaction, if given)."""
    inc = read_increments(spark, sink, schema)
    if compacted:
        base = read_compacted(spark, compacted, schema)
        through = base.agg(F.max("batch_id")).first()[0]
        inc = base.unionByName(inc.where(F.col("batch_id") > (through if through is not None else -1)))
    return inc.groupBy(*keys).agg(F.sum(count_col).cast("bigint").alias(count_col))


def read_snapshot(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    """The table of the last finished batch; empty before the first one."""
    last = spark.read.schema("id long").parquet(f"{sink}/finished").agg(F.max("id")).first()[0]
    return spark.createDataFrame([], schema) if last is None else spark.read.schema(schema).parquet(snapshot_folder(sink, last))


def read_file_sink(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    """All rows that a stream has written with Spark's Parquet file sink."""
    return spark.read.schema(schema).parquet(sink)


def start_console(stream: DataFrame, checkpoint: str, rows: int = 10, output_mode: str = "append",
                  trigger: dict | None = None) -> StreamingQuery:
    """Print the first ``rows`` rows of every micro-batch to standard output."""
    w = (stream.writeStream.format("console").option("numRows", rows).option("truncate", False)
         .option("checkpointLocation", checkpoint).outputMode(output_mode))
    return (w.trigger(**trigger) if trigger else w).start()


def run_until_done(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
