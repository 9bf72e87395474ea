"""Stream sources: line sockets, Kafka topics and replays of stored tables.

All three give streaming DataFrames. Socket lines carry their arrival time;
Kafka (and replayed topic tables) carry Kafka's columns, including the producer
time ``timestamp``. Progress lives in the checkpoint of the query that reads them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Kafka's record columns, as the Kafka source delivers them.
KAFKA_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Newline-delimited text from a TCP server: ``value, timestamp`` (arrival time).

    The socket source keeps no offsets and cannot replay after a failure; use it
    for interactive work, not for jobs that must survive restarts.
    """
    return (spark.readStream.format("socket").option("host", host).option("port", port)
            .option("includeTimestamp", True).load())


def kafka_messages(spark: SparkSession, bootstrap_servers: str, topics: str,
                   starting_offsets: str = "latest", options: Mapping[str, str] | None = None) -> DataFrame:
    """Records of a topic set (comma-separated ``topics``) with Kafka's columns.

    ``starting_offsets`` only applies to a first run; a restarted query resumes
    from the offsets in its checkpoint. Needs the Kafka connector on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topics)
              .option("startingOffsets", starting_offsets))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def replay_files(spark: SparkSession, path: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files under ``path`` (a folder or a glob) as they appear.

    A micro-batch takes all new files, or as many as one of the two limits allows.

    Files already processed are remembered in the query checkpoint, so files added
    later are read by the next run and earlier ones are not read again.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(path)


def message_values(messages: DataFrame) -> DataFrame:
    """Decode message values as UTF-8 text and drop the key: ``value, timestamp``."""
    return messages.select(F.col("value").cast("string").alias("value"), F.col("timestamp"))
