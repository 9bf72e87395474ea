"""Word counts over line streams: per batch, running, windowed, ranked.

Every job takes a streaming DataFrame of lines (``value`` text plus a time
column), a sink folder and a checkpoint folder, and returns the started
``StreamingQuery``. ``trigger`` is passed to ``DataStreamWriter.trigger`` (for
example ``{"processingTime": "1 second"}`` live, ``{"availableNow": True}`` to
drain what is there and stop). Restarting a job with the same checkpoint resumes
where it stopped: source offsets, processed files and state are kept there.

For very large vocabularies, run stateful jobs (running counts, distinct clients) with the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``) so state is not held on the heap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tallystream.functions.text import split_words
from tallystream.functions.times import floor_to_seconds
from tallystream.operators.words import rank_within, word_counts
from tallystream.streaming.sinks import (
    increments_writer,
    merged_counts,
    read_file_sink,
    read_increments,
    read_snapshot,
    snapshot_writer,
)

BATCH_COUNT_SCHEMA = T.StructType([
    T.StructField("batch_start", T.TimestampType()),
    T.StructField("word", T.StringType()),
    T.StructField("count", T.LongType()),
])
WORD_COUNT_SCHEMA = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("count", T.LongType()),
])
WINDOW_COUNT_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("word", T.StringType()),
    T.StructField("count", T.LongType()),
])


def stream_words(lines: DataFrame, line_col: str = "value", time_col: str = "timestamp") -> DataFrame:
    """One row per word occurrence: ``ts, word``. A NULL line gives no words."""
    return lines.select(F.col(time_col).alias("ts"), F.explode(split_words(line_col)).alias("word"))


def _writer(df: DataFrame, checkpoint: str, trigger: dict | None, name: str | None):
    w = df.writeStream.option("checkpointLocation", checkpoint)
    if trigger:
        w = w.trigger(**trigger)
    if name:
        w = w.queryName(name)
    return w


def start_batch_word_count(lines: DataFrame, sink: str, checkpoint: str, interval_seconds: int = 1,
                           trigger: dict | None = None, print_rows: int | None = None,
                           line_col: str = "value", time_col: str = "timestamp",
                           name: str | None = None) -> StreamingQuery:
    """Count words per ``interval_seconds`` batch of arrival time, with no state kept
    between micro-batches: ``batch_start, word, count`` increments."""

    def compute(batch: DataFrame) -> DataFrame:
        words = stream_words(batch, line_col, time_col).withColumn(
            "batch_start", floor_to_seconds("ts", interval_seconds))
        return word_counts(words, by=("batch_start",))

    return _writer(lines, checkpoint, trigger, name).foreachBatch(
        increments_writer(compute, sink, print_rows)).start()


def read_batch_word_counts(spark: SparkSession, sink: str, keys: Sequence[str] = ("batch_start", "word")) -> DataFrame:
    """``*keys, count`` over everything the job has written: by batch and word, or by ``("word",)`` over all batches."""
    return merged_counts(spark, sink, BATCH_COUNT_SCHEMA, keys, "count")


def start_running_word_count(lines: DataFrame, sink: str, checkpoint: str, output_mode: str = "complete",
                             trigger: dict | None = None, print_rows: int | None = None,
                             line_col: str = "value", name: str | None = None) -> StreamingQuery:
    """Running total of every word since the first run; totals live in the state store.

    ``complete`` replaces the table at ``sink`` with all totals after each batch;
    ``update`` appends, per batch, only the totals that changed (``batch_id, word,
    count`` rows under ``sink``).
    """
    words = lines.select(F.explode(split_words(line_col)).alias("word"))
    totals = word_counts(words)
    w = _writer(totals, checkpoint, trigger, name).outputMode(output_mode)
    if output_mode == "complete":
        return w.foreachBatch(snapshot_writer(sink, print_rows)).start()
    if output_mode == "update":
        return w.foreachBatch(increments_writer(lambda b: b, sink, print_rows)).start()
    raise ValueError("output_mode must be 'complete' or 'update'")


def read_running_word_count(spark: SparkSession, sink: str) -> DataFrame:
    return read_snapshot(spark, sink, WORD_COUNT_SCHEMA)


def read_word_count_changes(spark: SparkSession, sink: str) -> DataFrame:
    """``batch_id, word, count``: the totals emitted by each batch in update mode."""
    return read_increments(spark, sink, WORD_COUNT_SCHEMA).select("batch_id", "word", "count")


def latest_totals(changes: DataFrame) -> DataFrame:
    """Current totals from update-mode changes: each word's last emitted value."""
    last = F.max_by(F.col("count"), F.col("batch_id"))
    return changes.groupBy("word").agg(last.alias("count"))


def _window_start(time_col: str, length_seconds: int, slide_seconds: int | None):
    slide = slide_seconds or length_seconds
    return F.window(time_col, f"{length_seconds} seconds", f"{slide} seconds").start


def window_word_counts(lines: DataFrame, length_seconds: int, slide_seconds: int | None,
                       line_col: str, time_col: str) -> DataFrame:
    """``window_start, word, count`` over the lines of one batch."""
    words = stream_words(lines, line_col, time_col)
    windows = words.select(_window_start("ts", length_seconds, slide_seconds).alias("window_start"), "word")
    return word_counts(windows, by=("window_start",))


def start_window_word_count(lines: DataFrame, sink: str, checkpoint: str, length_seconds: int = 10,
                            slide_seconds: int | None = None, trigger: dict | None = None,
                            print_rows: int | None = None, line_col: str = "value",
                            time_col: str = "timestamp", name: str | None = None) -> StreamingQuery:
    """Words per epoch-aligned window of ``length_seconds``, every ``slide_seconds``
    (tumbling when not given). A row counts in every window holding its time, late
    rows included: each batch writes its own counts and readers sum them."""

    def compute(batch: DataFrame) -> DataFrame:
        return window_word_counts(batch, length_seconds, slide_seconds, line_col, time_col)

    return _writer(lines, checkpoint, trigger, name).foreachBatch(
        increments_writer(compute, sink, print_rows)).start()


def read_window_word_counts(spark: SparkSession, sink: str) -> DataFrame:
    return merged_counts(spark, sink, WINDOW_COUNT_SCHEMA, ("window_start", "word"), "count")


def start_hot_words(lines: DataFrame, sink: str, checkpoint: str, length_seconds: int = 10,
                    slide_seconds: int | None = None, k: int = 3, trigger: dict | None = None,
                    line_col: str = "value", time_col: str = "timestamp",
                    name: str | None = None) -> StreamingQuery:
    """Count the words of each window, and after every batch print the ``k`` most frequent
    ones of all windows that the batch has changed (ties by word).

    Each batch writes its own counts, as ``start_window_word_count`` does, so late rows
    count and no window stays in state. ``read_hot_words`` ranks what is stored.
    """

    def compute(batch: DataFrame) -> DataFrame:
        return window_word_counts(batch, length_seconds, slide_seconds, line_col, time_col)

    def print_top(changed: DataFrame) -> None:
        for line in hot_word_lines(changed, sink, k).toLocalIterator():
            print(line.text)

    return _writer(lines, checkpoint, trigger, name).foreachBatch(
        increments_writer(compute, sink, after=print_top)).start()


def hot_word_lines(changed: DataFrame, sink: str, k: int) -> DataFrame:
    """One line of ``text`` for each window in ``changed``, in order: its ``k`` most frequent words so far."""
    windows = changed.select("window_start").distinct()
    first, last = windows.agg(F.min("window_start"), F.max("window_start")).first()
    stored = read_increments(changed.sparkSession, sink, WINDOW_COUNT_SCHEMA)
    if first is not None:  # lets the scan skip the files of other times
        stored = stored.where(F.col("window_start").between(first, last))
    counts = (stored.join(windows, "window_start", "left_semi")
              .groupBy("window_start", "word").agg(F.sum("count").alias("count")))
    top = rank_within(counts, ("window_start",), k).groupBy("window_start").agg(
        F.sort_array(F.collect_list(F.struct("rank", "word", "count"))).alias("top"))
    words = F.array_join(F.transform("top", lambda t: F.concat_ws(" ", t["word"], t["count"])), ", ")
    return top.orderBy("window_start").select(F.concat_ws("  ", "window_start", words).alias("text"))


def read_hot_words(spark: SparkSession, sink: str, k: int | None = 3) -> DataFrame:
    """``window_start, rank, word, count`` with ``rank <= k`` (all ranks when ``k`` is None)."""
    return rank_within(read_window_word_counts(spark, sink), ("window_start",), k)


def read_rising_words(spark: SparkSession, sink: str, k: int = 3, length_seconds: int = 3600) -> DataFrame:
    """The ``k`` words of each tumbling window whose count rose most over the window before.

    Reads what ``start_window_word_count`` has stored for windows of ``length_seconds``.
    Ties go to the smaller word; words that did not rise are left out. Columns:
    ``window_start, rank, word, count, previous_count``.
    """
    counts = read_window_word_counts(spark, sink)
    # a word has one row per window, so none fills a task
    by_word = Window.partitionBy("word").orderBy("window_start")
    follows = F.unix_seconds("window_start") - F.unix_seconds(F.lag("window_start").over(by_word)) == length_seconds
    risen = counts.withColumn("previous_count", F.when(follows, F.lag("count").over(by_word)).otherwise(F.lit(0)))
    risen = risen.withColumn("rise", F.col("count") - F.col("previous_count")).where("rise > 0")
    rank = F.row_number().over(Window.partitionBy("window_start").orderBy(F.desc("rise"), "word"))
    return risen.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k).select(
        "window_start", "rank", "word", "count", "previous_count")


def start_event_time_word_count(lines: DataFrame, sink: str, checkpoint: str, length_seconds: int = 10,
                                watermark_delay: str = "0 seconds", trigger: dict | None = None,
                                line_col: str = "value", time_col: str = "timestamp",
                                name: str | None = None) -> StreamingQuery:
    """Windowed counts by event time, emitted once per window when the watermark
    passes its end; rows older than the watermark are dropped. Written with the
    exactly-once file sink (append mode)."""
    words = stream_words(lines, line_col, time_col).withWatermark("ts", watermark_delay)
    counts = (words.groupBy(F.window("ts", f"{length_seconds} seconds"), "word")
              .agg(F.count(F.lit(1)).alias("count"))
              .select(F.col("window.start").alias("window_start"), "word", "count"))
    return (_writer(counts, checkpoint, trigger, name).outputMode("append")
            .format("parquet").option("path", sink).start())


def read_event_time_word_count(spark: SparkSession, sink: str) -> DataFrame:
    return read_file_sink(spark, sink, WINDOW_COUNT_SCHEMA)
