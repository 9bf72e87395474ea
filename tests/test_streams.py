"""Streaming jobs on a small word stream written one file per batch, and on the tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import types as T

from tallystream.plans import stream_jobs
from tallystream.sources.streams import replay_files
from tallystream.streaming import devicestreams as DS
from tallystream.streaming import wordstreams as WS
from tallystream.streaming.sinks import run_until_done
from tests.oracle import assert_same_rows

LINE_SCHEMA = T.StructType([T.StructField("value", T.StringType()), T.StructField("timestamp", T.TimestampType())])
# A word stream made up for the test: (seconds since the epoch, line) per file.
BATCHES = [
    [(1, "a b a"), (9, "c d a b")],
    [(10, "b c")],
    [(25, "e")],
    [(26, "e")],
    [(2, "late")],
]
DRAIN = {"availableNow": True}


def _epoch(s: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s)


def _write_batches(folder: str, batches) -> None:
    os.makedirs(folder, exist_ok=True)
    now = time.time() - 1000
    for i, rows in batches:
        table = pa.table({
            "value": [r[1] for r in rows],
            "timestamp": pa.array([r[0] * 1_000_000 for r in rows], pa.timestamp("us", tz="UTC")),
        })
        path = os.path.join(folder, f"batch-{i}.parquet")
        pq.write_table(table, path)
        os.utime(path, (now + i, now + i))


@pytest.fixture()
def run_dirs():
    base = tempfile.mkdtemp(prefix="stream-test-")
    return base + "/inbox", base + "/sink", base + "/checkpoint"


def _lines(spark, inbox):
    return replay_files(spark, inbox, LINE_SCHEMA, max_files_per_trigger=1)


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_batch_counts_keep_no_state(spark, run_dirs):
    inbox, sink, ck = run_dirs
    _write_batches(inbox, enumerate(BATCHES))
    run_until_done(WS.start_batch_word_count(_lines(spark, inbox), sink, ck, 1, DRAIN))
    counts = WS.read_batch_word_counts(spark, sink)
    assert _rows(counts.where("batch_start = timestamp'1970-01-01 00:00:10'"), "word", "count") == [("b", 1), ("c", 1)]
    totals = WS.read_batch_word_counts(spark, sink, ("word",))
    assert totals._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert _rows(totals, "word", "count") == [("a", 3), ("b", 3), ("c", 2), ("d", 1), ("e", 2), ("late", 1)]


def test_running_totals_and_restart(spark, run_dirs):
    inbox, sink, ck = run_dirs
    _write_batches(inbox, list(enumerate(BATCHES))[:2])
    run_until_done(WS.start_running_word_count(_lines(spark, inbox), sink, ck, "complete", DRAIN))
    after_one = _rows(WS.read_running_word_count(spark, sink), "word", "count")
    assert after_one == [("a", 3), ("b", 3), ("c", 2), ("d", 1)]
    _write_batches(inbox, list(enumerate(BATCHES))[2:])
    run_until_done(WS.start_running_word_count(_lines(spark, inbox), sink, ck, "complete", DRAIN))
    assert _rows(WS.read_running_word_count(spark, sink), "word", "count") == [
        ("a", 3), ("b", 3), ("c", 2), ("d", 1), ("e", 2), ("late", 1)]


def test_update_mode_emits_changed_totals(spark, run_dirs):
    inbox, sink, ck = run_dirs
    _write_batches(inbox, enumerate(BATCHES))
    run_until_done(WS.start_running_word_count(_lines(spark, inbox), sink, ck, "update", DRAIN))
    changes = WS.read_word_count_changes(spark, sink)
    assert _rows(changes.where("batch_id = 1"), "word", "count") == [("b", 3), ("c", 2)]
    assert _rows(WS.latest_totals(changes), "word", "count")[-1] == ("late", 1)


def test_event_time_windows_close_with_the_watermark(spark, run_dirs):
    inbox, sink, ck = run_dirs
    _write_batches(inbox, enumerate(BATCHES))
    run_until_done(WS.start_event_time_word_count(_lines(spark, inbox), sink, ck, 10, "0 seconds", DRAIN))
    got = _rows(WS.read_event_time_word_count(spark, sink), "window_start", "word", "count")
    assert got == [(_epoch(0), "a", 3), (_epoch(0), "b", 2), (_epoch(0), "c", 1), (_epoch(0), "d", 1),
                   (_epoch(10), "b", 1), (_epoch(10), "c", 1)]


def test_windows_count_late_rows(spark, run_dirs):
    inbox, sink, ck = run_dirs
    _write_batches(inbox, enumerate(BATCHES))
    run_until_done(WS.start_window_word_count(_lines(spark, inbox), sink, ck, 10, None, DRAIN))
    got = _rows(WS.read_window_word_counts(spark, sink), "window_start", "word", "count")
    assert (_epoch(0), "late", 1) in got and (_epoch(20), "e", 2) in got and (_epoch(0), "a", 3) in got


def test_sliding_windows(spark, run_dirs):
    inbox, sink, ck = run_dirs
    _write_batches(inbox, enumerate(BATCHES))
    run_until_done(WS.start_window_word_count(_lines(spark, inbox), sink, ck, 10, 5, DRAIN))
    got = _rows(WS.read_window_word_counts(spark, sink).where("word = 'b'"), "window_start", "count")
    assert got == [(_epoch(-5), 1), (_epoch(0), 2), (_epoch(5), 2), (_epoch(10), 1)]


def test_hot_words_rank_each_window(spark, run_dirs):
    inbox, sink, ck = run_dirs
    _write_batches(inbox, enumerate(BATCHES))
    run_until_done(WS.start_hot_words(_lines(spark, inbox), sink, ck, 10, None, 3, DRAIN))
    top = WS.read_hot_words(spark, sink, 3).where("window_start = timestamp'1970-01-01 00:00:00'")
    assert _rows(top, "rank", "word", "count") == [(1, "a", 3), (2, "b", 2), (3, "c", 1)]
    full = WS.read_hot_words(spark, sink, None).where("window_start = timestamp'1970-01-01 00:00:00'")
    assert _rows(full, "rank", "word")[3:] == [(4, "d"), (5, "late")]


def test_silences_show_while_they_last_and_late_messages_split_them(spark, run_dirs):
    inbox, sink, ck = run_dirs
    # Made-up messages, the line being the device: x falls silent at 1:00, y keeps sending.
    hours = [[(3600, "x"), (3600, "y"), (10800, "y")], [(10801, "y")], [(18000, "x"), (14000, "y")], [(9000, "x"), (9000, "x"), (18001, "y")]]
    seen = []
    for number, rows in enumerate(hours):
        _write_batches(inbox, [(number, rows)])
        messages = replay_files(spark, inbox, LINE_SCHEMA).selectExpr("CAST(value AS BINARY) AS key", "timestamp")
        run_until_done(DS.start_device_activity(messages, sink, ck, DRAIN))
        seen.append(_rows(DS.read_silences(spark, sink), "device", "silent_from", "silent_until"))
    x = _epoch(3600)
    assert seen == [[], [("x", x, None)], [("x", x, _epoch(18000))], [("x", _epoch(9000), _epoch(18000))]]


def test_rising_words_count_late_rows_and_survive_a_restart(spark, run_dirs):
    inbox, sink, ck = run_dirs
    # Made-up lines in three hours; the last file is late and belongs to the first hour.
    hours = [[(0, "a a b"), (3600, "a a a b b c c")], [(3601, "b"), (7200, "c d")], [(10, "c c c c")]]
    for phase in (enumerate(hours[:1]), list(enumerate(hours))[1:]):
        _write_batches(inbox, phase)
        run_until_done(WS.start_window_word_count(_lines(spark, inbox), sink, ck, 3600, None, DRAIN))
    got = _rows(WS.read_rising_words(spark, sink, 2), "window_start", "rank", "word", "count", "previous_count")
    assert got == [(_epoch(0), 1, "c", 4, 0), (_epoch(0), 2, "a", 2, 0), (_epoch(3600), 1, "b", 3, 1), (_epoch(3600), 2, "a", 3, 2),
                   (_epoch(7200), 1, "d", 1, 0)]


CASES = ["socket_batch_word_count", "kafka_batch_word_count", "running_word_count", "windowed_word_count",
         "sliding_word_count", "hot_words_per_window", "hot_words_full_ranking", "sliding_hot_words",
         "feed_message_decode", "request_stream_views_per_minute", "request_stream_location_counts",
         "running_unique_clients_stream", "rising_words_per_hour",
         "device_silences"]


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_drained_jobs_match_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    assert_same_rows(getattr(stream_jobs, name)(spark, folder), folder, getattr(stream_jobs, name.upper() + "_SQL"))


def test_approximate_running_clients(spark, odd):
    exact = stream_jobs.running_unique_clients_stream(spark, odd).first()[0]
    est = stream_jobs.approx_running_unique_clients_stream(spark, odd).first()[0]
    assert abs(est - exact) <= 0.05 * exact


def test_compaction_keeps_the_counts(spark, run_dirs):
    from tallystream.streaming.sinks import compact_increments, merged_counts

    inbox, sink, ck = run_dirs
    _write_batches(inbox, list(enumerate(BATCHES))[:3])
    run_until_done(WS.start_window_word_count(_lines(spark, inbox), sink, ck, 10, None, DRAIN))
    keys = ("window_start", "word")
    out = sink + "-compacted"
    assert compact_increments(spark, sink, WS.WINDOW_COUNT_SCHEMA, keys, "count", out) == 2
    _write_batches(inbox, list(enumerate(BATCHES))[3:])
    run_until_done(WS.start_window_word_count(_lines(spark, inbox), sink, ck, 10, None, DRAIN))
    with_base = merged_counts(spark, sink, WS.WINDOW_COUNT_SCHEMA, keys, "count", compacted=out)
    plain = WS.read_window_word_counts(spark, sink)
    assert _rows(with_base, "window_start", "word", "count") == _rows(plain, "window_start", "word", "count")
    out2 = sink + "-compacted-2"
    assert compact_increments(spark, sink, WS.WINDOW_COUNT_SCHEMA, keys, "count", out2, previous=out) == 4
    again = merged_counts(spark, sink, WS.WINDOW_COUNT_SCHEMA, keys, "count", compacted=out2)
    assert _rows(again, "window_start", "word", "count") == _rows(plain, "window_start", "word", "count")


def test_sinks_without_batches_are_empty_and_wrong_paths_fail(spark, run_dirs):
    inbox, sink, ck = run_dirs
    os.makedirs(inbox)
    run_until_done(WS.start_window_word_count(_lines(spark, inbox), sink, ck, 10, None, DRAIN))
    run_until_done(WS.start_running_word_count(_lines(spark, inbox), sink + "-totals", ck + "-totals", trigger=DRAIN))
    assert WS.read_window_word_counts(spark, sink).count() == WS.read_running_word_count(spark, sink + "-totals").count() == 0
    for read in (WS.read_window_word_counts, WS.read_running_word_count, WS.read_event_time_word_count):
        with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
            read(spark, sink + "-elsewhere").count()


def test_hot_words_print_every_window_that_a_batch_changes(spark, run_dirs, capsys):
    inbox, sink, ck = run_dirs
    _write_batches(inbox, [(0, [(10 * i, f"old{i} x") for i in range(30)]), (1, [(500, "d c b a d"), (20, "x new")])])
    run_until_done(WS.start_hot_words(_lines(spark, inbox), sink, ck, trigger=DRAIN))
    first, last = (part.splitlines()[1:] for part in capsys.readouterr().out.split("-------- batch ")[1:3])
    assert len(first) == 30 and first[0] == "1970-01-01 00:00:00  old0 1, x 1"
    assert last == ["1970-01-01 00:00:20  x 2, new 1, old2 1", "1970-01-01 00:08:20  d 2, a 1, b 1"]


def test_batch_counts_print_every_batch(spark, run_dirs, capsys):
    inbox, sink, ck = run_dirs
    _write_batches(inbox, [(0, [(1, "a a")]), (1, [(2, "b")])])
    run_until_done(WS.start_batch_word_count(_lines(spark, inbox), sink, ck, 1, DRAIN, print_rows=5))
    shown = [[line for line in part.splitlines() if line.startswith("|1970")] for part in capsys.readouterr().out.split("-------- batch ")[1:]]
    assert shown == [["|1970-01-01 00:00:01|a   |2    |"], ["|1970-01-01 00:00:02|b   |1    |"]]


def test_drained_event_time_windows_are_the_closed_ones(spark, sf001):
    # One micro-batch reads the whole table; the watermark then moves to the latest
    # time and closes every window that ends at or before it.
    got = stream_jobs.event_time_word_count_append(spark, sf001)
    closed_sql = stream_jobs.WINDOWED_WORD_COUNT_SQL.replace(
        "GROUP BY ALL",
        "GROUP BY ALL HAVING max(make_timestamp((us // 10000000) * 10000000 + 10000000)) "
        "<= (SELECT max(timestamp)::TIMESTAMP FROM feed_messages)")
    assert_same_rows(got, sf001, closed_sql)


def test_update_mode_changes_fold_back_to_the_totals(spark, sf001):
    changes = stream_jobs.running_word_count_update_mode(spark, sf001)
    assert_same_rows(WS.latest_totals(changes).select("word", "count"), sf001, stream_jobs.RUNNING_WORD_COUNT_SQL)


def test_console_sink_runs_every_batch(spark, run_dirs):
    from tallystream.streaming.sinks import start_console

    inbox, _, ck = run_dirs
    _write_batches(inbox, list(enumerate(BATCHES))[:2])
    query = start_console(WS.stream_words(_lines(spark, inbox)), ck, rows=10, trigger=DRAIN)
    run_until_done(query)
    progress = [p for p in query.recentProgress if p["numInputRows"] > 0]
    assert len(progress) == 2
    assert "Console" in progress[0]["sink"]["description"]


class RecordedReader:
    """Stands in for a session and its stream reader, and notes what it is asked for."""

    def __init__(self):
        self.readStream, self.asked = self, {}

    def format(self, name):
        self.asked["format"] = name
        return self

    def option(self, name, value):
        self.asked[name] = value
        return self

    def load(self):
        return self.asked


def test_live_readers_ask_for_the_right_source():
    from tallystream.sources.streams import kafka_messages, socket_lines

    assert socket_lines(RecordedReader(), "logs.example", 9999) == {
        "format": "socket", "host": "logs.example", "port": 9999, "includeTimestamp": True}
    assert kafka_messages(RecordedReader(), "a:1,b:2", "feed,other", "earliest", {"failOnDataLoss": "false"}) == {
        "format": "kafka", "kafka.bootstrap.servers": "a:1,b:2", "subscribe": "feed,other", "startingOffsets": "earliest",
        "failOnDataLoss": "false"}


@pytest.mark.parametrize("job, start, seconds", [
    ("socket_word_count_job", "start_batch_word_count", 1), ("kafka_word_count_job", "start_batch_word_count", 5),
    ("socket_running_count_job", "start_running_word_count", 5), ("socket_hot_words_job", "start_hot_words", 1)])
def test_live_jobs_pass_their_stream_on(spark, monkeypatch, job, start, seconds):
    from tallystream.plans import file_jobs

    stream = spark.readStream.format("rate").load().selectExpr("CAST(CAST(value AS STRING) AS BINARY) AS value", "timestamp")
    started = []
    monkeypatch.setattr(file_jobs, "socket_lines", lambda *a: stream)
    monkeypatch.setattr(file_jobs, "kafka_messages", lambda *a: stream)
    monkeypatch.setattr(file_jobs.WS, start, lambda lines, sink, checkpoint, *a, **k: started.append((lines, sink, checkpoint, [*a, *k.values()])))
    getattr(file_jobs, job)(spark, "host", 9999, "sink", "checkpoint")
    (lines, sink, checkpoint, rest), = started
    assert lines.isStreaming and lines.columns == ["value", "timestamp"] and (sink, checkpoint) == ("sink", "checkpoint")
    assert {"processingTime": f"{seconds} seconds"} in rest


def test_socket_reader_is_lazy(spark):
    from tallystream.sources.streams import socket_lines

    lines = socket_lines(spark, "localhost", 9)
    assert lines.isStreaming and lines.columns == ["value", "timestamp"]
