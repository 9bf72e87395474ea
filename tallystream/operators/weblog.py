"""Page views and visitors of web-server access logs.

The visitor is field 0 of the line split on single spaces with the JVM rules: an
empty line gives the empty visitor, a leading space gives the empty visitor, and
a line of only spaces has no visitor (a bad line). Nothing else is parsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystream.functions.numbers import digits_to_int, digits_to_long
from tallystream.functions.text import first_word
from tallystream.functions.times import floor_to_seconds, parse_access_time, parse_iso_utc
from tallystream.operators.words import approx_distinct_count
from tallystream.session import materialize

# The text between the first '"' and the next one.
_QUOTED = r'^[^"]*"([^"]*)"'


def with_visitor(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``visitor`` (NULL on bad lines)."""
    return lines.withColumn("visitor", first_word(line_col))


def with_hour(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``hour``: the bracketed request time truncated to the UTC hour, or NULL."""
    return lines.withColumn("hour", floor_to_seconds(parse_access_time(line_col), 3600))


def page_views(lines: DataFrame) -> DataFrame:
    """One row, ``pv``: every line counts, blank and malformed ones included."""
    return lines.agg(F.count(F.lit(1)).alias("pv"))


def unique_visitors(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row: ``uv`` distinct visitors (exact) and ``bad`` lines with no visitor.

    One shuffle keyed by visitor, combined on each task first; bad lines form the
    NULL group. The per-visitor rows are then folded into the single result row.
    """
    per_visitor = with_visitor(lines.select(line_col), line_col).groupBy("visitor").agg(
        F.count(F.lit(1)).alias("n"))
    return per_visitor.agg(
        F.count("visitor").alias("uv"),
        F.coalesce(F.sum(F.when(F.col("visitor").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("bad"),
    )


def good_visits(lines: DataFrame, line_col: str = "line") -> DataFrame:
    return with_visitor(lines, line_col).where(F.col("visitor").isNotNull())


def bad_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The lines with no visitor field, all columns kept."""
    return with_visitor(lines, line_col).where(F.col("visitor").isNull()).drop("visitor")


def distinct_visitors(lines: DataFrame, line_col: str = "line") -> DataFrame:
    return good_visits(lines.select(line_col), line_col).select("visitor").distinct()


def views_per_visitor(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``visitor, views``: good lines per visitor (map-side partial counts absorb hot visitors)."""
    return good_visits(lines.select(line_col), line_col).groupBy("visitor").agg(
        F.count(F.lit(1)).alias("views")
    )


def top_visitors(lines: DataFrame, k: int = 10, line_col: str = "line") -> DataFrame:
    """``rank, visitor, views``: the k visitors with most views, ties by visitor."""
    order = [F.col("views").desc(), F.col("visitor").asc()]
    head = views_per_visitor(lines, line_col).orderBy(*order).limit(k)
    return head.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "visitor", "views")


def approx_unique_visitors(lines: DataFrame, line_col: str = "line") -> DataFrame:
    return good_visits(lines.select(line_col), line_col).agg(
        approx_distinct_count("visitor").alias("uv_estimate")
    )


def hourly_page_views(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``hour, pv``: lines per hour of request time; lines without a time are left out."""
    return (with_hour(lines.select(line_col), line_col).where(F.col("hour").isNotNull())
            .groupBy("hour").agg(F.count(F.lit(1)).alias("pv")))


def hourly_unique_visitors(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``hour, uv``: exact distinct visitors per hour over good, timed lines."""
    timed = with_hour(good_visits(lines.select(line_col), line_col), line_col).where(F.col("hour").isNotNull())
    return timed.groupBy("hour").agg(F.count_distinct("visitor").alias("uv"))


def approx_hourly_unique_visitors(lines: DataFrame, line_col: str = "line") -> DataFrame:
    timed = with_hour(good_visits(lines.select(line_col), line_col), line_col).where(F.col("hour").isNotNull())
    return timed.groupBy("hour").agg(approx_distinct_count("visitor").alias("uv_estimate"))


def with_page(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``page``: the address in the quoted request, up to its first ``?``; NULL if missing or empty."""
    request = F.split(F.regexp_extract(line_col, _QUOTED, 1), " ", 3)
    page = F.substring_index(F.get(request, F.lit(1)), "?", 1)
    return lines.withColumn("page", F.when(page != F.lit(""), page))


def _typed(lines: DataFrame, time: Column, client: Column, method: Column, url: Column, status: Column,
           size: Column, user_agent: Column) -> DataFrame:
    def text(c: Column) -> Column:
        return F.nullif(c, F.lit(""))

    return lines.select(
        "log_file", "byte_offset", "line", time.alias("request_time"), text(client).alias("client"), text(method).alias("method"),
        text(url).alias("url"), digits_to_int(status).alias("status"), digits_to_long(size).alias("bytes"), text(user_agent).alias("user_agent"))


def typed_request_lines(lines: DataFrame) -> DataFrame:
    """Columns of ``time|client|method|url|status|bytes|user_agent`` lines.

    Adds ``request_time, client, method, url, status, bytes, user_agent`` to ``log_file,
    byte_offset, line``. Missing, empty and unreadable fields are NULL.
    """
    fields = F.split("line", r"\|", 8)
    time, *others = [F.get(fields, F.lit(i)) for i in range(7)]
    return _typed(lines, parse_iso_utc(time), *others)


def typed_access_lines(lines: DataFrame) -> DataFrame:
    """The same columns as ``typed_request_lines``, from lines of the web server's access log."""
    parts = F.split("line", '"', 7)
    request = F.split(F.get(parts, F.lit(1)), " ", 3)
    answer = F.filter(F.split(F.get(parts, F.lit(2)), " "), lambda piece: piece != F.lit(""))
    return _typed(lines, parse_access_time("line"), first_word("line"), F.get(request, F.lit(0)), F.get(request, F.lit(1)),
                  F.get(answer, F.lit(0)), F.get(answer, F.lit(1)), F.get(parts, F.lit(5)))


def hourly_retention(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``cohort_hour, hours_later, visitors``: visitors by the hour of their first request
    who have a request in the hour that starts ``hours_later`` hours after it.

    Visitors are reduced to one row per hour on each task, so a busy one costs little.
    """
    active = with_hour(good_visits(lines.select(line_col), line_col), line_col).where(F.col("hour").isNotNull())
    active = active.select("visitor", "hour").distinct()
    first = F.min("hour").over(Window.partitionBy("visitor"))
    later = (F.unix_seconds("hour") - F.unix_seconds("cohort_hour")) / 3600
    return (active.withColumn("cohort_hour", first)
            .groupBy("cohort_hour", later.cast("int").alias("hours_later")).agg(F.count(F.lit(1)).alias("visitors")))


def visits(events: DataFrame, key: str = "visitor", time: str = "ts", gap_seconds: int = 1800) -> DataFrame:
    """Group each key's events into visits: a new visit starts after more than
    ``gap_seconds`` without an event. Columns: ``key, visit_start, visit_end, views``.

    No key has to fit one task. The events are sorted globally by (key, time) and
    numbered in order; each sorted partition finds every row's predecessor
    locally. A table with one row per partition (its first and last rows and its
    last local visit start) decides whether each partition's first row starts a
    visit and which visit runs into it from earlier partitions. A visit is named
    by the number of its first row, and visits are then plain aggregates.
    """
    gap_micros = gap_seconds * 1_000_000

    def starts_after(prev_k, prev_t, k, t):
        return prev_k.isNull() | (prev_k != k) | (F.unix_micros(t) - F.unix_micros(prev_t) > gap_micros)

    numbered = materialize(
        events.select(F.col(key).alias("_k"), F.col(time).alias("_t"))
        .orderBy("_k", "_t")
        .select("_k", "_t", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_seq")),
        "visit-rows")
    in_part = Window.partitionBy("_part").orderBy("_seq")
    local = numbered.select("*", F.lag("_k").over(in_part).alias("_pk"), F.lag("_t").over(in_part).alias("_pt"))
    # Starts decided inside the partition; a partition's first row is settled below.
    local = local.withColumn(
        "_start", F.col("_pk").isNotNull() & starts_after(F.col("_pk"), F.col("_pt"), F.col("_k"), F.col("_t")))

    parts = local.groupBy("_part").agg(
        F.min_by(F.struct("_k", "_t", "_seq"), F.col("_seq")).alias("_first"),
        F.max_by(F.struct("_k", "_t"), F.col("_seq")).alias("_last"),
        F.max(F.when(F.col("_start"), F.col("_seq"))).alias("_last_local_start"),
    )
    by_part = Window.orderBy("_part")
    prev = F.lag("_last").over(by_part)
    parts = parts.select(
        "_part", "_first", "_last_local_start",
        starts_after(prev["_k"], prev["_t"], F.col("_first._k"), F.col("_first._t")).alias("_first_starts"),
    )
    last_start = F.coalesce(F.col("_last_local_start"),
                            F.when(F.col("_first_starts"), F.col("_first._seq")))
    carried = parts.select(
        "_part", "_first_starts",
        F.max(last_start).over(by_part.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
    )
    # One row per non-empty partition: a proven, small broadcast.
    joined = local.join(F.broadcast(carried), "_part")
    is_start = F.when(F.col("_pk").isNull(), F.col("_first_starts")).otherwise(F.col("_start"))
    running = in_part.rowsBetween(Window.unboundedPreceding, 0)
    local_visit = F.max(F.when(is_start, F.col("_seq"))).over(running)
    labelled = joined.withColumn("_visit", F.coalesce(local_visit, F.col("_carry")))
    return labelled.groupBy("_k", "_visit").agg(
        F.min("_t").alias("visit_start"), F.max("_t").alias("visit_end"), F.count(F.lit(1)).alias("views"),
    ).select(F.col("_k").alias(key), "visit_start", "visit_end", "views")
