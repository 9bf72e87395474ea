"""IP geolocation: segment files, request addresses and the range join between them.

Segment file lines are ``start_ip|end_ip|start_num|end_num|country|region|city|isp|...|longitude|latitude``.
Fields are split on '|' with the JVM rules (trailing empty fields dropped); fields 2
and 3 are the inclusive numeric bounds and the last two are the coordinates, kept
as text ('12.5' and '12.50' are different places).

The lookup is a range join: each request gets the segment with
``start_num <= ip_num <= end_num``. A bare BETWEEN join would plan as a nested
loop, so both sides get an equi-key: a request's bucket is ``ip_num >> 16`` and a
segment is repeated once per bucket it covers. Kept segments are disjoint, so the
repeated table has at most ``segments + 2^16`` rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystream.functions.ipv4 import ipv4_to_number, ipv4_valid
from tallystream.functions.numbers import digits_to_long
from tallystream.functions.text import field_at, field_one, field_zero, jvm_split
from tallystream.functions.times import floor_to_seconds, parse_iso_utc
from tallystream.session import materialize

# Coordinates: optional minus, digits, optional fraction.
_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"

# Segments are joined by buckets of 2^16 addresses. Bounds above the IPv4 range
# share one more bucket, which no request can reach.
BUCKET_BITS = 16
BEYOND_IPV4 = 1 << (32 - BUCKET_BITS)


def classify_segments(seg_lines: DataFrame, line_no: str = "line_no", line: str = "line") -> DataFrame:
    """Parse every segment line and give it a ``problem``: NULL, 'malformed' or 'inverted'.

    Columns: ``line_no, line, start_num, end_num, longitude, latitude, country,
    region, city, problem``.
    """
    fields = jvm_split(line, "|")
    parsed = seg_lines.select(
        F.col(line_no).alias("line_no"), F.col(line).alias("line"), fields.alias("f")
    ).select(
        "line_no", "line",
        F.size("f").alias("n_fields"),
        digits_to_long(field_at(F.col("f"), 2)).alias("start_num"),
        digits_to_long(field_at(F.col("f"), 3)).alias("end_num"),
        field_at(F.col("f"), -2).alias("longitude"),
        field_at(F.col("f"), -1).alias("latitude"),
        field_at(F.col("f"), 4).alias("country"),
        field_at(F.col("f"), 5).alias("region"),
        field_at(F.col("f"), 6).alias("city"),
    )
    malformed = (
        (F.col("n_fields") < 6)
        | F.col("start_num").isNull() | F.col("end_num").isNull()
        | ~F.coalesce(F.col("longitude").rlike(_DECIMAL), F.lit(False))
        | ~F.coalesce(F.col("latitude").rlike(_DECIMAL), F.lit(False))
    )
    problem = (
        F.when(malformed, F.lit("malformed"))
        .when(F.col("start_num") > F.col("end_num"), F.lit("inverted"))
    )
    return parsed.withColumn("problem", problem).drop("n_fields")


def _bucket(num: str) -> Column:
    return F.least(F.shiftright(num, BUCKET_BITS), F.lit(BEYOND_IPV4).cast("bigint"))


def _spread(segments: DataFrame) -> DataFrame:
    """Repeat each segment once per bucket it covers: at most 2^16 + 1 times."""
    return segments.withColumn("bucket", F.explode(F.sequence(_bucket("start_num"), _bucket("end_num"))))


def flag_overlaps(segments: DataFrame) -> DataFrame:
    """Add ``overlaps``: true when a segment shares an address with any other one.

    Ordered by start, a segment overlaps an earlier one when the largest earlier end
    reaches its start, and a later one when the next start is within its end. The
    segments are sorted once over all tasks and compared inside each sorted partition; a
    table with one row per partition carries the largest end and the next start across
    its edges. Expects unique ``line_no`` and ``start_num <= end_num``.
    """
    ordered = materialize(
        segments.orderBy("start_num", "end_num", "line_no").select(
            "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_seq")),
        "ordered-segments")
    by_part = Window.orderBy("_part")
    edges = ordered.groupBy("_part").agg(F.max("end_num").alias("_end"), F.min("start_num").alias("_start")).select(
        "_part",
        F.max("_end").over(by_part.rowsBetween(Window.unboundedPreceding, -1)).alias("_end_before"),
        F.lead("_start").over(by_part).alias("_start_after"))
    inside = Window.partitionBy("_part").orderBy("_seq")
    end_before = F.greatest(F.max("end_num").over(inside.rowsBetween(Window.unboundedPreceding, -1)), "_end_before")
    start_after = F.coalesce(F.lead("start_num").over(inside), "_start_after")
    overlaps = F.coalesce(end_before >= F.col("start_num"), F.lit(False)) | F.coalesce(start_after <= F.col("end_num"), F.lit(False))
    # One row per non-empty partition: a proven, small broadcast.
    return ordered.join(F.broadcast(edges), "_part").select(*segments.columns, overlaps.alias("overlaps"))


@dataclass(frozen=True)
class SegmentSets:
    """Outcome of segment parsing.

    ``kept``: one row per usable segment (line_no, start_num, end_num, longitude,
    latitude, country, region, city). ``rejects``: (line_no, line, reason) for every
    line that is not kept, except repeats of a kept line.
    """

    kept: DataFrame
    rejects: DataFrame


def parse_segments(seg_lines: DataFrame, line_no: str = "line_no", line: str = "line") -> SegmentSets:
    """Parse, validate, deduplicate and overlap-check a segment file.

    Identical valid segments (same start, end, longitude, latitude) count once, under
    the smallest line number; segments that overlap another are set aside.
    """
    lines = classify_segments(seg_lines, line_no, line)
    valid = lines.where(F.col("problem").isNull())
    key = ["start_num", "end_num", "longitude", "latitude"]
    first = F.min_by(F.struct("line_no", "country", "region", "city"), F.col("line_no"))
    unique = valid.groupBy(*key).agg(first.alias("s")).select(
        F.col("s.line_no").alias("line_no"), *key,
        F.col("s.country").alias("country"), F.col("s.region").alias("region"),
        F.col("s.city").alias("city"),
    )
    # Both the kept and the overlapping segments are read from these, so they are written once.
    unique = materialize(unique, "distinct-segments")
    flagged = flag_overlaps(unique)
    kept = flagged.where(~F.col("overlaps")).drop("overlaps")
    overlapping = flagged.where(F.col("overlaps")).select(*key, F.lit(True).alias("overlap_key"))
    # Lines of an overlapping segment are rejected, every copy included.
    valid_rejects = (
        valid.join(overlapping, key, "left_semi")
        .select("line_no", "line", F.lit("overlap").alias("reason"))
    )
    bad = lines.where(F.col("problem").isNotNull()).select(
        "line_no", "line", F.col("problem").alias("reason")
    )
    return SegmentSets(
        kept.select("line_no", "start_num", "end_num", "longitude", "latitude", "country", "region", "city"),
        bad.unionByName(valid_rejects),
    )


def gaps(kept: DataFrame) -> DataFrame:
    """The longest runs of addresses that lie in no kept segment: ``start_num, end_num``.

    Kept segments are disjoint, so a gap lies between the end of one and the start of the
    next. Segments are ordered inside their bucket; a table with at most one row per
    bucket (65,537) hands each bucket the last end before it.
    """
    beyond = 1 << 32
    bounds = kept.where(F.col("start_num") < beyond).select("start_num", "end_num")
    end = kept.sparkSession.range(beyond, beyond + 1, 1, 1).select(F.col("id").alias("start_num"), F.col("id").alias("end_num"))
    bounds = bounds.unionByName(end).withColumn("bucket", _bucket("start_num"))
    before = bounds.groupBy("bucket").agg(F.max("end_num").alias("_last")).select(
        "bucket", F.lag("_last", 1, -1).over(Window.orderBy("bucket")).alias("_before"))
    inside = F.lag("end_num").over(Window.partitionBy("bucket").orderBy("start_num"))
    follows = bounds.withColumn("_inside", inside).join(F.broadcast(before), "bucket")
    between = follows.select((F.coalesce("_inside", "_before") + 1).alias("start_num"), (F.col("start_num") - 1).alias("end_num"))
    return between.where("start_num <= end_num")


def parse_requests(requests: DataFrame, line: str = "line") -> DataFrame:
    """Add ``client`` (field 1 or NULL), ``ip_num`` (NULL when invalid), ``request_time``
    (field 0 as a UTC time, or NULL) and ``reason`` ('no_client', 'bad_address' or NULL).

    Select good rows with ``reason IS NULL`` rather than ``ip_num IS NOT NULL``.
    """
    out = requests.select(
        "*",
        field_one(line, "|").alias("client"),
        parse_iso_utc(field_zero(line, "|")).alias("request_time"),
    )
    out = out.withColumn("ip_num", ipv4_to_number("client"))
    # Validity is tested on the text (one regular expression), not on ``ip_num``, so
    # filters on ``reason`` stay cheap when the optimizer pushes them into the scan.
    reason = (
        F.when(F.col("client").isNull(), F.lit("no_client"))
        .when(~ipv4_valid("client"), F.lit("bad_address"))
    )
    return out.withColumn("reason", reason)


@dataclass(frozen=True)
class SegmentIndex:
    """Kept segments repeated per bucket, ready to be joined on ``bucket``."""

    spread: DataFrame


def index_segments(kept: DataFrame) -> SegmentIndex:
    """Repeat the kept segments per bucket, without what lies above the IPv4 range."""
    return SegmentIndex(_spread(kept).where(F.col("bucket") < BEYOND_IPV4))


def index_parsed(sets: SegmentSets, write: bool = False) -> SegmentIndex:
    """The join index of parsed segments.

    With ``write`` the kept segments are first written to the shared folder: worth
    it when the index serves many joins, such as every micro-batch of a stream.
    """
    return index_segments(materialize(sets.kept, "segments") if write else sets.kept)


def locate(requests: DataFrame, index: SegmentIndex, how: str = "inner",
           segment_cols: tuple[str, ...] = ("line_no", "longitude", "latitude")) -> DataFrame:
    """Join requests (with ``ip_num``) to the segment holding their address.

    ``how='inner'`` drops requests in no segment; ``how='left'`` keeps them with NULL
    segment columns. Each request falls in exactly one bucket and kept segments are
    disjoint, so a request matches at most once. Spark broadcasts the segment side if its
    size in bytes allows; otherwise both sides are shuffled on the bucket and
    adaptive execution splits buckets made hot by a few busy addresses.
    """
    seg = index.spread.select(
        "bucket", F.col("start_num").alias("_lo"), F.col("end_num").alias("_hi"), *segment_cols
    )
    # A missing address probes as -1: bucket -1, which no segment has, and below every
    # bound. The probe key is then never NULL, so the optimizer infers no not-null
    # filter that it would push below an earlier aggregate (where it would parse
    # every raw row again).
    probe = requests.withColumn("_key", F.coalesce(F.col("ip_num"), F.lit(-1).cast("bigint")))
    probe = probe.withColumn("_bucket", F.shiftright("_key", BUCKET_BITS))
    cond = (probe["_bucket"] == seg["bucket"]) & probe["_key"].between(seg["_lo"], seg["_hi"])
    return probe.join(seg, cond, how).drop("_key", "_bucket", "bucket", "_lo", "_hi")


def sum_located(requests: DataFrame, index: SegmentIndex, value: str, by_segment: tuple[str, ...],
                count_alias: str, sum_alias: str) -> DataFrame:
    """Located requests and the sum of ``value`` per ``by_segment`` columns.

    Like ``count_located``: rows are first combined per client text on each task,
    so the join sees one row per distinct address.
    """
    pre = (requests.where(F.col("client").isNotNull())
           .groupBy("client").agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s")))
    joined = locate(pre.withColumn("ip_num", ipv4_to_number("client")), index, "inner", by_segment)
    return joined.groupBy(*by_segment).agg(
        F.sum("_n").cast("bigint").alias(count_alias),
        F.coalesce(F.sum("_s"), F.lit(0)).cast("bigint").alias(sum_alias))


def count_located(requests: DataFrame, index: SegmentIndex, by_request: tuple[str, ...],
                  by_segment: tuple[str, ...], alias: str) -> DataFrame:
    """Count located requests per ``by_request + by_segment`` columns.

    ``requests`` needs ``client`` (the address text) and the ``by_request`` columns.
    Requests are first counted per (client text, request keys): the partial
    aggregate runs map-side, so a busy address costs one row per task, and the
    address is parsed and joined once per distinct text instead of once per row.
    This holds for both join forms: broadcast, or shuffled on the bucket when the
    segment table is too large to broadcast.
    """
    pre = (requests.where(F.col("client").isNotNull())
           .groupBy("client", *by_request).agg(F.count(F.lit(1)).alias("_n")))
    parsed = pre.withColumn("ip_num", ipv4_to_number("client"))
    joined = locate(parsed, index, "inner", by_segment)
    return joined.groupBy(*by_request, *by_segment).agg(F.sum("_n").cast("bigint").alias(alias))


def with_hour(requests: DataFrame) -> DataFrame:
    return requests.withColumn("hour", floor_to_seconds("request_time", 3600))
