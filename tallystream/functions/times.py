"""Time parsing and epoch-aligned bucketing, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallystream.functions.text import as_column

_ISO_UTC = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
_CLF_TIME = r"^[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} \+0000\z"
# The text between the first '[' and the next ']'.
_BRACKETED = r"^[^\[]*\[([^\]]*)\]"


def parse_iso_utc(c: str | Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SSZ`` (UTC) to TIMESTAMP, NULL when it does not match."""
    c = as_column(c)
    return F.when(c.rlike(_ISO_UTC), F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ssX")))


def parse_access_time(line: str | Column) -> Column:
    """Request time of a common-log-format line, ``[dd/Mon/yyyy:HH:MM:SS +0000]``; NULL in another zone."""
    text = F.regexp_extract(as_column(line), _BRACKETED, 1)
    return F.when(
        text.rlike(_CLF_TIME), F.try_to_timestamp(text, F.lit("dd/MMM/yyyy:HH:mm:ss Z"))
    )


def floor_to_seconds(ts: str | Column, seconds: int) -> Column:
    """Start of the epoch-aligned interval of ``seconds`` holding ``ts`` (UTC, half-open)."""
    micros = F.unix_micros(as_column(ts))
    step = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, step))
