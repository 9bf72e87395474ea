"""Integer parsing with explicit rules, independent of the session's ANSI setting.

``try_cast`` alone would accept more than the record formats allow in some
settings (for example ``31.0``), so the text is first matched against a pattern
and only the matched digits are cast; ``try_cast`` then turns overflow into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallystream.functions.text import as_column

# Optional surrounding white space, optional sign, ASCII digits.
_INT_WITH_SPACES = r"^\s*([+-]?[0-9]+)\s*\z"
# Optional sign and ASCII digits, nothing else.
_INT_PLAIN = r"^([+-]?[0-9]+)\z"
_DIGITS = r"^[0-9]+\z"


def parse_int32(c: str | Column) -> Column:
    """32-bit integer from text with optional surrounding white space and sign, else NULL."""
    return F.regexp_extract(as_column(c), _INT_WITH_SPACES, 1).try_cast("int")


def parse_int32_plain(c: str | Column) -> Column:
    """32-bit integer from a bare optional sign and digits (no spaces), else NULL."""
    return F.regexp_extract(as_column(c), _INT_PLAIN, 1).try_cast("int")


def digits_to_long(c: str | Column) -> Column:
    """64-bit integer from a plain ASCII digit string, else NULL (also on overflow)."""
    c = as_column(c)
    return F.when(c.rlike(_DIGITS), c.try_cast("bigint"))


def digits_to_int(c: str | Column) -> Column:
    """32-bit integer from a plain ASCII digit string, else NULL (also on overflow)."""
    c = as_column(c)
    return F.when(c.rlike(_DIGITS), c.try_cast("int"))
