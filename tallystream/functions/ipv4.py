"""Dotted IPv4 text to its 32-bit number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallystream.functions.text import as_column

# One part: 1 to 3 ASCII digits with a value 0 to 255 (leading zeros allowed).
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01][0-9]{2}|[0-9]{1,2})"
# Four parts separated by dots; nothing before or after.
_VALID_IPV4 = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"


def ipv4_valid(c: str | Column) -> Column:
    """True when ``c`` is four dot-separated parts of 1 to 3 ASCII digits, each 0 to 255.

    One regular expression, so filters on validity stay cheap even when the
    optimizer copies them into the scan.
    """
    return as_column(c).rlike(_VALID_IPV4)


def ipv4_to_number(c: str | Column) -> Column:
    """``a.b.c.d`` to ``a*2^24 + b*2^16 + c*2^8 + d`` as BIGINT, NULL when invalid.

    ``1.2.3``, ``1.2.3.256``, ``' 10.4.5.6'`` and IPv6 text are invalid; leading
    zeros are allowed (``010.037.7.9`` is 10.37.7.9).
    """
    c = as_column(c)
    parts = F.split(c, r"\.", -1)
    octets = [F.element_at(parts, i + 1).try_cast("bigint") for i in range(4)]
    number = (
        F.shiftleft(octets[0], 24)
        .bitwiseOR(F.shiftleft(octets[1], 16))
        .bitwiseOR(F.shiftleft(octets[2], 8))
        .bitwiseOR(octets[3])
    )
    return F.when(ipv4_valid(c), number)
