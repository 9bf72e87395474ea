"""Column expressions built only from Spark's built-in functions (JVM side, codegen)."""

from tallystream.functions.ipv4 import ipv4_to_number, ipv4_valid
from tallystream.functions.numbers import digits_to_long, parse_int32, parse_int32_plain
from tallystream.functions.text import field_at, jvm_split, split_words, first_word
from tallystream.functions.times import (
    floor_to_seconds,
    parse_access_time,
    parse_iso_utc,
)

__all__ = [
    "digits_to_long",
    "field_at",
    "first_word",
    "floor_to_seconds",
    "ipv4_to_number",
    "ipv4_valid",
    "jvm_split",
    "parse_access_time",
    "parse_int32",
    "parse_int32_plain",
    "parse_iso_utc",
    "split_words",
]
