"""Splitting text with the rules of the JVM's ``String.split``.

The original jobs split lines with ``String.split(sep)``. Its rules differ from
``F.split``: trailing empty fields are dropped, an empty input gives one empty
field, and an input made only of separators gives no field at all. Leading and
inner empty fields are kept. ``F.split`` keeps trailing empty fields, so the
trailing separators are trimmed first.

    line        JVM split(" ")      F.split(line, " ")
    "a  b"      ["a", "", "b"]      same
    " a"        ["", "a"]           same
    ""          [""]                same
    "a b  "     ["a", "b"]          ["a", "b", "", ""]
    "  "        []                  ["", "", ""]
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(c: str | Column) -> Column:
    """A column given by name or as a ``Column``."""
    return F.col(c) if isinstance(c, str) else c


def _quoted(sep: str) -> str:
    # A one-character literal separator as a Java regular expression, in the form
    # String.split handles without compiling a pattern (the letter/digit-free
    # escape "\\|" or a plain character).
    if sep.isalnum():
        return sep
    return "\\" + sep if sep in ".$|()[]{}^?*+\\" else sep


def jvm_split(c: str | Column, sep: str) -> Column:
    """Split a string column on a one-character literal separator, JVM style.

    Returns ``ARRAY<STRING>``; NULL input gives NULL.
    """
    if len(sep) != 1:
        raise ValueError("separator must be one character")
    c = as_column(c)
    trimmed = F.rtrim(c, F.lit(sep))
    return (
        F.when(c == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, _quoted(sep), -1))
    )


def split_words(c: str | Column) -> Column:
    """Words of a line: JVM split on the space U+0020 only (tabs stay inside words)."""
    return jvm_split(c, " ")


def field_at(fields: Column, i: int) -> Column:
    """Zero-based field ``i`` of a split array (negative counts from the end), or NULL."""
    return F.try_element_at(fields, F.lit(i + 1 if i >= 0 else i))


def first_word(c: str | Column) -> Column:
    """Field 0 of ``split_words(c)`` without building the array.

    An empty line gives the empty word, a leading space gives the empty word, and a
    line of only spaces has no field 0 (NULL).
    """
    c = as_column(c)
    return (
        F.when(c == F.lit(""), F.lit(""))
        .when(F.rtrim(c, F.lit(" ")) == F.lit(""), F.lit(None).cast("string"))
        .otherwise(F.substring_index(c, " ", 1))
    )


def field_one(c: str | Column, sep: str) -> Column:
    """Field 1 of ``jvm_split(c, sep)`` (NULL when it has no field 1), without an array."""
    c = as_column(c)
    has_two = F.instr(F.rtrim(c, F.lit(sep)), sep) > 0
    return F.when(has_two, F.substring_index(F.substring_index(c, sep, 2), sep, -1))


def field_zero(c: str | Column, sep: str) -> Column:
    """Field 0 of ``jvm_split(c, sep)`` (NULL when the line has no field), without an array."""
    c = as_column(c)
    return (
        F.when(c == F.lit(""), F.lit(""))
        .when(F.rtrim(c, F.lit(sep)) == F.lit(""), F.lit(None).cast("string"))
        .otherwise(F.substring_index(c, sep, 1))
    )


def leading_fields(c: str | Column, sep: str, n: int) -> Column:
    """The first ``n`` fields of ``jvm_split(c, sep)``, plus the unsplit rest as one more.

    Cheaper than a full split when only the first fields are read (long lines are
    not cut into pieces). Field ``i < n`` exists exactly when it exists in the full
    JVM split, because trailing separators are trimmed first.
    """
    c = as_column(c)
    trimmed = F.rtrim(c, F.lit(sep))
    return (
        F.when(c == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, _quoted(sep), n + 1))
    )
