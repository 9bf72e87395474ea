"""Delimited text records to typed rows; person records (``id<sep>name<sep>age``).

Any record layout is a ``StructType`` (or a dataclass, see ``schema_of``): field
``i`` of a line feeds column ``i``. Lines are split with the JVM rules (trailing
empty fields dropped); quotes mean nothing; extra fields are ignored. For person
records a line is good when it has at least three fields and fields 0 (id) and 2
(age) are 32-bit integers (optional surrounding white space and sign); the name is
field 1 as is. Bad lines are set aside with a reason, turned into NULLs, or made
to fail the job, as the caller chooses.
"""

from __future__ import annotations

import dataclasses
import typing

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystream.functions.numbers import parse_int32, parse_int32_plain
from tallystream.functions.text import field_at, jvm_split

PERSON_SCHEMA = T.StructType([
    T.StructField("id", T.IntegerType(), True),
    T.StructField("name", T.StringType(), True),
    T.StructField("age", T.IntegerType(), True),
])

# The same record with name and age declared NOT NULL.
STRICT_PERSON_SCHEMA = T.StructType([
    T.StructField("id", T.IntegerType(), True),
    T.StructField("name", T.StringType(), False),
    T.StructField("age", T.IntegerType(), False),
])


def schema_of(record_type) -> T.StructType:
    """A ``StructType`` from a dataclass: ``int`` fields become non-null INT, ``str``
    fields nullable STRING, ``float`` DOUBLE, ``bool`` BOOLEAN (``Optional`` makes
    any field nullable)."""
    fields = []
    for f in dataclasses.fields(record_type):
        tp, nullable = f.type, False
        if isinstance(tp, str):
            tp = typing.get_type_hints(record_type)[f.name]
        args = typing.get_args(tp)
        if type(None) in args:
            tp, nullable = next(a for a in args if a is not type(None)), True
        spark_type = {int: T.IntegerType(), str: T.StringType(), float: T.DoubleType(),
                      bool: T.BooleanType()}[tp]
        fields.append(T.StructField(f.name, spark_type, nullable or tp is str))
    return T.StructType(fields)


def _parse_field(raw: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.IntegerType):
        return parse_int32(raw)
    if isinstance(dtype, T.LongType):
        return F.regexp_extract(raw, r"^\s*([+-]?[0-9]+)\s*\z", 1).try_cast("bigint")
    if isinstance(dtype, T.StringType):
        return raw
    return F.trim(raw).try_cast(dtype)


def parse_delimited(lines: DataFrame, sep: str, schema: T.StructType, line_col: str = "line",
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Positional fields of ``line_col`` to the typed columns of ``schema``, plus ``reason``.

    Field ``i`` feeds column ``i``; extra fields are ignored. ``reason`` is NULL for a
    good line, 'too_few_fields' when a line has fewer fields than columns, else
    'bad_<column>' for the first typed column whose text does not parse.
    """
    fields = jvm_split(line_col, sep)
    parsed = lines.select(*keep, F.col(line_col), fields.alias("_f")).select(
        *keep, F.col(line_col), F.size("_f").alias("_n"),
        *[_parse_field(field_at(F.col("_f"), i), f.dataType).alias(f.name) for i, f in enumerate(schema.fields)],
    )
    reason = F.when(F.col("_n") < len(schema.fields), F.lit("too_few_fields"))
    for f in schema.fields:
        if not isinstance(f.dataType, T.StringType):
            reason = reason.when(F.col(f.name).isNull(), F.lit(f"bad_{f.name}"))
    return parsed.withColumn("reason", reason).drop("_n")


def parse_people(lines: DataFrame, sep: str, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Add ``id, name, age`` and ``reason`` (NULL for good lines, else
    'too_few_fields', 'bad_id' or 'bad_age')."""
    return parse_delimited(lines, sep, PERSON_SCHEMA, line_col, keep)


def typed_rows(parsed: DataFrame, schema: T.StructType, on_error: str = "drop",
               line_col: str = "line") -> DataFrame:
    """The columns of ``schema`` from ``parse_delimited`` output, by error policy.

    ``drop``: good lines only (set bad ones aside with ``reason``). ``null``: one row
    per line, unreadable fields NULL, so every column is nullable. ``fail``: the job
    fails on the first bad line. With ``drop`` and ``fail``, columns declared NOT
    NULL in ``schema`` are guarded and non-nullable.
    """
    if on_error == "drop":
        rows = parsed.where(F.col("reason").isNull())
    elif on_error == "null":
        rows = parsed
    elif on_error == "fail":
        rows = parsed.where(_fail_on_bad(line_col))
    else:
        raise ValueError("on_error must be 'drop', 'null' or 'fail'")
    cols = [
        not_null(f.name, f.name, f.dataType.simpleString()).alias(f.name)
        if not f.nullable and on_error != "null" else F.col(f.name)
        for f in schema.fields
    ]
    return rows.select(*cols)


def _fail_on_bad(line_col: str) -> Column:
    return F.when(F.col("reason").isNull(), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("bad line ("), F.col("reason"), F.lit("): "), F.col(line_col))))


def good_people(parsed: DataFrame) -> DataFrame:
    """``id, name, age`` of the good lines."""
    return parsed.where(F.col("reason").isNull()).select("id", "name", "age")


def people_or_fail(parsed: DataFrame, line_col: str = "line") -> DataFrame:
    """``id, name, age``; the job fails on the first bad line, before anything is returned.

    The check is a filter, so it runs whatever columns a caller later reads.
    """
    return typed_rows(parsed, PERSON_SCHEMA, "fail", line_col)


def people_with_nulls(parsed: DataFrame) -> DataFrame:
    """One row per line: unreadable or missing fields become NULL."""
    return parsed.select("id", "name", "age")


def not_null(c: str | Column, what: str, dtype: str) -> Column:
    """``c`` declared NOT NULL: a NULL value fails the job."""
    col = F.col(c) if isinstance(c, str) else c
    # The trailing literal is never reached (raise_error throws first); it only
    # lets the optimizer see that the result cannot be NULL.
    filler = F.lit("" if dtype == "string" else 0).cast(dtype)
    return F.coalesce(col, F.raise_error(F.lit(f"{what} may not be null")).cast(dtype), filler)


def strict_people(good: DataFrame) -> DataFrame:
    """Good rows with ``name`` and ``age`` declared NOT NULL in the schema."""
    return typed_rows(good.withColumn("reason", F.lit(None).cast("string")), STRICT_PERSON_SCHEMA)


def age_plus_one(good: DataFrame) -> DataFrame:
    """``name, age_plus_one``; an age of 2147483647 has no successor and fails the job."""
    bumped = F.when(
        F.col("age") == F.lit(2147483647),
        F.raise_error(F.lit("age + 1 overflows a 32-bit integer")).cast("int"),
    ).otherwise(F.col("age") + F.lit(1))
    return good.select("name", bumped.alias("age_plus_one"))


def delimited_table_rows(lines: DataFrame, sep: str, line_col: str = "line") -> DataFrame:
    """Rows of a delimited-text table: one per nonempty line, missing fields NULL.

    Fields are split on ``sep`` (trailing empty fields kept), extra fields are
    ignored, and an integer field is NULL unless it is a bare optional sign and
    digits within 32 bits.
    """
    f = F.split(F.col(line_col), "\\" + sep if not sep.isalnum() else sep, -1)
    return lines.where(F.col(line_col) != F.lit("")).select(
        parse_int32_plain(field_at(f, 0)).alias("id"),
        field_at(f, 1).alias("name"),
        parse_int32_plain(field_at(f, 2)).alias("age"),
    )
