"""Chats with tool calls as canonical JSON.

Calls and results are linked by their identifier, arguments are checked against the
tools' parameters, and calls are put in an order in which each comes after those whose
results it uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.session import materialize


def argument_problems(arguments: Column, parameters: Column) -> Column:
    """What is wrong with a call's arguments; an empty array if nothing is.

    ``arguments`` is JSON text, ``parameters`` an array of (name, type, required), null
    for an unknown tool. Types are string, integer, number, boolean, array and object.
    An argument null counts as missing.
    """
    given = F.from_json(arguments, "map<string,variant>")

    def problem(parameter: Column) -> Column:
        found = F.schema_of_variant(F.element_at(given, parameter["name"]))
        named = F.regexp_extract(F.coalesce(found, F.lit("VOID")), r"^[A-Z]+", 0)
        kind = (
            F.when(named == "BIGINT", F.lit("integer")).when(named.isin("DECIMAL", "DOUBLE", "FLOAT"), F.lit("number")).otherwise(F.lower(named))
        )
        fits = (kind == parameter["type"]) | ((kind == "integer") & (parameter["type"] == "number"))
        return (
            F.when((kind == "void") & parameter["required"], F.concat(F.lit("missing "), parameter["name"]))
            .when((kind != "void") & ~fits, F.concat(parameter["name"], F.lit(" is no "), parameter["type"]))
        )

    names = F.transform(parameters, lambda p: p["name"])
    extra = F.transform(F.array_except(F.map_keys(given), names), lambda name: F.concat(F.lit("unknown "), name))
    return (
        F.when(parameters.isNull(), F.array(F.lit("unknown tool")))
        .when(F.try_parse_json(arguments).isNull() | given.isNull(), F.array(F.lit("arguments are no JSON object")))
        .otherwise(F.concat(F.array_compact(F.transform(parameters, problem)), F.array_sort(extra)))
    )


def call_order(calls: DataFrame) -> DataFrame:
    """The step of each call (chat_id, call_id, step): 0, or one more than all it uses.

    ``calls`` has chat_id, call_id and uses, an array of call ids. Ids that name no call
    of the chat are ignored. Calls in a circle, and those that use them, are not returned.
    """
    key = ["chat_id", "call_id"]
    known = materialize(calls.select(*key), "calls")
    edges = calls.select(*key, F.explode(F.array_distinct("uses")).alias("used")).join(
        known.withColumnRenamed("call_id", "used"), ["chat_id", "used"]
    )
    edges = materialize(edges.select("chat_id", "call_id", "used"), "call-uses")
    placed = known.join(edges, key, "left_anti").withColumn("step", F.lit(0))
    step = 0
    while not edges.isEmpty():
        step += 1
        # a call is next when nothing that it uses is waiting itself
        waiting = edges.select("chat_id", F.col("call_id").alias("used")).distinct()
        blocked = edges.join(waiting, ["chat_id", "used"], "left_semi").select(*key).distinct()
        ready = materialize(edges.select(*key).distinct().join(blocked, key, "left_anti"), "ready-calls")
        if ready.isEmpty():
            break
        placed = placed.unionByName(ready.withColumn("step", F.lit(step)))
        edges = materialize(edges.join(ready, key, "left_anti"), "call-uses")
    return placed


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call or stray result, with its canonical JSON.

    ``calls``: chat_id, turn, call_id, tool, arguments (JSON text), uses (array of call
    ids). ``results``: chat_id, turn, call_id, content. ``tools``: tool, name, type,
    required, a row per parameter (name null for a tool without any).

    Returns chat_id, step, turn, call_id, tool, status, problems and message; ordered by
    step, turn and call_id, a chat's messages are ready to be written. Status is the first
    that holds of: stray (result without a call), circular, invalid, unanswered, ok. Of
    calls or results with one id the earliest turn counts. Rows without chat_id or
    call_id cannot be linked and are left out. Keys of JSON objects come in code-point
    order, without blanks.
    """
    key = ["chat_id", "call_id"]

    def earliest(rows: DataFrame, *columns: str) -> DataFrame:
        first = F.min(F.struct(F.col("turn").isNull(), "turn", *columns)).alias("first")
        return rows.where("chat_id IS NOT NULL AND call_id IS NOT NULL").groupBy(*key).agg(first).select(*key, *[F.col("first")[c].alias(c) for c in ("turn", *columns)])

    calls = materialize(earliest(calls, "tool", "arguments", "uses"), "tool-calls")
    answers = earliest(results, "content").withColumnRenamed("turn", "answered")
    parameter = F.when(F.col("name").isNotNull(), F.struct("name", "type", "required"))
    known = tools.groupBy("tool").agg(F.array_sort(F.collect_set(parameter)).alias("parameters"))
    linked = (
        calls.withColumn("called", F.lit(True)).join(call_order(calls), key, "left")
        .join(answers, key, "full").join(known, "tool", "left")
        .withColumn("problems", F.when(F.col("called"), argument_problems(F.col("arguments"), F.col("parameters"))).otherwise(F.array()))
    )
    status = (
        F.when(F.col("called").isNull(), "stray").when(F.col("step").isNull(), "circular")
        .when(F.size("problems") > 0, "invalid").when(F.col("answered").isNull(), "unanswered").otherwise("ok")
    )
    arguments = F.coalesce(F.try_parse_json("arguments"), F.try_parse_json(F.to_json(F.struct(F.col("arguments").alias("text")))))
    message = F.to_json(F.struct(
        F.when(F.col("called"), arguments).alias("arguments"), F.col("call_id").cast("string").alias("id"),
        F.col("content").alias("result"), F.col("tool"),
    ))
    return linked.select("chat_id", "step", F.coalesce("turn", "answered").alias("turn"), "call_id", "tool", status.alias("status"), "problems", message.alias("message"))
