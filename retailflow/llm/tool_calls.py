"""Linking of tool calls to their results in chat transcripts.

Calls and results meet in a hash join on conversation and call id. A call that uses
other calls' results, and every result, is placed after what it depends on; messages
otherwise keep their turns. Arguments are checked against the tool's schema, and each
message becomes one line of canonical JSON. Everything runs as built-in Spark
functions, and no conversation is gathered into one row or task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.llm.storage import stored

ID = ["conv_id", "call_id"]


def json_kind(value: Column) -> Column:
    """string, integer, number, boolean, array, object or null, for a variant."""
    kind = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    names = {"STRING": "string", "BIGINT": "integer", "DECIMAL": "number", "DOUBLE": "number", "FLOAT": "number",
             "BOOLEAN": "boolean", "ARRAY": "array", "OBJECT": "object", "VOID": "null"}
    return F.coalesce(*(F.when(kind == spark_name, name) for spark_name, name in names.items()), F.lower(kind))


def argument_problems(arguments: Column, fields: Column, required: Column) -> Column:
    """What is wrong with a call's arguments (a variant), as sorted texts.

    ``fields`` maps the schema's fields to their kinds, and ``required`` lists those
    that must be there. An integer also fits where a number is asked for.
    """
    given = F.map_entries(arguments.cast("map<string,variant>"))
    names = F.transform(given, lambda field: field["key"])

    def problem(field: Column) -> Column:
        kind, wanted = json_kind(field["value"]), F.try_element_at(fields, field["key"])
        fits = (kind == wanted) | ((kind == "integer") & (wanted == "number"))
        return F.when(wanted.isNull(), F.concat(F.lit("unknown argument "), field["key"])).when(
            ~fits, F.concat(F.lit("wrong kind of argument "), field["key"]))

    missing = F.transform(F.array_except(required, names), lambda name: F.concat(F.lit("missing argument "), name))
    wrong = F.filter(F.transform(given, problem), lambda text: text.isNotNull())
    return F.when(fields.isNull(), F.array(F.lit("unknown tool"))).when(
        arguments.isNull() | (json_kind(arguments) != "object"), F.array(F.lit("arguments are not one JSON object"))
    ).otherwise(F.array_sort(F.concat(missing, wrong)))


def place_calls(calls: DataFrame) -> DataFrame:
    """Order calls after the results they use.

    Takes one row per (conv_id, call_id) with turn, result_turn (null without a
    result) and uses (call ids). Returns conv_id, call_id, place (the first turn at
    which the call can stand) and depth (how many calls in a chain come before it).
    Calls that use each other in a circle are left out. Uses of unknown ids don't count.
    """
    uses = calls.select(*ID, F.explode("uses").alias("used")).distinct()
    known = calls.select("conv_id", F.col("call_id").alias("used"))
    waiting = uses = stored(uses.join(known, ["conv_id", "used"]), "call_uses")
    ready = calls.join(uses, ID, "left_anti").select(*ID, F.col("turn").alias("place"), "result_turn", F.lit(0).alias("depth"))
    placed = []
    while True:
        ready = stored(ready.withColumn("answered", F.greatest("place", "result_turn")), "placed_calls")
        placed.append(ready)
        done = ready.select("conv_id", F.col("call_id").alias("used"))
        still = stored(waiting.join(done, ["conv_id", "used"], "left_anti"), "waiting_calls")
        freed = waiting.select(*ID).distinct().join(still, ID, "left_anti")
        if freed.isEmpty():
            return reduce(DataFrame.union, placed).select(*ID, "place", "depth")
        answered = reduce(DataFrame.union, placed).select("conv_id", F.col("call_id").alias("used"), "answered")
        after = freed.join(uses, ID).join(answered, ["conv_id", "used"]).groupBy(*ID).agg(F.max("answered").alias("after"))
        ready = calls.join(after, ID).select(*ID, F.greatest("turn", "after").alias("place"), "result_turn",
                                             F.lit(len(placed)).alias("depth"))
        waiting = still


def link_tool_calls(messages: DataFrame, schemas: DataFrame) -> DataFrame:
    """Link, order, check and serialise the messages of chats with tool calls.

    ``messages`` are (conv_id, turn, role, text, call_id, tool, uses). With role
    'call', text holds the arguments as JSON, and uses the call ids whose results they
    need; with role 'tool', text is the result of call_id; other roles are plain turns.
    ``schemas`` are (tool, fields map<string,string>, required array<string>), one row
    per tool.

    Returns every message: conv_id, turn, role, call_id, place, step, problems (sorted
    texts, empty if none) and line (canonical JSON: keys in order, no white space, no
    nulls). Sorted by place, step and turn, a conversation has each result after its
    call and each call after the results it uses. Calls in a circle keep their turns.
    Results without a call, calls without a result and ids given to several calls are
    problems; results then belong to the first such call. Null ids link with nothing.
    """
    calls = messages.where("role = 'call' AND call_id IS NOT NULL AND conv_id IS NOT NULL").groupBy(*ID).agg(
        F.min("turn").alias("turn"), F.count("*").alias("same_id"),
        F.array_distinct(F.flatten(F.collect_set("uses"))).alias("uses"))
    results = messages.where("role = 'tool'").groupBy(*ID).agg(F.min("turn").alias("result_turn"))
    calls = stored(calls.join(results, ID, "left"), "tool_calls")
    links = calls.join(place_calls(calls), ID, "left").select(
        *ID, "same_id", F.col("result_turn").isNotNull().alias("answered"),
        F.coalesce("place", "turn").alias("call_place"), "depth")

    is_call, is_result = F.col("role") == "call", F.col("role") == "tool"
    parsed = F.when(is_call, F.try_parse_json("text"))
    rows = messages.withColumn("arguments", parsed).join(links, ID, "left").join(schemas, "tool", "left")
    unlinked = F.col("same_id").isNull()
    found = F.when(is_call, F.concat(
        argument_problems(F.col("arguments"), F.col("fields"), F.col("required")),
        F.when(unlinked | ~F.col("answered"), F.array(F.lit("no result"))).otherwise(F.array()),
        F.when(F.col("same_id") > 1, F.array(F.lit("repeated call id"))).otherwise(F.array()),
        F.when(~unlinked & F.col("depth").isNull(), F.array(F.lit("circular use"))).otherwise(F.array())))
    found = found.when(is_result & unlinked, F.array(F.lit("no call"))).otherwise(F.array().cast("array<string>"))
    step = F.when(is_call, 2 * F.coalesce("depth", F.lit(0)) + 1).when(is_result, 2 * F.coalesce("depth", F.lit(0)) + 2)
    line = F.to_json(F.struct("arguments", "call_id", F.when(~is_call | F.col("arguments").isNull(), F.col("text")).alias("content"),
                              "role", F.when(is_call, F.col("tool")).alias("tool")))
    return rows.select("conv_id", "turn", "role", "call_id",
                       F.when(is_call | is_result, F.greatest("turn", "call_place")).otherwise(F.col("turn")).alias("place"),
                       F.coalesce(step, F.lit(0)).alias("step"), F.array_sort(found).alias("problems"), line.alias("line"))
