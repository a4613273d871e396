"""Formats conversations with tool calls as canonical JSON messages for training.

Calls and their results come as separate tables and are linked by identifier. A call may need
the results of several others; calls are put in an order in which everything needed comes first.
Arguments are checked against each tool's parameters, nested ones included. Every message becomes one JSON text with
sorted keys and no blanks, so that equal messages are equal texts.

Messages stay rows, in an order that columns state, so a conversation of any length is never
gathered into one task. All of it is built-in Spark functions.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The types of JSON values that a parameter type accepts, as Spark names them.
TYPES = {
    "string": r"^STRING$",
    "integer": r"^BIGINT$",
    "number": r"^(BIGINT|DOUBLE|DECIMAL.*)$",
    "boolean": r"^BOOLEAN$",
    "array": r"^ARRAY.*$",
    "object": r"^OBJECT.*$",
}


def ordered_calls(calls: DataFrame) -> DataFrame:
    """Adds to ``calls`` (conv_id, call_id, turn, needs) when each may run: ready_turn and level.

    ``needs`` is an array of call ids, or a single one; null and repeated ids in it do not count.
    ``ready_turn`` is the latest turn among a call and all that it needs, directly or through
    others; ``level`` is the length of the longest chain of calls that must come before it. Both
    are null if it needs itself in that way, or a call that does not exist.

    Links double in length each time, so a chain of a thousand calls takes ten rounds. Their
    number stays that of the needs in chains and trees; it can grow up to the pairs of calls of a
    conversation where long chains are woven together.
    """
    several = calls.schema["needs"].dataType.typeName() == "array"
    needs = F.col("needs") if several else F.array("needs")
    links = calls.select("conv_id", "call_id", F.explode(needs).alias("next")).where("next is not null").distinct().checkpoint()
    known = calls.select("conv_id", F.col("call_id").alias("next"))
    lost = links.join(known, ["conv_id", "next"], "left_anti").select("conv_id", "call_id").distinct().withColumn("stuck", F.lit(True))
    at = calls.select("conv_id", "call_id", F.col("turn").alias("ready_turn"), F.lit(0).alias("level")).join(
        lost, ["conv_id", "call_id"], "left").withColumn("stuck", F.coalesce("stuck", F.lit(False))).checkpoint()
    # No chain is longer than the calls of its conversation that need others; what is, runs in a circle.
    longest = links.groupBy("conv_id").agg(F.count_distinct("call_id").alias("n")).agg(F.max("n")).first()[0] or 0
    step = 1
    while step <= longest and not links.isEmpty():
        ahead = at.withColumnRenamed("call_id", "next")
        reached = links.join(ahead, ["conv_id", "next"]).groupBy("conv_id", "call_id").agg(
            F.max("ready_turn").alias("t"), (F.max("level") + step).alias("n"), F.max("stuck").alias("s"))
        at = at.join(reached, ["conv_id", "call_id"], "left").select(
            "conv_id", "call_id", F.greatest("ready_turn", "t").alias("ready_turn"), F.greatest("level", "n").alias("level"),
            (F.col("stuck") | F.coalesce("s", F.lit(False))).alias("stuck"),
        ).checkpoint()
        further = links.select("conv_id", F.col("call_id").alias("next"), F.col("next").alias("after"))
        links = links.join(further, ["conv_id", "next"]).select("conv_id", "call_id", F.col("after").alias("next")).distinct().checkpoint()
        step *= 2
    circling = links.select("conv_id", "call_id").distinct().withColumn("circling", F.lit(True))
    fine = ~F.col("stuck") & F.col("circling").isNull()
    return calls.join(
        at.join(circling, ["conv_id", "call_id"], "left").select(
            "conv_id", "call_id", F.when(fine, F.col("ready_turn")).alias("ready_turn"), F.when(fine, F.col("level")).alias("level")),
        ["conv_id", "call_id"])


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _value_problem(value: Column, kind: str | dict, path: str) -> Column:
    """What is wrong with a variant that should be of ``kind``, or null."""
    found = F.schema_of_variant(value)
    if isinstance(kind, str):
        return F.when(~found.rlike(TYPES[kind]), f"wrong type: {path}")
    if "enum" in kind:
        allowed = [json.dumps(x, ensure_ascii=False, separators=(",", ":")) for x in kind["enum"]]
        return F.when(~F.to_json(value).isin(allowed), f"value not allowed: {path}")
    if "items" in kind:
        wrong = F.transform(F.try_variant_get(value, "$", "array<variant>"), lambda x: _value_problem(x, kind["items"], f"{path}[]"))
        return F.when(~found.rlike(TYPES["array"]), f"wrong type: {path}").otherwise(F.get(F.array_compact(wrong), F.lit(0)))
    return F.when(~found.rlike(TYPES["object"]), f"wrong type: {path}").otherwise(_object_problem(value, kind["properties"], f"{path}."))


def _object_problem(value: Column, parameters: dict, path: str = "") -> Column:
    """What is wrong with the members of a variant object, or null."""
    return _once(F.try_variant_get(value, "$", "map<string,variant>"), lambda members: _member_problem(members, parameters, path))


def _member_problem(members: Column, parameters: dict, path: str) -> Column:
    extra = F.array_except(F.map_keys(members), F.array(*map(F.lit, parameters)).cast("array<string>"))
    checks = [F.when(F.size(extra) > 0, F.concat(F.lit("unknown parameter: "), F.array_join(
        F.transform(F.array_sort(extra), lambda x: F.concat(F.lit(path), x)), ", ")))]
    for parameter, (kind, required) in parameters.items():
        member = F.try_element_at(members, F.lit(parameter))
        missing = member.isNull() | (F.schema_of_variant(member) == "VOID")
        if required:
            checks.append(F.when(missing, f"missing parameter: {path}{parameter}"))
        checks.append(F.when(~missing, _value_problem(member, kind, path + parameter)))
    return F.coalesce(*checks)


def argument_problem(name: Column, arguments: Column, tools: dict[str, dict[str, tuple]]) -> Column:
    """What is wrong with a call's arguments, or null.

    ``tools`` maps each tool's parameters to (kind, required). A kind is the name of a type in
    ``TYPES``, or a dictionary: ``{"enum": [values]}``, ``{"items": kind}`` for an array of that
    kind, or ``{"properties": parameters}`` for an object with parameters of its own. A JSON null
    counts as missing.
    """
    return _once(F.try_parse_json(arguments), lambda parsed: F.coalesce(
        F.when(name.isNull() | ~name.isin(*tools), "unknown tool"),
        F.when(parsed.isNull() | ~F.schema_of_variant(parsed).startswith("OBJECT"), "not a JSON object"),
        *[F.when(name == tool, _object_problem(parsed, parameters)) for tool, parameters in tools.items()],
    ))


def format_conversations(messages: DataFrame, calls: DataFrame, results: DataFrame, tools: dict) -> DataFrame:
    """All messages of all conversations as JSON, with the order to put them in.

    ``messages`` (conv_id, turn, role, text), ``calls`` (conv_id, turn, call_id, name, arguments,
    needs) and ``results`` (conv_id, call_id, content). Returns conv_id, turn, level, call_id,
    part (0 message, 1 call, 2 result), json and problem; sorted by the columns up to part, a
    conversation reads in order.

    A call with a problem (arguments that do not fit, no result, or a need for itself, for a call
    that does not exist or for one with a problem) has no json, and neither has its result. A call id that repeats within a conversation counts
    once, with the least row; so does its result. Results without a call are left out. Null texts
    give messages without content. Empty tables give no rows.
    """
    once = calls.where("call_id is not null").groupBy("conv_id", "call_id").agg(
        F.min(F.struct("turn", "name", "arguments", "needs")).alias("x")).select("conv_id", "call_id", "x.*")
    answered = results.groupBy("conv_id", "call_id").agg(F.min(F.struct(F.coalesce("content", F.lit("")).alias("content")))["content"].alias("content"))
    checked = once.join(answered, ["conv_id", "call_id"], "left").withColumn("own_problem", F.coalesce(
        argument_problem(F.col("name"), F.col("arguments"), tools),
        F.when(F.col("content").isNull(), "no result"),
    )).checkpoint()
    order = ordered_calls(checked.where("own_problem is null").select("conv_id", "call_id", "turn", "needs"))
    linked = checked.join(order.drop("turn", "needs"), ["conv_id", "call_id"], "left").withColumn(
        "problem", F.coalesce("own_problem", F.when(F.col("level").isNull(), "needs a call that is missing, wrong or needs it in turn")))
    call = F.to_json(F.struct(F.lit("assistant").alias("role"), F.array(F.struct(
        F.try_parse_json("arguments").alias("arguments"), F.col("call_id").alias("id"), "name")).alias("tool_calls")))
    result = F.to_json(F.struct("content", F.lit("tool").alias("role"), F.col("call_id").alias("tool_call_id")))
    parts = F.array(F.struct(F.lit(1).alias("part"), call.alias("json")), F.struct(F.lit(2).alias("part"), result.alias("json")))
    tooled = linked.select(
        "conv_id", F.coalesce("ready_turn", "turn").alias("turn"), F.coalesce("level", F.lit(0)).alias("level"), "call_id", "problem",
        F.explode(parts).alias("x"),
    ).select("conv_id", "turn", "level", "call_id", "x.part", F.when(F.col("problem").isNull(), F.col("x.json")).alias("json"), "problem")
    spoken = messages.select(
        "conv_id", "turn", F.lit(-1).alias("level"), F.lit(None).cast("string").alias("call_id"), F.lit(0).alias("part"),
        F.to_json(F.struct(F.col("text").alias("content"), "role")).alias("json"), F.lit(None).cast("string").alias("problem"))
    return spoken.unionByName(tooled)
