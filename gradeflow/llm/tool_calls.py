"""Link the tool calls of conversations with their results and write both as canonical JSON.

Calls and results meet in a join on conversation and identifier.  Where a conversation uses an identifier again,
a result belongs to the latest call before it.  A call may depend on an earlier one whose
result it uses; its depth in that order is found by pointer doubling, so a chain of a million calls takes
twenty joins, and calls that wait for each other show up as those that never end.  Arguments are checked
against the tool's parameters.  All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeflow.llm.stored import stored

#: What tells calls apart: ``since`` is the call's turn, ``nth`` counts calls of one identifier in one turn.
_KEY = ["conv_id", "call_id", "since", "nth"]


def _latest_call(calls: DataFrame, rows: DataFrame, same_turn: Column) -> DataFrame:
    """Add ``since`` to ``rows`` (conv_id, call_id, at, ...): the turn of the identifier's latest call before ``at``.

    Calls in the turn ``at`` itself count where ``same_turn`` is true.  Where no call is earlier, it is the turn of
    the first one, and null if there is none.
    """
    marks = calls.select("conv_id", "call_id", F.col("since").alias("at"), F.lit(1).alias("order"), F.col("since").alias("call")).distinct()
    both = rows.withColumn("order", F.when(same_turn, 2).otherwise(0)).unionByName(marks, allowMissingColumns=True)
    group = Window.partitionBy("conv_id", "call_id")
    before = F.last("call", ignorenulls=True).over(group.orderBy("at", "order").rowsBetween(Window.unboundedPreceding, 0))
    found = both.withColumn("since", F.coalesce(before, F.min("call").over(group)))
    return found.where("order != 1").drop("order", "call")


def _depths(calls: DataFrame) -> DataFrame:
    """Return the key of every call and its depth: how many calls must come first; null in or behind a cycle."""
    own = F.struct(*_KEY[1:]).alias("own")
    waits = calls.where("after IS NOT NULL").select("conv_id", own, F.col("after").alias("call_id"), F.col("since").alias("at"))
    # a call that names its own identifier means an earlier one
    waits = _latest_call(calls, waits, F.col("own.call_id") != F.col("call_id")).where("since IS NOT NULL")
    waits = waits.select("conv_id", "own", F.struct("call_id", "since", F.lit(1).alias("nth")).alias("up"))
    steps = calls.select("conv_id", own).join(waits, ["conv_id", "own"], "left")
    steps = stored(steps.withColumn("depth", F.when(F.col("up").isNull(), 0).otherwise(1).cast("long")), "steps")
    waiting, before = steps.where("up IS NOT NULL").count(), None
    # each round doubles the distance looked back; once no more calls arrive, the rest goes in circles
    while waiting and waiting != before:
        further = steps.select("conv_id", F.col("own").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        joined = steps.join(further, ["conv_id", "up"], "left")
        steps = stored(joined.select("conv_id", "own", F.col("next").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")), "steps")
        waiting, before = steps.where("up IS NOT NULL").count(), waiting
    return steps.select("conv_id", "own.*", F.when(F.col("up").isNull(), F.col("depth")).alias("depth"))


def _fits(value: Column, kind: Column) -> Column:
    """Whether a JSON value has the declared type; whole numbers are numbers, and other declared types fit all."""
    found = F.schema_of_variant(value)
    return (
        F.when(kind == "integer", found == "BIGINT")
        .when(kind == "number", (found == "BIGINT") | (found == "DOUBLE") | found.startswith("DECIMAL"))
        .when(kind == "string", found == "STRING")
        .when(kind == "boolean", found == "BOOLEAN")
        .when(kind == "array", found.startswith("ARRAY"))
        .when(kind == "object", found.startswith("OBJECT"))
        .otherwise(True)
    )


def _prefixed(text: str, names: Column) -> Column:
    return F.transform(names, lambda name: F.concat(F.lit(text), name))


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """Return one row per call and per result without a call: conv_id, call_id, depth, turn, name, errors, message.

    ``calls`` has conv_id, call_id, turn, name, arguments (JSON text) and after, the call_id it depends on or
    null; ``results`` has conv_id, call_id, turn and content; ``tools`` has name, types (a map from parameter to
    JSON type) and required (an array of parameters), one row per tool.  Sorting by conversation, depth,
    turn and call_id puts every call behind those it depends on; a call in a circle has no depth.

    ``errors`` lists, in alphabetical order, what is wrong; ``message`` is the call with its result as JSON with
    sorted keys and no white space.  Every call and every result is kept, except for rows equal in all columns.
    Where an identifier is used again in a conversation, a result or dependency means the latest call before it.
    Rows without conv_id or call_id cannot be linked: they come with the error ``no identifier``.
    """
    usable = "conv_id IS NOT NULL AND call_id IS NOT NULL"
    lost_calls = calls.where(f"NOT ({usable})").select("conv_id", "call_id", "turn", "name", "arguments", "after").distinct().withColumn("called", F.lit(True))
    lost_results = results.where(f"NOT ({usable})").select("conv_id", "call_id", "turn", "content").distinct()
    lost_results = lost_results.select("conv_id", "call_id", F.struct("turn", "content", F.lit(False).alias("again")).alias("result"))
    identifier, turn = Window.partitionBy("conv_id", "call_id"), F.coalesce(F.col("turn").cast("long"), F.lit(-1))
    again, one_turn = F.count("*").over(identifier) > 1, Window.partitionBy("conv_id", "call_id", "since")
    calls = calls.where(usable).select("conv_id", "call_id", "turn", "name", "arguments", "after").distinct().withColumns({"since": turn, "again": again})
    calls = stored(calls.withColumn("nth", F.row_number().over(one_turn.orderBy("name", "arguments", "after"))), "calls")
    results = results.where(usable).select("conv_id", "call_id", "turn", "content").distinct().withColumns({"at": turn, "again": again})
    results = _latest_call(calls, results, F.lit(True)).withColumn("since", F.coalesce("since", F.lit(-2)))
    # results before the first call come last, so that they take no later result's place
    results = results.withColumn("nth", F.row_number().over(one_turn.orderBy(F.col("at") < F.col("since"), "at", "content")))
    results = results.select(*_KEY, F.struct("turn", "content", "again").alias("result"))
    known = F.broadcast(tools.limit(10_000)) if tools.count() <= 10_000 else tools
    known = known.select("name", "types", "required", F.lit(True).alias("declared"))

    linked = calls.withColumn("called", F.lit(True)).join(results, _KEY, "full").join(_depths(calls), _KEY, "left")
    linked = linked.unionByName(lost_calls, allowMissingColumns=True).unionByName(lost_results, allowMissingColumns=True).join(known, "name", "left")
    identified = F.expr(usable)
    arguments = F.try_parse_json("arguments")
    given = F.when(F.schema_of_variant(arguments).startswith("OBJECT"), arguments.cast("map<string, variant>"))
    linked = linked.withColumns({"parsed": arguments, "given": given})
    names = F.map_keys("given")
    wrong = F.filter(names, lambda n: ~_fits(F.element_at("given", n), F.element_at("types", n)))
    checks = {
        "no identifier": ~identified,
        "result without call": F.col("called").isNull(),
        "no result": F.col("called") & F.col("result").isNull(),
        "result before call": F.col("result.turn") < F.col("turn"),
        "identifier used twice": F.coalesce("again", F.lit(False)) | F.coalesce("result.again", F.lit(False)),
        "unknown tool": F.col("called") & F.col("declared").isNull(),
        "arguments are no JSON object": F.col("called") & F.col("given").isNull(),
        "circular dependency": identified & F.col("called") & F.col("depth").isNull(),
    }
    listed = {
        "missing argument ": F.array_except("required", names),
        "unknown argument ": F.array_except(names, F.map_keys("types")),
        "wrong type of argument ": F.array_intersect(wrong, F.map_keys("types")),
    }
    nothing = F.array().cast("array<string>")
    errors = [F.when(found, F.array(F.lit(what))).otherwise(nothing) for what, found in checks.items()]
    errors += [F.coalesce(_prefixed(what, found), nothing) for what, found in listed.items()]
    content = {"arguments": F.coalesce("parsed", F.to_variant_object(F.array("arguments")).cast("variant")), "id": F.col("call_id"), "name": F.col("name"), "result": F.col("result.content")}
    message = F.to_json(F.struct(*[value.alias(key) for key, value in content.items()]), {"ignoreNullFields": "false"})
    return linked.select("conv_id", "call_id", "depth", F.coalesce("turn", "result.turn").alias("turn"), "name", F.array_sort(F.concat(*errors)).alias("errors"), message.alias("message"))
