"""Chat messages with tool calls, made ready for training: each call is linked with its result, put in an
order in which everything that it refers to comes first, checked against its tool's schema and written as
canonical JSON.

An assistant message may hold ``{"content": ..., "tool_calls": [{"id", "name", "arguments"}, ...]}`` and a tool
message ``{"tool_call_id": ..., "content": ...}``. An argument ``{"$result": "<id>"}`` stands for an earlier
call's result. Nothing is grouped by conversation, so one conversation may hold any number of messages.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.plans.runtime import materialize

TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict,
         "null": type(None)}

_MESSAGE = ("tool_calls array<struct<id: string, name: string, arguments: string>>, tool_call_id string, "
            "content string")


def has_type(value: object, kind: str) -> bool:
    if isinstance(value, bool):
        return kind == "boolean"
    return isinstance(value, TYPES[kind]) or kind == "integer" and isinstance(value, float) and value.is_integer()


def same(a: object, b: object) -> bool:
    """Equality of JSON values: 1 equals 1.0, but not true."""
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(same(v, b[k]) for k, v in a.items())
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(same, a, b))
    return isinstance(a, bool) == isinstance(b, bool) and a == b


def schema_errors(value: object, schema: dict, at: str = "arguments") -> list[str]:
    """Where ``value`` departs from a JSON schema of type (one or a list), enum, required, properties,
    additionalProperties and items. References to results fit every schema."""
    if isinstance(value, dict) and list(value) == ["$result"]:
        return []
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(has_type(value, k) for k in kinds):
        return [f"{at}: not of type {' or '.join(kinds)}"]
    allowed = schema.get("enum", [value])
    errors = [] if any(same(value, v) for v in allowed) else [f"{at}: not one of the allowed values"]
    if isinstance(value, dict):
        known = schema.get("properties", {})
        errors += [f"{at}.{k}: missing" for k in schema.get("required", []) if k not in value]
        for k, v in sorted(value.items()):
            if k in known:
                errors += schema_errors(v, known[k], f"{at}.{k}")
            elif schema.get("additionalProperties") is False:
                errors.append(f"{at}.{k}: unknown")
    elif isinstance(value, list) and "items" in schema:
        errors += [e for i, v in enumerate(value) for e in schema_errors(v, schema["items"], f"{at}[{i}]")]
    return errors


def escape_halves(text: str) -> str:
    r"""Halves of surrogate pairs, which JSON may hold as ``\ud800`` but UTF-8 can't, as such escapes."""
    return re.sub("[\ud800-\udfff]", lambda m: f"\\u{ord(m[0]):04x}", text)


def canonical(value: object) -> str:
    """JSON with sorted names and no white space, the same for equal values."""
    return escape_halves(json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False))


def read_json(text: str) -> object:
    """The value of a JSON text. ValueError if it is none, or has numbers too large for a double."""
    def number(digits: str) -> float:
        if not math.isfinite(float(digits)):
            raise ValueError(digits)
        return float(digits)

    try:
        return json.loads(text, parse_float=number, parse_constant=number)
    except RecursionError as e:
        raise ValueError("nested too deeply") from e


def call_levels(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, level`` of the calls that need a later call's result, directly or through others.

    All other calls stand behind everything that they refer to, however long their chains are, and aren't returned:
    their level is 0. The calls returned are taken in rounds, each of which joins only the calls
    that the round before it finished. Calls that wait for one another, or for such calls, have a null level.
    """
    key = ["conv_id", "call_id"]
    place = F.struct("turn", "place")
    asked = calls.groupBy("conv_id", F.col("call_id").alias("ref")).agg(F.min(place).alias("first"))
    links = materialize(
        calls.select(*key, place.alias("at"), F.explode("refers_to").alias("ref")).join(asked, ["conv_id", "ref"])
        .groupBy(*key, "ref").agg(F.max(F.col("first") >= F.col("at")).alias("forward")), "references")

    found = materialize(links.filter("forward").select(*key).distinct(), "late-calls")
    late = found
    while not found.isEmpty():
        behind = links.join(found.withColumnRenamed("call_id", "ref"), ["conv_id", "ref"]).select(*key).distinct()
        found = materialize(behind.join(late, key, "left_anti"), "late-calls")
        late = materialize(late.union(found), "late-calls") if not found.isEmpty() else late

    # Links between late calls that still wait, and the calls that wait for nothing any more.
    waiting = links.join(late, key, "left_semi").join(late.withColumnRenamed("call_id", "ref"), ["conv_id", "ref"], "left_semi")
    waiting = materialize(waiting.select(*key, "ref"), "waiting")
    ready, level = materialize(late.join(waiting, key, "left_anti"), "ready"), 1
    levels = ready.withColumn("level", F.lit(level))
    while not ready.isEmpty():
        left = materialize(waiting.join(ready.withColumnRenamed("call_id", "ref"), ["conv_id", "ref"], "left_anti")
                           .select(*key, "ref"), "waiting")
        ready = materialize(waiting.select(*key).distinct().join(left, key, "left_anti"), "ready")
        waiting, level = left, level + 1
        if not ready.isEmpty():
            levels = materialize(levels.union(ready.withColumn("level", F.lit(level))), "levels")
    return levels.union(waiting.select(*key, F.lit(None).cast("int").alias("level")).distinct())


def link_tool_calls(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row for each tool call, and for each result that no call asked for.

    ``messages`` has ``conv_id, turn, role, text``; other columns are ignored. Returns ``conv_id, level`` and
    ``turn`` and ``place`` (in this order, each call follows those it refers to; ``level`` is 0 where turn and place
    alone do that, and null for calls without an id), ``call_id, name, status, errors`` and ``json``, the call with its result. ``status`` is the first that holds of ``unasked`` (a result without a
    call), ``repeated`` (the id was used before in the conversation), ``cyclic``, ``invalid`` (arguments against the
    schema, an unknown tool or a reference to no call), ``unanswered`` and ``ok``. Of several results to one id, the
    first counts. Messages that aren't such JSON, or are null, hold no calls. Ids that are null match nothing.
    """
    parsed = messages.filter(F.col("role").isin("assistant", "tool")).select(
        "conv_id", "turn", "role", F.from_json("text", _MESSAGE).alias("m"))
    calls = (parsed.filter("role = 'assistant'")
             .select("conv_id", "turn", F.posexplode("m.tool_calls").alias("place", "c"))
             .select("conv_id", "turn", "place", F.col("c.id").alias("call_id"), "c.name", "c.arguments")
             .withColumn("refers_to", F.expr(r"""regexp_extract_all(coalesce(arguments, ''), '"\\$result"\\s*:\\s*"([^"]*)"', 1)""")))
    calls = materialize(calls, "calls")
    results = (parsed.filter("role = 'tool' and m.tool_call_id is not null")
               .groupBy("conv_id", F.col("m.tool_call_id").alias("call_id"))
               .agg(F.min(F.struct("turn", "m.content")).alias("r"))
               .select("conv_id", "call_id", F.col("r.turn").alias("result_turn"), F.col("r.content").alias("result")))
    first = calls.groupBy("conv_id", "call_id").agg(F.min(F.struct("turn", "place")).alias("first"))
    unknown = (calls.select("conv_id", "call_id", F.explode("refers_to").alias("ref")).distinct()
               .join(first.select("conv_id", F.col("call_id").alias("ref")), ["conv_id", "ref"], "left_anti")
               .groupBy("conv_id", "call_id").agg(F.sort_array(F.collect_set("ref")).alias("unknown")))
    key = ["conv_id", "call_id"]
    late = call_levels(calls.filter("call_id is not null")).withColumn("late", F.lit(True))
    in_place = F.expr("place is not null and call_id is not null and late is null")
    linked = (calls.join(first, key, "left").join(late, key, "left").join(unknown, key, "left")
              .join(results.hint("shuffle_hash"), key, "full")
              .select("conv_id", F.when(in_place, 0).otherwise(F.col("level")).alias("level"), "late",
                      F.coalesce("turn", "result_turn").alias("turn"), "place", "call_id", "name", "arguments", "result",
                      F.col("result_turn").isNotNull().alias("answered"), "unknown",
                      (F.struct("turn", "place") != F.col("first")).alias("repeated")))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                asked = r["place"] is not None
                errors = [f"arguments: no call {u}" for u in r["unknown"] or []]
                try:
                    arguments = read_json(r["arguments"] or "null")
                except ValueError:
                    arguments, errors = r["arguments"], [*errors, "arguments: not JSON"]
                if r["name"] not in schemas:
                    errors.append("name: unknown tool")
                else:
                    errors += schema_errors(arguments, schemas[r["name"]])
                status = ("unasked" if not asked else "repeated" if r["repeated"] else
                          "cyclic" if r["late"] and r["level"] is None else "invalid" if errors else
                          "ok" if r["answered"] else "unanswered")
                call = {"id": r["call_id"], "name": r["name"], "arguments": arguments} if asked else {"id": r["call_id"]}
                if r["answered"]:
                    call["result"] = r["result"]
                out.append({**{k: r[k] for k in ("conv_id", "level", "turn", "place", "call_id", "name")},
                            "status": status, "errors": [escape_halves(e) for e in errors] if asked else [], "json": canonical(call)})
            yield pa.RecordBatch.from_pylist(out, schema=layout)

    types = linked.select("conv_id", "turn").schema
    fields = [("conv_id", types["conv_id"].dataType.simpleString()), ("level", "int"),
              ("turn", types["turn"].dataType.simpleString()), ("place", "int"), ("call_id", "string"), ("name", "string"),
              ("status", "string"), ("errors", "array<string>"), ("json", "string")]
    arrow = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "array<string>": pa.list_(pa.string())}
    layout = pa.schema([(n, arrow[t]) for n, t in fields])
    return linked.mapInArrow(check, ", ".join(f"{n} {t}" for n, t in fields))
