"""Linking tool calls in conversations to their results, as canonical JSON.

Calls and results meet in a hash join on conversation and call id. Arguments may refer to
what another call returned, as ``{"$ref": "<call id>"}``; calls are put in an order in
which every call follows those it refers to. Their arguments are validated against the
tools' schemas, and each linked call is serialised the same way wherever it occurs.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.config import scratch_root
from silverline.llm.batches import groups

#: References of a conversation that are ordered in one task; beyond that, joins do it.
REFS_PER_TASK = 200_000
_TYPES = {"string": str, "number": (int, float), "integer": int, "boolean": bool, "object": dict, "array": list,
          "null": type(None)}


def _is_type(value: object, kind: str) -> bool:
    return isinstance(value, _TYPES.get(kind, ())) and (kind == "boolean" or not isinstance(value, bool))


def _comparable(value: object) -> object:
    """In Python ``True == 1``, in JSON it isn't."""
    if isinstance(value, list):
        return [_comparable(v) for v in value]
    if isinstance(value, dict):
        return {k: _comparable(v) for k, v in value.items()}
    return isinstance(value, bool), value


def problem(arguments: object, schema: Mapping | bool) -> str | None:
    """Why the arguments don't fit a JSON schema, or None.

    Checked are ``type`` (one name or several), ``enum``, ``required``, ``properties``, ``additionalProperties``
    and ``items``. The schema ``False`` allows nothing, ``True`` everything.
    """
    if isinstance(schema, bool):
        return None if schema else "not allowed"
    if isinstance(arguments, dict) and arguments.keys() == {"$ref"} and isinstance(arguments["$ref"], str):
        return None  # its value is known only after the other call
    kinds = schema.get("type", ())
    kinds = (kinds,) if isinstance(kinds, str) else kinds
    if kinds and not any(_is_type(arguments, kind) for kind in kinds):
        return f"not of type {' or '.join(kinds)}"
    if "enum" in schema and _comparable(arguments) not in map(_comparable, schema["enum"]):
        return "not one of the allowed values"
    if isinstance(arguments, list):
        for i, item in enumerate(arguments):
            if found := problem(item, schema.get("items", True)):
                return f"{i}: {found}"
    if isinstance(arguments, dict):
        for name in schema.get("required", ()):
            if name not in arguments:
                return f"{name}: missing"
        properties = schema.get("properties", {})
        for name, inner in properties.items():
            if name in arguments and (found := problem(arguments[name], inner)):
                return f"{name}: {found}"
        for name in sorted(arguments.keys() - properties.keys()) if "additionalProperties" in schema else ():
            if found := problem(arguments[name], schema["additionalProperties"]):
                return f"{name}: {found}"
    return None


def _no_number(text: str) -> None:
    raise ValueError(f"{text} is not JSON")


def _serialise(schemas: Mapping[str, Mapping]):
    def one(call: dict) -> tuple[str, str | None]:
        try:
            arguments = json.loads(call["arguments"] or "", parse_constant=_no_number)
        except ValueError:
            return "arguments are not JSON", None
        if call["name"] not in schemas:
            return "unknown tool", None
        if call["depth"] is None:
            return "refers to itself or to no call", None
        if found := problem(arguments, schemas[call["name"]]):
            return found, None
        if not call["answered"]:
            return "no result", None
        message = {"id": call["call_id"], "name": call["name"], "arguments": arguments, "result": call["result"]}
        try:
            text = json.dumps(message, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)
        except ValueError:
            return "a number is too large", None
        try:
            text.encode()
        except UnicodeEncodeError:
            return "a text holds half of a character", None
        return "ok", text

    def safe(call: dict) -> tuple[str, str | None]:
        try:
            status, text = one(call)
        except RecursionError:
            return "arguments are nested too deeply", None
        return status.encode(errors="replace").decode(), text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            status, messages = zip(*map(safe, batch.to_pylist())) if batch.num_rows else ((), ())
            kept = ["conv_id", "turn", "call_id", "depth"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(batch.schema.get_field_index(n)) for n in kept), pa.array(status, pa.string()),
                 pa.array(messages, pa.string())], [*kept, "status", "message"])

    return run


def _order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Depths of calls with references, whole conversations at a time."""
    for table in groups(batches, "conv", rows=20_000):
        waits, users, depth = {}, {}, {}
        rows = zip(*(table.column(c).to_pylist() for c in ("conv_id", "call_id", "ref", "target")))
        for conv, call, ref, target in rows:
            waits[conv, call] = waits.get((conv, call), 0) + (target != "plain")
            depth[conv, call] = 1
            if target == "open":
                users.setdefault((conv, ref), []).append((conv, call))
        ready = [call for call, n in waits.items() if not n]
        for call in ready:  # grows while it is read
            for user in users.get(call, ()):
                depth[user] = max(depth[user], depth[call] + 1)
                waits[user] -= 1
                if not waits[user]:
                    ready.append(user)
        convs, calls = zip(*ready) if ready else ((), ())
        kinds = [table.schema.field(c).type for c in ("conv_id", "call_id")]
        yield pa.RecordBatch.from_arrays(
            [pa.array(convs, kinds[0]), pa.array(calls, kinds[1]), pa.array([depth[c] for c in ready], pa.int32())],
            ["conv_id", "call_id", "depth"])


def _depths_by_joins(open_: DataFrame, done: DataFrame) -> DataFrame:
    """The same for conversations too large for a task: a round of joins per depth."""
    found = done.limit(0)
    while True:
        known = done.select("conv_id", F.col("call_id").alias("ref"), "depth")
        ready = open_.join(known, ["conv_id", "ref"]).groupBy("conv_id", "call_id").agg(
            F.count("*").alias("found"), F.first("n").alias("n"), F.max("depth").alias("last"))
        ready = ready.where("found = n").select("conv_id", "call_id", (F.col("last") + 1).alias("depth")).checkpoint()
        if ready.isEmpty():
            return found
        done, found = done.unionByName(ready), found.unionByName(ready)
        open_ = open_.join(ready, ["conv_id", "call_id"], "left_anti").checkpoint()


def _depths(calls: DataFrame) -> DataFrame:
    """``(conv_id, call_id, depth)``: the most calls in a row that must come before a call.

    Calls in a circle, or that refer to missing ones, get no row. Only references are
    ordered, each conversation's in one task unless it has very many.
    """
    refs = F.array_distinct(F.regexp_extract_all("arguments", F.lit(r'\{\s*"\$ref"\s*:\s*"([^"]*)"\s*\}')))
    needs = calls.select("conv_id", "call_id", F.coalesce(refs, F.array().cast("array<string>")).alias("refs"))
    plain = needs.where(F.size("refs") == 0).select("conv_id", "call_id", F.lit(0).alias("depth"))
    open_ = needs.where(F.size("refs") > 0).select(
        "conv_id", "call_id", F.size("refs").alias("n"), F.explode("refs").alias("ref"))
    targets = needs.select("conv_id", F.col("call_id").alias("ref"),
                           F.when(F.size("refs") > 0, "open").otherwise("plain").alias("target"))
    open_ = open_.join(targets, ["conv_id", "ref"], "left").checkpoint()
    large = open_.groupBy("conv_id").count().where(F.col("count") > REFS_PER_TASK).select("conv_id").checkpoint()
    kinds = {f.name: f.dataType.simpleString() for f in open_.schema}
    ordered = open_.join(large, "conv_id", "left_anti").withColumn("conv", F.xxhash64("conv_id")).repartition(
        "conv").sortWithinPartitions("conv").mapInArrow(
        _order, f"conv_id {kinds['conv_id']}, call_id {kinds['call_id']}, depth int")
    if not large.isEmpty():
        ordered = ordered.union(_depths_by_joins(
            open_.join(large, "conv_id", "left_semi"), plain.join(large, "conv_id", "left_semi")))
    return plain.union(ordered)


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """Every tool call with its place in order, a status and its message.

    ``calls`` has ``conv_id``, ``turn``, ``call_id``, ``name`` and ``arguments`` (JSON);
    ``results`` has ``conv_id``, ``turn``, ``call_id`` and ``result``. Of several calls or
    results with one id in a conversation the earliest counts (then the least in column
    order); calls without a conversation or id are left out.

    Returns ``conv_id``, ``turn``, ``call_id``, ``depth``, ``status`` ("ok" or what is
    wrong) and ``message``: canonical JSON of the call and its result if all is well.
    Sorting a conversation by ``depth``, ``turn`` and ``call_id`` puts each call after
    those it refers to.
    """
    scratch_root(calls.sparkSession)
    key = ["conv_id", "call_id"]
    call = F.struct("turn", "name", "arguments")
    first = calls.dropna(subset=key).groupBy(*key).agg(F.min(call).alias("call")).select(*key, "call.*").checkpoint()
    answers = results.dropna(subset=key).groupBy(*key).agg(
        F.min(F.struct("turn", "result")).alias("answer")).select(*key, "answer.result", F.lit(True).alias("answered"))
    linked = first.join(answers, key, "left").join(_depths(first), key, "left").select(
        "conv_id", "turn", "call_id", "name", "arguments", "result", F.coalesce("answered", F.lit(False)).alias("answered"),
        "depth")
    kinds = {f.name: f.dataType.simpleString() for f in linked.schema}
    return linked.mapInArrow(_serialise(schemas), f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, "
                             f"call_id {kinds['call_id']}, depth int, status string, message string")
