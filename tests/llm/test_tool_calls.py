"""Tool call linking on conversations made up for the test."""

import json
import random

import pytest

from silverline.llm import tool_calls
from silverline.llm.tool_calls import link_tool_calls, problem

SCHEMAS = {"add": {"type": "object", "required": ["x"], "properties": {"x": {"type": "number"}}}}


@pytest.mark.parametrize("per_task", [200_000, 1])
def test_links_order_and_validation(spark, monkeypatch, per_task):
    monkeypatch.setattr(tool_calls, "REFS_PER_TASK", per_task)
    ref = lambda i: json.dumps({"x": {"$ref": i}})
    calls = [
        (1, 1, "a", "add", '{"x": 1}'), (1, 3, "b", "add", ref("c")), (1, 5, "c", "add", ref("a")),
        (1, 7, "a", "add", '{"x": 9}'), (1, 9, "d", "add", ref("d")), (1, 9, "e", "add", ref("gone")),
        (1, 9, "f", "add", '{"x": "1"}'), (1, 9, "g", "add", "{}"), (1, 9, "h", "mul", "{}"), (1, 9, "i", "add", "{"),
        (1, 9, "j", "add", None), (2, 1, "a", "add", '{"x": true}'), (2, 2, "b", "add", '{ "x" : 2 }'), (None, 1, "a", "add", "{}"),
    ]
    results = [(1, t, i, f"é {i}") for t, i in enumerate("abcdefghij")] + [(1, 99, "a", "late"), (2, 1, "a", "r")]
    got = link_tool_calls(spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string"),
                          spark.createDataFrame(results, "conv_id long, turn long, call_id string, result string"), SCHEMAS)
    found = {(r.conv_id, r.call_id): (r.depth, r.status) for r in got.collect()}
    lost = "refers to itself or to no call"
    assert found == {
        (1, "a"): (0, "ok"), (1, "c"): (1, "ok"), (1, "b"): (2, "ok"), (1, "d"): (None, lost), (1, "e"): (None, lost),
        (1, "f"): (0, "x: not of type number"), (1, "g"): (0, "x: missing"), (1, "h"): (0, "unknown tool"),
        (1, "i"): (0, "arguments are not JSON"), (1, "j"): (0, "arguments are not JSON"),
        (2, "a"): (0, "x: not of type number"), (2, "b"): (0, "no result")}
    messages = [r.message for r in got.where("conv_id = 1 and call_id = 'a'").collect()]
    assert messages == ['{"arguments":{"x":1},"id":"a","name":"add","result":"é a"}']


def test_empty_tables(spark):
    calls = spark.createDataFrame([], "conv_id long, turn long, call_id string, name string, arguments string")
    results = spark.createDataFrame([], "conv_id long, turn long, call_id string, result string")
    assert link_tool_calls(calls, results, SCHEMAS).count() == 0


def test_items_enum_and_additional_properties():
    schema = {"type": "object", "additionalProperties": False, "properties": {
        "unit": {"enum": ["C", 1]}, "days": {"type": "array", "items": {"type": "integer"}}}}
    assert problem({"unit": "C", "days": [1, {"$ref": "a"}]}, schema) is None
    assert problem({"unit": "K"}, schema) == problem({"unit": True}, schema) == "unit: not one of the allowed values"
    assert problem({"days": [1, "2"]}, schema) == "days: 1: not of type integer"
    assert problem({"more": {"$ref": "a"}}, schema) == "more: not allowed"
    assert problem({"$ref": "a", "unit": "C"}, schema) == "$ref: not allowed"


CALLS = "conv_id long, turn long, call_id string, name string, arguments string"
RESULTS = "conv_id long, turn long, call_id string, result string"


def test_arguments_that_cannot_be_written(spark):
    schemas = {"f": {"properties": {"x": {"type": ["string", "null"]}, "n": {"type": "null"}}}}
    cases = {
        '{"x": null, "n": null}': "ok", '{"x": 1}': "x: not of type string or null", '{"n": 0}': "n: not of type null",
        '{"x": "\\ud83d"}': "a text holds half of a character", '{"y": 1e999}': "a number is too large",
        '{"y": NaN}': "arguments are not JSON", '{"y": ' + "[" * 100_000 + "]" * 100_000 + "}": "arguments are nested too deeply"}
    calls = spark.createDataFrame([(1, i, str(i), "f", a) for i, a in enumerate(cases)], CALLS)
    results = spark.createDataFrame([(1, 99, str(i), "r") for i in range(len(cases))], RESULTS)
    got = {int(r.call_id): r.status for r in link_tool_calls(calls, results, schemas).collect()}
    assert got == dict(enumerate(cases.values()))


@pytest.mark.parametrize("seed", [1, 2])
def test_depths_against_plain_version(spark, seed):
    """Random references, and a chain of a thousand calls."""
    rng, refs = random.Random(seed), {}
    for conv in range(30):
        for i in range(rng.randint(1, 12)):
            refs[conv, str(i)] = [str(rng.randint(0, 13)) for _ in range(rng.choice([0, 0, 1, 2]))]
    refs |= {(99, str(i)): [str(i - 1)] if i else [] for i in range(1000)}
    depth, changed = {call: 0 for call, needed in refs.items() if not needed}, True
    while changed:
        new = {(c, i): 1 + max(depth[c, r] for r in needed) for (c, i), needed in refs.items()
               if (c, i) not in depth and all((c, r) in depth for r in needed)}
        depth, changed = depth | new, bool(new)
    calls = [(c, 1, i, "f", json.dumps([{"$ref": r} for r in needed])) for (c, i), needed in refs.items()]
    got = link_tool_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame([], RESULTS), {"f": {}})
    assert {(r.conv_id, r.call_id): r.depth for r in got.collect()} == {call: depth.get(call) for call in refs}
