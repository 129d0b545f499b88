"""Linking, order and checks of tool calls; the conversations are made up for the tests."""

from __future__ import annotations

import json
import random

from cartwheel.llm.tool_calls import canonical, fault, link_tool_calls, link_with_rejects

SCHEMAS = {"add": {"properties": {"a": {"type": "number"}, "b": {"type": "number"}}, "required": ["a", "b"],
                   "additionalProperties": False}}


def ask(turn, *calls, conv=1):
    return conv, turn, "assistant", json.dumps({"tool_calls": [{"id": i, "name": n, "arguments": a} for i, n, a in calls]})


def answer(turn, call, content, conv=1):
    return conv, turn, "tool", json.dumps({"tool_call_id": call, "content": content})


def test_links(spark):
    rows = [
        ask(1, ("z", "add", {"b": "$y", "a": 1}), ("y", "add", {"b": "$x", "a": 1}), ("x", "add", {"b": 2.0, "a": 1})),
        answer(2, "x", "3"), answer(3, "x", "later"), answer(2, "y", "é"), answer(2, "nobody", "?"),
        ask(5, ("p", "add", {"a": "$q", "b": 1}), ("q", "add", {"a": "$p", "b": 1}), ("r", "sub", {}), ("s", "add", {"a": True})),
        ask(7, ("x", "add", {"a": 9, "b": 9})), ask(1, ("x", "add", {"a": 5, "b": 5, "c": 1}), conv=2),
        (1, 8, "assistant", "plain tool_calls {"), (1, 9, "assistant", None), (None, 1, "assistant", ask(1, ("n", "add", {}))[3]),
        (1, 10, "user", "hello"), ask(11, ("lost", "add", {"a": "$gone", "b": 1})),
    ]
    rows += rows[:3]  # repeated messages
    frame = spark.createDataFrame([(*row, 0) for row in rows], "conv_id long, turn int, role string, text string, level int")
    linked, rejects = link_with_rejects(frame, SCHEMAS)
    found = linked.collect()
    again = [r for r in found if r.id == "x" and r.turn == 7]
    assert len(again) == 1 and again[0].arguments == '{"a":9,"b":9}' and again[0].result is None and again[0].level == 0
    got = {(r.conv_id, r.id): r for r in found if r not in again}
    assert len(got) == len(found) - 1
    assert {(r.turn, r.id, r.reason) for r in rejects.collect()} == {
        (2, "nobody", "no call before it"), (8, None, "no readable tool_calls")}
    assert {k: r.level for k, r in got.items()} == {(1, "x"): 0, (1, "y"): 1, (1, "z"): 2, (1, "p"): None, (1, "q"): None,
                                                    (1, "r"): 0, (1, "s"): 0, (2, "x"): 0, (1, "lost"): 0}
    assert got[1, "x"].result == "3" and got[1, "z"].result is None and got[1, "x"].turn == 1
    assert got[1, "y"].record == '{"arguments":{"a":1,"b":"$x"},"id":"y","name":"add","result":"é"}'
    assert got[1, "x"].problem is None and got[1, "r"].problem == "no tool named sub"
    assert got[1, "s"].problem == "arguments.b is missing" and got[2, "x"].problem == "arguments.c is unknown"
    assert link_tool_calls(frame.limit(0), SCHEMAS).count() == 0


def test_reused_identifiers_equal_a_plain_search(spark):
    """Conversations made up at random, in which few identifiers are used again and again."""
    rng, rows = random.Random(3), []
    for conv in range(30):
        for turn in range(12):
            if rng.random() < 0.5:
                calls = [(rng.choice("abc"), "add", {"a": rng.choice([1, "$a", "$b"]), "b": turn * 10 + k}) for k in range(2)]
                rows.append(ask(turn, *calls, conv=conv))
            else:
                rows.append(answer(turn, rng.choice("abc"), f"{conv}-{turn}", conv=conv))
    frame = spark.createDataFrame(rows + rows[:50], "conv_id long, turn int, role string, text string")
    linked, rejects = link_with_rejects(frame, SCHEMAS)
    got = sorted((r.conv_id, r.turn, r.id, r.arguments, r.result or "", -1 if r.level is None else r.level) for r in linked.collect())

    wanted, lost = [], 0
    for conv in range(30):
        calls, results = [], []
        for _, turn, role, text in (row for row in rows if row[0] == conv):
            said = json.loads(text)
            if role == "tool":
                results.append((turn, said["tool_call_id"], said["content"]))
            else:
                calls += [(turn, k, c["id"], c["arguments"]) for k, c in enumerate(said["tool_calls"])]
        answers = {}
        for turn, name, content in results:
            before = [c for c in calls if c[2] == name and c[0] <= turn]
            lost += not before
            if before:
                answers.setdefault(max(before, key=lambda c: c[:2])[:2], content)

        def needs(call):
            for name in {v[1:] for v in call[3].values() if isinstance(v, str)}:
                same = [c for c in calls if c[2] == name]
                before = [c for c in same if (c[0] < call[0] if name == call[2] else c[0] <= call[0])]
                if same:
                    yield max(before, key=lambda c: c[:2]) if before else min(same, key=lambda c: c[:2])

        def level(call, above=()):
            if call[:2] in above:
                return None
            levels = [level(c, (*above, call[:2])) for c in needs(call)]
            return None if None in levels else 1 + max(levels, default=-1)

        wanted += [(conv, c[0], c[2], canonical(c[3]), answers.get(c[:2], ""), -1 if level(c) is None else level(c)) for c in calls]
    assert got == sorted(wanted) and rejects.count() == lost > 0


def test_schema_faults():
    schema = {"type": "object", "properties": {"n": {"type": "integer"}, "l": {"type": "array", "items": {"enum": ["a"]}}}}
    assert fault({"n": 2.0, "l": ["a"]}, schema) is None and fault({"n": "$ref"}, schema) is None
    assert fault({"n": 2.5}, schema) == "arguments.n is no integer" and fault([], schema) == "arguments is no object"
    assert fault({"l": ["a", "b"]}, schema) == "arguments.l[1] is none of the allowed values"
    assert canonical({"b": [1, "é"], "a": None}) == '{"a":null,"b":[1,"é"]}'
