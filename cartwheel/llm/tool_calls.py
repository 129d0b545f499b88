"""Tool calls of conversations, linked with their results and written in one form.

An assistant message may hold ``{"tool_calls": [{"id", "name", "arguments"}]}``;
a message of the role ``tool`` holds ``{"tool_call_id", "content"}``. An argument
that is the text ``$<id>`` stands for the result of another call of the same
conversation, so that call has to come first.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.text import written

CALL = "struct<id: string, name: string, arguments: string, needs: array<string>, problem: string>"
KINDS = {"string": str, "boolean": bool, "object": dict, "array": list, "null": type(None)}


def canonical(value: object) -> str:
    """JSON with sorted keys, no spaces and letters as they are; NaN and infinities are refused."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def fault(value: object, schema: dict, at: str = "arguments") -> str | None:
    """The first place where a value breaks its schema.

    Understands type, enum, properties, required, additionalProperties (false)
    and items. A ``$<id>`` text stands for a value of any type.
    """
    if isinstance(value, str) and value.startswith("$"):
        return None
    kind = schema.get("type")
    number = isinstance(value, (int, float)) and not isinstance(value, bool)
    fits = {"number": number, "integer": number and float(value).is_integer()}.get(
        kind, isinstance(value, KINDS.get(kind, object)))
    if not fits:
        return f"{at} is no {kind}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{at} is none of the allowed values"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", []):
            if name not in value:
                return f"{at}.{name} is missing"
        for name, part in sorted(value.items()):
            if name not in known and schema.get("additionalProperties") is False:
                return f"{at}.{name} is unknown"
            if found := fault(part, known.get(name, {}), f"{at}.{name}"):
                return found
    if isinstance(value, list):
        for k, part in enumerate(value):
            if found := fault(part, schema.get("items", {}), f"{at}[{k}]"):
                return found
    return None


def references(value: object) -> set[str]:
    if isinstance(value, str):
        return {value[1:]} if value.startswith("$") and len(value) > 1 else set()
    parts = value.values() if isinstance(value, dict) else value if isinstance(value, list) else ()
    return set().union(*map(references, parts))


def read_calls(text: str | None, schemas: dict[str, dict]) -> list[dict]:
    """The calls in one message; what cannot be read is a call without ``id`` whose ``problem`` says why."""
    unread = lambda problem: {"id": None, "name": None, "arguments": None, "needs": [], "problem": problem}
    try:
        calls = json.loads(text or "")["tool_calls"]
    except (ValueError, TypeError, KeyError, RecursionError):
        return [unread("no readable tool_calls")]
    found = []
    for call in calls if isinstance(calls, list) else [None]:
        if not isinstance(call, dict) or not isinstance(call.get("id"), str):
            found.append(unread("call without an identifier"))
            continue
        name, arguments = str(call.get("name")), call.get("arguments", {})
        problem = fault(arguments, {"type": "object"} | schemas[name]) if name in schemas else f"no tool named {name}"
        try:
            written_out = canonical(arguments)
        except ValueError:
            written_out, problem = None, "arguments hold a number that JSON cannot write"
        found.append({"id": call["id"], "name": name, "arguments": written_out,
                      "needs": sorted(references(arguments)), "problem": problem})
    return found


def call_levels(calls: DataFrame, edges: DataFrame) -> DataFrame:
    """(conv_id, node, level): 0 for calls that need no other, else one more than the highest level they need.

    ``edges`` (conv_id, node, need) name two calls. Each round places the calls
    whose needs are all placed, so there are as many rounds as levels. Calls in a
    circle, or behind one, get no row.
    """
    waiting = edges
    ready = written(calls.select("conv_id", "node").join(waiting, ["conv_id", "node"], "left_anti"), "tool-calls")
    placed, level = ready.withColumn("level", F.lit(0)), 0
    while not ready.isEmpty() and not waiting.isEmpty():
        level += 1
        done = ready.select("conv_id", F.col("node").alias("need"))
        left = written(waiting.join(done, ["conv_id", "need"], "left_anti"), "tool-calls")
        ready = written(waiting.select("conv_id", "node").distinct().join(left, ["conv_id", "node"], "left_anti"),
                        "tool-calls")
        placed, waiting = placed.unionAll(ready.withColumn("level", F.lit(level))), left
    return placed


def meet(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Results and references with the ``use`` of their identifier that they belong to, and calls with their own.

    A conversation may use an identifier again. Its calls are numbered from 1; a
    result belongs to the latest call before it, or gets 0, and a reference means
    the latest call up to its own turn, or else the first. A call that refers to its
    own identifier means the one before.
    """
    refers = calls.select("conv_id", F.explode("needs").alias("id"), "turn", "place",
                          F.struct("id", "turn", "place").alias("by"))
    refers = refers.withColumn("kind", F.when(F.col("by.id") == F.col("id"), -1).otherwise(2))
    every = calls.withColumn("kind", F.lit(0)).unionByName(results.withColumn("kind", F.lit(1)), True).unionByName(refers, True)
    order = Window.partitionBy("conv_id", "id").orderBy("turn", "kind", "place")
    return every.withColumn("use", F.count_if(F.col("kind") == 0).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))


def link_with_rejects(messages: DataFrame, schemas: dict[str, dict]) -> tuple[DataFrame, DataFrame]:
    """One row per tool call of ``messages`` (conv_id, turn, role, text), with its result and its place in order.

    Columns: ``conv_id``, ``id``, ``turn``, ``name``, ``arguments`` (canonical
    JSON), ``problem`` (NULL if the arguments fit the tool's schema),
    ``result`` (NULL without an answer), ``level`` (calls of a lower level come
    first; NULL in a circle) and ``record``, canonical JSON of the linked call.
    A call gets the first result after it and before the next call with the same
    identifier. Repeated messages count once, and other input columns are ignored.
    The second table holds what could not be linked (conv_id, turn, id, content,
    reason): results without a call, and calls that cannot be read. A NULL
    conversation has no links.
    """
    def calls_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("id", pa.string()), ("name", pa.string()), ("arguments", pa.string()),
                                   ("needs", pa.list_(pa.string())), ("problem", pa.string())]))
        for batch in batches:
            yield pa.array([read_calls(text.as_py(), schemas) for text in batch], kind)

    def records(ids: pa.Array, names: pa.Array, arguments: pa.Array, results: pa.Array) -> pa.Array:
        rows = zip(*(x.to_pylist() for x in (ids, names, arguments, results)))
        return pa.array([canonical({"id": i, "name": n, "arguments": json.loads(a or "null"), "result": r})
                         for i, n, a, r in rows], pa.string())

    said = messages.where("role = 'assistant' AND text LIKE '%tool_calls%' AND conv_id IS NOT NULL")
    found = said.select("conv_id", "turn", F.arrow_udf(calls_of, f"array<{CALL}>")("text").alias("calls"))
    found = found.select("conv_id", "turn", F.posexplode("calls").alias("place", "call"))
    found = written(found.select("conv_id", "turn", "place", "call.*"), "tool-calls")
    calls = found.where("id IS NOT NULL").dropDuplicates(["conv_id", "id", "turn", "place", "name", "arguments"])
    answer = F.from_json("text", "tool_call_id string, content string")
    results = messages.where("role = 'tool' AND conv_id IS NOT NULL").select("conv_id", "turn", answer.alias("a")).select(
        "conv_id", "turn", F.col("a.tool_call_id").alias("id"), "a.content").where("id IS NOT NULL").distinct()
    met = written(meet(calls, results), "tool-calls")

    node = lambda use, call: F.concat_ws(":", use, call)
    calls = met.where("kind = 0").withColumn("node", node(F.col("use"), F.col("id")))
    own = calls.select("conv_id", "node", F.struct("id", "turn", "place").alias("by"))
    needed = met.where("kind IN (-1, 2)").select("conv_id", "by", node(F.greatest("use", F.lit(1)), F.col("id")).alias("need"))
    edges = needed.join(own, ["conv_id", "by"]).select("conv_id", "node", "need").distinct()
    edges = written(edges.join(calls.select("conv_id", F.col("node").alias("need")).distinct(), ["conv_id", "need"]), "tool-calls")

    answers = met.where("kind = 1 AND use > 0").groupBy("conv_id", node(F.col("use"), F.col("id")).alias("node")).agg(
        F.min(F.struct("turn", "content")).alias("_r"))
    linked = calls.join(answers, ["conv_id", "node"], "left").join(call_levels(calls, edges), ["conv_id", "node"], "left")
    linked = linked.select("conv_id", "id", "turn", "name", "arguments", "problem",
                           F.col("_r.content").alias("result"), "level")
    rejects = met.where("kind = 1 AND use = 0").select("conv_id", "turn", "id", "content", F.lit("no call before it").alias(
        "reason")).unionAll(found.where("id IS NULL").select(
            "conv_id", "turn", "id", F.lit(None).cast("string"), "problem").distinct())
    return linked.withColumn("record", F.arrow_udf(records, "string")("id", "name", "arguments", "result")), rejects


def link_tool_calls(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """The linked calls of :func:`link_with_rejects`."""
    return link_with_rejects(messages, schemas)[0]
