"""Chat messages with tool calls, linked and in order, as canonical JSON.

Calls and results arrive as separate messages that share a call id.  A window over that id links them.
The order is topological: every result stands directly behind its call, even where it was logged
before it, and calls made in one turn keep their order.  Arguments are checked against the tool's
schema.  Each message becomes one line of canonical JSON: keys sorted, no spaces, no escapes that
aren't needed.  No conversation is gathered in one place, however long it is.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_OUT = ("conv_id long, turn long, step int, result_turn long, role string, call_id string, status string, message string")
_KINDS = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}


def formatted(messages: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """One row for every row of ``messages``: its place, a status and the message as JSON.

    ``messages`` has conv_id, turn, role, text, call_id, tool and arguments (JSON text).  A row with
    a tool is a call, one with only a call_id is a result.  ``schemas`` gives the JSON schema of each
    tool's arguments (type, properties, required, enum, items, additionalProperties).

    Rows sort by conv_id, turn, step and result_turn.  A result takes its call's turn and step 1;
    its own turn is result_turn.  The status is ok, or says what is wrong: no_result, no_call,
    unknown_tool, bad_json or bad_arguments.  If an id is called more than once, each result
    belongs to the nearest of those calls by turn, the earlier one of two.  Nulls stay null in the JSON, and no row is dropped.
    """
    rows = messages.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text", "call_id", "tool", "arguments")
    is_call = F.col("tool").isNotNull()
    turn_of_call = F.when(is_call, F.col("turn"))
    same_id = Window.partitionBy("conv_id", "call_id")
    # Running frames from either end, as one that looks ahead would be read anew for each row.
    before = F.max(turn_of_call).over(same_id.orderBy("turn"))
    after = F.min(turn_of_call).over(same_id.orderBy(F.desc("turn")))
    known = F.col("call_id").isNotNull() & F.col("conv_id").isNotNull()
    linked = rows.where(known).withColumns({"before": before, "after": after, "linked": F.max(is_call).over(same_id)})
    nearest = F.when(F.col("after") - F.col("turn") < F.col("turn") - F.col("before"), F.col("after")).otherwise(F.coalesce("before", "after"))
    linked = linked.withColumn("call_turn", F.when(is_call, F.col("turn")).otherwise(nearest)).drop("before", "after")
    linked = linked.withColumn("answered", F.max(~is_call).over(Window.partitionBy("conv_id", "call_id", "call_turn")))
    plain = rows.where(~known).withColumns({
        "linked": F.lit(False), "call_turn": F.lit(None).cast("long"), "answered": F.lit(False)})
    step = F.when(~is_call & F.col("linked"), 1).otherwise(0)
    placed = plain.unionByName(linked).withColumn("step", step)
    tools = {name: dict(schema) for name, schema in schemas.items()}
    return placed.mapInArrow(lambda batches: _messages(batches, tools), _OUT)


def canonical(value: object) -> str:
    """JSON with sorted keys and without spaces; equal values give equal texts."""
    return json.dumps(value, ensure_ascii=False, sort_keys=True, separators=(",", ":"), allow_nan=False)


def fits(value: object, schema: Mapping) -> bool:
    """Whether a JSON value keeps to a schema."""
    kinds = schema.get("type")
    if kinds is not None and not any(_is(value, kind) for kind in ([kinds] if isinstance(kinds, str) else kinds)):
        return False
    if "enum" in schema and value not in schema["enum"]:
        return False
    if isinstance(value, list):
        return all(fits(item, schema.get("items", {})) for item in value)
    if isinstance(value, dict):
        known = schema.get("properties", {})
        return (all(name in value for name in schema.get("required", ()))
                and (schema.get("additionalProperties", True) or all(name in known for name in value))
                and all(fits(item, known.get(name, {})) for name, item in value.items()))
    return True


def _is(value: object, kind: str) -> bool:
    if isinstance(value, bool) and kind in ("integer", "number"):
        return False
    return isinstance(value, _KINDS[kind]) or kind == "integer" and isinstance(value, float) and value.is_integer()


def _finite(text: str) -> float:
    if not math.isfinite(number := float(text)):
        raise ValueError(text)
    return number


def _no_constant(name: str) -> None:
    raise ValueError(name)


def _messages(batches: Iterator[pa.RecordBatch], tools: dict[str, dict]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [_message(row, tools) for row in batch.to_pylist()]
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), *[pa.string()] * 4]
        columns = list(zip(*rows, strict=True)) or [[]] * 8
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                         [part.split()[0] for part in _OUT.split(", ")])


def _message(row: dict, tools: dict[str, dict]) -> tuple:
    message, status = {"role": row["role"], "content": row["text"]}, "ok"
    turn, result_turn = row["turn"], None
    if row["tool"] is not None:
        try:
            arguments = json.loads(row["arguments"] or "", parse_float=_finite, parse_constant=_no_constant)
        except (ValueError, RecursionError):
            arguments, status = row["arguments"], "bad_json"
        else:
            if row["tool"] not in tools:
                status = "unknown_tool"
            elif not fits(arguments, tools[row["tool"]]):
                status = "bad_arguments"
            elif not row["answered"]:
                status = "no_result"
        message["tool_calls"] = [{"id": row["call_id"], "name": row["tool"], "arguments": arguments}]
    elif row["call_id"] is not None:
        message["tool_call_id"] = row["call_id"]
        if row["linked"]:
            turn, result_turn = row["call_turn"], row["turn"]
        else:
            status = "no_call"
    return row["conv_id"], turn, row["step"], result_turn, row["role"], row["call_id"], status, canonical(message)
