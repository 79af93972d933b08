"""Repair of damaged conversations by weighted parsing.

A good conversation is empty, or a system turn if any and then user and assistant turns by
turns.  Damaged ones are brought into that form by the cheapest edits: keep, delete or re-role
a turn, or insert an empty one.

The grammar is in Chomsky normal form.  Its symbols name what a span of turns leads from and
to: ``[p, q]`` is any span that takes a conversation from state p to state q, and
``[p, q] -> [p, m] [m, q]`` are all its binary rules.  For each span the parser keeps one cell a
symbol, the least (cost, audit), closed under insertion at both ends.  Spans are joined bottom
up, each twice as long as those before.  Wherever a span is cut, the rules reach the same
least cells, so one cut a span is enough, and a long conversation takes time in proportion to
its length.  It may lie in several tasks, each of which hands on the cells of its part.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice, pairwise

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Where each role's initial leads: 0 nothing yet, 1 after a system, 2 after a user, 3 after an assistant turn.
STEPS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
GOOD_ENDS = (0, 3)
#: The symbols of the grammar, and its rules: a whole, its first and its second part.
PATHS = [(p, q) for p in range(4) for q in range(4) if q >= min(p, 2)]
RULES = [((p, q), (p, m), (m, q)) for p, m in PATHS for n, q in PATHS if n == m]
DELETE, REROLE, INSERT, TRUNCATED = 3, 2, 2, 1
NEVER = (1 << 60, "")

_SPACE = " \t\n\x0b\x0c\r"
_ORDER = ["conv_id", "turn", "role", "start", "mark"]
_CELLS = pa.list_(pa.struct([("cost", pa.int64()), ("audit", pa.string())]))
_COUNTS = ["blank", "duplicate", "truncated", "illegal"]
_PART = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("low", pa.int64()), ("high", pa.int64()), ("turns", pa.int64()),
                   *((c, pa.int64()) for c in _COUNTS), ("first", pa.string()), ("last", pa.string()), ("cells", _CELLS)])
_PLAN = pa.schema([("conv_id", pa.int64()), ("gaps", pa.int64()), *((c, pa.int64()) for c in _COUNTS),
                   ("cost", pa.int64()), ("audit", pa.string())])
_TURN = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string())])
_DIGEST = pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())])


def diagnosed(turns: DataFrame) -> DataFrame:
    """The faults of each conversation, and the cheapest edits that mend it.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  A null role or text
    counts as one space, and null ids are one conversation.  Turns go by number, nulls first; those
    of one number by role, then by how the text starts, then by its hash.

    gaps counts the numbers missing between the first and last turn.  Of each turn the first
    fault counts: blank, duplicate (role and text were there before) or truncated (the last
    character ends no sentence).  illegal counts neighbours whose roles can't follow each other.
    audit has one letter for each edit, in order: Keep, Rerole, Delete or Insert; of equally cheap
    ones it is the first in ASCII order.  Blank and duplicate turns are always deleted.  Without
    rows the result is empty.
    """
    parts = _sorted_turns(_facts(turns)).mapInArrow(_parts, _ddl(_PART))
    return parts.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(_plans, _ddl(_PLAN))


def repaired(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The mended conversations: conv_id, position from 0, role and text of every turn, in order.

    ``plans`` is what ``diagnosed`` found for these ``turns``.  Inserted turns have an empty text.
    Each plan travels ahead of its conversation, whose turns then pass one by one, so no
    conversation is ever held whole.
    """
    nothing = [F.lit(None).cast(kind).alias(c) for c, kind in (("turn", "long"), ("role", "string"), ("start", "string"), ("mark", "long"), ("text", "string"))]
    ahead = plans.select("conv_id", *nothing, "audit")
    rows = _keyed(turns).select(*_ORDER, "text", F.lit(None).cast("string").alias("audit"))
    streams = ahead.union(rows).repartition("conv_id").sortWithinPartitions("conv_id", F.isnull("audit"), *_ORDER[1:])
    return streams.mapInArrow(_edited, _ddl(_TURN))


def digests(mended: DataFrame) -> DataFrame:
    """conv_id and the SHA-256 of each conversation's ``role:text`` lines, straight from ``repaired``."""
    return mended.mapInArrow(_digests, _ddl(_DIGEST))


def _ddl(schema: pa.Schema) -> str:
    kinds = {pa.int64(): "long", pa.string(): "string", _CELLS: "array<struct<cost: long, audit: string>>"}
    return ", ".join(f"{field.name} {kinds[field.type]}" for field in schema)


def _keyed(turns: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(" "))
    return turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit(" ")).alias("role"), F.substring(text, 1, 24).alias("start"),
                        F.xxhash64(text).alias("mark"), text.alias("text"))


def _facts(turns: DataFrame) -> DataFrame:
    """What the parser needs of each turn, without its text; equal turns are one row with their number."""
    bare = F.rtrim("text", F.lit(_SPACE))
    fault = F.when(bare == "", "blank").when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), "truncated")
    facts = _keyed(turns).select(*_ORDER, fault.alias("fault")).groupBy(*_ORDER, "fault").agg(F.count("*").alias("copies"))
    seen = facts.groupBy("conv_id", "role", "start", "mark").agg(
        F.min(F.struct(F.isnotnull("turn").alias("numbered"), "turn")).alias("original"), F.count("*").alias("n")).where("n > 1")
    return facts.alias("t").join(seen.alias("s"), _same("conv_id") & _same("role") & _same("start") & _same("mark"), "left").select(
        "t.*", (F.isnotnull("s.n") & ~F.col("t.turn").eqNullSafe(F.col("s.original.turn"))).alias("again"))


def _same(column: str) -> Column:
    return F.col(f"t.{column}").eqNullSafe(F.col(f"s.{column}"))


def _sorted_turns(facts: DataFrame) -> DataFrame:
    """Turns in order over all partitions, so that a long conversation is spread over several."""
    rows = facts.repartitionByRange(*_ORDER).sortWithinPartitions(*_ORDER)
    return rows.select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), "fault", "again", "copies")


Cells = dict[tuple[int, int], tuple[int, str]]


def joined(left: Cells, right: Cells) -> Cells:
    """The cells of a span from those of its two parts."""
    best = dict.fromkeys(PATHS, NEVER)
    for whole, first, second in RULES:
        (a, audit), (b, more) = left[first], right[second]
        if a + b <= best[whole][0]:
            best[whole] = min(best[whole], (a + b, audit + more))
    return best


@functools.cache
def inserted() -> Cells:
    """The cheapest insertions that lead from one state to another."""
    none = {(p, q): (0, "") if p == q else NEVER for p, q in PATHS}
    one = none | {(p, q): (INSERT, "I") for (p, role), q in STEPS.items() if role != "s"}
    return joined(one, joined(one, one))


@functools.cache
def turn_cells(initial: str, fault: str | None) -> Cells:
    """The cells of one turn, with what may be inserted around it."""
    extra = TRUNCATED * (fault == "truncated")
    cells = {(p, q): (DELETE, "D") if p == q else NEVER for p, q in PATHS}
    if fault in (None, "truncated"):
        for (p, role), q in STEPS.items():
            edits = [(extra, "K")] * (role == initial) + [(REROLE + extra, "R")] * (role != "s")
            cells[p, q] = min([cells[p, q], *edits])
    return joined(inserted(), joined(cells, inserted()))


def span_cells(cells: list[Cells]) -> Cells:
    """The cells of a whole span, from those of its parts: pairs first, then pairs of pairs."""
    while len(cells) > 1:
        cells = [joined(*pair) if len(pair) > 1 else pair[0] for pair in (cells[i:i + 2] for i in range(0, len(cells), 2))]
    return cells[0]


def _follows(before: str, after: str) -> bool:
    return before + after in ("su", "ua", "au")


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 4096, weight: int = 1 << 25) -> Iterator[pa.RecordBatch]:
    """Rows as batches of at most ``size`` rows that end once their last column has ``weight`` characters."""
    while first := list(islice(rows, 1)):
        chunk, length = first, len(first[0][-1])
        while len(chunk) < size and length < weight and (more := next(rows, None)):
            chunk.append(more)
            length += len(more[-1])
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*chunk, strict=True), schema, strict=True)], schema=schema)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for what this partition has of each conversation."""
    part = TaskContext.get().partitionId()

    def found() -> Iterator[tuple]:
        for conv_id, turns in groupby(_rows(batches), key=lambda row: row[0]):
            cells, initials, numbers = [], [], [None]
            counts = dict.fromkeys(["blank", "duplicate", "truncated"], 0)
            distinct, low = 0, None
            for _, turn, initial, fault, again, copies in turns:
                if turn is not None and turn != numbers[-1]:
                    distinct, low, numbers[-1] = distinct + 1, turn if low is None else low, turn
                for copy in range(copies):
                    kind = fault if fault == "blank" else "duplicate" if again or copy else fault
                    if kind:
                        counts[kind] += 1
                    cells.append(turn_cells(initial, kind))
                    initials.append(initial)
            illegal = sum(not _follows(*pair) for pair in pairwise(initials))
            whole = span_cells(cells)
            yield (conv_id, part, low, numbers[-1], distinct, *counts.values(), illegal, initials[0], initials[-1],
                   [{"cost": cost, "audit": audit} for cost, audit in whole.values()])

    return _batches(found(), _PART)


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The parts of each conversation put together."""
    def found() -> Iterator[tuple]:
        for conv_id, rows in groupby(_rows(batches), key=lambda row: row[0]):
            parts = [dict(zip(_PART.names, row, strict=True)) for row in rows]
            counts = {c: sum(part[c] for part in parts) for c in _COUNTS}
            counts["illegal"] += sum(not _follows(a["last"], b["first"]) for a, b in pairwise(parts))
            numbered = [part for part in parts if part["turns"]]
            shared = sum(a["high"] == b["low"] for a, b in pairwise(numbered))
            gaps = numbered[-1]["high"] - numbered[0]["low"] + 1 - sum(part["turns"] for part in numbered) + shared if numbered else 0
            cells = span_cells([{key: (c["cost"], c["audit"]) for key, c in zip(PATHS, part["cells"], strict=True)} for part in parts])
            yield (conv_id, min(gaps, (1 << 63) - 1), *counts.values(), *min(cells[0, end] for end in GOOD_ENDS))

    return _batches(found(), _PLAN)


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns after the edits of the plan that comes ahead of them."""
    def found() -> Iterator[tuple]:
        for conv_id, rows in groupby(_rows(batches), key=lambda row: row[0]):
            audit, at, position, last = next(rows)[-1] or "", 0, 0, ""
            for *_, role, _, _, text, _ in rows:
                while audit[at] == "I":
                    last = "assistant" if last[:1] == "u" else "user"
                    yield conv_id, position, last, ""
                    at, position = at + 1, position + 1
                edit, at = audit[at], at + 1
                if edit != "D":
                    last = role if edit == "K" else "assistant" if last[:1] == "u" else "user"
                    yield conv_id, position, last, text
                    position += 1
            for _ in audit[at:]:
                last = "assistant" if last[:1] == "u" else "user"
                yield conv_id, position, last, ""
                position += 1

    return _batches(found(), _TURN)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def found() -> Iterator[tuple]:
        for conv_id, turns in groupby(_rows(batches), key=lambda row: row[0]):
            digest = hashlib.sha256()
            for _, position, role, text in turns:
                digest.update(f"{'\n' * (position > 0)}{role}:{text}".encode())
            yield conv_id, digest.hexdigest()

    return _batches(found(), _DIGEST)
