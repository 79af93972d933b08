"""Fill-in-the-middle examples: a document's middle moved behind its prefix and suffix.

Documents are cut between lines.  To find a cut, a text is parted into chunks whose borders
its own bytes set, by a rolling hash, so that passages which documents share give the same
chunks wherever they stand.  What is known of a chunk (where its lines end, its characters,
its first and last bytes) is remembered by its content and serves every copy.  Adding up the
counts of the chunks leads to the one that holds the cut.
"""

from __future__ import annotations

import functools
import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comanda.llm.rolling import Spans

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Bytes that the rolling hash looks at, the shortest and longest chunk, and one in how many hashes ends a chunk.
WINDOW, SHORTEST, LONGEST, RARITY = 16, 256, 4096, 512
#: Chunks that a worker remembers, of ``LONGEST`` bytes at most.
REMEMBERED = 16384
#: Characters of output after which a batch ends.
WEIGHT = 1 << 25

_MARKER = re.compile(b"<[PSM]>")
_OUT = pa.schema([("doc_id", pa.int64()), ("n_lines", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                  ("middle_chars", pa.int64()), ("output", pa.string())])


@dataclass(frozen=True)
class Rates:
    """Percentages: documents that are rearranged, and those of them whose suffix comes first."""

    rearranged: int = 100
    suffix_first: int = 50


def rearranged(docs: DataFrame, seed: int = 7, rates: Rates = Rates()) -> DataFrame:
    """One row for each row of ``docs``: doc_id, n_lines, form, prefix_chars, middle_chars and output.

    ``form`` is psm (prefix, suffix, middle) or spm (suffix first), each part behind its marker, or
    plain: a text that isn't rearranged, because it is empty, holds a marker itself, or isn't among
    those chosen.  Cuts, choice and form follow from ``seed`` and doc_id alone; a null id counts
    as an empty one.  Lines end with a line feed, so parts may be empty.  A null text is empty.
    Lengths count characters and are null for plain texts.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("body"))
    return rows.mapInArrow(lambda batches: _rearranged(batches, seed, rates),
                           "doc_id long, n_lines long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: str = "output", form: str = "form") -> Column:
    """The text that ``rearranged`` was given, from what it made of it."""
    parts = F.split(output, "<[PSM]>")
    part = lambda i: F.get(parts, F.lit(i))
    return (F.when(F.col(form) == "psm", F.concat(part(1), part(3), part(2)))
            .when(F.col(form) == "spm", F.concat(part(2), part(3), part(1))).otherwise(F.col(output)))


@dataclass(frozen=True)
class Chunk:
    """What is known of a chunk: ends of its lines, its characters, whether it holds a marker, and its border bytes."""

    ends: tuple[int, ...]
    chars: int
    marked: bool
    head: bytes
    tail: bytes


@functools.lru_cache(maxsize=REMEMBERED)
def known(chunk: bytes) -> Chunk:
    """Looked up by hash, and then compared byte by byte, so two chunks are never taken for each other."""
    data = np.frombuffer(chunk, np.uint8)
    return Chunk(tuple((np.flatnonzero(data == 10) + 1).tolist()), _chars(chunk), bool(_MARKER.search(chunk)), chunk[:2], chunk[-2:])


def _chars(body: bytes) -> int:
    """Characters of a span of UTF-8, which are its bytes but those that go on with a character."""
    data = np.frombuffer(body, np.uint8)
    return len(data) - int(np.count_nonzero((data & 0xC0) == 0x80))


def borders(body: bytes) -> list[int]:
    """Where chunks start and end.  Text alone sets them, from one chunk's length behind any difference."""
    edges = [0]
    if len(body) > SHORTEST:
        marks = np.flatnonzero(Spans(np.frombuffer(body, np.uint8)).grams(WINDOW) % np.uint64(RARITY) == 0) + WINDOW
        while len(body) - edges[-1] > SHORTEST:
            i = np.searchsorted(marks, edges[-1] + SHORTEST)
            edges.append(min(int(marks[i]) if i < len(marks) else len(body), edges[-1] + LONGEST, len(body)))
    return edges if edges[-1] == len(body) else [*edges, len(body)]


class Lines:
    """The lines of a text, counted chunk by chunk."""

    def __init__(self, body: bytes) -> None:
        self.body, self.edges = body, borders(body)
        self.chunks = [known(body[a:b]) for a, b in zip(self.edges, self.edges[1:], strict=False)]
        #: Lines and characters that end before each chunk.
        self.lines = list(accumulate((len(c.ends) for c in self.chunks), initial=0))
        self.chars = list(accumulate((c.chars for c in self.chunks), initial=0))
        self.count = self.lines[-1] + (body[-1:] not in (b"", b"\n"))

    def marked(self) -> bool:
        """Whether the text holds a marker, be it across the border of two chunks."""
        across = (a.tail + b.head for a, b in zip(self.chunks, self.chunks[1:], strict=False))
        return any(c.marked for c in self.chunks) or any(map(_MARKER.search, across))

    def cut(self, lines: int) -> tuple[int, int]:
        """Bytes and characters of the first ``lines`` lines."""
        if lines == self.count:
            return len(self.body), self.chars[-1]
        if not lines:
            return 0, 0
        at = bisect_left(self.lines, lines) - 1
        start = self.edges[at]
        end = start + self.chunks[at].ends[lines - self.lines[at] - 1]
        return end, self.chars[at] + _chars(self.body[start:end])


def _example(doc_id: int | None, body: bytes, seed: int, rates: Rates) -> tuple:
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    first, second, chosen, order = (int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4))
    lines = Lines(body)
    if not body or lines.marked() or chosen % 100 >= rates.rearranged:
        return doc_id, lines.count, "plain", None, None, body
    (a, before), (b, until) = (lines.cut(n) for n in sorted((first % (lines.count + 1), second % (lines.count + 1))))
    parts = {PREFIX: body[:a], SUFFIX: body[b:], MIDDLE: body[a:b]}
    form = "spm" if order % 100 < rates.suffix_first else "psm"
    output = b"".join(mark.encode() + parts[mark] for mark in ((SUFFIX, PREFIX, MIDDLE) if form == "spm" else (PREFIX, SUFFIX, MIDDLE)))
    return doc_id, lines.count, form, before, until - before, output


def _rearranged(batches: Iterator[pa.RecordBatch], seed: int, rates: Rates) -> Iterator[pa.RecordBatch]:
    rows, weight = [], 0
    for batch in batches:
        for doc_id, body in zip(batch.column("doc_id"), batch.column("body"), strict=True):
            rows.append(_example(doc_id.as_py(), body.as_py() or b"", seed, rates))
            weight += len(rows[-1][-1])
            if weight > WEIGHT:
                yield _batch(rows)
                rows, weight = [], 0
        if rows:
            yield _batch(rows)
            rows, weight = [], 0


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    *columns, output = zip(*rows, strict=True)
    arrays = [pa.array(c, field.type) for c, field in zip(columns, _OUT, strict=False)]
    return pa.RecordBatch.from_arrays([*arrays, pa.array(output, pa.binary()).cast(pa.string())], schema=_OUT)
