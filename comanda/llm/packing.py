"""Packing tokenized examples into training sequences: vector bin packing.

A sequence is limited in three ways at once: tokens, examples, and tokens that bear loss (in
instruction data those of the answers).  The next example for a sequence is the one whose
needs point the way its free room does, by their dot product.  Once no whole example fits, one
is cut to fill what is left, so sequences end up full.  Each task packs its own part of the
table; nothing is shuffled, and beside the batch at hand a task holds ``POOL`` examples.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comanda.llm.tokens import word_tokenizer

POOL = 512
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@dataclass(frozen=True)
class Limits:
    """What one sequence holds at most."""

    tokens: int = 4096
    examples: int = 256
    loss: int = 4096


def packed(docs: DataFrame, tokenizer: str, end_id: int, limits: Limits = Limits(), loss_from: str | None = None) -> DataFrame:
    """One row for each piece of a document: where it is cut from, its ids, and where it goes.

    ``tokenizer`` is the path of a tokenizer file on every machine; ``end_id`` follows each
    text.  ``ids`` holds four bytes a token, smallest first.  ``loss_from`` names a column with
    the number of tokens before the first that bears loss; null or without it, all do.  A null
    text is empty, and so one token long.  Rows that repeat are packed each on its own.

    The last documents of a task fill sequences whose lengths are powers of two, which need no
    padding either.  A sequence is shorter only where the limits on examples or loss stop it.
    """
    before = F.coalesce(F.col(loss_from).cast("long"), F.lit(0)) if loss_from else F.lit(0).cast("long")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("body"), before.alias("before"))
    return rows.mapInArrow(lambda batches: _packed(batches, os.fspath(tokenizer), end_id, limits), PIECES)


class _Packer:
    """Examples that wait for a place, and the pieces placed so far."""

    def __init__(self, limits: Limits, first_sequence: int) -> None:
        self.limits, self.sequence = limits, first_sequence
        self.waiting: list[tuple | None] = [None] * POOL
        #: Tokens left of each waiting example, and how many of them bear loss; 0 where none waits.
        self.tokens, self.loss = np.zeros(POOL, np.int64), np.zeros(POOL, np.int64)
        self.free = list(range(POOL))
        self.total = 0
        self.pieces: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes, before: int) -> None:
        size, start = len(ids) // 4, 0
        while size - start >= self.limits.tokens and self._loss(before, start, start + self.limits.tokens) <= self.limits.loss:
            self._place((doc_id, ids, before), start, self.limits.tokens, 0)
            self.sequence += 1
            start += self.limits.tokens
        if start < size:
            if not self.free:
                self.fill(self.limits.tokens)
            slot = self.free.pop()
            self.total += size - start
            self._wait(slot, (doc_id, ids, before), start)

    def finish(self) -> None:
        while self.total:
            self.fill(min(self.limits.tokens, 1 << (self.total.bit_length() - 1)))

    def fill(self, size: int) -> None:
        """Fill one sequence of ``size`` tokens; at least one example leaves, or is cut."""
        most = self.limits
        room, places, loss = size, most.examples, most.loss
        # At the last place, or where no whole example fits, one is cut to fill the room.
        while room and places and loss >= 0:
            fits = (self.tokens > 0) & (self.tokens <= room) & (self.loss <= loss)
            if places > 1 and fits.any():
                likeness = self.tokens * (room / most.tokens**2) + self.loss * (loss / max(1, most.loss)**2) + places / most.examples**2
                slot = int(np.argmax(np.where(fits, likeness, -1.0)))
            else:
                slot = int(np.argmax(np.minimum(self.tokens, room)))
            example, start = self.waiting[slot] or (None, 0)
            if example is None:
                break
            length = min(int(self.tokens[slot]), room, max(0, example[2] - start) + loss)
            if not length:
                break
            self._place(example, start, length, size - room)
            room -= length
            places -= 1
            loss -= self._loss(example[2], start, start + length)
            self.total -= length
            self._wait(slot, example, start + length)
            if not self.tokens[slot]:
                self.free.append(slot)
        self.sequence += 1

    def _wait(self, slot: int, example: tuple, start: int) -> None:
        size = len(example[1]) // 4
        self.waiting[slot] = (example, start) if start < size else None
        self.tokens[slot], self.loss[slot] = size - start, self._loss(example[2], start, size)

    def _place(self, example: tuple, start: int, length: int, offset: int) -> None:
        doc_id, ids, _ = example
        self.pieces.append((doc_id, start, length, ids[4 * start:4 * (start + length)], len(ids) // 4, self.sequence, offset))

    @staticmethod
    def _loss(before: int, start: int, end: int) -> int:
        return max(0, end - max(start, before))


def _packed(batches: Iterator[pa.RecordBatch], path: str, end_id: int, limits: Limits) -> Iterator[pa.RecordBatch]:
    encode, end = word_tokenizer(path).encode, np.array([end_id], "<u4").tobytes()
    packer = _Packer(limits, TaskContext.get().partitionId() << 33)
    for batch in batches:
        for doc_id, body, before in zip(*(batch.column(c) for c in ("doc_id", "body", "before")), strict=True):
            packer.add(doc_id.as_py(), encode(body.as_py()) + end, before.as_py())
            if len(packer.pieces) >= 4096:
                yield _rows(packer)
    packer.finish()
    yield _rows(packer)


def _rows(packer: _Packer) -> pa.RecordBatch:
    columns = list(zip(*packer.pieces, strict=True)) or [[]] * 7
    packer.pieces = []
    kinds = [pa.binary() if i == 3 else pa.int64() for i in range(7)]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                      [part.split()[0] for part in PIECES.split(", ")])
