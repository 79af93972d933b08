"""Scores of an n-gram language model with stupid backoff, trained on the corpus it scores.

A word has the score count(n-gram that it ends) / count(the same without it).  If that n-gram was
seen fewer than ``min_count`` times, its score is ``BACKOFF`` times that after one word less, down
to count(word) / count(all words).  A document's score is the sum of the logarithms.

N-grams are told apart by 64-bit hashes.  Their counts are partitioned by hash, so the
vocabulary can grow with the corpus and no machine holds all of it.  Documents are dealt into
chunks, smaller for longer n-grams.  A chunk asks each partition for the counts of what it contains,
each n-gram once, and is joined with the answers.  That keeps the shuffle small, and no n-gram is
so common that it overloads a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comanda.llm.rolling import BASE, Spans, scramble
from comanda.llm.rows import NO_ID, packed

BACKOFF = 0.4
#: Bytes of text in one chunk, times the order, about; a task holds one chunk, or one longer document.
CHUNK = 1 << 24
#: Counts asked of one hash partition, about; a task holds those of one.
BUCKET = 1 << 21
#: Bytes of text hashed at a time; a longer document is hashed whole.
BLOCK = 1 << 20
#: Stand for the empty n-gram, whose count is that of all words, and for the start of a document.
EMPTY, START = np.uint64(0), np.uint64(1)
_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
_LOWER = np.arange(256, dtype=np.uint8) + 32 * ((np.arange(256) >= 65) & (np.arange(256) <= 90)).astype(np.uint8)


def backoff_scores(docs: DataFrame, min_count: int = 2, order: int = 2) -> DataFrame:
    """doc_id, n_words, score (sum of natural logarithms) and mean_score for every document.

    Words are runs of anything but ASCII white space, A-Z in lower case; each document starts with
    an unseen mark.  ``order`` is the most words in an n-gram.  With a ``min_count`` of 2, no document
    vouches for an n-gram that it has once and no other has.  A null text, or one without words, has score 0 and a null mean.  Rows that
    repeat id and text are counted each, and give one row.
    """
    body = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    texts = packed(docs.select("doc_id", "text"), "text").select("doc", "tag", body.alias("body"))
    size = texts.agg(F.sum(F.octet_length("body") + 8)).first()[0] or 0
    buckets = 1 + size * order // (4 * BUCKET)
    # By content, so that a chunk that is worked out again is the same.
    chunk = F.pmod(F.xxhash64("doc", "tag"), F.lit(1 + size * order // CHUNK))
    texts = texts.select(chunk.alias("chunk"), "doc", "body")
    asked = texts.groupBy("chunk").applyInArrow(
        lambda key, rows: _asked(key[0].as_py(), rows, buckets, order), "bucket long, chunk long, grams binary, counts binary")
    told = asked.groupBy("bucket").applyInArrow(_told, "bucket long, chunk long, counts binary")
    return texts.groupBy("chunk").cogroup(told.groupBy("chunk")).applyInArrow(
        lambda rows, counts: _scores(rows, counts, min_count, order), "doc_id long, n_words long, score double, mean_score double")


def _hashes(bodies: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For blocks of documents: the hash of every word, and its document's number."""
    start = 0
    while start < len(bodies):
        stop, size = start, 0
        while stop < len(bodies) and (stop == start or size + len(bodies[stop]) < BLOCK):
            size += len(bodies[stop]) + 1
            stop += 1
        data = _LOWER[np.frombuffer(b" " + b" ".join(bodies[start:stop]) + b" ", np.uint8)]
        edges = np.flatnonzero(np.diff(_SPACE[data])) + 1
        begin, end = edges[::2], edges[1::2]
        ends = np.cumsum([len(b) + 1 for b in bodies[start:stop]])
        yield Spans(data).of(begin, end), start + np.searchsorted(ends, begin, "left")
        start = stop


def _grams(bodies: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams that end at each word or start mark, a row for each n, and the documents' numbers.

    Those that would begin before their document are ``EMPTY``.
    """
    words, docs = (np.concatenate(x) for x in zip(*_hashes(bodies), strict=True))
    first = np.flatnonzero(np.diff(docs, prepend=-1))
    words, docs = np.insert(words, first, START), np.insert(docs, first, docs[first])
    grams = np.zeros((order, len(words)), np.uint64)
    grams[0] = words
    for n in range(1, order):
        longer = scramble(grams[n - 1, n - 1:-1] * np.uint64(BASE) + words[n:])
        grams[n, n:] = np.where(docs[n:] == docs[:-n], longer, EMPTY)
    return grams, docs


def _asked(chunk: int, rows: pa.Table, buckets: int, order: int) -> pa.Table:
    """The n-grams of a chunk and their counts there, a row for each hash partition."""
    grams, _ = _grams(rows.column("body").to_pylist(), order)
    kinds, counts = np.unique(np.append(grams, EMPTY), return_counts=True)
    counts[0] = np.count_nonzero(grams[0] != START)
    bucket = (kinds >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    used, cuts = np.unique(bucket, return_index=True)
    parts = [slice(a, b) for a, b in zip(cuts, [*cuts[1:], len(kinds)], strict=True)]
    return pa.table({"bucket": used.astype(np.int64), "chunk": np.full(len(used), chunk),
                     "grams": pa.array([_bytes(np.diff(kinds[p], prepend=EMPTY)) for p in parts], pa.binary()),
                     "counts": pa.array([_bytes(counts[p]) for p in parts], pa.binary())})


def _told(rows: pa.Table) -> pa.Table:
    """For what each chunk asked of one hash partition, in the same order, the counts in all chunks."""
    grams = [np.cumsum(_numbers(x), dtype=np.uint64) for x in rows.column("grams").to_pylist()]
    counts = np.concatenate([_numbers(x) for x in rows.column("counts").to_pylist()])
    _, place = np.unique(np.concatenate(grams), return_inverse=True)
    whole = np.bincount(place, counts).astype(np.uint64)[place]
    parts = np.split(whole, np.cumsum([len(g) for g in grams])[:-1])
    return pa.table({"bucket": rows.column("bucket"), "chunk": rows.column("chunk"), "counts": pa.array([_bytes(p) for p in parts], pa.binary())})


def _scores(rows: pa.Table, told: pa.Table, min_count: int, order: int) -> pa.Table:
    """The scores of a chunk's documents, from the counts of its n-grams."""
    ids, bodies = rows.column("doc").to_pylist(), rows.column("body").to_pylist()
    grams, docs = _grams(bodies, order)
    counts = np.concatenate([_numbers(x) for x in told.sort_by("bucket").column("counts").to_pylist()])
    _, place = np.unique(np.append(grams, EMPTY), return_inverse=True)
    found = counts[place[:-1]].reshape(grams.shape).astype(np.float64)
    word = grams[0] != START
    score = np.log(found[0] / max(1, counts[0]))
    for n in range(1, order):
        seen = found[n] >= min_count
        longer = np.where(seen, np.log(found[n] / np.roll(found[n - 1], 1)), math.log(BACKOFF) + score)
        score = np.where(grams[n] != EMPTY, longer, score)
    n_words = np.bincount(docs[word], minlength=len(ids))
    sums = np.bincount(docs[word], score[word], minlength=len(ids))
    once = np.array(list({row: i for i, row in enumerate(zip(ids, bodies, strict=True))}.values()))
    doc, n_words, sums = np.array(ids)[once], n_words[once], sums[once]
    return pa.table({"doc_id": pa.array(doc, mask=doc == NO_ID), "n_words": n_words, "score": sums,
                     "mean_score": pa.array(sums / np.maximum(n_words, 1), mask=n_words == 0)})


def _bytes(numbers: np.ndarray) -> bytes:
    """First all lowest bytes, then the next: small numbers leave mostly zeros, which compress."""
    return numbers.view(np.uint8).reshape(-1, 8).T.tobytes()


def _numbers(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()
