"""Exact deduplication of long passages, by a depth-limited radix sort of suffixes.

A passage is any run of ``length`` bytes that also starts earlier in the corpus: in a
document with a smaller id, or earlier in the same one.  Suffixes are compared to that depth
only, one digit a pass, most significant first, and a suffix leaves as soon as its group has
no other member:

* The first digit is an *anchor*, the 24-byte gram with the smallest hash in a window.  Equal
  windows have equal anchors at equal places, so only about one suffix in 30 is sorted, and
  it stands for the whole *segment* of neighbouring windows that share the anchor.
* The second digit is the rest of the segment.  Where a segment has an earlier equal, all of
  it repeats.
* Segments that are equal in the anchor but not in the rest may be the rims of repeats.  They
  are sorted again in blocks of eight windows, by what these have in common and then by all
  they cover, and only where blocks differ in the last digit, window by window to full depth.

Rows carry hashes and positions, never texts.  Every pass first drops repeats inside a batch
of documents, so even a passage in a third of all documents sends few rows to one task, and
groups are read as a stream: no group is held in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comanda.llm.rolling import Spans, scramble
from comanda.llm.rows import packed

ANCHOR = 24
BLOCK = 8
CHUNK = 1 << 20
_PLACE = np.uint64((1 << 21) - 1)
_DIGITS = "first long, second long, doc long, at long, size int, again boolean"
_MARKS = "doc long, at long, size int, again boolean"
_SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("size", T.IntegerType())]))


def repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """doc, tag and spans: for each document with repeats, the runs (start, size) to remove.

    Spans of one document may overlap.  Documents shorter than ``length`` have none; ``length``
    is 16 at least.
    """
    return _spans(packed(docs.select("doc_id", "text"), "text"), length)


def _spans(rows: DataFrame, length: int) -> DataFrame:
    # All three passes and the caller read the texts from one shuffle, so they ask for the same columns.
    found = _sorted_pass(rows.mapInArrow(lambda batches: _segments(batches, length), _DIGITS))
    repeats = found.where("again")
    for digits in (_blocks, _windows):
        rims = rows.join(_by_document(found.where(~F.col("again"))), ["doc", "tag"])
        found = _sorted_pass(rims.mapInArrow(lambda batches, digits=digits: digits(batches, length), _DIGITS))
        repeats = repeats.union(found.where("again"))
    return _by_document(repeats)


def remove_repeats(docs: DataFrame, length: int = 100, whole_characters: bool = False) -> DataFrame:
    """Every row of ``docs`` as rest (its columns but the text), kept, n_bytes and removed.

    ``kept`` is the text's bytes without its repeated passages and ``removed`` the maximal
    runs (start, size) taken out.  With ``whole_characters`` a run shrinks to the characters
    that lie wholly inside it, so that what is kept is still text.  Of a null text ``kept`` is
    null and nothing is removed; an empty table gives an empty result.
    """
    rows = packed(docs, "text")
    joined = rows.join(_spans(rows, length), ["doc", "tag"], "left")
    schema = T.StructType([joined.schema["rest"], T.StructField("kept", T.BinaryType()),
                           T.StructField("n_bytes", T.LongType()), T.StructField("removed", _SPANS)])
    return joined.mapInArrow(lambda batches: _cut(batches, whole_characters), schema)


def without_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """``docs`` with repeated passages cut out of the texts, in whole characters.

    Columns stay as they are, except that ``n_chars``, where there is one, follows the text.
    A null text stays null.
    """
    cut = remove_repeats(docs, length, whole_characters=True)
    text = F.decode("kept", "UTF-8")
    new = {"text": text}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return cut.select(*[new[c].alias(c) if c in new else F.col(f"rest.`{c}`") for c in docs.columns])


def _sorted_pass(digits: DataFrame) -> DataFrame:
    """One pass of the sort: what repeats (``again``) and what shares only the first digit."""
    return (digits.repartition("first").sortWithinPartitions("first", "second", "doc", "at")
            .mapInArrow(_compare, _MARKS))


def _by_document(marks: DataFrame) -> DataFrame:
    """Spans gathered by document; there are never more than its text has bytes."""
    place = F.struct(F.col("at").bitwiseAND((1 << 32) - 1).cast("int").alias("start"), "size")
    return marks.groupBy("doc", F.shiftright("at", 32).alias("tag")).agg(F.collect_list(place).alias("spans"))


def _buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column in one array, and where each row starts in it."""
    column = pc.fill_null(_bytes(column), b"")
    ends = np.concatenate([[0], np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False), dtype=np.int64)])
    first = np.frombuffer(column.buffers()[1], np.int32 if pa.types.is_binary(column.type) else np.int64)[column.offset]
    return np.frombuffer(column.buffers()[2] or b"", np.uint8)[first:first + ends[-1]], ends


def _bytes(column: pa.Array) -> pa.Array:
    return column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary())


def _rows(first, second, doc, at, size, again) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(first.view(np.int64)), pa.array(second.view(np.int64)), pa.array(doc), pa.array(at),
         pa.array(size.astype(np.int32)), pa.array(again)],
        ["first", "second", "doc", "at", "size", "again"])


def _merged(doc, start, end) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs sorted by document and start, with those that touch or overlap made one.

    All runs of a document must be given together; ``start`` tells documents apart too, as
    the tag stands in its upper half.
    """
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    group = np.concatenate([[True], (doc[1:] != doc[:-1]) | (start[1:] >> 32 != start[:-1] >> 32)])
    number = np.cumsum(group) - 1
    # The furthest end so far, within each group: groups are lifted apart before the running maximum.
    offset = end - start[np.flatnonzero(group)][number]
    lift = number * (int(offset.max()) + 1)
    reach = np.maximum.accumulate(offset + lift) - lift + start[np.flatnonzero(group)][number]
    head = group.copy()
    head[1:] |= start[1:] > reach[:-1]
    heads = np.flatnonzero(head)
    tails = np.concatenate([heads[1:], [len(start)]]) - 1
    return doc[heads], start[heads], reach[tails]


def _collapsed(first, second, doc, at, size) -> Iterator[pa.RecordBatch]:
    """One row for each distinct pair of digits; later equals are known to repeat already."""
    order = np.lexsort((at, doc, second))
    first, second, doc, at, size = (x[order] for x in (first, second, doc, at, size))
    new = np.concatenate([[True], (second[1:] != second[:-1]) | (first[1:] != first[:-1])])
    yield _rows(first[new], second[new], doc[new], at[new], size[new], np.zeros(new.sum(), bool))
    lead = np.flatnonzero(new)[np.cumsum(new) - 1]
    known = ~new & ((doc != doc[lead]) | (at != at[lead]))
    if known.any():
        doc, at, end = _merged(doc[known], at[known], at[known] + size[known])
        spread = scramble(scramble(doc.view(np.uint64)) ^ at.view(np.uint64))
        yield _rows(spread, spread, doc, at, end - at, np.ones(len(at), bool))


def _segments(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The digits of every segment: its anchor, and all its bytes."""
    gram = min(ANCHOR, length)
    reach = length - gram + 1
    for batch in batches:
        data, ends = _buffer(batch.column("text"))
        if len(data) < length:
            continue
        doc, tag = (batch.column(c).to_numpy() for c in ("doc", "tag"))
        parts = []
        for low in range(0, len(data) - length + 1, CHUNK):
            piece = data[low:low + CHUNK + length - 1]
            n = len(piece) - length + 1
            spans = Spans(piece)
            least = _ranked(spans, gram)
            step = 1
            while 2 * step <= reach:
                least = np.minimum(least[:-step], least[step:])
                step *= 2
            anchor = (np.minimum(least[:n], least[reach - step:reach - step + n]) & _PLACE).astype(np.int64)
            # Windows that cross the end of a document belong to none.
            rim = ends[np.searchsorted(ends, low, "right") - 1:np.searchsorted(ends, low + n + length, "left") + 1] - low
            for edge in rim:
                anchor[max(0, edge - length + 1):max(0, edge)] = -1
            heads = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
            tails = np.concatenate([heads[1:], [n]])
            inside = anchor[heads] >= 0
            heads, tails = heads[inside], tails[inside]
            place = anchor[heads]
            parts.append((spans.of(place, place + gram), spans.of(heads, tails - 1 + length),
                          heads + low, tails - heads - 1 + length))
        first, second, start, size = (np.concatenate(x) for x in zip(*parts, strict=True))
        if len(start):
            row = np.searchsorted(ends, start, "right") - 1
            yield from _collapsed(first, second, doc[row], (tag[row] << 32) + start - ends[row], size)


def _ranked(spans: Spans, gram: int) -> np.ndarray:
    """A number for each gram: its hash, and below that its place, so that of equals the first is least."""
    hashes = spans.grams(gram)
    return hashes & ~_PLACE | np.arange(len(hashes), dtype=np.uint64)


def _listed(batch: pa.RecordBatch, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row, start in the buffer and size of every listed span."""
    lists = batch.column("spans")
    spans = lists.flatten()
    row = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
    start, size = (spans.field(i).to_numpy().astype(np.int64) for i in (0, 1))
    return row, start + ends[row], size


def _repeated(count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of ``count`` members: the group of each member, and its number there."""
    return np.repeat(np.arange(len(count)), count), np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)


def _blocks(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The digits of blocks of windows in the given segments: what all share, and all they cover.

    Blocks are counted from the anchor, so that equal windows come in blocks that share the same.
    """
    gram = min(ANCHOR, length)
    for batch in batches:
        data, ends = _buffer(batch.column("text"))
        doc, tag = (batch.column(c).to_numpy() for c in ("doc", "tag"))
        row, start, size = _listed(batch, ends)
        slot = start // CHUNK
        for chunk in np.unique(slot):
            mine, low = slot == chunk, chunk * CHUNK
            spans = Spans(data[low:low + CHUNK + 2 * length])
            begin, last = start[mine] - low, start[mine] - low + size[mine] - length
            # The anchor is the least gram that lies in all windows of a segment.
            ranked = np.append(_ranked(spans, gram), ~np.uint64(0))
            least = np.minimum.reduceat(ranked, np.stack([last, begin + length - gram + 1], axis=1).ravel())[::2]
            anchor = (least & _PLACE).astype(np.int64)
            lowest = (anchor - last) // BLOCK
            of, number = _repeated((anchor - begin) // BLOCK - lowest + 1)
            shared = anchor[of] - (lowest[of] + number) * BLOCK
            first, final = np.maximum(begin[of], shared - BLOCK + 1), np.minimum(last[of], shared)
            own = row[mine][of]
            yield from _collapsed(spans.of(shared, shared - BLOCK + 1 + length), spans.of(first, final + length),
                                  doc[own], (tag[own] << 32) + first + low - ends[own], final - first + length)


def _windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The digits of every window inside the given spans, to full depth: two hashes of it all."""
    for batch in batches:
        data, ends = _buffer(batch.column("text"))
        doc, tag = (batch.column(c).to_numpy() for c in ("doc", "tag"))
        row, start, size = _listed(batch, ends)
        slot = start // CHUNK
        for chunk in np.unique(slot):
            mine, low = slot == chunk, chunk * CHUNK
            of, number = _repeated(size[mine] - length + 1)
            begin, own = start[mine][of] - low + number, row[mine][of]
            piece = data[low:low + CHUNK + 2 * length]
            yield from _collapsed(*(Spans(piece, seed).of(begin, begin + length) for seed in (2, 3)),
                                  doc[own], (tag[own] << 32) + begin + low - ends[own], np.full(len(own), length))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads rows sorted by digits and place, and tells which repeat an earlier one.

    Between batches it keeps one row, the first of the last group.
    """
    names = ("first", "second", "doc", "at", "size", "again")
    held, shared = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = [batch.column(c).to_numpy(zero_copy_only=False) for c in names]
        if held is not None:
            rows = [np.concatenate([[h], r]) for h, r in zip(held, rows, strict=True)]
        first, second, doc, at, size, again = rows
        new_first = np.concatenate([[True], first[1:] != first[:-1]])
        new = new_first | np.concatenate([[True], second[1:] != second[:-1]])
        heads = np.flatnonzero(new)
        lead = heads[np.cumsum(new) - 1]
        repeats = again | ~new & ((doc != doc[lead]) | (at != at[lead]))
        alike = ~new_first[heads[1:]]
        rim = np.concatenate([[shared], alike]) | np.concatenate([alike, [False]])
        # The last group may go on in the next batch, and so may its anchor.
        last, shared = heads[-1], bool(rim[-1])
        held = [r[last] for r in rows]
        held[5] = False
        rims = heads[:-1][rim[:-1] & ~again[heads[:-1]]]
        out = np.concatenate([np.flatnonzero(repeats), rims])
        yield _marks(doc[out], at[out], size[out], np.arange(len(out)) < repeats.sum())
    if held is not None and shared:
        yield _marks(*(np.array([x]) for x in held[2:5]), np.array([False]))


def _marks(doc, at, size, again) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(at), pa.array(size.astype(np.int32)), pa.array(again)],
                                      ["doc", "at", "size", "again"])


def _cut(batches: Iterator[pa.RecordBatch], whole_characters: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed = [], []
        bodies = _bytes(batch.column("text"))
        for body, spans in zip(bodies, batch.column("spans"), strict=True):
            text = body.as_py() or b""
            runs = []
            if spans.is_valid and len(spans.values):
                start, size = (spans.values.field(i).to_numpy().astype(np.int64) for i in (0, 1))
                _, start, end = _merged(np.zeros(len(start), np.int64), start, start + size)
                runs = list(zip(start.tolist(), end.tolist(), strict=True))
            if whole_characters:
                runs = [run for run in (_characters(text, *run) for run in runs) if run[0] < run[1]]
            at, parts = 0, []
            for low, high in runs:
                parts.append(text[at:low])
                at = high
            kept.append(b"".join([*parts, text[at:]]) if body.is_valid else None)
            removed.append([{"start": low, "size": high - low} for low, high in runs])
        kind = pa.list_(pa.struct([("start", pa.int32()), ("size", pa.int32())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("rest"), pa.array(kept, pa.binary()), pc.cast(pc.binary_length(pc.fill_null(bodies, b"")), pa.int64()),
             pa.array(removed, kind)], ["rest", "kept", "n_bytes", "removed"])


def _characters(text: bytes, low: int, high: int) -> tuple[int, int]:
    """The part of a run that holds whole UTF-8 characters."""
    while low < high and text[low] & 0xC0 == 0x80:
        low += 1
    while high > low and high < len(text) and text[high] & 0xC0 == 0x80:
        high -= 1
    return low, high
