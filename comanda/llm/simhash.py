"""Near-duplicate documents by SimHash: 64-bit fingerprints that differ in a few bits.

Fingerprints are compared exactly, with exclusive-or and bit counts, in tiles.  A tile holds
the fingerprints with the same number of set bits in each of their eight bytes.  Two
fingerprints within the radius can't differ by more than it in these counts taken together,
so of all pairs of tiles only those near each other are compared.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comanda.llm.components import components
from comanda.llm.tables import stored

SEED = 42
BLOCK = 1 << 16
PAIRS = 1 << 21


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and fingerprint (long) for every row of ``docs``.

    Words are runs of anything but ASCII white space, with A-Z in lower case.  A bit is set
    where over half of the shingles' hashes have it.  A text of fewer words than a shingle is
    one shingle; one without words, or null, has fingerprint 0.
    """
    return (docs.select("doc_id", F.col("text").cast("binary").alias("body"))
            .mapInArrow(lambda batches: _fingerprints(batches, shingle), "doc_id long, fingerprint long"))


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """doc_id, fingerprint (long) and component_id for every row of ``docs``.

    Documents belong together if a chain of them joins two, each within ``radius`` bits of the
    next; component_id is the smallest id among them.  Null ids are never that smallest one,
    unless there is no other; rows that repeat an id are judged each by its own text.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    member = components(links(nodes.select("fingerprint"), radius))
    groups = (nodes.join(member, nodes["fingerprint"] == member["node"], "left")
              .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    groups = stored(groups, "groups")
    smallest = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    return (prints.join(groups.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))


def without_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one of smallest id.

    Rows that repeat an id are one document and stay or go together.
    """
    found = near_duplicates(docs, shingle, radius)
    gone = found.groupBy("doc_id").agg(F.min("component_id").alias("least")).where("least < doc_id").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that join all of the distinct ``fingerprint`` values within ``radius`` bits.

    Of links that close a circle some are left out; what is connected stays connected.  A task
    keeps the fingerprints of one tile at a time, eight bytes each.
    """
    return (prints.mapInArrow(lambda batches: _tiles(batches, radius), "tile long, visits boolean, fingerprint long")
            .repartition("tile").sortWithinPartitions("tile", "visits")
            .mapInArrow(lambda batches: _compare(batches, radius), "a long, b long"))


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.fromiter((_fingerprint(x.as_py(), shingle) for x in batch.column("body")), np.uint64, batch.num_rows)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(found.view(np.int64))],
                                         ["doc_id", "fingerprint"])


def _fingerprint(body: bytes | None, shingle: int) -> int:
    words = (body or b"").lower().split()
    if not words:
        return 0
    text = b" ".join(words)
    ends = list(itertools.accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    stops = ends[shingle - 1:] or ends[-1:]
    digest = xxhash.xxh64_intdigest
    total = np.zeros(64, np.int64)
    for low in range(0, len(stops), BLOCK):
        high = min(low + BLOCK, len(stops))
        hashes = np.fromiter((digest(text[i:j - 1], SEED) for i, j in zip(starts[low:high], stops[low:high], strict=True)),
                             np.uint64, high - low)
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > len(stops)).view(np.uint64)[0])


def _near_tiles(radius: int) -> np.ndarray:
    """Steps from a tile to those within ``radius``, one of each two opposite steps."""
    steps = set()
    for places in itertools.combinations_with_replacement(range(8), radius):
        for signs in itertools.product((-1, 0, 1), repeat=radius):
            step = [0] * 8
            for place, sign in zip(places, signs, strict=True):
                step[place] += sign
            steps.add(tuple(step))
    return np.array(sorted(s for s in steps if s > (0,) * 8), np.int64).reshape(-1, 8)


def _tiles(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Each fingerprint at home in its own tile, and as a visitor in half of the tiles near it."""
    near, place = _near_tiles(radius), 16 ** np.arange(8, dtype=np.int64)
    for batch in batches:
        prints = batch.column("fingerprint").to_numpy()
        for low in range(0, len(prints), BLOCK):
            own = prints[low:low + BLOCK]
            counts = np.bitwise_count(own.view(np.uint8).reshape(-1, 8)).astype(np.int64)
            yield _tile_rows(counts @ place, False, own)
            for step in near:
                there = counts + step
                real = ((there >= 0) & (there <= 8)).all(axis=1)
                yield _tile_rows(there[real] @ place, True, own[real])


def _tile_rows(tile: np.ndarray, visits: bool, prints: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(tile), pa.array(np.full(len(tile), visits)), pa.array(prints)],
                                      ["tile", "visits", "fingerprint"])


def _compare(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Compares what is at home in a tile with each other, and visitors with what is at home."""
    home_tile, home = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        tile, visits, prints = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("tile", "visits", "fingerprint"))
        still = home_tile == tile[0]
        before = int(still.sum())
        home_tile = np.concatenate([home_tile[still], tile[~visits]])
        home = np.concatenate([home[still], prints[~visits]])
        low = np.searchsorted(home_tile, tile, "left")
        high = np.searchsorted(home_tile, tile, "right")
        high[~visits] = np.arange(before, len(home))
        count = high - low
        some = np.flatnonzero(count)
        upto = np.cumsum(count[some])
        at = 0
        while at < len(some):
            stop = max(at + 1, int(np.searchsorted(upto, (upto[at - 1] if at else 0) + PAIRS)))
            rows = some[at:stop]
            n = count[rows]
            left = np.repeat(rows, n)
            right = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low[rows], n)
            close = np.bitwise_count((prints[left] ^ home[right]).view(np.uint64)) <= radius
            if close.any():
                pairs = _forest(prints[left[close]].tolist(), home[right[close]].tolist())
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*pairs, strict=True)], ["a", "b"])
            at = stop
        last = home_tile == tile[-1]
        home_tile, home = home_tile[last], home[last]


def _forest(left: list[int], right: list[int]) -> list[tuple[int, int]]:
    """As few of the links as connect what all of them do."""
    root: dict[int, int] = {}

    def top(x: int) -> int:
        while (up := root.setdefault(x, x)) != x:
            root[x] = x = root[up]
        return x

    kept = []
    for a, b in zip(left, right, strict=True):
        if (x := top(a)) != (y := top(b)):
            root[x] = y
            kept.append((a, b))
    return kept
