"""Exact top-k search by inner product, with a KD-tree for each shard of the vectors.

A tree splits its vectors at the median of the widest dimension and keeps a tight bounding box
for each node.  No vector in a box can score higher than the box's corner nearest the query, so
a search opens the most promising box first and ends when none can beat the k-th best score.
Each query first searches the shard it is at home in; the k-th score found there goes with it to
all others, where it rules out most boxes from the start.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD = 16384
LEAF = 256
_RESULT = "query_id long, vec_id long, score long, floor double"


def scaled(vector: str, factor: int = 256) -> Column:
    """Each component as floor(factor * x); null unless all components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(F.lit(float(factor)) * x.cast("double")).cast("double")))


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``k`` best vectors for each query.

    Both tables have vec_id and vector, whole numbers as doubles whose products stay exact below
    2**53.  A row never finds its own id; equal scores go to the smaller one.  Null vectors take
    no part, and vectors only meet those of the same length.  A task holds one shard at a time and
    reads the queries as a stream, however many there are.
    """
    vectors, queries = (t.where("vector is not null and vec_id is not null") for t in (vectors, queries))
    shards = max(1, -(-vectors.count() // SHARD))
    home = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("long")
    stored = vectors.select("vec_id", "vector", F.lit(float("-inf")).alias("floor"), home.alias("shard"), F.lit(False).alias("asks"))
    first = _searched(stored, queries.select("vec_id", "vector", F.lit(float("-inf")).alias("floor"), home.alias("shard")), k)
    found = first
    if shards > 1:
        floors = first.groupBy("query_id").agg(F.max("floor").alias("floor"))
        others = F.explode(F.filter(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")), lambda s: s != home))
        asked = (queries.join(floors, queries["vec_id"] == floors["query_id"], "left")
                 .select("vec_id", "vector", F.coalesce("floor", F.lit(float("-inf"))).alias("floor"), others.alias("shard")))
        found = first.union(_searched(stored, asked, k))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.select("query_id", F.row_number().over(best).alias("rank"), "vec_id", "score").where(F.col("rank") <= k))


def _searched(stored: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    rows = stored.unionByName(asked.withColumn("asks", F.lit(True))).withColumn("size", F.size("vector"))
    return (rows.repartition("shard", "size").sortWithinPartitions("shard", "size", "asks")
            .mapInArrow(lambda batches: _search(batches, k), _RESULT))


class Tree:
    """A KD-tree over the rows of a matrix."""

    def __init__(self, ids: np.ndarray, points: np.ndarray) -> None:
        order = np.arange(len(ids))
        self.low, self.high, self.span, self.children = [], [], [], []
        self._split(order, points, 0, len(ids))
        self.ids, self.points = ids[order], points[order]
        self.low, self.high = np.array(self.low), np.array(self.high)

    def _split(self, order: np.ndarray, points: np.ndarray, start: int, end: int) -> int:
        own = points[order[start:end]]
        node, low, high = len(self.span), own.min(axis=0), own.max(axis=0)
        self.low.append(low)
        self.high.append(high)
        self.span.append((start, end))
        self.children.append(())
        if end - start > LEAF:
            middle = (end - start) // 2
            order[start:end] = order[start:end][np.argpartition(own[:, np.argmax(high - low)], middle)]
            self.children[node] = (self._split(order, points, start, start + middle), self._split(order, points, start + middle, end))
        return node

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The highest inner product that each query could have in each node's box."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def best(self, own_id: int, query: np.ndarray, bounds: np.ndarray, floor: float, k: int) -> list[tuple[float, int]]:
        """The ``k`` best (score, -id) of those that reach ``floor``, in rising order."""
        found: list[tuple[float, int]] = []
        boxes = [(-bounds[0], 0)]
        while boxes and -boxes[0][0] >= floor:
            node = heapq.heappop(boxes)[1]
            for child in self.children[node]:
                heapq.heappush(boxes, (-bounds[child], child))
            if not self.children[node]:
                start, end = self.span[node]
                scores = self.points[start:end] @ query
                for i in np.flatnonzero(scores >= floor):
                    entry = (float(scores[i]), -int(self.ids[start + i]))
                    if -entry[1] == own_id or len(found) == k and entry <= found[0]:
                        continue
                    (heapq.heappushpop if len(found) == k else heapq.heappush)(found, entry)
                if len(found) == k:
                    floor = max(floor, found[0][0])
        return found


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    at, ids, points, tree = None, [], [], None
    for batch in batches:
        shard, size, asks = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("shard", "size", "asks"))
        cuts = np.flatnonzero((shard[1:] != shard[:-1]) | (size[1:] != size[:-1]) | (asks[1:] != asks[:-1])) + 1
        for start, end in zip([0, *cuts], [*cuts, len(shard)], strict=True):
            if start == end:
                continue
            part = batch.slice(start, end - start)
            own, values = part.column("vec_id").to_numpy(), part.column("vector").flatten().to_numpy().reshape(end - start, -1)
            if at != (shard[start], size[start]):
                at, ids, points, tree = (shard[start], size[start]), [], [], None
            if not asks[start]:
                ids.append(own)
                points.append(values)
            elif ids and size[start]:
                tree = tree or Tree(np.concatenate(ids), np.concatenate(points))
                floors, rows = part.column("floor").to_numpy(), []
                for query, vector, bounds, floor in zip(own, values, tree.bounds(values), floors, strict=True):
                    best = tree.best(query, vector, bounds, floor, k)
                    reached = best[0][0] if len(best) == k else -np.inf
                    rows += [(int(query), -i, int(score), reached) for score, i in best]
                columns = list(zip(*rows, strict=True)) or [[]] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.float64()], strict=True)],
                                                 ["query_id", "vec_id", "score", "floor"])
