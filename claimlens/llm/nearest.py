"""Exact nearest neighbours of a stated query set by a block matrix join.

Queries are broadcast in blocks of bounded size.  Every task multiplies its candidates with a block, tile by tile, in
8-bit precision.  How far such a product can be off is known from what rounding took from each vector, so only pairs
that may be among the nearest are computed again in double precision; heaps merge them over tiles, and a top-k
per query merges them over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappush, heapreplace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.llm.support import saved
from claimlens.llm.vectors import matrix, usable

TILE = 2_048


class Rounded:
    """Vectors as 8-bit integers times a scale, with the length of what rounding took from each."""

    def __init__(self, exact: np.ndarray):
        self.exact = exact
        scale = np.maximum(np.abs(exact).max(axis=1, keepdims=True) / 127, 1e-300)
        self.codes = np.rint(exact / scale).astype(np.int8)
        kept = self.codes * scale
        self.scale, self.length = scale[:, 0], np.linalg.norm(kept, axis=1)
        self.lost = np.linalg.norm(exact - kept, axis=1)

    def products(self, other: Rounded) -> tuple[np.ndarray, np.ndarray]:
        """Approximate inner products of all pairs, and the most that each can be off."""
        # Whole numbers up to 2^24 are exact in single precision, which has fast matrix products.
        near = (self.codes.astype(np.float32) @ other.codes.astype(np.float32).T).astype(np.float64)
        near *= self.scale[:, None]
        near *= other.scale
        slack = 1e-5 * self.length
        off = np.outer(self.lost + slack, other.length) + np.outer(self.length + self.lost, other.lost)
        return near, off


class Heaps:
    """The nearest candidates of each query so far, the least near on top; of equal scores the smaller id is nearer."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.k = ids, k
        self.tiles = [(start, Rounded(vectors[start:start + TILE])) for start in range(0, len(ids), TILE)]
        self.heaps: list[list[tuple[float, int]]] = [[] for _ in ids]
        self.least = np.full(len(ids), -np.inf)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Offer some candidates to all queries."""
        ids, first = np.unique(ids, return_index=True)
        candidates = Rounded(vectors[first])
        for start, queries in self.tiles:
            near, off = queries.products(candidates)
            least = self.least[start:start + TILE]
            if len(ids) > self.k:  # one candidate may be the query itself, so one more than k is needed
                sure = np.partition(near - off, len(ids) - self.k - 1, axis=1)[:, len(ids) - self.k - 1]
                least = np.maximum(least, sure)
            row, column = np.nonzero(near + off >= least[:, None])
            exact = np.einsum("ij,ij->i", queries.exact[row], candidates.exact[column])
            for query, score, candidate in zip((row + start).tolist(), exact.tolist(), ids[column].tolist()):
                if candidate == self.ids[query]:
                    continue
                heap, found = self.heaps[query], (score, -candidate)
                if found in heap:
                    continue
                if len(heap) < self.k:
                    heappush(heap, found)
                elif found > heap[0]:
                    heapreplace(heap, found)
                if len(heap) == self.k:
                    self.least[query] = heap[0][0]


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
                       block_bytes: int = 32 << 20) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: the ``k`` rows with the largest inner product for each query.

    Equal scores rank by smaller id.  Rows that repeat an id count once, and never as
    neighbours of that id; queries with fewer
    than ``k`` candidates get all.  Null, zero and non-finite vectors take no part, vectors of different
    lengths don't meet, and an empty table gives no rows.  Every ``block_bytes`` of queries cost one more pass over the table."""
    rows = vectors.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    queries = saved(rows.where("is_query").dropDuplicates(["id"]))
    found = None
    for dims, count in sorted(map(tuple, queries.groupBy(F.size("vector")).count().collect())):
        blocks = -(-count * dims * 8 // block_bytes)
        alike = rows.where(F.size("vector") == dims).select("id", "vector")
        for block in range(blocks):
            own = queries.where((F.size("vector") == dims) & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)).select("id", "vector").toArrow()
            if not own.num_rows:
                continue
            ids = own["id"].to_numpy()
            shared = vectors.sparkSession.sparkContext.broadcast((ids, matrix(own["vector"], dims)))

            def search(batches: Iterator[pa.RecordBatch], shared=shared, dims=dims) -> Iterator[pa.RecordBatch]:
                heaps = Heaps(*shared.value, k)
                for batch in batches:
                    for start in range(0, batch.num_rows, TILE):
                        part = batch.slice(start, TILE)
                        heaps.add(part.column(0).to_numpy(), matrix(part.column(1), dims))
                best = [(query, -candidate, score) for query, heap in zip(heaps.ids.tolist(), heaps.heaps) for score, candidate in heap]
                if best:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*best)], ["query_id", "vec_id", "score"])

            near = alike.mapInArrow(search, "query_id long, vec_id long, score double")
            nearer = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
            once = near.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            top = saved(once.withColumn("rank", F.row_number().over(nearer)).where(F.col("rank") <= k))
            found = top if found is None else found.unionByName(top)
    if found is None:
        return rows.where("false").select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), F.col("id").alias("vec_id"), F.lit(0.0).alias("score"))
    return found.select("query_id", "rank", "vec_id", "score")
