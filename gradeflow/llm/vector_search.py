"""Exact search for the vectors with the largest inner products, by branch and bound over ball trees.

Every batch of candidates a task reads becomes a ball tree.  No vector in a ball can have a larger inner
product with a query than the centre's plus the query's length times the radius, so a ball whose bound lies
below a query's current kth score is skipped.  The kth scores are shared: they pass from tree to tree within a
task, and all tasks start from those that the queries reach among themselves.  Queries come in blocks of
bounded size, each block against all candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAF = 128
QUERIES_PER_BLOCK = 4096
_NONE = np.iinfo(np.int64).min


def _dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer inner products: by floating point where that is exact, which is much faster."""
    largest = max(np.abs(a).max(initial=0), 1) * max(np.abs(b).max(initial=0), 1) * a.shape[1]
    return (a @ b.T).astype(np.int64) if largest < 2.0**53 else a.astype(np.int64) @ b.astype(np.int64).T


class Best:
    """The k best scores of each query so far, ties to the smaller id, and the score a candidate has to reach."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, least: np.ndarray | None = None):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.lengths = np.sqrt((vectors**2).sum(axis=1))
        self.least = np.full(len(ids), _NONE) if least is None else least.copy()
        self.scores = np.full((len(ids), k), _NONE)
        self.found = np.full((len(ids), k), -1)

    def add(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        scores = _dot(self.vectors[rows], vectors)
        scores[self.ids[rows, None] == ids] = _NONE
        better = (scores >= self.least[rows, None]).any(axis=1)
        rows, scores = rows[better], scores[better]
        scores = np.concatenate([self.scores[rows], scores], axis=1)
        found = np.concatenate([self.found[rows], np.broadcast_to(ids, (len(rows), len(ids)))], axis=1)
        order = np.lexsort((found, -np.maximum(scores, _NONE + 1)))[:, : self.k]
        self.scores[rows], self.found[rows] = np.take_along_axis(scores, order, 1), np.take_along_axis(found, order, 1)
        self.least[rows] = np.maximum(self.least[rows], self.scores[rows, -1])

    def _ball(self, vectors: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The largest inner product each query can reach in the ball of ``vectors``, and their distances from its centre."""
        centre = vectors.mean(axis=0)
        away = np.sqrt(((vectors - centre) ** 2).sum(axis=1))
        return self.vectors[rows] @ centre + self.lengths[rows] * away.max(), away

    def search(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Search the ball of the given candidates for all queries."""
        rows = np.arange(len(self.ids))
        self._visit(ids, vectors, rows, *self._ball(vectors, rows))

    def _visit(self, ids: np.ndarray, vectors: np.ndarray, rows: np.ndarray, bound: np.ndarray, away: np.ndarray) -> None:
        """Visit a ball with the queries whose bound is high enough, then its halves, the one with higher bounds first."""
        rows = rows[bound * (1 + 1e-9 * np.sign(bound)) + 1 >= self.least[rows]]
        if not len(rows):
            return
        if len(ids) <= LEAF or away.max() == 0:
            for i in range(0, len(ids), 8 * LEAF):
                self.add(rows, ids[i : i + 8 * LEAF], vectors[i : i + 8 * LEAF])
            return
        one = vectors[away.argmax()]
        other = vectors[((vectors - one) ** 2).sum(axis=1).argmax()]
        order = np.argsort(vectors @ (other - one), kind="stable")
        halves = [(ids[half], vectors[half]) for half in (order[: len(ids) // 2], order[len(ids) // 2 :])]
        balls = [(*half, rows, *self._ball(half[1], rows)) for half in halves]
        for ball in sorted(balls, key=lambda x: -x[3].mean()):
            self._visit(*ball)


def _matrices(ids: pa.Array, vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors, one pair of arrays per number of components."""
    offsets = np.asarray(vectors.offsets)
    sizes, values = np.diff(offsets), np.asarray(vectors.values, dtype=np.float64)
    ids = ids.to_numpy(zero_copy_only=False)
    for size in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == size)
        yield ids[rows], values[offsets[rows, None] + np.arange(size)]


def most_similar(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Return (query_id, rank, vec_id, score): the k rows of ``vectors`` with the largest inner products per query.

    Both have vec_id (long) and vector, an array of doubles holding whole numbers.  A query's own vec_id is no
    answer; ties go to the smaller vec_id; vectors of another length are not compared.  Vectors that are
    null or empty, or hold null, NaN or infinite components, and rows without a vec_id take no part.  Scores
    are exact as long as they fit 64 bits.
    """
    usable = "vec_id IS NOT NULL AND size(vector) > 0 AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    vectors = vectors.where(usable).select("vec_id", "vector")
    queries = queries.where(usable).select("vec_id", "vector")
    blocks = max(1, -(-queries.count() // QUERIES_PER_BLOCK))
    found = None
    for block in range(blocks):
        own = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        starts = []
        for ids, matrix in _matrices(own.column("vec_id").combine_chunks(), own.column("vector").combine_chunks()) if len(own) else []:
            best = Best(ids, matrix, k)
            best.search(ids, matrix)
            starts.append((ids, matrix, best.least))
        part = vectors.mapInArrow(_search(vectors.sparkSession.sparkContext.broadcast(starts), k), "query_id long, vec_id long, score long")
        found = part if found is None else found.unionByName(part)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def _search(starts, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {matrix.shape[1]: Best(ids, matrix, k, least) for ids, matrix, least in starts.value}
        for batch in batches:
            for ids, matrix in _matrices(batch.column(0), batch.column(1)):
                if matrix.shape[1] in best:
                    best[matrix.shape[1]].search(ids, matrix)
        for own in best.values():
            query, place = np.nonzero(own.scores > _NONE)
            yield pa.RecordBatch.from_arrays([pa.array(own.ids[query]), pa.array(own.found[query, place]), pa.array(own.scores[query, place])], names=["query_id", "vec_id", "score"])

    return search
