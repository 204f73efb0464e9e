"""Exact search for the vectors of highest inner product, by columnar branch and bound.

Vectors are turned into whole numbers first, so scores are exact. A task holds
its candidates column by column and adds up scores one block of dimensions at
a time. After each block, what the remaining dimensions can add is bounded by
the product of the two vectors' remaining lengths; candidates that cannot reach
any query's k-th best score any more are dropped, and the columns closed up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.llm.words import stored

QUERY_BLOCK = 8192  # queries sent to the tasks at a time
QUERIES_TOGETHER = 32
DIMENSIONS = 16


class TopK:
    """The best candidates so far for a block of queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.scores = [np.zeros(0, np.int64) for _ in ids]
        self.found = [np.zeros(0, np.int64) for _ in ids]
        self.least = np.full(len(ids), -np.inf)
        self.rest = _remaining(vectors.T).T

    def add(self, ids: np.ndarray, columns: np.ndarray) -> None:
        """Compares all queries with a block of candidates, given as one row per dimension."""
        floats, rest = columns.astype(float), _remaining(columns)
        for first in range(0, len(self.ids), QUERIES_TOGETHER):
            part = slice(first, first + QUERIES_TOGETHER)
            queries = self.vectors[part].astype(float)
            alive = np.arange(len(ids))
            sums = np.zeros((len(queries), len(ids)))
            for step, at in enumerate(range(0, len(columns), DIMENSIONS)):
                sums += queries[:, at:at + DIMENSIONS] @ floats[at:at + DIMENSIONS, alive]
                most = sums + self.rest[part, step + 1, None] * rest[None, step + 1, alive]
                # The slack covers the rounding of floating-point sums.
                hope = (most + 1e-9 * np.abs(most) + 1 >= self.least[part, None]).any(axis=0)
                alive, sums = alive[hope], sums[:, hope]
            if len(alive):
                self._merge(first, ids[alive], self.vectors[part] @ columns[:, alive])

    def _merge(self, first: int, ids: np.ndarray, scores: np.ndarray) -> None:
        for q, own in enumerate(scores, first):
            good = (own >= self.least[q]) & (ids != self.ids[q])
            own, who = np.concatenate([self.scores[q], own[good]]), np.concatenate([self.found[q], ids[good]])
            best = np.lexsort((who, -own))
            _, first = np.unique(who[best], return_index=True)  # an id takes one place, however many rows it has
            best = best[np.sort(first)[:self.k]]
            self.scores[q], self.found[q] = own[best], who[best]
            if len(best) == self.k:
                self.least[q] = self.scores[q][-1]


def _remaining(columns: np.ndarray) -> np.ndarray:
    """Length of every vector from each block of dimensions on, and 0 after the last."""
    squares = np.square(columns.astype(float))
    lengths = [np.sqrt(squares[at:].sum(axis=0)) for at in range(0, len(columns), DIMENSIONS)]
    return np.stack([*lengths, np.zeros(columns.shape[1])])


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of a batch, for each length of vector on its own."""
    ids, vectors = batch.column(0).to_numpy(), batch.column(1)
    sizes = np.diff(vectors.offsets.to_numpy())
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    flat = vectors.flatten().to_numpy()
    for size in np.unique(sizes):
        own = sizes == size
        yield ids[own], flat[starts[own][:, None] + np.arange(size)]


def highest_products(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, id_col: str = "vec_id",
                     vector_col: str = "embedding") -> DataFrame:
    """For each row where ``is_query`` holds, the ``k`` other rows of highest score: query_id, rank, id, score.

    A score is the inner product of both vectors after each component x has become floor(scale * x). Ties go to the
    smaller id; a query with fewer candidates gets them all. Rows with a null id or vector, or with a null or
    non-finite component, take no part, and vectors are compared only with others of their length. An id names one
    item: rows that repeat it are never each other's candidates and take one place in a result. If they differ, the
    one of highest score counts as a candidate, and the smallest vector is the query.
    """
    spark = vectors.sparkSession
    finite = F.forall(F.col(vector_col), lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale))
    usable = F.col(id_col).isNotNull() & F.coalesce(finite, F.lit(False))
    candidates = vectors.where(usable).select(F.col(id_col).cast("long").alias("id"), whole.alias("vector"))
    queries = stored(vectors.where(usable & is_query).select(F.col(id_col).cast("long").alias("id"), whole.alias("vector"))
                     .groupBy("id").agg(F.min("vector").alias("vector")))
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))

    def search(block: int) -> DataFrame:
        own = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        shared = spark.sparkContext.broadcast([b for batch in own.to_batches() for b in _blocks(batch)])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = {vectors.shape[1]: TopK(ids, vectors, k) for ids, vectors in shared.value}
            for batch in batches:
                for ids, rows in _blocks(batch):
                    if rows.shape[1] in best:
                        best[rows.shape[1]].add(ids, np.ascontiguousarray(rows.T))
            for top in best.values():
                sizes = [len(x) for x in top.found]
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(top.ids, sizes)), pa.array(np.concatenate(top.found)),
                                                  pa.array(np.concatenate(top.scores))], names=["query_id", "id", "score"])

        return candidates.mapInArrow(run, "query_id long, id long, score long")

    found = search(0)
    for block in range(1, blocks):
        found = found.union(search(block))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    found = found.groupBy("query_id", "id").agg(F.max("score").alias("score")).withColumn("rank", rank).where(F.col("rank") <= k)
    return found.select("query_id", "rank", F.col("id").alias(id_col), "score")
