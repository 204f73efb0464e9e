"""Vectors turned into whole numbers, so that distances and means are exact, and helpers to move centres between them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LARGEST = 1 << 20  # whole components stay within it, so that sums of squares are exact in floating point, too


def whole_vectors(vectors: DataFrame, scale: int, id_col: str, vector_col: str, carried: Column | None = None) -> DataFrame:
    """Columns id, vector (array<int>, each component x as floor(scale * x)) and carried (null if not given).

    Rows with a null id or vector, or with a null or non-finite component, are left out. A component too large for
    exact sums (``LARGEST``) fails the job.
    """
    source = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(vector_col).alias("vector"),
        (F.lit(None).cast("int") if carried is None else carried).alias("carried"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            numbers = np.floor(np.asarray(lists.flatten().to_numpy(zero_copy_only=False), float) * scale)
            ends = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            unusable = np.concatenate([[0], np.cumsum(~np.isfinite(numbers))])
            usable = unusable[ends[1:]] == unusable[ends[:-1]]
            numbers = numbers[np.repeat(usable, np.diff(ends))]
            if len(numbers) and np.abs(numbers).max() > LARGEST:
                raise ValueError(f"a component exceeds {LARGEST / scale}, beyond which distances are not exact")
            kept = np.concatenate([[0], np.cumsum(np.diff(ends)[usable])]).astype(np.int32)
            whole = pa.ListArray.from_arrays(pa.array(kept), pa.array(numbers.astype(np.int32)))
            rows = pa.array(usable)
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(rows), whole, batch.column(2).filter(rows)],
                                             names=["id", "vector", "carried"])

    kinds = {f.name: f.dataType.simpleString() for f in source.schema}
    return source.mapInArrow(run, f"id {kinds['id']}, vector array<int>, carried {kinds['carried']}")


def first_vectors(vectors: DataFrame, order: Column, n: int) -> np.ndarray:
    """The vectors of the ``n`` ids that come first by ``order``, one row each; the least vector where an id has several."""
    ids = [r.id for r in vectors.select("id", order.alias("place")).distinct().orderBy("place", "id").limit(n).collect()]
    found = vectors.where(F.col("id").isin(ids)).groupBy("id").agg(F.min("vector").alias("vector")).collect()
    by_id = {r.id: r.vector for r in found}
    return np.array([by_id[k] for k in ids], np.int64)


def matrix(lists: pa.ListArray) -> np.ndarray:
    """A column of equally long lists without nulls as one row per list."""
    flat = lists.flatten().to_numpy().astype(np.int64)
    return flat.reshape(len(lists), len(flat) // max(len(lists), 1))


def group_sums(groups: np.ndarray, rows: np.ndarray, weights: np.ndarray, n_groups: int) -> np.ndarray:
    """Per group the weighted sum of its rows, and the sum of its weights as last column."""
    out = np.zeros((n_groups, rows.shape[1] + 1), np.int64)
    if len(groups):
        order = np.argsort(groups, kind="stable")
        present, starts = np.unique(groups[order], return_index=True)
        weighted = np.column_stack([rows * weights[:, None], weights])
        out[present] = np.add.reduceat(weighted[order], starts)
    return out


def sums_batch(sums: np.ndarray) -> pa.RecordBatch:
    """What a task has summed up, as columns place and total (see ``moved``)."""
    flat = sums.ravel()
    places = np.flatnonzero(flat)
    return pa.RecordBatch.from_arrays([pa.array(places), pa.array(flat[places])], names=["place", "total"])


def moved(centres: np.ndarray, sums: DataFrame) -> np.ndarray:
    """The centres after one round: the rounded-down means of the rows that ``sums`` adds up; those without rows stay.

    ``sums`` (place, total) holds what the tasks return from ``sums_batch``: at most one row per task and number in
    the centres, added up before the shuffle.
    """
    table = sums.groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    flat = np.zeros(centres[..., 0].size * (centres.shape[-1] + 1), np.int64)
    flat[table["place"].to_numpy()] = table["total"].to_numpy()
    found = flat.reshape(*centres.shape[:-1], -1)
    count = found[..., -1:]
    return np.where(count > 0, found[..., :-1] // np.maximum(count, 1), centres)
