"""Short codes for vectors: each part of a vector is replaced by the number of the nearest entry in a codebook.

The distinct values of a part, in order, are the leaves of a trie with one
level per dimension. Going through it depth first, each node adds its dimension
to the distances between its prefix and all entries, so parts that begin alike
share that work. A leaf takes the nearest entry, and adds itself to that
entry's sum as often as its part occurs.

The distinct parts are counted before they are shuffled, so copies burden no
task, and sorted over the whole table, so tasks get neighbouring branches.
Components are whole numbers, which makes every distance and mean exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.llm.whole_vectors import first_vectors, group_sums, matrix, moved, sums_batch, whole_vectors
from faultline.llm.words import stored

LEAVES = 2048  # looked at together, which bounds the memory for distances


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part the number of the nearest entry (ties: the smaller) and their squared distance; parts are sorted."""
    numbers, errors = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    entries = entries.astype(float)
    for first in range(0, len(parts), LEAVES):
        leaves = parts[first:first + LEAVES].astype(float)
        # A leaf opens a node at each level from the first dimension on that differs from the leaf before it.
        opens = np.ones(leaves.shape, bool)
        opens[1:] = np.logical_or.accumulate(leaves[1:] != leaves[:-1], axis=1)
        node = np.zeros(len(leaves), np.int64)
        sums = np.zeros((1, len(entries)))
        level = 0
        while level < leaves.shape[1] and not opens[:, level].all():
            new = np.flatnonzero(opens[:, level])
            sums = sums[node[new]] + np.square(leaves[new, level, None] - entries[None, :, level])
            node = np.cumsum(opens[:, level]) - 1
            level += 1
        # From here on no two leaves share a node: each adds its remaining dimensions at once.
        rest, others = leaves[:, level:], entries[:, level:]
        sums = sums[node] + (np.square(rest).sum(axis=1)[:, None] - 2 * (rest @ others.T) + np.square(others).sum(axis=1))
        best = sums.argmin(axis=1)
        numbers.append(best)
        errors.append(sums[np.arange(len(sums)), best].astype(np.int64))
    return np.concatenate(numbers), np.concatenate(errors)


def _distinct(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows in order, and the place of each given row among them."""
    order = np.lexsort(rows.T[::-1])
    changes = np.ones(len(rows), bool)
    changes[1:] = (rows[order[1:]] != rows[order[:-1]]).any(axis=1)
    place = np.empty(len(rows), np.int64)
    place[order] = np.cumsum(changes) - 1
    return rows[order[changes]], place


def common_length(whole: DataFrame, parts: int) -> int:
    """The most frequent length of vectors that divides into ``parts``; 0 if there is none."""
    size = F.size("vector")
    found = (whole.select(size.alias("size")).where((F.col("size") > 0) & (F.col("size") % parts == 0))
             .groupBy("size").count().orderBy(F.desc("count"), F.desc("size")).first())
    return found["size"] if found else 0


def fit_codebooks(whole: DataFrame, parts: int, entries: int, rounds: int) -> np.ndarray:
    """One codebook per part, as an array of parts, entries and components, learnt from all of ``whole``."""
    length = common_length(whole, parts)
    if not length:
        return np.zeros((parts, 0, 0), np.int64)
    whole = whole.where(F.size("vector") == length)
    width = length // parts
    books = first_vectors(whole, F.col("id"), entries).reshape(-1, parts, width).swapaxes(0, 1)
    cut = F.posexplode(F.array(*[F.slice("vector", k * width + 1, width) for k in range(parts)])).alias("part", "leaf")
    leaves = stored(whole.select(cut).groupBy("part", "leaf").agg(F.count("*").alias("n"))
                    .repartitionByRange("part", "leaf").sortWithinPartitions("part", "leaf"))
    for _ in range(rounds):
        def add_up(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((*books.shape[:2], width + 1), np.int64)
            for batch in batches:
                part, leaf, n = batch.column(0).to_numpy(), matrix(batch.column(1)), batch.column(2).to_numpy()
                for k in np.unique(part):
                    own = part == k
                    best, _ = nearest_entries(leaf[own], books[k])
                    sums[k] += group_sums(best, leaf[own], n[own], len(books[k]))
            yield sums_batch(sums)

        books = moved(books, leaves.mapInArrow(add_up, "place long, total long"))
    return books


def encode(whole: DataFrame, books: np.ndarray) -> DataFrame:
    """Columns id, code, error and carried for whole vectors, see ``compress_vectors``."""
    parts, _, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = np.diff(batch.column(1).offsets.to_numpy()) == parts * width if books.size else np.zeros(len(batch), bool)
            codes = np.zeros((len(batch), parts), np.uint8)
            errors = np.zeros(len(batch), np.int64)
            if fits.any():
                rows = matrix(batch.column(1).filter(pa.array(fits)))
                for k, book in enumerate(books):
                    leaves, place = _distinct(rows[:, k * width:(k + 1) * width])
                    best, error = nearest_entries(leaves, book)
                    codes[fits, k] = best[place]
                    errors[fits] += error[place]
            coded = pa.array([c.tobytes() if ok else None for c, ok in zip(codes, fits)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), coded, pa.array(errors, mask=~fits), batch.column(2)],
                                             names=["id", "code", "error", "carried"])

    kinds = {f.name: f.dataType.simpleString() for f in whole.schema}
    return whole.mapInArrow(run, f"id {kinds['id']}, code binary, error long, carried {kinds['carried']}")


class Codes(NamedTuple):
    """``members`` has columns id, code (binary, one byte per part), error and carried; ``books`` the entries by part."""

    members: DataFrame
    books: np.ndarray


def compress_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024,
                     id_col: str = "vec_id", vector_col: str = "embedding", carried: Column | None = None) -> Codes:
    """Learns codebooks from all vectors and replaces every vector by its code.

    Each component x becomes floor(scale * x), and each vector is cut into equal parts. A codebook starts with the
    parts of the smallest ids' vectors. In each round every part goes to its nearest entry (ties: the smaller number),
    then each entry becomes the rounded-down mean of its parts; entries without parts stay. The error is the squared
    distance of a vector from the entries that its code names. ``carried`` is a column of ``vectors`` to hand on.

    With fewer than ``entries`` ids there are fewer entries. Rows with a null id or vector or a null or non-finite
    component are left out. Vectors of another than the most common length that can be cut keep their row, with a null
    code and error. Repeated rows count as often as they occur; an id gives one first entry at most, from its least
    vector.
    """
    if entries > 256:
        raise ValueError("a code has one byte per part, so a codebook has at most 256 entries")
    whole = stored(whole_vectors(vectors, scale, id_col, vector_col, carried))
    books = fit_codebooks(whole, parts, entries, rounds)
    return Codes(encode(whole, books), books)
