"""Clusters of vectors of 64 components, by counting bits.

Components are whole numbers. Bit b of all 64 components of a vector makes one
64-bit plane, so a vector is a handful of planes. The dot product of two
vectors is the weighted sum of the number of bits that each plane of one shares
with each plane of the other, where the highest plane, the sign, has a negative
weight. Distances and means are exact, so every run gives the same clusters.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.whole_vectors import first_vectors, group_sums, matrix, moved, sums_batch, whole_vectors
from faultline.llm.words import stored

COMPONENTS = 64


class Clusters(NamedTuple):
    """``members`` has columns id, cluster (int) and distance (long, squared); ``centroids`` one row per cluster."""

    members: DataFrame
    centroids: np.ndarray


def to_planes(rows: np.ndarray, n_planes: int) -> np.ndarray:
    """The bit planes of each row, the lowest first, in two's complement."""
    bits = (rows[:, None, :] >> np.arange(n_planes)[None, :, None] & 1).astype(np.uint8)
    return np.packbits(bits, axis=2, bitorder="little").view(np.uint64)[:, :, 0]


def weights(n_planes: int) -> np.ndarray:
    """What a bit of each plane is worth."""
    worth = 1 << np.arange(n_planes, dtype=np.int64)
    worth[-1] = -worth[-1]
    return worth


def from_planes(planes: np.ndarray) -> np.ndarray:
    """The rows that ``to_planes`` packed."""
    out = np.zeros((len(planes), COMPONENTS), np.int64)
    for plane, worth in zip(planes.T, weights(planes.shape[1])):
        out += np.unpackbits(np.ascontiguousarray(plane)[:, None].view(np.uint8), axis=1, bitorder="little") * worth
    return out


def distances(planes: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of every row from every centroid, both given as planes."""
    worth = weights(planes.shape[1])
    products = np.zeros((len(planes), len(centroids)), np.int64)
    lengths = np.zeros(len(planes), np.int64)
    own = np.zeros(len(centroids), np.int64)
    for a, by_a in enumerate(worth):
        for b, by_b in enumerate(worth):
            products += np.bitwise_count(planes[:, a, None] & centroids[None, :, b]) * (by_a * by_b)
            lengths += np.bitwise_count(planes[:, a] & planes[:, b]) * (by_a * by_b)
            own += np.bitwise_count(centroids[:, a] & centroids[:, b]) * (by_a * by_b)
    return lengths[:, None] + own - 2 * products


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, scale: int = 64, seed: int = 1, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> Clusters:
    """Puts every vector into the nearest of ``k`` clusters; centroids are the rounded-down means of their vectors.

    Each component x becomes floor(scale * x). The first centroids are the vectors of the ids whose hash with ``seed``
    is smallest. Ties go to the smaller cluster number, and a cluster without vectors keeps its centroid. With fewer
    than ``k`` ids there are fewer clusters. Rows with a null id, with a vector that is null or not of 64 components,
    or with a null or non-finite component are left out. Repeated rows are clustered like others; an id gives one
    first centroid at most, its least vector.
    """
    spark = vectors.sparkSession
    whole = stored(whole_vectors(vectors.where(F.size(vector_col) == COMPONENTS), scale, id_col, vector_col))
    kind = whole.schema["id"].dataType.simpleString()
    # A number x needs as many bits as the greater of x and -1 - x, and one for the sign.
    largest = whole.agg(F.max(F.greatest(F.array_max("vector"), -1 - F.array_min("vector")))).first()[0]
    if largest is None:
        return Clusters(spark.createDataFrame([], f"id {kind}, cluster int, distance long"), np.zeros((0, COMPONENTS), np.int64))
    n_planes = int(largest).bit_length() + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                planes = to_planes(matrix(batch.column(1)), n_planes).view(np.int64)
                ends = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * n_planes)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, pa.array(planes.ravel()))],
                                                 names=["id", "planes"])

    packed = stored(whole.mapInArrow(pack, f"id {kind}, planes array<long>"))
    name = F.concat(F.lit(f"{seed}:"), F.col("id").cast("string"))
    centroids = first_vectors(whole, F.sha2(name, 256), k)

    def nearest(batch: pa.RecordBatch, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        planes = matrix(batch.column(1)).view(np.uint64)
        away = distances(planes, to_planes(centres, n_planes))
        cluster = away.argmin(axis=1)
        return planes, cluster, away[np.arange(len(away)), cluster]

    for _ in range(rounds):
        def add_up(batches: Iterator[pa.RecordBatch], centres: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(centres), COMPONENTS + 1), np.int64)
            for batch in batches:
                if len(batch):
                    planes, cluster, _ = nearest(batch, centres)
                    sums += group_sums(cluster, from_planes(planes), np.ones(len(planes), np.int64), len(centres))
            yield sums_batch(sums)

        centroids = moved(centroids, packed.mapInArrow(add_up, "place long, total long"))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                _, cluster, distance = nearest(batch, centroids)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                                 names=["id", "cluster", "distance"])

    return Clusters(packed.mapInArrow(label, f"id {kind}, cluster int, distance long"), centroids)
