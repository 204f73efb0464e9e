"""Codes and clusters of vectors against plain versions."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from faultline.llm import bit_clusters, frequent_keys, queries, vector_codes
from faultline.llm.whole_vectors import LARGEST

SCHEMA = "vec_id long, embedding array<double>, label int, id string, vector int, part int"


def whole(rows, scale, size):
    """Ids and whole vectors of the usable rows, in plain Python."""
    return [(k, [math.floor(scale * x) for x in v]) for k, v, *_ in rows
            if k is not None and v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]


def distance(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


def nearest(v, centres):
    return min(range(len(centres)), key=lambda k: (distance(v, centres[k]), k))


def means(rows, centres):
    """The centres after one round."""
    groups = [[v for v in rows if nearest(v, centres) == k] for k in range(len(centres))]
    return [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centres)]


@pytest.fixture(scope="module")
def rows():
    """Vectors with shared prefixes, ties, many copies, a repeated id, and unusable ones."""
    rng = np.random.default_rng(3)
    vectors = [[float(x) for x in np.round(rng.normal(size=64), 1)] for _ in range(120)]
    for k in range(0, 120, 3):
        vectors[k][:40] = vectors[0][:40]
    rows = [(k, v, k % 4 or None) for k, v in enumerate(vectors)]
    rows += [(200 + k, vectors[7], 1) for k in range(60)] + [(5, vectors[5], 1), (5, vectors[9], 2)]
    odd = [None, [], [None] * 64, [float("nan")] * 64, [1.0] * 63 + [float("inf")], [1.0, 2.0, 3.0]]
    return [(*r, "x", 1, 2) for r in rows + [(300 + k, v, 1) for k, v in enumerate(odd)] + [(None, vectors[1], 1)]]


def test_clusters_equal_plain_ones(spark, rows):
    found = bit_clusters.cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), k=5)
    usable = whole(rows, 64, 64)
    ids = sorted({k for k, _ in usable}, key=lambda k: hashlib.sha256(f"1:{k}".encode()).hexdigest())[:5]
    centres = [min(v for k, v in usable if k == i) for i in ids]
    for _ in range(3):
        centres = means([v for _, v in usable], centres)
    assert found.centroids.tolist() == centres
    assert Counter(map(tuple, found.members.collect())) == Counter(
        (k, nearest(v, centres), distance(v, centres[nearest(v, centres)])) for k, v in usable)


def test_codes_equal_plain_ones(spark, rows, monkeypatch):
    monkeypatch.setattr(vector_codes, "LEAVES", 10)
    codes, books = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), entries=9)
    usable = whole(rows, 1024, 64)
    ids = sorted({k for k, _ in usable})[:9]
    first = [min(v for k, v in usable if k == i) for i in ids]
    plain = []
    for part in range(4):
        own = slice(16 * part, 16 * part + 16)
        book = [v[own] for v in first]
        for _ in range(4):
            book = means([v[own] for _, v in usable], book)
        plain.append(book)
    assert books.tolist() == plain
    expected = Counter()
    for k, v in usable:
        cut = [v[16 * p:16 * p + 16] for p in range(4)]
        code = [nearest(c, b) for c, b in zip(cut, plain)]
        expected[k, bytes(code), sum(distance(c, b[n]) for c, b, n in zip(cut, plain, code))] += 1
    other_lengths = Counter([(301, None, None), (305, None, None)])
    assert Counter((r.id, r.code and bytes(r.code), r.error) for r in codes.collect()) == \
        expected + other_lengths


def test_tables_without_usable_vectors(spark, tmp_path):
    for rows in ([], [(1, None, 1, "x", 1, 1), (2, [None] * 64, None, "x", 1, 1)]):
        path = str(tmp_path / f"t{len(rows)}")
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/embeddings.parquet")
        assert queries.compressed_vectors(spark, path).count() == 0
        assert queries.clustered_vectors(spark, path).count() == 0


def test_components_too_large_for_exact_distances_fail(spark):
    table = spark.createDataFrame([(1, [float(LARGEST)] * 64)], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="not exact"):
        bit_clusters.cluster_vectors(table)


def test_queries_return_whole_tables_with_sums(spark, rows, tmp_path):
    spark.createDataFrame(rows, SCHEMA).where(F.size("embedding") != 3).where(F.size("embedding") != 0).write.parquet(
        str(tmp_path / "embeddings.parquet"))
    codes = queries.compressed_vectors(spark, str(tmp_path)).collect()
    labels = Counter()
    label_of = {r[0]: r[2] for r in rows if r[0] != 5}
    usable = Counter(k for k, _ in whole(rows, 1, 64))
    assert Counter(r.vec_id for r in codes) == usable
    for r in codes:
        labels[r.label_error] += r.error
    assert all(total % error == 0 if error else not total for error, total in labels.items())
    by_label = {label_of[r.vec_id]: r.label_error for r in codes if r.vec_id != 5}
    assert set(by_label) == {None, 1, 2, 3} and all(len(r.code) == 8 for r in codes)
    members = queries.clustered_vectors(spark, str(tmp_path)).collect()
    assert Counter(r.vec_id for r in members) == usable
    assert {r.inertia for r in members} == {sum(r.distance for r in members)}
    for r in members:
        assert r.cluster_inertia == sum(o.distance for o in members if o.cluster == r.cluster)


def test_frequent_and_rare_keys_are_joined_alike(spark, monkeypatch):
    monkeypatch.setattr(frequent_keys, "MOST_FREQUENT", 3)
    rows = spark.createDataFrame([(k if k % 2 else None, k) for k in range(8)] + [(9, k) for k in range(20)], "key int, n int")
    values = rows.groupBy("key").agg(F.sum("n").alias("total"), F.count("*").alias("rows")).where("key is null or key <> 3")
    found = frequent_keys.join_by_key(rows, values, "key", "rows").collect()
    sums = {None: 12, 1: 1, 5: 5, 7: 7, 9: 190}
    assert Counter((r.key, r.n, r.total) for r in found) == Counter(
        (k, n, sums[k]) for k, n in [*((k if k % 2 else None, k) for k in range(8)), *((9, k) for k in range(20))] if k != 3)
