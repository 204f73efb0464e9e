"""Nearest neighbours over many cells against brute force, with ties and repeated vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from faultline.operators import skewed_join, smote
from faultline.operators.smote import CellTree, neighbour_table


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(2)
    x = np.round(np.r_[rng.normal(size=(500, 3)) * 10, rng.normal(size=(300, 3)) * 50 + 30])  # whole numbers: ties are exact
    x[::9] = x[0]  # one vector holds a ninth of the rows
    return x, np.arange(len(x)) % 4 == 0


def brute(x, label, k):
    out = {}
    for i in range(len(x)):
        d = np.sqrt(((x - x[i]) ** 2).sum(axis=1))
        out[i] = sorted((round(d[j], 9), j) for j in range(len(x)) if j != i and label[j] == label[i])[:k]
    return out


def table(spark, x, label):
    return spark.createDataFrame([(i, int(c), [float(v) for v in p]) for i, (p, c) in enumerate(zip(x, label))],
                                 "row_id long, label int, features array<double>").repartition(5)


def test_exact_distances_are_computed_for_near_pairs_only(monkeypatch):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(600, 4)) + 1e5
    x[0] = 1e9  # so far out that a product of its coordinates rounds by more than the other distances
    sizes, exact = [], smote._sqdist

    def counted(a, b):
        sizes.append(exact(a, b).size)
        return exact(a, b)

    monkeypatch.setattr(smote, "_sqdist", counted)
    cand, theta = smote._nearest(x, x, pa.chunked_array([[[i] for i in range(len(x))]]), 5)
    expected = brute(x, np.ones(len(x)), 5)
    assert [[(round(c["d"], 9), c["id"]) for c in row] for row in cand.to_pylist()] == list(expected.values())
    assert [round(t, 9) for t in theta] == [near[-1][0] for near in expected.values()]
    assert sum(sizes) < 100 * len(x)


def test_exact_neighbours(spark, points):
    x, label = points
    expected = brute(x, label, 5)
    for r in neighbour_table(table(spark, x, label), k=5, cell_size=20).collect():
        assert [(round(d, 9), i) for d, i in zip(r["distances"], r["neighbour_ids"])] == expected[r["row_id"]]


def test_large_cells_are_cut_again(spark, points, monkeypatch):
    monkeypatch.setattr(smote, "MAX_SAMPLE", 16)
    x, label = points
    rows = table(spark, x, label)
    vecs = smote.distinct_vectors(rows, "row_id", "label", "features", 5)
    cells = smote.Cells(vecs, 1, 20, "cells")
    assert cells.deeper and cells.members.groupBy("label", "cell").count().agg({"count": "max"}).first()[0] <= 80
    assert cells.members.count() == vecs.count()
    expected = brute(x, label, 5)
    for r in neighbour_table(rows, k=5, cell_size=20).collect():
        assert [(round(d, 9), i) for d, i in zip(r["distances"], r["neighbour_ids"])] == expected[r["row_id"]]


def test_approximate_neighbours_are_mostly_found(spark, points):
    x, label = points
    expected = brute(x, label, 5)
    found = neighbour_table(table(spark, x, label), k=5, cell_size=100, approx=True).collect()
    assert len(found) == len(x) and all(len(set(r["neighbour_ids"])) == 5 for r in found)
    # A neighbour as near as the fifth true one is as good.
    good = [sum(d <= expected[r["row_id"]][-1][0] + 1e-9 for d in r["distances"]) / 5 for r in found]
    assert np.mean(good) >= 0.9


def test_frequent_keys_are_joined_like_others(spark, monkeypatch):
    monkeypatch.setattr(skewed_join, "MOST_FREQUENT", 5)
    rows = spark.createDataFrame([(k % 9 if k % 2 else 0, k) for k in range(60)], "key int, row int")
    values = spark.createDataFrame([(k, k * k) for k in range(7)], "key int, square int")
    found = skewed_join.join_skewed(rows, values, ["key"]).collect()
    assert sorted((r.row, r.square) for r in found) == [
        (k, key**2) for k in range(60) for key in [k % 9 if k % 2 else 0] if key < 7]


def test_every_vector_has_one_cell(points):
    x, _ = points
    tree = CellTree(x[::3], 8)
    cells = np.zeros(len(x), int)
    for cell, rows in tree.find(x):
        assert not cells[rows].any()
        cells[rows] = cell
    assert cells.all() and tree.cells > 20
    for cell, rows in tree.find(x, np.full(len(x), 15.0)):
        near = np.sqrt(((x[:, None] - x[None, cells == cell]) ** 2).sum(axis=2)).min(axis=1, initial=99) <= 15
        assert set(np.flatnonzero(near)) <= set(rows)


def test_a_ball_does_not_reach_past_a_corner():
    """Three of four quarters lie within 3.5 of (-3, -3); the fourth begins at a distance of 4.2."""
    tree = CellTree(np.array([[-1.0, -1.0], [-1.0, 0.0], [0.0, -1.0], [0.0, 0.0]]), 1)
    assert tree.cells == 4
    at = np.array([[-3.0, -3.0]])
    assert len([c for c, rows in tree.find(at, np.array([3.5])) if len(rows)]) == 3
    assert len([c for c, rows in tree.find(at, np.array([4.3])) if len(rows)]) == 4


def test_fewer_members_than_neighbours(spark):
    """A class with two distinct vectors has only what there is; repeated vectors are each other's nearest."""
    rows = table(spark, np.array([[0.0, 0.0], [0.0, 0.0], [3.0, 4.0]]), np.ones(3))
    found = {r["row_id"]: (r["neighbour_ids"], r["distances"]) for r in neighbour_table(rows, k=5).collect()}
    assert found == {0: ([1, 2], [0.0, 5.0]), 1: ([0, 2], [0.0, 5.0]), 2: ([0, 1], [5.0, 5.0])}


def test_synthetic_rows_lie_between_a_row_and_its_neighbours_without_sorting_them(spark, points, monkeypatch):
    x, label = points
    lines = {}
    for i, near in brute(x, label, 5).items():
        if label[i]:
            lines.setdefault(tuple(x[i]), set()).update(tuple(x[j]) for _, j in near)
    monkeypatch.setattr(smote, "row_neighbours", None)  # sorts all neighbours of a row
    made = [r["features"] for r in smote.smote(table(spark, x, label), k=5, cell_size=20).where("is_synthetic").collect()]
    assert len(made) == (~label).sum() - label.sum()
    ends = np.array([(a, b) for a, near in lines.items() for b in near])
    start, way = ends[:, 0], ends[:, 1] - ends[:, 0]
    length = np.maximum((way * way).sum(axis=1), 1e-300)
    for p in np.array(made):
        u = np.clip(((p - start) * way).sum(axis=1) / length, 0, 1)
        assert np.abs(start + u[:, None] * way - p).max(axis=1).min() < 1e-9
