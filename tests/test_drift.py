"""The drift of new code metrics, against a plain NumPy version."""

from __future__ import annotations

import os

import numpy as np
import pytest

from faultline.operators.drift import distribution_drift
from faultline.plans import cleaning, code_metrics

SCHEMA = "a double, `b` double, c double, d double"


def distance(new: np.ndarray, known: np.ndarray) -> float:
    points = np.union1d(new, known)
    share = lambda x: np.searchsorted(np.sort(x), points, side="right") / len(x)
    return np.abs(share(new) - share(known)).max()


def test_drift_equals_numpy(spark):
    r = np.random.default_rng(5)
    same = r.integers(0, 5, 50).astype(float)
    new = np.column_stack([r.normal(1, 2, 150), r.integers(0, 9, 150), np.repeat(same, 3), r.normal(size=150)])
    known = np.column_stack([r.normal(0, 1, 200), r.integers(2, 6, 200), np.repeat(same, 4), r.normal(size=200)])
    frame = lambda x: spark.createDataFrame([tuple(map(float, row)) for row in x] + [(None, float("nan"), None, None)], SCHEMA)
    got = {r["feature"]: r for r in distribution_drift(frame(new), frame(known), ["a", "b", "c", "d"], 5).collect()}
    for i, f in enumerate("abcd"):
        n, k = new[:, i], known[:, i]
        outside = ((n < k.min()) | (n > k.max())).mean()
        assert tuple(got[f])[1:] == pytest.approx((np.median(n), np.median(k), outside, distance(n, k)), abs=1e-12)
    assert got["c"]["distance"] == 0


def test_sides_without_values(spark):
    some, none = spark.createDataFrame([(1.0, None), (2.0, None)], "a double, b double"), spark.createDataFrame([], "a double, b double")
    rows = lambda df: sorted(map(tuple, df.collect()))
    assert rows(distribution_drift(some, none, ["a", "b"], 3)) == [("a", 1.5, None, None, None), ("b", None, None, None, None)]
    assert rows(distribution_drift(none, some, ["a", "b"], 3)) == [("a", None, 1.5, None, None), ("b", None, None, None, None)]
    assert rows(distribution_drift(some, some, [], 3)) == []


def test_drift_job(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    got = code_metrics.check_scoring_drift(spark, tables).toPandas().set_index("feature")
    known = cleaning.cleaned_modules(spark, tables)[0].toPandas()
    new = code_metrics.code_metrics_latest_upsert(spark, tables).where("error is null").toPandas()
    names = {"loc": "loc", "ev_g": "ev_g", "iv_g": "iv_g", "lo_comment": "lOComment", "lo_blank": "lOBlank", "uniq_op": "uniq_Op",
             "loc_code_and_comment": "locCodeAndComment"} | {c: c for c in "vldiebt"}
    assert set(got.index) == set(names)
    for f, metric in names.items():
        n, k = new[metric].to_numpy(), known[f].to_numpy()
        assert tuple(got.loc[f]) == pytest.approx((np.median(n), np.median(k), ((n < k.min()) | (n > k.max())).mean(), distance(n, k)))
