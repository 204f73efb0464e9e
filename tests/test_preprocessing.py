"""Split, scaling, oversampling and the saved preprocessor: worked examples and laws on built rows."""

from __future__ import annotations

import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from faultline.operators.scale import IqrScaler, TrainMedianImputer
from faultline.operators.smote import smote
from faultline.operators.split import class_quotas, stratified_split


def test_class_quotas_example():
    # 8 negatives and 3 positives: 3 test rows, train 6 and 2.
    assert class_quotas({0: 8, 1: 3}, 0.2) == {0: 6, 1: 2}


@pytest.mark.parametrize("parts", [1, 7])
def test_split_sizes_exact_and_partition_independent(spark, parts):
    rng = np.random.default_rng(1)
    labels = (rng.random(997) < 0.23).astype(int)
    df = spark.createDataFrame([(i * 7 + 3, int(y)) for i, y in enumerate(labels)], "module_id bigint, label int")
    got = stratified_split(df.repartition(parts))
    counts = {(r["label"], r["split"]): r["count"] for r in got.groupBy("label", "split").count().collect()}
    n = len(labels)
    n_c = {0: int((labels == 0).sum()), 1: int((labels == 1).sum())}
    quota = class_quotas(n_c, 0.2)
    assert counts[(0, "train")] + counts[(1, "train")] == n - math.ceil(0.2 * n)
    assert counts[(0, "train")] == quota[0] and counts[(1, "train")] == quota[1]
    again = {r["module_id"]: r["split"] for r in stratified_split(df.repartition(3)).collect()}
    assert {r["module_id"]: r["split"] for r in got.collect()} == again


def test_split_rejects_one_row_class(spark):
    df = spark.createDataFrame([(1, 0), (2, 0), (3, 1)], "module_id bigint, label int")
    with pytest.raises(ValueError):
        stratified_split(df)


def test_robust_scale_examples(spark):
    df = spark.createDataFrame([(1.0, 0.0), (2.0, 0.0), (4.0, 0.0), (10.0, 0.0), (None, 7.0)], "a double, b double")
    train = TrainMedianImputer(featureCols=["a", "b"]).fit(df).transform(df)
    model = IqrScaler(featureCols=["a", "b"], outputCol="features").fit(
        spark.createDataFrame([(1.0, 0.0), (2.0, 0.0), (4.0, 0.0), (10.0, 0.0), (3.0, 7.0)], "a double, b double"))
    out = [r["features"] for r in model.transform(
        spark.createDataFrame([(1.0, 0.0), (10.0, 7.0)], "a double, b double")).collect()]
    # a: median 3, Q1 2, Q3 4 -> (1 - 3) / 2 and (10 - 3) / 2; b: IQR 0 divides by 1
    assert out[0] == pytest.approx([-1.0, 0.0]) and out[1] == pytest.approx([3.5, 7.0])
    four = IqrScaler(featureCols=["a"], outputCol="features").fit(
        spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,)], "a double"))
    scaled = [r["features"][0] for r in four.transform(
        spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,)], "a double")).collect()]
    assert scaled == pytest.approx([-0.5333333, -0.2666667, 0.2666667, 1.8666667], abs=1e-6)
    assert train.count() == 5


def test_smote_example_and_laws(spark):
    rng = np.random.default_rng(2)
    rows = [(i, 0, [float(v) for v in rng.normal(size=3)]) for i in range(20)]
    rows += [(100 + i, 1, [float(v) for v in rng.normal(size=3) + 4]) for i in range(6)]
    train = spark.createDataFrame(rows, "row_id bigint, label int, features array<double>")
    out = smote(train, k=5, seed=42)
    got = out.collect()
    synth = [r for r in got if r["is_synthetic"]]
    assert len(synth) == 14 and all(r["label"] == 1 for r in synth)
    assert len({r["row_id"] for r in got}) == len(got) == 40
    assert not {r["row_id"] for r in synth} & {r[0] for r in rows}
    pos = np.array([r[2] for r in rows if r[1] == 1])
    for r in synth:
        f = np.array(r["features"])
        # every synthetic row lies on a segment between two minority rows
        best = min(np.linalg.norm(np.cross(f - a, b - a)) / max(np.linalg.norm(b - a), 1e-12)
                   for a in pos for b in pos if not np.array_equal(a, b))
        assert best < 1e-9
    again = sorted((r["row_id"], tuple(r["features"])) for r in smote(train.repartition(5), k=5, seed=42).collect())
    assert again == sorted((r["row_id"], tuple(r["features"])) for r in got)


def test_smote_needs_six_rows(spark):
    rows = [(i, 0, [float(i)]) for i in range(10)] + [(100 + i, 1, [float(i)]) for i in range(5)]
    with pytest.raises(Exception):
        smote(spark.createDataFrame(rows, "row_id bigint, label int, features array<double>")).collect()


def test_saved_preprocessor_equals_holdout(spark, data_dir):
    from faultline.plans import preprocessing as P
    tables = os.path.join(data_dir, "sf0.001")
    fitted = P.preprocessing(spark, tables)
    path = P.save_preprocessor(fitted.model, os.path.join(tempfile.mkdtemp(prefix="pre-", dir="/tmp"), "model"))
    test = fitted.split.test.select("module_id", "label", *fitted.kept)
    reloaded = {r["module_id"]: r["features"] for r in P.apply_saved(spark, path, test).collect()}
    holdout = {r["module_id"]: r["features"]
               for r in fitted.scaled.where(F.col("split") == "test").select("module_id", "features").collect()}
    assert reloaded == holdout and len(holdout) > 0
    assert P.saved_features(P.load_preprocessor(path)) == fitted.kept
