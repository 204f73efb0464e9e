"""Exact quantiles in bounded passes, compared with Spark's exact percentile on ties, nulls and groups."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from faultline.operators import quantiles
from faultline.operators.quantiles import exact_quantiles, quantile_values


@pytest.fixture(scope="module")
def frame(spark):
    rng = np.random.default_rng(4)
    n = 5000
    rows = []
    for i in range(n):
        g = "hot" if i % 3 else ["a", "b"][i % 2]
        a = float(rng.normal())
        b = float(rng.integers(0, 3)) if i % 5 else None  # heavy ties and nulls
        c = 7.0  # one value only
        rows.append((g, a, b, c, None))
    return spark.createDataFrame(rows, "g string, a double, b double, c double, d double")


@pytest.mark.parametrize("accuracy", [10_000, 50])
def test_matches_percentile(frame, accuracy):
    probs = [0.25, 0.5, 0.75]
    got = quantile_values(frame, ["a", "b", "c", "d"], probs, accuracy=accuracy)
    exp = frame.agg(*[F.percentile(c, probs).alias(c) for c in "abcd"]).first()
    for c in "abc":
        assert got[c] == pytest.approx(list(exp[c]), abs=1e-12)
    assert got["d"] == [None, None, None]


def test_grouped_matches_percentile(frame):
    got = {(r["g"], r["column"], r["prob"]): r["value"]
           for r in exact_quantiles(frame, ["a", "b"], [0.5, 0.9], groups=["g"], accuracy=100).collect()}
    exp = frame.groupBy("g").agg(F.percentile("a", [0.5, 0.9]).alias("a"), F.percentile("b", [0.5, 0.9]).alias("b"))
    for r in exp.collect():
        for c in "ab":
            assert [got[(r["g"], c, 0.5)], got[(r["g"], c, 0.9)]] == pytest.approx(list(r[c]), abs=1e-12)


def test_worked_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,)], "x double")
    assert quantile_values(df, ["x"], [0.25, 0.5, 0.75])["x"] == [1.75, 3.0, 5.5]


def test_wide_brackets_are_narrowed(frame):
    """Brackets of a few values force several rounds; a sketch that misses its rank starts again."""
    probs = [0.0, 0.1, 0.5, 1.0]
    got = {(r["g"], r["column"], r["prob"]): r["value"] for r in exact_quantiles(
        frame, ["a", "b", "c"], probs, groups=["g"], accuracy=20, most_values=40).collect()}
    exp = frame.groupBy("g").agg(*[F.percentile(c, probs).alias(c) for c in "abc"]).collect()
    for r in exp:
        for c in "abc":
            assert [got[r["g"], c, p] for p in probs] == pytest.approx(list(r[c]), abs=1e-12)


@pytest.mark.parametrize("steps", [(44, 22, 0), (60, 50, 30, 0)])
def test_ranks_found_by_leading_bits(spark, frame, monkeypatch, steps):
    """Signs, zeros, ties, gaps and an empty column, over several tasks and several blocks in each."""
    monkeypatch.setattr(quantiles, "ROWS_AT_A_TIME", 300)
    probs = [0.0, 0.25, 0.5, 0.77, 1.0]
    rows = frame.withColumn("e", F.when(F.col("b") > 0, F.col("a") * 1e-300).otherwise(-0.0)).repartition(5)
    got = quantiles.counted_quantiles(rows, ["a", "b", "c", "d", "e"], probs, steps)
    exp = frame.agg(*[F.percentile(c, probs).alias(c) for c in "abc"]).first()
    for c in "abc":
        assert got[c] == (frame.where(F.col(c).isNotNull()).count(), pytest.approx(list(exp[c]), abs=1e-12))
    assert got["d"] == (0, [None] * 5)
    assert got["e"][1] == pytest.approx(list(rows.agg(F.percentile("e", probs)).first()[0]), rel=1e-12, abs=0)
