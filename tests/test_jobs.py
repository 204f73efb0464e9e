"""The module-table queries over the generated tables, against pandas and NumPy."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from faultline.plans import cleaning, code_metrics, preprocessing, profiling
from faultline.sources.tables import EXTRA_FEATURES, SHORT_FEATURES

FEATURES = SHORT_FEATURES + EXTRA_FEATURES


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def raw(tables):
    return pd.read_parquet(os.path.join(tables, "module_metrics.parquet"))


@pytest.fixture(scope="module")
def finite(raw):
    return raw.drop_duplicates().replace([np.inf, -np.inf], np.nan)


@pytest.fixture(scope="module")
def clean(finite):
    """The cleaned table as pandas makes it."""
    kept = [c for c in FEATURES if finite[c].notna().any() and finite[c].isna().mean() <= 0.8]
    out = finite.assign(**{c: finite[c].fillna(finite[c].median()) for c in kept})
    kept = [c for c in kept if out[c].nunique() > 1]
    return out[["module_id", "dataset", *kept, "label"]].reset_index(drop=True)


@pytest.fixture(scope="module")
def features(clean):
    return list(clean.columns[2:-1])


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_cleaning_job(spark, tables, raw, clean, tmp_path):
    got = cleaning.clean_module_table(spark, tables, str(tmp_path)).toPandas()
    assert list(got.columns) == list(clean.columns)
    pd.testing.assert_frame_equal(got.sort_values("module_id", ignore_index=True), clean.sort_values("module_id", ignore_index=True),
                                  check_dtype=False)
    report = {r["name"]: r for r in spark.read.parquet(str(tmp_path / "report")).collect()}
    assert report["drop_duplicate_rows"]["rows_removed"] == len(raw) - len(clean)
    dropped = {c for r in report.values() for c in r["columns_dropped"]}
    assert dropped == set(raw.columns) - set(clean.columns)


def test_column_decisions(spark, tables, raw, finite, clean):
    empty = [c for c in FEATURES if not finite[c].notna().any()]
    sparse = {c: finite[c].isna().mean() for c in FEATURES if c not in empty and finite[c].isna().mean() > 0.8}
    assert [r[0] for r in rows(cleaning.empty_columns(spark, tables))] == empty
    assert dict(rows(cleaning.sparse_columns(spark, tables))) == pytest.approx(sparse)
    medians = {r[0]: r[1:] for r in rows(cleaning.column_medians(spark, tables))}
    assert set(medians) == set(FEATURES) - set(empty) - set(sparse)
    assert all(m == pytest.approx((finite[c].median(), finite[c].count())) for c, m in medians.items())
    assert {r[0] for r in rows(cleaning.constant_columns(spark, tables))} == set(medians) - set(clean.columns)
    missing = {r["column_name"]: r for r in cleaning.missing_value_profile(spark, tables).collect()}
    for c in FEATURES:
        assert missing[c]["n_pos_inf"] == (raw[c] == np.inf).sum() and missing[c]["n_neg_inf"] == (raw[c] == -np.inf).sum()
        assert missing[c]["n_null"] + missing[c]["n_nan"] == raw[c].isna().sum()


def test_roles_and_duplicate_groups(spark, tables, finite, features):
    roles = cleaning.numeric_feature_columns(spark, tables).collect()
    assert [r["column_name"] for r in roles if r["role"] == "feature"] == features
    groups = finite.groupby(SHORT_FEATURES, dropna=False).agg(
        low=("module_id", "min"), n=("module_id", "size"), datasets=("dataset", "nunique"), positive=("label", "sum"))
    expected = {(int(g.low), int(g.n), int(g.datasets), int(g.positive), 0 < g.positive < g.n) for g in groups.itertuples() if g.n > 1}
    assert set(rows(cleaning.duplicate_feature_groups(spark, tables))) == expected


def test_profiles(spark, tables, clean, features):
    overview = profiling.table_overview(spark, tables).first()
    assert overview[0] == len(clean) and overview[1] == clean.shape[1]
    stats = {r["column_name"]: r for r in profiling.describe_numeric(spark, tables).collect()}
    for c in features:
        own = [stats[c][k] for k in ("count", "mean", "std", "min", "q25", "q50", "q75", "max")]
        assert own == pytest.approx(list(clean[c].describe()), rel=1e-9, abs=1e-9)
    corr = clean[features].corr()
    pairs = {(r["feature_a"], r["feature_b"]): r["r"] for r in profiling.correlation_matrix(spark, tables).collect()}
    for k, a in enumerate(features):
        for b in features[:k]:
            assert pairs.get((a, b), pairs.get((b, a))) == pytest.approx(corr.loc[a, b], abs=1e-8)
    summary = {r["dataset"]: r for r in profiling.dataset_summary(spark, tables).collect()}
    approx = {r["dataset"]: r for r in profiling.dataset_summary_approx(spark, tables).collect()}
    for name, group in clean.groupby("dataset"):
        r = summary[name]
        assert (r["n_modules"], r["loc_median"], r["vg_median"]) == pytest.approx((len(group), group["loc"].median(), group.v_g.median()))
        assert abs(r["defect_rate"] - group.label.mean()) <= 0.0005 + 1e-9
        assert approx[name]["loc_median"] in set(group["loc"]) and approx[name]["defect_rate"] == pytest.approx(group.label.mean())
    assert set(summary) == set(approx) == set(clean.dataset)


def test_histograms_count_every_module(spark, tables, clean):
    bins = profiling.feature_histograms(spark, tables).toPandas()
    assert (bins.groupby("feature").size() == 40).all()
    for feature, own in bins.sort_values("bin").groupby("feature"):
        expected, edges = np.histogram(clean[feature], bins=40)
        assert own.n_rows.sum() == len(clean) and own.lower.iloc[0] == pytest.approx(edges[0])
        assert np.abs(own.n_rows.to_numpy() - expected).sum() <= 4  # a value on an edge may fall to either side


def vif(x: np.ndarray, j: int, centered: bool) -> float:
    y, others = x[:, j], np.delete(x, j, axis=1)
    if centered:
        y, others = y - y.mean(), others - others.mean(axis=0)
    rest = y - others @ np.linalg.lstsq(others, y, rcond=None)[0]
    return float((y @ y) / (rest @ rest))


def test_pruning(spark, tables, clean, features):
    split = {r["module_id"]: r["split"] for r in preprocessing.stratified_split_query(spark, tables).collect()}
    train = clean[clean.module_id.map(split) == "train"]
    corr, dropped = train[features].corr().abs(), []
    for k, c in enumerate(features):
        if (corr.loc[c, features[:k]] > 0.95).any():
            dropped.append(c)
    found = preprocessing.prune_correlated(spark, tables).toPandas()
    assert set(found.loc[found.dropped, "feature"]) == set(dropped)
    left = [c for c in features if c not in dropped]
    x = train[left].to_numpy()
    for query, centered in ((preprocessing.variance_inflation, False), (preprocessing.variance_inflation_centered, True)):
        got = dict(rows(query(spark, tables)))
        assert set(got) == set(left)
        assert all(got[c] == pytest.approx(vif(x, j, centered), rel=1e-4) for j, c in enumerate(left))
    while True:
        values = [vif(train[left].to_numpy(), j, False) for j in range(len(left))]
        if max(values) <= 10:
            break
        left.pop(int(np.argmax(values)))
    audit = preprocessing.pruning_audit(spark, tables).toPandas()
    assert list(audit.loc[audit.decision == "kept", "feature"]) == left


def test_incomplete_features_fail_after_the_counts_are_written(spark, tmp_path):
    counts = spark.createDataFrame([("train", "loc", 0), ("test", "loc", 3)], "split string, feature string, n_null long")
    with pytest.raises(ValueError, match="loc has 3 missing values in the test rows"):
        preprocessing.write_complete(counts, str(tmp_path / "counts"))
    assert spark.read.parquet(str(tmp_path / "counts")).agg(F.sum("n_null")).first()[0] == 3
    assert preprocessing.write_complete(counts.where("n_null = 0"), str(tmp_path / "good")).count() == 1


def test_duplicates_removed_are_reported(spark, tables, raw, tmp_path):
    got = cleaning.dedupe_modules(spark, tables, str(tmp_path))
    distinct = len(raw.drop_duplicates())
    assert got.columns == list(raw.columns) and got.count() == distinct
    assert rows(spark.read.parquet(str(tmp_path / "report"))) == [(len(raw), distinct, len(raw) - distinct)]


def test_summaries_of_code_read_stored_metrics(spark, tables):
    plan = code_metrics.repo_metrics_summary(spark, tables)._jdf.queryExecution().toString()
    assert "MapInPandas" not in plan and "source_files" not in plan


def test_counts_compute_no_column_statistics(spark, tables):
    for job in (profiling.dataset_counts, profiling.label_distribution, profiling.positive_rate_by_dataset):
        plan = job(spark, tables)._jdf.queryExecution().toString()
        assert "intermediate-" not in plan and "module_metrics" in plan
