"""The preprocessing job: split, prune, impute, scale and oversample the cleaned modules.

Decisions use train rows only and apply to both splits. The split is
computed once and stored; every later step (pruning, imputer, scaler,
oversampler) reads that same split. Each fit is an aggregate returning
O(p) or O(p^2) numbers; the holdout side is a projection.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions.columns import col
from faultline.operators import moments as M
from faultline.operators import prune as PR
from faultline.operators.features import ColumnRoles, column_roles
from faultline.operators.scale import IqrScaler, PruningRecord, TrainMedianImputer, TrainMedianImputerModel
from faultline.operators.split import TEST, TRAIN, stratified_split
from faultline.plans.cleaning import cleaned_modules
from faultline.operators.smote import smote
from faultline.session import output_folder, stored

SEED = 42
TEST_SHARE = 0.2


@dataclass
class SplitModules:
    """Cleaned modules with their split (stored once, read by every later step)."""

    rows: DataFrame
    roles: ColumnRoles
    key: str = "module_id"
    target: str = "label"

    @property
    def features(self) -> list[str]:
        return self.roles.features

    @property
    def train(self) -> DataFrame:
        return self.rows.where(F.col("split") == TRAIN)

    @property
    def test(self) -> DataFrame:
        return self.rows.where(F.col("split") == TEST)


def split_table(cleaned: DataFrame, seed: int = SEED, test_share: float = TEST_SHARE) -> SplitModules:
    """The split of any cleaned table with the columns module_id and label; all its other numbers are features."""
    return SplitModules(stored(stratified_split(cleaned, test_share=test_share, seed=seed)), column_roles(cleaned))


def split_modules(spark: SparkSession, tables_dir: str, seed: int = SEED, test_share: float = TEST_SHARE) -> SplitModules:
    return split_table(cleaned_modules(spark, tables_dir)[0], seed, test_share)


@dataclass
class FittedPreprocessing:
    """Pruning decisions and the fitted imputer + scaler, all from train rows."""

    split: SplitModules
    pruning: PR.PruningResult
    model: PipelineModel
    approx: bool = False

    @property
    def kept(self) -> list[str]:
        return saved_features(self.model)

    @property
    def imputer(self) -> TrainMedianImputerModel:
        return self.model.stages[1]

    @property
    def scaler(self):
        return self.model.stages[2]

    @cached_property
    def scaled(self) -> DataFrame:
        """Both splits, imputed and scaled: key, label, split and the ``features`` array."""
        s = self.split
        out = self.model.transform(s.rows.select(s.key, s.target, "split", *[col(c) for c in self.kept]))
        return out.select(s.key, s.target, "split", "features")

    def scaled_long(self) -> DataFrame:
        names = F.array(*[F.lit(c) for c in self.kept])
        z = F.arrays_zip(names.alias("feature"), F.col("features").alias("scaled"))
        return self.scaled.select(self.split.key, "split", F.inline(z))


def fit_preprocessing(split: SplitModules, approx: bool = False, corr_limit: float = PR.CORR_LIMIT,
                      vif_limit: float = PR.VIF_LIMIT) -> FittedPreprocessing:
    train = split.train

    def train_medians(feats: list[str]) -> dict[str, float]:
        m = TrainMedianImputer(featureCols=feats).fit(train)
        return dict(zip(feats, m.getMedians()))

    pruning = PR.fit_pruning(train, split.features, medians=train_medians, corr_limit=corr_limit,
                             vif_limit=vif_limit)
    kept = pruning.kept
    record = PruningRecord(featureCols=kept, auditJson=json.dumps(pruning.audit_rows()))
    imputer = TrainMedianImputer(featureCols=kept)
    scaler = IqrScaler(featureCols=kept, outputCol="features", approx=approx)
    model = Pipeline(stages=[record, imputer, scaler]).fit(train.select(*[col(c) for c in kept]))
    return FittedPreprocessing(split, pruning, model, approx)


def preprocessing(spark: SparkSession, tables_dir: str, approx: bool = False) -> FittedPreprocessing:
    return fit_preprocessing(split_modules(spark, tables_dir), approx=approx)


def save_preprocessor(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def load_preprocessor(path: str) -> PipelineModel:
    """Reload a saved preprocessor; it is applied as saved and never refitted."""
    return PipelineModel.load(path)


def saved_features(model: PipelineModel) -> list[str]:
    return model.stages[0].getFeatureCols()


def saved_audit(model: PipelineModel) -> list[tuple]:
    first = model.stages[0]
    return first.audit_rows() if isinstance(first, PruningRecord) else []


# ---------------------------------------------------------------- queries


def stratified_split_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = split_modules(spark, tables_dir)
    return s.rows.select(s.key, s.target, "split")


def prune_constant_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = split_modules(spark, tables_dir)
    res = PR.PruningResult(s.features)
    res.constant = PR.constant_on_rows(s.train, s.features)
    return res.constant_frame(spark)


def _pruning(spark: SparkSession, tables_dir: str) -> tuple[SplitModules, PR.PruningResult]:
    s = split_modules(spark, tables_dir)
    train = s.train

    def train_medians(feats):
        m = TrainMedianImputer(featureCols=feats).fit(train)
        return dict(zip(feats, m.getMedians()))

    return s, PR.fit_pruning(train, s.features, medians=train_medians)


def prune_correlated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pruning(spark, tables_dir)[1].correlation_frame(spark)


def _vif_query(spark: SparkSession, tables_dir: str, centered: bool) -> DataFrame:
    s = split_modules(spark, tables_dir)
    train = s.train
    res = PR.PruningResult(s.features)
    res.constant = PR.constant_on_rows(train, s.features)
    r = M.correlation_matrix(train, res.after_constant)
    for f, v in zip(res.after_constant, PR.max_abs_r_with_earlier(r)):
        res.correlated[f] = v is not None and v > PR.CORR_LIMIT
    feats = res.after_correlation
    med = TrainMedianImputer(featureCols=feats).fit(train)
    vifs = PR.variance_inflation(train, feats, centered=centered, medians=dict(zip(feats, med.getMedians())))
    return spark.createDataFrame(vifs, "feature string, vif double")


def variance_inflation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _vif_query(spark, tables_dir, centered=False)


def variance_inflation_centered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _vif_query(spark, tables_dir, centered=True)


def prune_vif(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pruning(spark, tables_dir)[1].vif_frame(spark)


def pruning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pruning(spark, tables_dir)[1].audit(spark)


def null_counts_by_split(split: SplitModules, features: list[str]) -> DataFrame:
    """One row per (split, feature): rows of that split where the feature is null."""
    g = split.rows.groupBy("split").agg(*[F.count_if(col(c).isNull()).alias(f"n{i}") for i, c in enumerate(features)])
    cells = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"n{i}").alias("n_null")) for i, c in enumerate(features)])
    return g.select("split", F.inline(cells))


def require_complete(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Null counts per split and kept feature, written to ``out_path``; then fails if any is not zero."""
    fitted = preprocessing(spark, tables_dir)
    return write_complete(null_counts_by_split(fitted.split, fitted.kept), output_folder(spark, "null-counts", out_path))


def write_complete(counts: DataFrame, path: str) -> DataFrame:
    """Writes null counts and returns them, or fails after writing when a feature has missing values."""
    counts.write.mode("overwrite").parquet(path)
    counts = counts.sparkSession.read.parquet(path)
    bad = counts.where(F.col("n_null") > 0).first()
    if bad:
        raise ValueError(f"{bad['feature']} has {bad['n_null']} missing values in the {bad['split']} rows; see {path}")
    return counts


def train_medians_imputer(spark: SparkSession, tables_dir: str) -> DataFrame:
    fitted = preprocessing(spark, tables_dir)
    imp = fitted.imputer
    rows = list(zip(imp.getFeatureCols(), imp.getMedians(), imp.getOrDefault(imp.counts)))
    return spark.createDataFrame(rows, "feature string, median double, n_values bigint")


def robust_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preprocessing(spark, tables_dir).scaled_long()


def robust_scale_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preprocessing(spark, tables_dir, approx=True).scaled_long()


def transform_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    fitted = preprocessing(spark, tables_dir)
    return fitted.scaled.where(F.col("split") == TEST).select("module_id", "label", "features")


def apply_saved(spark: SparkSession, model_path: str, rows: DataFrame) -> DataFrame:
    """A separate job: load the saved preprocessor and transform ``rows`` without refitting."""
    model = load_preprocessor(model_path)
    feats = saved_features(model)
    return model.transform(rows.select(*[c for c in rows.columns if c not in feats],
                                       *[col(c) for c in feats if c in rows.columns]))


def apply_saved_preprocessor(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    fitted = preprocessing(spark, tables_dir)
    path = save_preprocessor(fitted.model, output_folder(spark, "preprocessor", model_path))
    test = fitted.split.test.select("module_id", "label", *[col(c) for c in fitted.kept])
    return apply_saved(spark, path, test).select("module_id", "label", "features")


# ------------------------------------------------------- oversampling and model inputs


def oversample(fitted: FittedPreprocessing, approx: bool = False, seed: int = SEED, k: int = 5) -> DataFrame:
    """SMOTE over the scaled train rows (row_id = module_id)."""
    train = fitted.scaled.where(F.col("split") == TRAIN).select(
        F.col("module_id").alias("row_id"), "label", "features")
    return smote(train, key="row_id", target="label", features="features", k=k, seed=seed, approx=approx)


@dataclass
class ModelInputs:
    """Balanced train rows and untouched test rows, stored once for every later fit."""

    fitted: FittedPreprocessing
    rows: DataFrame  # row_id, split, label, is_synthetic, features

    @property
    def features(self) -> list[str]:
        return self.fitted.kept

    @property
    def train(self) -> DataFrame:
        return self.rows.where(F.col("split") == TRAIN)

    @property
    def test(self) -> DataFrame:
        return self.rows.where(F.col("split") == TEST)


def model_inputs(spark: SparkSession, tables_dir: str, seed: int = SEED, model_path: str | None = None) -> ModelInputs:
    """Model-ready rows of the module table, see ``inputs_of``."""
    return inputs_of(split_modules(spark, tables_dir), seed, model_path)


def inputs_of(split: SplitModules, seed: int = SEED, model_path: str | None = None) -> ModelInputs:
    """Model-ready rows by a preprocessor fitted here, or by the saved one at ``model_path``."""
    fitted = FittedPreprocessing(split, None, load_preprocessor(model_path)) if model_path else fit_preprocessing(split)
    train = oversample(fitted, seed=seed).select("row_id", F.lit(TRAIN).alias("split"), "label", "is_synthetic",
                                                 "features")
    test = fitted.scaled.where(F.col("split") == TEST).select(
        F.col("module_id").alias("row_id"), F.lit(TEST).alias("split"), "label", F.lit(False).alias("is_synthetic"),
        "features")
    return ModelInputs(fitted, stored(train.unionByName(test)))


def balance_report(split: SplitModules, resampled: DataFrame, n_features: int) -> DataFrame:
    """Rows per class before and after oversampling and in the test set."""
    before = split.train.select(F.lit("train_before").alias("stage"), "label")
    after = resampled.select(F.lit("train_after").alias("stage"), "label")
    test = split.test.select(F.lit("test").alias("stage"), "label")
    return (before.unionByName(after).unionByName(test).groupBy("stage", "label")
            .agg(F.count(F.lit(1)).alias("n_rows")).withColumn("n_features", F.lit(n_features).cast("int")))


def smote_oversample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return oversample(preprocessing(spark, tables_dir))


def smote_approx_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return oversample(preprocessing(spark, tables_dir), approx=True)


def fit_resample_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_inputs(spark, tables_dir).train.select("row_id", "label", "is_synthetic", "features")


def prepare_model_inputs(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         model_path: str | None = None) -> DataFrame:
    """The preprocessing job: writes ``train``, ``test`` and ``balance`` under ``out_dir`` and returns train and test rows.

    The fitted preprocessor is saved too if ``model_path`` is given.
    """
    return write_inputs(model_inputs(spark, tables_dir), output_folder(spark, "model-inputs", out_dir), model_path)


def write_inputs(inputs: ModelInputs, out_dir: str, model_path: str | None = None) -> DataFrame:
    """Writes model inputs and their class balance as ``prepare_model_inputs`` does; returns train and test rows."""
    spark = inputs.rows.sparkSession
    inputs.train.write.mode("overwrite").parquet(f"{out_dir}/train")
    inputs.test.write.mode("overwrite").parquet(f"{out_dir}/test")
    train, test = spark.read.parquet(f"{out_dir}/train"), spark.read.parquet(f"{out_dir}/test")
    balance_report(inputs.fitted.split, train, len(inputs.features)).write.mode("overwrite").parquet(f"{out_dir}/balance")
    if model_path:
        save_preprocessor(inputs.fitted.model, model_path)
    return train.unionByName(test)


def split_balance_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = model_inputs(spark, tables_dir)
    return balance_report(inputs.fitted.split, inputs.train, len(inputs.features))
