"""Train-fitted median imputation and interquartile-range scaling as pyspark.ml stages.

Both are ``Estimator``/``Model`` pairs whose fitted state lives in ``Param``s,
so a ``PipelineModel`` of them saves and loads with Spark ML persistence and
re-applies without refitting. Fitting is one aggregate over the train rows
(exact ``percentile`` by default; ``approx=True`` swaps in fixed-size
``percentile_approx`` sketches for very high-cardinality features). Applying
is a projection, so the holdout transform never shuffles.

Spark's own ``Imputer`` (median) and ``RobustScaler`` use approximate
quantiles without interpolation and treat a zero IQR differently, so they
are not used here.
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions.columns import col
from faultline.operators.quantiles import counted_quantiles


def _fcol(df: DataFrame, name: str):
    """The feature as double, or null when the input lacks it."""
    return col(name).cast("double") if name in df.columns else F.lit(None).cast("double")


class _HasFeatureCols(Params):
    featureCols = Param(Params._dummy(), "featureCols", "feature columns, in order",
                        typeConverter=TypeConverters.toListString)

    def getFeatureCols(self) -> list[str]:
        return self.getOrDefault(self.featureCols)


class _HasQuantileMode(Params):
    approx = Param(Params._dummy(), "approx", "use approximate quantiles", typeConverter=TypeConverters.toBoolean)
    accuracy = Param(Params._dummy(), "accuracy", "percentile_approx accuracy", typeConverter=TypeConverters.toInt)


class TrainMedianImputer(Estimator, _HasFeatureCols, _HasQuantileMode, DefaultParamsReadable, DefaultParamsWritable):
    """Learns each feature's median over the non-null fitting rows; the model fills nulls with it."""

    @keyword_only
    def __init__(self, *, featureCols=None, approx=False, accuracy=10000):
        super().__init__()
        self._setDefault(approx=False, accuracy=10000)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "TrainMedianImputerModel":
        feats = self.getFeatureCols()
        approx = self.getOrDefault(self.approx)
        acc = self.getOrDefault(self.accuracy)
        if approx:
            aggs = []
            for i, c in enumerate(feats):
                x = _fcol(df, c)
                aggs += [F.percentile_approx(x, 0.5, acc).cast("double").alias(f"m{i}"), F.count(x).alias(f"n{i}")]
            r = df.agg(*aggs).first() if feats else None
            medians = [None if r[f"m{i}"] is None else float(r[f"m{i}"]) for i in range(len(feats))]
            counts = [int(r[f"n{i}"]) for i in range(len(feats))]
        else:
            exact = counted_quantiles(df.select(*[_fcol(df, c).alias(c) for c in feats]), feats, [0.5])
            medians = [exact[c][1][0] for c in feats]
            counts = [exact[c][0] for c in feats]
        return TrainMedianImputerModel(featureCols=feats, medians=[m for m in medians],
                                       counts=counts)


class TrainMedianImputerModel(Model, _HasFeatureCols, DefaultParamsReadable, DefaultParamsWritable):
    medians = Param(Params._dummy(), "medians", "fill value per feature (null when unseen)")
    counts = Param(Params._dummy(), "counts", "non-null fitting values per feature")

    @keyword_only
    def __init__(self, *, featureCols=None, medians=None, counts=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def getMedians(self) -> list[float | None]:
        return list(self.getOrDefault(self.medians))

    def _transform(self, df: DataFrame) -> DataFrame:
        fill = dict(zip(self.getFeatureCols(), self.getMedians()))
        out = []
        for c in df.columns:
            if c in fill and fill[c] is not None:
                out.append(F.coalesce(col(c).cast("double"), F.lit(float(fill[c]))).alias(c))
            else:
                out.append(col(c))
        missing = [c for c in fill if c not in df.columns]
        out += [F.lit(fill[c]).cast("double").alias(c) for c in missing]
        return df.select(*out)


class IqrScaler(Estimator, _HasFeatureCols, _HasQuantileMode, DefaultParamsReadable, DefaultParamsWritable):
    """(x - median) / (Q3 - Q1) with train quartiles interpolated at p(n - 1); a zero IQR divides by 1."""

    outputCol = Param(Params._dummy(), "outputCol", "array column of scaled features",
                      typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, featureCols=None, outputCol="features", approx=False, accuracy=10000):
        super().__init__()
        self._setDefault(outputCol="features", approx=False, accuracy=10000)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "IqrScalerModel":
        feats = self.getFeatureCols()
        approx = self.getOrDefault(self.approx)
        acc = self.getOrDefault(self.accuracy)
        if approx:
            aggs = [F.percentile_approx(_fcol(df, c), [0.25, 0.5, 0.75], acc).alias(f"q{i}")
                    for i, c in enumerate(feats)]
            r = df.agg(*aggs).first() if feats else None
        else:
            exact = counted_quantiles(df.select(*[_fcol(df, c).alias(c) for c in feats]), feats, [0.25, 0.5, 0.75])
            r = {f"q{i}": exact[c][1] for i, c in enumerate(feats)}
        q1, med, q3 = [], [], []
        for i in range(len(feats)):
            qs = r[f"q{i}"]
            if qs is None or qs[1] is None:
                q1.append(None), med.append(None), q3.append(None)
            else:
                q1.append(float(qs[0])), med.append(float(qs[1])), q3.append(float(qs[2]))
        return IqrScalerModel(featureCols=feats, outputCol=self.getOrDefault(self.outputCol),
                              lowerQuartiles=q1, centers=med, upperQuartiles=q3)


class IqrScalerModel(Model, _HasFeatureCols, DefaultParamsReadable, DefaultParamsWritable):
    outputCol = Param(Params._dummy(), "outputCol", "array column of scaled features",
                      typeConverter=TypeConverters.toString)
    lowerQuartiles = Param(Params._dummy(), "lowerQuartiles", "train Q1 per feature")
    centers = Param(Params._dummy(), "centers", "train median per feature")
    upperQuartiles = Param(Params._dummy(), "upperQuartiles", "train Q3 per feature")

    @keyword_only
    def __init__(self, *, featureCols=None, outputCol="features", lowerQuartiles=None, centers=None,
                 upperQuartiles=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def statistics(self) -> list[tuple[str, float | None, float | None, float | None]]:
        return list(zip(self.getFeatureCols(), self.getOrDefault(self.lowerQuartiles),
                        self.getOrDefault(self.centers), self.getOrDefault(self.upperQuartiles)))

    def scaled_columns(self, df: DataFrame) -> list:
        out = []
        for name, q1, m, q3 in self.statistics():
            x = _fcol(df, name)
            if m is None:
                out.append(F.lit(None).cast("double"))
                continue
            scale = (q3 - q1) if q3 != q1 else 1.0
            out.append((x - F.lit(m)) / F.lit(scale))
        return out

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.getOrDefault(self.outputCol), F.array(*self.scaled_columns(df)))


class PruningRecord(Transformer, _HasFeatureCols, DefaultParamsReadable, DefaultParamsWritable):
    """Carries the kept feature list and the pruning audit inside a saved pipeline; transforms nothing."""

    auditJson = Param(Params._dummy(), "auditJson", "pruning audit rows as JSON",
                      typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, featureCols=None, auditJson="[]"):
        super().__init__()
        self._setDefault(auditJson="[]")
        self._set(**self._input_kwargs)

    def audit_rows(self) -> list[tuple]:
        raw = self.getOrDefault(self.auditJson) if self.isDefined(self.auditJson) else "[]"
        return [tuple(r) for r in json.loads(raw or "[]")]

    def _transform(self, df: DataFrame) -> DataFrame:
        return df
