"""Column moments and cross-product (Gram) matrices, computed as map-side partials.

``column_moments`` is one aggregate (count, mean, min, max per column).
``centered_cross_products`` is a second pass: every task folds its rows into a
p x p matrix of centred cross products with NumPy, emits only the upper
triangle, and a small ``groupBy`` sums the per-task partials. Only O(p^2)
numbers per task cross the shuffle and O(p^2) reach the driver, whatever the
row count; centring by the exact means (first pass) keeps the sums stable for
features spanning several orders of magnitude.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions.columns import col


def pearson(a, b):
    """Pearson r over rows where both are non-null; null when undefined (never NaN)."""
    sxy, sxx, syy = F.regr_sxy(a, b), F.regr_sxx(a, b), F.regr_syy(a, b)
    return F.when((sxx > 0) & (syy > 0), F.greatest(F.least(sxy / F.sqrt(sxx * syy), F.lit(1.0)), F.lit(-1.0)))


@dataclass
class Moments:
    features: list[str]
    n: int
    count: np.ndarray
    mean: np.ndarray
    lo: np.ndarray
    hi: np.ndarray

    @property
    def complete(self) -> bool:
        return bool(np.all(self.count == self.n))

    @property
    def constant(self) -> np.ndarray:
        """True where the non-null values take at most one value."""
        return (self.count == 0) | (self.lo == self.hi)

    def of(self, features: list[str]) -> Moments:
        """The moments of some of the features, in the order given."""
        at = [self.features.index(f) for f in features]
        return Moments(features, self.n, *[x[at] for x in (self.count, self.mean, self.lo, self.hi)])


def column_moments(df: DataFrame, features: list[str]) -> Moments:
    aggs = [F.count(F.lit(1)).alias("__n")]
    for i, c in enumerate(features):
        x = col(c).cast("double")
        aggs += [F.count(x).alias(f"c{i}"), F.avg(x).alias(f"m{i}"), F.min(x).alias(f"lo{i}"),
                 F.max(x).alias(f"hi{i}")]
    r = df.agg(*aggs).first()

    def arr(prefix):
        return np.array([np.nan if r[f"{prefix}{i}"] is None else float(r[f"{prefix}{i}"])
                         for i in range(len(features))], dtype=float)

    return Moments(features, int(r["__n"]), np.array([r[f"c{i}"] for i in range(len(features))], dtype=np.int64),
                   arr("m"), arr("lo"), arr("hi"))


def cross_products(df: DataFrame, features: list[str], centers: np.ndarray,
                   fill: np.ndarray | None = None) -> tuple[int, np.ndarray, np.ndarray]:
    """Rows n, sums s_i = sum(x_i - c_i) and cross products sum (x_i - c_i)(x_j - c_j).

    Nulls (and NaN) are replaced by ``fill`` (default: the centre) before centring.
    """
    p = len(features)
    centers = np.asarray(centers, dtype=float)
    fill_values = centers if fill is None else np.asarray(fill, dtype=float)
    names = [f"x{i}" for i in range(p)]
    rows = df.select(*[col(c).cast("double").alias(names[i]) for i, c in enumerate(features)])
    iu = np.triu_indices(p)

    def fold(batches):
        acc = np.zeros((p, p))
        lin = np.zeros(p)
        n = 0
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = pdf[names].to_numpy(dtype=float, na_value=np.nan)
            x = np.where(np.isnan(x), fill_values, x) - centers
            acc += x.T @ x
            lin += x.sum(axis=0)
            n += len(pdf)
        if n:
            i = np.concatenate([iu[0], np.arange(p), [-1]]).astype(np.int32)
            j = np.concatenate([iu[1], np.full(p, -1), [-1]]).astype(np.int32)
            v = np.concatenate([acc[iu], lin, [float(n)]])
            yield pd.DataFrame({"i": i, "j": j, "s": v})

    partial = rows.mapInPandas(fold, "i int, j int, s double")
    total = partial.groupBy("i", "j").agg(F.sum("s").alias("s")).collect()
    c = np.zeros((p, p))
    lin = np.zeros(p)
    n = 0
    for r in total:
        i, j, v = r["i"], r["j"], r["s"]
        if i == -1:
            n = int(round(v))
        elif j == -1:
            lin[i] = v
        else:
            c[i, j] = v
            c[j, i] = v
    return n, lin, c


@dataclass
class Gram:
    """Second-order statistics of a set of features over a set of rows."""

    moments: Moments
    n: int
    mean: np.ndarray
    centered: np.ndarray  # sum (x_i - mean_i)(x_j - mean_j)
    uncentered: np.ndarray  # sum x_i x_j

    def correlation(self) -> np.ndarray:
        """Pearson r; NaN where a feature has zero variance (constant per min/max)."""
        d = np.sqrt(np.clip(np.diag(self.centered), 0, None))
        with np.errstate(divide="ignore", invalid="ignore"):
            r = self.centered / np.outer(d, d)
        bad = self.moments.constant | (d == 0)
        r[bad, :] = np.nan
        r[:, bad] = np.nan
        return np.clip(r, -1.0, 1.0)


def gram(df: DataFrame, features: list[str], fill: np.ndarray | None = None, moments: Moments | None = None) -> Gram:
    """Moments pass, unless they are known, then one cross-product pass centred at the means."""
    m = moments or column_moments(df, features)
    centers = np.where(np.isnan(m.mean), 0.0, m.mean)
    if fill is not None:
        fill = np.where(np.isnan(np.asarray(fill, dtype=float)), centers, fill)
    n, lin, c = cross_products(df, features, centers, fill)
    if n == 0:
        z = np.zeros((len(features), len(features)))
        return Gram(m, 0, centers, z, z)
    mean = centers + lin / n
    centered = c - np.outer(lin, lin) / n
    uncentered = c + np.outer(centers, lin) + np.outer(lin, centers) + n * np.outer(centers, centers)
    return Gram(m, n, mean, centered, uncentered)


def correlation_matrix(df: DataFrame, features: list[str], moments: Moments | None = None) -> np.ndarray:
    """Pearson r of all feature pairs on pairwise-complete rows; NaN where undefined.

    Null-free rows use the Gram-matrix path (two passes, O(p^2) per task);
    rows with nulls fall back to one aggregate of pairwise statistics.
    """
    p = len(features)
    if p == 0:
        return np.zeros((0, 0))
    m = moments or column_moments(df, features)
    if m.complete:
        g = gram(df, features, moments=m)
        r = g.correlation()
        np.fill_diagonal(r, np.where(m.constant, np.nan, 1.0))
        return r
    exprs = []
    for i in range(p):
        for j in range(i + 1, p):
            exprs.append(pearson(col(features[i]).cast("double"), col(features[j]).cast("double")).alias(f"r{i}_{j}"))
    exprs.append(F.count(F.lit(1)).alias("__n"))
    for i in range(p):
        exprs.append(F.var_samp(col(features[i]).cast("double")).alias(f"v{i}"))
    row = df.agg(*exprs).first()
    r = np.full((p, p), np.nan)
    for i in range(p):
        v = row[f"v{i}"]
        r[i, i] = 1.0 if v is not None and v > 0 else np.nan
        for j in range(i + 1, p):
            x = row[f"r{i}_{j}"]
            r[i, j] = r[j, i] = np.nan if x is None else x
    return r
