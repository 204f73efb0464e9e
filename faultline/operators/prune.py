"""Feature pruning fitted on train rows: constant, correlated and high-VIF features.

Each decision is a fit over one small aggregate of the train rows and a
projection for both splits. The VIF loop scans the data once: every round
works on a sub-matrix of the same Gram matrix on the driver (p x p numbers).
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from faultline.operators import moments as M

CORR_LIMIT = 0.95
VIF_LIMIT = 10.0


def constant_on_rows(df: DataFrame, features: list[str], moments: M.Moments | None = None) -> dict[str, bool]:
    """True where the values take at most one distinct value, null counting as a value."""
    m = moments or M.column_moments(df, features)
    return {c: bool(one) for c, one in zip(features, (m.count == 0) | ((m.lo == m.hi) & (m.count == m.n)))}


def max_abs_r_with_earlier(r: np.ndarray) -> list[float | None]:
    out = []
    for j in range(r.shape[0]):
        prev = np.abs(r[:j, j])
        prev = prev[~np.isnan(prev)]
        out.append(float(prev.max()) if prev.size else None)
    return out


def vif_from_gram(g: np.ndarray, centered: bool = False) -> np.ndarray:
    """VIF of each feature from a (centred or uncentred) cross-product matrix.

    The matrix is scaled to a unit diagonal first (features span orders of
    magnitude); VIF_j is then 1 / (1 - R_j^2) = 1 / RSS_j of the scaled
    regression of feature j on the others. An exact dependency gives +inf; a
    zero-variance feature (centred) gives NaN.
    """
    p = g.shape[0]
    out = np.full(p, np.nan)
    if p == 0:
        return out
    d = np.sqrt(np.clip(np.diag(g), 0, None))
    ok = d > 0
    if p == 1:
        out[ok] = 1.0
        return out
    s = np.zeros_like(g)
    with np.errstate(divide="ignore", invalid="ignore"):
        s[np.ix_(ok, ok)] = g[np.ix_(ok, ok)] / np.outer(d[ok], d[ok])
    idx = np.arange(p)
    for j in range(p):
        if not ok[j]:
            continue
        others = idx[(idx != j) & ok]
        if others.size == 0:
            out[j] = 1.0
            continue
        a = s[np.ix_(others, others)]
        b = s[others, j]
        beta, *_ = np.linalg.lstsq(a, b, rcond=1e-13)
        rss = 1.0 - float(b @ beta)
        out[j] = np.inf if rss <= 1e-12 else 1.0 / rss
    return out


@dataclass
class PruningResult:
    """Every pruning decision, in feature order."""

    features: list[str]
    constant: dict[str, bool] = field(default_factory=dict)
    max_abs_r: dict[str, float | None] = field(default_factory=dict)
    correlated: dict[str, bool] = field(default_factory=dict)
    vif_rounds: list[tuple[int, str, float]] = field(default_factory=list)
    vif_start: dict[str, float] = field(default_factory=dict)

    @property
    def after_constant(self) -> list[str]:
        return [f for f in self.features if not self.constant.get(f)]

    @property
    def after_correlation(self) -> list[str]:
        return [f for f in self.after_constant if not self.correlated.get(f)]

    @property
    def kept(self) -> list[str]:
        gone = {f for _, f, _ in self.vif_rounds}
        return [f for f in self.after_correlation if f not in gone]

    def audit_rows(self) -> list[tuple]:
        vif_by = {f: v for _, f, v in self.vif_rounds}
        rows = []
        for pos, f in enumerate(self.features, start=1):
            if self.constant.get(f):
                rows.append((f, pos, "dropped", "constant", None))
            elif self.correlated.get(f):
                rows.append((f, pos, "dropped", "correlation", self.max_abs_r.get(f)))
            elif f in vif_by:
                rows.append((f, pos, "dropped", "vif", float(vif_by[f])))
            else:
                rows.append((f, pos, "kept", None, None))
        return rows

    def audit(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            self.audit_rows(), "feature string, position int, decision string, step string, statistic double")

    def constant_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([(f, i + 1, bool(self.constant[f])) for i, f in enumerate(self.features)],
                                     "feature string, position int, dropped boolean")

    def correlation_frame(self, spark: SparkSession) -> DataFrame:
        pos = {f: i + 1 for i, f in enumerate(self.features)}
        return spark.createDataFrame(
            [(f, pos[f], self.max_abs_r[f], bool(self.correlated[f])) for f in self.after_constant],
            "feature string, position int, max_abs_r double, dropped boolean")

    def vif_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([(r, f, float(v)) for r, f, v in self.vif_rounds],
                                     "round int, feature string, vif double")


def vif_rounds(g: np.ndarray, names: list[str], limit: float = VIF_LIMIT,
               centered: bool = False) -> list[tuple[int, str, float]]:
    """Drop the largest VIF (inf largest, ties to the earliest) while it exceeds ``limit``."""
    alive = list(range(len(names)))
    rounds = []
    while len(alive) > 1:
        v = vif_from_gram(g[np.ix_(alive, alive)], centered)
        v = np.where(np.isnan(v), -np.inf, v)
        k = int(np.argmax(v))  # first maximum: ties go to the earliest feature
        if not v[k] > limit:
            break
        rounds.append((len(rounds) + 1, names[alive[k]], float(v[k])))
        del alive[k]
    return rounds


def fit_pruning(train: DataFrame, features: list[str], medians=None,
                corr_limit: float = CORR_LIMIT, vif_limit: float = VIF_LIMIT) -> PruningResult:
    """Constant, then correlation, then VIF decisions, all on the given (train) rows.

    ``medians`` (a dict, or a callable taking the VIF candidates and returning
    one) fill nulls before the VIF Gram matrix: the train medians. They are asked
    for only where a candidate has nulls.
    """
    res = PruningResult(list(features))
    moments = M.column_moments(train, features)
    res.constant = constant_on_rows(train, features, moments)
    cand = res.after_constant
    r = M.correlation_matrix(train, cand, moments.of(cand))
    mar = max_abs_r_with_earlier(r)
    for f, v in zip(cand, mar):
        res.max_abs_r[f] = v
        res.correlated[f] = v is not None and v > corr_limit
    vif_feats = res.after_correlation
    if vif_feats:
        fill = None
        known = moments.of(vif_feats)
        if callable(medians):
            gaps = [f for f, n in zip(vif_feats, known.count) if n < known.n]
            medians = medians(gaps) if gaps else None
        if medians is not None:
            fill = np.array([np.nan if medians.get(f) is None else medians[f] for f in vif_feats], dtype=float)
        g = M.gram(train, vif_feats, fill=fill, moments=known)
        res.vif_start = dict(zip(vif_feats, vif_from_gram(g.uncentered)))
        res.vif_rounds = vif_rounds(g.uncentered, vif_feats, vif_limit)
    return res


def variance_inflation(rows: DataFrame, features: list[str], centered: bool = False,
                       medians: dict[str, float] | None = None) -> list[tuple[str, float | None]]:
    """(feature, vif) for each feature regressed on all the others."""
    if not features:
        return []
    fill = None
    if medians is not None:
        fill = np.array([np.nan if medians.get(f) is None else medians[f] for f in features], dtype=float)
    g = M.gram(rows, features, fill=fill)
    v = vif_from_gram(g.centered if centered else g.uncentered, centered)
    return [(f, None if np.isnan(x) else float(x)) for f, x in zip(features, v)]
