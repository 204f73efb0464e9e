"""Exploratory profile of a module table, as tables rather than charts.

Every profile is a partial + final aggregate: rows are combined map-side and
only per-group (or per-column) state crosses the shuffle. Windows are applied
only to already-grouped rows (one row per class or dataset), never to data rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

import numpy as np

from faultline.operators.quantiles import exact_quantiles
from faultline.functions.columns import col, numeric_columns
from faultline.operators import moments as M
from faultline.session import stored

HISTOGRAM_FEATURES = ("loc", "v_g", "ev_g", "iv_g")
HISTOGRAM_BINS = 40


def table_overview(df: DataFrame) -> DataFrame:
    """Rows, columns, number of numeric columns and the column names in order."""
    numeric = len(numeric_columns(df))
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows",
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
        F.lit(numeric).cast("int").alias("n_numeric_columns"),
        F.array(*[F.lit(c) for c in df.columns]).cast(T.ArrayType(T.StringType())).alias("column_names"),
    )


def preview(df: DataFrame, key: str = "module_id", n: int = 5) -> DataFrame:
    """The first ``n`` rows by key (a top-n report: a limit is the feature)."""
    return df.orderBy(col(key)).limit(n)


def module_counts(df: DataFrame, target: str = "label") -> DataFrame:
    """Modules per dataset and class, per dataset, and per class, counted in one pass: (level, dataset, label, n_rows)."""
    keys = df.select("dataset", col(target).alias("label"))
    return keys.groupingSets([["dataset", "label"], ["dataset"], ["label"]], "dataset", "label").agg(
        F.grouping_id().alias("level"), F.count(F.lit(1)).alias("n_rows"))


#: What ``level`` says a row of ``module_counts`` counts.
DATASET_AND_CLASS, DATASET, CLASS = 0, 1, 2


def _level(counts: DataFrame, level: int) -> DataFrame:
    return counts.where(F.col("level") == level)


def label_distribution(counts: DataFrame) -> DataFrame:
    """Modules per class and their share of all (window over the grouped rows only)."""
    total = F.sum("n_rows").over(Window.partitionBy())
    return _level(counts, CLASS).select("label", "n_rows", (F.col("n_rows") / total).alias("fraction"))


def dataset_counts(counts: DataFrame) -> DataFrame:
    """Modules per dataset."""
    return _level(counts, DATASET).select("dataset", "n_rows")


def label_counts_by_dataset(counts: DataFrame) -> DataFrame:
    """Modules per dataset and class, with the size of the dataset."""
    size = F.sum("n_rows").over(Window.partitionBy("dataset"))
    return _level(counts, DATASET_AND_CLASS).select("dataset", "label", "n_rows", size.alias("dataset_rows"))


def describe_numeric(df: DataFrame, exclude: tuple[str, ...] = ("module_id",)) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max of every numeric column."""
    cols = [c for c in numeric_columns(df) if c not in exclude]
    stats = []
    for c in cols:
        x = col(c).cast("double")
        stats.append(F.struct(
            F.lit(c).alias("column_name"), F.count(x).alias("count"), F.avg(x).alias("mean"),
            F.stddev_samp(x).alias("std"), F.min(x).alias("min"), F.max(x).alias("max"),
        ))
    wide = df.agg(*[s.alias(f"s{i}") for i, s in enumerate(stats)])
    long = wide.select(F.inline(F.array(*[F.col(f"s{i}") for i in range(len(stats))])))
    # Quartiles in bounded passes (no task gathers a whole column); p rows join back.
    qs = exact_quantiles(df, cols, [0.25, 0.5, 0.75]).groupBy(F.col("column").alias("column_name")).agg(
        *[F.max(F.when(F.col("prob") == p, F.col("value"))).alias(n)
          for p, n in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"))])
    return long.join(qs, "column_name", "left").select(
        "column_name", "count", "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min", "q25", "q50", "q75", "max",
    )


def positive_rate_by_dataset(counts: DataFrame) -> DataFrame:
    """Datasets ranked by their share of defective modules."""
    labelled = _level(counts, DATASET_AND_CLASS).where(F.col("label").isNotNull())
    rate = F.sum(F.col("label") * F.col("n_rows")).cast("double") / F.sum("n_rows")
    rank = F.row_number().over(Window.orderBy(F.desc("defect_rate"), F.asc("dataset")))
    return labelled.groupBy("dataset").agg(rate.alias("defect_rate")).select("dataset", "defect_rate", rank.cast("int").alias("rank"))


def histogram_bounds(df: DataFrame, features: list[str]) -> dict[str, tuple[float, float]]:
    """Min and max of each feature (equal bounds widened by 0.5 each way); one small aggregate."""
    row = df.agg(*[F.struct(F.min(col(c)).alias("lo"), F.max(col(c)).alias("hi")).alias(f"b{i}")
                   for i, c in enumerate(features)]).first()
    out = {}
    for i, c in enumerate(features):
        lo, hi = row[f"b{i}"]["lo"], row[f"b{i}"]["hi"]
        if lo is None:
            continue
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        out[c] = (float(lo), float(hi))
    return out


def feature_histograms(df: DataFrame, features=HISTOGRAM_FEATURES, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width histograms with every bin present; the last bin is closed."""
    spark = df.sparkSession
    present = [c for c in features if c in df.columns]
    bounds = histogram_bounds(df, present)
    schema = "feature string, bin int, lower double, upper double, n_rows bigint"
    if not bounds:
        return spark.createDataFrame([], schema)
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), col(c).cast("double").alias("x")) for c in bounds
    ]))
    values = df.select(stack.alias("p")).select("p.feature", "p.x").where(F.col("x").isNotNull())
    lo = F.coalesce(*[F.when(F.col("feature") == c, F.lit(b[0])) for c, b in bounds.items()])
    hi = F.coalesce(*[F.when(F.col("feature") == c, F.lit(b[1])) for c, b in bounds.items()])
    w = (hi - lo) / bins
    raw_bin = F.floor((F.col("x") - lo) / w).cast("int")
    binned = values.select("feature", F.greatest(F.least(raw_bin, F.lit(bins - 1)), F.lit(0)).alias("bin"))
    counts = binned.groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("n_rows"))
    grid_rows = []
    for c, (a, b) in bounds.items():
        width = (b - a) / bins
        for k in range(bins):
            grid_rows.append((c, k, a + k * width, b if k == bins - 1 else a + (k + 1) * width))
    grid = spark.createDataFrame(grid_rows, "feature string, bin int, lower double, upper double")
    # The grid has a fixed size (features x bins), so broadcasting it is always safe.
    return (F.broadcast(grid).join(counts, ["feature", "bin"], "left")
            .select("feature", "bin", "lower", "upper", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")))


def correlation_pairs(df: DataFrame, features: list[str]) -> DataFrame:
    """Long table (feature_a, feature_b, r) for all ordered pairs, diagonal included.

    The matrix comes from ``moments.correlation_matrix`` (a Gram-matrix pass
    with O(p^2) state per task, or pairwise statistics when values are
    missing); only the p x p result is turned back into a table.
    """
    r = M.correlation_matrix(df, features)
    rows = [(a, b, None if np.isnan(r[i, j]) else float(r[i, j]))
            for i, a in enumerate(features) for j, b in enumerate(features)]
    return df.sparkSession.createDataFrame(rows, "feature_a string, feature_b string, r double")


def dataset_summary(df: DataFrame, target: str = "label", size: str = "loc", complexity: str = "v_g") -> DataFrame:
    """Module count, defect rate (3 decimals, half-even), median size and complexity per dataset."""
    g = df.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n_modules"), F.avg(col(target).cast("double")).alias("rate"))
    # Per-dataset medians in bounded passes: a dataset holding most rows is not gathered in one task.
    med = exact_quantiles(df, [size, complexity], [0.5], groups=["dataset"]).groupBy("dataset").agg(
        F.max(F.when(F.col("column") == size, F.col("value"))).alias("loc_median"),
        F.max(F.when(F.col("column") == complexity, F.col("value"))).alias("vg_median"))
    g = g.join(med, "dataset", "left")
    rank = F.row_number().over(Window.orderBy(F.desc("rate"), F.asc("dataset")))
    return g.select("dataset", "n_modules", F.bround("rate", 3).alias("defect_rate"),
                    "loc_median", "vg_median", rank.cast("int").alias("rank"))


def dataset_summary_approx(df: DataFrame, target: str = "label", size: str = "loc",
                           complexity: str = "v_g", accuracy: int = 10000) -> DataFrame:
    """As ``dataset_summary`` with approximate medians: a data value within rank error n/accuracy.

    The sketch has fixed size per group, so a dataset holding a third of all
    rows costs the same memory as a small one.
    """
    return df.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n_modules"), F.avg(col(target).cast("double")).alias("defect_rate"),
        F.percentile_approx(col(size), 0.5, accuracy).alias("loc_median"),
        F.percentile_approx(col(complexity), 0.5, accuracy).alias("vg_median"),
    )


def profile_sections(df: DataFrame, features: list[str], target: str = "label") -> DataFrame:
    """The whole profile as one long table (section, key, metric, value)."""
    def melt(section: str, frame: DataFrame, key: Column, metrics: list[str]) -> DataFrame:
        return frame.select(F.lit(section).alias("section"), key.cast("string").alias("key"),
                            F.explode(F.array(*[
                                F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                                for m in metrics])).alias("kv")).select("section", "key", "kv.metric", "kv.value")

    ov = table_overview(df)
    counts = stored(module_counts(df, target))
    parts = [
        melt("overview", ov, F.lit("table"), ["n_rows", "n_columns", "n_numeric_columns"]),
        melt("label_distribution", label_distribution(counts), F.col("label"), ["n_rows", "fraction"]),
        melt("dataset_counts", dataset_counts(counts), F.col("dataset"), ["n_rows"]),
        melt("describe", describe_numeric(df), F.col("column_name"),
             ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]),
        melt("histogram", feature_histograms(df), F.concat_ws("#", "feature", "bin"), ["lower", "upper", "n_rows"]),
        melt("correlation", correlation_pairs(df, features), F.concat_ws("|", "feature_a", "feature_b"), ["r"]),
        melt("dataset_summary", dataset_summary(df, target), F.col("dataset"),
             ["n_modules", "defect_rate", "loc_median", "vg_median", "rank"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
