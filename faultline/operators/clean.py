"""Cleaning of the combined module table.

The steps run in a fixed order: drop repeated rows, turn NaN and infinities
into nulls, drop columns with no value, drop mostly-missing numeric columns,
fill gaps with whole-table medians, and drop numeric columns left with a
single value.

Scale notes: the deduplication is the only shuffle. Every column decision
comes from ONE fused aggregate over the deduplicated rows (counts, min, max
and exact median per column), so only a single row of statistics reaches the
driver; the final table is a single projection of the deduplicated rows.
Exact medians keep a map of distinct values per column; for very
high-cardinality columns use the approximate variants in ``profile``/``scale``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions.columns import col, double_columns, finite_or_null, INF
from faultline.operators.quantiles import counted_quantiles, quantile_values
from faultline.session import stored

#: Columns the cleaning job never drops or changes.
PROTECTED = ("module_id", "dataset", "label")

SPARSE_LIMIT = 0.8


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Keep one copy of rows equal in every column.

    Spark's grouping normalises floating keys, so null matches null, NaN
    matches NaN and 0.0 matches -0.0. The aggregate combines map-side, so a
    row repeated millions of times collapses before the shuffle.
    """
    return df.dropDuplicates()


#: How many equal rows a distinct row stands for.
COPIES = "n_copies"


def distinct_rows(df: DataFrame) -> DataFrame:
    """As ``drop_duplicate_rows``, with the number of equal rows in ``COPIES``, so that nothing is read twice to count them."""
    return df.groupBy(*[col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias(COPIES))


def duplicate_report(distinct: DataFrame) -> DataFrame:
    """One row for the result of ``distinct_rows``: rows in, rows kept, rows removed."""
    counts = distinct.agg(F.coalesce(F.sum(COPIES), F.lit(0)).alias("rows_in"), F.count(F.lit(1)).alias("rows_out"))
    return counts.withColumn("rows_removed", F.col("rows_in") - F.col("rows_out"))


def null_non_finite(df: DataFrame) -> DataFrame:
    """NaN, +inf and -inf become null in every floating column; other columns unchanged."""
    doubles = set(double_columns(df))
    return df.select(
        *[finite_or_null(col(c)).alias(c) if c in doubles else col(c) for c in df.columns]
    )


def empty_columns(df: DataFrame, protected=PROTECTED) -> DataFrame:
    """Columns (any type) with no non-null value, NaN and infinities counted as null."""
    doubles = set(double_columns(df))
    cols = [c for c in df.columns if c not in protected]
    stats = df.agg(*[
        F.count(finite_or_null(col(c)) if c in doubles else col(c)).alias(f"n{i}")
        for i, c in enumerate(cols)
    ])
    pos = {c: i + 1 for i, c in enumerate(df.columns)}
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.lit(pos[c]).alias("position"),
                 F.col(f"n{i}").alias("n_values"))
        for i, c in enumerate(cols)
    ]
    if not rows:
        return df.sparkSession.createDataFrame([], "column_name string, position int")
    return (stats.select(F.inline(F.array(*rows)))
            .where(F.col("n_values") == 0)
            .select("column_name", F.col("position").cast("int")))


@dataclass
class CleaningPlan:
    """Column decisions of the cleaning job, fitted by one aggregate."""

    columns_in: list[str]
    rows_in: int | None
    rows_deduped: int
    empty: list[str] = field(default_factory=list)
    sparse: dict[str, float] = field(default_factory=dict)
    medians: dict[str, tuple[float | None, int]] = field(default_factory=dict)
    constant: dict[str, float | None] = field(default_factory=dict)

    @property
    def kept_columns(self) -> list[str]:
        gone = set(self.empty) | set(self.sparse) | set(self.constant)
        return [c for c in self.columns_in if c not in gone]

    def report(self, spark: SparkSession) -> DataFrame:
        """Rows removed and columns dropped at each step."""
        removed = None if self.rows_in is None else self.rows_in - self.rows_deduped
        rows = [
            (1, "drop_duplicate_rows", removed, []),
            (2, "null_non_finite", 0, []),
            (3, "drop_empty_columns", 0, list(self.empty)),
            (4, "drop_sparse_columns", 0, list(self.sparse)),
            (5, "impute_median", 0, []),
            (6, "drop_constant_columns", 0, list(self.constant)),
        ]
        return spark.createDataFrame(
            rows, "step int, name string, rows_removed bigint, columns_dropped array<string>"
        )


def fit_cleaning(deduped_finite: DataFrame, protected=PROTECTED, sparse_limit: float = SPARSE_LIMIT,
                 rows_in: int | None = None) -> CleaningPlan:
    """Decide every column drop and every median in one pass over the step-2 rows."""
    doubles = [c for c in double_columns(deduped_finite) if c not in protected]
    others = [c for c in deduped_finite.columns if c not in protected and c not in doubles]
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(doubles):
        aggs += [F.count(col(c)).alias(f"c{i}"), F.min(col(c)).alias(f"lo{i}"),
                 F.max(col(c)).alias(f"hi{i}")]
    for j, c in enumerate(others):
        aggs.append(F.count(col(c)).alias(f"o{j}"))
    stats = deduped_finite.agg(*aggs).first()
    n = stats["__rows"]
    plan = CleaningPlan(list(deduped_finite.columns), rows_in, n)
    for j, c in enumerate(others):
        if stats[f"o{j}"] == 0:
            plan.empty.append(c)
    for i, c in enumerate(doubles):
        cnt = stats[f"c{i}"]
        if cnt == 0:
            plan.empty.append(c)
            continue
        share = (n - cnt) / n if n else 0.0
        if share > sparse_limit:
            plan.sparse[c] = share
            continue
        plan.medians[c] = (None, cnt)
        # After filling nulls with the median the distinct values are the
        # non-null ones (the median of a one-valued column is that value).
        if stats[f"lo{i}"] == stats[f"hi{i}"]:
            plan.constant[c] = stats[f"lo{i}"]
    # Medians only where a gap is to be filled: a full column keeps its values.
    gaps = [c for c, (_, cnt) in plan.medians.items() if cnt < n]
    med = counted_quantiles(deduped_finite, gaps, [0.5])
    plan.medians = {c: (med[c][1][0] if c in med else None, cnt) for c, (_, cnt) in plan.medians.items()}
    order = {c: k for k, c in enumerate(deduped_finite.columns)}
    plan.empty.sort(key=order.get)
    return plan


def impute_with(df: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    """Fill nulls of the given columns with fixed values (cast to double first)."""
    return df.select(*[
        F.coalesce(col(c).cast("double"), F.lit(medians[c]).cast("double")).alias(c)
        if c in medians and medians[c] is not None else col(c)
        for c in df.columns
    ])


def apply_cleaning(deduped_finite: DataFrame, plan: CleaningPlan) -> DataFrame:
    """Step 5 and the column drops of steps 3, 4 and 6, as one projection."""
    filled = impute_with(deduped_finite, {c: m for c, (m, _) in plan.medians.items()})
    return filled.select(*[col(c) for c in plan.kept_columns])


def clean_table(raw: DataFrame, protected=PROTECTED, sparse_limit: float = SPARSE_LIMIT) -> tuple[DataFrame, CleaningPlan]:
    """The whole cleaning job over a combined module table.

    Returns the cleaned table and the fitted plan (its ``report`` lists rows
    removed and columns dropped per step).
    """
    distinct = stored(null_non_finite(distinct_rows(raw)))
    deduped = distinct.drop(COPIES)
    plan = fit_cleaning(deduped, protected, sparse_limit, duplicate_report(distinct).first()["rows_in"])
    return apply_cleaning(deduped, plan), plan


def sparse_columns(deduped_finite: DataFrame, protected=PROTECTED,
                   sparse_limit: float = SPARSE_LIMIT) -> DataFrame:
    """Floating columns (not empty) whose null share exceeds the limit strictly."""
    doubles = [c for c in double_columns(deduped_finite) if c not in protected]
    if not doubles:
        return deduped_finite.sparkSession.createDataFrame([], "column_name string, null_share double")
    stats = deduped_finite.agg(
        F.count(F.lit(1)).alias("__rows"), *[F.count(col(c)).alias(f"c{i}") for i, c in enumerate(doubles)]
    )
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("n_values"))
            for i, c in enumerate(doubles)]
    return (stats.select("__rows", F.inline(F.array(*rows)))
            .where(F.col("n_values") > 0)
            .select("column_name",
                    ((F.col("__rows") - F.col("n_values")) / F.col("__rows")).alias("null_share"))
            .where(F.col("null_share") > F.lit(sparse_limit)))


def column_medians(deduped_finite: DataFrame, exclude: list[str], protected=PROTECTED) -> DataFrame:
    """Exact median and non-null count of each floating column not excluded."""
    doubles = [c for c in double_columns(deduped_finite) if c not in protected and c not in set(exclude)]
    if not doubles:
        return deduped_finite.sparkSession.createDataFrame([], "column_name string, median double, n_values bigint")
    counts = deduped_finite.agg(*[F.count(col(c)).alias(f"n{i}") for i, c in enumerate(doubles)]).first()
    med = quantile_values(deduped_finite, doubles, [0.5])
    rows = [(c, med[c][0], int(counts[f"n{i}"])) for i, c in enumerate(doubles)]
    return deduped_finite.sparkSession.createDataFrame(rows, "column_name string, median double, n_values bigint")


def constant_columns(imputed: DataFrame, protected=PROTECTED) -> DataFrame:
    """Floating columns whose non-null values take at most one distinct value."""
    doubles = [c for c in double_columns(imputed) if c not in protected]
    if not doubles:
        return imputed.sparkSession.createDataFrame([], "column_name string, value double")
    stats = imputed.agg(*[
        F.struct(F.lit(c).alias("column_name"), F.min(col(c)).alias("lo"), F.max(col(c)).alias("hi"))
        .alias(f"s{i}") for i, c in enumerate(doubles)
    ])
    return (stats.select(F.inline(F.array(*[F.col(f"s{i}") for i in range(len(doubles))])))
            .where(F.col("lo").isNull() | (F.col("lo") == F.col("hi")))
            .select("column_name", F.col("lo").alias("value")))


def missing_value_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, nulls, NaN, +inf, -inf and the share of all four."""
    doubles = set(double_columns(df))
    aggs = [F.count(F.lit(1)).alias("__rows")]
    rows = []
    for i, c in enumerate(df.columns):
        x = col(c)
        aggs.append(F.count_if(x.isNull()).alias(f"null{i}"))
        if c in doubles:
            aggs += [F.count_if(F.isnan(x)).alias(f"nan{i}"), F.count_if(x == F.lit(INF)).alias(f"pinf{i}"),
                     F.count_if(x == F.lit(-INF)).alias(f"ninf{i}")]
            parts = [F.col(f"nan{i}"), F.col(f"pinf{i}"), F.col(f"ninf{i}")]
        else:
            parts = [F.lit(0).cast("bigint")] * 3
        rows.append(F.struct(
            F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"), F.col("__rows").alias("n_rows"),
            F.col(f"null{i}").alias("n_null"), parts[0].alias("n_nan"), parts[1].alias("n_pos_inf"),
            parts[2].alias("n_neg_inf"),
        ))
    out = df.agg(*aggs).select(F.inline(F.array(*rows)))
    return out.select(
        "column_name", "position", "n_rows", "n_null", "n_nan", "n_pos_inf", "n_neg_inf",
        F.try_divide(F.col("n_null") + F.col("n_nan") + F.col("n_pos_inf") + F.col("n_neg_inf"),
                     F.col("n_rows").cast("double")).alias("missing_share"),
    )


def duplicate_feature_groups(deduped_finite: DataFrame, features: list[str],
                             key: str = "module_id") -> DataFrame:
    """Groups of two or more rows with equal feature values (null matches null).

    A hot group (say a placeholder row holding a third of the table) is fine:
    every aggregate here combines map-side before the shuffle.
    """
    return (deduped_finite.groupBy(*[col(c) for c in features])
            .agg(F.min(col(key)).alias("min_module_id"), F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct(col("dataset")).alias("n_datasets"),
                 F.sum(col("label").cast("bigint")).alias("n_positive"))
            .where(F.col("n_rows") >= 2)
            .select("min_module_id", "n_rows", "n_datasets", "n_positive",
                    ((F.col("n_positive") > 0) & (F.col("n_positive") < F.col("n_rows"))).alias("conflicting")))

