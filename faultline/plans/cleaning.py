"""Cleaning job over the combined module table, and the queries that expose each of its steps.

Every function here takes ``(spark, tables_dir)``, where ``tables_dir`` is a
folder of Parquet tables (``module_metrics.parquet`` and friends).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultline.operators import clean as C
from faultline.operators.features import column_roles
from faultline.session import output_folder, stored
from faultline.sources.tables import SHORT_FEATURES, read_module_metrics, write_parquet_table


def step2_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated rows with NaN and infinities as null (stored: several decisions read them)."""
    return stored(C.null_non_finite(C.drop_duplicate_rows(read_module_metrics(spark, tables_dir))))


def cleaned_modules(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, C.CleaningPlan]:
    """The cleaned module table with its fitted cleaning plan."""
    return C.clean_table(read_module_metrics(spark, tables_dir))


def write_cleaned(raw: DataFrame, out_dir: str, protected: tuple[str, ...] = C.PROTECTED) -> DataFrame:
    """Cleans ``raw`` and writes ``cleaned`` and ``report`` under ``out_dir``, overwriting; returns the written table."""
    spark = raw.sparkSession
    cleaned, plan = C.clean_table(raw, protected)
    write_parquet_table(cleaned, f"{out_dir}/cleaned")
    write_parquet_table(plan.report(spark), f"{out_dir}/report")
    return spark.read.parquet(f"{out_dir}/cleaned")


def clean_module_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The cleaning job: writes the cleaned module table and the report of what each step removed."""
    return write_cleaned(read_module_metrics(spark, tables_dir), output_folder(spark, "clean-modules", out_dir))


def dedupe_modules(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One copy of each distinct module record, written to ``modules`` under ``out_dir`` or a fresh shared folder.

    The written table also has the number of copies. ``report`` beside it says how many records came in, stayed and were
    removed.
    """
    out_dir = output_folder(spark, "distinct-modules", out_dir)
    write_parquet_table(C.distinct_rows(read_module_metrics(spark, tables_dir)), f"{out_dir}/modules")
    modules = spark.read.parquet(f"{out_dir}/modules")
    write_parquet_table(C.duplicate_report(modules), f"{out_dir}/report")
    return modules.drop(C.COPIES)


def null_non_finite(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.null_non_finite(read_module_metrics(spark, tables_dir))


def empty_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.empty_columns(read_module_metrics(spark, tables_dir))


def sparse_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.sparse_columns(step2_rows(spark, tables_dir))


def column_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = step2_rows(spark, tables_dir)
    plan = C.fit_cleaning(rows)
    return C.column_medians(rows, exclude=plan.empty + list(plan.sparse))


def constant_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = step2_rows(spark, tables_dir)
    plan = C.fit_cleaning(rows)
    gone = set(plan.empty) | set(plan.sparse)
    imputed = C.impute_with(rows.select(*[c for c in rows.columns if c not in gone]),
                            {c: m for c, (m, _) in plan.medians.items()})
    return C.constant_columns(imputed)


def missing_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.missing_value_profile(read_module_metrics(spark, tables_dir))


def numeric_feature_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    cleaned, _ = cleaned_modules(spark, tables_dir)
    return column_roles(cleaned).to_frame(spark)


def duplicate_feature_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.duplicate_feature_groups(step2_rows(spark, tables_dir), SHORT_FEATURES)


#: Distinct rows of the module table, as SQL over a view named ``module_metrics`` (a check of ``dedupe_modules``).
DEDUPE_MODULES_SQL = "SELECT DISTINCT * FROM module_metrics"
