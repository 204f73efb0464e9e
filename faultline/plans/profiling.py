"""Profiling queries over the cleaned module table: each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultline.operators import profile as P
from faultline.operators.clean import drop_duplicate_rows
from faultline.operators.features import column_roles
from faultline.plans.cleaning import cleaned_modules
from faultline.sources.tables import read_module_metrics


def _distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dataset and label of every distinct module. Cleaning changes neither, so counts need no cleaned table."""
    return drop_duplicate_rows(read_module_metrics(spark, tables_dir)).select("dataset", "label")


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaned_modules(spark, tables_dir)[0]


def table_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.table_overview(_clean(spark, tables_dir))


def label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.label_distribution(P.module_counts(_distinct(spark, tables_dir)))


def label_distribution_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class balance before cleaning (repeated rows counted)."""
    return P.label_distribution(P.module_counts(read_module_metrics(spark, tables_dir)))


def dataset_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.dataset_counts(P.module_counts(_distinct(spark, tables_dir)))


def label_counts_by_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.label_counts_by_dataset(P.module_counts(_distinct(spark, tables_dir)))


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.describe_numeric(_clean(spark, tables_dir))


def positive_rate_by_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.positive_rate_by_dataset(P.module_counts(_distinct(spark, tables_dir)))


def feature_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.feature_histograms(_clean(spark, tables_dir))


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    cleaned = _clean(spark, tables_dir)
    return P.correlation_pairs(cleaned, column_roles(cleaned).features)


def dataset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.dataset_summary(_clean(spark, tables_dir))


def dataset_summary_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.dataset_summary_approx(_clean(spark, tables_dir))


def profile_module_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    cleaned = _clean(spark, tables_dir)
    return P.profile_sections(cleaned, column_roles(cleaned).features)


# SQL over a view named ``module_metrics`` for the profiles that cleaning leaves unchanged: cleaning removes
# repeated rows and columns, never whole rows, so counts and label rates only need the distinct rows.

#: Module count per dataset.
DATASET_COUNTS_SQL = """
SELECT dataset, count(*) AS n_rows
FROM (SELECT DISTINCT * FROM module_metrics)
GROUP BY dataset
"""

#: Modules per class and each class's share.
LABEL_DISTRIBUTION_SQL = """
SELECT label, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS fraction
FROM (SELECT DISTINCT * FROM module_metrics)
GROUP BY label
"""

#: Modules per (dataset, class) with the dataset's size.
LABEL_COUNTS_BY_DATASET_SQL = """
SELECT dataset, label, count(*) AS n_rows, sum(count(*)) OVER (PARTITION BY dataset) AS dataset_rows
FROM (SELECT DISTINCT * FROM module_metrics)
GROUP BY dataset, label
"""

#: Datasets ranked by their share of defective modules.
POSITIVE_RATE_BY_DATASET_SQL = """
SELECT dataset, avg(label) AS defect_rate,
       CAST(row_number() OVER (ORDER BY avg(label) DESC, dataset) AS INTEGER) AS rank
FROM (SELECT DISTINCT * FROM module_metrics)
GROUP BY dataset
"""
