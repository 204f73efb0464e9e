"""Readers for the engine's input tables, each with its declared schema.

Reading with a declared schema (instead of inferring one) keeps column order
and types stable, lets Parquet prune columns and push filters, and makes a
drifted file fail loudly instead of silently changing types.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.functions.columns import col

#: The 21 short-named code metrics, in canonical order, as named in the combined module table.
SHORT_FEATURES = [
    "loc", "v_g", "ev_g", "iv_g", "n", "v", "l", "d", "i", "e", "b", "t",
    "lo_code", "lo_comment", "lo_blank", "loc_code_and_comment",
    "uniq_op", "uniq_opnd", "total_op", "total_opnd", "branch_count",
]

#: The same 21 metrics under their canonical ARFF spelling, in the same order.
CANONICAL_ARFF_FEATURES = [
    "loc", "v(g)", "ev(g)", "iv(g)", "n", "v", "l", "d", "i", "e", "b", "t",
    "lOCode", "lOComment", "lOBlank", "locCodeAndComment",
    "uniq_Op", "uniq_Opnd", "total_Op", "total_Opnd", "branchCount",
]

#: Long-named extras carried by the combined export (lower-cased long names).
EXTRA_FEATURES = ["parameter_count", "design_density", "global_data_complexity", "maintenance_severity"]

KEY = "module_id"
TARGET = "label"
DATASET = "dataset"

MODULE_METRICS_SCHEMA = T.StructType(
    [T.StructField(KEY, T.LongType()), T.StructField(DATASET, T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in SHORT_FEATURES + EXTRA_FEATURES]
    + [T.StructField(TARGET, T.IntegerType())]
)

ARFF_LINES_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SOURCE_FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("repo", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("commit_ts", T.TimestampType()),
    T.StructField("content", T.StringType()),
])

LABEL_RULES_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("label_column", T.StringType()),
    T.StructField("positive_token", T.StringType()),
])

SCHEMAS = {
    "module_metrics": MODULE_METRICS_SCHEMA,
    "arff_lines": ARFF_LINES_SCHEMA,
    "arff_redelivery": ARFF_LINES_SCHEMA,
    "source_files": SOURCE_FILES_SCHEMA,
    "label_rules": LABEL_RULES_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``tables_dir`` with its declared schema when one is known."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def read_module_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "module_metrics")


#: Quotes are doubled and backslashes are plain text, so any text survives: line breaks, outer spaces and empty text too.
CSV_FORMAT = {"header": True, "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: Texts that mean "no value" in a numeric CSV field.
MISSING_NUMBERS = ("", "NA", "NaN")
#: The text label of an exported module table: 'Y' means defective.
YES_NO_LABEL = "Defective"


def write_csv_table(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """CSV with a header line, overwriting ``path``. Text may hold line breaks, so a file is read whole by one task."""
    df.write.mode("overwrite").options(**CSV_FORMAT, maxRecordsPerFile=rows_per_file).csv(path)


def read_csv_table(spark: SparkSession, path: str, row_per_line: bool = False) -> DataFrame:
    """All columns of a CSV table as text; an empty field is null if unquoted, else empty text. Broken lines fail the read.

    ``row_per_line`` promises that no field holds a line break. A large file is then read by many tasks, not by one.
    """
    return spark.read.options(**CSV_FORMAT, multiLine=not row_per_line, nullValue="\0", mode="FAILFAST").csv(path)


def read_module_csv(spark: SparkSession, path: str, row_per_line: bool = False) -> DataFrame:
    """A module table saved as CSV, in typed columns and with a 0/1 ``label`` as its last column.

    ``Defective`` gives label 1 where it is exactly 'Y' and 0 otherwise; a file without it must have its own ``label``.
    ``dataset`` stays as written, ``module_id`` is a whole number, and every other column is a double in which a missing
    value or NaN is null. Text that is not a number fails the job. For ``row_per_line`` see ``read_csv_table``.
    """
    rows = read_csv_table(spark, path, row_per_line)
    if YES_NO_LABEL in rows.columns:
        label = F.coalesce(col(YES_NO_LABEL) == "Y", F.lit(False)).cast("int")
    elif TARGET in rows.columns:
        label = _number(TARGET).cast("int")
    else:
        raise ValueError(f"{path} has neither a column {YES_NO_LABEL} nor a column {TARGET}")
    typed = {DATASET: col, KEY: lambda c: col(c).cast("bigint")}
    return rows.select(*[typed.get(c, _number)(c).alias(c) for c in rows.columns if c not in (YES_NO_LABEL, TARGET)],
                       label.alias(TARGET))


def _number(name: str) -> Column:
    return F.when(~col(name).isin(*MISSING_NUMBERS), col(name)).cast("double")


def write_parquet_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)
