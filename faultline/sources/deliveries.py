"""A stored combined module table that follows an ARFF folder from delivery to delivery.

A delivery writes the rows of its own files only, then a list that says for
every file of the folder which delivery its rows come from. Earlier rows are
never rewritten; those of a replaced file are just no longer listed. The list
comes last, so a delivery that stops half-way changes nothing, and the next
run overwrites what it left.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.sources.arff import CANONICAL_DATASET, ArffFolder, data_starts, keyword_lines, scan_order, size_checked_broadcast


def last_delivery(spark: SparkSession, path: str) -> int | None:
    """The number of the last complete delivery; None where there is no table yet."""
    try:
        return spark.read.parquet(f"{path}/files").agg(F.max("delivery")).first()[0]
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def start_table(path: str, lines: DataFrame, rules: DataFrame) -> None:
    """Writes the table of a whole folder as delivery 0."""
    _write(path, 0, ArffFolder(lines, rules), lines, None)


def apply_delivery(path: str, lines: DataFrame, delivered: DataFrame, rules: DataFrame) -> None:
    """Replaces and adds the ``delivered`` files; none is removed.

    ``lines`` are those of the folder before the delivery. They are read only if the delivery holds the canonical file,
    whose features all others follow: then every file is aligned anew.
    """
    spark = delivered.sparkSession
    last = last_delivery(spark, path)
    if scan_order(delivered, needed=False).where(F.col("dataset") == CANONICAL_DATASET).limit(1).count():
        kept = lines.join(delivered.select("file_path").distinct(), "file_path", "left_anti")
        everything = kept.unionByName(delivered)
        _write(path, last + 1, ArffFolder(everything, rules), everything, None)
        return
    features = spark.read.parquet(f"{path}/rows/delivery={_places(spark, path, last)[-1]}").columns[:-3]
    # A file without an @data line gives no rows, so nothing needs to be known about its label.
    complete = delivered.join(size_checked_broadcast(data_starts(keyword_lines(delivered)).select("file_path")), "file_path")
    _write(path, last + 1, ArffFolder(complete, rules, features=features), delivered, last)


def combined_table(spark: SparkSession, path: str) -> DataFrame:
    """The table as it stands: canonical features, label and dataset of every row of every listed file."""
    last = last_delivery(spark, path)
    folders = [f"{path}/rows/delivery={n}" for n in _places(spark, path, last)]
    rows = spark.read.option("basePath", f"{path}/rows").parquet(*folders)
    files = _files(spark, path, last).withColumnRenamed("rows_from", "delivery")
    return rows.join(size_checked_broadcast(files), ["file_path", "delivery"], "left_semi").drop("file_path", "delivery")


def _files(spark: SparkSession, path: str, number: int) -> DataFrame:
    return spark.read.schema("file_path string, rows_from int").parquet(f"{path}/files/delivery={number}")


def _places(spark: SparkSession, path: str, number: int) -> list[int]:
    """The deliveries that rows of the table come from, in order."""
    return sorted(r[0] for r in _files(spark, path, number).select("rows_from").distinct().collect())


def _write(path: str, number: int, folder: ArffFolder, lines: DataFrame, last: int | None) -> None:
    """Writes the rows and reports of delivery ``number``, then its list: the files of ``lines`` and others listed by ``last``."""
    spark = lines.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{path}/{name}/delivery={number}")
        return spark.read.schema(df.schema).parquet(f"{path}/{name}/delivery={number}")

    rejected = written(folder.bad_lines(), "rejected")
    rows = written(folder.combined(rejected, with_path=True), "rows")
    paths = lines.select("file_path").distinct()
    written(files_without_rows(paths, rows, folder, lines), "without_rows")
    files = paths.withColumn("rows_from", F.lit(number))
    if last is not None:
        files = files.unionByName(_files(spark, path, last).join(paths, "file_path", "left_anti"))
    # One small row per file; a single part appears at once or not at all.
    written(files.coalesce(1), "files")


def files_without_rows(paths: DataFrame, rows: DataFrame, folder: ArffFolder, lines: DataFrame) -> DataFrame:
    """(file_path, reason) of every file among ``paths`` that no row comes from."""
    scanned = scan_order(lines, needed=False).select("file_path", F.lit(True).alias("scanned"))
    found = folder.alignment().select("file_path", "status", "n_rows")
    reason = (F.when(F.col("scanned").isNull(), "not an ARFF file of the folder")
              .when(F.col("data_line").isNull(), "no @data line").when(F.col("status") == "skipped", "lacks canonical features")
              .when(F.col("n_rows") == 0, "no data lines").otherwise("every data line is rejected"))
    return (paths.join(rows.select("file_path").distinct(), "file_path", "left_anti").join(scanned, "file_path", "left")
            .join(folder.starts, "file_path", "left").join(found, "file_path", "left").select("file_path", reason.alias("reason")))
