"""Code-metrics jobs over a table of Python source-file versions.

Every function takes ``(spark, tables_dir)``; ``tables_dir`` holds
``source_files.parquet`` (one row per listed file version with its text).
The per-file facts are extracted once per call (one pass of Python over the
text) and every metric is an aggregate over them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.operators import code_metrics as CM
from faultline.operators.drift import distribution_drift
from faultline.plans.cleaning import cleaned_modules
from faultline.plans.preprocessing import apply_saved, preprocessing, save_preprocessor
from faultline.session import output_folder, stored
from faultline.sources.tables import CANONICAL_ARFF_FEATURES, SHORT_FEATURES, SOURCE_FILES_SCHEMA, read_table, table_path
from faultline.streaming.latest import upsert_latest


def corpus_metrics(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Source rows and their per-file metrics."""
    sources = read_table(spark, tables_dir, "source_files")
    return sources, CM.file_metrics(CM.code_facts(sources))


def code_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, blank lines, comment lines and code-plus-comment lines of every file version that parses."""
    _, m = corpus_metrics(spark, tables_dir)
    return m.where(F.col("status") == "ok").select("file_id", "loc", "lOComment", "lOBlank", "locCodeAndComment")


def code_operator_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct operator and delimiter tokens of every file version, parsable or not."""
    _, m = corpus_metrics(spark, tables_dir)
    return m.select("file_id", "uniq_Op")


def code_halstead(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Halstead counts and measures of every file version that parses."""
    _, m = corpus_metrics(spark, tables_dir)
    return m.where(F.col("status") == "ok").select("file_id", "h1", "h2", "N1", "N2",
                                                   "v", "d", "e", "b", "t", "l", "i")


def code_metrics_errors(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """File versions that do not parse, with the first error's line, written to a quarantine table.

    The quarantine goes to ``out_path``, or to a fresh folder under the
    session's shared checkpoint folder; the returned frame reads it back.
    """
    sources, m = corpus_metrics(spark, tables_dir)
    bad = CM.unparsable(sources, m)
    out_path = output_folder(spark, "code-quarantine", out_path)
    bad.write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def code_complexity_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file version that parses: reported blocks, ``ev(g)`` and ``iv(g)`` from per-block cyclomatic complexity.

    ``ev(g)`` counts the functions, methods and classes of complexity 1 (no
    decision point); ``iv(g)`` sums the complexity of methods. Both are the
    rollups the metrics table carries; they approximate, and are not
    comparable with, the McCabe essential and design complexities in the
    module table.
    """
    sources = read_table(spark, tables_dir, "source_files")
    facts = CM.code_facts(sources).where(F.col("kind").isin("status", "block"))
    return CM.complexity_rollup(facts)


def code_metrics_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics of the latest version of every (repo, path); ``error`` is set for versions that do not parse."""
    sources = read_table(spark, tables_dir, "source_files")
    return CM.metrics_table(sources, CM.file_metrics(CM.code_facts(CM.current_sources(sources))))


def code_metrics_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every source-file version with its metrics, or with the error that keeps it from being measured."""
    return CM.corpus_table(read_table(spark, tables_dir, "source_files"))


def code_metrics_latest_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The stored table of the latest metrics per file, kept up to date while ``source_files`` arrives as a stream."""
    # The braces make the path a pattern, which a stream takes for a single file as well as for a folder of files.
    arrivals = spark.readStream.schema(SOURCE_FILES_SCHEMA).parquet(table_path(tables_dir, "{source_files}"))
    return upsert_latest(arrivals, output_folder(spark, "latest-metrics", out_dir))


def repo_metrics_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per repository, over latest versions: files, unparsable files, total and median size, median vocabulary.

    The metrics are stored first: medians take several passes, and text is to be parsed once.
    """
    return CM.repo_summary(stored(code_metrics_latest(spark, tables_dir)))


#: The code metric that each module feature has under its canonical name.
METRIC_OF_FEATURE = dict(zip(SHORT_FEATURES, CANONICAL_ARFF_FEATURES)) | {"ev_g": "ev_g", "iv_g": "iv_g"}


def code_metrics_as_modules(metrics: DataFrame, features: list[str]) -> DataFrame:
    """File versions that parse, with each module feature taken from the code metric of the same canonical name.

    A feature with no such code metric is null, so the saved imputer fills it
    with the train median.
    """
    value = lambda f: F.col(METRIC_OF_FEATURE[f]) if METRIC_OF_FEATURE.get(f) in metrics.columns else F.lit(None)
    return metrics.where(F.col("error").isNull()).select("repo", "path", "commit_ts", "file_id",
                                                         *[value(f).cast("double").alias(f) for f in features])


def scale_code_metrics_with_saved_preprocessor(spark: SparkSession, tables_dir: str,
                                               model_path: str | None = None) -> DataFrame:
    """Model-ready rows for the latest parsable version of every source file, by the saved preprocessor.

    The preprocessor is fitted on the module table and saved (to ``model_path``
    or a fresh folder under the shared checkpoint folder), then reloaded and
    applied without refitting.
    """
    fitted = preprocessing(spark, tables_dir)
    path = save_preprocessor(fitted.model, output_folder(spark, "preprocessor", model_path))
    latest = CM.corpus_table(CM.current_sources(read_table(spark, tables_dir, "source_files")))
    rows = code_metrics_as_modules(latest, fitted.kept)
    return apply_saved(spark, path, rows).select("repo", "path", "file_id", "features")


def check_scoring_drift(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """How far the latest code metrics lie from the cleaned modules that defect models learn from, per shared feature.

    The table of latest metrics is kept in ``out_dir``, as by ``code_metrics_latest_upsert``.
    """
    latest = code_metrics_latest_upsert(spark, tables_dir, out_dir)
    known = cleaned_modules(spark, tables_dir)[0]
    shared = [f for f in SHORT_FEATURES if f in known.columns and METRIC_OF_FEATURE[f] in latest.columns]
    new = code_metrics_as_modules(latest, shared)
    return distribution_drift(new, known, shared, int(spark.conf.get("spark.sql.shuffle.partitions")))
