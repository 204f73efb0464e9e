"""A stored table of the latest code metrics per file, updated from a stream of file versions.

Every arrival writes the next state of the table into a folder named for the
arrival's number. A repeated arrival, after a failure, starts from the same
earlier state and overwrites its own folder, so nothing is counted twice.
Files are dealt into a fixed number of parts, and an arrival rewrites only the
parts that it touches; a small list per state says where each part stands.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.operators import code_metrics as CM

PARTS = 256


def _read(spark, places: dict[int, str], schema) -> DataFrame:
    if not places:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{folder}/part={part}" for part, folder in sorted(places.items())])


def upsert_latest(arrivals: DataFrame, out_dir: str) -> DataFrame:
    """Applies every file version that has arrived to the table under ``out_dir`` and returns the table.

    The latest version of a (repo, path) has the greatest commit time and, among equal times, the greatest file id. An
    older version that arrives late replaces nothing, and only versions that may enter the table are parsed.
    """
    spark = arrivals.sparkSession
    schema = CM.corpus_table(spark.createDataFrame([], arrivals.schema)).schema
    part = F.pmod(F.xxhash64("repo", "path"), F.lit(PARTS)).cast("int")
    key, version = ["repo", "path"], F.struct("commit_ts", "file_id")

    def state(number: int) -> dict[int, str]:
        """Where each part stands after an arrival."""
        if number < 0:
            return {}
        return {r["part"]: r["folder"] for r in spark.read.parquet(f"{out_dir}/state-{number}").collect()}

    def update(batch: DataFrame, number: int) -> None:
        places = state(number - 1)
        newest = CM.current_sources(batch.dropDuplicates(["file_id"]))
        touched = [r[0] for r in newest.select(part).distinct().collect()]
        stored = _read(spark, {p: places[p] for p in touched if p in places}, schema)
        known = stored.select(*key, version.alias("known"))
        fresh = newest.join(known, key, "left").where(F.col("known").isNull() | (version > F.col("known"))).drop("known")
        measured = CM.corpus_table(fresh).persist()
        table = stored.join(measured.select(*key), key, "left_anti").unionByName(measured)
        folder = f"{out_dir}/rows-{number}"
        table.withColumn("part", part).repartition("part").write.mode("overwrite").partitionBy("part").parquet(folder)
        measured.unpersist()
        now = places | {p: folder for p in touched}
        spark.createDataFrame(list(now.items()), "part int, folder string").coalesce(1).write.mode("overwrite").parquet(
            f"{out_dir}/state-{number}")
        spark.createDataFrame([(number,)], "number long").write.mode("overwrite").parquet(f"{out_dir}/last")

    query = (arrivals.writeStream.foreachBatch(update).option("checkpointLocation", f"{out_dir}/progress")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    try:
        last = spark.read.parquet(f"{out_dir}/last").first()["number"]
    except AnalysisException:  # nothing has arrived yet
        last = -1
    return _read(spark, state(last), schema)
