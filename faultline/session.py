"""Session helpers: building a local session and finding the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "faultline",
                  checkpoint_dir: str | None = None, extra: dict | None = None) -> SparkSession:
    """A local-mode session for development and tests (the UI stays off)."""
    b = (SparkSession.builder.master(f"local[{cores}]").appName(app)
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.skewJoin.enabled", "true")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    return spark.conf.get("spark.checkpoint.dir", None) or None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None) -> str | None:
    """Keep the cluster's checkpoint folder; set ``fallback`` only where none is configured."""
    d = checkpoint_dir(spark)
    if d is None and fallback:
        spark.sparkContext.setCheckpointDir(fallback)
        d = spark.sparkContext.getCheckpointDir()
    elif d is not None and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d


def output_folder(spark: SparkSession, name: str, given: str | None = None) -> str:
    """``given``, or a fresh folder for a job's tables under the shared checkpoint folder; fails where neither is named."""
    if given:
        return given
    base = checkpoint_dir(spark)
    if base is None:
        raise ValueError(f"name an output folder for {name}, or set spark.checkpoint.dir")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once, for readers to come: Parquet in the shared checkpoint folder, read back.

    Nothing stays in the executors' memory or on their disks, so a long session doesn't fill them, and a lost executor
    loses nothing. Where no folder is configured the frame is persisted instead.
    """
    if checkpoint_dir(df.sparkSession) is None:
        from pyspark import StorageLevel
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    path = output_folder(df.sparkSession, "intermediate")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder so lost executors never replay its lineage.

    Without a configured folder the frame is persisted instead (recomputable,
    since every random draw in the engine is a deterministic hash).
    """
    if checkpoint_dir(df.sparkSession) is not None:
        ensure_checkpoint_dir(df.sparkSession, None)
        return df.checkpoint(eager=True)
    from pyspark import StorageLevel
    return df.persist(StorageLevel.MEMORY_AND_DISK)
