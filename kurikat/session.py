"""Session helpers: a local session for tests and tools, and the shared scratch folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "kurikat") -> SparkSession:
    """A local session configured like the cluster one (AQE on, UTC, Arrow), UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage or keep intermediate tables write below it, never to a
    machine-local temporary folder. Only a local-mode session without one (as in tests) gets a
    folder below the system temp directory; a cluster session without one is an error.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        import tempfile

        d = tempfile.mkdtemp(prefix="kurikat-ckpt-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path below the shared folder for a table this run writes."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def written(spark: SparkSession, table: DataFrame, name: str) -> DataFrame:
    """Writes ``table`` below the shared folder and reads it back. Unlike a checkpoint it is compressed."""
    path = scratch_path(spark, name)
    table.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def spread(df, min_partitions: int | None = None):
    """Round-robin repartition a frame that has fewer partitions than the cluster's parallelism,
    before per-row Python work (a single large input file is otherwise one task). Frames that
    are already spread, as inputs of many files are, pass through without a shuffle."""
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:  # sessions without the RDD API: leave partitioning to Spark
        return df
    return df.repartition(target) if current < target else df
