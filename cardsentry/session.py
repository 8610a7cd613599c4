"""Session helpers: building a local session and finding the shared work folder.

Library functions never create a session; they take one.  ``local_session`` is for
command-line runs and tests on one machine.  On a cluster, the session comes from
``spark-submit`` and its ``spark.checkpoint.dir`` names the shared folder where
jobs write checkpoints, saved models and streaming state.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(app_name: str = "cardsentry", cores: str = "*", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, extra: dict | None = None) -> SparkSession:
    """A local session tuned for small data: few shuffle partitions, AQE, UTC, no UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not checkpoint_dir_of(spark):
        set_checkpoint_dir(spark, checkpoint_dir)
    return spark


def checkpoint_dir_of(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``, or None when unset."""
    value = spark.conf.get(CHECKPOINT_KEY, None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def set_checkpoint_dir(spark: SparkSession, path: str) -> None:
    """Name the shared checkpoint folder on both the SQL conf and the context."""
    spark.conf.set(CHECKPOINT_KEY, path)
    spark.sparkContext.setCheckpointDir(path)


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path inside the shared checkpoint folder; raises when the cluster names none."""
    root = checkpoint_dir_of(spark)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write models, checkpoints or "
            "stream state need a shared folder"
        )
    # getCheckpointDir() appends a per-application uuid folder; both forms are usable.
    return "/".join([root.rstrip("/"), *parts])


def fresh_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared checkpoint folder for one run of a job."""
    return work_dir(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any store that Spark reads."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path))
