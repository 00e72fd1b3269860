"""Session settings and shared-storage locations.

Jobs never pick a machine-local folder for durable state. Streaming
checkpoints, changelog tables and lineage cuts all live under the folder the
session names in ``spark.checkpoint.dir``, which on a cluster is a shared
filesystem (HDFS, S3, ...). :func:`local_session` is the convenience used by
tests and local runs; it sets that folder only when the caller passes one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every session running these jobs should carry. AQE re-plans joins
# and coalesces partitions at run time, and splits skewed join partitions
# (one place id holds about a tenth of all photos).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Lets Spark remove the checkpoint files of lineage cuts once the
    # DataFrames that use them are gone (set when the session starts).
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def local_session(
    master: str = "local[8]",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    app_name: str = "trifold",
    extra: dict | None = None,
) -> SparkSession:
    """Build (or reuse) a session for local runs and tests."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not checkpoint_root(spark, required=False):
        set_checkpoint_root(spark, checkpoint_dir)
    return spark


def set_checkpoint_root(spark: SparkSession, path: str) -> None:
    """Name the shared folder for checkpoints and job state."""
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder the session names for checkpoints.

    Read from ``spark.checkpoint.dir`` (session or Spark conf), falling back
    to the SparkContext's checkpoint folder. Raises when none is set and
    ``required`` is true.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and required:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(e.g. an HDFS or object-store path) before running stateful jobs"
            )
        # Every session has a warehouse folder that outlives its tasks.
        path = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/trifold-checkpoints-{uuid.uuid4().hex[:12]}"
        set_checkpoint_root(spark, path)
    if path and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Save ``df`` to the session's checkpoint folder and read it back.

    Used for small intermediate results that are read several times, and to
    keep iterative plans short. The data lives on the shared filesystem, so
    losing an executor does not lose it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def state_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return "/".join([root, *parts])


def fresh_state_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return state_path(spark, "trifold", f"{name}-{uuid.uuid4().hex[:12]}")
