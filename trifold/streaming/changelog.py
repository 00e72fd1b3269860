"""A keyed changelog table fed by ``foreachBatch``.

Each micro-batch writes the rows it changed into a new folder
``<table>/batch=<id>/attempt=<a>`` and then records that attempt in
``<table>/_commits``. Readers use, for every batch, its latest recorded
attempt, so a batch replayed after a restart (which writes a new attempt
with the same rows) is counted once, and nothing is ever deleted or
overwritten. The current value of each key is its row from the highest
batch.

Every ``compact_every`` batches the current table is also written as a
snapshot (``<table>/_snapshots``), and reads start from the latest snapshot
plus the batches after it, so the cost of a read does not grow with the age
of the stream. Folders starting with ``_`` are invisible to the data scan.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _attempt_id() -> str:
    """Unique, and ordered by time of writing."""
    return f"a{time.time_ns():020d}{uuid.uuid4().hex[:8]}"


def write_committed(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write ``df`` as a new attempt for ``batch_id`` under ``folder``, then record it."""
    folder = folder.rstrip("/")
    attempt = _attempt_id()
    df.write.mode("errorifexists").parquet(f"{folder}/batch={int(batch_id)}/attempt={attempt}")
    df.sparkSession.createDataFrame([(1,)], "written int").write.mode("errorifexists").parquet(
        f"{folder}/_commits/batch={int(batch_id)}/attempt={attempt}"
    )


def read_committed(spark: SparkSession, folder: str) -> DataFrame | None:
    """Rows of the latest recorded attempt of every batch, with their ``batch`` number."""
    folder = folder.rstrip("/")
    data = _read(spark, folder)
    commits = _read(spark, f"{folder}/_commits")
    if data is None or commits is None:
        return None
    chosen = commits.groupBy("batch").agg(F.max("attempt").alias("attempt"))
    return data.join(chosen, ["batch", "attempt"], "left_semi").drop("attempt")


def write_changes(changes: DataFrame, batch_id: int, table: str) -> None:
    """Record the rows a micro-batch changed; a replayed batch id supersedes the earlier attempt."""
    write_committed(changes, table, batch_id)


def read_changes(spark: SparkSession, table: str) -> DataFrame | None:
    return read_committed(spark, table)


def latest_snapshot(spark: SparkSession, table: str) -> int | None:
    snapshots = _read(spark, f"{table.rstrip('/')}/_snapshots/_commits")
    if snapshots is None:
        return None
    return snapshots.agg(F.max("batch")).first()[0]


def read_current(spark: SparkSession, table: str, keys: list[str], schema: str) -> DataFrame:
    """The latest row of every key, or an empty frame of ``schema`` before any batch.

    ``max_by`` over the batch number is an ordinary aggregate, so the latest
    value is picked with partial aggregation and no sort.
    """
    table = table.rstrip("/")
    empty = spark.createDataFrame([], schema)
    changes = read_changes(spark, table)
    if changes is None:
        return empty
    upto = latest_snapshot(spark, table)
    changes = changes.select(*empty.columns, F.col("batch").cast("long").alias("batch"))
    if upto is not None:
        snapshot = read_committed(spark, f"{table}/_snapshots").where(F.col("batch") == F.lit(upto))
        changes = snapshot.select(*empty.columns, F.col("batch").cast("long").alias("batch")).unionByName(
            changes.where(F.col("batch") > F.lit(upto))
        )
    values = [f.name for f in empty.schema.fields if f.name not in keys]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return latest.select(*keys, *[F.col("_v")[v].alias(v) for v in values]).select(*empty.columns)


def compact(spark: SparkSession, table: str, keys: list[str], schema: str, batch_id: int) -> None:
    """Write the current table as the snapshot up to ``batch_id`` and record it.

    Rows are sorted by key, so readers of a few keys skip most of each file.
    """
    table = table.rstrip("/")
    current = read_current(spark, table, keys, schema).sortWithinPartitions(*keys)
    write_committed(current, f"{table}/_snapshots", batch_id)


def apply_changes(
    spark: SparkSession,
    changes: DataFrame,
    batch_id: int,
    table: str,
    keys: list[str],
    schema: str,
    compact_every: int | None = None,
) -> None:
    """Record a micro-batch's changes and compact the table every ``compact_every`` batches."""
    write_changes(changes, batch_id, table)
    if compact_every and (int(batch_id) + 1) % int(compact_every) == 0:
        compact(spark, table, keys, schema, batch_id)


def stream_path(path: str) -> str:
    """A file-source path for a table that may be one parquet file or a folder of them.

    A file stream source watches folders; bracketing the last character makes
    the path a glob that matches the table itself, whether it is a single file
    or a folder that keeps receiving new files.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"
