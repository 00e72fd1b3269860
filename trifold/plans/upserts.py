"""Merging daily batches of photos into a locality count table.

The table is the sum of the days merged into it. Its folder has two parts:

* ``counts/attempt=<a>/`` — photo records per upload day and locality;
* ``merged/attempt=<a>/`` — one row per day whose counts of that attempt are valid.

A run writes the counts of all days not merged yet and only then their rows
under ``merged``. Each day counts from the moment its own row is there, so a
stop at any point leaves whole days: the next run counts the others again in a
new attempt, and what the stopped one left behind is ignored. Nothing is
deleted or overwritten.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from trifold.plans.photos import place_localities
from trifold.session import cut_lineage

COUNTS_SCHEMA = "day date, locality string, n bigint, attempt string"
MERGED_SCHEMA = "day date, attempt string"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def merged_days(spark: SparkSession, table: str) -> DataFrame:
    """The merged days, each with the attempt that holds its counts."""
    return _read(spark, f"{table}/merged", MERGED_SCHEMA).groupBy("day").agg(F.max("attempt").alias("attempt"))


def current_table(spark: SparkSession, table: str) -> DataFrame:
    """``locality, n, first_day, last_day`` over all merged days (empty before the first)."""
    counts = _read(spark, f"{table}/counts", COUNTS_SCHEMA)
    # One row per calendar day.
    valid = counts.join(F.broadcast(merged_days(spark, table)), ["day", "attempt"], "left_semi")
    return valid.groupBy("locality").agg(
        F.sum("n").alias("n"), F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )


def daily_locality_counts(photos: DataFrame, places: DataFrame) -> DataFrame:
    """Photo records per upload day and locality: ``day, locality, n``."""
    per_place = photos.groupBy(F.to_date("uploaded_at").alias("day"), "place_id").agg(F.count(F.lit(1)).alias("n"))
    return per_place.join(place_localities(places), "place_id").groupBy("day", "locality").agg(F.sum("n").alias("n"))


def merge_daily_batches(spark: SparkSession, photos: DataFrame, places: DataFrame, table: str) -> DataFrame:
    """Merge every not-yet-merged upload day of ``photos`` into the table at ``table``.

    Only the pending days' photos are counted. Returns the table afterwards.
    """
    table = table.rstrip("/")
    day = F.to_date("uploaded_at").alias("day")
    pending = cut_lineage(photos.select(day).distinct().join(F.broadcast(merged_days(spark, table)), "day", "left_anti"))
    if not pending.isEmpty():
        attempt = f"attempt=a{time.time_ns():020d}{uuid.uuid4().hex[:8]}"
        fresh = photos.withColumn("day", day).join(F.broadcast(pending), "day", "left_semi")
        daily_locality_counts(fresh, places).write.parquet(f"{table}/counts/{attempt}")
        pending.write.parquet(f"{table}/merged/{attempt}")
    return current_table(spark, table)
