"""Gapless row numbers without sorting the table in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, keys: list[str], into: str, within: str | None = None, buckets: int = 4096) -> DataFrame:
    """Add ``into``: 0, 1, 2, ... over all rows, or over the rows of each value of ``within``.

    Rows are spread over ``buckets`` by a hash of ``keys`` and numbered inside
    their bucket; the buckets' counts give each bucket's first number. The
    numbers depend only on the keys (not on files or partitions), so the same
    rows always get the same numbers. Rows that agree in all keys are
    interchangeable and get neighbouring numbers.
    """
    groups = [within] if within else []
    bucketed = df.withColumn("_bucket", bucket_of(keys, buckets))
    sizes = bucketed.groupBy(*groups, "_bucket").agg(F.count("*").alias("_size"))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select(*groups, "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_first"))
    inside = Window.partitionBy(*groups, "_bucket").orderBy(*keys)
    ranked = bucketed.withColumn("_rank", F.row_number().over(inside) - 1)
    return (
        ranked.join(firsts, [*groups, "_bucket"])
        .withColumn(into, (F.col("_first") + F.col("_rank")).cast("long"))
        .drop("_bucket", "_first", "_rank")
    )


def bucket_of(keys: list[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
