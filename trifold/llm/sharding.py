"""Reproducible shuffle of a table into shards of equal row counts.

Rows are numbered 0..n-1 and a keyed permutation of those numbers gives each
row its position in the shuffled order. Position ``p`` lies in shard
``p % shards`` at slot ``p // shards``, so shard and slot follow from the row
number, ``n`` and the seed alone; no shuffled order is ever stored.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trifold.llm.numbering import number_rows

ROUNDS = 6


def permuted(number: Column, n: int, seed: int) -> Column:
    """One pass of a Feistel network over the grid that just covers 0..n-1.

    A number is split into (left, right) coordinates of a grid of about
    sqrt(n) by sqrt(n) cells; each round shifts one coordinate by a hash of
    the other, which can be undone, so distinct numbers stay distinct.
    """
    rows, columns = grid(n)
    start = F.struct(
        F.floor(number / F.lit(columns)).cast("long").alias("a"),
        F.pmod(number, F.lit(columns)).cast("long").alias("b"),
        F.lit(rows).cast("long").alias("size_a"),
        F.lit(columns).cast("long").alias("size_b"),
    )

    def turn(state: Column, key: Column) -> Column:
        shift = F.pmod(F.xxhash64(state["b"], key), state["size_a"])
        return F.struct(
            state["b"].alias("a"),
            F.pmod(state["a"] + shift, state["size_a"]).alias("b"),
            state["size_b"].alias("size_a"),
            state["size_a"].alias("size_b"),
        )

    keys = F.array(*[F.lit(seed * ROUNDS + i).cast("long") for i in range(ROUNDS)])
    return F.aggregate(keys, start, turn, lambda s: s["a"] * F.lit(columns) + s["b"])


def grid(n: int) -> tuple[int, int]:
    """Rows and columns of the smallest near-square grid with at least ``n`` cells."""
    rows = max(1, math.isqrt(max(0, n - 1)) + 1)
    return rows, max(1, -(-n // rows))


def extra_walks(spark: SparkSession, n: int, seed: int) -> int:
    """How often a position can fall outside 0..n-1 in a row.

    The grid has fewer than sqrt(n) + 1 cells too many. Following just those
    until all have come back inside gives the longest walk any row can need.
    """
    if n < 1:
        return 0
    rows, columns = grid(n)
    outside = spark.range(n, rows * columns).select(F.col("id").alias("x"))
    walks = 0
    while outside.limit(1).count():
        outside = outside.select(permuted(F.col("x"), n, seed).alias("x")).where(F.col("x") >= n)
        walks += 1
    return walks


def shuffled_position(spark: SparkSession, number: Column, n: int, seed: int) -> Column:
    """Position of row ``number`` in the shuffled order of ``n`` rows.

    Positions that land outside 0..n-1 walk on along their cycle until they
    are inside, which keeps the mapping one-to-one.
    """
    again = F.array_repeat(F.lit(0), extra_walks(spark, n, seed))
    return F.aggregate(
        again, permuted(number, n, seed), lambda p, _: F.when(p < n, p).otherwise(permuted(p, n, seed))
    )


def shard_rows(df: DataFrame, keys: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0..shards-1) and ``slot`` (0, 1, ... in each shard) to every row.

    Shard sizes differ by at most one row. ``keys`` identify a row and fix
    its number; rows equal in all keys, null keys included, each get a place
    of their own. An empty table stays empty.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    n = df.count()
    numbered = number_rows(df, keys, "_number")
    position = shuffled_position(df.sparkSession, F.col("_number"), n, seed)
    return (
        numbered.withColumn("_position", position)
        .withColumn("shard", F.pmod("_position", F.lit(shards)).cast("int"))
        .withColumn("slot", F.floor(F.col("_position") / F.lit(shards)).cast("long"))
        .drop("_number", "_position")
    )
