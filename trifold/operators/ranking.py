"""Ranking operators: global top-k, top-k per group and positions within groups.

All break ties on an explicit, total order so results never depend on
arrival or hash order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trifold.session import cut_lineage


def _order(by: list[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in by]


def top_k(df: DataFrame, order: list[Column | str], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, with a 1-based rank.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: every task keeps
    only its own k best rows, so at most k rows per task are shuffled to the
    final merge. The rank is then numbered over those k rows.
    """
    cols = _order(order)
    best = df.orderBy(*cols).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*cols)).cast("int"))


def positions(
    df: DataFrame,
    group: list[str],
    order: list[str],
    pos_col: str = "pos",
    partitions: int | None = None,
) -> DataFrame:
    """1-based position of every row within its group, in ascending ``order``.

    Unlike ``row_number()`` over a window partitioned by ``group``, no task
    ever sorts a whole group: rows are range-partitioned on
    ``group + order``, each range numbers its own rows, and the number of
    rows of each group in earlier ranges (a table of ranges x groups) is
    added as an offset. ``order`` must make rows unique within a group.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(df.repartitionByRange(n, *group, *order).withColumn("_range", F.spark_partition_id()))
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_range", *group).orderBy(*order))
    )
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("_range", *group)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("_offset", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
        .select("_range", *group, "_offset")
    )
    # One row per (range, group): bounded by the number of ranges times groups.
    return (
        local.join(F.broadcast(offsets), ["_range", *group])
        .withColumn(pos_col, (F.col("_offset") + F.col("_local")).cast("int"))
        .drop("_range", "_local", "_offset")
    )


def top_k_per_group(
    df: DataFrame,
    group: list[str],
    order: list[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with a 1-based rank.

    ``row_number() <= literal`` lets Spark insert a WindowGroupLimit, which
    trims each group to k rows before the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(*_order(order))
    return (
        df.withColumn(rank_col, F.row_number().over(w).cast("int"))
        .where(F.col(rank_col) <= F.lit(int(k)))
    )
