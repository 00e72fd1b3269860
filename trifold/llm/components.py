"""Connected components of a graph given as links between numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trifold.session import cut_lineage


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Every linked node with the smallest node it can reach: ``node, root``.

    Alternates two rewirings until nothing changes: each node's larger
    neighbours move to its smallest neighbour, then each node's smaller
    neighbours do. Both keep components intact and never add links beyond a
    constant factor, and the number of rounds grows with the logarithm of the
    longest chain. Nodes without a link to another node are not returned.
    """
    u, v = F.col("u"), F.col("v")
    edges = cut_lineage(
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(u != v).distinct()
    )
    state = _state(edges)
    while state[0]:
        edges = cut_lineage(_move_smaller(_move_larger(edges)))
        previous, state = state, _state(edges)
        if state == previous:
            break
    return edges.select(u.alias("node"), v.alias("root"))


def _move_larger(edges: DataFrame) -> DataFrame:
    u, v = F.col("u"), F.col("v")
    both = edges.select("u", "v").union(edges.select(v.alias("u"), u.alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    moved = both.where(v > u).join(smallest, "u")
    return moved.select(v.alias("u"), F.col("m").alias("v")).distinct()


def _move_smaller(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(smallest, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(smallest.select("u", F.col("m").alias("v"))).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
