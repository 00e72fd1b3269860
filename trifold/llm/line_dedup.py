"""Removal of boilerplate: lines that appear on many sites.

Cookie notices, menus and footers are repeated across sites, while a line that
one site repeats is left alone. The number of distinct sites of every line is
estimated with one HyperLogLog sketch per line; Spark merges the partial
sketches of its tasks, so a line on millions of pages moves as one sketch per
task. Lines whose estimate is too near the threshold to call are counted
exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trifold.llm.tables import identified
from trifold.operators.joins import join_per_key
from trifold.session import cut_lineage


def stripped(line: Column) -> Column:
    """A line without surrounding white space; carriage returns of other systems' line ends count as such."""
    return F.trim(line, F.lit(" \t\r\x0b\x0c"))


def line_hash(line: Column) -> Column:
    """64-bit hash of a line without surrounding white space."""
    return F.xxhash64(stripped(line))


def boilerplate_lines(lines: DataFrame, min_sites: int, lg_registers: int = 12) -> DataFrame:
    """The ``line`` values that appear on at least ``min_sites`` distinct ``site`` values, with their number of rows ``n``.

    The estimate's standard error is 1.04 / sqrt(registers); lines within four
    of them of the threshold (and one site more, for small counts) are
    decided by their exact count. A null site counts as no site.
    """
    doubt = 4 * 1.04 / math.sqrt(2**lg_registers) * min_sites + 1
    estimates = cut_lineage(
        lines.groupBy("line").agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(lg_registers))).alias("sites"), F.count("*").alias("n")
        ).where(F.col("sites") > min_sites - doubt)
    )
    sure = estimates.where(F.col("sites") > min_sites + doubt).select("line", "n")
    unsure = estimates.where(F.col("sites") <= min_sites + doubt).select("line", "n")
    counted = (
        join_per_key(lines.where(F.col("site").isNotNull()), unsure, ["line"], "n").distinct()
        .groupBy("line", "n").count().where(F.col("count") >= min_sites).select("line", "n")
    )
    return cut_lineage(sure.union(counted))


def remove_boilerplate(docs: DataFrame, min_sites: int = 10, site: str = "source") -> DataFrame:
    """``doc_id, n_lines, n_removed, text``: every document without its boilerplate lines.

    Lines are compared without surrounding white space; blank lines are kept. A
    null text has no lines and stays null. The order of the remaining lines
    does not change.
    """
    texts = identified(docs, "text", F.col(site).cast("string").alias("site")).withColumn("lines", F.split("text", "\n"))
    lines = (
        texts.select("doc_id", "site", F.explode("lines").alias("content"))
        .where(stripped(F.col("content")) != "").select("doc_id", "site", line_hash(F.col("content")).alias("line"))
    )
    boilerplate = boilerplate_lines(lines.select("site", "line"), min_sites)
    found = join_per_key(lines.select("doc_id", "line"), boilerplate, ["line"], "n")
    removals = found.groupBy("doc_id").agg(F.collect_set("line").alias("removed"))
    kept = F.filter("lines", lambda x: ~F.array_contains("removed", line_hash(x)) | (stripped(x) == ""))
    n_lines = F.coalesce(F.when(F.col("text").isNotNull(), F.size("lines")), F.lit(0))
    return (
        texts.join(removals, "doc_id", "left")
        .withColumn("kept", F.when(F.col("removed").isNull(), F.col("lines")).otherwise(kept))
        .select(
            "doc_id",
            n_lines.cast("long").alias("n_lines"),
            (n_lines - F.coalesce(F.when(F.col("text").isNotNull(), F.size("kept")), F.lit(0))).cast("long").alias("n_removed"),
            F.array_join("kept", "\n").alias("text"),
        )
    )
