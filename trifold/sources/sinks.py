"""Writers: tab-separated text lines without header, and quarantine tables.

Ordered outputs are written as range-ordered part files (part 0 holds the
first lines), so no single task has to hold the whole result;
``single_file=True`` merges them into one file in the same order. Lines are
built as one string column and written with ``write.text``, which neither
quotes nor escapes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trifold.functions.photos import alphabet_bucket
from trifold.plans import cytometry, genes, photos

# Writers never replace existing output: writing to a path that exists fails,
# so a rerun needs a new path and nothing a caller names is ever deleted.
WRITE_MODE = "errorifexists"


def write_lines(df: DataFrame, line: str, path: str, order: list[Column] | None = None, single_file: bool = False) -> None:
    """Write one text line per row, optionally in a global order."""
    out = df
    if order:
        out = out.orderBy(*order)
    out = out.select(F.col(line).alias("value"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode(WRITE_MODE).text(path)


def write_counts(df: DataFrame, path: str, name: str = "locality", single_file: bool = False) -> None:
    """``name⇥n`` lines, count descending then name."""
    lines = df.select(name, "n", F.concat_ws("\t", F.col(name), F.col("n").cast("string")).alias("line"))
    write_lines(lines, "line", path, [F.desc("n"), F.asc(name)], single_file)


def write_ranked(df: DataFrame, path: str, name: str = "locality", single_file: bool = True) -> None:
    """``name⇥n`` lines of a ranked list, in rank order."""
    lines = df.select("rank", F.concat_ws("\t", F.col(name), F.col("n").cast("string")).alias("line"))
    write_lines(lines, "line", path, [F.asc("rank")], single_file)


def write_alphabetic(counts: DataFrame, path: str) -> None:
    """Locality counts as five bucket folders (``bucket=1`` .. ``bucket=5``), each sorted by locality.

    Tasks take ranges of (bucket, locality); a bucket's part files follow each other in order.
    """
    lines = counts.select(
        alphabet_bucket(F.col("locality")).alias("bucket"),
        "locality",
        F.concat_ws("\t", F.col("locality"), F.col("n").cast("string")).alias("value"),
    )
    (
        lines.repartitionByRange("bucket", "locality")
        .sortWithinPartitions("bucket", "locality")
        .select("bucket", "value")
        .write.mode(WRITE_MODE)
        .partitionBy("bucket")
        .text(path)
    )


def write_tag_report(report: DataFrame, path: str, single_file: bool = True) -> None:
    """The top-locality tag report as lines in rank order."""
    write_lines(photos.tag_report_lines(report), "line", path, [F.asc("rank")], single_file)


def write_itemsets(itemsets: DataFrame, path: str, single_file: bool = False) -> None:
    """Itemset lines, support descending (items ascending on ties)."""
    lines = itemsets.withColumn("line", genes.itemset_line())
    write_lines(lines, "line", path, [F.desc("support"), F.asc("items")], single_file)


def write_rules(rules: DataFrame, path: str, single_file: bool = False) -> None:
    """Rule lines, confidence descending (then antecedent, consequent)."""
    lines = rules.withColumn("line", genes.rule_line())
    write_lines(lines, "line", path, [F.desc("confidence"), F.asc("antecedent"), F.asc("consequent")], single_file)


def write_centroids(result: DataFrame, path: str, single_file: bool = True) -> None:
    """Centroid lines ordered by cluster id."""
    write_lines(cytometry.centroid_lines(result), "line", path, [F.asc("cluster_id")], single_file)


def write_table(df: DataFrame, path: str) -> None:
    """A parquet table (for quarantined records and other row outputs)."""
    df.write.mode(WRITE_MODE).parquet(path)


def write_quarantine(usable: DataFrame, rejected: DataFrame, usable_path: str, rejected_path: str) -> None:
    """Write the records a job can use and the rejected ones with their reasons."""
    write_table(usable, usable_path)
    write_table(rejected, rejected_path)
