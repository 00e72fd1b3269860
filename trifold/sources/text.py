"""Readers for the delimited text files the jobs read and write.

Every reader is a distributed scan: ``spark.read.text``, ``split`` on the
delimiter, a field-count filter, then typed fields via ``try_cast`` so a
malformed line is dropped instead of failing the job. Lines carry no
quoting, so ``spark.read.csv`` is not used. Readers of files written by
Java programs drop trailing empty fields before counting them, as Java's
``String.split`` does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trifold.functions.text import strip_whitespace
from trifold.sources.tables import MARKER_COUNT


def _fields(spark: SparkSession, path: str, delimiter: str, drop_trailing_empty: bool, strip: bool = False) -> DataFrame:
    line = F.col("value")
    if strip:
        line = strip_whitespace(line)
    if drop_trailing_empty:
        line = F.regexp_replace(line, f"{_escape(delimiter)}+$", "")
    return spark.read.text(path).select(F.split(line, _escape(delimiter)).alias("f"))


def _escape(delimiter: str) -> str:
    return "\\" + delimiter if delimiter in r".[]{}()\*+?^$|" else delimiter


def _at(i: int) -> Column:
    return F.get(F.col("f"), i)


def read_photos(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated photo lines with at least 5 fields: id, owner, tags, date taken, place id."""
    return (
        _fields(spark, path, "\t", True)
        .where(F.size("f") >= 5)
        .select(
            _at(0).try_cast("bigint").alias("photo_id"),
            _at(1).alias("owner_id"),
            _at(2).alias("tags"),
            _at(3).alias("date_taken"),
            _at(4).alias("place_id"),
        )
    )


def read_places(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated gazetteer lines with at least 6 fields."""
    return (
        _fields(spark, path, "\t", True)
        .where(F.size("f") >= 6)
        .select(
            _at(0).alias("place_id"),
            _at(1).try_cast("bigint").alias("woe_id"),
            _at(2).try_cast("double").alias("latitude"),
            _at(3).try_cast("double").alias("longitude"),
            _at(4).alias("place_name"),
            _at(5).alias("place_type"),
        )
    )


def read_counts(spark: SparkSession, path: str, name: str = "locality") -> DataFrame:
    """``name⇥n`` lines (locality counts, a ranked locality list); bad counts dropped."""
    return (
        _fields(spark, path, "\t", True)
        .where(F.size("f") >= 2)
        .select(_at(0).alias(name), _at(1).try_cast("bigint").alias("n"))
        .where(F.col("n").isNotNull() & (F.col(name) != ""))
    )


def read_patients(spark: SparkSession, path: str) -> DataFrame:
    """Comma-separated patient lines, stripped, with exactly 6 fields (all text)."""
    names = ["patient_id", "age", "gender", "postcode", "diseases", "drug_response"]
    return (
        _fields(spark, path, ",", False, strip=True)
        .where(F.size("f") == 6)
        .select(*[_at(i).alias(n) for i, n in enumerate(names)])
        .select(
            "patient_id",
            F.col("age").try_cast("int").alias("age"),
            "gender",
            "postcode",
            "diseases",
            F.col("drug_response").try_cast("double").alias("drug_response"),
        )
    )


def read_expression(spark: SparkSession, path: str) -> DataFrame:
    """``patient,gene,value`` lines; non-numeric gene or value lines dropped."""
    return (
        _fields(spark, path, ",", False)
        .where(F.size("f") == 3)
        .select(
            _at(0).alias("patient_id"),
            _at(1).try_cast("bigint").alias("gene_id"),
            _at(2).try_cast("double").alias("expression_value"),
        )
        .where(F.col("gene_id").isNotNull() & F.col("expression_value").isNotNull())
    )


def read_itemsets(spark: SparkSession, path: str) -> DataFrame:
    """``support⇥item⇥item…`` lines; items stay text, as a tab-joined ``items`` field."""
    return (
        _fields(spark, path, "\t", False, strip=True)
        .where(F.size("f") >= 2)
        .select(
            _at(0).try_cast("bigint").alias("support"),
            F.array_join(F.slice("f", 2, F.size("f") - 1), "\t").alias("items"),
        )
        .where(F.col("support").isNotNull())
    )


def read_frequent_itemsets(spark: SparkSession, path: str) -> DataFrame:
    """Itemset lines with numeric items: ``items array<bigint>, support``."""
    sets = read_itemsets(spark, path).select(
        "support", F.transform(F.split("items", "\t"), lambda x: x.try_cast("bigint")).alias("items")
    )
    return sets.where(F.forall("items", lambda x: x.isNotNull())).select(F.array_sort("items").alias("items"), "support")


def read_measurements(spark: SparkSession, path: str) -> DataFrame:
    """Comma-separated events: sample, fsc_a, ssc_a, then up to 14 markers (missing ones null)."""
    markers = [_at(3 + i).try_cast("double").alias(f"marker_{i}") for i in range(MARKER_COUNT)]
    return (
        _fields(spark, path, ",", True)
        .where(F.size("f") >= 3)
        .select(
            _at(0).alias("sample_id"),
            _at(1).try_cast("int").alias("fsc_a"),
            _at(2).try_cast("int").alias("ssc_a"),
            *markers,
        )
        .where(F.col("fsc_a").isNotNull() & F.col("ssc_a").isNotNull())
    )


def read_experiments(spark: SparkSession, path: str) -> DataFrame:
    """Sample metadata lines with at least 8 fields: the first (sample) and the last (researchers)."""
    return (
        _fields(spark, path, ",", True)
        .where(F.size("f") >= 8)
        .select(_at(0).alias("sample_id"), F.element_at("f", -1).alias("researchers"))
    )


def read_centroids(spark: SparkSession, path: str) -> DataFrame:
    """``id⇥n⇥x1⇥x2…`` centroid lines as ``cluster_id, n, center``.

    Sizes and coordinates that are not numbers stay null and missing
    coordinates give an empty list; loading such a table as centres fails
    with a clear error. Blank lines are skipped.
    """
    return (
        _fields(spark, path, "\t", True)
        .where(F.trim(F.array_join("f", "")) != "")
        .select(
            _at(0).alias("cluster_id"),
            _at(1).try_cast("bigint").alias("n"),
            F.transform(F.slice("f", 3, F.greatest(F.size("f") - 2, F.lit(0))), lambda x: x.try_cast("double")).alias("center"),
        )
    )
