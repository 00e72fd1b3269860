"""Parquet tables of the three domains, read with fixed schemas.

A fixed schema keeps every job's plan independent of whatever a writer put in
a file footer, and lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PHOTOS = T.StructType(
    [
        T.StructField("photo_id", T.LongType()),
        T.StructField("owner_id", T.StringType()),
        T.StructField("tags", T.StringType()),
        T.StructField("date_taken", T.StringType()),
        T.StructField("place_id", T.StringType()),
        T.StructField("uploaded_at", T.TimestampNTZType()),
    ]
)

PLACES = T.StructType(
    [
        T.StructField("place_id", T.StringType()),
        T.StructField("woe_id", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("place_name", T.StringType()),
        T.StructField("place_type", T.StringType()),
    ]
)

PATIENTS = T.StructType(
    [
        T.StructField("patient_id", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("postcode", T.StringType()),
        T.StructField("diseases", T.StringType()),
        T.StructField("drug_response", T.DoubleType()),
    ]
)

EXPRESSION = T.StructType(
    [
        T.StructField("patient_id", T.StringType()),
        T.StructField("gene_id", T.LongType()),
        T.StructField("expression_value", T.DoubleType()),
    ]
)

TIMED_READINGS = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("patient_id", T.StringType()),
        T.StructField("gene_id", T.LongType()),
        T.StructField("expression_value", T.DoubleType()),
        T.StructField("read_at", T.TimestampNTZType()),
    ]
)

EXPERIMENTS = T.StructType(
    [
        T.StructField("sample_id", T.StringType()),
        T.StructField("sample_date", T.StringType()),
        T.StructField("experiment", T.StringType()),
        T.StructField("day", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("instrument", T.StringType()),
        T.StructField("researchers", T.StringType()),
    ]
)

MARKER_COUNT = 14
MARKERS = [f"marker_{i}" for i in range(MARKER_COUNT)]

MEASUREMENTS = T.StructType(
    [
        T.StructField("sample_id", T.StringType()),
        T.StructField("fsc_a", T.IntegerType()),
        T.StructField("ssc_a", T.IntegerType()),
    ]
    + [T.StructField(m, T.DoubleType()) for m in MARKERS]
)

CENTROIDS = T.StructType(
    [
        T.StructField("cluster_id", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("ly6c", T.DoubleType()),
        T.StructField("cd11b", T.DoubleType()),
        T.StructField("sca1", T.DoubleType()),
    ]
)

GENE_ITEMSETS = T.StructType(
    [
        T.StructField("support", T.LongType()),
        T.StructField("items", T.StringType()),
    ]
)

SCHEMAS = {
    "photos": PHOTOS,
    "places": PLACES,
    "patients": PATIENTS,
    "expression": EXPRESSION,
    "timed_readings": TIMED_READINGS,
    "experiments": EXPERIMENTS,
    "measurements": MEASUREMENTS,
    "centroids": CENTROIDS,
    "gene_itemsets": GENE_ITEMSETS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the domain tables from ``root`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessors for the domain tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
