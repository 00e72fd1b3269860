"""Reading the text tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The parquet table ``name`` under the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def identified(docs: DataFrame, *columns: str) -> DataFrame:
    """``doc_id`` and the named columns of the rows that have a ``doc_id``."""
    return docs.select("doc_id", *columns).where(F.col("doc_id").isNotNull())
