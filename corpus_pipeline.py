"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept and returns those
it keeps, with all their columns; the last one returns the packed sequences.

Filters judge rows, not ids: of rows that repeat, one stays, and a text isn't
lost because another one with its ``doc_id`` is dropped. Rows without a
``doc_id`` are judged like all others and left out of the sequences. The
documents given to a stage must be a stored table, which has its rows in the
same order each time it is read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trifold.llm import jobs
from trifold.llm.decontamination import benchmark_overlap
from trifold.llm.exact_dedup import exact_duplicates
from trifold.llm.simhash import near_duplicates
from trifold.llm.tables import read_table
from trifold.llm.toxicity import without_toxic
from trifold.session import fresh_state_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the toxicity model scores below one half."""
    return without_toxic(docs, jobs.toxicity_model(docs, read_table(spark, sf_dir, "labels")))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of documents that are equal but for white space."""
    return without(docs, lambda rows: exact_duplicates(rows).where(~F.col("kept")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return without(docs, lambda rows: near_duplicates(rows, words=3, max_bits=2).where(F.col("doc_id") != F.col("component_id")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents of which less than a twentieth is benchmark text."""
    return without(docs, lambda rows: benchmark_overlap(rows, read_table(spark, sf_dir, "benchmark")).where("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the remaining documents' tokens in sequences of 1,024."""
    return jobs.pack_texts(docs)


def without(docs: DataFrame, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` that ``find`` does not return when each has an id of its own."""
    rows = docs.select(F.monotonically_increasing_id().alias("doc_id"), "text", F.struct(*docs.columns).alias("document"))
    dropped = find(rows.select("doc_id", "text")).select("doc_id")
    return rows.join(dropped, "doc_id", "left_anti").select("document.*")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("benchmark contamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table; each stage's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    folder = fresh_state_path(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
