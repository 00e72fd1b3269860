"""Runnable text jobs: each takes a SparkSession and the folder holding the tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trifold.llm import decontamination, exact_dedup, licences, line_dedup, packing, quality, ranked_search, sharding, simhash, substring_dedup, token_planes, toxicity, vector_codes
from trifold.llm.tables import read_table
from trifold.operators.joins import join_per_key
from trifold.session import cut_lineage, fresh_state_path

SHARDS = 24
SEQUENCE_TOKENS = 1024
END_ID = 2


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def digest(text: Column) -> Column:
    """SHA-256 of a text in UTF-8, as lower-case hex digits."""
    return F.sha2(F.encode(text, "UTF-8"), 256)


def boilerplate_free_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines that ten or more sources share."""
    return line_dedup.remove_boilerplate(read_table(spark, root, "documents"), min_sites=10)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash and the smallest id among its near-duplicates."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"), words=3, max_bits=2)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.withColumn("fingerprint", digits)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """A shuffled assignment of all documents to 24 shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32")
    )
    placed = sharding.shard_rows(docs, ["doc_id"], SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def held_out(doc_id: str) -> Column:
    """A fixed fifth of all ids, never learned from."""
    return F.crc32(F.encode(F.col(doc_id).cast("string"), "UTF-8")) % 5 == 0


def toxicity_model(docs: DataFrame, labels: DataFrame) -> PipelineModel | None:
    return toxicity.fit(docs, labels.where(~held_out("doc_id")))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels outside the held-out fifth."""
    docs = read_table(spark, root, "documents")
    scores = toxicity.scored(docs, toxicity_model(docs, read_table(spark, root, "labels")))
    return scores.select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out fifth."""
    docs = read_table(spark, root, "documents")
    model = quality.fit(docs, read_table(spark, root, "labels").where(~held_out("doc_id")))
    return quality.scored(docs, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 1,024 tokens."""
    return pack_texts(read_table(spark, root, "documents"))


def pack_texts(docs: DataFrame) -> DataFrame:
    pieces = packing.token_pieces(docs, tokenizer_file(), END_ID, SEQUENCE_TOKENS)
    listed = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(listed, SEQUENCE_TOKENS, ["doc_id", "piece"])


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays for each group of documents equal but for white space."""
    return exact_dedup.exact_duplicates(read_table(spark, root, "documents"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Documents without 20-word passages that an earlier document holds."""
    cleaned = substring_dedup.remove_repeated_passages(read_table(spark, root, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", digest(F.col("text")).alias("kept_sha256"))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices inside documents."""
    return licences.scan_licences(read_table(spark, root, "documents"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' token ids as byte planes and read them back."""
    path = fresh_state_path(spark, "token-planes")
    token_planes.write_tokens(read_table(spark, root, "documents"), path, tokenizer_file(), END_ID)
    return token_planes.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document consists of benchmark passages."""
    found = decontamination.benchmark_overlap(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        digest(F.array_join("items", ",")).alias("items_sha256"), "contaminated",
    )


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    docs = read_table(spark, root, "documents")
    path = fresh_state_path(spark, "search-index")
    ranked_search.build_index(docs).write.parquet(path)
    return ranked_search.search(spark.read.parquet(path), docs, read_table(spark, root, "benchmark"), k=10)


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Four-byte codes of all embeddings, with the error of each and of its label's vectors together."""
    encoded, codebooks = vector_codes.compress(read_table(spark, root, "embeddings"))
    label = [F.coalesce("label", F.lit(0)).alias("known_label"), F.col("label").isNull().alias("unlabelled")]
    errors = encoded.groupBy(*label).agg(F.sum("error").alias("label_error"), F.count("*").alias("n"))
    rated = join_per_key(encoded.select("*", *label), cut_lineage(errors), ["known_label", "unlabelled"], "n")
    digits = F.transform("entries", lambda e: F.lower(F.lpad(F.hex(e), 2, "0")))
    numbers = ",".join(map(str, codebooks.ravel().tolist()))
    return rated.select(
        "vec_id", F.array_join(digits, "").alias("code"), "error", "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"),
    )
