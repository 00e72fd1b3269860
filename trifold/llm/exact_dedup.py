"""Exact duplicates by comparing documents as lists of chunk identifiers.

A text is normalised (white space deleted) and cut into chunks where its own
content says so, so equal texts are cut alike. A document is then its recipe:
the ordered list of its chunks' hashes, a few bytes per thousand characters.
Only recipes are shuffled to find documents that may be equal. For those, and
only those, chunks are compared as text: a hash that stands for one text is a
verified identifier; where two texts share a hash, the chunk's place in the
order of those texts is added to tell them apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trifold.llm.tables import identified
from trifold.operators.joins import broadcast_if_small, join_per_key
from trifold.session import cut_lineage

WHITE_SPACE = r"[\x20\x09-\x0D]+"
# A chunk ends wherever three letters in a row fall in these sets, about every
# 400 characters. The place depends on nothing before it, so a passage is cut
# alike wherever it stands. Text without such letters (other scripts) is cut
# every 4,000 characters.
CHUNK = r"(?s).{1,4000}?[bdgkpvwBDGKPVW][aeiou][bdgkpvw]|.{1,4000}"


def normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def chunks(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def chunk_hash(chunk: Column) -> Column:
    return F.xxhash64(chunk)


def recipes(docs: DataFrame) -> DataFrame:
    """Per document its length in characters, normalised text's SHA-256 and recipe."""
    rows = identified(docs, "text").withColumn("plain", normalised(F.col("text")))
    return rows.select(
        "doc_id",
        F.length(F.coalesce("text", F.lit(""))).cast("long").alias("characters"),
        F.sha2(F.encode("plain", "UTF-8"), 256).alias("text_sha256"),
        F.transform(chunks(F.col("plain")), chunk_hash).alias("recipe"),
    )


def ambiguous_chunks(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Chunks of candidate documents whose hash stands for several texts.

    Returns ``doc_id, position, ordinal``; the ordinal numbers the texts that
    share the hash. Usually there are none.
    """
    texts = identified(docs, "text").join(candidates, "doc_id", "left_semi")
    pieces = texts.select("doc_id", F.posexplode(chunks(normalised(F.col("text")))).alias("position", "chunk")).withColumn(
        "hash", chunk_hash(F.col("chunk"))
    )
    clashes = (
        pieces.groupBy("hash").agg(F.min("chunk").alias("least"), F.max("chunk").alias("most"))
        .where(F.col("least") != F.col("most")).select("hash")
    )
    clashing = cut_lineage(pieces.join(clashes, "hash", "left_semi"))
    order = Window.partitionBy("hash").orderBy("chunk")
    ordinals = clashing.select("hash", "chunk").distinct().withColumn("ordinal", F.row_number().over(order))
    return clashing.join(ordinals, ["hash", "chunk"]).select("doc_id", "position", "ordinal")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` of every document.

    Texts are equal when they are identical without ASCII white space; a null
    text equals an empty one. Of each group the row with most characters in
    its original text stays, then the one with the smallest ``doc_id``.
    """
    listed = cut_lineage(recipes(docs).withColumn("key", F.xxhash64("recipe")))
    repeated = cut_lineage(listed.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > 1))
    candidates = cut_lineage(join_per_key(listed.select("doc_id", "key"), repeated, ["key"], "n").select("doc_id"))
    told_apart = cut_lineage(
        ambiguous_chunks(docs, broadcast_if_small(candidates)).groupBy("doc_id").agg(
            F.array_sort(F.collect_list(F.struct("position", "ordinal"))).alias("clashes")
        )
    )
    verified = listed.join(broadcast_if_small(told_apart), "doc_id", "left")
    best = verified.groupBy("recipe", "clashes").agg(
        F.first("text_sha256").alias("text_sha256"),
        F.max_by("doc_id", F.struct("characters", -F.col("doc_id"))).alias("keep_id"), F.count("*").alias("group_size"),
    )
    # Equal texts also share their digest, a shorter key than the recipe.
    return join_per_key(listed, cut_lineage(best.drop("recipe", "clashes")), ["text_sha256"], "group_size").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"
    )
