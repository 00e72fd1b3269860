"""Text jobs and the corpus pipeline on the smallest tables."""

from __future__ import annotations

import os

import corpus_pipeline
import pytest

from trifold.llm import jobs

from text_tables import DOCUMENTS, documents

JOBS = [
    "boilerplate_free_documents", "near_duplicate_documents", "document_shards", "document_toxicity", "packed_documents",
    "exact_duplicate_documents", "documents_without_repeats", "document_tokens", "benchmark_contamination",
]


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize("name", JOBS)
def test_every_document_is_in_the_result(spark, root, name):
    ids = {r.doc_id for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id").collect()}
    assert {r.doc_id for r in getattr(jobs, name)(spark, root).select("doc_id").collect()} == ids


def test_licences_are_found(spark, root):
    assert set(jobs.document_licences(spark, root).columns) == {"doc_id", "passage", "licence", "similarity"}


def test_held_out_toxicity(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = jobs.document_toxicity(spark, root).where("held_out")
    rows = scores.join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").collect()
    right = sum(r.predicted == r.toxic for r in rows) / len(rows)
    caught = sum(r.predicted for r in rows if r.toxic) / sum(r.toxic for r in rows)
    assert right > 0.93 and caught > 0.65


def test_pipeline_stages_keep_columns_and_clean_documents(spark, root, scratch_dir):
    docs = spark.read.parquet(f"{root}/documents.parquet").selectExpr("*", "1 as component_id", "'x' as terms")
    odd = spark.createDataFrame([(None, "no id", "en", "s", 5), (10**6, None, None, None, None), (10**6 + 1, "", "en", "s", 0)], DOCUMENTS)
    docs = docs.union(odd.selectExpr("*", "1", "'x'"))
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        path = f"{scratch_dir}/stage-{number}"
        stage(spark, docs, root).write.parquet(path)
        kept = spark.read.parquet(path)
        assert kept.columns == docs.columns
        assert 0.5 * docs.count() < kept.count() <= docs.count()
        assert kept.where("doc_id is null").count() == 1
        docs = kept
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert packed.select("doc_id").distinct().count() == docs.count() - 1


def test_pipeline_runs_from_the_documents_table(spark, root):
    assert {"sequence_id", "offset"} <= set(corpus_pipeline.run(spark, root).columns)


def test_stages_accept_an_empty_table(spark, root):
    empty = spark.createDataFrame([], DOCUMENTS)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, root).collect() == []


def test_stages_judge_rows_and_not_ids(spark, root, scratch_dir):
    """Made-up texts: one row is delivered twice, and a clean text has the id of a copied one."""
    clean, copied, doubled = (" ".join(f"{word}{i}" for i in range(60)) for word in ("clean", "copied", "doubled"))
    rows = [(1, copied), (2, copied), (2, clean), (3, doubled), (3, doubled), (None, copied + " once more")]
    path = f"{scratch_dir}/repeated-ids"
    spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], DOCUMENTS).write.parquet(path)
    kept = spark.read.parquet(path)
    for number, stage in enumerate((corpus_pipeline.drop_exact_duplicates, corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_contaminated)):
        stage(spark, kept, root).write.parquet(f"{path}-{number}")
        kept = spark.read.parquet(f"{path}-{number}")
        assert sorted(r.text for r in kept.where("doc_id is not null").collect()) == sorted([clean, copied, doubled])
