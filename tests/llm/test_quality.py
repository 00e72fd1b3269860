"""Quality scores: held-out accuracy, and votes against a plain version that compares one pair at a time."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from trifold.llm import jobs, quality

from text_tables import DOCUMENTS, any_documents, documents, no_documents, odd_documents


def test_shapes_and_terms():
    assert quality.shapes("END!! of  x12\tÉtude, ###".encode()) == [b"A!!", b"a", b"a0", b"a,", b"###"]
    assert not quality.term_counts(None).any() and not quality.term_counts(" \n").any()
    assert quality.term_counts("a b").sum() == quality.term_counts("b a").sum() == 4


def test_held_out_quality(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = jobs.document_quality(spark, root).where("held_out").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").collect()
    good, poor = [r for r in rows if r.quality], [r for r in rows if not r.quality]
    assert sum(r.predicted for r in good) / len(good) > 0.98
    assert sum(1 - r.predicted for r in poor) / len(poor) > 0.9


def test_votes_equal_a_plain_version():
    rng = np.random.default_rng(4)
    known = quality.unit(rng.normal(size=(200, 5)))
    known[50:80] = known[10]
    labels = rng.integers(0, 2, 200)
    model = quality.QualityModel(np.ones(6), rng.normal(size=(6, 5)), known, labels)
    counts = rng.integers(0, 4, (40, 6)).astype(float)
    counts[:2] = 0
    found = model.score(counts)
    assert found[0] == found[1] == labels.mean()
    for row, score in zip(counts[2:], found[2:]):
        z = [sum(math.log1p(c) * d for c, d in zip(row, column)) for column in model.directions.T]
        size = math.sqrt(sum(x * x for x in z))
        similar = [sum(a * b for a, b in zip(z, v)) / size for v in known]
        least = sorted(similar)[-quality.NEIGHBOURS] - 1e-6
        votes = [(max(s, 0) ** quality.SHARPNESS, y) for s, y in zip(similar, labels) if s >= least]
        assert score == pytest.approx(sum(v * y for v, y in votes) / sum(v for v, _ in votes))


def test_every_row_gets_a_score(spark, any_documents, no_documents):
    labels = any_documents.selectExpr("doc_id", "case when doc_id % 7 = 0 then null else cast(length(text) > 300 as int) end as quality")
    model = quality.fit(any_documents, labels)
    doubled = any_documents.union(any_documents.limit(3))
    scores = quality.scored(doubled, model).collect()
    assert len(scores) == doubled.count() and all(0 <= r.score <= 1 for r in scores)
    assert quality.scored(no_documents, model).collect() == []


def test_without_labels_every_score_is_one_half(spark, no_documents):
    docs = spark.createDataFrame([(1, "some words", "en", "s", 0), (2, None, "en", "s", 0)], DOCUMENTS)
    labels = spark.createDataFrame([(1, None), (7, 1)], "doc_id bigint, quality int")
    assert quality.fit(docs, labels) is None is quality.fit(no_documents, labels)
    assert {tuple(r) for r in quality.scored(docs, None).collect()} == {(1, 0.5), (2, 0.5)}


def test_a_single_label_and_a_very_long_text(spark):
    docs = spark.createDataFrame([(1, "some words", "en", "s", 0), (2, "other words " * 300_000, "en", "s", 0)], DOCUMENTS)
    model = quality.fit(docs, spark.createDataFrame([(1, 1)], "doc_id bigint, quality int"))
    assert all(r.score == pytest.approx(1) for r in quality.scored(docs, model).collect())
