"""Ranked search against a plain version that scores every document for every item."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from trifold.llm.ranked_search import build_index, search

from text_tables import DOCUMENTS, any_documents, documents, no_documents, odd_documents, texts_of

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER_TO_LOWER = {c: c + 32 for c in range(65, 91)}
ITEMS = "item_id bigint, text string, doc_id int, query string, terms int"


def plain_terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(UPPER_TO_LOWER))


def plain_ranking(texts: list[tuple[int, str | None]], items: dict[int, str | None], k: int) -> set[tuple]:
    counts = [(doc_id, Counter(plain_terms(text))) for doc_id, text in texts]
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    found = set()
    for item_id, text in items.items():
        scores = []
        weights = {}
        for term in set(plain_terms(text)):
            held = sum(term in c for _, c in counts)
            weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held + 1)))
        for doc_id, c in counts:
            m = 10 + 90 * c.total() * n_docs // max(n_terms, 1)
            scores.append((-sum(w * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weights.items()), doc_id))
        found |= {(item_id, i + 1, doc_id, -s) for i, (s, doc_id) in enumerate(sorted(scores)[:k]) if s < 0}
    return found


def searched(spark, docs, items, path, **options) -> list[tuple]:
    build_index(docs).write.parquet(path)
    table = spark.createDataFrame([(i, t, 1, "x", 2) for i, t in items], ITEMS)
    return [tuple(r) for r in search(spark.read.parquet(path), docs, table, **options).collect()]


@pytest.mark.parametrize("k,pass_bytes", [(10, 10**6), (3, 2000)])
def test_ranking_equals_the_plain_version(spark, any_documents, tmp_path, k, pass_bytes):
    texts = texts_of(any_documents)
    items = {i: text[:300] for i, text in enumerate(t for t in list(texts.values())[::29] if t)}
    items |= {900: None, 901: "", 902: "--- !!", 903: "NoSuchWordAnywhere", 904: "the", 905: "日本語 Über"}
    found = searched(spark, any_documents, items.items(), str(tmp_path / "index"), k=k, pass_bytes=pass_bytes)
    assert len(found) == len(set(found)) and set(found) == plain_ranking(list(texts.items()), items, k)


def test_equal_scores_are_ranked_by_id(spark, tmp_path):
    texts = [(i, "one Common text") for i in range(300)] + [(i, "other words here") for i in range(300, 700)] + [(700, None)]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in reversed(texts)], DOCUMENTS).repartition(4)
    found = searched(spark, docs, [(1, "common"), (2, "words common")], str(tmp_path / "index"))
    assert set(found) == plain_ranking(texts, {1: "common", 2: "words common"}, 10)
    assert [r[2] for r in sorted(found) if r[0] == 1] == list(range(10))


def test_repeated_rows_and_a_very_long_text(spark, tmp_path):
    texts = [(1, "red fish"), (1, "red fish"), (2, "blue fish " * 400_000 + "red"), (3, "a"), (4, "b")]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in texts] + [(None, "red", "en", "s", 0)], DOCUMENTS)
    items = [(7, "red"), (7, "blue"), (7, "red"), (None, "red")]
    found = searched(spark, docs, items, str(tmp_path / "index"))
    assert sorted(found) == sorted(r for r in [*plain_ranking(texts, {7: "red blue"}, 10)])
    assert [r[2] for r in sorted(found)].count(1) == 2


def test_nothing_to_search(spark, no_documents, tmp_path):
    assert searched(spark, no_documents, [(1, "word")], str(tmp_path / "a")) == []
    docs = spark.createDataFrame([(1, "word", "en", "s", 0)], DOCUMENTS)
    assert searched(spark, docs, [], str(tmp_path / "b")) == []
