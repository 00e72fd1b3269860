"""Quality scores by the votes of the most similar labelled documents.

Documents become latent-semantic vectors: weighted counts of their terms,
projected on the strongest directions of the labelled documents' term counts.
Terms are the words, the words' shapes (upper case, lower case, digits and
signs, so that ``END!!`` reads ``A!!``) and repetitions of the text itself.
The labelled vectors are few and go to every task, which compares blocks of
documents with all of them; the nearest ones vote with the weight of their
similarity.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trifold.llm.tables import identified
from trifold.llm.workers import map_batches

# Fitting looks at no more labelled documents than this, however many there are.
MAX_TRAINING_ROWS = 10_000
FEATURES = 2048
DIRECTIONS = 64
NEIGHBOURS = 20
# Similarities are raised to this power, so that close neighbours outvote distant ones.
SHARPNESS = 4
BLOCK = 512
_SHAPE = bytes(
    ord("A") if 65 <= b <= 90 else ord("a") if 97 <= b <= 122 or b >= 128 else ord("0") if 48 <= b <= 57 else b for b in range(256)
)
_COLLAPSED = np.isin(np.arange(256), list(b"Aa0"))


def shapes(text: bytes) -> list[bytes]:
    """The words of a text with each run of letters or digits as one sign."""
    signs = np.frombuffer(text.translate(_SHAPE), np.uint8)
    kept = np.ones(len(signs), bool)
    kept[1:] = (signs[1:] != signs[:-1]) | ~_COLLAPSED[signs[1:]]
    return signs[kept].tobytes().split()


def term_counts(text: str | None) -> np.ndarray:
    """How often each hashed term occurs in a text; all zero for one without words."""
    data = (text or "").encode()
    words = data.lower().split()
    terms = Counter(words)
    terms.update({b"shape " + shape: n for shape, n in Counter(shapes(data)).items()})
    terms[b"same word again"] = sum(map(eq, words, words[1:]))
    triples = len(words) - 2
    terms[b"same words again"] = max(0, triples - len(set(zip(words, words[1:], words[2:]))))
    places = np.fromiter((crc32(term) % FEATURES for term in terms), np.int64, len(terms))
    return np.bincount(places, list(terms.values()), FEATURES).astype(np.float32)


@dataclass
class QualityModel:
    """Labelled latent vectors and the projection that leads to them."""

    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def project(self, counts: np.ndarray) -> np.ndarray:
        return unit(np.log1p(counts) * self.weights @ self.directions)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Share of label 1 in the votes for each row of term counts.

        Equally similar neighbours vote together, even if they are more than
        asked for. Without any similar neighbour the share among all labels
        counts.
        """
        similar = self.project(counts) @ self.vectors.T
        near = min(NEIGHBOURS, len(self.labels))
        least = np.partition(similar, -near, axis=1)[:, -near]
        row, column = np.nonzero(similar >= np.maximum(least - 1e-6, 1e-6)[:, None])
        votes = similar[row, column].astype(np.float64) ** SHARPNESS
        total = np.bincount(row, votes, len(counts))
        good = np.bincount(row, votes * self.labels[column], len(counts))
        return np.clip(np.where(total > 0, good / np.where(total > 0, total, 1), self.labels.mean()), 0, 1)


def unit(rows: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(length > 0, length, 1)


def fit(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Learn from the documents with a ``quality`` label (0 or 1; others are ignored).

    With more than ``MAX_TRAINING_ROWS`` labelled documents, those with the
    smallest hash of their id are taken. Without any there is no model.
    """
    marked = labels.select("doc_id", F.col("quality").cast("int").alias("label")).where(F.col("label").isin(0, 1))
    chosen = marked.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(MAX_TRAINING_ROWS)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [term_counts(text.as_py()).tobytes() for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["label"], pa.array(counts, pa.binary())], ["doc_id", "label", "counts"])

    texts = identified(docs, "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = map_batches(texts, read, f"doc_id {kind}, label int, counts binary").toArrow().sort_by([("doc_id", "ascending"), ("counts", "ascending")])
    if not len(rows):
        return None
    counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), np.float32).reshape(len(rows), FEATURES)
    weights = np.log((1 + len(rows)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    known = unit(np.log1p(counts) * weights)
    _, directions = np.linalg.eigh(known.T @ known)
    model = QualityModel(weights, directions[:, -DIRECTIONS:].astype(np.float32), np.zeros(0), rows["label"].to_numpy())
    model.vectors = model.project(counts)
    return model


def scored(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``doc_id, score`` of every document, the score from 0 (poor) to 1 (good).

    Repeated rows are scored each time. A text without words, such as a null
    one, has no neighbours and gets the share of good documents among the
    labelled ones; without a model every score is 0.5.
    """
    source = identified(docs, "text")
    if model is None:
        return source.select("doc_id", F.lit(0.5).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                part = batch.slice(start, BLOCK)
                scores = shared.value.score(np.stack([term_counts(text.as_py()) for text in part["text"]]))
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])

    return map_batches(source, rate, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, score double")
