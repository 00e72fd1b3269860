"""Toxicity scores from a factorization machine over hashed terms.

A factorization machine adds to the linear weight of every term a weight for
every pair of terms, the product of two short learned vectors. It can so learn
that an insult next to the mention of a group is worse than either alone,
which additive weights can't express.

Terms are lower-cased words and their stems (first letters), hashed into a
fixed number of features. Through the stems, inflected and compounded forms of
a word share weights; the whole word tells apart those that only start alike.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import HashingTF, UnivariateFeatureSelector, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trifold.llm.tables import identified
from trifold.session import cut_lineage

FEATURES = 1 << 15
STEMS = (4, 6)
# Fitting looks at no more labelled documents than this, however many there are.
MAX_TRAINING_ROWS = 20_000
# The machine passes over its few rows a hundred times; more partitions would only add tasks.
TRAINING_PARTITIONS = 4
# Times the machine is fitted: on terms that tell by themselves, then with those that tell what it missed.
FITS = 2
# Chance of letting in any feature that does not differ between the classes.
CHANCE = 0.01
NOT_LETTERS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text: Column) -> Column:
    """A text's distinct words and their stems; none for a null or empty one."""
    words = F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), NOT_LETTERS))
    return F.flatten(F.transform(F.array_remove(words, ""), lambda w: F.array(w, *[F.substring(w, 1, n) for n in STEMS])))


def featurise(texts: DataFrame) -> DataFrame:
    hashing = HashingTF(inputCol="terms", outputCol="features", numFeatures=FEATURES, binary=True)
    return hashing.transform(texts.withColumn("terms", terms(F.col("text")))).drop("terms", "text")


def fit(docs: DataFrame, labels: DataFrame, seed: int = 7) -> PipelineModel | None:
    """Learn from the documents with a ``toxic`` label (0 or 1; others are ignored).

    With more than ``MAX_TRAINING_ROWS`` labelled documents, those with the
    smallest hash of their id are taken. The machine learns on the terms that
    differ between the two classes beyond chance. What it then misses is
    compared with the harmless documents again: a term that is harmless alone
    but toxic next to another one is in all documents missed for that pair,
    so it stands out there. Such terms are added and the machine is fitted
    anew. Without labels of both kinds, or
    without any telling term, there is no model.
    """
    marked = labels.select("doc_id", F.col("toxic").cast("double").alias("label")).where(F.col("label").isin(0.0, 1.0))
    chosen = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRAINING_ROWS)
    rows = cut_lineage(featurise(identified(docs, "text").join(F.broadcast(chosen), "doc_id")).select("features", "label").coalesce(TRAINING_PARTITIONS))
    if rows.select("label").distinct().count() < 2:
        return None
    features, model = telling_features(rows), None
    for _ in range(FITS):
        if not features:
            break
        slicer = VectorSlicer(inputCol="features", outputCol="telling", indices=sorted(features))
        machine = FMClassifier(featuresCol="telling", factorSize=4, maxIter=100, stepSize=0.1, regParam=0.0001, initStd=0.1, seed=seed)
        model = PipelineModel([slicer, machine.fit(cut_lineage(slicer.transform(rows).select("telling", "label")))])
        missed = model.transform(rows).where((F.col("label") == 0) | (F.col("prediction") == 0)).select("features", "label")
        added = features_of_the_missed(cut_lineage(missed)) - features
        if not added:
            break
        features |= added
    return model


def telling_features(rows: DataFrame) -> set[int]:
    """Features whose frequency differs between the labels more than chance explains."""
    if rows.select("label").distinct().count() < 2:
        return set()
    selector = UnivariateFeatureSelector(featuresCol="features", labelCol="label", outputCol="telling", selectionMode="fwe")
    return set(selector.setFeatureType("categorical").setLabelType("categorical").setSelectionThreshold(CHANCE).fit(rows).selectedFeatures)


def features_of_the_missed(rows: DataFrame) -> set[int]:
    """Features that stand out among the few toxic documents left, by the likelihood ratio.

    For each feature this compares the share of toxic documents among those
    that have it with the share among all. Unlike the chi-squared test it does
    not take a rare term's chance meeting with a toxic document for a sign.
    """
    total = Summarizer.sum(F.col("features")).alias("total")
    sums = {r.label: (r.n, r.total.toArray()) for r in rows.groupBy("label").agg(F.count("*").alias("n"), total).collect()}
    if len(sums) < 2:
        return set()
    (harmless, harmless_with), (toxic, toxic_with) = sums[0.0], sums[1.0]
    having = harmless_with + toxic_with
    evidence = np.zeros(FEATURES)
    for found, n in ((harmless_with, harmless), (toxic_with, toxic)):
        some = found > 0
        evidence[some] += found[some] * np.log(found[some] / having[some] * (harmless + toxic) / n)
    return set(np.flatnonzero(evidence > np.log(FEATURES / CHANCE)).tolist())


def rated(texts: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``texts`` without its ``text`` but with a ``score``, the probability of being toxic; 0 without a model."""
    if model is None:
        return texts.withColumn("score", F.lit(0.0)).drop("text")
    return model.transform(featurise(texts)).withColumn("score", vector_to_array("probability")[1])


def scored(docs: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``doc_id, score`` of every row; a null or empty text is scored on having no terms."""
    return rated(docs.select("doc_id", "text"), model).select("doc_id", "score")


def without_toxic(docs: DataFrame, model: PipelineModel | None, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns as given, that score below ``threshold``."""
    boxed = docs.select(F.struct(*docs.columns).alias("document"), "text")
    return rated(boxed, model).where(F.col("score") < threshold).select("document.*")
