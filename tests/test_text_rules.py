"""Column rules checked against plain-Python statements of the same rules.

Strings are generated (made up for the test), mixing letters, accented and
Greek letters, digits, punctuation and several kinds of white space.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trifold.functions.cytometry import researcher_names
from trifold.functions.genes import CANCERS, cancer_tokens
from trifold.functions.photos import alphabet_bucket, clean_tags, locality_of

ALPHABET = list("abcXYZ\u00e9\u00c9\u00fc\u00df\u03a3\u03c3\u03c2019 ,;-_.") + ["\t", "\n", "\u00a0", "\u2003", "\u3000", "\u0085"]
TEXT = st.text(alphabet=st.sampled_from(ALPHABET), max_size=24)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def py_locality(place_type, name):
    if place_type == "7":
        out = name
    elif place_type == "22":
        out = name[name.find(",") + 2:]
    else:
        return None
    return out or None


def py_tokens(tags, date_taken):
    if date_taken is None or len(date_taken) < 4:
        return None
    year = date_taken[:4]
    text = (" " + (tags or "") + " ").replace(" " + year + " ", " ")
    return text.lower().split()


def py_cancers(diseases):
    if diseases is None:
        return []
    return [t for t in diseases.strip().split(" ") if t in CANCERS]


def py_researchers(text):
    pieces = text.split(";")
    while pieces and pieces[-1] == "":
        pieces.pop()
    return [p.strip("".join(map(chr, range(0x21)))) for p in pieces]


def py_bucket(locality):
    first = locality[:1]
    for bucket, letters in enumerate(["ABCDEabcde", "FGHIJfghij", "KLMNOklmno", "PQRSTpqrst"], start=1):
        if first and first in letters:
            return bucket
    return 5


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["7", "22", "7 ", "07", "12", ""]), TEXT), min_size=1, max_size=60))
def test_locality_rule(spark, rows):
    df = spark.createDataFrame(rows, "place_type string, place_name string")
    got = [r[0] for r in df.select(locality_of(F.col("place_type"), F.col("place_name"))).collect()]
    assert got == [py_locality(t, n) for t, n in rows]


YEARS = st.sampled_from(["2008", "2011", "abc", "20", None, "2008-01-01", "  20"])
TAGS = st.lists(st.sampled_from(["2008", "2011", "Night", "ΣΟΦΙΑΣ", "café", "x"]), max_size=6).map(" ".join) | TEXT


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), TAGS), YEARS), min_size=1, max_size=60))
def test_tag_cleaning_rule(spark, rows):
    df = spark.createDataFrame(rows, "tags string, date_taken string")
    got = [r[0] for r in df.select(clean_tags(F.col("tags"), F.col("date_taken"))).collect()]
    assert got == [py_tokens(t, d) for t, d in rows]


DISEASES = st.lists(st.sampled_from(list(CANCERS) + ["Leukemia", "breast", "cancer", "none", "", " "]), max_size=5)


@SETTINGS
@given(st.lists(st.one_of(st.none(), DISEASES.map(" ".join), TEXT), min_size=1, max_size=60))
def test_cancer_token_rule(spark, rows):
    df = spark.createDataFrame([(r,) for r in rows], "diseases string")
    got = [r[0] for r in df.select(cancer_tokens(F.col("diseases"))).collect()]
    assert got == [py_cancers(r) for r in rows]


@SETTINGS
@given(st.lists(st.text(alphabet=st.sampled_from(list("AnB ;\t")), max_size=12), min_size=1, max_size=60))
def test_researcher_rule(spark, rows):
    df = spark.createDataFrame([(r,) for r in rows], "researchers string")
    got = [r[0] for r in df.select(researcher_names(F.col("researchers"))).collect()]
    assert got == [py_researchers(r) for r in rows]


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=60))
def test_bucket_rule(spark, rows):
    df = spark.createDataFrame([(r,) for r in rows], "locality string")
    got = [r[0] for r in df.select(alphabet_bucket(F.col("locality"))).collect()]
    assert got == [py_bucket(r) for r in rows]
