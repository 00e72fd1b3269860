"""Small hand-made inputs with known answers, one family at a time.

All rows are invented for these tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from trifold.plans import cytometry as cy
from trifold.plans import genes as gn
from trifold.plans import photos as ph
from trifold.sources.tables import CENTROIDS, EXPERIMENTS, EXPRESSION, MEASUREMENTS, PATIENTS, PHOTOS, PLACES


@pytest.fixture(scope="module")
def places(spark):
    rows = [
        ("p1", 1, 0.0, 0.0, "London, England, UK", "7"),
        ("p2", 2, 0.0, 0.0, "Soho, London, England, UK", "22"),
        ("p3", 3, 0.0, 0.0, "Paris, France", "7"),
        ("p4", 4, 0.0, 0.0, "France", "12"),
        ("p5", 5, 0.0, 0.0, "Berlin, Germany", "7"),
        ("p6", 6, 0.0, 0.0, "Zurich, Switzerland", "7"),
        ("p7", 7, 0.0, 0.0, "Soho", "22"),
        ("p8", 8, 0.0, 0.0, "Nowhere,", "22"),
        ("p9x", 9, 0.0, 0.0, "Lima, Peru", "7 "),
    ]
    return spark.createDataFrame(rows, PLACES)


@pytest.fixture(scope="module")
def photos(spark):
    rows = [
        (1, "u1", "London bridge 2008 night", "2008-05-01", "p1"),
        (2, "u1", "soho Night don 2008", "2009-01-02", "p2"),
        (3, "u2", "2008 2008 night", "2008-07-03", "p2"),
        (4, "u3", "paris tower tower", "2010-03-04", "p3"),
        (5, "u3", "", "2010-03-05", "p3"),
        (6, "u4", "wine", "2010-03-06", "p4"),
        (7, "u4", "lost", "2010-03-07", "p99"),
        (8, "u5", "zurich 2011", "2011-08-09", "p6"),
        (9, "u5", None, None, None),
    ]
    return spark.createDataFrame([(*r, None) for r in rows], PHOTOS)


def test_locality_resolution(places):
    got = {r["place_id"]: r["locality"] for r in ph.place_localities(places).collect()}
    assert got["p2"] == "London, England, UK"
    assert got["p7"] == "oho"  # no comma: the first character goes
    assert "p8" not in got  # the name ends at its comma: nothing left
    assert "p4" not in got and "p9x" not in got


def test_top_locality_tag_report(photos, places):
    report = ph.top_locality_tags(photos, places)
    lines = [r["line"] for r in ph.tag_report_lines(report).orderBy("rank").collect()]
    assert lines == [
        "London, England, UK\t3\t(night:3) (2008:2) (bridge:1) (soho:1) ",
        "Paris, France\t2\t(tower:2) ",
        "Zurich, Switzerland\t1",
    ]


def test_alphabet_buckets(photos, places):
    rows = ph.locality_alphabet_buckets(ph.locality_photo_counts(photos, places)).collect()
    assert {r["locality"]: r["bucket"] for r in rows} == {
        "London, England, UK": 3,
        "Paris, France": 4,
        "Zurich, Switzerland": 5,
    }


def test_photo_quarantine_reasons(photos, places):
    got = {r["photo_id"]: r["reason"] for r in ph.photo_quarantine(photos, places).collect()}
    assert got == {6: "no_locality", 7: "unknown_place", 9: "missing_place"}


def test_only_real_date_times_are_dated(spark, places):
    from datetime import datetime

    upload = datetime(2010, 6, 1, 0, 0, 0)
    rows = [
        (1, "u", "x", "2010-04-01 00:00:00", "p1", upload),  # dated, 61 days before upload: late
        (2, "u", "x", "2010-05-30 12:00:00", "p1", upload),  # dated, not late
        (3, "u", "x", "2010-06-02 00:00:00", "p1", upload),  # dated, taken after upload: early
        (4, "u", "x", "2010-02-30 00:00:00", "p1", upload),  # no such day
        (5, "u", "x", "2010-05-30 12:00:60", "p1", upload),  # no such second
        (6, "u", "x", "2010-05-30", "p1", upload),  # date only
        (7, "u", "x", "0000-00-00 00:00:00", "p1", upload),
        (8, "u", "x", None, "p1", upload),
    ]
    got = ph.late_photo_arrivals(spark.createDataFrame(rows, PHOTOS), places).collect()
    assert [(r["locality"], r["dated"], r["late"], r["early"]) for r in got] == [("London, England, UK", 3, 1, 1)]


def test_year_word_removed_once_per_occurrence(spark):
    df = spark.createDataFrame([(1, "u", "2008 2008 2008 x", "2008-01-01", "p", None)], PHOTOS)
    tags = [r["tag"] for r in ph.photo_tag_tokens(df).orderBy("pos").collect()]
    assert tags == ["2008", "x"]


@pytest.fixture(scope="module")
def gene_tables(spark):
    patients = spark.createDataFrame(
        [
            ("a", None, None, None, "breast-cancer leukemia", None),
            ("b", None, None, None, " leukemia ", None),
            ("c", None, None, None, "lymphoma diabetes", None),
            ("d", None, None, None, "prostate-cancer", None),
            ("e", None, None, None, "diabetes", None),
            ("f", None, None, None, "pancreatic-cancer", None),
            ("g", None, None, None, "Leukemia breast cancer", None),
            ("h", None, None, None, None, None),
        ],
        PATIENTS,
    )
    readings = [
        ("a", 2, 2e6), ("a", 10, 2e6), ("a", 42, 2e6),
        ("b", 2, 2e6), ("b", 10, 2e6), ("b", 42, 2e6), ("b", 42, 3e6),
        ("c", 2, 2e6), ("c", 10, 2e6), ("c", 42, 1250000.0),
        ("d", 2, 2e6), ("d", 7, 2e6),
        ("e", 42, 2e6),
        ("f", 42, float("nan")),
        ("g", 42, 2e6),
        ("a ", 42, 2e6),
    ]
    expression = spark.createDataFrame(readings, EXPRESSION)
    return patients, expression


def test_cancer_type_counts(gene_tables):
    patients, expression = gene_tables
    got = {r["disease"]: r["n"] for r in gn.cancer_type_counts(patients, expression).collect()}
    assert got == {"leukemia": 3, "breast-cancer": 1}


def test_frequent_sets_and_rules(gene_tables):
    patients, expression = gene_tables
    sets = gn.frequent_gene_sets(patients, expression, min_support=0.5, max_size=3)
    got = {tuple(r["items"]): r["support"] for r in sets.collect()}
    assert got == {
        (2,): 4, (10,): 3, (2, 10): 3, (42,): 2, (2, 42): 2, (10, 42): 2, (2, 10, 42): 2,
    }
    rules = {
        (tuple(r["antecedent"]), tuple(r["consequent"])): r["confidence"]
        for r in gn.gene_association_rules(sets).collect()
    }
    assert len(rules) == 10
    assert rules[((42,), (2, 10))] == 1.0
    assert rules[((10,), (2, 42))] == pytest.approx(2 / 3)
    assert rules[((2,), (10,))] == 0.75
    lines = {r["line"] for r in gn.rule_lines(gn.gene_association_rules(sets)).collect()}
    assert "42\t10 2\t1.0" in lines


@pytest.fixture(scope="module")
def cyto_tables(spark):
    def event(sample, fsc, ssc, x):
        markers = [0.0] * 14
        markers[8] = float(x)
        return (sample, fsc, ssc, *markers)

    rows = [event("s1", 1, 150000, x) for x in [0, 1, 2, 3, 4, 5, 6, 7, 8, 24]]
    rows += [event("s2", 150000, 1, 100), event("s2", 150000, 1, 102)]
    rows += [event("s2", 0, 10, 50), event("s2", 10, 150001, 50)]
    measurements = spark.createDataFrame(rows, MEASUREMENTS)
    experiments = spark.createDataFrame(
        [
            ("s1", "d", "e", "D0", "m", "k", "i", "Ann; Bo"),
            ("s2", "d", "e", "D0", "m", "k", "i", "Bo;"),
            ("s3", "d", "e", "D0", "m", "k", "i", "Cy"),
        ],
        EXPERIMENTS,
    )
    centroids = spark.createDataFrame(
        [("1", 0, 0.0, 0.0, 0.0), ("2", 0, 100.0, 0.0, 0.0), ("3", 0, 1000.0, 0.0, 0.0)], CENTROIDS
    )
    return measurements, experiments, centroids


def _lines(df):
    return [r["line"] for r in cy.centroid_lines(df).orderBy("cluster_id").collect()]


def test_researcher_counts(cyto_tables):
    measurements, experiments, _ = cyto_tables
    got = {r["researcher"]: r["n"] for r in cy.researcher_measurement_counts(measurements, experiments).collect()}
    assert got == {"Bo": 12, "Ann": 10}


def test_kmeans_and_trim(cyto_tables):
    measurements, _, centroids = cyto_tables
    first = cy.cluster_measurements(measurements, centroids)
    assert _lines(first) == ["1\t10\t6.0\t0.0\t0.0", "2\t2\t101.0\t0.0\t0.0"]
    again = cy.recluster_without_outliers(measurements, first)
    assert _lines(again) == ["1\t9\t4.0\t0.0\t0.0", "2\t2\t101.0\t0.0\t0.0"]
    # Stored sizes of 0 trim nothing, so this equals plain clustering.
    same = cy.recluster_without_outliers(measurements, centroids)
    assert _lines(same) == _lines(first)


def test_missing_centre_coordinate_fails(spark, cyto_tables):
    measurements, _, _ = cyto_tables
    bad = spark.createDataFrame([("1", 0, None, 0.0, 0.0)], CENTROIDS)
    with pytest.raises(ValueError):
        cy.cluster_measurements(measurements, bad)
    with pytest.raises(ValueError):
        cy.cluster_measurements(measurements, bad.where(F.lit(False)))


def test_researcher_splitting(spark):
    exp = spark.createDataFrame(
        [
            ("s", "d", "e", "D0", "m", "k", "i", "A;;B"),
            ("t", "d", "e", "D0", "m", "k", "i", " ANN ; Ann;"),
            ("u", "d", "e", "D0", "m", "k", "i", ";"),
            ("v", "d", "e", "D0", "m", "k", "i", "A; "),
        ],
        EXPERIMENTS,
    )
    got = sorted((r["sample_id"], r["pos"], r["researcher"]) for r in cy.sample_researchers(exp).collect())
    assert got == [
        ("s", 1, "A"), ("s", 2, ""), ("s", 3, "B"),
        ("t", 1, "ANN"), ("t", 2, "Ann"),
        ("v", 1, "A"), ("v", 2, ""),
    ]


def test_quarantine_splits_are_complementary(spark):
    from trifold.sources.tables import Tables

    from conftest import sf_dir

    t = Tables(spark, sf_dir("odd"))
    assert gn.usable_readings(t.expression, t.patients).count() + gn.expression_quarantine(
        t.expression, t.patients
    ).count() == t.expression.count()
    assert cy.usable_measurements(t.measurements).count() + cy.measurement_quarantine(
        t.measurements
    ).count() == t.measurements.count()
    assert ph.usable_photos(t.photos, t.places).count() + ph.photo_quarantine(
        t.photos, t.places
    ).count() == t.photos.count()
