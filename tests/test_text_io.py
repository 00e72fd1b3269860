"""Readers and writers of the delimited text files, and file-based job chains."""

from __future__ import annotations

import glob
import os
import tempfile

from pyspark.sql import functions as F

from trifold.plans import cytometry as cy
from trifold.plans import genes as gn
from trifold.plans import photos as ph
from trifold.sources import sinks, text
from trifold.sources.tables import Tables

from conftest import sf_dir


def _out(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="trifold-io-"), name)


def _read_lines(path: str) -> list[str]:
    lines = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            lines += fh.read().splitlines()
    return lines


def _write_raw(lines: list[str]) -> str:
    folder = tempfile.mkdtemp(prefix="trifold-raw-")
    with open(os.path.join(folder, "data.txt"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    return folder


def test_counts_round_trip_through_ranked_file(spark):
    t = Tables(spark, sf_dir("sf0.01"))
    counts = ph.locality_photo_counts(t.photos, t.places)
    path = _out("counts")
    sinks.write_counts(counts, path)
    lines = _read_lines(path)
    assert len(lines) == counts.count()
    values = [int(line.split("\t")[1]) for line in lines]
    assert values == sorted(values, reverse=True)
    back = text.read_counts(spark, path)
    assert sorted(back.collect()) == sorted(counts.collect())

    top = ph.top_localities(back)
    top_path = _out("top")
    sinks.write_ranked(top, top_path)
    from_file = ph.top_localities(text.read_counts(spark, top_path))
    direct = ph.top_localities(counts)
    assert from_file.orderBy("rank").collect() == direct.orderBy("rank").collect()

    report_file = ph.top_locality_tags(t.photos, t.places, top=from_file)
    report = ph.top_locality_tags(t.photos, t.places)
    assert report_file.orderBy("rank").collect() == report.orderBy("rank").collect()
    report_path = _out("report")
    sinks.write_tag_report(report, report_path)
    assert _read_lines(report_path) == [r["line"] for r in ph.tag_report_lines(report).orderBy("rank").collect()]


def test_alphabetic_buckets_written_sorted(spark):
    t = Tables(spark, sf_dir("sf0.01"))
    counts = ph.locality_photo_counts(t.photos, t.places)
    path = _out("buckets")
    sinks.write_alphabetic(counts, path)
    expected = ph.locality_alphabet_buckets(counts)
    for bucket in range(1, 6):
        want = [
            f"{r['locality']}\t{r['n']}" for r in expected.where(F.col("bucket") == bucket).orderBy("pos").collect()
        ]
        assert _read_lines(os.path.join(path, f"bucket={bucket}")) == want


def test_itemsets_and_rules_through_files(spark):
    t = Tables(spark, sf_dir("sf0.01"))
    sets = gn.frequent_gene_sets(t.patients, t.expression)
    path = _out("itemsets")
    sinks.write_itemsets(sets, path)
    lines = _read_lines(path)
    supports = [int(line.split("\t")[0]) for line in lines]
    assert supports == sorted(supports, reverse=True)
    back = text.read_frequent_itemsets(spark, path)
    assert sorted(back.collect()) == sorted(sets.select("items", "support").collect())
    from_file = gn.gene_association_rules(back)
    direct = gn.gene_association_rules(sets)
    assert sorted(from_file.collect()) == sorted(direct.collect())
    rules_path = _out("rules")
    sinks.write_rules(direct, rules_path)
    confidences = [float(line.split("\t")[2]) for line in _read_lines(rules_path)]
    assert confidences == sorted(confidences, reverse=True)


def test_centroids_through_files(spark):
    t = Tables(spark, sf_dir("sf0.01"))
    first = cy.cluster_measurements(t.measurements, t.centroids)
    path = _out("centroids")
    sinks.write_centroids(first, path)
    back = text.read_centroids(spark, path)
    chained = cy.recluster_without_outliers(t.measurements, back)
    same_run = cy.cluster_then_trim(t.measurements, t.centroids)
    assert sorted(chained.collect()) == sorted(same_run.collect())


def test_readers_drop_malformed_lines(spark):
    # Lines below are invented, including the broken ones.
    expr = _write_raw(["a,42,2000000", "b,x,5", "c,7", "d,7,nan", "e,7,1,2", "f,8, 3"])
    got = sorted(tuple(r) for r in text.read_expression(spark, expr).collect())
    assert [g[0] for g in got] == ["a", "d", "f"]
    patients = _write_raw(["  a,1,F,1000,breast-cancer leukemia,0.5  ", "b,1,F,1000", "c,,,,lymphoma,"])
    assert sorted(r["patient_id"] for r in text.read_patients(spark, patients).collect()) == ["a", "c"]
    places = _write_raw(["p1\t1\t0\t0\tLondon, UK\t7", "p2\t2\t0\t0\tX", "p3\t3\t0\t0\tY\t22\t\t"])
    assert sorted(r["place_id"] for r in text.read_places(spark, places).collect()) == ["p1", "p3"]
    exps = _write_raw(["s1,a,b,c,d,e,f,Ann; Bo", "s2,a,b,c,d,e,f,g,Cy", "s3,a,b"])
    got = {r["sample_id"]: r["researchers"] for r in text.read_experiments(spark, exps).collect()}
    assert got == {"s1": "Ann; Bo", "s2": "Cy"}
    counts = _write_raw(["Paris, France\t2", "Lima\tx", "Oslo"])
    assert [tuple(r) for r in text.read_counts(spark, counts).collect()] == [("Paris, France", 2)]
    meas = _write_raw(["s1,10,10,0,0,0,0.3,0.2,0,0,0,0.1", "s2,x,10,1"])
    rows = text.read_measurements(spark, meas).collect()
    assert len(rows) == 1 and rows[0]["marker_8"] == 0.1 and rows[0]["marker_9"] is None
