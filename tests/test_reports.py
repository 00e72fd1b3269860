"""Reports without a single-query definition, checked against NumPy."""

from __future__ import annotations

import math

import numpy as np

from trifold.plans import cytometry as cy
from trifold.sources.tables import MARKERS, Tables

from conftest import sf_dir


def test_results_do_not_depend_on_partitioning(spark):
    from trifold.plans import genes as gn
    from trifold.plans import photos as ph

    t = Tables(spark, sf_dir("sf0.01"))

    def run(parts: int):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        photos = t.photos.repartition(parts)
        expression = t.expression.repartition(parts)
        measurements = t.measurements.repartition(parts)
        out = [
            ph.top_locality_tags(photos, t.places).orderBy("rank").collect(),
            sorted(gn.frequent_gene_sets(t.patients, expression, max_size=3).collect()),
            sorted(cy.recluster_without_outliers(measurements, t.centroids).collect()),
        ]
        return out

    try:
        one, many = run(1), run(16)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert one[0] == many[0]
    assert one[1] == many[1]
    for a, b in zip(one[2], many[2]):
        assert a["cluster_id"] == b["cluster_id"] and a["n"] == b["n"]
        assert np.allclose(a["center"], b["center"], rtol=1e-12)


def test_time_jobs_ignore_session_time_zone(spark):
    from trifold.plans import photos as ph

    t = Tables(spark, sf_dir("sf0.01"))
    jobs = [ph.late_photo_arrivals, ph.locality_monthly_uploads, ph.locality_photo_counts]
    utc = [sorted(job(t.photos, t.places).collect()) for job in jobs]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        shifted = [sorted(job(t.photos, t.places).collect()) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == utc


def test_cluster_marker_profiles_match_numpy(spark):
    t = Tables(spark, sf_dir("sf0.01"))
    final = {r["cluster_id"]: r["center"] for r in cy.cluster_measurements(t.measurements, t.centroids).collect()}
    got = {r["cluster_id"]: r for r in cy.cluster_marker_profiles(t.measurements, t.centroids).collect()}
    gated = [
        r for r in cy.gate_measurements(t.measurements).collect()
        if all(r[m] is not None and math.isfinite(r[m]) for m in ("marker_8", "marker_4", "marker_3"))
    ]
    ids = sorted(final)
    centres = np.array([final[i] for i in ids])
    feats = np.array([[r["marker_8"], r["marker_4"], r["marker_3"]] for r in gated])
    dist = np.sqrt(((feats[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2))
    labels = [ids[i] for i in dist.argmin(axis=1)]
    assert sum(r["n"] for r in got.values()) == len(gated)
    for cid in ids:
        members = [r for r, lab in zip(gated, labels) if lab == cid]
        assert got[cid]["n"] == len(members)
        for i, m in enumerate(MARKERS):
            values = [r[m] for r in members if r[m] is not None and math.isfinite(r[m])]
            if not values:
                assert got[cid]["means"][i] is None
            else:
                assert math.isclose(got[cid]["means"][i], sum(values) / len(values), rel_tol=1e-9, abs_tol=1e-12)
