"""Clusterings with a growing number of clusters, checked against NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from trifold import jobs
from trifold.operators.clustering import growing_kmeans
from trifold.plans.cytometry import cluster_points
from trifold.sources.tables import Tables

from conftest import sf_dir


def squared(points, centres):
    return ((points[:, None, :] - np.asarray(centres)[None]) ** 2).sum(axis=2)


def test_costs_follow_from_centres_and_never_rise(spark):
    points = np.array([r[0] for r in cluster_points(Tables(spark, sf_dir("sf0.001")).measurements).select("features").collect()])
    rows = sorted(jobs.cluster_count_choice(spark, sf_dir("sf0.001")).collect())
    assert [r.k for r in rows] == list(range(1, 11))
    assert np.allclose(rows[0].centers, points.mean(axis=0))
    for row in rows:
        away = squared(points, row.centers)
        own = away.argmin(axis=1)
        assert len(row.centers) == row.k == len(set(own))
        assert row.cost == pytest.approx(away.min(axis=1).sum())
        means = [points[own == i].mean(axis=0) for i in range(row.k)]
        assert squared(points, means).min(axis=1).sum() >= 0.99 * row.cost
    assert all(b.cost <= a.cost for a, b in zip(rows, rows[1:]))


def test_fewer_distinct_points_than_clusters(spark):
    points = spark.createDataFrame([([float(i % 3), 1.0],) for i in range(9)], "features array<double>")
    runs = growing_kmeans(points, 5, 2)
    assert [len(centres) for centres, _ in runs] == [1, 2, 3, 3, 3]
    assert runs[-1][1] == 0
    assert growing_kmeans(points.limit(0), 5, 2) == []
