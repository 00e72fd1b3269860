"""Operators checked against brute-force versions on small generated inputs."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from trifold.operators import clustering as cl
from trifold.operators.itemsets import frequent_itemsets, rule_splits
from trifold.operators.sketches import counters_for, frequent_values
from trifold.plans import cytometry as cy
from trifold.plans import genes as gn
from trifold.plans import photos as ph
from trifold.sources.tables import Tables

from conftest import sf_dir


def brute_frequent(baskets, min_support, max_size):
    n = len(baskets)
    out = {}
    items = sorted({i for b in baskets for i in b})
    for size in itertools.count(1):
        if max_size is not None and size > max_size:
            break
        level = {}
        for combo in itertools.combinations(items, size):
            s = sum(1 for b in baskets if set(combo) <= set(b))
            if s >= min_support * n:
                level[combo] = s
        if not level:
            break
        out.update(level)
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("max_size", [2, None])
def test_frequent_itemsets_match_brute_force(spark, seed, max_size):
    rng = random.Random(seed)
    baskets = []
    for _ in range(40):
        width = rng.randint(0, 7)
        baskets.append(sorted({rng.choice([1, 2, 3, 4, 5, 6, 7, 8, 30]) for _ in range(width)}))
    baskets += [[1, 2, 3]] * 6  # repeated identical baskets
    df = spark.createDataFrame([(b,) for b in baskets], "items array<bigint>")
    got = {tuple(r["items"]): r["support"] for r in frequent_itemsets(df, 0.2, max_size).collect()}
    non_empty = [b for b in baskets if b]
    assert got == brute_frequent(non_empty, 0.2, max_size)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_frequent_gene_sets_match_fp_growth(spark, sf):
    from pyspark.ml.fpm import FPGrowth
    from pyspark.sql import functions as F

    t = Tables(spark, sf_dir(sf))
    baskets = gn.patient_gene_baskets(t.patients, t.expression).select(F.col("genes").alias("items"))
    n = baskets.count()
    model = FPGrowth(itemsCol="items", minSupport=0.3).fit(baskets)
    reference = {
        tuple(sorted(r["items"])): r["freq"]
        for r in model.freqItemsets.collect()
        if len(r["items"]) <= 3 and r["freq"] >= 0.3 * n
    }
    got = {tuple(r["items"]): r["support"] for r in gn.frequent_gene_sets(t.patients, t.expression, max_size=3).collect()}
    assert got == reference


@pytest.mark.parametrize("seed", [4, 5])
def test_association_rules_match_brute_force(spark, seed):
    from trifold.operators.itemsets import association_rules

    rng = random.Random(seed)
    baskets = [sorted({rng.randint(1, 6) for _ in range(rng.randint(1, 5))}) for _ in range(60)]
    baskets += [[1, 2, 3]] * 40  # makes {1, 2, 3} frequent, so consequents of two genes occur
    df = spark.createDataFrame([(b,) for b in baskets], "items array<bigint>")
    sets = frequent_itemsets(df, 0.15, 3)
    got = {
        (tuple(r["antecedent"]), tuple(r["consequent"])): r["confidence"]
        for r in association_rules(sets, 0.5).collect()
    }
    support = brute_frequent(baskets, 0.15, 3)
    want = {}
    for whole, s in support.items():
        for size in range(1, len(whole)):
            for ante in itertools.combinations(whole, size):
                conf = s / support[ante]
                if conf >= 0.5:
                    want[(ante, tuple(x for x in whole if x not in ante))] = conf
    assert got.keys() == want.keys()
    for key, conf in want.items():
        assert got[key] == pytest.approx(conf, rel=1e-12)
    assert any(len(c) > 1 for _, c in got)


def test_grouped_mining_matches_separate_runs(spark):
    rng = random.Random(7)
    rows = [(g, sorted({rng.randint(1, 6) for _ in range(rng.randint(1, 5))})) for g in "xyz" for _ in range(25)]
    df = spark.createDataFrame(rows, "g string, items array<bigint>")
    grouped = frequent_itemsets(df, 0.3, 3, group_cols=["g"]).collect()
    for g in "xyz":
        want = brute_frequent([r[1] for r in rows if r[0] == g], 0.3, 3)
        got = {tuple(r["items"]): r["support"] for r in grouped if r["g"] == g}
        assert got == want


def test_positions_match_row_number_on_a_hot_group(spark):
    from trifold.operators.ranking import positions

    rng = random.Random(3)
    rows = [("hot" if rng.random() < 0.8 else rng.choice("abc"), f"k{i:05d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, k string")
    got = {(r["g"], r["k"]): r["pos"] for r in positions(df, ["g"], ["k"], partitions=7).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        for i, k in enumerate(sorted(k for gg, k in rows if gg == g), start=1):
            want[(g, k)] = i
    assert got == want


def test_rule_splits_law(spark):
    sets = spark.createDataFrame([(["a", "b", "c", "d"],), (["x"],), (["p", "q"],)], "items array<string>")
    rows = rule_splits(sets).collect()
    assert len(rows) == (2**4 - 2) + (2**2 - 2)
    for r in rows:
        whole = set(r["antecedent"]) | set(r["consequent"])
        assert not set(r["antecedent"]) & set(r["consequent"])
        assert whole in ({"a", "b", "c", "d"}, {"p", "q"})


@pytest.mark.parametrize("max_boundary", [1_000_000, 5])
def test_trim_matches_sorting_with_copies(spark, max_boundary):
    rng = random.Random(5)
    points = [("s%d" % rng.randint(0, 3), [round(rng.uniform(0, 4), 1), 0.0, 0.0]) for _ in range(300)]
    points += [("s9", [3.9, 0.0, 0.0])] * 40  # many identical copies far out
    centres = [cl.Centre("1", 200, (0.0, 0.0, 0.0)), cl.Centre("2", 33, (3.0, 0.0, 0.0))]
    df = spark.createDataFrame(points, "sample_id string, features array<double>")
    assigned = cl.assign(df, centres)
    got = sorted(
        (r["cluster_id"], r["sample_id"], tuple(r["features"]))
        for r in cl.trim_outliers(assigned, 0.1, tie_cols=["sample_id"], max_boundary=max_boundary).collect()
    )
    rows = assigned.collect()
    want = []
    for c in centres:
        members = [r for r in rows if r["cluster_id"] == c.cluster_id]
        members.sort(key=lambda r: (-r["distance"], r["features"], r["sample_id"]))
        drop = int(np.floor(c.n * 0.1))
        want += [(r["cluster_id"], r["sample_id"], tuple(r["features"])) for r in members[drop:]]
    assert got == sorted(want)


@pytest.mark.parametrize("seed", [21, 22, 23])
def test_trim_matches_sorting_for_random_sizes(spark, seed):
    rng = random.Random(seed)
    values = [0.0, 0.5, 1.0, 1.5, 2.0, 2.5, 3.0]
    points = [
        (f"s{rng.randint(0, 2)}", [rng.choice(values), rng.choice(values), 0.0]) for _ in range(rng.randint(50, 250))
    ]
    centres = [
        cl.Centre("1", rng.choice([0, 7, 40, 10_000]), (0.0, 0.0, 0.0)),
        cl.Centre("2", rng.choice([0, 13, 90]), (3.0, 3.0, 0.0)),
    ]
    fraction = rng.choice([0.1, 0.25, 0.5])
    df = spark.createDataFrame(points, "sample_id string, features array<double>")
    assigned = cl.assign(df, centres)
    got = sorted(
        (r["cluster_id"], r["sample_id"], tuple(r["features"]))
        for r in cl.trim_outliers(assigned, fraction, tie_cols=["sample_id"], max_boundary=3).collect()
    )
    rows = assigned.collect()
    want = []
    for c in centres:
        members = sorted(
            (r for r in rows if r["cluster_id"] == c.cluster_id),
            key=lambda r: (-r["distance"], r["features"], r["sample_id"]),
        )
        want += [(r["cluster_id"], r["sample_id"], tuple(r["features"])) for r in members[int(np.floor(c.n * fraction)):]]
    assert got == sorted(want)


def numpy_kmeans_until_stable(points, centres, max_rounds=100):
    ids = [c.cluster_id for c in centres]
    cs = np.array([c.center for c in centres])

    def assign(cs, ids):
        d = np.sqrt(((points[:, None, :] - cs[None, :, :]) ** 2).sum(axis=2))
        return np.array([ids[i] for i in d.argmin(axis=1)])

    labels = assign(cs, ids)
    rounds = 0
    while rounds < max_rounds:
        keep = [i for i in sorted(set(labels))]
        cs = np.array([points[labels == i].mean(axis=0) for i in keep])
        ids = keep
        rounds += 1
        new = assign(cs, ids)
        if (new == labels).all():
            break
        labels = new
    return rounds, {i: (int((labels == i).sum()), cs[k]) for k, i in enumerate(ids) if (labels == i).any()}


def test_kmeans_until_converged_matches_numpy(spark):
    t = Tables(spark, sf_dir("sf0.01"))
    got = cy.kmeans_until_converged(t.measurements, t.centroids).collect()
    pts = np.array([r["features"] for r in cy.cluster_points(t.measurements).collect()])
    rounds, want = numpy_kmeans_until_stable(pts, cy.load_centres(t.centroids))
    assert {r["rounds"] for r in got} == {rounds}
    assert {r["cluster_id"]: r["n"] for r in got} == {k: v[0] for k, v in want.items()}
    for r in got:
        assert np.allclose(r["center"], want[r["cluster_id"]][1], rtol=1e-9)


def test_kmeans_cost_never_rises(spark):
    t = Tables(spark, sf_dir("sf0.01"))
    costs = [r["cost"] for r in cy.kmeans_cost_per_round(t.measurements, t.centroids).orderBy("round").collect()]
    assert len(costs) == 11
    assert all(b <= a + 1e-9 for a, b in zip(costs, costs[1:]))


def test_random_init_is_seeded(spark):
    t = Tables(spark, sf_dir("sf0.001"))
    a = cy.cluster_measurements_random_init(t.measurements, seed=3).collect()
    b = cy.cluster_measurements_random_init(t.measurements, seed=3).collect()
    assert sorted(a) == sorted(b)
    assert sum(r["n"] for r in a) == cy.cluster_points(t.measurements).count()


@pytest.mark.parametrize("relative_error", [0.2, 0.02, 0.0001])
def test_frequent_values_are_within_the_stated_error(spark, relative_error):
    rng = random.Random(12)
    rows = []
    for _ in range(20_000):
        g = rng.choice(["x", "y", None, "w"])
        v = rng.choice(["a", "b", "c", None]) if rng.random() < 0.6 else str(rng.randint(0, 3000))
        rows.append((g, v))
    df = spark.createDataFrame(rows, "g string, v string").repartition(5)
    found = frequent_values(df, "v", counters_for(relative_error), ["g"]).collect()
    true = Counter(r for r in rows if r[1] is not None)
    totals = Counter(g for g, v in rows if v is not None)
    est = {(r["g"], r["v"]): r["est"] for r in found}
    assert {r["g"]: r["total"] for r in found} == totals
    assert all(abs(n - true[key]) <= relative_error * totals[key[0]] for key, n in est.items())
    assert all(key in est for key, n in true.items() if n > 2 * relative_error * totals[key[0]])
    if relative_error == 0.0001:
        assert est == true


def test_approx_jobs_within_stated_error(spark):
    t = Tables(spark, sf_dir("sf0.01"))
    exact = {r["locality"]: r["n"] for r in ph.locality_photo_counts(t.photos, t.places).collect()}
    total = sum(exact.values())
    e = 0.001 * total
    ranked = sorted(exact.values(), reverse=True)
    c50 = ranked[49]
    approx = ph.approx_top_localities(t.photos, t.places).collect()
    names = {r["locality"] for r in approx}
    for r in approx:
        assert abs(r["est"] - exact[r["locality"]]) <= e
    for loc, n in exact.items():
        if n > c50 + 2 * e:
            assert loc in names
        if n < c50 - 2 * e:
            assert loc not in names

    tag_exact = {(r["locality"], r["tag"]): r["n"] for r in ph.locality_tag_counts(t.photos, t.places).collect()}
    per_loc = {}
    for (loc, _), n in tag_exact.items():
        per_loc[loc] = per_loc.get(loc, 0) + n
    got = {(r["locality"], r["tag"]): r["est"] for r in ph.approx_locality_tag_counts(t.photos, t.places).collect()}
    for key, est in got.items():
        assert abs(est - tag_exact[key]) <= 0.002 * per_loc[key[0]]
    for key, n in tag_exact.items():
        if n >= 0.01 * per_loc[key[0]]:
            assert key in got
        if n < 0.005 * per_loc[key[0]]:
            assert key not in got

    genes_exact = {r["gene_id"]: r["support"] for r in gn.frequent_genes(t.patients, t.expression, 0.0001).collect()}
    n_baskets = gn.patient_gene_baskets(t.patients, t.expression).count()
    eg = 0.005 * n_baskets
    got = {r["gene_id"]: r["est"] for r in gn.approx_frequent_genes(t.patients, t.expression).collect()}
    for g, s in genes_exact.items():
        if s >= 0.3 * n_baskets:
            assert g in got
        if s < 0.3 * n_baskets - eg:
            assert g not in got
    for g, est in got.items():
        assert abs(est - genes_exact[g]) <= eg


def test_quantile_estimates_are_member_distances(spark):
    t = Tables(spark, sf_dir("sf0.01"))
    q = cy.approx_cluster_distance_quantiles(t.measurements, t.centroids).collect()
    assigned = cy.measurement_cluster_assignment(t.measurements, t.centroids).collect()
    for r in q:
        dists = sorted(a["distance"] for a in assigned if a["cluster_id"] == r["cluster_id"])
        assert r["n"] == len(dists)
        for p, value in ((0.5, r["q50"]), (0.9, r["q90"]), (0.99, r["q99"])):
            assert value in dists
            target = p * len(dists)
            ranks = [i for i, d in enumerate(dists, 1) if d == value]
            assert min(abs(rank - target) for rank in ranks) <= 0.01 * len(dists) + 1


@pytest.mark.parametrize(
    "name, key",
    [
        ("locality_photo_counts", "place_id"),
        ("locality_owner_counts", "place_id"),
        ("cancer_type_counts", "patient_id"),
        ("researcher_measurement_counts", "sample_id"),
    ],
)
def test_large_side_is_aggregated_before_the_join(spark, name, key):
    from trifold import jobs

    plan = getattr(jobs, name)(spark, sf_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    join_at = min(i for i in (plan.find("BroadcastHashJoin"), plan.find("SortMergeJoin")) if i >= 0)
    below = plan[join_at:]
    assert f"HashAggregate(keys=[{key}" in below and "partial_count(1)" in below


def test_no_python_or_cartesian_in_plans(spark):
    from trifold import jobs

    root = sf_dir("sf0.01")
    for name in [
        "locality_photo_counts", "top_locality_tags", "cancer_type_counts", "cancer_gene_activity",
        "researcher_measurement_counts", "measurement_cluster_assignment", "photo_quarantine",
        "locality_owner_counts", "duplicate_photo_records",
    ]:
        plan = getattr(jobs, name)(spark, root)._jdf.queryExecution().executedPlan().toString()
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert bad not in plan, (name, bad)
    scan = jobs.cancer_type_counts(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(gene_id)" in scan or "EqualTo(gene_id,42)" in scan



def test_splits_of_a_long_set_come_from_several_tasks(spark):
    splits = rule_splits(spark.createDataFrame([(list(range(20)),), ([1, 2],), ([3],)], "items array<int>"))
    sizes = splits.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in sizes) == 2**20 - 2 + 2 and len(sizes) > 1
    assert rule_splits(spark.createDataFrame([(list(range(40)),)], "items array<int>")).limit(5).count() == 5


@pytest.mark.parametrize("line", ["7\t5", "7\tmany\t1\t2\t3", "7\t5\t1\tx\t3", "7\t5\t1\t2"])
def test_bad_centre_lines_are_refused(spark, tmp_path, line):
    from trifold.sources.text import read_centroids

    # Made-up centre lines, the last one damaged.
    (tmp_path / "centres.txt").write_text(f"1\t5\t0.1\t0.2\t0.3\n{line}\n")
    with pytest.raises(ValueError):
        cy.load_centres(read_centroids(spark, str(tmp_path / "centres.txt")))


def test_centres_must_have_as_many_coordinates_as_the_points(spark):
    t = Tables(spark, sf_dir("sf0.001"))
    with pytest.raises(ValueError):
        cy.cluster_measurements(t.measurements, t.centroids, dimensions=5)
    with pytest.raises(ValueError):
        cy.assign_clusters(cy.cluster_points(t.measurements, 5), t.centroids)


def test_candidates_unite_sets_that_share_any_items(spark):
    from trifold.operators.itemsets import candidate_itemsets

    def united(sets, k):
        df = spark.createDataFrame([(s,) for s in sets], "items array<string>")
        return sorted(tuple(r["items"]) for r in candidate_itemsets(df, k).collect())

    assert united([["a", "b"], ["b", "c"], ["d", "e"]], 3) == [("a", "b", "c")]
    sets = [list(s) for s in itertools.combinations("abcdef", 3)][::2]
    expected = {tuple(sorted({*a, *b})) for a, b in itertools.combinations(sets, 2) if len({*a, *b}) == 4}
    assert united(sets, 4) == sorted(expected)


def test_deep_mining_carries_bitmaps_instead_of_baskets(spark):
    from pyspark.sql import functions as F

    from trifold.operators.itemsets import intersected, item_bitmaps

    baskets = spark.range(1, 100_001).select(
        F.col("id").alias("number"), F.expr("filter(array(2, 3, 5), x -> id % x = 0)").alias("basket")
    )
    items = spark.createDataFrame([([2],), ([3],), ([5],)], "items array<int>")
    bitmaps = item_bitmaps(baskets, items, [])
    assert bitmaps.columns == ["items", "chunk", "baskets"] and bitmaps.count() == 3 * 4
    pairs = spark.createDataFrame([([2, 3],), ([3, 5],)], "items array<int>")
    found = intersected(bitmaps, pairs, 2, []).groupBy("items").agg(F.sum(F.bitmap_count("baskets"))).collect()
    assert {tuple(r[0]): r[1] for r in found} == {(2, 3): 16_666, (3, 5): 6_666}


def test_centres_of_another_length_are_refused(spark):
    from trifold.plans import cytometry as cy

    points = spark.createDataFrame([("s", [1.0, 2.0, 3.0, 4.0, 5.0])], "sample_id string, features array<double>")
    centres = spark.createDataFrame([("1", 0, 1.0, 2.0, 3.0)], "cluster_id string, n bigint, ly6c double, cd11b double, sca1 double")
    with pytest.raises(ValueError):
        cy.cluster_sizes(points, centres)
