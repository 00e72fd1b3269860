"""Related tags, new localities for uploaders and instrument shifts, on small cases worked out by hand."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trifold.operators import similarity
from trifold.operators.similarity import similar_items
from trifold.plans.cytometry import instrument_marker_shift
from trifold.plans.suggestions import locality_recommendations, related_tags
from trifold.sources.tables import MARKERS, SCHEMAS


def photo(photo_id, owner="o", tags="", place="p", taken="2010-01-01 00:00:00"):
    return (photo_id, owner, tags, taken, place, None)


def photos_of(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["photos"])


def test_related_tags_count_photos_not_records(spark):
    # "sea" is on four photos, "sun" on three, "rare" on one; photo 1 came twice and names "sea" twice.
    rows = [photo(1, tags="Sea sun sea 2010")] * 2 + [photo(2, tags="sun SEA"), photo(3, tags="sea"), photo(4, tags="sea rare"), photo(5, tags="sun"), photo(6, tags=None)]
    found = related_tags(photos_of(spark, rows), min_photos=3).collect()
    assert sorted(map(tuple, found)) == [("sea", 1, "sun", 2, 0.4), ("sun", 1, "sea", 2, 0.4)]


def test_sets_larger_than_one_task_forms_pairs_for(spark, monkeypatch):
    monkeypatch.setattr(similarity, "HEADS", 3)
    rows = [("all", i) for i in range(11)] * 2 + [("two", 4), ("two", 9), ("one", 4)]
    found = similar_items(spark.createDataFrame(rows, "g string, i int"), "g", "i").collect()
    groups = {i: {"all"} | ({"two"} if i in (4, 9) else set()) | ({"one"} if i == 4 else set()) for i in range(11)}
    expected = {(a, b, len(groups[a] & groups[b]), len(groups[a] & groups[b]) / len(groups[a] | groups[b])) for a in groups for b in groups if a != b}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_only_pairs_near_the_top_leave_the_tasks(spark):
    numbers = np.random.default_rng(1)
    sets = [set(numbers.zipf(1.3, 30)[:size].clip(1, 90).tolist()) for size in numbers.integers(1, 30, 400)] * 2
    members = spark.createDataFrame([(g, i) for g, items in enumerate(sets) for i in items], "g int, i int")
    every = similar_items(members, "g", "i", least=4)
    few = similar_items(members, "g", "i", k=3, least=4)
    holders = {i: {g for g, items in enumerate(sets) if i in items} for i in set().union(*sets)}
    holders = {i: groups for i, groups in holders.items() if len(groups) >= 4}
    expected = {(a, b, len(holders[a] & holders[b]), len(holders[a] & holders[b]) / len(holders[a] | holders[b])) for a in holders for b in holders if a != b and holders[a] & holders[b]}
    assert sorted(map(tuple, every.collect())) == sorted(expected)
    found = sorted(map(tuple, few.collect()))
    best = {r for a in holders for r in sorted((r for r in expected if r[0] == a), key=lambda r: (-r[3], r[1]))[:3]}
    assert best <= set(found) <= expected and len(found) == len(set(found)) < len(expected)


def test_pairs_counted_a_few_elements_at_a_time(monkeypatch):
    monkeypatch.setattr(similarity, "AT_ONCE", 4)
    sets, sizes = pa.record_batch({"items": [[1, 2, 3, 5], [1, 3], [2, 3, 4, 5]], "n": [2, 1, 1]}), [3, 3, 4, 1, 3]
    known = {"items": [[1, 2, 3, 4, 5]], "n": [sizes], "is_set": [False]}
    found = {}
    for part in range(2):
        dealt = [b.filter(pc.equal(b["part"], part)) for b in similarity.deal(iter([sets]), 2)]
        batches = [b.append_column("is_set", pa.array([True] * b.num_rows, pa.bool_())) for b in dealt]
        first = pa.record_batch({"part": pa.array([part], pa.int32()), **known}).cast(batches[0].schema)
        for batch in similarity.pairs_of_part(iter([first, *batches]), 2, None, 1):
            found |= {(r["a"], r["b"]): r["shared"] for r in batch.to_pylist()}
    one_way = {(1, 2): 2, (1, 3): 3, (1, 5): 2, (2, 3): 3, (2, 4): 1, (2, 5): 3, (3, 4): 1, (3, 5): 3, (4, 5): 1}
    assert found == one_way | {(b, a): n for (a, b), n in one_way.items()}


def test_recommendations_name_the_visited_locality_behind_them(spark):
    places = spark.createDataFrame([(p, 1, 0.0, 0.0, p.upper(), "7") for p in "abcd"], SCHEMAS["places"])
    been = {"ann": "ab", "bob": "abc", "cat": "c", "dan": "d", "eve": "a"}
    rows = [photo(i, owner, place=p) for i, (owner, p) in enumerate((o, p) for o, ps in been.items() for p in ps * 2)]
    found = sorted(map(tuple, locality_recommendations(photos_of(spark, rows), places).collect()))
    # A and B share 2 of 3 uploaders, A and C 1 of 4, B and C 1 of 3.
    assert found == [
        ("ann", 1, "C", 1 / 3, "B"), ("cat", 1, "B", 1 / 3, "C"), ("cat", 2, "A", 1 / 4, "C"),
        ("eve", 1, "B", 2 / 3, "A"), ("eve", 2, "C", 1 / 4, "A"),
    ]
    assert [r.locality for r in locality_recommendations(photos_of(spark, rows), places, k=1).where("owner_id = 'cat'").collect()] == ["B"]


def test_shift_is_the_widest_gap_between_the_shares(spark):
    values = {"s1": [1.0, 2.0, 3.0, 4.0], "s2": [3.0, 4.0, 5.0, 6.0, float("nan")], "s3": [3.0, 4.0, 5.0, 6.0, None]}
    rows = [(s, 10, 10, v, *[None] * 13) for s, vs in values.items() for v in vs] + [("s1", 0, 10, 99.0, *[None] * 13)]
    assert len(MARKERS) == 14
    samples = spark.createDataFrame([(s, "", "", "", "", "", {"s1": "x"}.get(s, "y"), "") for s in ("s1", "s1", "s2", "s3")], SCHEMAS["experiments"])
    found = instrument_marker_shift(spark.createDataFrame(rows, SCHEMAS["measurements"]), samples).collect()
    # At 2, half of x's values are reached and none of y's.
    assert sorted(map(tuple, found)) == [("x", 0, 4, 8, 0.5), ("y", 0, 8, 4, 0.5)]


def test_empty_tables_give_no_rows(spark):
    photos, places, measurements, experiments = (spark.createDataFrame([], SCHEMAS[n]) for n in ("photos", "places", "measurements", "experiments"))
    assert related_tags(photos).collect() == []
    assert locality_recommendations(photos, places).collect() == []
    assert instrument_marker_shift(measurements, experiments).collect() == []
