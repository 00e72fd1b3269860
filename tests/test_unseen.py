"""New items for groups, against every pair of items worked out in plain Python."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from trifold.operators import unseen


def expected(groups, k):
    holders = {}
    for g, items in groups.items():
        for i in items:
            holders.setdefault(i, set()).add(g)
    alike = {(a, b): len(x & y) / len(x | y) for a, x in holders.items() for b, y in holders.items() if x & y}
    rows = set()
    for g, items in groups.items():
        best = [min((-alike[a, b], a) for a in items if (a, b) in alike) + (b,) for b in holders.keys() - items if any((a, b) in alike for a in items)]
        rows |= {(g, n, b, -s, a) for n, (s, a, b) in enumerate(sorted(best, key=lambda x: (x[0], x[2]))[:k], 1)}
    return rows


@pytest.mark.parametrize("share", [1, 8, 32])
def test_new_items_match_all_pairs(spark, monkeypatch, share):
    monkeypatch.setattr(unseen, "SHARE", share)
    draw = random.Random(7)
    names = [f"i{n:03}" for n in range(150)]
    groups = {f"g{n}": set(draw.sample(names, size)) for n, size in enumerate([1, 2, 3, 5, 9] * 8 + [60, 110, 140, 149])}
    groups |= {"alone": {"only here"}, "first": set(names[:70]), "again": set(names[:70])}
    rows = spark.createDataFrame([(g, i) for g, items in groups.items() for i in items], "g string, i string")
    found = unseen.nearest_unseen(rows, "g", "i", 3).collect()
    assert {tuple(r) for r in found} == expected(groups, 3) and len(found) == len({tuple(r) for r in found})


@pytest.mark.parametrize("narrow", [0, 1000])
def test_pairs_of_items_stay_in_their_task(narrow):
    # Two groups share half of their 600 items, which makes 360,000 pairs of items.
    lists = [list(range(1, 601)), list(range(301, 901))]
    rows = [{"holder": h, "items": i, "part": 0, "sizes": None} for h, i in zip("ab", lists)]
    rows.append({"holder": None, "items": list(range(1, 901)), "part": 0, "sizes": [1 + (300 < n <= 600) for n in range(1, 901)]})
    schema = pa.schema({"holder": pa.string(), "items": pa.list_(pa.int32()), "part": pa.int32(), "sizes": pa.list_(pa.int32())})
    out = list(unseen.suggestions(iter([pa.RecordBatch.from_pylist(rows, schema)]), narrow, 5))
    assert 0 < sum(b.num_rows for b in out) <= 2 * 5
