"""Travel hubs against solving the traveller's long-run shares as one system of equations."""

from __future__ import annotations

import numpy as np
import pytest

from trifold import jobs
from trifold.plans.journeys import traveller_hubs
from trifold.sources.tables import SCHEMAS

from conftest import sf_dir


def exact_shares(flows: list[tuple[str, str, int]], follow: float = 0.85) -> dict[str, float]:
    names = sorted({x for a, b, _ in flows for x in (a, b)})
    place = {name: i for i, name in enumerate(names)}
    moves = np.zeros((len(names), len(names)))
    for a, b, n in flows:
        moves[place[a], place[b]] += n
    left = moves.sum(axis=1, keepdims=True)
    jump = np.full_like(moves, 1 / len(names))
    step = np.where(left > 0, follow * moves / np.maximum(left, 1) + (1 - follow) * jump, jump)
    system = np.vstack([step.T - np.eye(len(names)), np.ones(len(names))])
    solved = np.linalg.lstsq(system, np.append(np.zeros(len(names)), 1), rcond=None)[0]
    return dict(zip(names, solved))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_scores_are_long_run_shares(spark, sf):
    flows = [tuple(r)[:3] for r in jobs.locality_travel_flows(spark, sf_dir(sf)).collect()]
    expected = exact_shares(flows)
    rows = jobs.traveller_hubs(spark, sf_dir(sf)).collect()
    assert {r.locality for r in rows} == set(expected) and len(rows) == len(expected)
    assert all(r.score == pytest.approx(expected[r.locality], rel=0.001) for r in rows)
    assert sum(r.score for r in rows) == pytest.approx(1)
    moved = sum(n for *_, n in flows)
    assert sum(r.moves_in for r in rows) == sum(r.moves_out for r in rows) == moved


def test_no_moves_give_no_hubs(spark):
    photos, places = (spark.createDataFrame([], SCHEMAS[name]) for name in ("photos", "places"))
    assert traveller_hubs(photos, places).collect() == []
