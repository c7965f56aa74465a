"""Ranks by flow against the exact solution of their equations."""

import numpy as np
import pytest

from tripyard.jobs.taxi import taxi_hub_rank, taxi_zone_flow
from tripyard.operators.flows import flow_ranks


def exact(flows):
    """Place -> score, from a dense system of equations."""
    places = sorted({x for a, b, _ in flows for x in (a, b)})
    at, n = {p: i for i, p in enumerate(places)}, len(places)
    moves = np.zeros((n, n))
    for a, b, w in flows:
        moves[at[b], at[a]] = w
    out = moves.sum(axis=0)
    moves = np.where(out > 0, moves / np.where(out > 0, out, 1), 1 / n)
    return dict(zip(places, np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n))))


def test_ranks_solve_the_equations(spark):
    # 4 leads nowhere, 5 only to itself, nothing leads to 6; a hot place receives most.
    flows = [(1, 2, 5), (2, 1, 1), (2, 4, 3), (5, 5, 7), (6, 1, 10**12), (3, 1, 900), (1, 3, 2), (3, 5, 1)]
    for factor in (1, 10):
        rows = [(a, b, w * factor) for a, b, w in flows]
        got = flow_ranks(spark.createDataFrame(rows, "a long, b long, n long"), "a", "b", "n").collect()
        want = exact(rows)
        assert {r.place: r.score for r in got} == pytest.approx(want, rel=1e-7)
        assert {r.place: (r.weight_out, r.weight_in) for r in got} == {p: (sum(w for a, _, w in rows if a == p), sum(w for _, b, w in rows if b == p)) for p in want}
    assert flow_ranks(spark.createDataFrame([], "a long, b long, n long"), "a", "b", "n").count() == 0


def test_zone_ranks(spark, data_root):
    for folder in ("odd", "sf0.01"):
        flow = taxi_zone_flow(spark, f"{data_root}/{folder}").select("pickup_location_id", "dropoff_location_id", "trip_cnt").collect()
        got = taxi_hub_rank(spark, f"{data_root}/{folder}").collect()
        assert {r.location_id: r.hub_score for r in got} == pytest.approx(exact([tuple(r) for r in flow]), rel=1e-7)
