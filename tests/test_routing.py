"""Routing on a small hand-made graph: one-way arcs, closed directions, an island."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from ridematch.operators import routing, spatial
from ridematch.schemas import WAYS

NODES = {1: (0.0, 0.0), 2: (1.0, 0.0), 3: (2.0, 0.0), 4: (2.0, 1.0), 5: (9.0, 9.0), 6: (10.0, 9.0), 7: (3.0, 1.0)}
# gid, source, target, cost_s, reverse_cost_s (negative closes that direction)
EDGES = [(1, 1, 2, 10.0, 10.0), (2, 2, 3, 10.0, -1.0), (3, 3, 4, 5.0, 5.0), (4, 4, 1, 40.0, 40.0),
         (5, 5, 6, 7.0, 7.0), (6, 7, 4, -1.0, 1.0)]


@pytest.fixture(scope="module")
def ways(spark):
    rows = []
    for gid, s, t, c, r in EDGES:
        geom = [{"lon": NODES[s][0], "lat": NODES[s][1]}, {"lon": NODES[t][0], "lat": NODES[t][1]}]
        rows.append((gid, s, t, c, r, 1.0, "residential", None, geom))
    return spark.createDataFrame(rows, WAYS)


def _costs(spark, ways, strategy):
    pairs = spark.createDataFrame(list(itertools.product(NODES, NODES)), "src long, dst long")
    out = routing.shortest_costs(pairs, routing.directed_arcs(ways), strategy=strategy)
    return {(r.src, r.dst): r.cost for r in out.collect()}


def test_known_costs(spark, ways):
    c = _costs(spark, ways, "broadcast")
    assert c[(1, 3)] == 20.0
    assert c[(3, 1)] == 45.0
    assert c[(3, 2)] == 55.0
    assert c[(2, 2)] == 0.0
    assert c[(1, 5)] is None
    assert c[(4, 7)] == 1.0
    assert c[(7, 4)] is None


def test_strategies_agree(spark, ways):
    assert _costs(spark, ways, "broadcast") == _costs(spark, ways, "iterative")


def test_paths_sum_to_costs(spark, ways):
    pairs = spark.createDataFrame([(3, 2), (1, 4), (2, 2), (1, 5)], "src long, dst long")
    out = {(r.src, r.dst): r for r in routing.shortest_costs(pairs, routing.directed_arcs(ways), with_paths=True).collect()}
    arc_cost = {(g, s, t): c for g, s, t, c, _ in EDGES}
    assert out[(3, 2)].path == [3, 4, 1]
    assert out[(2, 2)].path == [] and out[(2, 2)].cost == 0.0
    assert out[(1, 5)].path is None and out[(1, 5)].cost is None
    assert sum(arc_cost.get((g, *k), 0) for g, *k in [(1, 1, 2), (2, 2, 3), (3, 3, 4)]) == out[(1, 4)].cost


def test_detour_cases(spark, ways):
    c = _costs(spark, ways, "broadcast")

    def detour(ds, de, rs, re):
        legs = [c[(ds, rs)], c[(rs, re)], c[(re, de)], c[(ds, de)]]
        return None if any(x is None for x in legs) else legs[0] + legs[1] + legs[2] - legs[3]

    assert detour(1, 4, 2, 3) == 0.0
    assert detour(1, 2, 2, 3) == 65.0
    assert detour(1, 5, 2, 3) is None
    assert detour(3, 1, 4, 7) is None
    assert detour(1, 4, 5, 6) is None


def test_snap_takes_the_nearest_edges_source(spark, ways):
    pts = spark.createDataFrame([(1.9, -0.1), (0.0, 0.0), (50.0, 50.0)], "lon double, lat double")
    got = {(r.lon, r.lat): (r.gid, r.node) for r in spatial.snap_points(pts, ways).collect()}
    assert got[(1.9, -0.1)] == (2, 2)
    assert got[(0.0, 0.0)] == (1, 1)
    assert got[(50.0, 50.0)] == (5, 5)


def test_closed_directions_give_no_arcs(spark, ways):
    arcs = routing.directed_arcs(ways)
    assert arcs.filter(F.col("cost") < 0).count() == 0
    assert arcs.count() == 10
