"""Strongly connected components against a plain search from every vertex."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from ridematch.operators import routing
from ridematch.operators.components import strongly_connected_components
from ridematch.plans import jobs


def reached(arcs, start):
    ahead, seen, stack = {}, {start}, [start]
    for a, b in arcs:
        ahead.setdefault(a, []).append(b)
    while stack:
        for b in ahead.get(stack.pop(), []):
            if b not in seen:
                seen.add(b)
                stack.append(b)
    return seen


def plain_components(arcs, vertices):
    ahead = {v: reached(arcs, v) for v in vertices}
    groups = {v: [w for w in ahead[v] if v in ahead[w]] for v in vertices}
    return {v: (min(g), len(g)) for v, g in groups.items()}


def found_components(spark, arcs, vertices, one_task):
    table = spark.createDataFrame(arcs, "src long, dst long")
    rows = strongly_connected_components(table, spark.createDataFrame([(v,) for v in vertices], "vertex long"), one_task).collect()
    assert len(rows) == len(set(vertices))
    return {r.vertex: (r.component, r["size"]) for r in rows}


@pytest.mark.parametrize(("one_task", "graphs"), [(0, [(8, 14)]), (40, [(12, 14), (20, 34)]), (1000, [(12, 14), (20, 26), (20, 34), (9, 30), (400, 500)])])
def test_components_equal_plain_search(spark, one_task, graphs):
    rng = random.Random(2)
    arcs, base = [(1, 1), (2, 2), (2, 3)], 10
    for size, count in graphs:  # from tree-like to dense
        names = rng.sample(range(base, base + 1000), size)
        arcs += [(rng.choice(names), rng.choice(names)) for _ in range(count)]
        base += 1000
    arcs += [(-50 + i, -50 + (i + 1) % 7) for i in range(7)] + [(-47, -9), (-9, -8), (-8, -9)]  # a ring that leads to a two-way street
    vertices = sorted({v for arc in arcs for v in arc} | {7, 8}) * 2
    assert found_components(spark, arcs, vertices, one_task) == plain_components(arcs, set(vertices))


def test_long_one_way_roads(spark):
    chain = [(i, i + 1) for i in range(20_000)]
    ring = [(30_000 + i, 30_000 + (i + 1) % 5_000) for i in range(5_000)]
    found = found_components(spark, chain + ring + [(9, 30_000)], range(35_000), 0)
    assert all(found[v] == (v, 1) for v in range(30_000))
    assert all(found[v] == (30_000, 5_000) for v in range(30_000, 35_000))


def test_no_vertices(spark):
    assert found_components(spark, [], [], 10) == {}


def test_summary_adds_up(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    ways = spark.read.parquet(os.path.join(data_dir, "ways.parquet"))
    place = {r.vertex: r.component for r in jobs.road_components(spark, data_dir).collect()}
    want = {}
    for v, c in place.items():
        want.setdefault(c, {"vertices": 0, "arcs_in": 0, "arcs_out": 0, "lon": [], "lat": []})["vertices"] += 1
    for a in routing.directed_arcs(ways).collect():
        if place[a.src] != place[a.dst]:
            want[place[a.src]]["arcs_out"] += 1
            want[place[a.dst]]["arcs_in"] += 1
    for w in ways.collect():
        for vertex, point in ((w.source, w.geom[0]), (w.target, w.geom[-1])) if w.geom else ():
            for axis in ("lon", "lat"):
                if point and point[axis] is not None:
                    want[place[vertex]][axis].append(point[axis])
    rows = jobs.road_components_summary(spark, data_dir).collect()
    assert {r.component: (r.vertices, r.arcs_in, r.arcs_out, r.min_lon, r.max_lon, r.min_lat, r.max_lat) for r in rows} == {
        c: (w["vertices"], w["arcs_in"], w["arcs_out"], *(f(w[axis], default=None) for axis in ("lon", "lat") for f in (min, max))) for c, w in want.items()}
    assert len(place) == ways.select(F.explode(F.array("source", "target"))).distinct().count()
