"""Nearest road edges over many small tiles, compared with every segment."""

import math
import random

from ridematch.operators import spatial


def away(px, py, a, b):
    dx, dy = b[0] - a[0], b[1] - a[1]
    length = dx * dx + dy * dy
    t = max(0.0, min(1.0, ((px - a[0]) * dx + (py - a[1]) * dy) / length)) if length else 0.0
    return math.hypot(px - a[0] - t * dx, py - a[1] - t * dy)


def test_tiles_in_parts_equal_comparing_every_segment(spark, monkeypatch):
    monkeypatch.setattr(spatial, "_TILE_CELLS", 4)
    monkeypatch.setattr(spatial, "_TASK_POINTS", 40)
    monkeypatch.setattr(spatial, "_TASK_SEGMENTS", 60)
    rng = random.Random(8)
    # Roads made up for the test: short ones in a small town, some long ones, one point, and each again under a later gid.
    shapes = []
    for i in range(60):
        lon, lat, reach = rng.uniform(0, 0.1), rng.uniform(0, 0.1), 0.5 if i % 20 == 0 else 0.004
        shapes.append([(lon + rng.uniform(-reach, reach), lat + rng.uniform(-reach, reach)) for _ in range(1 if i == 7 else 3)])
    ways = [(gid, gid + 1000, shape) for gid, shape in enumerate(shapes * 2)]
    points = [(rng.uniform(0, 0.1), rng.uniform(0, 0.1)) for _ in range(150)] + [(rng.uniform(-170, 170), rng.uniform(-80, 80)) for _ in range(10)]
    rows = spatial.snap_points(spark.createDataFrame(points + points[:5] + [(None, 1.0)], "lon double, lat double"),
                               spark.createDataFrame(ways, "gid long, source long, geom array<struct<lon:double,lat:double>>")).collect()
    assert len(rows) == len(points)
    found = {(r.lon, r.lat): r for r in rows}
    for x, y in points:
        best = min((min(away(x, y, a, b) for a, b in zip(s, s[1:] or s, strict=False)), gid) for gid, _, s in ways)
        got = found[x, y]
        assert math.isclose(got.distance, best[0], rel_tol=1e-9, abs_tol=1e-12) and got.node == got.gid + 1000
        assert got.gid < len(shapes) and math.isclose(min(away(x, y, a, b) for a, b in zip(shapes[got.gid], shapes[got.gid][1:] or shapes[got.gid], strict=False)), best[0], rel_tol=1e-9, abs_tol=1e-12)


def test_points_without_any_road_stay(spark):
    ways = spark.createDataFrame([], "gid long, source long, geom array<struct<lon:double,lat:double>>")
    rows = spatial.snap_points(spark.createDataFrame([(1.0, 2.0)], "lon double, lat double"), ways).collect()
    assert [tuple(r) for r in rows] == [(1.0, 2.0, None, None, None)]
