"""Medians found by narrowing a range, against sorting all values."""

from __future__ import annotations

import os
import random
from statistics import median

import pytest

from ridematch.operators.medians import exact_medians
from ridematch.plans import jobs


@pytest.mark.parametrize("most", [1, 50, 100_000])
def test_medians_equal_sorting(spark, most):
    rng = random.Random(most)
    groups = {"even": [rng.lognormvariate(0, 3) for _ in range(3000)], "odd": [rng.gauss(0, 1) for _ in range(2001)], "one": [5.0], "two": [1.0, 2.0],
              "halves": [1.0] * 400 + [2.0] * 400, "same": [0.1] * 500, "wide": [-1.7e308, 1.7e308, 1e-300, *range(200)], "close": [1 + i * 2**-52 for i in range(300)]}
    rows = [(k, float(v)) for k, values in groups.items() for v in values] + [("one", None), ("one", float("nan")), ("none", None)]
    found = exact_medians(spark.createDataFrame(rows, "k string, x double"), ["k"], "x", most).collect()
    assert {r.k: (r["count"], r["median"]) for r in found} == {k: (len(v), median(v)) for k, v in groups.items()}


def test_factors_of_all_hours(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    costs = {(r.file_path, r.line_no): r.cost_s for r in jobs.trip_road_costs(spark, data_dir).collect()}
    ratios = {}
    for r in jobs.trips_table(spark, data_dir).selectExpr("*", "unix_seconds(pickup_ts) as a", "unix_seconds(dropoff_ts) as b").collect():
        if not r.from_zone and r.a is not None and r.b is not None and r.b > r.a and costs[r.file_path, r.line_no]:
            ratios.setdefault((r.a // 86400 + 3) % 7 * 24 + r.a // 3600 % 24, []).append((r.b - r.a) / costs[r.file_path, r.line_no])
    found = {(r.weekday - 1) * 24 + r.hour: (r.trips, r.factor) for r in jobs.calibrate_travel_times(spark, data_dir).collect()}
    assert found == {k: (len(v), median(v)) for k, v in ratios.items()}
