"""Seats and stop orders against plain versions that take requests one by one and try every order."""

from __future__ import annotations

import datetime as dt
import os
import random
from itertools import permutations

import pytest

from ridematch.operators import sharing
from ridematch.plans import jobs

START = dt.datetime(2026, 5, 4, 8, tzinfo=dt.timezone.utc)


def one_by_one(detours, times, seats):
    """Each request in order of time takes the least detour whose driver has a seat left."""
    riders, rows = {}, {}
    for trip in sorted(times, key=lambda t: (times[t], t)):
        options = sorted((round(d, 6), rank, driver) for t, rank, driver, d in detours if t == trip and d is not None)
        free = [o for o in options if riders.get(o[2], 0) < seats]
        if free:
            detour, rank, driver = free[0]
            riders[driver] = riders.get(driver, 0) + 1
            rows[trip] = (driver, rank, riders[driver], detour)
    return rows


def seated(df):
    return {r.trip_id: (r.driver_trip_id, r["rank"], r.seat, r.detour_s) for r in df.collect()}


@pytest.mark.parametrize(("drivers", "seats"), [(6, 3), (40, 3), (40, 1), (1, 2)])
def test_seats_equal_choosing_in_turn(spark, drivers, seats):
    rng = random.Random(drivers + seats)
    times = {f"ride:{i:03d}": START + dt.timedelta(seconds=rng.randrange(60)) for i in range(120)}
    detours = [(trip, rank, f"drive:{driver}", rng.choice([None, 0.0, float(rng.randrange(9)), rng.random() * 9]))
               for trip in times for rank, driver in enumerate(rng.sample(range(drivers), min(3, drivers)), 1)]
    rows = spark.createDataFrame(detours, "trip_id string, rank int, driver_trip_id string, detour_s double")
    requests = spark.createDataFrame(list(times.items()), "trip_id string, ts timestamp")
    found = seated(sharing.assign_seats(rows, requests, seats))
    assert found == one_by_one(detours, times, seats)
    latest = max(times, key=lambda t: (times[t], t))
    earlier = seated(sharing.assign_seats(rows.filter(rows.trip_id != latest), requests, seats))
    assert earlier == {t: r for t, r in found.items() if t != latest}


def test_nobody_asks(spark):
    rows = spark.createDataFrame([("ride:1", 1, "drive:1", None)], "trip_id string, rank int, driver_trip_id string, detour_s double")
    assert sharing.assign_seats(rows, spark.createDataFrame([("ride:1", START)], "trip_id string, ts timestamp")).count() == 0


def test_best_order_equals_trying_all_orders():
    rng = random.Random(9)
    for case in range(60):
        riders = 1 + case % 3
        places = list(range(5))
        costs = {(a, b): 0.0 if a == b else float(rng.randrange(1, 50)) for a in places for b in places if a == b or rng.random() < 0.8}
        stops = [rng.choice(places) for _ in range(2 * riders)]
        totals = []
        for order in permutations(range(2 * riders)):
            way = [0, *(stops[i] for i in order), 4]
            if all(order.index(i) < order.index(i + 1) for i in range(0, 2 * riders, 2)) and all(leg in costs for leg in zip(way, way[1:])):
                totals.append(sum(costs[leg] for leg in zip(way, way[1:])))
        found = sharing.best_order(0, 4, stops, costs)
        assert (found is None) == (not totals)
        if found:
            way = [0, *(stops[i] for i in found[1]), 4]
            assert found[0] == min(totals) == sum(costs[leg] for leg in zip(way, way[1:]))


def test_jobs_agree_with_the_detours(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    detours = [tuple(r) for r in jobs.detours(spark, data_dir).select("trip_id", "rank", "driver_trip_id", "detour_s").collect()]
    times = {r.trip_id: r.ts for r in jobs.ride_requests(spark, data_dir).collect()}
    found = seated(jobs.assign_shared_rides(spark, data_dir))
    assert found == one_by_one(detours, times, 3)
    plans = {r.driver_trip_id: r for r in jobs.plan_shared_routes(spark, data_dir).collect()}
    assert {d: p.riders for d, p in plans.items()} == {d: max(r[2] for r in found.values() if r[0] == d) for d in {r[0] for r in found.values()}}
    for trip, (driver, _, _, detour) in found.items():
        plan = plans[driver]
        kinds = [s.kind for s in plan.stops if s.trip_id == trip]
        assert kinds == ["pickup", "dropoff"] and len(plan.stops) == 2 * plan.riders
        assert plan.extra_s == pytest.approx(detour, abs=2e-6) if plan.riders == 1 else plan.extra_s > -1e-6
