"""Shortlists over many small blocks of drivers, compared with scoring every driver."""

import datetime as dt
import math
import random

import pytest

from ridematch.operators import spatial

START = dt.datetime(2026, 5, 4, 6, tzinfo=dt.timezone.utc)


def planar(ax, ay, bx, by):
    return math.sqrt((ax - bx) ** 2 + (ay - by) ** 2)


def haversine(ax, ay, bx, by):
    ax, ay, bx, by = map(math.radians, (ax, ay, bx, by))
    h = math.sin((by - ay) / 2) ** 2 + math.cos(ay) * math.cos(by) * math.sin((bx - ax) / 2) ** 2
    return 2 * 6371008.8 * math.asin(math.sqrt(min(1.0, h)))


@pytest.mark.parametrize("metric,as_of", [("planar", False), ("haversine", False), ("planar", True)])
def test_many_blocks_equal_scoring_every_driver(spark, monkeypatch, metric, as_of):
    monkeypatch.setattr(spatial, "_BLOCK_ROWS", 6)
    monkeypatch.setattr(spatial, "_TASK_REQUESTS", 10)
    rng = random.Random(4)
    # Places made up for the test: a busy centre, a wide area around it, and both sides of the date line.
    spots = [(rng.gauss(179.9, 0.2), rng.gauss(40, 0.1)) for _ in range(60)] + [(rng.uniform(-180, 180), rng.uniform(-89, 89)) for _ in range(60)]

    def hours(low, high):
        return START + dt.timedelta(minutes=rng.randrange(low * 60, high * 60))

    drivers = [(f"d{i:03}", *rng.choice(spots), *rng.choice(spots), since := hours(0, 5), rng.choice((None, since + dt.timedelta(minutes=rng.randrange(200))))) for i in range(300)]
    requests = [(f"r{i}", *(x + rng.gauss(0, 0.05) for x in rng.choice(spots) + rng.choice(spots)), hours(-1, 8)) for i in range(80)]
    driver_rows = spark.createDataFrame(drivers, "driver_trip_id string, cur_lon double, cur_lat double, end_lon double, end_lat double, valid_from timestamp, valid_to timestamp")
    request_rows = spark.createDataFrame(requests, "trip_id string, start_lon double, start_lat double, end_lon double, end_lat double, ts timestamp")
    got = {(r.trip_id, r.rank): (r.driver_trip_id, r.score) for r in spatial.nearest_drivers(request_rows, driver_rows, metric=metric, as_of=as_of).collect()}
    away = {"planar": planar, "haversine": haversine}[metric]
    expected = {}
    for trip, px, py, qx, qy, ts in requests:
        scores = sorted((away(ax, ay, px, py) + away(bx, by, qx, qy), d) for d, ax, ay, bx, by, since, until in drivers
                        if not as_of or since <= ts and (until is None or ts < until))
        expected |= {(trip, i): (d, score) for i, (score, d) in enumerate(scores[:3], 1)}
    assert got.keys() == expected.keys()
    assert all(got[key][0] == d and math.isclose(got[key][1], score, rel_tol=1e-9) for key, (d, score) in expected.items())
