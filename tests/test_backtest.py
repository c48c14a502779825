"""Riders matched with moving drivers, against a comparison of every rider with every driver."""

from __future__ import annotations

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from ridematch.functions.parsing import clock_seconds
from ridematch.plans import jobs

TRIP = "trip_id struct<file_path:string,line_no:bigint>, since bigint, until bigint, start_lon double, start_lat double, end_lon double, end_lat double"


def brute_force(riders, drivers, k=3):
    out = {}
    for rider, at, _, px, py, qx, qy in riders:
        scores = []
        for driver, since, until, ax, ay, bx, by in drivers:
            if since <= at < until:
                f = (at - since) / (until - since)
                scores.append((math.dist((ax + f * (bx - ax), ay + f * (by - ay)), (px, py)) + math.dist((bx, by), (qx, qy)), driver))
        for rank, (score, driver) in enumerate(sorted(scores)[:k], 1):
            out[rider, rank] = (driver, pytest.approx(score, abs=1e-12))
    return out


def test_clock_does_not_depend_on_the_time_zone(spark):
    texts = ["1970-01-02 00:00:01", "2016-03-13 02:30:00", "2016-02-30 00:00:00", "2016-3-1 00:00:00", "", None, "2003-01-01 24:00:00"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert [r[0] for r in rows.select(clock_seconds(F.col("t"))).collect()] == [86401, 1457836200, None, None, None, None, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_savings_of_archived_trips(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    rows = jobs.backtest_shared_rides(spark, data_dir).collect()
    assert rows and len({(r.file_path, r.line_no) for r in rows}) == len(rows)
    costs = {(r.file_path, r.line_no): r.cost_s for r in jobs.trip_road_costs(spark, data_dir).collect()}
    for r in rows:
        assert "/green/" in r.file_path and "/yellow/" in r.driver_file_path
        assert r.saved_s == pytest.approx(costs[r.file_path, r.line_no] - r.detour_s, abs=2e-6)
