"""Pickup forecasts: a regular week repeats, later trips don't matter, and errors stay near a flat forecast's."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from ridematch.functions.parsing import clock_seconds
from ridematch.operators.forecast import forecast_pickups
from ridematch.plans import jobs

START = dt.datetime(2016, 12, 1, tzinfo=dt.timezone.utc)


def forecast(spark, trips, zones):
    rows = forecast_pickups(spark.createDataFrame(trips, "zone_id int, at long"), spark.createDataFrame([(z,) for z in zones], "zone_id int"), START, 200)
    return {(r.zone_id, int(r.hour.timestamp() - START.timestamp()) // 3600): (r.pickups, r.expected) for r in rows.collect()}


def test_regular_week_repeats_and_later_trips_do_not_matter(spark):
    rng = random.Random(3)
    first = int(START.timestamp())
    week = {h: rng.randrange(4) for h in range(168)}
    past = [(1, first + (h - 168 * w) * 3600 + rng.randrange(3600)) for w in range(1, 54) for h, n in week.items() for _ in range(n)]
    past += [(2, first - rng.randrange(1, 364 * 86400)) for _ in range(300)]
    later = [(1, first), (1, first + 3599), (2, first + 3600), (9, first)]
    found = forecast(spark, past + later, [1, 2, 3])
    assert len(found) == 600
    assert all(found[1, h][1] == pytest.approx(week[h % 168], abs=1e-9) for h in range(200))
    assert {k: n for k, (n, _) in found.items() if n} == {(1, 0): 2, (2, 1): 1}
    assert all(found[3, h] == (0, 0.0) for h in range(200)) and all(e >= 0 for _, e in found.values())
    assert {k: e for k, (_, e) in forecast(spark, past, [1, 2, 3]).items()} == pytest.approx({k: e for k, (_, e) in found.items()})


def test_error_is_near_a_flat_forecast_or_below(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    rows = jobs.forecast_pickups(spark, data_dir).collect()
    recent = {}
    first = int(START.timestamp())
    for r in jobs.clean_trip_files(spark, data_dir).join(jobs.trips_table(spark, data_dir).selectExpr("file_path", "line_no", "unix_seconds(pickup_ts) as at"), ["file_path", "line_no"]).filter(
            f"at >= {first - 28 * 86400} and at < {first}").groupBy("pickup_zone_id").count().collect():
        recent[r.pickup_zone_id] = r["count"] / 672
    error = sum((r.expected - r.pickups) ** 2 for r in rows)
    flat = sum((recent.get(r.zone_id, 0) - r.pickups) ** 2 for r in rows)
    assert flat > 0 and error <= 1.02 * flat


def test_archive_is_read_once_and_incomplete_rows_do_not_count(spark):
    read = spark.sparkContext.accumulator(0)

    def noticed(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    first = int(START.timestamp())
    trips = [(1, first - 3600 * i) for i in range(1, 40)] + [(1, first), (None, first), (1, None)]
    pickups = spark.createDataFrame(trips, "zone_id int, at long").mapInPandas(noticed, "zone_id int, at long")
    rows = forecast_pickups(pickups, spark.createDataFrame([(1,)], "zone_id int"), START, 2).collect()
    assert [r.pickups for r in sorted(rows, key=lambda r: r.hour)] == [1, 0]
    assert read.value == len(trips)


def test_clock_text_is_evaluated_once(spark):
    assert str(clock_seconds(F.col("written"))).count("written") == 1
