"""The typed trips table against a plain reading of the same lines."""

from __future__ import annotations

import datetime as dt
import math
import os
import re

import pytest

from ridematch.plans import jobs
from ridematch.sources.tables import read_table

NUMBER = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?")


def number(text):
    value = float(text) if NUMBER.fullmatch(text) else None
    return value if value is not None and math.isfinite(value) else None


def integer(text):
    return int(text) if re.fullmatch(r"[+-]?\d+", text) else None


def clock(text):
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc).timestamp() if len(text) == 19 else None
    except ValueError:
        return None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_trips_equal_their_lines(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    clean = {(r.file_path, r.line_no): r for r in jobs.clean_trip_files(spark, data_dir).collect()}
    lines = {(r.file_path, r.line_no): [f.strip(" ") for f in r.value.replace("\r", "").split(",")] for r in read_table(spark, data_dir, "trip_lines").collect()}
    zones = {r.zone_id: r.zone_name for r in jobs.rename_areas(spark, data_dir).collect()}
    fleets = {r.cab_type_id: r.name for r in read_table(spark, data_dir, "cab_types").collect()}
    rows = jobs.trips_table(spark, data_dir).selectExpr("*", "unix_seconds(pickup_ts) as a", "unix_seconds(dropoff_ts) as b").collect()
    assert {(r.file_path, r.line_no) for r in rows} == set(clean) and len(rows) == len(clean)
    for r in rows:
        f, trip = lines[r.file_path, r.line_no], clean[r.file_path, r.line_no]
        assert (r.fleet, r.start_lon, r.end_lat, r.from_zone) == (fleets.get(trip.cab_type_id), trip.start_lon, trip.end_lat, trip.from_zone)
        assert (r.vendor, r.stored_flag) == (f[0] or None, f[10] or None)
        assert (r.a, r.b) == (clock(f[1]), clock(f[2]))
        assert (r.passengers, r.rate_code, r.payment) == (integer(f[3]), integer(f[9]), integer(f[11]))
        assert [r.distance_mi, r.fare, r.extra, r.tax, r.tip, r.tolls, r.total] == [number(f[i]) for i in (4, *range(12, 18))]
        assert (r.pickup_zone, r.dropoff_zone) == (zones.get(integer(f[18])), zones.get(integer(f[19])))
