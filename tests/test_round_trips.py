"""Round trips: published messages decode back to their events, WKT text parses back to points."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ridematch.functions.geo import parse_wkt_point
from ridematch.operators import messages
from ridematch.plans import jobs

COORDS = ["start_lon", "start_lat", "cur_lon", "cur_lat", "end_lon", "end_lat"]


def test_published_requests_decode_to_their_trips(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    published = jobs.publish_ride_requests(spark, data_dir)
    as_topic = published.select(
        "key", "value", F.lit("ride-requests").alias("topic"), F.lit(0).alias("partition"),
        F.lit(0).cast("long").alias("offset"), F.lit("2026-05-04 08:00:00").cast("timestamp").alias("timestamp"),
    )
    decoded = messages.decode_requests(as_topic).select("trip_id", "start_lon", "start_lat", "end_lon", "end_lat")
    clean = jobs._trips_with_ids(spark, data_dir, "ride", "/green/").select(
        "trip_id", "start_lon", "start_lat", "end_lon", "end_lat"
    )
    assert decoded.count() == published.count() == clean.count()
    assert sorted(decoded.collect()) == sorted(clean.collect())


def test_wkt_parses_back_to_state_coordinates(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    state = jobs.rebuild_driver_state(spark, data_dir)
    wkt = jobs.driver_state_wkt(spark, data_dir)
    back = wkt.select(
        "trip_id",
        parse_wkt_point(F.col("driver_location")).alias("c"),
        parse_wkt_point(F.col("driver_destination")).alias("e"),
        parse_wkt_point(F.col("origin")).alias("s"),
    ).select(
        "trip_id", F.col("s.lon").alias("start_lon"), F.col("s.lat").alias("start_lat"),
        F.col("c.lon").alias("cur_lon"), F.col("c.lat").alias("cur_lat"),
        F.col("e.lon").alias("end_lon"), F.col("e.lat").alias("end_lat"),
    )
    want = state.select("trip_id", *COORDS)
    assert sorted(back.collect()) == sorted(want.collect())
