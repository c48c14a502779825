"""Trip line cleaning and message decoding on hand-made dirty lines."""

from __future__ import annotations

import datetime as dt

from ridematch.operators import messages
from ridematch.schemas import TAXI_ZONES, TOPIC_MESSAGES, TRIP_LINES


def _line(coords=("-73.9", "40.7", "-73.8", "40.8"), zones=("148", "230"), extra=()):
    fields = ["1", "2015-01-01 01:00:00", "2015-01-01 01:10:00", "1", "1.0", *coords,
              "1", "N", "1", "5", "0", "0.5", "1", "0", "6.5", *zones, *extra]
    return ",".join(fields)


# Made-up trip lines for the test, each with one deliberate fault (or none).
LINES = {
    1: ("header,line", "header"),
    2: ("   ", "blank"),
    3: (",".join(["1"] * 19), "short"),
    4: (_line() + "\r", "kept"),
    5: (_line(extra=("", " ")), "kept"),
    6: (_line(extra=("x",)), "wide"),
    7: (_line(extra=("", "", "")), "wide"),
    8: (_line(coords=("0", "40.7", "-73.8", "40.8")), "zero_coordinate"),
    9: (_line(coords=("0.0", "40.7", "-73.8", "40.8")), "zero_coordinate"),
    10: (_line(coords=("nan", "40.7", "-73.8", "40.8")), "bad_coordinate"),
    11: (_line(coords=("", "40.7", "-73.8", "40.8")), "bad_coordinate"),
    12: (_line(coords=("abc", "40.7", "-73.8", "40.8")), "bad_coordinate"),
    13: (_line(coords=("", "", "", ""), zones=("148", "230")), "kept"),
    14: (_line(coords=("", "", "", ""), zones=("999", "230")), "no_location"),
    15: (_line(coords=("", "", "", ""), zones=("", "230")), "no_location"),
}


def _classified(spark):
    lines = spark.createDataFrame(
        [("s3a://bucket/trips/yellow/2015-01/a.csv", n, v) for n, (v, _) in LINES.items()], TRIP_LINES
    )
    zones = spark.createDataFrame(
        [(148, "B", "Z148", "Core", -73.95, 40.75), (230, "B", "Z230", "Core", -73.98, 40.76),
         (999, None, "Outside Area", None, None, None)],
        TAXI_ZONES,
    )
    return lines, zones


# Made-up topic messages for the test, not real drivers.
MESSAGES = [
    ("drive:a;-73.9;40.7;-73.9;40.7;-73.8;40.8;New", None),
    ("drive:a;-73.9;40.7; -73.85 ;40.75;-73.8;40.8;In Progress", None),
    ("drive:a;;;;;;;Done", None),
    ("drive:a;-73.9;40.7;-73.9;40.7;-73.8;40.8", "field_count"),
    (";-73.9;40.7;-73.9;40.7;-73.8;40.8;New", "empty_id"),
    ("drive:b;nan;40.7;-73.9;40.7;-73.8;40.8;New", "bad_number"),
    ("drive:b;1e400;40.7;-73.9;40.7;-73.8;40.8;New", "bad_number"),
    ("drive:b;0;40.7;-73.9;40.7;-73.8;40.8;New", "zero_number"),
    ("drive:b;0;abc;-73.9;40.7;-73.8;40.8;New", "bad_number"),
    ("drive:b;0;abc;-73.9;40.7;-73.8;40.8;In Progress", None),
]


def test_driver_message_reasons_and_round_trip(spark):
    ts = dt.datetime(2026, 5, 4, 8, 0, 0)
    rows = [(None, v, "driver-locations", 0, i, ts) for i, (v, _) in enumerate(MESSAGES)]
    rows.append(rows[0])  # the same message dumped twice
    df = spark.createDataFrame(rows, TOPIC_MESSAGES)
    got = {r.offset: r.reason for r in messages.classify_driver_messages(df).collect()}
    assert got == {i: want for i, (_, want) in enumerate(MESSAGES)}
    events = messages.decode_driver_events(df)
    again = messages.decode_driver_events(
        messages.encode_driver_events(events).selectExpr(
            "key", "value", "'driver-locations' AS topic", "partition", "offset", "CAST(NULL AS timestamp) AS timestamp"
        )
    )
    cols = ["offset", "trip_id", "start_lon", "start_lat", "cur_lon", "cur_lat", "end_lon", "end_lat", "status"]
    assert sorted(events.select(cols).collect()) == sorted(again.select(cols).collect())
