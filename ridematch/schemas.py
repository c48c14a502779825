"""Explicit schemas of every input table and of the records the jobs exchange."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


POINT = _struct(("lon", DoubleType()), ("lat", DoubleType()))
TAG = _struct(("k", StringType()), ("v", StringType()))

# A topic as landed or as read from Kafka: one row per (topic, partition, offset).
TOPIC_MESSAGES = _struct(
    ("key", StringType()),
    ("value", StringType()),
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("timestamp", TimestampType()),
)

# Lines of the archived trip files, as a line reader returns them.
TRIP_LINES = _struct(("file_path", StringType()), ("line_no", LongType()), ("value", StringType()))

# Directed road graph: one row per edge, costs in seconds, negative cost = direction closed.
WAYS = _struct(
    ("gid", LongType()),
    ("source", LongType()),
    ("target", LongType()),
    ("cost_s", DoubleType()),
    ("reverse_cost_s", DoubleType()),
    ("length_m", DoubleType()),
    ("highway", StringType()),
    ("name", StringType()),
    ("geom", ArrayType(POINT, True)),
)

OSM_NODES = _struct(
    ("id", LongType()),
    ("lon", DoubleType()),
    ("lat", DoubleType()),
    ("version", IntegerType()),
    ("ts", TimestampType()),
    ("extract", StringType()),
)

OSM_WAYS = _struct(
    ("id", LongType()),
    ("nd", ArrayType(LongType(), True)),
    ("tags", ArrayType(TAG, True)),
    ("version", IntegerType()),
    ("extract", StringType()),
)

TAXI_ZONES = _struct(
    ("zone_id", IntegerType()),
    ("borough", StringType()),
    ("zone_name", StringType()),
    ("service_zone", StringType()),
    ("center_lon", DoubleType()),
    ("center_lat", DoubleType()),
)

ZONE_RENAMES = _struct(("zone_id", IntegerType()), ("new_name", StringType()))
CAB_TYPES = _struct(("cab_type_id", IntegerType()), ("name", StringType()))
ROAD_SPEEDS = _struct(("highway", StringType()), ("kmh", DoubleType()))

TABLE_SCHEMAS = {
    "driver_messages": TOPIC_MESSAGES,
    "rider_messages": TOPIC_MESSAGES,
    "trip_lines": TRIP_LINES,
    "ways": WAYS,
    "osm_nodes": OSM_NODES,
    "osm_ways": OSM_WAYS,
    "taxi_zones": TAXI_ZONES,
    "zone_renames": ZONE_RENAMES,
    "cab_types": CAB_TYPES,
    "road_speeds": ROAD_SPEEDS,
}

# Decoded driver position event.
DRIVER_EVENTS = _struct(
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("ts", TimestampType()),
    ("trip_id", StringType()),
    ("start_lon", DoubleType()),
    ("start_lat", DoubleType()),
    ("cur_lon", DoubleType()),
    ("cur_lat", DoubleType()),
    ("end_lon", DoubleType()),
    ("end_lat", DoubleType()),
    ("status", StringType()),
)

# Current state of a driver trip.
DRIVER_STATE = _struct(
    ("trip_id", StringType()),
    ("start_lon", DoubleType()),
    ("start_lat", DoubleType()),
    ("end_lon", DoubleType()),
    ("end_lat", DoubleType()),
    ("cur_lon", DoubleType()),
    ("cur_lat", DoubleType()),
    ("status", StringType()),
    ("updated_ts", TimestampType()),
)

# Stored match record.
MATCHES = _struct(
    ("trip_id", StringType()),
    ("driver_trip_id", StringType()),
    ("status", StringType()),
    ("detour_s", DoubleType()),
    ("driver_start_lon", DoubleType()),
    ("driver_start_lat", DoubleType()),
    ("driver_end_lon", DoubleType()),
    ("driver_end_lat", DoubleType()),
    ("rider_start_lon", DoubleType()),
    ("rider_start_lat", DoubleType()),
    ("rider_end_lon", DoubleType()),
    ("rider_end_lat", DoubleType()),
    ("ts", TimestampType()),
)

TRAJECTORY_POINT = _struct(("ts", TimestampType()), ("lon", DoubleType()), ("lat", DoubleType()))

BOOLEAN = BooleanType()
