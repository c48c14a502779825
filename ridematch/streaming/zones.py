"""Requests and drivers of each taxi zone in each quarter of an hour, followed live on both topics.

Messages count in the quarter of their own time, however late they arrive. Two queries keep what
is needed for that in their checkpointed state:

* Driver reports: each driver trip once for each quarter and zone, so a later report of the same
  kind adds nothing. The file sink writes each such row exactly once, restarts included.
* Requests: the earliest valid message of each trip id. A late one that is earlier still moves the
  request; the rows that changed go to ``requests/batch_id=N``, which a repeated batch overwrites.

State grows with drivers times the zones and quarters they report from. For more than fits in
memory, set Spark's RocksDB state store.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridematch.functions.geo import planar_distance
from ridematch.operators import messages

QUARTER_US = 15 * 60 * 1_000_000
MOST_ZONES = 10_000
DRIVER_ROW = "window_start timestamp, zone_id int, trip_id string"
REQUEST_ROW = f"{DRIVER_ROW}, batch_id long"


def quarter_start(ts: Column) -> Column:
    """Start of the quarter of an hour that holds ``ts``."""
    return F.timestamp_micros(F.unix_micros(ts) - F.pmod(F.unix_micros(ts), F.lit(QUARTER_US)))


def nearest_zone(zones: DataFrame, lon: Column, lat: Column) -> Column:
    """Zone with the nearest centre, ties to the lowest id; zones without a centre are left out.

    The zones travel inside the expression, which suits the few hundred of a city. More than
    ``MOST_ZONES`` raise an error.
    """
    centres = zones.dropna(subset=["center_lon", "center_lat"]).select("zone_id", "center_lon", "center_lat").limit(MOST_ZONES + 1).collect()
    if len(centres) > MOST_ZONES:
        raise ValueError(f"more than {MOST_ZONES} zones")
    listed = F.from_json(F.lit(json.dumps([{"id": z.zone_id, "x": z.center_lon, "y": z.center_lat} for z in centres])), "array<struct<id:int,x:double,y:double>>")
    return F.array_min(F.transform(listed, lambda z: F.struct(planar_distance(lon, lat, z["x"], z["y"]).alias("d"), z["id"].alias("id"))))["id"]


def driver_reports(driver_messages: DataFrame, zones: DataFrame) -> DataFrame:
    """Quarter, zone and trip of every valid report with a position."""
    valid = messages.classify_driver_messages_stream(driver_messages).filter("reason is null and cur_lon is not null and cur_lat is not null")
    return valid.select(quarter_start(F.col("ts")).alias("window_start"), nearest_zone(zones, F.col("cur_lon"), F.col("cur_lat")).alias("zone_id"), "trip_id")


def start_zone_counts(driver_messages: DataFrame, request_messages: DataFrame, zones: DataFrame, out_path: str, checkpoint: str,
                      trigger: dict | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Start following both topics; :func:`read_zone_counts` gives the counts so far."""
    trigger = trigger or {"processingTime": "1 second"}
    seen = driver_reports(driver_messages, zones).dropDuplicates()
    drivers = seen.writeStream.format("parquet").option("path", f"{out_path}/drivers").option("checkpointLocation", f"{checkpoint}/drivers")
    zone = nearest_zone(zones, F.col("start_lon"), F.col("start_lat"))

    def write_changed(batch: DataFrame, batch_id: int) -> None:
        placed = batch.select(quarter_start(F.col("ts")).alias("window_start"), zone.alias("zone_id"), "trip_id", F.lit(batch_id).cast("long").alias("batch_id"))
        placed.write.mode("overwrite").parquet(f"{out_path}/requests/batch_id={batch_id}")

    requests = messages.decode_requests(request_messages).writeStream.outputMode("update").foreachBatch(write_changed)
    return drivers.trigger(**trigger).start(), requests.option("checkpointLocation", f"{checkpoint}/requests").trigger(**trigger).start()


def read_zone_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """window_start, zone_id, requests and drivers wherever there is one of either so far."""
    drivers = spark.read.schema(DRIVER_ROW).parquet(f"{out_path}/drivers")
    log = spark.read.schema(REQUEST_ROW).parquet(f"{out_path}/requests")
    requests = log.groupBy("trip_id").agg(F.max_by(F.struct("window_start", "zone_id"), "batch_id").alias("at")).select("at.*")
    either = requests.select("window_start", "zone_id", F.lit(1).alias("requests"), F.lit(0).alias("drivers")).unionByName(
        drivers.select("window_start", "zone_id", F.lit(0).alias("requests"), F.lit(1).alias("drivers")))
    return either.groupBy("window_start", "zone_id").agg(F.sum("requests").alias("requests"), F.sum("drivers").alias("drivers"))


# DuckDB statement of the same counts over the whole topics, for testing against an independent engine.
ZONE_COUNTS_SQL = f"""
WITH reports AS (
  SELECT 'driver' AS kind, ts, trip_id, cur_lon AS lon, cur_lat AS lat FROM ({messages.DECODED_DRIVER_EVENTS_SQL})
  WHERE cur_lon IS NOT NULL AND cur_lat IS NOT NULL
  UNION ALL
  SELECT 'request', ts, trip_id, start_lon, start_lat FROM ({messages.DECODED_REQUESTS_SQL})
),
placed AS (
  SELECT p.lon, p.lat, z.zone_id FROM (SELECT DISTINCT lon, lat FROM reports) p
  CROSS JOIN (SELECT * FROM taxi_zones WHERE center_lon IS NOT NULL AND center_lat IS NOT NULL) z
  QUALIFY row_number() OVER (PARTITION BY p.lon, p.lat ORDER BY
    sqrt((p.lon - z.center_lon) * (p.lon - z.center_lon) + (p.lat - z.center_lat) * (p.lat - z.center_lat)), z.zone_id) = 1
)
SELECT time_bucket(INTERVAL '15 minutes', ts) AS window_start, zone_id,
  count(DISTINCT trip_id) FILTER (WHERE kind = 'request') AS requests,
  count(DISTINCT trip_id) FILTER (WHERE kind = 'driver') AS drivers
FROM reports JOIN placed USING (lon, lat) GROUP BY 1, 2
"""
