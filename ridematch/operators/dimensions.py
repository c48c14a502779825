"""Small fixed dimensions: fleets, taxi zones and zone name overrides.

Their size does not grow with the trip data, so Spark broadcasts them into joins after its own size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ZONE_COLUMNS = ["zone_id", "borough", "zone_name", "service_zone", "center_lon", "center_lat"]


def rename_areas(zones: DataFrame, renames: DataFrame) -> DataFrame:
    """Zones with their override names applied (trimmed); other attributes unchanged."""
    overrides = renames.select("zone_id", F.regexp_replace("new_name", r"^\s+|\s+$", "").alias("new_name"))
    return zones.join(overrides, "zone_id", "left").select(
        "zone_id", "borough", F.coalesce(F.col("new_name"), F.col("zone_name")).alias("zone_name"),
        "service_zone", "center_lon", "center_lat",
    )


# DuckDB statement of the same result, for testing against an independent engine.
RENAMED_ZONES_SQL = """
SELECT z.zone_id, z.borough, coalesce(trim(r.new_name), z.zone_name) AS zone_name, z.service_zone,
  z.center_lon, z.center_lat
FROM taxi_zones z LEFT JOIN zone_renames r USING (zone_id)
"""
