"""Forecast the pickups of each zone and hour from the weekly pattern of the year before.

A zone's forecast is its mean of the last four weeks, shaped by its usual week. How far the shape
counts depends on the zone: as much as its hours differ more than chance alone makes them differ
from week to week. A zone with a few stray pickups gets a flat line, a regular one its full pattern.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridematch.session import stored_table

WEEKS = 52
RECENT_WEEKS = 4
WEEK_HOURS = 168


def forecast_pickups(pickups: DataFrame, zones: DataFrame, start: dt.datetime, hours: int = 744) -> DataFrame:
    """zone_id, hour, pickups and expected for every zone and each of ``hours`` hours from ``start``.

    ``pickups`` has a row for each trip: zone_id and ``at``, seconds since 1970; rows without either don't
    count. Only trips before ``start`` count for ``expected``; later ones are counted in ``pickups``.
    """
    first = int(start.timestamp())
    # Counted once and kept: the archive is read a single time, and the filters below don't reach its lines.
    counted = stored_table(pickups.groupBy("zone_id", F.floor((F.col("at") - first) / 3600).alias("n")).agg(F.count("*").alias("pickups")))
    hourly = counted.filter(F.col("zone_id").isNotNull() & F.col("n").between(-WEEKS * WEEK_HOURS, hours - 1))
    past = hourly.filter("n < 0").withColumn("slot", F.pmod("n", F.lit(WEEK_HOURS)))
    slots = past.groupBy("zone_id", "slot").agg(
        (F.sum("pickups") / WEEKS).alias("usual"), F.sum(F.col("pickups") * F.col("pickups")).alias("squares"),
        F.sum(F.when(F.col("n") >= -RECENT_WEEKS * WEEK_HOURS, F.col("pickups")).otherwise(0)).alias("recent"))
    usual = F.col("usual")
    by_zone = slots.groupBy("zone_id").agg(
        (F.sum("usual") / WEEK_HOURS).alias("mean"), (F.sum("recent") / (RECENT_WEEKS * WEEK_HOURS)).alias("level"),
        F.sum(usual * usual).alias("usual_squares"), (F.sum(F.col("squares") - WEEKS * usual * usual) / (WEEK_HOURS * (WEEKS - 1))).alias("chance"))
    spread = (F.col("usual_squares") - WEEK_HOURS * F.col("mean") * F.col("mean")) / (WEEK_HOURS - 1)
    by_zone = by_zone.select("zone_id", "mean", "level", F.when(spread > 0, F.greatest(F.lit(0.0), 1 - F.greatest(F.lit(0.0), "chance") / WEEKS / spread)).otherwise(0.0).alias("shape"))
    wanted = zones.select("zone_id", F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("n")).withColumn("slot", F.col("n") % WEEK_HOURS)
    found = wanted.join(hourly, ["zone_id", "n"], "left").join(by_zone, "zone_id", "left").join(slots.select("zone_id", "slot", "usual"), ["zone_id", "slot"], "left")
    expected = F.col("level") * (1 - F.col("shape") + F.col("shape") * F.coalesce("usual", F.lit(0.0)) / F.col("mean"))
    return found.select("zone_id", F.timestamp_seconds(F.lit(first) + F.col("n") * 3600).alias("hour"),
                        F.coalesce("pickups", F.lit(0)).cast("long").alias("pickups"), F.coalesce(expected, F.lit(0.0)).alias("expected"))
