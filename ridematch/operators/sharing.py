"""Shared rides: seats for several riders with one driver, and the order in which to serve them.

Requests choose in order of time, but they need not be handled one by one. Each asks its best
driver; a driver keeps the earliest requests it has seats for, and the others ask their next best.
A seat may pass to an earlier request until nobody asks any more. The result is the same as when
every request had chosen in turn, because all drivers prefer the same order.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridematch.operators.routing import shortest_costs
from ridematch.session import reliable_checkpoint

SEATS = 3
Costs = dict[tuple[int, int], float]


def assign_seats(detours: DataFrame, requests: DataFrame, seats: int = SEATS) -> DataFrame:
    """One row per seated request: trip_id, driver_trip_id, rank, seat and detour_s.

    ``detours`` lists each request's few candidates (trip_id, rank, driver_trip_id, detour_s);
    those without a route are left out. ``requests`` gives each request's ``ts``; ties go by trip_id.
    ``seat`` counts a driver's riders in that order.
    """
    routable = detours.filter(F.col("detour_s").isNotNull()).withColumn("detour_s", F.round("detour_s", 6))
    choices = F.array_sort(F.collect_list(F.struct("detour_s", "rank", "driver_trip_id")))
    asking = routable.groupBy("trip_id").agg(choices.alias("choices")).join(requests.select("trip_id", "ts"), "trip_id")
    asking = reliable_checkpoint(asking.select("trip_id", "ts", "choices"))
    seated = asking.limit(0).select("trip_id", "ts", "choices", F.get("choices", F.lit(0)).alias("pick"))
    in_turn = Window.partitionBy("driver").orderBy("ts", "trip_id")
    while True:
        rest = F.slice("choices", F.lit(2), F.greatest(F.size("choices") - 1, F.lit(0)))
        offers = seated.select("trip_id", "ts", "choices", "pick").unionByName(
            asking.select("trip_id", "ts", rest.alias("choices"), F.get("choices", F.lit(0)).alias("pick")))
        # Spark keeps only the first few rows of each driver before it shuffles them.
        first = offers.withColumn("driver", F.col("pick.driver_trip_id")).withColumn("seat", F.row_number().over(in_turn)).filter(F.col("seat") <= seats)
        kept = reliable_checkpoint(first)
        refused = offers.join(kept.select("trip_id"), "trip_id", "left_anti").filter(F.size("choices") > 0)
        asking = reliable_checkpoint(refused.select("trip_id", "ts", "choices"))
        seated = kept
        if asking.isEmpty():
            return seated.select("trip_id", F.col("driver").alias("driver_trip_id"), "pick.rank", "seat", "pick.detour_s")


def best_order(start: int, end: int, stops: list[int], costs: Costs) -> tuple[float, list[int]] | None:
    """Least cost from ``start`` through all stops to ``end``, and the order of the stops.

    Stops 0, 2, ... are pickups, each followed by its drop-off in the list. For every set of stops
    already made and every last stop among them, only the cheapest way is kept.
    """
    ways: dict[tuple[int, int], tuple[float, list[int]]] = {(0, -1): (0.0, [])}
    for _ in stops:
        longer: dict[tuple[int, int], tuple[float, list[int]]] = {}
        for (done, last), (cost, order) in ways.items():
            at = start if last < 0 else stops[last]
            for i, stop in enumerate(stops):
                allowed = not done >> i & 1 and (i % 2 == 0 or done >> (i - 1) & 1)
                if allowed and (at, stop) in costs:
                    key, way = (done | 1 << i, i), (cost + costs[at, stop], [*order, i])
                    longer[key] = min(longer.get(key, way), way)
        ways = longer
    ends = [(cost + costs[stops[last], end], order) for (_, last), (cost, order) in ways.items() if (stops[last], end) in costs]
    return min(ends, default=None)


def _ordered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for trip in batch.itertuples():
            costs = {(leg["src"], leg["dst"]): leg["cost"] for leg in trip.legs}
            stops = [rider[end] for rider in trip.riders for end in ("rs", "re")]
            total, order = best_order(trip.ds, trip.de, stops, costs) or (None, None)
            extra = None if total is None or (trip.ds, trip.de) not in costs else round(total - costs[trip.ds, trip.de], 6)
            names = order and [{"trip_id": trip.riders[i // 2]["trip_id"], "kind": ("pickup", "dropoff")[i % 2]} for i in order]
            rows.append((trip.driver_trip_id, len(trip.riders), total, extra, names))
        yield pd.DataFrame(rows, columns=["driver_trip_id", "riders", "total_s", "extra_s", "stops"])


def plan_routes(assigned: DataFrame, ends: DataFrame, arcs: DataFrame) -> DataFrame:
    """The cheapest whole trip of every driver with riders: driver_trip_id, riders, total_s, extra_s and stops.

    ``assigned`` holds trip_id and driver_trip_id of seated requests, a few for each driver. ``ends``
    gives the road vertices of each such pair: ds and de of the driver, rs and re of the rider.
    Times and stops are null if no allowed order has a road for every leg.
    """
    riders = F.array_sort(F.collect_list(F.struct("trip_id", "rs", "re")))
    trips = assigned.select("trip_id", "driver_trip_id").join(ends.select("trip_id", "driver_trip_id", "ds", "de", "rs", "re"), ["trip_id", "driver_trip_id"])
    trips = reliable_checkpoint(trips.groupBy("driver_trip_id").agg(F.first("ds").alias("ds"), F.first("de").alias("de"), riders.alias("riders")))
    stops = F.concat(F.col("riders.rs"), F.col("riders.re"))
    legs = trips.select("driver_trip_id", F.explode(F.array_distinct(F.concat(F.array("ds"), stops))).alias("src"), stops.alias("stops"), "de")
    legs = legs.select("driver_trip_id", "src", F.explode(F.array_distinct(F.concat("stops", F.array("de")))).alias("dst"))
    costs = shortest_costs(legs.filter("src != dst"), arcs)
    costed = legs.join(costs, ["src", "dst"], "left").withColumn("cost", F.when(F.col("src") == F.col("dst"), F.lit(0.0)).otherwise(F.col("cost")))
    known = costed.filter(F.col("cost").isNotNull()).groupBy("driver_trip_id").agg(F.collect_list(F.struct("src", "dst", "cost")).alias("legs"))
    whole = trips.join(known, "driver_trip_id", "left").withColumn("legs", F.coalesce("legs", F.array().cast("array<struct<src:long,dst:long,cost:double>>")))
    return whole.mapInPandas(_ordered, "driver_trip_id string, riders int, total_s double, extra_s double, stops array<struct<trip_id:string,kind:string>>")
