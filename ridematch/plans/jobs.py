"""Named batch jobs over a folder of landed tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame; writing it is left to the caller
(see :mod:`ridematch.sources.sinks`). Jobs read only the tables they need, with explicit
schemas, and leave physical planning to Spark.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridematch.functions.parsing import clock_seconds
from ridematch.operators import backtest, components, dimensions, driver_state, forecast, maps, matching, medians, messages, routing, sharing, spatial, trips
from ridematch.session import checkpoint_dir, reliable_checkpoint, stored_table
from ridematch.sources import osm
from ridematch.sources.sinks import write_table, write_topic
from ridematch.sources.tables import read_table

# Moment the as-of state is rebuilt for by default (UTC).
DEFAULT_AS_OF = dt.datetime(2026, 5, 4, 18, 0, 0, tzinfo=dt.timezone.utc)

TOPIC_PARTITIONS = 12
# First hour of the month that pickups are forecast for by default (UTC).
FORECAST_START = dt.datetime(2016, 12, 1, tzinfo=dt.timezone.utc)


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# --- topics -------------------------------------------------------------------------------


def driver_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed driver events decoded from the driver topic."""
    return messages.decode_driver_events(_read(spark, data_dir, "driver_messages"))


def ride_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed ride request per trip id, decoded from the request topic."""
    return messages.decode_requests(_read(spark, data_dir, "rider_messages"))


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed messages of both topics with their reason."""
    return messages.message_rejects(_read(spark, data_dir, "driver_messages"), _read(spark, data_dir, "rider_messages"))


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded driver events written back as keyed 8-field messages."""
    return messages.encode_driver_events(driver_events(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that reached their partition after later-stamped ones, with the lag."""
    return messages.late_arrivals(_read(spark, data_dir, "driver_messages"), _read(spark, data_dir, "rider_messages"))


# --- driver state -------------------------------------------------------------------------


def open_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each driver trip's opening New event: origin, destination, first position and time."""
    return driver_state.open_trips(driver_events(spark, data_dir))


def track_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each opened trip's latest position, from the last move after its opening."""
    return driver_state.track_positions(driver_events(spark, data_dir))


def close_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose latest status after opening is Closed or Done, with when it happened."""
    return driver_state.close_trips(driver_events(spark, data_dir))


def rebuild_driver_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current driver state folded from the whole driver topic."""
    return driver_state.rebuild_driver_state(driver_events(spark, data_dir))


def driver_state_as_of(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The driver state table as it stood at ``as_of``, from the events up to then."""
    return driver_state.driver_state_as_of(driver_events(spark, data_dir), as_of)


def driver_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each opened trip's reported positions in event order, for playback on a map."""
    return driver_state.driver_trajectories(driver_events(spark, data_dir))


def driver_state_wkt(spark: SparkSession, data_dir: str) -> DataFrame:
    """The driver state with positions as SRID 4326 point text for a spatial database."""
    return driver_state.driver_state_wkt(rebuild_driver_state(spark, data_dir))


# --- matching -----------------------------------------------------------------------------


def match_run(spark: SparkSession, data_dir: str, k: int | None = 3, metric: str = "planar",
              active_only: bool = False) -> matching.MatchRun:
    """A matching run of every decoded request against the current driver state."""
    state = rebuild_driver_state(spark, data_dir)
    if active_only:
        state = driver_state.active_drivers(state)
    return matching.MatchRun(ride_requests(spark, data_dir), state, _read(spark, data_dir, "ways"), k=k, metric=metric)


def match_rides_at_request_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches where each request sees the driver state as of its own timestamp."""
    events = driver_events(spark, data_dir).persist()
    run = matching.MatchRun(
        ride_requests(spark, data_dir), driver_state.rebuild_driver_state(events), _read(spark, data_dir, "ways"),
        versions=driver_state.state_versions(events),
    )
    return run.matches


def shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request, the three drivers with the lowest straight-line closeness score."""
    return match_run(spark, data_dir).shortlist


def shortlist_haversine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shortlist scored in great-circle metres instead of planar degrees."""
    return match_run(spark, data_dir, metric="haversine").shortlist.withColumnRenamed("score", "score_m")


def snap_to_road(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip endpoint used in matching with its nearest road edge and that edge's source."""
    return matching.snap_to_road(ride_requests(spark, data_dir), rebuild_driver_state(spark, data_dir), _read(spark, data_dir, "ways"))


def directed_arcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The road edges as directed arcs with costs, closed directions dropped."""
    return routing.directed_arcs(_read(spark, data_dir, "ways"))


def road_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strongly connected components of the road graph: islands and one-way traps."""
    ways = _read(spark, data_dir, "ways")
    vertices = ways.select(F.col("source").alias("vertex")).unionByName(ways.select(F.col("target").alias("vertex")))
    return components.strongly_connected_components(routing.directed_arcs(ways), vertices)


def road_components_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, extent and links of every strongly connected component of the road graph."""
    ways = _read(spark, data_dir, "ways")
    found = reliable_checkpoint(road_components(spark, data_dir))
    return components.summarise_components(found, routing.directed_arcs(ways), ways)


def leg_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four road costs each shortlisted driver-rider pair needs."""
    return match_run(spark, data_dir).leg_costs


def detours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extra driving seconds each shortlisted driver needs to carry the rider."""
    return match_run(spark, data_dir).detours


def match_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship: each request matched to its shortlisted driver with the least road detour."""
    return match_run(spark, data_dir).matches


def match_rides_active_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches offering only drivers whose trips are still running."""
    return match_run(spark, data_dir, active_only=True).matches


def _assigned(run: matching.MatchRun, seats: int) -> DataFrame:
    """Write the assignments table into a new folder and read it back."""
    spark = run.requests.sparkSession
    path = f"{checkpoint_dir(spark)}/assignments-{uuid.uuid4()}"
    write_table(sharing.assign_seats(run.detours, run.requests, seats), path)
    return spark.read.parquet(path).select("trip_id", "driver_trip_id", "rank", "seat", "detour_s")


def assign_shared_rides(spark: SparkSession, data_dir: str, seats: int = sharing.SEATS) -> DataFrame:
    """Requests seated in order of time, each with the least detour among drivers that have a seat left."""
    return _assigned(match_run(spark, data_dir), seats)


def plan_shared_routes(spark: SparkSession, data_dir: str, seats: int = sharing.SEATS) -> DataFrame:
    """Each driver's cheapest order of pickups and drop-offs for all the riders assigned to it."""
    run = match_run(spark, data_dir)
    return sharing.plan_routes(_assigned(run, seats), run.leg_costs, routing.directed_arcs(run.ways))


def unmatched_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests without a match and why: no driver to offer, or no road route."""
    return match_run(spark, data_dir).unmatched


def driver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Riders and total detour per driver trip that won matches."""
    return matching.driver_load(match_rides(spark, data_dir))


def hourly_match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, matches, unmatched by reason and detour totals per UTC hour."""
    run = match_run(spark, data_dir)
    return matching.hourly_match_summary(run.requests, run.matches, run.unmatched)


def match_feed(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The newest matches by trip id with both trips' coordinates, for the map feed."""
    return matching.match_feed(match_rides(spark, data_dir), n)


def lookup_by_id_and_date(spark: SparkSession, data_dir: str, trip_id: str | None = None,
                          date: str | None = None) -> DataFrame:
    """Match records of one trip id on one UTC date; each defaults to the newest match that fits the other."""
    return matching.lookup_by_id_and_date(match_rides(spark, data_dir), trip_id, date)


def route_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each match's three legs with cost, length and one least-cost path of edge ids."""
    run = match_run(spark, data_dir)
    ways = run.ways
    winners = run.matches.select("trip_id", "driver_trip_id")
    nodes = run.leg_costs.join(winners, ["trip_id", "driver_trip_id"]).select("trip_id", "ds", "de", "rs", "re")
    legs = F.array(
        F.struct(F.lit(1).alias("leg"), F.col("ds").alias("src"), F.col("rs").alias("dst")),
        F.struct(F.lit(2).alias("leg"), F.col("rs").alias("src"), F.col("re").alias("dst")),
        F.struct(F.lit(3).alias("leg"), F.col("re").alias("src"), F.col("de").alias("dst")),
    )
    rows = nodes.select("trip_id", F.inline(legs))
    paths = routing.shortest_costs(rows.select("src", "dst"), routing.directed_arcs(ways), with_paths=True)
    with_path = rows.join(paths, ["src", "dst"], "left")
    steps = with_path.select("trip_id", "leg", F.posexplode_outer("path").alias("i", "gid"))
    lengths = steps.join(ways.select("gid", "length_m"), "gid", "left").groupBy("trip_id", "leg").agg(
        F.coalesce(F.sum("length_m"), F.lit(0.0)).alias("length_m")
    )
    return with_path.join(lengths, ["trip_id", "leg"], "left").select(
        "trip_id", F.col("leg").cast("int").alias("leg"), F.col("src").alias("from_node"), F.col("dst").alias("to_node"),
        "cost", "length_m", "path",
    ).withColumnRenamed("cost", "cost_s")


# --- trip files ---------------------------------------------------------------------------


def _trip_inputs(spark: SparkSession, data_dir: str, contains: str | None = None):
    lines = _read(spark, data_dir, "trip_lines")
    if contains is not None:
        lines = trips.select_files(lines, contains)
    return lines, _read(spark, data_dir, "cab_types"), _read(spark, data_dir, "taxi_zones")


def clean_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean trip per usable trip-file line, with coordinates, fleet and zones."""
    lines, cab_types, zones = _trip_inputs(spark, data_dir)
    return trips.clean_trip_files(lines, cab_types, zones)


def trips_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed trips of both fleets to one table, by fleet, and read it back."""
    path = f"{checkpoint_dir(spark)}/trips-{uuid.uuid4()}"
    write_table(trips.trips_table(*_trip_inputs(spark, data_dir), rename_areas(spark, data_dir)), path, partition_by=["fleet"])
    return spark.read.parquet(path).select(*trips.TRIPS_COLUMNS)


def forecast_pickups(spark: SparkSession, data_dir: str, start: dt.datetime = FORECAST_START) -> DataFrame:
    """Expected and real pickups of every taxi zone for each hour of the month from ``start``."""
    clean = trips.clean_trips_with_times(*_trip_inputs(spark, data_dir))
    pickups = clean.select(F.col("pickup_zone_id").alias("zone_id"), clock_seconds(F.col("pickup_text")).alias("at"))
    return forecast.forecast_pickups(pickups, _read(spark, data_dir, "taxi_zones"), start)


def trip_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip-file data line that cleaning rejects, with the reason."""
    lines, _, zones = _trip_inputs(spark, data_dir)
    return trips.trip_rejects(lines, zones)


def trip_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trip file: lines, headers, blanks, kept trips and rejects by reason."""
    lines, _, zones = _trip_inputs(spark, data_dir)
    return trips.trip_quality_report(lines, zones)


def _trips_with_ids(spark: SparkSession, data_dir: str, role: str = "drive", contains: str | None = None) -> DataFrame:
    lines, cab_types, zones = _trip_inputs(spark, data_dir, contains)
    clean = trips.clean_trips_with_times(lines, cab_types, zones)
    return trips.assign_trip_ids(clean, role)


def assign_trip_ids(spark: SparkSession, data_dir: str, role: str = "drive", contains: str | None = None) -> DataFrame:
    """Reproducible role:clock:number ids for the clean trips."""
    return _trips_with_ids(spark, data_dir, role, contains).select("file_path", "line_no", "pickup_ts", "trip_id")


def densify_trips(spark: SparkSession, data_dir: str, parts: int = 100) -> DataFrame:
    """101 evenly spaced positions per clean trip, both ends included."""
    return trips.densify_trips(clean_trip_files(spark, data_dir), parts)


def trips_to_events(spark: SparkSession, data_dir: str, role: str = "drive") -> DataFrame:
    """The event log a vehicle would send for each clean trip."""
    return trips.trips_to_events(_trips_with_ids(spark, data_dir, role), role)


def _published(rows: DataFrame, topic: str, **how) -> DataFrame:
    """Write messages to a new topic folder and return them; making them again costs less than keeping them."""
    write_topic(rows, topic, f"{checkpoint_dir(rows.sparkSession)}/topics/{topic}-{uuid.uuid4()}", **how)
    return rows


def publish_driver_events(spark: SparkSession, data_dir: str, contains: str = "/yellow/") -> DataFrame:
    """Keyed 8-field driver messages of every driver trip; ``seq`` is the send order per trip."""
    # Dealing out the trips instead of their many events leaves each trip's events together and in order.
    ids = _trips_with_ids(spark, data_dir, "drive", contains).repartition(TOPIC_PARTITIONS, "trip_id")
    events = trips.trips_to_events(ids, "drive").select(F.col("trip_id").alias("key"), "seq", messages.driver_message_value().alias("value"))
    return _published(events, "driver-locations", partitions=TOPIC_PARTITIONS, in_order=True)


def publish_ride_requests(spark: SparkSession, data_dir: str, contains: str = "/green/") -> DataFrame:
    """One keyed 6-field request message per rider trip."""
    ids = _trips_with_ids(spark, data_dir, "ride", contains)
    return _published(messages.encode_requests(ids), "ride-requests")


def backtest_shared_rides(spark: SparkSession, data_dir: str, riders: str = "/green/", drivers: str = "/yellow/") -> DataFrame:
    """Driving time each archived rider trip had saved by sharing a taxi then under way."""
    def timed(contains: str) -> DataFrame:
        return backtest.timed_trips(trips.clean_trips_with_times(*_trip_inputs(spark, data_dir, contains))).persist()

    return backtest.shared_savings(timed(riders), timed(drivers), _read(spark, data_dir, "ways"))


def rename_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone table with name overrides applied."""
    return dimensions.rename_areas(_read(spark, data_dir, "taxi_zones"), _read(spark, data_dir, "zone_renames"))


# --- maps ---------------------------------------------------------------------------------


def merge_extract_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map nodes of all extracts, each id once (highest version)."""
    return maps.merge_extract_nodes(_read(spark, data_dir, "osm_nodes"))


def merge_extract_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map ways of all extracts, each id once (highest version)."""
    return maps.merge_extract_ways(_read(spark, data_dir, "osm_ways"))


def clip_map_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged map nodes inside the service box."""
    return maps.clip_nodes(merge_extract_nodes(spark, data_dir))


def clip_map_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged map ways touching the service box, node lists whole."""
    return maps.clip_ways(merge_extract_ways(spark, data_dir), clip_map_nodes(spark, data_dir))


def split_map_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clipped nodes and ways assigned to four quadrant tiles, each written to its own folder."""
    nodes, ways = clip_map_nodes(spark, data_dir), clip_map_ways(spark, data_dir)
    tiles = stored_table(maps.split_map_tiles(nodes, ways))
    maps.write_tiles(tiles, nodes, ways, f"{checkpoint_dir(spark)}/tiles-{uuid.uuid4()}")
    return tiles


def export_map_xml(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The clipped map's elements as OpenStreetMap XML, also written as files for each tile under ``path``."""
    tiles = maps.split_map_tiles(clip_map_nodes(spark, data_dir), clip_map_ways(spark, data_dir))
    elements = stored_table(osm.tile_elements(tiles, merge_extract_nodes(spark, data_dir), merge_extract_ways(spark, data_dir)))
    osm.write_osm_xml(elements, path or f"{checkpoint_dir(spark)}/map-xml-{uuid.uuid4()}")
    return elements


def dangling_way_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Way references to node ids that no extract contains."""
    return maps.dangling_way_refs(merge_extract_ways(spark, data_dir), _read(spark, data_dir, "osm_nodes"))


def prepare_road_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roads cut at junctions into costed directed edges (without shapes)."""
    edges = maps.road_edges(clip_map_ways(spark, data_dir), clip_map_nodes(spark, data_dir), _read(spark, data_dir, "road_speeds"))
    return edges.drop("geom", "nodes")


def update_road_map(old: DataFrame, new: DataFrame, path: str | None = None) -> DataFrame:
    """Write the old road map with all changes of a new one applied, and return the changes.

    Both maps come from :func:`ridematch.operators.maps.road_map`, one for each delivery of the extracts.
    """
    old = stored_table(old)
    changes = stored_table(maps.road_changes(old, new))
    write_table(maps.with_changes(old, changes), path or f"{checkpoint_dir(old.sparkSession)}/road-map-{uuid.uuid4()}")
    return changes.select("way_id", "seq", "change", "source", "target", "highway", "length_m", "cost_s", "reverse_cost_s")


def road_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """The routable edge table built from the map extracts: unique edge id, costs and shape."""
    edges = maps.road_edges(clip_map_ways(spark, data_dir), clip_map_nodes(spark, data_dir), _read(spark, data_dir, "road_speeds"))
    return maps.road_table(edges)


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Road travel time between every ordered pair of zone centres."""
    zones = _read(spark, data_dir, "taxi_zones").filter(F.col("center_lon").isNotNull() & F.col("center_lat").isNotNull())
    ways = _read(spark, data_dir, "ways")
    pts = zones.select(F.col("center_lon").alias("lon"), F.col("center_lat").alias("lat"))
    snapped = spatial.snap_points(pts, ways)
    zone_nodes = zones.join(snapped, (zones.center_lon == snapped.lon) & (zones.center_lat == snapped.lat)).select(
        "zone_id", "node"
    )
    nodes = zone_nodes.select("node").distinct()
    costs = routing.one_to_many(nodes.withColumnRenamed("node", "src"), nodes.withColumnRenamed("node", "dst"),
                                routing.directed_arcs(ways))
    frm = zone_nodes.select(F.col("zone_id").alias("from_zone"), F.col("node").alias("src"))
    to = zone_nodes.select(F.col("zone_id").alias("to_zone"), F.col("node").alias("dst"))
    return costs.join(frm, "src").join(to, "dst").select("from_zone", "to_zone", F.col("cost").alias("cost_s"))


# DuckDB statement of the zone cost matrix, for testing against an independent engine.
ZONE_TRAVEL_TIMES_SQL = f"""
WITH RECURSIVE
zones AS (
  SELECT zone_id, center_lon AS lon, center_lat AS lat FROM taxi_zones
  WHERE center_lon IS NOT NULL AND center_lat IS NOT NULL
),
pts AS (SELECT DISTINCT lon, lat FROM zones),
snapped AS ({spatial.snap_sql("SELECT * FROM pts")}),
zn AS (SELECT z.zone_id, s.node FROM zones z JOIN snapped s ON s.lon = z.lon AND s.lat = z.lat),
arcs AS ({routing.DIRECTED_ARCS_SQL}),
{routing.least_costs_sql("SELECT DISTINCT node AS src FROM zn")}
SELECT a.zone_id AS from_zone, b.zone_id AS to_zone,
  CASE WHEN a.node = b.node THEN 0.0 ELSE dist.d END AS cost_s
FROM zn a CROSS JOIN zn b LEFT JOIN dist ON dist.src = a.node AND dist.node = b.node
"""


def _with_road_costs(clean: DataFrame, ways: DataFrame) -> DataFrame:
    """Trips with the road vertices of their ends and the least travel time between them."""
    pts = clean.select(F.col("start_lon").alias("lon"), F.col("start_lat").alias("lat")).unionByName(
        clean.select(F.col("end_lon").alias("lon"), F.col("end_lat").alias("lat"))
    )
    snapped = spatial.snap_points(pts, ways).select("lon", "lat", "node")
    s = snapped.select(F.col("lon").alias("start_lon"), F.col("lat").alias("start_lat"), F.col("node").alias("from_node"))
    e = snapped.select(F.col("lon").alias("end_lon"), F.col("lat").alias("end_lat"), F.col("node").alias("to_node"))
    with_nodes = clean.join(s, ["start_lon", "start_lat"], "left").join(e, ["end_lon", "end_lat"], "left")
    pairs = with_nodes.filter(F.col("from_node") != F.col("to_node")).select(
        F.col("from_node").alias("src"), F.col("to_node").alias("dst")
    )
    costs = routing.shortest_costs(pairs, routing.directed_arcs(ways))
    out = with_nodes.join(costs.withColumnRenamed("src", "from_node").withColumnRenamed("dst", "to_node"), ["from_node", "to_node"], "left")
    return out.withColumn("cost_s", F.when(F.col("from_node") == F.col("to_node"), F.lit(0.0)).otherwise(F.col("cost")))


def trip_road_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean historical trip snapped to the road graph with its least road travel time."""
    clean = clean_trip_files(spark, data_dir).select("file_path", "line_no", "start_lon", "start_lat", "end_lon", "end_lat")
    return _with_road_costs(stored_table(clean), _read(spark, data_dir, "ways")).select("file_path", "line_no", "from_node", "to_node", "cost_s")


def calibrate_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median of real duration over road travel time for each weekday (1 is Monday) and hour of pickup."""
    clean = trips.clean_trips_with_times(*_trip_inputs(spark, data_dir)).filter(~F.col("from_zone"))
    since, until = (clock_seconds(F.col(f"{end}_text")) for end in ("pickup", "dropoff"))
    timed = clean.select("start_lon", "start_lat", "end_lon", "end_lat", since.alias("since"), (until - since).alias("seconds")).filter("seconds > 0")
    costed = _with_road_costs(reliable_checkpoint(timed), _read(spark, data_dir, "ways")).filter("cost_s > 0")
    hours = F.floor(F.col("since") / 3600)
    # 1970 began on a Thursday.
    ratios = costed.select((F.pmod(F.floor(hours / 24) + 3, F.lit(7)) + 1).cast("int").alias("weekday"), F.pmod(hours, F.lit(24)).cast("int").alias("hour"), (F.col("seconds") / F.col("cost_s")).alias("ratio"))
    return medians.exact_medians(reliable_checkpoint(ratios), ["weekday", "hour"], "ratio").toDF("weekday", "hour", "trips", "factor")
