"""Rider-driver matching by least road detour, and the reports built on the matches.

For a driver trip from origin Ds to destination De and a ride from pickup Rs to drop-off Re,
all snapped to road vertices, the detour is

    detour_s = c(Ds, Rs) + c(Rs, Re) + c(Re, De) - c(Ds, De)

with c the least road cost in seconds. Each request is routed only against its shortlist (the
k drivers closest by straight-line score); the winner is the least detour, ties to the better
shortlist rank. A leg without a road path removes the candidate. A match never reserves a
driver, so requests are independent and one batch of them shares every join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridematch.operators.routing import directed_arcs, shortest_costs
from ridematch.operators.spatial import nearest_drivers, snap_points

MATCH_COLUMNS = [
    "trip_id", "driver_trip_id", "status", "detour_s",
    "driver_start_lon", "driver_start_lat", "driver_end_lon", "driver_end_lat",
    "rider_start_lon", "rider_start_lat", "rider_end_lon", "rider_end_lat", "ts",
]
LEGS = [("ds", "de"), ("ds", "rs"), ("rs", "re"), ("re", "de")]


def driver_candidates(state: DataFrame) -> DataFrame:
    """Driver state rows in the shape the shortlist expects."""
    return state.select(
        F.col("trip_id").alias("driver_trip_id"), "cur_lon", "cur_lat", "end_lon", "end_lat",
        F.col("start_lon").alias("origin_lon"), F.col("start_lat").alias("origin_lat"),
    )


def shortlist(requests: DataFrame, state: DataFrame, k: int | None = 3, metric: str = "planar") -> DataFrame:
    """Per request, the k drivers with the lowest straight-line score (see spatial.nearest_drivers)."""
    return nearest_drivers(requests, driver_candidates(state), k=k, metric=metric)


def shortlist_as_of(requests: DataFrame, versions: DataFrame, k: int = 3, metric: str = "planar") -> DataFrame:
    """Per request, the k best drivers as they stood at the request's time (state versions)."""
    drivers = versions.select(
        F.col("trip_id").alias("driver_trip_id"), "cur_lon", "cur_lat", "end_lon", "end_lat", "valid_from", "valid_to"
    )
    return nearest_drivers(requests, drivers, k=k, metric=metric, as_of=True)


def endpoints(requests: DataFrame, state: DataFrame) -> DataFrame:
    """Distinct trip endpoints used in matching: start and end of every driver trip and request."""
    pts = [
        state.select(F.col("start_lon").alias("lon"), F.col("start_lat").alias("lat")),
        state.select(F.col("end_lon").alias("lon"), F.col("end_lat").alias("lat")),
        requests.select(F.col("start_lon").alias("lon"), F.col("start_lat").alias("lat")),
        requests.select(F.col("end_lon").alias("lon"), F.col("end_lat").alias("lat")),
    ]
    out = pts[0]
    for p in pts[1:]:
        out = out.unionByName(p)
    return out.dropna().distinct()


def snap_to_road(requests: DataFrame, state: DataFrame, ways: DataFrame) -> DataFrame:
    """Nearest edge and its source vertex for every endpoint used in matching."""
    return snap_points(endpoints(requests, state), ways)


def _candidate_ends(short: DataFrame, requests: DataFrame, state: DataFrame) -> DataFrame:
    """Shortlist rows with the four endpoints: driver origin/destination, rider pickup/drop-off."""
    drv = state.select(
        F.col("trip_id").alias("driver_trip_id"),
        F.col("start_lon").alias("ds_lon"), F.col("start_lat").alias("ds_lat"),
        F.col("end_lon").alias("de_lon"), F.col("end_lat").alias("de_lat"),
    )
    req = requests.select(
        "trip_id",
        F.col("start_lon").alias("rs_lon"), F.col("start_lat").alias("rs_lat"),
        F.col("end_lon").alias("re_lon"), F.col("end_lat").alias("re_lat"),
    )
    return short.select("trip_id", "rank", "driver_trip_id").join(req, "trip_id").join(drv, "driver_trip_id")


def leg_costs(
    short: DataFrame,
    requests: DataFrame,
    state: DataFrame,
    ways: DataFrame,
    snapped: DataFrame | None = None,
    routing: str = "auto",
    graph=None,
) -> DataFrame:
    """The four road costs each shortlisted pair needs, with the snapped vertices.

    The four endpoints of every candidate are looked up in one join against the snapped
    points and the four legs in one join against the routed costs; both come back to one row
    per candidate with a conditional aggregation. Only distinct vertex pairs are routed, and
    equal endpoints cost 0 without a search.
    """
    cands = _candidate_ends(short, requests, state).persist()
    if snapped is None:
        pts = None
        for role in ("ds", "de", "rs", "re"):
            p = cands.select(F.col(f"{role}_lon").alias("lon"), F.col(f"{role}_lat").alias("lat"))
            pts = p if pts is None else pts.unionByName(p)
        snapped = snap_points(pts.distinct(), ways)
    roles = F.array(*[
        F.struct(F.lit(r).alias("role"), F.col(f"{r}_lon").alias("lon"), F.col(f"{r}_lat").alias("lat"))
        for r in ("ds", "de", "rs", "re")
    ])
    ends = cands.select("trip_id", "rank", "driver_trip_id", F.inline(roles))
    ends = ends.join(snapped.select("lon", "lat", "node"), ["lon", "lat"], "left")
    nodes = ends.groupBy("trip_id", "rank", "driver_trip_id").agg(
        *[F.max(F.when(F.col("role") == r, F.col("node"))).alias(r) for r in ("ds", "de", "rs", "re")]
    ).persist()

    legs = F.array(*[
        F.struct(F.lit(f"c_{a}_{b}").alias("leg"), F.col(a).alias("src"), F.col(b).alias("dst")) for a, b in LEGS
    ])
    leg_rows = nodes.select("trip_id", "rank", F.inline(legs))
    to_route = leg_rows.filter(F.col("src") != F.col("dst")).select("src", "dst")
    costs = shortest_costs(to_route, directed_arcs(ways), strategy=routing, graph=graph)
    costed = leg_rows.join(costs, ["src", "dst"], "left").select(
        "trip_id", "rank", "leg",
        F.when(F.col("src") == F.col("dst"), F.lit(0.0)).otherwise(F.col("cost")).alias("cost"),
    )
    per_pair = costed.groupBy("trip_id", "rank").agg(
        *[F.max(F.when(F.col("leg") == f"c_{a}_{b}", F.col("cost"))).alias(f"c_{a}_{b}") for a, b in LEGS]
    )
    return nodes.join(per_pair, ["trip_id", "rank"], "left").select(
        "trip_id", F.col("rank").cast("int").alias("rank"), "driver_trip_id", "ds", "de", "rs", "re",
        "c_ds_de", "c_ds_rs", "c_rs_re", "c_re_de",
    )


def detours(costs: DataFrame) -> DataFrame:
    """Extra driving seconds to carry the rider; NULL when a leg has no path."""
    d = F.col("c_ds_rs") + F.col("c_rs_re") + F.col("c_re_de") - F.col("c_ds_de")
    return costs.select("trip_id", "rank", "driver_trip_id", d.alias("detour_s"))


def choose_matches(detour_rows: DataFrame, requests: DataFrame, state: DataFrame) -> DataFrame:
    """One match per request with a routable candidate: least detour, ties to the lower rank."""
    ok = detour_rows.filter(F.col("detour_s").isNotNull())
    best = ok.groupBy("trip_id").agg(
        F.min_by(F.struct("driver_trip_id", "detour_s"), F.struct("detour_s", "rank")).alias("w")
    ).select("trip_id", F.col("w.driver_trip_id").alias("driver_trip_id"), F.col("w.detour_s").alias("detour_s"))
    drv = state.select(
        F.col("trip_id").alias("driver_trip_id"),
        F.col("start_lon").alias("driver_start_lon"), F.col("start_lat").alias("driver_start_lat"),
        F.col("end_lon").alias("driver_end_lon"), F.col("end_lat").alias("driver_end_lat"),
    )
    req = requests.select(
        "trip_id", "ts",
        F.col("start_lon").alias("rider_start_lon"), F.col("start_lat").alias("rider_start_lat"),
        F.col("end_lon").alias("rider_end_lon"), F.col("end_lat").alias("rider_end_lat"),
    )
    return (
        best.join(req, "trip_id").join(drv, "driver_trip_id").withColumn("status", F.lit("Matched")).select(*MATCH_COLUMNS)
    )


class MatchRun:
    """One matching run over a batch of requests and a driver state snapshot.

    Intermediate results (shortlist, leg costs, detours) are computed once and persisted, so
    matches, unmatched requests and summaries of the same run share them.
    """

    def __init__(self, requests: DataFrame, state: DataFrame, ways: DataFrame, k: int | None = 3,
                 metric: str = "planar", routing: str = "auto", versions: DataFrame | None = None):
        self.requests = requests.persist()
        self.state = state.persist()
        self.versions = versions
        self.ways = ways
        self.k = k
        self.metric = metric
        self.routing = routing
        self._short = None
        self._costs = None

    @property
    def shortlist(self) -> DataFrame:
        if self._short is None:
            if self.versions is None:
                short = shortlist(self.requests, self.state, self.k, self.metric)
            else:
                short = shortlist_as_of(self.requests, self.versions, self.k, self.metric)
            self._short = short.persist()
        return self._short

    @property
    def leg_costs(self) -> DataFrame:
        if self._costs is None:
            self._costs = leg_costs(self.shortlist, self.requests, self.state, self.ways, routing=self.routing).persist()
        return self._costs

    @property
    def detours(self) -> DataFrame:
        return detours(self.leg_costs)

    @property
    def matches(self) -> DataFrame:
        return choose_matches(self.detours, self.requests, self.state)

    @property
    def unmatched(self) -> DataFrame:
        return unmatched_requests(self.requests, self.shortlist, self.matches)


def unmatched_requests(requests: DataFrame, short: DataFrame, matches: DataFrame) -> DataFrame:
    """Requests without a match: 'no_drivers' without any shortlisted driver, else 'no_route'."""
    has_driver = short.select("trip_id").distinct().withColumn("has_driver", F.lit(True))
    rest = requests.select("trip_id", "ts").join(matches.select("trip_id"), "trip_id", "left_anti")
    return rest.join(has_driver, "trip_id", "left").select(
        "trip_id", "ts",
        F.when(F.col("has_driver"), F.lit("no_route")).otherwise(F.lit("no_drivers")).alias("reason"),
    )


def driver_load(matches: DataFrame) -> DataFrame:
    """Riders and total detour per winning driver trip (a match never reserves its driver)."""
    return matches.groupBy("driver_trip_id").agg(
        F.count("*").alias("riders"),
        F.sum("detour_s").alias("total_detour_s"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def hourly_match_summary(requests: DataFrame, matches: DataFrame, unmatched: DataFrame) -> DataFrame:
    """Requests, matches, unmatched by reason and detour totals per UTC hour of request time."""
    hour = F.expr("timestamp_micros(unix_micros(ts) - pmod(unix_micros(ts), 3600000000L))").alias("hour")
    per = requests.select("trip_id", hour).join(
        matches.select("trip_id", "detour_s"), "trip_id", "left"
    ).join(unmatched.select("trip_id", "reason"), "trip_id", "left")
    agg = per.groupBy("hour").agg(
        F.count("*").alias("requests"),
        F.count("detour_s").alias("matched"),
        F.count(F.when(F.col("reason") == "no_drivers", 1)).alias("no_drivers"),
        F.count(F.when(F.col("reason") == "no_route", 1)).alias("no_route"),
        F.coalesce(F.sum("detour_s"), F.lit(0.0)).alias("total_detour_s"),
    )
    return agg.withColumn(
        "mean_detour_s", F.when(F.col("matched") > 0, F.col("total_detour_s") / F.col("matched"))
    )


def match_feed(matches: DataFrame, n: int = 100) -> DataFrame:
    """The n newest matches by trip id (ids begin with the request clock) with their coordinates."""
    return matches.orderBy(F.col("trip_id").desc()).limit(n).select(
        "trip_id",
        F.col("driver_start_lon").alias("driver_start_long"), "driver_start_lat",
        F.col("driver_end_lon").alias("driver_end_long"), "driver_end_lat",
        F.col("rider_start_lon").alias("rider_start_long"), "rider_start_lat",
        F.col("rider_end_lon").alias("rider_end_long"), "rider_end_lat",
    )


def lookup_by_id_and_date(matches: DataFrame, trip_id: str | None = None, date: str | None = None) -> DataFrame:
    """Match records of one ride trip id whose request time falls on one UTC calendar date.

    A parameter that is not given is taken from the newest match that fits the other one.
    """
    day = F.expr("date_from_unix_date(cast(floor(unix_micros(ts) / 86400000000) as int))")
    if trip_id is not None:
        matches = matches.filter(F.col("trip_id") == F.lit(trip_id))
    if date is not None:
        matches = matches.filter(day == F.lit(date).cast("date"))
    if trip_id is not None and date is not None:
        return matches
    newest = matches.agg(F.max(F.struct("trip_id", day.alias("day"))).alias("n")).select(
        F.col("n.trip_id").alias("want_id"), F.col("n.day").alias("want_day"))
    return matches.join(F.broadcast(newest), (F.col("trip_id") == F.col("want_id")) & (day == F.col("want_day"))).drop("want_id", "want_day")


# --- DuckDB statements of the same results, for testing against an independent engine -----


def matching_inputs_sql(requests_sql: str, state_sql: str, k: int = 3) -> str:
    """Named inputs up to the detours: requests, state, shortlist, snapped legs, road costs."""
    from ridematch.operators.routing import DIRECTED_ARCS_SQL
    from ridematch.operators.spatial import shortlist_sql, snap_sql

    return f"""
requests AS ({requests_sql}),
state AS ({state_sql}),
short AS ({shortlist_sql("SELECT * FROM requests", "SELECT * FROM state", k)}),
cand AS (
  SELECT s.trip_id, s.rank, s.driver_trip_id,
    d.start_lon AS ds_lon, d.start_lat AS ds_lat, d.end_lon AS de_lon, d.end_lat AS de_lat,
    r.start_lon AS rs_lon, r.start_lat AS rs_lat, r.end_lon AS re_lon, r.end_lat AS re_lat
  FROM short s JOIN requests r USING (trip_id) JOIN state d ON d.trip_id = s.driver_trip_id
),
pts AS (
  SELECT DISTINCT lon, lat FROM (
    SELECT ds_lon AS lon, ds_lat AS lat FROM cand UNION ALL SELECT de_lon, de_lat FROM cand
    UNION ALL SELECT rs_lon, rs_lat FROM cand UNION ALL SELECT re_lon, re_lat FROM cand
  )
),
snapped AS ({snap_sql("SELECT * FROM pts")}),
nodes AS (
  SELECT c.trip_id, c.rank, c.driver_trip_id, s1.node AS ds, s2.node AS de, s3.node AS rs, s4.node AS re
  FROM cand c
  JOIN snapped s1 ON s1.lon = c.ds_lon AND s1.lat = c.ds_lat
  JOIN snapped s2 ON s2.lon = c.de_lon AND s2.lat = c.de_lat
  JOIN snapped s3 ON s3.lon = c.rs_lon AND s3.lat = c.rs_lat
  JOIN snapped s4 ON s4.lon = c.re_lon AND s4.lat = c.re_lat
),
legs AS (
  SELECT ds AS src, de AS dst FROM nodes UNION SELECT ds, rs FROM nodes
  UNION SELECT rs, re FROM nodes UNION SELECT re, de FROM nodes
),
arcs AS ({DIRECTED_ARCS_SQL}),
sources AS (SELECT DISTINCT src FROM legs),
dist(src, node, d) USING KEY (src, node) AS (
  SELECT src, src, 0.0::DOUBLE FROM sources
  UNION
  SELECT n.src, n.node, n.d FROM (
    SELECT w.src, a.dst AS node, min(w.d + a.cost) AS d
    FROM dist w JOIN arcs a ON a.src = w.node
    GROUP BY w.src, a.dst
  ) n LEFT JOIN recurring.dist r ON r.src = n.src AND r.node = n.node
  WHERE r.d IS NULL OR n.d < r.d
),
cost AS (
  SELECT l.src, l.dst, CASE WHEN l.src = l.dst THEN 0.0 ELSE dist.d END AS c
  FROM legs l LEFT JOIN dist ON dist.src = l.src AND dist.node = l.dst
),
leg_costs AS (
  SELECT n.trip_id, n.rank::INTEGER AS rank, n.driver_trip_id, n.ds, n.de, n.rs, n.re,
    f.c AS c_ds_de, a.c AS c_ds_rs, b.c AS c_rs_re, e.c AS c_re_de
  FROM nodes n
  JOIN cost f ON f.src = n.ds AND f.dst = n.de
  JOIN cost a ON a.src = n.ds AND a.dst = n.rs
  JOIN cost b ON b.src = n.rs AND b.dst = n.re
  JOIN cost e ON e.src = n.re AND e.dst = n.de
),
detours AS (
  SELECT trip_id, rank, driver_trip_id, c_ds_rs + c_rs_re + c_re_de - c_ds_de AS detour_s FROM leg_costs
),
matches AS (
  SELECT w.trip_id, w.driver_trip_id, 'Matched' AS status, w.detour_s,
    d.start_lon AS driver_start_lon, d.start_lat AS driver_start_lat,
    d.end_lon AS driver_end_lon, d.end_lat AS driver_end_lat,
    r.start_lon AS rider_start_lon, r.start_lat AS rider_start_lat,
    r.end_lon AS rider_end_lon, r.end_lat AS rider_end_lat, r.ts
  FROM (
    SELECT * FROM detours WHERE detour_s IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY detour_s, rank) = 1
  ) w JOIN requests r USING (trip_id) JOIN state d ON d.trip_id = w.driver_trip_id
),
unmatched AS (
  SELECT r.trip_id, r.ts,
    CASE WHEN r.trip_id IN (SELECT trip_id FROM short) THEN 'no_route' ELSE 'no_drivers' END AS reason
  FROM requests r WHERE r.trip_id NOT IN (SELECT trip_id FROM matches)
)
"""


def matching_sql(requests_sql: str, state_sql: str, select: str, k: int = 3) -> str:
    """``select`` over the named matching inputs (requests, state, short, leg_costs, detours,
    matches, unmatched)."""
    return f"WITH RECURSIVE {matching_inputs_sql(requests_sql, state_sql, k)} {select}"


LEG_COSTS_SELECT = "SELECT * FROM leg_costs"
DETOURS_SELECT = "SELECT * FROM detours"
MATCHES_SELECT = "SELECT * FROM matches"
UNMATCHED_SELECT = "SELECT * FROM unmatched"
DRIVER_LOAD_SELECT = """
SELECT driver_trip_id, count(*) AS riders, sum(detour_s) AS total_detour_s, min(ts) AS first_ts, max(ts) AS last_ts
FROM matches GROUP BY driver_trip_id
"""
HOURLY_SUMMARY_SELECT = """
SELECT date_trunc('hour', r.ts) AS hour, count(*) AS requests, count(m.detour_s) AS matched,
  count(*) FILTER (WHERE u.reason = 'no_drivers') AS no_drivers,
  count(*) FILTER (WHERE u.reason = 'no_route') AS no_route,
  coalesce(sum(m.detour_s), 0.0) AS total_detour_s,
  CASE WHEN count(m.detour_s) > 0 THEN coalesce(sum(m.detour_s), 0.0) / count(m.detour_s) END AS mean_detour_s
FROM requests r LEFT JOIN matches m USING (trip_id) LEFT JOIN unmatched u USING (trip_id)
GROUP BY 1
"""
MATCH_FEED_SELECT = """
SELECT trip_id, driver_start_lon AS driver_start_long, driver_start_lat, driver_end_lon AS driver_end_long,
  driver_end_lat, rider_start_lon AS rider_start_long, rider_start_lat, rider_end_lon AS rider_end_long,
  rider_end_lat
FROM matches ORDER BY trip_id DESC LIMIT 100
"""
LOOKUP_NEWEST_SELECT = """
SELECT m.* FROM matches m
WHERE m.trip_id = (SELECT max(trip_id) FROM matches)
  AND CAST(m.ts AS DATE) = (SELECT CAST(ts AS DATE) FROM matches WHERE trip_id = (SELECT max(trip_id) FROM matches))
"""
