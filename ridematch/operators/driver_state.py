"""Driver trip state folded from the driver event log.

Events of a trip are ordered by (ts, partition, offset). The first ``New`` opens a trip and
fixes its origin and destination; events before it and later ``New`` events are ignored. A
later event that is not ``New`` sets the status; one that is neither ``New`` nor ``Done`` also
moves the driver (so ``Closed`` moves, ``Done`` only changes the status).

The whole fold is one declarative aggregation keyed by trip id (``min_by``/``max_by`` with
NULL orderings skipped), so Spark combines each trip's events map-side before the single
shuffle: a trip with a huge share of events does not land whole in one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridematch.functions.geo import wkt_point

FINISHED = ("Closed", "Done")
STATE_COLUMNS = [
    "trip_id", "start_lon", "start_lat", "end_lon", "end_lat", "cur_lon", "cur_lat", "status", "updated_ts",
]


def _order_key() -> F.Column:
    return F.struct("ts", "partition", "offset")


def _is_move(status: F.Column) -> F.Column:
    return (status != "New") & (status != "Done")


def fold_trips(events: DataFrame) -> DataFrame:
    """Per opened trip: the opening event, the last later non-``New`` event and the last later move.

    Result columns: trip_id, open (struct), last_status (struct or NULL), last_move (struct or NULL).
    """
    key = _order_key()
    status = F.col("status")
    opening = F.struct(
        key.alias("k"), "ts", "start_lon", "start_lat", "end_lon", "end_lat", "cur_lon", "cur_lat", "status"
    )
    agg = events.groupBy("trip_id").agg(
        F.min_by(opening, F.when(status == "New", key)).alias("open"),
        F.max_by(F.struct(key.alias("k"), "ts", "status"), F.when(status != "New", key)).alias("last_status"),
        F.max_by(F.struct(key.alias("k"), "ts", "cur_lon", "cur_lat"), F.when(_is_move(status), key)).alias(
            "last_move"
        ),
    )
    opened = agg.filter(F.col("open").isNotNull())
    return opened.select(
        "trip_id",
        "open",
        _after_opening("last_status").alias("last_status"),
        _after_opening("last_move").alias("last_move"),
    )


def _after_opening(name: str) -> F.Column:
    """The event struct ``name`` if it comes after the opening, else NULL."""
    return F.when(F.col(f"{name}.k") > F.col("open.k"), F.col(name))


def open_trips(events: DataFrame) -> DataFrame:
    """Each trip's opening ``New``: origin, destination, first position and when it opened."""
    key = _order_key()
    opening = F.struct("ts", "start_lon", "start_lat", "end_lon", "end_lat", "cur_lon", "cur_lat")
    first = events.groupBy("trip_id").agg(F.min_by(opening, F.when(F.col("status") == "New", key)).alias("o"))
    return first.filter(F.col("o").isNotNull()).select(
        "trip_id", "o.start_lon", "o.start_lat", "o.end_lon", "o.end_lat", "o.cur_lon", "o.cur_lat",
        F.col("o.ts").alias("opened_ts"),
    )


def track_positions(events: DataFrame) -> DataFrame:
    """Latest position of each opened trip, from the last move after its opening."""
    f = fold_trips(events)
    moved = F.col("last_move").isNotNull()
    return f.select(
        "trip_id",
        F.when(moved, F.col("last_move.cur_lon")).otherwise(F.col("open.cur_lon")).alias("cur_lon"),
        F.when(moved, F.col("last_move.cur_lat")).otherwise(F.col("open.cur_lat")).alias("cur_lat"),
        F.when(moved, F.col("last_move.ts")).otherwise(F.col("open.ts")).alias("moved_ts"),
        moved.alias("moved"),
    )


def close_trips(events: DataFrame) -> DataFrame:
    """Trips whose last status after opening is ``Closed`` or ``Done``, with when that happened."""
    f = fold_trips(events)
    return f.filter(F.col("last_status.status").isin(*FINISHED)).select(
        "trip_id", F.col("last_status.status").alias("status"), F.col("last_status.ts").alias("closed_ts")
    )


def rebuild_driver_state(events: DataFrame) -> DataFrame:
    """Current-state table: one row per opened trip with origin, destination, position and status."""
    f = fold_trips(events)
    has_status = F.col("last_status").isNotNull()
    moved = F.col("last_move").isNotNull()
    return f.select(
        "trip_id",
        F.col("open.start_lon").alias("start_lon"),
        F.col("open.start_lat").alias("start_lat"),
        F.col("open.end_lon").alias("end_lon"),
        F.col("open.end_lat").alias("end_lat"),
        F.when(moved, F.col("last_move.cur_lon")).otherwise(F.col("open.cur_lon")).alias("cur_lon"),
        F.when(moved, F.col("last_move.cur_lat")).otherwise(F.col("open.cur_lat")).alias("cur_lat"),
        F.when(has_status, F.col("last_status.status")).otherwise(F.lit("New")).alias("status"),
        F.when(has_status, F.col("last_status.ts")).otherwise(F.col("open.ts")).alias("updated_ts"),
    )


def driver_state_as_of(events: DataFrame, as_of: _dt.datetime | str) -> DataFrame:
    """The state table as it stood at ``as_of``, from events stamped at or before it.

    A datetime without a time zone is taken as UTC.
    """
    if isinstance(as_of, _dt.datetime) and as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=_dt.timezone.utc)
    cutoff = F.lit(as_of).cast("timestamp")
    return rebuild_driver_state(events.filter(F.col("ts") <= cutoff))


def driver_trajectories(events: DataFrame) -> DataFrame:
    """Each opened trip's reported track in event order: the opening, then every later move.

    One aggregation per trip; the track of a trip is bounded by its reporting rate and length.
    """
    key = _order_key()
    status = F.col("status")
    opening = F.struct(key.alias("k"), "ts", F.col("cur_lon").alias("lon"), F.col("cur_lat").alias("lat"))
    agg = events.groupBy("trip_id").agg(
        F.min_by(opening, F.when(status == "New", key)).alias("open"),
        F.collect_list(F.when(_is_move(status), opening)).alias("moves"),
    ).filter(F.col("open").isNotNull())
    later = F.filter("moves", lambda m: m["k"] > F.col("open.k"))
    track = F.array_sort(F.concat(F.array(F.col("open")), later))
    points = F.transform(track, lambda p: F.struct(p["ts"].alias("ts"), p["lon"].alias("lon"), p["lat"].alias("lat")))
    return agg.select("trip_id", F.size(points).alias("n_points"), points.alias("points"))


def driver_state_wkt(state: DataFrame) -> DataFrame:
    """State rows with positions as ``SRID=4326;POINT(lon lat)`` text, as a spatial database loads them."""
    return state.select(
        "trip_id",
        wkt_point(F.col("cur_lon"), F.col("cur_lat")).alias("driver_location"),
        wkt_point(F.col("end_lon"), F.col("end_lat")).alias("driver_destination"),
        wkt_point(F.col("start_lon"), F.col("start_lat")).alias("origin"),
        "status",
    )


def state_versions(events: DataFrame) -> DataFrame:
    """Every version of every trip's state, with the interval it holds for.

    The state as of ``t`` folds the events stamped at or before ``t``, so it can only change at
    a trip's event timestamps. One row per trip and distinct event timestamp after the opening:
    the state columns, ``valid_from`` (that timestamp) and ``valid_to`` (the trip's next event
    timestamp, NULL for the last version). The fold runs as running aggregates over each trip's
    events (a window per trip; a trip's events are bounded by its reporting rate and length).
    """
    key = _order_key()
    status = F.col("status")
    upto = Window.partitionBy("trip_id").orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    opening = F.struct(
        key.alias("k"), "ts", "start_lon", "start_lat", "end_lon", "end_lat", "cur_lon", "cur_lat", "status"
    )
    running = events.select(
        "trip_id", "ts",
        F.min_by(opening, F.when(status == "New", key)).over(upto).alias("open"),
        F.max_by(F.struct(key.alias("k"), "ts", "status"), F.when(status != "New", key)).over(upto).alias("last_status"),
        F.max_by(F.struct(key.alias("k"), "ts", "cur_lon", "cur_lat"), F.when(_is_move(status), key)).over(upto).alias(
            "last_move"
        ),
    )
    per_ts = running.groupBy("trip_id", "ts").agg(
        F.first("open").alias("open"), F.first("last_status").alias("last_status"), F.first("last_move").alias("last_move")
    )
    nxt = Window.partitionBy("trip_id").orderBy("ts")
    per_ts = per_ts.withColumn("valid_to", F.lead("ts").over(nxt))
    f = per_ts.filter(F.col("open").isNotNull()).select(
        "trip_id", F.col("ts").alias("valid_from"), "valid_to", "open",
        _after_opening("last_status").alias("last_status"), _after_opening("last_move").alias("last_move"),
    )
    has_status = F.col("last_status").isNotNull()
    moved = F.col("last_move").isNotNull()
    return f.select(
        "trip_id",
        F.col("open.start_lon").alias("start_lon"), F.col("open.start_lat").alias("start_lat"),
        F.col("open.end_lon").alias("end_lon"), F.col("open.end_lat").alias("end_lat"),
        F.when(moved, F.col("last_move.cur_lon")).otherwise(F.col("open.cur_lon")).alias("cur_lon"),
        F.when(moved, F.col("last_move.cur_lat")).otherwise(F.col("open.cur_lat")).alias("cur_lat"),
        F.when(has_status, F.col("last_status.status")).otherwise(F.lit("New")).alias("status"),
        F.when(has_status, F.col("last_status.ts")).otherwise(F.col("open.ts")).alias("updated_ts"),
        "valid_from", "valid_to",
    )


def active_drivers(state: DataFrame) -> DataFrame:
    """Drivers whose trips are still running (status not exactly ``Closed`` or ``Done``)."""
    return state.filter(~F.col("status").isin(*FINISHED))


# --- DuckDB statement of the same fold, for testing against an independent engine ----------


def _after(a: str, b: str) -> str:
    """SQL: event ``a`` comes after event ``b`` in (ts, partition, offset) order."""
    return (
        f'({a}.ts > {b}.ts OR ({a}.ts = {b}.ts AND ({a}."partition" > {b}."partition"'
        f' OR ({a}."partition" = {b}."partition" AND {a}."offset" > {b}."offset"))))'
    )


def driver_state_sql(events_sql: str) -> str:
    """The state table folded from the events that ``events_sql`` returns."""
    return f"""
WITH ev AS ({events_sql}),
opens AS (
  SELECT * FROM ev WHERE status = 'New'
  QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY ts, "partition", "offset") = 1
),
later AS (
  SELECT e.* FROM ev e JOIN opens o USING (trip_id) WHERE {_after("e", "o")}
),
last_status AS (
  SELECT trip_id, status, ts FROM later WHERE status <> 'New'
  QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY ts DESC, "partition" DESC, "offset" DESC) = 1
),
last_move AS (
  SELECT trip_id, cur_lon, cur_lat, ts FROM later WHERE status <> 'New' AND status <> 'Done'
  QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY ts DESC, "partition" DESC, "offset" DESC) = 1
)
SELECT o.trip_id, o.start_lon, o.start_lat, o.end_lon, o.end_lat,
  CASE WHEN m.trip_id IS NULL THEN o.cur_lon ELSE m.cur_lon END AS cur_lon,
  CASE WHEN m.trip_id IS NULL THEN o.cur_lat ELSE m.cur_lat END AS cur_lat,
  CASE WHEN s.trip_id IS NULL THEN 'New' ELSE s.status END AS status,
  CASE WHEN s.trip_id IS NULL THEN o.ts ELSE s.ts END AS updated_ts
FROM opens o LEFT JOIN last_status s USING (trip_id) LEFT JOIN last_move m USING (trip_id)
"""


def open_trips_sql(events_sql: str) -> str:
    return f"""
SELECT trip_id, start_lon, start_lat, end_lon, end_lat, cur_lon, cur_lat, ts AS opened_ts
FROM ({events_sql}) WHERE status = 'New'
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY ts, "partition", "offset") = 1
"""


def close_trips_sql(events_sql: str) -> str:
    state = driver_state_sql(events_sql)
    return f"""
SELECT trip_id, status, updated_ts AS closed_ts FROM ({state}) WHERE status IN ('Closed', 'Done')
"""


def track_positions_sql(events_sql: str) -> str:
    return f"""
WITH ev AS ({events_sql}),
opens AS (
  SELECT * FROM ev WHERE status = 'New'
  QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY ts, "partition", "offset") = 1
),
moves AS (
  SELECT e.trip_id, e.cur_lon, e.cur_lat, e.ts FROM ev e JOIN opens o USING (trip_id)
  WHERE {_after("e", "o")} AND e.status <> 'New' AND e.status <> 'Done'
  QUALIFY row_number() OVER (PARTITION BY e.trip_id ORDER BY e.ts DESC, e."partition" DESC, e."offset" DESC) = 1
)
SELECT o.trip_id,
  CASE WHEN m.trip_id IS NULL THEN o.cur_lon ELSE m.cur_lon END AS cur_lon,
  CASE WHEN m.trip_id IS NULL THEN o.cur_lat ELSE m.cur_lat END AS cur_lat,
  CASE WHEN m.trip_id IS NULL THEN o.ts ELSE m.ts END AS moved_ts,
  m.trip_id IS NOT NULL AS moved
FROM opens o LEFT JOIN moves m USING (trip_id)
"""


def trajectories_sql(events_sql: str) -> str:
    return f"""
WITH ev AS ({events_sql}),
opens AS (
  SELECT * FROM ev WHERE status = 'New'
  QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY ts, "partition", "offset") = 1
),
pts AS (
  SELECT o.trip_id, o.ts, o."partition", o."offset", o.cur_lon, o.cur_lat FROM opens o
  UNION ALL
  SELECT e.trip_id, e.ts, e."partition", e."offset", e.cur_lon, e.cur_lat FROM ev e JOIN opens o USING (trip_id)
  WHERE {_after("e", "o")} AND e.status <> 'New' AND e.status <> 'Done'
)
SELECT trip_id, count(*)::INTEGER AS n_points,
  list({{'ts': ts, 'lon': cur_lon, 'lat': cur_lat}} ORDER BY ts, "partition", "offset") AS points
FROM pts GROUP BY trip_id
"""
