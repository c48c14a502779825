"""Exact nearest-neighbour joins without a spatial index.

* :func:`snap_points` gives each point its nearest road edge (ties to the lowest gid). It works
  level by level over a grid whose cell size grows geometrically. At a level with cell size ``s`` a
  point is compared only with the segments that touch the 3 x 3 block of cells around it. Anything outside
  that block is at least ``s`` away, so a point whose answer is already closer than ``s`` is settled
  exactly; the rest move on to the next, coarser level. Cell indices come from a monotone,
  non-expanding map of the coordinates, so points with absurd coordinates still fall into (very
  coarse) cells and nothing is ever dropped. A final level puts everything left into one cell.
* :func:`nearest_drivers` gives each ride request its ``k`` lowest-scoring drivers, where the
  score sums the distance from the driver's position to the pickup and from the driver's
  destination to the drop-off (ties to the lowest driver trip id). Drivers are dealt into blocks of
  about equal size that lie close together. The best ``k`` of a request's closest block limit how far
  away a better driver can be, and only blocks within that limit are searched as well.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridematch.functions.geo import EARTH_RADIUS_M, haversine_m, planar_distance
from ridematch.session import stored_table

_CELL_CLAMP = 1e15
_BLOCK_ROWS = 1024  # drivers in a block, about
_TASK_REQUESTS = 20_000  # requests that search a block in one task, at most about
_TILE_CELLS = 32  # cells along the side of a tile
_TASK_POINTS = 200_000  # points of a tile searched in one task, at most about
_TASK_SEGMENTS = 100_000  # segments of a tile held by one task, at most about
_CHUNK = 1 << 19  # distances held at once
_LOG = logging.getLogger(__name__)


def cell_index(x: Column, size: float) -> Column:
    """Grid cell of coordinate ``x`` for cell ``size``; infinite size means a single cell."""
    if math.isinf(size):
        return F.lit(0).cast("long")
    scaled = F.greatest(F.lit(-_CELL_CLAMP), F.least(F.lit(_CELL_CLAMP), x / F.lit(size)))
    return F.floor(scaled).cast("long")


# ---------------------------------------------------------------------------------------------
# Points to road edges
# ---------------------------------------------------------------------------------------------


def _segments(ways: DataFrame) -> DataFrame:
    """One row per straight segment of each edge shape (a one-point shape is a zero-length one)."""
    n = F.size("geom")
    idx = F.explode(F.sequence(F.lit(0), F.greatest(n - 2, F.lit(0)))).alias("i")
    segs = ways.select("gid", "source", "geom", idx)
    a = F.get(F.col("geom"), F.col("i"))
    b = F.when(F.size("geom") == 1, a).otherwise(F.get(F.col("geom"), F.col("i") + 1))
    return segs.select(
        "gid", "source", a["lon"].alias("ax"), a["lat"].alias("ay"), b["lon"].alias("bx"), b["lat"].alias("by")
    )


def _cells(x: np.ndarray, size: float) -> np.ndarray:
    """:func:`cell_index` on an array."""
    return np.floor(np.clip(np.nan_to_num(x / size), -_CELL_CLAMP, _CELL_CLAMP)).astype(np.int64)


def _to_segments(px: np.ndarray, py: np.ndarray, ax: np.ndarray, ay: np.ndarray, bx: np.ndarray, by: np.ndarray) -> np.ndarray:
    """Planar distance from p to segment a-b (projection clamped to the ends; a point if a = b)."""
    dx, dy = bx - ax, by - ay
    len2 = dx * dx + dy * dy
    t = ((px - ax) * dx + (py - ay) * dy) / np.where(len2 == 0, 1.0, len2)
    # Unlike minimum and maximum, these skip the NaN that an absurd coordinate may give.
    t = np.fmax(0.0, np.fmin(1.0, t))
    return _planar(px, py, ax + t * dx, ay + t * dy)


def _nearest_in_tile(size: float) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Function that finds the best of a tile's segments in the 3 x 3 cells around each of its points."""
    def nearest(points: pd.DataFrame, segments: pd.DataFrame) -> pd.DataFrame:
        out = pd.DataFrame({"lon": points["lon"], "lat": points["lat"], "gid": pd.array([None] * len(points), "Int64"),
                            "node": pd.array([None] * len(points), "Int64"), "distance": pd.array([None] * len(points), "Float64")})
        if not len(points) or not len(segments):
            return out
        lon, lat = points["lon"].to_numpy(), points["lat"].to_numpy()
        cx, cy = _cells(lon, size), _cells(lat, size)
        left, low = cx.min(), cy.min()
        wide, high = cx.max() - left + 1, cy.max() - low + 1
        segments = segments.sort_values("gid", kind="stable")  # the first of equal distances has the lowest gid
        ends = {c: segments[c].to_numpy() for c in ("ax", "ay", "bx", "by")}
        # A segment is listed under every cell that its box touches and those around them.
        x0 = np.maximum(_cells(np.minimum(ends["ax"], ends["bx"]), size) - 1 - left, 0)
        x1 = np.minimum(_cells(np.maximum(ends["ax"], ends["bx"]), size) + 1 - left, wide - 1)
        y0 = np.maximum(_cells(np.minimum(ends["ay"], ends["by"]), size) - 1 - low, 0)
        y1 = np.minimum(_cells(np.maximum(ends["ay"], ends["by"]), size) + 1 - low, high - 1)
        columns, rows = np.maximum(x1 - x0 + 1, 0), np.maximum(y1 - y0 + 1, 0)
        listed = np.repeat(np.arange(len(segments)), columns * rows)
        nth = np.arange(len(listed)) - np.repeat((columns * rows).cumsum() - columns * rows, columns * rows)
        cell = (x0[listed] + nth // rows[listed]) * high + y0[listed] + nth % rows[listed]
        order = np.argsort(cell, kind="stable")
        listed, cell = listed[order], cell[order]
        mine = (cx - left) * high + cy - low
        order = np.argsort(mine, kind="stable")
        cells, starts = np.unique(mine[order], return_index=True)
        first, last = np.searchsorted(cell, cells), np.searchsorted(cell, cells, "right")
        found, away = np.full(len(points), -1), np.full(len(points), np.inf)
        for start, stop, i, j in zip(starts, [*starts[1:], len(order)], first, last, strict=True):
            if i == j:
                continue
            near = listed[i:j]
            shape = [ends[c][near] for c in ("ax", "ay", "bx", "by")]
            step = max(1, _CHUNK // (j - i))
            for at in range(start, stop, step):
                some = order[at:min(at + step, stop)]
                with np.errstate(over="ignore", invalid="ignore"):  # absurd coordinates
                    distance = _to_segments(lon[some, None], lat[some, None], *shape)
                best = np.nan_to_num(distance, nan=np.inf, posinf=np.inf).argmin(1)
                found[some], away[some] = near[best], distance[np.arange(len(some)), best]
        known = found >= 0
        out.loc[known, "gid"] = segments["gid"].to_numpy()[found[known]]
        out.loc[known, "node"] = segments["source"].to_numpy()[found[known]]
        out.loc[known, "distance"] = away[known]
        return out

    return nearest


def _search_tiles(points: DataFrame, segments: DataFrame, size: float) -> DataFrame:
    """Best edge in the cells around each point. Tiles of many cells are searched at once, in parts where they hold much."""
    def tile(x: Column, around: int = 0) -> Column:
        return F.floor((cell_index(x, size) + around) / _TILE_CELLS)

    key = ["tx", "ty", "part", "share"]
    placed = points.select("lon", "lat", tile(F.col("lon")).alias("tx"), tile(F.col("lat")).alias("ty"))
    boxes = segments.withColumns({
        "tx": F.explode(F.sequence(tile(F.least("ax", "bx"), -1), tile(F.greatest("ax", "bx"), 1)))}).withColumn(
        "ty", F.explode(F.sequence(tile(F.least("ay", "by"), -1), tile(F.greatest("ay", "by"), 1))))
    parts = placed.groupBy("tx", "ty").agg(F.ceil(F.count("*") / _TASK_POINTS).cast("int").alias("parts"))
    shares = boxes.groupBy("tx", "ty").agg(F.ceil(F.count("*") / _TASK_SEGMENTS).cast("int").alias("shares"))
    tiles = stored_table(parts.join(shares, ["tx", "ty"], "left").withColumn("shares", F.coalesce("shares", F.lit(1))))

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    left = placed.join(tiles, ["tx", "ty"]).withColumn("part", F.expr("pmod(hash(lon, lat), parts)")).withColumn("share", every("shares"))
    right = boxes.join(tiles, ["tx", "ty"]).withColumn("share", F.expr("pmod(hash(gid), shares)")).withColumn("part", every("parts"))
    best = left.select(*key, "lon", "lat").groupBy(*key).cogroup(right.select(*key, *segments.columns).groupBy(*key)).applyInPandas(
        _nearest_in_tile(size), "lon double, lat double, gid long, node long, distance double")
    if tiles.filter("shares > 1").isEmpty():
        return best
    nearest_first = F.when(F.col("distance").isNotNull(), F.struct("distance", "gid"))
    return best.groupBy("lon", "lat").agg(F.min_by(F.struct("gid", "node", "distance"), nearest_first).alias("b")).select("lon", "lat", "b.*")


def snap_points(
    points: DataFrame,
    ways: DataFrame,
    first_cell: float = 1.0 / 512,
    growth: float = 8.0,
    max_cell: float = 1024.0,
) -> DataFrame:
    """Nearest edge of every distinct (lon, lat): lon, lat, gid, node (= edge source), distance.

    Distance is planar, in degrees, from the point to the edge's shape; ties go to the lowest
    gid. No distance limit: a far point is settled at a coarser level.
    """
    segments = stored_table(_segments(ways.select("gid", "source", "geom").filter(F.size("geom") >= 1)).dropna(subset=["ax", "ay", "bx", "by"]))
    pending = points.select("lon", "lat").dropna().distinct()
    out, size = None, first_cell
    while True:
        last = size > max_cell
        best = stored_table(_search_tiles(stored_table(pending), segments, math.inf if last else size))
        # Settled: the best edge is nearer than any edge outside the searched cells can be.
        settled = F.lit(True) if last else F.coalesce(F.col("distance") < size, F.lit(False))
        out = best.filter(settled) if out is None else out.unionByName(best.filter(settled))
        pending = best.filter(~settled).select("lon", "lat")
        _LOG.info("snap level with cell %s done", size)
        if last or pending.isEmpty():
            return out
        size *= growth


# ---------------------------------------------------------------------------------------------
# Requests to their k best drivers
# ---------------------------------------------------------------------------------------------


def _planar(ax: np.ndarray, ay: np.ndarray, bx: np.ndarray, by: np.ndarray) -> np.ndarray:
    dx, dy = ax - bx, ay - by
    return np.sqrt(dx * dx + dy * dy)


def _haversine(ax: np.ndarray, ay: np.ndarray, bx: np.ndarray, by: np.ndarray) -> np.ndarray:
    h = np.sin(np.radians(by - ay) / 2) ** 2 + np.cos(np.radians(ay)) * np.cos(np.radians(by)) * np.sin(np.radians(bx - ax) / 2) ** 2
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(1.0, h)))


def _planar_to_box(x: np.ndarray, y: np.ndarray, x0: np.ndarray, x1: np.ndarray, y0: np.ndarray, y1: np.ndarray) -> np.ndarray:
    dx, dy = np.maximum(np.maximum(x0 - x, x - x1), 0.0), np.maximum(np.maximum(y0 - y, y - y1), 0.0)
    return np.sqrt(dx * dx + dy * dy)


def _haversine_to_box(x: np.ndarray, y: np.ndarray, x0: np.ndarray, x1: np.ndarray, y0: np.ndarray, y1: np.ndarray) -> np.ndarray:
    """A distance that no point of the box is closer than; 0 where latitudes leave their range."""
    dy = np.maximum(np.maximum(y0 - y, y - y1), 0.0)
    east = np.mod(x - x0, 360.0)
    dx = np.where(east <= x1 - x0, 0.0, np.minimum(east - (x1 - x0), 360.0 - east))
    least_cos = np.cos(np.radians(np.maximum(np.abs(y0), np.abs(y1))))
    h = np.sin(np.radians(dy) / 2) ** 2 + np.cos(np.radians(y)) * least_cos * np.sin(np.radians(dx) / 2) ** 2
    known = (np.abs(y) <= 90) & (np.abs(y0) <= 90) & (np.abs(y1) <= 90)
    # Rounding must not push the bound above the distance of a point on the edge of the box.
    far = 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.clip(h, 0.0, 1.0))) * (1 - 1e-9) - 1e-3
    return np.where(known, np.maximum(far, 0.0), 0.0)


_METRICS = {"planar": (planar_distance, _planar, _planar_to_box), "haversine": (haversine_m, _haversine, _haversine_to_box)}
_ASKED = "trip_id string, px double, py double, qx double, qy double, tb long, at long"


def _driver_blocks(drivers: DataFrame) -> DataFrame:
    """``drivers`` with a ``block``: within a time bucket, each coordinate in turn cuts the blocks into equal shares."""
    most = drivers.groupBy("tb").count().agg(F.max("count")).first()[0] or 0
    shares = math.ceil((most / _BLOCK_ROWS) ** 0.25)
    out = drivers.withColumn("block", F.lit(0).cast("long"))
    for x in ("ax", "ay", "bx", "by") if shares > 1 else ():
        edges = out.groupBy("tb", "block").agg(F.percentile_approx(x, [i / shares for i in range(1, shares)], 1000).alias("edges"))
        above = F.expr(f"size(filter(edges, e -> {x} > e))")
        out = out.join(edges, ["tb", "block"]).withColumn("block", F.col("block") * shares + above).drop("edges")
    return stored_table(out)


def _best_in_block(k: int, distance: Callable) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Function that finds the ``k`` best drivers of a block for each request that searches it."""
    def best(asked: pd.DataFrame, drivers: pd.DataFrame) -> pd.DataFrame:
        drivers = drivers.sort_values("driver_trip_id")  # the first of equal scores has the lowest id
        ax, ay, bx, by, since, until = (drivers[c].to_numpy() for c in ("ax", "ay", "bx", "by", "since", "until"))
        ids, found = drivers["driver_trip_id"].to_numpy(), []
        step = max(1, _CHUNK // max(1, len(drivers)))
        for start in range(0, len(asked) if len(drivers) else 0, step):
            part = asked.iloc[start:start + step]
            px, py, qx, qy, at = (part[c].to_numpy()[:, None] for c in ("px", "py", "qx", "qy", "at"))
            score = distance(ax, ay, px, py) + distance(bx, by, qx, qy)
            # Drivers at absurd places come last, those of another time not at all.
            order = np.nan_to_num(score, nan=np.finfo(float).max, posinf=np.finfo(float).max)
            order[(since > at) | (at >= until)] = np.inf
            rows = np.arange(len(part))
            for _ in range(min(k, len(drivers))):
                pick = order.argmin(1)
                valid = order[rows, pick] < np.inf
                found.append(pd.DataFrame({"trip_id": part["trip_id"].to_numpy()[valid], "driver_trip_id": ids[pick[valid]], "score": score[rows, pick][valid]}))
                order[rows, pick] = np.inf
        return pd.concat(found) if found else pd.DataFrame({"trip_id": [], "driver_trip_id": [], "score": []})

    return best


def _search_blocks(asked: DataFrame, blocks: DataFrame, k: int, distance: Callable) -> DataFrame:
    """trip_id, driver_trip_id and score of the best ``k`` drivers in each block that a request searches."""
    parts = asked.groupBy("tb", "block").agg(F.ceil(F.count("*") / _TASK_REQUESTS).cast("int").alias("parts"))
    left = asked.join(parts, ["tb", "block"]).withColumn("part", F.expr("pmod(hash(trip_id), parts)")).drop("parts")
    right = blocks.join(parts, ["tb", "block"]).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    key = ["tb", "block", "part"]
    return stored_table(left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(
        _best_in_block(k, distance), "trip_id string, driver_trip_id string, score double"))


def _choose_blocks(boxes: pd.DataFrame, to_box: Callable, first: bool) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Function that gives each request its closest block or, later, all others within its ``limit``."""
    groups = {tb: g.reset_index(drop=True) for tb, g in boxes.groupby("tb")}

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for tb, every in batch.groupby("tb"):
                if tb not in groups:
                    continue
                box = groups[tb]
                step = max(1, _CHUNK // len(box))
                for start in range(0, len(every), step):
                    part = every.iloc[start:start + step]
                    px, py, qx, qy = (part[c].to_numpy()[:, None] for c in ("px", "py", "qx", "qy"))
                    edges = {c: box[c].to_numpy() for c in box.columns}
                    least = to_box(px, py, *(edges[c] for c in ("ax0", "ax1", "ay0", "ay1"))) + to_box(qx, qy, *(edges[c] for c in ("bx0", "bx1", "by0", "by1")))
                    least = np.nan_to_num(least, nan=0.0)
                    if first:
                        row, at = np.arange(len(part)), least.argmin(1)
                    else:
                        row, at = np.nonzero((least <= part["limit"].to_numpy()[:, None]) & (edges["block"] != part["block"].to_numpy()[:, None]))
                    yield part.iloc[row].drop(columns=["block", "limit"], errors="ignore").assign(block=edges["block"][at])

    return choose


def nearest_drivers(
    requests: DataFrame,
    drivers: DataFrame,
    k: int | None = 3,
    metric: str = "planar",
    as_of: bool = False,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """The ``k`` best drivers per request by score, ranked 1..k (ties by driver trip id).

    ``requests``: trip_id, start_lon, start_lat, end_lon, end_lat.
    ``drivers``: driver_trip_id, cur_lon, cur_lat, end_lon, end_lat (renamed inside).
    Result: trip_id, rank, driver_trip_id, score. ``k=None`` ranks every driver.

    With ``as_of``, requests carry ``ts`` and drivers are state versions with ``valid_from`` and
    ``valid_to`` (NULL = open-ended): a request only sees the version valid at its time. Blocks
    then also belong to a time bucket; each version is listed under the buckets it spans.
    """
    if metric not in _METRICS:
        raise ValueError(f"unknown metric {metric}")
    exact, distance, to_box = _METRICS[metric]
    spark = requests.sparkSession
    bucket = _time_bucket(bucket_seconds)
    req = requests.select(
        "trip_id", F.col("start_lon").alias("px"), F.col("start_lat").alias("py"),
        F.col("end_lon").alias("qx"), F.col("end_lat").alias("qy"),
        (bucket("ts") if as_of else F.lit(0).cast("long")).alias("tb"), (F.unix_micros("ts") if as_of else F.lit(0).cast("long")).alias("at"),
    ).dropna()
    places = [F.col("cur_lon").alias("ax"), F.col("cur_lat").alias("ay"), F.col("end_lon").alias("bx"), F.col("end_lat").alias("by")]
    forever = F.lit(2**63 - 1)
    if as_of:
        last = requests.agg(F.max("ts")).first()[0]
        if last is None:
            return _empty_shortlist(spark)
        end = F.lit(last).cast("timestamp")
        spans = F.sequence(bucket("valid_from"), F.greatest(bucket("valid_from"), bucket(F.least(F.coalesce("valid_to", end), end))))
        drv = drivers.filter(F.col("valid_from") <= end).select(
            "driver_trip_id", *places, F.unix_micros("valid_from").alias("since"),
            F.coalesce(F.unix_micros("valid_to"), forever).alias("until"), F.explode(spans).alias("tb"))
    else:
        drv = drivers.select("driver_trip_id", *places, F.lit(0).cast("long").alias("since"), forever.alias("until"), F.lit(0).cast("long").alias("tb"))
    drv = drv.dropna()
    ranked = Window.partitionBy("trip_id").orderBy("score", "driver_trip_id")
    columns = ["trip_id", F.row_number().over(ranked).alias("rank"), "driver_trip_id", "score"]
    if k is None:
        score = exact(F.col("ax"), F.col("ay"), F.col("px"), F.col("py")) + exact(F.col("bx"), F.col("by"), F.col("qx"), F.col("qy"))
        return req.join(drv, "tb").filter("since <= at and at < until").select("trip_id", "driver_trip_id", score.alias("score")).select(*columns)

    blocks = _driver_blocks(stored_table(drv))
    edges = [f(x).alias(f"{x}{i}") for x in ("ax", "ay", "bx", "by") for i, f in enumerate((F.min, F.max))]
    boxes = blocks.groupBy("tb", "block").agg(*edges).toPandas()
    if boxes.empty:
        return _empty_shortlist(spark)
    asked = stored_table(req.mapInPandas(_choose_blocks(boxes, to_box, True), f"{_ASKED}, block long"))
    near = _search_blocks(asked, blocks, k, distance)
    # The k-th best score so far; without k drivers, every block may hold a better one.
    limits = near.select("trip_id", "score", F.row_number().over(ranked).alias("rank")).filter(F.col("rank") == k).select("trip_id", F.col("score").alias("limit"))
    limited = asked.join(limits, "trip_id", "left").withColumn("limit", F.coalesce("limit", F.lit(math.inf)))
    others = stored_table(limited.mapInPandas(_choose_blocks(boxes, to_box, False), f"{_ASKED}, block long"))
    found = near.union(_search_blocks(others, blocks, k, distance))
    return stored_table(found.select(*columns).filter(F.col("rank") <= k))


def _time_bucket(seconds: int):
    def bucket(ts) -> Column:
        col = F.col(ts) if isinstance(ts, str) else ts
        return F.floor(F.unix_micros(col) / F.lit(seconds * 1_000_000)).cast("long")

    return bucket


def _empty_shortlist(spark) -> DataFrame:
    return spark.createDataFrame([], "trip_id string, rank int, driver_trip_id string, score double")


# --- DuckDB statements of the same results by brute force, for testing --------------------


def shortlist_sql(requests_sql: str, state_sql: str, k: int = 3) -> str:
    """Every request scored against every driver, lowest k kept (ties by driver trip id)."""
    return f"""
WITH r AS ({requests_sql}), d AS ({state_sql}),
s AS (
  SELECT r.trip_id, d.trip_id AS driver_trip_id,
    sqrt((d.cur_lon - r.start_lon) * (d.cur_lon - r.start_lon) + (d.cur_lat - r.start_lat) * (d.cur_lat - r.start_lat))
    + sqrt((d.end_lon - r.end_lon) * (d.end_lon - r.end_lon) + (d.end_lat - r.end_lat) * (d.end_lat - r.end_lat)) AS score
  FROM r CROSS JOIN d
)
SELECT trip_id, rank::INTEGER AS rank, driver_trip_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY score, driver_trip_id) AS rank FROM s
) WHERE rank <= {k}
"""


def snap_sql(points_sql: str, inputs: str = "") -> str:
    """Every point against every segment of every edge; nearest edge, ties to the lowest gid.

    ``inputs`` may define further named inputs (``name AS (...),``) that ``points_sql`` reads.
    """
    return f"""
WITH {inputs} p AS ({points_sql}),
seg AS (
  SELECT gid, source, geom[i] AS a, geom[i + 1] AS b
  FROM (SELECT gid, source, geom, unnest(range(1, len(geom))) AS i FROM ways WHERE len(geom) >= 2)
  UNION ALL
  SELECT gid, source, geom[1] AS a, geom[1] AS b FROM ways WHERE len(geom) = 1
),
pd AS (
  SELECT p.lon, p.lat, seg.gid, seg.source, seg.a.lon AS ax, seg.a.lat AS ay,
    seg.b.lon - seg.a.lon AS dx, seg.b.lat - seg.a.lat AS dy
  FROM p CROSS JOIN seg
),
pt AS (
  SELECT *, dx * dx + dy * dy AS len2,
    greatest(0.0, least(1.0, ((lon - ax) * dx + (lat - ay) * dy) / nullif(dx * dx + dy * dy, 0))) AS tc
  FROM pd
),
d AS (
  SELECT lon, lat, gid, source,
    CASE WHEN len2 = 0 THEN sqrt((lon - ax) * (lon - ax) + (lat - ay) * (lat - ay))
      ELSE sqrt((lon - (ax + tc * dx)) * (lon - (ax + tc * dx)) + (lat - (ay + tc * dy)) * (lat - (ay + tc * dy)))
    END AS d
  FROM pt
),
e AS (SELECT lon, lat, gid, source, min(d) AS d FROM d GROUP BY lon, lat, gid, source)
SELECT lon, lat, gid, source AS node, d AS distance FROM e
QUALIFY row_number() OVER (PARTITION BY lon, lat ORDER BY d, gid) = 1
"""


TRIP_ENDPOINTS_SQL = """
SELECT DISTINCT lon, lat FROM (
  SELECT start_lon AS lon, start_lat AS lat FROM state UNION ALL SELECT end_lon, end_lat FROM state
  UNION ALL SELECT start_lon, start_lat FROM requests UNION ALL SELECT end_lon, end_lat FROM requests
) WHERE lon IS NOT NULL AND lat IS NOT NULL
"""
