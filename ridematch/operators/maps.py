"""Map extracts to a routable road graph: merge, validate, clip, tile and cut roads into edges.

Extracts overlap, so nodes and ways are merged to one row per id first (highest version, ties
to the extract name that sorts first). Ways are small (a bounded number of node references
each), so per-way work uses windows partitioned by way id; per-node work uses joins on node
id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridematch.functions.geo import haversine_m

# Service-area box used to clip the map (degrees).
SERVICE_BOX = {"left": -74.584213, "right": -71.757647, "bottom": 40.472283, "top": 41.189624}
# Point the clipped map is split around into four quadrant tiles.
TILE_SPLIT = {"lon": -74.543049, "lat": 40.611474}
# oneway tag values, trimmed and lower-cased, that close the reverse or the forward direction.
ONEWAY_FORWARD = ("yes", "true", "1")
ONEWAY_REVERSE = ("-1",)
ROAD_KEY = ["way_id", "seq"]


def _latest_version(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per id: highest version, ties to the extract name that sorts first."""
    payload = F.struct(*columns)
    order = F.struct((-F.col("version")).alias("v"), F.col("extract"))
    return df.groupBy("id").agg(F.min_by(payload, order).alias("r")).select("id", *[F.col(f"r.{c}").alias(c) for c in columns])


def merge_extract_nodes(nodes: DataFrame) -> DataFrame:
    """Nodes of all extracts, each id once."""
    return _latest_version(nodes, ["lon", "lat", "version", "ts"])


def merge_extract_ways(ways: DataFrame) -> DataFrame:
    """Ways of all extracts, each id once, node list and tags in order."""
    return _latest_version(ways, ["nd", "tags", "version"])


def clip_nodes(nodes: DataFrame, box: dict = SERVICE_BOX) -> DataFrame:
    """Merged nodes inside the box, edges included."""
    inside = (
        F.col("lon").between(box["left"], box["right"]) & F.col("lat").between(box["bottom"], box["top"])
    )
    return nodes.filter(inside).select("id", "lon", "lat")


def _refs(ways: DataFrame) -> DataFrame:
    """One row per (way, position, ref)."""
    return ways.select(F.col("id").alias("way_id"), F.posexplode("nd").alias("pos", "ref"))


def clip_ways(ways: DataFrame, clipped_nodes: DataFrame) -> DataFrame:
    """Merged ways with at least one reference to a clipped node; node lists kept whole."""
    hits = _refs(ways).join(clipped_nodes.select(F.col("id").alias("ref")), "ref")
    inside = hits.groupBy("way_id").agg(F.count("*").cast("int").alias("inside"))
    return ways.join(inside.withColumnRenamed("way_id", "id"), "id").select("id", "nd", "tags", "inside")


def dangling_way_refs(merged_ways: DataFrame, all_nodes: DataFrame) -> DataFrame:
    """Way references to node ids present in no extract, one row per position."""
    known = all_nodes.select(F.col("id").alias("ref")).distinct()
    return _refs(merged_ways).join(known, "ref", "left_anti").select(
        "way_id", F.col("pos").cast("int").alias("pos"), "ref"
    )


def tile_of(lon: F.Column, lat: F.Column, split: dict = TILE_SPLIT) -> F.Column:
    """'N'/'S' then 'E'/'W' around the split point; points on a dividing line go north or east."""
    ns = F.when(lat >= split["lat"], F.lit("N")).otherwise(F.lit("S"))
    ew = F.when(lon >= split["lon"], F.lit("E")).otherwise(F.lit("W"))
    return F.concat(ns, ew)


def split_map_tiles(clipped_nodes: DataFrame, clipped_ways: DataFrame, split: dict = TILE_SPLIT) -> DataFrame:
    """kind ('node' or 'way'), id and tile: a way once per distinct tile of its clipped nodes."""
    node_tiles = clipped_nodes.select(F.col("id"), tile_of(F.col("lon"), F.col("lat"), split).alias("tile"))
    way_tiles = (
        _refs(clipped_ways).join(node_tiles.withColumnRenamed("id", "ref"), "ref")
        .select(F.col("way_id").alias("id"), "tile").distinct()
    )
    return node_tiles.select(F.lit("node").alias("kind"), "id", "tile").unionByName(
        way_tiles.select(F.lit("way").alias("kind"), "id", "tile")
    )


def write_tiles(tiles: DataFrame, clipped_nodes: DataFrame, clipped_ways: DataFrame, path: str) -> None:
    """Write each tile's nodes and ways to its own folder: ``path/kind=.../tile=...``."""
    nodes = tiles.filter(F.col("kind") == "node").join(clipped_nodes, "id")
    ways = tiles.filter(F.col("kind") == "way").join(clipped_ways, "id")
    nodes.write.mode("overwrite").partitionBy("tile").parquet(f"{path}/kind=node")
    ways.write.mode("overwrite").partitionBy("tile").parquet(f"{path}/kind=way")


def _first_tag(tags: F.Column, key: str) -> F.Column:
    return F.get(F.filter(tags, lambda t: t["k"] == key), 0)["v"]


def road_edges(clipped_ways: DataFrame, clipped_nodes: DataFrame, speeds: DataFrame) -> DataFrame:
    """Cut roads at junctions into directed, costed edges.

    Roads are clipped ways whose first ``highway`` tag names a class in ``speeds``. Refs to
    nodes outside the clipped map are dropped. A junction is a road's first or last node or
    a node used at least twice over all roads. Each edge runs between consecutive junctions
    of a road; its length is the haversine length of its nodes and its cost the time at the
    class speed, with ``oneway`` closing one direction.
    """
    roads = clipped_ways.select(
        F.col("id").alias("way_id"), "nd",
        _first_tag(F.col("tags"), "highway").alias("highway"),
        F.lower(F.trim(_first_tag(F.col("tags"), "oneway"))).alias("oneway"),
    ).join(speeds, "highway")
    refs = roads.select("way_id", F.posexplode("nd").alias("pos", "ref")).join(
        clipped_nodes.select(F.col("id").alias("ref"), "lon", "lat"), "ref"
    )
    by_pos = Window.partitionBy("way_id").orderBy("pos")
    whole = Window.partitionBy("way_id")
    refs = refs.withColumn("idx", F.row_number().over(by_pos) - 1).withColumn("n", F.count("*").over(whole))
    uses = refs.groupBy("ref").agg(F.count("*").alias("uses"))
    refs = refs.join(uses, "ref").filter(F.col("n") >= 2)
    is_junction = (F.col("idx") == 0) | (F.col("idx") == F.col("n") - 1) | (F.col("uses") >= 2)
    refs = refs.withColumn("junction", is_junction)
    by_idx = Window.partitionBy("way_id").orderBy("idx")
    segs = refs.select(
        "way_id", "idx", "ref", "lon", "lat", "junction",
        F.lead("ref").over(by_idx).alias("next_ref"),
        F.lead("lon").over(by_idx).alias("next_lon"),
        F.lead("lat").over(by_idx).alias("next_lat"),
        (F.sum(F.col("junction").cast("int")).over(by_idx.rowsBetween(Window.unboundedPreceding, 0)) - 1).alias("seq"),
    ).filter(F.col("next_ref").isNotNull())
    segs = segs.withColumn("seg_m", haversine_m(F.col("lon"), F.col("lat"), F.col("next_lon"), F.col("next_lat")))
    # An edge lists the nodes between two junctions of one road: a bounded, small group.
    edges = segs.groupBy("way_id", "seq").agg(
        F.min_by("ref", "idx").alias("source"),
        F.max_by("next_ref", "idx").alias("target"),
        F.array_sort(F.collect_list(F.struct("idx", "seg_m", "lon", "lat", "next_lon", "next_lat", "next_ref"))).alias("pts"),
    )
    # Sum segment lengths in travel order, so the total does not depend on task order.
    edges = edges.withColumn("length_m", F.aggregate("pts", F.lit(0.0), lambda acc, p: acc + p["seg_m"]))
    edges = edges.join(roads.select("way_id", "highway", "oneway", "kmh"), "way_id")
    t = F.col("length_m") / (F.col("kmh") / F.lit(3.6))
    forward_only = F.col("oneway").isin(*ONEWAY_FORWARD)
    reverse_only = F.col("oneway").isin(*ONEWAY_REVERSE)
    geom = F.concat(
        F.transform("pts", lambda p: F.struct(p["lon"].alias("lon"), p["lat"].alias("lat"))),
        F.array(F.struct(F.element_at("pts", -1)["next_lon"].alias("lon"), F.element_at("pts", -1)["next_lat"].alias("lat"))),
    )
    return edges.select(
        "way_id", F.col("seq").cast("int").alias("seq"), "source", "target", "highway", "length_m",
        F.when(reverse_only, F.lit(-1.0)).otherwise(t).alias("cost_s"),
        F.when(forward_only, F.lit(-1.0)).otherwise(t).alias("reverse_cost_s"),
        geom.alias("geom"), F.concat(F.array("source"), F.col("pts.next_ref")).alias("nodes"),
    )


def road_map(nodes: DataFrame, ways: DataFrame, speeds: DataFrame) -> DataFrame:
    """Road edges of one delivery of map extracts: merged, clipped to the service box and cut."""
    clipped = clip_nodes(merge_extract_nodes(nodes))
    return road_edges(clip_ways(merge_extract_ways(ways), clipped), clipped, speeds)


def road_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Edges that differ between two road maps, as ``change`` and the new edge, or the old one if it was removed.

    An edge has changed if its nodes, their positions, its class or its open directions have.
    """
    what = F.struct("nodes", "geom", "highway", F.col("cost_s") >= 0, F.col("reverse_cost_s") >= 0)
    columns = [c for c in new.columns if c not in ROAD_KEY]
    before, after = (edges.select(*ROAD_KEY, what.alias(f"{side}_what"), F.struct(*columns).alias(side)) for edges, side in ((old, "old"), (new, "new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.col("old_what") != F.col("new_what"), "changed")
    found = before.join(after, ROAD_KEY, "full").select(*ROAD_KEY, change.alias("change"), F.coalesce("new", "old").alias("edge"))
    return found.filter(F.col("change").isNotNull()).select(*ROAD_KEY, "change", "edge.*")


def with_changes(old: DataFrame, changes: DataFrame) -> DataFrame:
    """The road map that ``changes`` make of ``old``."""
    kept = old.join(changes.select(*ROAD_KEY), ROAD_KEY, "left_anti")
    return kept.unionByName(changes.filter(F.col("change") != "removed").drop("change"))


def road_table(edges: DataFrame) -> DataFrame:
    """Routable edge table with a unique edge id ``gid`` derived from (way_id, seq).

    A way holds far fewer than 65,536 nodes, so ``way_id * 65536 + seq`` is unique and needs no
    global ordering.
    """
    gid = F.col("way_id") * F.lit(65536) + F.col("seq")
    return edges.select(
        gid.cast("long").alias("gid"), "source", "target", "cost_s", "reverse_cost_s", "length_m", "highway",
        F.lit(None).cast("string").alias("name"), "geom",
    )


# --- DuckDB statements of the same results, for testing against an independent engine -----

MERGED_NODES_SQL = """
SELECT id, lon, lat, version, ts FROM osm_nodes
QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC, extract) = 1
"""

MERGED_WAYS_SQL = """
SELECT id, nd, tags, version FROM osm_ways
QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC, extract) = 1
"""

CLIPPED_NODES_SQL = f"""
SELECT id, lon, lat FROM ({MERGED_NODES_SQL})
WHERE lon BETWEEN -74.584213 AND -71.757647 AND lat BETWEEN 40.472283 AND 41.189624
"""

CLIPPED_WAYS_SQL = f"""
WITH w AS ({MERGED_WAYS_SQL}), c AS ({CLIPPED_NODES_SQL}),
r AS (SELECT id, unnest(nd) AS ref FROM w),
hits AS (SELECT r.id, count(*)::INTEGER AS inside FROM r JOIN c ON c.id = r.ref GROUP BY r.id)
SELECT w.id, w.nd, w.tags, hits.inside FROM w JOIN hits USING (id)
"""

DANGLING_WAY_REFS_SQL = f"""
WITH w AS ({MERGED_WAYS_SQL}),
r AS (SELECT id AS way_id, unnest(range(len(nd))) AS pos, unnest(nd) AS ref FROM w)
SELECT way_id, pos::INTEGER AS pos, ref FROM r WHERE ref NOT IN (SELECT DISTINCT id FROM osm_nodes)
"""

MAP_TILES_SQL = f"""
WITH c AS ({CLIPPED_NODES_SQL}),
nt AS (
  SELECT id, (CASE WHEN lat >= 40.611474 THEN 'N' ELSE 'S' END) || (CASE WHEN lon >= -74.543049 THEN 'E' ELSE 'W' END) AS tile
  FROM c
),
w AS ({CLIPPED_WAYS_SQL}),
r AS (SELECT id, unnest(nd) AS ref FROM w)
SELECT 'node' AS kind, id, tile FROM nt
UNION ALL
SELECT DISTINCT 'way' AS kind, r.id, nt.tile FROM r JOIN nt ON nt.id = r.ref
"""
