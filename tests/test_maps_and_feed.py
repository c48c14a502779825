"""Map extracts from XML to a routable graph, and the JSON feed."""

from __future__ import annotations

import json
import os
import tempfile

from ridematch.operators import maps, routing
from ridematch.schemas import OSM_NODES, OSM_WAYS, ROAD_SPEEDS
from ridematch.sources import osm

# A made-up three-junction map for the test: a two-way street 1-2-3 with a shape node, and a
# one-way street 3-4.
OSM_XML = """<?xml version="1.0" encoding="UTF-8"?>
<osm version="0.6">
  <node id="1" lon="-73.90" lat="40.70" version="1" timestamp="2024-01-01T00:00:00Z"/>
  <node id="2" lon="-73.89" lat="40.70" version="1" timestamp="2024-01-01T00:00:00Z"/>
  <node id="5" lon="-73.885" lat="40.70" version="1" timestamp="2024-01-01T00:00:00Z"/>
  <node id="3" lon="-73.88" lat="40.70" version="1" timestamp="2024-01-01T00:00:00Z"/>
  <node id="4" lon="-73.88" lat="40.71" version="1" timestamp="2024-01-01T00:00:00Z"/>
  <way id="10" version="1"><nd ref="1"/><nd ref="2"/><nd ref="5"/><nd ref="3"/><tag k="highway" v="residential"/></way>
  <way id="11" version="1"><nd ref="3"/><nd ref="4"/><tag k="highway" v="primary"/><tag k="oneway" v=" Yes"/></way>
  <way id="12" version="1"><nd ref="2"/><nd ref="99"/><tag k="highway" v="residential"/></way>
</osm>
"""


def test_xml_extract_to_routable_graph(spark):
    folder = tempfile.mkdtemp(prefix="osm-test-")
    path = os.path.join(folder, "extract-test.osm")
    with open(path, "w") as fh:
        fh.write(OSM_XML)
    nodes, ways = osm.read_osm_xml(spark, path, extract="extract-test")
    assert nodes.count() == 5 and ways.count() == 3
    merged_nodes, merged_ways = maps.merge_extract_nodes(nodes), maps.merge_extract_ways(ways)
    clipped = maps.clip_nodes(merged_nodes)
    speeds = spark.createDataFrame([("residential", 25.0), ("primary", 48.0)], ROAD_SPEEDS)
    edges = maps.road_edges(maps.clip_ways(merged_ways, clipped), clipped, speeds)
    rows = {(r.way_id, r.seq): r for r in edges.collect()}
    # Way 10 is cut at node 2, which road 12 also lists (its other ref is in no extract); node 5
    # is only a shape point, and road 12 keeps a single node, so it gives no edge.
    assert sorted(rows) == [(10, 0), (10, 1), (11, 0)]
    assert (rows[(10, 1)].source, rows[(10, 1)].target) == (2, 3)
    assert rows[(11, 0)].reverse_cost_s == -1.0 and rows[(11, 0)].cost_s > 0
    graph = maps.road_table(edges)
    pairs = spark.createDataFrame([(1, 4), (4, 1)], "src long, dst long")
    costs = {(r.src, r.dst): r.cost for r in routing.shortest_costs(pairs, routing.directed_arcs(graph)).collect()}
    assert costs[(1, 4)] > 0 and costs[(4, 1)] is None


def test_changes_between_two_road_maps(spark):
    # A made-up street whose middle node moves, one that closes a direction, one that goes and one that is new.
    def road_map(middle, oneway, ways):
        nodes = spark.createDataFrame([(i, -73.9 + i / 100, middle if i == 2 else 40.7, 1, None, "x") for i in range(1, 8)], OSM_NODES)
        tags = {10: [("highway", "primary")], 11: [("highway", "primary"), ("oneway", oneway)]}
        rows = [(i, refs, tags.get(i, tags[10]), 1, "x") for i, refs in ways.items()]
        return maps.road_map(nodes, spark.createDataFrame(rows, OSM_WAYS), spark.createDataFrame([("primary", 48.0)], ROAD_SPEEDS))

    old = road_map(40.7, "no", {10: [1, 2, 3], 11: [3, 4], 12: [4, 5], 14: [6, 7]})
    new = road_map(40.71, "yes", {10: [1, 2, 3], 11: [3, 4], 13: [4, 5], 14: [6, 7]})
    changes = maps.road_changes(old, new)
    assert {(r.way_id, r.seq): r.change for r in changes.collect()} == {(10, 0): "changed", (11, 0): "changed", (12, 0): "removed", (13, 0): "added"}
    assert sorted(maps.with_changes(old, changes).collect()) == sorted(new.collect())
    assert maps.road_changes(new, new).count() == 0
