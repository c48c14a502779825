"""Exported map files parse back to the merged nodes and ways."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from glob import glob
from xml.etree import ElementTree

from pyspark.sql import functions as F

from ridematch.plans import jobs
from ridematch.schemas import OSM_NODES, OSM_WAYS
from ridematch.sources import osm


def parsed(element):
    if element.tag == "node":
        return float(element.get("lat")), float(element.get("lon")), int(element.get("version")), element.get("timestamp")
    return int(element.get("version")), [int(n.get("ref")) for n in element.iter("nd")], [(t.get("k"), t.get("v")) for t in element.iter("tag")]


def test_export_gives_back_the_map(spark, data_root):
    data_dir, path = os.path.join(data_root, "odd"), os.path.join(tempfile.mkdtemp(prefix="xml-test-"), "map")
    rows = jobs.export_map_xml(spark, data_dir, path).collect()
    tiles = {(r.tile, r.kind, r.id) for r in jobs.split_map_tiles(spark, data_dir).collect()}
    assert {(r.tile, r.kind, r.id) for r in rows} == tiles and len(rows) == len(tiles)
    clock = F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("clock")  # the test session runs in UTC
    want = {("node", n.id): (n.lat, n.lon, n.version, n.clock) for n in jobs.merge_extract_nodes(spark, data_dir).select("*", clock).collect()}
    want |= {("way", w.id): (w.version, [n for n in w.nd or [] if n is not None], [(t.k, t.v) for t in w.tags or [] if t and t.k is not None and t.v is not None])
             for w in jobs.merge_extract_ways(spark, data_dir).collect()}
    assert all(parsed(ElementTree.fromstring(r.xml)) == want[r.kind, r.id] for r in rows)
    written = set()
    for file in glob(f"{path}/tile=*/file=*/part-*"):
        root = ElementTree.parse(file).getroot()
        assert (root.tag, root.get("version")) == ("osm", "0.6")
        assert [e.tag for e in root] == sorted(e.tag for e in root)
        written |= {(file.split("tile=")[1][:2], e.tag, int(e.get("id"))) for e in root}
    assert written == tiles


def test_odd_texts_and_several_files(spark):
    # Tags made up for the test.
    texts = ['a & b < c > "d"', "line\nbreak\r\ttab", " spaces ", "\x01\x0bbell\ufffe", "é 漢 😀", "&amp;", ""]
    at = dt.datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=dt.timezone.utc)
    nodes = spark.createDataFrame([(i, -73.9, 1e-7 * i, 1, at, "x") for i in range(50)], OSM_NODES)
    ways = spark.createDataFrame([(i, [1, None, 1], [("k", t), ("k", t), (None, "v"), ("v", None), None], 2, "x") for i, t in enumerate(texts)], OSM_WAYS)
    tiles = nodes.selectExpr("'node' as kind", "id", "'NE' as tile").union(ways.selectExpr("'way' as kind", "id", "'NE' as tile"))
    elements = osm.tile_elements(tiles, nodes, ways)
    found = {(r.kind, r.id): parsed(ElementTree.fromstring(r.xml)) for r in elements.collect()}
    assert found["node", 3] == (3 * 1e-7, -73.9, 1, "1969-12-31T23:59:59Z")
    kept = [t.translate(dict.fromkeys([1, 11, 0xFFFE])) for t in texts]
    assert [found["way", i] for i in range(len(texts))] == [(2, [1, 1], [("k", t), ("k", t)]) for t in kept]
    path = os.path.join(tempfile.mkdtemp(prefix="xml-test-"), "map")
    osm.write_osm_xml(elements, path, file_rows=10)
    files = [ElementTree.parse(f).getroot() for f in glob(f"{path}/tile=NE/file=*/part-*")]
    assert len(files) == 6 and sum(len(f) for f in files) == 57
