"""Map extracts in OSM XML, read with Spark's XML source and explicit schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

NODE_XML = StructType([
    StructField("_id", LongType()), StructField("_lon", DoubleType()), StructField("_lat", DoubleType()),
    StructField("_version", IntegerType()), StructField("_timestamp", StringType()),
])
WAY_XML = StructType([
    StructField("_id", LongType()), StructField("_version", IntegerType()),
    StructField("nd", ArrayType(StructType([StructField("_ref", LongType())]))),
    StructField("tag", ArrayType(StructType([StructField("_k", StringType()), StructField("_v", StringType())]))),
])


def read_osm_xml(spark: SparkSession, path: str, extract: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Nodes and ways of an OSM XML extract, in the columns of the landed map tables."""
    name = F.lit(extract) if extract is not None else F.regexp_extract(F.input_file_name(), r"([^/]+?)(\.osm)?(\.xml)?$", 1)
    nodes = spark.read.format("xml").option("rowTag", "node").schema(NODE_XML).load(path).select(
        F.col("_id").alias("id"), F.col("_lon").alias("lon"), F.col("_lat").alias("lat"),
        F.col("_version").alias("version"), F.to_timestamp("_timestamp").alias("ts"), name.alias("extract"),
    )
    ways = spark.read.format("xml").option("rowTag", "way").schema(WAY_XML).load(path).select(
        F.col("_id").alias("id"),
        F.transform(F.coalesce(F.col("nd"), F.array()), lambda n: n["_ref"]).alias("nd"),
        F.transform(F.coalesce(F.col("tag"), F.array()), lambda t: F.struct(t["_k"].alias("k"), t["_v"].alias("v"))).alias("tags"),
        F.col("_version").alias("version"), name.alias("extract"),
    )
    return nodes, ways


def write_osm_tables(nodes: DataFrame, ways: DataFrame, path: str) -> None:
    """Land an extract's nodes and ways as Parquet tables partitioned by extract."""
    nodes.write.mode("append").partitionBy("extract").parquet(f"{path}/osm_nodes")
    ways.write.mode("append").partitionBy("extract").parquet(f"{path}/osm_ways")


# Characters that XML 1.0 forbids, and those that an attribute value spells differently.
FORBIDDEN = "[\\x00-\\x08\\x0B\\x0C\\x0E-\\x1F\\uFFFE\\uFFFF]"
ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "\t": "&#9;", "\n": "&#10;", "\r": "&#13;"}
FILE_ROWS = 1_000_000


def _attributes(**values: Column) -> Column:
    """Attributes with escaped values; those that are null are left out."""
    parts = []
    for name, value in values.items():
        text = F.regexp_replace(value.cast("string"), FORBIDDEN, "")
        for character, written in ESCAPES.items():
            text = F.replace(text, F.lit(character), F.lit(written))
        parts.append(F.coalesce(F.concat(F.lit(f' {name}="'), text, F.lit('"')), F.lit("")))
    return F.concat(*parts)


def utc_text(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ssZ`` in UTC, whatever the session's time zone."""
    seconds = F.floor(F.unix_micros(ts) / 1_000_000)
    day = F.date_from_unix_date(F.floor(seconds / 86400).cast("int")).cast("string")
    clock = [F.lpad((F.pmod(F.floor(seconds / size), F.lit(most))).cast("string"), 2, "0") for size, most in ((3600, 24), (60, 60), (1, 60))]
    return F.concat(day, F.lit("T"), F.concat_ws(":", *clock), F.lit("Z"))


def node_xml() -> Column:
    """A merged node (id, lat, lon, version, ts) as an XML element."""
    return F.concat(F.lit("<node"), _attributes(id=F.col("id"), lat=F.col("lat"), lon=F.col("lon"), version=F.col("version"), timestamp=utc_text(F.col("ts"))), F.lit("/>"))


def way_xml() -> Column:
    """A merged way (id, nd, tags, version) as an XML element, without null references and incomplete tags."""
    refs = F.transform(F.filter("nd", lambda n: n.isNotNull()), lambda n: F.concat(F.lit("<nd"), _attributes(ref=n), F.lit("/>")))
    whole = F.filter("tags", lambda t: t["k"].isNotNull() & t["v"].isNotNull())
    tags = F.transform(whole, lambda t: F.concat(F.lit("<tag"), _attributes(k=t["k"], v=t["v"]), F.lit("/>")))
    inside = F.concat(F.coalesce(F.array_join(refs, ""), F.lit("")), F.coalesce(F.array_join(tags, ""), F.lit("")))
    return F.concat(F.lit("<way"), _attributes(id=F.col("id"), version=F.col("version")), F.lit(">"), inside, F.lit("</way>"))


def tile_elements(tiles: DataFrame, merged_nodes: DataFrame, merged_ways: DataFrame) -> DataFrame:
    """tile, kind, id and xml of every element of every tile."""
    nodes, ways = merged_nodes.select("id", node_xml().alias("xml")), merged_ways.select("id", way_xml().alias("xml"))
    found = [tiles.filter(F.col("kind") == kind).join(elements, "id") for kind, elements in (("node", nodes), ("way", ways))]
    return found[0].unionByName(found[1]).select("tile", "kind", "id", "xml")


def write_osm_xml(elements: DataFrame, path: str, file_rows: int = FILE_ROWS) -> None:
    """Write each tile to its folder ``tile=...`` as XML files of about ``file_rows`` elements, nodes first.

    A large tile is dealt out to several files, each a whole document, so no task writes all of it.
    """
    files = F.greatest(F.lit(1), F.ceil(F.col("n") / file_rows))
    sizes = elements.groupBy("tile").agg(F.count("*").alias("n")).select("tile", files.alias("files"))
    dealt = elements.join(sizes, "tile").select("tile", F.pmod(F.xxhash64("kind", "id"), F.col("files")).alias("file"), F.when(F.col("kind") == "node", 1).otherwise(2).alias("place"), "id", "xml")
    frame = F.array(*(F.struct(F.lit(place).alias("place"), F.lit(0).cast("long").alias("id"), F.lit(xml).alias("xml")) for place, xml in (
        (0, '<?xml version="1.0" encoding="UTF-8"?>\n<osm version="0.6">'), (3, "</osm>"))))
    frames = dealt.select("tile", "file").distinct().select("tile", "file", F.inline(frame))
    lines = dealt.unionByName(frames).repartition("tile", "file").sortWithinPartitions("tile", "file", "place", "id")
    lines.select("tile", "file", "xml").write.partitionBy("tile", "file").text(path)
