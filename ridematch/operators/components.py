"""Strongly connected components of a road graph: the places that reach each other.

The graph shrinks from round to round. Nodes joined by roads in both directions merge at once. Then
every node follows one of its arcs. All steps are taken together by doubling, so a path of any
length ends in a few of them, and it ends in a ring, whose nodes merge, or at a node without a way
out. Such a node is complete, and so is every node that has no other way than to it. Rounds take
turns in following arcs forwards and backwards. What fits one task is finished there.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridematch.session import stored_table

ONE_TASK = 1_000_000


def two_way_groups(arcs: DataFrame) -> DataFrame:
    """node and root (smallest node of its group) of all nodes that arcs in both directions connect."""
    back = arcs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    both = stored_table(arcs.join(back, ["src", "dst"]))
    roots = stored_table(both.groupBy(F.col("src").alias("node")).agg(F.least(F.min("dst"), F.first("src")).alias("root")))
    while True:
        near = both.join(roots, F.col("dst") == F.col("node")).groupBy("src").agg(F.min("root").alias("near"))
        least = roots.join(near, F.col("node") == F.col("src")).select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        onward = roots.select(F.col("node").alias("root"), F.col("root").alias("next"))
        new = stored_table(least.join(onward, "root").select("node", "old", F.least("root", "next").alias("root")))
        roots = new.select("node", "root")
        if new.filter("root != old").isEmpty():
            return roots


def merged(arcs: DataFrame, roots: DataFrame) -> DataFrame:
    """Arcs between merged nodes, each once."""
    for end in ("src", "dst"):
        found = roots.select(F.col("node").alias(end), "root")
        arcs = arcs.join(found, end, "left").withColumn(end, F.coalesce("root", end)).drop("root")
    return stored_table(arcs.filter("src != dst").distinct().select("src", "dst"))


def followed(arcs: DataFrame) -> DataFrame:
    """Where each node's path ends: node, end, least (smallest node met) and only (no node before the end has another way)."""
    ways = arcs.groupBy("src").agg(F.min("dst").alias("end"), (F.count("*") == 1).alias("only"))
    nodes = arcs.select(F.col("src").alias("node")).union(arcs.select("dst")).distinct()
    start = nodes.join(ways, F.col("node") == F.col("src"), "left").select(
        "node", F.coalesce("end", "node").alias("end"), F.least("node", "end").alias("least"), F.coalesce("only", F.lit(True)).alias("only"))
    paths = stored_table(start)
    for _ in range(paths.count().bit_length()):
        ahead = paths.select(F.col("node").alias("end"), F.col("end").alias("to"), F.col("least").alias("low"), F.col("only").alias("too"))
        paths = stored_table(paths.join(ahead, "end").select(
            "node", F.col("to").alias("end"), F.least("least", "low").alias("least"), (F.col("only") & F.col("too")).alias("only")))
    return paths


def finished(arcs: pd.DataFrame) -> pd.DataFrame:
    """node and root of a graph that fits one task: a node's root is set when all that it reaches is known."""
    ahead = arcs.groupby("src")["dst"].agg(list).to_dict()
    number, low, place, root, trail = {}, {}, {}, {}, []

    def entered(node: int) -> tuple:
        number[node] = low[node] = len(number)
        place[node] = len(trail)
        trail.append(node)
        return node, iter(ahead.get(node, ()))

    for start in ahead:
        open_nodes = [] if start in number else [entered(start)]
        while open_nodes:
            node, rest = open_nodes[-1]
            for to in rest:
                if to not in number:
                    open_nodes.append(entered(to))
                    break
                if to not in root:
                    low[node] = min(low[node], number[to])
            else:
                open_nodes.pop()
                if open_nodes:
                    low[open_nodes[-1][0]] = min(low[open_nodes[-1][0]], low[node])
                if low[node] == number[node]:
                    members = trail[place[node]:]
                    root.update(dict.fromkeys(members, min(members)))
                    del trail[place[node]:]
    return pd.DataFrame({"node": list(root), "root": list(root.values())}, dtype="int64")


def strongly_connected_components(arcs: DataFrame, vertices: DataFrame, one_task: int = ONE_TASK) -> DataFrame:
    """vertex, component (smallest vertex of those that reach each other) and the component's size.

    ``vertices`` may repeat and may lack arcs. A graph of up to ``one_task`` arcs is finished in one
    task, a larger one after it has shrunk; the result is the same for any value.
    """
    homes = stored_table(vertices.select(F.col("vertex").cast("long").alias("vertex")).dropna().distinct().withColumn("component", F.col("vertex")))

    def moved(roots: DataFrame) -> DataFrame:
        found = homes.join(roots, F.col("component") == F.col("node"), "left")
        return stored_table(found.select("vertex", F.coalesce("root", "component").alias("component")))

    left = stored_table(arcs.select(F.col("src").cast("long").alias("src"), F.col("dst").cast("long").alias("dst")).filter("src != dst").distinct())
    while (count := left.count()) > one_task:
        roots = two_way_groups(left)
        homes, left = moved(roots), merged(left, roots)
        paths = followed(left)
        ends = paths.select(F.col("end").alias("node")).distinct()
        rings = paths.join(ends, "node", "left_semi").select("node", F.col("least").alias("root"))
        stuck = ends.join(left, F.col("node") == F.col("src"), "left_anti")
        complete = stored_table(paths.filter("only").join(stuck.select(F.col("node").alias("end")), "end", "left_semi").select("node"))
        homes, left = moved(rings), merged(left.join(complete, F.col("src") == F.col("node"), "left_anti").join(complete, F.col("dst") == F.col("node"), "left_anti"), rings)
        left = left.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    if count:
        homes = moved(left.groupBy().applyInPandas(finished, "node long, root long"))
    sizes = homes.groupBy("component").agg(F.count("*").alias("size"))
    return homes.join(sizes, "component").select("vertex", "component", "size")


def summarise_components(components: DataFrame, arcs: DataFrame, ways: DataFrame) -> DataFrame:
    """Size, links and bounding box of every component.

    ``arcs_in`` and ``arcs_out`` count the arcs from and to other components: an island has neither,
    a trap only one kind. A vertex lies where the shapes of its edges start or end.
    """
    place = components.select("vertex", "component")
    crossing = arcs.join(place.toDF("src", "out"), "src").join(place.toDF("dst", "in"), "dst").filter(F.col("out") != F.col("in"))
    links = crossing.select(F.inline(F.array(*(F.struct(F.col(side).alias("component"), *(F.lit(int(side == s)).alias(f"arcs_{s}") for s in ("in", "out"))) for side in ("in", "out")))))
    links = links.groupBy("component").agg(F.sum("arcs_in").alias("arcs_in"), F.sum("arcs_out").alias("arcs_out"))
    first, last = F.get("geom", F.lit(0)), F.try_element_at("geom", F.lit(-1))
    points = ways.filter(F.size("geom") > 0).select(F.inline(F.array(
        F.struct(F.col("source").alias("vertex"), first["lon"].alias("lon"), first["lat"].alias("lat")),
        F.struct(F.col("target").alias("vertex"), last["lon"].alias("lon"), last["lat"].alias("lat")))))
    bounds = [f(c).alias(f"{f.__name__}_{c}") for f in (F.min, F.max) for c in ("lon", "lat")]
    boxes = points.join(place, "vertex").groupBy("component").agg(*bounds)
    sizes = place.groupBy("component").agg(F.count("*").alias("vertices"))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("arcs_in", "arcs_out")]
    return sizes.join(links, "component", "left").join(boxes, "component", "left").select(
        "component", "vertices", *counts, "min_lon", "min_lat", "max_lon", "max_lat")
